"""Spelling variants against brute force, on words made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from roomfit.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def _plain_variants(texts) -> set[tuple]:
    runs = [w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    counts = {w: n for w, n in Counter("".join(c.lower() if c.isascii() else c for c in w) for w in runs).items() if len(w) >= 7 and n >= 2}
    near = {w: [x for x in counts if _one_edit(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    found = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        found.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return found


def _texts() -> list[str | None]:
    rnd = random.Random(3)
    texts: list[str | None] = [None, "", "short words only", "unusually " * 1200 + "unusualy " * 30 + "unusaly unusaly", "Überlegung ÜBERLEGUNG ab" * 3]
    bases = ["".join(rnd.choices("abé", k=rnd.randint(6, 11))) for _ in range(60)]
    for _ in range(500):
        word = rnd.choice(bases)
        for _ in range(rnd.choice([0, 0, 1, 1, 2])):
            at = rnd.randrange(len(word))
            word = word[:at] + rnd.choice(["", "a", "b", "é"]) + word[at + rnd.randint(0, 1) :]
        texts.append(" ".join([word] * rnd.choice([1, 2, 3, 40])))
    return texts + ["x" * 300 + " " + "x" * 299] * 2


@pytest.mark.parametrize("group", [50_000, 8])
def test_variants_equal_brute_force(spark, monkeypatch, group):
    """Also where groups with one half in common are split over several tasks."""
    monkeypatch.setattr(spelling, "WORDS_PER_GROUP", group)
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(_texts())], "doc_id long, text string, n int").repartition(4)
    found = spelling.spelling_variants(frame).collect()
    expected = _plain_variants(_texts())
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert {r.root for r in found if r.word == "unusaly"} == {"unusually"}


def test_no_words_give_no_rows(spark):
    for rows in ([], [(1, None)], [(1, "a b c")]):
        assert spelling.spelling_variants(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0
