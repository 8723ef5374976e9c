"""Line rules against plain Python, on texts made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from roomfit.llm import line_dedup, line_frequency, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACES = " \t\n\v\f\r"
SCHEMA = "doc_id long, text string, source string, n_chars int"


def _key(line: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(SPACES))


@pytest.fixture(scope="module")
def rows():
    """One line stands in most texts; others repeat less, differ in case or white space, or lie near the length limit."""
    rnd = random.Random(11)
    word = lambda: rnd.choice(["", "É", "#", "*x"]) + f"w{rnd.randrange(60)}"
    shared = [" ".join(word() for _ in range(rnd.randint(6, 14))) for _ in range(12)] + ["x" * 39, "y" * 40, "é" * 40]
    made = []
    for i in range(400):
        lines = [" ".join(word() for _ in range(rnd.randint(0, 30))) for _ in range(rnd.randint(1, 6))]
        lines += rnd.sample(shared, rnd.randint(0, 3)) + ["The notice that nearly every one of these documents shows."] * (i % 10 > 0)
        rnd.shuffle(lines)
        text = "\n".join(rnd.choice(["", " ", "\t\x0b"]) + (x.upper() if rnd.random() < 0.1 else x) + rnd.choice(["", "\r"]) for x in lines)
        made.append((i // 2 if i % 40 == 0 else 1000 + i, text, rnd.choice(["a", "a", "b", None]), len(text)))
    odd = [(5000, None, "a", None), (5001, "", "a", 0), (5002, "\n\n", None, 2), (None, shared[0], "a", 1), (5003, "a b c a b c\na b c", "b", 17)]
    return [*made, *odd, made[3]]


def test_line_removal_equals_plain_python_though_one_line_fills_a_shard(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    holders = defaultdict(set)
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(_key(line)) >= 40:
                holders[_key(line)].add(doc)
    expected = []
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(holders.get(_key(x), ())) < 5 or max(holders[_key(x)]) == doc]
        expected.append((doc, len(lines), len(lines) - len(stay), hashlib.sha256("\n".join(stay).encode()).hexdigest()))
    assert Counter(map(tuple, line_dedup.deduplicated_lines(frame).collect())) == Counter(expected)
    drops = line_dedup.repeated_lines(frame, lines_per_task=20)
    few = line_dedup.without_lines(frame, drops, line_dedup.MIN_CHARS).select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    assert Counter(map(tuple, few.collect())) == Counter(expected)


def test_a_shard_with_a_common_line_is_shared_by_more_tasks(spark):
    found = spark.createDataFrame([(0, 9000), (0, 500), (1, 700)], "shard long, rows long")
    assert line_dedup.crowded_shards(found, 100) == {0: 95}
    assert line_dedup.crowded_shards(found, 5000) == {}


def _statistics(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    found = WORD.findall(text)
    windows = Counter(tuple(found[i : i + 3]) for i in range(len(found) - 2))
    repeated = {i + k for i in range(len(found) - 2) if windows[tuple(found[i : i + 3])] > 1 for k in range(3)}
    filled = [x for x in text.split("\n") if WORD.search(x)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(filled) - len(set(filled)), len(repeated)


def test_text_statistics_equal_plain_python(spark, rows):
    judged = line_frequency.judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = Counter((doc, *_statistics(text)) for doc, text, *_ in rows)
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in judged) == expected
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in judged)


def test_boilerplate_lines_go_and_depleted_documents_too(spark):
    rnd = random.Random(2)
    own = lambda n: " ".join(f"x{rnd.randrange(10**6)}" for _ in range(n))
    notice = own(12)
    rich = [(i, f"{own(40)}\n {notice.upper()}\n{own(40)}", "a", 1) for i in range(30)]
    poor = [(100 + i, f"{notice}\n{own(45)}", "a", 1) for i in range(5)]
    other_host = [(200, f"{own(60)}\n{notice}", "b", 1)]
    kept = {r.doc_id: r for r in line_frequency.clean_documents(spark.createDataFrame(rich + poor + other_host, SCHEMA)).collect()}
    assert kept.keys() == {*range(30), 200}
    for doc, text, *_ in rich:
        first, _, last = text.split("\n")
        assert kept[doc].text == f"{first}\n{last}" and kept[doc].n_chars == len(kept[doc].text)
    assert kept[200].text == other_host[0][1]


def test_counts_before_places_do_not_depend_on_windows(monkeypatch):
    import numpy as np

    marked = np.random.default_rng(1).random(1000) < 0.4
    places = np.sort(np.random.default_rng(2).integers(0, 1001, 300))
    monkeypatch.setattr(words, "HASHED_BYTES", 50)
    assert words.count_before(marked, places).tolist() == [int(marked[:p].sum()) for p in places]
    assert words.count_before(marked[:0], places[:0]).tolist() == []
