"""Page languages against the same weighing in plain Python, on pages made up for this test."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from roomfit.llm import page_language

TEXTS = {"de": "ich und nicht der die das einer schule durch ", "en": "the thing that they thought was there with them ", "fr": "les choses que nous avons dites sont dans le livre "}


def _profiles() -> dict[str, Counter]:
    return {lang: Counter(_classes(text * 5)) for lang, text in TEXTS.items()}


def _classes(text: str) -> list[int]:
    b = text.lower().encode()
    return [(((b[i] * 961 + b[i + 1] * 31 + b[i + 2]) * 40503) >> 4) % 2**14 for i in range(len(b) - 2)]


def _expected(pages: list[tuple]) -> list[tuple[str, float]]:
    """Language and its chance for each page of (host, declared, text)."""
    counts, langs = _profiles(), sorted(TEXTS)
    total = {lang: sum(c.values()) + 0.5 * 2**14 for lang, c in counts.items()}
    scores, beliefs = [], []
    for _, _, text in pages:
        raw = [0.1 * sum(math.log((counts[x][g] + 0.5) / total[x]) for g in _classes(text)) for x in langs]
        scores.append([x - max(raw) for x in raw])
        chances = [math.exp(x) for x in scores[-1]]
        beliefs.append([x / sum(chances) for x in chances])
    sums, sizes = defaultdict(lambda: [0.0] * len(langs)), Counter()
    for (host, declared, _), belief in zip(pages, beliefs):
        for key in ("all", ("host", host), ("suffix", host.split(".")[-1]), ("declared", declared)):
            sums[key] = [a + b for a, b in zip(sums[key], belief)]
            sizes[key] += 1
    found = []
    for (host, declared, _), score, belief in zip(pages, scores, beliefs):
        weights = []
        for k in range(len(langs)):
            suffix = ("suffix", host.split(".")[-1])
            p_suffix = (sums[suffix][k] + 5 * sums["all"][k] / len(pages)) / (sizes[suffix] + 5)
            prior = (max(sums["host", host][k] - belief[k], 0) + 5 * p_suffix) / (sizes["host", host] - 1 + 5)
            says = math.log((max(sums["declared", declared][k] - belief[k], 0) + 0.1) / (sums["all"][k] + 1)) if declared else 0
            weights.append(score[k] + math.log(prior) + says)
        best = max(range(len(langs)), key=lambda k: weights[k])
        found.append((langs[best], 1 / sum(math.exp(w - weights[best]) for w in weights)))
    return found


@pytest.mark.parametrize("frequent_hosts", [page_language.FREQUENT_HOSTS, 3])
def test_languages_equal_plain_python_with_one_large_host(spark, monkeypatch, frequent_hosts):
    join = page_language.with_host_counts
    monkeypatch.setattr(page_language, "with_host_counts", lambda beliefs, hosts, pages: join(beliefs, hosts, pages, frequent_hosts))
    rnd, pages = random.Random(5), []
    for i in range(150):
        lang = rnd.choice(sorted(TEXTS))
        text = TEXTS[lang][: rnd.choice([0, 2, 9, 45])]
        host = "large.com" if i % 3 else f"{lang}{i % 5}.{rnd.choice(['org', 'com'])}"
        pages.append((host, rnd.choice([None, lang, "en"]), text))
    html = [f"<html{f' lang={declared}' if declared else ''}>" for _, declared, _ in pages]
    table = spark.createDataFrame([(i, f"http://{p[0]}/x", h + p[2]) for i, (p, h) in enumerate(zip(pages, html))], "page_id long, url string, html string")
    documents = spark.createDataFrame([(t * 5, lang) for lang, t in TEXTS.items()], "text string, lang string")
    found = page_language.page_languages(table, documents).orderBy("page_id").collect()
    # The markup leaves one space before the text.
    expected = _expected([(host, declared, " " + text) for host, declared, text in pages])
    assert [r.lang for r in found] == [lang for lang, _ in expected]
    assert [r.confidence for r in found] == pytest.approx([p for _, p in expected])


def test_no_pages_give_no_rows(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    documents = spark.createDataFrame([("some words", "en")], "text string, lang string")
    assert page_language.page_languages(pages, documents).count() == 0
