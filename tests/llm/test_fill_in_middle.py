"""Fill-in-the-middle examples against a plain statement of the rules, on texts made up for these tests."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from roomfit.llm import boundary_set, fill_in_middle

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]")


def _plain_example(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_follow_the_rules_and_restore_the_text(spark):
    texts = [None, "", "a", " ", "one two", "ünïcödé wörds 中文\n\r\n", "has <M> inside", "<<S<P", "ab" * 50_000, "word, " * 40_000, "1234567890" * 9_000, "中" * 30_000]
    rows = [(i, t, "own") for i, t in enumerate(texts * 8)] + [(None, "text without an id", "own"), (5, texts[5], "own")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    made = fill_in_middle.fill_in_middle(documents)
    made = made.withColumn("restored", fill_in_middle.restored_text(made.output, made.form)).collect()
    assert len(made) == len(rows) and {r.form for r in made} == {"plain", "psm", "spm"}
    for r in made:
        assert (r.units, r.form, r.prefix_chars, r.middle_chars, r.output) == _plain_example(r.doc_id, r.text)
        assert r.restored == (r.text or "")


def test_empty_table_gives_an_empty_table(spark):
    assert fill_in_middle.example_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_container_form_selects_its_members():
    rng = np.random.default_rng(3)
    span = boundary_set.SPAN
    parts = [rng.random(span) < 0.01, rng.random(span) < 0.5, np.arange(span) % 9000 > 20, np.zeros(span, bool), rng.random(777) < 0.5]
    found = boundary_set.BoundarySet()
    for part in parts:
        found.add_container(part)
    assert len({type(c) for c in found.containers}) == 3
    members = np.flatnonzero(np.concatenate(parts))
    assert len(found) == len(members)
    assert [found.select(k) for k in range(0, len(members), 97)] == members[::97].tolist()
