"""Toxicity scores: pairs of words among thousands of others, and the machine's parts against plain formulas."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roomfit.llm import toxicity

OTHER_WORDS = 3000


def _texts_with_a_pair(rule, share: float, n: int = 4000):
    """Made-up term sets: terms 0 and 1 decide the label, 60 of the other terms stand beside them."""
    rng = np.random.default_rng(3)
    often = 1 / np.arange(5, OTHER_WORDS + 5)
    has = rng.random((n, 2)) < share
    texts = [np.unique(np.append(rng.choice(OTHER_WORDS, 60, p=often / often.sum()) + 2, np.flatnonzero(row))).astype(np.int32) for row in has]
    return texts, rule(has[:, 0], has[:, 1]).astype(float)


@pytest.mark.parametrize("rule, share", [(np.logical_and, 0.1), (np.logical_and, 0.2), (np.logical_xor, 0.5)])
def test_a_pair_is_found_among_thousands_of_words(rule, share):
    texts, labels = _texts_with_a_pair(rule, share)
    machine = toxicity.FactorizationMachine.learn(texts[:3000], labels[:3000])
    marked = np.array([machine.score(t) >= 0.5 for t in texts[3000:]])
    toxic = labels[3000:] > 0
    assert marked[toxic].mean() >= 0.9 and marked[~toxic].mean() <= 0.01


def test_score_is_the_sum_of_weights_and_of_all_pairs():
    machine = toxicity.FactorizationMachine(np.arange(6, dtype=np.int32))
    machine.weights, machine.bias = np.linspace(-1, 1, 6), 0.2
    pairs = sum(float(machine.factors[a] @ machine.factors[b]) for a, b in itertools.combinations((1, 3, 4), 2))
    margin = 0.2 + machine.weights[[1, 3, 4]].sum() + pairs
    assert machine.score(np.array([1, 3, 4, 99], np.int32)) == pytest.approx(1 / (1 + np.exp(-margin)))


def test_terms_are_the_distinct_words_of_whole_texts():
    texts = ["One two, ONE", "", None, "é x" * 3, "word " * 100_000 + "last"]
    sizes = [len(t) for t in toxicity.term_sets(pa.array(texts))]
    assert sizes == [len(set(re.findall(r"[a-z0-9\x80-\U0010ffff]+", (t or "").lower()))) for t in texts]


def test_empty_tables_and_repeated_rows(spark):
    documents = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None)], "doc_id long, toxic int")
    nobody = F.lit(False)
    assert toxicity.score_toxicity(documents, labels, nobody).count() == 4
    scores = {r.score for r in toxicity.score_toxicity(documents, labels.limit(0), nobody).collect()}
    assert scores == {0.5}
    assert toxicity.score_toxicity(documents.limit(0), labels, nobody).count() == 0
