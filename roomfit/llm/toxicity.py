"""Toxicity scores by a factorization machine over hashed terms.

Besides a weight for each term, the machine learns a short vector for each, so
that two terms can count for more (or less) together than apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomfit.llm.words import hash_spans, spans, text_slices

#: Labelled texts that are learned from, at most: those with the smallest hash of doc_id.
MAX_LABELLED = 6_000
#: Hashed terms are told apart by so many bits.
TERM_BITS = 22
#: How many terms chance alone may let into the machine, and how strongly it is held back.
#: Each pair of these is tried.
CHANCE_TERMS = (1.0, 100.0)
DECAYS = (0.01, 0.1)
#: The labelled texts are cut into so many parts; each judges machines that learned from the others.
TRIAL_PARTS = 4
#: Terms whose pairs are counted at a time.
PAIR_BLOCK = 1024
RANK = 4
STEPS = 300
LEARNING_RATE = 0.05

#: Bytes of terms: ASCII letters and digits, and all bytes of other characters.
_TERM = np.zeros(256, bool)
_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def term_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, in order, its distinct hashed terms."""
    for part in text_slices(texts):
        starts, ends = spans(_TERM[part.data], part.offsets)
        terms = (hash_spans(part.data, starts, ends, fold_case=True) >> np.uint64(64 - TERM_BITS)).astype(np.int32)
        first = np.searchsorted(starts, part.offsets).tolist()
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(terms[a:b])


class LabelledTerms:
    """Term sets of labelled texts, as the places of their terms in one sorted list."""

    def __init__(self, texts: list[np.ndarray], labels: np.ndarray):
        self.labels = labels
        self.rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        self.names, self.at = np.unique(np.concatenate([np.zeros(0, np.int32), *texts]), return_inverse=True)

    def table(self, terms: np.ndarray) -> np.ndarray:
        """Whether each text (row) has each of these terms (column), as 1 and 0."""
        column = np.full(len(self.names), -1)
        column[terms] = np.arange(len(terms))
        has = column[self.at] >= 0
        table = np.zeros((len(self.labels), len(terms)), np.float32)
        table[self.rows[has], column[self.at[has]]] = 1
        return table


def _surprise(toxic: np.ndarray, texts: np.ndarray, share: np.ndarray | float) -> np.ndarray:
    """How unlikely a count of toxic texts is at this share: the chance is at most e**-surprise (Chernoff's bound)."""
    found = toxic / np.maximum(texts, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        more = np.where(found > 0, found * np.log(found / share), 0)
        less = np.where(found < 1, (1 - found) * np.log((1 - found) / (1 - share)), 0)
    return texts * (more + less)


def telling_terms(data: LabelledTerms) -> tuple[np.ndarray, np.ndarray]:
    """How surely each term says something about the label, alone or together with another term.

    Returns, for each term, the logarithm of the number of terms (and of terms in
    pairs) that chance alone would make as telling.  A pair tells only what goes
    beyond both of its terms, so a toxic word doesn't draw in all its neighbours.
    """
    share = data.labels.mean()
    texts = np.bincount(data.at, minlength=len(data.names)).astype(float)
    toxic = np.bincount(data.at, weights=data.labels[data.rows], minlength=len(data.names))
    alone = np.log(len(texts)) - _surprise(toxic, texts, share)
    paired = np.full(len(texts), np.inf)
    # With fewer toxic texts than this, no pair could stand out from chance.
    often = np.flatnonzero(toxic * -np.log(share) >= 2 * np.log(max(2, (toxic > 1).sum())) - np.log(max(CHANCE_TERMS)))
    shares = toxic[often] / texts[often]
    blocks = range(0, len(often), PAIR_BLOCK)
    for i in blocks:
        left = data.table(often[i : i + PAIR_BLOCK])
        for j in blocks[i // PAIR_BLOCK :]:
            right = left if i == j else data.table(often[j : j + PAIR_BLOCK])
            both, both_toxic = left.T @ right, (left[data.labels > 0]).T @ right[data.labels > 0]
            one, other = shares[i : i + PAIR_BLOCK, None], shares[None, j : j + PAIR_BLOCK]
            found = both_toxic / np.maximum(both, 1)
            high, low = np.maximum(np.maximum(one, other), share), np.minimum(np.minimum(one, other), share)
            expected = np.clip(np.where(found > high, high, np.where(found < low, low, found)), 1e-9, 1 - 1e-9)
            chance = 2 * np.log(len(often)) - _surprise(both_toxic, both, expected)
            if i == j:
                np.fill_diagonal(chance, np.inf)
            for at, least in ((i, chance.min(axis=1)), (j, chance.min(axis=0))):
                here = often[at : at + PAIR_BLOCK]
                paired[here] = np.minimum(paired[here], least)
    return alone, paired


class FactorizationMachine:
    """Chance of label 1 from the terms of a text; no terms are a text like any other."""

    def __init__(self, terms: np.ndarray, seed: int = 7):
        self.terms = np.sort(terms)
        self.bias = 0.0
        self.weights = np.zeros(len(terms))
        self.factors = np.random.default_rng(seed).normal(0, 0.05, (len(terms), RANK))

    def _columns(self, terms: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.terms, terms)
        at[at == len(self.terms)] = 0
        return at[self.terms[at] == terms] if len(self.terms) else at[:0]

    def score(self, terms: np.ndarray) -> float:
        at = self._columns(terms)
        own = self.factors[at]
        pairs = 0.5 * float((own.sum(axis=0) ** 2 - (own**2).sum(axis=0)).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at].sum() + pairs, -30, 30))))

    @classmethod
    def learn(cls, texts: list[np.ndarray], labels: np.ndarray) -> FactorizationMachine:
        """Fit to term sets and 0/1 labels; without labels of both kinds it scores every text by their share.

        Every term that says more about the label than chance would is used,
        however many there are.  How strict to be, and how far to hold the
        machine back, is chosen by trials on texts that these didn't learn from.
        """
        settings = [(chance, decay) for chance in CHANCE_TERMS for decay in DECAYS]
        losses = np.zeros(len(settings))
        for part in range(TRIAL_PARTS):
            out = np.arange(len(labels)) % TRIAL_PARTS == part
            judges = [t for t, is_out in zip(texts, out) if is_out]
            for at, machine in enumerate(cls._fitted([t for t, is_out in zip(texts, out) if not is_out], labels[~out], settings)):
                scores = np.array([machine.score(t) for t in judges])
                losses[at] -= np.log(np.abs(1 - labels[out] - scores)).sum()
        chosen = settings[int(np.argmin(losses))]
        return cls._fitted(texts, labels, [chosen])[0]

    @classmethod
    def _fitted(cls, texts: list[np.ndarray], labels: np.ndarray, settings: list[tuple[float, float]]) -> list[FactorizationMachine]:
        """One machine for each pair of chance terms and decay."""
        if not len(labels) or labels.min() == labels.max():
            machine = cls(np.zeros(0, np.int32))
            share = (labels.sum() + 0.5) / (len(labels) + 1)
            machine.bias = float(np.log(share / (1 - share)))
            return [machine] * len(settings)
        data = LabelledTerms(texts, labels)
        alone, paired = telling_terms(data)
        machines = []
        for chance, decay in settings:
            used = np.flatnonzero(np.minimum(alone, paired) <= np.log(chance))
            machine = cls(data.names[used])
            machine._fit(data.table(used), labels, decay)
            machines.append(machine)
        return machines

    def _fit(self, x: np.ndarray, labels: np.ndarray, decay: float) -> None:
        """Minimise the logistic loss by Adam on all rows; ``decay`` is the weight of the squared parameters."""
        values = [np.array([self.bias]), self.weights, self.factors]
        moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
        for step in range(1, STEPS + 1):
            bias, weights, factors = values
            sums = x @ factors.astype(np.float32)
            margin = bias + x @ weights.astype(np.float32) + 0.5 * ((sums**2).sum(axis=1) - x @ (factors**2).sum(axis=1).astype(np.float32))
            error = ((1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / len(labels)).astype(np.float32)
            slope_of_terms = x.T @ error
            slopes = [
                np.array([error.sum()]),
                slope_of_terms + decay * weights / len(labels),
                x.T @ (error[:, None] * sums) - slope_of_terms[:, None] * factors + decay * factors / len(labels),
            ]
            for value, slope, (mean, square) in zip(values, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                value -= LEARNING_RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        self.bias = float(values[0][0])


def _terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = pa.array((terms.tobytes() for terms in term_sets(batch.column("text"))), pa.binary())
        yield pa.record_batch([batch.column("toxic"), packed], names=["toxic", "terms"])


def learn_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> FactorizationMachine:
    """Learn from the texts of (doc_id, text) that ``labels`` (doc_id, toxic) marks 0 or 1.

    At most ``max_labelled`` of them reach the driver, as hashed terms.
    """
    chosen = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    found = rows.select("toxic", "text").mapInArrow(_terms_of, "toxic int, terms binary").orderBy("toxic", "terms").collect()
    return FactorizationMachine.learn([np.frombuffer(r.terms, np.int32) for r in found], np.array([r.toxic for r in found], float))


def score_toxicity(documents: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Score each row of (doc_id, text), having learned only from labels of rows that ``held_out`` doesn't mark.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on).
    Null and empty texts have no terms and get the score of the bias.  Repeated
    rows are scored alike; a doc_id labelled both 0 and 1 counts as 1.  Without
    any label every score is 0.5, and an empty table gives an empty one.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    machine = documents.sparkSession.sparkContext.broadcast(learn_toxicity(rows.where("NOT held_out"), labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array((machine.value.score(terms) for terms in term_sets(batch.column("text"))), pa.float64())
            yield pa.record_batch([batch.column("doc_id"), batch.column("held_out"), scores], names=["doc_id", "held_out", "score"])

    scored = rows.select("doc_id", F.col("text").cast("string").alias("text"), "held_out").mapInArrow(run, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
