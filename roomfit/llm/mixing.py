"""Mix the sources of a corpus to target weights, fitting each source's word budget with whole documents.

Documents are counted by source and exact length.  A source's budget first
takes an even share of every length; what remains is small and is fitted by
bounded-knapsack dynamic programming over the lengths still available.  A
seeded order then says which documents of each length are taken.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roomfit.llm.rows import fresh_name
from roomfit.session import stored

WEIGHTS = (5, 2, 1)
#: Size of the mix, in percent of all words.
TOTAL_PERCENT = 150
#: Most times that a document is used.
MAX_REPEATS = 2
#: Words of a budget that are left to the exact fit, so that it has choices.
FIT_WORDS = 20_000
SEED = 17
#: Documents of one source and length are ranked in so many separate slots.
SLOTS = 64


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, total_percent: int = TOTAL_PERCENT) -> dict[str | None, float]:
    """Words that each source gives to the mix.

    Sources in code point order, null last, take the weights in turn.  A target
    stops at ``MAX_REPEATS`` times its source's size; what it leaves is shared
    by weight among the others until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    budget, open_, targets = sum(sizes.values()) * total_percent / 100, list(order), {}
    while open_:
        share = budget / sum(weight[s] for s in open_)
        full = [s for s in open_ if share * weight[s] > MAX_REPEATS * sizes[s]]
        if not full:
            return targets | {s: share * weight[s] for s in open_}
        for s in full:
            targets[s] = float(MAX_REPEATS * sizes[s])
            budget -= targets[s]
        open_ = [s for s in open_ if s not in targets]
    return targets


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, fit_words: int = FIT_WORDS) -> np.ndarray:
    """How many documents of each length to take so that their words come as near to ``budget`` as can be found.

    ``lengths`` are distinct and positive.  The even share is rounded down and
    its rest carried to the next shorter length, so less than one document
    remains, besides ``fit_words``, for the exact fit.  That takes memory for
    the longest document's length at most.
    """
    taken = np.zeros(len(lengths), np.int64)
    total = int((lengths * counts).sum())
    if not total or budget <= 0:
        return taken
    if budget >= total:
        return counts.astype(np.int64)
    share, carry = max(0, budget - fit_words) / total, 0.0
    order = np.argsort(-lengths)
    for i in order.tolist():
        carry += share * float(lengths[i] * counts[i])
        taken[i] = min(int(counts[i]), int(carry // lengths[i]))
        carry -= float(taken[i] * lengths[i])
    rest = budget - int((lengths * taken).sum())
    # Sums up to one document above the rest can be nearer than those below it.
    reach = min(2 * rest, rest + int(lengths.min())) + 1
    by, many = np.full(reach, -1, np.int32), []
    reached = np.zeros(reach, bool)
    reached[0] = True
    for i in order.tolist():
        left, step = int(counts[i] - taken[i]), 1
        while left and not reached[rest]:
            step = min(step, left)
            words = int(lengths[i]) * step
            if words < reach:
                new = np.flatnonzero(reached[:-words] & ~reached[words:]) + words
                by[new] = len(many)
                reached[new] = True
                many.append((i, step))
            left, step = left - step, step * 2
    sums = np.flatnonzero(reached)
    at = int(sums[np.argmin(np.abs(sums - rest))])
    while at:
        i, step = many[by[at]]
        taken[i] += step
        at -= int(lengths[i]) * step
    return taken


def _fit_source(group: pd.DataFrame) -> pd.DataFrame:
    size, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
    whole = min(MAX_REPEATS, int(target // size)) if size else 0
    lengths, counts = group["size"].to_numpy(np.int64), group["documents"].to_numpy(np.int64)
    filled = lengths > 0
    more = np.zeros(len(group), np.int64)
    if whole < MAX_REPEATS:
        more[filled] = fit_budget(lengths[filled], counts[filled], round(target - whole * size))
    return group[["source_key", "size", "source_size", "target"]].assign(whole=whole, more=more)


def count_words(text):
    """Words of a text column: runs of characters other than space and the controls 0x09-0x0D."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """Say how often each row of (doc_id, text, source) is used in the mix.

    Adds size (its words), source_size, target (its source's words in the mix)
    and copies (0 to ``MAX_REPEATS``), replacing columns of these names.  Reruns
    agree.  Null texts have no words; documents without words are used as often
    as their whole source is; rows that agree in all columns may be used
    differently often.  Null sources are one source.

    The driver sees one row for each source.
    """
    key, order, slot = (fresh_name(documents, n) for n in ("source_key", "mix_order", "mix_slot"))
    rows = (
        documents.drop("source_size", "target", "copies")
        .withColumn("size", count_words(F.col("text").cast("string")))
        .withColumn(key, F.when(F.col("source").isNull(), "null").otherwise(F.concat(F.lit("="), F.col("source").cast("string"))))
        .withColumn(order, F.xxhash64(F.lit(seed), "doc_id", "text"))
        .withColumn(slot, F.pmod(order, F.lit(SLOTS)))
    )
    slots = stored(rows.groupBy(F.col(key).alias("source_key"), "size", F.col(slot).alias("slot")).agg(F.count("*").alias("documents")), "length-counts")
    lengths = slots.groupBy("source_key", "size").agg(F.sum("documents").alias("documents"))
    sizes = {r.source_key: int(r.words) for r in lengths.groupBy("source_key").agg(F.sum(F.col("size") * F.col("documents")).alias("words")).collect()}
    names = {None if k == "null" else k[1:]: k for k in sizes}
    targets = source_targets({name: sizes[k] for name, k in names.items()})
    goals = documents.sparkSession.createDataFrame(
        [(k, sizes[k], targets[name]) for name, k in names.items()], "source_key string, source_size long, target double"
    )
    fitted = lengths.join(F.broadcast(goals), "source_key").groupBy("source_key").applyInPandas(
        _fit_source, "source_key string, size long, source_size long, target double, whole long, more long"
    )
    before = Window.partitionBy("source_key", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    quotas = (
        slots.withColumn("before", F.coalesce(F.sum("documents").over(before), F.lit(0)))
        .join(fitted, ["source_key", "size"])
        .select(F.col("source_key").alias(key), "size", F.col("slot").alias(slot), "source_size", "target", "whole", (F.col("more") - F.col("before")).alias("more"))
    )
    ranked = Window.partitionBy(key, "size", slot).orderBy(order)
    return (
        rows.join(quotas, [key, "size", slot])
        .withColumn("copies", F.col("whole") + (F.row_number().over(ranked) <= F.col("more")).cast("long"))
        .select(*[F.col(c) for c in documents.columns if c not in ("size", "source_size", "target", "copies")], "size", "source_size", "target", "copies")
    )


def mixed_words(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, size, source_size, target, and taken, the words that the mix takes from it."""
    mixed = mix_sources(documents.select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The rows of the mix, each as often as it is used, with the columns of ``documents``."""
    added = ("size", "source_size", "target", "copies")
    whole = fresh_name(documents, "document")
    rows = documents.select(F.struct(*documents.columns).alias(whole), "doc_id", "text", "source")
    mixed = mix_sources(rows).where("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return mixed.drop(*added).select(f"{whole}.*")
