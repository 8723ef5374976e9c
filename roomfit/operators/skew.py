"""A many-to-many equi-join that splits hot keys across tasks.

For an exploding join the work of a key is (left rows) x (right rows), which
the size of the inputs does not show: adaptive execution would size (and
merge) the join partitions by input bytes, and a hot key would still land in
one task.  ``spread_join`` therefore:

1. counts both sides per key (map-side partial aggregates); one small job
   over those counts gives the join's total pair count and its hot keys,
2. gives every key whose pair count exceeds ``pairs_per_task`` a number of
   parts; the table of those keys is broadcast only when it has at most
   ``max_broadcast_keys`` rows (otherwise it is joined by shuffle),
3. salts left rows of a hot key by a hash of ``salt_col`` into its parts and
   copies the matching right rows once per part,
4. hash-partitions both sides on (keys, salt) into
   ``max(min_partitions, total pairs / pairs_per_task)`` partitions, which the
   join reuses without another exchange.

The result equals the plain inner join: each left row meets every right row
of its key exactly once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


SALT = "_salt"
LEFT_PARTS = "_left_parts"
RIGHT_PARTS = "_right_parts"


def _key_cols(prefix: str, n: int) -> list[str]:
    return [f"{prefix}{i}" for i in range(n)]


def key_pair_counts(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    pairs_per_task: int,
) -> DataFrame:
    """Per join key: its pair count, and into how many parts each side is cut so that two parts make few enough pairs."""
    k = _key_cols("_k", len(left_keys))
    lc = left.groupBy(*[F.col(c).alias(a) for c, a in zip(left_keys, k)]).agg(F.count(F.lit(1)).alias("_nl"))
    rc = right.groupBy(*[F.col(c).alias(a) for c, a in zip(right_keys, k)]).agg(F.count(F.lit(1)).alias("_nr"))
    pairs = F.col("_nl") * F.col("_nr")
    side = math.sqrt(pairs_per_task)

    def parts(own: str, other: str) -> Column:
        """A side with few rows stays whole, and the other one is cut for both."""
        alone = F.when(F.col(other) < side, F.ceil(pairs / F.lit(pairs_per_task)))
        return F.when(F.col(own) < side, F.lit(1)).otherwise(F.coalesce(alone, F.ceil(F.col(own) / F.lit(side)))).cast("int")

    return lc.join(rc, k).select(*k, pairs.alias("_pairs"), parts("_nl", "_nr").alias(LEFT_PARTS), parts("_nr", "_nl").alias(RIGHT_PARTS))


def hot_key_parts(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    pairs_per_task: int,
) -> DataFrame:
    """Keys whose pair count exceeds ``pairs_per_task``, with their number of parts."""
    counts = key_pair_counts(left, right, left_keys, right_keys, pairs_per_task)
    return counts.where(F.col("_pairs") > pairs_per_task).drop("_pairs")


def spread_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    salt_col: str,
    min_partitions: int,
    pairs_per_task: int = 2_000_000,
    extra: Column | None = None,
    max_broadcast_keys: int = 200_000,
) -> DataFrame:
    """Inner join on ``left_keys == right_keys`` (plus ``extra``) with hot keys split."""
    k = _key_cols("_k", len(left_keys))
    counts = key_pair_counts(left, right, left_keys, right_keys, pairs_per_task)
    # One small job over the per-key counts sizes the join before it runs.
    total_pairs, hot_keys = counts.agg(
        F.sum("_pairs"), F.count(F.when(F.col("_pairs") > pairs_per_task, F.lit(1)))
    ).first()
    partitions = max(min_partitions, math.ceil((total_pairs or 0) / pairs_per_task))
    hot = counts.where(F.col("_pairs") > pairs_per_task).drop("_pairs")
    if hot_keys <= max_broadcast_keys:
        hot = F.broadcast(hot)
    lh = hot.select(*[F.col(a).alias(f"_l{a}") for a in k], F.col(LEFT_PARTS).alias("_lparts"), F.col(RIGHT_PARTS).alias("_lcopies"))
    rh = hot.select(*[F.col(a).alias(f"_r{a}") for a in k], F.col(RIGHT_PARTS).alias("_rparts"), F.col(LEFT_PARTS).alias("_rcopies"))

    on_l = None
    for c, a in zip(left_keys, k):
        e = F.col(c) == F.col(f"_l{a}")
        on_l = e if on_l is None else on_l & e
    # Part i of the left side meets part j of the right side under the salt i * (right parts) + j.
    part = F.pmod(F.xxhash64(F.col(salt_col)), F.col("_lparts")) * F.col("_lcopies")
    salts = F.transform(F.sequence(F.lit(0), F.col("_lcopies") - 1), lambda j: (part + j).cast("int"))
    salted_left = left.join(lh, on_l, "left").withColumn(
        SALT, F.explode(F.when(F.col("_lparts").isNull(), F.array(F.lit(0))).otherwise(salts))
    ).drop(*[f"_l{a}" for a in k], "_lparts", "_lcopies")

    on_r = None
    for c, a in zip(right_keys, k):
        e = F.col(c) == F.col(f"_r{a}")
        on_r = e if on_r is None else on_r & e
    part = F.pmod(F.xxhash64(*[right[c] for c in right.columns]), F.col("_rparts"))
    salts = F.transform(F.sequence(F.lit(0), F.col("_rcopies") - 1), lambda i: (i * F.col("_rparts") + part).cast("int"))
    salted_right = right.join(rh, on_r, "left").withColumn(
        SALT, F.explode(F.when(F.col("_rparts").isNull(), F.array(F.lit(0))).otherwise(salts))
    ).drop(*[f"_r{a}" for a in k], "_rparts", "_rcopies")

    lp = salted_left.repartition(partitions, *left_keys, SALT).withColumnRenamed(SALT, "_lsalt")
    rp = salted_right.repartition(partitions, *right_keys, SALT).withColumnRenamed(SALT, "_rsalt")
    cond = None
    for lk, rk in zip(left_keys, right_keys):
        e = lp[lk] == rp[rk]
        cond = e if cond is None else cond & e
    cond = cond & (lp["_lsalt"] == rp["_rsalt"])
    if extra is not None:
        cond = cond & extra
    return lp.join(rp, cond, "inner").drop("_lsalt", "_rsalt")
