"""Ordered computations within groups that stay parallel when a group is hot.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task.  When
one key may hold a large share of all rows (one record of the edit log holds
a tenth of it), these helpers split each group into ordered buckets:

* the per-row work runs in windows partitioned by ``(key, bucket)``, whose
  size is bounded by the bucket definition;
* the cross-bucket part runs on a per-bucket summary (one row per key and
  bucket), whose size per key is bounded by the number of buckets.

Buckets must be coarse prefixes of the order: ordering rows by
``(*buckets, *order)`` must equal the intended order.  Group keys may be NULL
(NULL forms its own group); joins on them are null-safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str], suffix: str) -> Column:
    """Equality of the columns, NULL equal to NULL; plain for columns without NULL, whose rows may then stay where they are."""
    cond, has_null = None, {f.name: f.nullable for f in [*left.schema, *right.schema]}
    for c in cols:
        a, b = left[c], right[f"{c}{suffix}"]
        e = a.eqNullSafe(b) if has_null[c] or has_null[f"{c}{suffix}"] else a == b
        cond = e if cond is None else cond & e
    return cond


def _renamed(df: DataFrame, cols: Sequence[str], suffix: str) -> DataFrame:
    for c in cols:
        df = df.withColumnRenamed(c, f"{c}{suffix}")
    return df


def rank_in_group(
    df: DataFrame,
    keys: Sequence[str],
    buckets: Sequence[str],
    order: Sequence[str],
    out: str,
) -> DataFrame:
    """1-based position of each row within ``keys`` in ``(*buckets, *order)`` order.

    position = rows of the group in earlier buckets + row number inside the bucket.
    """
    local = df.withColumn(
        "_local_rank", F.row_number().over(Window.partitionBy(*keys, *buckets).orderBy(*order))
    )
    # Derived from the windowed rows, which are already partitioned by (keys, buckets):
    # the input is scanned and shuffled once.
    counts = local.groupBy(*keys, *buckets).agg(F.max("_local_rank").alias("_bucket_rows"))
    earlier = Window.partitionBy(*keys).orderBy(*buckets).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys, *buckets, F.coalesce(F.sum("_bucket_rows").over(earlier), F.lit(0)).alias("_rows_before")
    )
    sfx = "_o"
    cols = [*keys, *buckets]
    offsets = _renamed(offsets, cols, sfx)
    joined = local.join(offsets, _null_safe_on(local, offsets, cols, sfx), "inner")
    return joined.withColumn(out, (F.col("_rows_before") + F.col("_local_rank")).cast("long")).drop(
        "_local_rank", "_rows_before", *[f"{c}{sfx}" for c in cols]
    )


def next_in_group(
    df: DataFrame,
    keys: Sequence[str],
    buckets: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    prefix: str = "next_",
) -> DataFrame:
    """Attach the ``carry`` columns of the following row within ``keys``.

    The following row is looked up inside the bucket; for the last row of a
    bucket it is the first row of the next non-empty bucket of the group.
    Columns ``<prefix><name>`` are NULL for the last row of a group.
    """
    w_local = Window.partitionBy(*keys, *buckets).orderBy(*order)
    local = df.withColumn("_has_next", F.lead(F.lit(True)).over(w_local)).withColumn(
        "_is_first", F.lag(F.lit(True)).over(w_local).isNull()
    )
    for c in carry:
        local = local.withColumn(f"{prefix}{c}", F.lead(c).over(w_local))

    firsts = local.where("_is_first").select(
        *keys, *buckets, F.struct(*[F.col(c).alias(f"_c_{c}") for c in carry]).alias("_first")
    )
    w_bucket = Window.partitionBy(*keys).orderBy(*buckets)
    following = firsts.select(*keys, *buckets, F.lead("_first").over(w_bucket).alias("_next_first"))
    sfx = "_f"
    cols = [*keys, *buckets]
    following = _renamed(following, cols, sfx)
    joined = local.join(following, _null_safe_on(local, following, cols, sfx), "inner")
    for c in carry:
        joined = joined.withColumn(
            f"{prefix}{c}",
            F.when(F.col("_has_next"), F.col(f"{prefix}{c}")).otherwise(F.col(f"_next_first._c_{c}")),
        )
    return joined.drop("_has_next", "_is_first", "_next_first", *[f"{c}{sfx}" for c in cols])


def max_before_in_group(
    df: DataFrame,
    keys: Sequence[str],
    buckets: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
) -> DataFrame:
    """Largest ``value`` among the rows that precede each row within ``keys``."""
    w_local = Window.partitionBy(*keys, *buckets).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_local_max", F.max(value).over(w_local))
    per_bucket = local.groupBy(*keys, *buckets).agg(F.max(value).alias("_bucket_max"))
    earlier = Window.partitionBy(*keys).orderBy(*buckets).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select(*keys, *buckets, F.max("_bucket_max").over(earlier).alias("_earlier_max"))
    sfx = "_p"
    cols = [*keys, *buckets]
    prior = _renamed(prior, cols, sfx)
    joined = local.join(prior, _null_safe_on(local, prior, cols, sfx), "inner")
    return joined.withColumn(out, F.greatest("_local_max", "_earlier_max")).drop(
        "_local_max", "_earlier_max", *[f"{c}{sfx}" for c in cols]
    )


def id_chunk(c: str, span: int) -> Column:
    """Bucket of a growing integer id: consecutive ranges of ``span`` ids."""
    return F.floor(F.col(c) / F.lit(span)).cast("long")
