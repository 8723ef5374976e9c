"""Merge records of several sources into one record per key, column by column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_values(sources: Sequence[tuple[DataFrame, Column, Column, Mapping[str, Column]]], key: str, found_in: str) -> DataFrame:
    """For each key, every column's newest value over all sources, in one aggregation.

    A source is (rows, key, day, columns): where its key and its day are, and
    what it has for the merged columns, NULL where a row has no value.  Sources
    may have different columns.  Each column takes the value of the latest day;
    rows without a day come last.  Ties go to the source named first, then to
    the smallest value.  ``found_in`` counts the sources that have the key.
    Rows without a key are left out, and repeated rows change nothing.

    Only the best value of each column is kept while rows are combined, before
    the shuffle too, so a key with very many rows is no burden for one task.
    """
    names = list(dict.fromkeys(name for *_, columns in sources for name in columns))
    parts = []
    for place, (rows, key_column, day, columns) in enumerate(sources):
        age = F.coalesce(-F.unix_date(day), F.lit(2**31 - 1))
        aged = {name: F.when(value.isNotNull(), F.struct(age.alias("age"), F.lit(place).alias("source"), value.alias("value"))) for name, value in columns.items()}
        parts.append(rows.select(key_column.alias(key), F.lit(1 << place).alias(found_in), *[c.alias(n) for n, c in aged.items()]))
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where(F.col(key).isNotNull())
    best = merged.groupBy(key).agg(F.bit_count(F.bit_or(found_in)).cast("int").alias(found_in), *[F.min(n).alias(n) for n in names])
    return best.select(key, found_in, *[F.col(f"{n}.value").alias(n) for n in names])
