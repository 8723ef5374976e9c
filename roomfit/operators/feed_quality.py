"""Quality profiles of the raw community feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomfit.functions.text import fits_type
from roomfit.sources.feeds import FeedSpec


def _long_form(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (column, value) cell."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in columns]))
    return df.select(cells.alias("cell")).select("cell.column_name", "cell.value")


def null_profile(df: DataFrame, feed: str) -> DataFrame:
    """Per column: rows, NULLs, empty strings and distinct other values.

    Cells are first counted per (column, value) with a map-side partial
    aggregate, so a value repeated in most rows is reduced before the shuffle.
    """
    per_value = _long_form(df, df.columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # A feed without rows has columns too.
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    totals = per_value.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("value") == "", F.col("n")).otherwise(0)).alias("empties"),
        F.count(F.when(F.col("value").isNotNull() & (F.col("value") != ""), F.lit(1))).alias("distinct_values"),
    )
    return names.join(totals, "column_name", "left").select(
        F.lit(feed).alias("feed"),
        "column_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "nulls", "empties", "distinct_values")],
    )


def type_violations(df: DataFrame, spec: FeedSpec, feed: str, overrides: dict[str, str] | None = None) -> DataFrame:
    """Per typed column: values that are present, non-empty and invalid for the type."""
    overrides = overrides or {}
    typed = [(c, overrides.get(c, t)) for c, t in spec.typed_columns() if overrides.get(c, t).lower() != "string"]
    aggs = [
        F.sum(
            F.when(F.col(f"`{c}`").isNotNull() & (F.col(f"`{c}`") != "") & ~fits_type(F.col(f"`{c}`"), t), 1).otherwise(0)
        ).alias(c)
        for c, t in typed
    ]
    totals = df.agg(*aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("bigint").alias("bad")) for c, _ in typed])
    )
    return totals.select(stacked.alias("r")).select(F.lit(feed).alias("feed"), "r.column_name", "r.bad")
