"""Merging sources column by column, on rows made up for these tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from roomfit.operators.merging import newest_values


def test_each_column_takes_its_newest_value(spark):
    one = [(1, "2024-01-01", "old", 5), (1, "2024-03-01", None, 7), (1, None, "undated", 9), (2, None, "only", None), (None, "2024-01-01", "no key", 1)]
    two = [(1, "2024-02-01", "newer", "x"), (1, "2024-02-01", "also newer", "y"), (3, "2024-02-01", None, None)]
    first = spark.createDataFrame(one * 2, "id long, day string, name string, size int")
    second = spark.createDataFrame(two, "id long, day string, title string, note string")
    day = F.to_date("day")
    merged = newest_values([(first, F.col("id"), day, {"name": F.col("name"), "size": F.col("size")}), (second, F.col("id"), day, {"name": F.col("title"), "note": F.col("note")})], "id", "sources")
    assert {tuple(r) for r in merged.collect()} == {(1, 2, "also newer", 7, "x"), (2, 1, "only", None, None), (3, 1, None, None, None)}
    assert merged.columns == ["id", "sources", "name", "size", "note"]


def test_ties_go_to_the_first_source(spark):
    frames = [spark.createDataFrame([(1, name)], "id long, name string") for name in ("z", "a")]
    merged = newest_values([(f, F.col("id"), F.lit("2024-01-01").cast("date"), {"name": F.col("name")}) for f in frames], "id", "sources")
    assert [r.name for r in merged.collect()] == ["z"]
