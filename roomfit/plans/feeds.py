"""Quality and merging jobs over the three raw community feeds.

Each function takes ``(spark, tables_dir)`` and reads ``community_feed_a``,
``community_feed_b`` and ``community_feed_c`` (raw text, every column STRING).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomfit.functions.text import parse_typed
from roomfit.operators.feed_quality import null_profile, type_violations
from roomfit.operators.merging import newest_values
from roomfit.sources.feeds import FEEDS
from roomfit.sources.tables import read_table

# Coordinates of feed C are judged as numbers even though they are later kept as text.
QUALITY_TYPES = {"c": {"wgs84gps": "double", "bd09gps": "double"}}


def feed_type_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values per typed feed column that do not fit the declared type."""
    parts = [
        type_violations(read_table(spark, tables_dir, spec.name), spec, key, QUALITY_TYPES.get(key))
        for key, spec in FEEDS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def feed_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, empty and distinct values of every feed column."""
    parts = [null_profile(read_table(spark, tables_dir, spec.name), key) for key, spec in FEEDS.items()]
    return reduce(DataFrame.unionByName, parts)


# Where each feed has the columns of the merged communities.
MASTER_TEXTS = {
    "a": {"name": "community_name", "city": "city", "district": "district"},
    "b": {"name": "name", "city": "city", "district": "district"},
    "c": {"name": "name", "city": "city", "district": "district"},
}
MASTER_AMOUNTS = {"a": {"sale_price_a": "sale_price"}, "b": {"sale_price_b": "sale_price"}, "c": {"sale_price_c": "salePrice", "lease_price": "leasePrice"}}


def community_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per community over all three feeds: its place, sale prices and rent.

    Communities are told apart by ``dk_id`` as a number.  Each column has the
    newest value that any row of the community has; prices that are words, units
    or ranges don't count.
    """

    def present(column: str) -> Column:
        return F.when(F.col(column) != "", F.col(column))

    sources = []
    for key, texts in MASTER_TEXTS.items():
        columns = {name: present(column) for name, column in texts.items()}
        columns |= {name: parse_typed(column, "double") for name, column in MASTER_AMOUNTS[key].items()}
        sources.append((read_table(spark, tables_dir, FEEDS[key].name), parse_typed("dk_id", "bigint"), parse_typed("dt", "date"), columns))
    return newest_values(sources, "dk_id", "feeds")
