"""Residential-community feeds: typed, commented tables over delimited text.

A feed lives in two catalog objects:

* ``<name>_text``: an external CSV table of raw field text (every column
  STRING) over a folder.  Fields bind by position, each line is split at every
  comma (no quoting), extra fields are dropped and missing ones are NULL.
* ``<name>``: a view that declares the feed's column types and comments.  A
  field is NULL when empty or not valid for its type, so a later re-declaration
  of a column (``retype_columns``) recovers text the earlier type hid, without
  rewriting any data.

Dropping either object never deletes the files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from roomfit.functions.text import DATE_TEXT, DECIMAL_TEXT, INTEGER_TEXT


@dataclass(frozen=True)
class FeedSpec:
    name: str
    comment: str
    columns: tuple[tuple[str, str, str], ...]  # (name, type, comment)

    @property
    def text_table(self) -> str:
        return f"{self.name}_text"

    def text_schema(self) -> StructType:
        return StructType([StructField(c, StringType(), True) for c, _, _ in self.columns])

    def typed_columns(self) -> list[tuple[str, str]]:
        return [(c, t) for c, t, _ in self.columns]


def _cols(spec: str) -> tuple[tuple[str, str, str], ...]:
    out = []
    for part in spec.split(","):
        name, type_ = part.split()
        out.append((name, type_.upper(), name.replace("_", " ")))
    return tuple(out)


# Declared columns and types of the three feeds, in field order.
FEED_A = FeedSpec(
    "community_feed_a",
    "residential communities, feed A",
    _cols(
        "id bigint, dk_id bigint, url string, bk_id bigint, city string, district string, "
        "business_district string, community_name string, longitude double, latitude double, "
        "sale_price string, saling_num bigint, deal_history bigint, renting_num bigint, bk_score double, "
        "build_years string, use string, transactions_ownership string, build_type string, "
        "property_rights_years string, developer string, heating_mode string, heating_fee string, "
        "water_type string, electricity_type string, parking_num bigint, parking_fee string, gas_fee string, "
        "plot_ratio double, greening_rate double, property_cost string, property_company string, "
        "property_tel string, subway string, trip string, dt date"
    ),
)

FEED_B = FeedSpec(
    "community_feed_b",
    "residential communities, feed B",
    _cols(
        "id bigint, dk_id bigint, name string, city string, district string, block string, longitude double, "
        "latitude double, open_status int, url string, address string, build_years string, ajk_id double, "
        "developer string, greening_rate string, parking_num string, plot_ratio string, property_cost string, "
        "sale_price double, use string, houses_num string, groundArea string, service_manager string, "
        "use_2 string, total_floor double, elevator string, property_rights_years string, "
        "transactions_ownership string, business_district string, dt date"
    ),
)

FEED_C = FeedSpec(
    "community_feed_c",
    "residential communities, feed C",
    _cols(
        "id bigint, dk_id bigint, name string, city string, district string, block string, longitude double, "
        "latitude double, open_status bigint, bd_district string, city_code bigint, district_code bigint, "
        "cityName string, haName string, distName string, salePriceTime string, salePrice bigint, "
        "leasePriceTime string, leasePrice double, wgs84gps double, bd09gps double, propType string, "
        "propertyCost double, buildYear string, landUse string, bldgType string, obLevel string, "
        "obAutomation string, groundArea string, constArea string, dt date"
    ),
)

FEEDS = {"a": FEED_A, "b": FEED_B, "c": FEED_C}

# Reader and writer options of the raw text: one header line per file, split
# at every comma, no quoting, no trimming, empty fields NULL.
TEXT_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": "",
    "escape": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "mode": "PERMISSIVE",
}


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def typed_sql(column: str, type_name: str) -> str:
    """SQL that reads a raw field as the declared type; invalid text gives NULL."""
    c = f"`{column}`"
    t = type_name.lower()
    if t == "string":
        return c
    if t in ("bigint", "int"):
        return f"CASE WHEN {c} RLIKE {_sql_str(INTEGER_TEXT)} THEN TRY_CAST({c} AS {t.upper()}) END"
    if t == "double":
        return f"CASE WHEN {c} RLIKE {_sql_str(DECIMAL_TEXT)} THEN TRY_CAST({c} AS DOUBLE) END"
    if t == "date":
        return f"CASE WHEN {c} RLIKE {_sql_str(DATE_TEXT)} THEN TRY_TO_DATE({c}, 'yyyy-MM-dd') END"
    raise ValueError(f"unsupported feed type {type_name}")


def drop_feed(spark: SparkSession, spec: FeedSpec) -> None:
    """Drop the typed view and the external text table; the files remain."""
    spark.sql(f"DROP VIEW IF EXISTS {spec.name}")
    spark.sql(f"DROP TABLE IF EXISTS {spec.text_table}")


def create_external_table(spark: SparkSession, spec: FeedSpec, location: str) -> None:
    """Declare the raw text table over ``location`` and the typed view over it."""
    cols = ", ".join(f"`{c}` STRING COMMENT {_sql_str(comment)}" for c, _, comment in spec.columns)
    opts = ", ".join(f"{k} {_sql_str(v)}" for k, v in TEXT_OPTIONS.items())
    spark.sql(
        f"CREATE TABLE {spec.text_table} ({cols}) USING csv OPTIONS ({opts}) "
        f"COMMENT {_sql_str(spec.comment + ', raw text')} LOCATION {_sql_str(location)}"
    )
    declare_typed_view(spark, spec, {})


def declare_typed_view(spark: SparkSession, spec: FeedSpec, overrides: dict[str, str]) -> None:
    """(Re-)declare the typed view; ``overrides`` maps columns to new types."""
    names = ", ".join(f"`{c}` COMMENT {_sql_str(comment)}" for c, _, comment in spec.columns)
    exprs = ", ".join(
        f"{typed_sql(c, overrides.get(c, t))} AS `{c}`" for c, t, _ in spec.columns
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {spec.name} ({names}) COMMENT {_sql_str(spec.comment)} "
        f"AS SELECT {exprs} FROM {spec.text_table}"
    )


def load_overwrite(spark: SparkSession, spec: FeedSpec, source_path: str) -> None:
    """Replace the feed's contents with a delimited file (or folder of files).

    The source is read with the table's own text options and written back as
    raw text, so every stored file starts with one header line.  The source
    stays in place.
    """
    src = spark.read.schema(spec.text_schema()).options(**TEXT_OPTIONS).csv(source_path)
    view = f"_load_{spec.name}"
    src.createOrReplaceTempView(view)
    spark.sql(f"INSERT OVERWRITE TABLE {spec.text_table} SELECT * FROM {view}")
    spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(spec.text_table)


def retype_columns(spark: SparkSession, spec: FeedSpec, types: dict[str, str]) -> FeedSpec:
    """Change declared column types without rewriting data; returns the new spec."""
    new_cols = tuple((c, types.get(c, t).upper(), comment) for c, t, comment in spec.columns)
    new_spec = FeedSpec(spec.name, spec.comment, new_cols)
    declare_typed_view(spark, new_spec, {})
    return new_spec


def ingest_feed(
    spark: SparkSession,
    spec: FeedSpec,
    source_path: str,
    location: str,
    retype: dict[str, str] | None = None,
) -> DataFrame:
    """Drop, declare, load, read back and optionally retype one feed."""
    drop_feed(spark, spec)
    create_external_table(spark, spec, location)
    load_overwrite(spark, spec, source_path)
    if retype:
        retype_columns(spark, spec, retype)
    return spark.table(spec.name)
