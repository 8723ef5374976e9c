"""Room-side operators: the day's vacant rooms, snapshot comparison and quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomfit.config import DEFAULT_MATCH_CONFIG, MatchConfig
from roomfit.functions.text import first_token, is_decimal_text, normalize_label
from roomfit.sources.tables import read_snapshot

ROOM_COLUMNS = (
    "room_id",
    "room_code",
    "suite_id",
    "xiaoqu_id",
    "xiaoqu_name",
    "block_id",
    "block",
    "city_name",
    "room_area",
    "face",
    "has_bathroom",
    "has_balcony",
    "suite_status",
    "bedroom_num",
    "price",
    "has_month_rent",
    "month_price",
    "ready_for_rent_date",
    "sf_remain_days",
    "has_lift",
)


def clean_rooms(snapshot_rows: DataFrame, cfg: MatchConfig = DEFAULT_MATCH_CONFIG) -> DataFrame:
    """Narrow snapshot rows to the matching columns.

    Takes the nearest subway facts (first token of each ``;`` list) and maps
    the rental type to shared or whole.  Exact repeats stay.
    """
    return snapshot_rows.select(
        *ROOM_COLUMNS,
        first_token("subway_lines").alias("subway_line"),
        first_token("subway_name").alias("subway_name"),
        first_token("subway_distance").alias("subway_distance"),
        normalize_label("rent_type", cfg.shared_labels, cfg.shared_label, cfg.whole_label).alias("rent_type"),
    )


def available_rooms(snapshots: DataFrame, cfg: MatchConfig = DEFAULT_MATCH_CONFIG) -> DataFrame:
    """Vacant rooms of the snapshot day before the run, cleaned for matching."""
    return clean_rooms(read_snapshot(snapshots, cfg.run_date, cfg.snapshot_lag_days), cfg)


def one_row_per_room(rooms: DataFrame) -> DataFrame:
    """Reduce repeated snapshot rows (identical per room and day) to one."""
    return rooms.dropDuplicates(["room_id"])


def snapshot_changes(snapshots: DataFrame, old_day: str, new_day: str) -> DataFrame:
    """Rooms added, removed or repriced between two snapshot days."""
    old = (
        snapshots.where(F.col("p_day") == F.lit(dt.date.fromisoformat(old_day)))
        .groupBy("room_id")
        .agg(F.max("price").alias("old_price"))
    )
    new = (
        snapshots.where(F.col("p_day") == F.lit(dt.date.fromisoformat(new_day)))
        .groupBy("room_id")
        .agg(F.max("price").alias("new_price"))
    )
    both = old.join(new, "room_id", "full")
    kind = (
        F.when(F.col("old_price").isNull() & F.col("new_price").isNotNull(), "added")
        .when(F.col("new_price").isNull() & F.col("old_price").isNotNull(), "removed")
        .when(F.col("old_price") != F.col("new_price"), "price_changed")
    )
    return both.select("room_id", kind.alias("change_kind"), "old_price", "new_price").where(
        F.col("change_kind").isNotNull()
    )


def snapshot_quality(snapshots: DataFrame) -> DataFrame:
    """Per snapshot day: rows, rooms, exact repeats and missing or bad values."""
    per_row = snapshots.groupBy(*snapshots.columns).agg(F.count(F.lit(1)).alias("copies"))
    first_distance = first_token("subway_distance")
    daily = per_row.groupBy("p_day").agg(
        F.sum("copies").alias("row_count"),
        F.count_distinct("room_id").alias("rooms"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated"),
        F.sum(F.when(F.col("rent_type").isNull(), F.col("copies")).otherwise(0)).alias("null_rent_type"),
        F.sum(
            F.when((F.col("has_month_rent") == 1) & F.col("month_price").isNull(), F.col("copies")).otherwise(0)
        ).alias("month_price_missing"),
        F.sum(
            F.when(
                F.col("subway_distance").isNotNull() & ~F.coalesce(is_decimal_text(first_distance), F.lit(False)),
                F.col("copies"),
            ).otherwise(0)
        ).alias("bad_distance"),
    )
    return daily.select(
        "p_day",
        *[F.col(c).cast("bigint").alias(c) for c in
          ("row_count", "rooms", "repeated", "null_rent_type", "month_price_missing", "bad_distance")],
    )


def block_price_stats(rooms: DataFrame) -> DataFrame:
    """Exact price statistics per (city, block), one row per room."""
    return (
        one_row_per_room(rooms)
        .groupBy("city_name", "block")
        .agg(
            F.count(F.lit(1)).alias("rooms"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.avg(F.col("price").cast("double")).alias("avg_price"),
        )
    )


def approx_price_quantiles(rooms: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile price per (city, block).

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across partitions, so a block of any size costs one pass.
    """
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (
        one_row_per_room(rooms)
        .groupBy("city_name", "block")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "city_name",
            "block",
            "n",
            F.col("q")[0].cast("decimal(12,2)").alias("p50"),
            F.col("q")[1].cast("decimal(12,2)").alias("p90"),
        )
    )


def room_versions(snapshots: DataFrame) -> DataFrame:
    """Daily snapshots as one row per unchanged period of a room, with its first and last day.

    A period is a run of consecutive days on which the room is listed and all
    columns stay equal.  Days of equal rows are numbered; where they follow each
    other, day and number grow alike, so their difference names the run.  All
    steps work on rows that are dealt by room once.
    """
    values = [c for c in snapshots.columns if c != "p_day"]
    days = snapshots.repartition("room_id").distinct()
    number = F.row_number().over(Window.partitionBy(*values).orderBy("p_day"))
    runs = days.withColumn("_run", F.date_sub("p_day", number))
    return runs.groupBy(*values, "_run").agg(F.min("p_day").alias("valid_from"), F.max("p_day").alias("valid_to")).drop("_run")
