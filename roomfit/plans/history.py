"""Jobs over the room edit log (``room_history``).

Each function takes ``(spark, tables_dir)`` and reads ``room_history`` as Parquet.
The interval jobs read only log partitions from ``SINCE`` on and only edits of
the ``rooms`` table; they parse the diffs once into a checkpoint in the shared
work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomfit.operators import history as h
from roomfit.session import checkpointed, scratch_path, spread_input
from roomfit.sources.tables import read_change_log, read_table

SINCE = "2023-12-15"
ENTITY = "rooms"
FIELD = "private_id"
AS_OF = "2024-01-31"


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "room_history")


def _edits(spark: SparkSession, tables_dir: str, field: str = FIELD, since: str | None = SINCE) -> DataFrame:
    """The field's edits, parsed once and checkpointed as narrow rows.

    The period builders read their input in several branches (rows and
    per-bucket summaries); the checkpoint keeps them from parsing the JSON
    diffs twice and cuts the lineage back to the log scan.
    """
    log = read_table(spark, tables_dir, "room_history")
    rows = read_change_log(log, since, ENTITY) if since else log.where(F.col("table_name") == F.lit(ENTITY))
    return checkpointed(h.field_edits(spread_input(rows), field), spark)


def change_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods each room held each private id, pairing edits by their order."""
    return h.intervals_by_order(_edits(spark, tables_dir))


def change_intervals_adjacent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods where a hand-over closes one private id and opens the next."""
    return h.intervals_by_adjacency(_edits(spark, tables_dir))


def private_id_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Private ids each room held on the as-of day."""
    return h.held_on(change_intervals(spark, tables_dir), AS_OF)


def interval_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per room: periods, open periods, closed days and distinct private ids."""
    return h.interval_summary(change_intervals(spark, tables_dir))


def change_log_field_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily edits per changed field across the whole log."""
    return h.field_counts(spread_input(_log(spark, tables_dir).select("p_day", "diff")))


QUARANTINE_TABLE = "room_history_quarantine"


def change_log_quarantine(spark: SparkSession, tables_dir: str, table: str = QUARANTINE_TABLE) -> DataFrame:
    """Write unreadable log rows to their own table and return its contents."""
    bad = h.quarantine_rows(_log(spark, tables_dir))
    bad.write.mode("overwrite").format("parquet").option("path", scratch_path(spark, table)).saveAsTable(table)
    return spark.table(table)


def change_log_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per log id."""
    return h.dedupe_log(_log(spark, tables_dir))


def price_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Room price edits as old and new amounts."""
    return h.price_change_events(_log(spark, tables_dir), ENTITY)


def late_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows that arrived after a later-dated edit of the same record."""
    return h.late_rows(_log(spark, tables_dir))


def status_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods each room held each status, over the whole log; a room has one status at a time."""
    return h.value_periods(_edits(spark, tables_dir, "status", None), "status")


def price_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods during which each room was listed at each price (as the log's text), over the whole log."""
    return h.value_periods(_edits(spark, tables_dir, "price", None), "price")
