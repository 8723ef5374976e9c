"""Table-level reads and writes: Parquet tables, daily snapshots, the edit log,
SQL over named frames, and day-partitioned publishing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def day_before(run_date: str, lag_days: int = 1) -> dt.date:
    return dt.date.fromisoformat(run_date[:10]) - dt.timedelta(days=lag_days)


def read_snapshot(snapshots: DataFrame, run_date: str, lag_days: int = 1, day_col: str = "p_day") -> DataFrame:
    """Rows of the snapshot taken ``lag_days`` before ``run_date``.

    The day is a typed literal, so the filter prunes partitions of a
    day-partitioned table and reaches the Parquet reader as a pushed filter.
    A missing day gives an empty frame.
    """
    return snapshots.where(F.col(day_col) == F.lit(day_before(run_date, lag_days)))


def read_change_log(log: DataFrame, since: str, entity: str, day_col: str = "p_day") -> DataFrame:
    """Edit-log rows of one source table from an inclusive cutoff day on."""
    return log.where((F.col(day_col) >= F.lit(dt.date.fromisoformat(since))) & (F.col("table_name") == F.lit(entity)))


def sql_over_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Run SQL over frames bound to names; a name may be rebound by a later call."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)


def overwrite_table(df: DataFrame, table: str) -> None:
    """Replace a managed table's whole contents (creating it if needed)."""
    df.write.mode("overwrite").format("parquet").saveAsTable(table)


def store_by_key(df: DataFrame, table: str, key: str, buckets: int, location: str | None = None) -> None:
    """Replace a table, laid out for joins on ``key``: dealt into ``buckets`` by its hash and sorted inside each.

    Tables with equally many buckets join on their keys, and group by them,
    without moving rows.  One task writes each bucket, so that it is one sorted
    file; choose buckets of some hundred megabytes.
    """
    writer = df.repartition(buckets, key).write.mode("overwrite").format("parquet").bucketBy(buckets, key).sortBy(key)
    (writer.option("path", location) if location else writer).saveAsTable(table)


def _ddl_type(data_type) -> str:
    return data_type.simpleString()


def replace_partition(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    partition_col: str,
    value: dt.date | str,
    location: str | None = None,
) -> None:
    """Make a periodic run repeatable: replace one partition, keep the others.

    The table is created on first use, partitioned by ``partition_col``.  The
    overwrite names the partition statically, so an empty result clears the
    partition instead of leaving the previous rows.
    """
    columns = [f for f in df.schema.fields if f.name != partition_col]
    is_new = not spark.catalog.tableExists(table)
    if is_new:
        cols_ddl = ", ".join(f"`{f.name}` {_ddl_type(f.dataType)}" for f in columns)
        loc = f" LOCATION '{location}'" if location else ""
        spark.sql(
            f"CREATE TABLE {table} ({cols_ddl}, `{partition_col}` DATE) USING parquet "
            f"PARTITIONED BY (`{partition_col}`){loc}"
        )
    view = f"_replace_partition_{abs(hash((table, str(value))))}"
    df.select(*[f.name for f in columns]).createOrReplaceTempView(view)
    day = value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)[:10])
    # Insert by position in the table's own column order.
    table_cols = [c for c in spark.table(table).columns if c != partition_col]
    select_cols = ", ".join(f"`{c}`" for c in table_cols)
    spark.sql(
        f"INSERT OVERWRITE TABLE {table} PARTITION (`{partition_col}` = DATE'{day.isoformat()}') "
        f"SELECT {select_cols} FROM {view}"
    )
    spark.catalog.dropTempView(view)
    if is_new and location:
        # Find the partitions that earlier sessions left there.
        spark.sql(f"MSCK REPAIR TABLE {table}")
