"""Streaming versions of the edit-log, renter and matching jobs.

* ``start_daily_edit_counts``: a stateful streaming aggregation (state: one
  count per day and source table), published in full after every batch.
* ``start_effective_users``: a stateless stream-static join into an
  exactly-once Parquet file sink.
* ``start_change_intervals``: periods depend on every edit of a record, and
  late edits may arrive at any age, so no watermark can bound them.  Each
  batch appends its edits to a log partitioned by a hash bucket of the record
  and recomputes the periods of the buckets it touched, replacing just those
  buckets of the output (dynamic partition overwrite).  Re-running a batch
  after a restart rewrites the same files.
* ``start_match_refresh``: a renter's best rooms depend on no other renter, so
  each batch forms and scores pairs only for the renters it brings, and keeps
  their best rooms.  The rooms' lists are then ranked from the best rooms of
  all renters so far, since a renter joining changes the room caps of others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from roomfit.config import DEFAULT_MATCH_CONFIG, MatchConfig
from roomfit.operators import history as h
from roomfit.operators import matching as m
from roomfit.operators.renters import contactable_status, effective_users
from roomfit.operators.rooms import available_rooms
from roomfit.operators.transit import line_neighbors
from roomfit.functions.dates import roll_stale_date
from roomfit.session import spread_input, stored


def _file_stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_daily_edit_counts(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    output_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Running count of log rows per (day, source table); repeats and late rows count."""
    counts = (
        _file_stream(spark, source_dir, schema, files_per_batch)
        .groupBy("p_day", "table_name")
        .agg(F.count(F.lit(1)).alias("edits"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    return _start(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, available_now)


def start_effective_users(
    spark: SparkSession,
    status_dir: str,
    status_schema: StructType,
    renters: DataFrame,
    output_path: str,
    checkpoint: str,
    cfg: MatchConfig = DEFAULT_MATCH_CONFIG,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Contactable renters, one row per renter record and qualifying status row as it arrives."""
    status = contactable_status(_file_stream(spark, status_dir, status_schema, files_per_batch), cfg)
    fixed = renters.where(F.col("mobile") != F.lit(cfg.blank_mobile))
    joined = status.join(fixed, "mobile", "inner").select(
        *[F.col(c) for c in renters.columns],
        roll_stale_date("latest_date", cfg.run_year).alias("latest_date_edit"),
    )
    writer = joined.writeStream.format("parquet").option("path", output_path).outputMode("append")
    return _start(writer, checkpoint, available_now)


def _bucket(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def start_change_intervals(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    output_path: str,
    edits_path: str,
    checkpoint: str,
    since: str,
    entity: str = "rooms",
    field: str = "private_id",
    buckets: int = 64,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Private-id periods kept equal to the batch job over all rows received so far."""
    stream = _file_stream(spark, source_dir, schema, files_per_batch)

    edits_schema = "id bigint, data_id bigint, p_day date, old string, new string, bucket int"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # A batch of a few large files would otherwise be parsed by a few tasks.
        edits = h.field_edits(spread_input(batch), field, since, entity).withColumn("bucket", _bucket("data_id", buckets))
        batch_path = f"{edits_path}/batch={batch_id}"
        edits.write.mode("overwrite").partitionBy("bucket").parquet(batch_path)
        # At most ``buckets`` distinct values reach the driver.
        written = session.read.schema(edits_schema).parquet(batch_path)
        touched = [r[0] for r in written.select("bucket").distinct().collect()]
        if not touched:
            return
        log = (
            session.read.schema(f"{edits_schema}, batch long")
            .parquet(edits_path)
            .where(F.col("bucket").isin(touched))
            .drop("batch", "bucket")
        )
        periods = h.intervals_by_order(log).withColumn("bucket", _bucket("room_data_id", buckets))
        (
            periods.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(output_path)
        )

    return _start(stream.writeStream.foreachBatch(refresh), checkpoint, available_now)


def start_match_refresh(
    spark: SparkSession,
    renters_dir: str,
    renters_schema: StructType,
    fixed_tables: Callable[[str], DataFrame],
    output_path: str,
    pairs_path: str,
    checkpoint: str,
    cfg: MatchConfig = DEFAULT_MATCH_CONFIG,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Match lists republished after every batch of arriving renter records.

    ``fixed_tables(name)`` returns the fixed inputs: ``stations``,
    ``station_links``, ``room_snapshots`` and ``renter_status``.  Under
    ``pairs_path`` the job keeps the records received and the best rooms of each
    mobile.  A mobile that gets another record is matched anew with all its
    records, and its latest best rooms count.
    """
    stream = _file_stream(spark, renters_dir, renters_schema, files_per_batch)
    rooms = stored(available_rooms(fixed_tables("room_snapshots"), cfg).select(*m.ROOM_FIELDS).distinct(), "available-rooms")
    neighbors = stored(line_neighbors(fixed_tables("stations"), fixed_tables("station_links"), cfg.neighbor_radius), "line-neighbors")
    records_path, best_path = f"{pairs_path}/records", f"{pairs_path}/best_rooms"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{records_path}/batch={batch_id}")
        received = session.read.schema(StructType([*renters_schema.fields, StructField("batch", LongType())])).parquet(records_path)
        received = received.where(F.col("mobile") != F.lit(cfg.blank_mobile))
        arrived = received.where(F.col("batch") == batch_id)
        known = received.where(F.col("batch") < batch_id).join(arrived.select("mobile").distinct(), "mobile", "left_semi")
        records = arrived.unionByName(known).drop("batch")
        users = stored(effective_users(records, fixed_tables("renter_status"), cfg).select(*m.RENTER_FIELDS).distinct(), "arrived-renters")
        best = m.user_top_rooms(m.scored_pairs(rooms, neighbors, users, cfg), cfg.rooms_per_renter)
        best.select("mobile", "room_id", "score").write.mode("overwrite").parquet(f"{best_path}/batch={batch_id}")

        so_far = session.read.schema("mobile string, room_id bigint, score decimal(18,5), batch long").parquet(best_path)
        latest = so_far.withColumn("_latest", F.max("batch").over(Window.partitionBy("mobile"))).where(F.col("batch") == F.col("_latest"))
        lists = m.match_lists(m.room_top_users(latest.drop("batch", "_latest"), cfg.renters_per_room), cfg.run_ts)
        lists.write.mode("overwrite").parquet(output_path)

    return _start(stream.writeStream.foreachBatch(refresh), checkpoint, available_now)
