"""Streaming jobs: restart on the same checkpoint, late rows, exactly-once results."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from roomfit.config import DEFAULT_MATCH_CONFIG
from roomfit.operators import history as h
from roomfit.operators import matching as m
from roomfit.operators.renters import effective_users
from roomfit.operators.rooms import available_rooms
from roomfit.operators.transit import line_neighbors
from roomfit.sources.tables import read_table
from roomfit.streaming import jobs

LOG_SCHEMA = "id bigint, data_id bigint, table_name string, diff string, p_day date"


def _diff(old, new):
    fmt = lambda v: "null" if v is None else f'"{v}"'
    return '{"private_id":{"old":%s,"new":%s}}' % (fmt(old), fmt(new))


def _log_rows():
    day = lambda d: dt.date(2024, 1, d)
    return [
        (1, 7, "rooms", _diff(None, "A"), day(2)),
        (2, 7, "rooms", _diff("A", None), day(4)),
        (3, 8, "rooms", _diff(None, "B"), day(3)),
        (4, 8, "suites", _diff(None, "C"), day(3)),
        (5, 7, "rooms", _diff(None, "A"), day(6)),
        # A late row: logged after id 5 but dated earlier; it arrives in the second phase.
        (6, 7, "rooms", _diff("A", None), day(5)),
        (7, 8, "Rooms", "{bad", day(3)),
        (7, 8, "Rooms", "{bad", day(3)),
    ]


def _run_two_phases(spark, rows, start):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = spark.createDataFrame([], LOG_SCHEMA).schema
    for part in (rows[:4], rows[4:]):
        spark.createDataFrame(part, LOG_SCHEMA).repartition(2).write.mode("append").parquet(source)
        query = start(source, schema)
        query.awaitTermination(600)
        assert query.exception() is None
    return schema


def test_daily_edit_counts_restart_without_double_counting(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    rows = _log_rows()
    _run_two_phases(
        spark, rows, lambda src, schema: jobs.start_daily_edit_counts(spark, src, schema, out, ckpt, files_per_batch=1)
    )
    got = sorted((r.p_day.day, r.table_name, r.edits) for r in spark.read.parquet(out).collect())
    expected = {}
    for _, _, table, _, day in rows:
        expected[(day.day, table)] = expected.get((day.day, table), 0) + 1
    assert got == sorted((d, t, n) for (d, t), n in expected.items())


def test_streaming_periods_equal_batch_periods_with_late_rows(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out, edits, ckpt = (os.path.join(work, n) for n in ("out", "edits", "ckpt"))
    rows = _log_rows()
    _run_two_phases(
        spark,
        rows,
        lambda src, schema: jobs.start_change_intervals(
            spark, src, schema, out, edits, ckpt, "2024-01-01", buckets=4, files_per_batch=1
        ),
    )
    streamed = spark.read.parquet(out).drop("bucket")
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    batch = h.intervals_by_order(h.field_edits(log, "private_id", "2024-01-01", "rooms"))
    key = lambda r: (r.room_data_id, r.private_id, r.start_date, r.end_date or dt.date.min)
    assert sorted(streamed.collect(), key=key) == sorted(batch.collect(), key=key)
    assert streamed.where(F.col("private_id") == "A").count() == 2


def test_periods_of_ordinary_records_shuffle_the_edits_once(spark):
    day = lambda d: dt.date(2024, 1, d)
    edits = [(i, i % 3, day(1 + i * 7 % 28), *((None, "A") if i % 5 < 3 else ("A", None))) for i in range(60)]
    log = spark.createDataFrame(edits, "id bigint, data_id bigint, p_day date, old string, new string")
    whole, bucketed = h.intervals_by_order(log), h.intervals_by_order(log, id_span=8)
    assert whole._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(whole.collect(), key=str) == sorted(bucketed.collect(), key=str)


def test_match_refresh_keeps_best_rooms_and_rematches_a_mobile_with_a_new_record(spark, sf001):
    cfg, fixed = DEFAULT_MATCH_CONFIG, lambda name: read_table(spark, sf001, name)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, out, kept, ckpt = (os.path.join(work, n) for n in ("in", "out", "kept", "ckpt"))
    first = fixed("renters")
    # Made up for the test: every second renter comes back with another budget and a smaller id.
    second = first.where("id % 2 = 0").withColumns({"id": -F.col("id"), "price": (F.col("price") + 150).cast("decimal(12,2)")})
    for part in (first, second):
        part.coalesce(1).write.mode("append").parquet(source)
        query = jobs.start_match_refresh(spark, source, first.schema, fixed, out, kept, ckpt)
        query.awaitTermination(600)
        assert query.exception() is None
    users = effective_users(first.unionByName(second), fixed("renter_status"), cfg)
    rooms = available_rooms(fixed("room_snapshots"), cfg)
    pairs = m.scored_pairs(rooms, line_neighbors(fixed("stations"), fixed("station_links"), cfg.neighbor_radius), users, cfg)
    lists = m.match_lists(m.room_top_users(m.user_top_rooms(pairs, cfg.rooms_per_renter), cfg.renters_per_room), cfg.run_ts)
    expected = sorted(map(tuple, lists.collect()))
    assert expected and sorted(map(tuple, spark.read.parquet(out).collect())) == expected
    best = spark.read.parquet(f"{kept}/best_rooms").groupBy("batch", "mobile").count()
    assert best.agg(F.max("count")).first()[0] <= cfg.rooms_per_renter
