"""Laws the jobs must keep on the small and the odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roomfit.operators.history import field_edits
from roomfit.operators.rooms import room_versions
from roomfit.plans import history, matching, transit
from roomfit.sources.tables import read_change_log, read_table

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_neighbors_are_symmetric_between_named_stations(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = matching.line_neighbors(spark, tables).where("level > 0 AND name IS NOT NULL AND line IS NOT NULL")
    pairs = {(r.line, r.name, r.neighbor, r.level) for r in rows.collect()}
    assert all((line, b, a, lvl) in pairs for line, a, b, lvl in pairs)


@pytest.mark.parametrize("folder", FOLDERS)
def test_lists_honour_caps_and_rules(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    lists = matching.match_lists(spark, tables)
    entries = lists.select("room_id", F.explode(F.split("mobiles", ",")).alias("e")).select(
        "room_id", F.substring_index("e", ":", 1).alias("mobile")
    )
    assert lists.where(F.size(F.split("mobiles", ",")) > 200).count() == 0
    assert entries.groupBy("mobile").count().where("count > 20").count() == 0
    eligible = matching.eligible_pairs(spark, tables).select("room_id", "mobile")
    assert entries.join(eligible, ["room_id", "mobile"], "left_anti").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_one_period_per_opening_edit(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    log = read_table(spark, tables, "room_history")
    edits = field_edits(read_change_log(log, history.SINCE, history.ENTITY), history.FIELD)
    opens = edits.where(F.col("old").isNull()).count()
    assert history.change_intervals(spark, tables).count() == opens
    assert log.count() >= edits.count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_hop_annotation_keeps_every_row(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert transit.annotated_audit(spark, tables).count() == read_table(spark, tables, "hop_audit").count()


def test_results_do_not_depend_on_partitioning(spark, data_root):
    tables = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted((tuple(r) for r in matching.match_lists(spark, tables).collect()), key=repr))
            results.append(sorted((tuple(r) for r in history.change_intervals(spark, tables).collect()), key=repr))
        assert results[0] == results[2] and results[1] == results[3]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_room_versions_restore_every_day(spark, odd_dir):
    snapshots = spark.read.parquet(f"{odd_dir}/room_snapshots.parquet")
    versions = matching.room_versions(spark, odd_dir)
    days = versions.withColumn("p_day", F.explode(F.sequence("valid_from", "valid_to"))).select(*snapshots.columns)
    assert days.exceptAll(snapshots.distinct()).isEmpty() and snapshots.distinct().exceptAll(days).isEmpty()


def test_a_gap_or_a_change_starts_a_new_version(spark):
    """Made-up days: a price that returns after a change, and a day without the room."""
    prices = {1: 10.0, 2: 10.0, 3: 11.0, 4: 10.0, 6: 10.0, 7: None, 8: None, 9: float("nan"), 10: float("nan")}
    rows = [(1, price, f"2024-01-{day:02}") for day, price in prices.items()]
    frame = spark.createDataFrame(rows * 2, "room_id long, price double, p_day string").withColumn("p_day", F.to_date("p_day"))
    found = room_versions(frame).select(F.day("valid_from"), F.day("valid_to")).collect()
    assert sorted(map(tuple, found)) == [(1, 2), (3, 3), (4, 4), (6, 6), (7, 8), (9, 10)]
