"""Copies in the edit log are found among few rows at a time."""

from __future__ import annotations

import datetime as dt

from roomfit.operators import history as h
from roomfit.session import TASKS_PER_SPLIT

LOG_SCHEMA = "id bigint, data_id bigint, table_name string, diff string, p_day date"


def test_each_task_dedupes_a_share_of_an_input_split(spark):
    rows = [(i, i % 7, "rooms", f'{{"price":{{"old":{i},"new":null}}}}', dt.date(2024, 1, 1 + i % 20)) for i in range(200)]
    log = spark.createDataFrame(rows + rows[:30], LOG_SCHEMA).coalesce(2)
    once = h.dedupe_log(log)
    assert once.rdd.getNumPartitions() == 2 * TASKS_PER_SPLIT
    assert sorted(map(tuple, once.collect())) == rows


def test_late_rows_are_sought_after_dealing_the_log_by_id(spark):
    rows = [(1, 7, "rooms", None, dt.date(2024, 1, 5)), (2, 7, "rooms", None, dt.date(2024, 1, 3))]
    late = h.late_rows(spark.createDataFrame(rows + rows, LOG_SCHEMA).coalesce(2))
    assert "hashpartitioning(id#" in (plan := late._jdf.queryExecution().executedPlan().toString())
    assert f", {2 * TASKS_PER_SPLIT}), REPARTITION_BY_NUM" in plan
    assert [tuple(r) for r in late.collect()] == [(2, 7, rows[1][4], rows[0][4])]


def test_late_rows_are_compared_in_more_tasks_the_more_splits_the_log_has(spark):
    early, late = dt.date(2024, 1, 3), dt.date(2024, 1, 5)
    rows = [(1, 0, "rooms", None, late), (2, None, "rooms", None, early), (3, 0, "rooms", None, early)]
    rows += [(4, None, "rooms", None, late), (5000, None, "rooms", None, early)]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = h.late_rows(spark.createDataFrame(rows + rows, LOG_SCHEMA).coalesce(3), id_span=1000)
        assert found.rdd.getNumPartitions() == 3 * TASKS_PER_SPLIT
        assert sorted(map(tuple, found.collect())) == [(3, 0, early, late), (5000, None, early, late)]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
