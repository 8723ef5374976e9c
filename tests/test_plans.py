"""Plan checks: pushed filters, map-side group limits, and no Python or Cartesian steps."""

from __future__ import annotations

from roomfit.operators.history import field_edits
from roomfit.plans import history, matching
from roomfit.sources.tables import read_change_log, read_table


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().toString()


def test_matching_plan_stays_in_the_jvm_without_cartesian_products(spark, sf001):
    plan = _plan(matching.match_lists(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_caps_use_group_limits(spark, sf001):
    plan = _plan(matching.room_top_users(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2


def test_snapshot_day_reaches_the_scan(spark, sf001):
    plan = _plan(matching.available_rooms(spark, sf001))
    assert "PushedFilters: [IsNotNull(p_day), EqualTo(p_day,2024-01-31)]" in plan


def test_log_cutoff_and_source_table_reach_the_scan(spark, sf001):
    log = read_table(spark, sf001, "room_history")
    plan = _plan(field_edits(read_change_log(log, history.SINCE, history.ENTITY), history.FIELD))
    assert "GreaterThanOrEqual(p_day,2023-12-15)" in plan and "EqualTo(table_name,rooms)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(matching.match_candidates(spark, sf001))
    renters_scan = [line for line in plan.splitlines() if "renters.parquet" in line and "ReadSchema" in line]
    assert renters_scan and all("app_click_rooms" not in line for line in renters_scan)


def test_candidate_join_reuses_its_salted_partitioning(spark, sf001):
    df = matching.match_candidates(spark, sf001)
    physical = df._jdf.queryExecution().executedPlan().toString()
    assert physical.count("REPARTITION_BY_NUM") == 2
    join_line = [line for line in physical.splitlines() if "SortMergeJoin" in line and "_lsalt" in line]
    assert join_line, "the candidate join keys include the salt"


def test_reports_on_scored_pairs_join_candidates_once(spark, sf001):
    for report in (matching.candidate_counts_per_room, matching.unmatched_rooms, matching.unmatched_users):
        # The scored pairs are written before the report reads them, so no candidate join is left in its own plan.
        assert "_lsalt" not in report(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()


def test_rule_counts_form_only_pairs_on_eligible_keys(spark, sf001):
    plan = matching.rule_rejection_counts(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    salted = [line for line in plan.splitlines() if "Join Inner" in line and "_lsalt" in line]
    assert len(salted) == 1 and "r_bucket" in salted[0]


def test_renters_stored_by_mobile_join_without_a_shuffle(spark, sf001):
    tables = ("renters_by_mobile_test", "renter_status_by_mobile_test")
    matching.store_renters(spark, sf001, tables, buckets=4)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # The test's tables are small enough for a broadcast, which needs no shuffle either way.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        stored, plain = matching.stored_effective_users(spark, tables), matching.effective_users(spark, sf001)
        assert "Exchange" not in stored._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" in plain._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(str, stored.collect())) == sorted(map(str, plain.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
