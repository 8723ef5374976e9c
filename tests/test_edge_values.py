"""Values at the edges of the text, JSON and CSV rules."""

from __future__ import annotations

import csv
import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from roomfit.config import DEFAULT_MATCH_CONFIG
from roomfit.functions.scores import near_points
from roomfit.functions.text import is_date_text, is_decimal_text, is_integer_text, is_json_object
from roomfit.operators.feed_quality import null_profile
from roomfit.operators.history import field_counts, field_edits, quarantine_rows, value_periods
from roomfit.plans.matching import run_matching_day
from roomfit.sources.csv_files import read_csv_strings, write_csv_null_token, write_single_csv

# Deliberately corrupted edit-log text, made up for these tests.
BROKEN = ['{"price": {"old": "1", "new": "2"}} xx', "{'price': {'old': '1', 'new': '2'}}", '{"price": {"old": "1", "new"', "[1]", "3", "", '{"a":1},{"b":2}']
SOUND = ['{"price": {"old": "1", "new": "2"}}', ' {"price": null} ', "{}"]


def _log(spark, diffs):
    day = dt.date(2024, 1, 1)
    return spark.createDataFrame([(i, 1, day, "rooms", d) for i, d in enumerate(diffs)], "id long, data_id long, p_day date, table_name string, diff string")


def test_only_whole_json_objects_are_diffs(spark):
    rows = _log(spark, BROKEN + SOUND).select("diff", is_json_object("diff").alias("ok")).collect()
    assert {r.diff for r in rows if r.ok} == set(SOUND)


def test_broken_diffs_are_quarantined_and_skipped(spark):
    log = _log(spark, BROKEN + SOUND[:1])
    assert quarantine_rows(log).count() == len(BROKEN)
    assert [r.id for r in field_edits(log, "price").collect()] == [len(BROKEN)]
    assert {r.field: r.edits for r in field_counts(log).collect()} == {None: len(BROKEN), "price": 1}


def test_numbers_and_days_end_with_the_text(spark):
    rows = spark.createDataFrame([("12\n",), ("2024-01-01\n",), ("12",)], "v string")
    found = rows.select(is_integer_text("v"), is_decimal_text("v"), is_date_text("v")).collect()
    assert [any(r) for r in found] == [False, False, True]


def test_distance_with_a_type_letter_is_no_number(spark):
    rows = spark.createDataFrame([("800d", "yes"), ("800", "yes")], "r_subway_distance string, u_near_subway string")
    near, far, _ = DEFAULT_MATCH_CONFIG.near_points
    assert [r[0] for r in rows.select(near_points(DEFAULT_MATCH_CONFIG)).collect()] == [far, near]


@pytest.mark.parametrize("write", [write_single_csv, write_csv_null_token])
def test_csv_keeps_spaces_and_quotes(spark, tmp_path, write):
    values = [" 138 :1.00000", 'a "quoted" word', "ends with a space "]
    write(spark.createDataFrame([(v,) for v in values], "v string"), str(tmp_path / "out"))
    assert {r.v for r in read_csv_strings(spark, str(tmp_path / "out")).collect()} == set(values)
    plain = [row["v"] for f in glob.glob(str(tmp_path / "out/*.csv")) for row in csv.DictReader(open(f, newline=""))]
    assert set(plain) == set(values)


def test_empty_feed_has_a_row_for_each_column(spark):
    rows = null_profile(spark.createDataFrame([], "a string, b string"), "x").collect()
    assert sorted((r.column_name, r.row_count, r.distinct_values) for r in rows) == [("a", 0, 0), ("b", 0, 0)]


def test_a_room_has_one_price_at_a_time(spark):
    days = [dt.date(2024, 1, d) for d in (1, 5, 9, 7)]
    edits = [(1, 7, days[0], None, "100"), (2, 7, days[1], "100", "120"), (2, 7, days[1], "100", "120"), (3, 7, days[2], "130", None), (4, 7, days[3], "120", "125")]
    found = value_periods(spark.createDataFrame(edits, "id long, data_id long, p_day date, old string, new string"), "price")
    assert sorted(tuple(r)[1:] for r in found.collect()) == [("100", days[0], days[1]), ("120", days[1], days[3]), ("125", days[3], days[2])]


def test_earlier_match_lists_do_not_change(spark, sf001, odd_dir, tmp_path):
    first = run_matching_day(spark, sf001, "stable_matches", location=str(tmp_path / "matches"))
    before = sorted(map(str, first.collect()))
    second = run_matching_day(spark, odd_dir, "stable_matches")
    assert sorted(map(str, first.collect())) == before != sorted(map(str, second.collect()))
    assert spark.table("stable_matches").where(F.col("run_date") == DEFAULT_MATCH_CONFIG.run_date).count() == second.count()


def test_a_field_named_twice_counts_once(spark):
    twice = '{"price": {"old": "1", "new": "2"}, "price": {"old": "5", "new": "6"}}'
    log = _log(spark, [twice, '{}],"y":[{}', '{}},"y":{"x":{}'])
    assert quarantine_rows(log).count() == 2
    assert [(r.id, r.old, r.new) for r in field_edits(log, "price").collect()] == [(0, "1", "2")]
    assert {r.field: r.edits for r in field_counts(log).collect()} == {None: 2, "price": 1}
