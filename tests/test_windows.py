"""Helpers against brute force: bucketed group windows and the stale-date rule."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from roomfit.operators.windows import max_before_in_group, next_in_group, rank_in_group

SCHEMA = "k string, day int, id bigint, v int"


def _rows(seed: int, n: int):
    rnd = random.Random(seed)
    # One hot key with most rows, a NULL key, and repeated ids.
    keys = ["hot"] * 6 + ["a", "b", None]
    return [(rnd.choice(keys), rnd.randint(1, 4), rnd.randint(1, 60), rnd.randint(0, 9)) for _ in range(n)]


@settings(max_examples=5, deadline=None)
@given(st.integers(0, 10_000))
def test_rank_in_group_equals_row_number(spark, seed):
    df = spark.createDataFrame(_rows(seed, 80), SCHEMA).dropDuplicates(["k", "day", "id"])
    got = rank_in_group(df.withColumn("b", F.floor(F.col("id") / 16)), ["k"], ["day", "b"], ["id"], "pos")
    w = Window.partitionBy("k").orderBy("day", "id")
    want = df.withColumn("pos", F.row_number().over(w))
    assert sorted(got.select("k", "day", "id", "pos").collect(), key=str) == sorted(
        want.select("k", "day", "id", "pos").collect(), key=str
    )


@settings(max_examples=5, deadline=None)
@given(st.integers(0, 10_000))
def test_next_in_group_equals_lead(spark, seed):
    df = spark.createDataFrame(_rows(seed, 80), SCHEMA).dropDuplicates(["k", "day", "id"])
    got = next_in_group(df, ["k"], ["day"], ["id"], ["v", "id"])
    w = Window.partitionBy("k").orderBy("day", "id")
    want = df.withColumn("next_v", F.lead("v").over(w)).withColumn("next_id", F.lead("id").over(w))
    cols = ["k", "day", "id", "next_v", "next_id"]
    assert sorted(got.select(*cols).collect(), key=str) == sorted(want.select(*cols).collect(), key=str)


@settings(max_examples=5, deadline=None)
@given(st.integers(0, 10_000))
def test_max_before_equals_running_max(spark, seed):
    df = spark.createDataFrame(_rows(seed, 80), SCHEMA).dropDuplicates(["id"])
    got = max_before_in_group(df.withColumn("b", F.floor(F.col("id") / 8)), ["k"], ["b"], ["id"], "v", "m")
    w = Window.partitionBy("k").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.max("v").over(w))
    cols = ["k", "id", "v", "m"]
    assert sorted(got.select(*cols).collect(), key=str) == sorted(want.select(*cols).collect(), key=str)


def _roll_reference(text, run_year=2024):
    import datetime as dt

    if text is None:
        return None
    day_text, space, rest = text.partition(" ")
    try:
        day = dt.date.fromisoformat(day_text)
    except ValueError:
        return text
    if day.year >= run_year:
        return text
    if not space:
        return None
    return f"{day + dt.timedelta(days=365)} {rest}"


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.none(),
            st.builds(
                lambda y, m, d, t: f"{y:04d}-{m:02d}-{d:02d}" + t,
                st.integers(2019, 2026),
                st.integers(1, 12),
                st.integers(1, 28),
                st.sampled_from(["", " 09:30:00", " 23:59:59 x"]),
            ),
        ),
        min_size=1,
        max_size=30,
    )
)
def test_stale_date_rule_matches_a_plain_python_rule(spark, values):
    from roomfit.functions.dates import roll_stale_date

    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = [r[0] for r in df.select(roll_stale_date("d", 2024)).collect()]
    assert got == [_roll_reference(v) for v in values]
