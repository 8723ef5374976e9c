"""The hot-key spreading join against a plain join (brute force)."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from roomfit.operators.skew import hot_key_parts, spread_join


def _sides(spark, seed=3):
    rnd = random.Random(seed)
    # One key holds most rows on both sides; a NULL key never matches.
    left = [(i, rnd.choice(["hot"] * 8 + ["a", "b", None]), rnd.randint(0, 2)) for i in range(300)]
    right = [(j, rnd.choice(["hot"] * 5 + ["a", "c", None]), rnd.randint(0, 2)) for j in range(120)]
    return (
        spark.createDataFrame(left, "lid long, lk string, lb int"),
        spark.createDataFrame(right, "rid long, rk string, rb int"),
    )


def test_spread_join_equals_plain_join(spark):
    left, right = _sides(spark)
    plain = left.join(right, (left.lk == right.rk) & (left.lb == right.rb)).select("lid", "rid")
    spread = spread_join(left, right, ["lk", "lb"], ["rk", "rb"], "lid", 8, pairs_per_task=500).select("lid", "rid")
    assert sorted(spread.collect()) == sorted(plain.collect())
    parts = hot_key_parts(left, right, ["lk", "lb"], ["rk", "rb"], 500).collect()
    assert parts and all(p["_left_parts"] * p["_right_parts"] > 1 for p in parts)


def test_one_row_against_many_is_cut_on_the_larger_side(spark):
    left = spark.createDataFrame([(1, "hot")], "lid long, lk string")
    right = spark.range(3000).selectExpr("id AS rid", "'hot' AS rk")
    parts = hot_key_parts(left, right, ["lk"], ["rk"], 100).first()
    assert (parts["_left_parts"], parts["_right_parts"]) == (1, 30)
    joined = spread_join(left, right, ["lk"], ["rk"], "lid", 8, pairs_per_task=100)
    assert joined.select("rid").distinct().count() == joined.count() == 3000
    assert joined.groupBy(F.spark_partition_id()).count().count() > 3


def test_copies_stay_far_below_the_pairs(spark):
    left = spark.range(400).selectExpr("id AS lid", "'hot' AS lk")
    right = spark.range(400).selectExpr("id AS rid", "'hot' AS rk")
    parts = hot_key_parts(left, right, ["lk"], ["rk"], 1600).first()
    copies = 400 * parts["_right_parts"] + 400 * parts["_left_parts"]
    assert copies <= 400 * 400 / 10


def test_spread_join_keeps_extra_condition(spark):
    left, right = _sides(spark, seed=5)
    extra = F.col("lid") % 3 == F.col("rid") % 3
    plain = left.join(right, (left.lk == right.rk) & extra).select("lid", "rid")
    spread = spread_join(left, right, ["lk"], ["rk"], "lid", 4, pairs_per_task=100, extra=extra).select("lid", "rid")
    assert sorted(spread.collect()) == sorted(plain.collect())
