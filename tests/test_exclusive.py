"""Exclusive matches against the plain rule: go through the pairs from best to worst, take those whose room and renter are free."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from roomfit.operators import exclusive
from roomfit.plans import matching

SCHEMA = "room_id long, mobile string, score decimal(18,5), level int"


def _plain(pairs):
    rooms, renters, chosen = set(), set(), []
    for room, mobile, score in sorted(pairs, key=lambda p: (p[2] is None, -(p[2] or 0), p[0], p[1])):
        if room not in rooms and mobile not in renters:
            rooms.add(room)
            renters.add(mobile)
            chosen.append((room, mobile, score))
    return sorted(chosen)


def _chosen(spark, pairs, ordered_pairs):
    frame = spark.createDataFrame([(*p, 0) for p in pairs], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in exclusive.exclusive_matches(frame, ordered_pairs).collect())


@pytest.mark.parametrize("ordered_pairs", [1, 25, 100_000])
def test_equals_the_plain_rule(spark, ordered_pairs):
    rnd = random.Random(4)
    scores = [None, *[Decimal(x) / 2 for x in range(-3, 9)]]
    pairs = {(rnd.randrange(25), str(rnd.randrange(25))): rnd.choice(scores) for _ in range(150)}
    pairs = [(room, mobile, score) for (room, mobile), score in pairs.items()]
    assert _chosen(spark, pairs, ordered_pairs) == _plain(pairs)


@pytest.mark.parametrize("tied", [False, True])
def test_long_chains_of_preferences(spark, tied):
    """Each choice waits for the one before it, so rounds of mutual favourites would take one pair each."""
    if tied:
        pairs = [(room, f"{mobile:03}", Decimal(1)) for room in range(40) for mobile in range(40)]
    else:
        pairs = [(i // 2, f"{(i + 1) // 2:03}", Decimal(1000 - i)) for i in range(600)]
    assert _chosen(spark, pairs, 200) == _plain(pairs)


def test_no_pairs_give_no_matches(spark):
    assert _chosen(spark, [], 10) == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_viewing_plan(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    pairs = [(r.room_id, r.mobile, r.score) for r in matching.scored_pairs(spark, tables).collect()]
    assert sorted(tuple(r) for r in matching.exclusive_matches(spark, tables).collect()) == _plain(pairs)
