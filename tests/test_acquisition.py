"""Acquisition plans against the plain rule: count again, after each choice, whom every station would add."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from oracle import duck_rows
from roomfit.operators.acquisition import acquisition_plan
from roomfit.plans import matching, matching_sql


def _plain(wishes, neighbors):
    """The plan for rows of (city, mobile, place) and (city, name, neighbor)."""
    wanting = defaultdict(set)
    for city, mobile, place in wishes:
        if city is not None and mobile is not None and place is not None:
            wanting[city, place].add(mobile)
    reached = defaultdict(lambda: defaultdict(set))
    for city, name, neighbor in neighbors:
        if city is not None and name is not None:
            reached[city][name] |= wanting.get((city, neighbor), set())
    plan = []
    for city, names in reached.items():
        served, step = set(), 1
        while True:
            name = min(names, key=lambda n: (-len(names[n] - served), n))
            new = len(names[name] - served)
            if not new:
                break
            plan.append((city, step, name, new))
            served, step = served | names[name], step + 1
    return sorted(plan)


def test_plan_equals_plain_rule_with_nulls_ties_and_repeats(spark):
    rnd = random.Random(3)
    places = [f"p{i}" for i in range(12)] + [None, "", "地铁"]
    cities = ["x", "x", "x", "y", None]
    wishes = [(rnd.choice(cities), f"m{rnd.randrange(150)}", rnd.choice(places)) for _ in range(400)]
    neighbors = [(rnd.choice(cities), rnd.choice(places), rnd.choice(places)) for _ in range(60)]
    wished = spark.createDataFrame(wishes + wishes[:50], "city string, mobile string, poiblock1 string")
    reach = spark.createDataFrame(neighbors * 2, "city string, name string, neighbor string")
    found = sorted(tuple(r) for r in acquisition_plan(wished, reach).collect())
    assert found == _plain(wishes, neighbors)
    assert acquisition_plan(wished.limit(0), reach).count() == 0
    assert acquisition_plan(wished, reach.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_plan_over_tables(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    unserved = matching_sql.MATCHING_CTES + "SELECT city, mobile, poiblock1 FROM effective_users WHERE mobile NOT IN (SELECT mobile FROM room_top)"
    neighbors = matching_sql.MATCHING_CTES + "SELECT city, name, neighbor FROM line_neighbors"
    found = sorted(tuple(r) for r in matching.acquisition_plan(spark, tables).collect())
    assert found and found == _plain(duck_rows(tables, unserved), duck_rows(tables, neighbors))
