"""The bounded search for a renter's best rooms against all scored pairs."""

from __future__ import annotations

import random

import pytest

from roomfit.operators import best_rooms, matching
from roomfit.plans.matching import MatchingStages

COLUMNS = ["mobile", "room_id", "score", "rank_in_user"]


def _rows(frame):
    return sorted(map(str, frame.select(*COLUMNS).collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("k", [1, 4])
def test_finds_the_same_rooms(spark, data_root, folder, k):
    st = MatchingStages(spark, f"{data_root}/{folder}")
    found = best_rooms.best_rooms(st.rooms(), st.neighbors(), st.users(), k, st.cfg)
    assert _rows(found) == _rows(matching.user_top_rooms(st.scored(), k))


def test_forms_fewer_pairs_where_rooms_are_many(spark, sf001, monkeypatch):
    """Made-up rooms and renters around two stations."""
    st, rnd = MatchingStages(spark, sf001), random.Random(2)
    neighbors = spark.createDataFrame([("X", a, b, int(a != b)) for a in "NS" for b in "NS"], "city string, name string, neighbor string, level int")
    room = st.rooms().where("rent_type = 'shared'").select(*matching.ROOM_FIELDS).first().asDict()
    renter = st.users().where("rent_type = 'shared' AND contract_blacklist IS NULL").select(*matching.RENTER_FIELDS).first().asDict()
    rooms = [room | {"room_id": i, "city_name": "X", "block": rnd.choice("NS"), "price": 2000 + 5 * rnd.randrange(400), "sf_remain_days": 900} for i in range(600)]
    renters = [renter | {"id": i, "mobile": f"m{i}", "city": "X", "poiblock1": rnd.choice("NS"), "price": 2000 + 5 * rnd.randrange(400), "plan_months": None} for i in range(80)]

    def frame(rows, like, fields):
        text = spark.createDataFrame([[None if r[f] is None else str(r[f]) for f in fields] for r in rows], ", ".join(f"{f} string" for f in fields))
        return text.select(*[text[f].cast(like.schema[f].dataType).alias(f) for f in fields])

    rooms, renters = frame(rooms, st.rooms(), matching.ROOM_FIELDS), frame(renters, st.users(), matching.RENTER_FIELDS)
    formed, join = [], matching.spread_join

    def counted(*args, **options):
        formed.append(join(*args, **options))
        return formed[-1]

    monkeypatch.setattr(matching, "spread_join", counted)
    monkeypatch.setattr(best_rooms, "spread_join", counted)
    expected = _rows(matching.user_top_rooms(matching.scored_pairs(rooms, neighbors, renters), 20))
    every_pair = sum(f.count() for f in formed)
    formed.clear()
    assert _rows(best_rooms.best_rooms(rooms, neighbors, renters, 20)) == expected and len(expected) == 80 * 20
    assert 0 < sum(f.count() for f in formed) < 0.75 * every_pair
