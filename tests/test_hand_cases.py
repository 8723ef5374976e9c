"""Small hand-worked cases with boundaries, NULLs and quirks of the business rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roomfit.config import DEFAULT_MATCH_CONFIG
from roomfit.operators import history as h
from roomfit.operators import hops
from roomfit.operators import matching as m
from roomfit.operators.transit import line_neighbors

STATION_SCHEMA = "id bigint, city string, name string"
LINK_SCHEMA = "subway_id bigint, subway_line_id bigint, station_sort_no bigint"


def test_line_neighbors_hand_case(spark):
    # Line 1: A B C D at sort numbers 10 20 40 50; line 2: C E; F on no line.
    stations = spark.createDataFrame(
        [(1, "X", "A"), (2, "X", "B"), (3, "X", "C"), (4, "X", "D"), (5, "X", "E"), (6, "X", "F")], STATION_SCHEMA
    )
    links = spark.createDataFrame([(1, 1, 10), (2, 1, 20), (3, 1, 40), (4, 1, 50), (3, 2, 10), (5, 2, 20)], LINK_SCHEMA)
    rows = sorted((r.name, r.neighbor, r.level) for r in line_neighbors(stations, links).collect())
    expected = sorted(
        [
            ("A", "A", 0), ("A", "B", 1), ("A", "C", 2),
            ("B", "B", 0), ("B", "A", 1), ("B", "C", 1), ("B", "D", 2),
            ("C", "C", 0), ("C", "C", 0), ("C", "B", 1), ("C", "D", 1), ("C", "E", 1), ("C", "A", 2),
            ("D", "D", 0), ("D", "C", 1), ("D", "B", 2),
            ("E", "E", 0), ("E", "C", 1),
            ("F", "F", 0),
        ]
    )
    assert rows == expected


def test_line_neighbors_skip_unknown_positions(spark):
    # The link at sort number 20 names no station: it gives no neighbour but still counts.
    stations = spark.createDataFrame([(1, "X", "A"), (3, "X", "C"), (4, "X", None)], STATION_SCHEMA)
    links = spark.createDataFrame([(1, 1, 10), (99, 1, 20), (3, 1, 30), (4, 1, 40)], LINK_SCHEMA)
    rows = line_neighbors(stations, links).collect()
    a = sorted((r.neighbor, r.level) for r in rows if r.name == "A")
    assert a == [("A", 0), ("C", 2)]
    orphan = [r for r in rows if r.station_id is None]
    assert sorted((r.neighbor or "", r.level) for r in orphan) == [("", 0), ("A", 1), ("C", 1)]


ROOM_SCHEMA = (
    "room_id bigint, suite_id bigint, city_name string, block string, price decimal(12,2), "
    "month_price decimal(12,2), sf_remain_days int, has_bathroom int, has_balcony int, has_lift int, "
    "bedroom_num int, room_area double, face string, subway_line string, subway_distance string, rent_type string"
)
USER_SCHEMA = (
    "id bigint, mobile string, city string, poiblock1 string, price decimal(12,2), rent_type string, "
    "plan_months int, contract_blacklist string, dk_blacklist string, face string, has_balcony string, "
    "has_toilet string, near_subway string, room_nums int, has_lift string, area double, subway string"
)

BASE_ROOM = dict(
    room_id=12, suite_id=500, city_name="X", block="S0", price=Decimal("2600"), month_price=Decimal("3000"),
    sf_remain_days=400, has_bathroom=1, has_balcony=0, has_lift=1, bedroom_num=3, room_area=11.5,
    face="north", subway_line="L1", subway_distance="800", rent_type="shared",
)
BASE_USER = dict(
    id=1, mobile="m1", city="X", poiblock1="S1", price=Decimal("2500"), rent_type="shared", plan_months=None,
    contract_blacklist=None, dk_blacklist=None, face="south", has_balcony=None, has_toilet="yes",
    near_subway="yes", room_nums=2, has_lift=None, area=10.0, subway="L1",
)


def _score(spark, room_changes=None, user_changes=None):
    room = {**BASE_ROOM, **(room_changes or {})}
    user = {**BASE_USER, **(user_changes or {})}
    rooms = spark.createDataFrame([tuple(room[c.split()[0]] for c in ROOM_SCHEMA.split(", "))], ROOM_SCHEMA)
    users = spark.createDataFrame([tuple(user[c.split()[0]] for c in USER_SCHEMA.split(", "))], USER_SCHEMA)
    stations = spark.createDataFrame([(1, "X", "S0"), (2, "X", "S1")], STATION_SCHEMA)
    links = spark.createDataFrame([(1, 7, 1), (2, 7, 2)], LINK_SCHEMA)
    neighbors = line_neighbors(stations, links)
    rows = m.scored_pairs(rooms, neighbors, users, DEFAULT_MATCH_CONFIG).collect()
    assert len(rows) <= 1
    return rows[0] if rows else None


@pytest.mark.parametrize(
    "room_changes,user_changes,expected",
    [
        ({}, {}, Decimal("89.5")),
        ({"price": Decimal("3500")}, {}, Decimal("58.0")),
        ({"sf_remain_days": 365}, {}, Decimal("75.5")),
        ({"room_area": 10.0}, {}, Decimal("86.5")),
        ({"subway_distance": None}, {}, Decimal("80.5")),
        ({"subway_distance": "n/a"}, {}, Decimal("80.5")),
        ({}, {"has_balcony": "yes"}, Decimal("91.0")),
        ({}, {"contract_blacklist": "112|120"}, Decimal("89.5")),
        ({}, {"contract_blacklist": "112\t120"}, Decimal("89.5")),
    ],
)
def test_score_hand_cases(spark, room_changes, user_changes, expected):
    row = _score(spark, room_changes, user_changes)
    assert row is not None and row.score == expected


@pytest.mark.parametrize(
    "room_changes,user_changes",
    [
        ({"price": Decimal("3501")}, {}),
        ({}, {"price": None}),
        ({"sf_remain_days": 365}, {"plan_months": 12}),
        ({"sf_remain_days": None}, {}),
        ({}, {"contract_blacklist": "7|12"}),
        ({}, {"dk_blacklist": "1\t500"}),
        ({"rent_type": "whole"}, {}),
    ],
)
def test_dropped_pairs(spark, room_changes, user_changes):
    assert _score(spark, room_changes, user_changes) is None


def test_missing_month_price_scores_null(spark):
    row = _score(spark, {"sf_remain_days": 365, "month_price": None})
    assert row is not None and row.score is None and row.score1 is None


def test_null_score_is_listed_last_as_bare_key(spark):
    schema = "mobile string, room_id bigint, score decimal(18,5), level int, renter_id bigint"
    scored = spark.createDataFrame(
        [("m1", 1, None, 0, 1), ("m2", 1, Decimal("10"), 0, 2), ("m3", 1, Decimal("-3.25"), 1, 3)], schema
    )
    lists = m.match_lists(m.room_top_users(m.user_top_rooms(scored, 20), 200), "2024-02-01 08:00:00").collect()
    assert lists[0].mobiles == "m2:10.00000,m3:-3.25000,m1"
    assert lists[0].created_at == "2024-02-01 08:00:00"


def test_caps_apply_per_renter_first(spark):
    # Renter m1 keeps only its best room; room 2 then has no renter although m1 was eligible.
    schema = "mobile string, room_id bigint, score decimal(18,5), level int, renter_id bigint"
    scored = spark.createDataFrame(
        [("m1", 1, Decimal("90"), 0, 1), ("m1", 2, Decimal("80"), 0, 1), ("m2", 1, Decimal("70"), 0, 2)], schema
    )
    top = m.room_top_users(m.user_top_rooms(scored, 1), 1).collect()
    assert sorted((r.room_id, r.mobile) for r in top) == [(1, "m1")]


D = [dt.date(2024, 1, d) for d in range(1, 6)]
EDIT_SCHEMA = "id bigint, data_id bigint, p_day date, old string, new string"


def _edits(spark, events):
    return spark.createDataFrame([(i + 1, 7, D[i], o, n) for i, (o, n) in enumerate(events)], EDIT_SCHEMA)


def _periods(df):
    rows = [(r.private_id, r.start_date.day, r.end_date.day if r.end_date else None) for r in df.collect()]
    return sorted(rows, key=str)


@pytest.mark.parametrize(
    "events,ordinal,adjacent",
    [
        ([(None, "A"), ("A", None)], [("A", 1, 2)], [("A", 1, 2)]),
        ([(None, "A")], [("A", 1, None)], [("A", 1, None)]),
        ([(None, "A"), ("A", None), (None, "A"), ("A", None)], [("A", 1, 2), ("A", 3, 4)], [("A", 1, 2), ("A", 3, 4)]),
        ([("A", None)], [], []),
        ([("A", None), (None, "A"), ("A", None)], [("A", 2, None)], [("A", 2, 3)]),
        ([(None, "A"), ("A", "B"), ("B", None)], [("A", 1, 2)], [("A", 1, 2), ("B", 2, 3)]),
        ([(None, "A"), (None, "A"), ("A", None)], [("A", 1, None), ("A", 2, None)], [("A", 1, None), ("A", 2, 3)]),
        ([(None, None)], [(None, 1, None)], []),
    ],
)
def test_interval_hand_cases(spark, events, ordinal, adjacent):
    edits = _edits(spark, events)
    assert _periods(h.intervals_by_order(edits)) == sorted(ordinal, key=str)
    assert _periods(h.intervals_by_adjacency(edits)) == sorted(adjacent, key=str)


def test_interval_edits_from_json(spark):
    # Made-up diffs: object, number or string values, a string holding the object, and broken text.
    rows = [
        (1, 7, D[0], "rooms", '{"private_id":{"old":null,"new":7}}'),
        (2, 7, D[1], "rooms", '{"private_id":"{\\"old\\":\\"7\\",\\"new\\":null}"}'),
        (3, 7, D[2], "rooms", "{bad"),
        (4, 7, D[3], "rooms", '{"price":{"old":"1","new":"2"}}'),
        (5, 7, D[3], "suites", '{"private_id":{"old":null,"new":9}}'),
        (6, 7, D[4], "rooms", None),
    ]
    log = spark.createDataFrame(rows, "id bigint, data_id bigint, p_day date, table_name string, diff string")
    edits = h.field_edits(log, "private_id", "2024-01-01", "rooms")
    assert sorted((r.id, r.old, r.new) for r in edits.collect()) == [(1, None, "7"), (2, "7", None)]
    assert _periods(h.intervals_by_order(edits)) == [("7", 1, 2)]
    bad = sorted((r.id, r.reason) for r in h.quarantine_rows(log).collect())
    assert bad == [(3, "malformed"), (6, "null_diff")]


def test_hop_hand_cases(spark):
    stations = spark.createDataFrame([(1, "X", "A"), (2, "X", "B"), (3, "X", "C"), (4, "X", "D")], STATION_SCHEMA)
    hop_rows = spark.createDataFrame([(1, 2, 5), (2, 1, 6), (1, 3, 7)], "sub1 bigint, sub2 bigint, nums int")
    cases = [
        ("A", "A", None, 0, "same"),
        ("A", "B", "C", 5, "forward"),
        ("B", "A", None, 6, "forward"),
        ("C", "A", None, 7, "reverse"),
        ("A", "X", "C", 7, "forward"),
        ("A", "X", "Y", None, "unknown_station"),
        ("A", "X", None, None, "unknown_station"),
        ("A", "D", "B", None, "unknown_pair"),
        ("X", "A", None, None, "unknown_origin"),
    ]
    audit = spark.createDataFrame(
        [(i, "X", b, p, f) for i, (b, p, f, _, _) in enumerate(cases)],
        "row_id int, city string, block string, poiblock1 string, app_poiblock1 string",
    )
    out = hops.annotate_hops(audit, stations, hop_rows, "city", "block", "poiblock1", "app_poiblock1")
    got = {r.row_id: (r.subs_num, r.hop_status) for r in out.collect()}
    assert got == {i: (n, s) for i, (_, _, _, n, s) in enumerate(cases)}


def test_stale_wanted_date(spark):
    from roomfit.functions.dates import roll_stale_date

    df = spark.createDataFrame(
        [("2023-02-28 09:30:00",), ("2023-02-28",), ("2024-03-01 10:00:00",), (None,), ("soon",)], "d string"
    )
    got = [r[0] for r in df.select(roll_stale_date("d", 2024)).collect()]
    assert got == ["2024-02-28 09:30:00", None, "2024-03-01 10:00:00", None, "soon"]


def test_review_labels_are_learned_when_they_follow_the_match(spark):
    from roomfit.operators.review import predict_review_labels

    # Made-up reviewed matches whose label follows the lookup outcome; every tenth has a remark made only once.
    statuses = ["forward", "reverse", "unknown_pair", "same"]
    label_of = {"forward": "ok", "reverse": "far away", "unknown_pair": "line closed", "same": "duplicate"}
    rows = []
    for i in range(800):
        status = statuses[i % 4]
        label = f"call back, no. {i}" if i // 4 % 10 == 0 else label_of[status]
        rows.append((i, 3000.0, 3000.0 + (i % 5) * 100, "shared", "shared", label, i % 7, status))
    schema = "review_id long, room_price double, price double, room_rent_type string, rent_type string, judge string, subs_num int, hop_status string"
    predicted = predict_review_labels(spark.createDataFrame(rows, schema)).collect()
    assert len(predicted) == len(rows) and {r.predicted for r in predicted} == set(label_of.values())
    right = [r.predicted == label_of[statuses[r.review_id % 4]] for r in predicted]
    assert sum(right) > 0.95 * len(rows)


def test_a_rows_own_label_does_not_decide_its_prediction(spark):
    from roomfit.operators.review import predict_review_labels

    schema = "review_id long, room_price double, price double, room_rent_type string, rent_type string, judge string, subs_num int, hop_status string"
    alike = (3000.0, 2900.0, "shared", "shared")

    def predicted(labels):
        rows = [(i, *alike, label, 2, "forward") for i, label in enumerate(labels)]
        rows.append((99, None, None, None, None, None, None, "unknown_origin"))
        return {r.review_id: r.predicted for r in predict_review_labels(spark.createDataFrame(rows, schema)).collect()}

    # Made-up labels.
    assert predicted(["near"]) == {0: None, 99: "near"}
    assert predicted(["near", "far", ""]) == {0: "far", 1: "near", 2: "far", 99: "far"}
    assert predicted(["near"] * 4 + ["far"] * 4) == {**dict.fromkeys(range(4), "far"), **dict.fromkeys(range(4, 8), "near"), 99: "far"}
