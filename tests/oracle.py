"""Comparison of Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "stations",
    "station_links",
    "station_hops",
    "room_snapshots",
    "renters",
    "renter_status",
    "room_history",
    "hop_audit",
    "community_feed_a",
    "community_feed_b",
    "community_feed_c",
)


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("d", float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("d", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("d", float(v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in tuple(r)) for r in rows)


def diff_rows(spark_rows, duck_rows_) -> str:
    a, b = normalize(spark_rows), normalize(duck_rows_)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return (
        f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows\n"
        f"only in spark: {only_a}\nonly in duckdb: {only_b}"
    )
