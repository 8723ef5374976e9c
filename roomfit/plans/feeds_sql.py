"""DuckDB SQL stating what the feed quality queries return.

Views: ``community_feed_a``, ``community_feed_b``, ``community_feed_c``.
"""

from roomfit.functions.text import DATE_TEXT, DECIMAL_TEXT, INTEGER_TEXT
from roomfit.plans.feeds import QUALITY_TYPES
from roomfit.sources.feeds import FEEDS


def _invalid(c: str, type_name: str) -> str:
    v = f'"{c}"'
    t = type_name.lower()
    if t in ("bigint", "int"):
        ok = f"regexp_matches({v}, '{INTEGER_TEXT}') AND TRY_CAST({v} AS {t.upper()}) IS NOT NULL"
    elif t == "double":
        ok = f"regexp_matches({v}, '{DECIMAL_TEXT}')"
    else:
        ok = f"regexp_matches({v}, '{DATE_TEXT}') AND TRY_STRPTIME({v}, '%Y-%m-%d') IS NOT NULL"
    return f"{v} IS NOT NULL AND {v} <> '' AND NOT ({ok})"


def _violations() -> str:
    parts = []
    for key, spec in FEEDS.items():
        overrides = QUALITY_TYPES.get(key, {})
        for c, t in spec.typed_columns():
            t = overrides.get(c, t)
            if t.lower() == "string":
                continue
            parts.append(
                f"SELECT '{key}' AS feed, '{c}' AS column_name, count(*) FILTER (WHERE {_invalid(c, t)}) AS bad "
                f"FROM {spec.name}"
            )
    return "\nUNION ALL\n".join(parts)


def _profile() -> str:
    parts = []
    for key, spec in FEEDS.items():
        for c, _ in spec.typed_columns():
            v = f'"{c}"'
            parts.append(
                f"SELECT '{key}' AS feed, '{c}' AS column_name, count(*) AS row_count, "
                f"count(*) FILTER (WHERE {v} IS NULL) AS nulls, count(*) FILTER (WHERE {v} = '') AS empties, "
                f"count(DISTINCT {v}) FILTER (WHERE {v} <> '') AS distinct_values FROM {spec.name}"
            )
    return "\nUNION ALL\n".join(parts)


FEED_TYPE_VIOLATIONS_SQL = _violations()

FEED_NULL_PROFILE_SQL = _profile()


def _newest(value: str, present: str) -> str:
    return f"(list({value} ORDER BY day DESC NULLS LAST, feed, {value}) FILTER ({present}))[1]"


def _feed_rows(feed: str, name: str, sale: str, lease: str) -> str:
    return f"""SELECT '{feed}' AS feed, dk_id, dt, {name} AS name, city, district, {sale} AS sale_price, {lease} AS lease_price FROM community_feed_{feed}"""


def _amount(column: str, feed: str) -> str:
    return _newest(f"TRY_CAST({column} AS DOUBLE)", f"feed = '{feed}' AND regexp_matches({column}, '{DECIMAL_TEXT}')")


COMMUNITY_MASTER_SQL = f"""
WITH feeds AS (
    {_feed_rows("a", "community_name", "sale_price", "NULL")}
    UNION ALL {_feed_rows("b", "name", "sale_price", "NULL")}
    UNION ALL {_feed_rows("c", "name", '"salePrice"', '"leasePrice"')}
),
communities AS (
    SELECT * REPLACE (TRY_CAST(dk_id AS BIGINT) AS dk_id),
        CASE WHEN regexp_matches(dt, '{DATE_TEXT}') THEN CAST(TRY_STRPTIME(dt, '%Y-%m-%d') AS DATE) END AS day
    FROM feeds WHERE regexp_matches(dk_id, '{INTEGER_TEXT}') AND TRY_CAST(dk_id AS BIGINT) IS NOT NULL
)
SELECT dk_id, CAST(count(DISTINCT feed) AS INTEGER) AS feeds,
    {_newest("name", "name <> ''")} AS name, {_newest("city", "city <> ''")} AS city, {_newest("district", "district <> ''")} AS district,
    {_amount("sale_price", "a")} AS sale_price_a, {_amount("sale_price", "b")} AS sale_price_b,
    {_amount("sale_price", "c")} AS sale_price_c, {_amount("lease_price", "c")} AS lease_price
FROM communities GROUP BY dk_id
"""
