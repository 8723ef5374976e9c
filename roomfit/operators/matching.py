"""Room/renter matching: candidate generation, eligibility, scoring, caps and lists.

Plan shape (one shuffle per step that needs one):

1. rooms x neighbour table: the neighbour table is a station-level dimension;
   adaptive execution turns the join into a broadcast when the measured side
   is below the broadcast threshold and keeps a shuffle join otherwise.
2. x renters on (city, wanted place) [+ rental type and a price bucket for the
   eligible path]: the large many-to-many join.  Its work grows with the
   product of the two sides per key, so it runs as a ``spread_join``: keys
   whose pair count is large are salted into several tasks, and the number
   of join partitions follows the pair count instead of the (small) inputs.
   The price bucket spreads one place's pairs over several keys and prunes
   pairs outside the band before they exist.
3. Scores are computed per candidate row, then one row per (mobile, room) is
   kept by ``row_number() = 1`` over (mobile, room), which Spark limits
   map-side before the shuffle.
4. Caps are window top-k with map-side group limits; the per-room list is an
   aggregate over the same room partitioning, bounded by the room cap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomfit.config import DEFAULT_MATCH_CONFIG, MatchConfig
from roomfit.functions.dates import run_stamp
from roomfit.functions.scores import AMENITY_COLUMNS, amenity_scores, primary_score, total_score
from roomfit.functions.text import format_pair, not_listed, split_id_list
from roomfit.operators.ranking import top_k_per_group
from roomfit.operators.skew import spread_join

# Room attributes used after the join, prefixed ``r_``.
ROOM_FIELDS = (
    "room_id",
    "suite_id",
    "city_name",
    "block",
    "price",
    "month_price",
    "sf_remain_days",
    "has_bathroom",
    "has_balcony",
    "has_lift",
    "bedroom_num",
    "room_area",
    "face",
    "subway_line",
    "subway_distance",
    "rent_type",
)

# Renter attributes used after the join, prefixed ``u_``.
RENTER_FIELDS = (
    "id",
    "mobile",
    "city",
    "poiblock1",
    "price",
    "rent_type",
    "plan_months",
    "contract_blacklist",
    "dk_blacklist",
    "face",
    "has_balcony",
    "has_toilet",
    "near_subway",
    "room_nums",
    "has_lift",
    "area",
    "subway",
)

def prefix_columns(df: DataFrame, prefix: str, columns) -> DataFrame:
    """Select ``columns`` renamed with ``prefix``, so both sides of a join keep distinct names."""
    return df.select(*[F.col(f).alias(f"{prefix}{f}") for f in columns])


def room_side(rooms: DataFrame) -> DataFrame:
    """Room attributes needed after the join, prefixed ``r_``."""
    return prefix_columns(rooms, "r_", ROOM_FIELDS)


def renter_side(users: DataFrame) -> DataFrame:
    """Renter attributes, with both blacklists split once per renter."""
    return users.select(
        *[F.col(f).alias(f"u_{f}") for f in RENTER_FIELDS],
        split_id_list("contract_blacklist").alias("u_contract_ids"),
        split_id_list("dk_blacklist").alias("u_suite_ids"),
    )


def neighbor_side(neighbors: DataFrame) -> DataFrame:
    """Neighbour rows keyed for the joins: the room's place and the wanted place."""
    return neighbors.select(
        F.col("city").alias("n_city"),
        F.col("name").alias("n_name"),
        F.col("neighbor").alias("n_neighbor"),
        F.col("level").cast("int").alias("level"),
    )


def candidate_rows(
    rooms: DataFrame,
    neighbors: DataFrame,
    users: DataFrame,
    cfg: MatchConfig = DEFAULT_MATCH_CONFIG,
    eligible_keys: bool = False,
) -> DataFrame:
    """Room and renter rows linked through a station within the radius.

    One row per matching (room row, neighbour row, renter row) triple.  With
    ``eligible_keys`` the join also requires equal rental types and adjacent
    price buckets: both are implied by the eligibility rules, and as equi-join
    keys they prune pairs before the join emits them.
    """
    r = room_side(rooms)
    n = neighbor_side(neighbors)
    u = renter_side(users)
    rn = r.join(n, (r["r_city_name"] == n["n_city"]) & (r["r_block"] == n["n_name"]), "inner")
    left_keys, right_keys = ["n_city", "n_neighbor"], ["u_city", "u_poiblock1"]
    if eligible_keys:
        band = cfg.price_band
        rn = rn.withColumn("r_bucket", F.floor(F.col("r_price") / F.lit(band)).cast("long"))
        u = u.withColumn("u_bucket0", F.floor(F.col("u_price") / F.lit(band)).cast("long")).withColumn(
            "u_bucket", F.explode(F.array(F.col("u_bucket0") - 1, F.col("u_bucket0"), F.col("u_bucket0") + 1))
        )
        left_keys += ["r_rent_type", "r_bucket"]
        right_keys += ["u_rent_type", "u_bucket"]
    partitions = int(rooms.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = spread_join(rn, u, left_keys, right_keys, "r_room_id", partitions, cfg.pairs_per_task)
    return joined.drop("n_city", "n_name", "n_neighbor", "r_bucket", "u_bucket0", "u_bucket")


def rooms_with_candidates(rooms: DataFrame, neighbors: DataFrame, users: DataFrame) -> DataFrame:
    """Room ids with at least one candidate renter, found without forming pairs.

    A semi-join of (room, neighbour place) against the distinct wanted places.
    """
    r = rooms.select("room_id", F.col("city_name").alias("city"), F.col("block").alias("name"))
    reach = r.join(neighbors.select("city", "name", "neighbor"), ["city", "name"]).select("room_id", "city", "neighbor")
    wanted = users.select("city", F.col("poiblock1").alias("neighbor")).distinct()
    return reach.join(wanted, ["city", "neighbor"], "left_semi").select("room_id").distinct()


def mobiles_with_candidates(rooms: DataFrame, neighbors: DataFrame, users: DataFrame) -> DataFrame:
    """Mobiles with at least one candidate room, found without forming pairs."""
    r = rooms.select(F.col("city_name").alias("city"), F.col("block").alias("name")).distinct()
    places = r.join(neighbors.select("city", "name", "neighbor"), ["city", "name"]).select(
        "city", F.col("neighbor").alias("poiblock1")
    ).distinct()
    return users.select("mobile", "city", "poiblock1").join(places, ["city", "poiblock1"], "left_semi").select("mobile").distinct()


def rule_checks(cfg: MatchConfig = DEFAULT_MATCH_CONFIG, price_band: int | None = None) -> dict[str, Column]:
    """Each eligibility rule as a boolean column; a NULL comparison fails."""
    band = cfg.price_band if price_band is None else price_band
    months = F.col("u_plan_months")
    days = F.col("r_sf_remain_days")
    short = (days <= cfg.lease_days) & (months.isNull() | (months < cfg.lease_months))
    long_ = (days > cfg.lease_days) & (months.isNull() | (months >= cfg.lease_months))
    checks = {
        "price_band": F.abs(F.col("r_price") - F.col("u_price")) <= band,
        "rent_type": F.col("r_rent_type") == F.col("u_rent_type"),
        "contract_blacklist": not_listed(F.col("u_contract_ids"), F.col("u_contract_blacklist"), F.col("r_room_id")),
        "suite_blacklist": not_listed(F.col("u_suite_ids"), F.col("u_dk_blacklist"), F.col("r_suite_id")),
        "lease_term": short | long_,
    }
    return {k: F.coalesce(v, F.lit(False)) for k, v in checks.items()}


def all_rules(cfg: MatchConfig = DEFAULT_MATCH_CONFIG, price_band: int | None = None) -> Column:
    checks = list(rule_checks(cfg, price_band).values())
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def eligible_rows(
    rooms: DataFrame, neighbors: DataFrame, users: DataFrame, cfg: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Candidate rows passing every eligibility rule (before reduction)."""
    return candidate_rows(rooms, neighbors, users, cfg, eligible_keys=True).where(all_rules(cfg))


def add_scores(rows: DataFrame, cfg: MatchConfig = DEFAULT_MATCH_CONFIG) -> DataFrame:
    """Primary score, eight amenity scores and the weighted total."""
    scored = rows.withColumns({"score1": primary_score(cfg), **amenity_scores(cfg)})
    return scored.withColumn("score", total_score(cfg))


SCORE_FIELDS = ("score1", *AMENITY_COLUMNS, "score")


def reduce_pairs(scored_rows: DataFrame) -> DataFrame:
    """One row per (mobile, room): lowest level, then lowest renter id.

    A row number over (mobile, room) keeps the winning row with its scores;
    the groups are bounded by the paths between one renter and one room, so
    the hashed (mobile, room) partitioning spreads even a renter with very
    many rooms.
    """
    return merge_pairs(
        scored_rows.select(
            F.col("u_mobile").alias("mobile"),
            F.col("r_room_id").alias("room_id"),
            "level",
            F.col("u_id").alias("renter_id"),
            *SCORE_FIELDS,
        )
    )


def merge_pairs(pairs: DataFrame) -> DataFrame:
    """Reduce (mobile, room) pair rows, possibly already reduced in parts, to one each.

    The choice (lowest level, then lowest renter id) is associative, so pairs
    reduced per batch of renters can be merged later with the same rule.
    """
    w = Window.partitionBy("mobile", "room_id").orderBy("level", "renter_id")
    return pairs.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def scored_pairs(
    rooms: DataFrame, neighbors: DataFrame, users: DataFrame, cfg: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Eligible pairs, one per (mobile, room), with all scores.

    Repeated rooms, renters and ways between two places would only repeat
    pairs, so they are dropped before the join.
    """
    rooms = rooms.select(*ROOM_FIELDS).distinct()
    users = users.select(*RENTER_FIELDS).distinct()
    neighbors = neighbors.groupBy("city", "name", "neighbor").agg(F.min("level").alias("level"))
    return reduce_pairs(add_scores(eligible_rows(rooms, neighbors, users, cfg), cfg))


def user_top_rooms(scored: DataFrame, k: int = 20) -> DataFrame:
    """Each mobile's ``k`` best rooms: score descending, NULL last, then room id."""
    return top_k_per_group(
        scored, ["mobile"], [F.col("score").desc_nulls_last(), F.col("room_id").asc()], k, "rank_in_user"
    )


def room_top_users(user_top: DataFrame, k: int = 200) -> DataFrame:
    """Each room's ``k`` best mobiles among the per-renter survivors; nothing is back-filled."""
    return top_k_per_group(
        user_top, ["room_id"], [F.col("score").desc_nulls_last(), F.col("mobile").asc()], k, "rank_in_room"
    )


def match_lists(room_top: DataFrame, run_ts: str) -> DataFrame:
    """One row per room: ``mobile:score`` entries in rank order, comma-joined.

    The list of a room is bounded by the room cap, so collecting it is safe.
    """
    entries = F.sort_array(F.collect_list(F.struct("rank_in_room", format_pair("mobile", "score").alias("e"))))
    return room_top.groupBy("room_id").agg(
        F.array_join(F.transform(entries, lambda x: x["e"]), ",").alias("mobiles")
    ).select("room_id", "mobiles", run_stamp(run_ts).alias("created_at"))


def rule_rejection_counts(
    rooms: DataFrame, neighbors: DataFrame, users: DataFrame, cfg: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """How many candidate rows each rule rejects, plus all-passed and total rows.

    Rows are counted per place and value on each side, and the counts are
    multiplied; only rows that may pass every rule are formed as pairs.
    """
    near = neighbors.select("city", "name", F.col("neighbor").alias("place"))
    days, months, band = F.col("sf_remain_days"), F.col("plan_months"), F.lit(cfg.price_band)
    room_rows = rooms.select(
        F.col("city_name").alias("city"),
        F.col("block").alias("name"),
        "rent_type",
        F.when(days <= cfg.lease_days, "short").when(days > cfg.lease_days, "long").alias("term"),
        F.col("price").alias("room_price"),
        F.floor(F.col("price") / band).alias("bucket"),
        F.col("room_id").cast("string").alias("contract_id"),
        F.col("suite_id").cast("string").alias("suite_id"),
    )
    either = F.array(F.lit("short"), F.lit("long"))
    renter_rows = users.select(
        "city",
        F.col("poiblock1").alias("place"),
        "rent_type",
        F.when(months.isNull(), either).when(months < cfg.lease_months, F.array(F.lit("short"))).otherwise(F.array(F.lit("long"))).alias("terms"),
        F.col("price").alias("renter_price"),
        F.floor(F.col("price") / band).alias("own_bucket"),
        F.array_distinct(split_id_list("contract_blacklist")).alias("contract_ids"),
        F.array_distinct(split_id_list("dk_blacklist")).alias("suite_ids"),
    )

    def meetings(supply: DataFrame, demand: DataFrame, keys=(), room_values=(), renter_values=(), where=None) -> DataFrame:
        """The number ``n`` of room and renter rows that meet at a place and agree in ``keys``."""
        s = supply.groupBy("city", "name", *keys, *room_values).agg(F.count(F.lit(1)).alias("rooms"))
        s = s.join(near, ["city", "name"]).groupBy("city", "place", *keys, *room_values).agg(F.sum("rooms").alias("rooms"))
        d = demand.groupBy("city", "place", *keys, *renter_values).agg(F.count(F.lit(1)).alias("renters"))
        met = s.join(d, ["city", "place", *keys])
        return (met if where is None else met.where(where)).agg(F.sum(F.col("rooms") * F.col("renters")).alias("n"))

    def listed(item: str, items: str) -> DataFrame:
        """Rows whose blacklist names the room; a present list also rejects a room without an id."""
        named = meetings(room_rows, renter_rows.withColumn(item, F.explode(items)), [item])
        return named.unionByName(meetings(room_rows.where(F.col(item).isNull()), renter_rows.where(F.col(items).isNotNull())))

    buckets = F.explode(F.array(*[F.col("own_bucket") + i for i in (-1, 0, 1)]))
    in_band = F.abs(F.col("room_price") - F.col("renter_price")) <= band
    passing = {
        "price_band": meetings(room_rows, renter_rows.withColumn("bucket", buckets), ["bucket"], ["room_price"], ["renter_price"], in_band),
        "rent_type": meetings(room_rows, renter_rows, ["rent_type"]),
        "lease_term": meetings(room_rows, renter_rows.withColumn("term", F.explode("terms")), ["term"]),
    }
    counts = meetings(room_rows, renter_rows).select(F.explode(F.array(*[F.lit(x) for x in (*passing, "candidates")])).alias("rule"), "n")
    for rule, passed in passing.items():
        counts = counts.unionByName(passed.select(F.lit(rule).alias("rule"), (-F.col("n")).alias("n")))
    failing = {
        "contract_blacklist": listed("contract_id", "contract_ids"),
        "suite_blacklist": listed("suite_id", "suite_ids"),
        "all_passed": eligible_rows(rooms, neighbors, users, cfg).agg(F.count(F.lit(1)).alias("n")),
    }
    for rule, failed in failing.items():
        counts = counts.unionByName(failed.select(F.lit(rule).alias("rule"), "n"))
    return counts.groupBy("rule").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("failing"))


def blacklisted_pairs(candidates: DataFrame, cfg: MatchConfig = DEFAULT_MATCH_CONFIG) -> DataFrame:
    """Pairs that pass every other rule but one of the renter's blacklists."""
    c = rule_checks(cfg)
    others = c["price_band"] & c["rent_type"] & c["lease_term"]
    blocked = ~(c["contract_blacklist"] & c["suite_blacklist"])
    by_contract = F.coalesce(F.array_contains("u_contract_ids", F.col("r_room_id").cast("string")), F.lit(False))
    by_suite = F.coalesce(F.array_contains("u_suite_ids", F.col("r_suite_id").cast("string")), F.lit(False))
    return (
        candidates.where(others & blocked)
        .select(
            F.col("u_id").alias("renter_id"),
            F.col("r_room_id").alias("room_id"),
            F.col("u_mobile").alias("mobile"),
            by_contract.alias("by_contract"),
            by_suite.alias("by_suite"),
        )
        .dropDuplicates(["renter_id", "room_id"])
    )


def price_band_sweep(candidates: DataFrame, bands, cfg: MatchConfig = DEFAULT_MATCH_CONFIG) -> DataFrame:
    """Distinct eligible (mobile, room) pairs for each band width, in one pass.

    Every candidate row is tagged with the narrowest band it passes; a pair
    counts for a band when its narrowest passing row fits.
    """
    bands = sorted(bands)
    others = [v for k, v in rule_checks(cfg).items() if k != "price_band"]
    rest = others[0]
    for c in others[1:]:
        rest = rest & c
    gap = F.abs(F.col("r_price") - F.col("u_price"))
    narrowest = F.when(gap <= bands[0], F.lit(bands[0]))
    for b in bands[1:]:
        narrowest = narrowest.when(gap <= b, F.lit(b))
    per_band = (
        candidates.where(rest)
        .select("u_mobile", "r_room_id", narrowest.alias("band"))
        .where(F.col("band").isNotNull())
        .groupBy("u_mobile", "r_room_id")
        .agg(F.min("band").alias("band"))
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spark = candidates.sparkSession
    widths = spark.createDataFrame([(int(b),) for b in bands], "band int")
    # At most one row per band on both sides: the running sum is a tiny window.
    running = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = widths.join(per_band, "band", "left")
    return counted.select("band", F.sum(F.coalesce(F.col("n"), F.lit(0))).over(running).cast("bigint").alias("eligible"))
