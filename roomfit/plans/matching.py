"""The daily room/renter matching job and the reports built on its stages.

Every function here takes ``(spark, tables_dir)`` where ``tables_dir`` holds
``stations``, ``station_links``, ``room_snapshots``, ``renters`` and
``renter_status`` as Parquet, and returns a DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomfit.config import DEFAULT_MATCH_CONFIG, MatchConfig
from roomfit.operators import matching as m
from roomfit.operators.acquisition import acquisition_plan as _acquisition_plan
from roomfit.operators.best_rooms import best_rooms
from roomfit.operators.exclusive import exclusive_matches as _exclusive_matches
from roomfit.operators.renters import duplicate_mobiles as _duplicate_mobiles
from roomfit.operators.renters import effective_users as _effective_users
from roomfit.operators.repricing import nearest_prices
from roomfit.operators.rooms import approx_price_quantiles, available_rooms as _available_rooms
from roomfit.operators.rooms import block_price_stats as _block_price_stats
from roomfit.operators.rooms import room_versions as _room_versions
from roomfit.operators.rooms import snapshot_changes as _snapshot_changes
from roomfit.operators.rooms import snapshot_quality as _snapshot_quality
from roomfit.operators.transit import line_neighbors as _line_neighbors
from roomfit.session import checkpointed, stored
from roomfit.sources.tables import read_table, replace_partition, sql_over_views, store_by_key


@dataclass
class MatchingStages:
    """Lazily built stages of one matching run, shared by the reports."""

    spark: SparkSession
    tables_dir: str
    cfg: MatchConfig = DEFAULT_MATCH_CONFIG
    _tables: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.tables_dir, name)
        return self._tables[name]

    def _stage(self, name: str, build) -> DataFrame:
        # Each stage is built once per run, so reports that combine stages share one plan per stage.
        if name not in self._tables:
            self._tables[name] = build()
        return self._tables[name]

    def neighbors(self) -> DataFrame:
        # A station-level table read by every later job of the run: materialised once.
        return self._stage(
            ":neighbors",
            lambda: checkpointed(
                _line_neighbors(self.table("stations"), self.table("station_links"), self.cfg.neighbor_radius),
                self.spark,
            ),
        )

    def users(self) -> DataFrame:
        return self._stage(":users", lambda: _effective_users(self.table("renters"), self.table("renter_status"), self.cfg))

    def rooms(self) -> DataFrame:
        return self._stage(":rooms", lambda: _available_rooms(self.table("room_snapshots"), self.cfg))

    def candidates(self) -> DataFrame:
        return self._stage(":candidates", lambda: m.candidate_rows(self.rooms(), self.neighbors(), self.users(), self.cfg))

    def scored(self) -> DataFrame:
        return self._stage(":scored", lambda: m.scored_pairs(self.rooms(), self.neighbors(), self.users(), self.cfg))

    def keep_scored(self) -> None:
        """Write the scored pairs once, for reports that read them several times."""
        narrow = self.scored().select("mobile", "room_id", "level", "renter_id", "score")
        self._tables[":scored"] = stored(narrow, "scored-pairs")

    def user_top(self) -> DataFrame:
        return self._stage(":user_top", lambda: m.user_top_rooms(self.scored(), self.cfg.rooms_per_renter))

    def room_top(self) -> DataFrame:
        return self._stage(":room_top", lambda: m.room_top_users(self.user_top(), self.cfg.renters_per_room))

    def lists(self) -> DataFrame:
        return self._stage(":lists", lambda: m.match_lists(self.room_top(), self.cfg.run_ts))


def line_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations with themselves and the stations up to two stops away on each line."""
    return MatchingStages(spark, tables_dir).neighbors()


def effective_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renters who can be contacted now, one row per qualifying status row."""
    return MatchingStages(spark, tables_dir).users()


def store_renters(spark: SparkSession, tables_dir: str, tables: tuple[str, str] = ("renters_by_mobile", "renter_status_by_mobile"), buckets: int = 200) -> None:
    """Lay out renters and their statuses by mobile, so that the daily join of both needs no shuffle."""
    for source, table in zip(("renters", "renter_status"), tables):
        store_by_key(read_table(spark, tables_dir, source), table, "mobile", buckets)


def stored_effective_users(spark: SparkSession, tables: tuple[str, str] = ("renters_by_mobile", "renter_status_by_mobile")) -> DataFrame:
    """``effective_users`` from the tables of ``store_renters``."""
    return _effective_users(*map(spark.table, tables))


def available_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vacant rooms of the day before the run, cleaned for matching."""
    return MatchingStages(spark, tables_dir).rooms()


def match_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All room/renter combinations linked through a station within two stops."""
    return MatchingStages(spark, tables_dir).candidates().select(
        F.col("r_room_id").alias("room_id"),
        F.col("r_suite_id").alias("suite_id"),
        F.col("u_mobile").alias("mobile"),
        F.col("u_id").alias("renter_id"),
        "level",
    )


def eligible_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate pairs passing every rule, one per (mobile, room)."""
    return MatchingStages(spark, tables_dir).scored().select("mobile", "room_id", "renter_id", "level")


def scored_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible pairs with the primary, amenity and total scores."""
    return MatchingStages(spark, tables_dir).scored().select("mobile", "room_id", "level", *m.SCORE_FIELDS)


def user_top_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each renter's twenty best-scored rooms, found without forming the pairs that can't be among them."""
    st = MatchingStages(spark, tables_dir)
    return best_rooms(st.rooms(), st.neighbors(), st.users(), st.cfg.rooms_per_renter, st.cfg).select("mobile", "room_id", "score", "rank_in_user")


def room_top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each room's two hundred best renters among the per-renter survivors."""
    return MatchingStages(spark, tables_dir).room_top().select("room_id", "mobile", "score", "rank_in_room")


MATCH_TABLE = "room_customer_matching_daily"


def publish_matches(
    spark: SparkSession, lists: DataFrame, table: str, run_date: str, location: str | None = None
) -> None:
    """Replace the run day's rows of the output table, keeping other days."""
    replace_partition(spark, lists, table, "run_date", run_date, location)


def run_matching_day(
    spark: SparkSession,
    tables_dir: str,
    table: str = MATCH_TABLE,
    cfg: MatchConfig = DEFAULT_MATCH_CONFIG,
    location: str | None = None,
) -> DataFrame:
    """Compute the day's match lists, publish them, and return them.

    The table's files lie under the warehouse folder unless ``location`` says
    otherwise, and days that earlier sessions published there are found again.
    The returned rows are this run's own; later runs don't change them.
    """
    if location is None:
        location = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/published/{table}"
    lists = stored(MatchingStages(spark, tables_dir, cfg).lists(), "match-lists")
    publish_matches(spark, lists, table, cfg.run_date, location)
    return lists


def room_customer_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily job: ranked lists of contactable renters per vacant room, published by day."""
    return run_matching_day(spark, tables_dir)


def match_lists(spark: SparkSession, tables_dir: str, cfg: MatchConfig = DEFAULT_MATCH_CONFIG) -> DataFrame:
    """The day's match lists without publishing them."""
    return MatchingStages(spark, tables_dir, cfg).lists()


def rule_rejection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each eligibility rule rejects among all candidates."""
    st = MatchingStages(spark, tables_dir)
    return m.rule_rejection_counts(st.rooms(), st.neighbors(), st.users(), st.cfg)


def blacklisted_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs kept apart only by a renter's blacklist, with the list that did it.

    Such pairs pass the price band and rental type rules, so the join keys
    of the eligible pairs prune the rest before they are formed.
    """
    st = MatchingStages(spark, tables_dir)
    pairs = m.candidate_rows(st.rooms(), st.neighbors(), st.users(), st.cfg, eligible_keys=True)
    return m.blacklisted_pairs(pairs, st.cfg)


def price_band_sweep(spark: SparkSession, tables_dir: str, bands=(250, 500, 1000, 1500, 2000)) -> DataFrame:
    """Eligible pair counts for several price band widths.

    Pairs are formed once, pruned to the widest band by the join keys.
    """
    st = MatchingStages(spark, tables_dir)
    widest = st.cfg.with_(price_band=max(bands))
    pairs = m.candidate_rows(st.rooms(), st.neighbors(), st.users(), widest, eligible_keys=True)
    return m.price_band_sweep(pairs, bands, st.cfg)


def candidate_counts_per_room(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vacant room: eligible renters and renters on its final list."""
    st = MatchingStages(spark, tables_dir)
    st.keep_scored()
    rooms = st.rooms().select("room_id").distinct()
    eligible = st.scored().groupBy("room_id").agg(F.count_distinct("mobile").alias("eligible"))
    listed = st.room_top().groupBy("room_id").agg(F.count(F.lit(1)).alias("listed"))
    return rooms.join(eligible, "room_id", "left").join(listed, "room_id", "left").select(
        "room_id",
        F.coalesce("eligible", F.lit(0)).cast("bigint").alias("eligible"),
        F.coalesce("listed", F.lit(0)).cast("bigint").alias("listed"),
    )


def _drop_stage(keys: list[str], frame: DataFrame, candidates: DataFrame, eligible: DataFrame) -> DataFrame:
    c = candidates.select(*keys).distinct().withColumn("has_candidate", F.lit(True))
    e = eligible.select(*keys).distinct().withColumn("has_eligible", F.lit(True))
    joined = frame.join(c, keys, "left").join(e, keys, "left")
    reason = (
        F.when(F.col("has_candidate").isNull(), "no_candidate")
        .when(F.col("has_eligible").isNull(), "no_eligible")
        .otherwise("capped")
    )
    return joined.withColumn("reason", reason).drop("has_candidate", "has_eligible")


def unmatched_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vacant rooms without a renter list, and the stage where they dropped out."""
    st = MatchingStages(spark, tables_dir)
    st.keep_scored()
    rooms = st.rooms().groupBy("room_id").agg(F.first("city_name").alias("city_name"), F.first("block").alias("block"))
    listed = st.room_top().select("room_id").distinct()
    missing = rooms.join(listed, "room_id", "left_anti")
    cand = m.rooms_with_candidates(st.rooms(), st.neighbors(), st.users())
    return _drop_stage(["room_id"], missing, cand, st.scored()).select("room_id", "city_name", "block", "reason")


def unmatched_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contactable renters on no room's list, and the stage where they dropped out."""
    st = MatchingStages(spark, tables_dir)
    st.keep_scored()
    mobiles = st.users().select("mobile").distinct()
    listed = st.room_top().select("mobile").distinct()
    missing = mobiles.join(listed, "mobile", "left_anti")
    cand = m.mobiles_with_candidates(st.rooms(), st.neighbors(), st.users())
    return _drop_stage(["mobile"], missing, cand, st.scored()).select("mobile", "reason")


def acquisition_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where to acquire rooms next: stations of each city, each adding most renters who are on no room's list."""
    st = MatchingStages(spark, tables_dir)
    unserved = st.users().join(st.room_top().select("mobile").distinct(), "mobile", "left_anti")
    return _acquisition_plan(unserved, st.neighbors())


def unmatched_room_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vacant rooms whose candidates are all ineligible, with the nearest price that would suit one of them."""
    st = MatchingStages(spark, tables_dir)
    return nearest_prices(st.rooms(), st.neighbors(), st.users(), st.cfg)


def user_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed renter: lists they appear in, best position and best score."""
    return (
        MatchingStages(spark, tables_dir)
        .room_top()
        .groupBy("mobile")
        .agg(
            F.count(F.lit(1)).alias("rooms"),
            F.min("rank_in_room").alias("best_rank"),
            F.max("score").alias("best_score"),
        )
    )


def final_pairs_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final pairs per city and neighbour level."""
    st = MatchingStages(spark, tables_dir)
    city = st.rooms().select("room_id", F.col("city_name").alias("city")).dropDuplicates(["room_id"])
    return (
        st.room_top()
        .join(city, "room_id")
        .groupBy("city", "level")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )


def block_supply_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vacant rooms listed under each place against contactable renters wanting it."""
    st = MatchingStages(spark, tables_dir)
    supply = (
        st.rooms()
        .where(F.col("city_name").isNotNull() & F.col("block").isNotNull())
        .groupBy(F.col("city_name").alias("city"), "block")
        .agg(F.count_distinct("room_id").alias("rooms"))
    )
    demand = (
        st.users()
        .where(F.col("city").isNotNull() & F.col("poiblock1").isNotNull())
        .groupBy("city", F.col("poiblock1").alias("block"))
        .agg(F.count_distinct("mobile").alias("renters"))
    )
    stations = st.table("stations").select("city", F.col("name").alias("block")).distinct().withColumn("is_station", F.lit(True))
    return (
        supply.join(demand, ["city", "block"], "full")
        .join(stations, ["city", "block"], "left")
        .select(
            "city",
            "block",
            F.coalesce("rooms", F.lit(0)).cast("bigint").alias("rooms"),
            F.coalesce("renters", F.lit(0)).cast("bigint").alias("renters"),
            F.coalesce("is_station", F.lit(False)).alias("is_station"),
        )
    )


def duplicate_mobiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mobiles shared by several renter records."""
    return _duplicate_mobiles(read_table(spark, tables_dir, "renters"))


def approx_distinct_users_per_block(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct contactable renters per wanted place (HyperLogLog++)."""
    return (
        MatchingStages(spark, tables_dir)
        .users()
        .where(F.col("city").isNotNull() & F.col("poiblock1").isNotNull())
        .groupBy("city", "poiblock1")
        .agg(F.approx_count_distinct("mobile", rsd).cast("bigint").alias("approx_renters"))
    )


def approx_price_quantiles_per_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile room price per block."""
    return approx_price_quantiles(MatchingStages(spark, tables_dir).rooms())


def block_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact room price statistics per block."""
    return _block_price_stats(MatchingStages(spark, tables_dir).rooms())


def review_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A seeded Bernoulli sample of final pairs for manual review.

    Each pair is kept when a seeded hash of its key falls below ``fraction``,
    so the same seed keeps the same pairs whatever the partitioning or order.
    """
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), "room_id", "mobile"), F.lit(scale)) / F.lit(float(scale))
    return MatchingStages(spark, tables_dir).room_top().where(draw < fraction).select("room_id", "mobile", "score")


def snapshot_changes(spark: SparkSession, tables_dir: str, old_day: str = "2024-01-30", new_day: str = "2024-01-31") -> DataFrame:
    """Rooms added, removed or repriced between two snapshot days."""
    return _snapshot_changes(read_table(spark, tables_dir, "room_snapshots"), old_day, new_day)


def room_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of the rooms: one row per unchanged period, from which every day can be restored."""
    return _room_versions(read_table(spark, tables_dir, "room_snapshots"))


def snapshot_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily quality report on the room snapshot."""
    return _snapshot_quality(read_table(spark, tables_dir, "room_snapshots"))


def renter_demand_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and transit line: contactable renters wanting the line against
    vacant rooms whose nearest line it is, to plan where to acquire rooms."""
    st = MatchingStages(spark, tables_dir)
    demand = (
        st.users()
        .where(F.col("city").isNotNull() & F.col("subway").isNotNull())
        .groupBy("city", F.col("subway").alias("line"))
        .agg(F.count_distinct("mobile").alias("renters"))
    )
    supply = (
        st.rooms()
        .where(F.col("city_name").isNotNull() & F.col("subway_line").isNotNull() & (F.col("subway_line") != ""))
        .groupBy(F.col("city_name").alias("city"), F.col("subway_line").alias("line"))
        .agg(F.count_distinct("room_id").alias("rooms"))
    )
    return demand.join(supply, ["city", "line"], "full").select(
        "city",
        "line",
        F.coalesce("renters", F.lit(0)).cast("bigint").alias("renters"),
        F.coalesce("rooms", F.lit(0)).cast("bigint").alias("rooms"),
    )


def exclusive_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewing plan: each room with at most one renter and each renter with at most one room, best scores first.

    All eligible pairs take part; the caps of the match lists don't apply.
    """
    return _exclusive_matches(MatchingStages(spark, tables_dir).scored())


def match_list_changes(spark: SparkSession, tables_dir: str, old_run: str = "2024-01-31 08:00:00", new_run: str = DEFAULT_MATCH_CONFIG.run_ts) -> DataFrame:
    """Renters new on a room's list since an earlier run, and renters gone from it.

    Both runs use the same stations, renters and statuses, each with the room
    snapshot of the day before it.  A pair on both lists gives no row, even if
    its score or rank differs.
    """
    runs = [MatchingStages(spark, tables_dir, DEFAULT_MATCH_CONFIG.with_(run_ts=run)).room_top() for run in (old_run, new_run)]
    pairs = [run.select("room_id", "mobile", "score", F.lit(change).alias("change")) for run, change in zip(runs, ("removed", "added"))]
    # A pair occurs once in each run, so whatever occurs once in both together has changed.
    found = pairs[0].unionByName(pairs[1]).groupBy("room_id", "mobile")
    counted = found.agg(F.count(F.lit(1)).alias("runs"), F.first("change").alias("change"), F.first("score").alias("score"))
    return counted.where(F.col("runs") == 1).select("room_id", "mobile", "change", "score")


ROOM_STATUS_REPORT = """
SELECT r.city_name, r.suite_status, count(*) AS pairs, count(DISTINCT p.mobile) AS renters
FROM pairs p JOIN rooms r ON p.room_id = r.room_id GROUP BY r.city_name, r.suite_status
"""


def sql_report(spark: SparkSession, tables_dir: str, sql: str = ROOM_STATUS_REPORT) -> DataFrame:
    """Run an analyst's SQL over the day's listed ``pairs`` and the vacant ``rooms``, one row a room.

    The default counts the listed pairs by the status of the room's flat.
    """
    st = MatchingStages(spark, tables_dir)
    pairs = st.room_top().select("room_id", "mobile", "score", "rank_in_room")
    return sql_over_views(spark, sql, pairs=pairs, rooms=st.rooms().dropDuplicates(["room_id"]))
