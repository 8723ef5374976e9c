"""Prices at which rooms that suit nobody would suit somebody."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomfit.config import DEFAULT_MATCH_CONFIG, MatchConfig
from roomfit.operators import matching as m
from roomfit.session import stored

#: What the eligibility rules read of a renter.
RULE_FIELDS = ("city", "poiblock1", "price", "rent_type", "plan_months", "contract_blacklist", "dk_blacklist")


def distinct_wishes(users: DataFrame) -> DataFrame:
    """One row for all renters whom the eligibility rules can't tell apart, in the columns of renters."""
    told_apart = users.select(*RULE_FIELDS).distinct()
    others = [F.lit(None).cast(users.schema[f].dataType).alias(f) for f in m.RENTER_FIELDS if f not in RULE_FIELDS]
    return told_apart.select("*", *others)


def nearest_prices(rooms: DataFrame, neighbors: DataFrame, users: DataFrame, cfg: MatchConfig = DEFAULT_MATCH_CONFIG) -> DataFrame:
    """For each room with candidates but no eligible renter, the nearest price at which one is eligible.

    Of two equally near prices the lower one counts.  ``needed_price`` is null
    where other rules exclude every candidate, or no candidate has a budget.
    Rooms meet one row for each different wish, not one for each renter.
    """
    rooms = rooms.select(*m.ROOM_FIELDS).distinct()
    wishes = stored(distinct_wishes(users), "distinct-wishes")
    suited = m.eligible_rows(rooms, neighbors, wishes, cfg).select(F.col("r_room_id").alias("room_id")).distinct()
    unsuited = stored(
        rooms.join(m.rooms_with_candidates(rooms, neighbors, wishes), "room_id", "left_semi").join(suited, "room_id", "left_anti"),
        "unsuited-rooms",
    )
    rules = m.rule_checks(cfg)
    del rules["price_band"]
    pairs = m.candidate_rows(unsuited, neighbors, wishes.where("price IS NOT NULL"), cfg)
    for passed in rules.values():
        pairs = pairs.where(passed)
    price, budget = F.col("r_price"), F.col("u_price")
    # Nobody is eligible at the present price, so every budget lies wholly above or below it.
    nearest = pairs.groupBy(F.col("r_room_id").alias("room_id")).agg(
        F.max(F.when(budget < price, budget + cfg.price_band)).cast("decimal(13,2)").alias("lower"),
        F.min(F.when(budget > price, budget - cfg.price_band)).cast("decimal(13,2)").alias("higher"),
    )
    take_lower = F.col("higher").isNull() | (F.col("price") - F.col("lower") <= F.col("higher") - F.col("price"))
    needed = F.when(take_lower, F.col("lower")).otherwise(F.col("higher")).alias("needed_price")
    return unsuited.select("room_id", "price").distinct().join(nearest, "room_id", "left").select("room_id", "price", needed)
