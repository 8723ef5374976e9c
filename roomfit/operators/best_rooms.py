"""Each renter's best rooms without forming all pairs.

A room's score falls with the distance between its price and the renter's
budget and with its stops from the wanted place; the amenities add at most what
the renter's wishes allow.  So once a renter has enough rooms near the budget,
the worst of these tells how far off a price can be and still do better:

1. Rooms are grouped by place, stops and price step.  Each renter first meets
   the groups around the budget.
2. The k-th best score found there bounds the groups that can hold better rooms,
   and the renter meets these, too.
3. Renters with too few rooms near the budget, or with several records under one
   mobile, meet all rooms in the price band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomfit.config import DEFAULT_MATCH_CONFIG, MatchConfig
from roomfit.functions.scores import most_amenity_points, scored_price
from roomfit.operators import matching as m
from roomfit.operators.ranking import top_k_per_group
from roomfit.operators.skew import spread_join
from roomfit.session import stored

#: Width of the price steps by which rooms are grouped.
PRICE_STEP = 100


def _step(price: Column) -> Column:
    return F.floor(price / F.lit(PRICE_STEP)).cast("int")


def _meet(near_rooms: DataFrame, renters: DataFrame, cfg: MatchConfig) -> DataFrame:
    """Scored rows of the renters and the rooms in the groups that ``u_groups`` lists as (stops, price step)."""
    wanted = renters.withColumn("u_group", F.explode("u_groups")).withColumns({"u_level": F.col("u_group.level"), "u_step": F.col("u_group.step")})
    partitions = int(renters.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = ["n_city", "n_neighbor", "r_rent_type", "level", "r_step"], ["u_city", "u_poiblock1", "u_rent_type", "u_level", "u_step"]
    pairs = spread_join(near_rooms, wanted.drop("u_groups", "u_group"), left, right, "r_room_id", partitions, cfg.pairs_per_task)
    return m.add_scores(pairs.where(m.all_rules(cfg)), cfg).select("u_mobile", "r_room_id", "level", "u_id", *m.SCORE_FIELDS)


def _groups(level: int, steps: Column) -> Column:
    return F.transform(steps, lambda step: F.struct(F.lit(level).alias("level"), step.alias("step")))


def best_rooms(rooms: DataFrame, neighbors: DataFrame, users: DataFrame, k: int, cfg: MatchConfig = DEFAULT_MATCH_CONFIG) -> DataFrame:
    """The ``k`` best rooms of each renter, as ``matching.user_top_rooms`` ranks them among all scored pairs."""
    rooms, users = rooms.select(*m.ROOM_FIELDS).distinct(), users.select(*m.RENTER_FIELDS).distinct()
    neighbors = neighbors.groupBy("city", "name", "neighbor").agg(F.min("level").alias("level"))
    r, n = m.room_side(rooms), m.neighbor_side(neighbors)
    near_rooms = r.join(n, (r["r_city_name"] == n["n_city"]) & (r["r_block"] == n["n_name"])).withColumn("r_step", _step(scored_price(cfg)))
    levels = range(cfg.neighbor_radius + 1)

    records = F.count(F.lit(1)).over(Window.partitionBy("u_mobile"))
    single = m.renter_side(users).withColumn("records", records).where((F.col("records") == 1) & F.col("u_price").isNotNull()).drop("records")
    budget = _step(F.col("u_price"))
    around = F.concat(*[_groups(level, F.sequence(budget - 1, budget + 1)) for level in levels])
    first = stored(_meet(near_rooms, single.withColumn("u_groups", around), cfg), "rooms-near-budget")

    worst = top_k_per_group(first.select("u_mobile", "score"), ["u_mobile"], [F.col("score").desc_nulls_last()], k, "rank")
    worst = worst.where((F.col("rank") == k) & F.col("score").isNotNull()).select("u_mobile", F.col("score").cast("double").alias("u_worst"))
    of_price, of_amenities = map(float, cfg.weights)

    def reach(level: int) -> Column:
        """How far a price may be off at so many stops for a room to reach the worst score; a little more for rounding."""
        most = of_price * (2 * cfg.primary_base - cfg.level_penalty * level) + of_amenities * most_amenity_points(cfg)
        return (most - F.col("u_worst")) / (of_price * float(cfg.price_factor)) + 0.01

    def farther_steps(level: int) -> Column:
        steps = F.sequence(_step(F.col("u_price") - reach(level)), _step(F.col("u_price") + reach(level)))
        return F.when(reach(level) >= 0, F.filter(steps, lambda step: F.abs(step - budget) > 1)).otherwise(F.array().cast("array<int>"))

    farther = F.concat(*[_groups(level, farther_steps(level)) for level in levels])
    bounded = stored(single.join(worst, "u_mobile").where(reach(0) <= cfg.price_band), "bounded-renters")
    better = _meet(near_rooms, bounded.withColumn("u_groups", farther), cfg)
    done = bounded.select("u_mobile")
    others = users.join(done.withColumnRenamed("u_mobile", "mobile"), "mobile", "left_anti")
    rest = m.add_scores(m.eligible_rows(rooms, neighbors, others, cfg), cfg).select(*first.columns)
    scored = first.join(done, "u_mobile", "left_semi").unionByName(better).unionByName(rest)
    return m.user_top_rooms(m.reduce_pairs(scored), k)
