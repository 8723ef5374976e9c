"""Where to acquire rooms next: stations in the order in which each helps most unserved renters.

Renters of a city who want the same places are served by the same stations, so
Spark first counts renters by the set of places they want.  What is left of a
city grows with its stations, not with its renters; one task for each city then
chooses the stations one after another.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PLAN = "city string, step int, name string, new_renters long"


def _choose(demand: pd.DataFrame, reach: pd.DataFrame) -> pd.DataFrame:
    """Stations of one city by the renters that each adds to those of all earlier ones."""
    wanting: dict[str, list[int]] = {}
    for group, places in enumerate(demand["places"]):
        for place in places:
            wanting.setdefault(place, []).append(group)
    groups: dict[str, set[int]] = {}
    for name, neighbor in zip(reach["name"], reach["neighbor"]):
        groups.setdefault(name, set()).update(wanting.get(neighbor, ()))
    renters, left, plan = demand["renters"].tolist(), set(range(len(demand))), []

    def added(name: str) -> int:
        return sum(renters[group] for group in groups[name] & left)

    # What a station adds only ever falls, so the first one whose number still holds is the best.
    queue = [(-added(name), name) for name in groups]
    heapq.heapify(queue)
    while queue:
        before, name = heapq.heappop(queue)
        now = added(name)
        if now == -before and now:
            plan.append((len(plan) + 1, name, now))
            left -= groups[name]
        elif now:
            heapq.heappush(queue, (-now, name))
    found = pd.DataFrame(plan, columns=["step", "name", "new_renters"])
    found.insert(0, "city", demand["city"].iloc[0] if len(demand) else None)
    return found


def acquisition_plan(wishes: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Order the stations of each city by the renters that a room there would newly reach.

    ``wishes`` holds (city, mobile, poiblock1) of the unserved renters, and
    ``neighbors`` the places (neighbor) that a room at a station (city, name)
    serves.  Each step takes the station that reaches most renters whom no
    earlier one reaches, ties the smallest name; stations that add nobody are
    left out.  Repeated rows change nothing, and nulls match nothing.
    """
    reach = neighbors.select("city", "name", "neighbor").dropna().distinct()
    served = reach.select("city", F.col("neighbor").alias("poiblock1")).distinct()
    places = (
        wishes.select("city", "mobile", "poiblock1")
        .join(served, ["city", "poiblock1"], "left_semi")
        .groupBy("city", "mobile")
        .agg(F.array_sort(F.collect_set("poiblock1")).alias("places"))
    )
    demand = places.groupBy("city", "places").agg(F.count("*").alias("renters"))
    return demand.groupBy("city").cogroup(reach.groupBy("city")).applyInPandas(_choose, _PLAN)
