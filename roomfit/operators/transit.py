"""Transit network operators: line membership, positions and neighbours.

The station tables are small dimensions (they grow with the number of cities,
not with rooms or renters).  Windows are partitioned by line, whose length is
bounded by the physical network, so no window group can grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_station_lines(stations: DataFrame, links: DataFrame) -> DataFrame:
    """Full outer join of stations and their line memberships.

    Keeps stations on no line (link columns NULL) and links whose station is
    unknown (station columns NULL).
    """
    s = stations.select("id", "city", "name")
    lk = links.select("subway_id", "subway_line_id", "station_sort_no")
    return s.join(lk, s["id"] == lk["subway_id"], "full")


def position_in_line(links: DataFrame) -> DataFrame:
    """Number every line's stations from one in sort-number order; gaps do not matter."""
    w = Window.partitionBy("subway_line_id").orderBy("station_sort_no")
    return links.select(
        "subway_line_id",
        "subway_id",
        "station_sort_no",
        F.row_number().over(w).cast("int").alias("line_position"),
    )


def line_neighbors(stations: DataFrame, links: DataFrame, radius: int = 2) -> DataFrame:
    """Each station record on each line with itself and the stations up to
    ``radius`` positions away on the same line.

    One window pass over the joined rows replaces a self-join per offset.
    Positions count, not sort-number gaps.  A position held by a link without
    station, or a station with a NULL name, gives no row but still counts.
    Rows without a line get only their level-0 row; there are no transfers
    and no wrap-around.

    Output: ``station_id, city, name, line, neighbor, level``.
    """
    joined = join_station_lines(stations, links)
    # Stations on no line have no neighbours; each is a group of its own instead of all being one.
    alone = F.when(F.col("subway_line_id").isNull(), F.col("id"))
    w = Window.partitionBy("subway_line_id", alone).orderBy("station_sort_no")
    on_line = F.col("subway_line_id").isNotNull()
    shifts = []
    for k in range(1, radius + 1):
        shifts.append((f"_before_{k}", k, F.lag("name", k).over(w)))
        shifts.append((f"_after_{k}", k, F.lead("name", k).over(w)))
    windowed = joined.select(
        "id", "city", "name", "subway_line_id", *[F.when(on_line, c).alias(n) for n, _, c in shifts]
    )
    offsets = [F.struct(F.col("name").alias("neighbor"), F.lit(0).alias("level"))]
    offsets += [F.struct(F.col(n).alias("neighbor"), F.lit(k).alias("level")) for n, k, _ in shifts]
    exploded = windowed.select(
        F.col("id").alias("station_id"),
        "city",
        "name",
        F.col("subway_line_id").alias("line"),
        F.explode(F.array(*offsets)).alias("n"),
    )
    return exploded.where((F.col("n.level") == 0) | F.col("n.neighbor").isNotNull()).select(
        "station_id",
        "city",
        "name",
        "line",
        F.col("n.neighbor").alias("neighbor"),
        F.col("n.level").cast("int").alias("level"),
    )


def station_line_membership(stations: DataFrame, links: DataFrame) -> DataFrame:
    """Stations with their lines, keeping unmatched rows of both sides."""
    return join_station_lines(stations, links).select(
        "id", "city", "name", "subway_id", "subway_line_id", "station_sort_no"
    )


def stations_in_city(stations: DataFrame, city: str) -> DataFrame:
    """Station records of one city: id, name and coordinates."""
    return stations.where(F.col("city") == F.lit(city)).select("id", "name", "lng_lat")


def station_name_lookup(stations: DataFrame) -> DataFrame:
    """One station id per (city, name): the lowest id among its records."""
    return (
        stations.where(F.col("city").isNotNull() & F.col("name").isNotNull())
        .groupBy("city", "name")
        .agg(F.min("id").alias("station_id"), F.count(F.lit(1)).alias("records"))
    )


def orphan_links(stations: DataFrame, links: DataFrame) -> DataFrame:
    """Links naming no station, and stations on no line."""
    s = stations.select("id")
    lk = links.select("subway_id", "subway_line_id", "station_sort_no")
    without_station = lk.join(s, lk["subway_id"] == s["id"], "left_anti").select(
        F.lit("link_without_station").alias("kind"),
        F.col("subway_id").alias("station_id"),
        "subway_line_id",
        "station_sort_no",
    )
    without_link = s.join(lk, s["id"] == lk["subway_id"], "left_anti").select(
        F.lit("station_without_link").alias("kind"),
        F.col("id").alias("station_id"),
        F.lit(None).cast("bigint").alias("subway_line_id"),
        F.lit(None).cast("bigint").alias("station_sort_no"),
    )
    return without_station.unionByName(without_link)


def adjacent_stops(links: DataFrame) -> DataFrame:
    """Undirected one-stop edges between stations at adjacent positions of a line."""
    w = Window.partitionBy("subway_line_id").orderBy("station_sort_no")
    nxt = links.select(
        F.col("subway_id").alias("a"), F.lead("subway_id", 1).over(w).alias("b")
    ).where(F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    return nxt.unionByName(nxt.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
