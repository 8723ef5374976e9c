"""Transit graph searches as iterative DataFrame jobs.

Both searches run one round per step of graph distance (metro networks have
a small diameter).  Every round materialises its new rows with a reliable
checkpoint in the shared work folder, so lineage stays short and a lost
executor only recomputes the current round.  The driver loop only checks
whether a round produced rows; no data passes through it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomfit.operators.transit import adjacent_stops
from roomfit.session import checkpointed


def fewest_stops(links: DataFrame) -> DataFrame:
    """Fewest stops between every two connected station ids of the line graph.

    Breadth-first search from all stations at once: round k joins the pairs
    first reached in round k-1 with the one-stop edges and keeps pairs not
    reached before.  Changing lines at one station id costs nothing.
    Output: ``src, dst, hops`` for src != dst.
    """
    spark = links.sparkSession
    edges = checkpointed(adjacent_stops(links), spark)
    nodes = links.select(F.col("subway_id").alias("src")).distinct()
    frontier = checkpointed(nodes.select("src", F.col("src").alias("dst"), F.lit(0).alias("hops")), spark)
    # Pairs reached so far: the union of the checkpointed rounds, so its lineage is a list of scans.
    reached = [frontier]
    k = 0
    while True:
        k += 1
        # Edges go both ways, so a step leads at most one stop back: the last two rounds hold all known pairs it can meet.
        known = reduce(DataFrame.unionByName, reached[-2:]).select("src", "dst")
        step = (
            frontier.join(edges, frontier["dst"] == edges["a"])
            .select("src", F.col("b").alias("dst"))
            .distinct()
        )
        new = checkpointed(step.join(known, ["src", "dst"], "left_anti").withColumn("hops", F.lit(k)), spark)
        if new.isEmpty():
            break
        reached.append(new)
        frontier = new
    return reduce(DataFrame.unionByName, reached).where(F.col("src") != F.col("dst"))


def station_hop_counts(stations: DataFrame, links: DataFrame) -> DataFrame:
    """Fewest stops between every two station records of the same city."""
    dist = fewest_stops(links)
    s1 = stations.where(F.col("city").isNotNull()).select(F.col("id").alias("sub1"), F.col("city"))
    s2 = stations.where(F.col("city").isNotNull()).select(F.col("id").alias("sub2"), F.col("city").alias("city2"))
    return (
        dist.join(s1, dist["src"] == s1["sub1"])
        .join(s2, dist["dst"] == s2["sub2"])
        .where(F.col("city") == F.col("city2"))
        .select("city", "sub1", "sub2", F.col("hops").cast("int").alias("hops"))
    )


def connected_components(stations: DataFrame, links: DataFrame) -> DataFrame:
    """Smallest node id of each node's connected group through the lines.

    Nodes are every station id and every linked id.  Labels start as the node
    id; each round a node takes the smallest label among itself and its
    neighbours, until no label changes.
    """
    spark = links.sparkSession
    edges = checkpointed(adjacent_stops(links), spark)
    nodes = stations.select(F.col("id").alias("node")).unionByName(
        links.select(F.col("subway_id").alias("node"))
    ).distinct()
    labels = checkpointed(nodes.select("node", F.col("node").alias("label")), spark)
    while True:
        offered = (
            labels.join(edges, labels["node"] == edges["a"])
            .select(F.col("b").alias("node"), F.col("label").alias("offer"))
            .groupBy("node")
            .agg(F.min("offer").alias("offer"))
        )
        updated = labels.join(offered, "node", "left").select(
            "node",
            F.least("label", F.coalesce("offer", "label")).alias("label"),
            (F.coalesce("offer", "label") < F.col("label")).alias("_changed"),
        )
        updated = checkpointed(updated, spark)
        if updated.where("_changed").isEmpty():
            labels = updated.drop("_changed")
            break
        labels = updated.drop("_changed")
    return labels.select(F.col("node").alias("station_id"), F.col("label").alias("component_id"))
