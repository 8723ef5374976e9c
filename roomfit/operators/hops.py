"""Stop counts between a room's block and a renter's wanted place.

Names resolve to the lowest station id of their city; counts come from an
outside table of (sub1, sub2, nums) rows, reduced to one count per ordered
pair.  All lookups are left joins against station-level dimensions, so the
annotated rows keep their number and order-independent identity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomfit.operators.transit import station_name_lookup

HOP_STATUSES = ("unknown_origin", "same", "unknown_station", "forward", "reverse", "unknown_pair")


def directed_hop_lookup(hops: DataFrame) -> DataFrame:
    """One count per ordered pair: the smallest listed count, and how many rows listed it."""
    return hops.groupBy("sub1", "sub2").agg(
        F.min("nums").alias("nums"), F.count(F.lit(1)).alias("listed")
    )


def _lookup(df: DataFrame, names: DataFrame, city_col: str, name_col: Column, out: str) -> DataFrame:
    n = names.select(
        F.col("city").alias(f"_{out}_city"), F.col("name").alias(f"_{out}_name"), F.col("station_id").alias(out)
    )
    joined = df.join(n, (F.col(city_col) == F.col(f"_{out}_city")) & (name_col == F.col(f"_{out}_name")), "left")
    return joined.drop(f"_{out}_city", f"_{out}_name")


def annotate_hops(
    df: DataFrame,
    stations: DataFrame,
    hops: DataFrame,
    city_col: str,
    origin_col: str,
    wanted_col: str,
    fallback_col: str,
) -> DataFrame:
    """Append ``subs_num`` and ``hop_status`` to every row of ``df``.

    origin = lookup(origin name); target = lookup(wanted name), or
    lookup(fallback name) when the first lookup fails.  The first rule that
    applies wins: unknown origin; same station (0); unknown target; forward
    count; reverse count; unknown pair.
    """
    names = station_name_lookup(stations)
    counts = directed_hop_lookup(hops).select("sub1", "sub2", "nums")
    out = _lookup(df, names, city_col, F.col(origin_col), "_origin")
    out = _lookup(out, names, city_col, F.col(wanted_col), "_wanted")
    out = _lookup(out, names, city_col, F.col(fallback_col), "_fallback")
    out = out.withColumn("_target", F.coalesce("_wanted", "_fallback"))
    fwd = counts.select(F.col("sub1").alias("_f1"), F.col("sub2").alias("_f2"), F.col("nums").alias("_fwd"))
    rev = counts.select(F.col("sub1").alias("_r1"), F.col("sub2").alias("_r2"), F.col("nums").alias("_rev"))
    out = out.join(fwd, (F.col("_origin") == F.col("_f1")) & (F.col("_target") == F.col("_f2")), "left")
    out = out.join(rev, (F.col("_target") == F.col("_r1")) & (F.col("_origin") == F.col("_r2")), "left")
    status = (
        F.when(F.col("_origin").isNull(), "unknown_origin")
        .when(F.col("_origin") == F.col("_target"), "same")
        .when(F.col("_target").isNull(), "unknown_station")
        .when(F.col("_fwd").isNotNull(), "forward")
        .when(F.col("_rev").isNotNull(), "reverse")
        .otherwise("unknown_pair")
    )
    subs = (
        F.when(status == "same", F.lit(0))
        .when(status == "forward", F.col("_fwd"))
        .when(status == "reverse", F.col("_rev"))
        .cast("int")
    )
    return out.select(*df.columns, subs.alias("subs_num"), status.alias("hop_status"))
