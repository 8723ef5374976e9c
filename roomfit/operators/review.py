"""Review-label prediction for matches shown to reviewers.

The free-text review label is predicted from the labels of other matches of the
same kind: as many stops apart, with a price gap and rental types alike.  Labels
are counted per kind in a distributed aggregation, so remarks made only once
cost a row each, however many there are, and none is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roomfit.session import stored

#: How many other matches of one kind must share a label before it is predicted for that kind.
MIN_ALIKE = 3


def _reviewed(col: str = "judge"):
    return F.col(col).isNotNull() & (F.col(col) != "")


def _match_kinds() -> list[Column]:
    """What kind of match a row is, from the finest description to none at all; each has a bounded number of values."""

    def rental(name: str) -> Column:
        value = F.lower(F.trim(name))
        return F.when(value.isin("shared", "whole"), value).otherwise("other")

    gap = F.abs(F.col("room_price") - F.col("price"))
    # A band includes its upper end, like the price band of the matching.
    price = F.when(gap.isNull() | F.isnan(gap), -1).otherwise(F.least(F.ceil(gap / 500), F.lit(5)))
    types = F.concat_ws("/", rental("room_rent_type"), rental("rent_type"))
    stops = F.least("subs_num", F.lit(40))
    return [
        F.concat_ws("|", F.lit("stops"), types, price, stops, "hop_status"),
        F.concat_ws("|", F.lit("band"), types, price, F.coalesce(F.floor(stops / 4).cast("string"), F.lit("none"))),
        F.concat_ws("|", F.lit("price"), types, price),
        F.lit("any"),
    ]


def predict_review_labels(annotated: DataFrame) -> DataFrame:
    """Predict a label for every row, reviewed or not, from the other reviewed rows.

    ``annotated`` has review_id, room_price, price, room_rent_type, rent_type,
    judge, subs_num and hop_status.  A row gets the label that most other
    reviewed matches of its kind have; ties go to the label that sorts first.
    Kinds in which fewer than ``MIN_ALIKE`` other rows share that label give way
    to coarser ones.  A row's own label is taken out of the counts before they
    are used.  Returns review_id, judge and predicted, which is null only if no
    other row is reviewed.
    """
    kinds = _match_kinds()
    rows = stored(annotated.select("review_id", "judge", F.array(*kinds).alias("kinds")), "review-kinds")
    counts = rows.where(_reviewed()).select(F.explode("kinds").alias("kind"), "judge").groupBy("kind", "judge").agg(F.count("*").alias("n"))
    # Taking out one row's label can only bring the second label to the front.
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.desc("n"), "judge"))
    leading = counts.withColumn("place", place).where("place <= 2")
    first, second = (F.max(F.when(F.col("place") == k, F.struct("n", "judge"))) for k in (1, 2))
    leaders = stored(leading.groupBy("kind").agg(first.alias("first"), second.alias("second")), "review-labels")

    found = []
    for k in range(len(kinds)):
        here = leaders.select(F.col("kind").alias(f"_kind{k}"), F.col("first").alias(f"_first{k}"), F.col("second").alias(f"_second{k}"))
        rows = rows.join(F.broadcast(here), F.col("kinds")[k] == F.col(f"_kind{k}"), "left")
        top, next_top = F.col(f"_first{k}"), F.col(f"_second{k}")
        left = top["n"] - F.when(F.col("judge") == top["judge"], 1).otherwise(0)
        behind = (next_top["n"] > left) | ((next_top["n"] == left) & (next_top["judge"] < top["judge"]))
        least = MIN_ALIKE if k < len(kinds) - 1 else 1
        found.append(F.when(F.coalesce(behind, F.lit(False)), F.when(next_top["n"] >= least, next_top["judge"])).when(left >= least, top["judge"]))
    return rows.select("review_id", "judge", F.coalesce(*found).alias("predicted"))
