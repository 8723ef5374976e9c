"""Exclusive matches: at most one renter for each room and one room for each renter.

The plain rule goes through all pairs from best to worst and takes each pair
whose room and renter are both free.  The same pairs come out when every round
takes, everywhere at once, the pairs that are the best left for both their room
and their renter, and removes both from the rest.

Where many preferences hang on each other like links of a chain, such a round
takes few pairs.  Then, and for the last few pairs, one task goes through a
bounded number of the best pairs left in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomfit.operators.ranking import top_k_per_group
from roomfit.session import stored

#: Pairs that one task goes through in order.
ORDERED_PAIRS = 100_000
#: A round that leaves more than this share of the pairs is followed by one in order.
SLOW_ROUND = 0.9


def _best_first():
    return [F.col("score").desc_nulls_last(), F.col("room_id").asc(), F.col("mobile").asc()]


def _both_best(pairs: DataFrame) -> DataFrame:
    """Pairs that come first among the pairs of their room and among those of their renter."""
    of_room = top_k_per_group(pairs, ["room_id"], _best_first(), 1, "rank").drop("rank")
    of_renter = top_k_per_group(pairs, ["mobile"], _best_first(), 1, "rank").select("room_id", "mobile")
    return of_room.join(of_renter, ["room_id", "mobile"])


def _take_free(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rooms, renters = set(), set()
    for batch in batches:
        free = []
        for row, (room, renter) in enumerate(zip(batch.column("room_id").to_pylist(), batch.column("mobile").to_pylist())):
            if room not in rooms and renter not in renters:
                rooms.add(room)
                renters.add(renter)
                free.append(row)
        yield batch.take(pa.array(free, pa.int64()))


def _in_order(pairs: DataFrame, size: int) -> DataFrame:
    """What the plain rule takes among the ``size`` best pairs; worse pairs have no say in that."""
    best = pairs.orderBy(*_best_first()).limit(size).coalesce(1).sortWithinPartitions(*_best_first())
    return best.mapInArrow(_take_free, pairs.schema)


def exclusive_matches(scored: DataFrame, ordered_pairs: int = ORDERED_PAIRS) -> DataFrame:
    """Choose pairs of (room_id, mobile, score), best scores first, so that no room and no renter is chosen twice.

    Ties go to the lower room id, then to the lower mobile as text; pairs
    without a score come last.  Each round is stored in the work folder, so
    that a lost executor costs one round at most.
    """
    left = stored(scored.select("room_id", "mobile", "score"), "exclusive-pairs")
    size, slow, chosen = left.count(), False, [left.limit(0)]
    while size:
        taken = _in_order(left, ordered_pairs) if slow or size <= ordered_pairs else _both_best(left)
        chosen.append(stored(taken, "exclusive-chosen"))
        free = left.join(chosen[-1].select("room_id"), "room_id", "left_anti").join(chosen[-1].select("mobile"), "mobile", "left_anti")
        left = stored(free.select("room_id", "mobile", "score"), "exclusive-pairs")
        before, size = size, left.count()
        slow = size > SLOW_ROUND * before
    return reduce(DataFrame.unionByName, chosen)
