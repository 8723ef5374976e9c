"""Top-k per group.

``row_number() <= k`` over a window lets Spark insert a partial
``WindowGroupLimit`` before the shuffle (for k below the optimizer threshold),
so each map task forwards at most k rows per group: a hot group is cut down
where it is produced instead of in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered from 1."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
