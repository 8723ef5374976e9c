"""Exact top-k search by inner product, scoring vectors block by block and leaving out blocks that can't matter.

Vectors lie in blocks of neighbouring ids.  A block keeps its largest and
smallest value in each dimension, so the sum of what these could add bounds
every score in it.  A query takes the blocks in the order of their bounds and
stops when the next bound is below its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roomfit.session import stored

TOP = 5
QUERY_STEP = 50
SCALE = 256
BLOCK_ROWS = 512
#: Blocks, and packs of queries, that one task holds.
BLOCKS_PER_TASK = 32
PACKS_PER_TASK = 16


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack runs of rows with the same number of dimensions into one row: ids and a matrix."""
    for batch in batches:
        ids, column = batch.column("vec_id").to_numpy(zero_copy_only=False), batch.column("vector")
        sizes, values = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy(zero_copy_only=False)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        rows = {"dims": [], "ids": [], "vectors": []}
        for dims in np.unique(sizes).tolist():
            same = np.flatnonzero(sizes == dims)
            for i in range(0, len(same), BLOCK_ROWS):
                part = same[i : i + BLOCK_ROWS]
                rows["dims"].append(dims)
                rows["ids"].append(ids[part].tobytes())
                rows["vectors"].append(values[starts[part][:, None] + np.arange(dims)].tobytes())
        yield pa.record_batch([pa.array(rows["dims"], pa.int64()), pa.array(rows["ids"], pa.binary()), pa.array(rows["vectors"], pa.binary())], names=list(rows))


def _matrices(rows: pd.DataFrame, dims: int) -> list[tuple[np.ndarray, np.ndarray]]:
    return [(np.frombuffer(i, np.int64), np.frombuffer(v, np.float64).reshape(-1, dims)) for i, v in zip(rows["ids"], rows["vectors"])]


def top_of_blocks(queries: np.ndarray, query_ids: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]], top: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The ``top`` best (ids, scores) of each query over the blocks, and how many blocks were scored for a query in all.

    Ties go to the smaller id.  Places without a vector have the score -inf.
    """
    high = np.array([v.max(axis=0) for _, v in blocks])
    low = np.array([v.min(axis=0) for _, v in blocks])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1)
    best = np.full((len(queries), top), -np.inf)
    names = np.full((len(queries), top), np.iinfo(np.int64).max)
    scored = 0
    for turn in range(len(blocks)):
        block_of = order[:, turn]
        open_ = bounds[np.arange(len(queries)), block_of] >= best[:, -1]
        if not open_.any():
            break
        for b in np.unique(block_of[open_]).tolist():
            asked = np.flatnonzero(open_ & (block_of == b))
            scored += len(asked)
            ids, vectors = blocks[b]
            scores = queries[asked] @ vectors.T
            scores[ids[None, :] == query_ids[asked][:, None]] = -np.inf
            least = best[asked, -1]
            if len(ids) > top:
                least = np.maximum(least, np.partition(scores, -top, axis=1)[:, -top])
            row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
            rows = np.concatenate([np.repeat(np.arange(len(asked)), top), row])
            all_scores = np.concatenate([best[asked].ravel(), scores[row, column]])
            all_names = np.concatenate([names[asked].ravel(), ids[column]])
            by = np.lexsort((all_names, -all_scores, rows))
            rank = np.arange(len(by)) - np.searchsorted(rows[by], rows[by])
            keep = by[rank < top]
            best[asked], names[asked] = all_scores[keep].reshape(-1, top), all_names[keep].reshape(-1, top)
    return names, best, scored


def _search(top: int):
    def run(blocks: pd.DataFrame, packs: pd.DataFrame) -> pd.DataFrame:
        found = {"query_id": [np.zeros(0, np.int64)], "vec_id": [np.zeros(0, np.int64)], "score": [np.zeros(0, np.int64)]}
        if len(blocks) and len(packs):
            dims = int(blocks["dims"].iloc[0])
            held = _matrices(blocks, dims)
            for ids, queries in _matrices(packs, dims):
                names, best, _ = top_of_blocks(queries, ids, held, top)
                real = best > -np.inf
                found["query_id"].append(np.repeat(ids, top)[real.ravel()])
                found["vec_id"].append(names[real])
                found["score"].append(best[real].astype(np.int64))
        return pd.DataFrame({name: np.concatenate(x) for name, x in found.items()})

    return run


def top_vectors(vectors: DataFrame, is_query: Column, top: int = TOP, scale: int = SCALE) -> DataFrame:
    """For each row of (vec_id, embedding) that ``is_query`` marks, the ``top`` rows with the highest inner product.

    Components x count as floor(scale * x), so scores are whole numbers (exact
    up to 2**53).  Rows with the query's own vec_id are no candidates.  Ties go
    to the smaller vec_id; fewer candidates give fewer rows.  Vectors that are
    null or empty, or hold nulls, NaN or infinities, take no part, nor do rows
    without vec_id; vectors meet only those with as many dimensions.
    Returns query_id, rank (from 1), vec_id and score.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & sound).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
        is_query.alias("asks"),
    )
    schema = "dims long, ids binary, vectors binary"
    blocks = rows.select("vec_id", "vector").repartitionByRange("vec_id").sortWithinPartitions("vec_id").mapInArrow(_packed, schema)
    blocks = stored(blocks.withColumn("number", F.monotonically_increasing_id()), "vector-blocks")
    # Few rows ask, so they are gathered into full packs.
    queries = rows.where("asks").select("vec_id", "vector").repartitionByRange(4, "vec_id").distinct().mapInArrow(_packed, schema)
    queries = stored(queries.withColumn("number", F.monotonically_increasing_id()), "query-packs")

    groups = max(1, -(-blocks.count() // BLOCKS_PER_TASK))
    shares = max(1, -(-queries.count() // PACKS_PER_TASK))
    blocks = blocks.withColumn("group", F.pmod(F.xxhash64("number"), F.lit(groups))).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    queries = queries.withColumn("share", F.pmod(F.xxhash64("number"), F.lit(shares)).cast("int")).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>")))
    keys = ["dims", "group", "share"]
    found = blocks.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(_search(top), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
