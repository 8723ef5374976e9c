"""Remove long lines that many documents repeat, keeping each in one document.

The repeated lines are counted once and kept as sharded arrays: a minimal
perfect hash numbers a shard's line hashes, and plain arrays hold each line's
fingerprint, document count and keeper at that number.  Documents probe the
arrays with packed line hashes; only the hits travel back to the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomfit.llm.perfect_hash import PerfectHash
from roomfit.llm.rows import fresh_name, row_identity
from roomfit.llm.words import text_lines, text_slices
from roomfit.session import stored

#: Code points that a line must have to be removed.
MIN_CHARS = 40
#: Documents in which a line is found when it is removed.
MIN_DOCUMENTS = 5
#: Lines that one task probes or indexes at a time.
LINES_PER_SHARD = 1_000_000
#: A shard is probed by so many tasks at least; one with very common lines by as many as these need.
COPIES = 8

_U64 = np.uint64


def _long_lines(min_chars: int):
    """The distinct long lines of each row, as hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for part in text_slices(batch.column("text")):
                lines = text_lines(part)
                long = lines.key_chars >= min_chars
                keys += [np.unique(lines.keys[a:b][long[a:b]]).astype(np.int64) for a, b in zip(lines.first[:-1].tolist(), lines.first[1:].tolist())]
            column = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, keys)]), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *keys])))
            yield pa.record_batch([batch.column("identity"), batch.column("doc_id"), column], names=["identity", "doc_id", "lines"])

    return run


def _tasks_of_shard(rows: int, lines_per_task: int) -> int:
    """How many tasks share the probes of a shard whose repeated lines stand in so many rows."""
    return max(COPIES, -(-rows // lines_per_task))


def _index_shard(lines_per_task: int):
    def run(shard: pd.DataFrame) -> pd.DataFrame:
        keys = shard["line"].to_numpy(np.int64).astype(_U64)
        index = PerfectHash.build(keys)
        order = np.argsort(index.numbers(keys))
        sizes, packed = index.to_bytes()
        return pd.DataFrame(
            {
                "shard": [shard["shard"].iloc[0]],
                "tasks": [_tasks_of_shard(int(shard["rows"].sum()), lines_per_task)],
                "levels": [sizes],
                "bits": [packed],
                "fingerprints": [keys[order].tobytes()],
                "counts": [shard["documents"].to_numpy(np.int64)[order].tobytes()],
                "keepers": [shard["keeper"].to_numpy(np.int64)[order].tobytes()],
            }
        )

    return run


def _packed_probes(shards: int, crowded: dict[int, int]):
    """Pack each batch's lines by shard; ``crowded`` tells the number of tasks of shards that need more than COPIES."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for copy, batch in enumerate(batches):
            lines = batch.column("lines")
            keys = lines.flatten().to_numpy(zero_copy_only=False)
            repeats = np.diff(lines.offsets.to_numpy())
            identity = np.repeat(batch.column("identity").to_numpy(zero_copy_only=False), repeats)
            # A row without doc_id keeps none of its repeated lines.
            doc = np.repeat(batch.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False), repeats)
            shard = keys % shards
            order = np.argsort(shard, kind="stable")
            starts = np.flatnonzero(np.diff(shard[order], prepend=-1))
            cuts = list(zip(starts.tolist(), [*starts[1:].tolist(), len(keys)]))
            tasks = np.array([crowded.get(x, COPIES) for x in shard[order][starts].tolist()], np.int64)
            copies = (keys[:1].sum() + np.arange(len(cuts)) + copy) % tasks
            packed = [pa.array([x[order[a:b]].tobytes() for a, b in cuts], pa.binary()) for x in (identity, doc, keys)]
            yield pa.record_batch([pa.array(shard[order][starts], pa.int64()), pa.array(copies, pa.int64()), *packed], names=["shard", "copy", "identities", "docs", "keys"])

    return run


def _probe(min_documents: int):
    def run(arrays: pd.DataFrame, probes: pd.DataFrame) -> pd.DataFrame:
        hits = {"identity": [np.zeros(0, np.int64)], "line": [np.zeros(0, np.int64)]}
        if len(arrays):
            row = arrays.iloc[0]
            index = PerfectHash.from_bytes(list(row["levels"]), row["bits"])
            fingerprints, counts, keepers = (np.frombuffer(row[c], t) for c, t in (("fingerprints", _U64), ("counts", np.int64), ("keepers", np.int64)))
            for identities, docs, keys in zip(probes["identities"], probes["docs"], probes["keys"]):
                keys = np.frombuffer(keys, np.int64)
                at = index.numbers(keys.astype(_U64))
                hit = (at >= 0) & (fingerprints[at] == keys.astype(_U64)) & (counts[at] >= min_documents) & (keepers[at] != np.frombuffer(docs, np.int64))
                hits["identity"].append(np.frombuffer(identities, np.int64)[hit])
                hits["line"].append(keys[hit])
        return pd.DataFrame({name: np.concatenate(x) for name, x in hits.items()})

    return run


def _without_lines(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, dropped, n_lines, n_dropped = batch.column("text"), batch.column("dropped"), [], []
            kept: list[str | None] = []
            for part in text_slices(texts):
                lines = text_lines(part)
                for row, (a, b) in enumerate(zip(lines.first[:-1].tolist(), lines.first[1:].tolist()), part.first_row):
                    drop = dropped[row].values
                    n_lines.append(b - a)
                    if drop is None:
                        n_dropped.append(0)
                        kept.append(texts[row].as_py())
                        continue
                    gone = np.isin(lines.keys[a:b].astype(np.int64), drop.to_numpy(zero_copy_only=False)) & (lines.key_chars[a:b] >= min_chars)
                    n_dropped.append(int(gone.sum()))
                    left = zip(lines.starts[a:b][~gone].tolist(), lines.ends[a:b][~gone].tolist())
                    kept.append(b"\n".join(part.data[x:y].tobytes() for x, y in left).decode())
            columns = [batch.column(i) for i in range(batch.num_columns - 2)]
            yield pa.record_batch([*columns, pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], names=[*batch.schema.names[:-2], "text", "n_lines", "n_dropped"])

    return run


def crowded_shards(found: DataFrame, lines_per_task: int) -> dict[int, int]:
    """How many tasks must share the probes of each shard whose repeated lines are too many for COPIES tasks.

    ``found`` holds each repeated line's shard and number of rows.  There is at
    most one such shard for each ``COPIES * lines_per_task`` lines of all texts.
    """
    load = found.groupBy("shard").agg(F.sum("rows").alias("rows")).where(F.col("rows") > COPIES * lines_per_task)
    return {r.shard: _tasks_of_shard(r.rows, lines_per_task) for r in load.collect()}


def repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS, lines_per_task: int = LINES_PER_SHARD) -> DataFrame:
    """The lines that each row of (doc_id, text, source) loses: identity (see ``row_identity``) and dropped, their hashes."""
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), row_identity().alias("identity"))
    lines = stored(rows.mapInArrow(_long_lines(min_chars), "identity long, doc_id long, lines array<long>"), "long-lines")
    total = lines.agg(F.coalesce(F.sum(F.size("lines")), F.lit(0))).first()[0]
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")) // COPIES, total // lines_per_task, 1)
    found = stored(
        lines.select("doc_id", F.explode("lines").alias("line"))
        .groupBy("line")
        .agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper"), F.count("*").alias("rows"))
        .where(F.col("documents") >= min_documents)
        .withColumn("shard", F.pmod("line", F.lit(shards))),
        "repeated-lines",
    )
    crowded = crowded_shards(found, lines_per_task)
    arrays = found.groupBy("shard").applyInPandas(_index_shard(lines_per_task), "shard long, tasks long, levels array<long>, bits binary, fingerprints binary, counts binary, keepers binary")
    arrays = arrays.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1))).drop("tasks")
    probes = lines.mapInArrow(_packed_probes(shards, crowded), "shard long, copy long, identities binary, docs binary, keys binary")
    hits = arrays.groupBy("shard", "copy").cogroup(probes.groupBy("shard", "copy")).applyInPandas(_probe(min_documents), "identity long, line long")
    return hits.groupBy("identity").agg(F.collect_set("line").alias("dropped"))


def drop_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Remove from ``text`` the lines that ``min_documents`` or more documents hold, except in the largest doc_id.

    Lines are compared without white space at their ends and with A-Z as a-z;
    shorter ones than ``min_chars`` code points stay.  Returns the columns of
    ``documents`` (doc_id, text, source and any others) and n_lines and
    n_dropped, which replace columns of these names.  Null texts count as one
    empty line and stay null; rows that repeat a doc_id count as one document,
    and rows without doc_id as none.
    """
    return without_lines(documents, repeated_lines(documents, min_chars, min_documents), min_chars)


def without_lines(documents: DataFrame, drops: DataFrame, min_chars: int = 0, only_listed: bool = False) -> DataFrame:
    """Remove from each text the lines whose hashes ``drops`` (identity, dropped) lists for its row.

    Rows that ``drops`` doesn't list stay whole, or go with ``only_listed``.
    Returns the columns of ``documents``, n_lines and n_dropped like ``drop_repeated_lines``.
    """
    name = fresh_name(documents, "identity")
    drops = drops.select(F.col("identity").alias(name), "dropped")
    others = [c for c in documents.columns if c not in ("text", "n_lines", "n_dropped")]
    rest = fresh_name(documents, "rest")
    rows = (
        documents.withColumn(name, row_identity())
        .select(F.struct(*others).alias(rest), F.col("text").cast("string").alias("text"), name)
        .join(drops, name, "inner" if only_listed else "left")
        .select(rest, "text", "dropped")
    )
    schema = f"{rest} {rows.schema[rest].dataType.simpleString()}, text string, n_lines long, n_dropped long"
    out = rows.mapInArrow(_without_lines(min_chars), schema)
    columns = [F.col("text") if c == "text" else F.col(rest)[c].alias(c) for c in documents.columns if c not in ("n_lines", "n_dropped")]
    return out.select(*columns, "n_lines", "n_dropped")


def deduplicated_lines(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_lines before dropping, n_dropped, and the SHA-256 of the text that is left."""
    kept = drop_repeated_lines(documents.select("doc_id", "text", "source"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with its own columns, without repeated lines; n_chars, if there is one, counts what is left."""
    return with_own_columns(drop_repeated_lines(documents), documents)


def with_own_columns(shortened: DataFrame, documents: DataFrame) -> DataFrame:
    """Texts without some of their lines, with the columns of ``documents``; n_chars, if there is one, counts what is left."""
    kept = shortened.select(*documents.columns)
    if "n_chars" not in documents.columns:
        return kept
    changed = F.when(F.col("text").isNotNull(), F.length("text")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", changed.cast(documents.schema["n_chars"].dataType))
