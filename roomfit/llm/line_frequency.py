"""Quality rules for documents: text statistics and lines that a host repeats.

Navigation bars, notices and other boilerplate are lines that many different
documents of one host hold.  The lines' hashes are counted per host; lines above
the limit are removed, and a document of which too little is left is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomfit.llm.line_dedup import with_own_columns, without_lines
from roomfit.llm.rows import row_identity
from roomfit.llm.words import SPACE, count_before, hash_spans, shingle_hashes, spans, text_lines, text_slices
from roomfit.session import stored

MIN_WORDS = 50
#: Most words, in percent, that may lie in repeated three-word windows.
MAX_REPEAT_PERCENT = 50
#: A line is boilerplate if it stands in more than this share of its host's different documents ...
MAX_LINE_PERCENT = 1
#: ... and in more than this many.
MAX_LINE_DOCUMENTS = 20
#: Least words, in percent, that must be left without boilerplate lines.
MIN_LEFT_PERCENT = 50

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_SCHEMA = f"doc_id long, host string, identity long, copied long, {_STATISTICS}, lines array<struct<line: long, words: long>>"


def _repeated(values: np.ndarray) -> np.ndarray:
    """Which values occur twice or more."""
    _, at, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[at] > 1


def repeated_window_words(words: np.ndarray, size: int = 3) -> int:
    """Words that lie in a window of ``size`` words found twice or more in the text."""
    if len(words) <= size:
        return 0
    again = np.flatnonzero(_repeated(shingle_hashes(words, size)))
    covered = np.zeros(len(words), bool)
    for k in range(size):
        covered[again + k] = True
    return int(covered.sum())


def _text_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    line_type = pa.struct([("line", pa.int64()), ("words", pa.int64())])
    for batch in batches:
        columns: list[list[int]] = [[], [], [], [], []]
        line_keys, line_words, line_ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [0]
        for part in text_slices(batch.column("text")):
            starts, ends = spans(~SPACE[part.data], part.offsets)
            words = hash_spans(part.data, starts, ends, fold_case=False)
            first = np.searchsorted(starts, part.offsets).tolist()
            chars = count_before(((part.data & 0xC0) != 0x80) & ~SPACE[part.data], part.offsets)
            symbols = count_before(_SYMBOLS[part.data], part.offsets)
            lines = text_lines(part)
            whole = hash_spans(part.data, lines.starts, lines.ends, fold_case=False)
            per_line = np.searchsorted(starts, lines.ends) - np.searchsorted(starts, lines.starts)
            for row, (a, b) in enumerate(zip(first[:-1], first[1:])):
                here = slice(lines.first[row], lines.first[row + 1])
                filled = per_line[here] > 0
                keys, at = np.unique(lines.keys[here][filled], return_inverse=True)
                values = (
                    b - a,
                    int(chars[row + 1] - chars[row]),
                    int(symbols[row + 1] - symbols[row]),
                    int(filled.sum()) - len(np.unique(whole[here][filled])),
                    repeated_window_words(words[a:b]),
                )
                for column, value in zip(columns, values):
                    column.append(value)
                line_keys.append(keys.astype(np.int64))
                line_words.append(np.bincount(at, weights=per_line[here][filled], minlength=len(keys)).astype(np.int64))
                line_ends.append(line_ends[-1] + len(keys))
        lines_column = pa.ListArray.from_arrays(
            pa.array(line_ends, pa.int32()),
            pa.StructArray.from_arrays([pa.array(np.concatenate(line_keys)), pa.array(np.concatenate(line_words))], fields=list(line_type)),
        )
        arrays = [batch.column(c) for c in ("doc_id", "host", "identity", "copied")] + [pa.array(c, pa.int64()) for c in columns] + [lines_column]
        names = ["doc_id", "host", "identity", "copied", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines"]
        yield pa.record_batch(arrays, names=names)


def judge_documents(
    documents: DataFrame,
    max_line_percent: int = MAX_LINE_PERCENT,
    max_line_documents: int = MAX_LINE_DOCUMENTS,
    min_left_percent: int = MIN_LEFT_PERCENT,
) -> DataFrame:
    """Judge each row of (doc_id, text, source) by its words and by its host's boilerplate; the source is the host.

    Lines are compared without white space at their ends and with A-Z as a-z.
    A line's frequency in a host is the number of different texts that hold it.
    Copies of one text count once, so a text that was copied often isn't taken
    for boilerplate.

    A document is kept if it passes the base rules and still has ``MIN_WORDS``
    words, and ``min_left_percent`` of its own, without boilerplate lines.

    Returns doc_id, identity (see ``row_identity``), n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, common_lines (hashes of its
    boilerplate lines, null if none), n_common_words (words in these),
    base_failed and kept.  Null texts have no words and fail; rows without a
    source share one host; repeated rows are judged alike; an empty table gives
    an empty one.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("source").cast("string").alias("source"))
    judged = rows.select("doc_id", "text", F.col("source").alias("host"), row_identity().alias("identity"), F.xxhash64("text").alias("copied")).mapInArrow(_text_statistics, _SCHEMA)
    judged = stored(judged.withColumn("row", F.monotonically_increasing_id()).withColumn("host", F.xxhash64(F.col("host").isNull(), "host")), "text-statistics")

    lines = judged.select("row", "host", "copied", F.explode("lines").alias("l")).select("row", "host", "copied", "l.line", "l.words")
    hosts = judged.where("n_words > 0").select("host", "copied").distinct().groupBy("host").agg(F.count("*").alias("texts"))
    common = (
        lines.select("host", "line", "copied")
        .distinct()
        .groupBy("host", "line")
        .agg(F.count("*").alias("found"))
        .where(F.col("found") > max_line_documents)
        .join(hosts, "host")
        .where(F.col("found") * 100 > F.col("texts") * max_line_percent)
        .select("host", "line")
    )
    removed = lines.drop("copied").join(common, ["host", "line"]).groupBy("row").agg(F.sum("words").alias("n_common_words"), F.collect_list("line").alias("common_lines"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)
    left = F.col("n_words") - F.col("n_common_words")
    return (
        judged.drop("lines", "copied", "host")
        .join(removed, "row", "left")
        .withColumn("n_common_words", F.coalesce("n_common_words", F.lit(0)))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~base_failed & (left >= MIN_WORDS) & (left * 100 >= F.col("n_words") * min_left_percent))
        .drop("row")
    )


def clean_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that ``judge_documents`` keeps, with all their columns, without their boilerplate lines.

    n_chars, if there is such a column, counts what is left of the text.
    """
    kept = judge_documents(documents).where("kept").select("identity", F.coalesce("common_lines", F.array().cast("array<long>")).alias("dropped"))
    return with_own_columns(without_lines(documents, kept.dropDuplicates(["identity"]), only_listed=True), documents)
