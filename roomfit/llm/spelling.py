"""Group spelling variants: words one edit apart, the rare one pointing to the frequent one.

Words at one edit share their first half or their last half.  So the vocabulary
is sorted twice, by the words and by the words read backwards, and split where
the halves change.  Each part is scanned for all of its words at once: a row of
the edit matrix, three cells wide, belongs to a beginning that neighbouring
words of the sorted list share, and is computed once for all of them.  Where all
three cells exceed one edit, the words with that beginning are skipped.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomfit.session import stored

LETTERS = "A-Za-zÀ-ÿ"
#: Different words that a task counts before it passes them on, and text that it searches at a time.
HELD_WORDS = 300_000
WINDOW_CHARS = 1 << 20
#: Words that one task compares, and words with one half in common beyond which that group is split.
WORDS_PER_TASK, WORDS_PER_GROUP = 200_000, 50_000
#: Words whose rows of the edit matrix are computed together.
SCANNED_WORDS = 20_000


def _count(min_length: int):
    words = re.compile(f"[{LETTERS}]{{{min_length},}}").findall
    gap = re.compile(f"[^{LETTERS}]").search

    def passed_on(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                text, start = text.as_py() or "", 0
                while start < len(text):
                    found = gap(text, start + WINDOW_CHARS)
                    end = found.start() if found else len(text)
                    counts.update(words(text, start, end))
                    start = end
                    if len(counts) > HELD_WORDS:
                        yield passed_on(counts)
                        counts.clear()
        yield passed_on(counts)

    return run


def count_words(documents: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """(word, n): the runs of Latin letters in all texts, A-Z as a-z, that are long and frequent enough."""
    found = documents.select(F.col("text").cast("string").alias("text")).mapInArrow(_count(min_length), "word string, n long")
    lowered = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return found.groupBy(lowered.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def near_pairs(words: list[str], length: int, half: int) -> np.ndarray:
    """Positions of the words one edit apart that share their first ``half`` characters, one column a pair.

    ``words`` are different, sorted, and of ``length`` or one character less;
    at least one word of each pair has that length.
    """
    codes = np.array(words, f"<U{length + 2}").view(np.uint32).reshape(len(words), length + 2)
    short = codes[:, length - 1] == 0
    shared = np.append(-1, (codes[1:] != codes[:-1]).argmax(1))
    pairs = [np.zeros((2, 0), np.int64)]
    scanned = np.flatnonzero(~short)
    for low in range(0, len(scanned), SCANNED_WORDS):
        # Words with the same beginning form a range of the list, named by its first word.  Its cells hold the edits between
        # that beginning and the scanned word's beginnings that are one character shorter, equally long, and one longer.
        word = scanned[low : low + SCANNED_WORDS]
        begins = np.flatnonzero(shared < half)
        first = begins[np.searchsorted(begins, word, "right") - 1]
        cells = np.repeat(np.array([[1], [0], [1]], np.int8), len(word), 1)
        for depth in range(half, length):
            if depth == length - 1:
                near = short[first] & (cells[2] == 1)
                pairs.append(np.stack([word[near], first[near]]))
            # Each range falls apart into those of the beginnings that are one character longer.
            ends = np.append(begins, len(words))[np.searchsorted(begins, first, "right")]
            begins = np.flatnonzero(shared <= depth)
            low_part, high_part = np.searchsorted(begins, first), np.searchsorted(begins, ends)
            parts = high_part - low_part
            parent = np.repeat(np.arange(len(word)), parts)
            first = begins[np.arange(len(parent)) + np.repeat(high_part - np.cumsum(parts), parts)]
            word, before, letter = word[parent], cells[:, parent], codes[first, depth]
            differs = [letter != codes[word, depth + k] for k in (-1, 0, 1)]
            shorter = np.minimum(before[1] + 1, before[0] + differs[0])
            equal = np.minimum(np.minimum(before[2], shorter) + 1, before[1] + differs[1])
            longer = np.minimum(equal + 1, before[2] + differs[2])
            cells = np.stack([shorter, equal, longer])
            alive = (cells.min(0) <= 1) & (letter != 0)
            word, first, cells = word[alive], first[alive], cells[:, alive]
        near = (cells[1] == 1) & (first > word)
        pairs.append(np.stack([word[near], first[near]]))
    return np.concatenate(pairs, axis=1)


def _halves(length):
    """How many characters the first halves of a pair have in common, if they do, and the last halves."""
    return length // 2, length - length // 2


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of the partition that has near words there: their number, and the most frequent one."""
    rows = pa.Table.from_batches(batches)
    if not len(rows):
        return
    length, backwards, cell, side, n = (rows.column(c).to_numpy() for c in ("length", "backwards", "cell", "side", "n"))
    change = (np.diff(length) != 0) | (np.diff(backwards) != 0) | (np.diff(cell) != 0)
    edges = [0, *(np.flatnonzero(change) + 1).tolist(), len(rows)]
    for low, high in zip(edges, edges[1:]):
        size, turned = int(length[low]), int(backwards[low])
        words, halves = rows.column("sorted").slice(low, high - low).to_pylist(), _halves(size)
        one, other = near_pairs(words, size, halves[turned])
        if turned:
            words = [w[::-1] for w in words]
            new = np.array([words[i][: halves[0]] != words[j][: halves[0]] for i, j in zip(one, other)], bool)
            one, other = one[new], other[new]
        part = side[low:high]
        apart = (part[one] == 0) | (part[one] != part[other])
        one, other = np.concatenate([one[apart], other[apart]]), np.concatenate([other[apart], one[apart]])
        if not len(one):
            continue
        rank = np.empty(len(words), np.int64)
        rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
        count = n[low:high]
        order = np.lexsort((rank[other], -count[other], one))
        found, first, near = np.unique(one[order], return_index=True, return_counts=True)
        best = other[order][first]
        yield pa.record_batch([pa.array([words[i] for i in found]), pa.array(near), pa.array([words[i] for i in best]), pa.array(count[best])], names=["word", "n_near", "near", "near_n"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For each word of (word, n) with words one edit away: their number ``n_near``, and the most frequent, ``near`` and ``near_n``.

    A group of words with one half in common is compared in one task, or in
    parts, two at a time, if it has more than ``WORDS_PER_GROUP``.  At most one
    group in so many rows is that large; only the sizes of these are broadcast.
    """
    rows = vocabulary.withColumn("length", F.explode(F.array(F.length("word"), F.length("word") + 1)))
    rows = rows.withColumn("backwards", F.explode(F.array(F.lit(0), F.lit(1))))
    rows = rows.withColumn("sorted", F.when(F.col("backwards") == 0, F.col("word")).otherwise(F.reverse("word")))
    first, last = F.floor(F.col("length") / 2).cast("int"), F.ceil(F.col("length") / 2).cast("int")
    rows = rows.withColumn("half", F.substring("sorted", F.lit(1), F.when(F.col("backwards") == 0, first).otherwise(last)))
    group = ["length", "backwards", "half"]
    large = rows.groupBy(*group).count().where(F.col("count") > WORDS_PER_GROUP)
    large = large.select(*group, F.ceil(F.col("count") / WORDS_PER_GROUP).cast("int").alias("parts"))
    rows = rows.join(F.broadcast(large), group, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.pmod(F.xxhash64("word"), "parts").cast("int")
    rows = rows.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cell = F.least("part", "other") * F.col("parts") + F.greatest("part", "other")
    rows = rows.withColumns({"cell": cell, "side": F.signum(F.col("part") - F.col("other")).cast("int")})
    tasks = max(int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions")), 4 * vocabulary.count() // WORDS_PER_TASK)
    dealt = rows.repartition(tasks, *group, "cell").sortWithinPartitions("length", "backwards", "cell", "sorted")
    found = dealt.select("length", "backwards", "cell", "side", "sorted", "n").mapInArrow(_scan, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return found.select("word", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))


def _last_forms(links: DataFrame) -> DataFrame:
    """Follow (word, root) links to their ends, doubling the steps each time.

    Counts grow tenfold from link to link, so a handful of rounds is enough.
    """
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = links.select("word", "root").join(ahead, "root", "left")
        links = stored(moved.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if links.where("moved").isEmpty():
            return links.select("word", "root")


def spelling_variants(documents: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Point each rare spelling in the texts of ``documents`` to the frequent word one edit away.

    Words are whole runs of ``LETTERS``, A-Z taken as a-z, of ``min_length``
    characters or more, that occur ``min_count`` times in all texts.  An edit
    inserts, deletes or replaces one character.  Returns one row a word: word,
    ``form`` (its most frequent near word, the first in code-point order of
    several, if that occurs ``ratio`` times as often; else null), ``root`` (the
    last form that forms lead to, the word itself if it has none), ``n``,
    ``n_near`` (near words) and ``form_n``.  Null and empty texts have no words,
    repeated rows count as often as they occur, and without words the result is
    empty.
    """
    vocabulary = stored(count_words(documents, min_length, min_count), "vocabulary")
    form = F.when(F.col("near_n") >= ratio * F.col("n"), F.col("near"))
    words = vocabulary.join(near_words(vocabulary), "word", "left").withColumn("form", form)
    words = stored(words.withColumn("form_n", F.when(F.col("form").isNotNull(), F.col("near_n"))), "near-words")
    roots = _last_forms(words.where("form is not null").select("word", F.col("form").alias("root")))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
