"""Exact Jaccard join of texts on their word shingles, and the groups it links.

The universe of shingle hashes is cut into segments, finer for larger sets.
Two sets that reach the threshold differ in few shingles, so among enough
segments at least one holds the same subset in both, or subsets that differ in
one shingle.  Only sets that share such a segment are compared:

1. one pass over the texts takes each set's size, identity and parity sketch,
   and how often each part of the universe is used;
2. a second pass lists for each set the hashes of its segment subsets.
   Segments are taken in one common order, cheap ones first, until they cover
   the largest allowed difference.  Where passages shared by many texts spoil
   too many segments of a size band, the clean ones also list their
   one-deletion neighbourhoods, which count double, so that the spoilt ones
   are rarely needed;
3. sets that share a subset are compared with one leader of that subset.  Many
   texts that hold one passage share its subsets without being near duplicates,
   so sets still in different groups are compared only if they also share one
   of their rarest shingles, as all sets that reach the threshold do: first
   with one set for each such shingle, then with all.  The parity sketch rejects
   most pairs (it never rejects a pair that reaches the threshold); the rest is
   compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roomfit.llm.components import connected_components
from roomfit.llm.rows import fresh_name, row_identity
from roomfit.llm.words import mix, shingle_sets
from roomfit.session import stored

SHINGLE_WORDS = 5
#: Least similarity of linked texts, in percent.
MIN_PERCENT = 75
#: The universe is watched in 2**LOAD_BITS parts of equal size.
LOAD_BITS = 17
#: Keys that one task gathers when subsets are matched.
KEYS_PER_TASK = 2_000_000

_U64 = np.uint64
_PROFILE = "doc_id long, row long, n_shingles long, node long, sketch binary, load binary"


def max_difference(size: int, other: int, min_percent: int) -> int:
    """Most shingles that may be in only one of two sets of these sizes at the threshold."""
    return (size + other) * (100 - min_percent) // (100 + min_percent)


def set_identity(shingles: np.ndarray) -> int:
    """A 64-bit hash of a whole shingle set."""
    return int(mix(np.array([mix(shingles).sum(dtype=_U64) + _U64(len(shingles))]))[0].astype(np.int64))


def parity_sketch(shingles: np.ndarray) -> bytes:
    """For each of 2**k equal parts of the universe (2 or more for each shingle), whether it holds an odd number."""
    bits = max(3, (2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles >> _U64(64 - bits)).astype(np.int64), minlength=1 << bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """A lower bound of the number of shingles in only one of two sets, from their sketches."""
    x, y = sorted((np.unpackbits(np.frombuffer(s, np.uint8)) for s in (a, b)), key=len)
    if len(y) > len(x):
        y = np.bitwise_xor.reduce(y.reshape(len(x), -1), axis=1)
    return int(np.count_nonzero(x != y))


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    load, seen = np.zeros(1 << LOAD_BITS, np.int64), set()
    schema = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()), ("sketch", pa.binary()), ("load", pa.binary())])
    for batch in batches:
        sizes, nodes, sketches = [], [], []
        for s in shingle_sets(batch.column("text"), SHINGLE_WORDS):
            sizes.append(len(s))
            nodes.append(set_identity(s) if len(s) else None)
            sketches.append(parity_sketch(s) if len(s) else None)
            if nodes[-1] not in seen:
                # Copies are matched by their identity and make no comparisons.
                seen.add(nodes[-1])
                np.add.at(load, (s >> _U64(64 - LOAD_BITS)).astype(np.int64), 1)
        yield pa.record_batch([batch.column("doc_id"), batch.column("row"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(sketches, pa.binary()), pa.nulls(len(sizes), pa.binary())], schema=schema)
    yield pa.record_batch([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([load.tobytes()])], schema=schema)


def _sum_loads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << LOAD_BITS, np.int64)
    for batch in batches:
        for load in batch.column(0):
            total += np.frombuffer(load.as_py(), np.int64)
    yield pa.record_batch([pa.array([total.tobytes()])], names=["load"])


class SegmentPlan:
    """How each size band cuts the universe, in which order it takes segments, and which count double.

    Band j holds the sets of 4**j to 4**(j+1)-1 shingles and cuts the universe
    into 4**(j+2) segments: few shingles share one, so few are spoilt by a passage.
    The plan is the same for all sets; any plan gives the same links, a good
    one makes fewer comparisons.
    """

    def __init__(self, load: np.ndarray):
        # What exceeds an even load by more than chance explains comes from shingles that many sets share.
        excess = np.maximum(0, load - load.mean() - 8 * np.sqrt(load.mean()) - 8)
        self._excess = excess.astype(np.float64) ** 2
        self._bands: dict[int, tuple[int, np.ndarray, np.ndarray]] = {}

    @staticmethod
    def band_of(size: int) -> int:
        return (size.bit_length() - 1) // 2

    def band(self, j: int) -> tuple[int, np.ndarray, np.ndarray]:
        """Bits of a segment number; for each segment (each watched part, if segments are finer) its cost and whether it counts double."""
        if j not in self._bands:
            bits = 2 * j + 4
            cost = self._excess.reshape(1 << min(bits, LOAD_BITS), -1).sum(axis=1)
            clean = cost <= 10 * np.median(cost)
            self._bands[j] = bits, cost, clean & (clean.mean() < 0.8)
        return self._bands[j]

    def rarest_first(self, shingles: np.ndarray) -> np.ndarray:
        """The shingles of a set, those from the least loaded parts of the universe first."""
        return shingles[np.lexsort((shingles, self._excess[(shingles >> _U64(64 - LOAD_BITS)).astype(np.int64)]))]

    def keys(self, shingles: np.ndarray, min_percent: int) -> np.ndarray:
        """Hashes of the segment subsets by which a set is found, in its own band and in the next if a partner may lie there."""
        n = len(shingles)
        own, largest = self.band_of(n), n * 100 // min_percent
        found = [self._band_keys(shingles, own, max_difference(n, min(largest, 4 ** (own + 1) - 1), min_percent) + 1, min_percent)]
        if largest >= 4 ** (own + 1):
            found.append(self._band_keys(shingles, own + 1, max_difference(n, largest, min_percent) + 1, min_percent))
        return np.concatenate(found)

    def _band_keys(self, shingles: np.ndarray, j: int, needed: int, min_percent: int) -> np.ndarray:
        bits, cost, double = self.band(j)
        segment = shingles >> _U64(64 - bits)
        first = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
        counts = np.diff(np.append(first, len(shingles)))
        number = segment[first]
        watched = (number >> _U64(max(0, bits - LOAD_BITS))).astype(np.int64)
        order = np.argsort(cost[watched], kind="stable")
        twice = double[watched]
        covered = np.cumsum(np.where(twice, np.minimum(counts, 2), 1)[order])
        taken = order[: int(np.searchsorted(covered, needed)) + 1]
        scattered = mix(shingles)
        sums = np.add.reduceat(scattered, first)
        salt = mix(number + (_U64(j + 1) << _U64(56)))
        keys = [sums[taken] + salt[taken]]
        if twice.any():
            wide = np.zeros(len(first), bool)
            wide[taken] = True
            wide &= twice & (counts >= 2)
            each = np.repeat(wide, counts)
            keys.append(np.repeat(sums + salt, counts)[each] - scattered[each])
        if covered[-1] < needed:
            # Too few segments are filled: such sets also meet by their smallest single shingles.
            keys.append(scattered[: n_prefix(len(shingles), min_percent)])
        return mix(np.concatenate(keys))


def n_prefix(size: int, min_percent: int) -> int:
    """How many of its smallest shingles a set must list to share one with every partner."""
    return size + (-size * min_percent) // 100 + 1


def _subset_keys(load: bytes, tasks: int, min_percent: int):
    def packed(nodes: list[np.ndarray], keys: list[np.ndarray]) -> pa.RecordBatch:
        key, node = np.concatenate(keys), np.concatenate(nodes)
        part = ((key & _U64(0xFFFFFFFF)) % _U64(tasks)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        bounds = np.flatnonzero(np.diff(part[order], prepend=-1))
        short, node = (key >> _U64(32)).astype(np.uint32)[order], node[order]
        cuts = list(zip(bounds.tolist(), [*bounds[1:].tolist(), len(key)]))
        return pa.record_batch(
            [pa.array(part[order][bounds], pa.int64()), pa.array([node[a:b].tobytes() for a, b in cuts], pa.binary()), pa.array([short[a:b].tobytes() for a, b in cuts], pa.binary())],
            names=["part", "nodes", "keys"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = SegmentPlan(np.frombuffer(load, np.int64))
        nodes, keys, held, seen = [], [], 0, set()
        for batch in batches:
            for s in shingle_sets(batch.column("text"), SHINGLE_WORDS):
                if not len(s) or (node := set_identity(s)) in seen:
                    continue
                seen.add(node)
                keys.append(plan.keys(s, min_percent))
                nodes.append(np.full(len(keys[-1]), node, np.int64))
                held += len(keys[-1])
                if held >= 1_000_000:
                    yield packed(nodes, keys)
                    nodes, keys, held, seen = [], [], 0, set()
        if held:
            yield packed(nodes, keys)

    return run


def _shared_subsets(group: pd.DataFrame) -> pd.DataFrame:
    """The sets that list the same key: a leader, which shares most with others, and its fellows."""
    nodes = np.concatenate([np.frombuffer(x, np.int64) for x in group["nodes"]])
    keys = np.concatenate([np.frombuffer(x, np.uint32) for x in group["keys"]])
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
    keys, nodes = keys[fresh], nodes[fresh]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    counts = np.diff(np.append(first, len(keys)))
    shared = np.repeat(counts > 1, counts)
    nodes, counts = nodes[shared], counts[counts > 1]
    names, at = np.unique(nodes, return_inverse=True)
    weight = np.bincount(at, weights=np.repeat(counts, counts), minlength=len(names)) if len(nodes) else np.zeros(0)
    found: dict[bytes, tuple[int, np.ndarray]] = {}
    start = 0
    for n in counts.tolist():
        members = nodes[start : start + n]
        if (same := members.tobytes()) not in found:
            lead = int(np.argmax(weight[at[start : start + n]]))
            found[same] = int(members[lead]), np.delete(members, lead)
        start += n
    return pd.DataFrame({"leader": [x for x, _ in found.values()], "fellows": [y for _, y in found.values()]})


def _sketches_allow(min_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("n_a", "n_b", "sketch_a", "sketch_b")))
            keep = [least_difference(x, y) <= max_difference(n, m, min_percent) for n, m, x, y in rows]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _sets_agree(min_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, None
        for batch in batches:
            keep = []
            names = batch.column("a").to_pylist()
            for i, right in enumerate(shingle_sets(batch.column("text_b"), SHINGLE_WORDS)):
                if names[i] != last:
                    last, left = names[i], next(shingle_sets(batch.column("text_a").slice(i, 1), SHINGLE_WORDS))
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= min_percent * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _verified(pairs: DataFrame, sets: DataFrame, documents: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (a, b) of sets that reach the threshold."""

    def side(x: str) -> DataFrame:
        return sets.select(F.col("node").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}"))

    near = (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * min_percent)
        .mapInArrow(_sketches_allow(min_percent), "a long, b long")
    )
    near = stored(near, "near-pairs")
    wanted = near.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(sets.select("node", "row"), "node")
    # Rows may share a hash; the text must give the set that is looked for.
    texts = documents.join(wanted, "row").select("node", "text")
    texts = stored(texts.mapInArrow(_texts_of_node, "node long, text string").dropDuplicates(["node"]), "near-texts")
    return (
        near.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        .mapInArrow(_sets_agree(min_percent), "a long, b long")
    )


def _texts_of_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = shingle_sets(batch.column("text"), SHINGLE_WORDS)
        same = [len(s) > 0 and set_identity(s) == node for s, node in zip(sets, batch.column("node").to_pylist())]
        yield batch.filter(pa.array(same, pa.bool_()))


def _rarest_shingles(load: bytes, tasks: int, min_percent: int):
    """For each set, the shingles of which every partner holds one: its rarest, in an order common to all sets."""

    def packed(nodes: list[np.ndarray], shingles: list[np.ndarray], places: list[np.ndarray]) -> pa.RecordBatch:
        node, shingle, place = (np.concatenate(x) for x in (nodes, shingles, places))
        part = (shingle % _U64(tasks)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        bounds = np.flatnonzero(np.diff(part[order], prepend=-1))
        cuts = list(zip(bounds.tolist(), [*bounds[1:].tolist(), len(part)]))
        columns = [node[order], (shingle >> _U64(32)).astype(np.uint32)[order], place[order]]
        return pa.record_batch([pa.array(part[order][bounds], pa.int64()), *(pa.array([x[a:b].tobytes() for a, b in cuts], pa.binary()) for x in columns)], names=["part", "nodes", "shingles", "places"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, seen = SegmentPlan(np.frombuffer(load, np.int64)), set()
        nodes, shingles, places, held = [], [], [], 0
        for batch in batches:
            for s in shingle_sets(batch.column("text"), SHINGLE_WORDS):
                if not len(s) or (node := set_identity(s)) in seen:
                    continue
                seen.add(node)
                shingles.append(plan.rarest_first(s)[: n_prefix(len(s), min_percent)])
                places.append(np.arange(len(shingles[-1]), dtype=np.uint32))
                nodes.append(np.full(len(shingles[-1]), node, np.int64))
                held += len(shingles[-1])
                if held >= 1_000_000:
                    yield packed(nodes, shingles, places)
                    nodes, shingles, places, held = [], [], [], 0
        if held:
            yield packed(nodes, shingles, places)

    return run


def _listed_twice(group: pd.DataFrame) -> pd.DataFrame:
    """The rarest shingles of one part that more than one set lists."""
    nodes, shingles, places = (np.concatenate([np.frombuffer(x, kind) for x in group[c]]) for c, kind in (("nodes", np.int64), ("shingles", np.uint32), ("places", np.uint32)))
    order = np.lexsort((nodes, shingles))
    nodes, shingles, places = nodes[order], shingles[order], places[order]
    fresh = np.ones(len(nodes), bool)
    fresh[1:] = (shingles[1:] != shingles[:-1]) | (nodes[1:] != nodes[:-1])
    nodes, shingles, places = nodes[fresh], shingles[fresh], places[fresh]
    again = shingles[1:] == shingles[:-1]
    shared = np.append(again, False) | np.append(False, again)
    name = shingles[shared].astype(np.int64) << 24 | int(group["part"].iloc[0])
    return pd.DataFrame({"node": nodes[shared], "place": places[shared].astype(np.int64), "shingle": name})


def _labelled(frame: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each node's group; a node without links is its own."""
    return frame.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))


def _doubtful_sets(shared: DataFrame, labels: DataFrame, sets: DataFrame, rarest: DataFrame) -> DataFrame:
    """Sets that share a subset with a set of another group: a row (node, n, place, shingle) for each of their rarest shingles that others list too."""
    fellows = shared.where(F.size("fellows") > 1).select(F.xxhash64("fellows", "leader").alias("subset"), F.explode("fellows").alias("node"))
    fellows = stored(_labelled(fellows, labels), "subset-members")
    mixed = fellows.groupBy("subset").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    doubtful = fellows.join(mixed, "subset", "left_semi").select("node").distinct().join(sets.select("node", F.col("n_shingles").alias("n")), "node")
    return stored(rarest.join(doubtful, "node").select("node", "n", "place", "shingle"), "rarest-shingles")


def _may_agree(n: str, place: str, other_n: str, other_place: str, min_percent: int) -> Column:
    """Whether two sets can reach the threshold if the shingles at these places are the first that they share."""
    shared = F.least(F.col(n) - F.col(place), F.col(other_n) - F.col(other_place))
    return shared * (100 + min_percent) >= (F.col(n) + F.col(other_n)) * min_percent


def _pairs_with_one(members: DataFrame, labels: DataFrame, min_percent: int) -> DataFrame:
    """Each doubtful set with one set of another group for each shingle that it lists; every shingle picks its own."""
    members = _labelled(members, labels)
    picked = members.groupBy("shingle").agg(F.min(F.struct("place", F.xxhash64("node", "shingle"), "node", "label", "n")).alias("one"), F.min("label").alias("low"), F.max("label").alias("high"))
    return (
        members.join(picked.where("low <> high").select("shingle", "one"), "shingle")
        .where((F.col("label") != F.col("one.label")) & _may_agree("n", "place", "one.n", "one.place", min_percent))
        .select(F.greatest("node", "one.node").alias("a"), F.least("node", "one.node").alias("b"))
        .distinct()
    )


def _pairs_still_apart(members: DataFrame, labels: DataFrame, min_percent: int) -> DataFrame:
    """All pairs of doubtful sets that list the same shingle, are in different groups and can still reach the threshold."""
    members = _labelled(members, labels)
    mixed = members.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.mode("label").alias("main")).where("low <> high")
    members = stored(members.join(mixed.select("shingle", "main"), "shingle"), "mixed-shingles")
    few = members.where("label <> main").select("shingle", F.col("node").alias("a"), F.col("label").alias("label_a"), F.col("n").alias("n_a"), F.col("place").alias("place_a"))
    return (
        few.join(members.withColumnRenamed("node", "b"), "shingle")
        .where((F.col("label") == F.col("main")) | (F.col("label_a") < F.col("label")))
        .where(_may_agree("n", "place", "n_a", "place_a", min_percent))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def near_duplicate_groups(documents: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Link texts whose sets of 5-word shingles have a Jaccard similarity of ``min_percent`` or more.

    Takes (doc_id, text) and returns one row for each row: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest doc_id that links lead
    to.  A-Z count as lower case; a text of fewer than five words is one
    shingle.  Null texts and texts without words have none and stay alone.
    Rows that repeat a doc_id or have none are texts of their own.  Extra columns are not
    read, and an empty table gives an empty table.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Tells rows apart also where they have no doc_id.
    documents = documents.withColumn("row", F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text"))
    profiles = stored(documents.mapInArrow(_profiles, _PROFILE), "shingle-profiles")
    loads = profiles.where("load IS NOT NULL").select("load").repartition(8).mapInArrow(_sum_loads, "load binary").collect()
    load = sum((np.frombuffer(row.load, np.int64) for row in loads), np.zeros(1 << LOAD_BITS, np.int64))
    profiles = profiles.where("load IS NULL").drop("load")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(load.sum()) // 2 // KEYS_PER_TASK)

    shared = (
        documents.select("text")
        .mapInArrow(_subset_keys(load.tobytes(), tasks, min_percent), "part long, nodes binary, keys binary")
        .repartition(tasks, "part")
        .groupBy("part")
        .applyInPandas(_shared_subsets, "leader long, fellows array<long>")
    )
    shared = stored(shared, "shared-subsets")
    sets = stored(profiles.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("row").alias("row"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "shingle-sets")

    led = shared.select(F.col("leader").alias("x"), F.explode("fellows").alias("y")).select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct()
    links = stored(_verified(led, sets, documents, min_percent), "links")
    rarest = (
        documents.select("text")
        .mapInArrow(_rarest_shingles(load.tobytes(), tasks, min_percent), "part long, nodes binary, shingles binary, places binary")
        .repartition(tasks, "part")
        .groupBy("part")
        .applyInPandas(_listed_twice, "node long, place long, shingle long")
    )
    labels = connected_components(links)
    members = _doubtful_sets(shared, labels, sets, rarest)
    links = stored(links.unionByName(_verified(_pairs_with_one(members, labels, min_percent), sets, documents, min_percent)), "links")
    apart = _pairs_still_apart(members, connected_components(links), min_percent)
    labels = connected_components(links.unionByName(_verified(apart, sets, documents, min_percent)))

    smallest = sets.join(labels, "node").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    groups = labels.join(smallest, "label").select("node", "component_id")
    alone = sets.join(groups, "node", "left").select("node", F.coalesce("component_id", "doc_id").alias("component_id"))
    return profiles.join(alone, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` (doc_id, text, source and any others) without near duplicates.

    Of each group that ``near_duplicate_groups`` finds, the row with the
    smallest ``row_identity`` stays, and so do texts without words.  Of rows
    that agree in doc_id, text and source one stays.
    """
    name, number = fresh_name(documents, "identity"), fresh_name(documents, "number")
    rows = documents.withColumn(name, row_identity())
    groups = near_duplicate_groups(rows.select(F.col(name).alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(name)).distinct()
    once = F.row_number().over(Window.partitionBy(name).orderBy(name))
    return rows.join(first, name, "left_semi").withColumn(number, once).where(F.col(number) == 1).drop(name, number)
