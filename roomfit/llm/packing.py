"""Pack tokenized documents into training sequences of one length, similar documents side by side.

Each document gets a vector of hashed token counts, which is projected to a few
dimensions and turned into a position along a Hilbert curve.  The documents are
laid out along the curve as one long row of tokens, and the row is cut into
sequences.  So a sequence holds documents about related things, and padding is
not needed: what is left after the last full sequence is cut into lengths that
are powers of two.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomfit.llm.hilbert import hilbert_positions
from roomfit.llm.words import mix, text_slices
from roomfit.session import stored

SEQUENCE_TOKENS = 4096
#: The id that ends each document.
END_OF_DOCUMENT = 2
#: Size of the hashed vectors, and what they are projected to.
HASHED_DIMENSIONS = 256
CURVE_DIMENSIONS, CURVE_BITS = 4, 12
#: Text whose different words a task encodes together, and words that it handles at a time.
SLICE_BYTES = 16 << 20
WORDS_AT_A_TIME = 1 << 17

_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF = {chr(b): b for b in _VISIBLE} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


def _token_bytes(token: str) -> bytes:
    """What a token of the file stands for, a line feed for its word's end.

    The file writes visible Latin-1 characters as themselves, and the other
    bytes, in order, as the characters from U+0100 on.
    """
    ending = token.endswith("</w>")
    return bytes(_BYTE_OF[c] for c in (token[:-4] if ending else token)) + (b"\n" if ending else b"")


class WordTokenizer:
    """Token ids of texts under a ``tokenizers`` file that lower-cases, drops white space and merges bytes up to word ends.

    No token reaches across a space, so each different word of many texts is
    encoded once.  tiktoken does the merges, with the file's ids for ranks; a
    line feed, which no piece of text holds, stands for the end of a word.
    """

    _pieces = staticmethod(regex.compile(r"\p{L}+| |\p{N}|'(?:s|t|re|ve|m|ll|d)|[^\s\p{L}\p{N}]+").findall)

    def __init__(self, content: str):
        settings = json.loads(content)
        vocabulary, special = settings["model"]["vocab"], {token["content"] for token in settings["added_tokens"]}
        ranks = {_token_bytes(token): i for token, i in vocabulary.items() if token not in special}
        self.size = max(vocabulary.values()) + 1
        self.kind = np.dtype(np.uint16 if self.size <= 1 << 16 else np.uint32)
        self._merger = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})
        self._gap = ranks[b" \n"]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one row, and where each word's ids begin (one more at the end)."""
        found, sizes = [np.zeros(0, self.kind)], [np.zeros(1, np.int64)]
        for start in range(0, len(words), WORDS_AT_A_TIME):
            text = unicodedata.normalize("NFC", " ".join(words[start : start + WORDS_AT_A_TIME]))
            # The file lower-cases letter by letter; Python writes a capital sigma at a word's end differently.
            pieces = self._pieces(text.replace("\u03a3", "\u03c3").lower() + " ")
            ids = self._merger.encode_to_numpy("\n".join(pieces) + "\n").astype(self.kind)
            gaps = np.flatnonzero(ids == self._gap)
            found.append(np.delete(ids, gaps))
            sizes.append(np.diff(gaps, prepend=-1) - 1)
        return np.concatenate(found), np.cumsum(np.concatenate(sizes))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each whole text; a null text has none."""
        split = pc.split_pattern(texts.cast(pa.large_string()).fill_null(""), " ")
        coded = split.flatten().dictionary_encode()
        ids, starts = self._encode_words(coded.dictionary.to_pylist())
        words, first = coded.indices.to_numpy(), split.offsets.to_numpy() - split.offsets[0].as_py()
        found = []
        for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
            parts = []
            for at in range(low, high, WORDS_AT_A_TIME):
                word = words[at : min(high, at + WORDS_AT_A_TIME)]
                sizes = starts[word + 1] - starts[word]
                ends = np.cumsum(sizes)
                parts.append(ids[np.repeat(starts[word + 1] - ends, sizes) + np.arange(ends[-1])])
            found.append(parts[0] if len(parts) == 1 else np.concatenate([ids[:0], *parts]))
        return found


class CurvePlacer:
    """Positions of documents along the curve, from their token ids."""

    def __init__(self, vocabulary_size: int):
        hashes = mix(np.arange(vocabulary_size, dtype=np.uint64))
        self._dimension = (hashes % np.uint64(HASHED_DIMENSIONS)).astype(np.int64)
        self._sign = np.where(hashes >> np.uint64(63), 1.0, -1.0)
        self._projection = np.random.default_rng(1).normal(size=(HASHED_DIMENSIONS, CURVE_DIMENSIONS))

    def vector(self, ids: np.ndarray) -> np.ndarray:
        """Signed token counts by hashed dimension, frequent ones damped, scaled to length 1."""
        counts = np.zeros(HASHED_DIMENSIONS)
        for start in range(0, len(ids), WORDS_AT_A_TIME):
            part = ids[start : start + WORDS_AT_A_TIME]
            counts += np.bincount(self._dimension[part], self._sign[part], HASHED_DIMENSIONS)
        damped = np.sign(counts) * np.log1p(np.abs(counts))
        return damped / max(np.linalg.norm(damped), 1e-9)

    def positions(self, vectors: np.ndarray) -> np.ndarray:
        """Projections lie between -3 and 3 but for rare ones, which count as the ends."""
        levels = 1 << CURVE_BITS
        places = np.clip((vectors @ self._projection + 3) / 6 * levels, 0, levels - 1).astype(np.int64)
        return hilbert_positions(places, CURVE_BITS)


def _tokenize(content):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(content.value)
        placer = CurvePlacer(tokenizer.size)
        for batch in batches:
            for part in text_slices(batch.column("text"), SLICE_BYTES):
                rows = batch.slice(part.first_row, len(part.offsets) - 1)
                ids = tokenizer.encode(rows.column("text"))
                curve = placer.positions(np.array([placer.vector(x) for x in ids]))
                ended = [np.append(x, tokenizer.kind.type(END_OF_DOCUMENT)) for x in ids]
                tokens = pa.array([len(x) for x in ended], pa.int64())
                yield pa.record_batch([rows.column("doc_id"), pa.array([x.tobytes() for x in ended], pa.binary()), tokens, pa.array(curve)], names=["doc_id", "ids", "tokens", "curve"])

    return run


class Sequences:
    """How a row of ``total`` tokens is cut into sequences of ``size``, and its rest into powers of two."""

    def __init__(self, total: int, size: int):
        self.size, self.full = size, total - total % size
        powers = [1 << bit for bit in range(size.bit_length(), -1, -1) if total % size >> bit & 1]
        self.rest = self.full + np.cumsum([0, *powers[:-1]]) if powers else np.zeros(0, np.int64)

    def pieces(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the pieces of a document begin that lies from ``start`` to ``end``, their sequences, and their offsets there."""
        whole = np.arange((start // self.size + 1) * self.size, min(end, self.full), self.size)
        begins = np.concatenate([[start], whole, self.rest[(self.rest > start) & (self.rest < end)]]).astype(np.int64)
        place = np.searchsorted(self.rest, begins, "right") - 1
        in_rest = begins >= self.full
        sequence = np.where(in_rest, self.full // self.size + place, begins // self.size)
        first = np.where(in_rest, self.rest[place] if len(self.rest) else 0, sequence * self.size)
        return begins, sequence, begins - first


def _cut(kind: np.dtype, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple] = []
            for row, (place, total, data) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("place", "total", "ids")))):
                ids = np.frombuffer(data, kind)
                begins, sequence, offset = Sequences(total, size).pieces(place, place + len(ids))
                starts = (begins - place).tolist()
                for start, end, *where in zip(starts, [*starts[1:], len(ids)], sequence.tolist(), offset.tolist()):
                    found.append((row, start, end - start, len(ids), *where, ids[start:end].astype("<u4").tobytes()))
            rows, *columns = zip(*found) if found else [()] * 7
            types = [*[pa.int64()] * 5, pa.binary()]
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            yield pa.record_batch([batch.column("doc_id").take(pa.array(rows, pa.int64())), *map(pa.array, columns, types)], names=names)

    return run


def pack_documents(documents: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Lay the tokens of all rows of (doc_id, text) into sequences of ``sequence_tokens``, a power of two.

    Returns one row for each piece of a document that lies in one sequence:
    doc_id, ``start`` (the document's tokens before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``ids`` as
    little-endian unsigned 32-bit integers.  Each document ends with
    ``END_OF_DOCUMENT``, so a null or empty text has that token alone.  Repeated
    rows are packed as often as they occur.  An empty table gives no pieces.

    The order along the curve is found on narrow rows, range-partitioned by
    curve position and row number, so that copies of one text spread over many
    tasks.  Only one row for each of those partitions is broadcast.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        content = file.read()
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    coded = rows.mapInArrow(_tokenize(spark.sparkContext.broadcast(content)), f"doc_id {id_type}, ids binary, tokens long, curve long")
    coded = stored(coded.withColumn("row", F.monotonically_increasing_id()), "tokenized")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    along = coded.select("row", "curve", "tokens").repartitionByRange(partitions, "curve", "row")
    along = stored(along.withColumn("part", F.spark_partition_id()), "curve-order")
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = along.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    parts = parts.select("part", F.sum("tokens").over(earlier.orderBy("part")).alias("before"), F.sum("tokens").over(Window.partitionBy()).alias("total"))
    inside = F.sum("tokens").over(earlier.partitionBy("part").orderBy("curve", "row"))
    placed = along.withColumn("inside", inside).join(F.broadcast(parts), "part")
    placed = placed.select("row", (F.coalesce("before", F.lit(0)) + F.coalesce("inside", F.lit(0))).alias("place"), "total")
    schema = f"doc_id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    kind = WordTokenizer(content).kind
    return coded.select("row", "doc_id", "ids").join(placed, "row").mapInArrow(_cut(kind, sequence_tokens), schema)


def piece_digests(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """The pieces of all documents, with the CRC-32 of their ids in place of the ids."""
    pieces = pack_documents(documents, tokenizer_path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
