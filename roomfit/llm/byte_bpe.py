"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

Every prefix of a piece of text has one valid encoding, and that is the one
valid encoding of a shorter prefix with one more token.  So it is enough to
store the last token of each prefix: the encoding is read backwards from the
end, text can be appended without encoding anew, and an edit changes the table
only as far as its effect reaches.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomfit.llm.prefix_batches import PrefixBatches
from roomfit.llm.words import text_slices

#: How texts are split before encoding; each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces that a task remembers at a time.
REMEMBERED_PIECES = 300_000
#: New pieces up to these lengths in bytes are encoded in batches of pieces of similar length.
BATCH_WIDTHS = 32, 256
#: Bytes of a batch, each piece counted as long as the longest allowed.
BATCH_BYTES = 1 << 21
#: Text that a task encodes at a time.
SLICE_BYTES = 4 << 20
#: Ids of a text that are decoded at a time.
DECODED_IDS = 1 << 20
#: Neighbouring tokens that a task remembers as allowed or not.
REMEMBERED_PAIRS = 500_000

_NEVER = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """The token table of a rank file: base64 of the token's bytes and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary:
    """Tokens by bytes and by rank, and which tokens may stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        #: Lengths of the tokens of three bytes or more, longest first, by their last three bytes.
        self.sizes: dict[bytes, tuple[int, ...]] = {}
        for size in sorted({len(token) for token in ranks if len(token) > 2}, reverse=True):
            for ending in {token[-3:] for token in ranks if len(token) == size}:
                self.sizes[ending] = *self.sizes.get(ending, ()), size
        #: The two tokens that each merged token is made of.
        self.halves: dict[int, tuple[int, int]] = {}
        self.known: dict[tuple[int, int], bool] = {}
        for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut], _NEVER), ranks.get(token[cut:], _NEVER)
                if left < rank and right < rank and self._stays_apart(left, right, rank):
                    self.halves[rank] = left, right
                    break

    def _stays_apart(self, left: int, right: int, before: int = _NEVER) -> bool:
        """Whether merges of a rank under ``before`` keep the border between two tokens.

        Undoes the merges that made both tokens, latest first.  At each state
        the two tokens at the border could merge; they do if that has a lower
        rank than the merge that really took one of them (the left pair wins a
        tie).
        """
        left_until = right_until = before
        while True:
            merged = self.ranks.get(self.tokens[left] + self.tokens[right], _NEVER)
            if merged < left_until and (merged <= right_until if right_until < before else merged < before):
                return False
            if left in self.halves and (left > right or right not in self.halves):
                left_until, left = left, self.halves[left][1]
            elif right in self.halves:
                right_until, right = right, self.halves[right][0]
            else:
                return True

    def may_follow(self, left: int, right: int) -> bool:
        """Whether encoding the bytes of both tokens together gives these two tokens."""
        if (left, right) not in self.known:
            if len(self.known) >= REMEMBERED_PAIRS:
                self.known.clear()
            self.known[left, right] = self._stays_apart(left, right)
        return self.known[left, right]


class PrefixEncoding:
    """The encoding of one piece, kept as the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def _fill(self, upto: int) -> None:
        """Find the last token of each prefix up to this length that has none yet."""
        data, last, vocabulary = self.data, self.last, self.vocabulary
        token_of, sizes_of, known = vocabulary.ranks.get, vocabulary.sizes.get, vocabulary.known
        for end in range(len(last) + 1, upto + 1):
            for size in (*sizes_of(data[max(0, end - 3) : end], ()), 2, 1):
                start = end - size
                token = token_of(data[start:end]) if start >= 0 else None
                if token is None:
                    continue
                apart = not start or known.get((last[start - 1], token))
                if vocabulary.may_follow(last[start - 1], token) if apart is None else apart:
                    last.append(token)
                    break
            else:
                raise ValueError("the vocabulary lacks single bytes")

    def append(self, more: bytes) -> None:
        """Extend the piece; what is stored stays valid."""
        self.data += more
        self._fill(len(self.data))

    def become(self, data: bytes) -> None:
        """Turn to another piece, reusing what is stored for the beginning that both share."""
        same = 0
        for old, new in zip(self.data, data):
            if old != new:
                break
            same += 1
        del self.last[same:]
        self.data = data[:same]
        self.append(data[same:])

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Change the bytes from ``start`` to ``end``, encoding anew only as far as that has an effect."""
        before, rest = self.last[end:], self.data[end:]
        self.data, self.last = self.data[:start], self.last[:start]
        self.append(new)
        self.data += rest
        same = 0
        for i, old in enumerate(before):
            # A token depends on the bytes it covers and on the token before it.
            if same >= self.vocabulary.longest:
                self.last += before[i:]
                break
            self._fill(len(self.last) + 1)
            same = same + 1 if self.last[-1] == old else 0

    def ids(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


class TextEncoder:
    """Encodes texts to ids as little-endian 32-bit integers, remembering the pieces that it has met.

    New pieces are encoded together; only long ones go one by one, each from
    where it differs from the last.
    """

    _split = staticmethod(regex.compile(SPLIT_PATTERN).findall)

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self._batches = vocabulary, PrefixBatches(vocabulary.ranks, vocabulary.halves)
        self._known: dict[str, bytes] = {}

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces.  One that is a token as a whole is that token."""
        parts: dict[bytes, str] = {}
        for piece in pieces:
            data = piece.encode()
            whole = self.vocabulary.ranks.get(data)
            if whole is None:
                parts[data] = piece
            else:
                self._known[piece] = whole.to_bytes(4, "little")
        ordered, shortest = sorted(parts), 0
        for longest in BATCH_WIDTHS:
            fitting = [data for data in ordered if shortest < len(data) <= longest]
            for first in range(0, len(fitting), BATCH_BYTES // longest):
                batch = fitting[first : first + BATCH_BYTES // longest]
                ids, upto = self._batches.encode(batch)
                coded, ends = ids.astype("<u4").tobytes(), (4 * upto).tolist()
                for data, start, end in zip(batch, [0, *ends], ends):
                    self._known[parts[data]] = coded[start:end]
            shortest = longest
        encoding = PrefixEncoding(self.vocabulary)
        for data in ordered:
            if len(data) > shortest:
                encoding.become(data)
                self._known[parts[data]] = array("I", encoding.ids()).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        pieces = [self._split(text) for text in texts]
        if len(self._known) >= REMEMBERED_PIECES:
            self._known.clear()
        self._learn(set().union(*pieces).difference(self._known))
        return [b"".join(map(self._known.__getitem__, p)) for p in pieces]

    def forget(self) -> None:
        """Free what was remembered, so that a process keeps only the vocabulary between tasks."""
        self._known, self.vocabulary.known = {}, {}


_encoders: dict[str, TextEncoder] = {}


def _encoder(name: str, ranks) -> TextEncoder:
    """This process's encoder for a rank table; tasks that follow each other share it."""
    if name not in _encoders:
        _encoders.clear()
        _encoders[name] = TextEncoder(Vocabulary(ranks.value))
    return _encoders[name]


def _token_bytes(ranks: dict[bytes, int]) -> pa.Array:
    """The bytes of each token at the place of its rank."""
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.large_binary())


def _decoded(ids: bytes, tokens: pa.Array) -> bytes:
    """The bytes of all tokens of a text, which lie side by side once they are taken from the table."""
    parts = []
    for start in range(0, len(ids), 4 * DECODED_IDS):
        taken = tokens.take(pa.array(np.frombuffer(ids[start : start + 4 * DECODED_IDS], "<u4")))
        if taken.null_count:
            raise ValueError("an id stands for no token")
        _, offsets, data = taken.buffers()
        parts.append(data[: int(np.frombuffer(offsets, np.int64)[len(taken)])].to_pybytes())
    return b"".join(parts)


def _encode(name: str, ranks, decode: bool):
    """Encodes the texts slice by slice; decodes the ids in the same process if asked to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name, ranks)
        tokens = _token_bytes(encoder.vocabulary.ranks)
        try:
            for batch in batches:
                for part in text_slices(batch.column("text"), SLICE_BYTES):
                    rows = batch.slice(part.first_row, len(part.offsets) - 1)
                    ids = encoder.encode(rows.column("text").fill_null("").to_pylist())
                    added = {"ids": pa.array(ids, pa.binary())}
                    if decode:
                        added["decoded"] = pa.array((_decoded(x, tokens) for x in ids), pa.binary())
                    yield pa.record_batch([*rows.columns, *added.values()], names=[*batch.schema.names, *added])
        finally:
            encoder.forget()

    return run


def _decode(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _token_bytes(ranks.value)
        for batch in batches:
            decoded = pa.array((_decoded(ids.as_py(), tokens) for ids in batch.column("ids")), pa.binary())
            yield pa.record_batch([*batch.columns, decoded], names=[*batch.schema.names, "decoded"])

    return run


def _with_columns(frame: DataFrame, work, *columns: str) -> DataFrame:
    kinds = [*(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema.fields), *(f"{c} binary" for c in columns)]
    return frame.mapInArrow(work, ", ".join(kinds))


def encode_texts(documents: DataFrame, ranks_path: str, decode: bool = False) -> DataFrame:
    """Add ``ids``, the tokens of the whole ``text`` as little-endian unsigned 32-bit integers.

    With ``decode``, also add ``decoded``, the bytes that the ids stand for.  A
    null text is encoded like an empty one, to no tokens.  There are no special
    tokens.  Columns of these names are replaced; an empty table stays empty.
    The rank table (under 2 MB) is read by the driver and sent to each executor.
    """
    ranks = read_ranks(ranks_path)
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    added = ["ids", "decoded"] if decode else ["ids"]
    return _with_columns(documents.drop(*added), _encode(_table_name(ranks), shared, decode), *added)


def decode_ids(frame: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, replacing a column of this name."""
    ranks = read_ranks(ranks_path)
    shared = frame.sparkSession.sparkContext.broadcast(ranks)
    return _with_columns(frame.drop("decoded"), _decode(shared), "decoded")


def _table_name(ranks: dict[bytes, int]) -> str:
    return hashlib.sha256(repr(sorted(ranks.items(), key=lambda x: x[1])).encode()).hexdigest()


def token_digests(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: doc_id, n_tokens, and the SHA-256 of its ids and of the bytes decoded from them."""
    coded = encode_texts(documents.select("doc_id", F.col("text").cast("string").alias("text")), ranks_path, decode=True)
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def tokenized(documents: DataFrame, ranks_path: str) -> DataFrame:
    """The texts as training input: doc_id, source, n_tokens and ids of each row of (doc_id, text, source), and the SHA-256 of the bytes decoded from the ids."""
    rows = documents.select("doc_id", "source", F.col("text").cast("string").alias("text"))
    coded = encode_texts(rows, ranks_path, decode=True)
    return coded.select("doc_id", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))
