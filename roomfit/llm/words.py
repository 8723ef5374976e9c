"""Word boundaries and 64-bit word hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than space and the controls 0x09-0x0D.  Words
are compared by 64-bit hashes: two different words share one with a chance of
about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes that separate words.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit values (a bijection)."""
    x = values.astype(_U64)
    x ^= x >> _U64(30)
    x *= _U64(0xBF58476D1CE4E5B9)
    x ^= x >> _U64(27)
    x *= _U64(0x94D049BB133111EB)
    x ^= x >> _U64(31)
    return x


_CASED = mix(np.arange(1, 257, dtype=_U64))
_FOLDED = _CASED.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _CASED[ord("a") : ord("z") + 1]


#: Bytes that are hashed at a time, and the powers of the hash base and of its inverse for them.
HASHED_BYTES = 1 << 18
_UP = np.cumprod(np.append(_U64(1), np.full(HASHED_BYTES, _BASE, _U64)))
_DOWN = np.cumprod(np.append(_U64(1), np.full(HASHED_BYTES, _BASE_INVERSE, _U64)))


class TextSlice(NamedTuple):
    """Neighbouring rows of a text column: their bytes and where each row begins and ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray


def text_slices(texts: pa.Array, slice_bytes: int = 1 << 20) -> Iterator[TextSlice]:
    """Cut a text column into slices of about ``slice_bytes``; a longer text is a slice of its own.

    Null texts count as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1)
        end = min(end, len(texts))
        yield TextSlice(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True, cut at the row offsets."""
    size = len(inside)
    before = np.zeros(size + 1, bool)
    before[1:] = inside
    before[offsets[:-1]] = False
    after = np.zeros(size + 1, bool)
    after[:-1] = inside
    after[offsets[1:]] = False
    return np.flatnonzero(inside & ~before[:-1]), np.flatnonzero(inside & ~after[1:]) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool) -> np.ndarray:
    """A 64-bit hash of each byte span, in order and without overlaps; ``fold_case`` takes A-Z as a-z.

    Works through the data in windows, so that long texts need no large tables.
    """
    codes = _FOLDED if fold_case else _CASED
    sums = np.zeros(len(starts), _U64)
    row = 0
    while row < len(starts):
        low = int(starts[row])
        upto = int(np.searchsorted(ends, low + HASHED_BYTES, "right"))
        if upto > row:
            part = data[low : int(ends[upto - 1])]
            running = np.append(_U64(0), np.cumsum(codes[part] * _UP[: len(part)]))
            first, last = starts[row:upto] - low, ends[row:upto] - low
            sums[row:upto] = (running[last] - running[first]) * _DOWN[first]
            row = upto
            continue
        total = 0
        for at in range(low, int(ends[row]), HASHED_BYTES):
            part = data[at : min(at + HASHED_BYTES, int(ends[row]))]
            total += int((codes[part] * _UP[: len(part)]).sum()) * pow(_BASE, at - low, 1 << 64)
        sums[row] = total % (1 << 64)
        row += 1
    return mix(sums + (ends - starts).astype(_U64))


def word_hashes(part: TextSlice, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice, and for each row the index of its first word (one more at the end)."""
    starts, ends = spans(~SPACE[part.data], part.offsets)
    return hash_spans(part.data, starts, ends, fold_case), np.searchsorted(starts, part.offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words of one text; a shorter text is one run, an empty one none."""
    size = min(size, len(words))
    if not size:
        return np.zeros(0, _U64)
    total = np.full(len(words) - size + 1, size, _U64)
    for k in range(size):
        total += words[k : len(words) - size + 1 + k] * _U64((2 * k + 3) * _BASE % (1 << 64) | 1)
    return mix(total)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, in order, its sorted distinct shingle hashes."""
    for part in text_slices(texts):
        hashes, first = word_hashes(part, fold_case=True)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            yield np.unique(shingle_hashes(hashes[a:b], size))


class Lines(NamedTuple):
    """The lines of a text slice; each row has one line more than it has line feeds."""

    first: np.ndarray
    #: A line's key is the line without white space at its ends, A-Z as a-z.
    key_starts: np.ndarray
    key_ends: np.ndarray
    keys: np.ndarray
    key_chars: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_lines(part: TextSlice) -> Lines:
    """Cut the rows of a slice at line feeds and hash each line's key."""
    feeds = np.flatnonzero(part.data == 0x0A)
    begins, closes = part.offsets[:-1], part.offsets[1:]
    # Sorting keeps an empty row's single line at its place, because rows are numbered too.
    row_of_feed = np.searchsorted(closes, feeds, "right")
    rows = np.concatenate([np.arange(len(begins)), row_of_feed])
    order = np.lexsort((np.concatenate([begins, feeds + 1]), rows))
    starts = np.concatenate([begins, feeds + 1])[order]
    order = np.lexsort((np.concatenate([closes, feeds]), rows))
    ends = np.concatenate([closes, feeds])[order]
    first = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(begins)))])
    word_starts, word_ends = spans(~SPACE[part.data], part.offsets)
    low, high = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    filled = high > low
    key_starts, key_ends = starts.copy(), starts.copy()
    key_starts[filled], key_ends[filled] = word_starts[low[filled]], word_ends[high[filled] - 1]
    keys = hash_spans(part.data, key_starts, key_ends, fold_case=True)
    begins = (part.data & 0xC0) != 0x80
    return Lines(first, key_starts, key_ends, keys, count_before(begins, key_ends) - count_before(begins, key_starts), starts, ends)


def count_before(marked: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How many bytes are marked before each of the ascending places; works through the bytes in windows."""
    found = np.zeros(len(places), np.int64)
    total = row = 0
    for low in range(0, len(marked) + 1, HASHED_BYTES):
        upto = int(np.searchsorted(places, low + HASHED_BYTES, "left"))
        running = np.cumsum(np.append(False, marked[low : low + HASHED_BYTES]), dtype=np.int64)
        found[row:upto] = total + running[places[row:upto] - low]
        total, row = total + int(running[-1]), upto
    return found
