"""Byte-level BPE of many short pieces at once: the last token of every prefix, found with numpy.

The pieces are sorted, and a beginning that neighbours share is encoded once.
All prefixes of one length are settled together, from the shortest to the
longest.
"""

from __future__ import annotations

import numpy as np

_NEVER = 1 << 62


class _Lookup:
    """Numbers by 64-bit key; -1 for other keys."""

    def __init__(self, entries: dict[int, int]):
        # The last key is above all others, so that every search ends inside.
        self._keys = np.array([*entries, _NEVER], np.int64)
        order = np.argsort(self._keys)
        self._keys, self._values = self._keys[order], np.array([*entries.values(), -1], np.int64)[order]

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self._keys, keys)
        return np.where(self._keys[at] == keys, self._values[at], -1)


class PrefixBatches:
    """Encodes batches of pieces with one vocabulary.

    ``halves`` gives the two tokens that each merged token is made of.
    """

    def __init__(self, ranks: dict[bytes, int], halves: dict[int, tuple[int, int]]):
        size = max(ranks.values()) + 1
        self._length = np.zeros(size, np.int64)
        #: The next shorter token that a token ends with.
        self._shorter = np.full(size, -1, np.int64)
        self._halves = np.full((2, size), -1, np.int64)
        self._halves[:, list(halves)] = np.array(list(halves.values()), np.int64).reshape(-1, 2).T
        # Tokens as a tree that is read from their last byte to their first.
        steps, token_at, merges = {}, [-1], {}
        for token, rank in sorted(ranks.items(), key=lambda x: len(x[0])):
            self._length[rank] = len(token)
            state = 0
            for byte in reversed(token):
                if token_at[state] >= 0:
                    self._shorter[rank] = token_at[state]
                following = steps.setdefault(state << 8 | byte, len(token_at))
                if following == len(token_at):
                    token_at.append(-1)
                state = following
            token_at[state] = rank
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    merges[left << 32 | right] = rank
        self._steps, self._token_at, self._merges = _Lookup(steps), np.array(token_at), _Lookup(merges)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair of tokens, whether encoding the bytes of both together gives these two.

        Undoes the merges that made them, latest first; at no state may the two
        tokens at the border merge earlier than they really did with others.
        """
        apart = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        left_until = right_until = np.full(len(left), _NEVER)
        while len(pairs):
            merged = self._merges(left << 32 | right)
            joined = (merged >= 0) & (merged < left_until) & (merged <= right_until)
            apart[pairs[joined]] = False
            left_inner, right_inner = self._halves[1, left], self._halves[0, right]
            undo_left = (left_inner >= 0) & ((left > right) | (right_inner < 0))
            undo_right = ~undo_left & (right_inner >= 0)
            left_until, right_until = np.where(undo_left, left, left_until), np.where(undo_right, right, right_until)
            left, right = np.where(undo_left, left_inner, left), np.where(undo_right, right_inner, right)
            more = ~joined & (undo_left | undo_right)
            pairs, left, right, left_until, right_until = (x[more] for x in (pairs, left, right, left_until, right_until))
        return apart

    def _longest(self, data: np.ndarray, ends: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """The longest token that ends at each of these places."""
        found = np.full(len(ends), -1, np.int64)
        places, state, back = np.arange(len(ends)), np.zeros(len(ends), np.int64), 0
        while len(places):
            state = self._steps(state << 8 | data[ends[places] - back, piece[places]])
            going = state >= 0
            places, state = places[going], state[going]
            token = self._token_at[state]
            found[places[token >= 0]] = token[token >= 0]
            back += 1
            inside = ends[places] >= back
            places, state = places[inside], state[inside]
        return found

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of sorted, different, non-empty pieces one after another, and where each piece's ids end."""
        count, lengths = len(pieces), np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = int(lengths.max())
        data = np.ascontiguousarray(np.array(pieces, f"S{width}").view(np.uint8).reshape(count, width).T)
        inside = np.arange(width)[:, None] < lengths
        shared = np.zeros((width, count), bool)
        np.logical_and.accumulate((data[:, 1:] == data[:, :-1]) & inside[:, :-1], axis=0, out=shared[:, 1:])
        # Different prefixes are numbered by length, then by piece.
        fresh = inside & ~shared
        number = np.cumsum(fresh, dtype=np.int32).reshape(width, count) - 1
        ends, piece = np.nonzero(fresh)
        last = self._longest(data, ends, piece)
        for end, (low, high) in enumerate(zip(*(np.searchsorted(ends, np.arange(width), side) for side in ("left", "right")))):
            places = np.arange(low, high)
            while len(places):
                token = last[places]
                if (token < 0).any():
                    raise ValueError("the vocabulary lacks single bytes")
                start = end + 1 - self._length[token]
                places, token, start = (x[start > 0] for x in (places, token, start))
                wrong = ~self.stay_apart(last[number[start - 1, piece[places]]], token)
                places = places[wrong]
                last[places] = self._shorter[token[wrong]]
        return self._read_back(last, number, lengths)

    def _read_back(self, last: np.ndarray, number: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Collect each piece's tokens from its end to its beginning."""
        pieces, steps, counts = np.arange(len(left)), [], np.zeros(len(left), np.int64)
        while len(pieces):
            token = last[number[left - 1, pieces]]
            steps.append((pieces, token))
            counts[pieces] += 1
            left = left - self._length[token]
            pieces, left = pieces[left > 0], left[left > 0]
        upto = np.cumsum(counts)
        ids = np.empty(int(upto[-1]), np.uint32)
        for back, (pieces, token) in enumerate(steps, 1):
            ids[upto[pieces] - back] = token
        return ids, upto
