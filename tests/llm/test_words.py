"""Hashes of byte spans, whatever the windows that they are computed in."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from roomfit.llm import words


def test_hashes_do_not_depend_on_place_or_window(monkeypatch):
    long_word = "Xy" * 400
    texts = ["one two " + long_word, "", long_word + " two one", "\n two"]
    (part,) = words.text_slices(pa.array(texts))
    whole, first = words.word_hashes(part, fold_case=True)
    assert first.tolist() == [0, 3, 3, 6, 7]
    assert (whole[[0, 1, 2, 1]] == whole[[5, 4, 3, 6]]).all() and len(np.unique(whole)) == 3
    monkeypatch.setattr(words, "HASHED_BYTES", 64)
    assert (words.word_hashes(part, fold_case=True)[0] == whole).all()
    assert (words.word_hashes(part, fold_case=False)[0] != whole).any()
