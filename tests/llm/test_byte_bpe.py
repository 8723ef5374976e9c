"""Byte-level BPE of many new pieces at once."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from roomfit.llm import byte_bpe


@pytest.fixture(scope="module")
def vocabulary() -> byte_bpe.Vocabulary:
    return byte_bpe.Vocabulary(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))


def _reference(vocabulary: byte_bpe.Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_new_words_are_encoded_together(vocabulary):
    # Words made up for the test from random syllables.
    rnd = random.Random(5)
    text = " ".join("".join(rnd.choices(["tion", "er", "ça", "ü", "zu", "wh", "Q", "ñe"], k=rnd.randrange(1, 7))) for _ in range(5000))
    encoder = byte_bpe.TextEncoder(vocabulary)
    (ids,) = encoder.encode([text])
    assert np.frombuffer(ids, np.uint32).tolist() == _reference(vocabulary).encode_ordinary(text)
    # Pairs of tokens are remembered only where pieces are encoded one at a time.
    assert not vocabulary.known


def test_pieces_of_every_length_equal_the_tokenizer(vocabulary):
    # Texts made up for the test: each run is one piece, around the limits of the batches too.
    rnd = random.Random(6)
    lengths = [1, 2, 31, 32, 33, 255, 256, 257, 900]
    texts = ["".join(rnd.choices(letters, k=n)) for letters in ("abeint", "這是一個", "!#\0\1", "0123") for n in lengths]
    texts += ["", " ", "  a  b \n\n c ", "a\0", "a\0\0", "it's  we'll", "\U0001f600‍\U0001f600"]
    found = byte_bpe.TextEncoder(vocabulary).encode(texts)
    reference, tokens = _reference(vocabulary), byte_bpe._token_bytes(vocabulary.ranks)
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, np.uint32).tolist() == reference.encode_ordinary(text)
        assert byte_bpe._decoded(ids, tokens) == text.encode()
