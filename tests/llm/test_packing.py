"""Packing against the tokenizers library and the laws of a packing, on texts made up for these tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from roomfit.llm import packing
from roomfit.llm.hilbert import hilbert_positions


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def reference(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_tokenizers_library(tokenizer_path, reference):
    rnd = random.Random(2)
    letters = "aabcdeehilnorsttuABCÉé.,'’s-1中ßΣσİ́!Å<|>  \n\t\x1c\x85 \xa0"
    texts = ["".join(rnd.choices(letters, k=rnd.randint(0, 60))) for _ in range(3000)]
    texts += ["<|endoftext|> I'LL it's", "word " * 200_000, "x" * 5000, None]
    with open(tokenizer_path, encoding="utf-8") as file:
        found = packing.WordTokenizer(file.read()).encode(pa.array(texts))
    assert [x.tolist() for x in found] == [reference(t) for t in texts]


def test_neighbours_on_the_curve_are_neighbours_in_space():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    position = hilbert_positions(points, 3)
    assert sorted(position) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(position)], axis=0)).sum(1) == 1).all()


def test_each_token_lies_in_one_piece_and_nothing_is_padded(spark, tokenizer_path, reference):
    rnd = random.Random(5)
    texts = [None, "", " ", "long text " * 9_000] + [" ".join(rnd.choices("red green blue 12 stone,".split(), k=rnd.randint(1, 900))) for _ in range(60)] + ["one copied text"] * 300
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    frame = spark.createDataFrame([*rows, rows[7], (None, "no id", 0)], "doc_id long, text string, start int").repartition(5)
    pieces = packing.pack_documents(frame, tokenizer_path).collect()
    expected = Counter((r[0], tuple([*reference(r[1]), 2])) for r in [*rows, rows[7], (None, "no id")])
    by_place = sorted(pieces, key=lambda p: (p.sequence_id, p.offset))
    sequences: dict[int, int] = {}
    for p in by_place:
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert sorted(sequences) == list(range(len(sequences)))
    full = sum(map(len, (ids for _, ids in expected.elements()))) // 4096
    assert all(sequences[i] == 4096 for i in range(full)) and all(n & (n - 1) == 0 for n in sequences.values())
    found, ids = Counter(), []
    for p in by_place:
        assert p.start == len(ids)
        ids += np.frombuffer(p.ids, "<u4").tolist()
        if len(ids) == p.doc_tokens:
            found[p.doc_id, tuple(ids)] += 1
            ids = []
    assert found == expected
    digests = packing.piece_digests(frame, tokenizer_path)
    assert sum(r.length for r in digests.collect()) == sum(sequences.values())
    assert {r.ids_crc32 for r in digests.where("doc_id = 1").collect()} == {zlib.crc32(np.array([2], "<u4").tobytes())}


def test_similar_documents_are_packed_side_by_side(spark, tokenizer_path):
    topics = ["river lake water fish boat", "stone wall roof brick door", "song dance music drum voice"]
    rnd = random.Random(1)
    rows = [(i, " ".join(rnd.choices(topics[i % 3].split(), k=50))) for i in range(300)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_path).collect()
    order = [p.doc_id % 3 for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset))]
    assert np.mean(np.diff(order) == 0) > 0.8


def test_empty_table_gives_no_pieces(spark, tokenizer_path):
    assert packing.piece_digests(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path).count() == 0
