"""Corpus operators against brute force, round trips and held-out labels, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomfit.llm import byte_bpe, jaccard_join, line_dedup, line_frequency, mixing, page_language, toxicity, unigram_counts, url_filter, vector_search
from roomfit.llm.perfect_hash import PerfectHash

SCHEMA = "doc_id long, text string, source string, identity string, number int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    rnd = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    notice = " ".join(words[:12]) + " shared by many documents"
    texts: list[str | None] = [None, "", " \n\t", "one", "One two", "one two"]
    for _ in range(12):
        base = [rnd.choice(words) for _ in range(rnd.randint(60, 120))]
        for _ in range(rnd.randint(1, 5)):
            copy = list(base)
            for _ in range(rnd.randint(0, 5)):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            texts.append(" ".join(copy) + "\n" + notice)
    return [*texts, texts[-1], "long " * 30_000]


@pytest.fixture(scope="module")
def documents(spark):
    """Odd rows: nulls, empty and long texts, copies, a repeated row, and columns that operators use inside."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", 1) for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[-3], (None, "text without an id", "s1", "x", 1)], SCHEMA).repartition(3).cache()


def _shingles(text: str | None) -> set:
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _assert_groups_equal_brute_force(documents):
    rows = [(r.doc_id, _shingles(r.text)) for r in documents.collect()]
    label = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    least = {x: min((d for (d, _), y in zip(rows, label) if x == y and d is not None), default=None) for x in set(label)}
    expected = [(d, len(s), least[x]) for (d, s), x in zip(rows, label)]
    assert sorted(map(str, (tuple(r) for r in jaccard_join.near_duplicate_groups(documents).collect()))) == sorted(map(str, expected))


def test_near_duplicate_groups_equal_brute_force(documents):
    _assert_groups_equal_brute_force(documents)


def test_groups_of_edited_copies_and_of_texts_around_one_passage_equal_brute_force(spark):
    rnd = random.Random(12)
    own = lambda n: [f"y{rnd.randrange(10**6)}" for _ in range(n)]
    base, passage, texts = own(140), own(70), []
    for i in range(120):
        copy = list(base)
        for _ in range(rnd.randint(0, 7)):
            copy[rnd.randrange(len(copy))] = own(1)[0]
        texts += [copy, [*passage, *own(rnd.randint(5, 25))]]
    _assert_groups_equal_brute_force(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"))


def test_a_text_without_an_id_links_its_near_duplicates(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(words[15:])), (None, " ".join(words)), (2, " ".join(words[:-15]))]
    found = jaccard_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.component_id for r in found] == [1, 1, 1]


def test_sketches_never_exceed_the_true_difference():
    rng = np.random.default_rng(1)
    for size, other in ((5, 7), (60, 60), (60, 75), (900, 1100)):
        a = np.unique(rng.integers(0, 2**64, size, np.uint64))
        b = np.unique(np.concatenate([a[: size // 2], rng.integers(0, 2**64, other - size // 2, np.uint64)]))
        bound = jaccard_join.least_difference(jaccard_join.parity_sketch(a), jaccard_join.parity_sketch(b))
        assert 0 < bound <= len(np.setxor1d(a, b))


def test_repeated_lines_stay_once(spark):
    line = "This line is long enough to be removed from most documents."
    rows = [(i, f"own {i}\n{line if i % 2 else ' ' + line.upper()}", "s") for i in range(6)] + [(9, None, None)]
    kept = {r.doc_id: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [kept[i].text for i in range(5)] == [f"own {i}" for i in range(5)]
    assert (kept[5].text, kept[5].n_dropped, kept[9].text, kept[9].n_lines) == (rows[5][1], 0, None, 1)


def test_perfect_hash_numbers_each_key_once():
    keys = np.unique(np.random.default_rng(2).integers(0, 2**64, 5000, np.uint64))
    index = PerfectHash.from_bytes(*PerfectHash.build(keys).to_bytes())
    assert sorted(index.numbers(keys)) == list(range(len(keys)))
    assert len(PerfectHash.build(keys[:0]).numbers(keys)) == len(keys)


def test_boilerplate_documents_are_rejected_and_copies_are_not(spark):
    rnd = random.Random(6)
    own = lambda n: " ".join(f"x{rnd.randrange(10**6)}" for _ in range(n))
    notice = own(60)
    rows = [(i, f"{own(10)}\n{notice}", "a") for i in range(40)] + [(100 + i, own(80), "a") for i in range(5)]
    copied = own(70)
    rows += [(200 + i, copied, "a") for i in range(40)]
    judged = line_frequency.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id for r in judged if r.kept} == {r[0] for r in rows if r[0] >= 100}


def test_a_host_with_many_boilerplate_lines_loses_its_boilerplate_documents(spark):
    rnd = random.Random(7)
    own = lambda n: " ".join(f"x{rnd.randrange(10**6)}" for _ in range(n))
    notices = "\n".join(own(5) for _ in range(30))
    rows = [(i, f"{own(10)}\n{notices}", "a") for i in range(60)] + [(100 + i, own(80), "a") for i in range(5)]
    judged = line_frequency.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id for r in judged if r.kept} == {r[0] for r in rows if r[0] >= 100}
    assert {r.n_common_words for r in judged if r.doc_id < 100} == {150}


def test_targets_stop_at_twice_the_source():
    targets = mixing.source_targets({"a": 100, "b": 1000, None: 10})
    assert targets["a"] == 200 and targets[None] == 20 and sum(targets.values()) == pytest.approx(1665)


def test_budget_is_met_exactly_where_it_can_be():
    rnd = random.Random(8)
    for _ in range(30):
        lengths = np.array(rnd.sample(range(1, 60), 6))
        counts = np.array([rnd.randint(1, 4) for _ in lengths])
        sums = {0}
        for size, n in zip(lengths.tolist(), counts.tolist()):
            sums = {s + size * k for s in sums for k in range(n + 1)}
        budget = rnd.randint(0, max(sums))
        taken = mixing.fit_budget(lengths, counts, budget)
        assert (taken <= counts).all() and (taken >= 0).all()
        assert abs(int((lengths * taken).sum()) - budget) == min(abs(s - budget) for s in sums)


def test_mix_keeps_columns_and_limits(documents):
    mixed = mixing.mix_sources(documents)
    assert mixed.count() == documents.count() and mixed.agg(F.max("copies")).first()[0] <= 2
    assert mixing.mixed_documents(documents).columns == documents.columns


def test_byte_tokens_decode_to_the_text(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    import tiktoken

    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    coded = byte_bpe.decode_ids(byte_bpe.encode_texts(documents, path), path).collect()
    for row in coded:
        assert bytes(row.decoded).decode() == (row.text or "")
        assert np.frombuffer(row.ids, np.uint32).tolist() == reference.encode_ordinary(row.text or "")


def test_training_input_carries_a_digest_of_the_decoded_text(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = sorted(r.decoded_sha256 for r in byte_bpe.tokenized(documents, path).collect())
    assert found == sorted(hashlib.sha256((r.text or "").encode()).hexdigest() for r in documents.collect())


def test_edited_pieces_are_encoded_like_new_ones():
    vocabulary = byte_bpe.Vocabulary(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    rnd, piece = random.Random(3), byte_bpe.PrefixEncoding(vocabulary, b"unbelievable" * 30)
    for _ in range(60):
        start = rnd.randrange(len(piece.data))
        piece.replace(start, min(len(piece.data), start + rnd.randrange(5)), rnd.choice([b"", b"the", b"ation", b"x"]))
        assert piece.ids() == byte_bpe.PrefixEncoding(vocabulary, piece.data).ids()


def test_unigram_counts_equal_the_tokenizer():
    from tokenizers import Tokenizer, models

    pieces = {"▁": -2.0, "a": -3.0, "b": -3.0, "ab": -6.0, "▁a": -4.0, "aba": -7.0, "▁ab": -8.0}
    low = min(pieces.values())
    vocabulary = [("<unk>", low), *((f"<0x{i:02X}>", low) for i in range(256)), *pieces.items()]
    tokenizer, counter, rnd = Tokenizer(models.Unigram(vocabulary, 0, True)), unigram_counts.TokenCounter(pieces), random.Random(5)
    for _ in range(500):
        text = "".join(rnd.choice("aab b é") for _ in range(rnd.randint(1, 12)))
        assert counter.count(text) == len(tokenizer.encode("▁" + text.replace(" ", "▁")).ids)


def test_unigram_scores_follow_the_documents(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    texts = ["international  understanding", "an international station", " two  spaces ", "中文 text", None, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = Counter(i for text in texts if text for i in model.encode(text))
    pieces = unigram_counts.learn_pieces(documents, path)
    unseen = min(pieces.values())
    learned = {piece: round(0.5 * math.exp(score - unseen) - 0.5) for piece, score in pieces.items() if score > unseen}
    assert learned == {model.id_to_piece(i): n for i, n in found.items() if not model.is_byte(i)}
    counted = {r.doc_id: r.n_tokens for r in unigram_counts.count_tokens(documents, path).collect()}
    assert counted[0] == len(model.encode(texts[0])) and counted[4] == counted[5] == 0


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(0, 1, 6).round(1).tolist()) for i in range(200)]
    odd = [(300, None), (301, []), (302, [None] * 6), (303, [float("nan")] * 6), (None, rows[0][1])]
    found = vector_search.top_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows}
    expected = {(q, k + 1, i, -s) for q in (0, 50, 100, 150) for k, (s, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5])}
    assert {tuple(r) for r in found} == expected


def test_blocks_that_cannot_matter_are_left_out():
    near, far = np.full((600, 2), 100.0), np.full((600, 2), 1.0)
    blocks = [(np.arange(600), far), (np.arange(600, 1200), near)]
    names, _, scored = vector_search.top_of_blocks(np.ones((1, 2)), np.array([-1]), blocks, 5)
    assert names[0].tolist() == [600, 601, 602, 603, 604] and scored == 1


def test_url_rules(spark):
    urls = {"http://a.com/x": "com/", "http://a.com": None, "HTTP://WWW.Example.com/en/1?q": "www.example.com/en/", "x://example.com/en/": "example.com/en/", "http://b.net/es": None, "http://b.net/es/1#a": "net/es/", "b.net/es/": None, None: None, "http://notexample.com/en/": "com/"}
    judged = url_filter.judge_urls(spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id int, url string"))
    assert [r.rule for r in judged.orderBy("page_id").collect()] == list(urls.values())


def test_toxic_pairs_are_learned():
    """Two words that are harmless alone and toxic together: a linear score can't tell them."""
    rng = np.random.default_rng(9)
    x = rng.random((600, 3)) < 0.5
    labels = (x[:, 0] ^ x[:, 1]).astype(float)
    texts = [np.flatnonzero(row).astype(np.int32) for row in x]
    machine = toxicity.FactorizationMachine.learn(texts[:400], labels[:400])
    right = [(machine.score(t) >= 0.5) == y for t, y in zip(texts[400:], labels[400:])]
    assert np.mean(right) > 0.95


def test_toxicity_on_held_out_labels(spark):
    rnd = random.Random(1)
    rows = [(i, " ".join(rnd.choices("abcdefghij", k=20)) + (" Badword!" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(300)] + [(900, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(frame.drop("toxic"), frame.select("doc_id", "toxic"), F.col("doc_id") % 5 == 0).join(frame, "doc_id").collect()
    assert len(scored) == 301 and all(0 <= r.score <= 1 for r in scored)
    assert all(r.predicted == r.toxic for r in scored if r.held_out and r.toxic is not None)


def test_page_language_weighs_all_evidence(spark):
    texts = {"en": "the thing that they thought was there with them ", "de": "ich und nicht der die das einer schule durch "}
    documents = spark.createDataFrame([(t * 5, lang) for lang, t in texts.items()], "text string, lang string")
    pages = [(i, f"http://h{i % 2}.org/", f"<html lang='{lang}'><p>{texts[lang]}</p>") for i in range(20) for lang in [("en", "de")[i % 2]]]
    pages += [(20, "http://h1.org/", "<html lang=de>"), (21, None, None)]
    found = {r.page_id: r.lang for r in page_language.page_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), documents).collect()}
    assert [found[i] for i in range(20)] == ["en", "de"] * 10 and found[20] == "de" and len(found) == 22


def test_empty_tables_give_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for work in (jaccard_join.one_of_each_group, line_dedup.without_repeated_lines, line_frequency.clean_documents, mixing.mixed_documents, lambda d: byte_bpe.tokenized(d, path)):
        assert work(none).count() == 0


def test_stages_keep_clashing_columns(documents):
    for work in (line_frequency.clean_documents, line_dedup.without_repeated_lines, jaccard_join.one_of_each_group):
        assert work(documents).columns == documents.columns
    digest = {r.doc_id: r.kept_sha256 for r in line_dedup.deduplicated_lines(documents).collect()}
    assert digest[1] == hashlib.sha256(b"").hexdigest()
