"""Count the tokens of a unigram tokenizer without building them.

An Aho-Corasick automaton finds every vocabulary piece in a word; dynamic
programming over the word's positions carries the best score and its number of
pieces.  Pieces are scored by how often they occur in the documents, so any
SentencePiece model can supply them, also one that has merge ranks for scores.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands for a space, and before the first word.
SPACE_MARK = "▁"
#: How far an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 1_000_000
#: Characters of different words that a task gathers before it cuts them into pieces.
GATHERED_CHARS = 4_000_000
#: What each piece counts besides its occurrences, so that pieces found nowhere have a score too.
UNSEEN = 0.5

#: A word with the spaces before it; no piece goes on from a word into the next space.
_SPACED_WORD = re.compile(" *[^ ]+| +")


def learn_pieces(documents: DataFrame, model_path: str) -> dict[str, float]:
    """The ordinary pieces of a SentencePiece model, each with the logarithm of its share in ``documents``.

    The model cuts all texts into pieces, which the tasks count.  One number
    for each piece of the vocabulary comes back to the driver.
    """
    from sentencepiece import SentencePieceProcessor

    with open(model_path, "rb") as file:
        content = file.read()
    shared = documents.sparkSession.sparkContext.broadcast(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SentencePieceProcessor(model_proto=shared.value)
        found = [0] * model.get_piece_size()
        words: Counter[str] = Counter()
        chars = 0

        def cut() -> None:
            # A single space at the end of a text: the model cuts nothing out of an empty word.
            found[model.piece_to_id(SPACE_MARK)] += words.pop("", 0)
            for ids, times in zip(model.encode(list(words), num_threads=1), words.values()):
                for i in ids:
                    found[i] += times
            words.clear()

        for batch in batches:
            for text in filter(None, batch.column("text").to_pylist()):
                # The model puts a space in front of what it cuts, so each word goes without its first one.
                here = Counter(word[1:] for word in _SPACED_WORD.findall(" " + text))
                chars += sum(len(word) for word in here if word not in words)
                words.update(here)
                if chars > GATHERED_CHARS:
                    cut()
                    chars = 0
        cut()
        yield pa.record_batch([pa.array(range(len(found)), pa.int32()), pa.array(found, pa.int64())], names=["id", "found"])

    counted = documents.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "id int, found long")
    found = dict(counted.groupBy("id").agg(F.sum("found")).collect())
    model = SentencePieceProcessor(model_proto=content)
    ordinary = [i for i in range(model.get_piece_size()) if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))]
    counts = np.array([found.get(i, 0) for i in ordinary]) + UNSEEN
    return dict(zip(map(model.id_to_piece, ordinary), np.log(counts / counts.sum()).tolist()))


class TokenCounter:
    """Counts the best segmentation's pieces; an unknown character counts as its UTF-8 bytes.

    Of segmentations with equal scores, at each position the one with the
    longest last piece stands.
    """

    def __init__(self, pieces: dict[str, float]):
        self._matches = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self._matches.add_word(piece, (len(piece), score))
        self._matches.make_automaton()
        self._single = {piece for piece in pieces if len(piece) == 1}
        self._unknown = min(pieces.values()) - UNKNOWN_PENALTY
        # If no piece goes on after a mark, the best segmentation never crosses the start of a word.
        self._by_word = not any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces)
        self._known: dict[str, int] = {}

    def _count(self, marked: str) -> int:
        scores, counts = [0.0] + [float("-inf")] * len(marked), [0] * (len(marked) + 1)
        done = 0

        def close(end: int) -> None:
            """Unknown characters come last at each end, so they never win a tie."""
            for at in range(done, end):
                if marked[at] not in self._single and scores[at] + self._unknown > scores[at + 1]:
                    scores[at + 1], counts[at + 1] = scores[at] + self._unknown, counts[at] + len(marked[at].encode())

        for last, (size, score) in self._matches.iter(marked):
            if last > done:
                close(last)
                done = last
            start = last + 1 - size
            if scores[start] + score > scores[last + 1]:
                scores[last + 1], counts[last + 1] = scores[start] + score, counts[start] + 1
        close(len(marked))
        return counts[-1]

    def count(self, text: str) -> int:
        """Number of tokens of a whole text."""
        if not text:
            return 0
        if not self._by_word or SPACE_MARK in text or "  " in text or text[0] == " " or text[-1] == " ":
            return self._count(SPACE_MARK + text.replace(" ", SPACE_MARK))
        words, known = text.split(" "), self._known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self._count(SPACE_MARK + word)
        return sum(map(known.__getitem__, words))


def count_tokens(documents: DataFrame, model_path: str) -> DataFrame:
    """Per row of (doc_id, text): doc_id and n_tokens, for the pieces of the model at ``model_path``.

    Pieces are scored by ``learn_pieces`` over the same documents.

    Texts are taken as they are: every space becomes a mark and one more stands
    in front.  Null and empty texts have no tokens.  The driver sends the scored
    vocabulary (about a megabyte) to the tasks.
    """
    pieces = documents.sparkSession.sparkContext.broadcast(learn_pieces(documents, model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(pieces.value)
        for batch in batches:
            counts = pa.array((counter.count(text.as_py() or "") for text in batch.column("text")), pa.int64())
            yield pa.record_batch([batch.column("doc_id"), counts], names=["doc_id", "n_tokens"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, n_tokens long")
