"""The corpus jobs with their production settings, over the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomfit.llm import byte_bpe, fill_in_middle, jaccard_join, line_dedup, line_frequency, mixing, packing, page_language, toxicity, unigram_counts, url_filter, vector_search
from roomfit.sources.tables import read_table


def ranks_path() -> str:
    """The rank file of the multilingual byte-level vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return jaccard_join.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    return line_frequency.judge_documents(read_table(spark, tables_dir, "documents")).drop("identity", "common_lines")


def line_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many repeated lines each document loses, and a digest of what is left."""
    return line_dedup.deduplicated_lines(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that the mix takes from each document."""
    return mixing.mixed_words(read_table(spark, tables_dir, "documents"))


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digests of each document's tokens, and of the bytes decoded from them."""
    return byte_bpe.token_digests(read_table(spark, tables_dir, "documents"), ranks_path())


def languages_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each web page, told by text, markup and address together."""
    return page_language.page_languages(read_table(spark, tables_dir, "pages"), read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity, learned from four fifths of the labels; the rest is held out for measuring."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return toxicity.score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), held_out)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best matches of every fiftieth vector among all others."""
    return vector_search.top_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % vector_search.QUERY_STEP == 0)


def unigram_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens each document has for a unigram tokenizer that is learned from all documents."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return unigram_counts.count_tokens(read_table(spark, tables_dir, "documents"), model)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL rules allow each page."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"))


def middle_filling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document is cut into a fill-in-the-middle example, and digests of that and of the restored text."""
    return fill_in_middle.example_digests(read_table(spark, tables_dir, "documents"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which tokens of each document lie in which training sequence."""
    return packing.piece_digests(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
