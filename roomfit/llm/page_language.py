"""Tell the language of web pages by weighing all evidence together.

The text's letters, the language that the markup declares and the address each
make some languages likelier.  How much a declaration or an address says is
counted over all pages: a host's languages are smoothed by those of its address
suffix, and these by those of all pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomfit.llm.url_filter import url_host
from roomfit.llm.words import text_slices
from roomfit.session import stored

#: Runs of three bytes are counted in 2**GRAM_BITS classes.
GRAM_BITS = 14
#: Neighbouring runs overlap, so each counts for less than a whole observation.
TEXT_WEIGHT = 0.1
#: Pages' worth of belief that a suffix takes from all pages, and a host from its suffix.
SMOOTHING = 5.0
#: Tables of counts are first added up in so many groups for each language.
SUM_GROUPS = 1_000
#: A host with more than one page in so many is joined by broadcast; there are fewer such hosts than this.
FREQUENT_HOSTS = 10_000

_FOLD = np.arange(256, dtype=np.int64)
_FOLD[ord("A") : ord("Z") + 1] += 32


def _grams(data: np.ndarray) -> np.ndarray:
    """The class of the run of three bytes that begins at each byte but the last two."""
    low = _FOLD[data]
    return ((low[:-2] * 961 + low[1:-1] * 31 + low[2:]) * 40503 >> 4) & ((1 << GRAM_BITS) - 1)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for part in text_slices(batch.column("text"), 1 << 16):
            for row, (a, b) in enumerate(zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist()), part.first_row):
                if b - a > 2:
                    counts = totals.setdefault(langs[row], np.zeros(1 << GRAM_BITS, np.int64))
                    np.add.at(counts, _grams(part.data[a:b]), 1)
    yield pa.record_batch([pa.array(list(totals), pa.string()), pa.array([x.tobytes() for x in totals.values()], pa.binary())], names=["lang", "counts"])


def _sum_counts(group: pd.DataFrame) -> pd.DataFrame:
    total = np.zeros(1 << GRAM_BITS, np.int64)
    for counts in group["counts"]:
        total += np.frombuffer(counts, np.int64)
    return pd.DataFrame({"lang": [group["lang"].iloc[0]], "counts": [total.tobytes()]})


def language_profiles(documents: DataFrame) -> dict[str, np.ndarray]:
    """Log-likelihood of each class of three bytes, for each language of (text, lang); one row for each language reaches the driver."""
    rows = documents.where("lang IS NOT NULL AND text IS NOT NULL").select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    # Each task of the scan yields one table a language; added up in two steps, none meets all of them.
    counted = rows.mapInArrow(_count_grams, "lang string, counts binary").withColumn("part", F.spark_partition_id() % SUM_GROUPS)
    for keys in (["lang", "part"], ["lang"]):
        counted = counted.groupBy(*keys).applyInPandas(_sum_counts, "lang string, counts binary")
    counts = {r.lang: np.frombuffer(r.counts, np.int64) + 0.5 for r in counted.collect()}
    return {lang: np.log(x / x.sum()) for lang, x in sorted(counts.items())}


def _text_likelihoods(profiles):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.array(list(profiles.value.values()))
        for batch in batches:
            found = []
            for part in text_slices(batch.column("text")):
                for a, b in zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist()):
                    score = TEXT_WEIGHT * table[:, _grams(part.data[a:b])].sum(axis=1) if b - a > 2 else np.zeros(len(table))
                    found.append(score - score.max())
            others = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.record_batch([*others, pa.array([x.tolist() for x in found], pa.list_(pa.float64()))], names=[*batch.schema.names[:-1], "text_scores"])

    return run


def with_host_counts(beliefs: DataFrame, hosts: DataFrame, pages: int, frequent_hosts: int = FREQUENT_HOSTS) -> DataFrame:
    """Join each row of ``beliefs`` to its (host, lang) in ``hosts``, which also holds host_pages.

    Rows of hosts with more than one in ``frequent_hosts`` of all ``pages`` stay
    where they are: these hosts are fewer than that, so they are broadcast.
    """
    frequent = F.col("host_pages") * frequent_hosts > pages
    large, small = F.broadcast(hosts.where(frequent)), hosts.where(~frequent)
    names = F.broadcast(hosts.where(frequent).select("host").distinct())
    return beliefs.join(large, ["host", "lang"]).unionByName(beliefs.join(names, "host", "left_anti").join(small, ["host", "lang"]))


def page_languages(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """The likeliest language of each row of (page_id, url, html), among those of ``documents`` (text, lang).

    Returns page_id, lang, confidence (its probability), text_lang (what the
    text alone says) and declared (the markup's language code, null if none).
    Pages without text or address are told by what remains; equal chances go to
    the first language in code point order.  Without any labelled document
    every lang is null.  Repeated rows count as pages of their own, and an empty
    table gives an empty one.
    """
    spark = pages.sparkSession
    profiles = language_profiles(documents)
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    declared = F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    text = F.regexp_replace(F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>", " "), r"<[^>]*>", " ")
    host = url_host(F.col("url"))
    rows = pages.select("page_id", F.nullif(declared, F.lit("")).alias("declared"), host.alias("host"), F.substring_index(host, ".", -1).alias("suffix"), text.alias("text"))
    if not profiles:
        nothing = F.lit(None).cast("string")
        return rows.select("page_id", nothing.alias("lang"), F.lit(None).cast("double").alias("confidence"), nothing.alias("text_lang"), "declared")

    page_type = pages.schema["page_id"].dataType.simpleString()
    shared = spark.sparkContext.broadcast(profiles)
    scored = rows.mapInArrow(_text_likelihoods(shared), f"page_id {page_type}, declared string, host string, suffix string, text_scores array<double>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "page-text-scores")
    langs = F.array(*map(F.lit, profiles))
    total = F.aggregate("text_scores", F.lit(0.0), lambda a, x: a + F.exp(x))
    beliefs = scored.withColumn("total", total).select("row", "declared", "host", "suffix", "total", F.explode(F.arrays_zip(langs.alias("lang"), F.col("text_scores").alias("score"))).alias("x"))
    beliefs = beliefs.select("row", "declared", "host", "suffix", "x.lang", "x.score", (F.exp("x.score") / F.col("total")).alias("belief"))

    def counted(*keys: str) -> DataFrame:
        """Pages of each language, as the texts tell it, by these keys."""
        return beliefs.groupBy(*keys, "lang").agg(F.sum("belief").alias("_".join(["n", *keys])))

    # One row for each language.
    overall = {r.lang: r.n for r in counted().collect()}
    pages_told = sum(overall.values()) or 1.0
    everywhere = F.broadcast(spark.createDataFrame([(lang, overall.get(lang, 0.0), overall.get(lang, 0.0) / pages_told) for lang in profiles], "lang string, n_all double, p_all double"))
    suffixes = counted("suffix").join(scored.groupBy("suffix").agg(F.count("*").alias("pages")), "suffix").join(everywhere, "lang")
    suffixes = suffixes.select("suffix", "lang", ((F.col("n_suffix") + SMOOTHING * F.col("p_all")) / (F.col("pages") + SMOOTHING)).alias("p_suffix"))
    hosts = stored(counted("host").join(scored.groupBy("host").agg(F.count("*").alias("host_pages")), "host"), "host-languages")
    declarations = counted("declared")
    # A page is no evidence for itself, so its own belief is taken out of its host's.
    prior = (F.greatest(F.col("n_host") - F.col("belief"), F.lit(0.0)) + SMOOTHING * F.col("p_suffix")) / (F.col("host_pages") - 1 + SMOOTHING)
    declares = F.when(F.col("declared").isNull(), 0.0).otherwise(F.log((F.greatest(F.col("n_declared") - F.col("belief"), F.lit(0.0)) + 0.1) / (F.col("n_all") + 1)))
    weighed = (
        with_host_counts(beliefs, hosts, scored.count())
        .join(suffixes, ["suffix", "lang"])
        .join(declarations, ["declared", "lang"], "left")
        .join(everywhere, "lang")
        .select("row", "lang", "score", (F.col("score") + F.log(prior) + declares).alias("weight"))
    )
    # The largest struct wins; the negated place in the list puts the first language first among equals.
    first = -F.array_position(langs, F.col("lang"))
    best = weighed.groupBy("row").agg(
        F.max(F.struct("weight", first.alias("place"), "lang")).alias("best"), F.max(F.struct("score", first.alias("place"), "lang")).alias("by_text"), F.collect_list("weight").alias("weights")
    )
    chance = 1 / F.aggregate("weights", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("best.weight")))
    return scored.join(best, "row").select("page_id", "best.lang", chance.alias("confidence"), F.col("by_text.lang").alias("text_lang"), "declared")
