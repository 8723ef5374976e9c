"""Judge URLs by host and path rules, looked up by hashes of host suffixes and path prefixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (host, path, verdict); a rule holds for the host, its subdomains, and all paths that start with its path.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Verdict for URLs that no rule fits.
DEFAULT_VERDICT = "allow"
#: Hexadecimal digits of the digest by which expressions and rules are joined.
SHORT_DIGITS = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z as a-z; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_suffixes(host: Column, most_labels: Column) -> Column:
    """The host's endings of whole labels, up to ``most_labels`` labels."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.least(F.size(labels), most_labels)), lambda n: F.array_join(F.slice(labels, -n, n), "."))


def path_prefixes(path: Column, most_parts: Column) -> Column:
    """The path's beginnings that end in a slash, up to ``most_parts`` slashes."""
    parts = F.split(path, "/")
    slashes = F.least(F.size(parts) - 1, most_parts)
    prefixes = F.transform(F.sequence(F.lit(1), F.greatest(slashes, F.lit(1))), lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))
    return F.when(slashes > 0, prefixes).otherwise(F.array().cast("array<string>"))


def judge_urls(pages: DataFrame, rules: DataFrame | None = None, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Give each row of (page_id, url) the verdict of the longest rule that fits.

    ``rules`` has (host, path, verdict); its paths must end in a slash.  Among
    the rules that fit, the longest host wins, then the longest path.  Returns
    page_id, host, path, rule (host and path of the rule, else null) and
    verdict (``default`` without a rule).  A null url or one without ``://``
    has an empty host and path and fits no rule.
    """
    spark = pages.sparkSession
    if rules is None:
        rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    digest = F.sha2(F.concat("host", "path"), 256)
    rules = rules.select(
        F.concat("host", "path").alias("rule"), "verdict", F.struct(F.length("host"), F.length("path")).alias("rank"), digest.alias("full"), F.substring(digest, 1, SHORT_DIGITS).alias("short"),
        F.size(F.split("host", r"\.")).alias("labels"), (F.size(F.split("path", "/")) - 1).alias("parts"),
    )
    # Longer expressions than any rule can't match one.
    most = rules.agg(F.coalesce(F.max("labels"), F.lit(1)).alias("labels"), F.coalesce(F.max("parts"), F.lit(1)).alias("parts")).first()

    rows = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    expressions = (
        rows.select("host", "path")
        .distinct()
        .withColumn("suffix", F.explode(host_suffixes(F.col("host"), F.lit(most.labels))))
        .withColumn("prefix", F.explode(path_prefixes(F.col("path"), F.lit(most.parts))))
        .select("host", "path", F.sha2(F.concat("suffix", "prefix"), 256).alias("digest"))
        .withColumn("short", F.substring("digest", 1, SHORT_DIGITS))
    )
    fitting = expressions.join(rules, "short").where("digest = full")
    winners = fitting.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), "rank").alias("winner"))
    return rows.join(winners, ["host", "path"], "left").select(
        "page_id", "host", "path", "winner.rule", F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    )
