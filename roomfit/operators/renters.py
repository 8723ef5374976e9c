"""Renter-side operators: contactable renters and duplicate contact numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomfit.config import DEFAULT_MATCH_CONFIG, MatchConfig
from roomfit.functions.dates import roll_stale_date


def contactable_status(status: DataFrame, cfg: MatchConfig = DEFAULT_MATCH_CONFIG) -> DataFrame:
    """Status rows that allow a contact: not taken, and a known, active-enough status."""
    return status.where(
        (F.col("mobile") != F.lit(cfg.blank_mobile))
        & F.col("recieve_status").isNull()
        & F.col("status").isNotNull()
        & (F.col("status") != F.lit(cfg.inactive_status))
    ).select("mobile")


def effective_users(renters: DataFrame, status: DataFrame, cfg: MatchConfig = DEFAULT_MATCH_CONFIG) -> DataFrame:
    """Renters who can be contacted now.

    Inner join on mobile with the qualifying status rows, so a renter repeats
    once per such row; the blank mobile is removed on both sides before the
    shuffle.  ``latest_date_edit`` rolls a stale wanted date forward.
    """
    r = renters.where(F.col("mobile") != F.lit(cfg.blank_mobile))
    joined = r.join(contactable_status(status, cfg), "mobile", "inner")
    return joined.select(
        *[F.col(c) for c in renters.columns],
        roll_stale_date("latest_date", cfg.run_year).alias("latest_date_edit"),
    )


def duplicate_mobiles(renters: DataFrame, cfg: MatchConfig = DEFAULT_MATCH_CONFIG) -> DataFrame:
    """Mobiles held by two or more renter records, with their ids ascending.

    Records are counted first, so that only repeated mobiles gather their ids.
    """
    held = renters.where(F.col("mobile") != F.lit(cfg.blank_mobile)).select("mobile", "id")
    repeated = held.groupBy("mobile").agg(F.count(F.lit(1)).alias("records")).where(F.col("records") >= 2)
    return (
        held.join(repeated.select("mobile"), "mobile", "left_semi")
        .groupBy("mobile")
        .agg(F.count(F.lit(1)).alias("records"), F.sort_array(F.collect_list("id")).alias("ids"))
    )
