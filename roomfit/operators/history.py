"""Edit-log operators: validity periods of an attribute, log hygiene and audits.

The log holds one row per edit with a JSON diff ``{field: {old, new}}``.  One
record can hold a large share of all rows, so every ordered computation per
record goes through :mod:`roomfit.operators.windows`, which buckets a group by
day and by log-id range before ordering it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomfit.functions.text import is_json_object, json_change, json_entry, json_fields
from roomfit.operators.windows import id_chunk, max_before_in_group, next_in_group, rank_in_group
from roomfit.session import dealt_by, tasks_for
from roomfit.sources.tables import read_change_log

# Log ids per ordering bucket: a bucket of one record never exceeds this many distinct rows.
ID_SPAN = 1 << 20
# Bucket of rows without an id, which come first in order.
BEFORE_ALL_IDS = -(1 << 62)


def field_edits(log: DataFrame, field: str, since: str | None = None, entity: str | None = None) -> DataFrame:
    """Edits that carry a non-null entry for ``field``, with its old and new text.

    ``since`` and ``entity`` restrict the scan to log partitions from that day
    on and to one source table.  NULL and malformed diffs have no entry.
    """
    rows = log
    if since is not None and entity is not None:
        rows = read_change_log(log, since, entity)
    elif entity is not None:
        rows = log.where(F.col("table_name") == F.lit(entity))
    old, new = json_change("diff", field)
    return rows.where(json_entry("diff", field).isNotNull() & is_json_object("diff")).select(
        "id", "data_id", "p_day", old.alias("old"), new.alias("new")
    )


def intervals_by_order(edits: DataFrame, id_span: int = ID_SPAN) -> DataFrame:
    """Periods from edits paired by their order.

    The subject of an edit is ``old`` if present, else ``new``; an edit opens
    when ``old`` is NULL and closes otherwise.  Within each (record, subject),
    edits are numbered by day then id and taken in twos; an opening edit ends
    at the day of the next edit by id of its pair if that edit closes.

    A record with at most ``id_span`` edits is ordered in one window, so the
    edits are shuffled and sorted once; only larger records are ordered in buckets.
    """
    ev = edits.select(
        "id",
        "data_id",
        "p_day",
        F.coalesce("old", "new").alias("value"),
        F.col("old").isNull().alias("is_open"),
    )
    # Each of them has more than ``id_span`` edits, so they are few.
    large = [r[0] for r in ev.groupBy("data_id").count().where(F.col("count") > id_span).select("data_id").collect()]
    if not large:
        return _periods(_paired_in_window(ev))
    in_large = F.coalesce(F.col("data_id").isin([i for i in large if i is not None]), F.lit(None in large))
    return _periods(_paired_in_window(ev.where(~in_large)).unionByName(_paired_in_buckets(ev.where(in_large), id_span)))


def _paired_in_window(ev: DataFrame) -> DataFrame:
    """Each edit with the day on which the later edit of its pair closes, from its neighbours in order."""
    w = Window.partitionBy("data_id", "value").orderBy("p_day", "id")
    edit = F.struct("id", "p_day", "is_open")
    seen = ev.withColumns({"_pos": F.row_number().over(w), "_next": F.lead(edit).over(w), "_last": F.lag(edit).over(w)})
    other = F.when(F.col("_pos") % 2 == 1, F.col("_next")).otherwise(F.col("_last"))
    is_later = F.coalesce(other["id"] > F.col("id"), F.col("id").isNull())
    return seen.select(*ev.columns, F.when(is_later & ~other["is_open"], other["p_day"]).alias("_end"))


def _paired_in_buckets(ev: DataFrame, id_span: int) -> DataFrame:
    """The same for records with so many edits that one task should not order them."""
    chunked = ev.withColumn("_chunk", id_chunk("id", id_span))
    ranked = rank_in_group(chunked, ["data_id", "value"], ["p_day", "_chunk"], ["id"], "_pos")
    paired = ranked.withColumn("_pair", F.floor((F.col("_pos") + 1) / 2))
    w = Window.partitionBy("data_id", "value", "_pair").orderBy("id")
    return paired.select(*ev.columns, F.lead(F.when(~F.col("is_open"), F.col("p_day"))).over(w).alias("_end"))


def _periods(paired: DataFrame) -> DataFrame:
    return paired.where("is_open").select(
        F.col("data_id").alias("room_data_id"),
        F.col("value").alias("private_id"),
        F.col("p_day").alias("start_date"),
        F.col("_end").alias("end_date"),
    )


def intervals_by_adjacency(edits: DataFrame, id_span: int = ID_SPAN) -> DataFrame:
    """Periods where a hand-over closes one value and opens the next.

    Each edit yields a close of ``old`` and an open of ``new`` (when present).
    An open ends at the next event of the same value, by day then id, if that
    event is a close.
    """
    base = ["id", "data_id", "p_day"]
    closes = edits.where(F.col("old").isNotNull()).select(*base, F.col("old").alias("value"), F.lit(0).alias("kind"))
    opens = edits.where(F.col("new").isNotNull()).select(*base, F.col("new").alias("value"), F.lit(1).alias("kind"))
    events = closes.unionByName(opens).withColumn("_chunk", id_chunk("id", id_span))
    nxt = next_in_group(events, ["data_id", "value"], ["p_day", "_chunk"], ["id", "kind"], ["kind", "p_day"])
    return nxt.where(F.col("kind") == 1).select(
        F.col("data_id").alias("room_data_id"),
        F.col("value").alias("private_id"),
        F.col("p_day").alias("start_date"),
        F.when(F.col("next_kind") == 0, F.col("next_p_day")).alias("end_date"),
    )


def value_periods(edits: DataFrame, value: str, id_span: int = ID_SPAN) -> DataFrame:
    """Periods of an attribute that has one value at a time.

    Each edit starts a period of its new value, which ends at the record's next
    edit (by day, then id) whatever that changes it to.  Repeated log rows count
    once; an edit to no value only ends a period.
    """
    once = dedupe_log(edits).withColumn("_chunk", id_chunk("id", id_span))
    following = next_in_group(once, ["data_id"], ["p_day", "_chunk"], ["id"], ["p_day"])
    return following.where(F.col("new").isNotNull()).select(
        F.col("data_id").alias("room_data_id"),
        F.col("new").alias(value),
        F.col("p_day").alias("start_date"),
        F.col("next_p_day").alias("end_date"),
    )


def held_on(intervals: DataFrame, day: str) -> DataFrame:
    """Distinct (record, value) pairs whose period covers ``day``."""
    d = F.lit(dt.date.fromisoformat(day))
    return (
        intervals.where(
            F.col("private_id").isNotNull()
            & (F.col("start_date") <= d)
            & (F.col("end_date").isNull() | (F.col("end_date") > d))
        )
        .select("room_data_id", "private_id")
        .distinct()
    )


def interval_summary(intervals: DataFrame) -> DataFrame:
    """Per record: periods, open periods, days covered by closed ones, distinct values."""
    return intervals.groupBy("room_data_id").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.sum(F.when(F.col("end_date").isNull(), 1).otherwise(0)).cast("bigint").alias("open_ended"),
        F.coalesce(F.sum(F.datediff("end_date", "start_date")), F.lit(0)).cast("bigint").alias("closed_days"),
        F.count_distinct("private_id").alias("distinct_values"),
    )


def field_counts(log: DataFrame) -> DataFrame:
    """Daily edits per top-level diff field, a field named twice counted once; unreadable diffs count under NULL."""
    fields = F.coalesce(F.array_distinct(json_fields("diff")), F.array(F.lit(None).cast("string")))
    return (
        log.select("p_day", F.explode(fields).alias("field"))
        .groupBy("p_day", "field")
        .agg(F.count(F.lit(1)).alias("edits"))
    )


def quarantine_rows(log: DataFrame) -> DataFrame:
    """Rows whose diff is NULL or not a JSON object, with the reason."""
    reason = F.when(F.col("diff").isNull(), "null_diff").when(~is_json_object("diff"), "malformed")
    return log.withColumn("reason", reason).where(F.col("reason").isNotNull())


def dedupe_log(log: DataFrame) -> DataFrame:
    """One row per log id (rows sharing an id are copies).

    The rows are dealt by id first: copies are rare, so looking for them before
    the shuffle would hold a whole input split in memory and remove next to nothing.
    Each task then sorts its rows, which takes far less memory than a hash table of all ids.
    """
    copy = F.row_number().over(Window.partitionBy("id").orderBy("id"))
    return dealt_by(log, "id").withColumn("_copy", copy).where(F.col("_copy") == 1).drop("_copy")


def price_change_events(log: DataFrame, entity: str = "rooms") -> DataFrame:
    """Price edits of one source table as old and new decimal amounts, one per log id."""
    old, new = json_change("diff", "price")
    rows = log.where((F.col("table_name") == entity) & json_entry("diff", "price").isNotNull() & is_json_object("diff"))
    return dedupe_log(rows).select(
        "id",
        "data_id",
        "p_day",
        old.try_cast("decimal(12,2)").alias("old_price"),
        new.try_cast("decimal(12,2)").alias("new_price"),
    )


def late_rows(log: DataFrame, id_span: int = ID_SPAN) -> DataFrame:
    """Log ids whose day is earlier than that of an earlier-logged edit of the same record.

    Without copies, the rows are dealt by record and id range in more tasks the more
    splits the log has.  As these keys are never NULL, the rows stay in their task and
    order when the latest day of the record's earlier ranges is joined to them.
    """
    once = dedupe_log(log.select("id", "data_id", "p_day")).select(
        "id",
        "p_day",
        F.coalesce("data_id", F.lit(0)).alias("_record"),
        F.col("data_id").isNull().alias("_unknown"),
        F.coalesce(id_chunk("id", id_span), F.lit(BEFORE_ALL_IDS)).alias("_chunk"),
    )
    dealt = once.repartition(tasks_for(log), "_record", "_unknown", "_chunk")
    prior = max_before_in_group(dealt, ["_record", "_unknown"], ["_chunk"], ["id"], "p_day", "max_prior_day")
    data_id = F.when(~F.col("_unknown"), F.col("_record")).alias("data_id")
    return prior.where(F.col("max_prior_day") > F.col("p_day")).select("id", data_id, "p_day", "max_prior_day")
