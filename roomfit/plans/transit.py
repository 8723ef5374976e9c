"""Jobs over the transit network and the stop-count tables.

Each function takes ``(spark, tables_dir)``; the tables are ``stations``,
``station_links``, ``station_hops``, ``hop_audit``, ``match_reviews`` and, for the
matching-based report, the matching inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomfit.operators import graph, hops, transit
from roomfit.operators.review import predict_review_labels
from roomfit.plans.matching import MatchingStages
from roomfit.session import scratch_path, stored
from roomfit.sources.csv_files import read_csv_named, read_csv_typed, write_csv_null_token
from roomfit.sources.tables import read_table, sql_over_views

AUDIT_CITY = "Anhelin"

STATUS_SUMMARY = """
SELECT hop_status, judge, count(*) AS row_count, avg(CAST(subs_num AS DOUBLE)) AS avg_subs_num
FROM annotated_matches GROUP BY hop_status, judge
"""


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def station_line_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations with their line memberships, unmatched rows of both sides kept."""
    return transit.station_line_membership(_t(spark, tables_dir, "stations"), _t(spark, tables_dir, "station_links"))


def position_in_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations of every line numbered from one in line order."""
    return transit.position_in_line(_t(spark, tables_dir, "station_links"))


def station_name_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One station id per (city, name)."""
    return transit.station_name_lookup(_t(spark, tables_dir, "stations"))


def orphan_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links naming no station and stations on no line."""
    return transit.orphan_links(_t(spark, tables_dir, "stations"), _t(spark, tables_dir, "station_links"))


def directed_hop_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outside stop-count table reduced to one count per ordered pair."""
    return hops.directed_hop_lookup(_t(spark, tables_dir, "station_hops"))


def _annotated(matches: DataFrame, stations: DataFrame, hop_counts: DataFrame, city: str) -> DataFrame:
    with_city = matches.withColumn("_city", F.lit(city))
    return hops.annotate_hops(with_city, stations, hop_counts, "_city", "block", "poiblock1", "app_poiblock1").drop("_city")


def annotated_audit(spark: SparkSession, tables_dir: str, city: str = AUDIT_CITY) -> DataFrame:
    """Flagged matches of one city with their stop count and lookup status."""
    return _annotated(*[_t(spark, tables_dir, name) for name in ("hop_audit", "stations", "station_hops")], city)


def _published(annotated: DataFrame, out_path: str | None) -> DataFrame:
    """Write ``annotated`` once; the CSV and the returned frame both read that copy."""
    result = stored(annotated, "hop_annotation")
    write_csv_null_token(result, out_path or scratch_path(annotated.sparkSession, "hop_annotation_csv"))
    return result


def hop_annotation(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Flagged matches with their stop count and lookup status, published as CSV.

    The CSV has a header, ``NA`` for missing values and no index column.
    """
    return _published(annotated_audit(spark, tables_dir), out_path)


# Types of the columns of a file of flagged matches; the others are text.
MATCH_FILE_TYPES = dict.fromkeys(("room_id", "block_id"), "bigint") | dict.fromkeys(("score", "score1", "score2", "subs_num"), "int")
MATCH_FILE_TYPES |= dict.fromkeys(("plan_months", "app_price", "dx_price", "price"), "double")
STATION_FILE_COLUMNS = "id bigint, city string, name string, lng_lat string, lines string, construction_status string, status int, created_at string, updated_at string"
HOP_FILE_COLUMNS = "sub1 bigint, sub2 bigint, nums int"


def hop_annotation_from_csv(spark: SparkSession, matches_path: str, stations_path: str, hops_path: str, out_path: str, city: str = AUDIT_CITY) -> DataFrame:
    """Annotate a CSV file of one city's flagged matches with stop counts, write it as CSV, and return what was written.

    Matches and stations have a header line, the stop counts (origin id, target
    id, number of stops) have none.  ``NA`` and empty fields are missing in all
    files.  Text comes through unchanged: mobiles keep their leading zeros, and
    labels their spaces, quotes and line breaks.
    """
    matches = read_csv_typed(spark, matches_path, MATCH_FILE_TYPES)
    stations = read_csv_named(spark, stations_path, STATION_FILE_COLUMNS, skip_header=True)
    hop_counts = read_csv_named(spark, hops_path, HOP_FILE_COLUMNS)
    in_city = transit.stations_in_city(stations, city).withColumn("city", F.lit(city))
    write_csv_null_token(_annotated(matches, in_city, hop_counts, city), out_path)
    return read_csv_typed(spark, out_path, MATCH_FILE_TYPES)


def hop_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotated audit rows per lookup outcome and review label."""
    return sql_over_views(spark, STATUS_SUMMARY, annotated_matches=annotated_audit(spark, tables_dir))


def match_hop_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop counts between each final pair's room block and the renter's wanted place."""
    st = MatchingStages(spark, tables_dir)
    top = st.room_top().select("room_id", "mobile", "level", "renter_id")
    rooms = st.rooms().select("room_id", "city_name", "block").dropDuplicates(["room_id"])
    renters = st.table("renters").select(F.col("id").alias("renter_id"), "poiblock1", "app_poiblock1")
    pairs = top.join(rooms, "room_id").join(renters, "renter_id")
    out = hops.annotate_hops(
        pairs, st.table("stations"), st.table("station_hops"), "city_name", "block", "poiblock1", "app_poiblock1"
    )
    return out.select("room_id", "mobile", "level", "subs_num", "hop_status")


def station_hop_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest stops between every two connected stations of a city, line changes allowed."""
    return graph.station_hop_counts(_t(spark, tables_dir, "stations"), _t(spark, tables_dir, "station_links"))


def network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected networks of stations through their lines."""
    return graph.connected_components(_t(spark, tables_dir, "stations"), _t(spark, tables_dir, "station_links"))


def hop_table_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outside stop counts that the lines do not confirm."""
    listed = directed_hop_lookup(spark, tables_dir)
    computed = station_hop_counts(spark, tables_dir).select("sub1", "sub2", F.col("hops").alias("computed"))
    return (
        listed.join(computed, ["sub1", "sub2"], "left")
        .where(F.col("computed").isNull() | (F.col("computed") != F.col("nums")))
        .select("sub1", "sub2", F.col("nums").alias("listed"), "computed")
    )


def review_label_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A review label for every match shown to reviewers, predicted from the other reviewed matches."""
    reviews = [_t(spark, tables_dir, name) for name in ("match_reviews", "stations", "station_hops")]
    return predict_review_labels(_annotated(*reviews, AUDIT_CITY))
