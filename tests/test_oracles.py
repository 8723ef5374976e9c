"""Each table-reading job against SQL that states its result, run by DuckDB."""

from __future__ import annotations

import os

import pytest

from oracle import diff_rows, duck_rows
from roomfit.plans import feeds, feeds_sql, history, history_sql, matching, matching_sql, transit, transit_sql

CASES = {
    "line_neighbors": (matching.line_neighbors, matching_sql.LINE_NEIGHBORS_SQL),
    "effective_users": (matching.effective_users, matching_sql.EFFECTIVE_USERS_SQL),
    "available_rooms": (matching.available_rooms, matching_sql.AVAILABLE_ROOMS_SQL),
    "match_candidates": (matching.match_candidates, matching_sql.MATCH_CANDIDATES_SQL),
    "eligible_pairs": (matching.eligible_pairs, matching_sql.ELIGIBLE_PAIRS_SQL),
    "scored_pairs": (matching.scored_pairs, matching_sql.SCORED_PAIRS_SQL),
    "user_top_rooms": (matching.user_top_rooms, matching_sql.USER_TOP_ROOMS_SQL),
    "room_top_users": (matching.room_top_users, matching_sql.ROOM_TOP_USERS_SQL),
    "room_customer_matching": (matching.room_customer_matching, matching_sql.ROOM_CUSTOMER_MATCHING_SQL),
    "rule_rejection_counts": (matching.rule_rejection_counts, matching_sql.RULE_REJECTION_COUNTS_SQL),
    "candidate_counts_per_room": (matching.candidate_counts_per_room, matching_sql.CANDIDATE_COUNTS_PER_ROOM_SQL),
    "user_match_counts": (matching.user_match_counts, matching_sql.USER_MATCH_COUNTS_SQL),
    "final_pairs_by_level": (matching.final_pairs_by_level, matching_sql.FINAL_PAIRS_BY_LEVEL_SQL),
    "unmatched_rooms": (matching.unmatched_rooms, matching_sql.UNMATCHED_ROOMS_SQL),
    "unmatched_room_prices": (matching.unmatched_room_prices, matching_sql.UNMATCHED_ROOM_PRICES_SQL),
    "unmatched_users": (matching.unmatched_users, matching_sql.UNMATCHED_USERS_SQL),
    "blacklisted_pairs": (matching.blacklisted_pairs, matching_sql.BLACKLISTED_PAIRS_SQL),
    "block_supply_demand": (matching.block_supply_demand, matching_sql.BLOCK_SUPPLY_DEMAND_SQL),
    "price_band_sweep": (matching.price_band_sweep, matching_sql.PRICE_BAND_SWEEP_SQL),
    "duplicate_mobiles": (matching.duplicate_mobiles, matching_sql.DUPLICATE_MOBILES_SQL),
    "block_price_stats": (matching.block_price_stats, matching_sql.BLOCK_PRICE_STATS_SQL),
    "snapshot_changes": (matching.snapshot_changes, matching_sql.SNAPSHOT_CHANGES_SQL),
    "room_versions": (matching.room_versions, matching_sql.ROOM_VERSIONS_SQL),
    "snapshot_quality": (matching.snapshot_quality, matching_sql.SNAPSHOT_QUALITY_SQL),
    "renter_demand_by_line": (matching.renter_demand_by_line, matching_sql.RENTER_DEMAND_BY_LINE_SQL),
    "match_list_changes": (matching.match_list_changes, matching_sql.MATCH_LIST_CHANGES_SQL),
    "sql_report": (matching.sql_report, matching_sql.ROOM_STATUS_REPORT_SQL),
    "change_intervals": (history.change_intervals, history_sql.CHANGE_INTERVALS_SQL),
    "change_intervals_adjacent": (history.change_intervals_adjacent, history_sql.CHANGE_INTERVALS_ADJACENT_SQL),
    "private_id_as_of": (history.private_id_as_of, history_sql.PRIVATE_ID_AS_OF_SQL),
    "interval_summary": (history.interval_summary, history_sql.INTERVAL_SUMMARY_SQL),
    "change_log_field_counts": (history.change_log_field_counts, history_sql.CHANGE_LOG_FIELD_COUNTS_SQL),
    "change_log_quarantine": (history.change_log_quarantine, history_sql.CHANGE_LOG_QUARANTINE_SQL),
    "change_log_dedupe": (history.change_log_dedupe, history_sql.CHANGE_LOG_DEDUPE_SQL),
    "price_change_events": (history.price_change_events, history_sql.PRICE_CHANGE_EVENTS_SQL),
    "late_log_rows": (history.late_log_rows, history_sql.LATE_LOG_ROWS_SQL),
    "status_periods": (history.status_periods, history_sql.STATUS_PERIODS_SQL),
    "price_periods": (history.price_periods, history_sql.PRICE_PERIODS_SQL),
    "station_line_membership": (transit.station_line_membership, transit_sql.STATION_LINE_MEMBERSHIP_SQL),
    "position_in_line": (transit.position_in_line, transit_sql.POSITION_IN_LINE_SQL),
    "station_name_lookup": (transit.station_name_lookup, transit_sql.STATION_NAME_LOOKUP_SQL),
    "orphan_links": (transit.orphan_links, transit_sql.ORPHAN_LINKS_SQL),
    "directed_hop_lookup": (transit.directed_hop_lookup, transit_sql.DIRECTED_HOP_LOOKUP_SQL),
    "hop_annotation": (transit.hop_annotation, transit_sql.HOP_ANNOTATION_SQL),
    "hop_status_summary": (transit.hop_status_summary, transit_sql.HOP_STATUS_SUMMARY_SQL),
    "match_hop_distances": (transit.match_hop_distances, transit_sql.MATCH_HOP_DISTANCES_SQL),
    "station_hop_counts": (transit.station_hop_counts, transit_sql.STATION_HOP_COUNTS_SQL),
    "network_components": (transit.network_components, transit_sql.NETWORK_COMPONENTS_SQL),
    "hop_table_disagreements": (transit.hop_table_disagreements, transit_sql.HOP_TABLE_DISAGREEMENTS_SQL),
    "feed_type_violations": (feeds.feed_type_violations, feeds_sql.FEED_TYPE_VIOLATIONS_SQL),
    "community_master": (feeds.community_master, feeds_sql.COMMUNITY_MASTER_SQL),
    "feed_null_profile": (feeds.feed_null_profile, feeds_sql.FEED_NULL_PROFILE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    tables = os.path.join(data_root, folder)
    got = job(spark, tables).collect()
    expected = duck_rows(tables, sql)
    assert not diff_rows(got, expected), diff_rows(got, expected)
