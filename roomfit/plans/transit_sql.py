"""DuckDB SQL stating what the transit and stop-count queries return.

Views: ``stations``, ``station_links``, ``station_hops``, ``hop_audit`` and, for
the matching-based report, the matching inputs.
"""

from roomfit.plans.matching_sql import MATCHING_CTES

STATION_LINE_MEMBERSHIP_SQL = """
SELECT s.id, s.city, s.name, l.subway_id, l.subway_line_id, l.station_sort_no
FROM stations s FULL OUTER JOIN station_links l ON s.id = l.subway_id
"""

POSITION_IN_LINE_SQL = """
SELECT subway_line_id, subway_id, station_sort_no,
    CAST(row_number() OVER (PARTITION BY subway_line_id ORDER BY station_sort_no) AS INTEGER) AS line_position
FROM station_links
"""

STATION_NAME_LOOKUP_SQL = """
SELECT city, name, min(id) AS station_id, count(*) AS records
FROM stations WHERE city IS NOT NULL AND name IS NOT NULL GROUP BY city, name
"""

ORPHAN_LINKS_SQL = """
SELECT 'link_without_station' AS kind, subway_id AS station_id, subway_line_id, station_sort_no
FROM station_links l WHERE NOT EXISTS (SELECT 1 FROM stations s WHERE s.id = l.subway_id)
UNION ALL
SELECT 'station_without_link', id, NULL, NULL
FROM stations s WHERE NOT EXISTS (SELECT 1 FROM station_links l WHERE l.subway_id = s.id)
"""

DIRECTED_HOP_LOOKUP_SQL = """
SELECT sub1, sub2, min(nums) AS nums, count(*) AS listed FROM station_hops GROUP BY sub1, sub2
"""

_HOP_RULES = """
    CASE WHEN origin IS NULL THEN NULL WHEN origin = target THEN 0 WHEN target IS NULL THEN NULL
         ELSE coalesce(
            (SELECT min(nums) FROM station_hops h WHERE h.sub1 = origin AND h.sub2 = target),
            (SELECT min(nums) FROM station_hops h WHERE h.sub1 = target AND h.sub2 = origin)) END AS subs_num,
    CASE WHEN origin IS NULL THEN 'unknown_origin' WHEN origin = target THEN 'same'
         WHEN target IS NULL THEN 'unknown_station'
         WHEN EXISTS (SELECT 1 FROM station_hops h WHERE h.sub1 = origin AND h.sub2 = target) THEN 'forward'
         WHEN EXISTS (SELECT 1 FROM station_hops h WHERE h.sub1 = target AND h.sub2 = origin) THEN 'reverse'
         ELSE 'unknown_pair' END AS hop_status
"""

HOP_ANNOTATION_SQL = f"""
WITH resolved AS (
    SELECT a.*,
        (SELECT min(id) FROM stations s WHERE s.city = 'Anhelin' AND s.name = a.block) AS origin,
        coalesce((SELECT min(id) FROM stations s WHERE s.city = 'Anhelin' AND s.name = a.poiblock1),
                 (SELECT min(id) FROM stations s WHERE s.city = 'Anhelin' AND s.name = a.app_poiblock1)) AS target
    FROM hop_audit a
)
SELECT room_id, block, block_id, mobile, score, score1, score2, plan_months, app_price, dx_price, price,
    app_poiblock1, app_poiblock2, poiblock1, poiblock2, rent_type, dx_rent_type, str, judge,
    {_HOP_RULES}
FROM resolved
"""

HOP_STATUS_SUMMARY_SQL = f"""
SELECT hop_status, judge, count(*) AS row_count, avg(subs_num) AS avg_subs_num
FROM ({HOP_ANNOTATION_SQL}) t GROUP BY hop_status, judge
"""

MATCH_HOP_DISTANCES_SQL = MATCHING_CTES + f"""
, pairs AS (
    SELECT t.room_id, t.mobile, t.level, a.city_name, a.block, r.poiblock1, r.app_poiblock1
    FROM room_top t
    JOIN (SELECT DISTINCT room_id, city_name, block FROM available_rooms) a ON a.room_id = t.room_id
    JOIN renters r ON r.id = t.renter_id
),
resolved AS (
    SELECT p.*,
        (SELECT min(id) FROM stations s WHERE s.city = p.city_name AND s.name = p.block) AS origin,
        coalesce((SELECT min(id) FROM stations s WHERE s.city = p.city_name AND s.name = p.poiblock1),
                 (SELECT min(id) FROM stations s WHERE s.city = p.city_name AND s.name = p.app_poiblock1)) AS target
    FROM pairs p
)
SELECT room_id, mobile, level, {_HOP_RULES} FROM resolved
"""

STATION_HOP_COUNTS_SQL = """
WITH RECURSIVE ordered AS (
    SELECT subway_id, subway_line_id,
        lead(subway_id) OVER (PARTITION BY subway_line_id ORDER BY station_sort_no) AS next_id
    FROM station_links
),
edges AS (
    SELECT subway_id AS a, next_id AS b FROM ordered WHERE next_id IS NOT NULL AND next_id <> subway_id
    UNION
    SELECT next_id, subway_id FROM ordered WHERE next_id IS NOT NULL AND next_id <> subway_id
),
nodes AS (SELECT DISTINCT subway_id AS node FROM station_links),
walk(src, dst, hops) AS (
    SELECT node, node, 0 FROM nodes
    UNION
    SELECT w.src, e.b, w.hops + 1 FROM walk w JOIN edges e ON e.a = w.dst
    WHERE w.hops < (SELECT count(*) FROM nodes)
)
SELECT s1.city, s1.id AS sub1, s2.id AS sub2, CAST(min(w.hops) AS INTEGER) AS hops
FROM walk w JOIN stations s1 ON s1.id = w.src JOIN stations s2 ON s2.id = w.dst
WHERE s1.city IS NOT NULL AND s1.city = s2.city AND s1.id <> s2.id
GROUP BY s1.city, s1.id, s2.id
"""

NETWORK_COMPONENTS_SQL = """
WITH RECURSIVE ordered AS (
    SELECT subway_id, lead(subway_id) OVER (PARTITION BY subway_line_id ORDER BY station_sort_no) AS next_id
    FROM station_links
),
edges AS (
    SELECT subway_id AS a, next_id AS b FROM ordered WHERE next_id IS NOT NULL
    UNION
    SELECT next_id, subway_id FROM ordered WHERE next_id IS NOT NULL
),
nodes AS (SELECT id AS node FROM stations UNION SELECT subway_id FROM station_links),
reach(node, other) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT r.node, e.b FROM reach r JOIN edges e ON e.a = r.other
)
SELECT node AS station_id, min(other) AS component_id FROM reach GROUP BY node
"""

HOP_TABLE_DISAGREEMENTS_SQL = f"""
WITH listed AS ({DIRECTED_HOP_LOOKUP_SQL}),
computed AS ({STATION_HOP_COUNTS_SQL})
SELECT l.sub1, l.sub2, l.nums AS listed, c.hops AS computed
FROM listed l LEFT JOIN computed c ON c.sub1 = l.sub1 AND c.sub2 = l.sub2
WHERE c.hops IS NULL OR c.hops <> l.nums
"""
