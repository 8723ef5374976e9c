"""DuckDB SQL stating what the matching queries return.

Each constant is a complete query over views named like the input tables
(``stations``, ``station_links``, ``room_snapshots``, ``renters``,
``renter_status``).  They follow the plain definitions, self-joins and
row-number filters included, so that they check the Spark plans rather than
mirror them.  Run time 2024-02-01 08:00:00.
"""

MATCHING_CTES = r"""
WITH joined AS (
    SELECT s.id, s.city, s.name, l.subway_line_id, l.station_sort_no
    FROM stations s FULL OUTER JOIN station_links l ON s.id = l.subway_id
),
positioned AS (
    SELECT *, row_number() OVER (PARTITION BY subway_line_id ORDER BY station_sort_no) AS pos
    FROM joined WHERE subway_line_id IS NOT NULL
),
line_neighbors AS (
    SELECT id AS station_id, city, name, subway_line_id AS line, name AS neighbor, 0 AS level FROM joined
    UNION ALL
    SELECT a.id, a.city, a.name, a.subway_line_id, b.name, CAST(abs(a.pos - b.pos) AS INTEGER)
    FROM positioned a JOIN positioned b
      ON a.subway_line_id = b.subway_line_id AND abs(a.pos - b.pos) BETWEEN 1 AND 2
    WHERE b.name IS NOT NULL
),
effective_users AS (
    SELECT r.*,
        CASE WHEN year(TRY_CAST(split_part(r.latest_date, ' ', 1) AS DATE)) < 2024
             THEN CASE WHEN strpos(r.latest_date, ' ') > 0
                       THEN CAST(CAST(TRY_CAST(split_part(r.latest_date, ' ', 1) AS DATE) + INTERVAL 365 DAY AS DATE) AS VARCHAR)
                            || ' ' || substr(r.latest_date, strpos(r.latest_date, ' ') + 1) END
             ELSE r.latest_date END AS latest_date_edit
    FROM renters r JOIN renter_status s ON r.mobile = s.mobile
    WHERE r.mobile <> '    ' AND s.recieve_status IS NULL AND s.status IS NOT NULL AND s.status <> 'inactive'
),
available_rooms AS (
    SELECT room_id, room_code, suite_id, xiaoqu_id, xiaoqu_name, block_id, block, city_name, room_area, face,
        has_bathroom, has_balcony, suite_status, bedroom_num, price, has_month_rent, month_price,
        ready_for_rent_date, sf_remain_days, has_lift,
        split_part(subway_lines, ';', 1) AS subway_line,
        split_part(subway_name, ';', 1) AS subway_name,
        split_part(subway_distance, ';', 1) AS subway_distance,
        CASE WHEN rent_type IN ('shared', 'sublet') THEN 'shared' ELSE 'whole' END AS rent_type
    FROM room_snapshots WHERE p_day = DATE '2024-01-31'
),
candidates AS (
    SELECT r.room_id, r.suite_id, u.mobile, u.id AS renter_id, n.level,
        r.price AS r_price, r.month_price AS r_month_price, r.sf_remain_days AS r_days, r.rent_type AS r_rent_type,
        r.has_bathroom AS r_bath, r.has_balcony AS r_balcony, r.has_lift AS r_lift, r.bedroom_num AS r_bedrooms,
        r.room_area AS r_area, r.face AS r_face, r.subway_line AS r_line, r.subway_distance AS r_distance,
        u.price AS u_price, u.rent_type AS u_rent_type, u.plan_months AS u_months,
        u.contract_blacklist, u.dk_blacklist, u.face AS u_face, u.has_balcony AS u_balcony,
        u.has_toilet AS u_toilet, u.near_subway AS u_near, u.room_nums AS u_rooms, u.has_lift AS u_lift,
        u.area AS u_area, u.subway AS u_subway
    FROM available_rooms r
    JOIN line_neighbors n ON r.city_name = n.city AND r.block = n.name
    JOIN effective_users u ON n.city = u.city AND n.neighbor = u.poiblock1
),
checked AS (
    SELECT *,
        coalesce(abs(r_price - u_price) <= 1000, false) AS ok_price,
        coalesce(r_rent_type = u_rent_type, false) AS ok_type,
        coalesce(contract_blacklist IS NULL
            OR NOT list_contains(string_split_regex(contract_blacklist, '[|\t]'), CAST(room_id AS VARCHAR)), false) AS ok_contract,
        coalesce(dk_blacklist IS NULL
            OR NOT list_contains(string_split_regex(dk_blacklist, '[|\t]'), CAST(suite_id AS VARCHAR)), false) AS ok_suite,
        coalesce((r_days <= 365 AND (u_months < 12 OR u_months IS NULL))
            OR (r_days > 365 AND (u_months >= 12 OR u_months IS NULL)), false) AS ok_lease
    FROM candidates
),
eligible AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY mobile, room_id ORDER BY level, renter_id) AS keep
        FROM checked WHERE ok_price AND ok_type AND ok_contract AND ok_suite AND ok_lease
    ) WHERE keep = 1
),
scored AS (
    SELECT mobile, room_id, renter_id, level,
        CAST((50 - abs(u_price - CASE WHEN r_days <= 365 THEN r_month_price ELSE r_price END) * 0.05)
             + (50 - 10 * level) AS DECIMAL(18,5)) AS score1,
        CASE WHEN r_bath = 1 AND u_toilet = 'yes' THEN 30 WHEN r_bath = 0 AND u_toilet = 'yes' THEN 0 ELSE 15 END AS score_toilet,
        CASE WHEN r_line = u_subway THEN 15 ELSE 0 END AS score_line,
        CASE WHEN TRY_CAST(r_distance AS DOUBLE) <= 1000 AND u_near = 'yes' THEN 30
             WHEN u_near = 'yes' THEN 0 ELSE 13 END AS score_near,
        CASE WHEN r_face = u_face THEN 15 ELSE 0 END AS score_face,
        CASE WHEN u_area = 0 THEN 5
             WHEN abs(u_area - r_area) > 0 AND abs(u_area - r_area) <= 2 THEN 10
             WHEN abs(u_area - r_area) > 2 AND abs(u_area - r_area) <= 5 THEN 5 ELSE 0 END AS score_area,
        CASE WHEN r_lift = 1 AND u_lift = 'yes' THEN 10 WHEN r_lift = 0 AND u_lift = 'yes' THEN 0 ELSE 5 END AS score_lift,
        CASE WHEN r_bedrooms >= u_rooms THEN 10 WHEN r_bedrooms < u_rooms THEN 0 ELSE 5 END AS score_rooms,
        CASE WHEN r_balcony = 1 AND u_balcony = 'yes' THEN 10 WHEN r_balcony = 0 AND u_balcony = 'yes' THEN 5 ELSE 0 END AS score_balcony
    FROM eligible
),
totals AS (
    SELECT *, CAST(0.7 * score1 + 0.3 * (score_toilet + score_line + score_near + score_face + score_area
        + score_lift + score_rooms + score_balcony) AS DECIMAL(18,5)) AS score
    FROM scored
),
user_top AS (
    SELECT * FROM (
        SELECT *, CAST(row_number() OVER (PARTITION BY mobile ORDER BY score DESC NULLS LAST, room_id) AS INTEGER) AS rank_in_user
        FROM totals
    ) WHERE rank_in_user <= 20
),
room_top AS (
    SELECT * FROM (
        SELECT *, CAST(row_number() OVER (PARTITION BY room_id ORDER BY score DESC NULLS LAST, mobile) AS INTEGER) AS rank_in_room
        FROM user_top
    ) WHERE rank_in_room <= 200
)
"""

LINE_NEIGHBORS_SQL = MATCHING_CTES + "SELECT station_id, city, name, line, neighbor, level FROM line_neighbors"

EFFECTIVE_USERS_SQL = MATCHING_CTES + "SELECT * FROM effective_users"

AVAILABLE_ROOMS_SQL = MATCHING_CTES + "SELECT * FROM available_rooms"

MATCH_CANDIDATES_SQL = MATCHING_CTES + "SELECT room_id, suite_id, mobile, renter_id, level FROM candidates"

ELIGIBLE_PAIRS_SQL = MATCHING_CTES + "SELECT mobile, room_id, renter_id, level FROM eligible"

SCORED_PAIRS_SQL = MATCHING_CTES + (
    "SELECT mobile, room_id, level, score1, score_toilet, score_line, score_near, score_face, score_area, "
    "score_lift, score_rooms, score_balcony, score FROM totals"
)

USER_TOP_ROOMS_SQL = MATCHING_CTES + "SELECT mobile, room_id, score, rank_in_user FROM user_top"

ROOM_TOP_USERS_SQL = MATCHING_CTES + "SELECT room_id, mobile, score, rank_in_room FROM room_top"

ROOM_CUSTOMER_MATCHING_SQL = MATCHING_CTES + """
SELECT room_id,
    string_agg(CASE WHEN score IS NULL THEN mobile ELSE mobile || ':' || CAST(score AS VARCHAR) END, ',' ORDER BY rank_in_room) AS mobiles,
    '2024-02-01 08:00:00' AS created_at
FROM room_top GROUP BY room_id
"""

RULE_REJECTION_COUNTS_SQL = MATCHING_CTES + """
SELECT * FROM (VALUES
    ('price_band', (SELECT count(*) FROM checked WHERE NOT ok_price)),
    ('rent_type', (SELECT count(*) FROM checked WHERE NOT ok_type)),
    ('contract_blacklist', (SELECT count(*) FROM checked WHERE NOT ok_contract)),
    ('suite_blacklist', (SELECT count(*) FROM checked WHERE NOT ok_suite)),
    ('lease_term', (SELECT count(*) FROM checked WHERE NOT ok_lease)),
    ('all_passed', (SELECT count(*) FROM checked WHERE ok_price AND ok_type AND ok_contract AND ok_suite AND ok_lease)),
    ('candidates', (SELECT count(*) FROM checked))
) AS t(rule, failing)
"""

CANDIDATE_COUNTS_PER_ROOM_SQL = MATCHING_CTES + """
SELECT r.room_id,
    coalesce((SELECT count(DISTINCT mobile) FROM eligible e WHERE e.room_id = r.room_id), 0) AS eligible,
    coalesce((SELECT count(*) FROM room_top t WHERE t.room_id = r.room_id), 0) AS listed
FROM (SELECT DISTINCT room_id FROM available_rooms) r
"""

USER_MATCH_COUNTS_SQL = MATCHING_CTES + """
SELECT mobile, count(*) AS rooms, min(rank_in_room) AS best_rank, max(score) AS best_score
FROM room_top GROUP BY mobile
"""

FINAL_PAIRS_BY_LEVEL_SQL = MATCHING_CTES + """
SELECT a.city_name AS city, t.level, count(*) AS pairs
FROM room_top t JOIN (SELECT DISTINCT room_id, city_name FROM available_rooms) a ON a.room_id = t.room_id
GROUP BY a.city_name, t.level
"""

UNMATCHED_ROOMS_SQL = MATCHING_CTES + """
SELECT r.room_id, r.city_name, r.block,
    CASE WHEN NOT EXISTS (SELECT 1 FROM candidates c WHERE c.room_id = r.room_id) THEN 'no_candidate'
         WHEN NOT EXISTS (SELECT 1 FROM eligible e WHERE e.room_id = r.room_id) THEN 'no_eligible'
         ELSE 'capped' END AS reason
FROM (SELECT DISTINCT room_id, city_name, block FROM available_rooms) r
WHERE NOT EXISTS (SELECT 1 FROM room_top t WHERE t.room_id = r.room_id)
"""

UNMATCHED_USERS_SQL = MATCHING_CTES + """
SELECT u.mobile,
    CASE WHEN NOT EXISTS (SELECT 1 FROM candidates c WHERE c.mobile = u.mobile) THEN 'no_candidate'
         WHEN NOT EXISTS (SELECT 1 FROM eligible e WHERE e.mobile = u.mobile) THEN 'no_eligible'
         ELSE 'capped' END AS reason
FROM (SELECT DISTINCT mobile FROM effective_users) u
WHERE NOT EXISTS (SELECT 1 FROM room_top t WHERE t.mobile = u.mobile)
"""

BLACKLISTED_PAIRS_SQL = MATCHING_CTES + """
SELECT DISTINCT renter_id, room_id, mobile,
    coalesce(list_contains(string_split_regex(contract_blacklist, '[|\t]'), CAST(room_id AS VARCHAR)), false) AS by_contract,
    coalesce(list_contains(string_split_regex(dk_blacklist, '[|\t]'), CAST(suite_id AS VARCHAR)), false) AS by_suite
FROM checked
WHERE ok_price AND ok_type AND ok_lease AND NOT (ok_contract AND ok_suite)
"""

BLOCK_SUPPLY_DEMAND_SQL = MATCHING_CTES + """
, places AS (
    SELECT city_name AS city, block FROM available_rooms WHERE city_name IS NOT NULL AND block IS NOT NULL
    UNION
    SELECT city, poiblock1 FROM effective_users WHERE city IS NOT NULL AND poiblock1 IS NOT NULL
)
SELECT p.city, p.block,
    (SELECT count(DISTINCT room_id) FROM available_rooms a WHERE a.city_name = p.city AND a.block = p.block) AS rooms,
    (SELECT count(DISTINCT mobile) FROM effective_users u WHERE u.city = p.city AND u.poiblock1 = p.block) AS renters,
    EXISTS (SELECT 1 FROM stations s WHERE s.city = p.city AND s.name = p.block) AS is_station
FROM places p
"""

PRICE_BAND_SWEEP_SQL = MATCHING_CTES + """
SELECT b.band, (
    SELECT count(*) FROM (
        SELECT DISTINCT mobile, room_id FROM checked
        WHERE coalesce(abs(r_price - u_price) <= b.band, false) AND ok_type AND ok_contract AND ok_suite AND ok_lease
    )
) AS eligible
FROM (VALUES (250), (500), (1000), (1500), (2000)) AS b(band)
"""

DUPLICATE_MOBILES_SQL = """
SELECT mobile, count(*) AS records, list_sort(list(id)) AS ids
FROM renters WHERE mobile <> '    ' GROUP BY mobile HAVING count(*) >= 2
"""

BLOCK_PRICE_STATS_SQL = MATCHING_CTES + """
SELECT city_name, block, count(*) AS rooms, min(price) AS min_price, max(price) AS max_price,
    CAST(avg(price) AS DOUBLE) AS avg_price
FROM (SELECT DISTINCT room_id, city_name, block, price FROM available_rooms)
GROUP BY city_name, block
"""

SNAPSHOT_CHANGES_SQL = """
WITH o AS (SELECT DISTINCT room_id, price FROM room_snapshots WHERE p_day = DATE '2024-01-30'),
n AS (SELECT DISTINCT room_id, price FROM room_snapshots WHERE p_day = DATE '2024-01-31')
SELECT coalesce(o.room_id, n.room_id) AS room_id,
    CASE WHEN o.room_id IS NULL THEN 'added' WHEN n.room_id IS NULL THEN 'removed' ELSE 'price_changed' END AS change_kind,
    o.price AS old_price, n.price AS new_price
FROM o FULL OUTER JOIN n ON o.room_id = n.room_id
WHERE o.room_id IS NULL OR n.room_id IS NULL OR o.price <> n.price
"""

SNAPSHOT_QUALITY_SQL = """
SELECT p_day, count(*) AS row_count, count(DISTINCT room_id) AS rooms,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM room_snapshots d WHERE d.p_day = s.p_day)) AS repeated,
    count(*) FILTER (WHERE rent_type IS NULL) AS null_rent_type,
    count(*) FILTER (WHERE has_month_rent = 1 AND month_price IS NULL) AS month_price_missing,
    count(*) FILTER (WHERE subway_distance IS NOT NULL
        AND NOT regexp_matches(split_part(subway_distance, ';', 1), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS bad_distance
FROM room_snapshots s GROUP BY p_day
"""

RENTER_DEMAND_BY_LINE_SQL = MATCHING_CTES + """
, demand AS (
    SELECT city, subway AS line, count(DISTINCT mobile) AS renters FROM effective_users
    WHERE city IS NOT NULL AND subway IS NOT NULL GROUP BY city, subway
),
supply AS (
    SELECT city_name AS city, subway_line AS line, count(DISTINCT room_id) AS rooms FROM available_rooms
    WHERE city_name IS NOT NULL AND subway_line IS NOT NULL AND subway_line <> '' GROUP BY city_name, subway_line
)
SELECT coalesce(d.city, s.city) AS city, coalesce(d.line, s.line) AS line,
    coalesce(d.renters, 0) AS renters, coalesce(s.rooms, 0) AS rooms
FROM demand d FULL OUTER JOIN supply s ON d.city = s.city AND d.line = s.line
"""

_LISTED = "SELECT room_id, mobile, score FROM room_top"

MATCH_LIST_CHANGES_SQL = f"""
SELECT coalesce(n.room_id, o.room_id) AS room_id, coalesce(n.mobile, o.mobile) AS mobile,
    CASE WHEN o.room_id IS NULL THEN 'added' ELSE 'removed' END AS change, coalesce(n.score, o.score) AS score
FROM ({MATCHING_CTES.replace("DATE '2024-01-31'", "DATE '2024-01-30'")} {_LISTED}) o
FULL OUTER JOIN ({MATCHING_CTES} {_LISTED}) n ON o.room_id = n.room_id AND o.mobile = n.mobile
WHERE o.room_id IS NULL OR n.room_id IS NULL
"""

ROOM_STATUS_REPORT_SQL = MATCHING_CTES + """
SELECT r.city_name, r.suite_status, count(*) AS pairs, count(DISTINCT p.mobile) AS renters
FROM room_top p JOIN (SELECT DISTINCT room_id, city_name, suite_status FROM available_rooms) r ON p.room_id = r.room_id
GROUP BY r.city_name, r.suite_status
"""

ROOM_VERSIONS_SQL = """
WITH days AS (SELECT DISTINCT * FROM room_snapshots),
contents AS (SELECT room_id, p_day, struct_update(days, p_day := NULL) AS content FROM days),
compared AS (
    SELECT d.room_id, d.p_day, p.room_id IS NOT NULL AND d.content IS NOT DISTINCT FROM p.content AS goes_on
    FROM contents d LEFT JOIN contents p ON p.room_id = d.room_id AND p.p_day = d.p_day - 1
),
numbered AS (SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY room_id ORDER BY p_day) AS version FROM compared),
spans AS (SELECT room_id, min(p_day) AS valid_from, max(p_day) AS valid_to FROM numbered GROUP BY room_id, version)
SELECT d.* EXCLUDE (p_day), s.valid_from, s.valid_to FROM spans s JOIN days d ON d.room_id = s.room_id AND d.p_day = s.valid_from
"""

UNMATCHED_ROOM_PRICES_SQL = MATCHING_CTES + """
, bids AS (
    SELECT room_id, greatest(least(r_price, u_price + 1000), u_price - 1000) AS bid, abs(bid - r_price) AS gap
    FROM checked WHERE ok_type AND ok_contract AND ok_suite AND ok_lease AND u_price IS NOT NULL
)
SELECT r.room_id, r.price, (SELECT min({'gap': b.gap, 'bid': b.bid}) FROM bids b WHERE b.room_id = r.room_id).bid AS needed_price
FROM (SELECT DISTINCT room_id, price FROM available_rooms) r
WHERE EXISTS (SELECT 1 FROM candidates c WHERE c.room_id = r.room_id)
    AND NOT EXISTS (SELECT 1 FROM eligible e WHERE e.room_id = r.room_id)
"""
