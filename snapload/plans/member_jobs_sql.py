"""Reference SQL (DuckDB) for the member and coverage jobs."""

from __future__ import annotations

from snapload.plans.sql_dialect import newest, text_cte, typed_cte

_M_TEXT = text_cte("mt", "member", "member_lines", newest("member_lines"))
_M_TYPED = typed_cte("mty", "member", "member_lines", newest("member_lines"))
_A_TEXT = text_cte("atx", "member_alt_id", "alt_id_lines", newest("alt_id_lines"))
_C_TEXT = text_cte("ct", "member_coverage", "coverage_lines", newest("coverage_lines"))
_C_TYPED = typed_cte("cty", "member_coverage", "coverage_lines", newest("coverage_lines"))

# Loaded members of the newest file: one row per key, from its last line.
_MEMBERS = (
    f"{_M_TYPED}, mem AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY member_key ORDER BY line_no DESC) "
    "AS rn FROM mty WHERE given_name IS NOT NULL AND member_key IS NOT NULL) WHERE rn = 1)"
)
_ALT = (
    f"{_A_TEXT}, alt AS (SELECT line_no, member_key, upper(alt_id_type) AS alt_id_type, upper(alt_id) AS alt_id FROM atx), "
    "altc AS (SELECT * FROM alt WHERE member_key IS NOT NULL AND alt_id_type IS NOT NULL AND alt_id IS NOT NULL)"
)

ORPHAN_ALT_IDS_SQL = (
    f"WITH {_M_TEXT}, {_A_TEXT} SELECT line_no, member_key, alt_id_type, alt_id FROM atx "
    "WHERE member_key IS NOT NULL AND member_key NOT IN (SELECT member_key FROM mt WHERE member_key IS NOT NULL)"
)

ORPHAN_COVERAGE_SQL = (
    f"WITH {_M_TEXT}, {_C_TEXT} SELECT line_no, member_key, coverage_key FROM ct "
    "WHERE member_key IS NOT NULL AND member_key NOT IN (SELECT member_key FROM mt WHERE member_key IS NOT NULL)"
)

MEMBERS_WITHOUT_COVERAGE_SQL = (
    f"WITH {_MEMBERS}, {_C_TEXT} SELECT member_key, segment FROM mem "
    "WHERE member_key NOT IN (SELECT member_key FROM ct WHERE member_key IS NOT NULL)"
)

MEMBERS_MISSING_SUBSCRIBER_ID_SQL = (
    f"WITH {_MEMBERS}, {_ALT} SELECT member_key, segment FROM mem WHERE member_key NOT IN "
    "(SELECT member_key FROM alt WHERE alt_id_type = 'SUBSCRIBER' AND alt_id IS NOT NULL AND member_key IS NOT NULL)"
)

ALT_ID_CONFLICTS_SQL = (
    f"WITH {_ALT} SELECT alt_id_type, alt_id, count(DISTINCT member_key) AS members, "
    "list_sort(list_distinct(list(member_key))) AS member_keys FROM altc WHERE alt_id_type <> 'SUBSCRIBER' "
    "GROUP BY alt_id_type, alt_id HAVING count(DISTINCT member_key) >= 2"
)

FAMILY_SIZE_DISTRIBUTION_SQL = (
    f"WITH {_ALT}, f AS (SELECT alt_id, count(DISTINCT member_key) AS family_size FROM altc "
    "WHERE alt_id_type = 'SUBSCRIBER' GROUP BY alt_id) SELECT family_size, count(*) AS subscribers FROM f GROUP BY 1"
)

MEMBER_ALT_ID_PIVOT_SQL = (
    f"WITH {_ALT} SELECT member_key, min(alt_id) FILTER (WHERE alt_id_type = 'SUBSCRIBER') AS subscriber_id, "
    "min(alt_id) FILTER (WHERE alt_id_type = 'MBI') AS mbi, min(alt_id) FILTER (WHERE alt_id_type = 'MEDICAID') "
    "AS medicaid_id, min(alt_id) FILTER (WHERE alt_id_type = 'EXCHANGE') AS exchange_id, "
    "min(alt_id) FILTER (WHERE alt_id_type = 'LEGACY') AS legacy_id, CAST(count(DISTINCT alt_id_type) FILTER "
    "(WHERE alt_id_type IN ('SUBSCRIBER', 'MBI', 'MEDICAID', 'EXCHANGE', 'LEGACY')) AS INTEGER) AS id_types "
    "FROM altc GROUP BY member_key"
)

MEMBER_IDENTITY_CLUSTERS_SQL = (
    f"WITH RECURSIVE {_ALT}, nodes AS (SELECT DISTINCT member_key AS node FROM alt WHERE member_key IS NOT NULL), "
    "e AS (SELECT DISTINCT a.member_key AS src, b.member_key AS dst FROM altc a JOIN altc b "
    "ON a.alt_id_type = b.alt_id_type AND a.alt_id = b.alt_id), "
    "r(node, reach) AS (SELECT node, node FROM nodes UNION SELECT r.node, e.dst FROM r JOIN e ON r.reach = e.src), "
    "c AS (SELECT node, min(reach) AS cluster_id FROM r GROUP BY node) "
    "SELECT node AS member_key, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM c"
)

PROBABLE_DUPLICATE_MEMBERS_SQL = (
    f"WITH {_MEMBERS}, k AS (SELECT member_key, lower(nfc_normalize(family_name)) AS f, "
    "lower(nfc_normalize(given_name)) AS g, birth_date FROM mem WHERE birth_date IS NOT NULL) "
    "SELECT DISTINCT a.member_key AS member_key_1, b.member_key AS member_key_2 FROM k a JOIN k b "
    "ON a.f = b.f AND a.g = b.g AND a.birth_date = b.birth_date AND a.member_key < b.member_key"
)

TOP_GROUPS_BY_MEMBERS_SQL = (
    f"WITH {_M_TYPED}, g AS (SELECT group_code, count(DISTINCT member_key) AS members FROM mty "
    "WHERE given_name IS NOT NULL AND group_code IS NOT NULL GROUP BY group_code) "
    "SELECT CAST(row_number() OVER (ORDER BY members DESC, group_code) AS INTEGER) AS rank, group_code, members "
    "FROM g ORDER BY members DESC, group_code LIMIT 10"
)

# ---- coverage ---------------------------------------------------------------

_DAY = "(SELECT try_strptime(regexp_extract(max(file_name), '\\.([0-9]{8})', 1), '%Y%m%d')::DATE FROM coverage_lines)"
_PERIODS = (
    f"{_C_TYPED}, per AS (SELECT * FROM cty WHERE member_key IS NOT NULL AND start_date IS NOT NULL "
    "AND (end_date IS NULL OR end_date >= start_date))"
)
# Spans by running maximum of ends: a period opens a span when it starts after
# every earlier period of the member has ended (plus one day for touching).
_SPANS = (
    f"{_PERIODS}, o AS (SELECT member_key, start_date, coalesce(end_date, DATE '9999-12-31') AS e, "
    "end_date IS NULL AS open FROM per), "
    "m AS (SELECT *, max(e) OVER (PARTITION BY member_key ORDER BY start_date, e ROWS BETWEEN UNBOUNDED PRECEDING "
    "AND 1 PRECEDING) AS prev_e FROM o), "
    "g AS (SELECT *, sum(CASE WHEN prev_e IS NULL OR start_date > prev_e + 1 THEN 1 ELSE 0 END) OVER "
    "(PARTITION BY member_key ORDER BY start_date, e ROWS UNBOUNDED PRECEDING) AS grp FROM m), "
    "spans AS (SELECT member_key, min(start_date) AS span_start, CASE WHEN bool_or(open) THEN NULL ELSE max(e) END "
    "AS span_end, count(*) AS periods FROM g GROUP BY member_key, grp)"
)

ACTIVE_COVERAGE_ON_DATE_SQL = (
    f"WITH {_C_TYPED} SELECT member_key, count(*) AS active_coverages FROM cty WHERE member_key IS NOT NULL "
    f"AND start_date IS NOT NULL AND start_date <= {_DAY} AND (end_date IS NULL OR end_date >= {_DAY}) "
    "AND (end_date IS NULL OR end_date >= start_date) GROUP BY member_key"
)

CONTINUOUS_ENROLLMENT_SPANS_SQL = f"WITH {_SPANS} SELECT member_key, span_start, span_end, periods FROM spans"

COVERAGE_GAPS_SQL = (
    f"WITH {_SPANS}, l AS (SELECT *, lag(span_end) OVER (PARTITION BY member_key ORDER BY span_start) AS pe "
    "FROM spans) SELECT member_key, pe + 1 AS gap_start, span_start - 1 AS gap_end, "
    "CAST((span_start - 1) - (pe + 1) + 1 AS INTEGER) AS gap_days FROM l WHERE pe IS NOT NULL"
)

MEMBER_MONTHS_SQL = (
    f"WITH {_PERIODS}, c AS (SELECT member_key, start_date AS s, least(coalesce(end_date, DATE '2026-12-31'), "
    "DATE '2026-12-31') AS e FROM per), mo AS (SELECT DISTINCT member_key, unnest(generate_series("
    "date_trunc('month', s), date_trunc('month', e), INTERVAL 1 MONTH)) AS m FROM c WHERE s <= e) "
    "SELECT member_key, CAST(year(m) AS INTEGER) AS year, CAST(count(*) AS INTEGER) AS months_covered FROM mo GROUP BY 1, 2"
)

ENROLLMENT_BY_SEGMENT_MONTH_SQL = (
    f"WITH {_PERIODS}, {_MEMBERS}, ms AS (SELECT unnest(generate_series(DATE '2026-01-01', DATE '2026-12-01', "
    "INTERVAL 1 MONTH))::DATE AS month_start), hit AS (SELECT DISTINCT p.member_key, ms.month_start FROM per p "
    "JOIN ms ON p.start_date <= ms.month_start AND (p.end_date IS NULL OR p.end_date >= ms.month_start)) "
    "SELECT mem.segment, hit.month_start, count(DISTINCT mem.member_key) AS members FROM hit "
    "JOIN mem USING (member_key) GROUP BY 1, 2"
)

OVERLAPPING_PRIMARY_COVERAGE_SQL = (
    f"WITH {_PERIODS}, p AS (SELECT member_key, line_no, start_date, coalesce(end_date, DATE '9999-12-31') AS e "
    "FROM per WHERE upper(primary_flag) = 'Y') SELECT a.member_key, count(*) AS overlapping_pairs FROM p a JOIN p b "
    "ON a.member_key = b.member_key AND a.line_no < b.line_no AND a.start_date <= b.e AND b.start_date <= a.e "
    "GROUP BY a.member_key"
)

PLAN_TIER_SUMMARY_SQL = (
    f"WITH {_C_TEXT} SELECT plan_code, upper(tier) AS tier, upper(status) AS status, count(*) AS coverages, "
    "count(DISTINCT member_key) AS members FROM ct GROUP BY 1, 2, 3"
)

MEMBER_COVERAGE_PROFILE_SQL = (
    f"WITH {_MEMBERS}, {_ALT}, {_C_TYPED}, act AS (SELECT * FROM cty WHERE member_key IS NOT NULL "
    f"AND start_date IS NOT NULL AND start_date <= {_DAY} AND (end_date IS NULL OR end_date >= {_DAY}) "
    "AND (end_date IS NULL OR end_date >= start_date)), n AS (SELECT member_key, count(*) AS c FROM act GROUP BY 1), "
    "pp AS (SELECT member_key, plan_code, row_number() OVER (PARTITION BY member_key ORDER BY start_date DESC, "
    "coverage_key NULLS LAST, line_no) AS rn FROM act WHERE upper(primary_flag) = 'Y'), "
    "s AS (SELECT member_key, min(alt_id) AS subscriber_id FROM altc WHERE alt_id_type = 'SUBSCRIBER' GROUP BY 1) "
    "SELECT mem.member_key, mem.segment, mem.group_code, s.subscriber_id, coalesce(n.c, 0) AS active_coverages, "
    "pp.plan_code AS primary_plan_code FROM mem LEFT JOIN s USING (member_key) LEFT JOIN n USING (member_key) "
    "LEFT JOIN pp ON pp.member_key = mem.member_key AND pp.rn = 1"
)
