"""Reference SQL (DuckDB) for the snapshot jobs of :mod:`snapshot_jobs`."""

from __future__ import annotations

from snapload.feeds import layout
from snapload.plans.sql_dialect import NOT_BLANK_SQL, text_cte, typed_cte

_DATE = "try_strptime(regexp_extract(file_name, '\\.([0-9]{8})', 1), '%Y%m%d')::DATE"


def _keyed(name: str, feed: str, table: str, key: str) -> str:
    """Typed rows, last line per (file, key), with the file's position and date."""
    return (
        f"{typed_cte(name + '_t', feed, table)}, "
        f"{name}_f AS (SELECT file_name, CAST(row_number() OVER (ORDER BY file_name) AS INTEGER) AS idx, "
        f"{_DATE} AS snapshot_date FROM (SELECT DISTINCT file_name FROM {table})), "
        f"{name} AS (SELECT k.*, f.idx, f.snapshot_date FROM (SELECT * FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY file_name, {key} ORDER BY line_no DESC) AS rn FROM {name}_t WHERE {key} IS NOT NULL) "
        f"WHERE rn = 1) k JOIN {name}_f f USING (file_name))"
    )


def _changed(feed: str, key: str) -> str:
    items = ", ".join(
        f"CASE WHEN o.{f.name} IS DISTINCT FROM n.{f.name} THEN '{f.name}' END" for f in layout(feed) if f.name != key
    )
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


def _diff(feed: str, table: str, key: str, pairs: bool) -> str:
    k = _keyed("k", feed, table, key)
    if pairs:
        src = (
            f"WITH {k}, o AS (SELECT *, idx + 1 AS pair FROM k), n AS (SELECT *, idx AS pair FROM k), "
            "j AS (SELECT o.*, n.*, coalesce(o.pair, n.pair) AS p, "
            f"coalesce(o.{key}, n.{key}) AS kk, {_changed(feed, key)} AS ch, o.{key} IS NULL AS is_new, "
            f"n.{key} IS NULL AS is_gone FROM o FULL JOIN n ON o.pair = n.pair AND o.{key} = n.{key}) "
            "SELECT fa.file_name AS from_file, fb.file_name AS to_file, kk AS "
            f"{key}, CASE WHEN is_new THEN 'added' WHEN is_gone THEN 'removed' ELSE 'changed' END AS change_type, "
            "CASE WHEN is_new OR is_gone THEN []::VARCHAR[] ELSE ch END AS changed_columns FROM j "
            "JOIN k_f fa ON fa.idx = j.p - 1 JOIN k_f fb ON fb.idx = j.p WHERE is_new OR is_gone OR len(ch) > 0"
        )
        return src
    return (
        f"WITH {k}, mx AS (SELECT max(idx) AS m FROM k_f), o AS (SELECT * FROM k WHERE idx = (SELECT m - 1 FROM mx)), "
        "n AS (SELECT * FROM k WHERE idx = (SELECT m FROM mx)), "
        f"j AS (SELECT coalesce(o.{key}, n.{key}) AS kk, {_changed(feed, key)} AS ch, o.{key} IS NULL AS is_new, "
        f"n.{key} IS NULL AS is_gone FROM o FULL JOIN n ON o.{key} = n.{key}) "
        f"SELECT kk AS {key}, CASE WHEN is_new THEN 'added' WHEN is_gone THEN 'removed' ELSE 'changed' END "
        "AS change_type, CASE WHEN is_new OR is_gone THEN []::VARCHAR[] ELSE ch END AS changed_columns FROM j "
        "WHERE is_new OR is_gone OR len(ch) > 0"
    )


MEMBER_SNAPSHOT_DIFF_SQL = _diff("member", "member_lines", "member_key", pairs=False)
COVERAGE_SNAPSHOT_DIFF_SQL = _diff("member_coverage", "coverage_lines", "coverage_key", pairs=True)

ALT_ID_SNAPSHOT_DIFF_SQL = (
    f"WITH {text_cte('a', 'member_alt_id', 'alt_id_lines')}, "
    "f AS (SELECT file_name, row_number() OVER (ORDER BY file_name) AS idx FROM (SELECT DISTINCT file_name FROM alt_id_lines)), "
    "t AS (SELECT DISTINCT f.idx, upper(member_key) AS member_key, upper(alt_id_type) AS alt_id_type, "
    "upper(alt_id) AS alt_id FROM a JOIN f USING (file_name) WHERE member_key IS NOT NULL AND alt_id_type IS NOT NULL "
    "AND alt_id IS NOT NULL), "
    "ch AS (SELECT idx AS p, member_key, alt_id_type, alt_id, 'added' AS change_type FROM "
    "(SELECT idx, member_key, alt_id_type, alt_id FROM t WHERE idx > 1 EXCEPT "
    "SELECT idx + 1, member_key, alt_id_type, alt_id FROM t) UNION ALL "
    "SELECT p, member_key, alt_id_type, alt_id, 'removed' FROM (SELECT idx + 1 AS p, member_key, alt_id_type, alt_id "
    "FROM t WHERE idx < (SELECT max(idx) FROM f) EXCEPT SELECT idx, member_key, alt_id_type, alt_id FROM t)) "
    "SELECT fa.file_name AS from_file, fb.file_name AS to_file, member_key, alt_id_type, alt_id, change_type FROM ch "
    "JOIN f fa ON fa.idx = ch.p - 1 JOIN f fb ON fb.idx = ch.p"
)

COVERAGE_STATUS_TRANSITIONS_SQL = (
    f"WITH {_keyed('k', 'member_coverage', 'coverage_lines', 'coverage_key')} "
    "SELECT fa.file_name AS from_file, fb.file_name AS to_file, upper(o.status) AS from_status, "
    "upper(n.status) AS to_status, count(*) AS coverages FROM k o JOIN k n ON n.idx = o.idx + 1 "
    "AND n.coverage_key = o.coverage_key JOIN k_f fa ON fa.idx = o.idx JOIN k_f fb ON fb.idx = n.idx "
    "WHERE upper(o.status) IS DISTINCT FROM upper(n.status) GROUP BY 1, 2, 3, 4"
)

COVERAGE_KEY_REASSIGNMENTS_SQL = (
    f"WITH {_keyed('k', 'member_coverage', 'coverage_lines', 'coverage_key')} "
    "SELECT fa.file_name AS from_file, fb.file_name AS to_file, o.coverage_key, "
    "o.member_key AS from_member_key, n.member_key AS to_member_key FROM k o JOIN k n ON n.idx = o.idx + 1 "
    "AND n.coverage_key = o.coverage_key JOIN k_f fa ON fa.idx = o.idx JOIN k_f fb ON fb.idx = n.idx "
    "WHERE o.member_key IS DISTINCT FROM n.member_key"
)

SEGMENT_CHURN_SQL = (
    f"WITH {_keyed('k', 'member', 'member_lines', 'member_key')}, "
    "pr AS (SELECT a.idx + 1 AS p, a.file_name AS from_file, b.file_name AS to_file FROM k_f a JOIN k_f b "
    "ON b.idx = a.idx + 1), "
    "jj AS (SELECT coalesce(p, o.idx + 1) AS p, o.member_key AS ok, o.segment AS os, n.member_key AS nk, "
    "n.segment AS ns FROM (SELECT * FROM k WHERE idx < (SELECT max(idx) FROM k_f)) o FULL JOIN "
    "(SELECT *, idx AS p FROM k WHERE idx > 1) n ON n.idx = o.idx + 1 AND n.member_key = o.member_key), "
    "s AS (SELECT p, ns AS segment, CASE WHEN ok IS NOT NULL AND os IS NOT DISTINCT FROM ns THEN 0 ELSE 1 END AS joined, "
    "0 AS departed, CASE WHEN ok IS NOT NULL AND os IS NOT DISTINCT FROM ns THEN 1 ELSE 0 END AS stayed FROM jj "
    "WHERE nk IS NOT NULL UNION ALL SELECT p, os, 0, CASE WHEN nk IS NOT NULL AND os IS NOT DISTINCT FROM ns "
    "THEN 0 ELSE 1 END, 0 FROM jj WHERE ok IS NOT NULL) "
    "SELECT pr.from_file, pr.to_file, s.segment, sum(joined)::BIGINT AS joined, sum(departed)::BIGINT AS departed, "
    "sum(stayed)::BIGINT AS stayed FROM s JOIN pr USING (p) GROUP BY 1, 2, 3"
)

MEMBER_KEY_LIFECYCLE_SQL = (
    f"WITH {text_cte('m', 'member', 'member_lines')}, "
    "f AS (SELECT file_name, row_number() OVER (ORDER BY file_name) AS idx, "
    f"{_DATE} AS snapshot_date FROM (SELECT DISTINCT file_name FROM member_lines)), "
    "p AS (SELECT DISTINCT m.member_key, f.idx, f.snapshot_date FROM m JOIN f USING (file_name) "
    "WHERE member_key IS NOT NULL), g AS (SELECT *, idx - lag(idx) OVER (PARTITION BY member_key ORDER BY idx) AS d "
    "FROM p) SELECT member_key, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen, "
    "CAST(count(*) AS INTEGER) AS snapshots_present, CAST(count(*) FILTER (WHERE d > 1) AS INTEGER) AS gaps, "
    "max(idx) = (SELECT max(idx) FROM f) AS in_latest FROM g GROUP BY member_key"
)

_REQUIRED = [f.name for f in layout("member") if not f.nullable and f.name != "member_key"]
_OPTIONAL = [f.name for f in layout("member") if f.nullable]

MEMBER_SNAPSHOT_REPAIR_SQL = (
    f"WITH {_keyed('k', 'member', 'member_lines', 'member_key')}, l AS (SELECT * FROM k WHERE idx = (SELECT max(idx) FROM k_f)), "
    "e AS (SELECT member_key, " + ", ".join(f"arg_max({c}, idx) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _REQUIRED) +
    " FROM k WHERE idx < (SELECT max(idx) FROM k_f) GROUP BY member_key) SELECT l.member_key, "
    + ", ".join(f"coalesce(l.{c}, e.{c}) AS {c}" for c in _REQUIRED) + ", " + ", ".join(f"l.{c}" for c in _OPTIONAL)
    + ", list_filter([" + ", ".join(f"CASE WHEN l.{c} IS NULL AND e.{c} IS NOT NULL THEN '{c}' END" for c in _REQUIRED)
    + "], lambda x: x IS NOT NULL) AS filled_columns FROM l LEFT JOIN e USING (member_key)"
)

_SCD = [f.name for f in layout("member") if f.name != "member_key"]

MEMBER_HISTORY_SCD2_SQL = (
    f"WITH {_keyed('k', 'member', 'member_lines', 'member_key')}, "
    "s AS (SELECT *, lag(idx) OVER w AS pidx, lag(struct_pack(" + ", ".join(f"{c} := {c}" for c in _SCD) + ")) "
    "OVER w AS pv, struct_pack(" + ", ".join(f"{c} := {c}" for c in _SCD) + ") AS v FROM k "
    "WINDOW w AS (PARTITION BY member_key ORDER BY idx)), "
    "b AS (SELECT *, sum(CASE WHEN pidx IS NULL OR pidx <> idx - 1 OR pv IS DISTINCT FROM v THEN 1 ELSE 0 END) "
    "OVER (PARTITION BY member_key ORDER BY idx ROWS UNBOUNDED PRECEDING) AS ver FROM s), "
    "r AS (SELECT member_key, ver, min(idx) AS i0, max(idx) AS i1, arg_min(v, idx) AS v FROM b GROUP BY 1, 2) "
    "SELECT r.member_key, f0.snapshot_date AS valid_from, f1.snapshot_date AS valid_to, f1.snapshot_date IS NULL "
    "AS is_current, " + ", ".join(f"r.v.{c} AS {c}" for c in _SCD) + " FROM r JOIN k_f f0 ON f0.idx = r.i0 "
    "LEFT JOIN k_f f1 ON f1.idx = r.i1 + 1"
)

MEMBER_CURRENT_UPSERT_SQL = (
    f"WITH {_keyed('k', 'member', 'member_lines', 'member_key')}, "
    "a AS (SELECT member_key, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen, max(idx) AS li, "
    "arg_max(struct_pack(given_name := given_name, family_name := family_name, segment := segment, "
    "group_code := group_code, updated_date := updated_date), idx) AS v FROM k GROUP BY member_key) "
    "SELECT a.member_key, first_seen, last_seen, f.snapshot_date AS deleted_on, v.given_name, v.family_name, "
    "v.segment, v.group_code, v.updated_date FROM a LEFT JOIN k_f f ON f.idx = a.li + 1"
)

_ALL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, file_name, line FROM {t}"
    for feed, t in (("member", "member_lines"), ("member_alt_id", "alt_id_lines"), ("member_coverage", "coverage_lines"))
)

SNAPSHOT_ARCHIVE_WRITE_SQL = (
    f"SELECT feed, {_DATE} AS snapshot_date, count(*) AS row_total FROM ({_ALL}) WHERE {NOT_BLANK_SQL} GROUP BY 1, 2"
)
