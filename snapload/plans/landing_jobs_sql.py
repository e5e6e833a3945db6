"""Reference SQL (DuckDB) for the landing and catalog jobs of :mod:`landing_jobs`."""

from __future__ import annotations

from snapload.plans.feed_rows_sql import MANIFEST_SQL

FILE_MANIFEST_SQL = MANIFEST_SQL

LATEST_FILE_SQL = (
    f"WITH m AS ({MANIFEST_SQL}), x AS (SELECT feed, max(file_name) AS fn FROM m GROUP BY feed) "
    "SELECT s.feed, m.file_name, m.size_bytes, m.modified_at FROM feed_specs s LEFT JOIN x ON x.feed = s.feed "
    "LEFT JOIN m ON m.feed = x.feed AND m.file_name = x.fn"
)

# Labels use DuckDB's double text, which equals Java's for the plain range
# (sizes from 1 MiB up); the library's label is checked separately below it.
FILE_SIZE_GB_SQL = (
    f"WITH m AS ({MANIFEST_SQL}), g AS (SELECT *, floor(size_bytes / 1024)::DOUBLE / 1024 / 1024 AS size_gb FROM m) "
    "SELECT feed, file_name, size_bytes, size_gb, "
    "CASE WHEN size_gb = 0 THEN '0.0' WHEN size_gb = floor(size_gb) THEN CAST(size_gb AS VARCHAR) || '.0' "
    "ELSE CAST(size_gb AS VARCHAR) END || ' G' AS size_label FROM g"
)

LATE_FILE_ARRIVALS_SQL = (
    f"WITH m AS (SELECT *, try_strptime(regexp_extract(file_name, '^[^.]*\\.([0-9]{{8}})', 1), '%Y%m%d')::DATE "
    f"AS snapshot_date FROM ({MANIFEST_SQL})), p AS (SELECT a.feed, a.file_name, a.modified_at, "
    "arg_min(b.file_name, (b.modified_at, b.file_name)) AS overtaken_by, min(b.modified_at) AS first_later "
    "FROM m a JOIN m b ON a.feed = b.feed AND b.snapshot_date > a.snapshot_date "
    "GROUP BY a.feed, a.file_name, a.modified_at) "
    "SELECT feed, file_name, modified_at, overtaken_by FROM p WHERE first_later < modified_at"
)

_LIVE_CTE = (
    "r AS (SELECT name, list_distinct(list(upper(referenced_name))) AS refs FROM dependency_catalog "
    "WHERE owner = 'ENROLL' AND referenced_type = 'TABLE' GROUP BY name), "
    "l AS (SELECT s.feed, s.view_name, s.table_a, s.table_b, coalesce(r.refs, []) AS refs FROM feed_specs s "
    "LEFT JOIN r ON r.name = s.view_name), "
    "v AS (SELECT *, CASE WHEN len(refs) = 0 THEN 'none' WHEN len(refs) = 1 AND refs[1] IN "
    "(upper(table_a), upper(table_b)) THEN 'ok' ELSE 'error' END AS status FROM l)"
)

LIVE_TABLE_SQL = (
    f"WITH {_LIVE_CTE} SELECT feed, view_name, CASE WHEN status = 'ok' THEN refs[1] END AS live_table, status FROM v"
)

STANDBY_TABLE_SQL = (
    f"WITH {_LIVE_CTE} SELECT feed, CASE WHEN status = 'ok' AND refs[1] = upper(table_a) THEN table_b "
    "WHEN status = 'ok' AND refs[1] = upper(table_b) THEN table_a WHEN status = 'none' THEN table_a END "
    "AS standby_table, status FROM v"
)

VIEW_DEPENDENCY_AUDIT_SQL = (
    "WITH a AS (SELECT name, owner, count(DISTINCT CASE WHEN referenced_type = 'TABLE' THEN upper(referenced_name) END) "
    "AS table_refs, count(*) FILTER (WHERE referenced_type <> 'TABLE') AS other_refs FROM dependency_catalog "
    "GROUP BY name, owner) SELECT name, owner, table_refs, other_refs, CASE WHEN table_refs = 1 THEN 'ok' "
    "WHEN table_refs = 0 THEN 'none' ELSE 'multiple' END AS status FROM a"
)
