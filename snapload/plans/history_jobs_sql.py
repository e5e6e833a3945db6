"""Reference SQL (DuckDB) for the history jobs of :mod:`history_jobs`."""

from __future__ import annotations

from snapload.plans.feed_rows_sql import MANIFEST_SQL

# The history fold: one row per distinct start with its winning finish.
HISTORY_CTE = (
    "ev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS k FROM load_events) WHERE k = 1), "
    "st AS (SELECT * FROM ev WHERE event_kind = 'start'), "
    "fi AS (SELECT *, row_number() OVER (PARTITION BY table_name, load_start, file_name "
    "ORDER BY load_finish DESC NULLS LAST, recorded_at DESC) AS rn FROM ev WHERE event_kind = 'finish'), "
    "h AS (SELECT st.table_name, st.run_start, st.load_start, fi.load_finish, "
    "coalesce(fi.status_message, 'Load Started') AS status_message, fi.success, st.file_name, st.file_size "
    "FROM st LEFT JOIN fi ON fi.rn = 1 AND st.table_name = fi.table_name AND st.load_start = fi.load_start "
    "AND st.file_name IS NOT DISTINCT FROM fi.file_name), "
    "ok AS (SELECT *, epoch_ms(load_finish) - epoch_ms(load_start) AS duration_ms, "
    "regexp_replace(upper(table_name), '_[AB]$', '') AS pair FROM h WHERE success = 'Y')"
)

LOAD_HISTORY_SQL = (
    f"WITH {HISTORY_CTE} SELECT CAST(row_number() OVER (ORDER BY load_start, table_name, file_name NULLS FIRST) "
    "AS INTEGER) AS load_history_id, table_name, run_start, load_start, load_finish, status_message, success, "
    "file_name, file_size FROM h"
)

# The streamed history: the same fold, without the numbering.
LOAD_HISTORY_STREAM_SQL = (
    f"WITH {HISTORY_CTE} SELECT table_name, run_start, load_start, load_finish, status_message, success, "
    "file_name, file_size FROM h"
)

LOAD_OUTCOMES_DAILY_SQL = (
    f"WITH {HISTORY_CTE} SELECT CAST(timezone('UTC', load_start) AS DATE) AS load_date, upper(table_name) AS "
    "target_table, count(*) AS attempts, count(*) FILTER (WHERE success = 'Y') AS succeeded, "
    "count(*) FILTER (WHERE success = 'N') AS failed, count(*) FILTER (WHERE success IS NULL) AS unfinished "
    "FROM h GROUP BY 1, 2"
)

LOAD_DURATION_STATS_SQL = (
    f"WITH {HISTORY_CTE}, c AS (SELECT pair, duration_ms, cume_dist() OVER (PARTITION BY pair "
    "ORDER BY duration_ms) AS cd FROM ok WHERE duration_ms IS NOT NULL), "
    "q AS (SELECT pair, min(duration_ms) FILTER (WHERE cd >= 0.5) AS p50_ms, "
    "min(duration_ms) FILTER (WHERE cd >= 0.95) AS p95_ms FROM c GROUP BY pair) "
    "SELECT pair, count(*) AS loads, min(duration_ms) AS min_ms, max(duration_ms) AS max_ms, "
    "avg(duration_ms)::DOUBLE AS avg_ms, any_value(q.p50_ms) AS p50_ms, any_value(q.p95_ms) AS p95_ms "
    "FROM ok LEFT JOIN q USING (pair) GROUP BY pair"
)

STUCK_LOADS_SQL = (
    f"WITH {HISTORY_CTE}, a AS (SELECT max(recorded_at) AS as_of FROM load_events) "
    "SELECT table_name, load_start, file_name, (epoch_us(as_of) - epoch_us(load_start)) / 3.6e9 AS hours_open "
    "FROM h, a WHERE success IS NULL AND (epoch_us(as_of) - epoch_us(load_start)) / 3.6e9 > 6"
)

ORPHAN_FINISHES_SQL = (
    f"WITH {HISTORY_CTE} SELECT event_id, table_name, load_start, load_finish, file_name, success FROM ev f "
    "WHERE event_kind = 'finish' AND NOT EXISTS (SELECT 1 FROM st WHERE st.table_name = f.table_name "
    "AND st.load_start = f.load_start AND st.file_name IS NOT DISTINCT FROM f.file_name)"
)

HISTORY_CLOSE_SQL = (
    f"WITH {HISTORY_CTE} SELECT f.event_id, f.table_name, f.load_start, f.file_name, f.success, f.status_message, "
    "(SELECT count(DISTINCT st.event_id) FROM st WHERE st.table_name = f.table_name AND st.load_start = f.load_start "
    "AND st.file_name IS NOT DISTINCT FROM f.file_name) AS closes FROM ev f WHERE event_kind = 'finish'"
)

AB_ALTERNATION_CHECK_SQL = (
    f"WITH {HISTORY_CTE}, o AS (SELECT pair, load_start, upper(table_name) AS target_table, file_name, "
    "lag(upper(table_name)) OVER w AS prev_target, lag(load_start) OVER w AS previous_load_start FROM ok "
    "WINDOW w AS (PARTITION BY pair ORDER BY load_start, load_finish)) "
    "SELECT pair, load_start, target_table, file_name, previous_load_start FROM o WHERE target_table = prev_target"
)

FILE_ARRIVAL_TO_LOAD_LAG_SQL = (
    f"WITH {HISTORY_CTE}, m AS ({MANIFEST_SQL}), fs AS (SELECT file_name, min(load_start) AS first_success_start "
    "FROM ok GROUP BY file_name) SELECT m.feed, m.file_name, m.modified_at, fs.first_success_start, "
    "(epoch_us(fs.first_success_start) - epoch_us(m.modified_at)) / 1e6 AS lag_seconds "
    "FROM m LEFT JOIN fs ON fs.file_name = m.file_name"
)

UNLOADED_FILES_SQL = (
    f"WITH {HISTORY_CTE}, m AS ({MANIFEST_SQL}) SELECT feed, file_name, size_bytes FROM m "
    "WHERE file_name NOT IN (SELECT file_name FROM ok WHERE file_name IS NOT NULL)"
)

REPEATED_FILE_LOADS_SQL = (
    f"WITH {HISTORY_CTE} SELECT file_name, count(*) AS successes, "
    "list_sort(list_distinct(list(upper(table_name)))) AS target_tables FROM ok WHERE file_name IS NOT NULL "
    "GROUP BY file_name HAVING count(*) >= 2"
)

LATEST_SUCCESS_PER_TABLE_SQL = (
    f"WITH {HISTORY_CTE}, r AS (SELECT upper(table_name) AS target_table, load_start, load_finish, file_name, "
    "row_number() OVER (PARTITION BY upper(table_name) ORDER BY load_start DESC, load_finish DESC, "
    "file_name DESC NULLS LAST) AS rn FROM ok) "
    "SELECT target_table, load_start, load_finish, file_name FROM r WHERE rn = 1"
)

LOAD_DURATION_SQL = (
    f"WITH {HISTORY_CTE} SELECT table_name, load_start, file_name, "
    "epoch_ms(load_finish) - epoch_ms(run_start) AS duration_ms FROM h WHERE success = 'Y' AND run_start IS NOT NULL"
)

LOAD_DURATION_MODEL_SQL = (
    f"WITH {HISTORY_CTE}, t AS (SELECT pair, duration_ms::DOUBLE AS y, "
    "TRY_CAST(regexp_extract(file_size, '^([0-9]+(?:\\.[0-9]+)?(?:E-?[0-9]+)?) G$', 1) AS DOUBLE) AS x FROM ok) "
    "SELECT pair, regr_intercept(y, x) AS intercept_ms, regr_slope(y, x) AS ms_per_gib, regr_r2(y, x) AS r2, "
    "count(*) AS n FROM t WHERE x IS NOT NULL GROUP BY pair HAVING count(*) >= 3 AND min(x) < max(x)"
)
