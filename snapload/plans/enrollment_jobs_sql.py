"""Reference SQL (DuckDB) for the jobs of :mod:`enrollment_jobs`."""

from __future__ import annotations

from snapload.plans.sql_dialect import newest, typed_cte

_ROWS = typed_cte("c", "member_coverage", "coverage_lines", newest("coverage_lines"))
_ALL_ROWS = typed_cte("c", "member_coverage", "coverage_lines")
_DATE = "try_strptime(regexp_extract({}, '\\.([0-9]{{8}})', 1), '%Y%m%d')::DATE"
_VALID = "member_key IS NOT NULL AND start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)"
_FIRST = "coalesce(upper(primary_flag) = 'Y', false) DESC, start_date DESC, coverage_key NULLS LAST, line_no"

# One row per covered change day, from the member's rows that hold it; equal neighbours are then merged.
COVERAGE_TIMELINE_SQL = (
    f"WITH {_ROWS}, p AS (SELECT *, coalesce(end_date, DATE '9999-12-31') AS e FROM c WHERE {_VALID}), "
    "t AS (SELECT member_key, start_date AS d FROM p UNION SELECT member_key, e + 1 FROM p WHERE e < DATE '9999-12-31'), "
    "b AS (SELECT t.member_key, t.d, line_no, coverage_key, plan_code, row_number() OVER (PARTITION BY t.member_key, t.d "
    f"ORDER BY {_FIRST}) AS rn FROM t LEFT JOIN p ON p.member_key = t.member_key AND t.d BETWEEN p.start_date AND p.e), "
    "r AS (SELECT * FROM (SELECT *, lag(line_no) OVER (PARTITION BY member_key ORDER BY d) AS pl FROM b WHERE rn = 1) "
    "WHERE pl IS DISTINCT FROM line_no), "
    "n AS (SELECT *, lead(d) OVER (PARTITION BY member_key ORDER BY d) - 1 AS to_date FROM r) "
    "SELECT member_key, d AS from_date, to_date, coverage_key, plan_code FROM n WHERE line_no IS NOT NULL"
)

RETROACTIVE_MEMBER_MONTHS_SQL = (
    f"WITH {_ALL_ROWS}, f AS (SELECT file_name, row_number() OVER (ORDER BY file_name) AS idx, "
    f"date_trunc('month', {_DATE.format('file_name')})::DATE AS m0 FROM (SELECT DISTINCT file_name FROM coverage_lines)), "
    "pr AS (SELECT a.file_name AS from_file, b.file_name AS to_file, a.m0 FROM f a JOIN f b ON b.idx = a.idx + 1), "
    "mo AS (SELECT DISTINCT pr.to_file, file_name = pr.to_file AS newer, member_key, unnest(generate_series("
    "date_trunc('month', start_date), date_trunc('month', least(coalesce(end_date, pr.m0 - 1), pr.m0 - 1)), "
    f"INTERVAL 1 MONTH))::DATE AS month FROM c JOIN pr ON file_name IN (from_file, to_file) WHERE {_VALID} AND start_date < pr.m0), "
    "d AS (SELECT to_file, member_key, month, bool_and(newer) AS n FROM mo GROUP BY ALL HAVING count(*) = 1) "
    "SELECT from_file, to_file, member_key, month, CASE WHEN n THEN 'added' ELSE 'removed' END AS change FROM d JOIN pr USING (to_file)"
)

COVERAGE_RETENTION_CURVE_SQL = (
    f"WITH {_ROWS}, k AS (SELECT *, {_DATE.format('file_name')} AS day FROM c WHERE coverage_key IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY coverage_key ORDER BY line_no DESC) = 1), "
    "l AS (SELECT upper(channel) AS channel, coalesce(end_date < day, false) AS over, "
    "CAST(least(coalesce(end_date, day), day) - start_date + 1 AS INTEGER) AS length_days FROM k WHERE start_date <= day "
    "AND (end_date IS NULL OR end_date >= start_date) AND upper(status) IS DISTINCT FROM 'PENDING'), "
    "e AS (SELECT channel, length_days, count(*) AS ended FROM l WHERE over GROUP BY ALL), "
    "r AS (SELECT e.*, (SELECT count(*) FROM l WHERE l.channel IS NOT DISTINCT FROM e.channel "
    "AND l.length_days >= e.length_days) AS at_risk FROM e) "
    "SELECT channel, length_days, at_risk, ended, product(1 - ended / at_risk) OVER (PARTITION BY channel ORDER BY length_days) "
    "AS retention FROM r"
)
