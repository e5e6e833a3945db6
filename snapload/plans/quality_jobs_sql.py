"""Reference SQL (DuckDB) for the file-quality jobs of :mod:`quality_jobs`."""

from __future__ import annotations

from snapload.feeds import layout
from snapload.plans.feed_rows_sql import _latest
from snapload.plans.sql_dialect import FIELDS_SQL, NOT_BLANK_SQL, date_sql, text_cte, typed_sql

_TABLES = {"member": "member_lines", "member_alt_id": "alt_id_lines", "member_coverage": "coverage_lines"}

_ALL_LINES = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, file_name, line_no, line FROM {t}" for feed, t in _TABLES.items()
)


def _reconcile(feed: str, table: str) -> str:
    n = len(layout(feed))
    drop = "fs[4] IS NULL" if feed == "member" else "FALSE"
    return (
        f"SELECT '{feed}' AS feed, file_name, count(*) AS lines, count(*) FILTER (WHERE NOT nb) AS blank_lines, "
        f"count(*) FILTER (WHERE nb) AS data_rows, count(*) FILTER (WHERE nb AND len(fs) <> {n}) AS wrong_field_count, "
        f"count(*) FILTER (WHERE nb AND {drop}) AS dropped, "
        f"count(*) FILTER (WHERE nb AND NOT ({drop})) AS loadable "
        f"FROM (SELECT file_name, {NOT_BLANK_SQL} AS nb, {FIELDS_SQL} AS fs FROM {table}) GROUP BY file_name"
    )


FEED_FILE_RECONCILIATION_SQL = " UNION ALL ".join(_reconcile(f, t) for f, t in _TABLES.items())


def _dupes(feed: str, table: str, key: str) -> str:
    cols = ", ".join(f.name for f in layout(feed))
    return (
        f"SELECT file_name, {key} AS key_value, sum(n) AS occurrences, count(*) AS versions FROM "
        f"(WITH {text_cte('t', feed, table)} SELECT file_name, {cols}, count(*) AS n FROM t "
        f"WHERE {key} IS NOT NULL GROUP BY ALL) GROUP BY file_name, {key} HAVING sum(n) >= 2"
    )


DUPLICATE_KEYS_IN_FILE_SQL = (
    _dupes("member", "member_lines", "member_key") + " UNION ALL "
    + _dupes("member_coverage", "coverage_lines", "coverage_key")
)

REPEATED_LINES_SQL = (
    f"SELECT file_name, line, count(*) AS copies, min(line_no) AS first_line_no FROM ({_ALL_LINES}) "
    f"WHERE {NOT_BLANK_SQL} GROUP BY file_name, line HAVING count(*) >= 2"
)


def _date_quality(feed: str, table: str) -> str:
    parts = []
    for f in layout(feed):
        if f.kind != "date":
            continue
        d = date_sql(f.name)
        parts.append(
            f"SELECT file_name, '{f.name}' AS column_name, count(*) FILTER (WHERE {f.name} IS NULL) AS empty, "
            f"count(*) FILTER (WHERE {d} IS NOT NULL) AS valid, "
            f"count(*) FILTER (WHERE {f.name} IS NOT NULL AND {d} IS NULL) AS invalid, "
            f"count(*) FILTER (WHERE {d} > DATE '2100-12-31') AS far_future FROM t GROUP BY file_name"
        )
    return f"(WITH {text_cte('t', feed, table)} " + " UNION ALL ".join(parts) + ")"


DATE_FIELD_QUALITY_SQL = (
    f"SELECT * FROM {_date_quality('member', 'member_lines')} UNION ALL "
    f"SELECT * FROM {_date_quality('member_coverage', 'coverage_lines')}"
)


def _profile(feed: str, table: str) -> str:
    parts = [
        f"SELECT '{feed}' AS feed, '{f.name}' AS column_name, count({f.name}) AS non_null, "
        f"count(*) - count({f.name}) AS nulls, count(DISTINCT {f.name}) AS distinct_values, "
        f"CAST(min(length({f.name})) AS INTEGER) AS min_length, CAST(max(length({f.name})) AS INTEGER) AS max_length FROM t"
        for f in layout(feed)
    ]
    return f"(WITH {text_cte('t', feed, table, _latest(feed))} " + " UNION ALL ".join(parts) + ")"


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"SELECT * FROM {_profile(f, t)}" for f, t in _TABLES.items())

_PER_FILE = (
    f"per_file AS (SELECT feed, file_name, count(*) FILTER ({NOT_BLANK_SQL}) AS data_rows, "
    f"try_strptime(regexp_extract(file_name, '\\.([0-9]{{8}})', 1), '%Y%m%d')::DATE AS snapshot_date "
    f"FROM ({_ALL_LINES}) GROUP BY feed, file_name)"
)

SNAPSHOT_VOLUME_TREND_SQL = (
    f"WITH {_PER_FILE}, p AS (SELECT *, lag(data_rows) OVER (PARTITION BY feed ORDER BY snapshot_date) AS prev_rows "
    "FROM per_file) SELECT feed, file_name, snapshot_date, data_rows, prev_rows, "
    "100.0 * (data_rows - prev_rows) / prev_rows AS change_pct FROM p"
)

SNAPSHOT_VOLUME_FORECAST_SQL = (
    f"WITH {_PER_FILE}, f AS (SELECT feed, min(snapshot_date) AS d0, max(snapshot_date) AS d1 FROM per_file GROUP BY feed), "
    "pts AS (SELECT p.feed, d0, d1, (p.snapshot_date - f.d0)::DOUBLE AS x, data_rows::DOUBLE AS y "
    "FROM per_file p JOIN f USING (feed)), fit AS (SELECT feed, d0, d1, regr_slope(y, x) AS b, "
    "regr_intercept(y, x) AS a, count(*) AS n FROM pts GROUP BY feed, d0, d1) "
    "SELECT feed, d1 + 1 AS next_snapshot_date, a + b * ((d1 + 1) - d0) AS predicted_rows, b AS rows_per_day "
    "FROM fit WHERE n >= 2"
)

NAME_UNICODE_VARIANTS_SQL = (
    f"WITH {text_cte('m', 'member', 'member_lines')} SELECT nfc_normalize(family_name) AS normalized, "
    "count(DISTINCT family_name) AS variants, count(*) AS row_total FROM m WHERE family_name IS NOT NULL "
    "GROUP BY 1 HAVING count(DISTINCT family_name) >= 2"
)


def _required(feed: str, table: str) -> str:
    parts = []
    for f in layout(feed):
        if f.nullable:
            continue
        cond = f"{typed_sql(f, f.name)} IS NULL" if f.kind == "date" else f"{f.name} IS NULL"
        parts.append(
            f"SELECT file_name, '{f.name}' AS column_name, count(*) FILTER (WHERE {cond}) AS nulls, "
            f"(count(*) FILTER (WHERE {cond}))::DOUBLE / count(*) AS share FROM t GROUP BY file_name"
        )
    return f"(WITH {text_cte('t', feed, table)} " + " UNION ALL ".join(parts) + ")"


REQUIRED_FIELD_NULLS_SQL = " UNION ALL ".join(f"SELECT * FROM {_required(f, t)}" for f, t in _TABLES.items())

_WIDTHS = " UNION ALL ".join(f"SELECT '{feed}' AS feed, {len(layout(feed))} AS expected_fields" for feed in _TABLES)

FEED_LAYOUT_DRIFT_SQL = (
    f"WITH c AS (SELECT feed, file_name, len({FIELDS_SQL}) AS n_fields, count(*) AS lines FROM ({_ALL_LINES}) "
    f"WHERE {NOT_BLANK_SQL} GROUP BY 1, 2, 3), "
    "d AS (SELECT feed, file_name, n_fields AS dominant_fields FROM (SELECT *, row_number() OVER "
    "(PARTITION BY feed, file_name ORDER BY lines DESC, n_fields ASC) AS rn FROM c) WHERE rn = 1), "
    "dd AS (SELECT *, dominant_fields <> lag(dominant_fields) OVER (PARTITION BY feed ORDER BY file_name) "
    f"AS dominant_changed FROM d), w AS ({_WIDTHS}) "
    "SELECT c.feed, c.file_name, c.n_fields::INTEGER AS n_fields, c.lines, w.expected_fields::INTEGER AS expected_fields, "
    "dd.dominant_fields::INTEGER AS dominant_fields, dd.dominant_changed FROM c JOIN dd USING (feed, file_name) "
    "JOIN w USING (feed)"
)



def _drift(feed: str, table: str) -> str:
    cols = [f.name for f in layout(feed)]
    return (
        f"SELECT * FROM (WITH {text_cte('t', feed, table)}, "
        "f AS (SELECT file_name, count(*) AS lines, row_number() OVER (ORDER BY file_name) AS idx FROM t GROUP BY file_name), "
        "v AS (" + " UNION ALL ".join(f"SELECT file_name, '{c}' AS c, {c} AS v, count(*) AS n FROM t GROUP BY ALL" for c in cols) + "), "
        "s AS (SELECT idx, c, v, n / lines AS share, n FROM v JOIN f USING (file_name)), "
        "j AS (SELECT coalesce(a.idx + 1, b.idx) AS idx, coalesce(a.c, b.c) AS c, abs(coalesce(b.share, 0) - coalesce(a.share, 0)) AS d, "
        "CASE WHEN a.idx IS NULL THEN b.n ELSE 0 END AS u FROM s a FULL JOIN s b ON b.idx = a.idx + 1 AND a.c = b.c "
        "AND a.v IS NOT DISTINCT FROM b.v) "
        "SELECT a.file_name AS from_file, b.file_name AS to_file, c AS column_name, sum(d) / 2 AS drift, sum(u)::BIGINT AS unseen_rows "
        "FROM j JOIN f b USING (idx) JOIN f a ON a.idx = b.idx - 1 GROUP BY ALL)"
    )


SNAPSHOT_VALUE_DRIFT_SQL = " UNION ALL ".join(
    _drift(feed, table) for feed, table in (("member", "member_lines"), ("member_alt_id", "alt_id_lines"), ("member_coverage", "coverage_lines")))
