"""Reference SQL (DuckDB) for the row-level feed jobs of :mod:`feed_rows`."""

from __future__ import annotations

from snapload.feeds import layout
from snapload.plans.sql_dialect import (
    TOKENS_SQL,
    NOT_BLANK_SQL,
    split_cte,
    text_cte,
    typed_cte,
    typed_sql,
)

MANIFEST_SQL = (
    "SELECT s.feed, l.file_name, l.size_bytes, l.modified_at FROM feed_specs s JOIN landing_files l "
    "ON l.directory = 'inbound' AND l.file_name LIKE '%.gz' AND regexp_full_match(l.file_name, s.file_pattern)"
)
LATEST_SQL = f"SELECT feed, max(file_name) AS file_name FROM ({MANIFEST_SQL}) GROUP BY feed"


def _latest(feed: str) -> str:
    return f"file_name = (SELECT file_name FROM ({LATEST_SQL}) WHERE feed = '{feed}')"


def _names(feed: str) -> str:
    return ", ".join(f.name for f in layout(feed))


def _bad_type(feed: str) -> list[tuple[str, str]]:
    return [(f.name, f"({f.name} IS NOT NULL AND {typed_sql(f, f.name)} IS NULL)")
            for f in layout(feed) if f.kind != "string"]


def _typed_cols(feed: str) -> str:
    return ", ".join(f"{typed_sql(f, f.name)} AS {f.name}" for f in layout(feed))


_COV_BAD = " OR ".join(flag for _, flag in _bad_type("member_coverage"))

# Coverage lines typed by position with a corrupt flag.
BIND_SCHEMA_SQL = (
    f"WITH {text_cte('c', 'member_coverage', 'coverage_lines')} "
    f"SELECT file_name, line_no, {_typed_cols('member_coverage')}, "
    f"(n_fields <> 15 OR {_COV_BAD}) AS corrupt FROM c"
)

# Member lines whose trimmed given name is present.
NOT_NULL_FILTER_SQL = (
    f"WITH {text_cte('m', 'member', 'member_lines')} "
    "SELECT file_name, line_no, member_key, given_name FROM m WHERE given_name IS NOT NULL"
)

# Every trimmed field of every alternate-ID line.
TRIM_FIELDS_SQL = (
    f"WITH {split_cte('a', 'alt_id_lines')} "
    "SELECT file_name, line_no, CAST(generate_subscripts(fs, 1) AS INTEGER) AS field_no, unnest(fs) AS value FROM a"
)

# Each coverage date field present on a line, raw and parsed.
PARSE_DATES_SQL = f"WITH {split_cte('c', 'coverage_lines')} " + " UNION ALL ".join(
    f"SELECT file_name, line_no, {p} AS field_no, fs[{p}] AS raw, "
    f"CASE WHEN regexp_matches(fs[{p}], '^[0-9]{{8}}$') THEN try_strptime(fs[{p}], '%Y%m%d')::DATE END AS parsed "
    f"FROM c WHERE len(fs) >= {p}"
    for p in (2, 3, 6, 7, 11)
)

# Typed rows of the latest member file, staged and read back unchanged.
CSV_STAGE_SQL = (
    f"WITH {typed_cte('m', 'member', 'member_lines', _latest('member'))} SELECT {_names('member')} FROM m"
)

# Typed rows of the latest coverage file, from all staged parts.
STAGED_PARTS_SCAN_SQL = (
    f"WITH {typed_cte('c', 'member_coverage', 'coverage_lines', _latest('member_coverage'))} "
    f"SELECT {_names('member_coverage')} FROM c"
)

# Rows read and kept for each feed's latest file.
ROW_COUNT_SQL = (
    f"WITH {text_cte('m', 'member', 'member_lines', _latest('member'))}, "
    f"{text_cte('a', 'member_alt_id', 'alt_id_lines', _latest('member_alt_id'))}, "
    f"{text_cte('c', 'member_coverage', 'coverage_lines', _latest('member_coverage'))} "
    "SELECT 'member' AS feed, file_name, count(*) AS rows_read, count(given_name) AS rows_kept FROM m GROUP BY file_name "
    "UNION ALL SELECT 'member_alt_id', file_name, count(*), count(*) FROM a GROUP BY file_name "
    "UNION ALL SELECT 'member_coverage', file_name, count(*), count(*) FROM c GROUP BY file_name"
)

# First 20 typed rows of the latest member file by key, then line.
PREVIEW_SQL = (
    f"WITH {typed_cte('m', 'member', 'member_lines', _latest('member'))} "
    f"SELECT CAST(row_number() OVER (ORDER BY member_key NULLS FIRST, line_no) AS INTEGER) AS position, "
    f"{_names('member')} FROM m ORDER BY member_key NULLS FIRST, line_no LIMIT 20"
)


def _reasons(feed: str, alias: str) -> str:
    fields = layout(feed)
    parts = [f"SELECT '{feed}' AS feed, file_name, line_no, 1 AS o, 'field_count' AS reason, "
             f"CAST(NULL AS VARCHAR) AS column_name, line FROM {alias} WHERE n_fields <> {len(fields)}"]
    for name, flag in _bad_type(feed):
        parts.append(f"SELECT '{feed}', file_name, line_no, 2, 'bad_type', '{name}', line FROM {alias} WHERE {flag}")
    for f in fields:
        if not f.nullable:
            parts.append(f"SELECT '{feed}', file_name, line_no, 3, 'null_required', '{f.name}', line "
                         f"FROM {alias} WHERE {f.name} IS NULL")
    return " UNION ALL ".join(parts)


def _all_reasons(where: dict[str, str]) -> str:
    return (
        f"WITH {text_cte('m', 'member', 'member_lines', where['member'])}, "
        f"{text_cte('a', 'member_alt_id', 'alt_id_lines', where['member_alt_id'])}, "
        f"{text_cte('c', 'member_coverage', 'coverage_lines', where['member_coverage'])}, "
        f"r AS ({_reasons('member', 'm')} UNION ALL {_reasons('member_alt_id', 'a')} "
        f"UNION ALL {_reasons('member_coverage', 'c')}) "
    )


# Rows of each feed's latest file breaking field count, types or nullability.
REJECTED_ROWS_SQL = _all_reasons(
    {f: _latest(f) for f in ("member", "member_alt_id", "member_coverage")}
) + "SELECT feed, file_name, line_no, reason, column_name, line FROM r"

# Every bad line of every file, with its first reason.
QUARANTINE_BAD_LINES_SQL = _all_reasons(
    {f: "TRUE" for f in ("member", "member_alt_id", "member_coverage")}
) + (
    "SELECT feed, file_name, line_no, arg_min(reason, o) AS reason, any_value(line) AS line "
    "FROM r GROUP BY feed, file_name, line_no"
)

_RAW_TOKEN = (
    r"""CASE WHEN regexp_matches(t, '^[ \t]*"(?:[^"\\]|\\.)*"[ \t]*$') """
    r"""THEN replace(regexp_extract(t, '^[ \t]*"(.*)"[ \t]*$', 1), '\"', '"') ELSE nullif(t, '') END"""
)

# Untrimmed member fields of every member file, quotes removed.
GZIP_CSV_SCAN_SQL = (
    f"WITH s AS (SELECT file_name, list_transform({TOKENS_SQL}, lambda t: {_RAW_TOKEN}) AS fs "
    f"FROM member_lines WHERE {NOT_BLANK_SQL}) SELECT file_name, "
    + ", ".join(f"fs[{i}] AS f{i}" for i in range(1, 12)) + " FROM s"
)

# Typed member rows of every member file.
TYPED_CSV_SCAN_SQL = (
    f"WITH {typed_cte('m', 'member', 'member_lines')} SELECT file_name, {_names('member')} FROM m"
)

# Member rows a load keeps from the latest member file (without the ID).
LOAD_MEMBER_ROWS_SQL = (
    f"WITH {typed_cte('m', 'member', 'member_lines', _latest('member'))} "
    f"SELECT {_names('member')} FROM m WHERE given_name IS NOT NULL"
)
