"""DuckDB SQL fragments stating the feed dialect, for reference queries.

The reference SQL of a job restates what the job computes in plain SQL
over the same tables, independent of the Spark code path.  These fragments
are the dialect in SQL: split on commas outside quotes, unquote, trim
spaces and tabs, empty is null, strict ``yyyyMMdd`` dates and integers.
"""

from __future__ import annotations

from snapload.feeds import Field, layout

BLANKS_SQL = "' ' || chr(9)"
TOKENS_SQL = r"""regexp_extract_all(',' || line, ',([ \t]*"(?:[^"\\]|\\.)*"[ \t]*|[^,]*)', 1)"""
CLEAN_SQL = (
    r"""nullif(trim(CASE WHEN regexp_matches(t, '^[ \t]*"(?:[^"\\]|\\.)*"[ \t]*$') """
    r"""THEN replace(regexp_extract(t, '^[ \t]*"(.*)"[ \t]*$', 1), '\"', '"') ELSE t END, """
    + BLANKS_SQL + "), '')"
)
FIELDS_SQL = f"list_transform({TOKENS_SQL}, lambda t: {CLEAN_SQL})"
NOT_BLANK_SQL = f"trim(line, {BLANKS_SQL}) <> ''"


def date_sql(v: str) -> str:
    return f"CASE WHEN regexp_matches({v}, '^[0-9]{{8}}$') THEN try_strptime({v}, '%Y%m%d')::DATE END"


def int_sql(v: str) -> str:
    return f"CASE WHEN regexp_matches({v}, '^[+-]?[0-9]+$') THEN TRY_CAST({v} AS INTEGER) END"


def typed_sql(f: Field, v: str) -> str:
    if f.kind == "date":
        return date_sql(v)
    if f.kind == "int":
        return int_sql(v)
    return v


def split_cte(name: str, table: str, where: str = "TRUE") -> str:
    """CTE of non-blank lines with their cleaned field list ``fs``."""
    return (
        f"{name} AS (SELECT file_name, line_no, line, {FIELDS_SQL} AS fs FROM {table} "
        f"WHERE {NOT_BLANK_SQL} AND ({where}))"
    )


def text_cte(name: str, feed: str, table: str, where: str = "TRUE") -> str:
    """CTE of non-blank lines with the feed's fields as cleaned text."""
    cols = ", ".join(f"fs[{i + 1}] AS {f.name}" for i, f in enumerate(layout(feed)))
    return (
        f"{split_cte(name + '_split', table, where)}, "
        f"{name} AS (SELECT file_name, line_no, line, len(fs) AS n_fields, {cols} FROM {name}_split)"
    )


def typed_cte(name: str, feed: str, table: str, where: str = "TRUE") -> str:
    """CTE of non-blank lines with the feed's fields strictly typed."""
    cols = ", ".join(f"{typed_sql(f, f.name)} AS {f.name}" for f in layout(feed))
    return f"{text_cte(name + '_text', feed, table, where)}, {name} AS (SELECT file_name, line_no, {cols} FROM {name}_text)"


def newest(table: str) -> str:
    """Condition selecting the greatest file name of a line table."""
    return f"file_name = (SELECT max(file_name) FROM {table})"
