"""Parse feed text held one physical line per row.

Landing files are also kept as line tables (``file_name``, ``line_no``,
``line``).  Parsing them with column expressions keeps each row's position
in its file, which the quality and audit jobs report, and lets Spark split
the work across as many tasks as the table has row groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapload.feeds import Field, layout
from snapload.functions import dialect as D

TOKENS = "_tokens"
N_FIELDS = "n_fields"


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines (empty, or spaces and tabs only)."""
    return lines.where(~D.is_blank("line"))


def split(lines: DataFrame, keep_line: bool = False, raw: bool = False) -> DataFrame:
    """Non-blank lines with their cleaned field array and field count.

    With ``raw`` the fields keep their padding (quotes are still removed).
    """
    arr = D.unquoted_fields("line") if raw else D.fields("line")
    cols = [F.col("file_name"), F.col("line_no")]
    if keep_line:
        cols.append(F.col("line"))
    # The tokens are produced by a generator (one row in, one row out).  A
    # filter on parsed fields then stays above it instead of being pushed
    # down into the scan with the tokenizer inlined once per referenced field,
    # while a filter on file_name or line_no, which pass through unchanged,
    # still reaches the scan.
    return data_lines(lines).select(*cols, F.explode(F.array(arr)).alias(TOKENS)).withColumn(
        N_FIELDS, F.size(TOKENS))


def text_columns(fields: tuple[Field, ...]) -> list[Column]:
    """Positional field texts from the token array, named by the layout."""
    return [D.field_at(F.col(TOKENS), i + 1).alias(f.name) for i, f in enumerate(fields)]


def parse_text(
    lines: DataFrame, feed: str | tuple[Field, ...], keep_line: bool = False, keep_count: bool = False
) -> DataFrame:
    """One row per non-blank line: position plus the fields of the feed (or layout) as text."""
    fields = layout(feed) if isinstance(feed, str) else feed
    df = split(lines, keep_line=keep_line)
    extra = [F.col("line")] if keep_line else []
    if keep_count:
        extra.append(F.col(N_FIELDS))
    return df.select("file_name", "line_no", *extra, *text_columns(fields))


def type_columns(df: DataFrame, fields: tuple[Field, ...], date_format: str = "yyyyMMdd",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Replace text fields with strictly typed ones (invalid values become null)."""
    typed = [D.typed(F.col(f.name), f.kind, date_format).alias(f.name) for f in fields]
    return df.select(*[F.col(c) for c in keep], *typed)


def parse_typed(lines: DataFrame, feed: str, date_format: str = "yyyyMMdd") -> DataFrame:
    """One typed row per non-blank line, with ``file_name`` and ``line_no``."""
    fields = layout(feed)
    return type_columns(parse_text(lines, feed), fields, date_format, keep=("file_name", "line_no"))


def bad_type(fields: tuple[Field, ...], date_format: str = "yyyyMMdd") -> list[tuple[str, Column]]:
    """(field name, flag) pairs: text present but not valid for its type."""
    out = []
    for f in fields:
        if f.kind == "string":
            continue
        text = F.col(f.name)
        out.append((f.name, text.isNotNull() & D.typed(text, f.kind, date_format).isNull()))
    return out


def reasons(fields: tuple[Field, ...], date_format: str = "yyyyMMdd") -> Column:
    """Array of (reason, column_name) for one parsed line with its field count, in reason order."""
    def why(reason: str, name: str | None) -> Column:
        return F.struct(F.lit(reason).alias("reason"), F.lit(name).cast("string").alias("column_name"))

    items = [F.when(F.col(N_FIELDS) != len(fields), why("field_count", None))]
    items += [F.when(flag, why("bad_type", name)) for name, flag in bad_type(fields, date_format)]
    items += [F.when(F.col(f.name).isNull(), why("null_required", f.name)) for f in fields if not f.nullable]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def snapshot_date(file_name: Column | str) -> Column:
    """The ``yyyyMMdd`` date in a feed file name (first eight-digit run)."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.try_to_date(F.regexp_extract(c, r"\.([0-9]{8})", 1), "yyyyMMdd")


def select_file(lines: DataFrame, file_name: str | Column) -> DataFrame:
    """Lines of one file, by name or by an expression over ``file_name``."""
    cond = F.col("file_name") == (F.lit(file_name) if isinstance(file_name, str) else file_name)
    return lines.where(cond)
