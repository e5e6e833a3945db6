"""Column expressions for the feed text dialect.

Feed files are headerless and comma-separated.  A field may be wrapped in
double quotes, and is quoted when its first non-blank character is a quote;
inside quotes ``\\"`` is a literal quote and a comma is data.  Fields are
often padded with spaces or tabs, outside and inside the quotes.  An empty or
all-blank field, or ``""``, means null.

Everything here is a built-in Spark expression (regex, trim, higher-order
``transform``), so parsing stays inside the JVM and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t"

# One field: a quoted value (with optional padding) that ends at a comma or
# the end of the line, or else any run of non-comma characters.  Possessive
# quantifiers keep the Java regex engine from backtracking on long notes.
_FIELD = r'[ \t]*"(?:[^"\\]++|\\[\s\S])*+"[ \t]*(?=,|$)|[^,]*+'
QUOTED = r'^[ \t]*"(?:[^"\\]++|\\[\s\S])*+"[ \t]*$'
_QUOTED_INNER = r'^[ \t]*"([\s\S]*)"[ \t]*$'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(line: Column | str) -> Column:
    """True for a line that is empty or holds only spaces and tabs."""
    return F.btrim(_col(line), F.lit(BLANKS)) == F.lit("")


def raw_tokens(line: Column | str) -> Column:
    """Split a line into its raw field texts (quotes and padding kept).

    A comma is prepended so that every field, the first included, is found
    as ``,<field>``; this also keeps empty leading fields.
    """
    return F.regexp_extract_all(
        F.concat(F.lit(","), _col(line)), F.lit(f",({_FIELD})"), F.lit(1)
    )


def unquote(token: Column) -> Column:
    """Strip the quotes of a quoted token and resolve ``\\"`` escapes."""
    inner = F.regexp_extract(token, _QUOTED_INNER, 1)
    return F.when(token.rlike(QUOTED), F.replace(inner, F.lit('\\"'), F.lit('"'))).otherwise(
        token
    )


def clean(value: Column) -> Column:
    """Trim spaces and tabs and turn an empty result into null.

    Plain ``trim`` removes spaces only, so tabs need ``btrim`` with both.
    """
    return F.nullif(F.btrim(value, F.lit(BLANKS)), F.lit(""))


def fields(line: Column | str) -> Column:
    """Array of cleaned field values of a line (null for empty fields)."""
    return F.transform(raw_tokens(line), lambda t: clean(unquote(t)))


def unquoted_fields(line: Column | str) -> Column:
    """Array of field values with quotes removed but padding kept.

    A quoted value is the text between its quotes; an unquoted value keeps
    all its whitespace, and an empty one is null.
    """
    return F.transform(
        raw_tokens(line),
        lambda t: F.when(t.rlike(QUOTED), unquote(t)).otherwise(F.nullif(t, F.lit(""))),
    )


def field_at(arr: Column, position: int) -> Column:
    """Field at a 1-based position, null when the line is too short."""
    return F.try_element_at(arr, F.lit(position))


def strict_date(text: Column, pattern: str = "yyyyMMdd") -> Column:
    """Text to date, null unless it is a real calendar date in ``pattern``.

    For the compact default the text must be exactly eight digits; for any
    pattern the parsed date must format back to the same text, so lenient
    parses never slip through.
    """
    parsed = F.try_to_date(text, pattern)
    ok = F.date_format(parsed, pattern) == text
    if pattern == "yyyyMMdd":
        ok = ok & text.rlike(r"^[0-9]{8}$")
    return F.when(ok, parsed)


def strict_int(text: Column) -> Column:
    """Text to a 32-bit integer: optional sign and digits, else null."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def typed(text: Column, kind: str, date_format: str = "yyyyMMdd") -> Column:
    """Convert cleaned text to the declared kind, null when it does not fit."""
    if kind == "date":
        return strict_date(text, date_format)
    if kind == "int":
        return strict_int(text)
    return text
