"""Feed definitions: positional schemas and the per-feed load settings.

A feed is data, not a class hierarchy.  Its fixed part (the positional field
list with declared types and nullability) lives here in code, because feed
files carry no header and their layout must never be inferred.  Its variable
part (file pattern, serving view, A/B table pair, columns whose null drops a
row, date pattern) comes from a settings table with one row per feed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    """One positional field of a feed file."""

    name: str
    kind: str  # "string", "int" or "date"
    nullable: bool = True

    @property
    def spark_type(self) -> T.DataType:
        return {"string": T.StringType(), "int": T.IntegerType(), "date": T.DateType()}[self.kind]


def _fields(spec: str) -> tuple[Field, ...]:
    out = []
    for item in spec.split(","):
        name, kind, null = item.split()
        out.append(Field(name, kind, null == "null"))
    return tuple(out)


# Member feed: 11 fields in file order (name, type, declared nullability).
MEMBER_FIELDS = _fields(
    "member_key string notnull,group_code string notnull,family_name string notnull,"
    "given_name string notnull,sequence_no int null,account_flag string null,"
    "segment string notnull,birth_date date notnull,note string null,"
    "created_date date notnull,updated_date date notnull"
)

# Alternate-ID feed: 3 fields in file order, all declared non-null.
ALT_ID_FIELDS = _fields(
    "member_key string notnull,alt_id_type string notnull,alt_id string notnull"
)

# Coverage feed: 15 fields in file order; only member_key is declared non-null.
COVERAGE_FIELDS = _fields(
    "member_key string notnull,start_date date null,end_date date null,"
    "coverage_key string null,status string null,applied_date date null,"
    "approved_date date null,plan_name string null,plan_code string null,"
    "tier string null,review_date date null,area_code string null,"
    "channel string null,end_reason string null,primary_flag string null"
)

# Positional layouts by feed name, as named in the feed settings table.
LAYOUTS: dict[str, tuple[Field, ...]] = {
    "member": MEMBER_FIELDS,
    "member_alt_id": ALT_ID_FIELDS,
    "member_coverage": COVERAGE_FIELDS,
}

# Natural key used by snapshot comparisons and duplicate checks.
NATURAL_KEYS = {"member": "member_key", "member_coverage": "coverage_key"}

DEFAULT_DATE_FORMAT = "yyyyMMdd"


def layout(feed: str) -> tuple[Field, ...]:
    try:
        return LAYOUTS[feed]
    except KeyError:
        raise ValueError(f"no positional layout is defined for feed {feed!r}") from None


def typed_schema(fields: tuple[Field, ...]) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.spark_type, True) for f in fields])


def text_schema(fields: tuple[Field, ...]) -> T.StructType:
    """All-string schema used to read a file before strict typing."""
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in fields])


def check_date_format(pattern: str | None) -> str:
    """Refuse a date pattern without a month field.

    ``yyyymmdd`` reads the middle digits as minutes, so every date silently
    lands in January; such a pattern is rejected rather than used.
    """
    if pattern is None:
        return DEFAULT_DATE_FORMAT
    if "M" not in pattern or "d" not in pattern or "y" not in pattern:
        raise ValueError(f"date pattern {pattern!r} lacks a year, month or day field")
    return pattern


@dataclass(frozen=True)
class FeedSpec:
    """Load settings of one feed."""

    feed: str
    file_pattern: str
    view_name: str
    table_a: str
    table_b: str
    required_columns: tuple[str, ...] = ()
    date_format: str | None = DEFAULT_DATE_FORMAT
    fields: tuple[Field, ...] | None = field(default=None, compare=False)

    @property
    def layout(self) -> tuple[Field, ...]:
        return self.fields if self.fields is not None else layout(self.feed)


def read_specs(feed_specs: DataFrame) -> list[FeedSpec]:
    """Bring the feed settings table to the driver.

    The table holds one small row per feed (a few dozen at most); only these
    settings, never feed rows, reach the driver.
    """
    rows = feed_specs.orderBy("feed").collect()
    return [
        FeedSpec(
            feed=r["feed"],
            file_pattern=r["file_pattern"],
            view_name=r["view_name"],
            table_a=r["table_a"],
            table_b=r["table_b"],
            required_columns=tuple(r["required_columns"] or ()),
            date_format=r["date_format"],
            fields=LAYOUTS.get(r["feed"]),
        )
        for r in rows
    ]
