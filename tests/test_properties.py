"""Properties of the feed dialect, surrogate IDs and staging, on generated rows."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import re
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapload.feeds import layout
from snapload.functions import dialect as D
from snapload.plans.load import surrogate_id

SLOW = settings(max_examples=6, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

# Field text: letters, digits, accents, inner blanks, commas and quotes.
# A backslash is text unless a quote follows it.
TEXT = st.text(alphabet=list('abcXYZ019 \t,"éñÅ-.\\'), max_size=12).filter(lambda s: not re.search(r'\\[ \t]*("|$)', s))
PAD = st.sampled_from(["", " ", "\t", "  ", " \t "])


def _encode(value: str, left: str, right: str, force_quotes: bool) -> str:
    """One field in the feed dialect: quoted when it must be (or when asked)."""
    must = any(c in value for c in ',"') or value != value.strip(" \t") or value.startswith('"')
    if must or force_quotes:
        return left + '"' + value.replace('"', '\\"') + '"' + right
    return left + value + right


def _expected(value: str):
    v = value.strip(" \t")
    return v or None


FIELD = st.tuples(TEXT, PAD, PAD, st.booleans())
ROWS = st.lists(st.lists(FIELD, min_size=3, max_size=3), min_size=1, max_size=40)


def test_dialect_examples(spark):
    # Made-up lines: padding outside and inside quotes, an escaped quote with
    # a comma, an empty quoted field, a short line and an over-long line.
    cases = [
        (' a ,\t"b, \\"c\\" "\t, ""', ["a", 'b, "c"', None]),
        ("x", ["x"]),
        ("1,2,3,4", ["1", "2", "3", "4"]),
        (",,", [None, None, None]),
        (r'"a\\b",c\d', [r"a\\b", r"c\d"]),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "line string")
    got = [r[0] for r in df.select(D.fields("line")).collect()]
    assert got == [c[1] for c in cases]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(n=st.integers(min_value=0, max_value=3000), parts=st.integers(min_value=1, max_value=16))
def test_surrogate_ids_unique_under_any_partitioning(spark, n, parts):
    df = surrogate_id(spark.range(n).repartition(parts))
    stats = df.agg(F.count("ID"), F.count_distinct("ID"), F.min("ID")).first()
    assert stats[0] == n and stats[1] == n
    assert n == 0 or stats[2] >= 0


CLEAN_TEXT = st.one_of(
    st.none(),
    st.text(alphabet=list('abcXYZ019 \t,"éñ-\\'), min_size=1, max_size=10)
    .map(lambda s: s.strip(" \t")).filter(bool),
)
DAY = st.one_of(st.none(), st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(9999, 12, 31)))
INT = st.one_of(st.none(), st.integers(min_value=-(2 ** 31), max_value=2 ** 31 - 1))
MEMBER = st.tuples(CLEAN_TEXT, CLEAN_TEXT, CLEAN_TEXT, CLEAN_TEXT, INT, CLEAN_TEXT, CLEAN_TEXT, DAY,
                   CLEAN_TEXT, DAY, DAY)
