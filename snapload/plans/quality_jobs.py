"""Data-quality jobs over feed files: counts, duplicates, dates, profiles, volumes.

All work is aggregation over parsed lines: partial (map-side) aggregates
first, one shuffle on the grouping keys after, and at most one small window
over per-file totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapload.feeds import NATURAL_KEYS, layout
from snapload.functions import dialect as D
from snapload.functions.text import nfc
from snapload.plans import common as C
from snapload.sources import lines as L
from snapload.sources.tables import all_lines


def _stack(pairs: list[tuple[str, Column]], name_col: str, value_col: str) -> Column:
    """Array of (name, value) structs, to be exploded into long form."""
    return F.array(*[F.struct(F.lit(n).alias(name_col), v.alias(value_col)) for n, v in pairs])


def feed_file_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Per file: lines, blank lines, data rows, malformed rows, dropped and loadable rows."""
    out = None
    for feed in C.FEEDS:
        fields = layout(feed)
        raw = C.lines(spark, tables, feed)
        blank = D.is_blank("line")
        arr = D.fields("line")
        wrong = (~blank) & (F.size(arr) != len(fields))
        dropped = F.lit(False)
        for name in C.DEFAULT_REQUIRED.get(feed, ()):
            pos = [f.name for f in fields].index(name) + 1
            dropped = dropped | D.field_at(arr, pos).isNull()
        dropped = (~blank) & dropped
        agg = raw.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(blank).alias("blank_lines"),
            F.count_if(wrong).alias("wrong_field_count"),
            F.count_if(dropped).alias("dropped"),
        )
        agg = agg.select(
            F.lit(feed).alias("feed"), "file_name", "lines", "blank_lines",
            (F.col("lines") - F.col("blank_lines")).alias("data_rows"),
            "wrong_field_count", "dropped",
            (F.col("lines") - F.col("blank_lines") - F.col("dropped")).alias("loadable"),
        )
        out = agg if out is None else out.unionByName(agg)
    return out


def duplicate_keys_in_file(spark: SparkSession, tables: str) -> DataFrame:
    """Natural keys on two or more data rows of one member or coverage file."""
    out = None
    for feed in ("member", "member_coverage"):
        key = NATURAL_KEYS[feed]
        fields = [f.name for f in layout(feed)]
        text = L.parse_text(C.lines(spark, tables, feed), feed).where(F.col(key).isNotNull())
        # Collapse identical rows first; then count rows and versions per key.
        per_version = text.groupBy("file_name", key, *[c for c in fields if c != key]).agg(
            F.count(F.lit(1)).alias("n")
        )
        agg = per_version.groupBy("file_name", key).agg(
            F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("versions")
        )
        agg = agg.where(F.col("occurrences") >= 2).select(
            "file_name", F.col(key).alias("key_value"), "occurrences", "versions"
        )
        out = agg if out is None else out.unionByName(agg)
    return out


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Byte-exact repeats of non-blank lines within each file."""
    lines = L.data_lines(all_lines(spark, tables))
    agg = lines.groupBy("file_name", "line").agg(
        F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no")
    )
    return agg.where(F.col("copies") >= 2)


def _every_file(counts: DataFrame, lines: DataFrame, columns: list[str]) -> DataFrame:
    """``counts`` per file and column, with zeros for files that hold blank lines only."""
    names = F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name")
    files = lines.select("file_name").distinct().select("file_name", names)
    zero = [c for c, kind in counts.dtypes if kind == "bigint"]
    return files.join(counts, ["file_name", "column_name"], "left").fillna(0, zero).select(counts.columns)


def date_field_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Per file and date column: empty, valid, invalid and far-future date texts."""
    out = None
    for feed in ("member", "member_coverage"):
        fields = layout(feed)
        text = L.parse_text(C.lines(spark, tables, feed), feed)
        pairs = [(f.name, F.col(f.name)) for f in fields if f.kind == "date"]
        long = text.select("file_name", F.explode(_stack(pairs, "column_name", "v")).alias("e")).select(
            "file_name", "e.column_name", F.col("e.v").alias("v")
        )
        d = D.strict_date(F.col("v"))
        agg = long.groupBy("file_name", "column_name").agg(
            F.count_if(F.col("v").isNull()).alias("empty"),
            F.count_if(d.isNotNull()).alias("valid"),
            F.count_if(F.col("v").isNotNull() & d.isNull()).alias("invalid"),
            F.count_if(d > F.lit("2100-12-31").cast("date")).alias("far_future"),
        )
        agg = _every_file(agg, C.lines(spark, tables, feed), [n for n, _ in pairs])
        out = agg if out is None else out.unionByName(agg)
    return out


def column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Nulls, distinct values and text lengths of every column of each latest file."""
    out = None
    for feed in C.FEEDS:
        fields = layout(feed)
        text = L.parse_text(C.lines_of_latest(spark, tables, feed), feed)
        pairs = [(f.name, F.col(f.name)) for f in fields]
        long = text.select(F.explode(_stack(pairs, "column_name", "v")).alias("e")).select(
            "e.column_name", F.col("e.v").alias("v")
        )
        agg = long.groupBy("column_name").agg(
            F.count("v").alias("non_null"),
            F.count_if(F.col("v").isNull()).alias("nulls"),
            F.count_distinct("v").alias("distinct_values"),
            F.min(F.char_length("v")).cast("int").alias("min_length"),
            F.max(F.char_length("v")).cast("int").alias("max_length"),
        )
        agg = agg.select(F.lit(feed).alias("feed"), "column_name", "non_null", "nulls",
                         "distinct_values", "min_length", "max_length")
        out = agg if out is None else out.unionByName(agg)
    return out


def _rows_per_file(spark: SparkSession, tables: str) -> DataFrame:
    return all_lines(spark, tables).groupBy("feed", "file_name").agg(
        F.count_if(~D.is_blank("line")).alias("data_rows")
    ).withColumn("snapshot_date", L.snapshot_date("file_name"))


def snapshot_volume_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Data rows per snapshot file and the change from the feed's previous snapshot.

    The previous snapshot is of an earlier day; of several files of that day,
    the greatest name counts.  There is no change from a snapshot without rows.
    """
    dated = F.col("snapshot_date").isNotNull()
    w = Window.partitionBy("feed").orderBy(F.unix_date("snapshot_date")).rangeBetween(Window.unboundedPreceding, -1)
    earlier = F.max_by("data_rows", F.when(dated, F.struct("snapshot_date", "file_name"))).over(w)
    prev = _rows_per_file(spark, tables).withColumn("prev_rows", F.when(dated, earlier))
    change = F.lit(100.0) * (F.col("data_rows") - F.col("prev_rows")) / F.nullif("prev_rows", F.lit(0))
    return prev.select("feed", "file_name", "snapshot_date", "data_rows", "prev_rows",
                       change.cast("double").alias("change_pct"))


def snapshot_volume_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Per feed, a least-squares line through (day, data rows) extended one day."""
    per_file = _rows_per_file(spark, tables).where(F.col("snapshot_date").isNotNull())
    first = per_file.groupBy("feed").agg(
        F.min("snapshot_date").alias("first_date"), F.max("snapshot_date").alias("last_date")
    )
    pts = per_file.join(first, "feed").withColumn(
        "day", F.datediff("snapshot_date", "first_date").cast("double")
    )
    y = F.col("data_rows").cast("double")
    fit = pts.groupBy("feed", "first_date", "last_date").agg(
        F.regr_slope(y, F.col("day")).alias("b"),
        F.regr_intercept(y, F.col("day")).alias("a"),
        F.count(F.lit(1)).alias("n"),
    )
    nxt = F.date_add("last_date", 1)
    return fit.where(F.col("n") >= 2).select(
        "feed",
        nxt.alias("next_snapshot_date"),
        (F.col("a") + F.col("b") * F.datediff(nxt, "first_date")).cast("double").alias("predicted_rows"),
        F.col("b").cast("double").alias("rows_per_day"),
    )


def name_unicode_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Family names written in several Unicode forms that are equal in NFC."""
    text = L.parse_text(C.lines(spark, tables, "member"), "member")
    per_raw = text.where(F.col("family_name").isNotNull()).groupBy("family_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    norm = per_raw.withColumn("normalized", nfc("family_name"))
    agg = norm.groupBy("normalized").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("n").alias("row_total")
    )
    return agg.where(F.col("variants") >= 2)


def required_field_nulls(spark: SparkSession, tables: str) -> DataFrame:
    """Per file and declared non-null column: null rows and their share.

    A date column also counts an invalid date as null.
    """
    out = None
    for feed in C.FEEDS:
        fields = layout(feed)
        text = L.parse_text(C.lines(spark, tables, feed), feed)
        pairs = [
            (f.name, D.typed(F.col(f.name), f.kind).isNull() if f.kind == "date" else F.col(f.name).isNull())
            for f in fields
            if not f.nullable
        ]
        counts = text.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("_rows"), *[F.count_if(flag).alias(n) for n, flag in pairs]
        )
        stacked = _stack([(n, F.col(n)) for n, _ in pairs], "column_name", "nulls")
        long = counts.select("file_name", "_rows", F.explode(stacked).alias("e")).select(
            "file_name", "e.column_name", F.col("e.nulls").alias("nulls"),
            (F.col("e.nulls") / F.col("_rows")).cast("double").alias("share"),
        )
        long = _every_file(long.drop("_rows"), C.lines(spark, tables, feed), [n for n, _ in pairs])
        out = long if out is None else out.unionByName(long)
    return out


def sample_lines_per_file(spark: SparkSession, tables: str, fraction: float = 0.01,
                          seed: int = 42) -> DataFrame:
    """Independent Bernoulli sample of data lines, repeatable for a seed.

    Each line's draw is a hash of (seed, file, line number) mapped to [0, 1),
    so the sample does not depend on partitioning or task order.
    """
    lines = L.data_lines(all_lines(spark, tables))
    u = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "file_name", "line_no"), 11) / F.lit(float(1 << 53))
    return lines.where(u < F.lit(fraction)).select("file_name", "line_no", "line")


def feed_layout_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per field count in every feed file, the file's dominant count, and whether it moved.

    Positional feeds break silently when a sender adds or drops a column:
    every value shifts one place.  The dominant field count of a file (most
    lines; the smaller count on a tie) is compared with that of the feed's
    previous file, and each file's counts are listed next to the declared
    layout width.  One aggregate per (file, count), then a window over one
    row per file.
    """
    per_count = None
    for feed in C.FEEDS:
        split = L.split(C.lines(spark, tables, feed)).select(F.lit(feed).alias("feed"), "file_name", L.N_FIELDS)
        agg = split.groupBy("feed", "file_name", L.N_FIELDS).agg(F.count(F.lit(1)).alias("lines")).withColumn(
            "expected_fields", F.lit(len(layout(feed))))
        per_count = agg if per_count is None else per_count.unionByName(agg)
    rank = F.struct(F.col("lines"), (-F.col(L.N_FIELDS)).alias("fewer"))
    per_file = per_count.groupBy("feed", "file_name").agg(F.max_by(L.N_FIELDS, rank).alias("dominant_fields"))
    w = Window.partitionBy("feed").orderBy("file_name")
    per_file = per_file.withColumn(
        "dominant_changed", F.col("dominant_fields") != F.lag("dominant_fields").over(w))
    return per_count.join(per_file, ["feed", "file_name"]).select(
        "feed", "file_name", F.col(L.N_FIELDS).cast("int").alias("n_fields"), "lines",
        F.col("expected_fields").cast("int").alias("expected_fields"),
        F.col("dominant_fields").cast("int").alias("dominant_fields"), "dominant_changed",
    )



def snapshot_value_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Per column, how far its values shifted between consecutive files of a feed.

    ``drift`` is half the summed difference between the values' shares of the
    lines: 0 for equal shares, 1 when no value occurs in both files.
    ``unseen_rows`` counts lines whose value the earlier file doesn't have.
    Values travel as 128-bit hashes, so long notes cost no more than codes.
    """
    out = None
    for feed in C.FEEDS:
        text = L.parse_text(C.lines(spark, tables, feed), feed)
        sizes = sorted((r["file_name"], r["count"]) for r in L.data_lines(C.lines(spark, tables, feed)).groupBy("file_name").count().collect())
        files = spark.createDataFrame([(i, n, size, *(sizes[i - 1] if i else (None, None))) for i, (n, size) in enumerate(sizes)],
                                      "idx int, to_file string, lines long, from_file string, lines_before long")
        # File and column are one number, so that a counted value takes three of them and no texts.
        columns = [f.name for f in layout(feed)]
        width = len(columns)
        values = F.explode(F.array(*[F.struct((F.col("idx") * width + i).alias("place"), F.xxhash64(name).alias("a"),
                                              F.xxhash64(F.lit(feed), name).alias("b")) for i, name in enumerate(columns)]))
        counted = (text.join(F.broadcast(files.select("idx", F.col("to_file").alias("file_name"))), "file_name")
                   .select(values.alias("v")).select("v.*").groupBy("place", "a", "b").count())
        # A value's count goes to the pair in which its file is the later one, and to the next pair as the earlier one.
        none = F.lit(0).cast("long")
        sides = F.explode(F.array(*[F.struct(place.alias("place"), n.alias("n"), before.alias("before")) for place, n, before in (
            (F.col("place"), F.col("count"), none), (F.col("place") + width, none, F.col("count")))]))
        pairs = (counted.select("a", "b", sides.alias("s")).groupBy("s.place", "a", "b")
                 .agg(F.sum("s.n").alias("n"), F.sum("s.before").alias("before"))
                 .withColumn("idx", F.floor(F.col("place") / width))
                 .join(F.broadcast(files.where("from_file IS NOT NULL")), "idx"))
        apart = F.abs(F.col("n") / F.col("lines") - F.col("before") / F.col("lines_before"))
        column = F.array(*[F.lit(name) for name in columns])[F.pmod("place", F.lit(width))]
        drift = pairs.groupBy("from_file", "to_file", column.alias("column_name")).agg(
            (F.sum(apart) / 2).alias("drift"), F.sum(F.when(F.col("before") == 0, F.col("n")).otherwise(0)).alias("unseen_rows"))
        out = drift if out is None else out.unionByName(drift)
    return out
