"""Landing-area manifest: which files belong to which feed, and which one to load.

The listing is a DataFrame with one row per file (``directory``,
``file_name``, ``size_bytes``, ``modified_at``), read from a directory with
:func:`snapload.sources.landing.list_directory` or taken from a listing
table.  Feed patterns are few and known on the driver, so matching is a
projection with one literal regex per feed, not a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapload.feeds import FeedSpec

INBOUND = "inbound"


def full_match(pattern: str) -> str:
    """A regex that must match a whole name, as ``String.matches`` does."""
    return f"^(?:{pattern})$"


def pattern_error(spark, pattern: str) -> str | None:
    """Why a feed's file pattern is not a valid regular expression, or None."""
    try:
        spark.sparkContext._jvm.java.util.regex.Pattern.compile(full_match(pattern))
    except Exception as exc:
        return f"invalid file pattern {pattern!r}: {str(exc).strip()}"
    return None


def matching_feeds(specs: list[FeedSpec], file_name: Column) -> Column:
    """Array of the feeds whose pattern matches the whole base name."""
    hits = [F.when(file_name.rlike(full_match(s.file_pattern)), F.lit(s.feed)) for s in specs]
    if not hits:
        return F.array().cast("array<string>")
    return F.filter(F.array(*hits), lambda x: x.isNotNull())


def file_manifest(specs: list[FeedSpec], listing: DataFrame, directory: str = INBOUND) -> DataFrame:
    """Files of each feed: exact directory (no recursion), full regex match, ``.gz``.

    Matching is case-sensitive.  Zero-byte files are kept.  A file matching
    several feeds' patterns is listed once per feed.
    """
    cand = listing.where((F.col("directory") == directory) & F.col("file_name").endswith(".gz"))
    return cand.select(
        F.explode(matching_feeds(specs, F.col("file_name"))).alias("feed"),
        "file_name",
        "size_bytes",
        "modified_at",
    )


def specs_frame(spark, specs: list[FeedSpec]) -> DataFrame:
    return spark.createDataFrame(
        [(s.feed, s.view_name, s.table_a, s.table_b) for s in specs],
        "feed string, view_name string, table_a string, table_b string",
    )


def latest_file(spark, specs: list[FeedSpec], manifest: DataFrame) -> DataFrame:
    """One row per feed: its greatest matching file name, or nulls.

    Binary string order decides, whatever the modification time or size; a
    pre-aggregation per feed keeps the join to the settings tiny.
    """
    best = manifest.groupBy("feed").agg(
        F.max_by(F.struct("file_name", "size_bytes", "modified_at"), F.col("file_name")).alias("f")
    )
    return (
        specs_frame(spark, specs)
        .select("feed")
        .join(best, "feed", "left")
        .select("feed", "f.file_name", "f.size_bytes", "f.modified_at")
    )


def size_gb(size_bytes: Column) -> Column:
    """Whole KiB of the size, expressed in GiB, as a double."""
    return F.floor(size_bytes / F.lit(1024)).cast("double") / F.lit(1024.0) / F.lit(1024.0)


def size_label(size_bytes: Column) -> Column:
    """The history's size text: shortest round-trip double text plus ``' G'``.

    Spark renders doubles like Java: plain between 1e-3 and 1e7 with at
    least one fractional digit, scientific (``9.765625E-4``) outside.
    """
    return F.concat(size_gb(size_bytes).cast("string"), F.lit(" G"))


def file_size_gb(manifest: DataFrame) -> DataFrame:
    return manifest.select(
        "feed",
        "file_name",
        "size_bytes",
        size_gb(F.col("size_bytes")).alias("size_gb"),
        size_label(F.col("size_bytes")).alias("size_label"),
    )


def snapshot_date_after_prefix(file_name: Column) -> Column:
    """First eight digits after the feed prefix (``member.20261205.gz``)."""
    return F.try_to_date(F.regexp_extract(file_name, r"^[^.]*\.([0-9]{8})", 1), "yyyyMMdd")


def late_file_arrivals(manifest: DataFrame) -> DataFrame:
    """Files that landed after a file of a later snapshot date of the same feed.

    For each file, the later-dated file of the same feed with the smallest
    ``modified_at`` (then smallest name) is found with a window over the
    feed's files in descending date order, so no pairs are built.  The file
    is late when that earliest later-dated arrival precedes it.
    """
    from pyspark.sql import Window as W

    m = manifest.withColumn(
        "snapshot_date", snapshot_date_after_prefix(F.col("file_name"))
    ).where(F.col("snapshot_date").isNotNull())
    # Minimum (modified_at, file_name) over files with a strictly later date:
    # rank by date, then take a running minimum over the dates above.
    per_date = m.groupBy("feed", "snapshot_date").agg(
        F.min(F.struct("modified_at", "file_name")).alias("first_arrival")
    )
    w = W.partitionBy("feed").orderBy(F.col("snapshot_date").desc()).rowsBetween(
        W.unboundedPreceding, -1
    )
    later = per_date.withColumn("later_first", F.min("first_arrival").over(w)).select(
        "feed", "snapshot_date", "later_first"
    )
    return (
        m.join(later, ["feed", "snapshot_date"])
        .where(F.col("later_first.modified_at") < F.col("modified_at"))
        .select(
            "feed",
            "file_name",
            "modified_at",
            F.col("later_first.file_name").alias("overtaken_by"),
        )
    )
