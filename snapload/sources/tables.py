"""Read the project's Parquet tables from a folder (one ``<name>.parquet`` each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_TABLES = {
    "member": "member_lines",
    "member_alt_id": "alt_id_lines",
    "member_coverage": "coverage_lines",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def feed_lines(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Line table of a feed, with the feed name as a column."""
    from pyspark.sql import functions as F

    return read_table(spark, folder, LINE_TABLES[feed]).withColumn("feed", F.lit(feed))


def all_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The three line tables stacked, each row tagged with its feed."""
    out = None
    for feed in LINE_TABLES:
        df = feed_lines(spark, folder, feed).select("feed", "file_name", "line_no", "line")
        out = df if out is None else out.unionByName(df)
    return out
