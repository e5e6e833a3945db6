"""Shared building blocks of the table jobs.

Every job takes the folder of the project's tables and returns a lazy
DataFrame.  These helpers pick a feed's lines, the newest file of a feed,
the rows a load would keep, and the newest row per natural key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapload.feeds import read_specs
from snapload.operators import manifest as M
from snapload.sources import lines as L
from snapload.sources.tables import feed_lines, read_table

# Columns whose null drops a row during a load, when no settings table is read.
DEFAULT_REQUIRED = {"member": ("given_name",), "member_alt_id": (), "member_coverage": ()}

FEEDS = ("member", "member_alt_id", "member_coverage")


def lines(spark: SparkSession, tables: str, feed: str) -> DataFrame:
    return feed_lines(spark, tables, feed).select("file_name", "line_no", "line")


def newest_file_lines(df: DataFrame) -> DataFrame:
    """Lines of the greatest file name present.

    The name is found first (an aggregate over the file-name column alone)
    and then applied as a literal filter, which reaches the Parquet scan, so
    only that file's row groups are read rather than every snapshot's.
    """
    newest = df.agg(F.max("file_name")).first()[0]
    return df.where(F.col("file_name") == F.lit(newest)) if newest is not None else df.limit(0)


def latest_lines(spark: SparkSession, tables: str, feed: str) -> DataFrame:
    """Lines of the feed's newest snapshot file in its line table."""
    return newest_file_lines(lines(spark, tables, feed))


def manifest(spark: SparkSession, tables: str) -> DataFrame:
    specs = read_specs(read_table(spark, tables, "feed_specs"))
    return M.file_manifest(specs, read_table(spark, tables, "landing_files"))


def latest_files(spark: SparkSession, tables: str) -> DataFrame:
    """Per feed, the file a load would pick from the landing listing."""
    specs = read_specs(read_table(spark, tables, "feed_specs"))
    man = M.file_manifest(specs, read_table(spark, tables, "landing_files"))
    return M.latest_file(spark, specs, man)


def lines_of_latest(spark: SparkSession, tables: str, feed: str) -> DataFrame:
    """The feed's lines restricted to the file the landing listing makes latest.

    The choice is one name from the (small) listing, applied as a literal
    filter so the line-table scan reads that file's row groups only.
    """
    chosen = [r[0] for r in latest_files(spark, tables).where(
        (F.col("feed") == feed) & F.col("file_name").isNotNull()).select("file_name").collect()]
    return lines(spark, tables, feed).where(F.col("file_name").isin(chosen))


def loaded_members(member_lines: DataFrame) -> DataFrame:
    """Typed member rows a load keeps (given name present), with positions."""
    return L.parse_typed(member_lines, "member").where(F.col("given_name").isNotNull())


def last_row_per_key(df: DataFrame, key: str, group: tuple[str, ...] = ("file_name",),
                     order: str = "line_no") -> DataFrame:
    """Per group and non-null key, the row with the greatest ``order`` value.

    An aggregate (``max_by``) rather than a window: partial aggregation
    collapses a hot key before the shuffle.
    """
    cols = [c for c in df.columns if c not in (key, *group)]
    agg = (
        df.where(F.col(key).isNotNull())
        .groupBy(*group, key)
        .agg(F.max_by(F.struct(*cols), F.col(order)).alias("_r"))
    )
    return agg.select(*group, key, *[F.col(f"_r.{c}").alias(c) for c in cols])
