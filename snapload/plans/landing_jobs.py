"""Landing-area and catalog jobs over the listing and settings tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapload.feeds import read_specs
from snapload.operators import manifest as M
from snapload.operators.targets import live_table, standby_table
from snapload.plans import common as C
from snapload.sources.tables import read_table


def file_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Per feed, inbound files whose whole name matches its pattern and ends in .gz."""
    return C.manifest(spark, tables)


def latest_file(spark: SparkSession, tables: str) -> DataFrame:
    """Per feed, the greatest matching file name (or nulls)."""
    return C.latest_files(spark, tables)


def file_size_gb(spark: SparkSession, tables: str) -> DataFrame:
    """Size of each matched file in GiB and as the history's size label."""
    return M.file_size_gb(C.manifest(spark, tables))


def late_file_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Files that landed after a later-dated file of the same feed."""
    return M.late_file_arrivals(C.manifest(spark, tables))


def _specs_frame(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "feed_specs").select("feed", "view_name", "table_a", "table_b")


def live_tables(spark: SparkSession, tables: str) -> DataFrame:
    """The table behind each feed's serving view, with a status."""
    live = live_table(_specs_frame(spark, tables), read_table(spark, tables, "dependency_catalog"))
    return live.select("feed", "view_name", "live_table", "status")


def standby_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Which table of each A/B pair the next snapshot goes to."""
    live = live_table(_specs_frame(spark, tables), read_table(spark, tables, "dependency_catalog"))
    return standby_table(live)


def view_dependency_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Every view in the catalog: how many tables it reads and whether that is usable."""
    deps = read_table(spark, tables, "dependency_catalog")
    is_table = F.col("referenced_type") == "TABLE"
    agg = deps.groupBy("name", "owner").agg(
        F.count_distinct(F.when(is_table, F.upper("referenced_name"))).alias("table_refs"),
        F.count_if(~is_table).alias("other_refs"),
    )
    status = (
        F.when(F.col("table_refs") == 1, "ok").when(F.col("table_refs") == 0, "none").otherwise("multiple")
    )
    return agg.select("name", "owner", "table_refs", "other_refs", status.alias("status"))


def history_open(spark: SparkSession, tables: str, events_root: str | None = None) -> DataFrame:
    """Append a 'Load Started' event per feed whose latest file and standby exist.

    Events go to an event store under ``events_root`` (a new run folder by
    default); the appended events are returned as read back.
    """
    from snapload.fs import run_folder
    from snapload.operators import history as H

    specs = read_specs(read_table(spark, tables, "feed_specs"))
    man = M.file_manifest(specs, read_table(spark, tables, "landing_files"))
    latest = M.latest_file(spark, specs, man).withColumn("file_size", M.size_label(F.col("size_bytes")))
    standby = standby_tables(spark, tables)
    todo = (
        latest.join(standby, "feed")
        .where(F.col("file_name").isNotNull() & F.col("standby_table").isNotNull())
        .select("feed", "file_name", "file_size", "standby_table")
        .collect()
    )
    store = H.EventStore(spark, events_root or run_folder(spark, "events"))
    run_start = H.now_millis()
    for r in todo:
        store.append(event_kind="start", table_name=r["standby_table"], run_start=run_start,
                     load_start=H.now_millis(), status_message=H.STARTED,
                     file_name=r["file_name"], file_size=r["file_size"])
    return store.events().where(F.col("event_kind") == "start").select(*H.HISTORY_COLUMNS)
