"""Jobs over the load history: folding, outcomes, durations and audits.

All of them start from the append-only event table and the history fold of
:mod:`snapload.operators.history`.  History grows with the number of load
attempts, not with feed size; still, nothing here gathers it in one task
except per-pair windows and percentiles, whose groups are one A/B pair each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapload.operators import history as H
from snapload.plans import common as C
from snapload.sources.tables import read_table


def events(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "load_events").select(*H.EVENT_SCHEMA.fieldNames())


def history(spark: SparkSession, tables: str) -> DataFrame:
    return H.fold(events(spark, tables))


def load_history(spark: SparkSession, tables: str) -> DataFrame:
    """One row per load attempt with its latest outcome, numbered by start."""
    return H.load_history(events(spark, tables))


def load_outcomes_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Attempts, successes, failures and unfinished loads per UTC day and table."""
    h = history(spark, tables)
    return h.groupBy(
        H.utc_day(F.col("load_start")).alias("load_date"), F.upper("table_name").alias("target_table")
    ).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("success") == "Y").alias("succeeded"),
        F.count_if(F.col("success") == "N").alias("failed"),
        F.count_if(F.col("success").isNull()).alias("unfinished"),
    )


def _durations(h: DataFrame) -> DataFrame:
    return H.successes(h).withColumn(
        "duration_ms", H.millis_between(F.col("load_finish"), F.col("load_start"))
    ).withColumn("pair", H.table_pair(F.col("table_name")))


def load_duration_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Write-duration distribution per A/B pair over successful loads.

    Percentiles are nearest-rank: the smallest duration with at least that
    share of durations at or below it.
    """
    d = _durations(history(spark, tables))
    # Nearest rank from counts per distinct duration: the running count over
    # distinct values reaches q * n first at the percentile (exact integers).
    per_value = (
        d.where(F.col("duration_ms").isNotNull())
        .groupBy("pair", "duration_ms")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    w = Window.partitionBy("pair").orderBy("duration_ms").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_value.withColumn("cum", F.sum("c").over(w)).withColumn(
        "n", F.sum("c").over(Window.partitionBy("pair"))
    )
    ranks = cum.groupBy("pair").agg(
        F.min(F.when(F.col("cum") * 100 >= F.col("n") * 50, F.col("duration_ms"))).alias("p50_ms"),
        F.min(F.when(F.col("cum") * 100 >= F.col("n") * 95, F.col("duration_ms"))).alias("p95_ms"),
    )
    # A success without a finish time has no duration: it counts as a load only.
    stats = d.groupBy("pair").agg(
        F.count(F.lit(1)).alias("loads"),
        F.min("duration_ms").alias("min_ms"),
        F.max("duration_ms").alias("max_ms"),
        F.avg("duration_ms").cast("double").alias("avg_ms"),
    )
    return stats.join(ranks, "pair", "left").select("pair", "loads", "min_ms", "max_ms", "avg_ms", "p50_ms", "p95_ms")


def stuck_loads(spark: SparkSession, tables: str, hours: float = 6.0) -> DataFrame:
    """Unfinished loads older than ``hours`` at the latest recorded event."""
    ev = events(spark, tables)
    # One scalar: the time of the latest recorded event.
    as_of = ev.agg(F.max("recorded_at")).first()[0]
    h = H.fold(ev).where(F.col("success").isNull())
    open_hours = (F.unix_micros(F.lit(as_of)) - F.unix_micros(F.col("load_start"))) / F.lit(3.6e9)
    return h.where(open_hours > F.lit(hours)).select(
        "table_name", "load_start", "file_name", open_hours.cast("double").alias("hours_open")
    )


def orphan_finishes(spark: SparkSession, tables: str) -> DataFrame:
    """Finish events that match no start event (history updates ignore them)."""
    ev = H.distinct_events(events(spark, tables))
    fin = ev.where(F.col("event_kind") == "finish").alias("f")
    starts = ev.where(F.col("event_kind") == "start").select(*H.KEY).distinct().alias("s")
    return fin.join(starts, H.key_match(fin, starts), "left_anti").select(
        "event_id", "table_name", "load_start", "load_finish", "file_name", "success"
    )


def history_close(spark: SparkSession, tables: str) -> DataFrame:
    """Per distinct finish event, how many distinct start events it closes."""
    ev = H.distinct_events(events(spark, tables))
    fin = ev.where(F.col("event_kind") == "finish").alias("f")
    starts = (
        ev.where(F.col("event_kind") == "start")
        .groupBy(*H.KEY)
        .agg(F.count_distinct("event_id").alias("closes"))
        .alias("s")
    )
    return fin.join(starts, H.key_match(fin, starts), "left").select(
        F.col("f.event_id").alias("event_id"),
        F.col("f.table_name").alias("table_name"),
        F.col("f.load_start").alias("load_start"),
        F.col("f.file_name").alias("file_name"),
        F.col("f.success").alias("success"),
        F.col("f.status_message").alias("status_message"),
        F.coalesce(F.col("s.closes"), F.lit(0)).cast("bigint").alias("closes"),
    )


def ab_alternation_check(spark: SparkSession, tables: str) -> DataFrame:
    """Successful loads into the same table as the pair's previous success."""
    s = H.successes(history(spark, tables)).withColumn("target_table", F.upper("table_name"))
    s = s.withColumn("pair", H.table_pair(F.col("table_name")))
    w = Window.partitionBy("pair").orderBy("load_start", "load_finish")
    prev = s.withColumn("prev_target", F.lag("target_table").over(w)).withColumn(
        "previous_load_start", F.lag("load_start").over(w)
    )
    return prev.where(F.col("target_table") == F.col("prev_target")).select(
        "pair", "load_start", "target_table", "file_name", "previous_load_start"
    )


def _first_success(h: DataFrame) -> DataFrame:
    return H.successes(h).groupBy("file_name").agg(F.min("load_start").alias("first_success_start"))


def file_arrival_to_load_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Seconds from a matched file landing to its first successful load."""
    man = C.manifest(spark, tables)
    first = _first_success(history(spark, tables))
    j = man.join(first, "file_name", "left")
    lag = (F.unix_micros("first_success_start") - F.unix_micros("modified_at")) / F.lit(1e6)
    return j.select("feed", "file_name", "modified_at", "first_success_start",
                    lag.cast("double").alias("lag_seconds"))


def unloaded_files(spark: SparkSession, tables: str) -> DataFrame:
    """Matched landing files that history never records as loaded successfully."""
    man = C.manifest(spark, tables)
    ok = H.successes(history(spark, tables)).select("file_name")
    return man.join(ok, "file_name", "left_anti").select("feed", "file_name", "size_bytes")


def repeated_file_loads(spark: SparkSession, tables: str) -> DataFrame:
    """Files loaded successfully more than once, with the tables they went to."""
    s = H.successes(history(spark, tables)).where(F.col("file_name").isNotNull())
    agg = s.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("successes"),
        F.sort_array(F.collect_set(F.upper("table_name"))).alias("target_tables"),
    )
    return agg.where(F.col("successes") >= 2)


def latest_success_per_table(spark: SparkSession, tables: str) -> DataFrame:
    """Each target table's most recent successful load and its file."""
    s = H.successes(history(spark, tables)).withColumn("target_table", F.upper("table_name"))
    agg = s.groupBy("target_table").agg(
        F.max_by(
            F.struct("load_start", "load_finish", "file_name"),
            F.struct("load_start", "load_finish", "file_name"),
        ).alias("r")
    )
    return agg.select("target_table", "r.load_start", "r.load_finish", "r.file_name")


def load_duration(spark: SparkSession, tables: str) -> DataFrame:
    """Milliseconds from run start to finish of each successful load with a run start."""
    s = H.successes(history(spark, tables)).where(F.col("run_start").isNotNull())
    return s.select(
        "table_name", "load_start", "file_name",
        H.millis_between(F.col("load_finish"), F.col("run_start")).alias("duration_ms"),
    )


def load_duration_model(spark: SparkSession, tables: str, min_rows: int = 3) -> DataFrame:
    """Per A/B pair, least-squares line of write duration against file size (GiB)."""
    d = _durations(history(spark, tables))
    size = F.regexp_extract("file_size", r"^([0-9]+(?:\.[0-9]+)?(?:E-?[0-9]+)?) G$", 1)
    d = d.withColumn("size_gib", F.when(size != "", size.try_cast("double"))).where(
        F.col("size_gib").isNotNull()
    )
    y, x = F.col("duration_ms").cast("double"), F.col("size_gib")
    agg = d.groupBy("pair").agg(
        F.regr_intercept(y, x).alias("intercept_ms"),
        F.regr_slope(y, x).alias("ms_per_gib"),
        F.regr_r2(y, x).alias("r2"),
        F.count(F.lit(1)).alias("n"),
        F.min(x).alias("_lo"),
        F.max(x).alias("_hi"),
    )
    return agg.where((F.col("n") >= min_rows) & (F.col("_lo") < F.col("_hi"))).select(
        "pair", "intercept_ms", "ms_per_gib", "r2", "n"
    )
