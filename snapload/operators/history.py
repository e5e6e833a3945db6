"""Load history kept as append-only events and folded into one row per attempt.

Parquet tables have no ``UPDATE``, so a load appends a *start* event before
its write and a *finish* event after it.  The history table is a fold over
the events: each start joined to its latest finish on (table name, load
start, file name), with a null file name equal to null.  Folding is a
pre-aggregation of finishes per key followed by one equi-join, so it scales
with the number of events and never gathers them in one task.
"""

from __future__ import annotations

import random
import time
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapload.fs import exists

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_kind", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("run_start", T.TimestampType()),
        T.StructField("load_start", T.TimestampType()),
        T.StructField("load_finish", T.TimestampType()),
        T.StructField("status_message", T.StringType()),
        T.StructField("success", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_size", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

# What a finish event also keeps of a load that could observe it.
COUNTS = ["rows_read", "rows_loaded"]
STORED_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField(c, T.LongType()) for c in COUNTS])

STARTED = "Load Started"
COMPLETED = "Load Completed successfully"
FAILED = "Load Failed"

KEY = ["table_name", "load_start", "file_name"]

HISTORY_COLUMNS = [
    "table_name",
    "run_start",
    "load_start",
    "load_finish",
    "status_message",
    "success",
    "file_name",
    "file_size",
]


def distinct_events(events: DataFrame) -> DataFrame:
    """Repeated deliveries share an ``event_id``; keep one of each."""
    return events.dropDuplicates(["event_id"])


def key_match(left: DataFrame, right: DataFrame) -> Column:
    """Start/finish key equality; ``file_name`` compares null-safely."""
    return (
        (left["table_name"] == right["table_name"])
        & (left["load_start"] == right["load_start"])
        & left["file_name"].eqNullSafe(right["file_name"])
    )


def latest_finishes(finishes: DataFrame) -> DataFrame:
    """The winning finish per key: greatest ``load_finish``, then ``recorded_at``."""
    return finishes.groupBy(*KEY).agg(
        F.max_by(
            F.struct("load_finish", "status_message", "success"),
            F.struct("load_finish", "recorded_at"),
        ).alias("fin")
    )


def fold(events: DataFrame) -> DataFrame:
    """History rows (without the numbering) from raw events."""
    ev = distinct_events(events)
    starts = ev.where(F.col("event_kind") == "start").select(
        "table_name", "run_start", "load_start", "file_name", "file_size"
    )
    fin = latest_finishes(ev.where(F.col("event_kind") == "finish")).alias("f")
    s = starts.alias("s")
    joined = s.join(fin, key_match(s, fin), "left")
    return joined.select(
        F.col("s.table_name").alias("table_name"),
        F.col("s.run_start").alias("run_start"),
        F.col("s.load_start").alias("load_start"),
        F.col("f.fin.load_finish").alias("load_finish"),
        F.coalesce(F.col("f.fin.status_message"), F.lit(STARTED)).alias("status_message"),
        F.col("f.fin.success").alias("success"),
        F.col("s.file_name").alias("file_name"),
        F.col("s.file_size").alias("file_size"),
    )


def number_rows(df: DataFrame, order: list[Column], bucket: Column, name: str) -> DataFrame:
    """Number rows 1..n in ``order`` without a single-partition window.

    ``bucket`` must be monotone in the order (for history, the UTC day of the
    first order column).  Rows are numbered within their bucket in parallel;
    each bucket's offset is the running total of the buckets before it, a
    window over one row per bucket.
    """
    local = df.withColumn("_bucket", bucket).withColumn(
        "_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    )
    sizes = local.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    return (
        local.join(offsets, "_bucket")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_bucket", "_local", "_offset")
    )


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def load_history(events: DataFrame) -> DataFrame:
    """The history table: one row per start event with its latest outcome."""
    folded = fold(events)
    numbered = number_rows(
        folded,
        [F.col("load_start"), F.col("table_name"), F.col("file_name").asc_nulls_first()],
        utc_day(F.col("load_start")),
        "load_history_id",
    )
    return numbered.select("load_history_id", *HISTORY_COLUMNS)


def millis_between(later: Column, earlier: Column) -> Column:
    return F.unix_millis(later) - F.unix_millis(earlier)


def table_pair(table_name: Column) -> Column:
    """Upper-cased table name without a final ``_A`` or ``_B``."""
    return F.regexp_replace(F.upper(table_name), r"_[AB]$", "")


def successes(history: DataFrame) -> DataFrame:
    return history.where(F.col("success") == "Y")


class EventStore:
    """Append-only history events under one folder of a shared file system.

    Every event is its own small Parquet folder, so concurrent loads never
    share a commit directory and an append can never rewrite older events.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @staticmethod
    def new_event_id() -> int:
        """Increasing with wall-clock time (microseconds), random low bits."""
        return (time.time_ns() // 1000) << 8 | random.getrandbits(8)

    def append(self, **values) -> dict:
        now = datetime.now(timezone.utc)
        row = {f.name: None for f in STORED_SCHEMA.fields}
        row.update(values)
        row["event_id"] = row["event_id"] or self.new_event_id()
        row["recorded_at"] = row["recorded_at"] or now
        df = self.spark.createDataFrame([tuple(row[f.name] for f in STORED_SCHEMA.fields)], STORED_SCHEMA)
        df.coalesce(1).write.mode("errorifexists").parquet(
            f"{self.root}/event-{row['event_id']}-{uuid.uuid4().hex[:8]}"
        )
        return row

    def events(self) -> DataFrame:
        return self.stored().select(*EVENT_SCHEMA.fieldNames())

    def stored(self) -> DataFrame:
        """Events with the row counts that their loads observed (null in starts, and where none were)."""
        if not exists(self.spark, self.root):
            return self.spark.createDataFrame([], STORED_SCHEMA)
        return (
            self.spark.read.schema(STORED_SCHEMA)
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .parquet(self.root)
        )


def now_millis() -> datetime:
    """Current UTC time truncated to milliseconds, as history stores it."""
    t = datetime.now(timezone.utc)
    return t.replace(microsecond=(t.microsecond // 1000) * 1000)

