"""Ingest feed files continuously as they land, each matching file exactly once.

Arrivals come as a stream of landing notices (directory, name, size,
modification time), oldest first, such as a storage event feed or a
listing job appends.  Each micro-batch:

1. keeps files whose whole base name matches a feed pattern and ends in .gz,
   and adds those that earlier notices announced too early;
2. reads their rows as the load jobs do (member rows without a given name
   are dropped) and writes them, with ``file_name``, into the feed's ingest
   table under a folder named by the batch id;
3. writes one log row per file with its row count (zero for an empty file, null
   for one that isn't there yet and waits for the next batch or notice).

The log tells which files earlier batches have loaded, and the checkpoint which
notices were processed.  Both writes overwrite their own batch folder, so a batch
replayed after a stop or a lost executor replaces its earlier partial output
instead of duplicating it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from snapload.feeds import FeedSpec, check_date_format
from snapload.fs import exists
from snapload.operators.manifest import full_match
from snapload.plans.load import not_null_filter
from snapload.sources import csv_files

LOG_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("rows_ingested", T.LongType()),
    ]
)

def _match(specs: list[FeedSpec], name: str) -> list[FeedSpec]:
    import re

    if not name.endswith(".gz"):
        return []
    return [s for s in specs if re.fullmatch(full_match(s.file_pattern), name)]


LISTING_SCHEMA = T.StructType(
    [
        T.StructField("directory", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)


def ingest_batch(spark: SparkSession, specs: list[FeedSpec], notices: DataFrame, batch_id: int,
                 landing_root: str, out: str, directory: str = "inbound") -> None:
    """Load the files announced in one micro-batch of arrival notices."""
    listed = {r[0] for r in notices.where(F.col("directory") == directory).select("file_name").distinct().collect()}
    before = _log(spark, out).where(F.col("batch") < batch_id).groupBy("file_name").agg(F.max("rows_ingested").alias("n"))
    earlier = before.where(F.col("n").isNull() | F.col("file_name").isin(list(listed))).collect()
    listed |= {r["file_name"] for r in earlier if r["n"] is None}
    listed -= {r["file_name"] for r in earlier if r["n"] is not None}

    def load(spec: FeedSpec) -> list[tuple]:
        mine = sorted(n for n in listed if _match([spec], n))
        if not mine:
            return []
        table = f"{out}/tables/{spec.feed}/batch={batch_id:012d}"
        # The listed size may be from the start of an upload, so every file that is there is opened.
        there = {n: p for n in mine if exists(spark, p := f"{landing_root.rstrip('/')}/{directory}/{n}")}
        counts = {}
        if there:
            rows = csv_files.read_typed(spark, list(there.values()), spec.layout,
                                        check_date_format(spec.date_format), with_file=True)
            rows = not_null_filter(rows, spec.required_columns)
            rows.write.mode("overwrite").parquet(table)
            counts = {
                r["file_name"]: r["n"]
                for r in spark.read.parquet(table).groupBy("file_name").agg(F.count(F.lit(1)).alias("n")).collect()
            }
        return [(spec.feed, name, int(counts.get(name, 0)) if name in there else None) for name in mine]

    # Feeds load side by side, as jobs of the query's own group, so that stopping the query stops them too.
    known = [s for s in specs if s.fields is not None]
    with ThreadPoolExecutor(max_workers=4) as pool:
        loads = [pool.submit(inheritable_thread_target(spark)(load), spec) for spec in known]
        log_rows = [row for done in loads for row in done.result()]
    if log_rows:
        spark.createDataFrame(log_rows, LOG_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{out}/files/batch={batch_id:012d}"
        )


def arrival_notices(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landing notices (one row per landed file) from Parquet files in ``source``."""
    reader = spark.readStream.schema(LISTING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def start_landing_ingest(spark: SparkSession, specs: list[FeedSpec], notices: DataFrame,
                         landing_root: str, state_root: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start ingesting the files that ``notices`` announce into ``state_root``.

    A notice repeated for a file already loaded is harmless.  A file announced
    before it can be read is tried again with every later batch.
    """
    state_root = state_root.rstrip("/")

    def each(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, specs, batch, batch_id, landing_root, state_root)

    writer = notices.writeStream.option("checkpointLocation", f"{state_root}/checkpoint").foreachBatch(each)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingested_files(spark: SparkSession, state_root: str) -> DataFrame:
    """One row per ingested file with the rows it contributed."""
    loaded = _log(spark, state_root.rstrip("/")).where(F.col("rows_ingested").isNotNull())
    return loaded.groupBy("feed", "file_name").agg(F.max("rows_ingested").alias("rows_ingested"))


def _log(spark: SparkSession, out: str) -> DataFrame:
    """The log rows of all batches, with the number of their ``batch``."""
    schema = T.StructType([*LOG_SCHEMA.fields, T.StructField("batch", T.LongType())])
    path = f"{out}/files"
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def ingest_table(spark: SparkSession, state_root: str, feed: str) -> DataFrame:
    return spark.read.parquet(f"{state_root.rstrip('/')}/tables/{feed}")
