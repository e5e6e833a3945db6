"""Keep the load-history table current from a stream of load events.

Events arrive in the order they were recorded, with late and repeated
deliveries.  Repeats are dropped by ``event_id`` (streaming deduplication
state); the rest are aggregated per history key (table, load start, file;
a null file is its own key) in Structured Streaming state: whether a start
was seen, the start's run time and size label, and the winning finish
(greatest load finish, then greatest record time).  A finish that arrives
before its start therefore applies as soon as the start arrives.

Each micro-batch writes the complete history as a new version folder named
by its batch id, so a batch replayed after a restart overwrites its own
version and the checkpoint carries the state; the table is the newest
complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapload.fs import list_names
from snapload.operators import history as H


def history_state(events: DataFrame) -> DataFrame:
    """Streaming aggregate of events per history key."""
    ev = events.dropDuplicates(["event_id"])
    is_start = F.col("event_kind") == "start"
    is_finish = F.col("event_kind") == "finish"
    start = F.when(is_start, F.struct("run_start", "file_size"))
    finish = F.when(is_finish, F.struct("load_finish", "status_message", "success"))
    return ev.groupBy(*H.KEY).agg(
        F.count_if(is_start).alias("starts"),
        F.max(start).alias("start"),
        F.max_by(finish, F.when(is_finish, F.struct("load_finish", "recorded_at"))).alias("fin"),
    )


def history_rows(state: DataFrame) -> DataFrame:
    """History columns from the aggregated state (keys with a start only)."""
    return state.where(F.col("starts") > 0).select(
        "table_name",
        F.col("start.run_start").alias("run_start"),
        "load_start",
        F.col("fin.load_finish").alias("load_finish"),
        F.coalesce(F.col("fin.status_message"), F.lit(H.STARTED)).alias("status_message"),
        F.col("fin.success").alias("success"),
        "file_name",
        F.col("start.file_size").alias("file_size"),
    )


def start_history_stream(spark: SparkSession, source: str, state_root: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream from Parquet event files arriving in ``source``."""
    reader = spark.readStream.schema(H.EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    events = reader.parquet(source)
    out = f"{state_root.rstrip('/')}/history"

    def write_version(batch: DataFrame, batch_id: int) -> None:
        history_rows(batch).write.mode("overwrite").parquet(f"{out}/v={batch_id:012d}")

    writer = (
        history_state(events).writeStream.outputMode("complete")
        .option("checkpointLocation", f"{state_root.rstrip('/')}/checkpoint")
        .foreachBatch(write_version)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_history(spark: SparkSession, state_root: str) -> DataFrame:
    """The newest complete history version written by the stream."""
    out = f"{state_root.rstrip('/')}/history"
    versions = [n for n in list_names(spark, out) if n.startswith("v=")]
    if not versions:
        return spark.createDataFrame([], H.fold(spark.createDataFrame([], H.EVENT_SCHEMA)).schema)
    return spark.read.parquet(f"{out}/{versions[-1]}")
