"""Snapshot loads: latest file -> typed rows -> standby table, with history.

For each feed the loader finds the latest matching file, reads it with the
feed's positional schema, adds a surrogate ``ID``, drops rows missing a
required column, empties the standby table of the feed's A/B pair and fills
it, recording a start event before the write and a finish event after it.
Feeds load independently (concurrent Spark jobs from one session); one
failure never stops the others, and every attempt, failed or not, leaves
history.  Publishing (repointing the serving view) is a separate step.
"""

from __future__ import annotations

import logging
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from snapload.feeds import FeedSpec, check_date_format, typed_schema
from snapload.operators import history as H
from snapload.operators import manifest as M
from snapload.operators.targets import DependencyCatalog, live_table, standby_table
from snapload.sources import csv_files
from snapload.sources import lines as L
from snapload.sources.landing import file_path

log = logging.getLogger(__name__)

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("success", T.StringType()),
        T.StructField("status_message", T.StringType()),
    ]
)

# Compressed bytes per write partition when a large gzip file is spread out
# after the surrogate IDs are set (gzip text expands about four to five times).
GZIP_BYTES_PER_PARTITION = 32 * 1024 * 1024


def surrogate_id(df: DataFrame, name: str = "ID") -> DataFrame:
    """Add a 64-bit ID unique within this load (not consecutive, not stable)."""
    return df.withColumn(name, F.monotonically_increasing_id())


def not_null_filter(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is null."""
    for c in columns:
        df = df.where(F.col(c).isNotNull())
    return df


@dataclass
class FeedPlan:
    """Where one feed's load reads from and writes to, decided up front."""

    spec: FeedSpec
    file_name: str | None
    directory: str | None
    size_bytes: int | None
    standby: str | None
    live_status: str | None
    size_label: str | None = None
    error: str | None = None


@dataclass
class LoadResult:
    feed: str
    file_name: str | None
    target_table: str | None
    rows_loaded: int | None
    success: str
    status_message: str
    rows_read: int | None = None

    def row(self) -> tuple:
        return (self.feed, self.file_name, self.target_table, self.rows_loaded,
                self.success, self.status_message)


@dataclass
class FeedLoader:
    """Loads feeds of a landing area into A/B tables of a target.

    With ``rejects_root``, the lines that break the feed's field count, types
    or nullability are written there too, raw and with their reasons.  Both
    outputs come from one scan of the file, and what is loaded stays the same.
    """

    spark: SparkSession
    specs: list[FeedSpec]
    listing: DataFrame
    landing_root: str
    target: object
    dependencies: DependencyCatalog
    events: H.EventStore
    run_start: datetime = field(default_factory=H.now_millis)
    directory: str = M.INBOUND
    rejects_root: str | None = None

    # ---- planning -------------------------------------------------------
    def manifest(self) -> DataFrame:
        return M.file_manifest(self.specs, self.listing, self.directory)

    def plans(self) -> dict[str, FeedPlan]:
        """Latest file and standby table per feed: one small collect of settings."""
        errors = {s.feed: M.pattern_error(self.spark, s.file_pattern) for s in self.specs}
        sound = [s for s in self.specs if errors[s.feed] is None]
        latest = M.latest_file(self.spark, self.specs, M.file_manifest(sound, self.listing, self.directory))
        specs_df = M.specs_frame(self.spark, self.specs)
        standby = standby_table(live_table(specs_df, self.dependencies.current()))
        latest = latest.withColumn("size_label", M.size_label(F.col("size_bytes")))
        rows = latest.join(standby, "feed", "left").collect()
        by_feed = {r["feed"]: r for r in rows}
        out = {}
        for s in self.specs:
            r = by_feed.get(s.feed)
            out[s.feed] = FeedPlan(
                spec=s,
                file_name=r["file_name"] if r else None,
                directory=self.directory,
                size_bytes=r["size_bytes"] if r else None,
                standby=r["standby_table"] if r else None,
                live_status=r["status"] if r else None,
                size_label=r["size_label"] if r else None,
                error=errors[s.feed],
            )
        return out

    # ---- rows -----------------------------------------------------------
    def judged_rows(self, plan: FeedPlan) -> DataFrame:
        """Typed rows with ``ID``, the raw line and the reasons to reject it, kept on the executors' disks."""
        fields, date_format = plan.spec.layout, check_date_format(plan.spec.date_format)
        text = self.spark.read.text(file_path(self.landing_root, plan.directory or "", plan.file_name))
        lines = text.select(F.lit(plan.file_name).alias("file_name"), F.monotonically_increasing_id().alias("line_no"),
                            F.col("value").alias("line"))
        parsed = surrogate_id(L.parse_text(lines, fields, keep_line=True, keep_count=True))
        parsed = parsed.withColumn("why", L.reasons(fields, date_format))
        return L.type_columns(parsed, fields, date_format, keep=("ID", "line_no", "line", "why")).persist(StorageLevel.DISK_ONLY)

    def feed_rows(self, plan: FeedPlan, judged: DataFrame | None = None) -> tuple[DataFrame, Observation, Observation]:
        spec = plan.spec
        fields = spec.layout
        date_format = check_date_format(spec.date_format)
        path = file_path(self.landing_root, plan.directory or "", plan.file_name)
        read_obs, kept_obs = Observation(f"read_{spec.feed}"), Observation(f"kept_{spec.feed}")
        if judged is None:
            df = surrogate_id(csv_files.read_typed(self.spark, path, fields, date_format))
        else:
            df = judged.select(*[f.name for f in fields], "ID")
        df = df.observe(read_obs, F.count(F.lit(1)).alias("rows"))
        parts = math.ceil((plan.size_bytes or 0) / GZIP_BYTES_PER_PARTITION)
        if parts > 1:
            # A gzip file is read by one task; spread the rows for the write.
            # By ID, since dealing them in turn would sort the whole file in that task first.
            df = df.repartition(parts, "ID")
        df = not_null_filter(df, spec.required_columns)
        df = df.observe(kept_obs, F.count(F.lit(1)).alias("rows"))
        return df, read_obs, kept_obs

    # ---- one feed -------------------------------------------------------
    def _record_failure(self, plan: FeedPlan, table: str, message: str, size: str | None) -> None:
        start = H.now_millis()
        self.events.append(event_kind="start", table_name=table, run_start=self.run_start,
                           load_start=start, status_message=H.STARTED,
                           file_name=plan.file_name, file_size=size)
        self.events.append(event_kind="finish", table_name=table, load_start=start,
                           load_finish=H.now_millis(), status_message=H.FAILED, success="N",
                           file_name=plan.file_name)

    def load(self, plan: FeedPlan) -> LoadResult:
        """Load one feed; whatever fails, history writes included, ends in this feed's result."""
        try:
            return self._load(plan)
        except Exception as exc:
            return LoadResult(plan.spec.feed, plan.file_name, None, None, "N", _message(exc))

    def _load(self, plan: FeedPlan) -> LoadResult:
        spec = plan.spec
        size = plan.size_label
        if plan.file_name is None:
            self._record_failure(plan, plan.standby or spec.view_name, H.FAILED, None)
            return LoadResult(spec.feed, None, None, None, "N",
                              plan.error or "no file matches the feed pattern")
        if plan.standby is None:
            self._record_failure(plan, spec.view_name, H.FAILED, size)
            return LoadResult(spec.feed, plan.file_name, None, None, "N",
                              f"cannot choose a standby table (catalog status {plan.live_status})")
        table, judged = plan.standby, None
        try:
            judged = self.judged_rows(plan) if self.rejects_root else None
            df, read_obs, kept_obs = self.feed_rows(plan, judged)
            schema = typed_schema(spec.layout).add("ID", T.LongType())
            self.target.ensure_table(table, schema)
        except Exception as exc:  # bad layout or date pattern: record and move on
            self._record_failure(plan, table, H.FAILED, size)
            return LoadResult(spec.feed, plan.file_name, table.upper(), None, "N", _message(exc))
        load_start = H.now_millis()
        self.events.append(event_kind="start", table_name=table, run_start=self.run_start,
                           load_start=load_start, status_message=H.STARTED,
                           file_name=plan.file_name, file_size=size)
        try:
            self.target.truncate(table)
            self.target.append(table, df)
            if judged is not None:
                self._write_rejects(plan, judged)
            if getattr(self.target, "observes_writes", False):
                rows, rows_read = int(kept_obs.get["rows"]), int(read_obs.get["rows"])
            else:
                rows, rows_read = self.target.row_count(table), None
        except Exception as exc:
            self.events.append(event_kind="finish", table_name=table, load_start=load_start,
                               load_finish=H.now_millis(), status_message=H.FAILED,
                               success="N", file_name=plan.file_name)
            return LoadResult(spec.feed, plan.file_name, table.upper(), None, "N", _message(exc))
        finally:
            if judged is not None:
                judged.unpersist()
        self.events.append(event_kind="finish", table_name=table, load_start=load_start,
                           load_finish=H.now_millis(), status_message=H.COMPLETED,
                           success="Y", file_name=plan.file_name, rows_read=rows_read, rows_loaded=rows)
        return LoadResult(spec.feed, plan.file_name, table.upper(), rows, "Y", H.COMPLETED,
                          rows_read=rows_read)

    def load_feed(self, feed: str) -> LoadResult:
        return self.load(self.plans()[feed])

    # ---- counts and rejects ---------------------------------------------
    def _write_rejects(self, plan: FeedPlan, judged: DataFrame) -> None:
        bad = judged.select("line_no", "line", F.explode("why").alias("w")).select("line_no", "w.reason", "w.column_name", "line")
        bad.write.mode("overwrite").parquet(f"{self.rejects_root}/feed={plan.spec.feed}/file_name={plan.file_name}")

    def rejects(self) -> DataFrame:
        """(feed, file_name, line_no, reason, column_name, line) of every load that kept its rejects."""
        return self.spark.read.parquet(self.rejects_root).select("feed", "file_name", "line_no", "reason", "column_name", "line")

    def row_counts(self) -> DataFrame:
        """(feed, file_name, rows_read, rows_kept) of each feed's latest successful load, as that load counted them."""
        tables = self.spark.createDataFrame([(s.feed, t.upper()) for s in self.specs for t in (s.table_a, s.table_b)],
                                            "feed string, pair_table string")
        done = self.events.stored().where("event_kind = 'finish' AND success = 'Y'")
        latest = done.join(F.broadcast(tables), F.upper("table_name") == F.col("pair_table")).groupBy("feed").agg(
            F.max_by(F.struct("file_name", "rows_read", "rows_loaded"), F.struct("load_start", "event_id")).alias("r"))
        return latest.select("feed", "r.file_name", "r.rows_read", F.col("r.rows_loaded").alias("rows_kept"))

    # ---- all feeds ------------------------------------------------------
    def load_all(self, feeds: list[str] | None = None, max_parallel: int = 4) -> list[LoadResult]:
        """Load feeds concurrently; each one's failure is contained."""
        plans = self.plans()
        todo = [plans[s.feed] for s in self.specs if feeds is None or s.feed in feeds]
        with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(todo)))) as pool:
            return list(pool.map(self.load, todo))

    def outcomes(self, results: list[LoadResult]) -> DataFrame:
        return self.spark.createDataFrame([r.row() for r in results], OUTCOME_SCHEMA)

    def publish(self, results: list[LoadResult]) -> DataFrame:
        """Repoint the view of every successfully loaded feed at its new table.

        A view that can't be repointed turns its feed's result into a failure
        and leaves the others to be published.
        """
        by_feed = {s.feed: s for s in self.specs}
        published = []
        for r in results:
            if r.success != "Y":
                continue
            spec = by_feed[r.feed]
            try:
                self.target.publish(spec.view_name, r.target_table)
                self.dependencies.record(spec.view_name, r.target_table)
            except Exception as exc:
                r.success, r.status_message = "N", f"loaded, but not published: {_message(exc)}"
                log.error("%s was %s", r.feed, r.status_message)
                continue
            published.append(spec.feed)
        specs_df = M.specs_frame(self.spark, self.specs)
        live = live_table(specs_df, self.dependencies.current())
        return live.where(F.col("feed").isin(published)).select("view_name", "live_table")

    def restore_tables(self) -> None:
        """Register tables and published views again where the catalog ended with an earlier session.

        A feed whose tables can't be registered is left to its own load, which
        fails for the same reason and records it.
        """
        live = live_table(M.specs_frame(self.spark, self.specs), self.dependencies.current()).where("status = 'ok'")
        served = {r["feed"]: r["live_table"] for r in live.collect()}
        for s in self.specs:
            try:
                self._restore(s, served.get(s.feed))
            except Exception as exc:
                log.error("tables of %s can't be registered: %s", s.feed, _message(exc))

    def _restore(self, spec: FeedSpec, served: str | None) -> None:
        for table in (spec.table_a, spec.table_b):
            if not self.target.holds(table):
                continue
            self.target.ensure_table(table, typed_schema(spec.layout).add("ID", T.LongType()))
            if table.upper() == served and not self.target.knows(spec.view_name):
                self.target.publish(spec.view_name, table)

    def unpublished(self) -> list[LoadResult]:
        """Feeds whose latest attempt succeeded into a table that their view doesn't read yet."""
        last = (
            self.history().groupBy(F.upper("table_name").alias("t"))
            .agg(F.max_by(F.struct("load_start", "success", "file_name"), "load_start").alias("r"))
            .select("t", "r.*").collect()
        )
        by_table = {r["t"]: r for r in last}
        specs_df = M.specs_frame(self.spark, self.specs)
        live = {r["feed"]: r for r in live_table(specs_df, self.dependencies.current()).collect()}
        out = []
        for s in self.specs:
            tries = [by_table[t] for t in (s.table_a.upper(), s.table_b.upper()) if t in by_table]
            newest = max(tries, key=lambda r: r["load_start"], default=None)
            if (newest is not None and newest["success"] == "Y" and live[s.feed]["status"] != "error"
                    and newest["t"] != live[s.feed]["live_table"]):
                out.append(LoadResult(s.feed, newest["file_name"], newest["t"], None, "Y", H.COMPLETED))
        return out

    def history(self, prior_events: DataFrame | None = None) -> DataFrame:
        ev = self.events.events()
        if prior_events is not None:
            ev = prior_events.select(*H.EVENT_SCHEMA.fieldNames()).unionByName(ev)
        return H.load_history(ev)

    def resume(self, prior_events: DataFrame | None = None, max_parallel: int = 4) -> DataFrame:
        """Load only feeds whose latest file has no successful load yet.

        A feed is skipped when history holds a success for its latest file
        into either table of its pair; the rest reload from scratch (empty,
        then fill), so a rerun after any stop leaves one copy per table.
        """
        plans = self.plans()
        hist = self.history(prior_events)
        done_rows = (
            H.successes(hist)
            .select("file_name", F.upper("table_name").alias("t"))
            .where(F.col("file_name").isin([p.file_name for p in plans.values() if p.file_name]))
            .distinct()
            .collect()
        )
        done = {(r["file_name"], r["t"]) for r in done_rows}
        rows, todo = {}, []
        for s in self.specs:
            p = plans[s.feed]
            if p.file_name is None:
                rows[s.feed] = (s.feed, None, "fail", None)
            elif (p.file_name, s.table_a.upper()) in done or (p.file_name, s.table_b.upper()) in done:
                rows[s.feed] = (s.feed, p.file_name, "skip", None)
            else:
                todo.append(p)
        if todo:
            with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(todo)))) as pool:
                for r in pool.map(self.load, todo):
                    rows[r.feed] = (r.feed, r.file_name, "load", r.rows_loaded)
        return self.spark.createDataFrame(
            [rows[s.feed] for s in self.specs],
            "feed string, file_name string, action string, rows_loaded bigint",
        )


def _message(exc: Exception) -> str:
    return str(exc).strip() or type(exc).__name__
