"""Jobs comparing and merging consecutive snapshots of a feed.

Files of a feed are ordered by the date in their name.  Each file is
reduced to one row per natural key (the row with the greatest line number)
before comparison, so every join is one-row-per-key on both sides.
Consecutive pairs are formed without a self-join of files: each row is
emitted once as the *new* side of its own pair and once as the *old* side of
the next pair, and the two roles are joined on (pair, key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapload.feeds import layout
from snapload.fs import exists, list_names, run_folder
from snapload.plans import common as C
from snapload.sources import lines as L
from snapload.sources.tables import LINE_TABLES


def snapshot_files(spark: SparkSession, tables: str, feed: str,
                   only: list[str] | None = None) -> DataFrame:
    """Every file of the feed (each is a snapshot), numbered in name order, as a local table.

    Only the file-name column is read, and only the distinct names reach the
    driver (one per snapshot file), so the later joins and the file count
    never rescan or re-parse the feed.
    """
    lines = C.lines(spark, tables, feed)
    if only is not None:
        lines = lines.where(F.col("file_name").isin(only))
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    files = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "file_name string, idx int")
    return files.withColumn("snapshot_date", L.snapshot_date("file_name"))


def pair_roles(rows: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Old-side rows, new-side rows and the (pair, from_file, to_file) table."""
    r = rows.join(F.broadcast(files.select("file_name", "idx")), "file_name")
    n = files.agg(F.max("idx")).first()[0]
    n = -1 if n is None else n
    new = r.where(F.col("idx") >= 1).withColumn("pair", F.col("idx"))
    old = r.where(F.col("idx") < F.lit(n)).withColumn("pair", F.col("idx") + 1)
    return old.drop("idx", "file_name"), new.drop("idx", "file_name"), file_pairs(files)


def file_pairs(files: DataFrame) -> DataFrame:
    """(pair, from_file, to_file) of consecutive files; a pair has the number of its newer file."""
    f = files.select("idx", "file_name")
    return f.alias("a").join(f.alias("b"), F.col("a.idx") + 1 == F.col("b.idx")).select(
        F.col("b.idx").alias("pair"), F.col("a.file_name").alias("from_file"),
        F.col("b.file_name").alias("to_file"),
    )


def changed_columns(names: list[str], old: str = "o", new: str = "n") -> Column:
    """Names of columns whose values differ (null equals null), in schema order."""
    flags = [F.when(~F.col(f"{old}.{c}").eqNullSafe(F.col(f"{new}.{c}")), F.lit(c)) for c in names]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def _diff(old: DataFrame, new: DataFrame, key: str, names: list[str], on: list[str]) -> DataFrame:
    o, n = old.alias("o"), new.alias("n")
    cond = [F.col(f"o.{c}") == F.col(f"n.{c}") for c in on]
    j = o.join(n, cond, "full_outer")
    kind = (
        F.when(F.col(f"o.{key}").isNull(), F.lit("added"))
        .when(F.col(f"n.{key}").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    cols = F.when(kind == "changed", changed_columns(names)).otherwise(F.array().cast("array<string>"))
    out = j.select(*[F.coalesce(F.col(f"o.{c}"), F.col(f"n.{c}")).alias(c) for c in on],
                   kind.alias("change_type"), cols.alias("changed_columns"))
    return out.where((F.col("change_type") != "changed") | (F.size("changed_columns") > 0))


def keyed_snapshots(spark: SparkSession, tables: str, feed: str, key: str,
                    files: list[str] | None = None) -> DataFrame:
    """Typed rows, last line per (file, key); only ``files`` when given (filtered at the scan)."""
    lines = C.lines(spark, tables, feed)
    if files is not None:
        lines = lines.where(F.col("file_name").isin(files))
    rows = L.parse_typed(lines, feed)
    return C.last_row_per_key(rows, key).drop("line_no")


def newest_files(spark: SparkSession, tables: str, feed: str, n: int) -> list[str]:
    """Names of the feed's ``n`` newest files (reads the file-name column only)."""
    names = C.lines(spark, tables, feed).select("file_name").distinct()
    return [r[0] for r in names.orderBy(F.col("file_name").desc()).limit(n).collect()]


def member_snapshot_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Member keys added, removed or changed between the two newest member files."""
    names = [f.name for f in layout("member") if f.name != "member_key"]
    two = newest_files(spark, tables, "member", 2)
    newest_two = keyed_snapshots(spark, tables, "member", "member_key", files=two)
    old, new, _ = pair_roles(newest_two, snapshot_files(spark, tables, "member", only=two))
    return _diff(old, new, "member_key", names, ["member_key"]).select(
        "member_key", "change_type", "changed_columns"
    )


def coverage_snapshot_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Coverage keys added, removed or changed between consecutive coverage files."""
    names = [f.name for f in layout("member_coverage") if f.name != "coverage_key"]
    rows = keyed_snapshots(spark, tables, "member_coverage", "coverage_key")
    old, new, pairs = pair_roles(rows, snapshot_files(spark, tables, "member_coverage"))
    d = _diff(old, new, "coverage_key", names, ["pair", "coverage_key"])
    return d.join(F.broadcast(pairs), "pair").select(
        "from_file", "to_file", "coverage_key", "change_type", "changed_columns"
    )


def alt_id_snapshot_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Alternate IDs gained or lost between consecutive files (caseless).

    One aggregate lists the files that hold each ID; changes are where that list has gaps.
    """
    t = L.parse_text(C.lines(spark, tables, "member_alt_id"), "member_alt_id")
    trip = t.select("file_name", F.upper("member_key").alias("member_key"),
                    F.upper("alt_id_type").alias("alt_id_type"), F.upper("alt_id").alias("alt_id"))
    files = snapshot_files(spark, tables, "member_alt_id")
    last = F.lit(files.agg(F.max("idx")).first()[0])
    seen = (trip.dropna().join(F.broadcast(files.select("file_name", "idx")), "file_name")
            .groupBy("member_key", "alt_id_type", "alt_id").agg(F.collect_set("idx").alias("seen")))

    def changes(kind: str, at: Column, shift: int) -> Column:
        return F.transform(at, lambda i: F.struct((i + shift).alias("pair"), F.lit(kind).alias("change_type")))

    added = F.filter("seen", lambda i: (i > 0) & ~F.array_contains("seen", i - 1))
    removed = F.filter("seen", lambda i: (i < last) & ~F.array_contains("seen", i + 1))
    both = F.concat(changes("added", added, 0), changes("removed", removed, 1))
    return (seen.select("member_key", "alt_id_type", "alt_id", F.inline(both))
            .join(F.broadcast(file_pairs(files)), "pair")
            .select("from_file", "to_file", "member_key", "alt_id_type", "alt_id", "change_type"))


def coverage_status_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of status changes between consecutive coverage files."""
    rows = keyed_snapshots(spark, tables, "member_coverage", "coverage_key").select(
        "file_name", "coverage_key", F.upper("status").alias("status")
    )
    old, new, pairs = pair_roles(rows, snapshot_files(spark, tables, "member_coverage"))
    j = old.alias("o").join(new.alias("n"), ["pair", "coverage_key"]).where(
        ~F.col("o.status").eqNullSafe(F.col("n.status"))
    )
    agg = j.groupBy("pair", F.col("o.status").alias("from_status"), F.col("n.status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("coverages")
    )
    return agg.join(F.broadcast(pairs), "pair").select("from_file", "to_file", "from_status", "to_status", "coverages")


def coverage_key_reassignments(spark: SparkSession, tables: str) -> DataFrame:
    """Coverage keys whose member key differs between consecutive coverage files.

    A coverage moving to another member usually means members were re-keyed
    or merged upstream.  Each file contributes its last row per coverage key;
    a null member key on one side counts as a difference.
    """
    rows = keyed_snapshots(spark, tables, "member_coverage", "coverage_key").select(
        "file_name", "coverage_key", "member_key"
    )
    old, new, pairs = pair_roles(rows, snapshot_files(spark, tables, "member_coverage"))
    j = old.alias("o").join(new.alias("n"), ["pair", "coverage_key"]).where(
        ~F.col("o.member_key").eqNullSafe(F.col("n.member_key"))
    )
    moved = j.select("pair", "coverage_key", F.col("o.member_key").alias("from_member_key"),
                     F.col("n.member_key").alias("to_member_key"))
    return moved.join(F.broadcast(pairs), "pair").select(
        "from_file", "to_file", "coverage_key", "from_member_key", "to_member_key"
    )


def segment_churn(spark: SparkSession, tables: str) -> DataFrame:
    """Members joining, leaving and staying in each segment between member files."""
    rows = keyed_snapshots(spark, tables, "member", "member_key").select("file_name", "member_key", "segment")
    old, new, pairs = pair_roles(rows, snapshot_files(spark, tables, "member"))
    j = (
        old.withColumn("o_here", F.lit(True)).alias("o")
        .join(new.withColumn("n_here", F.lit(True)).alias("n"), ["pair", "member_key"], "full_outer")
    )
    same = F.coalesce(F.col("o.o_here"), F.lit(False)) & F.coalesce(F.col("n.n_here"), F.lit(False)) & \
        F.col("o.segment").eqNullSafe(F.col("n.segment"))
    new_side = F.when(F.col("n.n_here"), F.struct(
        F.col("n.segment").alias("segment"),
        F.when(same, 0).otherwise(1).alias("joined"), F.lit(0).alias("departed"),
        F.when(same, 1).otherwise(0).alias("stayed"),
    ))
    old_side = F.when(F.col("o.o_here"), F.struct(
        F.col("o.segment").alias("segment"), F.lit(0).alias("joined"),
        F.when(same, 0).otherwise(1).alias("departed"), F.lit(0).alias("stayed"),
    ))
    sides = F.explode(F.array_compact(F.array(new_side, old_side))).alias("side")
    agg = j.select("pair", sides).select("pair", "side.*").groupBy("pair", "segment").agg(
        F.sum("joined").cast("bigint").alias("joined"), F.sum("departed").cast("bigint").alias("departed"),
        F.sum("stayed").cast("bigint").alias("stayed"),
    )
    return agg.join(F.broadcast(pairs), "pair").select("from_file", "to_file", "segment", "joined", "departed", "stayed")


def member_key_lifecycle(spark: SparkSession, tables: str) -> DataFrame:
    """First and last appearance of each member key, absences between, and presence now."""
    t = L.parse_text(C.lines(spark, tables, "member"), "member").where(F.col("member_key").isNotNull())
    present = t.select("file_name", "member_key").distinct()
    files = snapshot_files(spark, tables, "member")
    last_idx = files.agg(F.max("idx")).first()[0]
    p = present.join(F.broadcast(files), "file_name")
    w = Window.partitionBy("member_key").orderBy("idx")
    p = p.withColumn("prev_idx", F.lag("idx").over(w))
    agg = p.groupBy("member_key").agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.count(F.lit(1)).cast("int").alias("snapshots_present"),
        F.count_if(F.col("prev_idx").isNotNull() & (F.col("idx") - F.col("prev_idx") > 1)).cast("int").alias("gaps"),
        F.max("idx").alias("_last"),
    )
    return agg.select("member_key", "first_seen", "last_seen", "snapshots_present", "gaps",
                      (F.col("_last") == F.lit(last_idx)).alias("in_latest"))


def member_snapshot_repair(spark: SparkSession, tables: str) -> DataFrame:
    """The latest member snapshot, with missing required fields taken from earlier ones.

    Each field has the value of the newest file in which the member's last row
    holds one.  That is the latest file wherever it has a value, so a value that
    is present never changes.  ``filled_columns`` names the fields from earlier files.
    """
    rows = keyed_snapshots(spark, tables, "member", "member_key")
    newest = F.lit(rows.agg(F.max("file_name")).first()[0])
    fields = [f for f in layout("member") if f.name != "member_key"]
    required = [f.name for f in fields if not f.nullable]
    known = rows.groupBy("member_key").agg(
        F.max_by(F.struct(*[f.name for f in fields]), "file_name").alias("latest"), F.max("file_name").alias("file_name"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("file_name"))).alias(c) for c in required])
    filled = [F.when(F.col(f"latest.{c}").isNull() & F.col(c).isNotNull(), F.lit(c)) for c in required]
    return known.where(F.col("file_name") == newest).select(
        "member_key", *[F.col(f.name if f.name in required else f"latest.{f.name}").alias(f.name) for f in fields],
        F.array_compact(F.array(*filled)).alias("filled_columns"))


# ---- merges ------------------------------------------------------------------

SCD_FIELDS = [f.name for f in layout("member") if f.name != "member_key"]


def scd2_merge(history: DataFrame | None, snapshot: DataFrame, day) -> DataFrame:
    """Merge one member snapshot (one row per key) taken on ``day`` into the history.

    Current versions whose key is missing or whose fields changed are closed
    on ``day``; new or changed keys open a version from ``day``.  The caller
    merges snapshots in date order, one for each day.
    """
    d = F.lit(day).cast("date")
    snap = snapshot.select("member_key", *SCD_FIELDS)
    if history is None:
        return snap.select("member_key", d.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
                           F.lit(True).alias("is_current"), *SCD_FIELDS)
    closed = history.where(~F.col("is_current"))
    cur = history.where(F.col("is_current")).alias("h")
    j = cur.join(snap.withColumn("s_present", F.lit(True)).alias("s"), "member_key", "full_outer")
    in_h = F.col("h.valid_from").isNotNull()
    in_s = F.coalesce(F.col("s.s_present"), F.lit(False))
    same = in_h & in_s
    for c in SCD_FIELDS:
        same = same & F.col(f"h.{c}").eqNullSafe(F.col(f"s.{c}"))
    # A key has up to two versions after the merge: the one it had, kept or closed, and a new one.
    had = F.when(in_h, F.struct(
        F.col("h.valid_from").alias("valid_from"), F.when(~same, d).alias("valid_to"), same.alias("is_current"),
        *[F.col(f"h.{c}").alias(c) for c in SCD_FIELDS]))
    opened = F.when(in_s & ~same, F.struct(
        d.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"),
        *[F.col(f"s.{c}").alias(c) for c in SCD_FIELDS]))
    versions = j.select("member_key", F.explode(F.array_compact(F.array(had, opened))).alias("v"))
    return closed.unionByName(versions.select("member_key", "v.*"))


def upsert_merge(current: DataFrame | None, snapshot: DataFrame, day) -> DataFrame:
    """Upsert one member snapshot into the current-member table with soft deletes."""
    d = F.lit(day).cast("date")
    fields = ["given_name", "family_name", "segment", "group_code", "updated_date"]
    snap = snapshot.select("member_key", *fields)
    if current is None:
        return snap.select("member_key", d.alias("first_seen"), d.alias("last_seen"),
                           F.lit(None).cast("date").alias("deleted_on"), *fields)
    j = current.withColumn("c_present", F.lit(True)).alias("c").join(
        snap.withColumn("s_present", F.lit(True)).alias("s"), "member_key", "full_outer")
    in_s = F.coalesce(F.col("s.s_present"), F.lit(False))
    return j.select(
        "member_key",
        F.coalesce(F.col("c.first_seen"), d).alias("first_seen"),
        F.when(in_s, d).otherwise(F.col("c.last_seen")).alias("last_seen"),
        F.when(in_s, F.lit(None).cast("date")).otherwise(F.coalesce(F.col("c.deleted_on"), d)).alias("deleted_on"),
        *[F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"c.{c}")).alias(c) for c in fields],
    )


def _newest_per_day(spark: SparkSession, tables: str) -> list[tuple]:
    """(day, file name) of the member snapshots to merge, in date order.

    A file sent again for the same day replaces the earlier one, so the
    greatest name of a day counts, as it does for a load.
    """
    files = snapshot_files(spark, tables, "member").where(F.col("snapshot_date").isNotNull())
    newest = files.groupBy("snapshot_date").agg(F.max("file_name")).collect()
    return sorted((day, name) for day, name in newest)


def _merged_steps(spark: SparkSession, folder: str) -> list[str]:
    """Finished merges of a table, oldest first: each has a folder named by the day merged through."""
    steps = [n for n in list_names(spark, folder) if n.startswith("through=")]
    return [f"{folder}/{n}" for n in steps if exists(spark, f"{folder}/{n}/_SUCCESS")]


def _to_merge(spark: SparkSession, tables: str, folder: str, steps: list[str]) -> list[tuple[str, str, object]]:
    """(folder of the step, file name, day) of the snapshots that are newer than all merged ones.

    A repeated or older snapshot is left out, so merging it again changes nothing.
    """
    found = [(f"{folder}/through={day.isoformat()}", name, day) for day, name in _newest_per_day(spark, tables)]
    return [s for s in found if not steps or s[0] > steps[-1]]


def member_history_scd2(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Versioned member history with validity dates, merged snapshot by snapshot into ``table``.

    ``table`` is a folder that keeps the history between runs (by default a new
    one).  Only snapshots newer than those merged are merged.  A merge that was
    cut short left no mark of success, and is written again.

    Only current versions take part in each merge.  A step writes its result
    once, partitioned by ``is_current``: the closed part holds just the
    versions that step ended and is never rewritten, so a step costs the size
    of the current table and the snapshot, not of the whole history.
    """
    rows = keyed_snapshots(spark, tables, "member", "member_key")
    folder = (table or run_folder(spark, "member_history")).rstrip("/")
    steps = _merged_steps(spark, folder)
    current = _part(spark, steps[-1], True) if steps else None
    for step, file_name, day in _to_merge(spark, tables, folder, steps):
        snap = rows.where(F.col("file_name") == file_name)
        scd2_merge(current, snap, day).write.mode("overwrite").partitionBy("is_current").parquet(step)
        steps.append(step)
        current = _part(spark, step, True)
    if current is None:
        return spark.createDataFrame([], _HISTORY_SCHEMA)
    h = current
    for step in steps:
        h = h.unionByName(_part(spark, step, False))
    return h.select("member_key", "valid_from", "valid_to", "is_current", *SCD_FIELDS)


_HISTORY_SCHEMA = (
    "member_key string, valid_from date, valid_to date, is_current boolean, group_code string, "
    "family_name string, given_name string, sequence_no int, account_flag string, segment string, "
    "birth_date date, note string, created_date date, updated_date date"
)


def _part(spark: SparkSession, step: str, current: bool) -> DataFrame:
    """One ``is_current`` half of a merge step (empty when the step wrote none)."""
    path = f"{step}/is_current={'true' if current else 'false'}"
    if not exists(spark, path):
        return spark.createDataFrame([], _HISTORY_SCHEMA)
    df = spark.read.parquet(path).withColumn("is_current", F.lit(current))
    return df.select(*[c.split(" ")[0] for c in _HISTORY_SCHEMA.split(", ")])


def member_current_upsert(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Current-member table after upserting every newer snapshot into ``table``, with soft deletes.

    ``table`` keeps the members between runs, as the history's table does.
    """
    rows = keyed_snapshots(spark, tables, "member", "member_key")
    folder = (table or run_folder(spark, "member_current")).rstrip("/")
    steps = _merged_steps(spark, folder)
    c = spark.read.parquet(steps[-1]) if steps else None
    for step, file_name, day in _to_merge(spark, tables, folder, steps):
        upsert_merge(c, rows.where(F.col("file_name") == file_name), day).write.mode("overwrite").parquet(step)
        c = spark.read.parquet(step)
    if c is None:
        c = upsert_merge(None, rows.limit(0), None)
    return c.select("member_key", "first_seen", "last_seen", "deleted_on", "given_name", "family_name",
                    "segment", "group_code", "updated_date")


ARCHIVE_ROWS_PER_FILE = 2_000_000


def snapshot_archive_write(spark: SparkSession, tables: str, archive: str | None = None) -> DataFrame:
    """Archive every parsed file under feed and snapshot date; rewrites replace partitions."""
    archive = archive or run_folder(spark, "archive")
    for feed in LINE_TABLES:
        rows = L.parse_typed(C.lines(spark, tables, feed), feed).withColumn(
            "snapshot_date", L.snapshot_date("file_name")
        ).drop("line_no")
        # No shuffle: each scan task writes the date partitions it holds, so a
        # large snapshot is written by many tasks, never funnelled into one.
        (rows.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .option("maxRecordsPerFile", ARCHIVE_ROWS_PER_FILE)
         .partitionBy("snapshot_date").parquet(f"{archive}/feed={feed}"))
    out = None
    for feed in LINE_TABLES:
        back = spark.read.parquet(f"{archive}/feed={feed}").groupBy("snapshot_date").agg(
            F.count(F.lit(1)).alias("row_total")
        ).select(F.lit(feed).alias("feed"), F.col("snapshot_date").cast("date").alias("snapshot_date"), "row_total")
        out = back if out is None else out.unionByName(back)
    return out
