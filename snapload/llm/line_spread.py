"""Remove boilerplate lines: lines that many distinct sites share.

The sites of every distinct line are counted exactly.  Partial aggregation
merges the rows of a line and site first, so a line on a third of all rows costs
one row per task and site.  A boilerplate line stays in the document with the
smallest doc_id that has it, so no passage vanishes from the corpus, and goes
from all others.

Only built-in column functions run on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapload.fs import run_folder
from snapload.sources.tables import read_table


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, site, at, k1, k2): every line that isn't blank, as a 128-bit hash."""
    return (
        docs.select("doc_id", F.xxhash64("source").alias("site"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
        .select("doc_id", "site", "at", F.xxhash64("line").alias("k1"), F.xxhash64(F.lit(1), "line").alias("k2"))
    )


def boilerplate_occurrences(spark: SparkSession, docs: DataFrame, min_sites: int = 8) -> DataFrame:
    """(doc_id, at): positions of lines found on ``min_sites`` or more sites, but for their first document."""
    folder = run_folder(spark, "line-spread")
    (_lines(docs).groupBy("k1", "k2").agg(F.count_distinct("site").alias("sites"), F.min("doc_id").alias("first"))
     .where(F.col("sites") >= min_sites).select("k1", "k2", "first").write.parquet(f"{folder}/spread"))
    spread = spark.read.parquet(f"{folder}/spread")
    return (_lines(docs).join(spread, ["k1", "k2"])
            .where(F.col("doc_id") != F.col("first")).select("doc_id", "at").distinct())


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, min_sites: int = 8) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, plus n_lines and n_removed_lines.

    Blank lines are never boilerplate.  A null source counts as one site of
    its own.  Null texts stay null, with 0 lines.  Rows with a null doc_id
    are returned unchanged.  Repeated rows of a doc_id are cleaned alike.
    Other columns pass through; an older n_lines or n_removed_lines is replaced.

    The positions grow with the corpus, so they are hashed per partition of
    doc_id rather than broadcast, and the texts are never sorted.
    """
    gone = (boilerplate_occurrences(spark, docs.select("doc_id", "text", "source"), min_sites)
            .groupBy("doc_id").agg(F.collect_list("at").alias("_gone")).hint("shuffle_hash"))
    lines = F.split("text", "\n")
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_gone")),
                       lambda i: F.get("_lines", i))
    return (
        docs.drop("n_lines", "n_removed_lines").join(gone, "doc_id", "left")
        .withColumn("_lines", F.when(F.col("_gone").isNotNull(), lines))
        .withColumns({
            "n_lines": F.coalesce(F.size(lines), F.lit(0)).cast("long"),
            "n_removed_lines": F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")).cast("long"),
            "text": F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
        })
        .drop("_gone", "_lines")
    )


def documents_without_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its remaining text and the number of lines taken out."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source", "text")
    return remove_boilerplate_lines(spark, docs)
