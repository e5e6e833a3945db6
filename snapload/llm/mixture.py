"""Mix sources to target weights by hash thresholds.

A source whose target is r times its size gives every document floor(r)
times, and once more those whose hash lies below a threshold.  The threshold
comes from a histogram of words by source and hash bucket.  Only the bucket in
which the budget runs out is split further, until it holds one document.
Documents are never sorted, and a hot source is summed before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapload.fs import run_folder
from snapload.llm.words import word_count
from snapload.sources.tables import read_table

#: Weights by order of source name, repeating.
WEIGHTS = (5, 2, 1)
#: Hash bits that each level of the histogram resolves; the levels add up to 64.
LEVEL_BITS = 12


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """(source, source_size, target) for the distinct sources of (source, size).

    Sources in code point order, null last, take ``weights`` in turn.  They
    share ``share`` times all words.  No target is above ``most`` times its
    source's size; what is cut off goes to the others by weight.  With sources
    ordered by size per weight, the first ones are at their limit and the rest
    share what is left.  The windows run over one row per source.
    """
    w = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("n") - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("n", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("w", w.cast("double")).withColumn("cap", most * F.col("source_size"))
    )
    by_room = Window.orderBy(F.col("cap") / F.col("w"), "n")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    # The budget that a weight of 1 gets if all sources before this one are at their limit.
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("w").over(everything) - F.coalesce(F.sum("w").over(before), F.lit(0.0))))
    shared = F.first(F.when(F.col("cap") > F.col("level") * F.col("w"), F.col("level")), ignorenulls=True).over(
        by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rows.withColumn("level", level).withColumn("level", shared).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("w"), "cap")).alias("target"))


def _hash(doc_id: Column) -> Column:
    """A document's place in the order in which its source is used up."""
    return F.xxhash64(doc_id)


def _prefix(h: Column, bits: int) -> Column:
    """The leading bits of a hash, numbered in the order of the signed values."""
    return F.shiftrightunsigned(h.bitwiseXOR(F.lit(-(1 << 63))), 64 - bits) if bits else F.lit(0).cast("long")


def source_cuts(spark: SparkSession, sized: DataFrame, **shares) -> DataFrame:
    """Per source: source_size, target, whole copies, and the hash up to which documents get one more.

    ``sized`` has doc_id, source and size.  The result has one row per source.
    """
    folder = run_folder(spark, "mixture")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sized = sized.select("source", "size", _hash(F.col("doc_id")).alias("h"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = stored(source_targets(sized, **shares).withColumn("whole", whole), "targets")
    edge = targets.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("left"),
                          F.lit(0).cast("long").alias("prefix")).where("left > 0")
    bits = 0
    while True:
        at, bits = bits, min(64, bits + LEVEL_BITS)
        edges = edge.select(F.col("source").alias("edge_source"), "left", "prefix")
        buckets = (
            sized.join(edges, F.col("source").eqNullSafe(F.col("edge_source"))
                       & (_prefix(F.col("h"), at) == F.col("prefix")))
            .groupBy("source", "left", _prefix(F.col("h"), bits).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.count("*").alias("n"), F.max("h").alias("h"))
        )
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        edge = stored(
            buckets.withColumn("upto", upto).where(F.col("upto") > F.col("left"))
            .groupBy("source").agg(F.min_by(F.struct(
                (F.col("left") - F.col("upto") + F.col("words")).alias("left"),
                F.col("bucket").alias("prefix"), "words", "n", "h"), "bucket").alias("b"))
            .select("source", "b.*"), f"edge{bits}")
        if bits == 64 or edge.where("n > 1").isEmpty():
            break
    edge = edge.select(F.col("source").alias("edge_source"), F.col("h").alias("cut"),
                       (2 * F.col("left") >= F.col("words")).alias("take_cut"))
    return stored(targets.join(edge, F.col("source").eqNullSafe(F.col("edge_source")), "left")
                  .drop("edge_source"), "cuts")


def with_copies(docs: DataFrame, cuts: DataFrame) -> DataFrame:
    """``docs`` plus source_size, target and copies: how often the mix takes each document."""
    h = _hash(F.col("doc_id"))
    more = F.coalesce((h < F.col("cut")) | ((h == F.col("cut")) & F.col("take_cut")), F.lit(False))
    return (
        docs.drop("source_size", "target", "copies")
        .join(cuts.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", F.col("whole") + more.cast("long"))
        .drop("_source", "whole", "cut", "take_cut")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, **shares) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the mix takes it.

    Null texts have size 0; a null source is a source of its own.  Rows that
    share a doc_id, or have none, are taken together.  An empty table gives an
    empty mix.  Reruns give the same mix.
    """
    cuts = source_cuts(spark, docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), **shares)
    taken = with_copies(docs.select("doc_id", "source", F.struct("*").alias("_row")), cuts)
    return taken.select("_row", F.explode(F.sequence(F.lit(0), F.col("copies"))).alias("_n")).where("_n > 0").select("_row.*")


def mixture_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes."""
    docs = read_table(spark, tables, "documents")
    folder = run_folder(spark, "sizes")
    docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).write.parquet(f"{folder}/sized")
    sized = spark.read.parquet(f"{folder}/sized")
    return with_copies(sized, source_cuts(spark, sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
