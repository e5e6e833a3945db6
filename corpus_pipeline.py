"""Prepare a text corpus for training: filter, clean, deduplicate, mix, tokenize.

Each stage takes (spark, docs, tables) and returns a DataFrame, which is written
and read again as the next stage's ``docs``.  ``tables`` is the folder of all
tables, of which the quality stage reads the labels.  All stages but the last
return the columns of ``docs``; columns beyond doc_id, text and source pass
through.  An empty table passes all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapload.fs import run_folder
from snapload.llm.byte_bpe import encode_texts, read_ranks
from snapload.llm.jaccard_join import near_duplicate_components
from snapload.llm.line_spread import remove_boilerplate_lines
from snapload.llm.mixture import mix_sources
from snapload.llm.quality_rules import quality_verdicts, trusted_ids
from snapload.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail the surface rules or read unlike the trusted ones; null texts go too."""
    judged = quality_verdicts(docs.select("doc_id", "text", F.struct("*").alias("_row")), trusted_ids(spark, tables))
    return judged.where("kept").select("_row.*")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take boilerplate lines out of the texts; documents that held nothing else go."""
    rows = docs.select("doc_id", "text", "source", F.struct("*").alias("_row"))
    cleaned = remove_boilerplate_lines(spark, rows)
    empty = (F.col("n_removed_lines") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(F.col("_row.n_chars"))
    return cleaned.where(~F.coalesce(empty, F.lit(False))).select(*[
        changed.get(c, F.col(f"_row.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of documents linked by similar five-word n-grams, keep the one with the smallest doc_id.

    Repeated rows of a kept document stay, as do rows without a doc_id.
    """
    groups = near_duplicate_components(spark, docs.select("doc_id", "text"), width=5, percent=80)
    copies = groups.where("component_id != doc_id").select("doc_id").distinct().hint("shuffle_hash")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words come near their targets."""
    return mix_sources(spark, docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """(doc_id, tokens) of every text of the mix."""
    return encode_texts(docs, read_ranks())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mixture", mix_to_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages on the documents table; intermediate tables go to the cluster's shared folder."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, tables, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
