"""Quality rules: surface counts and a hashed n-gram likelihood ratio for every document.

Two multinomials over hashed token n-grams (runs of letters and digits, and
runs of other characters; single tokens and pairs) are estimated: one from
trusted documents, one from the whole raw corpus.  A document's score is the
mean over its n-grams of ``log(p_trusted / p_raw)``, so long and short texts
compare.  A document is kept if it passes the surface rules and its score
reaches a fixed threshold; the same input always gives the same verdict.

Only built-in column functions run on the executors.  The raw counts cover
every document.  The two multinomials meet in one weight per hash bucket, a
table of fixed size, which becomes a constant of the scoring expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapload.llm.words import let, words
from snapload.sources.tables import read_table

SYMBOLS = "[#*$%&|<>]"
TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0))


def _bucket(buckets: int, *tokens: Column) -> Column:
    return F.pmod(F.xxhash64(*tokens), F.lit(buckets)).cast("int")


def repeated_window_words(tokens: Column, width: int = 3) -> Column:
    """Number of words lying in a window of ``width`` words that occurs twice or more.

    Windows are compared by 64-bit hash.  Sorting (hash, position) brings
    equal windows together, so the work is n log n for any text.
    """
    def hashed(w):
        return F.transform(F.slice(w, F.lit(1), F.size(w) - (width - 1)),
                           lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, width)]))

    def covered(positions):
        steps = F.transform(positions, lambda p, i: F.least(
            F.lit(width), F.coalesce(F.get(positions, i + 1) - p, F.lit(width))))
        return F.aggregate(steps, F.lit(0), lambda a, s: a + s)

    def repeated(pairs):
        twice = F.filter(pairs, lambda e, i: (
            F.coalesce(F.get(pairs, i - 1)["h"] == e["h"], F.lit(False))
            | F.coalesce(F.get(pairs, i + 1)["h"] == e["h"], F.lit(False))))
        return let(F.sort_array(F.transform(twice, lambda e: e["i"])), covered)

    def count(hashes):
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return (F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0))
                .otherwise(let(F.array_sort(pairs), repeated)))

    return let(tokens, lambda w: F.when(F.size(w) < width, F.lit(0)).otherwise(let(hashed(w), count)))


def surface_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (all long)."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(words(F.col(text)), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_window_words(w).cast("long").alias("n_repeat_words"),
    ))
    return docs.withColumns({
        "_counts": counts,
        "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }).withColumns({c: F.col(f"_counts.{c}") for c in ("n_words", "word_chars", "n_repeat_words")}).drop("_counts")


def ngram_weights(docs: DataFrame, trusted: DataFrame, buckets: int = 16384,
                  max_trusted: int = 50_000) -> list[float]:
    """``log(p_trusted / p_raw)`` per hash bucket, from all of ``docs`` in one pass.

    ``trusted`` holds doc_id values.  At most ``max_trusted`` of them, by
    smallest hash, form the trusted sample, which bounds the broadcast.  The
    trusted counts start from ``buckets`` pseudo-counts spread like the raw ones,
    so a small sample changes little and without one every weight is 0.
    """
    sample = (trusted.select("doc_id").where("doc_id IS NOT NULL").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted)
              .withColumn("trusted", F.lit(1)))
    grams = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left")
        .select("trusted", _tokens(F.col("text")).alias("t"))
        .where(F.size("t") > 0)
        .select("trusted", "t", F.explode(F.sequence(F.lit(0), F.size("t") - 1)).alias("i"))
        .select("trusted", F.get("t", F.col("i")).alias("a"), F.get("t", F.col("i") + 1).alias("b"))
        .select("trusted", F.explode(F.array(
            _bucket(buckets, F.col("a")),
            F.when(F.col("b").isNotNull(), _bucket(buckets, F.col("a"), F.col("b"))))).alias("bucket"))
        .where("bucket IS NOT NULL")
    )
    rows = grams.groupBy("bucket").agg(F.count("*").alias("raw"), F.count("trusted").alias("good")).collect()
    weights = [0.0] * buckets
    n_raw, n_good = sum(r["raw"] for r in rows), sum(r["good"] for r in rows)
    for r in rows:
        share = r["raw"] / n_raw
        weights[r["bucket"]] = round(math.log((r["good"] + buckets * share) / (n_good + buckets) / share), 4)
    return weights


def likelihood_ratio(text: Column, weights: list[float]) -> Column:
    """Mean weight of a text's hashed n-grams; 0 for a text without tokens."""
    n = len(weights)
    table = F.split(F.lit(" ".join(map(str, weights))), " ").cast("array<double>")

    def total(t):
        return F.aggregate(
            F.transform(t, lambda x, i: F.get(table, _bucket(n, x)) + F.when(
                i + 1 < F.size(t), F.get(table, _bucket(n, x, F.get(t, i + 1)))).otherwise(F.lit(0.0))),
            F.lit(0.0), lambda a, x: a + x)

    return let(_tokens(text), lambda t: F.when(F.size(t) == 0, F.lit(0.0))
               .otherwise(total(t) / (2 * F.size(t) - 1)))


def quality_verdicts(docs: DataFrame, trusted: DataFrame, threshold: float = -0.25, buckets: int = 16384) -> DataFrame:
    """``docs`` plus the surface counts, base_failed, score and kept.

    base_failed: fewer than 50 words, or over half of the words in repeated
    three-word windows.  A null or empty text has no words, fails and is not
    kept.  Repeated rows get equal verdicts.  Columns of ``docs`` with the
    names of the added ones are replaced; doc_id may be null.
    """
    weights = ngram_weights(docs, trusted, buckets)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (surface_counts(docs)
            .withColumns({"base_failed": failed, "score": likelihood_ratio(F.col("text"), weights)})
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold)))


def trusted_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that the labels table marks as good."""
    return read_table(spark, tables, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return quality_verdicts(docs, trusted_ids(spark, tables)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "score")
