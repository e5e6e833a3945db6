"""Draw documents that read like a target collection, by importance resampling.

Features are hashed words and pairs of neighbouring words.  A bucket's gain is
the logarithm of how much more often the target has it than the corpus, and a
document's weight is the mean gain of its features.  Adding Gumbel noise to the
weights and taking the highest scores is a weighted draw without replacement.
The noise comes from a hash of the document's id, so reruns draw the same.

Texts are worked off many at once: joined with a separator that no word
contains, one regular expression finds the words of all of them, and the
documents' offsets tell which neighbours belong to different texts.

Only counts reach the driver: one per bucket, and one per distinct score.
Scores are whole numbers within a few ten thousand, whatever the corpus holds.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapload.fs import run_folder
from snapload.llm.spans import BLOCK, blocks
from snapload.sources.tables import read_table

#: Words of lower-cased UTF-8: ASCII letters and digits, and all that isn't ASCII.
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
_OUTSIDE = re.compile(rb"[^0-9a-z\x80-\xff]")
_INSIDE = np.array([WORDS.match(bytes([b])) is not None for b in range(256)])
SEPARATOR = b"\n"


class Features:
    """Hashed features of the texts in a block, in text order."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, buckets: int):
        raw = data.tobytes()
        joined = SEPARATOR.join([raw[a:b] for a, b in zip(offsets[:-1], offsets[1:])]).lower()
        inside = _INSIDE[np.frombuffer(joined, np.uint8)]
        starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        #: Number of words before each text, and in all.
        self.upto = np.searchsorted(starts, offsets + np.arange(len(offsets)))
        words, pairs, last = [], [], 0
        for part in _parts(joined):
            # A pair's hash goes on from that of its first word, over a space and the second word.
            own = list(map(crc32, part))
            pairs.append(np.array(list(map(crc32, part, map(crc32, repeat(b" "), [last, *own[:-1]]))), np.int64))
            words.append(np.array(own, np.int64))
            last = own[-1]
        self.words, self.pairs = (np.concatenate(x) % buckets if x else np.zeros(0, np.int64) for x in (words, pairs))
        #: Whether a word and the one before it are in the same text.
        self.paired = np.ones(len(self.words) + 1, bool)
        self.paired[self.upto] = False
        self.paired = self.paired[:-1]

    def counts(self, buckets: int) -> np.ndarray:
        return np.bincount(self.words, minlength=buckets) + np.bincount(self.pairs[self.paired], minlength=buckets)

    def sums(self, gains: np.ndarray) -> np.ndarray:
        """Each text's sum of gains over its features."""
        upto = np.concatenate([[0], np.cumsum(gains[self.words] + np.where(self.paired, gains[self.pairs], 0))])
        return np.diff(upto[self.upto])


def _parts(joined: bytes) -> Iterator[list[bytes]]:
    """All words, about a block's bytes at a time, so that a very long text doesn't hold millions of them at once."""
    at = 0
    while at < len(joined):
        cut = _OUTSIDE.search(joined, at + BLOCK)
        end = cut.start() if cut else len(joined)
        if found := WORDS.findall(joined, at, end):
            yield found
        at = end


def feature_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, data, offsets in blocks(batch.column(0)):
                total += Features(data, offsets, buckets).counts(buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets, np.int64)
    out[counted["bucket"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between both smoothed distributions, rounded down."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def gumbel(doc_id: int, seed: int) -> int:
    """Thousandths of a Gumbel variate that depends on the id and the seed alone."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of every row of (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, data, offsets in blocks(batch.column(1)):
                features = Features(data, offsets, len(gains))
                n_words = np.diff(features.upto)
                n = np.maximum(2 * n_words - 1, 0)
                weight = features.sums(gains) // np.maximum(n, 1)
                ids = batch.column(0).slice(i, len(n))
                score = [None if d is None else w + gumbel(d, seed) for d, w in zip(ids.to_pylist(), weight.tolist())]
                yield pa.RecordBatch.from_arrays([ids, pa.array(n_words), pa.array(n), pa.array(weight), pa.array(score, pa.int64())],
                                                 ["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long, score long")


def resample(spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20,
             buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row of ``docs`` (doc_id, text).

    ``target`` has a column ``text``.  Of the documents with ``min_words`` words
    or more, ``percent`` % are drawn; rank is their place by score, ties to the
    smaller doc_id, and null for all others.  A null or empty text has no
    features and weighs 0.  Rows without a doc_id have no score and are never
    drawn; repeated rows count each.  An empty target makes all weights follow
    the smoothing alone.
    """
    gains = bucket_gains(feature_counts(docs, buckets), feature_counts(target, buckets))
    path = f"{run_folder(spark, 'resampling')}/scored"
    score_documents(docs, gains, seed).write.parquet(path)
    scored = spark.read.parquet(path)
    fit = F.coalesce((F.col("n_words") >= min_words) & F.col("score").isNotNull(), F.lit(False))

    # Places start after all higher scores; the lowest score drawn is cut within.
    by_score = scored.where(fit).groupBy("score").count().toPandas().sort_values("score", ascending=False)
    upto = by_score["count"].cumsum()
    before, drawn = upto - by_score["count"], percent * int(by_score["count"].sum()) // 100
    higher = [(int(s), int(n)) for s, n in zip(by_score["score"], before) if n < drawn]
    lowest = higher[-1][0] if higher else None
    reaches = fit & (F.col("score") >= F.lit(lowest).cast("long")) if higher else F.lit(False)
    same = Window.partitionBy("score").orderBy("doc_id", "n_features", "weight")
    place = F.col("before") + F.row_number().over(same)
    placed = (scored.where(reaches).join(F.broadcast(spark.createDataFrame(higher, "score long, before long")), "score")
              .withColumn("place", place).withColumn("rank", F.when(F.col("place") <= drawn, F.col("place"))))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return placed.select(columns).unionByName(scored.where(~reaches).withColumn("rank", F.lit(None).cast("long")).select(columns))


def documents_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """Draw a quarter of all documents towards the texts of the benchmark."""
    return resample(spark, read_table(spark, tables, "documents").select("doc_id", "text"),
                    read_table(spark, tables, "benchmark").select("text"))
