"""Compress vectors to a few bytes: each part of a vector becomes the index of a codebook entry.

The codebooks are learned by Lloyd's rounds on integers, so results don't depend
on how the rows are dealt or added up.  Every block of vectors has a cover tree
for each part, built once and stored: a node holds a centre, the radius of its
subtree, and the sum of the subtree's vectors.  In a round, a subtree goes as a
whole to the entry nearest to its centre if, by the triangle inequality, no other
entry can be nearer to any of its vectors.  Only the other nodes are opened, and
only vectors in leaves that remain open are compared one by one.

A round sends one sum per entry and component from each task; nothing else
reaches the driver.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapload.fs import run_folder
from snapload.llm.spans import gather
from snapload.sources.tables import read_table

#: Vectors per cover tree, and in a leaf at most (equal vectors always share a leaf).
BLOCK_ROWS, LEAF_ROWS = 4096, 24
#: Components are integers up to this size, so that squared distances fit in 64 bits.
LARGEST = 1 << 26


def squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every point (rows) to every entry (columns), exactly."""
    return (points ** 2).sum(axis=1)[:, None] - 2 * (points @ entries.T) + (entries ** 2).sum(axis=1)


class CoverTree:
    """One part of a block's vectors; the rows of every subtree lie next to each other."""

    def __init__(self, points: np.ndarray):
        order = np.arange(len(points))
        start, end, centre, radius, first = [0], [len(points)], [0], [], []
        for node, row in enumerate(centre):  # grows while it runs
            a, rows = start[node], order[start[node]:end[node]].copy()
            away = ((points[rows] - points[row]) ** 2).sum(axis=1)
            radius.append(int(away.max()))
            first.append(len(centre))
            if len(rows) <= LEAF_ROWS or not radius[node]:
                continue
            # Children cover half the radius each; their centres are further apart than that.
            near = 4 * away <= radius[node]
            while len(rows):
                order[a:a + near.sum()] = rows[near]
                start.append(a)
                centre.append(row)
                a += int(near.sum())
                end.append(a)
                rows = rows[~near]
                if len(rows):
                    row = rows[0]
                    near = 4 * ((points[rows] - points[row]) ** 2).sum(axis=1) <= radius[node]
        self.order, self.points = order, points[order].astype(np.int32)
        self.start, self.size = np.array(start), np.array(end) - np.array(start)
        self.centre, self.radius = points[centre], np.sqrt(np.array(radius, float))
        self.first, self.children = np.array(first), np.diff([*first, len(centre)])
        upto = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points[order], axis=0)])
        self.sums = upto[end] - upto[start]

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Nodes that go as a whole, their entries; positions of all other vectors, and theirs."""
        open_, nodes, to, leaves = np.zeros(1, np.int64), [], [], []
        while len(open_):
            away = squares(self.centre[open_], entries)
            best, at = away.argmin(axis=1), np.arange(len(open_))
            away = np.sqrt(away.astype(float))
            nearest, away[at, best] = away[at, best], np.inf
            radius = self.radius[open_]
            whole = (radius == 0) | ((nearest + 2 * radius) * (1 + 1e-9) < away.min(axis=1))
            nodes.append(open_[whole])
            to.append(best[whole])
            rest = open_[~whole]
            leaves.append(rest[self.children[rest] == 0])
            rest = rest[self.children[rest] > 0]
            open_ = gather(np.arange(len(self.start)), self.first[rest], self.children[rest])
        leaf = np.concatenate(leaves)
        single = gather(np.arange(len(self.order)), self.start[leaf], self.size[leaf])
        return np.concatenate(nodes), np.concatenate(to), single, squares(self.points[single].astype(np.int64), entries).argmin(axis=1)

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """Per entry, the sum of its vectors and, in a last column, their number."""
        nodes, to, single, own = self.assign(entries)
        out = np.zeros((len(entries), entries.shape[1] + 1), np.int64)
        np.add.at(out[:, :-1], to, self.sums[nodes])
        np.add.at(out[:, -1], to, self.size[nodes])
        np.add.at(out[:, :-1], own, self.points[single])
        np.add.at(out[:, -1], own, 1)
        return out

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's entry and its squared distance to it, in the block's own order."""
        nodes, to, single, own = self.assign(entries)
        code, error = np.zeros((2, len(self.order)), np.int64)
        code[self.order[gather(np.arange(len(self.order)), self.start[nodes], self.size[nodes])]] = np.repeat(to, self.size[nodes])
        code[self.order[single]] = own
        error[self.order] = ((self.points - entries[code[self.order]]) ** 2).sum(axis=1)
        return code, error


def usable(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    return vector.isNotNull() & F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))


def _blocks(vectors: DataFrame, parts: int, label: str) -> DataFrame:
    """A row for each block: ids, labels and the cover trees of all parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, len(whole), BLOCK_ROWS):
                batch = whole.slice(i, BLOCK_ROWS)
                x = pc.list_flatten(batch.column(2)).to_numpy(zero_copy_only=False).reshape(len(batch), parts, -1)
                trees = pickle.dumps([CoverTree(x[:, p]) for p in range(parts)])
                ends = pa.array([0, len(batch)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(pa.ListArray.from_arrays(ends, batch.column(c)) for c in (0, 1)), pa.array([trees], pa.binary())],
                    ["ids", "labels", "trees"])

    return vectors.mapInArrow(run, f"ids array<long>, labels array<{label}>, trees binary")


def _round(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round; an entry without vectors stays."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            for trees in batch.column(0):
                total += [tree.totals(book) for tree, book in zip(pickle.loads(trees.as_py()), books)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["slot", "total"])

    added = blocks.select("trees").mapInArrow(run, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total")).toPandas()
    total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
    total.ravel()[added["slot"].to_numpy()] = added["total"].to_numpy()
    count = total[..., -1:]
    return np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books)


def compress_vectors(spark: SparkSession, vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
                     scale: int = 4096) -> DataFrame:
    """(vec_id, label, code, error, codebooks_sha256) of every usable row of (vec_id, embedding, label).

    Vectors that are null or hold null or non-finite components are left out.
    Components count as floor(scale * component), at most ``LARGEST`` either way.
    The codebooks start from the vectors with the smallest vec_ids; with fewer
    than ``entries`` vectors they are that much smaller.  Shorter vectors count
    as filled up with zeros.  The code has two hex digits for each part, error
    is the squared distance to what the code stands for.  Repeated rows count
    each.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has two hex digits: 1 to 256 entries")
    path, label = run_folder(spark, "vector-codes"), vectors.schema["label"].dataType.simpleString()
    x = F.transform("embedding", lambda v: v.cast("double"))
    kept = vectors.select(F.col("vec_id").cast("long"), "label", x.alias("x")).where(usable(F.col("x")))
    longest = kept.agg(F.max(F.size("x"))).first()[0]
    if longest is None:
        return spark.createDataFrame([], f"vec_id long, label {label}, code string, error long, codebooks_sha256 string")
    width = parts * max(1, -(-longest // parts))
    whole = F.transform("x", lambda v: F.floor(F.greatest(F.least(scale * v, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))))
    filled = F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x")))
    kept = kept.select("vec_id", "label", filled.alias("x"))

    first = kept.orderBy(F.asc_nulls_last("vec_id"), "x").limit(entries).select("x").collect()
    books = np.array([r["x"] for r in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)
    _blocks(kept, parts, label).write.parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")
    for _ in range(rounds):
        books = _round(blocks, books)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, trees in enumerate(batch.column(2)):
                coded = [tree.codes(book) for tree, book in zip(pickle.loads(trees.as_py()), books)]
                digits = np.stack([c for c, _ in coded], axis=1).astype(np.uint8).tobytes().hex()
                code = [digits[k:k + 2 * parts] for k in range(0, len(digits), 2 * parts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i].values, batch.column(1)[i].values, pa.array(code), pa.array(sum(e for _, e in coded))],
                    ["vec_id", "label", "code", "error"])

    return (blocks.mapInArrow(encode, f"vec_id long, label {label}, code string, error long")
            .withColumn("codebooks_sha256", F.lit(digest)))


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Codes of all embeddings, with the error added up over each label."""
    path = f"{run_folder(spark, 'embedding-codes')}/codes"
    compress_vectors(spark, read_table(spark, tables, "embeddings")).write.parquet(path)
    codes = spark.read.parquet(path)
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", "codebooks_sha256"))
