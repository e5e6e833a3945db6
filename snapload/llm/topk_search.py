"""Exact top-k search by inner product, reading sorted lists without random access.

Vectors are dealt into blocks of bounded size.  In a block, each dimension is
one list of all vectors sorted by that component.  A query reads every list
from the end that adds most to its score, all to one depth.  What has been read
bounds each vector's score from below (the rest at each list's worst) and from
above (the rest at each list's current value).  Reading stops when no vector
outside the best k can still reach them; those that can get their final scores.
The best k of each block then meet in one ranking per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapload.sources.tables import read_table

#: Vectors per block, of candidates and of queries.
BLOCK_ROWS = 4096
#: Queries whose bounds are held at once.
QUERIES_AT_ONCE = 256


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, x): components as floor(256 * component), for vectors without null or non-finite ones."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(usable)
            .select(F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(256 * v)).alias("x")))


class SortedLists:
    """A block's vectors as one sorted list per dimension."""

    def __init__(self, x: np.ndarray):
        self.x = x.astype(float)
        self.lists = np.sort(self.x, axis=0)

    def candidates(self, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
        """(query, rows) for each query: the rows with its k best scores, ties included, and maybe more.

        All queries read the lists to the same depth, so their bounds are
        matrix products.  Each pass halves what is unread; settled queries leave.
        """
        n = len(self.x)
        if n <= k:
            yield from ((i, np.arange(n)) for i in range(len(queries)))
            return
        up, down = np.maximum(queries, 0).astype(float), np.minimum(queries, 0).astype(float)
        slack = 1e-9 * np.abs(self.x).max(initial=0) * np.abs(queries).sum(axis=1)  # bounds are sums of floats
        todo, unread = np.arange(len(queries)), n // 2
        while len(todo):
            top, bottom = self.lists[unread], self.lists[n - 1 - unread]  # the last values read from either end
            upper = up[todo] @ np.maximum(self.x, top).T + down[todo] @ np.minimum(self.x, bottom).T
            lower = (up[todo] @ np.where(self.x >= top, self.x, self.lists[0]).T
                     + down[todo] @ np.where(self.x <= bottom, self.x, self.lists[-1]).T)
            kth = np.partition(lower, n - k, axis=1)[:, n - k]
            open_ = upper >= (kth - slack[todo])[:, None]
            settled = (open_.sum(axis=1) <= max(2 * k, n // 16)) | (unread == 0)
            yield from ((int(todo[i]), np.flatnonzero(open_[i])) for i in np.flatnonzero(settled))
            todo, unread = todo[~settled], unread // 2


def _matrix(vectors: pa.Table) -> np.ndarray:
    return pc.list_flatten(vectors["x"]).to_numpy().reshape(vectors.num_rows, -1)


def _search(k: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = []
        if queries.num_rows and vectors.num_rows:
            ids, x = vectors["vec_id"].to_numpy(), _matrix(vectors)
            lists = SortedLists(x)
            query_ids, q = queries["vec_id"].to_numpy(), _matrix(queries)
            for a in range(0, len(q), QUERIES_AT_ONCE):
                for i, rows in lists.candidates(q[a:a + QUERIES_AT_ONCE], k + 1):  # one more: the query itself may be there
                    rows = rows[ids[rows] != query_ids[a + i]]
                    scores = x[rows] @ q[a + i]
                    best = np.lexsort((ids[rows], -scores))[:k]
                    out += zip([query_ids[a + i]] * len(best), ids[rows][best], scores[best])
        columns = list(zip(*out)) or [[]] * 3
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})
    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other vectors of each query, ties to the smaller vec_id.

    Both inputs have (vec_id, x).  Only vectors of the query's length are
    compared.  Repeated rows count once.  A query without other vectors has no rows.
    """
    def dealt(rows: DataFrame, own: str, other: str, copies: int, n: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))))

    vectors, queries = (t.dropDuplicates(["vec_id"]).withColumn("d", F.size("x")) for t in (vectors, queries))
    nv, nq = (max(1, -(-t.count() // BLOCK_ROWS)) for t in (vectors, queries))
    keys = ["d", "vb", "qb"]
    found = (dealt(queries, "qb", "vb", nv, nq).groupBy(*keys)
             .cogroup(dealt(vectors, "vb", "qb", nq, nv).groupBy(*keys))
             .applyInArrow(_search(k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest others of every fiftieth vector, among all vectors."""
    vectors = integer_vectors(read_table(spark, tables, "embeddings"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
