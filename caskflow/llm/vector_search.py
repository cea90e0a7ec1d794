"""Exact nearest vectors by inner product, with vector-approximation files.

Vectors are dealt into blocks.  In a block each component is known by the cell of
a coarse grid that it falls in, which bounds every inner product from above.
Queries scan the cells, then read exact vectors in the order of their bounds,
until no bound left reaches the k-th best score found.  Blocks send on their k
best only, so the merge is small."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 16
BLOCK_ROWS = 8192
QUERY_ROWS = 1024
SCALE = 256


def _matrix(table: pa.Table) -> np.ndarray:
    return np.array(table.column("vector").combine_chunks().flatten()).reshape(table.num_rows, -1)


def nearest_in_block(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, ids: np.ndarray,
                     k: int) -> tuple[np.ndarray, np.ndarray]:
    """(query row, vector row) of the k best vectors for each query.  ``own``
    holds the id that a query must not return; smaller ``ids`` win ties."""
    low = vectors.min(axis=0).astype(float)
    step = (vectors.max(axis=0) - low) / CELLS + 1e-9
    cell = np.minimum(((vectors - low) / step).astype(np.int8), CELLS - 1)
    floor, ceiling = low + cell * step, low + (cell + 1) * step
    up, down = np.maximum(queries, 0).astype(float), np.minimum(queries, 0).astype(float)
    bound = up @ ceiling.T + down @ floor.T
    bound += 1e-6 * (1 + np.abs(bound))
    bound[own[:, None] == ids[None, :]] = -np.inf
    left, depth, found = np.arange(len(queries)), min(8 * k, len(vectors)), []
    while len(left):
        part = bound[left]
        read = np.argpartition(-part, depth - 1, axis=1)[:, :depth]
        score = np.einsum("qd,qrd->qr", queries[left], vectors[read])
        allowed = np.isfinite(np.take_along_axis(part, read, axis=1))
        order = np.lexsort((ids[read], -score, ~allowed), axis=1)[:, :k]
        best, fine = np.take_along_axis(read, order, 1), np.take_along_axis(allowed, order, 1)
        last = np.where(fine[:, -1] & (order.shape[1] == k),
                        np.take_along_axis(score, order, 1)[:, -1], -np.inf)
        np.put_along_axis(part, read, -np.inf, axis=1)
        sure = (part.max(axis=1) < last) | (depth == len(vectors))
        rows = np.repeat(left[sure], best.shape[1]).reshape(-1, best.shape[1])
        found.append((rows[fine[sure]], best[sure][fine[sure]]))
        left, depth = left[~sure], min(4 * depth, len(vectors))
        # Wide reads go in smaller groups of queries to keep memory even.
        if depth * len(left) > 1 << 18 and len(left) > 1:
            group = max(1, (1 << 18) // depth)
            for start in range(0, len(left), group):
                rows = left[start:start + group]
                at, vec = _all_scores(queries[rows], vectors, own[rows], ids, k)
                found.append((rows[at], vec))
            break
    return tuple(np.concatenate(x) for x in zip(*found))


def _all_scores(queries, vectors, own, ids, k):
    """The k best by reading every vector, for queries whose bounds tie widely."""
    score = queries @ vectors.T
    allowed = own[:, None] != ids[None, :]
    order = np.lexsort((np.broadcast_to(ids, score.shape), -score, ~allowed), axis=1)[:, :k]
    fine = np.take_along_axis(allowed, order, axis=1)
    return np.nonzero(fine)[0], order[fine]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row
    of ``queries``: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Both have ``vec_id`` and ``vector`` (whole numbers, all of one length).  A query
    never returns its own id.  Ties go to the smaller id.  With fewer rows than
    ``k`` all are returned.  Each of the two sides is dealt into blocks of bounded
    size, and every pair of blocks is one unit of work."""
    rows, asked = vectors.count(), queries.count()
    across, down = max(1, -(-rows // BLOCK_ROWS)), max(1, -(-asked // QUERY_ROWS))
    block = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = queries.select("vec_id", "vector", block(down, 1).alias("q"), every(across).alias("v"))
    right = vectors.select("vec_id", "vector", every(down).alias("q"), block(across, 2).alias("v"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not asked.num_rows or not held.num_rows:
            empty = np.zeros(0, dtype=np.int64)
            return pa.table({"query_id": empty, "vec_id": empty, "score": empty})
        own, ids = (np.array(t.column("vec_id")) for t in (asked, held))
        q, v = _matrix(asked), _matrix(held)
        at, best = nearest_in_block(q, v, own, ids, k)
        return pa.table({"query_id": own[at], "vec_id": ids[best],
                         "score": np.einsum("nd,nd->n", q[at], v[best])})

    found = left.groupBy("q", "v").cogroup(right.groupBy("q", "v")).applyInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, sf_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The five nearest embeddings of each vector whose id is divisible by 50.

    Components become floor(256 * x).  Vectors that are NULL or hold a NULL or
    non-finite component take no part."""
    value = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").where(
        F.col("embedding").isNotNull() & F.col("vec_id").isNotNull()).where(finite).select(
        "vec_id", F.transform(value, lambda x: F.floor(x * SCALE)).alias("vector"))
    return nearest_vectors(rows, rows.where(F.col("vec_id") % every == 0), k)
