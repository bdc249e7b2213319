"""Exact top-k inner products by block-at-a-time pruning.

Vectors become integers and are packed into blocks. A block's largest and
smallest value of each dimension bound every score in it. A query visits blocks
in order of their bounds, scores each as a whole from its stored vectors, and
stops once the next bound lies below its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def quantized(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of every component."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor empty, and all its components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, finite)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row the k highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search_blocks(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
                  block_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids, best first, of each query's top k among ``vectors``; missing places score -inf.

    Rows with the query's own id are no candidates.
    """
    cuts = range(0, len(ids), block_rows)
    high = np.stack([vectors[a:a + block_rows].max(0) for a in cuts])
    low = np.stack([vectors[a:a + block_rows].min(0) for a in cuts])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    visits = np.argsort(-bounds, axis=1, kind="stable")
    top = np.full((len(queries), k), -np.inf)
    top_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    for turn in range(len(cuts)):
        block = visits[:, turn]
        open_queries = np.flatnonzero(bounds[np.arange(len(queries)), block] >= top[:, -1])
        if not len(open_queries):
            break
        for b in np.unique(block[open_queries]):
            rows = open_queries[block[open_queries] == b]
            part = slice(b * block_rows, (b + 1) * block_rows)
            scores = queries[rows] @ vectors[part].T
            scores[query_ids[rows, None] == ids[None, part]] = -np.inf
            # Nothing below the k-th best so far can enter.
            width = min(k, scores.shape[1])
            kth = np.partition(scores, -width, axis=1)[:, -width]
            for row, line, least in zip(rows, scores, np.maximum(kth, top[rows, -1]), strict=True):
                new = np.flatnonzero((line >= least) & (line > -np.inf))
                if len(new):
                    both = np.concatenate([top[row], line[new]])[None]
                    both_ids = np.concatenate([top_ids[row], ids[part][new]])[None]
                    top[row], top_ids[row] = (x[0] for x in _best(both, both_ids, k))
    return top, top_ids


def top_k(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 20,
          rows_per_task: int = 16_384, block_rows: int = 512) -> DataFrame:
    """The k best rows for every query: (``query_id``, ``rank`` from 1, key, ``score``).

    Both tables have ``key`` and an integer array ``vector`` of one common
    length, whose scores stay below 2 ** 53. Vectors and queries are dealt to a
    grid of tasks by hash; a task holds about ``rows_per_task`` of each, so
    memory stays bounded while the grid grows. A row that repeats a key is a
    candidate of its own; an empty table gives an empty result.
    """
    row_groups = max(1, -(-vectors.count() // rows_per_task))
    query_groups = max(1, -(-queries.count() // rows_per_task))

    def dealt(table: DataFrame, own: str, own_groups: int, other: str, other_groups: int) -> DataFrame:
        return table.select(F.col(key).alias("id"), F.col(vector).alias("vector"),
                            F.pmod(F.xxhash64(key), F.lit(own_groups)).cast("int").alias(own),
                            F.explode(F.array(*[F.lit(g) for g in range(other_groups)])).alias(other))

    def search(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or there.empty:
            return pd.DataFrame({"query_id": [], "found": [], "score": []}).astype("int64")
        # Vectors that point the same way share blocks, which tightens the bounds.
        matrix = _matrix(there["vector"])
        order = np.lexsort((matrix > 0).T[:12])
        query_ids = asked["id"].to_numpy(np.int64)
        scores, ids = search_blocks(query_ids, _matrix(asked["vector"]), there["id"].to_numpy(np.int64)[order],
                                    matrix[order], k, block_rows)
        real = scores > -np.inf
        return pd.DataFrame({"query_id": np.repeat(query_ids, k)[real.ravel()], "found": ids[real],
                             "score": scores[real].astype(np.int64)})

    asked = dealt(queries, "query_group", query_groups, "row_group", row_groups)
    there = dealt(vectors, "row_group", row_groups, "query_group", query_groups)
    grid = ["query_group", "row_group"]
    found = asked.groupBy(*grid).cogroup(there.groupBy(*grid)).applyInPandas(
        search, "query_id long, found long, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "found")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("found").alias(key), "score"))
