"""Exact nearest neighbours by cosine through int8 product tiles.

Queries and candidates are dealt into tiles of bounded size.  In a tile the unit
vectors are rounded to int8, one matrix product gives all approximate cosines,
and the rounding errors bound how far each is off.  Only pairs whose upper bound
reaches the k-th best lower bound are computed again from the original vectors
in double precision; a heap keeps each query's best.  The tiles' short lists are
merged into the final ranking.  Bounds never exclude a true neighbour, so the
result equals brute force.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from panelspark.sources.tables import read_table

NEIGHBOURS = 5
QUERY_TILE, CANDIDATE_TILE = 1_000, 8_000
_BEST = "query_id bigint, vec_id bigint, score double"


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Norms, int8 values (held as floats, which multiply faster), their scales and error norms."""
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    unit = vectors / norms[:, None]
    scales = np.abs(unit).max(axis=1) / 127
    values = np.rint(unit / scales[:, None])
    errors = np.sqrt(((unit - values * scales[:, None]) ** 2).sum(axis=1))
    # products of int8 values sum exactly in 32-bit floats up to about a thousand dimensions
    return norms, values.astype(np.float32 if vectors.shape[1] <= 1_000 else np.float64), scales, errors


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple]:
    """The ``k`` best ``(query_id, vec_id, cosine)`` of every query among the tile's vectors."""
    query_norms, a, a_scales, a_errors = _rounded(queries)
    norms, b, b_scales, b_errors = _rounded(vectors)
    near = (a @ b.T) * a_scales[:, None] * b_scales
    slack = a_errors[:, None] + (1 + a_errors[:, None]) * b_errors + 1e-5
    near[query_ids[:, None] == ids] = -np.inf
    low = near - slack
    enough = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
    found = []
    for i, row in enumerate((near + slack >= enough[:, None]) & np.isfinite(near)):
        left = np.flatnonzero(row)
        exact = (queries[i] * vectors[left]).sum(axis=1) / (query_norms[i] * norms[left])
        best = heapq.nsmallest(k, zip((-exact).tolist(), ids[left].tolist()))
        found += [(query_ids[i], vec_id, -score) for score, vec_id in best]
    return found


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector, size`` without vectors that are null, zero or hold null or non-finite values."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
            .filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
            .withColumn("size", F.size("vector")))


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest rows for each row where ``is_query`` holds.

    Equal cosines rank by smaller ``vec_id``; a query never finds its own id.
    Vectors of different length are not comparable and never meet."""
    good = usable(vectors)
    queries, total = good.filter(is_query), good.count()
    query_tiles, tiles = 1 + queries.count() // QUERY_TILE, 1 + total // CANDIDATE_TILE
    tile = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select(tile(query_tiles).alias("query_tile"), every(tiles).alias("tile"), "size", "vec_id", "vector")
    right = good.select(every(query_tiles).alias("of_queries"), tile(tiles).alias("of_tile"), F.col("size").alias("of_size"),
                        F.col("vec_id").alias("id"), F.col("vector").alias("values"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(asked) and len(held):
            rows = nearest_in_tile(asked["vec_id"].to_numpy(), np.stack(asked["vector"].tolist()),
                                   held["id"].to_numpy(), np.stack(held["values"].tolist()), k)
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    found = (left.groupBy("query_tile", "tile", "size").cogroup(right.groupBy("of_queries", "of_tile", "of_size"))
             .applyInPandas(search, _BEST))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest rows of ``embeddings`` for every fiftieth id."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
