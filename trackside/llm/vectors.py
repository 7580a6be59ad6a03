"""Searches of every query vector against every stored vector, tile by tile.

Vectors are dealt to blocks and shards of a fixed size; a tile is one block of
queries with one shard of stored vectors and yields each query's best. The
lists of a query are merged over ever larger groups of shards.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
#: Lists merged at once.
FAN_IN = 64

#: Takes query vectors, stored ids and vectors; returns (query row, stored id, score) of each query's best.
TileSearch = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(rows: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, without null ids and vectors that are null, empty or not finite.

    Of rows that repeat an id the one with the smallest vector counts.
    """
    vector = F.col("embedding")
    unfit = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"))
        .where(F.col("vec_id").isNotNull() & (F.size(vector) > 0) & ~unfit)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _as_matrices(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors by the vectors' number of components."""
    ids = table.column(0).to_numpy()
    vectors = table.column(1).combine_chunks()
    bounds = vectors.offsets.to_numpy()
    flat = vectors.values.to_numpy()
    sizes = np.diff(bounds)
    out = {}
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        rows = rows[np.argsort(ids[rows], kind="stable")]
        out[int(size)] = ids[rows], flat[bounds[rows][:, None] + np.arange(size)]
    return out


def search_tiles(
    stored_vectors: DataFrame, queries: DataFrame, search: TileSearch, k: int, score_type: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's k best by score, ties to the smaller id.

    Both inputs have ``vec_id`` and ``embedding``; a query never finds its own id.
    """
    queries = queries.toDF("query_id", "query")
    blocks = -(-queries.count() // block_rows) or 1
    shards = -(-stored_vectors.count() // block_rows) or 1

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        part = F.pmod(F.xxhash64(rows.columns[0]), F.lit(parts)).cast("int").alias(own)
        return rows.select("*", part, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def best_of_tile(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(left) and len(right):
            candidates = _as_matrices(right)
            for size, (query_ids, q) in _as_matrices(left).items():
                if size in candidates:
                    row, vec_ids, scores = search(query_ids, q, *candidates[size])
                    found.append((query_ids[row], vec_ids, scores))
        columns = [np.concatenate(c) for c in zip(*(found[1:] or found), strict=True)]
        return pa.table(
            {
                "shard": pa.array(np.full(len(columns[0]), key[1].as_py(), np.int32)),
                "query_id": columns[0],
                "vec_id": columns[1],
                "score": pa.array(columns[2]).cast(pa.int64() if score_type == "long" else pa.float64()),
            }
        )

    best = (
        dealt(queries, "block", blocks, "shard", shards)
        .groupBy("block", "shard")
        .cogroup(dealt(stored_vectors, "shard", shards, "block", blocks).groupBy("block", "shard"))
        .applyInArrow(best_of_tile, f"shard int, query_id long, vec_id long, score {score_type}")
    )
    first = (F.desc("score"), F.asc("vec_id"))
    while shards > FAN_IN:
        shards = -(-shards // FAN_IN)
        best = best.withColumn("shard", F.floor(F.col("shard") / FAN_IN).cast("int"))
        place = F.row_number().over(Window.partitionBy("query_id", "shard").orderBy(*first))
        best = best.withColumn("rank", place).where(F.col("rank") <= k).drop("rank")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(*first))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
