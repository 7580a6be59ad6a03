"""Exact top-k search by integer inner product.

A tile is one matrix product of a block of queries and a shard of vectors; a
partial selection keeps each query's best of the tile.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.llm.storage import stored
from trackside.llm.vectors import search_tiles, usable_vectors

_EXACT = 2.0**53


def _inner_products(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Exact products of whole numbers: as doubles where they hold them, else as 64-bit integers."""
    if np.abs(q).max() * np.abs(c).max() * q.shape[1] < _EXACT:
        return q @ c.T
    return q.astype(np.int64) @ c.astype(np.int64).T


def best_in_tile(
    query_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, c: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best of a tile; ``ids`` ascend, so of equal scores the first are kept."""
    scores = _inner_products(q, c)
    rows, columns = [], []
    own = np.searchsorted(ids, query_ids)
    for i, row in enumerate(scores):
        at = own[i]
        others = np.delete(row, at) if at < len(ids) and ids[at] == query_ids[i] else row
        shift = at if len(others) < len(row) else len(row)
        if len(others) > k:
            least = np.partition(others, len(others) - k)[len(others) - k]
            above = np.flatnonzero(others > least)
            chosen = np.concatenate([above, np.flatnonzero(others == least)[: k - len(above)]])
        else:
            chosen = np.arange(len(others))
        rows.append(np.full(len(chosen), i))
        columns.append(chosen + (chosen >= shift))
    row, column = np.concatenate(rows), np.concatenate(columns)
    return row, ids[column], scores[row, column]


def largest_inner_products(
    rows: DataFrame, is_query: F.Column, k: int, scale: float = 64, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """Each query's k rows of largest inner product after turning each component x into floor(scale * x).

    Queries are the rows for which ``is_query`` (over ``vec_id``) holds; all rows
    but the query's own are searched. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller id. Vectors that are null,
    empty or hold a null or non-finite component take no part, vectors of
    different lengths never meet, and a repeated id counts once. Scores must
    fit a 64-bit integer.
    """
    whole = usable_vectors(rows, vec_id, embedding).withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(x * F.lit(float(scale))).cast("double"))
    )
    whole = stored(whole, "vectors")
    return search_tiles(whole, whole.where(is_query), partial(best_in_tile, k=k), k, "long")
