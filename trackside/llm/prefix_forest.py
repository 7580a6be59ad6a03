"""Approximate nearest neighbours by a forest of sorted hash strings.

Each tree hashes a vector to a long string of bits, the sides of random
hyperplanes, and keeps the strings sorted. A query descends each tree to its
longest matching prefix and then ascends all trees together, one bit at a
time, until the rows that share a prefix of that length in any tree are
enough. Their exact cosines decide.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.llm.storage import stored
from trackside.llm.vectors import search_tiles, usable_vectors

TREES = 48
BITS = 32
#: Share of a shard's rows that a query collects at least. Vectors whose nearest neighbours are hardly nearer than
#: chance, the hardest case, need nearly half for a recall of 0.9; clustered ones need far fewer.
SHARE = 0.45
SHARD_ROWS = 8192


def hash_strings(vectors: np.ndarray, trees: int = TREES, seed: int = 0) -> np.ndarray:
    """One 32-bit string per vector and tree."""
    planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], trees * BITS))
    sides = np.packbits(vectors @ planes > 0, axis=1)
    return sides.reshape(len(vectors), trees, BITS // 8).view(">u4")[:, :, 0].astype(np.uint64)


def nearest_in_shard(
    query_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, c: np.ndarray, k: int, share: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k nearest rows of a shard among those the forest finds."""
    lengths, query_lengths = np.linalg.norm(c, axis=1), np.linalg.norm(q, axis=1)
    strings, wanted = hash_strings(c), hash_strings(q)
    orders = np.argsort(strings, axis=0, kind="stable").T
    trees = [strings[order, t] for t, order in enumerate(orders)]
    enough = min(len(ids), int(np.ceil(share * len(ids))) + 2 * k + 1)
    waiting = np.arange(len(q))
    rows, columns, scores = [], [], []
    for shared in range(BITS, -1, -1):
        span = np.uint64(1 << (BITS - shared))
        low = wanted[waiting] // span * span
        begin = np.array([np.searchsorted(tree, low[:, t]) for t, tree in enumerate(trees)])
        end = np.array([np.searchsorted(tree, low[:, t] + span) for t, tree in enumerate(trees)])
        again = (end - begin).sum(axis=0) < enough
        for i in np.flatnonzero(~again):
            found = np.zeros(len(ids), dtype=bool)
            for t, order in enumerate(orders):
                found[order[begin[t, i] : end[t, i]]] = True
            near = np.flatnonzero(found)
            if len(near) < enough:
                again[i] = True
                continue
            row = waiting[i]
            near = near[ids[near] != query_ids[row]]
            about = c[near] @ q[row] / lengths[near]
            if len(near) > k:
                least = np.partition(about, len(about) - k)[len(about) - k]
                near = near[about >= least - 1e-9 * query_lengths[row]]
            # Summed row by row, equal vectors get equal scores.
            exact = (c[near] * q[row]).sum(axis=1) / (lengths[near] * query_lengths[row])
            best = np.lexsort((ids[near], -exact))[:k]
            rows.append(np.full(len(best), row))
            columns.append(near[best])
            scores.append(exact[best])
        waiting = waiting[again]
        if not len(waiting):
            break
    return np.concatenate(rows), ids[np.concatenate(columns)], np.concatenate(scores)


def nearest_neighbours(
    rows: DataFrame, is_query: F.Column, k: int, share: float = SHARE, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """Each query's k nearest rows found, by the cosine of the original vectors.

    Queries are the rows for which ``is_query`` (over ``vec_id``) holds; all rows
    but the query's own can be found. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller id. Vectors that are null,
    empty, zero or hold a null or non-finite component take no part, vectors of
    different lengths never meet, and a repeated id counts once.
    """
    usable = stored(
        usable_vectors(rows, vec_id, embedding).where(F.exists("embedding", lambda x: x != 0)), "vectors"
    )
    search = partial(nearest_in_shard, k=k, share=share)
    return search_tiles(usable, usable.where(is_query), search, k, "double", SHARD_ROWS)
