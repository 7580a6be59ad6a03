"""Ranked lexical search by scanning documents for the terms of all items at once.

There is no index of the documents. The terms of the searched items form one
Aho-Corasick automaton, guarded by a space on either side so that only whole
terms match, and every document runs through it. A first scan counts how many
documents hold each term, a second one scores: each term that is found adds to
the items that contain it, and each task keeps the best documents per item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackside.llm.storage import small_batches, stored
from trackside.llm.text import folded_terms, row_slices, utf8_bytes

#: Bytes of item texts in one automaton, about. More items are searched in blocks, each with scans of its own.
BLOCK_BYTES = 16 << 20
#: Bytes of documents matched at a time, and scores of documents by item held at a time.
SLICE_BYTES = 4 << 20
SLICE_SCORES = 1 << 22
#: Tasks whose best lists are merged at once.
FAN_IN = 64
_DOCUMENTS, _TERMS = -1, -2
_BEST = "part long, item_id long, doc_id long, score long"

#: Terms as bytes, and per term the positions of the items that contain it.
Items = tuple[list[bytes], list[np.ndarray]]
#: Documents, their terms found and how often, from a slice of documents.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


def item_terms(texts: list[tuple[int, str | None]]) -> tuple[np.ndarray, Items]:
    """The items' ids, and the terms with the items that contain them; texts that repeat an id are one item."""
    ids = sorted({i for i, _ in texts})
    place = {i: at for at, i in enumerate(ids)}
    holders: dict[bytes, set[int]] = {}
    for i, text in texts:
        for term in folded_terms(np.frombuffer((text or "").encode(), np.uint8)).tobytes().split():
            holders.setdefault(term, set()).add(place[i])
    terms = sorted(holders)
    return np.array(ids, np.int64), (terms, [np.array(sorted(holders[t]), np.int64) for t in terms])


def term_matcher(terms: list[bytes]) -> Callable[[np.ndarray, np.ndarray], Hits]:
    """A function that counts the terms in texts given as folded bytes and the start of each text, with the end last."""
    import ahocorasick

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for i, term in enumerate(terms):
        automaton.add_word(f" {term.decode('latin-1')} ", i)
    automaton.make_automaton()
    pair = np.dtype([("end", np.int64), ("term", np.int64)])

    def match(data: np.ndarray, bounds: np.ndarray) -> Hits:
        # Two spaces part the texts, so a term at the end of one can't run on into the next.
        spaced = np.insert(data, np.repeat(bounds, 2), 32)
        found = np.fromiter(automaton.iter(spaced.tobytes().decode("latin-1")), pair)
        document = np.searchsorted(bounds + 2 * np.arange(len(bounds)), found["end"]) - 1
        keys, times = np.unique(document * len(terms) + found["term"], return_counts=True)
        return keys // len(terms), keys % len(terms), times

    return match


def _slices(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, folded bytes, bounds and numbers of terms of a few documents at a time; ``most`` limits their number."""
    for batch in batches:
        data, bounds = utf8_bytes(batch.column(1))
        ids = batch.column(0).to_numpy()
        for low, high in row_slices(bounds, SLICE_BYTES, most):
            part, starts = folded_terms(data[bounds[low] : bounds[high]]), bounds[low : high + 1] - bounds[low]
            word = np.append(part != 32, False)
            first = word & ~np.insert(word[:-1], 0, False)
            first[starts] = word[starts]
            before = np.insert(np.cumsum(first), 0, 0)
            yield ids[low:high], part, starts, np.diff(before[starts])


def _best(item: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each item's k rows of highest score, ties to the smaller id, in order."""
    order = np.lexsort((ids, -score, item))
    item, ids, score = item[order], ids[order], score[order]
    first = np.flatnonzero(np.append(True, item[1:] != item[:-1])[: len(item)])
    place = np.arange(len(item)) - np.repeat(first, np.diff(np.append(first, len(item))))
    return item[place < k], ids[place < k], score[place < k]


def _search_block(docs: DataFrame, texts: list[tuple[int, str | None]], k: int) -> DataFrame:
    item_ids, items = item_terms(texts)
    if not items[0]:
        return docs.sparkSession.createDataFrame([], _BEST)
    shared = docs.sparkSession.sparkContext.broadcast(items)
    n_items, n_terms = len(item_ids), len(items[0])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = term_matcher(shared.value[0])
        holding, documents, terms = np.zeros(n_terms, np.int64), 0, 0
        for _, data, bounds, sizes in _slices(batches, SLICE_SCORES):
            holding += np.bincount(match(data, bounds)[1], minlength=n_terms)
            documents, terms = documents + np.count_nonzero(sizes), terms + sizes.sum()
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array([_DOCUMENTS, _TERMS, *held]), pa.array([documents, terms, *holding[held]])], names=["term", "n"]
        )

    counts = dict(docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    documents, terms = counts.pop(_DOCUMENTS, 0), counts.pop(_TERMS, 0)
    holding = np.array([counts.get(i, 0) for i in range(n_terms)], dtype=np.float64)
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = term_matcher(shared.value[0])
        holders = shared.value[1]
        held_by = np.concatenate(holders) if holders else np.empty(0, np.int64)
        sizes_of = np.array([len(h) for h in holders], np.int64)
        starts_of = np.cumsum(sizes_of) - sizes_of
        best = (np.empty(0, np.int64),) * 3
        least = np.ones(n_items, np.int64)
        for ids, data, bounds, sizes in _slices(batches, max(1, SLICE_SCORES // max(n_items, 1))):
            document, term, times = match(data, bounds)
            length = 10 + 90 * sizes * documents // max(terms, 1)
            value = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[document]))
            fan = sizes_of[term]
            offset = np.arange(fan.sum()) - np.repeat(np.cumsum(fan) - fan, fan)
            scores = np.zeros(len(ids) * n_items, np.int64)
            at = np.repeat(document * n_items, fan) + held_by[np.repeat(starts_of[term], fan) + offset]
            np.add.at(scores, at, np.repeat(value, fan))
            # A document that is below an item's k-th best so far can't come in any more.
            row, item = np.nonzero(scores.reshape(-1, n_items) >= least)
            found = item, ids[row], scores[row * n_items + item]
            best = _best(*map(np.concatenate, zip(best, found, strict=True)), k)
            full = np.bincount(best[0], minlength=n_items) == k
            least[full] = best[2][np.cumsum(np.bincount(best[0], minlength=n_items))[full] - 1]
        part = np.full(len(best[0]), TaskContext.get().partitionId() // FAN_IN)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(item_ids[best[0]]), pa.array(best[1]), pa.array(best[2])],
            names=["part", "item_id", "doc_id", "score"],
        )

    return stored(docs.mapInArrow(score, _BEST), "best-of-tasks")


def search_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
    item_text: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Each item's k documents of highest score: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z as a-z.
    With N documents that have terms, L terms in all of them, n in this one and
    df documents that hold a term, the term weighs floor(1000 ln((2N+2)/(2df+1)))
    and counts by its tf occurrences, 10^9 tf / (1000 tf + 8 (10 + 90 n N / L)), in
    whole numbers. A document's score is the sum over the item's distinct terms.

    Only scores above 0 count, ties go to the smaller id. Null and empty texts
    have no terms; rows with a null id are left out; items that repeat an id are
    one item with the terms of all; documents that repeat one are ranked each.
    """
    small_batches(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL")
    items = items.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text")).where("item_id IS NOT NULL")
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes) or 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [_search_block(docs, [tuple(r) for r in items.where(block == i).collect()], k) for i in range(blocks)]
    best = reduce(DataFrame.union, found)
    first = (F.desc("score"), F.asc("doc_id"))
    for keys in (["item_id", "part"], ["item_id"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*first))).where(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")
