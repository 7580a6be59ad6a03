"""Scoring texts with a Katz backoff model of word pairs.

The probability of a word after another comes from their Good-Turing
discounted count where the pair was seen, and else from the word alone, with a
weight that makes the probabilities after each word add up to one.

Documents travel in chunks. Each chunk asks once for each distinct word and
pair in it; the counts are kept in tables by ranges of the key, whose totals
go back to the chunks. So no key, however common, sends more than one row per
chunk, and a chunk holds the part of the model that it needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.llm.storage import small_batches, stored
from trackside.llm.text import hashed_words, mix

#: UTF-8 bytes of text in a chunk, about; a longer document is a chunk of its own.
CHUNK_BYTES = 8 << 20
#: Keys in a range of the count tables, about.
RANGE_KEYS = 1_000_000
#: Counts up to this one are discounted.
DISCOUNTED = 5
WORDS, PAIRS = 0, 1
_END, _START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
_REQUEST = "kind int, part int, chunk long, keys binary, counts binary"
_SCORES = (
    "kind int, row long, doc_id long, n_tokens long, n_known long, base_score double, score double, "
    "word long, seen double, seen_alone double, times long"
)


def _planes(values: np.ndarray) -> bytes:
    """The values' bytes with all lowest bytes first, which compress well where the values are small."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _values(planes: bytes, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(dtype)[:, 0]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (row, doc_id, trains, text) as compressed chunks."""

    def packed(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, parts[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_table(pa.Table.from_batches(parts).combine_chunks())
        return pa.RecordBatch.from_arrays(
            [parts[0].column(0)[:1], pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["chunk", "texts"]
        )

    parts, size = [], 0
    for batch in batches:
        for low in range(0, len(batch), 200):
            parts.append(batch.slice(low, 200))
            size += parts[-1].nbytes
            if size >= CHUNK_BYTES:
                yield packed(parts)
                parts, size = [], 0
    if parts:
        yield packed(parts)


def _tokens(texts: bytes) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's rows, and each token's document, hash and the hash of the one before."""
    table = pa.ipc.open_stream(texts).read_all()
    words, bounds = hashed_words(table["text"])
    document = np.repeat(np.arange(len(table)), np.diff(bounds) + 1)
    token = np.insert(words, bounds[1:], _END)
    before = np.empty_like(token)
    before[1:] = token[:-1]
    before[bounds[:-1] + np.arange(len(table))] = _START
    return table, document, token, before


def _key(kind: int, token: np.ndarray, before: np.ndarray) -> np.ndarray:
    """63-bit keys."""
    key = token if kind == WORDS else mix(before * np.uint64(0x9E3779B97F4A7C15) + token)
    return key >> np.uint64(1)


def _requests(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Each chunk's distinct keys by range, with twice their training count, plus one if held-out texts have them."""
    width = -(-(1 << 63) // parts)
    for batch in batches:
        for chunk, texts in zip(batch.column(0), batch.column(1), strict=True):
            table, document, token, before = _tokens(texts.as_py())
            trains = table["trains"].to_numpy()[document].astype(np.uint64)
            for kind in (WORDS, PAIRS):
                keys = np.sort(_key(kind, token, before) << np.uint64(1) | trains)
                trained, keys = keys & np.uint64(1), keys >> np.uint64(1)
                starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
                counts = np.add.reduceat(trained, starts)
                sizes = np.diff(np.append(starts, len(keys))).astype(np.uint64)
                counts = (counts * np.uint64(2) + (sizes > counts)).astype(np.uint32)
                keys = keys[starts]
                part = (keys // np.uint64(width)).astype(np.int32)
                edges = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])), len(part))
                spans = list(zip(edges[:-1], edges[1:], strict=True))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(spans), kind, np.int32)),
                        pa.array(part[edges[:-1]]),
                        pa.array(np.full(len(spans), chunk.as_py())),
                        pa.array([_planes(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
                        pa.array([_planes(counts[a:b]) for a, b in spans], pa.binary()),
                    ],
                    names=["kind", "part", "chunk", "keys", "counts"],
                )


def _count(table: pa.Table) -> pa.Table:
    """Totals of a range of keys for each chunk that asked: four times the training count, plus two if held-out texts
    have the key, plus one for the first chunk that has it. One more row has the counts of counts."""
    keys = [np.cumsum(_values(k.as_py(), np.uint64)) for k in table["keys"]]
    counts = np.concatenate([_values(c.as_py(), np.uint32) for c in table["counts"]]).astype(np.uint64)
    distinct, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    total = np.bincount(at, counts // np.uint64(2), minlength=len(distinct)).astype(np.uint64)
    held_out = np.bincount(at, counts % np.uint64(2), minlength=len(distinct)) > 0
    answer = (total * np.uint64(4) + held_out * np.uint64(2))[at]
    answer[first] += np.uint64(1)
    edges = np.cumsum([0, *map(len, keys)])
    often = np.bincount(np.minimum(total, DISCOUNTED + 2).astype(np.int64), minlength=DISCOUNTED + 3)
    kind, part = table["kind"][0].as_py(), table["part"][0].as_py()
    n = len(keys) + 1
    return pa.table(
        {
            "kind": pa.array(np.full(n, kind, np.int32)),
            "part": pa.array(np.full(n, part, np.int32)),
            "chunk": pa.array([*table["chunk"].to_pylist(), None], pa.int64()),
            "totals": pa.array([*(_planes(answer[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)), None], pa.binary()),
            "often": pa.array([*[None] * len(keys), [int(total.sum()), *often[1:].tolist()]], pa.list_(pa.int64())),
        }
    )


def discounts(often: list[int]) -> np.ndarray:
    """Good-Turing factors for counts 0 to 5 and more, from how many keys have the counts 1 to 6.

    Uneven counts can ask for more than the count itself, which then stays whole.
    Where too few keys are counted for a factor, the count loses half.
    """
    n = np.array([0, *often], dtype=np.float64)
    r = np.arange(1, DISCOUNTED + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        tail = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail)
    factor = np.where(np.isfinite(factor) & (factor > 0), np.minimum(factor, 1.0), 0.5)
    return np.concatenate([[0.0], factor, [1.0]])


def _filled(columns: dict, like: dict[str, pa.Array]) -> pa.Table:
    """A table of all columns of ``like``, null where ``columns`` has none."""
    size = len(columns["kind"])
    return pa.table(
        {
            name: pa.array(columns[name]).cast(column.type) if name in columns else pa.nulls(size, column.type)
            for name, column in like.items()
        }
    )


def _score(left: pa.Table, right: pa.Table, often: dict[int, list[int]]) -> pa.Table:
    """Documents' sums so far, and by word what was seen after it and how often a document falls back on it."""
    types = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64()}
    empty = {name: pa.array([], types[kind]) for name, kind in map(str.split, _SCORES.split(", "))}
    if not len(left):
        return pa.table(empty)
    table, document, token, before = _tokens(left["texts"][0].as_py())
    order = sorted(zip(right["kind"].to_pylist(), right["part"].to_pylist(), range(len(right)), strict=True))
    found = {}
    for kind in (WORDS, PAIRS):
        totals = np.concatenate([_values(right["totals"][i].as_py(), np.uint64) for k, _, i in order if k == kind])
        _, first, at = np.unique(_key(kind, token, before), return_index=True, return_inverse=True)
        found[kind] = totals, first, at
    all_tokens, distinct = often[WORDS][0], sum(often[WORDS][1:])
    totals, _, at = found[WORDS]
    count = (totals // np.uint64(4)).astype(np.int64)[at]
    asked = (totals & np.uint64(2) > 0)[at]

    # A word alone; one extra count is left to unknown words.
    factor = discounts(often[WORDS][1 : DISCOUNTED + 2])
    alone = factor[np.minimum(count, DISCOUNTED + 1)] * count / (all_tokens + 1)
    lost = sum(n * r * (1 - factor[r]) for r, n in enumerate(often[WORDS][1 : DISCOUNTED + 1], 1))
    alone[count == 0] = (lost + 1) / (all_tokens + 1)

    # A word after another; one extra count is left to words never seen after it.
    new_text = np.append(True, document[1:] != document[:-1])
    ends = count[token == _END][0]
    history = np.where(new_text, ends, np.append(0, count[:-1]))
    totals, first, at = found[PAIRS]
    pair = (totals // np.uint64(4)).astype(np.int64)
    factor = discounts(often[PAIRS][1 : DISCOUNTED + 2])
    after = (factor[np.minimum(pair, DISCOUNTED + 1)] * pair)[at] / (history + 1)
    seen = pair[at] > 0
    n = len(table)
    base = np.log10((count + 1) / (all_tokens + distinct + 1))
    score = np.log10(np.where(seen, after, alone))
    add = partial(np.bincount, document, minlength=n)
    rows = table["row"].to_numpy()
    documents = {
        "kind": np.zeros(n, np.int32), "row": rows, "doc_id": table["doc_id"].combine_chunks(), "n_tokens": add(), "n_known": add(count > 0).astype(np.int64),
        "base_score": add(base), "score": add(score),
    }

    # Pairs that this chunk answers for, by their first word, as far as held-out texts have that word.
    asked_before = np.where(new_text, True, np.append(False, asked[:-1]))
    own = first[(totals & np.uint64(1) > 0) & (pair > 0)]
    own = own[asked_before[own]]
    word, of = np.unique(before[own], return_inverse=True)
    histories = {
        "kind": np.ones(len(word), np.int32), "word": word.view(np.int64), "seen": np.bincount(of, after[own], len(word)),
        "seen_alone": np.bincount(of, alone[own], len(word)),
    }
    back = np.flatnonzero(~seen & (history > 0))
    back = back[np.lexsort((before[back], document[back]))]
    new = np.append(True, (before[back][1:] != before[back][:-1]) | (document[back][1:] != document[back][:-1]))[: len(back)]
    starts = np.flatnonzero(new)
    fallbacks = {
        "kind": np.full(len(starts), 2, np.int32), "row": rows[document[back[starts]]], "word": before[back[starts]].view(np.int64),
        "times": np.diff(np.append(starts, len(back))),
    }
    tables = [_filled(part, empty) for part in (documents, histories, fallbacks)]
    return pa.concat_tables(tables).combine_chunks()


def score_texts(docs: DataFrame, trains: F.Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The log10 probability of each text by a model of the texts for which ``trains`` holds.

    Tokens are the words between white space, with A-Z as a-z, and one end per
    text; a null text is empty. Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens
    that training texts have), ``train_tokens``, ``base_score`` (by single tokens
    with one added to each count) and ``score``. Rows that repeat an id are texts
    of their own. Without training texts every token is unknown.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(doc_id).cast("long").alias("doc_id"),
        F.coalesce(trains, F.lit(False)).alias("trains"),
        F.col(text).alias("text"),
    )
    chunks = stored(rows.mapInArrow(_chunks, "chunk long, texts binary"), "chunks")
    # About two of three words of a chunk and pairs are distinct, and a word has six compressed bytes or fewer.
    size = chunks.agg(F.sum(F.length("texts"))).first()[0] or 0
    parts = -(-size // (4 * RANGE_KEYS)) or 1
    asked = chunks.mapInArrow(partial(_requests, parts=parts), _REQUEST)
    counts = stored(
        asked.groupBy("kind", "part").applyInArrow(_count, "kind int, part int, chunk long, totals binary, often array<long>"),
        "counts",
    )
    sums = [F.sum(F.col("often")[i]).alias(f"n{i}") for i in range(DISCOUNTED + 3)]
    often = {r["kind"]: list(r)[1:] for r in counts.where("chunk IS NULL").groupBy("kind").agg(*sums).collect()}

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        return _score(left, right, often)

    answers = counts.where("chunk IS NOT NULL").select("chunk", "kind", "part", "totals")
    scored = stored(chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, _SCORES), "scores")
    weights = stored(
        scored.where("kind = 1")
        .groupBy("word")
        .agg(F.log10((1 - F.sum("seen")) / (1 - F.sum("seen_alone"))).alias("weight")),
        "weights",
    )
    fallbacks = (
        scored.where("kind = 2")
        .select("row", "word", "times")
        .join(weights, "word")
        .groupBy("row")
        .agg(F.sum(F.col("times") * F.col("weight")).alias("fallback"))
    )
    return (
        scored.where("kind = 0")
        .join(fallbacks, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            "n_known",
            F.lit(often.get(WORDS, [0])[0]).cast("long").alias("train_tokens"),
            "base_score",
            (F.col("score") + F.coalesce("fallback", F.lit(0.0))).alias("score"),
        )
    )
