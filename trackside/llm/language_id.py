"""Language identification from averaged subword embeddings.

A text is the average of the embeddings of its hashed letter sequences, which a
linear softmax turns into a language. Both are trained by stochastic gradient
descent. A temperature fitted on labelled texts left out of training makes the
score the chance that the prediction is right; low chances are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.llm.storage import small_batches
from trackside.llm.text import fold_table, utf8_bytes

#: Labelled texts per language that the model is trained and calibrated on, about.
SAMPLE_PER_LANGUAGE = 1000
#: Labelled texts in all, about; with many languages each gives fewer.
SAMPLE = 50_000
BUCKETS = 1 << 15
DIMENSIONS = 16
#: The descent sees each text so often, and takes so many steps at least.
PASSES = 4
LEAST_STEPS = 400
BATCH = 32
RATE = 1.0
EMBEDDING_RATE = 100.0
#: A prediction with a lower chance of being right is rejected.
MIN_SCORE = 0.5
UNKNOWN = "und"
_SLICE = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has one row per subword bucket and one column per language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts between spaces, with A-Z as a-z and each ASCII character that is no letter as a space."""
    data, bounds = utf8_bytes(pc.binary_join_element_wise("", pc.fill_null(texts, ""), "", " "))
    table = fold_table()
    ascii_letter = (table[:128] >= 97) & (table[:128] <= 122)
    table[:128][~ascii_letter] = 32
    return table[data], bounds


def _subwords(data: np.ndarray, low: int, high: int) -> Iterator[np.ndarray]:
    """Bucket of the 3 and then the 4 bytes from each place in low..high; 0 where they span a space or the end."""
    part = np.zeros(high - low + 3, dtype=np.uint32)
    part[: min(len(data), high + 3) - low] = data[low : high + 3]
    size = high - low
    code = part[:size] | part[1 : size + 1] << np.uint32(8) | part[2 : size + 2] << np.uint32(16)
    whole = (part[1 : size + 1] != 32) & (part[2 : size + 2] != 0)
    shift = np.uint32(32 - (BUCKETS.bit_length() - 1))
    yield np.where(whole, (code * np.uint32(0x9E3779B1) >> shift) | np.uint32(1), np.uint32(0))
    whole &= (part[2 : size + 2] != 32) & (part[3:] != 0)
    code |= part[3:] << np.uint32(24)
    yield np.where(whole, (code * np.uint32(0x85EBCA77) >> shift) | np.uint32(1), np.uint32(0))


def _count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = _letters(batch.column(1))
        buckets, counts = [], []
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            total = np.zeros(BUCKETS, dtype=np.int64)
            for low in range(start, end, _SLICE):
                high = min(low + _SLICE, end)
                for found in _subwords(data[:end], low, high):
                    total += np.bincount(found, minlength=BUCKETS)
            total[0] = 0
            buckets.append(np.flatnonzero(total).astype(np.int32))
            counts.append(total[buckets[-1]].astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(buckets, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.float32()))],
            names=["lang", "buckets", "counts"],
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _train(features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_labels: int, seed: int):
    """Embeddings and output weights by stochastic gradient descent with a falling rate."""
    random = np.random.default_rng(seed)
    embeddings = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output = np.zeros((DIMENSIONS, n_labels), dtype=np.float32)
    bias = np.zeros(n_labels, dtype=np.float32)
    order = np.empty(0, dtype=np.int64)
    steps = max(LEAST_STEPS, -(-PASSES * len(labels) // BATCH))
    for step in range(steps):
        if len(order) < BATCH:
            order = np.concatenate([order, random.permutation(len(labels))])
        rows, order = order[:BATCH], order[BATCH:]
        x = np.zeros((len(rows), BUCKETS), dtype=np.float32)
        for i, row in enumerate(rows):
            x[i, features[row][0]] = features[row][1]
        text = x @ embeddings
        error = _softmax(text @ output + bias)
        error[np.arange(len(rows)), labels[rows]] -= 1
        rate = RATE * (1 - step / steps) / len(rows)
        # A text is an average over many buckets, so embeddings need longer steps than the output.
        embeddings -= (rate * EMBEDDING_RATE) * (x.T @ (error @ output.T))
        output -= rate * (text.T @ error)
        bias -= rate * 0.1 * error.sum(axis=0)
    return embeddings, output, bias


def train(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE, seed: int = 0, most_texts: int = SAMPLE) -> LanguageModel:
    """A model from the columns ``doc_id``, ``text`` and ``lang``.

    Each language gives about ``sample_per_language`` texts, or all if it has
    fewer, drawn by a hash of ``doc_id``; with so many languages that these would
    be more than ``most_texts``, each gives an equal part of that. Texts without letters and null
    languages give none. Every fifth text of the sample sets the temperature.
    """
    small_batches(labelled.sparkSession)
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel((), np.zeros((BUCKETS, 1), np.float32), np.zeros(1, np.float32))
    sample_per_language = min(sample_per_language, most_texts / len(sizes))
    share = F.create_map(
        *[x for k, n in sizes.items() for x in (F.lit(k), F.lit(min(1.0, sample_per_language / n)))]
    )
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    sample = (
        labelled.where(draw < share[F.col("lang")])
        .select("lang", "text")
        .mapInArrow(_count_subwords, "lang string, buckets array<int>, counts array<float>")
        .where("size(buckets) > 0")
        .toArrow()
    )
    languages = tuple(sorted(sizes))
    rows = sorted(
        zip(sample["lang"].to_pylist(), sample["buckets"].to_numpy(), sample["counts"].to_numpy(), strict=True),
        key=lambda r: (r[0], len(r[1]), r[1].tobytes(), r[2].tobytes()),
    )
    features = [(b, c / c.sum()) for _, b, c in rows]
    labels = np.array([languages.index(r[0]) for r in rows], dtype=np.int64)
    aside = np.arange(len(rows)) % 5 == 4
    embeddings, output, bias = _train(
        [f for f, a in zip(features, aside, strict=True) if not a], labels[~aside], len(languages), seed
    )
    weights = embeddings @ output
    # Letter sequences that no text trained still have their random start, which says nothing.
    trained = np.zeros(BUCKETS, dtype=bool)
    for (buckets, _), left_out in zip(features, aside, strict=True):
        trained[buckets] |= not left_out
    weights[~trained] = 0
    logits = np.array([f[1] @ weights[f[0]] + bias for f, a in zip(features, aside, strict=True) if a])
    best = 1.0
    if len(logits):
        right = labels[aside]

        def loss(temperature: float) -> float:
            return -np.log(_softmax(logits / temperature)[np.arange(len(right)), right] + 1e-9).mean()

        best = min(np.geomspace(0.1, 10, 41), key=loss)
    return LanguageModel(languages, (weights / best).astype(np.float32), (bias / best).astype(np.float32))


def _predict(texts: pa.Array, model: LanguageModel) -> pa.Array:
    """Per text the index of its language and the score; if training had under half of its letter sequences, the score is 0."""
    data, bounds = _letters(texts)
    total = np.zeros((len(texts), len(model.bias)), dtype=np.float64)
    count = np.zeros(len(texts), dtype=np.int64)
    known = np.zeros(len(texts), dtype=np.int64)
    trained = model.weights.any(axis=1).astype(np.int64)
    for low in range(0, len(data), _SLICE):
        high = min(low + _SLICE, len(data))
        first = int(np.searchsorted(bounds, low, "right")) - 1
        last = int(np.searchsorted(bounds, high, "left"))
        starts = np.maximum(bounds[first:last], low) - low
        for found in _subwords(data, low, high):
            total[first:last] += np.add.reduceat(model.weights[found], starts, axis=0)
            count[first:last] += np.add.reduceat((found > 0).astype(np.int64), starts)
            known[first:last] += np.add.reduceat(trained[found], starts)
    chance = _softmax(total / np.maximum(count, 1)[:, None] + model.bias)
    index = chance.argmax(axis=1)
    return pa.StructArray.from_arrays(
        [pa.array(index.astype(np.int32)), pa.array(np.where((count > 0) & (2 * known >= count), chance.max(axis=1), 0.0))], ["i", "score"]
    )


def predict_language(text: F.Column, model: LanguageModel, min_score: float = MIN_SCORE) -> F.Column:
    """A struct of ``lang``, ``score`` and ``rejected`` for a text column.

    ``lang`` is ``und`` with score 0 for a text that is null or has no letter,
    and for every text if the model has learned no language. The score is also 0
    where training had under half of the text's letter sequences.
    """
    if not model.languages:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))

    def predict(texts: pa.Array) -> pa.Array:
        return _predict(texts, model)

    found = F.when(text.rlike(r"\p{L}"), F.arrow_udf(predict, "i int, score double")(text))
    names = F.array(*[F.lit(x) for x in model.languages])
    lang = F.when(found.isNull(), F.lit(UNKNOWN)).otherwise(F.get(names, found["i"]))
    score = F.coalesce(found["score"], F.lit(0.0))
    return F.struct(lang.alias("lang"), score.alias("score"), (score < min_score).alias("rejected"))


def drop_rejected(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The documents whose language the model is sure enough of; columns stay as they are."""
    return docs.where(~predict_language(docs[text], model)["rejected"])
