"""Toxicity of texts by a weighted lexicon, learned from labelled texts.

Disguises are undone first: letters of other scripts that look like Latin ones,
digits and signs in place of letters, and invisible characters. One
Aho-Corasick automaton then finds the lexicon's words and word beginnings, and
the phrases in which they are harmless. The weights found, normalised by the
length of the text, give the chance that a reader calls it toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.llm.storage import small_batches, stored
from trackside.llm.text import row_slices, utf8_bytes

#: Labelled texts of either label that the lexicon is learned from, about.
SAMPLE_PER_LABEL = 10_000
#: Share of toxic texts that have a word of the lexicon, at least, and the same as a number for small samples.
MIN_SHARE, MIN_TEXTS = 0.01, 3
#: Least logarithm of how many times likelier a word is in toxic texts than in others.
MIN_WEIGHT = 2.0
#: Bytes of a word's beginning that can stand for all words that share it.
STEM = range(4, 13)
#: Harmless phrases, beside those found in the labelled texts.
EXCEPTIONS = ("clown fish", "trash can", "trash bin")
#: Exponents of the number of words, by one of which the weights are divided; the one that fits best is taken.
EXPONENTS = (0.25, 0.5, 1.0)

#: Cyrillic and Greek letters, and the Latin ones that they look like.
_LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "һ": "h", "ԛ": "q", "ԝ": "w", "ӏ": "l",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
_INVISIBLE = "­​‌‍⁠﻿"
#: Digits and signs, and the letters that they replace within words.
_SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i"}

_FOLDS = str.maketrans(
    {
        **_LOOKALIKES,
        **{k.upper(): v for k, v in _LOOKALIKES.items()},
        **{chr(0xFEE0 + code): chr(code) for code in range(0x21, 0x7F)},
        **dict.fromkeys(_INVISIBLE),
    }
)
_FOLDED = re.compile("[" + "".join(map(chr, _FOLDS)) + "]")


def _byte_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per byte value: its letter (A-Z as a-z), whether it is one, and the letter it stands for or 0."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    letter = ((lower >= 97) & (lower <= 122)) | (lower > 127)
    stands = np.zeros(256, dtype=np.uint8)
    for sign, meant in _SUBSTITUTES.items():
        stands[ord(sign)] = ord(meant)
    return lower, letter, stands


_LOWER, _LETTER, _STANDS = _byte_tables()


def folded(texts: pa.Array) -> str:
    """The texts' words without disguise, one space around each word and a line feed around each text.

    Every byte of UTF-8 is one character, which suits searching and keeps it small.
    """
    plain = [_FOLDED.sub(lambda sign: sign[0].translate(_FOLDS), t) if t and not t.isascii() else t for t in texts.to_pylist()]
    data, bounds = utf8_bytes(pa.array(plain, pa.large_string()))
    data = np.insert(np.where(data == 10, 32, data), np.repeat(bounds, 3), np.tile([32, 10, 32], len(bounds))).astype(np.uint8)
    stands, letter, bang = _STANDS[data], _LETTER[data], data == ord("!")
    # An exclamation mark is a letter only between others.
    word = letter | (stands > 0) & ~bang
    word[1:-1] |= bang[1:-1] & letter[:-2] & letter[2:]
    starts = np.flatnonzero(word & ~np.insert(word[:-1], 0, False))
    if len(starts):
        run = np.cumsum(np.bincount(starts, minlength=len(word)))
        has_letter = np.insert(np.logical_or.reduceat(letter, starts), 0, False)
        letters = np.where(has_letter[run] & (stands > 0), stands, _LOWER[data])
        data = np.where(word, letters, np.where(data == 10, data, 32)).astype(np.uint8)
    else:
        data[data != 10] = 32
    blank = data == 32
    return data[~(blank & np.insert(blank[:-1], 0, False))].tobytes().decode("latin-1")


@dataclass(frozen=True)
class ToxicityModel:
    """``lexicon`` maps folded words ("` word `") and beginnings ("` begin`") to weights."""

    lexicon: dict[str, float]
    exceptions: tuple[str, ...] = ()
    exponent: float = 1.0
    slope: float = 0.0
    intercept: float = -np.inf

    def chance(self, weight: np.ndarray, words: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-(self.intercept + self.slope * normalised(weight, words, self.exponent))))


def normalised(weight: np.ndarray, words: np.ndarray, exponent: float) -> np.ndarray:
    """Weights by length; shorter texts than 20 words count as 20."""
    return np.log1p(weight / (np.maximum(words, 20) / 20) ** exponent)


def lexicon_matcher(model: ToxicityModel) -> Callable[[str], list[tuple[int, int, float]]]:
    """A function that lists start, end and weight of the lexicon's words in folded texts, without those in exceptions."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for pattern, weight in [*model.lexicon.items(), *((f" {e} ", None) for e in model.exceptions)]:
        automaton.add_word(pattern, (len(pattern), weight))
    automaton.make_automaton()

    def match(texts: str) -> list[tuple[int, int, float]]:
        found, harmless = {}, []
        for end, (length, weight) in automaton.iter(texts):
            start = end - length + 1
            if weight is None:
                harmless.append((start, end))
            elif weight > found.get(start, (0, 0.0))[1]:
                found[start] = end, weight
        for start, end in harmless:
            for at in range(start, end):
                if at in found and found[at][0] <= end:
                    del found[at]
        return [(start, end, weight) for start, (end, weight) in sorted(found.items())]

    return match if len(automaton) else lambda texts: []


def _weights(texts: pa.Array, match: Callable[[str], list[tuple[int, int, float]]]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's total weight and number of words."""
    weight, words = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
    for low, high in row_slices(utf8_bytes(texts)[1]):
        flat = folded(texts.slice(low, high - low))
        data = np.frombuffer(flat.encode("latin-1"), np.uint8)
        breaks = np.flatnonzero(data == 10)
        # Every word, and every text but the last, is followed by one space.
        words[low:high] = np.diff(np.cumsum(data == 32)[breaks]) - 1
        for start, _, found in match(flat):
            weight[low + np.searchsorted(breaks, start) - 1] += found
    return weight, words


def _words(text: str) -> list[str]:
    return folded(pa.array([text], pa.string())).split(" ")[2:-2]


def _patterns(batches: Iterator[pa.RecordBatch], wanted: frozenset[str] | None) -> Iterator[pa.RecordBatch]:
    """In how many texts each word and each beginning of words is; only those ``wanted``, if given."""
    for batch in batches:
        counts = Counter()
        for text in batch.column(0):
            words = set(_words(text.as_py()))
            patterns = {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEM if n <= len(w)}
            counts.update(patterns if wanted is None else patterns & wanted)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["pattern", "n"]
        )


def _counts(texts: DataFrame, least: int, wanted: frozenset[str] | None = None) -> dict[str, int]:
    found = texts.select("text").mapInArrow(partial(_patterns, wanted=wanted), "pattern string, n long")
    return dict(found.groupBy("pattern").agg(F.sum("n").alias("n")).where(F.col("n") >= least).collect())


def choose_lexicon(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int) -> dict[str, float]:
    """The words and beginnings that mark toxic texts, with the logarithm of how much likelier they are there.

    A beginning is chosen only if no longer one, nor a whole word, accounts for nearly all of its toxic texts.
    """
    weights = {
        p: float(np.log((n + 0.5) / (n_toxic + 1)) - np.log((clean.get(p, 0) + 0.5) / (n_clean + 1))) for p, n in toxic.items()
    }
    longer = Counter()
    for pattern, n in toxic.items():
        longer[pattern[:-1]] = max(longer[pattern[:-1]], n)
    chosen: dict[str, float] = {}
    for pattern in sorted(toxic, key=len):
        covered = any(chosen.get(pattern[:n], 0) > weights[pattern] - 1 for n in range(1, len(pattern)))
        if weights[pattern] >= MIN_WEIGHT and longer[pattern] < 0.9 * toxic[pattern] and not covered:
            chosen[pattern] = weights[pattern]
    return chosen


def _phrases(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    """Words of the lexicon with the word before or after them, once per text."""
    match = lexicon_matcher(model)
    for batch in batches:
        phrases, toxic = [], []
        for text, label in zip(batch.column(0), batch.column(1), strict=True):
            flat = folded(pa.array([text.as_py()], pa.string()))
            found = set()
            for start, _, _ in match(flat):
                end = flat.index(" ", start + 1)
                before, after = flat.rfind(" ", 0, start), flat.find(" ", end + 1)
                found |= {flat[before + 1 : end], flat[start + 1 : after]}
            found = {phrase for phrase in found if phrase.count(" ") == 1 and "\n" not in phrase}
            phrases += found
            toxic += [label.as_py()] * len(found)
        yield pa.RecordBatch.from_arrays([pa.array(phrases, pa.string()), pa.array(toxic, pa.int32())], names=["phrase", "toxic"])


def _fit(x: np.ndarray, toxic: np.ndarray, times: np.ndarray) -> tuple[float, float, float]:
    """Loss, slope and intercept of a logistic regression, by Newton's method with a little shrinkage."""
    features, found = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ found, -30, 30)))
        slope = features.T @ (times * (p - toxic)) + [1e-3 * found[0], 1e-6 * found[1]]
        curve = (features * (times * p * (1 - p))[:, None]).T @ features + np.diag([1e-3, 1e-6])
        found = found - np.clip(np.linalg.solve(curve, slope), -3, 3)
    p = np.clip(1 / (1 + np.exp(-np.clip(features @ found, -30, 30))), 1e-9, 1 - 1e-9)
    loss = -(times * (toxic * np.log(p) + (1 - toxic) * np.log(1 - p))).sum()
    return float(loss), float(found[0]), float(found[1])


def train(docs: DataFrame, labels: DataFrame, sample_per_label: int = SAMPLE_PER_LABEL, exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicityModel:
    """A model from ``doc_id`` and ``text`` of ``docs`` and ``doc_id`` and ``toxic`` (1 or 0) of ``labels``.

    Either label gives about ``sample_per_label`` texts, or all if it has fewer,
    drawn by a hash of ``doc_id``. Other labels, null ones and null texts give
    none. With labels of one kind only, every text gets that one.
    """
    small_batches(docs.sparkSession)
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = dict(known.groupBy("toxic").count().collect())
    if len(sizes) < 2:
        return ToxicityModel({}, intercept=np.inf if 1 in sizes else -np.inf)
    share = {label: min(1.0, sample_per_label / n) for label, n in sizes.items()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit(0)), F.lit(1 << 20)) / (1 << 20)
    drawn = stored(known.where(draw < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0])), "labels")
    texts = stored(docs.where("text IS NOT NULL").select("doc_id", "text").join(drawn, "doc_id").select("text", "toxic"), "labelled")
    n = {0: 0, 1: 0} | dict(texts.groupBy("toxic").count().collect())
    toxic = _counts(texts.where("toxic = 1"), max(MIN_TEXTS, int(MIN_SHARE * n[1])))
    clean = _counts(texts.where("toxic = 0"), 1, frozenset(toxic))
    exceptions = tuple(" ".join(_words(phrase)) for phrase in exceptions)
    model = ToxicityModel(choose_lexicon(toxic, clean, n[1], n[0]))
    harmless = (
        texts.mapInArrow(partial(_phrases, model=model), "phrase string, toxic int")
        .groupBy("phrase")
        .agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean"))
        .where((F.col("clean") >= MIN_TEXTS) & (F.col("clean") / max(n[0], 1) > F.col("toxic") / max(n[1], 1)))
        .select("phrase")
    )
    model = replace(model, exceptions=(*exceptions, *sorted(r.phrase for r in harmless.collect() if r.phrase not in exceptions)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = lexicon_matcher(model)
        for batch in batches:
            columns = [*map(pa.array, _weights(batch.column(0), match)), batch.column(1)]
            yield pa.RecordBatch.from_arrays(columns, names=["weight", "words", "toxic"])

    rows = texts.mapInArrow(weigh, "weight double, words long, toxic int").toPandas().sort_values(["toxic", "weight", "words"])
    if rows.toxic.nunique() < 2:
        return replace(model, intercept=np.inf if rows.toxic.any() else -np.inf)
    times = np.where(rows.toxic == 1, 1 / share[1], 1 / share[0])
    fits = [(*_fit(normalised(rows.weight.to_numpy(), rows.words.to_numpy(), e), rows.toxic.to_numpy(), times), e) for e in EXPONENTS]
    _, slope, intercept, exponent = min(fits)
    return replace(model, exponent=exponent, slope=max(slope, 0.0), intercept=intercept)


def toxicity(text: F.Column, model: ToxicityModel) -> F.Column:
    """The chance from 0 to 1 that a text is toxic; null and empty texts have no words, so the least chance."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        match = lexicon_matcher(model)
        for texts in batches:
            yield pa.array(model.chance(*_weights(texts, match)))

    return F.arrow_udf(score, "double")(text)
