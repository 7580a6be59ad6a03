"""Packing of tokenised documents into sequences of one length.

Documents are cut into whole windows and a rest. The rests of a block of
documents fill windows by a few shapes, each a combination of up to three
lengths: non-negative least squares finds how often each shape is needed to
use up the block's histogram of lengths. What the rounded counts leave is
packed greedily, cut to the places that are free. Blocks are packed where they
are tokenised, so nothing is shuffled and no histogram outgrows a task.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import partial
from itertools import combinations_with_replacement
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.llm.storage import small_batches

WINDOW = 4096
#: Lengths are counted in steps of so many tokens.
STEP = 64
#: Longest combination that fills a window.
DEPTH = 3
#: Documents are packed together once they have so many tokens.
BLOCK_TOKENS = 1 << 20
#: A free place of fewer tokens is padded rather than filled with a piece of a document.
LEAST_PIECE = 16
#: Documents tokenised at a time.
SLICE_ROWS = 500
#: Signs that are encoded apart from the letter or digit before them.
SIGNS = "!\"#$%&()*+,./:;<=>?@[\\]^`{|}~"
#: Distinct parts of words whose tokens a task remembers; beyond, it keeps those of the latest texts.
KNOWN_PARTS = 1 << 18
TOKENS = pa.list_(pa.uint32())
PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, `offset` long"
)


def window_shapes(units: int, depth: int) -> np.ndarray:
    """A column per combination of up to ``depth`` lengths that add up to ``units``: how often it has each length."""
    columns = []
    for parts in range(depth):
        for lengths in combinations_with_replacement(range(1, units + 1), parts):
            last = units - sum(lengths)
            if last >= max(lengths, default=1):
                columns.append(np.bincount([*lengths, last], minlength=units + 1)[1:])
    return np.array(columns, dtype=np.float64).T


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that brings ``a @ x`` nearest to ``b``, by the active-set method of Lawson and Hanson."""
    x = np.zeros(a.shape[1])
    used = np.zeros(a.shape[1], dtype=bool)
    for _ in range(3 * a.shape[0]):
        slope = np.where(used, -np.inf, a.T @ (b - a @ x))
        if slope.max() <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        used[slope.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            below = used & (best <= 0)
            if not below.any():
                break
            part = np.min(x[below] / np.maximum(x[below] - best[below], 1e-300))
            x += part * (best - x)
            used &= x > 1e-12
            x[~used] = 0
        x = best
    return x


def copy_numbers(names: np.ndarray) -> np.ndarray:
    """How many equal names come before each."""
    order = np.argsort(names, kind="stable")
    new = np.append(True, names[order[1:]] != names[order[:-1]])[: len(names)]
    starts = np.flatnonzero(new)
    copies = np.empty(len(names), np.int64)
    copies[order] = np.arange(len(names)) - np.repeat(starts, np.diff(np.append(starts, len(names))))
    return copies


def pack_lengths(
    lengths: np.ndarray, shapes: np.ndarray, window: int = WINDOW, copies: np.ndarray | None = None
) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of (document, first token, tokens), which together hold each token of each document once.

    ``copies`` numbers the copies of a document, which then lie apart as far as others have their length.
    All sequences have at most ``window`` tokens. The last ones, which would
    stay nearly empty, have as many tokens as a power of two.
    """
    sequences = [
        [(d, at, window)] for d in np.flatnonzero(lengths >= window) for at in range(0, lengths[d] - window + 1, window)
    ]
    rest = lengths % window
    units = shapes.shape[0]
    step = window // units
    unit = -(-rest // step)
    by_length = np.lexsort((rest if copies is None else copies, unit))[np.count_nonzero(rest == 0) :]
    unit = unit[by_length]
    bins = [list(x) for x in np.split(by_length, np.searchsorted(unit, np.arange(2, units + 1)))]
    histogram = np.array([len(b) for b in bins], dtype=np.float64)
    repeats = np.rint(non_negative_least_squares(shapes, histogram)).astype(int)
    free = []
    for shape in np.flatnonzero(repeats):
        parts = np.repeat(np.arange(units), shapes[:, shape].astype(int))
        need = np.bincount(parts, minlength=units)
        for _ in range(repeats[shape]):
            if any(len(bins[p]) < need[p] for p in parts):
                break
            documents = [bins[p].pop() for p in parts]
            sequences.append([(d, lengths[d] - rest[d], rest[d]) for d in documents])
            gap = window - sum(rest[d] for d in documents)
            if gap >= LEAST_PIECE:
                free.append((len(sequences) - 1, gap))
    left = [d for b in reversed(bins) for d in b]
    tokens = int(rest[left].sum())
    for sequence, gap in free:
        if tokens < gap:
            break
        tokens -= int(gap)
    else:
        sequence = None
    places = [(s, gap) for s, gap in free if sequence is None or s < sequence]
    while tokens:
        size = window if tokens >= window else 1 << (tokens.bit_length() - 1)
        sequences.append([])
        places.append((len(sequences) - 1, size))
        tokens -= size
    d, at = -1, 0
    documents = iter(left)
    for sequence, gap in places:
        while gap:
            if d < 0 or at == lengths[d]:
                d = next(documents)
                at = lengths[d] - rest[d]
            size = min(gap, lengths[d] - at)
            sequences[sequence].append((d, at, size))
            at, gap = at + size, gap - size
    return sequences


class WordTokenizer:
    """Encodes texts word by word and remembers the tokens of words.

    The tokenizer drops white space and never joins what it separates, nor a
    letter or digit and the signs behind it, so each part can be encoded once
    for all its places. Parts and their tokens are kept as Arrow arrays, which
    take a fraction of the memory and time of Python objects.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._parts = pa.array([], pa.string())
        self._tokens = pa.array([], TOKENS)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        # Tokens that are sought in the raw text must neither be cut nor arise from another spelling.
        added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._signs = "".join(sorted(set(SIGNS).difference(*added)))
        self._ignores_case = self._normal(ascii_uppercase) == ascii_lowercase and not any(t.isalnum() for t in added)

    def _normal(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        return normalizer.normalize_str(text) if normalizer else text

    def _ends_alone(self, letter: str) -> bool:
        """Whether a letter or digit is still one at its end once the tokenizer has normalised it, so that no sign joins it."""
        return letter.isalnum() and unicodedata.category(self._normal(letter)[-1:] or " ")[0] in "LN"

    def _encode(self, parts: list[str]) -> pa.ListArray:
        """The tokens of parts. Where each is one word, as those of letters only are, the word ends tell them apart."""
        (joined,) = self._tokenizer.encode_batch_fast([" ".join(parts)], add_special_tokens=False)
        ids = np.array(joined.ids, dtype=np.uint32)
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) == len(parts):
            return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids))
        apart = self._tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return pa.array([part.ids for part in apart], TOKENS)

    def _tokens_of(self, parts: pa.Array) -> pa.ListArray:
        """The tokens of distinct parts; those not known are learnt."""
        places = pc.fill_null(pc.index_in(parts, self._parts), -1).to_numpy().copy()
        new = np.flatnonzero(places < 0)
        letters = pc.utf8_is_alpha(parts.take(pa.array(new))).to_numpy(zero_copy_only=False)
        for some in (new[letters], new[~letters]):
            learnt = parts.take(pa.array(some))
            places[some] = len(self._parts) + np.arange(len(some))
            self._tokens = pa.concat_arrays([self._tokens, self._encode(learnt.to_pylist())])
            self._parts = pa.concat_arrays([self._parts, learnt])
        found = self._tokens.take(pa.array(places))
        if len(self._parts) > KNOWN_PARTS:
            self._parts, self._tokens = parts, found
        return found

    def _cut(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Distinct parts, and a row per word with the places of its two parts in them."""
        heads = pc.ascii_rtrim(words, characters=self._signs)
        last = pc.utf8_slice_codeunits(heads, -1).dictionary_encode()
        alone = pa.array([self._ends_alone(letter) for letter in last.dictionary.to_pylist()], pa.bool_())
        heads = pc.if_else(alone.take(last.indices), heads, words)
        signs = pc.subtract(pc.binary_length(words), pc.binary_length(heads)).to_numpy()
        signed = np.flatnonzero(signs)
        tails = [word[-n:] for word, n in zip(words.take(pa.array(signed)).to_pylist(), signs[signed].tolist(), strict=True)]
        if self._ignores_case:
            heads = pc.if_else(pc.ascii_is_alnum(heads), pc.ascii_lower(heads), heads)
        parts = pa.concat_arrays([heads, pa.array(["", *tails], pa.string())]).dictionary_encode()
        places = parts.indices.to_numpy()
        of_word = np.full((len(words), 2), places[len(words)])
        of_word[:, 0] = places[: len(words)]
        of_word[signed, 1] = places[len(words) + 1 :]
        return parts.dictionary, of_word

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in order, and the number of each text; null has none."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        per_text = pc.list_value_length(words).to_numpy()
        coded = words.flatten().dictionary_encode()
        parts, of_word = self._cut(coded.dictionary.cast(pa.string()))
        halves = self._tokens_of(parts).take(pa.array(of_word.ravel()))
        whole = pa.ListArray.from_arrays(pa.array(halves.offsets.to_numpy()[::2]), halves.values)
        tokens = whole.take(coded.indices)
        text_ends = tokens.offsets.to_numpy()[np.append(0, np.cumsum(per_text))].astype(np.int64)
        return tokens.values.to_numpy(), np.diff(text_ends)


def _pack_batches(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int) -> Iterator[pa.RecordBatch]:
    tokenize = WordTokenizer(tokenizer_json)
    shapes = window_shapes(WINDOW // STEP, DEPTH)
    sequence_id = TaskContext.get().partitionId() << 32
    names, parts, waiting = [], [], 0

    def packed() -> pa.RecordBatch:
        nonlocal sequence_id
        ids = np.concatenate([t for t, _ in parts]) if parts else np.empty(0, np.uint32)
        lengths = np.concatenate([n for _, n in parts])
        first = np.cumsum(lengths) - lengths
        doc_ids = pa.concat_arrays(names)
        sequences = pack_lengths(lengths, shapes, copies=copy_numbers(doc_ids.fill_null(-1).to_numpy()))
        rows = np.array(
            [(d, at, n, sequence_id + i) for i, sequence in enumerate(sequences) for d, at, n in sequence], dtype=np.int64
        ).reshape(-1, 4)
        before = np.cumsum(rows[:, 2]) - rows[:, 2]
        new = np.append(True, rows[1:, 3] != rows[:-1, 3])[: len(rows)]
        offset = before - np.maximum.accumulate(np.where(new, before, 0))
        sequence_id += len(sequences)
        begin = first[rows[:, 0]] + rows[:, 1]
        return pa.RecordBatch.from_arrays(
            [
                doc_ids.take(pa.array(rows[:, 0])),
                pa.array(rows[:, 1]),
                pa.array(rows[:, 2]),
                pa.array([ids[b : b + n].tobytes() for b, n in zip(begin, rows[:, 2], strict=True)], pa.binary()),
                pa.array(lengths[rows[:, 0]]),
                pa.array(rows[:, 3]),
                pa.array(offset),
            ],
            names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        )

    for batch in batches:
        for low in range(0, len(batch), SLICE_ROWS):
            part = batch.slice(low, SLICE_ROWS)
            tokens, counts = tokenize(part.column(1))
            ids = np.insert(tokens, np.cumsum(counts), end_id).astype("<u4")
            names.append(part.column(0))
            parts.append((ids, counts + 1))
            waiting += len(ids)
            if waiting >= BLOCK_TOKENS:
                yield packed()
                names, parts, waiting = [], [], 0
    if names:
        yield packed()


def pack(
    docs: DataFrame, tokenizer: str | Path, doc_id: str = "doc_id", text: str = "text", end_id: int = 2
) -> DataFrame:
    """One row per piece of a document in sequences of at most 4096 tokens.

    A document is the tokens of its text (none for null) and then ``end_id``.
    Each row has its ``doc_id``, the ``start`` of the piece in the document, its
    ``length``, its token ``ids`` as little-endian 32-bit numbers, the number of
    ``doc_tokens``, and the ``sequence_id`` and ``offset`` where it lies. Rows of
    ``docs`` that repeat an id are documents of their own. ``tokenizer`` is a
    file of the ``tokenizers`` library whose tokens never span white space.
    """
    small_batches(docs.sparkSession)
    run = partial(_pack_batches, tokenizer_json=Path(tokenizer).read_text(encoding="utf-8"), end_id=end_id)
    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(run, PIECES)
