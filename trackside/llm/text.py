"""Vectorised hashing of the words of Arrow text columns.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z. Words get 64-bit hashes
straight from the UTF-8 bytes, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
_WINDOW = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fold_table() -> np.ndarray:
    """Per byte value: A-Z as a-z, and every white-space byte as a space."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[9:14] = 32
    return table


_FOLD = fold_table()
#: Per byte value: letters, digits and non-ASCII bytes, with A-Z as a-z, and every other byte as a space.
_TERMS = np.where(np.char.isalnum(_FOLD.view("S1")) | (np.arange(256) > 127), _FOLD, 32).astype(np.uint8)
_BYTE_VALUES = mix(_FOLD.astype(np.uint64) + np.uint64(1))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(size, base, dtype=np.uint64)
        powers[:1] = 1
        out.append(np.cumprod(powers))
    return out[0], out[1]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the start of each text in them, with the end last; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_slices(bounds: np.ndarray, size: int = 4 << 20, most: int | None = None) -> Iterator[tuple[int, int]]:
    """First and last row, exclusive, of stretches of texts of about ``size`` bytes and ``most`` rows; longer texts go alone."""
    low, rows = 0, len(bounds) - 1
    while low < rows:
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + size, "right")) - 1)
        high = min(high, rows, low + (most or rows))
        yield low, high
        low = high


def folded_terms(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with only letters, digits and non-ASCII characters left, A-Z as a-z, and spaces for all others."""
    return _TERMS[data]


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and where each text's words start, with the end last."""
    data, bounds = utf8_bytes(texts)
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = _FOLD[data] != 32
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    starts = np.flatnonzero(word[1:] & (~word[:-1] | edge))
    ends = np.flatnonzero(word[:-1] & (~word[1:] | edge))
    hashes = np.empty(len(starts), dtype=np.uint64)
    powers, inverses = _powers(min(len(data), _WINDOW))
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _WINDOW, "right")))
        low, high = starts[i], ends[j - 1]
        if high - low > len(powers):
            powers, inverses = _powers(high - low)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * powers[: high - low], out=sums[1:])
        first = starts[i:j] - low
        hashes[i:j] = mix((sums[ends[i:j] - low] - sums[first]) * inverses[first])
        i = j
    return hashes, np.searchsorted(starts, bounds)


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``width`` words, and each run's text.

    A text of fewer words has one run of all its words; one without words has none.
    """
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(hashes))
    end = bounds[1:][text]
    total = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(width):
        inside = at + k < end
        total[inside] += hashes[at[inside] + k] * np.uint64(pow(_BASE, k + 1, 1 << 64))
    whole = (at + width <= end) | (at == bounds[:-1][text])
    return mix(total[whole]), text[whole]
