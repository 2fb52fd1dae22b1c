"""Whole-column word and shingle hashing on UTF-8 bytes.

Words are runs of characters other than space, tab, newline, vertical tab, form
feed and carriage return. These are single bytes in UTF-8, so a column of texts
is cut into words without decoding it. A word's hash is a polynomial over its
bytes taken from one running sum per block, so the cost is a few array
operations per byte and nothing per word runs in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
# For words without their punctuation: every ASCII character but letters and digits parts words.
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_TERMS = np.random.default_rng(20260101).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        values[65:91] = values[97:123]
    return values


_EXACT, _FOLDED = _byte_values(False), _byte_values(True)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSES = _powers(_BASE, 2 * BLOCK_BYTES), _powers(_BASE_INVERSE, 2 * BLOCK_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hash of each byte span ``data[start:end]``; ``fold_case`` treats A-Z as a-z."""
    powers, inverses = _POWERS, _INVERSES
    if len(data) > len(powers):
        powers, inverses = _powers(_BASE, len(data)), _powers(_BASE_INVERSE, len(data))
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _EXACT)[data] * powers[:len(data)], out=running[1:])
    return mix((running[ends] - running[starts]) * inverses[starts])


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a text column into ``(first row, texts as UTF-8 bytes)`` of about ``limit`` bytes; NULL is empty."""
    first, held, size = 0, [], 0
    for row, text in enumerate(texts.cast(pa.large_binary())):
        held.append(text.as_py() or b"")
        size += len(held[-1])
        if size >= limit:
            yield first, held
            first, held, size = row + 1, [], 0
    if held:
        yield first, held


def _pieces(data: np.ndarray, spaces: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut at white space into pieces of about a block, so one very long text needs no more memory."""
    start = 0
    while start < len(data):
        end = start + 2 * BLOCK_BYTES
        while end < len(data) and not spaces[data[end]]:
            end += 1
        yield start, min(end, len(data))
        start = end


def word_spans(texts: list[bytes], spaces: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(data, starts, ends, word_offsets)``: the joined bytes, each word's span, and the first word of each text."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    space = spaces[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    return data, starts, ends, np.searchsorted(starts, begins)


def word_hashes(texts: list[bytes], fold_case: bool = False, spaces: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the offsets of each text's words in that array."""
    data, starts, ends, offsets = word_spans(texts, spaces)
    out = np.empty(len(starts), np.uint64)
    for low, high in _pieces(data, spaces):
        a, b = np.searchsorted(starts, [low, high])
        out[a:b] = span_hashes(data[low:high], starts[a:b] - low, ends[a:b] - low, fold_case)
    return out, offsets


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words, and the text each belongs to.

    A text with fewer words gives its whole sequence as one shingle; one
    without words gives none.
    """
    counts = np.diff(offsets)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    sums = np.zeros(len(hashes), np.uint64)
    for j in range(size):
        sums += padded[j:j + len(hashes)] * _TERMS[j]
    owner = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(hashes)) - offsets[:-1][owner] if len(hashes) else np.zeros(0, np.int64)
    keep = at <= np.maximum(counts - size, 0)[owner]
    for text in np.flatnonzero((counts > 0) & (counts < size)):
        first, last = offsets[text], offsets[text + 1]
        sums[first] = (hashes[first:last] * _TERMS[:last - first]).sum(dtype=np.uint64)
    return mix(sums[keep]), owner[keep]
