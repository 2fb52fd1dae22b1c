"""Quality rules on word counts, repetition and how well a text compresses."""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from clickmetry.llm.rows import annotate
from clickmetry.llm.words import SPACES, blocks, shingles, word_hashes, word_spans

# Compressed size over size, least and most, for texts from so many bytes on. Prose lies
# well inside each band; short texts compress badly, so very short ones have no band.
# The least holds for letters of one byte. Longer ones repeat their first bytes and compress
# further, so it is divided by the bytes per code point.
BANDS = {0: (0.0, 9.0), 128: (0.35, 1.10), 256: (0.38, 0.95), 512: (0.36, 0.85), 1024: (0.33, 0.75),
         2048: (0.31, 0.70), 8192: (0.29, 0.68), 32768: (0.27, 0.66)}
CHUNK_BYTES = 2048
MOST_BAD_CHUNKS = 0.25  # of a text's full chunks, the largest share outside the band of their length
WINDOW = 5

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT = "struct<" + ",".join(f"{m}:long" for m in _MEASURES) + ",base_failed:boolean,ratio:double,bad_chunks:double,kept:boolean>"


def _inside(text: bytes, packed: int) -> bool:
    limits = list(BANDS)
    low, high = BANDS[limits[bisect_right(limits, len(text)) - 1]]
    characters = len(text) if text.isascii() else len(text.decode("utf-8", "ignore"))  # a chunk may begin or end inside one
    return low * characters / len(text) <= packed / len(text) <= high


def compression_verdict(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float | None, float, bool]:
    """``(ratio of the whole text, share of its full chunks out of band, whether it passes)``."""
    if not text:
        return None, 0.0, True
    packed = len(compressor.compress(text))
    whole = range(0, len(text) - CHUNK_BYTES + 1, CHUNK_BYTES)
    chunks = (text[i:i + CHUNK_BYTES] for i in whole)
    bad = sum(not _inside(chunk, len(compressor.compress(chunk))) for chunk in chunks)
    share = bad / len(whole) if len(whole) else 0.0
    return packed / len(text), share, _inside(text, packed) and share <= MOST_BAD_CHUNKS


def repeated_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text, how many words lie in a window that the text holds more than once."""
    windows, owner = shingles(hashes, offsets, WINDOW)
    starts = np.arange(len(windows)) - np.searchsorted(owner, owner) + offsets[:-1][owner]
    order = np.lexsort((windows, owner))
    same = (windows[order[1:]] == windows[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    twice = starts[np.unique(np.concatenate([order[1:][same], order[:-1][same]]))]
    cover = np.zeros(len(hashes) + WINDOW + 1, np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(cover)[:len(hashes)] > 0)])
    return covered[offsets[1:]] - covered[offsets[:-1]]


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\r\v\f")]
    return len(lines) - len(set(lines))


def measure(texts: pa.Array) -> list[dict]:
    compressor, out = zstandard.ZstdCompressor(level=3), []
    for _, block in blocks(texts):
        data, starts, ends, offsets = word_spans(block)
        begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in block])[:-1]])
        repeated = repeated_words(word_hashes(block)[0], offsets)
        characters = np.add.reduceat((data & 0xC0 != 0x80) & ~SPACES[data], begins, dtype=np.int64)
        symbols = np.add.reduceat(_SYMBOLS[data], begins, dtype=np.int64)
        counts = zip(np.diff(offsets).tolist(), characters.tolist(), symbols.tolist(), map(_duplicate_lines, block), repeated.tolist())
        for text, row in zip(block, counts):
            failed = row[0] < 10 or 100 * row[4] > 20 * row[0]
            ratio, bad, passes = compression_verdict(text, compressor)
            out.append(dict(zip(_MEASURES, row)) | {"base_failed": failed, "ratio": ratio, "bad_chunks": bad, "kept": passes and not failed})
    return out


def quality_rules(docs: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs``) and ``found``: counts, compression and ``kept`` for each text.

    Words are runs of characters other than ASCII white space. A text fails at
    once with fewer than 10 words, or if over a fifth of its words lie in
    five-word windows that it repeats. The others are kept if the ratio of the
    whole text lies in the band for its length and script and at most a quarter of its 2 KB
    chunks lie outside theirs. NULL and empty texts have no words, so they fail.
    """
    return annotate(docs, measure, RESULT)


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts that fail the quality rules."""
    return quality_rules(docs).where("found.kept").select("row.*")
