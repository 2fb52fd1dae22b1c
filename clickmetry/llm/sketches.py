"""Shingle sets and their fast similarity sketches, for whole columns of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from clickmetry.llm.bitmaps import is_marked
from clickmetry.llm.words import blocks, mix, shingles, word_hashes

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_SEEDS = np.random.default_rng(64).integers(1, 1 << 63, 4096, dtype=np.uint64)


def shingle_sets(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, A-Z read as a-z; and each text's offsets."""
    values, owner = shingles(*word_hashes(texts, fold_case=True), size)
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    first = np.ones(len(values), bool)
    first[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[first], owner[first]
    return values, np.searchsorted(owner, np.arange(len(texts) + 1))


def set_keys(values: np.ndarray, offsets: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit key of each whole set, equal for equal sets; 0 for the empty set."""
    running = np.concatenate([[np.uint64(0)], np.cumsum(mix(values ^ _SEEDS[-seed]), dtype=np.uint64)])
    return running[offsets[1:]] - running[offsets[:-1]]


def fast_similarity_sketches(values: np.ndarray, offsets: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` coordinates per set; two sets agree in a coordinate with their Jaccard similarity's chance.

    In each of the first ``bins`` rounds every element is hashed to a bin and a
    value, and a bin keeps the least value of the earliest round that reached it.
    The next ``bins`` rounds send all elements to one bin each, so every
    coordinate of a non-empty set fills. A set leaves once its bins are full,
    which large sets are after a round or two.
    """
    count = len(offsets) - 1
    sketch = np.full(count * bins, _EMPTY)
    owner = np.repeat(np.arange(count), np.diff(offsets))
    open_values, open_owner = values, owner
    for turn in range(2 * bins):
        if not len(open_values):
            break
        hashed = mix(open_values ^ _SEEDS[turn])
        ranked = (hashed >> np.uint64(12)) | (np.uint64(turn) << np.uint64(52))
        spot = ((hashed & np.uint64(0xFFFFFFFF)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64) if turn < bins else turn - bins
        np.minimum.at(sketch, open_owner * bins + spot, ranked)
        full = (sketch.reshape(count, bins) != _EMPTY).all(axis=1)
        if full[open_owner].any():
            keep = ~full[open_owner]
            open_values, open_owner = open_values[keep], open_owner[keep]
    return sketch.reshape(count, bins)


def band_keys(sketch: np.ndarray, rows: int) -> np.ndarray:
    """Join each ``rows`` coordinates to one 64-bit key, different for each band."""
    bands = sketch.reshape(len(sketch), -1, rows)
    return mix((bands * _SEEDS[:rows]).sum(axis=2, dtype=np.uint64) + _SEEDS[rows:rows + bands.shape[1]])


def sketch_texts(size: int, bands: int, rows: int):
    """Arrow function: for each text its set size, the set's two keys and its band keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch["text"]):
                values, offsets = shingle_sets(texts, size)
                keys = band_keys(fast_similarity_sketches(values, offsets, bands * rows), rows)
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.ravel().view(np.int64))
                part = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_hash"], pa.array(np.diff(offsets), pa.int64()),
                     *(pa.array(set_keys(values, offsets, i).view(np.int64)) for i in (1, 2)), lists],
                    names=["doc_id", "text_hash", "n_shingles", "set_a", "set_b", "bands"])
    return run


def list_sets(size: int, wanted: np.ndarray):
    """Arrow function: the rows whose ``text_hash`` the bit table ``wanted`` marks, with the text's distinct shingles in its place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(is_marked(wanted, batch["text_hash"].to_numpy())))
            for first, texts in blocks(batch["text"]):
                values, offsets = shingle_sets(texts, size)
                part = batch.slice(first, len(texts)).drop_columns(["text"])
                yield part.append_column("shingles", pa.ListArray.from_arrays(offsets.astype(np.int32), values.view(np.int64)))
    return run
