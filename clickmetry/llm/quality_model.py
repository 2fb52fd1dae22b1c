"""A factorisation machine that scores text quality.

Inputs are hashed words, bins of structure statistics, and the text's length.
Every pair of inputs interacts through the product of two short vectors. Their sum
over all pairs equals half of the squared sum less the sum of squares, so a
text is scored in time linear in its inputs.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmetry.llm.compression import repeated_words
from clickmetry.llm.words import blocks, word_hashes

WORD_CELLS, BINS, RANK = 1 << 15, 10, 8
EPOCHS, BATCH, RATE, SHRINK = 8, 128, 0.05, 1e-4

_CLASSES = np.zeros((6, 256), np.int64)
for _row, _characters in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b"!?", b".,;:", b"\n")):
    _CLASSES[_row, list(_characters)] = 1


def statistics(texts: list[bytes], hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of structure statistics per text."""
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    sizes = np.array([len(t) for t in texts])
    begins = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    shares = [np.add.reduceat(row[data], begins) / np.maximum(sizes, 1) for row in _CLASSES]
    words = np.diff(offsets)
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(offsets, offsets[1:])])
    compressor = zstandard.ZstdCompressor(level=1)
    packed = np.array([len(compressor.compress(t)) for t in texts])
    some = np.maximum(words, 1)
    return np.column_stack([*shares, np.log1p(sizes), sizes / some, distinct / np.sqrt(some), repeated_words(hashes, offsets) / some,
                            packed / np.maximum(sizes, 1)])


def _inputs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cells and values of each text's hashed words (of length 1 as a vector), their offsets, and the statistics."""
    hashes, offsets = word_hashes(texts, fold_case=False)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    pairs, counts = np.unique(owner * WORD_CELLS + (hashes & np.uint64(WORD_CELLS - 1)).astype(np.int64), return_counts=True)
    owner, cells = np.divmod(pairs, WORD_CELLS)
    values = np.sqrt(counts)
    length = np.sqrt(np.bincount(owner, counts, len(texts)))
    return cells, values / length[owner], np.searchsorted(owner, np.arange(len(texts) + 1)), statistics(texts, hashes, offsets)


class FactorisationMachine:
    def __init__(self, texts: list[bytes], labels: np.ndarray):
        parts = [_inputs(block) for _, block in blocks(pa.array(texts, pa.binary()))]
        measured = np.vstack([p[3] for p in parts])
        self.edges = np.quantile(measured, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
        rows = [row for part in parts for row in self._rows(*part)]
        random = np.random.default_rng(5)
        size = WORD_CELLS + measured.shape[1] * BINS
        self.bias, self.weights, self.factors = 0.0, np.zeros(size), random.normal(0, 0.05, (size, RANK))
        steps = np.full(size, 1e-3), np.full((size, RANK), 1e-3)
        for _ in range(EPOCHS):
            order = random.permutation(len(rows))
            for first in range(0, len(order), BATCH):
                chosen = order[first:first + BATCH]
                cells, values = (np.concatenate([rows[i][j] for i in chosen]) for j in (0, 1))
                begins = np.concatenate([[0], np.cumsum([len(rows[i][0]) for i in chosen])])
                raw, sums = self._raw(cells, values, begins)
                error = 1 / (1 + np.exp(-raw)) - labels[chosen]
                each = np.repeat(np.arange(len(chosen)), np.diff(begins))
                slope = error[each] * values
                touched, place = np.unique(cells, return_inverse=True)
                gradient = np.bincount(place, slope) / len(chosen) + SHRINK * self.weights[touched]
                pull = slope[:, None] * (sums[each] - values[:, None] * self.factors[cells])
                deep = np.column_stack([np.bincount(place, pull[:, f]) for f in range(RANK)]) / len(chosen) + SHRINK * self.factors[touched]
                for target, step, change in ((self.weights, steps[0], gradient), (self.factors, steps[1], deep)):
                    step[touched] += change ** 2
                    target[touched] -= RATE * change / np.sqrt(step[touched])
                self.bias -= RATE * error.mean()

    def _rows(self, cells, values, offsets, measured) -> list[tuple[np.ndarray, np.ndarray]]:
        bins = np.column_stack([np.searchsorted(edges, column) for edges, column in zip(self.edges, measured.T)])
        bins += WORD_CELLS + np.arange(bins.shape[1]) * BINS
        ones = np.ones(bins.shape[1])
        return [(np.concatenate([cells[a:b], row]), np.concatenate([values[a:b], ones])) for a, b, row in zip(offsets, offsets[1:], bins)]

    def _raw(self, cells, values, begins) -> tuple[np.ndarray, np.ndarray]:
        scaled = self.factors[cells] * values[:, None]
        sums = np.add.reduceat(scaled, begins[:-1])
        pairs = (sums ** 2 - np.add.reduceat(scaled ** 2, begins[:-1])).sum(axis=1) / 2
        return self.bias + np.add.reduceat(self.weights[cells] * values, begins[:-1]) + pairs, sums

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 for each text."""
        rows = self._rows(*_inputs(texts))
        begins = np.concatenate([[0], np.cumsum([len(r[0]) for r in rows])])
        raw, _ = self._raw(*(np.concatenate([r[j] for r in rows]) for j in (0, 1)), begins)
        return 1 / (1 + np.exp(-raw))


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, labels = [], []
    for batch in batches:
        texts += [(t or "").encode() for t in batch["text"].to_pylist()]
        labels += batch["label"].to_pylist()
    if texts:
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(FactorisationMachine(texts, np.array(labels, float)))]})


def train_quality_model(labelled: DataFrame) -> FactorisationMachine | None:
    """Fit the machine in one task to ``labelled`` (``text, label`` 0 or 1), which must be a bounded sample; None without a row."""
    found = labelled.select("text", "label").repartition(1).mapInArrow(_train, "model binary").first()
    return pickle.loads(found.model) if found else None


def score_quality(docs: DataFrame, model: FactorisationMachine | None) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (``doc_id, text``); NULL texts are scored as empty ones.

    Without a model every score is 0.5. An empty table gives no rows.
    """
    if model is None:
        return docs.select(F.col("doc_id").cast("long"), F.lit(0.5).alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(texts) for _, texts in blocks(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate(scores or [np.zeros(0)]))], names=["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
