"""Boosted trees on histograms: many fits grow side by side, one Spark job for each tree level of all of them.

* Features are cut into at most ``BINS`` bins once. A block holds the bins of up to ``BLOCK_ROWS`` rows and the
  margins (log-odds) that a few fits have reached for them.
* For each level, tasks add up gradients by fit, node, feature and bin. The sums of a few fits are small and meet in the
  driver, which saves a shuffle for every level; those of many fits meet by fit, and only their best splits reach the driver.
* Every level reads all blocks, so they are kept small: a byte for each measure's bin, and one number for each category's code.
* Gradients are whole numbers, so sums do not depend on the order or the split of the input, and a longer fit
  begins with the trees of a shorter one, sampled or not: samples depend on the round and on the row's key alone.
* Blocks stay in the executors' memory, or on their disks. Every few rounds the margins are brought up to date; tasks add the
  trees grown since. The checkpoint folder gets a copy now and then, so that a lost block is soon rebuilt.

A fit's own rows are those outside its held-out fold; margins are kept for all rows, so held-out rows are
scored as the trees grow.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field, replace
from itertools import chain
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmetry.operators.model import patience_stop
from clickmetry.operators.profile import fit_vocabulary, indicator_names
from clickmetry.runtime import checkpoint_root

BINS = 32
BLOCK_ROWS, BLOCK_FITS = 20_000, 16
TASK_ROWS = 1_000_000  # a task takes more than one block before there are more tasks than cores, but no more rows than this
FEW_FITS = 8  # whose sums meet in the driver
STATE_ROUNDS = 10
COPY_ROUNDS = 100  # between copies in the checkpoint folder, a multiple of STATE_ROUNDS
_UNIT = float(1 << 20)  # gradients count in parts of this, which keeps sums over billions of rows exact


@dataclass(frozen=True)
class Fit:
    """Settings of one fit. ``held_out`` is the fold it does not learn from; fold 0 has no rows of its own.

    Trees grow level by level, no deeper than ``leaves`` takes; where not all splits of a level fit into it, those of largest gain do.
    """

    learning_rate: float = 0.05
    leaves: int = 20
    depth: int | None = None
    rows: float = 1.0
    features: float = 1.0
    least_rows: int = 20
    seed: int = 0
    held_out: int = 0

    @property
    def levels(self) -> int:
        needed = (self.leaves - 1).bit_length()
        return min(self.depth or needed, needed)


@dataclass
class Tree:
    """Nodes as lists; ``left`` is 0 for a leaf, and the right child follows the left one."""

    feature: list[int] = field(default_factory=lambda: [0])
    cut: list[int] = field(default_factory=lambda: [0])
    left: list[int] = field(default_factory=lambda: [0])
    value: list[float] = field(default_factory=lambda: [0.0])
    depth: list[int] = field(default_factory=lambda: [0])

    def nodes(self, bins: np.ndarray | Block) -> np.ndarray:
        """The leaf that each row of ``bins`` reaches."""
        above = bins.above if isinstance(bins, Block) else lambda feature, cut: bins[:, feature] > cut
        reached: list = list(np.arange(len(self.left), dtype=np.min_scalar_type(len(self.left))))
        for node in reversed(range(len(self.left))):  # children come after their parent
            if left := self.left[node]:
                # A difference below zero wraps around, and back again in the sum.
                reached[node] = np.add(reached[left], above(self.feature[node], self.cut[node]) * np.subtract(reached[left + 1], reached[left]))
                reached[left] = reached[left + 1] = None
        return np.broadcast_to(reached[0], len(bins.labels if isinstance(bins, Block) else bins))


# ---------------------------------------------------------------- features

@dataclass(frozen=True)
class Encoding:
    """Turns model-input columns into bins: measures with NULL as ``fill``, and one 0/1 indicator for each code seen in training."""

    numeric: list[str]
    codes: dict[str, list[str]]
    fill: float
    cuts: list[list[float]]

    @property
    def names(self) -> list[str]:
        return self.numeric + [n for c, values in self.codes.items() for n in indicator_names(c, values)]

    @property
    def columns(self) -> list[str]:
        """The input column of each feature; a category's indicators come from one."""
        return self.numeric + [c for c, values in self.codes.items() for _ in values]

    @property
    def starts(self) -> np.ndarray:
        """Where each feature's bins begin among the bins of all; the last entry is their number."""
        return np.cumsum([0, *(len(c) + 1 for c in self.cuts)])

    def values(self):
        measures = [F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(self.fill)) for c in self.numeric]
        return F.array(*measures, *[F.coalesce((F.col(c) == v).cast("double"), F.lit(0.0)) for c, values in self.codes.items() for v in values])

    def bins(self, values: pa.ListArray) -> np.ndarray:
        """A row for each of ``values``, stored by feature."""
        matrix = values.flatten().to_numpy().reshape(len(values), len(self.names))
        return np.array([np.searchsorted(cuts, column) for cuts, column in zip(self.cuts, matrix.T)], np.uint8).T

    def sums(self, bins: np.ndarray, codes: list[np.ndarray], rows: np.ndarray, place: np.ndarray, places: int, parts: list[np.ndarray | None]) -> np.ndarray:
        """Each of ``parts`` (None counts rows) added up over ``rows``, by their place and by the bins of all features.

        Two measures are summed in one pass, by both of their bins. A row has at most one code of a category, so its
        indicators are summed in one pass over ``codes``. Of ``bins`` only the measures are used.
        """
        starts, measures = self.starts, len(self.numeric)
        out = np.zeros((len(parts), places, starts[-1]))
        for first in range(0, measures, 2):
            start, middle, end = starts[first], starts[first + 1], starts[min(first + 2, measures)]
            wide, high = middle - start, max(end - middle, 1)  # the last of an odd number has no second one
            both = bins[:, first] * np.uint16(high) + (bins[:, first + 1] if end > middle else np.uint16(0))
            spots = place * (wide * high) + both[rows]
            for total, part in zip(out, parts):
                found = np.bincount(spots, part, places * wide * high).reshape(places, wide, high)
                total[:, start:middle] = found.sum(axis=2)
                if end > middle:
                    total[:, middle:end] = found.sum(axis=1)
        start = starts[measures]
        for code, values in zip(codes, self.codes.values()):
            end, spots = start + 2 * len(values), place * (len(values) + 1) + code[rows]
            for total, part in zip(out, parts):
                found = np.bincount(spots, part, places * (len(values) + 1)).reshape(places, -1)
                total[:, start:end:2], total[:, start + 1:end:2] = found.sum(axis=1, keepdims=True) - found[:, 1:], found[:, 1:]
            start = end
        return out

    def code_numbers(self, bins: np.ndarray) -> list[np.ndarray]:
        """For each category, the number of every row's code from 1; 0 for none."""
        found, first = [], len(self.numeric)
        for values in self.codes.values():
            found.append(sum((bins[:, first + n] * np.int64(n + 1) for n in range(len(values))), np.zeros(len(bins), np.int64)))
            first += len(values)
        return found


def fit_encoding(rows: DataFrame, numeric: list[str], categories: list[str], fill: float = -999.0) -> Encoding:
    """Codes and cut points of the training rows. Equal values always share a bin."""
    codes = fit_vocabulary(rows, categories) if categories else {}
    draft = Encoding(numeric, codes, fill, [])
    parts = [i / BINS for i in range(1, BINS)]
    values = rows.select(draft.values().alias("values"))
    found = values.agg(*[F.percentile_approx(F.get("values", i), parts, 10_000) for i in range(len(numeric))]).first()
    cuts = [sorted(set(c or [])) for c in found] + [[0.0]] * (len(draft.names) - len(numeric))
    return Encoding(numeric, codes, fill, cuts)


# ---------------------------------------------------------------- growing

def _mixed(keys: np.ndarray, number: int) -> np.ndarray:
    """A uniform number in [0, 1) for each key, another for each ``number``."""
    x = keys.astype(np.uint64) + np.uint64((number + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / float(1 << 53)


class Block(NamedTuple):
    """Rows with the margins that some fits, from number ``first`` on, have reached for them.

    ``bins`` are those of the measures. ``codes`` has for each category the number of a row's code, out of as many as ``sizes`` says.
    """

    first: int
    keys: np.ndarray
    bins: np.ndarray
    codes: list[np.ndarray]
    sizes: list[int]
    labels: np.ndarray
    folds: np.ndarray
    margins: np.ndarray

    def above(self, feature: int, cut: int) -> np.ndarray:
        """Which rows' bins of a feature are above ``cut``. An indicator's only cut is 0, so these are the rows with its code."""
        number = feature - self.bins.shape[1]
        if number < 0:
            return self.bins[:, feature] > cut
        for codes, size in zip(self.codes, self.sizes):
            if number < size:
                return codes == number + 1
            number -= size
        raise IndexError(feature)

    def where(self, mine: np.ndarray) -> Block:
        """The block with some of its rows."""
        return self._replace(keys=self.keys[mine], bins=np.asfortranarray(self.bins[mine]), codes=[c[mine] for c in self.codes],
                             labels=self.labels[mine], folds=self.folds[mine], margins=self.margins[mine])

    def margin(self, fit: int, trees: list[Tree]) -> np.ndarray:
        """The margins of ``fit`` with ``trees`` added."""
        return self.margins[:, fit - self.first] + sum(np.array(t.value)[t.nodes(self)] for t in trees)


class Split(NamedTuple):
    """The best split of a node; feature -1 where none is allowed. The sums are gradients, second derivatives and rows."""

    fit: int
    node: int
    gain: float
    feature: int
    cut: int
    below: list[float]
    total: list[float]


def _sums(fits: list[Fit], encoding: Encoding, recent: list[list[Tree]], growing: list[Tree], active: list[list[int]], number: int, weights: tuple[float, float]):
    """Function of a partition's blocks: for each fit its active nodes' gradients, second derivatives and rows by feature and bin."""
    def run(blocks: Iterator[Block]) -> Iterator[tuple[int, np.ndarray]]:
        total: dict[int, np.ndarray] = {}
        for block in blocks:
            for f in range(block.first, block.first + block.margins.shape[1]):
                if not active[f]:
                    continue
                place = np.full(len(growing[f].left), -1)
                place[active[f]] = np.arange(len(active[f]))
                place = place[growing[f].nodes(block)]
                mine = (place >= 0) & (block.folds != fits[f].held_out)
                if fits[f].rows < 1:
                    mine &= _mixed(block.keys, fits[f].seed * 1_000_003 + number) < fits[f].rows
                labels = block.labels[mine]
                chance, weight = 1 / (1 + np.exp(-block.margin(f, recent[f])[mine])), np.where(labels == 1, weights[1], weights[0])
                parts = [np.rint(weight * (chance - labels) * _UNIT), np.rint(weight * chance * (1 - chance) * _UNIT), None]
                total[f] = total.get(f, 0) + encoding.sums(block.bins, block.codes, np.flatnonzero(mine), place[mine], len(active[f]), parts)
        yield from total.items()
    return run


def _best_splits(fits: list[Fit], starts: np.ndarray, active: list[list[int]], number: int):
    """Function of a fit and its sums: the split of largest gain of each active node."""
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))

    def splits(found: tuple[int, np.ndarray]) -> Iterator[Split]:
        f, sums = found
        fit = fits[f]
        running = np.concatenate([np.zeros((*sums.shape[:2], 1)), np.cumsum(sums, axis=2)], axis=2)
        below, total = running[:, :, 1:] - running[:, :, starts[owner]], running[:, :, starts[1]]
        above = total[:, :, None] - below
        allowed = (below[2] >= fit.least_rows) & (above[2] >= fit.least_rows) & (below[1] > 0) & (above[1] > 0)
        if fit.features < 1:
            order = np.random.default_rng([fit.seed, number]).permutation(len(starts) - 1)
            allowed &= np.isin(owner, order[:max(1, round(fit.features * len(order)))])
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.where(allowed, below[0] ** 2 / below[1] + above[0] ** 2 / above[1] - (total[0] ** 2 / total[1])[:, None], 0)
        for n, (node, cell) in enumerate(zip(active[f], gain.argmax(axis=1))):
            best = float(gain[n, cell])
            yield Split(f, node, best, int(owner[cell]) if best > 0 else -1, int(cell - starts[owner[cell]]), below[:, n, cell].tolist(), total[:, n].tolist())
    return splits


def _first(node: int) -> int:
    """The left one of a node and its sibling: left children have odd numbers."""
    return node - 1 + node % 2


def _node_sums(tree: Tree, counted: list[int], sums: np.ndarray | None, parents: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """The sums of the ``counted`` nodes and of their siblings, from the sums of the level above."""
    found = {}
    for n, node in enumerate(counted if sums is not None else []):
        found[node] = sums[:, n]
        if node:
            found[2 * _first(node) + 1 - node] = parents[tree.left.index(_first(node))] - sums[:, n]
    return found


def _ranked(margins: np.ndarray, ones: np.ndarray, zeros: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct margins in order, with how many rows of label 1 and 0 each has."""
    values, at = np.unique(margins, return_inverse=True)
    return values, np.bincount(at, ones, len(values)), np.bincount(at, zeros, len(values))


class Boosting:
    """Fits that grow together over ``rows`` (``key, label, fold`` and the encoding's columns)."""

    def __init__(self, rows: DataFrame, encoding: Encoding, fits: list[Fit], weights: tuple[float, float] = (1.0, 1.0),
                 key: str = "usrid", label: str = "flag", fold: str = "fold"):
        self.spark = rows.sparkSession
        checkpoint_root(self.spark)
        self.encoding, self.fits, self.weights = encoding, fits, weights
        self.trees: list[list[Tree]] = [[] for _ in fits]
        self.written = 0  # rounds that the stored margins hold
        self.before: RDD | None = None  # blocks that the present ones came from
        self.finished: set[int] = set()  # fits that grow no further
        firsts, sizes = range(0, len(fits), BLOCK_FITS), [len(values) for values in encoding.codes.values()]

        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    parts = [batch["key"].to_numpy().tobytes(), encoding.bins(batch["values"]).T.tobytes(),
                             batch["label"].to_numpy().astype(np.uint8).tobytes(), batch["fold"].to_numpy().astype(np.int32).tobytes()]
                    yield pa.RecordBatch.from_arrays([pa.array([p], pa.binary()) for p in parts], names=["keys", "bins", "labels", "folds"])

        def arrays(row) -> list[np.ndarray]:
            """Keys, labels, folds, the measures' bins and the code numbers of a batch, rows last."""
            keys, bins, labels, folds = (np.frombuffer(part, kind) for part, kind in zip(row, (np.int64, np.uint8, np.uint8, np.int32)))
            bins = bins.reshape(-1, len(keys))
            return [keys, labels, folds, bins[:len(encoding.numeric)], *(c.astype(np.min_scalar_type(n)) for c, n in zip(encoding.code_numbers(bins.T), sizes))]

        def blocks(rows: Iterator) -> Iterator[Block]:
            waiting: list[list[np.ndarray]] = []
            for row in chain(rows, [None]):
                if row is not None:
                    waiting.append(arrays(row))
                if waiting and (row is None or sum(len(w[0]) for w in waiting) >= BLOCK_ROWS):
                    keys, labels, folds, bins, *codes = (np.concatenate(column, axis=-1) for column in zip(*waiting))
                    waiting = []
                    for first in firsts:
                        yield Block(first, keys, bins.T, codes, sizes, labels, folds, np.zeros((len(keys), min(BLOCK_FITS, len(fits) - first))))

        table = rows.select(F.col(key).cast("long").alias("key"), encoding.values().alias("values"), F.col(label).alias("label"), F.col(fold).alias("fold"))
        count = rows.count()
        self.tasks = min(count // BLOCK_ROWS + 1, max(self.spark.sparkContext.defaultParallelism, count // TASK_ROWS))
        stored = table.repartition(self.tasks, "key").mapInArrow(packed, "keys binary, bins binary, labels binary, folds binary").rdd.mapPartitions(blocks)
        self.state = self._keep(stored.repartition(self.tasks * len(firsts)) if len(firsts) > 1 else stored, copy=True)

    @staticmethod
    def _keep(blocks: RDD, copy: bool) -> RDD:
        blocks.persist(StorageLevel.MEMORY_AND_DISK)
        if copy:
            blocks.checkpoint()
        return blocks

    def grow(self, rounds: int, aucs: dict[tuple[int, int], float | None] | None = None) -> None:
        """Add ``rounds`` trees to every fit. ``aucs`` collects the AUC of the held-out rows by fit and round."""
        for left in reversed(range(rounds)):
            self._grow_round(len(self.trees[0]))
            full = len(self.trees[0]) - self.written == STATE_ROUNDS
            if aucs is not None and (full or not left):
                aucs.update(self._held_out_aucs())
            if full:
                self._write_margins()

    def grow_until_no_gain(self, max_rounds: int, patience: int, step: int = STATE_ROUNDS) -> list[Stopping]:
        """Grow until the AUC of each fold that is held out has not risen for ``patience`` rounds.

        Fits that hold out no fold grow along. The result has an entry for each of the others.
        """
        aucs: dict[tuple[int, int], float | None] = {}
        found: dict[int, Stopping] = {}
        judged = [f for f, fit in enumerate(self.fits) if fit.held_out > 0]
        while len(found) < len(judged):
            self.grow(min(step, max_rounds - len(self.trees[0])), aucs)
            for f in set(judged) - set(found):
                curve = [(n, aucs.get((f, n))) for n in range(1, len(self.trees[0]) + 1)]
                best, auc, stop = patience_stop(curve, patience, max_rounds)
                if stop is not None:
                    found[f] = Stopping(best, auc, stop, curve)
                    self.finished.add(f)
        return [found[f] for f in judged]

    def _grow_round(self, number: int) -> None:
        growing, active = [Tree() for _ in self.fits], [[] if f in self.finished else [0] for f in range(len(self.fits))]
        recent, few = [t[self.written:] for t in self.trees], len(self.fits) <= FEW_FITS
        counted, known = active, [{} for _ in self.fits]
        while any(active):
            sums = self.state.mapPartitions(_sums(self.fits, self.encoding, recent, growing, counted, number, self.weights))
            splits = _best_splits(self.fits, self.encoding.starts, active, number)
            if few:
                total: dict[int, np.ndarray] = {}
                for f, part in sums.collect():  # from each task, a number for each fit, counted node and bin
                    total[f] = total.get(f, 0) + part
                known = [_node_sums(growing[f], counted[f], total.get(f), known[f]) for f in range(len(self.fits))]
                found = [s for f in total for s in splits((f, np.stack([known[f][node] for node in active[f]], axis=1)))]
            else:
                found = sums.reduceByKey(add, min(self.tasks, 8) * -(-len(self.fits) // BLOCK_FITS)).flatMap(splits).collect()  # a row for each active node
            active = [[] for _ in self.fits]
            for s in sorted(found, key=lambda s: (s.fit, -s.gain, s.node)):
                fit, tree = self.fits[s.fit], growing[s.fit]
                if s.node == 0:
                    tree.value[0] = -fit.learning_rate * s.total[0] / max(s.total[1], 1.0)
                leaves = (len(tree.left) + 1) // 2
                if s.feature < 0 or leaves >= fit.leaves:
                    continue
                tree.feature[s.node], tree.cut[s.node], tree.left[s.node] = s.feature, s.cut, len(tree.left)
                for gradient, curvature, rows in (s.below, [t - b for t, b in zip(s.total, s.below)]):
                    if rows >= 2 * fit.least_rows and tree.depth[s.node] + 1 < fit.levels:
                        active[s.fit].append(len(tree.left))
                    for column, value in ((tree.feature, 0), (tree.cut, 0), (tree.left, 0), (tree.depth, tree.depth[s.node] + 1),
                                          (tree.value, -fit.learning_rate * gradient / max(curvature, 1.0))):
                        column.append(value)
            active = [nodes if (len(t.left) + 1) // 2 < f.leaves else [] for nodes, t, f in zip(active, growing, self.fits)]
            # Of two siblings only the one with fewer rows is counted; the other has the rest of their parent's sums.
            fewer = {(s.fit, growing[s.fit].left[s.node]): int(s.below[2] > s.total[2] - s.below[2]) for s in found}
            counted = [sorted({_first(n) + fewer[f, _first(n)] for n in nodes}) for f, nodes in enumerate(active)] if few else active
            if self.before:
                self.before.unpersist()
                self.before = None
        for trees, tree in zip(self.trees, growing):
            trees.append(tree)

    def _write_margins(self) -> None:
        recent = [t[self.written:] for t in self.trees]

        def run(block: Block) -> Block:
            return block._replace(margins=np.column_stack([block.margin(block.first + k, recent[block.first + k]) for k in range(block.margins.shape[1])]))

        self.before, self.written = self.state, len(self.trees[0])  # the next job needs both
        self.state = self._keep(self.before.map(run), copy=self.written % COPY_ROUNDS == 0)

    def _held_out_aucs(self) -> dict[tuple[int, int], float | None]:
        """The AUC of each fit's held-out rows after every round since the last written margins, by fit and round.

        Rows meet by ranges of their margins, so that no task needs all rows of a round.
        """
        recent, start, fits, slices = [t[self.written:] for t in self.trees], self.written, self.fits, self.tasks // 4 + 1

        def ranges(blocks: Iterator[Block]) -> Iterator[tuple]:
            for block in blocks:
                for f in range(block.first, block.first + block.margins.shape[1]):
                    mine = block.folds == fits[f].held_out
                    if not mine.any():
                        continue
                    held = block.where(mine)
                    margin, ones = held.margins[:, f - block.first], held.labels == 1
                    for number, tree in enumerate(recent[f], start + 1):
                        margin = margin + np.array(tree.value)[tree.nodes(held)]
                        values, *counts = _ranked(margin, ones, ~ones)
                        at = np.floor(values * slices)
                        edges = np.flatnonzero(np.diff(at, prepend=np.nan))
                        for low, high in zip(edges, [*edges[1:], len(at)]):
                            yield (f, number, int(at[low])), (values[low:high], *(c[low:high] for c in counts))

        def pairs(parts) -> tuple[float, float, float]:
            """Rows of label 1 and 0 in a range, and how often one of label 1 is above one of label 0; ties count half."""
            _, ones, zeros = _ranked(*(np.concatenate(column) for column in zip(*parts)))
            return ones.sum(), zeros.sum(), (ones * (np.cumsum(zeros) - zeros / 2)).sum()

        found: dict[tuple[int, int], list] = {}
        for (f, number, _), (ones, zeros, above) in sorted(self.state.mapPartitions(ranges).groupByKey(self.tasks).mapValues(pairs).collect()):  # a row for each range
            total = found.setdefault((f, number), [0.0, 0.0, 0.0])
            total[2] += above + ones * total[1]
            total[0] += ones
            total[1] += zeros
        return {at: float(above / (ones * zeros)) if ones and zeros else None for at, (ones, zeros, above) in found.items()}

    def held_out(self) -> DataFrame:
        """``fit, round, key, label, margin`` of the rows that a fit does not learn from, after the last round."""
        recent, last, fits = [t[self.written:] for t in self.trees], len(self.trees[0]), self.fits

        def packed(block: Block) -> Iterator[tuple]:
            for f in range(block.first, block.first + block.margins.shape[1]):
                mine = block.folds == fits[f].held_out
                if mine.any():
                    yield f, block.keys[mine].tobytes(), block.labels[mine].tobytes(), block.margin(f, recent[f])[mine].tobytes()

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for f, keys, labels, margins in zip(*(column.to_pylist() for column in batch.columns)):
                    labels = np.frombuffer(labels, np.uint8).astype(np.int32)
                    yield pa.RecordBatch.from_pydict({
                        "fit": np.full(len(labels), f, np.int32), "round": np.full(len(labels), last, np.int32), "key": np.frombuffer(keys, np.int64),
                        "label": labels, "margin": np.frombuffer(margins, np.float64)})

        return (self.spark.createDataFrame(self.state.flatMap(packed), "fit int, keys binary, labels binary, margins binary")
                .mapInArrow(rows, "fit int, round int, key long, label int, margin double"))

    def close(self) -> None:
        """Free the memory of the blocks; the trees remain."""
        if self.before:
            self.before.unpersist()
        self.state.unpersist()

    def model(self, fit: int = 0, rounds: int | None = None) -> BoostedModel:
        return BoostedModel(self.encoding, self.trees[fit][:rounds])


# ---------------------------------------------------------------- fitted models

@dataclass(frozen=True)
class BoostedModel:
    """Trees with the encoding that they were grown on."""

    encoding: Encoding
    trees: list[Tree]

    def score(self, rows: DataFrame, *keep: str) -> DataFrame:
        """The positive-class probability ``rst`` of every row, beside the columns ``keep`` (``usrid`` by default)."""
        encoding, trees, keep = self.encoding, self.trees, keep or ("usrid",)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bins = encoding.bins(batch["_values"])
                margin = sum((np.array(t.value)[t.nodes(bins)] for t in trees), np.zeros(len(bins)))
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(1 / (1 + np.exp(-margin)))], names=[*keep, "rst"])

        kinds = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)
        return rows.select(*keep, encoding.values().alias("_values")).mapInArrow(run, f"{kinds}, rst double")

    def split_counts(self, spark: SparkSession) -> DataFrame:
        """``feature_name, score``: how often the trees split on each feature, 0 for unused ones."""
        counts = np.bincount([f for t in self.trees for f, left in zip(t.feature, t.left) if left], minlength=len(self.encoding.names))
        return spark.createDataFrame(list(zip(self.encoding.names, counts.tolist())), "feature_name string, score long")

    def save(self, spark: SparkSession, path: str) -> str:
        """Write the model as one line of JSON to a new folder."""
        text = json.dumps({"encoding": asdict(self.encoding), "trees": [asdict(t) for t in self.trees]})
        spark.createDataFrame([(text,)], "model string").coalesce(1).write.text(path)
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedModel:
        found = json.loads(spark.read.text(path).first()[0])
        return cls(Encoding(**found["encoding"]), [Tree(**t) for t in found["trees"]])


class Stopping(NamedTuple):
    """The round with the best AUC on held-out rows, that AUC, the rounds until there was no more gain, and the AUC after each."""

    best_round: int
    best_auc: float | None
    rounds: int
    curve: list[tuple[int, float | None]]


@dataclass(frozen=True)
class Stopped:
    """A model refitted to all rows for the best number of rounds, and what led to that number."""

    model: BoostedModel
    best_round: int
    best_auc: float | None
    rounds: int
    curve: list[tuple[int, float | None]]
    scores: DataFrame


def boost_until_no_gain(rows: DataFrame, encoding: Encoding, settings: Fit, weights: tuple[float, float], max_rounds: int, patience: int,
                        key: str = "usrid", label: str = "flag", fold: str = "fold", step: int = STATE_ROUNDS) -> Stopped:
    """Boost until the AUC of fold 1 has not risen for ``patience`` rounds, looking every ``step`` rounds.

    A second fit over all rows grows along, so the refit is there when the best round is known. ``scores``
    has the ``key, label`` and ``rst`` of fold 1 at that round.
    """
    both = Boosting(rows, encoding, [replace(settings, held_out=1), replace(settings, held_out=-1)], weights, key, label, fold)
    found = both.grow_until_no_gain(max_rounds, patience, step)[0]
    both.close()
    return Stopped(both.model(1, found.best_round), *found, both.model(0, found.best_round).score(rows.where(F.col(fold) == 1), key, label))
