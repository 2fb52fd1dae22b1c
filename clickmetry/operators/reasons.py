"""Reasons for a score: a boosted-tree model's log-odds split into one contribution for each input.

Each split on a row's path through a tree moves the expected value from that of the parent node to that of the
child. The move is the contribution of the column that the node splits on. The sums over all trees, with the
roots' values as the base, add up to the log-odds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmetry.operators import model as M
from clickmetry.operators.boosting import BoostedModel

TOP = 3


def path_moves(model: PipelineModel, columns: list[str], rows: DataFrame) -> tuple[float, np.ndarray, np.ndarray]:
    """The base, each tree's first leaf, and a row for each leaf with the moves on its path by column.

    Leaves are numbered from left to right, one tree after another. There are at most rounds x 2^depth.
    """
    spark, gbt = rows.sparkSession, M.booster(model)
    nodes = M.tree_nodes(spark, gbt).select("treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild",
                                            "nodeData.split.featureIndex").collect()
    trees: list[dict] = [{} for _ in gbt.treeWeights]
    for tree, node, *rest in nodes:
        trees[tree][node] = rest
    base, firsts, leaves = 0.0, [], []
    for tree, weight in zip(trees, gbt.treeWeights):
        base += 2 * weight * tree[0][0]  # the log-odds are twice the margin
        firsts.append(len(leaves))
        open_nodes = [(0, np.zeros(len(columns)))]
        while open_nodes:
            node, moves = open_nodes.pop()
            value, left, right, feature = tree[node]
            if left < 0:
                leaves.append(moves)
                continue
            for child in (right, left):  # the left one is taken next
                moved = moves.copy()
                moved[columns.index(feature_column(model, feature))] += 2 * weight * (tree[child][0] - value)
                open_nodes.append((child, moved))
    return base, np.array(firsts), np.array(leaves)


def node_moves(model: BoostedModel, columns: list[str]) -> tuple[float, np.ndarray, np.ndarray]:
    """The base, each tree's first node, and a row for each node with the moves on its path by column."""
    places = [columns.index(c) for c in model.encoding.columns]
    firsts, moves = [], []
    for tree in model.trees:
        firsts.append(len(moves))
        moves += [np.zeros(len(columns)) for _ in tree.left]
        own = moves[firsts[-1]:]
        for node, left in enumerate(tree.left):
            for child in (left, left + 1) if left else ():  # children come after their parent
                own[child][:] = own[node]
                own[child][places[tree.feature[node]]] += tree.value[child] - tree.value[node]
    return sum(t.value[0] for t in model.trees), np.array(firsts), np.array(moves)


def feature_column(model: PipelineModel, feature: int) -> str:
    """The input column that a slot of the feature vector comes from; a category's indicators are one column."""
    return M.model_feature_columns(model)[feature]


def score_reasons(model: PipelineModel | BoostedModel, rows: DataFrame, key: str = "usrid") -> DataFrame:
    """``key, rst, base``, the ``TOP`` inputs that moved the score most with their contributions, and the ``rest``.

    Contributions are log-odds, the largest first, ties by name; where no further input moved the score, they are NULL.
    """
    if isinstance(model, BoostedModel):
        columns = sorted(set(model.encoding.columns))
        scored = rows.select(F.col(key).alias("key"), model.encoding.values().alias("values"))
        return _reasons(scored, columns, *node_moves(model, columns), _reached_nodes(model), key)
    columns = sorted(set(M.model_feature_columns(model)))
    gbt = M.booster(model).copy()
    gbt.setLeafCol("__leaves")
    scored = gbt.transform(M.encoder(model).transform(rows)).select(
        F.col(key).alias("key"), vector_to_array("probability")[1].alias("rst"), vector_to_array("__leaves").alias("leaves"))
    return _reasons(scored, columns, *path_moves(model, columns, rows), _given_leaves, key)


def _given_leaves(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
    return batch["leaves"].flatten().to_numpy().reshape(len(batch), -1).T.astype(np.int64), batch["rst"]


def _reached_nodes(model: BoostedModel) -> Callable[[pa.RecordBatch], tuple[np.ndarray, pa.Array]]:
    def run(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
        bins = model.encoding.bins(batch["values"])
        reached = np.array([t.nodes(bins) for t in model.trees], np.int64)
        margin = sum((np.array(t.value)[at] for t, at in zip(model.trees, reached)), np.zeros(len(bins)))
        return reached, pa.array(1 / (1 + np.exp(-margin)))
    return run


def _reasons(scored: DataFrame, columns: list[str], base: float, firsts: np.ndarray, leaves: np.ndarray,
             reach: Callable[[pa.RecordBatch], tuple[np.ndarray, pa.Array]], key: str) -> DataFrame:
    """``reach`` gives, for a batch of ``scored``, the leaf in each tree (a row for each tree) and the score."""
    names = np.array(columns, object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            reached, score = reach(batch)
            moves = np.zeros((len(batch), len(columns)))
            for first, leaf in zip(firsts, reached):
                moves += leaves[first + leaf]
            order = np.argsort(-np.abs(moves), axis=1, kind="stable")[:, :TOP]
            top = np.take_along_axis(moves, order, axis=1)
            rest = np.where(_others(order, len(columns)), moves, 0).sum(axis=1)
            out = {"key": batch["key"], "rst": score, "base": pa.array(np.full(len(batch), base))}
            for k in range(TOP):
                some = k < top.shape[1]
                none = top[:, k] == 0 if some else np.ones(len(batch), bool)
                out[f"reason_{k + 1}"] = pa.array(names[order[:, k]] if some else [None] * len(batch), pa.string(), mask=none)
                out[f"contribution_{k + 1}"] = pa.array(top[:, k] if some else np.zeros(len(batch)), mask=none)
            yield pa.RecordBatch.from_pydict(out | {"rest": pa.array(rest)})

    reasons = ", ".join(f"reason_{k} string, contribution_{k} double" for k in range(1, TOP + 1))
    return scored.mapInArrow(run, f"key {scored.schema['key'].dataType.simpleString()}, rst double, base double, {reasons}, rest double").withColumnRenamed("key", key)


def _others(order: np.ndarray, columns: int) -> np.ndarray:
    """Which columns are not among each row's first ones."""
    out = np.ones((len(order), columns), bool)
    np.put_along_axis(out, order, False, axis=1)
    return out
