"""Gradient-boosted purchase model on Spark ML.

* Encoding is part of the saved model: a fill stage (NULL -> -999 for
  measures), one string indexer per category column fitted on training rows
  (unseen codes and NULL fall into the "keep" bucket, which the one-hot stage
  drops, so they give all zeros), a one-hot stage and a vector assembler.
  Training and scoring therefore cannot drift apart.
* Trees: ``GBTClassifier`` with logistic loss. A leaf budget maps to the
  nearest depth, ``round(log2(leaves))``.
* Early stopping on validation AUC: Spark's GBT has no warm start, so the
  model is fitted once to a cap of rounds and every prefix is evaluated. With
  ``leafCol`` each validation row gets the leaf it reaches in every tree; the
  leaf values come from the saved model, a running sum within the row gives the
  margin after each round, and an exact distributed AUC per round gives the
  curve. If the patience rule has not fired by the cap, the cap doubles (the
  first trees of a longer fit are the same trees, since fitting is
  deterministic without subsampling).
* Importance is the number of split nodes per feature over all trees.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmetry.operators.metrics import roc_auc
from clickmetry.operators.profile import indicator_names
from clickmetry.runtime import scratch_path

FILL_VALUE = -999.0
FEATURES = "features"


@dataclass(frozen=True)
class BoostSettings:
    """Boosting settings. ``leaves`` is a leaf budget mapped to a tree depth."""

    leaves: int = 20
    learning_rate: float = 0.05
    seed: int = 0
    max_rounds: int = 10000
    patience: int = 200
    first_cap: int = 300
    max_bins: int = 255
    min_instances: int = 20

    @property
    def depth(self) -> int:
        return max(1, int(round(math.log2(self.leaves))))


@dataclass
class StoppingResult:
    best_round: int
    best_auc: float | None
    rounds_run: int
    curve: list[tuple[int, float | None]] = field(default_factory=list)


# ---------------------------------------------------------------- encoding

def feature_columns(df: DataFrame, key: str, label: str, categories: list[str]) -> list[str]:
    return [c for c in df.columns if c not in (key, label, "weight") and c not in categories]


def encoding_stages(numeric: list[str], categories: list[str], fill: float = FILL_VALUE) -> list:
    """Unfitted stages that turn model-input columns into one feature vector."""
    filled = ", ".join(f"coalesce(CAST(`{c}` AS DOUBLE), {fill}D) AS `__f_{c}`" for c in numeric)
    stages = [SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__")]
    if categories:
        stages.append(StringIndexer(inputCols=categories, outputCols=[f"__i_{c}" for c in categories],
                                    handleInvalid="keep", stringOrderType="alphabetAsc"))
        stages.append(OneHotEncoder(inputCols=[f"__i_{c}" for c in categories],
                                    outputCols=[f"__o_{c}" for c in categories], dropLast=True))
    stages.append(VectorAssembler(inputCols=[f"__f_{c}" for c in numeric] + [f"__o_{c}" for c in categories],
                                  outputCol=FEATURES))
    return stages


def classifier(settings: BoostSettings, rounds: int, weighted: bool) -> GBTClassifier:
    gbt = GBTClassifier(featuresCol=FEATURES, labelCol="label", maxIter=rounds, maxDepth=settings.depth,
                        stepSize=settings.learning_rate, seed=settings.seed, maxBins=settings.max_bins,
                        minInstancesPerNode=settings.min_instances, lossType="logistic",
                        subsamplingRate=1.0, featureSubsetStrategy="all", checkpointInterval=10)
    if weighted:
        gbt.setWeightCol("weight")
    return gbt


def with_label(df: DataFrame, label: str) -> DataFrame:
    return df.withColumn("label", F.col(label).cast("double"))


def with_class_weights(df: DataFrame, label: str = "flag") -> DataFrame:
    """Weight the rarer class by larger count / smaller count (both 1.0 when equal)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    # At most two label values: the window and the broadcast are bounded.
    weights = counts.select(label, (F.max("_c").over(Window.partitionBy()) / F.col("_c")).alias("weight"))
    return df.join(F.broadcast(weights), label)


def fit_model(train: DataFrame, settings: BoostSettings, rounds: int, key: str = "usrid", label: str = "flag",
              categories: list[str] | None = None, weighted: bool = False) -> PipelineModel:
    """Fit the encoding and ``rounds`` boosting rounds on labelled rows."""
    categories = categories or []
    numeric = feature_columns(train, key, label, categories)
    data = with_label(with_class_weights(train, label) if weighted else train, label)
    stages = encoding_stages(numeric, categories) + [classifier(settings, rounds, weighted)]
    return Pipeline(stages=stages).fit(data)


def model_feature_columns(model: PipelineModel) -> list[str]:
    """The input column of each vector slot."""
    return [column for column, _ in _slots(model)]


def model_feature_names(model: PipelineModel) -> list[str]:
    """Names of the vector slots: measures, then one indicator per fitted code."""
    return [name for _, name in _slots(model)]


def _slots(model: PipelineModel) -> list[tuple[str, str]]:
    assembler = [s for s in model.stages if isinstance(s, VectorAssembler)][0]
    indexers = [s for s in model.stages if s.__class__.__name__ == "StringIndexerModel"]
    labels = {}
    if indexers:
        idx = indexers[0]
        for col, values in zip(idx.getInputCols(), idx.labelsArray):
            labels[col] = indicator_names(col, list(values))
    slots = []
    for c in assembler.getInputCols():
        column = c[len("__f_"):]
        slots += [(column, name) for name in (labels.get(column, []) if c.startswith("__o_") else [column])]
    return slots


def booster(model: PipelineModel) -> GBTClassificationModel:
    return model.stages[-1]


def encoder(model: PipelineModel) -> PipelineModel:
    return PipelineModel(stages=model.stages[:-1])


# ---------------------------------------------------------------- scoring

def score(model: PipelineModel, df: DataFrame, key: str = "usrid") -> DataFrame:
    """Positive-class probability per row, with the key kept on the row."""
    out = model.transform(df)
    return out.select(key, vector_to_array("probability")[1].alias("rst"))


def save_model(model: PipelineModel, path: str) -> str:
    """Save the fitted pipeline (encoding, fill value and trees) to a new folder."""
    model.write().save(path)
    return path


def load_model(path: str, session: SparkSession | None = None) -> PipelineModel:
    """Load a saved model, into ``session`` if one is given."""
    reader = PipelineModel.read()
    return (reader.session(session) if session else reader).load(path)


# ---------------------------------------------------------------- trees as data

def tree_nodes(spark: SparkSession, gbt: GBTClassificationModel) -> DataFrame:
    """The nodes of all trees, at most rounds x 2^(depth + 1), numbered from 0 in each tree."""
    path = scratch_path(spark, "trees")
    gbt.write().save(path)
    return spark.read.parquet(f"{path}/data")


def leaf_contributions(spark: SparkSession, gbt: GBTClassificationModel) -> DataFrame:
    """``(tree, leaf, contrib)``: each leaf's weighted output.

    Leaves are numbered left to right within a tree, which is the order in
    which the saved node ids (pre-order) list them and the numbering
    ``leafCol`` uses. Bounded by rounds x 2^depth rows.
    """
    nodes = tree_nodes(spark, gbt)
    weights = F.array(*[F.lit(float(w)) for w in gbt.treeWeights])
    leaves = nodes.where(F.col("nodeData.leftChild") < 0).select(
        F.col("treeID").alias("tree"), F.col("nodeData.id").alias("_id"),
        F.col("nodeData.prediction").alias("_pred"))
    ordinal = F.row_number().over(Window.partitionBy("tree").orderBy("_id")) - 1
    return leaves.select("tree", ordinal.cast("int").alias("leaf"),
                         (F.col("_pred") * F.element_at(weights, F.col("tree") + 1)).alias("contrib"))


def split_counts(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Split nodes per feature over all trees: ``feature_name, score`` (0 when unused)."""
    nodes = tree_nodes(spark, booster(model))
    used = (nodes.where(F.col("nodeData.leftChild") >= 0)
            .groupBy(F.col("nodeData.split.featureIndex").alias("idx")).agg(F.count(F.lit(1)).alias("n")))
    names = model_feature_names(model)
    # One row per model feature: bounded by the feature count.
    catalog = spark.createDataFrame(list(enumerate(names)), "idx int, feature_name string")
    # ``used`` has at most one row per model feature.
    return catalog.join(F.broadcast(used), "idx", "left").select(
        "feature_name", F.coalesce("n", F.lit(0)).cast("long").alias("score"))


def round_margins(spark: SparkSession, model: PipelineModel, rows: DataFrame, key: str = "usrid",
                  label: str = "flag") -> DataFrame:
    """Margin of every row after each round: ``key, label, round, margin``. Each row's leaf values are added up where the row is."""
    gbt = booster(model).copy()
    gbt.setLeafCol("__leaves")
    leaves = gbt.transform(encoder(model).transform(rows)).select(key, label, vector_to_array("__leaves").alias("leaves"))
    found = leaf_contributions(spark, booster(model)).toArrow()  # at most rounds x 2^depth rows, fixed by the settings
    values = np.zeros((len(gbt.treeWeights), 1 + pc.max(found["leaf"]).as_py()))
    values[found["tree"].to_numpy(), found["leaf"].to_numpy()] = found["contrib"].to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = np.arange(len(values))
        for whole in batches:
            for batch in (whole.slice(start, 1000) for start in range(0, len(whole), 1000)):
                reached = batch["leaves"].flatten().to_numpy().reshape(len(batch), len(trees)).astype(np.int64)
                each = pa.array(np.repeat(np.arange(len(batch)), len(trees)))
                yield pa.RecordBatch.from_arrays(
                    [batch[key].take(each), batch[label].take(each), pa.array(np.tile(trees + 1, len(batch))),
                     pa.array(np.cumsum(values[trees, reached], axis=1).ravel())], names=[key, label, "round", "margin"])

    kinds = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in (key, label))
    return leaves.mapInArrow(run, f"{kinds}, round long, margin double")


def probability(margin: str = "margin"):
    """Logistic-loss GBT probability of the positive class from its margin."""
    return 1.0 / (1.0 + F.exp(-2.0 * F.col(margin)))


def auc_curve(spark: SparkSession, model: PipelineModel, valid: DataFrame, key: str = "usrid",
              label: str = "flag") -> list[tuple[int, float | None]]:
    """Validation AUC after every round (bounded by the round cap, so collected)."""
    margins = round_margins(spark, model, valid, key, label)
    curve = roc_auc(margins, ["round"], score="margin", label=label)
    return sorted((int(r["round"]), r["auc"]) for r in curve.select("round", "auc").collect())


def patience_stop(curve: list[tuple[int, float | None]], patience: int,
                  max_rounds: int) -> tuple[int, float | None, int | None]:
    """Apply the stopping rule to an AUC curve.

    Returns ``(best_round, best_auc, stop_round)``; ``stop_round`` is None when
    the curve ends before the rule fires and before ``max_rounds``.
    """
    best_r, best = 0, None
    for r, a in curve:
        if a is not None and (best is None or a > best):
            best_r, best = r, a
        if best_r == 0 and r >= patience:
            return 1, None, r
        if r - best_r >= patience or r >= max_rounds:
            return max(best_r, 1), best, r
    return max(best_r, 1), best, None


def fit_with_early_stopping(spark: SparkSession, train: DataFrame, valid: DataFrame, settings: BoostSettings,
                            key: str = "usrid", label: str = "flag", categories: list[str] | None = None,
                            weighted: bool = False) -> tuple[StoppingResult, PipelineModel]:
    """Fit with a growing cap until the patience rule fires (or ``max_rounds``)."""
    cap = min(settings.first_cap, settings.max_rounds)
    while True:
        model = fit_model(train, settings, cap, key, label, categories, weighted)
        curve = auc_curve(spark, model, valid, key, label)
        best_r, best_auc, stop = patience_stop(curve, settings.patience, settings.max_rounds)
        if stop is not None or cap >= settings.max_rounds:
            return StoppingResult(best_r, best_auc, stop or cap, curve), model
        cap = min(cap * 2, settings.max_rounds)


def run_parallel(tasks: list, workers: int = 6) -> list:
    """Run independent fits concurrently; Spark schedules their jobs side by side."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda t: t(), tasks))


def with_settings(settings: BoostSettings, **changes) -> BoostSettings:
    return replace(settings, **changes)
