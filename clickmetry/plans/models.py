"""Model jobs: holdout and k-fold training with early stopping, grid search,
importance, scoring, the end-to-end run and the save/reload check.

Model inputs are built once per session and tables folder and written to the
checkpoint folder, so the many fits below reread a short plan instead of
recomputing behaviour features. Models and output files go under
``spark.checkpoint.dir`` unless an output folder is given.
"""

from __future__ import annotations

import json
import threading
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmetry.operators import behavior, boosting, datasets, model as M, paths, profile, reasons, selection
from clickmetry.operators.metrics import roc_auc
from clickmetry.plans import features, inputs
from clickmetry.plans.common import PERIOD, clicks, labels, profile_users, training_users
from clickmetry.runtime import checkpoint_root, new_run_folder, scratch_path, table_path
from clickmetry.sources import text

CATEGORIES = ["v2", "v4", "v5"]
SETTINGS = M.BoostSettings()
GRID_LEARNING_RATES = [0.05, 0.1, 0.15]
GRID_LEAVES = [5, 10, 20, 30]
# Rounds per grid fit; the grid compares settings at a fixed budget.
GRID_ROUNDS = 100
FOLDS = 5
ROWS_PER_TASK = 50_000  # of the training rows

_lock = threading.Lock()
_inputs: dict = {}
_holdout: dict = {}
_kfold: dict = {}


@dataclass
class HoldoutRun:
    valid_scores: DataFrame
    stopping: M.StoppingResult
    model: object
    model_path: str
    importance: DataFrame
    importance_path: str


@dataclass
class KFoldRun:
    folds: DataFrame
    mean_auc: float | None
    best_round: int
    model_path: str
    importance_path: str
    per_fold: list = field(default_factory=list)


def _session_key(spark: SparkSession, tables_dir: str, *extra) -> tuple:
    """What a result depends on: the session, the input files with their sizes and times, and ``extra``."""
    paths = [table_path(tables_dir, t) for t in ("click_log", "user_profile", "user_flag")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)  # lists the files without reading them
    state = files.agg(F.count("path"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return (spark.sparkContext.applicationId, tables_dir, *state, *extra)


def labelled_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model input of every profiled user, written once to the checkpoint folder."""
    key = _session_key(spark, tables_dir)
    with _lock:
        if key not in _inputs:
            checkpoint_root(spark)
            df = inputs.model_input(spark, tables_dir)
            _inputs[key] = df.checkpoint(eager=True)
        return _inputs[key]


def _training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = labelled_inputs(spark, tables_dir).where(F.col("flag").isNotNull())
    return rows.repartition(rows.count() // ROWS_PER_TASK + 1)


def _label_weights(rows: DataFrame) -> tuple[float, float]:
    """Weights of label 0 and 1 that make both count equally."""
    found = {r["flag"]: r["weight"] for r in datasets.class_weights(rows.select("flag")).collect()}  # at most two rows
    return found.get(0, 1.0), found.get(1, 1.0)


def _fit(settings: M.BoostSettings) -> boosting.Fit:
    return boosting.Fit(learning_rate=settings.learning_rate, leaves=settings.leaves, depth=settings.depth,
                        least_rows=settings.min_instances, seed=settings.seed)


def run_holdout(spark: SparkSession, tables_dir: str, out_dir: str | None = None, active_only: bool = False,
                settings: M.BoostSettings = SETTINGS) -> HoldoutRun:
    """Weighted boosted trees with holdout early stopping, then a refit on all
    labelled users with the best round count; saves the model and its importance.

    A session trains once per tables folder and variant; asking again with
    another ``out_dir`` writes the same model and importance there.
    """
    key = _session_key(spark, tables_dir, active_only, settings)
    with _lock:
        cached = _holdout.get(key)
    if cached is None:
        rows = _training_rows(spark, tables_dir)
        if active_only:
            rows = datasets.active_only(rows, clicks(spark, tables_dir, paths=False)).checkpoint()
        # The split is that of all labelled users, whichever of them are left.
        split = datasets.holdout_split(_training_rows(spark, tables_dir).select("usrid", "flag"), 2, 100)
        found = _early_stopped(rows, _fit(settings), settings.max_rounds, settings.patience, split)
        scores_path = text.write_table(found.scores, scratch_path(spark, "holdout-valid"))
        stopping = M.StoppingResult(found.best_round, found.best_auc, found.rounds, found.curve)
        cached = HoldoutRun(spark.read.parquet(scores_path), stopping, found.model, "", None, "")
        with _lock:
            _holdout[key] = cached
    out_dir = out_dir or scratch_path(spark, "holdout-model")
    model_path = cached.model.save(spark, f"{out_dir}/model")
    importance_path = text.write_table(cached.model.split_counts(spark), f"{out_dir}/importance")
    return HoldoutRun(cached.valid_scores, cached.stopping, cached.model, model_path,
                      spark.read.parquet(importance_path), importance_path)


def run_kfold(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
              settings: M.BoostSettings = SETTINGS) -> KFoldRun:
    """Five contiguous folds with early stopping on each, then a refit with the
    integer part of the mean best round. No class weights. Writes the refit
    model, its importance and a JSON report with the mean fold AUC."""
    key = _session_key(spark, tables_dir, "kfold", settings)
    with _lock:
        cached = _kfold.get(key)
    if cached is None:
        train = _training_rows(spark, tables_dir)
        folds = datasets.assign_folds(train.select("usrid", "flag"), FOLDS).select("usrid", "fold")
        encoding = boosting.fit_encoding(train, M.feature_columns(train, "usrid", "flag", CATEGORIES), CATEGORIES)
        # The last fit learns from all folds. It grows along, so the refit is there when the mean best round is known.
        fits = [replace(_fit(settings), held_out=f) for f in (*range(1, FOLDS + 1), -1)]
        grown = boosting.Boosting(train.join(folds, "usrid"), encoding, fits)
        results = grown.grow_until_no_gain(settings.max_rounds, settings.patience)
        grown.close()
        best = max(1, int(sum(r.best_round for r in results) / len(results)))
        cached = (results, best, grown.model(FOLDS, best))
        with _lock:
            _kfold[key] = cached
    results, best, final = cached
    out_dir = out_dir or scratch_path(spark, "kfold-model")
    aucs = [r.best_auc for r in results if r.best_auc is not None]
    mean_auc = sum(aucs) / len(aucs) if aucs else None
    model_path = final.save(spark, f"{out_dir}/model")
    importance_path = text.write_table(final.split_counts(spark), f"{out_dir}/importance")
    report = {"mean_auc": mean_auc, "best_round": best,
              "folds": [{"fold": i + 1, "best_round": r.best_round, "auc": r.best_auc} for i, r in enumerate(results)]}
    spark.createDataFrame([(json.dumps(report),)], "report string").write.text(f"{out_dir}/report")
    # Five rows of metrics.
    table = spark.createDataFrame([(i + 1, r.best_round, r.best_auc) for i, r in enumerate(results)],
                                  "fold int, best_round int, auc double")
    return KFoldRun(table, mean_auc, best, model_path, importance_path, results)


def _early_stopped(rows: DataFrame, settings: boosting.Fit, max_rounds: int, patience: int, split: DataFrame | None = None) -> boosting.Stopped:
    """Boost on labelled ``rows``, a fifth of them held out by the seeded key hash; every column but the key and label is an input.

    ``split`` is the ``holdout_split`` to apply if it isn't that of ``rows``.
    """
    split = datasets.holdout_split(rows.select("usrid", "flag"), 2, 100) if split is None else split
    split = split.select("usrid", (F.col("split") == "valid").cast("int").alias("fold"))
    categories = [c for c in CATEGORIES if c in rows.columns]
    encoding = boosting.fit_encoding(rows, M.feature_columns(rows, "usrid", "flag", categories), categories)
    return boosting.boost_until_no_gain(rows.join(split, "usrid").checkpoint(), encoding, settings, _label_weights(rows), max_rounds, patience)


def _module_clicks(clicked: DataFrame, users: DataFrame) -> DataFrame:
    """Per clicking user, the clicks on each level-1 module that any of ``users`` clicked, as ``l1_<code>`` columns."""
    counts = behavior.module_counts(clicked)
    modules = profile.fit_vocabulary(counts.join(users.select("usrid"), "usrid").select("l1"), ["l1"])["l1"]
    names = profile.indicator_names("l1", modules)
    wide = counts.groupBy("usrid").agg(F.count("l1").alias("_modules"), *[F.sum(F.when(F.col("l1") == m, F.col("clicks"))).alias(n) for m, n in zip(modules, names)])
    return (clicked.select("usrid").distinct().join(wide, "usrid", "left")
            .select("usrid", *[F.coalesce(n, F.lit(0).cast("long")).alias(n) for n in names]))


# ---------------------------------------------------------------- named jobs

def train_holdout_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation users with their flag and the early-stopped model's probability."""
    return run_holdout(spark, tables_dir).valid_scores


def train_active_only_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The holdout model trained only on labelled users who clicked."""
    return run_holdout(spark, tables_dir, active_only=True).valid_scores


def early_stopping_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best validation round, its AUC and the rounds trained before the patience rule fired."""
    s = run_holdout(spark, tables_dir).stopping
    # One row of metrics.
    return spark.createDataFrame([(s.best_round, s.best_auc, s.rounds_run)],
                                 "best_round int, best_auc double, rounds_run int")


def train_kfold_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best round and AUC of each of five folds; the refit model is saved."""
    return run_kfold(spark, tables_dir).folds


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split counts per feature of the refit holdout model."""
    return run_holdout(spark, tables_dir).importance


def score_users(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every unlabelled profiled user with the saved model; writes the score file."""
    run = run_holdout(spark, tables_dir)
    out_dir = out_dir or scratch_path(spark, "scores")
    return score_users_with(spark, tables_dir, run.model_path, out_dir)


def saved_model_rescore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every profiled user from the refit model before saving and after
    loading it back in a new session."""
    run = run_holdout(spark, tables_dir)
    path = scratch_path(spark, "rescore")
    rows_path = text.write_table(labelled_inputs(spark, tables_dir), f"{path}/rows")
    before_path = text.write_table(
        run.model.score(spark.read.parquet(rows_path)).withColumnRenamed("rst", "rst_before"), f"{path}/before")
    run.model.save(spark, f"{path}/model")
    other = spark.newSession()
    reloaded = boosting.BoostedModel.load(other, f"{path}/model")
    after_path = text.write_table(
        reloaded.score(other.read.parquet(rows_path)).withColumnRenamed("rst", "rst_after"), f"{path}/after")
    return spark.read.parquet(before_path).join(spark.read.parquet(after_path), "usrid")


def grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean validation AUC over five stratified folds for each (learning rate, leaves) setting.

    All settings and folds are boosted together, for ``GRID_ROUNDS`` rounds.
    """
    train = _training_rows(spark, tables_dir)
    folds = datasets.stratified_folds(train.select("usrid", "flag"), FOLDS, seed=0).select("usrid", "fold")
    fits = [boosting.Fit(learning_rate=lr, leaves=leaves, held_out=f)
            for lr in GRID_LEARNING_RATES for leaves in GRID_LEAVES for f in range(1, FOLDS + 1)]
    encoding = boosting.fit_encoding(train, M.feature_columns(train, "usrid", "flag", CATEGORIES), CATEGORIES)
    grid = boosting.Boosting(train.join(folds, "usrid"), encoding, fits, _label_weights(train))
    grid.grow(GRID_ROUNDS)
    aucs = {r["fit"]: r["auc"] for r in roc_auc(grid.held_out(), ["fit"], score="margin", label="label").collect()}  # a row for each fit
    table: dict = {}
    for k, fit in enumerate(fits):
        table.setdefault((fit.learning_rate, fit.leaves), []).append(aucs.get(k))
    means = {k: (sum(a for a in v if a is not None) / max(1, sum(a is not None for a in v))) for k, v in table.items()}
    best = sorted(means.items(), key=lambda kv: (-kv[1], kv[0][1], kv[0][0]))[0][0]
    # Twelve rows of metrics.
    return spark.createDataFrame([(lr, lv, means[(lr, lv)], (lr, lv) == best) for (lr, lv) in sorted(means)],
                                 "learning_rate double, num_leaves int, mean_auc double, is_best boolean")


def train_downsampled_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_rounds: int = 1000, patience: int = 200) -> DataFrame:
    """Scores of held-out users by a model trained on all buyers and 60 percent of the others.

    Adds each user's clicks by module to the model inputs, and samples rows and inputs for every tree. Writes
    the model refitted to all of these users and its importance table.
    """
    users = datasets.downsample_negatives(training_users(spark, tables_dir)).checkpoint()
    rows = (labelled_inputs(spark, tables_dir).drop("flag").join(users, "usrid")
            .join(_module_clicks(clicks(spark, tables_dir), users), "usrid", "left").checkpoint())
    found = _early_stopped(rows, boosting.Fit(leaves=20, depth=4, rows=0.8, features=0.8), max_rounds, patience)
    out_dir = out_dir or scratch_path(spark, "downsampled-model")
    found.model.save(spark, f"{out_dir}/model")
    text.write_table(found.model.split_counts(spark), f"{out_dir}/importance")
    return found.scores


def train_selected_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None, keep: int = 40,
                         max_rounds: int = 10_000, patience: int = 200) -> DataFrame:
    """Scores of held-out users by a model on profile features, and by one on the ``keep`` most used of these and the click behaviour.

    Profile features are the ranks of the measures, the measures themselves and the category codes. Writes the kept
    features with their split counts, the reduced training and test inputs, and the second model refitted to all labelled users.
    """
    settings = boosting.Fit(leaves=20)
    users = labelled_inputs(spark, tables_dir)
    wide = inputs.ranks_with_raw(spark, tables_dir).join(users.select("usrid", "flag", *CATEGORIES), "usrid").checkpoint()
    labelled = wide.where("flag IS NOT NULL")
    first = _early_stopped(labelled, settings, max_rounds, patience)
    out_dir = out_dir or scratch_path(spark, "selected-model")
    kept = text.write_table(selection.keep_top_features(first.model.split_counts(spark), keep), f"{out_dir}/kept")
    names = {r["feature_name"] for r in spark.read.parquet(kept).collect()}  # ``keep`` rows
    codes = first.model.encoding.codes
    indicators = {n: F.coalesce((F.col(c) == v).cast("int"), F.lit(0)) for c, values in codes.items() for n, v in zip(profile.indicator_names(c, values), values)}
    reduced = (wide.select("usrid", "flag", *[indicators.get(n, F.col(f"`{n}`")).alias(n) for n in sorted(names)])
               .join(users.select("usrid", *behavior.BEHAVIOR_COLUMNS[1:]), "usrid"))
    train = spark.read.parquet(text.write_table(reduced.where("flag IS NOT NULL"), f"{out_dir}/train_input"))
    text.write_table(reduced.where("flag IS NULL"), f"{out_dir}/test_input")
    second = _early_stopped(train, settings, max_rounds, patience)
    second.model.save(spark, f"{out_dir}/model")
    return (first.scores.withColumnRenamed("rst", "rst_profile")
            .join(second.scores.select("usrid", F.col("rst").alias("rst_selected")), "usrid"))


def train_path_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every profiled user's purchase probability by a linear model on the module paths that the user clicked.

    Learns from the labelled users; without any, ``rst`` is NULL and no model is written. Writes the model with its
    paths, and the weight of each.
    """
    users = profile_users(spark, tables_dir).join(labels(spark, tables_dir), "usrid", "left")
    rows = paths.with_paths(users, clicks(spark, tables_dir)).checkpoint()
    train = rows.where("flag IS NOT NULL")
    if train.isEmpty():
        return users.withColumn("rst", F.lit(None).cast("double"))
    model = paths.fit_path_model(train)
    out_dir = out_dir or scratch_path(spark, "path-model")
    M.save_model(model, f"{out_dir}/model")
    text.write_table(paths.path_weights(spark, model), f"{out_dir}/weights")
    return paths.score_paths(model, rows)


# Who returns within RETURN_DAYS: the model learns from the snapshots of these days of the month.
RETURN_DAYS = 7
LEARN_FROM, LEARN_UNTIL = 7, 17
NO_VALUE = -999.0


def train_return_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_rounds: int = 1000, patience: int = 50) -> DataFrame:
    """Whether each user returned in the last week of the month, and the probability that a model gave it before.

    The model learns from snapshots of earlier days, whose outcomes end where the tested week begins. A fifth of the
    users is held out to choose the number of rounds. Writes the model, and the predictions for the week after the month.
    """
    # A user has a snapshot for every day, so the one a week later tells whether there was a click in between.
    week_later = F.lead("recency_days", RETURN_DAYS).over(Window.partitionBy("usrid").orderBy("as_of_day"))
    days = features.daily_behavior_snapshots(spark, tables_dir).withColumn("returned", (week_later <= RETURN_DAYS).cast("int")).checkpoint()
    tested = days.where(F.col("as_of_day") == LEARN_UNTIL + RETURN_DAYS)
    held_out = (F.pmod(F.xxhash64("usrid"), F.lit(5)) == 0).cast("int")
    known = days.where(F.col("as_of_day").between(LEARN_FROM, LEARN_UNTIL)).withColumn("fold", held_out)
    if known.isEmpty():
        return tested.select("usrid", "returned", F.lit(None).cast("double").alias("rst"))
    encoding = boosting.fit_encoding(known, behavior.BEHAVIOR_COLUMNS[1:], [], NO_VALUE)
    found = boosting.boost_until_no_gain(known, encoding, boosting.Fit(leaves=20), (1.0, 1.0), max_rounds, patience, label="returned")
    out_dir = out_dir or scratch_path(spark, "return-model")
    found.model.save(spark, f"{out_dir}/model")
    text.write_table(found.model.score(days.where(F.col("as_of_day") == PERIOD.days)), f"{out_dir}/next_week")
    return tested.select("usrid", "returned").join(found.model.score(tested), "usrid")


def score_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score of every unlabelled profiled user with the three inputs that moved it most."""
    model = boosting.BoostedModel.load(spark, run_holdout(spark, tables_dir).model_path)
    return reasons.score_reasons(model, labelled_inputs(spark, tables_dir).where(F.col("flag").isNull()))


def train_and_score(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The whole run from raw tables to the score file of the unlabelled users.

    Each run writes into a new dated folder under ``out_root`` (the checkpoint
    root by default): the clean log and its quarantine, the behaviour feature
    table, train and test model inputs, the k-fold report and model, the
    holdout model with its importance table, and the tab-separated scores. Its
    last step adds the folder to the table ``<out_root>/runs``; ``current_run`` reads
    the latest, so a rerun replaces the outputs at once and a failed one changes nothing.
    """
    from clickmetry.operators import cleaning
    from clickmetry.sources import tables

    out_root = out_root or f"{checkpoint_root(spark)}/purchase-scores"
    out_dir = new_run_folder(out_root)
    clean, quarantine = cleaning.clean_click_log(tables.read_click_log(spark, tables_dir), PERIOD)
    text.write_table(clean, f"{out_dir}/clean_log")
    text.write_table(quarantine, f"{out_dir}/clean_log_quarantine")
    text.write_table(features.user_behavior_features(spark, tables_dir), f"{out_dir}/behavior_features")
    rows = labelled_inputs(spark, tables_dir)
    text.write_table(rows.where(F.col("flag").isNotNull()), f"{out_dir}/train_input")
    text.write_table(rows.where(F.col("flag").isNull()), f"{out_dir}/test_input")
    # Neither model needs the other, and a small fit leaves cores idle.
    M.run_parallel([lambda: run_kfold(spark, tables_dir, f"{out_dir}/kfold"),
                    lambda: run_holdout(spark, tables_dir, f"{out_dir}/holdout")])
    score_users_with(spark, tables_dir, f"{out_dir}/holdout/model", f"{out_dir}/scores")
    spark.range(1).select(F.lit(out_dir).alias("folder"), F.current_timestamp().alias("finished_at")).write.mode("append").parquet(f"{out_root}/runs")
    return text.read_scores(spark, f"{current_run(spark, out_root)}/scores/scores.tsv")


def current_run(spark: SparkSession, out_root: str) -> str:
    """The folder of the last finished run under ``out_root``."""
    return spark.read.parquet(f"{out_root}/runs").agg(F.max_by("folder", "finished_at")).first()[0]


def score_users_with(spark: SparkSession, tables_dir: str, model_path: str, out_dir: str) -> DataFrame:
    model = boosting.BoostedModel.load(spark, model_path)
    test = labelled_inputs(spark, tables_dir).where(F.col("flag").isNull())
    path = text.write_scores(model.score(test), f"{out_dir}/scores.tsv")
    return text.read_scores(spark, path)


def holdout_model_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive rate by decile of the trained holdout model's validation scores."""
    from clickmetry.operators import metrics

    return metrics.lift_table(run_holdout(spark, tables_dir).valid_scores, 10)


def blended_model_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC on the holdout validation users of the trained model, each delivered
    model and the equal-weight blend of all of them: does fusing the trained
    model with the delivered ones beat each alone?
    """
    from clickmetry.operators import metrics
    from clickmetry.plans.common import current_scores

    valid = run_holdout(spark, tables_dir).valid_scores
    return metrics.blend_comparison(valid, current_scores(spark, tables_dir))
