"""Model mechanics on a small made-up training set with a planted signal."""

import math
import random

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from clickmetry.operators import model as M

SMALL = M.BoostSettings(leaves=8, learning_rate=0.1, patience=15, first_cap=20, max_rounds=80, min_instances=5)


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up users: x1 carries the label, x2 is noise, some measures are NULL,
    # and the category code v2 has a value seen only among test users.
    rng = random.Random(7)
    rows = []
    for i in range(800):
        x1 = rng.gauss(0, 1)
        x2 = rng.gauss(0, 1)
        flag = 1 if x1 + rng.gauss(0, 0.7) > 0.8 else 0
        code = ["a", "b", "c"][i % 3]
        rows.append((i, None if i % 17 == 0 else x1, x2, code, flag))
    df = spark.createDataFrame(rows, "usrid long, x1 double, x2 double, v2 string, flag int")
    train = df.where(F.col("usrid") % 5 != 0)
    valid = df.where(F.col("usrid") % 5 == 0)
    return train, valid


@pytest.fixture(scope="module")
def stopped(spark, planted):
    train, valid = planted
    return M.fit_with_early_stopping(spark, train, valid, SMALL, categories=["v2"], weighted=True)


def test_early_stopping_follows_the_patience_rule(stopped):
    result, _ = stopped
    assert 1 <= result.best_round <= result.rounds_run <= SMALL.max_rounds
    assert result.rounds_run == min(SMALL.max_rounds, result.best_round + SMALL.patience)
    best = max(a for r, a in result.curve if r <= result.rounds_run)
    assert result.best_auc == best
    assert result.best_auc > 0.75


def test_round_margins_equal_spark_raw_prediction(spark, planted, stopped):
    _, fitted = stopped
    train, _ = planted
    rounds = M.booster(fitted).getNumTrees
    margins = M.round_margins(spark, fitted, train).where(F.col("round") == rounds)
    raw = fitted.transform(train).select("usrid", vector_to_array("rawPrediction")[1].alias("raw"))
    diff = margins.join(raw, "usrid").select(F.max(F.abs(F.col("margin") - F.col("raw")))).first()[0]
    assert diff < 1e-9


def test_probability_matches_model_output(spark, planted, stopped):
    _, fitted = stopped
    _, valid = planted
    rounds = M.booster(fitted).getNumTrees
    mine = M.round_margins(spark, fitted, valid).where(F.col("round") == rounds).select(
        "usrid", M.probability().alias("p"))
    theirs = M.score(fitted, valid)
    diff = mine.join(theirs, "usrid").select(F.max(F.abs(F.col("p") - F.col("rst")))).first()[0]
    assert diff < 1e-9


def test_split_counts_sum_to_internal_nodes(spark, stopped):
    _, fitted = stopped
    counts = M.split_counts(spark, fitted)
    names = M.model_feature_names(fitted)
    rows = {r["feature_name"]: r["score"] for r in counts.collect()}
    assert sorted(rows) == sorted(names)
    trees = M.booster(fitted).trees
    internal = sum(t.numNodes - (t.numNodes + 1) // 2 for t in trees)
    assert sum(rows.values()) == internal
    assert max(rows, key=rows.get) == "x1"


def test_save_load_scores_identically_and_handles_unseen(spark, planted, stopped, tmp_path):
    _, fitted = stopped
    _, valid = planted
    unseen = valid.withColumn("v2", F.when(F.col("usrid") % 2 == 0, F.lit("zz")).otherwise(F.col("v2")))
    before = M.score(fitted, unseen)
    path = M.save_model(fitted, str(tmp_path / "model"))
    after = M.score(M.load_model(path), unseen)
    joined = before.join(after.withColumnRenamed("rst", "rst2"), "usrid")
    assert joined.count() == unseen.count()
    assert joined.where(F.col("rst") != F.col("rst2")).count() == 0
    assert joined.where((F.col("rst") < 0) | (F.col("rst") > 1) | F.col("rst").isNull()).count() == 0


def test_class_weights_balance_the_classes(spark, planted):
    train, _ = planted
    w = M.with_class_weights(train).groupBy("flag").agg(F.sum("weight").alias("w")).collect()
    totals = sorted(r["w"] for r in w)
    assert math.isclose(totals[0], totals[1], rel_tol=1e-9)


def test_auc_curve_is_exact(spark, planted, stopped):
    _, fitted = stopped
    _, valid = planted
    curve = dict(M.auc_curve(spark, fitted, valid))
    rounds = M.booster(fitted).getNumTrees
    scored = M.score(fitted, valid).join(valid.select("usrid", "flag"), "usrid").collect()
    pos = [r["rst"] for r in scored if r["flag"] == 1]
    neg = [r["rst"] for r in scored if r["flag"] == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    assert curve[rounds] == pytest.approx(brute, abs=1e-9)


def _brute_auc(rows):
    pos = [r for r, y in rows if y == 1]
    neg = [r for r, y in rows if y == 0]
    return sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
