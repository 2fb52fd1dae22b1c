"""The model jobs from tables to files, with few rounds, on the smallest tables."""

import os

import pytest
from pyspark.sql import functions as F

from clickmetry.operators import model as M
from clickmetry.plans import models
from clickmetry.streaming import jobs

FEW = M.BoostSettings(leaves=4, max_rounds=12, first_cap=12, patience=5)


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """A copy of the smallest tables that a test may change."""
    folder = tmp_path_factory.mktemp("tables")
    for name in ("click_log", "user_profile", "user_flag"):
        spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet")).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(autouse=True)
def few_rounds(monkeypatch):
    for job in ("run_holdout", "run_kfold"):
        whole = getattr(models, job)
        monkeypatch.setattr(models, job, lambda *a, whole=whole, **k: whole(*a, **{"settings": FEW, **k}))


def test_holdout_and_kfold(spark, small):
    scores = models.train_holdout_model(spark, small)
    users = models.labelled_inputs(spark, small).where("flag IS NOT NULL").count()
    assert scores.columns == ["usrid", "flag", "rst"] and scores.count() == (2 * users + 5) // 10
    assert scores.where("rst < 0 OR rst > 1 OR rst IS NULL").count() == 0
    folds = models.train_kfold_model(spark, small).collect()
    assert [r["fold"] for r in folds] == [1, 2, 3, 4, 5] and all(1 <= r["best_round"] <= 12 for r in folds)


def test_grid_has_one_best_setting(spark, small, monkeypatch):
    monkeypatch.setattr(models, "GRID_ROUNDS", 2)
    rows = models.grid_search(spark, small).collect()
    assert len({(r["learning_rate"], r["num_leaves"]) for r in rows}) == 12
    assert sum(r["is_best"] for r in rows) == 1 and all(0 <= r["mean_auc"] <= 1 for r in rows)
    assert max(rows, key=lambda r: r["mean_auc"])["mean_auc"] == next(r["mean_auc"] for r in rows if r["is_best"])


def test_models_on_samples_and_selected_features(spark, small, tmp_path):
    scores = models.train_downsampled_model(spark, small, f"{tmp_path}/sampled", max_rounds=10, patience=5)
    assert scores.where("rst BETWEEN 0 AND 1").count() == scores.count() > 0
    importance = spark.read.parquet(f"{tmp_path}/sampled/importance")
    assert importance.where("feature_name LIKE 'l1_%' AND feature_name <> 'l1_distinct'").count() > 0
    chosen = models.train_selected_model(spark, small, f"{tmp_path}/selected", keep=7, max_rounds=10, patience=5)
    assert chosen.columns == ["usrid", "flag", "rst_profile", "rst_selected"] and chosen.count() == models.train_holdout_model(spark, small).count()
    train, test = (spark.read.parquet(f"{tmp_path}/selected/{part}_input") for part in ("train", "test"))
    assert train.columns == test.columns and len(train.columns) == 2 + 7 + 23


def test_streamed_scores_equal_batch_scores(spark, small, tmp_path):
    users = models.labelled_inputs(spark, small).where("flag IS NULL").select("usrid", *[f"v{i}" for i in range(1, 31)])
    model = models.run_holdout(spark, small).model_path
    log = spark.read.parquet(f"{small}/click_log.parquet")
    for late in (0, 1):  # the second half arrives after a stop
        log.where(F.abs(F.hash("usrid", "recv_ts")) % 2 == late).coalesce(2).write.parquet(f"{tmp_path}/landing/{late}")
        jobs.score_users_stream(spark, f"{tmp_path}/landing/*/*.parquet", f"{tmp_path}/out", f"{tmp_path}/progress", model, users)
    got = jobs.current_rows(spark, f"{tmp_path}/out/scores", ["usrid"])
    assert {r["usrid"]: r["rst"] for r in got.collect()} == pytest.approx({r["usrid"]: r["rst"] for r in models.score_users(spark, small).collect()})
    assert got.where("clicks = 0").count() > 0


def test_reruns_replace_the_result_and_changed_tables_give_a_new_model(spark, small, tmp_path):
    first = {r["usrid"] for r in models.train_and_score(spark, small, str(tmp_path)).collect()}
    before, run = models.run_holdout(spark, small).valid_scores.count(), models.current_run(spark, str(tmp_path))
    labelled = spark.createDataFrame([(u, 1) for u in sorted(first)[:10]], "usrid long, flag int")
    labelled.write.mode("append").parquet(f"{small}/user_flag.parquet")
    second = {r["usrid"] for r in models.train_and_score(spark, small, str(tmp_path)).collect()}
    assert second == first - set(sorted(first)[:10])
    assert models.run_holdout(spark, small).valid_scores.count() == before + 2
    assert models.current_run(spark, str(tmp_path)) != run
