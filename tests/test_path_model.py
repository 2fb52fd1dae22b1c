"""The path model against Newton's method on the same loss, and the model of returning users."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickmetry.operators import paths
from clickmetry.operators.boosting import BoostedModel
from clickmetry.plans import features, models


def exact_chances(rows, penalty=paths.PENALTY):
    """``usrid -> rst`` at the minimum, for rows of ``usrid, flag, paths`` (flag None: not learned from)."""
    train = [r for r in rows if r["flag"] is not None]
    names = sorted({p for r in train for p in r["paths"]} - {paths.ANY_PATH})
    inputs = lambda some: np.array([[1.0] + [float(n in r["paths"]) for n in names] for r in some])
    x, y, w = inputs(train), np.array([r["flag"] for r in train]), np.zeros(len(names) + 1)
    ridge = np.diag([0.0] + [2 * penalty] * len(names))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + ridge, x.T @ (p - y) / len(y) + ridge @ w)
    return dict(zip([r["usrid"] for r in rows], 1 / (1 + np.exp(-inputs(rows) @ w))))


def test_probabilities_are_those_of_the_exact_minimum(spark):
    rng = np.random.default_rng(5)
    rows = [(u, None if u % 7 == 0 else int(rng.random() < .3), [paths.ANY_PATH] + [f"{p}-1-1" for p in range(8) if rng.random() < .3]) for u in range(300)]
    rows.append((300, None, [paths.ANY_PATH, "unknown-1-1"]))
    table = spark.createDataFrame(rows, "usrid int, flag int, paths array<string>")
    model = paths.fit_path_model(table.where("flag IS NOT NULL"))
    got = {r["usrid"]: r["rst"] for r in paths.score_paths(model, table).collect()}
    assert got == pytest.approx(exact_chances(table.collect()), rel=1e-4)
    weights = paths.path_weights(spark, model).collect()
    assert len(weights) == 8 and all(r["path"] != paths.ANY_PATH for r in weights)


@pytest.mark.parametrize("flag", [0, 1])
def test_equal_flags_and_users_without_clicks(spark, flag):
    table = spark.createDataFrame([(u, flag, [paths.ANY_PATH]) for u in range(4)], "usrid int, flag int, paths array<string>")
    assert {r["rst"] for r in paths.score_paths(paths.fit_path_model(table), table).collect()} == {float(flag)}
    mixed = table.withColumn("flag", (F.col("usrid") == 0).cast("int"))
    assert [r["rst"] for r in paths.score_paths(paths.fit_path_model(mixed), mixed).collect()] == pytest.approx([.25] * 4)


def test_every_profiled_user_is_scored(spark, odd, tmp_path):
    got = models.train_path_model(spark, odd, str(tmp_path))
    assert got.columns == ["usrid", "flag", "rst"]
    share = got.where("flag IS NOT NULL").agg(F.avg("rst"), F.avg("flag")).first()
    assert share[0] == pytest.approx(share[1], rel=1e-4) and got.where("rst IS NULL").count() == 0
    assert spark.read.parquet(f"{tmp_path}/weights").count() > 0


def test_return_model_sees_no_click_of_the_tested_week(spark, odd, tmp_path, monkeypatch):
    got = {r["usrid"]: r for r in models.train_return_model(spark, odd, f"{tmp_path}/all", max_rounds=10).collect()}
    log = models.clicks(spark, odd).select("usrid", "day").distinct().collect()
    assert set(got) == {r["usrid"] for r in log if r["day"] <= 24}
    back = {r["usrid"] for r in log if r["day"] > 24}
    assert all(r["returned"] == (u in back) and 0 <= r["rst"] <= 1 for u, r in got.items())
    whole = features.clicks
    monkeypatch.setattr(features, "clicks", lambda *a, **k: whole(*a, **k).where("day <= 24"))
    shorter = models.train_return_model(spark, odd, f"{tmp_path}/early", max_rounds=10).collect()
    assert {r["usrid"]: r["rst"] for r in shorter} == {u: r["rst"] for u, r in got.items()}
    assert spark.read.parquet(f"{tmp_path}/all/next_week").count() == len({r["usrid"] for r in log})
    assert BoostedModel.load(spark, f"{tmp_path}/all/model").encoding.fill == models.NO_VALUE
