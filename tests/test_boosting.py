"""Boosting of many fits at once, and reasons for scores, on made-up users with a planted signal."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickmetry.operators import boosting as B
from clickmetry.operators import model as M, reasons


@pytest.fixture(scope="module")
def users(spark):
    # x1 and the code "a" carry the label, x2 is noise, x3 has few values and NULLs.
    random = np.random.default_rng(11)
    rows = []
    for i in range(1500):
        x1, x2, code = random.normal(), random.normal(), "abc"[i % 3]
        flag = int(x1 + 0.8 * (code == "a") + random.normal(scale=0.7) > 1.2)
        rows.append((i, float(x1), float(x2), None if i % 7 == 0 else float(i % 4), code if i % 11 else None, flag, i % 5 + 1))
    return spark.createDataFrame(rows, "usrid long, x1 double, x2 double, x3 double, v2 string, flag int, fold int").checkpoint()


@pytest.fixture(scope="module")
def encoding(users):
    return B.fit_encoding(users, ["x1", "x2", "x3"], ["v2"])


def test_first_split_is_the_best_of_all(users, encoding):
    fit = B.Fit(leaves=2, learning_rate=1.0, held_out=2)
    boosted = B.Boosting(users, encoding, [fit], weights=(1.0, 3.0))
    boosted.grow(1)
    rows = users.where("fold <> 2").withColumn("values", encoding.values()).toPandas()
    matrix, flag = np.array(rows["values"].tolist()), rows["flag"].to_numpy()
    weight = np.where(flag == 1, 3.0, 1.0)
    gradient, curvature = weight * (0.5 - flag), weight / 4
    best = (0, None)
    for feature, cuts in enumerate(encoding.cuts):
        for cut, value in enumerate(cuts):
            low = matrix[:, feature] <= value
            if 20 <= low.sum() <= len(low) - 20:
                gain = sum(gradient[side].sum() ** 2 / curvature[side].sum() for side in (low, ~low))
                if gain > best[0]:
                    best = (gain, (feature, cut, -gradient[low].sum() / curvature[low].sum()))
    tree = boosted.trees[0][0]
    assert (tree.feature[0], tree.cut[0]) == best[1][:2] and len(tree.left) == 3
    assert tree.value[1] == pytest.approx(best[1][2], abs=1e-4)


def test_longer_fits_begin_with_the_trees_of_shorter_ones(users, encoding):
    fits = [B.Fit(leaves=9, rows=0.8, features=0.8, held_out=1), B.Fit(leaves=6, depth=2, learning_rate=0.1)]
    short, long = B.Boosting(users, encoding, fits), B.Boosting(users.repartition(3), encoding, fits)
    short.grow(4)
    long.grow(12)
    assert [t[:4] for t in long.trees] == short.trees
    assert max(len(t.left) for t in long.trees[0]) <= 17 and max(len(t.left) for t in long.trees[1]) <= 7
    assert long.trees[0][0] != long.trees[0][1]


def test_reasons_of_saved_trees_add_up_to_the_log_odds(users, encoding):
    grown = B.Boosting(users, encoding, [B.Fit(leaves=8)])
    grown.grow(12)
    model = grown.model()
    scores = {r["usrid"]: r["rst"] for r in model.score(users).collect()}
    for r in reasons.score_reasons(model, users).collect():
        parts = [r[f"contribution_{k}"] or 0 for k in (1, 2, 3)]
        assert r["rst"] == scores[r["usrid"]]
        assert r["base"] + sum(parts) + r["rest"] == pytest.approx(math.log(r["rst"] / (1 - r["rst"])), abs=1e-9)
        assert {r[f"reason_{k}"] for k in (1, 2, 3)} <= {"x1", "x2", "x3", "v2", None}


def test_reasons_add_up_to_the_log_odds(users):
    settings = M.BoostSettings(leaves=8, min_instances=5)
    train = users.drop("fold").withColumn("unused", F.lit(1.0))
    model = M.fit_model(train, settings, 12, categories=["v2"], weighted=True)
    rows = reasons.score_reasons(model, train).collect()
    scores = {r["usrid"]: r["rst"] for r in M.score(model, train).collect()}
    assert {r["usrid"]: r["rst"] for r in rows} == scores
    for r in rows:
        parts = [r[f"contribution_{k}"] for k in (1, 2, 3)]
        named = [r[f"reason_{k}"] for k in (1, 2, 3) if r[f"reason_{k}"]]
        assert r["base"] + sum(p or 0 for p in parts) + r["rest"] == pytest.approx(math.log(r["rst"] / (1 - r["rst"])), abs=1e-6)
        assert len(set(named)) == len(named) and set(named) <= {"x1", "x2", "x3", "v2"}
        assert sorted((abs(p) for p in parts if p), reverse=True) == [abs(p) for p in parts if p]


def test_indicators_of_a_code_are_summed_like_any_other_input():
    # Made-up bins: two measures, and two categories of which a row has at most one code each.
    random = np.random.default_rng(3)
    encoding = B.Encoding(["x", "y"], {"c": ["p", "q", "r"], "d": ["s"]}, -999.0, [[1.0, 2.0, 3.0], [0.5], [0.0], [0.0], [0.0], [0.0]])
    codes = random.integers(0, 4, 500), random.integers(0, 2, 500)
    bins = np.column_stack([random.integers(0, 4, 500), random.integers(0, 2, 500), *(codes[0] == n for n in (1, 2, 3)), codes[1] == 1]).astype(np.uint8)
    found = encoding.code_numbers(bins)
    assert [f.tolist() for f in found] == [c.tolist() for c in codes]
    rows, part = np.flatnonzero(random.random(500) < 0.7), random.integers(-9, 9, 500).astype(float)
    place = random.integers(0, 3, len(rows))
    expected = np.zeros((2, 3, encoding.starts[-1]))
    for row, at in zip(rows, place):
        expected[0, at, bins[row] + encoding.starts[:-1]] += part[row]
        expected[1, at, bins[row] + encoding.starts[:-1]] += 1
    assert (encoding.sums(bins, found, rows, place, 3, [part[rows], None]) == expected).all()


def test_blocks_hold_a_column_for_each_measure_and_category(users, encoding):
    # Every tree level reads all blocks, so a category must not take a column for each of its codes.
    grown = B.Boosting(users, encoding, [B.Fit(leaves=12, least_rows=5)])
    grown.grow(6)
    matrix = {}
    for row in users.select("usrid", encoding.values().alias("values")).collect():
        matrix[row["usrid"]] = [np.searchsorted(cuts, value) for cuts, value in zip(encoding.cuts, row["values"])]
    splits = {tree.feature[n] for tree in grown.trees[0] for n, left in enumerate(tree.left) if left}
    assert splits & {3, 4, 5} and splits & {0, 1, 2}
    for block in grown.state.collect():
        assert block.bins.shape == (len(block.keys), 3) and [c.dtype for c in block.codes] == [np.uint8]
        bins = np.array([matrix[k] for k in block.keys.tolist()], np.uint8)
        for tree in grown.trees[0]:
            assert (tree.nodes(block) == tree.nodes(bins)).all()
