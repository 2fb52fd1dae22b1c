"""Calibrated scores against the min-max formula of isotonic regression."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from clickmetry.operators.calibration import calibrate
from clickmetry.plans import reports
from clickmetry.plans.common import labels


def plain_curve(pairs):
    """``score -> probability`` of the least-squares rising curve at the scores of ``pairs``."""
    at = sorted({s for s, _ in pairs})
    rows = [sum(s == x for s, _ in pairs) for x in at]
    hits = [sum(y for s, y in pairs if s == x) for x in at]
    mean = lambda i, j: Fraction(sum(hits[i:j + 1]), sum(rows[i:j + 1]))
    return {x: max(min(mean(i, j) for j in range(k, len(at))) for i in range(k + 1)) for k, x in enumerate(at)}


def plain(curve, x):
    at = sorted(curve)
    if x <= at[0] or x >= at[-1]:
        return float(curve[at[0] if x <= at[0] else at[-1]])
    right = next(i for i, a in enumerate(at) if a >= x)
    a, b = at[right - 1], at[right]
    return float(curve[a]) + (x - a) / (b - a) * float(curve[b] - curve[a])


def test_worked_example_and_missing_values(spark):
    pairs = spark.createDataFrame([("a", .1, 0), ("a", .2, 1), ("a", .3, 0), ("a", .4, 1)], "model string, rst double, flag int")
    scores = spark.createDataFrame([(1, "a", .1), (2, "a", .2), (3, "a", .3), (4, "a", .35), (5, "a", .9), (6, "a", 0.), (7, "b", .5), (8, "a", None),
                                    (9, "a", float("nan")), (10, None, .5)], "usrid int, model string, rst double")
    got = {r["usrid"]: r["probability"] for r in calibrate(scores, pairs).collect()}
    assert got == pytest.approx({1: 0, 2: .5, 3: .5, 4: .75, 5: 1, 6: 0, 7: None, 8: None, 9: None, 10: None})
    assert {r["probability"] for r in calibrate(scores, pairs.limit(0)).collect()} == {None}


def test_equals_the_min_max_formula(spark):
    rng = random.Random(3)
    pairs = [(m, rng.randrange(40) / 40, int(rng.random() < .4)) for m in "ab" for _ in range(120)]
    scores = [(i, rng.choice("ab"), rng.random()) for i in range(200)] + [(1000 + i, m, s) for i, (m, s, _) in enumerate(pairs)]
    got = calibrate(spark.createDataFrame(scores, "usrid int, model string, rst double"), spark.createDataFrame(pairs, "model string, rst double, flag int"))
    curves = {m: plain_curve([(s, y) for n, s, y in pairs if n == m]) for m in "ab"}
    for r in got.collect():
        assert r["probability"] == pytest.approx(plain(curves[r["model"]], r["rst"]), abs=1e-12)


def test_delivered_scores_keep_their_order_and_match_the_observed_rate(spark, sf001):
    got = reports.calibrate_model_scores(spark, sf001)
    rows = got.orderBy("model", "rst").collect()
    assert len(rows) == reports.latest_model_scores(spark, sf001).where("rst IS NOT NULL").count()
    assert all(a["probability"] <= b["probability"] for a, b in zip(rows, rows[1:]) if a["model"] == b["model"])
    for r in got.join(labels(spark, sf001), "usrid").groupBy("model").agg(F.avg("probability").alias("p"), F.avg("flag").alias("q")).collect():
        assert r["p"] == pytest.approx(r["q"], abs=1e-12)
