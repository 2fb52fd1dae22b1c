"""Distributed positions and running totals equal a brute-force sort, ties and skew included."""

import random

from pyspark.sql import functions as F

from clickmetry.operators import datasets
from clickmetry.operators.ordering import with_positions, with_running_totals


def test_positions_match_sorted_order(spark):
    rng = random.Random(3)
    # One value is shared by a third of the rows, to exercise heavy ties.
    rows = [(i, 5.0 if i % 3 == 0 else float(rng.randint(0, 50))) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, v double").repartition(7)
    got = {r["k"]: r["p"] for r in with_positions(df, [F.col("v").desc(), F.col("k")], "p").collect()}
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {k: i + 1 for i, (k, _) in enumerate(expected)}


def test_running_totals_match_prefix_sums(spark):
    rng = random.Random(5)
    rows = []
    for g in ("a", "b", "c"):
        values = rng.sample(range(10000), 400)
        rows += [(g, float(v), rng.randint(1, 9)) for v in values]
    df = spark.createDataFrame(rows, "g string, v double, n long")
    got = {(r["g"], r["v"]): r["n_cum"] for r in with_running_totals(df, "g", "v", ["n"], ranges=5).collect()}
    for g in ("a", "b", "c"):
        acc = 0
        for _, v, n in sorted(r for r in rows if r[0] == g):
            acc += n
            assert got[(g, v)] == acc


def test_folds_are_contiguous_and_balanced(spark):
    users = spark.createDataFrame([(i * 7, i % 2) for i in range(23)], "usrid long, flag int")
    got = sorted((r["usrid"], r["fold"]) for r in datasets.assign_folds(users, 5).collect())
    sizes = [sum(1 for _, f in got if f == k) for k in range(1, 6)]
    assert sizes == [5, 5, 5, 4, 4]
    assert [f for _, f in got] == sorted(f for _, f in got)


def test_holdout_and_downsample_sizes(spark):
    users = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(1000)], "usrid long, flag int")
    split = datasets.holdout_split(users, 2, 100)
    assert split.where(F.col("split") == "valid").count() == 200
    sample = datasets.downsample_negatives(users, 6, 2018)
    assert sample.where(F.col("flag") == 1).count() == 100
    assert sample.where(F.col("flag") == 0).count() == 540
