"""Small table operators."""

from pyspark.sql import functions as F

from clickmetry.operators import tabular


def test_fill_log_filter_keep_last(spark):
    df = spark.createDataFrame([(1, 2.0, 1), (2, None, 0), (3, 4.0, None), (3, 0.0, 1)], "k long, x double, f int")
    means = {r["k"]: r["x"] for r in tabular.fill_missing(df, ["x"]).collect() if r["k"] == 2}
    assert means[2] == 2.0
    assert tabular.fill_missing(df, ["x"], -999.0).where(F.col("x") == -999.0).count() == 1
    logged = [r["x"] for r in tabular.log_transform(df, ["x"]).orderBy("k", "x").collect()]
    # sorted by (k, x): 2 is NULL, then k=3 gives NULL for x=0 before log(4)
    assert logged[1] is None and logged[2] is None and abs(logged[3] - 1.3862943611198906) < 1e-12
    assert tabular.filter_by_label(df, 1, "f").count() == 2
    last = {r["k"]: r["x"] for r in tabular.keep_last(df, ["k"], ["x"]).collect()}
    assert last[3] == 4.0


def test_sort_limit_and_union(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(10)], "k long, g long")
    top = [r["k"] for r in tabular.sort_limit(df, [F.col("g").desc(), F.col("k")], 3).collect()]
    assert top == [2, 5, 8]
    assert tabular.union_rows(df, df, df).count() == 30
    renamed = tabular.project_columns(df, prefix="p_", key="k")
    assert renamed.columns == ["k", "p_g"]
