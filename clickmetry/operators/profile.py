"""Profile-table transforms and descriptions: indicators, global ranks,
descriptive statistics, exact and approximate quantiles, crosses and
correlations.

Wide-to-long: the 27 numeric measures are unpivoted once so that one
distributed pass serves every column, instead of 27 separate jobs.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmetry.operators.ordering import with_running_totals
from clickmetry.sources.tables import CATEGORY_PROFILE_COLUMNS, NUMERIC_PROFILE_COLUMNS


def unpivot(df: DataFrame, cols: list[str], key: str | list[str] | None = "usrid", name: str = "column_name",
            value: str = "value", cast: str = "double") -> DataFrame:
    """Long form ``(ids..., column_name, value)`` of ``cols`` cast to one type."""
    ids = [key] if isinstance(key, str) else list(key or [])
    casted = df.select(*ids, *[F.col(c).cast(cast).alias(c) for c in cols])
    return casted.unpivot(ids, cols, name, value)


# ---------------------------------------------------------------- indicators

def fit_vocabulary(df: DataFrame, cols: list[str] = CATEGORY_PROFILE_COLUMNS) -> dict[str, list[str]]:
    """Sorted distinct non-NULL values of each category column.

    The vocabulary becomes column names, so the driver holds it and nothing else.
    """
    long = unpivot(df, cols, key=None, cast="string").where(F.col("value").isNotNull())
    rows = long.distinct().collect()
    vocab: dict[str, list[str]] = {c: [] for c in cols}
    for r in rows:
        vocab[r["column_name"]].append(r["value"])
    return {c: sorted(v) for c, v in vocab.items()}


def indicator_names(col: str, values: list[str]) -> list[str]:
    """Column names ``<col>_<value>`` made safe, unique regardless of case.

    Values that need no cleaning are named first, so ``117`` keeps ``v5_117``
    and `` 117`` (leading space) becomes ``v5_117_2``.
    """
    names: dict[str, str] = {}
    taken: set[str] = set()
    for v in sorted(values, key=lambda x: (re.fullmatch(r"[A-Za-z0-9_]+", x) is None, x)):
        base = f"{col}_{re.sub(r'[^A-Za-z0-9_]', '_', v.strip())}"
        name, i = base, 2
        while name.lower() in taken:
            name, i = f"{base}_{i}", i + 1
        taken.add(name.lower())
        names[v] = name
    return [names[v] for v in values]


def one_hot(df: DataFrame, vocab: dict[str, list[str]]) -> DataFrame:
    """Replace each category column by one 0/1 column per vocabulary value.

    NULL and values outside the vocabulary give all zeros; no level is dropped.
    """
    out = df
    for col, values in vocab.items():
        names = indicator_names(col, values)
        out = out.select("*", *[F.coalesce((F.col(col) == F.lit(v)).cast("int"), F.lit(0)).alias(n)
                                for v, n in zip(values, names)]).drop(col)
    return out


# ---------------------------------------------------------------- ranks

def rank_features(profiles: DataFrame, cols: list[str] = NUMERIC_PROFILE_COLUMNS, key: str = "usrid",
                  prefix: str = "r") -> DataFrame:
    """Replace each numeric measure by its ascending rank among all rows.

    ``r<c>`` counts the rows whose ``c`` is non-NULL and at most this row's:
    equal values share the highest rank, NULL stays NULL. Values are counted
    per distinct (column, value), a distributed running sum turns counts into
    ranks, and the ranks are joined back and pivoted to one row per key.
    """
    long = unpivot(profiles, cols, key).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    ranks = with_running_totals(counts, "column_name", "value", ["n"]).select(
        "column_name", "value", F.col("n_cum").alias("rank"))
    ranked = long.join(ranks, ["column_name", "value"])
    wide = ranked.groupBy(key).agg(*[F.max(F.when(F.col("column_name") == c, F.col("rank"))).alias(f"{prefix}{c}")
                                     for c in cols])
    return profiles.select(key).join(wide, key, "left")


# ---------------------------------------------------------------- descriptions

def exact_quantiles(long: DataFrame, probs: list[float], group: str = "column_name",
                    value: str = "value") -> DataFrame:
    """Quantiles by linear interpolation between order statistics, exactly.

    For a group with n values, quantile p sits at position ``p * (n - 1)`` (from
    0) of the sorted values. Values are counted per distinct value, a
    distributed running count locates each order statistic, and only a small
    table of wanted positions (groups x probabilities) is broadcast. Returns
    ``group`` plus ``q<p>`` columns, for example ``q25`` for 0.25.
    """
    counts = long.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))
    run = with_running_totals(counts, group, value, ["n"]).select(
        group, value, (F.col("n_cum") - F.col("n")).alias("_first"), (F.col("n_cum") - 1).alias("_last"))
    sizes = counts.groupBy(group).agg(F.sum("n").alias("_size"))
    wanted = sizes.select(group, F.explode(F.array(*[F.lit(p) for p in probs])).alias("_p"), "_size") \
        .withColumn("_pos", F.col("_p") * (F.col("_size") - 1)) \
        .withColumn("_lo", F.floor("_pos")).withColumn("_hi", F.ceil("_pos"))
    wanted = wanted.withColumnRenamed(group, "_wg")
    # ``wanted`` has one row per group and probability: a bounded broadcast.
    # One pass finds both neighbouring order statistics of every wanted position.
    has_lo = (F.col("_lo") >= F.col("_first")) & (F.col("_lo") <= F.col("_last"))
    has_hi = (F.col("_hi") >= F.col("_first")) & (F.col("_hi") <= F.col("_last"))
    hits = run.join(F.broadcast(wanted), (F.col(group) == F.col("_wg")) & (has_lo | has_hi))
    q = hits.groupBy(F.col("_wg").alias(group), "_p", "_pos", "_lo").agg(
        F.max(F.when(has_lo, F.col(value))).alias("_xlo"), F.max(F.when(has_hi, F.col(value))).alias("_xhi"),
    ).withColumn("_q", F.col("_xlo") + (F.col("_pos") - F.col("_lo")) * (F.col("_xhi") - F.col("_xlo")))
    return q.groupBy(group).agg(*[F.max(F.when(F.col("_p") == p, F.col("_q"))).alias(f"q{round(p * 100)}")
                                  for p in probs])


def describe_numeric(df: DataFrame, cols: list[str] = NUMERIC_PROFILE_COLUMNS) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per numeric column."""
    long = unpivot(df, cols, key=None)
    basic = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quart = exact_quantiles(long, [0.25, 0.5, 0.75])
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(basic, "column_name", "left").join(quart, "column_name", "left")
    return out.select("column_name", F.coalesce("count", F.lit(0).cast("long")).alias("count"), "mean", "std",
                      "min", "q25", "q50", "q75", "max")


def category_counts(df: DataFrame, cols: list[str] = CATEGORY_PROFILE_COLUMNS) -> DataFrame:
    """Rows per (column, non-NULL value), compared as exact text."""
    long = unpivot(df, cols, key=None, cast="string").where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def describe_text(df: DataFrame, cols: list[str] = CATEGORY_PROFILE_COLUMNS) -> DataFrame:
    """Count, distinct values, most frequent value (ties to the smaller text) and its count."""
    counts = category_counts(df, cols)
    agg = counts.groupBy("column_name").agg(
        F.sum("rows").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min_by("value", F.struct(-F.col("rows"), F.col("value"))).alias("top"),
        F.max("rows").alias("freq"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(agg, "column_name", "left")
    return out.select("column_name", F.coalesce("count", F.lit(0).cast("long")).alias("count"),
                      F.coalesce("unique", F.lit(0).cast("long")).alias("unique"), "top", "freq")


def approx_quartiles(df: DataFrame, cols: list[str] = NUMERIC_PROFILE_COLUMNS, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per numeric column from mergeable quantile sketches."""
    long = unpivot(df, cols, key=None).where(F.col("value").isNotNull())
    q = long.groupBy("column_name").agg(F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(q, "column_name", "left").select(
        "column_name", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


# ---------------------------------------------------------------- label relations

def correlations(df: DataFrame, label: str = "flag", cols: list[str] = NUMERIC_PROFILE_COLUMNS,
                 key: str = "usrid") -> DataFrame:
    """Pearson correlation of each column with the label over rows where the column is non-NULL.

    NULL with fewer than two rows or when either side is constant. Ranked by
    absolute correlation, ties by name, NULLs last.
    """
    long = unpivot(df.withColumn("_y", F.col(label).cast("double")), cols, [key, "_y"]) \
        .where(F.col("value").isNotNull())
    agg = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("_n"), F.covar_samp("value", "_y").alias("_cov"),
        F.stddev_samp("value").alias("_sx"), F.stddev_samp("_y").alias("_sy"))
    corr = F.when((F.col("_n") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0),
                  F.col("_cov") / (F.col("_sx") * F.col("_sy")))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(agg.select("column_name", corr.alias("corr")), "column_name", "left")
    # One row per column: a window over the whole (tiny) table is fine here.
    order = Window.orderBy(F.col("corr").isNull(), F.abs("corr").desc(), F.col("column_name"))
    return out.select("column_name", "corr", F.row_number().over(order).cast("int").alias("rank"))


def crosses(df: DataFrame, cols: list[str], key: str = "usrid") -> DataFrame:
    """Pairwise sum, difference, product and ratio of the given measures.

    For ``a`` before ``b`` in ``cols``: ``a_plus_b``, ``a_minus_b``,
    ``a_times_b`` and ``a_div_b`` (NULL when ``b`` is 0 or either is NULL).
    """
    out = [F.col(key)]
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            x, y = F.col(a), F.col(b)
            out += [(x + y).alias(f"{a}_plus_{b}"), (x - y).alias(f"{a}_minus_{b}"),
                    (x * y).alias(f"{a}_times_{b}"), F.try_divide(x, y).alias(f"{a}_div_{b}")]
    return df.select(*out)


def label_rates(df: DataFrame, cols: list[str] = CATEGORY_PROFILE_COLUMNS, label: str = "flag") -> DataFrame:
    """Users, positives and positive rate per (category column, value); NULL is its own value."""
    long = unpivot(df, cols, ["usrid", label], cast="string")
    return long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col(label) == 1).alias("positives"),
        (F.count_if(F.col(label) == 1) / F.count(F.lit(1))).alias("positive_rate"))


def group_shift(df: DataFrame, group: str, cols: list[str] = NUMERIC_PROFILE_COLUMNS,
                key: str = "usrid") -> DataFrame:
    """Means of each column in the 'train' and 'test' groups and their standardised difference."""
    long = unpivot(df, cols, [key, group]).where(F.col("value").isNotNull())
    agg = long.groupBy("column_name").agg(
        F.avg(F.when(F.col(group) == "train", F.col("value"))).alias("train_mean"),
        F.avg(F.when(F.col(group) == "test", F.col("value"))).alias("test_mean"),
        F.var_samp(F.when(F.col(group) == "train", F.col("value"))).alias("_vtr"),
        F.var_samp(F.when(F.col(group) == "test", F.col("value"))).alias("_vte"))
    denom = F.sqrt((F.col("_vtr") + F.col("_vte")) / 2)
    smd = F.when(denom > 0, (F.col("train_mean") - F.col("test_mean")) / denom)
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(agg, "column_name", "left").select("column_name", "train_mean", "test_mean", smd.alias("smd"))


def information_values(df: DataFrame, numeric: list[str], categories: list[str], label: str = "flag", bins: int = 10,
                       digits: int = 6) -> DataFrame:
    """``column_name, bins, information_value``: how well each column alone separates the labels.

    A numeric column's non-NULL values, rounded to ``digits``, fall into ``bins`` equal-count bins by exact rank; equal ones share
    a bin. A category has a bin for each code. NULLs form one further bin. Half a row is added to each count for a bin's
    weight of evidence. The value is NULL if a class is empty.
    """
    measures = unpivot(df.select(label, *[F.round(F.col(c).cast("double"), digits).alias(c) for c in numeric]), numeric, label)
    counted = (F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("q"))
    values = measures.groupBy("column_name", "value").agg(*counted).withColumn("n", F.col("p") + F.col("q")).checkpoint()
    ranked = with_running_totals(values.where("value IS NOT NULL"), "column_name", "value", ["n"])
    sizes = values.where("value IS NOT NULL").groupBy("column_name").agg(F.sum("n").alias("size"))
    binned = ranked.join(sizes, "column_name").select("column_name", F.ceil(bins * F.col("n_cum") / F.col("size")).cast("string").alias("bin"), "p", "q")
    missing = values.where("value IS NULL").select("column_name", F.lit(None).cast("string").alias("bin"), "p", "q")
    codes = unpivot(df, categories, label, cast="string").groupBy("column_name", F.col("value").alias("bin")).agg(*counted)
    rows = binned.unionByName(missing).unionByName(codes).groupBy("column_name", "bin").agg(F.sum("p").alias("p"), F.sum("q").alias("q"))
    classes = Window.partitionBy("column_name")  # a row for each bin
    rows = rows.withColumn("_p", F.sum("p").over(classes)).withColumn("_q", F.sum("q").over(classes))
    evidence = F.log(F.try_divide((F.col("p") + 0.5) / F.col("_p"), (F.col("q") + 0.5) / F.col("_q")))
    share = F.try_divide("p", "_p") - F.try_divide("q", "_q")
    value = F.when((F.min("_p") > 0) & (F.min("_q") > 0), F.sum(F.when((F.col("_p") > 0) & (F.col("_q") > 0), share * evidence)))
    names = df.sparkSession.createDataFrame([(c,) for c in [*numeric, *categories]], "column_name string")
    found = rows.groupBy("column_name").agg(F.count("p").cast("int").alias("bins"), value.alias("information_value"))
    return names.join(found, "column_name", "left").select("column_name", F.coalesce("bins", F.lit(0)).alias("bins"), "information_value")
