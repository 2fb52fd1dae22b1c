"""Jobs that assemble model inputs from the profile table, behaviour features and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmetry.operators import behavior, datasets, profile, selection
from clickmetry.plans.common import PERIOD, clicks_by_day, labels, profiles, stored
from clickmetry.sources import tables
from clickmetry.sources.tables import CATEGORY_PROFILE_COLUMNS, NUMERIC_PROFILE_COLUMNS, PROFILE_COLUMNS

# Profile columns the rank-fused input leaves out: the category codes and the
# measures already represented by their ranks.
FUSE_DROPPED = ["v2", "v3", "v4", "v5", "v6"]


def behavior_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.behavior_features(clicks_by_day(spark, tables_dir), PERIOD)


def model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every profiled user with profile columns, behaviour features (NULL without clicks) and label.

    Written as one table in two parts, ``part=train`` for labelled users and ``part=test`` for the others.
    """
    out = _model_input(spark, tables_dir)
    return stored(out.withColumn("part", F.when(F.col("flag").isNull(), "test").otherwise("train")), "model-input", "part").drop("part")


def _model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = datasets.model_input(profiles(spark, tables_dir), behavior_table(spark, tables_dir),
                               labels(spark, tables_dir))
    return out.select("usrid", *PROFILE_COLUMNS, *behavior.BEHAVIOR_COLUMNS[1:], "flag")


def feature_null_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of NULLs of every model input column among train rows and among test rows."""
    inputs = _model_input(spark, tables_dir)
    cols = [c for c in inputs.columns if c not in ("usrid", "flag")]
    train = F.col("flag").isNotNull()
    aggs = []
    for c in cols:
        aggs.append(F.avg(F.when(train, F.col(c).isNull().cast("double"))).alias(f"{c}__train"))
        aggs.append(F.avg(F.when(~train, F.col(c).isNull().cast("double"))).alias(f"{c}__test"))
    wide = inputs.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                           F.col(f"{c}__train").alias("train_null_share"),
                                           F.col(f"{c}__test").alias("test_null_share")) for c in cols]))
    return wide.select(stacked.alias("r")).select("r.*")


def one_hot_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile measures with v2, v4 and v5 expanded into 0/1 indicator columns.

    Every code of any profiled user has a column, so train and test get the same columns.
    """
    prof = profiles(spark, tables_dir)
    return profile.one_hot(prof, profile.fit_vocabulary(prof, CATEGORY_PROFILE_COLUMNS))


def ranks_with_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rank of every profile measure, with the measures other than v2 to v6."""
    prof = profiles(spark, tables_dir)
    ranks = profile.rank_features(prof, NUMERIC_PROFILE_COLUMNS, prefix="r")
    raw = prof.select("usrid", *[c for c in PROFILE_COLUMNS if c not in FUSE_DROPPED])
    return ranks.join(raw, "usrid", "left")


def fuse_rank_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank features joined to the raw measures other than v2..v6, minus the 20
    lowest-scoring features of the importance list."""
    weak = selection.feature_names(selection.drop_weak_features(tables.read_feature_scores(spark, tables_dir), 20))
    return selection.drop_features(ranks_with_raw(spark, tables_dir), weak)


def full_model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rank-fused profile input joined to behaviour features."""
    return fuse_rank_input(spark, tables_dir).join(behavior_table(spark, tables_dir), "usrid", "left")


def profile_crosses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum, difference, product and ratio of every pair of numeric profile measures."""
    return profile.crosses(profiles(spark, tables_dir), NUMERIC_PROFILE_COLUMNS)


def selected_model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model input cut to the 30 most important features, in long form: ``usrid, feature_name, value, flag``.

    A feature is a numeric column of the model input, an indicator ``<column>_<code>`` of a profile
    category, or ``l1_<module>``, the user's clicks on a module. Names that are none of these are left out.
    The wide training and test tables, which have the same features, are written first.
    """
    names = selection.feature_names(selection.keep_top_features(tables.read_feature_scores(spark, tables_dir), 30))
    users = _model_input(spark, tables_dir)
    modules = [n for n in names if n.startswith("l1_")]
    code = {n: n.removeprefix("l1_") for n in modules}
    clicked = behavior.module_counts(clicks(spark, tables_dir)).groupBy("usrid").agg(
        F.lit(1).alias("_clicked"), *[F.sum(F.when(F.col("l1") == code[n], F.col("clicks")).otherwise(0)).alias(f"_{n}") for n in modules])
    active = clicks(spark, tables_dir, paths=False).select("usrid", F.lit(0).alias("_zero")).distinct()
    columns = {}
    for name in names:
        column, _, value = name.partition("_")
        if name in users.columns and name not in ("usrid", "flag", *CATEGORY_PROFILE_COLUMNS):
            columns[name] = F.col(f"`{name}`")
        elif column in CATEGORY_PROFILE_COLUMNS and value:
            columns[name] = F.coalesce((F.col(column) == value).cast("int"), F.lit(0))
        elif name in modules:
            columns[name] = F.coalesce(f"_{name}", "_zero")
    wide = (users.join(active, "usrid", "left").join(clicked, "usrid", "left")
            .select("usrid", "flag", *[c.cast("double").alias(n) for n, c in columns.items()]))
    parts = [stored(wide.where(f"flag IS {kind}"), name) for kind, name in (("NOT NULL", "selected-training-input"), ("NULL", "selected-test-input"))]
    return parts[0].union(parts[1]).unpivot(["usrid", "flag"], list(columns), "feature_name", "value").select("usrid", "feature_name", "value", "flag")


def feature_information_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each model input alone separates buyers from the others."""
    users = _model_input(spark, tables_dir).where("flag IS NOT NULL").checkpoint()
    numeric = [c for c in users.columns if c not in ("usrid", "flag", *CATEGORY_PROFILE_COLUMNS)]
    return profile.information_values(users, numeric, CATEGORY_PROFILE_COLUMNS)
