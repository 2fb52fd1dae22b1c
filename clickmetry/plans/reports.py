"""Jobs over labels, delivered scores, the profile table and the importance list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmetry.operators import behavior, calibration, cleaning, crosses, datasets, metrics, profile, selection
from clickmetry.plans.common import (PERIOD, clicks, current_scores, labels, profile_users, profiles,
                                     stored, training_users)
from clickmetry.sources import tables
from clickmetry.sources.tables import NUMERIC_PROFILE_COLUMNS, PROFILE_COLUMNS


# ---------------------------------------------------------------- ingestion

def ingest_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed profile table, one row per user; users whose rows disagree are quarantined."""
    raw = tables.read_user_profile(spark, tables_dir)
    stored(cleaning.profile_quarantine(raw), "profile-quarantine")
    return stored(cleaning.ingest_profiles(raw).select("usrid", *PROFILE_COLUMNS), "profiles")


def ingest_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One 0/1 flag per user; users labelled both ways are quarantined."""
    stored(cleaning.label_quarantine(tables.read_user_flag(spark, tables_dir)), "label-quarantine")
    return stored(labels(spark, tables_dir), "labels")


def profile_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users left out of the profile table because their rows disagree, with their row counts."""
    return cleaning.profile_quarantine(tables.read_user_profile(spark, tables_dir))


def label_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users left out of the labels, with their row counts and the first problem found."""
    return cleaning.label_quarantine(tables.read_user_flag(spark, tables_dir))


def click_log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw click rows whose time cannot be read, with the reason, as cleaning sets them aside."""
    return cleaning.clean_click_log(tables.read_click_log(spark, tables_dir), PERIOD)[1]


def latest_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest delivered score per user and model."""
    return cleaning.latest_model_scores(tables.read_model_scores(spark, tables_dir))


def orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and users of the log, labels and scores without any profile row."""
    users = profile_users(spark, tables_dir)
    parts = []
    for name in ("click_log", "user_flag", "model_scores"):
        keys = tables.read_table(spark, tables_dir, name).groupBy("usrid").agg(F.count(F.lit(1)).alias("rows"))
        orphans = keys.join(users, "usrid", "left_anti")
        parts.append(orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("orphan_rows"), F.count("usrid").alias("orphan_users"))
                     .select(F.lit(name).alias("source"), "orphan_rows", "orphan_users"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- label reports

def category_label_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive rate of the training users per code of v2, v4 and v5."""
    users = profiles(spark, tables_dir).join(labels(spark, tables_dir), "usrid")
    return profile.label_rates(users)


def recency_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive rate of the training users by weekly recency bin (0 = never clicked)."""
    rec = behavior.recency(clicks(spark, tables_dir, paths=False), PERIOD)
    users = training_users(spark, tables_dir).join(rec, "usrid", "left")
    b = F.coalesce(behavior.recency_bin("recency_days"), F.lit(0)).cast("int")
    return users.withColumn("bin", b).groupBy("bin").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("flag") == 1).alias("positives"),
        (F.count_if(F.col("flag") == 1) / F.count(F.lit(1))).alias("positive_rate"))


def module_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level-1 module: labelled users who clicked it and their positive share."""
    pairs = clicks(spark, tables_dir).where(F.col("l1").isNotNull()).select("usrid", "l1").distinct()
    joined = pairs.join(labels(spark, tables_dir), "usrid")
    return joined.groupBy("l1").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("flag") == 1).alias("positives"),
        (F.count_if(F.col("flag") == 1) / F.count(F.lit(1))).alias("positive_rate"))


def active_users_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled profiled users with at least one click in the period."""
    return datasets.active_only(training_users(spark, tables_dir), clicks(spark, tables_dir, paths=False))


def downsample_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return datasets.downsample_negatives(training_users(spark, tables_dir), 6, 2018)


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return datasets.holdout_split(training_users(spark, tables_dir), 2, 100)


def assign_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return datasets.assign_folds(training_users(spark, tables_dir), 5)


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return datasets.class_weights(training_users(spark, tables_dir))


# ---------------------------------------------------------------- delivered scores

def _scored_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_scores(spark, tables_dir).join(labels(spark, tables_dir), "usrid")


def score_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of each delivered model's latest scores against the labels."""
    return metrics.roc_auc(_scored_pairs(spark, tables_dir), ["model"])


def score_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.rmse(_scored_pairs(spark, tables_dir), ["model"])


def calibrate_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current delivered score as a purchase probability that matches the observed rates and keeps the order of users."""
    scores = current_scores(spark, tables_dir).select("usrid", "model", "rst")
    return calibration.calibrate(scores, scores.join(labels(spark, tables_dir), "usrid"))


def score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.calibration_bands(_scored_pairs(spark, tables_dir), ["model"])


def blend_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-weight mean of each user's latest delivered scores."""
    return metrics.blend_scores(current_scores(spark, tables_dir))


def score_lift_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    blended = metrics.blend_scores(current_scores(spark, tables_dir))
    scored = blended.join(labels(spark, tables_dir), "usrid")
    return metrics.lift_table(scored, 10)


def auc_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of each delivered model within each value of the profile category v2."""
    seg = profiles(spark, tables_dir).select("usrid", "v2")
    pairs = _scored_pairs(spark, tables_dir).join(seg, "usrid", "left")
    return metrics.roc_auc(pairs, ["model", "v2"]).select("model", "v2", "users", "auc")


# ---------------------------------------------------------------- log reports

def late_click_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar day: clicks, clicks that arrived more than 24 hours late, and their share."""
    late = F.col("recv_ts") > F.col("ts") + F.expr("INTERVAL 24 HOURS")
    return clicks(spark, tables_dir, paths=False).groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("clicks"), F.count_if(late).alias("late_clicks"),
        (F.count_if(late) / F.count(F.lit(1))).alias("late_share"))


def daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and distinct active users per calendar day."""
    out = clicks(spark, tables_dir, paths=False).groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct("usrid").alias("users"))
    return out.select("day", "clicks", "users", (F.col("clicks") / F.col("users")).alias("clicks_per_user"),
                              (F.weekday("day") >= 5).alias("is_weekend"))


def top_active_users(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` users with the most clicks, ties by smaller usrid."""
    per_user = clicks(spark, tables_dir, paths=False).groupBy("usrid").agg(F.count(F.lit(1)).alias("clicks"))
    top = per_user.orderBy(F.col("clicks").desc(), F.col("usrid")).limit(k)
    # ``top`` holds at most k rows, so numbering them in one window is bounded.
    order = Window.orderBy(F.col("clicks").desc(), F.col("usrid"))
    return top.select(F.row_number().over(order).cast("int").alias("position"), "usrid", "clicks")


def approx_module_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per level-1 module, from mergeable HyperLogLog sketches."""
    c = clicks(spark, tables_dir).where(F.col("l1").isNotNull())
    return c.groupBy("l1").agg(F.approx_count_distinct("usrid", 0.01).cast("double").alias("users_est"))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = clicks(spark, tables_dir, paths=False)
    return c.groupBy(F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct("usrid", 0.01).cast("double").alias("users_est"))


ACTIVITY_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_activity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of clicks per user, from a mergeable quantile sketch."""
    per_user = clicks(spark, tables_dir, paths=False).groupBy("usrid").agg(F.count(F.lit(1)).alias("c"))
    q = per_user.agg(F.percentile_approx("c", ACTIVITY_PROBS, 10000).alias("q"))
    return q.select(F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in ACTIVITY_PROBS]).alias("p"),
                                           F.col("q").alias("clicks"))).alias("z")) \
        .select(F.col("z.p").cast("double").alias("p"), F.col("z.clicks").cast("long").alias("clicks"))


# ---------------------------------------------------------------- profile descriptions

def describe_profile_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe_numeric(tables.read_user_profile(spark, tables_dir))


def describe_profile_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe_text(tables.read_user_profile(spark, tables_dir))


def profile_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.category_counts(tables.read_user_profile(spark, tables_dir))


def approx_profile_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_quartiles(tables.read_user_profile(spark, tables_dir))


def train_test_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each numeric measure for labelled (train) and unlabelled (test) users."""
    flagged = tables.read_user_flag(spark, tables_dir).select("usrid").distinct().withColumn("_any", F.lit(1))
    users = (profiles(spark, tables_dir).join(labels(spark, tables_dir), "usrid", "left")
             .join(flagged, "usrid", "left"))
    group = F.when(F.col("flag").isNotNull(), "train").when(F.col("_any").isNull(), "test")
    return profile.group_shift(users.withColumn("_grp", group), "_grp")


def profile_rank_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each numeric measure replaced by its ascending rank among all users (ties share the highest)."""
    return stored(profile.rank_features(profiles(spark, tables_dir), prefix="r"), "profile-ranks")


def top_correlated_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    users = profiles(spark, tables_dir).join(labels(spark, tables_dir), "usrid")
    return profile.correlations(users)


# ---------------------------------------------------------------- importance list

def keep_top_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.keep_top_features(tables.read_feature_scores(spark, tables_dir), 30)


def drop_weak_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.drop_weak_features(tables.read_feature_scores(spark, tables_dir), 20)


def extend_base_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.extend_base_features(tables.read_feature_scores(spark, tables_dir), 100)


def model_auc_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the two delivered models differ in AUC on the same labelled users by more than chance."""
    scored = current_scores(spark, tables_dir).join(labels(spark, tables_dir), "usrid")
    return metrics.auc_difference(scored, "gbt_a", "gbt_b")


def cross_feature_search(spark: SparkSession, tables_dir: str, keep: int = 100) -> DataFrame:
    """All combinations of two profile measures by the strength of their correlation with the label.

    Writes the ``keep`` strongest as extra model inputs, for labelled and for unlabelled users.
    """
    users = profiles(spark, tables_dir).join(labels(spark, tables_dir), "usrid", "left")
    ranked = stored(crosses.rank_crosses(users.where("flag IS NOT NULL"), NUMERIC_PROFILE_COLUMNS), "ranked-crosses")
    best = [r[:3] for r in ranked.where(F.col("rank") <= keep).orderBy("rank").collect()]  # ``keep`` rows
    table = users.select("usrid", "flag", *[crosses.combine(*c).alias("_".join((c[0], c[2], c[1]))) for c in best])
    stored(table.withColumn("part", F.when(F.col("flag").isNull(), "test").otherwise("train")), "crosses", "part")
    return ranked
