"""Jobs that turn the click log into per-user features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmetry.operators import behavior, cleaning
from clickmetry.plans.common import PERIOD, clicks, clicks_by_day, profile_users, stored
from clickmetry.sources import tables


def user_behavior_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of activity, regularity and recency features per user who clicked in the period."""
    return stored(behavior.behavior_features(clicks_by_day(spark, tables_dir), PERIOD), "behavior-features")


def daily_behavior_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The behaviour features of every user as they stood at the end of each day since the user's first click."""
    return stored(behavior.daily_snapshots(clicks_by_day(spark, tables_dir), PERIOD), "behavior-snapshots")


def daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per user and active day."""
    return behavior.daily_counts(clicks(spark, tables_dir, paths=False))


def daily_click_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.daily_click_stats(clicks(spark, tables_dir, paths=False), PERIOD)


def calendar_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.calendar_shares(clicks(spark, tables_dir, paths=False), PERIOD)


def module_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.module_counts(clicks(spark, tables_dir))


def distinct_modules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.distinct_modules(clicks(spark, tables_dir))


def active_day_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.active_day_stats(clicks(spark, tables_dir, paths=False), PERIOD)


def day_gap_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.day_gap_stats(clicks(spark, tables_dir, paths=False), PERIOD)


def click_gap_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.click_gap_stats(clicks(spark, tables_dir), PERIOD)


def clicks_with_user_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.clicks_with_user_total(clicks(spark, tables_dir, paths=False))


def interval_overdue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.interval_overdue(clicks(spark, tables_dir, paths=False), PERIOD)


def hour_bucket_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.hour_bucket_shares(clicks(spark, tables_dir, paths=False))


def distinct_module_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.distinct_module_daily_stats(clicks(spark, tables_dir))


def module_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.module_shares(clicks(spark, tables_dir))


def path_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.path_counts(clicks(spark, tables_dir))


def hourly_count_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.hourly_count_stats(clicks(spark, tables_dir, paths=False))


def module_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.module_daily_stats(clicks(spark, tables_dir))


def activity_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.activity_tiers(clicks(spark, tables_dir, paths=False))


def longest_streak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.longest_streak(clicks(spark, tables_dir, paths=False))


def top_modules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.top_modules(clicks(spark, tables_dir), 2)


def module_path_top_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clicking user, the three most-clicked full module paths, as categorical model inputs."""
    return behavior.top_paths(clicks(spark, tables_dir), 3)


def session_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clicking user, visit-level activity: sessions split at pauses over 30 minutes."""
    return behavior.session_stats(clicks(spark, tables_dir, paths=False))


def module_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clicking user, counts of moves between consecutive level-1 modules, as sequence features."""
    return behavior.module_transitions(clicks(spark, tables_dir))


def touch_type_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clicking user, clicks and share of clicks by touch type, in long form."""
    return behavior.touch_type_shares(clicks(spark, tables_dir, paths=False))


def recency_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each profiled user's recency as four weekly bin indicators (all zero without clicks)."""
    rec = behavior.recency(clicks(spark, tables_dir, paths=False), PERIOD)
    users = profile_users(spark, tables_dir).join(rec, "usrid", "left")
    return behavior.discretize(users, "recency_days")


def log_click_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.log_click_counts(clicks(spark, tables_dir))


def clean_click_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean click log (readable rows with path levels, day number and calendar flags) and its quarantine."""
    log = stored(cleaning.checked_click_log(tables.read_click_log(spark, tables_dir), PERIOD), "clean-click-log", "readable")
    return cleaning.readable_clicks(log)


def click_log_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.click_log_quality(tables.read_click_log(spark, tables_dir), PERIOD)


def weekly_activity_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: clicks in each week of the month and the slope of their daily mean."""
    return behavior.weekly_activity(clicks(spark, tables_dir, paths=False), PERIOD)


def wide_module_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clicking user, one zero-filled click count per level-1 module.

    Every module that anyone clicked has a column ``l1_<code>``, so the training
    and test feature tables have the same columns.
    """
    from clickmetry.operators import profile

    counts = behavior.module_counts(clicks(spark, tables_dir))
    vocab = profile.fit_vocabulary(counts.select(F.col("l1").alias("code")), ["code"])["code"]
    names = [n.replace("code_", "l1_", 1) for n in profile.indicator_names("code", vocab)]
    aggs = [F.coalesce(F.sum(F.when(F.col("l1") == v, F.col("clicks"))), F.lit(0).cast("long")).alias(n)
            for v, n in zip(vocab, names)]
    users = clicks(spark, tables_dir, paths=False).select("usrid").distinct()
    wide = counts.groupBy("usrid").agg(*aggs)
    filled = [F.coalesce(F.col(n), F.lit(0).cast("long")).alias(n) for n in names]
    return users.join(wide, "usrid", "left").select("usrid", *filled)


def daily_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """By first active day of the month, the share of users who are active again each number of days later."""
    return behavior.daily_retention(clicks(spark, tables_dir, paths=False), PERIOD)
