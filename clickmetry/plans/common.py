"""Helpers shared by the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmetry.operators import behavior, cleaning
from clickmetry.runtime import JANUARY_2026, Period, scratch_path
from clickmetry.sources import tables

PERIOD: Period = JANUARY_2026
OPEN_FILES = 8  # that a task writes at once


def stored(df: DataFrame, name: str, *parts: str) -> DataFrame:
    """Write a job's table to a new folder under the shared checkpoint folder, and read it from there.

    Each value of the columns ``parts`` gets a folder of its own, so that it can be read alone.
    """
    path = scratch_path(df.sparkSession, name)
    writers, before = "spark.sql.maxConcurrentOutputFileWriters", df.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    df.sparkSession.conf.set(writers, OPEN_FILES)  # otherwise every task sorts all of its rows by ``parts``
    try:
        df.write.partitionBy(*parts).parquet(path)
    finally:
        df.sparkSession.conf.set(writers, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clicks(spark: SparkSession, tables_dir: str, period: Period = PERIOD, paths: bool = True) -> DataFrame:
    """Clicks of the period; ``paths=False`` for jobs that never use the module path."""
    return cleaning.period_clicks(tables.read_click_log(spark, tables_dir), period, paths)


def clicks_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The period's clicks for the behaviour features, dealt out by user and day."""
    return behavior.by_user_day(clicks(spark, tables_dir), tables.read_table(spark, tables_dir, "click_log").count())


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.ingest_labels(tables.read_user_flag(spark, tables_dir))


def profile_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_user_profile(spark, tables_dir).select("usrid").distinct()


def profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per distinct user, as delivered.

    Users delivered with identical copies collapse to one row. If a user's rows
    ever disagree, the struct minimum is taken so the result stays one row per
    user and deterministic; ``ingest_profiles`` is the strict variant that
    quarantines such users instead.
    """
    raw = tables.read_user_profile(spark, tables_dir)
    row = F.struct(*[F.col(c) for c in tables.PROFILE_COLUMNS])
    return raw.groupBy("usrid").agg(F.min(row).alias("_p")).select("usrid", "_p.*")


def training_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct profiled users with a clean label: ``usrid, flag``."""
    return profile_users(spark, tables_dir).join(labels(spark, tables_dir), "usrid")


def current_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.current_scores(tables.read_model_scores(spark, tables_dir))
