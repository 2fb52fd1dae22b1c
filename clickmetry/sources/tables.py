"""Parquet readers for the five input tables, each with a fixed schema.

Reading with an explicit schema keeps types stable whatever the files say, and
lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickmetry.runtime import table_path

NUMERIC_PROFILE_COLUMNS = ["v1", "v3"] + [f"v{i}" for i in range(6, 31)]
CATEGORY_PROFILE_COLUMNS = ["v2", "v4", "v5"]
PROFILE_COLUMNS = [f"v{i}" for i in range(1, 31)]

CLICK_LOG_SCHEMA = T.StructType([
    T.StructField("usrid", T.LongType()),
    T.StructField("evt_lbl", T.StringType()),
    T.StructField("occ_tim", T.StringType()),
    T.StructField("tch_typ", T.StringType()),
    T.StructField("recv_ts", T.TimestampNTZType()),
])

USER_PROFILE_SCHEMA = T.StructType(
    [T.StructField("usrid", T.LongType())]
    + [T.StructField(c, T.StringType() if c in CATEGORY_PROFILE_COLUMNS else T.DoubleType())
       for c in PROFILE_COLUMNS]
)

USER_FLAG_SCHEMA = T.StructType([
    T.StructField("usrid", T.LongType()),
    T.StructField("flag", T.IntegerType()),
])

MODEL_SCORES_SCHEMA = T.StructType([
    T.StructField("usrid", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("rst", T.DoubleType()),
    T.StructField("scored_at", T.TimestampNTZType()),
])

FEATURE_SCORES_SCHEMA = T.StructType([
    T.StructField("feature_name", T.StringType()),
    T.StructField("score", T.LongType()),
])

SCHEMAS = {
    "click_log": CLICK_LOG_SCHEMA,
    "user_profile": USER_PROFILE_SCHEMA,
    "user_flag": USER_FLAG_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "feature_scores": FEATURE_SCORES_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``tables_dir/<name>.parquet`` with its fixed schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name)).select(*schema.fieldNames())


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cores when its files give fewer splits than cores.

    A Parquet file is split by row groups, so a file with one row group is read
    by one task, and all the per-row parsing after it would run in that task.
    Large inputs have many splits and are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_click_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw click log; its per-row parsing is the CPU-heavy part of most jobs."""
    return spread(read_table(spark, tables_dir, "click_log"))


def read_user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_profile")


def read_user_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_flag")


def read_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_scores")


def read_feature_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feature_scores")
