"""Tab-separated text sources and sinks for the raw exports and the score file.

Readers select columns by header name and cast to the fixed schema, so column
order in the file does not matter and unreadable values become NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmetry.sources.tables import CLICK_LOG_SCHEMA, USER_FLAG_SCHEMA, USER_PROFILE_SCHEMA

# Fields with tabs, quotes or line breaks stand in quotes, in which a quote is written twice; white space is kept.
TSV = {"sep": "\t", "header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

DELIVERED = {
    "click_log": [f for f in CLICK_LOG_SCHEMA if f.name != "recv_ts"],
    "user_profile": list(USER_PROFILE_SCHEMA),
    "user_flag": list(USER_FLAG_SCHEMA),
}


def _read_tsv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.options(**TSV, multiLine=True, inferSchema=False).csv(path)


def load_text(spark: SparkSession, path: str, fields: list) -> DataFrame:
    """The tab-separated files under ``path`` with the given fields, found by header name whatever its case and place.

    NULL and empty fields are both NULL, as are numbers that cannot be read. Fields may hold line breaks, so a file is
    read by one task; a large delivery should come in many files, each with the header line.
    """
    loaded = _typed(_read_tsv(spark, path), fields)
    return loaded.select(*[F.nullif(f.name, F.lit("")).alias(f.name) if f.dataType.typeName() == "string" else f.name for f in fields])


def load_delivery(spark: SparkSession, delivery: str, out_dir: str) -> DataFrame:
    """Load the files of clicks, profiles and labels under ``delivery`` into typed tables under ``out_dir``, and report on them.

    Returns ``table_name, column_name, row_count, filled, distinct_values``, a row for each column loaded.
    """
    reports = []
    for name, fields in DELIVERED.items():
        path = write_table(load_text(spark, f"{delivery}/{name}", fields), f"{out_dir}/{name}")
        table = spark.read.parquet(path)
        columns = [f.name for f in fields]
        text = [F.col(c).cast("string").alias(c) for c in columns]
        values = table.select(*text).unpivot([], columns, "column_name", "value").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
        filled = F.when(F.col("value").isNotNull(), F.col("rows")).otherwise(0)
        found = values.groupBy("column_name").agg(F.sum("rows").alias("row_count"), F.sum(filled).alias("filled"), F.count("value").alias("distinct_values"))
        every = spark.createDataFrame([(name, c) for c in columns], "table_name string, column_name string")
        reports.append(every.join(found, "column_name", "left").select("table_name", "column_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in found.columns[1:]]))
    return reports[0].union(reports[1]).union(reports[2])


def _typed(df: DataFrame, fields) -> DataFrame:
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in fields:
        src = by_lower.get(f.name.lower())
        value = F.col(f"`{src}`").try_cast(f.dataType) if src else F.lit(None).cast(f.dataType)
        cols.append(value.alias(f.name))
    return df.select(*cols)


def read_events_text(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated click log with a header (USRID, EVT_LBL, OCC_TIM, TCH_TYP in any order)."""
    return _typed(_read_tsv(spark, path), CLICK_LOG_SCHEMA)


def read_profiles_text(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated profile table with a header (USRID, V1..V30)."""
    return _typed(_read_tsv(spark, path), USER_PROFILE_SCHEMA)


def read_labels_text(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated labels: the first field is the user, the last the 0/1 flag; header names are ignored."""
    raw = _read_tsv(spark, path)
    first, last = raw.columns[0], raw.columns[-1]
    return raw.select(F.col(f"`{first}`").try_cast("long").alias("usrid"),
                      F.col(f"`{last}`").try_cast("int").alias("flag"))


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read an intermediate table: Parquet by default, or comma CSV with a header."""
    if fmt == "parquet":
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write a new table: Parquet by default, or comma CSV with a header (NULL written empty).

    Existing data is never replaced: the write fails if ``path`` exists, so
    write each run into a new folder (see ``runtime.new_run_folder``).
    """
    writer = df.write.mode("errorifexists")
    if fmt == "parquet":
        writer.parquet(path)
    else:
        writer.option("header", True).csv(path)
    return path


def write_scores(df: DataFrame, path: str, key: str = "usrid", score: str = "rst") -> str:
    """Write the tab-separated score file with header ``USRID`` and ``RST``."""
    (df.select(F.col(key).alias("USRID"), F.col(score).alias("RST"))
     .write.mode("errorifexists").option("sep", "\t").option("header", True).csv(path))
    return path


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    return (_read_tsv(spark, path)
            .select(F.col("USRID").cast("long").alias("usrid"), F.col("RST").cast("double").alias("rst")))
