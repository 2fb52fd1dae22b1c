"""Structured Streaming jobs over an arriving click log.

Source: a landing folder that receives the raw log as Parquet files, read with
the fixed click-log schema in arrival order (``maxFilesPerTrigger`` bounds a
batch). Late rows are never dropped: there is no watermark, and the state
kept per key is bounded by the number of users (or users x days of one
period), not by the log.

Exactly once, without deleting anything:

* Appended tables (the clean log, its quarantine, the click history) use
  Spark's file sink, whose metadata log commits each batch's files; readers
  see only committed files, so a batch replayed after a failure is neither
  lost nor doubled.
* Upserted tables are log-structured: every batch appends the new values of
  the keys it changed to ``batch_id=N``, with the time they were computed.
  The current table is, per key, the row of the latest batch
  (``current_rows``). A replayed batch can only append rows for the same keys
  again, and the latest of them wins.

Every job keeps its progress (offsets, commits and aggregation state) in its
checkpoint folder, so a stop and restart resumes exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickmetry.operators import behavior, cleaning
from clickmetry.operators.boosting import BoostedModel
from clickmetry.runtime import JANUARY_2026, Period
from clickmetry.sources.tables import CLICK_LOG_SCHEMA


def click_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """The raw click log as a stream of Parquet files arriving under ``landing``."""
    return (spark.readStream.schema(CLICK_LOG_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def _run(writer, checkpoint: str, until_done: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if until_done:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime="30 seconds").start()


def _append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("computed_at", F.current_timestamp())
     .write.mode("append").parquet(f"{path}/batch_id={batch_id}"))


def current_rows(spark: SparkSession, changes: str, keys: list[str], schema=None) -> DataFrame:
    """The current upserted table: for every key, its row from the latest batch
    (and, within a replayed batch, the latest computation)."""
    try:
        log = spark.read.parquet(changes)
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":  # nothing has arrived yet
            raise
        return spark.createDataFrame([], schema)
    values = [c for c in log.columns if c not in keys and c not in ("batch_id", "computed_at")]
    order = F.struct(F.col("batch_id"), F.col("computed_at"))
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in values]), order).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """All committed rows of a table written by a file sink."""
    return spark.read.parquet(path)


# ---------------------------------------------------------------- jobs

def clean_log_stream(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                     period: Period = JANUARY_2026, files_per_batch: int = 1,
                     until_done: bool = True) -> list[StreamingQuery]:
    """Clean the arriving log: readable rows are appended to ``out_dir/clean``,
    unreadable ones to ``out_dir/quarantine``. Nothing is dropped as late.

    Two queries over the same arriving files, each with an exactly-once file
    sink and its own progress under ``checkpoint``.
    """
    queries = []
    for part in ("clean", "quarantine"):
        clean, quarantine = cleaning.clean_click_log(click_stream(spark, landing, files_per_batch), period)
        rows = clean if part == "clean" else quarantine
        writer = rows.writeStream.format("parquet").option("path", f"{out_dir}/{part}").outputMode("append")
        queries.append(_run(writer, f"{checkpoint}/{part}", until_done))
    return queries


def user_click_counts_stream(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                             period: Period = JANUARY_2026, files_per_batch: int = 1,
                             until_done: bool = True) -> StreamingQuery:
    """Per user: clicks and first and last click time in the period, upserted into ``out_dir``."""
    clicks = cleaning.period_clicks(click_stream(spark, landing, files_per_batch), period)
    totals = clicks.groupBy("usrid").agg(F.count(F.lit(1)).alias("clicks"), F.min("ts").alias("first_click"),
                                         F.max("ts").alias("last_click"))

    def write(batch: DataFrame, batch_id: int) -> None:
        _append_batch(batch, out_dir, batch_id)

    writer = totals.writeStream.outputMode("update").foreachBatch(write)
    return _run(writer, checkpoint, until_done)


def daily_user_counts_stream(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                             period: Period = JANUARY_2026, files_per_batch: int = 1,
                             until_done: bool = True) -> StreamingQuery:
    """Clicks per user and day of the period, upserted into ``out_dir``; late rows update their day."""
    clicks = cleaning.period_clicks(click_stream(spark, landing, files_per_batch), period)
    counts = behavior.daily_counts(clicks)

    def write(batch: DataFrame, batch_id: int) -> None:
        _append_batch(batch, out_dir, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(write)
    return _run(writer, checkpoint, until_done)


def _user_days_stream(spark: SparkSession, landing: str, out_dir: str, checkpoint: str, period: Period, files_per_batch: int,
                      until_done: bool, publish: Callable[[DataFrame, int], None]) -> list[StreamingQuery]:
    """Hand ``publish`` all ``behavior.user_days`` rows of the users that a batch has new clicks of.

    First query: the period's clicks are appended, exactly once, to ``out_dir/history`` by day. Second query: it
    follows the history's committed files. A batch recomputes only the days of users that it touches, from these days' part
    of the history, and upserts them into ``out_dir/days``. A user's other days are taken from there.
    """
    history, days = f"{out_dir}/history", f"{out_dir}/days"
    clicks = cleaning.period_clicks(click_stream(spark, landing, files_per_batch), period).select("usrid", "sec", "l1", "l2", "day")
    append = clicks.writeStream.format("parquet").option("path", history).partitionBy("day").outputMode("append")
    first = _run(append, f"{checkpoint}/history", until_done)

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        touched = batch.select("usrid", "day").distinct().persist()
        numbers = [r["day"] for r in touched.select("day").distinct().collect()]  # days of the period
        if numbers:
            past = session.read.schema(clicks.schema).parquet(history).where(F.col("day").isin(numbers))
            _append_batch(behavior.user_days(past.join(touched, ["usrid", "day"], "left_semi")), days, batch_id)
            current = current_rows(session, days, ["usrid", "day"])
            publish(current.join(touched.select("usrid").distinct(), "usrid", "left_semi"), batch_id)
        touched.unpersist()

    followed = (spark.readStream.schema(clicks.schema)
                .option("maxFilesPerTrigger", max(1, files_per_batch) * period.days).parquet(history))
    second = _run(followed.writeStream.foreachBatch(write), f"{checkpoint}/features", until_done)
    return [first, second]


def behavior_features_stream(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                             period: Period = JANUARY_2026, files_per_batch: int = 1,
                             until_done: bool = True) -> list[StreamingQuery]:
    """Keep the behaviour feature table ``out_dir/changes`` current, recomputing only the users a batch touches.

    Users a batch does not touch keep their rows.
    """
    def publish(days: DataFrame, batch_id: int) -> None:
        _append_batch(behavior.features_of_days(days, period), f"{out_dir}/changes", batch_id)

    return _user_days_stream(spark, landing, out_dir, checkpoint, period, files_per_batch, until_done, publish)


def score_users_stream(spark: SparkSession, landing: str, out_dir: str, checkpoint: str, model_path: str, users: DataFrame,
                       period: Period = JANUARY_2026, files_per_batch: int = 1, until_done: bool = True) -> list[StreamingQuery]:
    """Keep the purchase scores of ``users`` (``usrid`` and the profile columns) in ``out_dir/scores`` current.

    Everyone starts with the score of a user without clicks. A user with new clicks is scored again from all
    clicks so far, with the saved model under ``model_path``. The current table has ``usrid, clicks, rst``.
    """
    scored, model = f"{out_dir}/scores", BoostedModel.load(spark, model_path)
    users.write.mode("ignore").parquet(f"{out_dir}/users")  # both are there already after a restart
    unclicked = users.select("*", *[F.lit(None).cast("double").alias(c) for c in behavior.BEHAVIOR_COLUMNS[1:]])
    (model.score(unclicked).select("usrid", F.lit(0).cast("long").alias("clicks"), "rst").withColumn("computed_at", F.current_timestamp())
     .write.mode("ignore").parquet(f"{scored}/batch_id=-1"))

    def publish(days: DataFrame, batch_id: int) -> None:
        rows = days.sparkSession.read.parquet(f"{out_dir}/users").join(behavior.features_of_days(days, period), "usrid")
        clicks = days.groupBy("usrid").agg(F.sum("clicks").alias("clicks"))
        _append_batch(model.score(rows).join(clicks, "usrid").select("usrid", "clicks", "rst"), scored, batch_id)

    return _user_days_stream(spark, landing, out_dir, checkpoint, period, files_per_batch, until_done, publish)
