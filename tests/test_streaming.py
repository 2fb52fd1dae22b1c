"""Streaming jobs over made-up log files that arrive in two waves, with a restart in between."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickmetry.operators import behavior, cleaning
from clickmetry.runtime import Period
from clickmetry.sources.tables import CLICK_LOG_SCHEMA
from clickmetry.streaming import jobs

MARCH = Period(dt.date(2018, 3, 1), dt.date(2018, 4, 1))


def _rows(start_user: int, late: bool):
    # Made-up clicks; some unreadable or outside the period, some arriving days late.
    base = dt.datetime(2018, 3, 5, 8, 0, 0)
    rows = []
    for u in range(start_user, start_user + 4):
        for i in range(6):
            t = base + dt.timedelta(days=i * 3 + u, seconds=i * 17)
            recv = t + dt.timedelta(days=4 if late and i == 0 else 0, seconds=30)
            rows.append((u, f"{u % 3}-{i % 2}-{i}", t.strftime("%Y-%m-%d %H:%M:%S"), "0", recv))
        rows.append((u, "1-2-3", "2018-03-32 10:00:00", "1", base))
        rows.append((u, " 1-2-3 ", f" 2018-03-0{u % 9 + 1} 09:00:00\t", None, base))
        rows.append((u, "1-2", "2018-04-02 10:00:00", "1", base))
    return rows


@pytest.fixture()
def landing(spark, tmp_path):
    root = tmp_path / "landing"
    waves = [_rows(1, False), _rows(3, True)]
    return spark, str(root), waves, tmp_path


def _arrive(spark, root, rows, name):
    spark.createDataFrame(rows, CLICK_LOG_SCHEMA).coalesce(1).write.parquet(f"{root}/{name}")


def _run_in_two_waves(landing, job):
    spark, root, waves, tmp = landing
    glob = f"{root}/*/*.parquet"
    out, ckpt = str(tmp / "out"), str(tmp / "ckpt")
    _arrive(spark, root, waves[0], "a")
    job(spark, glob, out, ckpt, MARCH)
    _arrive(spark, root, waves[1], "b")
    job(spark, glob, out, ckpt, MARCH)
    whole = spark.createDataFrame(waves[0] + waves[1], CLICK_LOG_SCHEMA)
    return spark, out, whole


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_clean_log_stream_restarts_exactly(landing):
    spark, out, whole = _run_in_two_waves(landing, jobs.clean_log_stream)
    clean, quarantine = cleaning.clean_click_log(whole, MARCH)
    assert _same(jobs.read_appended(spark, f"{out}/clean"), clean)
    assert jobs.read_appended(spark, f"{out}/quarantine").count() == quarantine.count()


def test_user_counts_stream_upserts(landing):
    spark, out, whole = _run_in_two_waves(landing, jobs.user_click_counts_stream)
    clicks = cleaning.period_clicks(whole, MARCH)
    expected = clicks.groupBy("usrid").agg(F.count(F.lit(1)).alias("clicks"), F.min("ts").alias("first_click"),
                                           F.max("ts").alias("last_click"))
    assert _same(jobs.current_rows(spark, out, ["usrid"]), expected)


def test_daily_counts_stream_takes_late_rows(landing):
    spark, out, whole = _run_in_two_waves(landing, jobs.daily_user_counts_stream)
    expected = behavior.daily_counts(cleaning.period_clicks(whole, MARCH))
    assert _same(jobs.current_rows(spark, out, ["usrid", "day"]), expected)


def test_incremental_features_equal_batch(landing):
    spark, out, whole = _run_in_two_waves(landing, jobs.behavior_features_stream)
    expected = behavior.behavior_features(cleaning.period_clicks(whole, MARCH), MARCH)
    got = jobs.current_rows(spark, f"{out}/changes", ["usrid"]).select(*expected.columns)
    assert _same(got, expected)
