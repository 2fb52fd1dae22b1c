"""Feature jobs agree with plain reference SQL on the regular and the irregular tables."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from clickmetry.operators import behavior
from clickmetry.plans import common, features, sql
from tests.oracle import assert_same_rows

CASES = [
    (features.user_behavior_features, sql.USER_BEHAVIOR_FEATURES),
    (features.daily_counts, sql.DAILY_COUNTS),
    (features.daily_click_stats, sql.DAILY_CLICK_STATS),
    (features.calendar_shares, sql.CALENDAR_SHARES),
    (features.module_counts, sql.MODULE_COUNTS),
    (features.distinct_modules, sql.DISTINCT_MODULES),
    (features.active_day_stats, sql.ACTIVE_DAY_STATS),
    (features.day_gap_stats, sql.DAY_GAP_STATS),
    (features.click_gap_stats, sql.CLICK_GAP_STATS),
    (features.clicks_with_user_total, sql.CLICKS_WITH_USER_TOTAL),
    (features.interval_overdue, sql.INTERVAL_OVERDUE),
    (features.hour_bucket_shares, sql.HOUR_BUCKET_SHARES),
    (features.distinct_module_daily_stats, sql.DISTINCT_MODULE_DAILY_STATS),
    (features.module_shares, sql.MODULE_SHARES),
    (features.path_counts, sql.PATH_COUNTS),
    (features.hourly_count_stats, sql.HOURLY_COUNT_STATS),
    (features.module_daily_stats, sql.MODULE_DAILY_STATS),
    (features.longest_streak, sql.LONGEST_STREAK),
    (features.top_modules, sql.TOP_MODULES),
    (features.module_path_top_paths, sql.MODULE_PATH_TOP_PATHS),
    (features.session_stats, sql.SESSION_STATS),
    (features.module_transition_counts, sql.MODULE_TRANSITION_COUNTS),
    (features.touch_type_shares, sql.TOUCH_TYPE_SHARES),
    (features.daily_retention, sql.DAILY_RETENTION),
    (features.weekly_activity_trend, sql.WEEKLY_ACTIVITY_TREND),
    (features.recency_bins, sql.RECENCY_BINS),
    (features.log_click_counts, sql.LOG_CLICK_COUNTS),
    (features.clean_click_log, sql.CLEAN_CLICK_LOG),
    (features.click_log_quality, sql.CLICK_LOG_QUALITY),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_tables(spark, odd, job, query):
    assert_same_rows(job(spark, odd), odd, query)


@pytest.mark.parametrize("job,query", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_matches_reference_sql_on_regular_tables(spark, sf001, job, query):
    assert_same_rows(job(spark, sf001), sf001, query)


def test_a_very_active_user_is_spread_over_tasks(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    clicks = spark.range(620).selectExpr("id % 2 AS usrid", "int(id % 31) + 1 AS day", "'a-b-c' AS evt_lbl", "'0' AS tch_typ",
                                         "timestamp_ntz'2026-01-01 00:00:00' + make_dt_interval(int(id % 31)) AS ts")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = behavior.clicks_with_user_total(clicks).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(rows) == 620 and {r["user_clicks"] for r in rows} == {310}
    assert len({r["task"] for r in rows if r["usrid"] == 1}) > 1


@pytest.mark.parametrize("features_of", [behavior.behavior_features, behavior.daily_snapshots])
def test_a_larger_log_makes_more_tasks_not_larger_ones(spark, monkeypatch, features_of):
    monkeypatch.setattr(behavior, "CLICKS_PER_TASK", 100)
    clicks = spark.range(5000).selectExpr("id % 200 AS usrid", "int(id % 31) + 1 AS day", "id % 31 * 86400 + id AS sec", "'a' AS l1", "'b' AS l2")
    dealt = behavior.by_user_day(clicks, 5000)
    assert dealt.rdd.getNumPartitions() == 51
    plan = features_of(dealt, common.PERIOD)._jdf.queryExecution().executedPlan().toString()
    # No click is counted before it is dealt out; then only the days of a user meet.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "HashAggregate" not in plan[plan.index("REPARTITION_BY_NUM"):]


def test_tables_written_in_parts_need_no_sort(spark, monkeypatch):
    name, found = "spark.sql.maxConcurrentOutputFileWriters", []
    before, write = spark.conf.get(name), DataFrameWriter.parquet

    def parquet(self, *arguments, **options):
        found.append(int(spark.conf.get(name)))
        return write(self, *arguments, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    table = common.stored(spark.range(10).selectExpr("id", "id % 3 = 0 AS readable"), "parts", "readable")
    assert found and found[0] >= 2 and spark.conf.get(name) == before
    assert {(r["id"], r["readable"]) for r in table.collect()} == {(i, i % 3 == 0) for i in range(10)}
