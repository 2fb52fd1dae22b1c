"""Physical plan shape: the behaviour table takes one scan, no join and no window over
a user's whole click history, and no job evaluates Python per row or windows over a whole unpartitioned input."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickmetry.operators import behavior
from clickmetry.plans import features, inputs, reports
from clickmetry.plans.common import PERIOD, clicks


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_behavior_plan_splits_users_by_day(spark, sf001):
    plan = _plan(behavior.behavior_features(clicks(spark, sf001), PERIOD))
    # By (user, second, codes), by (user, day), and at last one row per day by user.
    assert plan.count("Exchange hashpartitioning") == 3
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and not any("sec#" in line and "day#" not in line for line in windows)
    assert "Join" not in plan
    assert plan.count("FileScan parquet") == 1
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_flagship_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = _plan(behavior.behavior_features(clicks(spark, sf001), PERIOD))
    assert "ReadSchema: struct<usrid:bigint,evt_lbl:string,occ_tim:string>" in plan
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "IsNotNull(occ_tim)" in pushed and "GreaterThanOrEqual(occ_tim,2026-01-01 00:00:00)" in pushed


JOBS = [features.user_behavior_features, features.clicks_with_user_total, features.module_shares,
        features.top_modules, reports.score_auc, reports.profile_rank_features, reports.score_lift_table,
        reports.describe_profile_numeric, inputs.model_input]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_rows_or_single_partition_windows(spark, sf001, job):
    plan = _final_plan(job(spark, sf001))
    assert "EvalPython" not in plan
    for line in plan.splitlines():
        if "Window [" in line:
            assert _has_partition_keys(line) or "_part" in line, line


def _has_partition_keys(window: str) -> bool:
    """Whether a physical ``Window [functions], [partition keys], [ordering]`` node has partition keys."""
    lists, depth, start = [], 0, 0
    for at, char in enumerate(window):
        if char == "[":
            start, depth = (at if depth == 0 else start), depth + 1
        elif char == "]":
            depth -= 1
            if depth == 0:
                lists.append(window[start + 1:at])
    # Without keys Spark leaves their list out and prints only the ordering.
    return len(lists) == 3 and bool(lists[1]) or len(lists) == 2 and " ASC " not in lists[1] and " DESC " not in lists[1]


def test_window_without_partition_keys_is_noticed(spark):
    rows = spark.range(9).withColumn("g", F.col("id") % 2)
    for window, keyed in ((Window.orderBy("id"), False), (Window.partitionBy("g").orderBy("id"), True), (Window.partitionBy("g"), True)):
        plan = _plan(rows.select(F.sum("id").over(window)))
        assert [_has_partition_keys(line) for line in plan.splitlines() if "Window [" in line] == [keyed], plan


TIME_ONLY = [features.daily_counts, features.daily_click_stats, features.hour_bucket_shares,
             features.longest_streak, features.session_stats, reports.daily_activity]


@pytest.mark.parametrize("job", TIME_ONLY, ids=[j.__name__ for j in TIME_ONLY])
def test_time_only_jobs_never_read_the_path(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "occ_tim" in schema and "evt_lbl" not in schema


def test_path_jobs_split_the_path_once_per_row(spark, sf001):
    plan = _plan(features.path_counts(spark, sf001))
    assert plan.count("split(trim(evt_lbl") == 1
