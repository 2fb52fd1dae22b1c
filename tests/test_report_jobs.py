"""Label, score, profile and importance-list jobs agree with plain reference SQL."""

import pytest

from clickmetry.plans import inputs, reports, sql
from tests.oracle import assert_same_rows

CASES = [
    (reports.ingest_labels, sql.INGEST_LABELS),
    (reports.ingest_profiles, sql.INGEST_PROFILES),
    (reports.profile_quarantine, sql.PROFILE_QUARANTINE),
    (reports.label_quarantine, sql.LABEL_QUARANTINE),
    (reports.click_log_quarantine, sql.CLICK_LOG_QUARANTINE),
    (reports.latest_model_scores, sql.LATEST_MODEL_SCORES),
    (reports.orphan_keys, sql.ORPHAN_KEYS),
    (reports.category_label_rates, sql.CATEGORY_LABEL_RATES),
    (reports.recency_conversion, sql.RECENCY_CONVERSION),
    (reports.module_conversion, sql.MODULE_CONVERSION),
    (reports.active_users_only, sql.ACTIVE_USERS_ONLY),
    (reports.downsample_negatives, sql.DOWNSAMPLE_NEGATIVES),
    (reports.holdout_split, sql.HOLDOUT_SPLIT),
    (reports.assign_folds, sql.ASSIGN_FOLDS),
    (reports.class_weights, sql.CLASS_WEIGHTS),
    (reports.score_auc, sql.SCORE_AUC),
    (reports.score_rmse, sql.SCORE_RMSE),
    (reports.score_calibration, sql.SCORE_CALIBRATION),
    (reports.blend_model_scores, sql.BLEND_MODEL_SCORES),
    (reports.score_lift_table, sql.SCORE_LIFT_TABLE),
    (reports.auc_by_segment, sql.AUC_BY_SEGMENT),
    (reports.late_click_report, sql.LATE_CLICK_REPORT),
    (reports.daily_activity, sql.DAILY_ACTIVITY),
    (reports.top_active_users, sql.TOP_ACTIVE_USERS),
    (reports.describe_profile_numeric, sql.DESCRIBE_PROFILE_NUMERIC),
    (reports.describe_profile_text, sql.DESCRIBE_PROFILE_TEXT),
    (reports.profile_value_counts, sql.PROFILE_VALUE_COUNTS),
    (reports.train_test_shift, sql.TRAIN_TEST_SHIFT),
    (reports.profile_rank_features, sql.PROFILE_RANK_FEATURES),
    (reports.top_correlated_features, sql.TOP_CORRELATED_FEATURES),
    (reports.model_auc_difference, sql.MODEL_AUC_DIFFERENCE),
    (inputs.feature_information_value, sql.FEATURE_INFORMATION_VALUE),
    (reports.keep_top_features, sql.KEEP_TOP_FEATURES),
    (reports.drop_weak_features, sql.DROP_WEAK_FEATURES),
    (reports.extend_base_features, sql.EXTEND_BASE_FEATURES),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_tables(spark, odd, job, query):
    assert_same_rows(job(spark, odd), odd, query)


def test_all_combinations_of_measures_are_ranked(spark, odd):
    ranked = reports.cross_feature_search(spark, odd)
    assert_same_rows(ranked.drop("rank"), odd, sql.CROSS_FEATURE_SEARCH)
    rows = ranked.orderBy("rank").collect()
    strength = [-1 if r["corr"] is None else abs(r["corr"]) for r in rows]
    assert [r["rank"] for r in rows] == list(range(1, 1405)) and strength == sorted(strength, reverse=True)


def test_model_input_matches_reference_sql(spark, odd):
    assert_same_rows(inputs.model_input(spark, odd), odd, sql.MODEL_INPUT)


def test_feature_null_rates_cover_every_input_column(spark, odd):
    rows = inputs.feature_null_rates(spark, odd).collect()
    assert len(rows) == 53
    assert all(0 <= r["train_null_share"] <= 1 and 0 <= r["test_null_share"] <= 1 for r in rows)
    by_name = {r["column_name"]: r for r in rows}
    # users without clicks have NULL behaviour columns, so the share matches event_count's
    assert by_name["daily_mean"]["test_null_share"] == by_name["event_count"]["test_null_share"]


def test_one_hot_profile_indicators_are_exclusive(spark, odd):
    from pyspark.sql import functions as F
    out = inputs.one_hot_profile(spark, odd)
    v2_cols = [c for c in out.columns if c.startswith("v2_")]
    assert v2_cols and "v2" not in out.columns
    total = out.select(sum(F.col(c) for c in v2_cols).alias("s")).agg(F.max("s")).first()[0]
    assert total <= 1
    assert out.count() == out.select("usrid").distinct().count()
