"""Hand-checked cases: a four-user March log with ties, duplicates, a weekend,
a Wednesday and out-of-order rows, plus small cases for single operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickmetry.operators import behavior, cleaning, model, profile
from clickmetry.runtime import Period
from clickmetry.sources.tables import CLICK_LOG_SCHEMA

MARCH = Period(dt.date(2018, 3, 1), dt.date(2018, 4, 1))
RECV = dt.datetime(2018, 4, 2)

# (usrid, evt_lbl, occ_tim, tch_typ): made-up clicks for the test.
GOLDEN = [
    (1, "10-101-1001", "2018-03-01 08:00:00", "0"),
    (1, "10-101-1002", "2018-03-01 08:00:00", "0"),
    (1, "10-102-1003", "2018-03-02 12:30:00", "0"),
    (1, "38-115-117", "2018-03-03 23:59:59", "2"),
    (1, "38-115-117", "2018-03-07 03:00:00", "0"),
    (1, "520-183-364", "2018-03-31 19:00:00", "0"),
    (2, "10-101-1001", "2018-03-14 04:00:00", "0"),
    (3, "38-115-117", "2018-03-30 16:00:00", "0"),
    (3, "38-101-118", "2018-03-25 11:59:59", "0"),
    (4, "10-101-1001", "2018-03-28 00:00:00", "0"),
    (4, "10-101-1001", "2018-03-28 00:00:00", "0"),
    (4, "38-115-117", "2018-03-28 00:00:10", "0"),
]
# Irregular rows that must be ignored: unreadable or outside the period.
IGNORED = [
    (1, "10-101-1001", "2018-03-31T10:00:00", "0"),
    (1, "10-101-1001", "2018/03/05 10:00:00", "0"),
    (1, "10-101-1001", "2018-03-05 10:00:00.5", "0"),
    (1, "10-101-1001", "2018-02-30 10:00:00", "0"),
    (1, "10-101-1001", "", "0"),
    (1, "10-101-1001", None, "0"),
    (2, "10-101-1001", "2018-04-01 00:00:00", "0"),
    (3, "10-101-1001", "2018-02-28 23:59:59", "0"),
]

EXPECTED = {
    1: dict(event_count=6, l1_distinct=3, l2_distinct=4, active_day_mean=8.8, active_day_std=12.617448,
            recency_days=1, daily_min=1, daily_mean=1.2, daily_max=2, daily_median=1.0, daily_std=0.447214,
            weekend_share=0.333333, wednesday_share=0.166667, recent_share=0.166667, active_interval=7,
            day_gap_mean=7.5, day_gap_std=11.090537, day_gap_min=1, day_gap_max=24, sec_gap_mean=526320.0,
            sec_gap_std=902317.794959, sec_gap_min=0, sec_gap_max=2131200),
    2: dict(event_count=1, l1_distinct=1, l2_distinct=1, active_day_mean=14.0, active_day_std=None,
            recency_days=18, daily_min=1, daily_mean=1.0, daily_max=1, daily_median=1.0, daily_std=0.0,
            weekend_share=0.0, wednesday_share=1.0, recent_share=0.0, active_interval=14, day_gap_mean=None,
            day_gap_std=None, day_gap_min=None, day_gap_max=None, sec_gap_mean=None, sec_gap_std=None,
            sec_gap_min=None, sec_gap_max=None),
    3: dict(event_count=2, l1_distinct=1, l2_distinct=2, active_day_mean=27.5, active_day_std=3.535534,
            recency_days=2, daily_min=1, daily_mean=1.0, daily_max=1, daily_median=1.0, daily_std=0.0,
            weekend_share=0.5, wednesday_share=0.0, recent_share=0.5, active_interval=5, day_gap_mean=5.0,
            day_gap_std=None, day_gap_min=5, day_gap_max=5, sec_gap_mean=446401.0, sec_gap_std=None,
            sec_gap_min=446401, sec_gap_max=446401),
    4: dict(event_count=3, l1_distinct=2, l2_distinct=2, active_day_mean=28.0, active_day_std=None,
            recency_days=4, daily_min=3, daily_mean=3.0, daily_max=3, daily_median=3.0, daily_std=0.0,
            weekend_share=0.0, wednesday_share=1.0, recent_share=0.0, active_interval=28, day_gap_mean=None,
            day_gap_std=None, day_gap_min=None, day_gap_max=None, sec_gap_mean=5.0, sec_gap_std=7.071068,
            sec_gap_min=0, sec_gap_max=10),
}


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(u, e, t, k, RECV) for u, e, t, k in GOLDEN + IGNORED]
    raw = spark.createDataFrame(rows, CLICK_LOG_SCHEMA)
    return cleaning.period_clicks(raw, MARCH)


def _by_user(df):
    return {r["usrid"]: r.asDict() for r in df.collect()}


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-6 * max(1.0, abs(b))


def test_behavior_features_golden(golden):
    got = _by_user(behavior.behavior_features(golden, MARCH))
    assert set(got) == {1, 2, 3, 4}
    for user, expected in EXPECTED.items():
        for col, value in expected.items():
            assert _close(got[user][col], value), (user, col, got[user][col], value)


def test_behavior_features_equal_separate_blocks(golden):
    joint = _by_user(behavior.behavior_features(golden, MARCH))
    for block in (behavior.daily_click_stats(golden, MARCH), behavior.active_day_stats(golden, MARCH),
                  behavior.day_gap_stats(golden, MARCH), behavior.click_gap_stats(golden, MARCH),
                  behavior.calendar_shares(golden, MARCH), behavior.distinct_modules(golden)):
        for user, row in _by_user(block).items():
            for col, value in row.items():
                assert _close(joint[user][col], value) if isinstance(value, float) else joint[user][col] == value


def test_module_counts_golden(golden):
    got = {(r["usrid"], r["l1"]): r["clicks"] for r in behavior.module_counts(golden).collect()}
    assert got == {(1, "10"): 3, (1, "38"): 2, (1, "520"): 1, (2, "10"): 1, (3, "38"): 2, (4, "10"): 2, (4, "38"): 1}


def test_interval_overdue_golden(golden):
    got = {r["usrid"]: r["overdue_days"] for r in behavior.interval_overdue(golden, MARCH).collect()}
    assert got == {1: -6, 2: 4, 3: -3, 4: -24}


def test_hour_buckets_golden(golden):
    got = _by_user(behavior.hour_bucket_shares(golden))
    counts = {1: [2, 1, 1, 1, 0, 1], 2: [0, 0, 0, 0, 1, 0], 3: [1, 0, 1, 0, 0, 0], 4: [0, 0, 0, 0, 0, 3]}
    for user, c in counts.items():
        total = sum(c)
        for i, n in enumerate(c, start=1):
            assert _close(got[user][f"click_hours_0{i}"], n / total)


def test_longest_streak_golden(golden):
    got = {r["usrid"]: r["streak_ratio"] for r in behavior.longest_streak(golden).collect()}
    assert got == {1: pytest.approx(0.6), 2: 1.0, 3: 0.5, 4: 1.0}


def test_top_modules_golden(golden):
    got = {r["usrid"]: (r["top1_l1"], r["top2_l1"]) for r in behavior.top_modules(golden, 2).collect()}
    assert got == {1: ("10", "38"), 2: ("10", None), 3: ("38", None), 4: ("10", "38")}


def test_top_paths_golden(golden):
    got = {r["usrid"]: (r["top1_path"], r["top2_path"], r["top3_path"]) for r in behavior.top_paths(golden, 3).collect()}
    assert got == {1: ("38-115-117", "10-101-1001", "10-101-1002"), 2: ("10-101-1001", None, None),
                   3: ("38-101-118", "38-115-117", None), 4: ("10-101-1001", "38-115-117", None)}


def test_top_paths_trim_and_partial_paths(spark):
    # Made-up paths for the test: padded, short, with an empty level, with an extra level.
    rows = [(5, " 7-8-9 ", "2018-03-02 10:00:00", "0", RECV), (5, "7-8", "2018-03-02 10:00:01", "0", RECV),
            (5, "7--9", "2018-03-02 10:00:02", "0", RECV), (5, "7-8-9-10", "2018-03-02 10:00:03", "0", RECV),
            (5, "6-8-9", "2018-03-02 10:00:04", "0", RECV), (6, "7-8", "2018-03-03 10:00:00", "0", RECV)]
    clicks = cleaning.period_clicks(spark.createDataFrame(rows, CLICK_LOG_SCHEMA), MARCH)
    got = {r["usrid"]: (r["top1_path"], r["top2_path"], r["top3_path"]) for r in behavior.top_paths(clicks, 3).collect()}
    assert got == {5: ("7-8-9", "6-8-9", None), 6: (None, None, None)}


def test_recency_bins_golden(golden):
    rec = behavior.recency(golden, MARCH)
    got = {r["usrid"]: [r[f"d_recency_days_{i}"] for i in range(1, 5)]
           for r in behavior.discretize(rec, "recency_days").collect()}
    assert got == {1: [1, 0, 0, 0], 2: [0, 0, 1, 0], 3: [1, 0, 0, 0], 4: [1, 0, 0, 0]}


def test_discretize_edges(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([6, 7, 13, 14, 20, 21, None])], "k int, r int")
    got = {r["k"]: [r[f"d_r_{i}"] for i in range(1, 5)] for r in behavior.discretize(df, "r").collect()}
    bins = [1, 2, 2, 3, 3, 4]
    for k, b in enumerate(bins):
        assert got[k] == [int(b == i) for i in range(1, 5)]
    assert got[6] == [0, 0, 0, 0]


def test_path_levels_short_path(spark):
    from clickmetry.functions.columns import path_level
    df = spark.createDataFrame([(" a-b\t",)], "p string")
    row = df.select(*[path_level("p", i).alias(f"s{i}") for i in range(3)]).first()
    assert (row["s0"], row["s1"], row["s2"]) == ("a", "b", None)


def test_global_rank_ties_take_highest(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1.0, 2.0, 2.0, None, 5.0])], "usrid long, v1 double")
    got = {r["usrid"]: r["rv1"] for r in profile.rank_features(df, ["v1"]).collect()}
    assert got == {0: 1, 1: 3, 2: 3, 3: None, 4: 4}


def test_interpolated_quartiles(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 10]], "value double").withColumn(
        "column_name", F.lit("x"))
    row = profile.exact_quantiles(df, [0.25, 0.5, 0.75]).first()
    assert row["q25"] == pytest.approx(1.75) and row["q50"] == pytest.approx(2.5) and row["q75"] == pytest.approx(4.75)


SCORED = [(0.9, 1), (0.6, 1), (0.6, 0), (0.4, 0), (0.3, 1), (0.1, 0)]


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(i, 3.0, i % 2) for i in range(6)], "usrid long, v1 double, flag int")
    row = profile.correlations(df, cols=["v1"]).first()
    assert row["corr"] is None and row["rank"] == 1


def test_one_hot_unseen_and_null_give_zeros(spark):
    train = spark.createDataFrame([(1, "a"), (2, "b")], "usrid long, v2 string")
    vocab = profile.fit_vocabulary(train, ["v2"])
    apply = spark.createDataFrame([(3, "b"), (4, "c"), (5, None)], "usrid long, v2 string")
    got = {r["usrid"]: (r["v2_a"], r["v2_b"]) for r in profile.one_hot(apply, vocab).collect()}
    assert got == {3: (0, 1), 4: (0, 0), 5: (0, 0)}


def test_indicator_names_are_unique_regardless_of_case():
    names = profile.indicator_names("v4", ["R03", "r03", " 117", "117"])
    assert len({n.lower() for n in names}) == 4
    assert names[0] == "v4_R03" and names[3] == "v4_117"


def test_patience_rule_small_case():
    curve = [(1, 0.6), (2, 0.7), (3, 0.69), (4, 0.68), (5, 0.8)]
    assert model.patience_stop(curve, 2, 10000) == (2, 0.7, 4)
    assert model.patience_stop(curve[:3], 2, 10000) == (2, 0.7, None)
    assert model.patience_stop(curve, 10, 3) == (2, 0.7, 3)


def test_exact_quantiles_match_linear_interpolation(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    groups = {"a": rng.integers(0, 5, 200).astype(float), "b": rng.normal(size=57), "c": np.array([3.5])}
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals] + [("b", None)]
    df = spark.createDataFrame(rows, "column_name string, value double")
    got = {r["column_name"]: (r["q25"], r["q50"], r["q75"])
           for r in profile.exact_quantiles(df, [0.25, 0.5, 0.75]).collect()}
    for g, vals in groups.items():
        assert got[g] == pytest.approx(tuple(np.percentile(vals, [25, 50, 75])), abs=1e-12)


def test_labels_and_quarantine_cover_every_user(spark):
    # Made-up labels for the test: clean, both ways, only NULL, partly NULL, an unknown value.
    raw = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 0), (4, None), (5, 2), (6, 0)],
                                "usrid long, flag int")
    kept = {r["usrid"]: r["flag"] for r in cleaning.ingest_labels(raw).collect()}
    held = {r["usrid"]: (r["rows"], r["reason"]) for r in cleaning.label_quarantine(raw).collect()}
    assert kept == {1: 1, 6: 0}
    assert held == {2: (2, "both_labels"), 3: (1, "flag_missing"), 4: (2, "flag_missing"), 5: (1, "flag_invalid")}


def test_profile_quarantine_holds_users_whose_rows_disagree(spark):
    from clickmetry.sources.tables import USER_PROFILE_SCHEMA

    width = len(USER_PROFILE_SCHEMA.fields) - 1

    def row(usrid, v1):
        return (usrid, v1, *([None] * (width - 1)))

    # Made-up profile rows: exact repeats (1), differing values (2), NULL against a value (3).
    rows = [row(1, 5.0), row(1, 5.0), row(2, 1.0), row(2, 2.0), row(2, 1.0), row(3, None), row(3, 4.0), row(4, None)]
    raw = spark.createDataFrame(rows, USER_PROFILE_SCHEMA)
    assert sorted(r["usrid"] for r in cleaning.ingest_profiles(raw).collect()) == [1, 4]
    assert {r["usrid"]: r["rows"] for r in cleaning.profile_quarantine(raw).collect()} == {2: 3, 3: 2}


def test_session_stats_golden(golden):
    got = {r["usrid"]: (r["sessions"], r["session_seconds_mean"], r["session_seconds_max"], r["clicks_per_session"])
           for r in behavior.session_stats(golden).collect()}
    # User 1: five visits, the first with two clicks in one second; user 4: one visit of 10 s.
    assert got == {1: (5, 0.0, 0, 1.2), 2: (1, 0.0, 0, 1.0), 3: (2, 0.0, 0, 1.0), 4: (1, 10.0, 10, 3.0)}


def test_session_gap_boundary(spark):
    # Made-up clicks for the test: pauses of exactly the gap stay in one visit, longer ones split.
    rows = [(7, "1-2-3", t, "0", RECV) for t in
            ["2018-03-05 10:00:00", "2018-03-05 10:30:00", "2018-03-05 11:00:01", "2018-03-05 11:00:01"]]
    clicks = cleaning.period_clicks(spark.createDataFrame(rows, CLICK_LOG_SCHEMA), MARCH, paths=False)
    r = behavior.session_stats(clicks).first()
    assert (r["sessions"], r["session_seconds_mean"], r["session_seconds_max"], r["clicks_per_session"]) == \
        (2, 900.0, 1800, 2.0)


def test_module_transitions_golden(golden):
    got = {(r["usrid"], r["from_l1"], r["to_l1"]): r["transitions"]
           for r in behavior.module_transitions(golden).collect()}
    # User 1 in time order (ties by path): 10, 10, 10, 38, 38, 520; user 3: 38 then 38; user 4: 10, 10, 38.
    assert got == {(1, "10", "10"): 2, (1, "10", "38"): 1, (1, "38", "38"): 1, (1, "38", "520"): 1,
                   (3, "38", "38"): 1, (4, "10", "10"): 1, (4, "10", "38"): 1}


def test_module_transitions_of_a_heavy_user_across_partitions(spark):
    import random
    from collections import Counter

    rnd = random.Random(3)
    # Made-up clicks for the test: one heavy user and a few light ones, many in the same second.
    rows = []
    for i in range(4000):
        u = 9 if i % 5 else rnd.randint(10, 13)
        t = dt.datetime(2018, 3, 1) + dt.timedelta(seconds=rnd.randint(0, 600))
        rows.append((u, f"{rnd.choice('abc')}-x-y", t.strftime("%Y-%m-%d %H:%M:%S"), "0", RECV))
    raw = spark.createDataFrame(rows, CLICK_LOG_SCHEMA).repartition(16)
    got = {(r["usrid"], r["from_l1"], r["to_l1"]): r["transitions"]
           for r in behavior.module_transitions(cleaning.period_clicks(raw, MARCH)).collect()}
    expect = Counter()
    ordered = sorted((u, t, p) for u, p, t, _, _ in rows)
    for (u0, _, p0), (u1, _, p1) in zip(ordered, ordered[1:]):
        if u0 == u1:
            expect[(u0, p0[0], p1[0])] += 1
    assert got == dict(expect)


def test_touch_type_shares_golden(golden):
    got = {(r["usrid"], r["tch_typ"]): (r["clicks"], r["click_share"])
           for r in behavior.touch_type_shares(golden).collect()}
    assert got == {(1, "0"): (5, pytest.approx(5 / 6)), (1, "2"): (1, pytest.approx(1 / 6)), (2, "0"): (1, 1.0),
                   (3, "0"): (2, 1.0), (4, "0"): (3, 1.0)}
