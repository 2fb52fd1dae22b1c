"""Behaviour features against a brute-force per-user computation on random
made-up logs, and invariants that must hold whatever the input order."""

import datetime as dt
import math
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickmetry.operators import behavior, cleaning
from clickmetry.runtime import Period
from clickmetry.sources.tables import CLICK_LOG_SCHEMA

MARCH = Period(dt.date(2018, 3, 1), dt.date(2018, 4, 1))
RECV = dt.datetime(2018, 4, 2)
START = dt.datetime(2018, 2, 27)

# Made-up clicks: a user, a module path (some odd) and an offset in seconds
# around March 2018 (some fall outside it); small offsets give same-second ties.
click = st.tuples(
    st.integers(1, 4),
    st.sampled_from(["1-10-100", "1-11-101", "2-10-102", " 3-12-103\t", "4-13", "", None, "5-14-104-9"]),
    st.one_of(st.integers(0, 36 * 86400), st.integers(3 * 86400, 3 * 86400 + 5)),
    st.booleans(),
)


def _text(offset: int, odd: bool) -> str:
    t = (START + dt.timedelta(seconds=offset)).strftime("%Y-%m-%d %H:%M:%S")
    return f"  {t}" if odd else t


def _brute(rows):
    users = {}
    for u, path, offset, odd in rows:
        t = START + dt.timedelta(seconds=offset)
        if not (dt.datetime(2018, 3, 1) <= t < dt.datetime(2018, 4, 1)):
            continue
        parts = path.strip().split("-") if path is not None else []
        l1 = parts[0] if len(parts) > 0 and parts[0] != "" else None
        l2 = parts[1] if len(parts) > 1 and parts[1] != "" else None
        users.setdefault(u, []).append((t, l1, l2))
    out = {}
    for u, cs in users.items():
        days = sorted({t.day for t, _, _ in cs})
        per_day = [sum(1 for t, _, _ in cs if t.day == d) for d in days]
        secs = sorted(int(t.timestamp()) for t, _, _ in cs)
        gaps = [b - a for a, b in zip(secs, secs[1:])]
        dgaps = [b - a for a, b in zip(days, days[1:])]
        n = len(days)
        out[u] = dict(
            event_count=sum(1 for _, l1, _ in cs if l1 is not None),
            l1_distinct=len({l1 for _, l1, _ in cs if l1 is not None}),
            l2_distinct=len({l2 for _, _, l2 in cs if l2 is not None}),
            active_day_mean=statistics.mean(days),
            active_day_std=statistics.stdev(days) if n > 1 else None,
            recency_days=32 - max(days),
            daily_min=min(per_day), daily_max=max(per_day), daily_median=float(statistics.median(per_day)),
            daily_std=statistics.stdev(per_day) if n > 1 else 0.0,
            weekend_share=sum(1 for t, _, _ in cs if t.weekday() >= 5) / len(cs),
            recent_share=sum(1 for t, _, _ in cs if t.day >= 30) / len(cs),
            active_interval=days[0] if n == 1 else (days[-1] - days[0]) // (n - 1),
            day_gap_max=max(dgaps) if dgaps else None,
            sec_gap_mean=statistics.mean(gaps) if gaps else None,
            sec_gap_std=statistics.stdev(gaps) if len(gaps) > 1 else None,
            sec_gap_min=min(gaps) if gaps else None,
            sec_gap_max=max(gaps) if gaps else None,
        )
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(click, min_size=1, max_size=40))
def test_behavior_features_match_brute_force(spark, rows):
    raw = spark.createDataFrame([(u, p, _text(o, odd), "0", RECV) for u, p, o, odd in rows], CLICK_LOG_SCHEMA)
    got = {r["usrid"]: r.asDict() for r in
           behavior.behavior_features(cleaning.period_clicks(raw.repartition(3), MARCH), MARCH).collect()}
    expected = _brute(rows)
    assert set(got) == set(expected)
    for u, cols in expected.items():
        for c, v in cols.items():
            assert _close(got[u][c], v), (u, c, got[u][c], v)


def test_invariants_on_odd_tables(spark, odd):
    from clickmetry.plans import features
    from clickmetry.sources import tables

    clicks = cleaning.period_clicks(tables.read_click_log(spark, odd), MARCH.__class__(
        dt.date(2026, 1, 1), dt.date(2026, 2, 1)))
    feats = features.user_behavior_features(spark, odd)
    counts = features.module_counts(spark, odd).groupBy("usrid").agg(F.sum("clicks").alias("s"))
    joined = feats.join(counts, "usrid", "left")
    assert joined.where(F.coalesce("s", F.lit(0)) != F.col("event_count")).count() == 0
    shares = features.hour_bucket_shares(spark, odd)
    total = sum(F.col(f"click_hours_0{i}") for i in range(1, 7))
    assert shares.where(F.abs(total - 1) > 1e-5).count() == 0
    multi = feats.where(F.col("day_gap_mean").isNotNull())
    assert multi.where(F.floor(F.col("day_gap_mean") + 1e-9) != F.col("active_interval")).count() == 0
    shuffled = behavior.behavior_features(clicks.orderBy(F.rand(1)).repartition(5), MARCH.__class__(
        dt.date(2026, 1, 1), dt.date(2026, 2, 1)))
    assert shuffled.count() == feats.count()
