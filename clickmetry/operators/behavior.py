"""Per-user behaviour features from the click log.

Input of every operator here is the frame of ``cleaning.period_clicks``: valid
clicks inside the observation period with ``usrid``, ``ts``, ``sec``, ``day``,
``l1``, ``l2`` and ``l3``. Repeated rows count as separate clicks.

Skew. One user may own a large share of all clicks. Nothing here windows over a
user's raw clicks: clicks are first aggregated (with map-side partial
aggregation) to one row per user and second or per user and day, which bounds
what a single task holds for one user by the number of seconds (or days) in the
period, whatever the data size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmetry.functions import columns as C
from clickmetry.operators.ordering import with_positions
from clickmetry.runtime import Period

BEHAVIOR_COLUMNS = [
    "usrid", "event_count", "l1_distinct", "l2_distinct", "active_day_mean", "active_day_std",
    "recency_days", "daily_min", "daily_mean", "daily_max", "daily_median", "daily_std",
    "weekend_share", "wednesday_share", "recent_share", "active_interval", "day_gap_mean",
    "day_gap_std", "day_gap_min", "day_gap_max", "sec_gap_mean", "sec_gap_std", "sec_gap_min",
    "sec_gap_max",
]


def _whole(aggregate: Column) -> Column:
    """An aggregate of all rows of a group."""
    return aggregate


def deviation(value: str | Column, over: Callable[[Column], Column] = _whole) -> Column:
    """Aggregate: sample standard deviation of whole numbers, NULL with fewer than two.

    It comes from exact sums, so it does not depend on the order in which rows arrive, and nothing cancels out.
    """
    x = C.col_of(value)
    return deviation_of_sums(over(F.count(x)), over(F.sum(x)), over(F.sum(x * x)))


def deviation_of_sums(count: Column, total: Column, squares: Column) -> Column:
    """The sample standard deviation of ``count`` whole numbers with these sums."""
    n, s, q = (c.cast("decimal(19,0)") for c in (count, total, squares))
    return F.when(count > 1, F.sqrt((n * q - s * s).cast("double") / (n * (n - 1)).cast("double")))


# ---------------------------------------------------------------- grain tables

def daily_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per user and active day; idle days have no row."""
    return clicks.groupBy("usrid", "day").agg(F.count(F.lit(1)).alias("clicks"))


def click_seconds(clicks: DataFrame) -> DataFrame:
    """One row per user and whole second with its day and its clicks ``k``."""
    return clicks.groupBy("usrid", "day", "sec").agg(F.count(F.lit(1)).alias("k"))


CLICKS_PER_TASK = 250_000


def by_user_day(clicks: DataFrame, rows: int) -> DataFrame:
    """The columns that the behaviour features need, with the clicks of a user's day in one task.

    ``rows`` is about how many clicks there are. More of them make more tasks, not larger ones, so a task's memory
    does not grow with the log.
    """
    tasks = max(clicks.sparkSession.sparkContext.defaultParallelism, rows // CLICKS_PER_TASK + 1)
    return clicks.select("usrid", "day", "sec", "l1", "l2").repartition(tasks, "usrid", "day")


# ---------------------------------------------------------------- day level

def day_level_stats(daily: DataFrame, period: Period) -> DataFrame:
    """Statistics over a user's active days from ``(usrid, day, clicks)``.

    Gives the daily click statistics, the position, spread and recency of the
    active days, their floored mean spacing and the gaps between consecutive
    active days. ``daily`` holds at most one row per user and day, so the
    window below holds at most ``period.days`` rows per user.
    """
    ordered = Window.partitionBy("usrid").orderBy("day")
    rows = daily.withColumn("gap", F.lead("day").over(ordered) - F.col("day"))
    n = F.count(F.lit(1))
    hi, lo = F.max("day"), F.min("day")
    return rows.groupBy("usrid").agg(
        n.alias("active_days"),
        F.min("clicks").alias("daily_min"),
        F.avg("clicks").alias("daily_mean"),
        F.max("clicks").alias("daily_max"),
        F.median("clicks").alias("daily_median"),
        F.coalesce(deviation("clicks"), F.lit(0.0)).alias("daily_std"),
        F.avg("day").alias("active_day_mean"),
        deviation("day").alias("active_day_std"),
        (F.lit(period.anchor_day) - hi).cast("int").alias("recency_days"),
        F.when(n == 1, hi).otherwise(F.floor(F.try_divide(hi - lo, n - 1))).cast("int").alias("active_interval"),
        F.avg("gap").alias("day_gap_mean"),
        deviation("gap").alias("day_gap_std"),
        F.min("gap").cast("int").alias("day_gap_min"),
        F.max("gap").cast("int").alias("day_gap_max"),
    )


# ---------------------------------------------------------------- click gaps

def active_days(groups: DataFrame, *more: Column) -> DataFrame:
    """One row per user and active day: its clicks, first and last second, and the gaps between its clicks.

    ``groups`` has ``usrid``, ``day``, ``sec`` and a click count ``k``; clicks of one row
    or one second are 0 apart. ``more`` are further aggregates of the day. The
    windows hold one day of a user, so a very active user is spread over as
    many tasks as the period has days.
    """
    ordered = Window.partitionBy("usrid", "day").orderBy("sec")
    rows = groups.withColumn("_d", F.lead("sec").over(ordered) - F.col("sec"))
    return rows.groupBy("usrid", "day").agg(
        F.sum("k").alias("clicks"), F.min("sec").alias("first"), F.max("sec").alias("last"),
        F.when(F.max("k") > 1, F.lit(0).cast("long")).otherwise(F.min("_d")).alias("gap_min"),
        F.max("_d").alias("gap_max"), F.coalesce(F.sum(F.col("_d") * F.col("_d")), F.lit(0)).alias("gap_squares"),
        *more)


def _with_pauses(days: DataFrame) -> DataFrame:
    """Add to ``active_days`` rows the pause since the active day before, in seconds."""
    ordered = Window.partitionBy("usrid").orderBy("day")  # a row per day of the period
    return days.withColumn("_pause", F.col("first") - F.lag("last").over(ordered))


def _gap_columns(over: Callable[[Column], Column] = _whole) -> list[Column]:
    """Aggregates of ``_with_pauses`` rows by user: mean, sample deviation, minimum and maximum click gap."""
    n, total = over(F.sum("clicks")), over(F.max("last")) - over(F.min("first"))
    squares = over(F.sum(F.col("gap_squares") + F.coalesce(F.col("_pause") * F.col("_pause"), F.lit(0))))
    return [
        F.try_divide(total, n - 1).alias("sec_gap_mean"),
        deviation_of_sums(n - 1, total, squares).alias("sec_gap_std"),
        F.least(over(F.min("gap_min")), over(F.min("_pause"))).alias("sec_gap_min"),
        F.when(n >= 2, F.coalesce(F.greatest(over(F.max("gap_max")), over(F.max("_pause"))), F.lit(0).cast("long")))
        .alias("sec_gap_max"),
    ]


def click_groups(clicks: DataFrame) -> DataFrame:
    """One row per user, second and (level-1, level-2) code pair with its click count ``k``.

    A plain hash aggregation (map-side partial aggregation collapses repeated
    rows); a user's rows are bounded by the seconds of the period times the
    code pairs clicked within one second.
    """
    return clicks.groupBy("usrid", "day", "sec", "l1", "l2").agg(F.count(F.lit(1)).alias("k"))


def user_days(clicks: DataFrame) -> DataFrame:
    """One row per user and active day with all that the behaviour features need of it.

    It carries the sets of the day's module codes, which are as many as the site has modules.
    """
    return active_days(click_groups(clicks),
                       F.sum(F.when(F.col("l1").isNotNull(), F.col("k")).otherwise(0)).alias("events"),
                       F.collect_set("l1").alias("l1s"), F.collect_set("l2").alias("l2s"))


def behavior_features(clicks: DataFrame, period: Period) -> DataFrame:
    """The behaviour feature table: one row per user with at least one click.

    Plan: one scan and no join. Clicks are aggregated to (user, second, codes),
    then each user's day is reduced to one row in a task of its own, and only
    these rows, at most one per day of the period, meet by user.
    """
    return features_of_days(user_days(clicks), period)


def _with_day_columns(days: DataFrame) -> DataFrame:
    date = C.seconds_to_date("first")
    return (_with_pauses(days)
            .withColumn("_day_gap", F.col("day") - F.lag("day").over(Window.partitionBy("usrid").orderBy("day")))
            .withColumn("_weekend", (F.weekday(date) >= 5).cast("int"))
            .withColumn("_wednesday", (F.weekday(date) == 2).cast("int")))


def _day_features(over: Callable[[Column], Column] = _whole) -> list[Column]:
    """The behaviour features that do not depend on the prediction day, as aggregates of ``_with_day_columns`` rows."""
    n, n_days = over(F.sum("clicks")), over(F.count(F.lit(1)))
    hi, lo = over(F.max("day")), over(F.min("day"))

    def distinct(sets: str) -> Column:
        return F.size(F.array_distinct(F.flatten(over(F.collect_list(sets))))).cast("long")

    return [
        over(F.sum("events")).alias("event_count"),
        distinct("l1s").alias("l1_distinct"),
        distinct("l2s").alias("l2_distinct"),
        over(F.avg("day")).alias("active_day_mean"),
        deviation("day", over).alias("active_day_std"),
        over(F.min("clicks")).alias("daily_min"),
        over(F.avg("clicks")).alias("daily_mean"),
        over(F.max("clicks")).alias("daily_max"),
        over(F.percentile("clicks", F.lit(0.5))).alias("daily_median"),
        F.coalesce(deviation("clicks", over), F.lit(0.0)).alias("daily_std"),
        (over(F.sum(F.col("clicks") * F.col("_weekend"))) / n).alias("weekend_share"),
        (over(F.sum(F.col("clicks") * F.col("_wednesday"))) / n).alias("wednesday_share"),
        F.when(n_days == 1, hi).otherwise(F.floor(F.try_divide(hi - lo, n_days - 1))).cast("int")
        .alias("active_interval"),
        over(F.avg("_day_gap")).alias("day_gap_mean"),
        deviation("_day_gap", over).alias("day_gap_std"),
        over(F.min("_day_gap")).cast("int").alias("day_gap_min"),
        over(F.max("_day_gap")).cast("int").alias("day_gap_max"),
        *_gap_columns(over),
    ]


def features_of_days(days: DataFrame, period: Period) -> DataFrame:
    """The behaviour features of users from all their ``user_days`` rows."""
    recent = F.when(F.col("day") > period.days - 2, F.col("clicks")).otherwise(0)
    return _with_day_columns(days).groupBy("usrid").agg(
        *_day_features(),
        (F.lit(period.anchor_day) - F.max("day")).cast("int").alias("recency_days"),
        (F.sum(recent) / F.sum("clicks")).alias("recent_share"),
    ).select(*BEHAVIOR_COLUMNS)


def daily_snapshots(clicks: DataFrame, period: Period) -> DataFrame:
    """The behaviour features as they stood at the end of each day, from a user's first active day to the period's last.

    Running totals over a user's active days give one state for each of them, which an idle day takes over from the
    active day before it; only ``recency_days`` and ``recent_share`` move on. So clicks are read and shuffled once
    however many days there are, and no row can see a later click.
    """
    ordered = Window.partitionBy("usrid").orderBy("day")  # a row per day of the period
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = _with_day_columns(user_days(clicks)).select(
        "usrid", "day", "clicks", *_day_features(lambda aggregate: aggregate.over(so_far)),
        F.sum("clicks").over(so_far).alias("_total"),
        F.when(F.col("_day_gap") == 1, F.lag("clicks").over(ordered)).otherwise(0).alias("_day_before"),
        F.coalesce(F.lead("day").over(ordered) - 1, F.lit(period.days)).alias("_until"))
    idle = F.col("as_of_day") - F.col("day")
    recent = F.when(idle == 0, F.col("clicks") + F.col("_day_before")).when(idle == 1, F.col("clicks")).otherwise(0)
    return (states.select("*", F.explode(F.sequence("day", "_until")).alias("as_of_day"))
            .withColumn("recency_days", (idle + 1).cast("int"))
            .withColumn("recent_share", recent / F.col("_total"))
            .select("usrid", "as_of_day", *BEHAVIOR_COLUMNS[1:]))


# ---------------------------------------------------------------- feature blocks

def daily_click_stats(clicks: DataFrame, period: Period) -> DataFrame:
    return day_level_stats(daily_counts(clicks), period).select(
        "usrid", "daily_min", "daily_mean", "daily_max", "daily_median", "daily_std")


def active_day_stats(clicks: DataFrame, period: Period) -> DataFrame:
    return day_level_stats(daily_counts(clicks), period).select(
        "usrid", "active_day_mean", "active_day_std", "recency_days", "active_interval")


def day_gap_stats(clicks: DataFrame, period: Period) -> DataFrame:
    return day_level_stats(daily_counts(clicks), period).select(
        "usrid", "day_gap_mean", "day_gap_std", "day_gap_min", "day_gap_max")


def interval_overdue(clicks: DataFrame, period: Period) -> DataFrame:
    """Days since the last active day minus the usual spacing of active days."""
    s = day_level_stats(daily_counts(clicks), period)
    return s.select("usrid", (F.col("recency_days") - F.col("active_interval")).cast("int").alias("overdue_days"))


def click_gap_stats(clicks: DataFrame, period: Period) -> DataFrame:
    """Seconds between a user's consecutive clicks: mean, sample deviation, minimum and maximum."""
    return _with_pauses(active_days(click_seconds(clicks))).groupBy("usrid").agg(*_gap_columns())


def calendar_shares(clicks: DataFrame, period: Period) -> DataFrame:
    """Share of a user's clicks on weekends, on Wednesdays and in the last two days."""
    return clicks.groupBy("usrid").agg(
        F.avg(C.weekend_flag("ts")).alias("weekend_share"),
        F.avg(C.weekday_flag("ts", 2)).alias("wednesday_share"),
        F.avg(C.recent_flag("ts", period, 2)).alias("recent_share"),
    )


def module_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per user and level-1 module, in long form (absent pairs mean zero)."""
    return (clicks.where(F.col("l1").isNotNull())
            .groupBy("usrid", "l1").agg(F.count(F.lit(1)).alias("clicks")))


def module_count_columns(counts: DataFrame, vocab: list[str], prefix: str = "l1_") -> DataFrame:
    """Pivot long module counts into one zero-filled column per vocabulary entry.

    ``vocab`` is fitted once (for example on the training users) and reused, so
    train and test tables get the same columns. Use the long form for large
    vocabularies.
    """
    aggs = [F.coalesce(F.sum(F.when(F.col("l1") == v, F.col("clicks"))), F.lit(0).cast("long"))
            .alias(f"{prefix}{v}") for v in vocab]
    return counts.groupBy("usrid").agg(*aggs)


def distinct_modules(clicks: DataFrame) -> DataFrame:
    """Module clicks and distinct level-1 / level-2 codes per user."""
    return clicks.groupBy("usrid").agg(
        F.count("l1").alias("event_count"),
        F.count_distinct("l1").alias("l1_distinct"),
        F.count_distinct("l2").alias("l2_distinct"),
    )


def clicks_with_user_total(clicks: DataFrame) -> DataFrame:
    """Every click with its user's total click count.

    The totals are joined back by user and day rather than by user or from a window, so the clicks of a very active
    user are spread over as many tasks as the period has days. Dealing the totals out by both keys is what makes the
    join do so: they come by user, which would also do for a join by user and day.
    """
    daily = daily_counts(clicks)  # at most a row per day of the period for each user
    totals = daily.select("usrid", "day", F.sum("clicks").over(Window.partitionBy("usrid")).alias("user_clicks")).repartition("usrid", "day")
    return (clicks.select("usrid", "day", "evt_lbl", F.col("ts").alias("occ_tim"), "tch_typ")
            .join(totals, ["usrid", "day"]).drop("day"))


def hour_bucket_shares(clicks: DataFrame) -> DataFrame:
    """Share of a user's clicks in each of the six four-hour parts of the day."""
    h = F.hour("ts")
    aggs = [F.avg(((h >= lo) & (h <= hi)).cast("int")).alias(f"click_hours_{label}")
            for label, lo, hi in sorted(C.HOUR_BUCKETS)]
    return clicks.groupBy("usrid").agg(*aggs)


def distinct_module_daily_stats(clicks: DataFrame) -> DataFrame:
    """Mean and maximum of distinct level-1 and level-2 modules per active day."""
    per_day = clicks.groupBy("usrid", "day").agg(
        F.count_distinct("l1").alias("l1n"), F.count_distinct("l2").alias("l2n"))
    return per_day.groupBy("usrid").agg(
        F.avg("l1n").alias("l1_day_mean"), F.max("l1n").alias("l1_day_max"),
        F.avg("l2n").alias("l2_day_mean"), F.max("l2n").alias("l2_day_max"),
    )


def module_shares(clicks: DataFrame) -> DataFrame:
    """Each level-1 module's share of the user's module clicks, in long form."""
    counts = module_counts(clicks)
    total = F.sum("clicks").over(Window.partitionBy("usrid"))
    return counts.select("usrid", "l1", (F.col("clicks") / total).alias("share"))


def path_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per user and full three-level module path, in long form."""
    return (clicks.where(F.col("l1").isNotNull() & F.col("l2").isNotNull() & F.col("l3").isNotNull())
            .groupBy("usrid", "l1", "l2", "l3").agg(F.count(F.lit(1)).alias("clicks")))


def hourly_count_stats(clicks: DataFrame) -> DataFrame:
    """Statistics of clicks per active clock hour (calendar date and hour)."""
    per_hour = clicks.groupBy("usrid", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"))
    return per_hour.groupBy("usrid").agg(
        F.count(F.lit(1)).alias("active_hours"), F.min("n").alias("hour_min"),
        F.avg("n").alias("hour_mean"), F.max("n").alias("hour_max"), F.sum("n").alias("clicks"),
    )


def module_daily_stats(clicks: DataFrame) -> DataFrame:
    """Per user and level-1 module: statistics of that module's clicks per day."""
    per_day = (clicks.where(F.col("l1").isNotNull())
               .groupBy("usrid", "l1", "day").agg(F.count(F.lit(1)).alias("n")))
    return per_day.groupBy("usrid", "l1").agg(
        F.count(F.lit(1)).alias("days"), F.min("n").alias("day_min"), F.avg("n").alias("day_mean"),
        F.max("n").alias("day_max"), F.stddev_samp("n").alias("day_std"),
    )


# Default activity tier edges in active days: fewer than 8 days is "occasional",
# 8 to 15 "regular", 16 or more (over half of a month) "frequent".
TIER_EDGES = (8, 16)
TIER_NAMES = ("occasional", "regular", "frequent")


def activity_tiers(clicks: DataFrame, edges: tuple[int, int] = TIER_EDGES) -> DataFrame:
    """Three user types by the number of distinct active days in the period."""
    days = clicks.groupBy("usrid").agg(F.count_distinct("day").alias("active_days"))
    lo, hi = edges
    tier = F.when(F.col("active_days") < lo, 1).when(F.col("active_days") < hi, 2).otherwise(3)
    name = F.element_at(F.array(*[F.lit(n) for n in TIER_NAMES]), tier)
    return days.select("usrid", "active_days", tier.cast("int").alias("tier"), name.alias("tier_name"))


def longest_streak(clicks: DataFrame) -> DataFrame:
    """Longest run of consecutive active days and its share of all active days.

    Gaps and islands: within a user's sorted distinct days, ``day - row_number``
    is constant along a run of consecutive days.
    """
    days = clicks.select("usrid", "day").distinct()
    island = F.col("day") - F.row_number().over(Window.partitionBy("usrid").orderBy("day"))
    runs = days.withColumn("island", island).groupBy("usrid", "island").agg(F.count(F.lit(1)).alias("len"))
    out = runs.groupBy("usrid").agg(F.max("len").alias("longest"), F.sum("len").alias("n"))
    return out.select("usrid", F.col("longest").cast("int").alias("longest_streak"),
                      (F.col("longest") / F.col("n")).alias("streak_ratio"))


def _top_k(counts: DataFrame, code: str, k: int, prefix: str) -> DataFrame:
    """Per user, the ``k`` codes with the most clicks ``n`` as ``<prefix>1`` .. ``<prefix>k``.

    ``counts`` is already aggregated per (user, code), so a window partition
    holds one row per code the user clicked, never the user's raw clicks.
    NULL codes are ranked last and never reported.
    """
    rank = F.row_number().over(Window.partitionBy("usrid").orderBy(
        F.col(code).isNull(), F.col("n").desc(), F.col(code)))
    ranked = counts.withColumn("r", rank).where(F.col("r") <= k)
    return ranked.groupBy("usrid").agg(*[
        F.max(F.when((F.col("r") == i) & F.col(code).isNotNull(), F.col(code))).alias(f"{prefix}{i}")
        for i in range(1, k + 1)])


def top_modules(clicks: DataFrame, k: int = 2) -> DataFrame:
    """The user's ``k`` most-clicked level-1 modules as ``top1_l1`` .. ``topk_l1``.

    Ties go to the smaller code in binary order; unclicked modules are never
    chosen, so users with fewer codes get NULLs. Users whose clicks carry no
    level-1 code still get a row.
    """
    counts = clicks.groupBy("usrid", "l1").agg(F.count(F.lit(1)).alias("n"))
    return _top_k(counts, "l1", k, "top").select(
        "usrid", *[F.col(f"top{i}").alias(f"top{i}_l1") for i in range(1, k + 1)])


def top_paths(clicks: DataFrame, k: int = 3) -> DataFrame:
    """The user's ``k`` most-clicked full module paths as ``top1_path`` .. ``topk_path``.

    A path is the three trimmed levels joined by ``-``; clicks missing a level
    have no path. Ties go to the smaller path text in binary order; users with
    fewer paths get NULLs, and users without any full path still get a row.
    """
    full = F.col("l1").isNotNull() & F.col("l2").isNotNull() & F.col("l3").isNotNull()
    path = F.when(full, F.concat_ws("-", "l1", "l2", "l3"))
    counts = clicks.groupBy("usrid", path.alias("path")).agg(F.count(F.lit(1)).alias("n"))
    return _top_k(counts, "path", k, "top").select(
        "usrid", *[F.col(f"top{i}").alias(f"top{i}_path") for i in range(1, k + 1)])


# A pause longer than this starts a new visit.
SESSION_GAP_SECONDS = 30 * 60


def session_stats(clicks: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per user, visits: runs of clicks with no pause longer than ``gap_seconds``.

    Clicks are counted per (user, second) first, so a window partition holds
    at most one row per second of the period for any user, however active. A
    pause longer than the gap starts a session; a running count of starts
    numbers the sessions, and the later aggregations reuse the user
    partitioning (no further shuffle). Returns ``sessions``, the mean and
    longest session length in seconds (first to last click, 0 for a session
    within one second) and the mean clicks per session.
    """
    per_sec = clicks.groupBy("usrid", "sec").agg(F.count(F.lit(1)).alias("k"))
    ordered = Window.partitionBy("usrid").orderBy("sec")
    pause = F.col("sec") - F.lag("sec").over(ordered)
    starts = per_sec.withColumn("_new", F.coalesce(pause > gap_seconds, F.lit(True)).cast("int"))
    numbered = starts.withColumn("_s", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding,
                                                                              Window.currentRow)))
    visits = numbered.groupBy("usrid", "_s").agg((F.max("sec") - F.min("sec")).alias("_len"),
                                                 F.sum("k").alias("_clicks"))
    return visits.groupBy("usrid").agg(
        F.count(F.lit(1)).cast("int").alias("sessions"),
        F.avg("_len").alias("session_seconds_mean"),
        F.max("_len").alias("session_seconds_max"),
        F.avg("_clicks").alias("clicks_per_session"),
    )


def module_transitions(clicks: DataFrame) -> DataFrame:
    """Per user, how often a click on one level-1 module was followed by a click
    on another (or the same): ``usrid, from_l1, to_l1, transitions``.

    Clicks without a level-1 module are left out. Clicks are ordered by time,
    then by trimmed path text; clicks tied on both have the same module, so
    the counts do not depend on how such ties fall. The sequence needs raw
    clicks, so instead of a window per user (one task for a very active user)
    every click gets its global position from a range-partitioned sort, which
    splits a heavy user over many tasks, and is joined to the click one
    position earlier: an even, unique-key join. Counting then pre-aggregates.
    """
    c = clicks.where(F.col("l1").isNotNull()).select("usrid", "sec", C.strip_ws("evt_lbl").alias("_path"), "l1")
    pos = with_positions(c, [F.col("usrid"), F.col("sec"), F.col("_path")], "_pos").select("usrid", "l1", "_pos")
    prev = pos.select(F.col("usrid").alias("_pu"), F.col("l1").alias("from_l1"), (F.col("_pos") + 1).alias("_pos"))
    pairs = pos.join(prev, "_pos").where(F.col("_pu") == F.col("usrid"))
    return pairs.groupBy("usrid", "from_l1", F.col("l1").alias("to_l1")).agg(
        F.count(F.lit(1)).alias("transitions"))


def touch_type_shares(clicks: DataFrame) -> DataFrame:
    """Per user and touch type (exact text; NULL is its own type): clicks and
    their share of the user's clicks, in long form.

    The user total is a window over rows already aggregated per (user, touch
    type), so it holds one row per type the user used and adds no shuffle.
    """
    counts = clicks.groupBy("usrid", "tch_typ").agg(F.count(F.lit(1)).alias("clicks"))
    total = F.sum("clicks").over(Window.partitionBy("usrid"))
    return counts.select("usrid", "tch_typ", "clicks", (F.col("clicks") / total).alias("click_share"))


def recency(clicks: DataFrame, period: Period) -> DataFrame:
    return clicks.groupBy("usrid").agg((F.lit(period.anchor_day) - F.max("day")).cast("int").alias("recency_days"))


# Weekly recency bins: 1 below 7 days, 2 for 7-13, 3 for 14-20, 4 for 21 or more.
RECENCY_EDGES = (7, 14, 21)


def recency_bin(c: str | Column, edges: tuple[int, int, int] = RECENCY_EDGES) -> Column:
    x = C.col_of(c)
    return (F.when(x.isNull(), None).when(x < edges[0], 1).when(x < edges[1], 2)
            .when(x < edges[2], 3).otherwise(4)).cast("int")


def discretize(df: DataFrame, col: str, edges: tuple[int, int, int] = RECENCY_EDGES) -> DataFrame:
    """Replace ``col`` by four indicator columns ``d_<col>_1..4`` of its bin; NULL gives zeros."""
    b = recency_bin(col, edges)
    out = df.select("*", *[F.coalesce((b == i).cast("int"), F.lit(0)).alias(f"d_{col}_{i}") for i in range(1, 5)])
    return out.drop(col)


def log_click_counts(clicks: DataFrame) -> DataFrame:
    """Natural log of the module click count; NULL when it is zero."""
    ec = F.count("l1")
    return clicks.groupBy("usrid").agg(F.when(ec > 0, F.log(ec.cast("double"))).alias("log_event_count"))


def weekly_activity(clicks: DataFrame, period: Period) -> DataFrame:
    """Clicks in each 7-day week of the period (days 1-7, 8-14, ...), and the least-squares
    slope of the week's clicks per day over its number.

    The last week may be short, which is why the slope takes means: a user with the same
    clicks every day has slope 0. A rising slope marks users whose activity grows towards the prediction day.
    """
    weeks = -(-period.days // 7)
    week = F.floor((F.col("day") - 1) / 7).cast("int") + 1
    per_user = clicks.groupBy("usrid").agg(*[F.count_if(week == w).alias(f"week{w}_clicks") for w in range(1, weeks + 1)])
    daily = {w: F.col(f"week{w}_clicks") / min(7, period.days - 7 * (w - 1)) for w in range(1, weeks + 1)}
    middle = (weeks + 1) / 2
    spread = sum((w - middle) ** 2 for w in daily)
    return per_user.withColumn("weekly_slope", sum((w - middle) * rate for w, rate in daily.items()) / spread if weeks > 1 else F.lit(0.0))


def daily_retention(clicks: DataFrame, period: Period) -> DataFrame:
    """By first active day, the users who are active again each number of days later, up to the period's end.

    Each user's active days are the bits of one number, so a user's clicks are reduced before the shuffle and the
    table has all its cells, also where nobody returned. The period may have up to 62 days.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("day") - 1)
    users = clicks.groupBy("usrid").agg(F.bit_or(bit).alias("days"))
    first = F.length(F.bin(F.col("days").bitwiseAND(-F.col("days"))))  # the lowest bit
    cohorts = users.select(first.alias("first"), "days").groupBy("first").agg(
        F.count("days").alias("users"),
        F.array(*[F.count_if(F.getbit("days", F.lit(d)) == 1) for d in range(period.days)]).alias("active"))
    later = F.sequence(F.lit(0), F.lit(period.days) - F.col("first"))
    return cohorts.select("first", "users", "active", F.explode(later).alias("days_later")).select(
        F.date_add(F.lit(period.start_text).cast("date"), F.col("first") - 1).alias("cohort_day"), "days_later", "users",
        F.get("active", F.col("first") - 1 + F.col("days_later")).alias("active_users"),
        (F.get("active", F.col("first") - 1 + F.col("days_later")) / F.col("users")).alias("retention"))
