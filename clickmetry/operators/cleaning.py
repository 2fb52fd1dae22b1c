"""Validation and cleaning of the raw inputs.

Every job reads the raw tables through these functions so that one definition of
"a valid click", "one profile row per user" or "one label per user" holds
everywhere. Rows that fail validation are quarantined, never silently fixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmetry.functions import columns as C
from clickmetry.runtime import Period
from clickmetry.sources.tables import PROFILE_COLUMNS

CLEAN_LOG_COLUMNS = ["usrid", "evt_lbl", "s1", "s2", "s3", "day", "is_weekend", "is_wednesday", "occ_tim", "tch_typ"]


def with_click_time(raw: DataFrame, out: str = "ts") -> DataFrame:
    """Add the parsed click time (NULL when unreadable), computed once per row.

    The time is produced by a one-row generator rather than a projection:
    filters on it then stay above the generator. Through a projection,
    Catalyst would inline the parse into every comparison of a pushed-down
    filter and evaluate it several times per row.
    """
    return raw.select("*", F.inline(F.array(F.struct(C.parse_click_time("occ_tim").alias(out)))))


def checked_click_log(raw: DataFrame, period: Period) -> DataFrame:
    """Every raw row with what cleaning finds out about it, so that one pass serves the clean log and its quarantine.

    Adds path levels ``s1..s3``, the day number relative to ``period.start`` (any date is kept, so it may be below 1 or
    above the period length), weekend / Wednesday flags, the click time ``clicked_at``, whether it is ``readable``, and the ``reason`` if not.
    """
    parsed = with_click_time(raw, "clicked_at")
    readable = F.col("clicked_at").isNotNull()
    return parsed.select(
        *raw.columns,
        "clicked_at",
        C.path_level("evt_lbl", 0).alias("s1"),
        C.path_level("evt_lbl", 1).alias("s2"),
        C.path_level("evt_lbl", 2).alias("s3"),
        C.day_index("clicked_at", period).alias("day"),
        C.weekend_flag("clicked_at").alias("is_weekend"),
        C.weekday_flag("clicked_at", 2).alias("is_wednesday"),
        F.when(~readable, F.when(F.coalesce(C.strip_ws("occ_tim"), F.lit("")) == "", F.lit("time_missing"))
               .otherwise(F.lit("time_invalid"))).alias("reason"),
        readable.alias("readable"),
    )


def readable_clicks(checked: DataFrame) -> DataFrame:
    """The clean log: rows of ``checked_click_log`` with a readable time."""
    return checked.where("readable").withColumn("occ_tim", F.col("clicked_at")).select(*CLEAN_LOG_COLUMNS)


def clean_click_log(raw: DataFrame, period: Period) -> tuple[DataFrame, DataFrame]:
    """Split the raw log into the clean log and the quarantine of unreadable rows, which keep their raw columns plus a ``reason``.

    Both outputs together hold every input row.
    """
    checked = checked_click_log(raw, period)
    return readable_clicks(checked), checked.where("NOT readable").select(*raw.columns, "reason")


def period_text_prefilter(period: Period) -> "F.Column":
    """A necessary condition on the raw ``occ_tim`` text for a click in ``period``,
    in a form Parquet can evaluate on row-group statistics.

    Valid times are fixed-width text, so text order is time order: an untrimmed
    value either starts with the time itself, and then lies in the period's
    text range, or starts with white space, and every white-space character
    sorts before '0'. Rows failing this can never be clicks of the period.
    """
    raw = F.col("occ_tim")
    lo, hi = f"{period.start_text} 00:00:00", f"{period.end_text} 00:00:00"
    return raw.isNotNull() & (((raw >= F.lit(lo)) & (raw < F.lit(hi))) | (raw < F.lit("0")))


def period_clicks(raw: DataFrame, period: Period, paths: bool = True) -> DataFrame:
    """Clicks with a valid time inside ``period``, with the derived columns the
    feature operators share: ``ts``, ``sec`` (whole epoch seconds), ``day``
    (1-based day of the period) and, with ``paths``, the ``l1``..``l3`` path levels.

    Repeated rows are kept: each counts as a click. The path is split once per
    row by a one-row generator (as the time is parsed once), so filters on the
    levels do not re-split it; a generator is never pruned, so jobs that do
    not use the path pass ``paths=False`` and never read ``evt_lbl``. The
    other derived columns are lazy projections that Catalyst prunes.
    """
    parsed = with_click_time(raw.where(period_text_prefilter(period)), "ts")
    in_period = parsed.where(
        (F.col("ts") >= F.lit(period.start_text).cast("timestamp_ntz"))
        & (F.col("ts") < F.lit(period.end_text).cast("timestamp_ntz"))
    )
    timed = [
        "usrid",
        "evt_lbl",
        "tch_typ",
        "recv_ts",
        "ts",
        C.epoch_seconds("ts").alias("sec"),
        C.day_index("ts", period).alias("day"),
    ]
    if not paths:
        return in_period.select(*timed)
    split = in_period.select("*", F.inline(F.array(F.struct(C.path_parts("evt_lbl").alias("_parts")))))
    return split.select(*timed, *[C.empty_to_null(F.get(F.col("_parts"), i)).alias(f"l{i + 1}") for i in range(3)])


QUALITY_REASONS = ["time_missing", "time_invalid", "before_period", "after_period",
                   "path_missing", "path_short", "path_long", "ok"]


def click_quality_reason(raw: DataFrame, period: Period) -> DataFrame:
    """Attach to each raw row the first data-quality problem that applies.

    Order: missing time, unreadable time, before the period, after the period,
    missing path, path with fewer than three non-empty levels, path with more
    than three levels; ``ok`` otherwise.
    """
    t = C.strip_ws("occ_tim")
    ts = C.parse_click_time("occ_tim")
    path = C.strip_ws("evt_lbl")
    parts = C.path_parts("evt_lbl")
    first_three_empty = (
        (F.coalesce(F.get(parts, 0), F.lit("")) == "")
        | (F.coalesce(F.get(parts, 1), F.lit("")) == "")
        | (F.coalesce(F.get(parts, 2), F.lit("")) == "")
    )
    reason = (
        F.when(F.coalesce(t, F.lit("")) == "", F.lit("time_missing"))
        .when(ts.isNull(), F.lit("time_invalid"))
        .when(ts < F.lit(period.start_text).cast("timestamp_ntz"), F.lit("before_period"))
        .when(ts >= F.lit(period.end_text).cast("timestamp_ntz"), F.lit("after_period"))
        .when(F.coalesce(path, F.lit("")) == "", F.lit("path_missing"))
        .when((F.size(parts) < 3) | first_three_empty, F.lit("path_short"))
        .when(F.size(parts) > 3, F.lit("path_long"))
        .otherwise(F.lit("ok"))
    )
    return raw.withColumn("reason", reason)


def click_log_quality(raw: DataFrame, period: Period) -> DataFrame:
    """Rows per first data-quality problem: the validation report of log cleaning."""
    return (click_quality_reason(raw, period)
            .groupBy("reason").agg(F.count(F.lit(1)).alias("rows")))


def _all_rows_equal(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """One row per key whose rows are all identical; keys with differing rows are dropped.

    A single aggregation with the struct minimum and maximum: they are equal
    exactly when every row agrees (NULLs compare equal inside structs). Partial
    aggregation keeps a key with many copies cheap.
    """
    row = F.struct(*[F.col(c) for c in cols])
    agg = df.groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return agg.where(F.col("_lo").eqNullSafe(F.col("_hi"))).select(key, "_lo.*")


def _conflicting_keys(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    row = F.struct(*[F.col(c) for c in cols])
    agg = df.groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"),
                              F.count(F.lit(1)).alias("rows"))
    return agg.where(~F.col("_lo").eqNullSafe(F.col("_hi"))).select(key, "rows")


def ingest_profiles(raw: DataFrame) -> DataFrame:
    """Typed profile table with one row per user; users whose rows disagree are dropped."""
    return _all_rows_equal(raw, "usrid", PROFILE_COLUMNS)


def profile_quarantine(raw: DataFrame) -> DataFrame:
    """Users whose profile rows disagree, with their row counts."""
    return _conflicting_keys(raw, "usrid", PROFILE_COLUMNS)


def _label_groups(raw: DataFrame) -> tuple[DataFrame, Column]:
    """Per user: lowest and highest flag, rows and non-NULL flags; and the
    condition (never NULL) that the user has one consistent 0/1 flag."""
    agg = raw.groupBy("usrid").agg(
        F.min("flag").alias("lo"), F.max("flag").alias("hi"),
        F.count(F.lit(1)).alias("rows"), F.count("flag").alias("flags"),
    )
    ok = (F.col("lo") == F.col("hi")) & F.col("lo").isin(0, 1) & (F.col("rows") == F.col("flags"))
    return agg, F.coalesce(ok, F.lit(False))


def ingest_labels(raw: DataFrame) -> DataFrame:
    """One 0/1 flag per user; users with both labels, or a NULL or other flag, are dropped."""
    agg, ok = _label_groups(raw)
    return agg.where(ok).select("usrid", F.col("lo").cast("int").alias("flag"))


def label_quarantine(raw: DataFrame) -> DataFrame:
    """Users ``ingest_labels`` drops, with their row count and the first problem:
    ``flag_missing`` (a NULL flag), ``flag_invalid`` (a value other than 0 or 1)
    or ``both_labels``. Together with the ingested labels it covers every user."""
    agg, ok = _label_groups(raw)
    reason = (F.when(F.col("flags") < F.col("rows"), F.lit("flag_missing"))
              .when(~F.col("lo").isin(0, 1) | ~F.col("hi").isin(0, 1), F.lit("flag_invalid"))
              .otherwise(F.lit("both_labels")))
    return agg.where(~ok).select("usrid", "rows", reason.alias("reason"))


def latest_model_scores(raw: DataFrame) -> DataFrame:
    """The latest delivered score per (user, model).

    Ties on ``scored_at`` go to the largest ``rst``, non-NULL before NULL. The
    struct maximum encodes that order, so one partial aggregation does it.
    """
    pick = F.max(F.struct(F.col("scored_at"), F.col("rst").isNotNull().alias("has"), F.col("rst")))
    return (raw.groupBy("usrid", "model").agg(pick.alias("_p"))
            .select("usrid", "model", F.col("_p.rst").alias("rst"), F.col("_p.scored_at").alias("scored_at")))


def current_scores(raw: DataFrame) -> DataFrame:
    """Latest score per (user, model) with NULL scores dropped."""
    return latest_model_scores(raw).where(F.col("rst").isNotNull())
