"""Column expressions for parsing and deriving click attributes.

All builders return JVM-side expressions, so they stay inside whole-stage
codegen and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickmetry.runtime import Period

# Characters removed from both ends of text fields: ASCII white space.
WHITESPACE = " \t\n\r\f\u000b"

# The only accepted way to write a click time: yyyy-MM-dd HH:mm:ss.
CLICK_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Hour of day -> bucket label suffix: 01 is 8-11, 02 is 12-15, 03 is 16-19,
# 04 is 20-23, 05 is 4-7 and 06 is 0-3.
HOUR_BUCKETS = [("01", 8, 11), ("02", 12, 15), ("03", 16, 19), ("04", 20, 23), ("05", 4, 7), ("06", 0, 3)]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Trim ASCII white space (spaces, tabs, line breaks) from both ends."""
    return F.trim(col_of(c), F.lit(WHITESPACE))


def empty_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def parse_click_time(c: str | Column) -> Column:
    """Parse text written exactly as ``yyyy-MM-dd HH:mm:ss`` (after trimming) into
    ``timestamp_ntz``; anything else, including impossible dates, gives NULL.

    The pattern check rejects other layouts ('T' separator, slashes, fractional
    seconds); the zoneless cast then rejects impossible calendar values.
    """
    text = strip_ws(c)
    return F.when(text.rlike(CLICK_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def path_level(c: str | Column, index: int, sep: str = "-") -> Column:
    """Level ``index`` (0-based) of a module path like ``a-b-c``.

    The path is trimmed first; a missing or empty level is NULL and extra levels
    are ignored. Text is kept exactly, without case or Unicode folding.
    """
    parts = F.split(strip_ws(c), sep, -1)
    return empty_to_null(F.get(parts, index))


def path_parts(c: str | Column, sep: str = "-") -> Column:
    return F.split(strip_ws(c), sep, -1)


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a zoneless timestamp.

    Computed from the calendar fields, so the session time zone never matters.
    """
    t = col_of(ts)
    return (F.unix_date(F.to_date(t)).cast("long") * F.lit(86400)
            + F.hour(t).cast("long") * 3600 + F.minute(t).cast("long") * 60
            + F.second(t).cast("long"))


def seconds_to_date(sec: str | Column) -> Column:
    return F.date_from_unix_date(F.floor(col_of(sec) / F.lit(86400)).cast("int"))


def day_index(ts: str | Column, period: Period) -> Column:
    """Day number within the period, 1-based; may fall outside ``1..period.days``."""
    return (F.datediff(F.to_date(col_of(ts)), F.lit(period.start_text).cast("date")) + 1).cast("int")


def weekend_flag(ts: str | Column) -> Column:
    """1 on Saturday or Sunday, else 0."""
    return (F.weekday(col_of(ts)) >= 5).cast("int")


def weekday_flag(ts: str | Column, weekday: int = 2) -> Column:
    """1 on the given weekday (0 = Monday, so 2 = Wednesday), else 0."""
    return (F.weekday(col_of(ts)) == weekday).cast("int")


def day_in_list_flag(day: str | Column, days: list[int]) -> Column:
    """1 when the day number is one of ``days``, else 0."""
    return col_of(day).isin(days).cast("int")


def recent_flag(ts: str | Column, period: Period, days: int = 2) -> Column:
    """1 when the click falls in the last ``days`` days of the period."""
    return (F.datediff(F.lit(period.end_text).cast("date"), F.to_date(col_of(ts))) <= days).cast("int")


def hour_bucket(ts: str | Column, prefix: str = "click") -> Column:
    """Label ``<prefix>_hours_NN`` of the four-hour part of the day (see HOUR_BUCKETS)."""
    h = F.hour(col_of(ts))
    expr = None
    for label, lo, hi in HOUR_BUCKETS:
        cond = (h >= lo) & (h <= hi)
        value = F.lit(f"{prefix}_hours_{label}")
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def key_hash(seed: str | int, key: str | Column) -> Column:
    """Portable seeded key hash: the first 8 hex digits of md5('<seed>:<key>') as an integer.

    The same value is easy to compute in any SQL engine or language, so samples
    and splits can be reproduced outside Spark.
    """
    text = F.concat(F.lit(f"{seed}:"), col_of(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
