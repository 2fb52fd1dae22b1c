"""Small table operators: projections, fills, transforms, filters, keep-last, sort/limit, unions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None,
                    rename: dict[str, str] | None = None, prefix: str | None = None,
                    key: str | None = None) -> DataFrame:
    """Select, drop, rename and prefix columns (the key keeps its name)."""
    out = df.select(*keep) if keep else df
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(rename)
    if prefix:
        out = out.select(*[F.col(c).alias(c if c == key else f"{prefix}{c}") for c in out.columns])
    return out


def fill_missing(df: DataFrame, cols: list[str], value: float | None = None) -> DataFrame:
    """Fill NULLs in ``cols`` with a constant, or with each column's mean when ``value`` is None.

    The means are one aggregate row, brought to the driver as literals.
    """
    if value is not None:
        return df.fillna(value, subset=cols)
    means = df.agg(*[F.avg(c).alias(c) for c in cols]).first().asDict()
    return df.select(*[F.coalesce(F.col(c), F.lit(means[c])).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def log_transform(df: DataFrame, cols: list[str]) -> DataFrame:
    """Natural log of each column; values <= 0 give NULL."""
    return df.select(*[F.when(F.col(c) > 0, F.log(F.col(c).cast("double"))).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def filter_by_label(df: DataFrame, value: int, label: str = "flag") -> DataFrame:
    """Rows whose label equals ``value``; unlabelled rows match no value."""
    return df.where(F.col(label) == value)


def keep_last(df: DataFrame, keys: list[str], order_by: list[str | Column]) -> DataFrame:
    """The last row per key in the given order (ties: the largest full row).

    A struct maximum in one partial aggregation, so a key with many rows is
    never gathered into a single task.
    """
    others = [c for c in df.columns if c not in keys]
    order = [F.col(o) if isinstance(o, str) else o for o in order_by]
    pick = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in others]))
    return df.groupBy(*keys).agg(pick.alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])


def sort_limit(df: DataFrame, by: list[str | Column], n: int | None = None) -> DataFrame:
    """Sort on one or more keys (Columns carry their direction), optionally keeping the first ``n`` rows.

    With ``n`` Spark plans a bounded top-k (``TakeOrderedAndProject``).
    """
    out = df.orderBy(*by)
    return out.limit(n) if n is not None else out


def union_rows(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def attach_labels(features: DataFrame, labels: DataFrame, key: str = "usrid") -> DataFrame:
    """Add the label column; rows without a label keep a NULL label."""
    return features.join(labels, key, "left")
