"""Search all pairs of measures for combinations that go with the label."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPERATIONS = ["sum", "difference", "product", "ratio"]


def combine(left: str, right: str, operation: str) -> Column:
    """The combination of two columns; NULL where a part is, or where it divides by zero."""
    x, y = F.col(left), F.col(right)
    return {"sum": x + y, "difference": x - y, "product": x * y, "ratio": F.try_divide(x, y)}[operation]


def _moments(columns: list[str]):
    """Arrow function: for each combination the count, means, ranges and centred products of a task's rows.

    Sums are taken around the means so far and moved as these change, so nothing cancels out.
    """
    left, right = np.triu_indices(len(columns), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(left) * len(OPERATIONS)
        n, mean_x, mean_y, xx, yy, xy = np.zeros((6, size))
        low_x, high_x, low_y, high_y = (np.full(size, s * np.inf) for s in (1, -1, 1, -1))
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                part = batch.slice(begin, 1000)
                values = np.column_stack([part[c].to_numpy(zero_copy_only=False).astype(float) for c in columns])
                a, b, y = values[:, left], values[:, right], part["label"].to_numpy().astype(float)[:, None]
                with np.errstate(all="ignore"):
                    x = np.concatenate([a + b, a - b, a * b, a / b], axis=1)
                    counts = np.isfinite(x)
                    k = counts.sum(axis=0)
                    mx, my = (np.where(counts, v, 0).sum(axis=0) / np.maximum(k, 1) for v in (x, y))
                    dx, dy = np.where(counts, x - mx, 0), np.where(counts, y - my, 0)
                    share = n * k / np.maximum(n + k, 1)
                    xx += (dx * dx).sum(axis=0) + share * (mx - mean_x) ** 2
                    yy += (dy * dy).sum(axis=0) + share * (my - mean_y) ** 2
                    xy += (dx * dy).sum(axis=0) + share * (mx - mean_x) * (my - mean_y)
                mean_x += (mx - mean_x) * k / np.maximum(n + k, 1)
                mean_y += (my - mean_y) * k / np.maximum(n + k, 1)
                n += k
                low_x, high_x = np.minimum(low_x, np.where(counts, x, np.inf).min(axis=0)), np.maximum(high_x, np.where(counts, x, -np.inf).max(axis=0))
                low_y, high_y = np.minimum(low_y, np.where(counts, y, np.inf).min(axis=0)), np.maximum(high_y, np.where(counts, y, -np.inf).max(axis=0))
        cells = [np.arange(size), n.astype(np.int64), mean_x, mean_y, xx, yy, xy, low_x, high_x, low_y, high_y]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in cells], names=_MOMENTS.replace(" long", "").replace(" double", "").split(", "))
    return run


_MOMENTS = "cell long, n long, mx double, my double, xx double, yy double, xy double, lx double, hx double, ly double, hy double"


def rank_crosses(users: DataFrame, columns: list[str], label: str = "flag") -> DataFrame:
    """``left_name, right_name, operation, users, corr, rank`` for every pair of ``columns`` and operation.

    One pass over ``users`` adds up what all correlations need. Users whose result is NULL or not finite are left out
    of a combination. ``corr`` is NULL with fewer than two users or if a side is constant; such combinations rank last.
    """
    tasks = users.select(F.col(label).alias("label"), *columns).mapInArrow(_moments(columns), _MOMENTS).where("n > 0").checkpoint()
    n = F.sum("n")
    means = tasks.groupBy("cell").agg(n.alias("users"), (F.sum(F.col("n") * F.col("mx")) / n).alias("_x"), (F.sum(F.col("n") * F.col("my")) / n).alias("_y"))
    dx, dy = F.col("mx") - F.col("_x"), F.col("my") - F.col("_y")
    # A row for each task and combination.
    merged = tasks.join(means, "cell").groupBy("cell", "users").agg(
        F.sum(F.col("xx") + F.col("n") * dx * dx).alias("xx"), F.sum(F.col("yy") + F.col("n") * dy * dy).alias("yy"),
        F.sum(F.col("xy") + F.col("n") * dx * dy).alias("xy"), ((F.min("lx") < F.max("hx")) & (F.min("ly") < F.max("hy"))).alias("varies"))
    corr = F.when(F.col("varies"), F.try_divide(F.col("xy"), F.sqrt("xx") * F.sqrt("yy")))
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    names = users.sparkSession.createDataFrame([(i, *pair, operation) for i, (operation, pair) in enumerate((o, p) for o in OPERATIONS for p in pairs)],
                                               "cell long, left_name string, right_name string, operation string")
    order = Window.orderBy(F.abs("corr").desc_nulls_last(), "cell")  # a row for each combination
    return (names.join(merged.select("cell", "users", corr.alias("corr")), "cell", "left")
            .select("left_name", "right_name", "operation", F.coalesce("users", F.lit(0)).alias("users"), "corr", F.row_number().over(order).alias("rank")))
