"""Turn scores into probabilities that never fall as the score rises (isotonic regression)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join neighbouring blocks of a group until their rates rise. Blocks arrive in order of group and score."""
    kept: list[list] = []  # of the current group: group, lowest and highest score, rows, positives
    schema = None

    def blocks() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*kept), schema)], schema=schema)

    for batch in batches:
        schema = batch.schema
        for group, low, high, rows, positives in zip(*(c.to_pylist() for c in batch.columns)):
            if kept and kept[-1][0] != group:
                yield blocks()
                kept = []
            while kept and kept[-1][4] * rows >= positives * kept[-1][3]:
                _, low, _, more_rows, more_positives = kept.pop()
                rows, positives = rows + more_rows, positives + more_positives
            kept.append([group, low, high, rows, positives])
    if kept:
        yield blocks()


def rising_curves(pairs: DataFrame, group: str = "model", score: str = "rst", label: str = "flag") -> DataFrame:
    """``group, low, high, rows, positives``: the blocks of equal probability of each group's least-squares rising curve.

    ``label`` is 0 or 1. Ranges of scores are pooled in tasks of their own before those of a group meet, which
    gives the same blocks. Blocks have different rates, so n rows leave fewer than 2 n^(2/3) of them: fractions
    that differ need ever larger denominators.
    """
    one = pairs.groupBy(F.col(group).alias("group"), F.col(score).alias("low")).agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col(label).cast("long")).alias("positives"))
    points = one.select("group", "low", F.col("low").alias("high"), "rows", "positives")
    ranges = points.repartitionByRange("group", "low").sortWithinPartitions("group", "low").mapInArrow(_pool, points.schema)
    whole = ranges.repartition("group").sortWithinPartitions("group", "low").mapInArrow(_pool, points.schema)
    return whole.withColumnRenamed("group", group)


def calibrate(scores: DataFrame, pairs: DataFrame, group: str = "model", score: str = "rst", label: str = "flag") -> DataFrame:
    """Add to ``scores`` the ``probability`` that the rising curve of ``pairs`` gives.

    Between two neighbouring scores of ``pairs`` the curve is a straight line, and it stays level beyond the lowest and
    the highest. A group without pairs and a score that is NULL or no number have no probability.
    """
    curves: dict = {}
    found = rising_curves(pairs.where(~F.isnan(score)), group, score, label)
    for block in found.orderBy("low").collect():  # see ``rising_curves`` for how few they are
        at, rate = curves.setdefault(block[group], ([], []))
        at += [block["low"], block["high"]]
        rate += [block["positives"] / block["rows"]] * 2
    curves = {name: (np.array(at), np.array(rate)) for name, (at, rate) in curves.items()}

    def height(at: np.ndarray, rate: np.ndarray, x: np.ndarray) -> np.ndarray:
        right = np.clip(np.searchsorted(at, x, "right"), 1, len(at) - 1)
        width = at[right] - at[right - 1]
        part = np.clip((x - at[right - 1]) / np.where(width > 0, width, 1), 0, 1)
        inside = np.minimum(rate[right - 1] + part * (rate[right] - rate[right - 1]), rate[right])  # rounding must not pass the next point
        return np.where(x >= at[-1], rate[-1], inside)

    @F.pandas_udf("double")
    def probability(groups: pd.Series, values: pd.Series) -> pd.Series:
        out = pd.Series(np.nan, index=values.index)
        for name, (at, rate) in curves.items():
            mine = groups.isna() if name is None else groups == name
            out[mine] = height(at, rate, values[mine].to_numpy(float))
        return out.where(values.notna())

    return scores.withColumn("probability", probability(group, score))
