"""A table of bits by hash, to leave most rows out of a shuffle that few of them need."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 27  # 16 MB for every task, whatever the input; the fuller the table, the more rows pass for nothing


def mark_hashes(keys: DataFrame, column: str) -> np.ndarray:
    """The table with the bit of each 64-bit hash in ``column`` set."""
    spot = F.col(column).bitwiseAND((1 << BITS) - 1)
    words = (keys.groupBy(F.shiftright(spot, 6).alias("word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), spot.bitwiseAND(63).cast("int"))).alias("bits")).toArrow())
    table = np.zeros(1 << BITS - 6, np.int64)  # at most as many rows come to the driver
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table


def is_marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    spots = hashes & ((1 << BITS) - 1)
    return (table[spots >> 6] >> (spots & 63) & 1).astype(bool)


def marked(table: np.ndarray) -> Callable[[str], Column]:
    """Column function: whether a hash may be among the marked ones."""
    @F.pandas_udf("boolean")
    def look_up(hashes: pd.Series) -> pd.Series:
        return pd.Series(is_marked(table, hashes.to_numpy()))
    return look_up
