"""Exact global order statistics without funnelling rows through one task.

Spark runs a window with no ``partitionBy`` in a single task. The helpers here
give the same exact answers with work spread over the cluster:

* ``with_positions`` -- the 1-based position of every row in a strict total
  order. A range-partitioned sort (Spark samples the composite key, so heavy
  ties in the first column are still split by the tie-breaker) is written to
  the checkpoint folder once; each row's index inside its partition comes from
  ``monotonically_increasing_id`` (documented as partition id in the upper 31
  bits, record number in the lower 33), and per-partition counts give the
  offsets. Only one row per partition is broadcast.
* ``with_running_totals`` -- inclusive running sums in value order within a
  group. Values are cut into ranges at per-group approximate quantiles, sums
  run inside each (group, range), and each range's offset comes from a table
  of range totals (one row per group and range). The result is exact whatever the cut points; the
  quantiles only balance the work. Callers aggregate to distinct values first,
  so a value shared by many rows is one row here; that aggregate is written
  once to the checkpoint folder and read by every branch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmetry.runtime import checkpoint_root

_BEFORE = (Window.unboundedPreceding, -1)
_UPTO = (Window.unboundedPreceding, Window.currentRow)


def _range_count(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(2, int(conf))


def with_positions(df: DataFrame, order: list[Column], name: str = "position",
                   total: str | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``order`` (and optionally the row total).

    ``order`` must be a strict order (break ties explicitly, for example by a
    unique key), otherwise positions among tied rows are arbitrary.
    """
    checkpoint_root(df.sparkSession)
    ranked = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_rid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(*_BEFORE)), F.lit(0)).alias("_off"),
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding,
                                                             Window.unboundedFollowing)).alias("_total"),
    )
    local = F.col("_rid") - F.col("_part").cast("long") * F.lit(1 << 33)
    out = ranked.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_off") + local + 1)
    if total:
        out = out.withColumnRenamed("_total", total)
    return out.drop("_part", "_rid", "_off", "_total")


def with_running_totals(df: DataFrame, group: str, order: str, sums: list[str],
                        ranges: int | None = None, accuracy: int = 10000) -> DataFrame:
    """Add ``<c>_cum``: the sum of ``c`` over rows of the same ``group`` whose ``order``
    value is at most this row's.

    ``group`` must be non-NULL and ``order`` values distinct within a group
    (aggregate to distinct values first). Rows with a NULL ``order`` get NULL.
    """
    ranges = ranges or _range_count(df)
    probs = [i / ranges for i in range(1, ranges)]
    # The input feeds the cut points, the range totals and the running sums;
    # written once to the shared checkpoint folder, its upstream is not
    # recomputed per branch, and the lineage survives lost executors.
    checkpoint_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    cuts = df.groupBy(group).agg(F.percentile_approx(order, probs, accuracy).alias("_cuts"))
    # One row per group: adaptive execution broadcasts it when its measured size is small.
    binned = df.join(cuts, group).withColumn(
        "_b", F.size(F.filter("_cuts", lambda c: c <= F.col(order)))).drop("_cuts")
    totals = binned.groupBy(group, "_b").agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.partitionBy(group).orderBy("_b").rowsBetween(*_BEFORE)
    offsets = totals.select(group, "_b", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                          for c in sums])
    inside = Window.partitionBy(group, "_b").orderBy(order).rowsBetween(*_UPTO)
    run = binned.select("*", *[F.sum(c).over(inside).alias(f"_r_{c}") for c in sums])
    # One row per (group, range); broadcast by adaptive execution when small.
    out = run.join(offsets, [group, "_b"])
    for c in sums:
        out = out.withColumn(f"{c}_cum", F.when(F.col(order).isNotNull(), F.col(f"_o_{c}") + F.col(f"_r_{c}")))
    return out.drop("_b", *[f"_r_{c}" for c in sums], *[f"_o_{c}" for c in sums])
