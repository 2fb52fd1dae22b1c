"""Training sets: model inputs, seeded samples, holdout splits and folds.

Samples and splits use the portable key hash of ``functions.columns.key_hash``
instead of a random generator, so membership does not depend on file order,
partitioning or the engine, and exact sizes come from exact global positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmetry.functions.columns import key_hash
from clickmetry.operators.ordering import with_positions


def round_fraction(n: str, tenths: int):
    """``round(tenths / 10 * n)`` in exact integer arithmetic (halves round up)."""
    return F.floor((F.col(n) * tenths + 5) / 10).cast("long")


def model_input(profiles: DataFrame, behavior: DataFrame, labels: DataFrame, key: str = "usrid") -> DataFrame:
    """Every profiled user with their behaviour features and label.

    Users without clicks keep NULL behaviour columns (not zeros); users without
    a clean label get a NULL flag. Rows with a flag are the training input,
    the rest the test input.
    """
    return profiles.join(behavior, key, "left").join(labels, key, "left")


def split_train_test(inputs: DataFrame, label: str = "flag") -> tuple[DataFrame, DataFrame]:
    return inputs.where(F.col(label).isNotNull()), inputs.where(F.col(label).isNull())


def active_only(users: DataFrame, clicks: DataFrame, key: str = "usrid") -> DataFrame:
    """Keep users with at least one click.

    An inner join with the distinct keys: before a semi join the optimizer drops
    the ``distinct``, and every click would be shuffled.
    """
    return users.join(clicks.select(key).distinct(), key).select(*users.columns)


def holdout_split(users: DataFrame, fraction_tenths: int = 2, seed: int = 100, key: str = "usrid") -> DataFrame:
    """Split users into 'train' and 'valid' by the seeded key hash.

    The ``round(fraction * n)`` users with the smallest hash (ties by key) are
    'valid'. Not stratified.
    """
    h = key_hash(seed, key)
    pos = with_positions(users.withColumn("_h", h), [F.col("_h"), F.col(key)], "_p", total="_n")
    valid = F.col("_p") <= round_fraction("_n", fraction_tenths)
    return pos.withColumn("split", F.when(valid, "valid").otherwise("train")).drop("_h", "_p", "_n")


def downsample_negatives(users: DataFrame, fraction_tenths: int = 6, seed: int = 2018, key: str = "usrid",
                         label: str = "flag") -> DataFrame:
    """All positives plus the ``round(fraction * n)`` negatives with the smallest seeded hash."""
    neg = users.where(F.col(label) == 0)
    ranked = with_positions(neg.withColumn("_h", key_hash(seed, key)), [F.col("_h"), F.col(key)], "_p", total="_n")
    kept = ranked.where(F.col("_p") <= round_fraction("_n", fraction_tenths)).drop("_h", "_p", "_n")
    return users.where(F.col(label) == 1).unionByName(kept)


def assign_folds(users: DataFrame, k: int = 5, key: str = "usrid") -> DataFrame:
    """Cut users, sorted by key, into ``k`` contiguous folds numbered 1..k.

    The first ``n mod k`` folds hold one user more than the others.
    """
    pos = with_positions(users, [F.col(key)], "_p", total="_n")
    q = F.floor(F.col("_n") / k)
    r = F.col("_n") - q * k
    big = r * (q + 1)
    fold = F.when(F.col("_p") <= big, F.floor((F.col("_p") - 1) / (q + 1)) + 1) \
        .otherwise(r + F.floor((F.col("_p") - 1 - big) / q) + 1)
    return pos.withColumn("fold", fold.cast("int")).drop("_p", "_n")


def stratified_folds(users: DataFrame, k: int = 5, seed: int = 0, key: str = "usrid",
                     label: str = "flag") -> DataFrame:
    """Folds 1..k with each label spread evenly: within each label, users sorted by
    the seeded hash are dealt round-robin."""
    parts = []
    for value in (0, 1):
        sub = users.where(F.col(label) == value).withColumn("_h", key_hash(seed, key))
        pos = with_positions(sub, [F.col("_h"), F.col(key)], "_p")
        parts.append(pos.withColumn("fold", (F.pmod(F.col("_p") - 1, F.lit(k)) + 1).cast("int")).drop("_h", "_p"))
    return parts[0].unionByName(parts[1])


def class_weights(users: DataFrame, label: str = "flag") -> DataFrame:
    """Per label value: user count and a weight that makes both classes count equally.

    The larger class weighs 1.0, the smaller ``larger / smaller``. The result
    has one row per label value (at most two rows).
    """
    counts = users.groupBy(label).agg(F.count(F.lit(1)).alias("users"))
    # At most two rows, so a window over all of them is trivially small.
    larger = F.max("users").over(Window.partitionBy())
    out = counts.withColumn("weight", (larger / F.col("users")).cast("double"))
    return out.select(F.col(label).cast("int").alias(label), "users", "weight")
