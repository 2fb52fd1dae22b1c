"""Groups of near-duplicate texts: similarity sketches find candidates, whole shingle sets confirm them.

1. Texts with the same shingle set become one node.
2. Fast similarity sketches are cut into bands. Nodes that share a band key lie in one bucket.
3. Each node is compared with one leader, the most connected node of its buckets. That joins nearly all
   of a large group by one comparison for each member, whatever the size of the group.
4. Where a bucket still holds nodes of different leaders, the nodes outside its largest part look for
   partners by their rarest shingles. Two sets as similar as asked must share one of these (the prefix
   principle), so no link is lost, and the shingles common to a whole group, which would pair all of its
   members, are not looked up.
5. Confirmed links give the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmetry.llm.bitmaps import mark_hashes, marked
from clickmetry.llm.components import connected_components
from clickmetry.llm.sketches import list_sets, sketch_texts
from clickmetry.runtime import checkpoint_root, scratch_path

BANDS, BAND_ROWS = 40, 5  # at a similarity of 0.8, one pair in eight million shares no band
CELLS = 1 << 18  # of the table of shingle frequencies that every task holds, whatever the input
_CLASS_STARTS = np.unique(np.ceil(1.05 ** np.arange(600)).astype(np.int64))


def _alike(both: Column, left: Column, right: Column, percent: int) -> Column:
    """Whether sets of ``left`` and ``right`` elements with ``both`` in common are similar enough."""
    return both * (100 + percent) >= (left + right) * percent


def _rarest(frequency: np.ndarray, percent: int, probes: bool):
    """Arrow function: each set's rarest shingles, as many as a similar set cannot all lack.

    Rows carry the size class of the partner. A target gives its own class; a
    probe gives each class a similar set can have, with the fewest shingles
    that suffice for partners of that size.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for node, leader, values in zip(*(batch[k] for k in ("id", "leader", "shingles"))):
                values = values.values.to_numpy()
                size = len(values)
                values = values[np.lexsort((values, frequency[values & (CELLS - 1)]))]
                smallest = -(-size * percent // 100)
                if probes:
                    low, high = np.searchsorted(_CLASS_STARTS, [smallest, size * 100 // percent], side="right") - 1
                    least = {c: max(int(_CLASS_STARTS[c]), smallest) for c in range(low, high + 1)}
                    reach = {c: size + (-(size + other) * percent // (100 + percent)) + 1 for c, other in least.items()}
                else:
                    reach = {int(np.searchsorted(_CLASS_STARTS, size, side="right")) - 1: size - smallest + 1}
                for size_class, count in reach.items():
                    if count > 0:
                        out.append((node.as_py(), leader.as_py(), size, size_class, values[:count]))
            counts = [len(x[4]) for x in out]
            columns = [np.repeat(np.array([x[i] for x in out], np.int64), counts) for i in range(4)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (*columns, np.concatenate([np.arange(n) for n in counts] or [np.zeros(0, np.int64)]),
                                       np.concatenate([x[4] for x in out] or [np.zeros(0, np.int64)]))],
                names=["id", "leader", "size", "size_class", "place", "shingle"])
    return run


_RAREST = "id long, leader long, size long, size_class long, place long, shingle long"


def _partners(mixed: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of similar sets under different leaders; one of each pair is marked ``probe``.

    ``mixed`` has ``id, leader, probe, shingles``.
    """
    cells = (mixed.select(F.explode("shingles").alias("s")).groupBy(F.col("s").bitwiseAND(CELLS - 1).alias("cell"))
             .count().toArrow())  # at most CELLS rows
    frequency = np.zeros(CELLS, np.int64)
    frequency[cells["cell"].to_numpy()] = cells["count"].to_numpy()
    a, b = (mixed.where(rows).select("id", "leader", "shingles").mapInArrow(_rarest(frequency, percent, probes), _RAREST).alias(name)
            for rows, probes, name in (("probe", True, "a"), ("true", False, "b")))
    rest = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))  # most that can be shared from here on
    pairs = (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.size_class") == F.col("b.size_class"))
                    & (F.col("a.leader") != F.col("b.leader")) & _alike(rest, F.col("a.size"), F.col("b.size"), percent))
             .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct())
    sets = [mixed.select(F.col("id").alias(name), F.col("shingles").alias(f"set_{name}")) for name in "ab"]
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(sets[0], "a").join(sets[1], "b")
            .where(_alike(common, F.size("set_a"), F.size("set_b"), percent)).select("a", "b"))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    Words are runs of characters other than ASCII white space, with A-Z read as
    a-z. Texts are linked if the shared part of their sets of ``shingle``-word
    runs is at least ``percent`` of the union; a shorter text's whole word sequence
    is its one run. A text without words is linked with nothing.

    ``component_id`` is the smallest ``doc_id`` that links reach, and ``kept`` marks
    that document. Rows without a ``doc_id`` take part, but come last: they are kept
    only if no row of their component has one, and ``component_id`` is then NULL.
    Repeated rows get the same answer.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("text_hash", F.xxhash64("text"))
    named = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")  # orders rows without an id last
    sketched = texts.mapInArrow(sketch_texts(shingle, BANDS, BAND_ROWS),
                                "doc_id long, text_hash long, n_shingles long, set_a long, set_b long, bands array<long>").checkpoint()
    nodes = (sketched.where("n_shingles > 0").groupBy("set_a", "set_b")
             .agg(F.min(named).alias("named"), F.first("bands").alias("bands"))
             .withColumn("id", F.monotonically_increasing_id()).checkpoint())

    banded = nodes.select("id", F.explode("bands").alias("bucket"))
    sizes = banded.groupBy("bucket").agg(F.count("id").alias("size")).where("size > 1")
    members = banded.join(sizes, "bucket").checkpoint()
    ties = members.groupBy("id").agg(F.sum("size").alias("ties"))
    heads = members.join(ties, "id").groupBy("bucket").agg(F.max(F.struct("ties", "id")).alias("head"))
    leaders = members.join(heads, "bucket").groupBy("id").agg(F.max("head").alias("head")).select("id", F.col("head.id").alias("leader"))

    found = leaders.join(nodes.select("id", "named.*"), "id").checkpoint()
    listed = texts.mapInArrow(list_sets(shingle, mark_hashes(found, "text_hash")), "doc_id long, text_hash long, shingles array<long>")
    same_text = listed["doc_id"].eqNullSafe(found["doc_id"]) & (listed["text_hash"] == found["text_hash"])
    sets = listed.join(found, same_text).select("id", "leader", "shingles").dropDuplicates(["id"]).checkpoint()
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    leading = (sets.select(F.col("id").alias("head"), F.col("shingles").alias("leading"))
               .join(sets.select(F.col("leader").alias("head")).distinct(), "head").withColumnRenamed("head", "leader")
               .repartition(tasks))  # adaptive execution splits a leader's followers only if both sides come straight from a shuffle
    common = F.size(F.array_intersect("shingles", "leading"))
    led = (sets.join(leading, "leader")
           .select("id", F.when(_alike(common, F.size("shingles"), F.size("leading"), percent), F.col("leader")).otherwise(F.col("id")).alias("leader"))
           .checkpoint())

    followers = led.groupBy("leader").agg(F.count("id").alias("followers"))
    placed = members.join(led.join(followers, "leader"), "id")
    parts = (placed.groupBy("bucket").agg(F.max(F.struct("followers", "leader")).alias("top"), F.min("leader").alias("low"), F.max("leader").alias("high"))
             .where("low <> high").select("bucket", F.col("top.leader").alias("top")))
    mixed = placed.join(parts, "bucket").groupBy("id").agg(F.max(F.col("leader") != F.col("top")).alias("probe"))
    mixed = sets.drop("leader").join(led, "id").join(mixed, "id").select("id", "leader", "probe", "shingles").checkpoint()

    links = led.select(F.col("id").alias("a"), F.col("leader").alias("b")).union(_partners(mixed, percent))
    grouped = nodes.select("id", "set_a", "set_b", "named").join(connected_components(links), "id", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "id")).drop("id")
    first = grouped.groupBy("component").agg(F.min("named").alias("first"))
    firsts = grouped.join(first, "component").select("set_a", "set_b", "first")
    return (sketched.drop("bands").join(firsts, ["set_a", "set_b"], "left")
            .select("doc_id", "text_hash", "n_shingles",
                    F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
                    F.coalesce(F.col("first") == named, F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates; texts without words only lose repeated rows.

    Only rows whose hash may be that of a text to drop, or of a repeated row, are shuffled.
    """
    folder = scratch_path(docs.sparkSession, "near-duplicates")
    (near_duplicates(docs, shingle, percent).groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
     .agg(F.max("kept").alias("kept"), F.count("kept").alias("rows")).where("NOT kept OR rows > 1").select("id", "hash", "kept").write.parquet(folder))
    found = docs.sparkSession.read.schema("id long, hash long, kept boolean").parquet(folder)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("text").cast("string")).alias("text_hash"))
    suspect = marked(mark_hashes(found, "hash"))("text_hash")
    dropped = found.where("NOT kept")
    rest = (rows.where(suspect).join(dropped, rows["doc_id"].eqNullSafe(dropped["id"]) & (rows["text_hash"] == dropped["hash"]), "left_anti")
            .dropDuplicates(["doc_id", "text_hash"]))
    return rows.where(~suspect).union(rest).select("row.*")
