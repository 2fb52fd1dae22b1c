"""The trie of conversation beginnings: what many conversations share, and how many words caching it would save.

1. Every beginning of a conversation gets a 128-bit digest. Equal digests make one node.
2. A node belongs to the smallest conversation that runs through it, so each conversation owns a piece of one
   path, from where it leaves the paths of smaller ones to its end. Owners are dealt out to shards.
3. A piece's own totals are sent once to each piece above it, to the node where the path leaves that piece.
4. In a shard, a minimal perfect hash turns digests into slots of flat arrays. What was sent is added up in the
   slots, then carried from slot to parent slot, deepest nodes first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmetry.llm.slots import Slots
from clickmetry.runtime import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
SHARD_NODES = 1 << 20  # about as many nodes share the arrays of one shard
PIECE_IDS = 4096  # conversation ids that are joined to one text before they are hashed
_DIGEST = ["high", "low"]


def _beginnings(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, depth, high, low, up_high, up_low, words, ends`` for every beginning of every conversation, the empty one included."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    marked = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.lit(1).alias("part"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id"))
    empty = ids.where("conv_id IS NOT NULL").distinct().select(F.col("conv_id").cast("long"), F.lit(0).alias("part"))
    order = Window.partitionBy("conv_id").orderBy("part", F.col("turn").asc_nulls_first(), "a", "b")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = marked.unionByName(empty, allowMissingColumns=True).withColumn("depth", F.row_number().over(order).cast("long") - 1)
    # A turn counts by its place, so the exclusive or of all turns so far stands for their sequence.
    for name, first in (("high", "a"), ("low", "b")):
        rows = rows.withColumn(name, F.coalesce(F.bit_xor(F.when(F.col("part") == 1, F.xxhash64("a", "b", "depth", F.lit(first)))).over(upto), F.lit(0)))
    return rows.select("conv_id", "depth", *_DIGEST, *[F.coalesce(F.lag(c).over(order), F.lit(0)).alias(f"up_{c}") for c in _DIGEST],
                       F.coalesce("words", F.lit(0)).alias("words"), F.lead("depth").over(order).isNull().alias("ends"))


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ``high, low, conv_id`` to one text for each run of ids with the same digest."""
    for batch in batches:
        high, low, ids = (batch[c].to_numpy() for c in (*_DIGEST, "conv_id"))
        new = np.ones(len(ids), bool)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        starts = np.flatnonzero(new)
        starts = np.unique(np.concatenate([starts, *(np.arange(a, b, PIECE_IDS) for a, b in zip(starts, [*starts[1:], len(ids)]) if b - a > PIECE_IDS)]))
        texts = [",".join(map(str, part.tolist())) for part in np.split(ids, starts[1:])] if len(ids) else []
        yield pa.RecordBatch.from_arrays([pa.array(x[starts]) for x in (high, low, ids)] + [pa.array(texts, pa.string())],
                                         names=[*_DIGEST, "first", "ids"])


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ``high, low, first, ids`` to the SHA-256 of each digest's ids; holds one text at a time."""
    key, state = None, None
    for batch in batches:
        done = []
        for high, low, ids in zip(*(batch[c].to_pylist() for c in (*_DIGEST, "ids"))):
            if (high, low) == key:
                state.update(b",")
            else:
                if key:
                    done.append((*key, state.hexdigest()))
                key, state = (high, low), hashlib.sha256()
            state.update(ids.encode())
        yield _hashes(done)
    if key:
        yield _hashes([(*key, state.hexdigest())])


def _hashes(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip((*_DIGEST, "ends_sha256"), row)) for row in rows],
                                      pa.schema([("high", pa.int64()), ("low", pa.int64()), ("ends_sha256", pa.string())]))


def _ends(beginnings: DataFrame, tasks: int) -> DataFrame:
    """``high, low, ends_sha256``: the ids of the conversations that end at a node.

    The ids are sorted and joined to texts over the whole cluster, so that the task which hashes
    a node where very many conversations end reads few rows.
    """
    ids = beginnings.where("ends").select(*_DIGEST, "conv_id")
    texts = (ids.repartitionByRange(tasks, *_DIGEST, "conv_id").sortWithinPartitions(*_DIGEST, "conv_id")
             .mapInArrow(_join_ids, "high long, low long, first long, ids string"))
    return (texts.repartition(tasks, *_DIGEST).sortWithinPartitions(*_DIGEST, "first")
            .mapInArrow(_hash_ids, "high long, low long, ends_sha256 string"))


_SUMS = ["n_children", "n_leaves", "saved_tokens"]
_NODE = "conv_id long, depth long, high long, low long, up_high long, up_low long, n_convs long, parent_conv_id long, n_children long, n_leaves long, saved_tokens long"


def _accumulate(rows: pa.Table) -> pa.Table:
    """The nodes of one shard, with the sums of all that lies below them.

    ``rows`` holds the nodes, and what other pieces of paths sent to them (``n_convs`` is NULL there).
    """
    is_node = rows["n_convs"].is_valid().to_numpy()
    nodes, sent = rows.filter(pa.array(is_node)), rows.filter(pa.array(~is_node))
    high, low, up_high, up_low, depth, owner = (nodes[c].to_numpy() for c in (*_DIGEST, "up_high", "up_low", "depth", "conv_id"))
    slots = Slots(high, low)
    slot = slots.find(high, low)
    owner_at = np.empty_like(owner)
    owner_at[slot] = owner
    parent = slots.find(up_high, up_low)
    parent[(parent >= 0) & ((owner_at[parent] != owner) | (depth == 0))] = -1  # another piece, which has had its share already
    sums = np.zeros((len(_SUMS), len(high)), np.int64)
    target = slots.find(*(sent[c].to_numpy() for c in _DIGEST))
    if (target < 0).any() or (slot < 0).any():
        raise ValueError("a digest has no slot")
    for k, name in enumerate(_SUMS):
        sums[k, slot] = nodes[name].to_numpy()
        np.add.at(sums[k], target, sent[name].to_numpy())
    inside = np.flatnonzero(parent >= 0)
    inside = inside[np.argsort(-depth[inside], kind="stable")]
    np.add.at(sums[0], parent[inside], 1)
    for level in np.split(inside, np.flatnonzero(np.diff(depth[inside])) + 1):
        for k in (1, 2):
            np.add.at(sums[k], parent[level], sums[k, slot[level]])
    for k, name in enumerate(_SUMS):
        nodes = nodes.set_column(nodes.schema.get_field_index(name), name, pa.array(sums[k, slot]))
    return nodes


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns (conv_id, turn, role, text)``.

    Turns are ordered by ``turn``, NULL first; turns with the same number, repeated rows included, all count, in an order that
    depends on their content alone. A NULL role or text is read as an empty one, and rows without a ``conv_id`` are left out. ``conversations
    (conv_id)`` may name conversations without turns. Each conversation's turns are read in order by one task, as a stream.

    ``conv_id`` is the smallest conversation that begins so and ``depth`` the number of turns; ``parent_conv_id`` is
    the ``conv_id`` of the beginning one turn shorter, NULL for the empty one, which all share. ``n_convs`` counts the conversations,
    ``n_children`` the beginnings one turn longer, and ``n_leaves`` those at or below the node that no conversation continues. ``saved_tokens``
    is what storing each beginning once saves, at and below the node: for each beginning the words of its last turn, times the
    conversations but one. ``ends_sha256`` is the SHA-256 of the ids of the conversations that end here, ascending and joined by
    commas. An empty table gives no rows.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    beginnings = _beginnings(turns, conversations).checkpoint()
    nodes = (beginnings.groupBy(*_DIGEST).agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("up_high").alias("up_high"), F.first("up_low").alias("up_low"),
        F.count("conv_id").alias("n_convs"), F.count_if("ends").alias("n_ends"), F.first("words").alias("words"))
        .withColumn("n_leaves", (F.col("n_convs") == F.col("n_ends")).cast("long"))
        .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("words")).drop("n_ends", "words").checkpoint())

    pieces = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    owners = nodes.where("depth > 0").select(*_DIGEST, F.col("conv_id").alias("owner"))
    smallest = nodes.where("depth = 0").select("conv_id").first()  # owns the empty beginning
    above = (beginnings.where("depth > 0").join(owners, _DIGEST)
             .unionByName(beginnings.where("depth = 0").withColumn("owner", F.lit(smallest[0] if smallest else None).cast("long")))
             .where("conv_id <> owner")
             .groupBy("conv_id", "owner").agg(F.max(F.struct("depth", *_DIGEST)).alias("at"))
             .join(pieces, "conv_id")  # conversations that own no node, being repeats or beginnings of others, send nothing
             .select("conv_id", "owner", "at.*", "n_leaves", "saved_tokens", (F.col("at.depth") == F.col("top") - 1).cast("long").alias("n_children"))
             .checkpoint())
    sent = above.groupBy(F.col("owner").alias("conv_id"), *_DIGEST).agg(*[F.sum(c).alias(c) for c in _SUMS])
    parents = above.where("n_children = 1").select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("owner").alias("parent_conv_id"))
    placed = (nodes.join(parents, ["conv_id", "depth"], "left").withColumn("n_children", F.lit(0).cast("long"))
              .withColumn("parent_conv_id", F.coalesce("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))))

    shards = tasks + nodes.count() // SHARD_NODES
    summed = (placed.unionByName(sent, allowMissingColumns=True).withColumn("shard", F.pmod(F.xxhash64("conv_id"), F.lit(shards)))
              .groupBy("shard").applyInArrow(lambda rows: _accumulate(rows.drop_columns(["shard"])).select([f.split()[0] for f in _NODE.split(", ")]), _NODE))
    return (summed.join(_ends(beginnings, tasks), _DIGEST, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
