"""Pack documents into fixed-length token sequences in the order of a space-filling curve.

A document's vector holds the counts of its hashed tokens. A random projection
takes it to three dimensions, and its position on a Hilbert curve through them
is its sort key, so documents with similar words lie close together. The
sorted documents form one stream of ids, which is cut every ``length`` ids: only
the very last sequence is not full.

Ids are computed once and kept in the shared scratch folder. Sorting and adding
up lengths only touches one small row per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmetry.llm.tokens import word_encoder
from clickmetry.runtime import checkpoint_root, scratch_path

DIMENSIONS, BITS = 3, 16


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of unsigned ``bits``-bit coordinates."""
    x = points.astype(np.int64).T.copy()
    level = 1 << (bits - 1)
    while level > 1:
        low = level - 1
        for i in range(len(x)):
            swap = np.where(x[i] & level, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(x[i] & level, low, swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, level = np.zeros(x.shape[1], np.int64), 1 << (bits - 1)
    while level > 1:
        flip ^= np.where(x[-1] & level, level - 1, 0)
        level >>= 1
    x ^= flip
    keys = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            keys = (keys << 1) | ((row >> bit) & 1)
    return keys


def _curve_point(ids: np.ndarray, directions: np.ndarray) -> np.ndarray:
    if not len(ids):
        return np.zeros(DIMENSIONS)
    seen, counts = np.unique(ids, return_counts=True)
    weights = np.sqrt(counts)
    return weights @ directions[seen.astype(np.int64) % len(directions)] / math.sqrt(counts.sum())


def _encode(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        directions = np.random.default_rng(11).standard_normal((1 << 16, DIMENSIONS))
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            ids = [encoder.encode(text.as_py() or "") for text in batch["text"]]
            points = np.array([_curve_point(np.frombuffer(x, encoder.dtype), directions) for x in ids])
            spread = np.clip((np.tanh(points / 2) + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "curve_key": hilbert_keys(spread.reshape(-1, DIMENSIONS)),
                "doc_tokens": pa.array([len(x) // encoder.dtype.itemsize + 1 for x in ids], pa.int64()),
                "all_ids": pa.array([x + end for x in ids], pa.binary())})
    return run


def _cut(tokenizer: str, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = word_encoder(tokenizer).dtype
        for batch in batches:
            rows = {k: [] for k in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")}
            held = 0
            for doc_id, total, ids, at in zip(*(batch[k] for k in ("doc_id", "doc_tokens", "all_ids", "position"))):
                ids, at, start = np.frombuffer(ids.as_py(), dtype).astype("<u4"), at.as_py(), 0
                while start < len(ids):
                    sequence, offset = divmod(at + start, length)
                    piece = ids[start:start + length - offset]
                    for key, value in zip(rows, (doc_id.as_py(), start, len(piece), total.as_py(), sequence, offset, piece.tobytes())):
                        rows[key].append(value)
                    start += len(piece)
                held += len(ids)
                if held > 4_000_000:
                    yield pa.RecordBatch.from_pydict(rows, schema=_PIECES)
                    rows, held = {k: [] for k in rows}, 0
            yield pa.RecordBatch.from_pydict(rows, schema=_PIECES)
    return run


_PIECES = pa.schema([(k, pa.int64()) for k in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())])


def pack_sequences(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document: where it starts in the document and in which sequence it lies.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A document's ids are those of its text
    and then ``end_id``; a NULL or empty text has the end id alone. Repeated rows and rows without a
    ``doc_id`` are packed like any other. ``ids`` holds the piece's ids as little-endian unsigned 32-bit
    integers. ``tokenizer`` is the path of a tokenizer file that drops white space; ``$NAMES`` in it are
    expanded where it is opened.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    folder = scratch_path(spark, "token-ids")
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    (source.mapInArrow(_encode(tokenizer, end_id), "doc_id long, curve_key long, doc_tokens long, all_ids binary")
     .withColumn("row", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(folder))
    encoded = spark.read.parquet(folder)

    # A range sort deals the curve out evenly; the partition numbers must not change between uses.
    order = (encoded.select("row", "curve_key", "doc_tokens").orderBy("curve_key", "row")
             .withColumn("part", F.spark_partition_id()).checkpoint())
    sizes = order.groupBy("part").agg(F.sum("doc_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("begin"))  # a row per partition
    inside = Window.partitionBy("part").orderBy("curve_key", "row").rowsBetween(Window.unboundedPreceding, -1)
    positions = (order.withColumn("inside", F.coalesce(F.sum("doc_tokens").over(inside), F.lit(0)))
                 .join(F.broadcast(begins), "part").select("row", (F.col("begin") + F.col("inside")).alias("position")))
    return (encoded.join(positions, "row").select("doc_id", "doc_tokens", "all_ids", "position")
            .mapInArrow(_cut(tokenizer, length), "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"))
