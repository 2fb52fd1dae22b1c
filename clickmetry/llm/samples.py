"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(docs: DataFrame, keys: DataFrame, rows: int) -> DataFrame:
    """The rows of ``docs`` for at most ``rows`` keys, chosen by a hash of ``doc_id``.

    ``keys`` has ``doc_id`` and what is to be learned. Only keys are sorted; the chosen
    ones, bounded by ``rows``, are broadcast to the scan of ``docs``.
    """
    chosen = keys.dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fold(doc_id: str, folds: int):
    """Number of a document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds
