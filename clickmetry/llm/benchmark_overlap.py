"""Documents that hold passages of a benchmark, also cut up and reordered ones.

Runs of five words that a document shares with a benchmark item are the seeds
of a candidate pair; a shorter item is a seed as a whole. In scripts without spaces
between words, each letter counts as a word. Greedy string tiling then covers the item: the longest
run of words that both still have free is marked in both, again and again, until
no run of five is left. The covered share of the item does not depend on the
order in which its parts appear.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmetry.llm.words import MARKS, blocks, mix, shingles, word_hashes
from clickmetry.runtime import checkpoint_root, scratch_path

SEED_WORDS = 5
CELL_BITS, PROBES = 20, 3  # Bloom filter of the seeds that every task holds: a table for each probe, whatever the benchmark's size
CELLS = 1 << CELL_BITS

_FACTOR = 0x9E3779B97F4A7C15

# Scripts without spaces between words: Thai, Lao, Burmese, Khmer, Tai, Balinese, Javanese, kana, bopomofo and Chinese characters.
_UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F), (0x2E80, 0x2FDF),
             (0x3005, 0x3007), (0x3021, 0x312F), (0x31A0, 0x31BF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xA980, 0xA9FF),
             (0xAA60, 0xAADF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1AFF0, 0x1B16F), (0x20000, 0x3FFFF)]


@cache
def _partings() -> tuple[re.Pattern, re.Pattern]:
    """Characters from U+0080 to U+FFFF that part words, and letters that are words, with their marks."""
    kinds = {kind: [] for kind in "LMNPSZC"}
    for character in map(chr, range(128, 0x10000)):
        kinds[unicodedata.category(character)[0]].append(character)
    parting = "".join(kinds["P"] + kinds["S"] + kinds["Z"]) + "\u200b\ufeff"  # these two are blanks without width
    unspaced = "".join(f"{chr(a)}-{chr(b)}" for a, b in _UNSPACED)
    return re.compile(f"[{parting}]+"), re.compile(f"[{unspaced}][{''.join(kinds['M'])}\U000E0100-\U000E01EF]*")


def _without_symbols(match: re.Match) -> str:
    return "".join(" " if unicodedata.category(c)[0] in "PSZ" else c for c in match[0])


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word without case and punctuation, and the offsets of each text's words."""
    parted = []
    for text in texts:
        if not text.isascii():
            marks, letters = _partings()
            wide = re.sub("[^\0-\uffff]+", _without_symbols, text.decode())
            text = letters.sub(r" \g<0> ", marks.sub(" ", wide)).encode()
        parted.append(text)
    return word_hashes(parted, True, MARKS)


def _run_hashes(words: np.ndarray, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Karp-Rabin hash of each run of ``length`` free words, and where it starts."""
    if len(words) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    taken = np.concatenate([[0], np.cumsum(~free)])
    starts = np.flatnonzero(taken[length:] == taken[:-length])
    rolled = np.zeros(len(words) - length + 1, np.uint64)
    done, power, block, size, step = 0, 1, words, 1, _FACTOR
    while done < length:  # runs of 1, 2, 4 ... words, joined by the binary digits of the length
        if length & size:
            rolled += np.uint64(power) * block[done:done + len(rolled)]
            power, done = power * step % (1 << 64), done + size
        if done < length:
            block = block[:len(block) - size] + np.uint64(step) * block[size:]
            size, step = 2 * size, step * step % (1 << 64)
    return mix(rolled[starts]), starts


def tiled_words(document: np.ndarray, item: np.ndarray, least: int = SEED_WORDS) -> int:
    """How many words of ``item`` greedy string tiling covers with runs of ``document``, each of ``least`` words or more."""
    free_document, free_item = np.ones(len(document), bool), np.ones(len(item), bool)
    least = min(least, len(item))
    longest = min(len(document), len(item))
    while least and longest >= least:
        low, high = least - 1, longest  # a shared run of some length has shared runs of every lesser one
        while low < high:
            middle = (low + high + 1) // 2
            if np.isin(_run_hashes(item, free_item, middle)[0], _run_hashes(document, free_document, middle)[0]).any():
                low = middle
            else:
                high = middle - 1
        longest = low
        if longest < least:
            break
        (hashes, starts), (others, places) = (_run_hashes(w, f, longest) for w, f in ((item, free_item), (document, free_document)))
        for key, start in zip(hashes, starts):
            if free_item[start:start + longest].all():
                for place in places[others == key]:
                    if free_document[place:place + longest].all():
                        free_item[start:start + longest] = free_document[place:place + longest] = False
                        break
    return int((~free_item).sum())


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in blocks(batch["text"]):
            words, offsets = _words(texts)
            seeds, owner = shingles(words, offsets, SEED_WORDS)
            sizes = np.minimum(np.diff(offsets), SEED_WORDS)[owner]
            yield pa.RecordBatch.from_arrays([batch["item"].take(pa.array(owner + first)), pa.array(seeds.view(np.int64)), pa.array(sizes, pa.int32()),
                                              pa.array(np.diff(offsets)[owner], pa.int64())], names=["item", "seed", "size", "words"])


def _holding(cells: np.ndarray, sizes: list[int]):
    """Arrow function: the texts with a seed, of one of ``sizes`` in words, that each table of ``cells`` marks, and those seeds."""
    def marked(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        seeds, owner = shingles(words, offsets, size)
        hit = np.logical_and.reduce([table[seeds >> np.uint64(CELL_BITS * probe) & np.uint64(CELLS - 1)] for probe, table in enumerate(cells)])
        return seeds[hit].view(np.int64), owner[hit]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch["text"]):
                words, offsets = _words(texts)
                seeds, owner = map(np.concatenate, zip(*(marked(words, offsets, size) for size in sizes)))
                order = np.argsort(owner, kind="stable")
                seeds, owner = seeds[order], owner[order]
                rows = np.unique(owner)
                found = [np.unique(seeds[a:b]) for a, b in zip(np.searchsorted(owner, rows), np.searchsorted(owner, rows, "right"))]
                part = batch.take(pa.array(rows + first))
                yield part.append_column("seeds", pa.array(found, pa.list_(pa.int64())))
    return run


def _tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        covered = []
        for text, passage in zip(batch["text"], batch["passage"]):
            words, offsets = _words([text.as_py().encode(), passage.as_py().encode()])
            item = words[offsets[1]:]
            covered.append(tiled_words(words[:offsets[1]], item) / len(item))
        yield batch.drop_columns(["text", "passage"]).append_column("coverage", pa.array(covered, pa.float64()))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8) -> DataFrame:
    """``doc_id, text_hash, item_id, coverage`` for each document that covers so large a share of a benchmark item.

    ``docs`` needs ``doc_id, text`` and ``benchmark`` needs ``item_id, text``. Case and
    punctuation do not count. An item with fewer than five words is found
    where a document has all of them in a row; NULL texts and texts without words match nothing. Repeated
    documents give one row for each item, as do repeated items. ``text_hash`` is Spark's
    ``xxhash64`` of the document's text.
    """
    checkpoint_root(docs.sparkSession)
    items = benchmark.select(F.col("item_id").alias("item"), F.col("text").cast("string")).where("text IS NOT NULL").distinct()
    seeds = items.mapInArrow(_seeds, f"item {items.schema['item'].dataType.simpleString()}, seed long, size int, words long")
    seeds = seeds.groupBy(*seeds.columns).agg(F.count("seed").alias("places")).checkpoint()
    marked = F.array(*[F.shiftrightunsigned("seed", CELL_BITS * probe).bitwiseAND(CELLS - 1) + probe * CELLS for probe in range(PROBES)],
                     F.col("size") + PROBES * CELLS)  # the sizes in use come after the tables
    cells = np.zeros(PROBES * CELLS + SEED_WORDS + 1, bool)
    cells[seeds.select(F.explode(marked).alias("cell")).distinct().toArrow()["cell"].to_numpy()] = True  # at most as many rows as cells
    sizes = np.flatnonzero(cells[PROBES * CELLS:]).tolist() or [SEED_WORDS]
    cells = cells[:PROBES * CELLS].reshape(PROBES, CELLS)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_hash")).where("text IS NOT NULL")
    holding = (texts.mapInArrow(_holding(cells, sizes), "doc_id long, text string, text_hash long, seeds array<long>")
               .dropDuplicates(["doc_id", "text_hash"]).withColumn("row", F.monotonically_increasing_id()).checkpoint())
    # Runs of five words or more that cover so much of an item start a seed at one word in five of that share, or more.
    pairs = (holding.select("row", F.explode("seeds").alias("seed")).join(seeds, "seed").groupBy("row", "item", "words").agg(F.sum("places").alias("places"))
             .where(F.col("places") * SEED_WORDS >= F.col("words") * coverage).select("row", "item"))
    return (pairs.join(holding.drop("seeds"), "row").join(items.withColumnRenamed("text", "passage"), "item")
            .select(F.col("item").alias("item_id"), "doc_id", "text_hash", "text", "passage")
            .mapInArrow(_tile, f"item_id {items.schema['item'].dataType.simpleString()}, doc_id long, text_hash long, coverage double")
            .where(F.col("coverage") >= coverage)
            .groupBy("doc_id", "text_hash", "item_id").agg(F.max("coverage").alias("coverage")))


def drop_benchmark_overlap(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8) -> DataFrame:
    """``docs`` without the documents that cover so large a share of any benchmark item."""
    folder = scratch_path(docs.sparkSession, "leaks")  # as a table its size is known, and a small one is sent to the documents
    (benchmark_overlap(docs, benchmark, coverage).select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).distinct()
     .write.parquet(folder))
    leaks = docs.sparkSession.read.schema("id long, hash long").parquet(folder)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("text").cast("string")).alias("text_hash"))
    return rows.join(leaks, rows["doc_id"].eqNullSafe(leaks["id"]) & (rows["text_hash"] == leaks["hash"]), "left_anti").select("row.*")
