"""The corpus jobs by name: ``job(spark, tables_dir) -> DataFrame`` over the ``documents`` and ``pages`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmetry.llm import (benchmark_overlap, compression, language, mixing, near_duplicates, packing, page_archive, page_text,
                            quality_model, secrets, warc, whitening)
from clickmetry.llm.samples import bounded_sample, fold
from clickmetry.runtime import scratch_path, table_path

TOKENIZER = "$TOKENIZER_DIR/word_bpe_49k.json"
TRAINING_ROWS = 8000  # the most documents that a classifier is fitted to
KEEP_SCORE = 0.7


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "benchmark"))


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "pages"))


def conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "conversations"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document in the packed training sequences, with a checksum of its ids."""
    pieces = packing.pack_sequences(documents(spark, tables_dir), TOKENIZER)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: how many of the common kinds, where they are, and a checksum of these places."""
    found = secrets.find_secrets(documents(spark, tables_dir).select("doc_id", "text")).select("row.doc_id", "found")
    common = ["assign", "access", "hex"]

    def of_kind(*kinds):
        return lambda span: span.kind.isin(*kinds)

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    return found.select(
        "doc_id", *[F.size(F.filter("found", of_kind(k))).cast("long").alias(f"n_{k}") for k in common],
        F.sha2(places(F.filter("found", of_kind(*common))), 256).alias("base_sha256"), places(F.col("found")).alias("spans"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    return compression.quality_rules(documents(spark, tables_dir).select("doc_id", "text")).select("row.doc_id", "found.*")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document, by four-word shingles; the smallest ``doc_id`` names it."""
    groups = near_duplicates.near_duplicates(documents(spark, tables_dir), shingle=4, percent=80)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold four fifths or more of a benchmark item, in any order, and the item."""
    leaks = benchmark_overlap.benchmark_overlap(documents(spark, tables_dir), benchmark(spark, tables_dir))
    return leaks.select("doc_id", "item_id", "coverage")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to a web archive and read it back: each page's record type, payload size and digest."""
    folder = scratch_path(spark, "warc")
    warc.write_warc(page_archive.page_records(pages(spark, tables_dir), date="2026-02-01T00:00:00Z"), folder)
    page_id = {c: F.regexp_extract(c, r"(-?\d+)$", 1).try_cast("long") for c in ("record_id", "refers_to")}
    return warc.read_warc(spark, folder).select(
        page_id["record_id"].alias("page_id"), F.coalesce(F.octet_length("payload").cast("long"), "payload_length").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type", page_id["refers_to"].alias("refers_to"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the documents with a known one."""
    docs = documents(spark, tables_dir)
    known = docs.where(fold("doc_id", 3) != 1).select("doc_id", "lang")
    model = language.train_language_model(bounded_sample(docs, known, TRAINING_ROWS))
    return language.identify_languages(docs, model).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(fold("doc_id", 4) != 2).select("doc_id", F.col("quality").alias("label"))
    model = quality_model.train_quality_model(bounded_sample(docs, labels, TRAINING_ROWS))
    return quality_model.score_quality(docs, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_text(pages(spark, tables_dir)).withColumn("n_chars", F.char_length("text").cast("long"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the eight directions in which all of them vary most, each scaled to variance 1."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings")).select("vec_id", F.col("embedding").alias("vector"))
    return whitening.whiten_embeddings(vectors)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix with set shares for each source takes."""
    return mixing.mix_sources(documents(spark, tables_dir)).select("doc_id", "size", "source_size", "target", "taken")
