"""Archive crawled pages as WARC records, with equal payloads stored once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmetry.runtime import scratch_path


def page_records(pages: DataFrame, date: str, least_bytes: int = 1000) -> DataFrame:
    """A WARC record for every row of ``pages`` (``page_id, url, html``).

    The payload is the html in UTF-8; NULL counts as empty. Among equal payloads of ``least_bytes`` or more, the
    largest ``page_id`` is a response and the others revisit it. An empty table gives no records.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    sized = (pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
             .withColumns({"payload_digest": F.sha1("payload"), "payload_length": F.octet_length("payload").cast("long")}))
    shared = (sized.where(F.col("payload_length") >= least_bytes).groupBy("payload_digest")
              .agg(F.max("page_id").alias("first"), F.count("payload_digest").alias("copies")).where("copies > 1").drop("copies"))
    folder = scratch_path(pages.sparkSession, "repeated-payloads")  # as a table its size is known: a small one is sent to the pages, for a
    shared.write.parquet(folder)  # large one adaptive execution can split the copies of one page
    shared = pages.sparkSession.read.schema("payload_digest string, first long").parquet(folder)
    joined = sized.join(shared, "payload_digest", "left")
    revisit = F.col("first") != F.col("page_id")
    name = F.lit("urn:page:")
    return joined.select(
        F.concat(name, "page_id").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.lit(date).alias("date"), F.when(revisit, F.concat(name, "first")).alias("refers_to"),
        "payload_digest", "payload_length", F.when(F.coalesce(revisit, F.lit(False)), None).otherwise(F.col("payload")).alias("payload"))
