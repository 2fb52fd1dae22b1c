"""Main text of web pages, with the help of the other pages of each site.

All pages of a host are merged into a site style tree: branches with the same
tags and class names down from the root are one node. A node is important if its pages
arrange its children in different ways (entropy of its presentation), or if
its texts differ from page to page (one less the mean entropy of its texts over the
pages). Menus and notices that a site repeats on every page score low on both, and
their branches are cut from each page. What HTML itself marks as standing beside the
article goes too.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmetry.llm.html_blocks import Page, hash_text, parse_page
from clickmetry.runtime import scratch_path

LEAST_IMPORTANCE = 0.2
DOUBT = 2  # added to the importance, divided by the pages that share the node: few pages say little about a site


def _above(page: Page, branch: int) -> Iterator[int]:
    while not page.branches[branch].whole:
        yield branch
        branch = page.branches[branch].parent


def _site_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per page for each node's arrangement of children and each text below it."""
    for batch in batches:
        rows = set()
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            page, content = parse_page(html), hash_text(html)
            rows.update((host, b.key, True, hash_text(str(b.children)), content) for b in page.branches if not b.aside and not b.whole)
            for branch, text in page.blocks:
                value = hash_text(text)
                rows.update((host, page.branches[b].key, False, value, content) for b in _above(page, branch))
        columns = list(zip(*rows)) or [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.int64()))],
                                         names=["host", "node", "style", "value", "page"])


def repeated_branches(pages: DataFrame) -> DataFrame:
    """``host, repeated``: the nodes of each site's style tree of low importance. ``pages`` has ``host, html``.

    Equal pages count once.
    """
    seen = pages.where("host IS NOT NULL").mapInArrow(_site_nodes, "host string, node long, style boolean, value long, page long").distinct()
    each = seen.groupBy("host", "node", "style", "value").agg(F.count("page").alias("n"))
    n = F.col("n").cast("double")
    nodes = each.groupBy("host", "node").agg(
        F.sum(F.when(F.col("style"), n)).alias("pages"), F.sum(F.when(F.col("style"), n * F.log(n))).alias("arranged"),
        F.avg(F.when(~F.col("style"), F.log(n))).alias("shared"))
    scale = F.log("pages")
    presentation = 1 - F.try_divide(F.col("arranged") / F.col("pages"), scale)
    content = 1 - F.try_divide("shared", scale)
    return (nodes.where(F.greatest(presentation, content) + DOUBT / F.col("pages") < LEAST_IMPORTANCE)  # a node without text has no content to weigh
            .groupBy("host").agg(F.collect_list("node").alias("repeated")))


def main_text(page: Page, repeated: set[int]) -> str:
    """The blocks of the article, or of the whole page if it marks none, joined by blank lines."""
    blocks = [(branch, text) for branch, text in page.blocks if not page.branches[branch].aside]
    blocks = [b for b in blocks if page.branches[b[0]].article] or blocks
    own = [b for b in blocks if not any(page.branches[i].key in repeated for i in _above(page, b[0]))] if repeated else blocks
    return "\n\n".join(text for _, text in own or blocks)  # pages that are nothing but shared text stay whole


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(parse_page(html), set(nodes or ())) for html, nodes in zip(batch["html"].to_pylist(), batch["repeated"].to_pylist())]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``).

    White space inside a block is one space and character references are decoded. A NULL or empty page,
    or one without text, gives an empty text. Pages without a readable host in ``url`` are taken by themselves.
    """
    host = F.nullif(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    sites = pages.select("page_id", F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"), host.alias("host"))
    folder = scratch_path(pages.sparkSession, "repeated-branches")  # as a table its size is known, and a small one is sent to the pages
    repeated_branches(sites.select("host", "html")).write.parquet(folder)
    repeated = pages.sparkSession.read.schema("host string, repeated array<long>").parquet(folder)
    return (sites.join(repeated, "host", "left").select("page_id", "url", "html", "repeated")
            .mapInArrow(_extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"))
