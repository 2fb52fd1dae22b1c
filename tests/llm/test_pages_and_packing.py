"""Packing, page extraction, web archives and URL lists on small tables made up for the tests."""

import datetime as dt
import gzip
import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickmetry.llm import packing, page_archive, page_text, url_lists, warc
from clickmetry.llm.html_blocks import parse_page
from clickmetry.llm.queries import TOKENIZER
from clickmetry.llm.tokens import word_encoder


def test_packed_ids_are_those_of_the_tokenizer(spark):
    texts = [None, "", "don't WE'RE 12ab3", "<|endoftext|> a", "a\x1cb 日本語 İ ½", "Ünï cödé—“x”", "word " * 5000, "é é"]
    docs = spark.createDataFrame([(None if i == 3 else i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    pieces = packing.pack_sequences(docs, TOKENIZER, length=64).toPandas()
    tokenizer = word_encoder(TOKENIZER).tokenizer
    for i, text in enumerate(texts):
        own = pieces[pieces.doc_id.isna() if i == 3 else pieces.doc_id == i].sort_values("start")
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for number, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() == 64 or number == pieces.sequence_id.max()
    assert packing.pack_sequences(docs.limit(0), TOKENIZER).count() == 0


def test_hilbert_curve_visits_neighbours():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = packing.hilbert_keys(grid, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_page_text_leaves_out_what_surrounds_the_article(spark):
    html = ('<html><head><title>t</title><style>p{}</style></head><body><nav><a>Menu</a></nav><header>Top</header><div class="ad">Buy</div>'
            '<article><header><h1>Head &amp; more</h1></header><p>One <b>two<br>three<p>Four\n  five<script>"</p>"</script>'
            '<form>Mail</form><div class="comments"><p>First!</p></div></article><aside>Side</aside><footer>End</footer>')
    pages = spark.createDataFrame([(1, "http://a.b/c", html), (2, None, None), (3, "x", ""), (4, "http://a.b", "plain <3 text &lt;b>")],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert got == {1: "Head & more\n\nOne two three\n\nFour five", 2: "", 3: "", 4: "plain <3 text <b>"}


@pytest.mark.parametrize("html", [
    "<html class=no-sidebar><body class='right-sidebar' style='display:none'>{}</body></html>",
    "<body><form id=aspnet>{}</form></body>",
    "<body><div class='page has-sidebar'>{}</div><div class=footer>End</div></body>",
    "<body><div class='with menu'><article>{}</article></div><p>Left and right</p><div class=related>" + "<p>Another story" * 9 + "</div></body>",
    "<body>{}<div class=related><article>Teaser</article></div></body>",
])
def test_wrappers_do_not_cut_the_article(html):
    page = parse_page(html.format("<p>It rained all day in the old town.</p><form>Mail</form><div class=share>Share</div>"))
    assert page_text.main_text(page, set()) == "It rained all day in the old town."


@pytest.mark.parametrize("name, stays", [("share-price", True), ("related-work", True), ("search-term", True), ("menu-prices", True), ("notice-period", True),
                                         ("share-buttons", False), ("related-posts", False), ("site-menu", False), ("cookie-notice", False), ("comment-list", False)])
def test_names_count_where_they_end(spark, name, stays):
    html = f"<article><h1>Head</h1><p>{'Text of the article. ' * 9}</p><p class='x {name}'>A line.</p></article>"
    assert ("A line." in page_text.main_text(parse_page(html), set())) == stays


def test_branches_that_a_site_repeats_are_cut(spark):
    html = "<body><div class=box><p>Read our rules here</div><div class=text><p>Story number {0}<p>It has part {0}</div></body>"
    pages = spark.createDataFrame([(i, f"https://www.site.org/{i}", html.format(i)) for i in range(30)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_text.extract_text(pages).collect()} == {i: f"Story number {i}\n\nIt has part {i}" for i in range(30)}


def test_misnested_markup():
    page = parse_page('<div><p>a<div>b</p></div></div><ul><li>c<ul><li>d</ul><li>e</ul><table><tr><td>f<td>g<tr><td>h</table><!-- x <p>y')
    assert [text for _, text in page.blocks] == list("abcdefgh")


def test_archive_round_trip(spark, tmp_path):
    long = "é" * 600
    pages = spark.createDataFrame([(1, "http://a", long), (2, "http://b\r\nX: 1", long), (3, None, "short"), (4, "http://c", "short"), (5, "http://d", None)],
                                  "page_id long, url string, html string")
    path = f"file://{tmp_path}/pages"
    warc.write_warc(page_archive.page_records(pages, "2026-01-01T00:00:00Z"), path)
    got = {int(r.record_id.split(":")[-1]): r for r in warc.read_warc(spark, path).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", "urn:page:2"), **{i: ("response", None) for i in (2, 3, 4, 5)}}
    assert bytes(got[2].payload).decode() == long and got[1].payload is None and got[1].payload_length == 1200
    assert got[1].payload_digest == hashlib.sha1(long.encode()).hexdigest()
    heads = warc.read_warc(spark, path, payloads=False)
    assert heads.where("record_type = 'revisit'").count() == 1
    assert heads.where("target_uri LIKE 'http://c%'").select("payload", "payload_length").collect() == [(None, 5)]
    assert heads.where(F.col("payload_length") > 5).count() == 2


def test_archives_of_other_writers(spark, tmp_path):
    record = warc.record_bytes({"record_id": "urn:x:1", "record_type": "response", "target_uri": "http://x", "date": None, "refers_to": None,
                                "payload_digest": None, "payload": b"y" * 9000, "payload_length": 9000})
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    (tmp_path / "one.warc.gz").write_bytes(gzip.compress(info) + gzip.compress(record) * 3)
    got = warc.read_warc(spark, f"file://{tmp_path}")
    assert sorted((r.record_type, r.payload and len(r.payload)) for r in got.collect() if r.record_type == "response") == [("response", 9000)] * 3
    assert got.where("record_type = 'warcinfo'").count() == 1
    texts = {"warcinfo": b"hi", "conversion": b"HTTP/ is how this text begins\r\n\r\n" + b"z" * 9000, "resource": b"\x00\xff", "metadata": b"a: b\r\n"}
    (tmp_path / "two").mkdir()
    (tmp_path / "two" / "two.warc.gz").write_bytes(b"".join(warc.gzip_member(
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nContent-Type: text/plain\r\nContent-Length: {len(text)}\r\n\r\n".encode() + text + b"\r\n\r\n")
        for kind, text in texts.items()))
    for payloads in (True, False):
        rows = warc.read_warc(spark, f"file://{tmp_path}/two", payloads).collect()
        assert {r.record_type: (r.payload and bytes(r.payload), r.payload_length) for r in rows} == {
            kind: (text if payloads else None, len(text)) for kind, text in texts.items()}
    (tmp_path / "two" / "two.warc.gz").unlink()
    (tmp_path / "two").rmdir()
    assert os.listdir(tmp_path) == ["one.warc.gz"]


@pytest.mark.parametrize("day, lists", [(1, []), (2, ["bad"]), (5, []), (8, ["bad"]), (20, ["bad", "old"])])
def test_lists_count_as_of_the_fetch(spark, day, lists):
    at = lambda d: dt.datetime(2026, 1, d)
    changes = spark.createDataFrame([("bad", "Evil.org", "add", at(2)), ("bad", "evil.org", "remove", at(5)), ("bad", "evil.org/", "add", at(8)),
                                     ("bad", "evil.org", "add", at(9)), ("old", "a.evil.org/x", "add", at(10)), (None, "evil.org", "add", at(1)),
                                     ("bad", "vil.org", "add", at(1))], "list string, entry string, action string, changed_at timestamp_ntz")
    captures = spark.createDataFrame([(1, "https://u@a.EVIL.org:80/x/y?q", at(day)), (2, None, at(day)), (3, "http://good.org/", None)],
                                     "page_id long, url string, fetched_at timestamp_ntz")
    got = {r.page_id: (r.blocked, r.lists) for r in url_lists.match_lists(captures, changes).collect()}
    assert got == {1: (bool(lists), lists), 2: (False, []), 3: (False, [])}
