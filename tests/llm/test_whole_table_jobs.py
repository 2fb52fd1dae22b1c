"""Jobs whose result for a row depends on all rows: whitening, the trie of conversation beginnings and source mixes."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickmetry.llm import (benchmark_overlap, compression, language, mixing, near_duplicates, packing, page_archive, page_text, prefix_trie,
                            quality_model, queries, secrets, warc, whitening)
from clickmetry.llm.slots import Slots

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


# ---------------------------------------------------------------- whitening

def vectors(spark, rows):
    return spark.createDataFrame([(i, r, "x") for i, r in enumerate(rows)], "vec_id long, vector array<float>, n string")


def test_components_equal_those_of_a_plain_solver(spark):
    random = np.random.default_rng(5)
    rows = (random.normal(size=(300, 12)) * np.linspace(0.1, 1, 12)).astype(np.float32).tolist()
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0, 2.0]]
    got = whitening.whiten_embeddings(vectors(spark, odd + rows + rows[:3])).toPandas()
    assert sorted(got["vec_id"].unique()) == list(range(6, 309)) and len(got) == 303 * 8
    x = np.floor(1024 * np.array(rows + rows[:3])).astype(int) + 100_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ axes[:, :-9:-1] / np.sqrt(values[:-9:-1])
    places = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(places), np.abs(expected), atol=1e-8)
    assert np.allclose(got.groupby("component")["explained"].first(), values[:-9:-1] / values.sum())
    n, sums = len(x), x.sum(axis=0)
    assert got[got["component"] == 1].sort_values("vec_id")["deviation"].tolist() == [int(((n * r - sums) ** 2).sum()) for r in x]
    assert got["identity_error"].max() < 1e-9


def test_repeated_eigenvalues_and_flat_directions(spark):
    corners = [[a, b, 0.5, a] for a in (-1.0, 1.0) for b in (-np.sqrt(2), np.sqrt(2))]  # two equal variances, two directions without any
    got = whitening.whiten_embeddings(vectors(spark, np.float32(corners).tolist())).toPandas()
    assert got["component"].max() == 2 and got["identity_error"].max() < 1e-3
    assert whitening.whiten_embeddings(vectors(spark, [[1.0, 2.0]] * 3)).count() == 0


def test_large_entries_stay_exact(spark):
    rows = [[float(1 << 40), 1.0], [0.0, 2.0], [-float(1 << 41), 5.0]]
    model = whitening.fit_components(vectors(spark, rows))
    assert model.sums == [int(1024 * sum(r[i] for r in rows)) for i in (0, 1)]
    assert len(model.eigenvalues) == 2 and model.eigenvalues[1] > 0


def test_polynomial_and_its_roots(spark):
    matrix = [[2, 1, 0], [1, 2, 0], [0, 0, 3]]  # roots 3, 3 and 1
    polynomial = whitening.exact_polynomial(spark, matrix)
    assert polynomial == [-9, 15, -7, 1]
    assert [round(float(r), 12) for r in whitening.largest_roots(polynomial, 8)] == [3, 3, 1]


# ---------------------------------------------------------------- conversations

def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out = {}
    for node in sorted(members, key=len, reverse=True):
        ids = members[node]
        below = [out[c] for c in children[node]]
        saved = (len(ids) - 1) * len(WORDS.findall(node[-1][1])) if node else 0
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
        out[node] = (ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(below), sum(b[5] for b in below) or 1,
                     saved + sum(b[6] for b in below), hashlib.sha256(ends.encode()).hexdigest())
    return sorted(out.values())


def test_trie_equals_a_plain_one(spark):
    random = np.random.default_rng(2)  # made-up turns from few texts, so that many conversations begin alike
    texts = ["", "one word", "a  b\tc", "é 日本", "x " * 5000]
    conversations = {int(i): tuple(("user" if t % 2 else "", texts[random.integers(len(texts))]) for t in range(random.integers(0, 7))) for i in range(-20, 180)}
    conversations |= {i: conversations[3] + (("user", "one word"),) * 60 for i in range(1000, 1100)}  # many long copies
    rows = [(i, t or None, role or None, text or None, "x") for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, depth string")
    everyone = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    assert sorted(map(tuple, prefix_trie.prefix_trie(turns, everyone).collect())) == plain_trie(conversations)
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_slots_are_minimal_and_tell_strangers():
    keys = np.random.default_rng(1).integers(-1 << 63, 1 << 63, (2, 5000))
    slots = Slots(*keys[:, :4000])
    assert sorted(slots.find(*keys[:, :4000])) == list(range(4000))
    assert (slots.find(*keys[:, 4000:]) == -1).all()
    with pytest.raises(ValueError):
        Slots(np.zeros(2, np.int64), np.zeros(2, np.int64))


# ---------------------------------------------------------------- mixes

def test_targets_stop_at_three_times_a_source(spark):
    sources = spark.createDataFrame([("a", 100), ("b", 10), ("c", 1000), (None, 5)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    # 1,115 words: b and the nameless source reach 30 and 15, the rest is shared 1 to 3, of which a reaches 267.5.
    assert got == pytest.approx({"a": 267.5, "b": 30, "c": 802.5, None: 15})


def test_mix_reaches_its_targets(spark):
    random = np.random.default_rng(4)
    rows = [(i, "abcde"[min(i % 9, 4)] if i % 50 else None, "w " * int(random.lognormal(4, 1.2)), "x") for i in range(3000)]
    rows += [(9000, "a", None, "x"), (9001, "b", "", "x")] + [(9002, "c", "ten words " * 5, "x")] * 700
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size string")
    got = mixing.mix_sources(docs).toPandas()
    assert len(got) == len(rows) and got["size"].sum() == sum(len((t or "").split()) for *_, t, _ in rows)
    assert (got["taken"] == got["copies"] * got["size"]).all() and got["copies"].between(0, 3).all()
    by_source = got.groupby("source", dropna=False).agg(size=("size", "sum"), source_size=("source_size", "max"), target=("target", "max"), taken=("taken", "sum"))
    assert (by_source["size"] == by_source["source_size"]).all()
    assert by_source["target"].sum() == pytest.approx(by_source["size"].sum())
    assert (abs(by_source["taken"] / by_source["target"] - 1) < 0.01).all()
    again = mixing.mix_sources(docs.repartition(5)).toPandas()
    order = ["doc_id", "size", "taken"]
    assert got[order].sort_values(order).to_numpy().tolist() == again[order].sort_values(order).to_numpy().tolist()


# ---------------------------------------------------------------- empty tables

def test_empty_tables_give_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    languages = language.train_language_model(docs)
    quality = quality_model.train_quality_model(docs.withColumn("label", F.lit(1)))
    warc.write_warc(page_archive.page_records(pages, date="2026-02-01T00:00:00Z"), f"{tmp_path}/archive")
    results = [packing.pack_sequences(docs, queries.TOKENIZER), secrets.find_secrets(docs), compression.quality_rules(docs), near_duplicates.near_duplicates(docs),
               benchmark_overlap.benchmark_overlap(docs, docs.withColumn("item_id", F.lit(1))), language.identify_languages(docs, languages),
               quality_model.score_quality(docs, quality), page_text.extract_text(pages), warc.read_warc(spark, f"{tmp_path}/archive"),
               whitening.whiten_embeddings(vectors(spark, [])), mixing.mix_sources(docs)]
    assert [r.count() for r in results] == [0] * len(results)
    some = spark.createDataFrame([(1, "some text"), (None, None)], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language.identify_languages(some, None).collect()} == {("und", 0.0)}
    assert [r.score for r in quality_model.score_quality(some, None).collect()] == [0.5, 0.5]
