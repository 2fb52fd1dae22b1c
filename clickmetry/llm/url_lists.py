"""Test captured URLs against block lists as these stood when each page was fetched.

A list is a log of dated changes. Each addition is active until the next change of
the same entry, which turns the log into intervals. A URL is looked up under
its host, each parent domain and each folder of its path, so every match is an
equality and only the time is a range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_URL = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)(?::\d*)?([^?#]*)"


def active_intervals(changes: DataFrame) -> DataFrame:
    """``list, entry, active_from, active_to`` from ``list, entry, action, changed_at``.

    ``action`` is ``add`` or ``remove``. ``active_to`` is exclusive, and NULL for entries that still stand. Of
    changes at the same time the removal counts. Rows with a NULL or another action are left out.
    """
    known = (changes.where("list IS NOT NULL AND entry IS NOT NULL AND changed_at IS NOT NULL AND action IN ('add', 'remove')")
             .groupBy("list", F.lower(F.rtrim("entry", F.lit("/"))).alias("entry"), "changed_at").agg(F.max("action").alias("action")))
    later = Window.partitionBy("list", "entry").orderBy("changed_at")
    return (known.withColumn("active_to", F.lead("changed_at").over(later)).where("action = 'add'")
            .select("list", "entry", F.col("changed_at").alias("active_from"), "active_to"))


def lookup_keys(url: Column) -> Column:
    """Every entry that would cover the URL: its host, each parent domain, and the host with each folder of the path."""
    host = F.lower(F.regexp_extract(url, _URL, 1))
    labels, folders = F.split(host, r"\."), F.filter(F.split(F.lower(F.regexp_extract(url, _URL, 2)), "/"), lambda part: part != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(folders, lambda _, i: F.concat_ws("/", host, F.array_join(F.slice(folders, 1, i + 1), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def match_lists(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``page_id, url, fetched_at, blocked, lists, entry`` for each distinct capture (``page_id, url, fetched_at``).

    ``lists`` are the lists with an entry that covered the URL at that time, in order; ``entry`` is the longest
    such entry. A capture without a readable URL or time matches nothing.
    """
    keyed = captures.select("page_id", "url", "fetched_at", F.explode_outer(lookup_keys(F.col("url"))).alias("key"))
    spans = active_intervals(changes)
    active = (F.col("fetched_at") >= F.col("active_from")) & (F.col("active_to").isNull() | (F.col("fetched_at") < F.col("active_to")))
    return (keyed.join(spans, (keyed["key"] == spans["entry"]) & active, "left")
            .groupBy("page_id", "url", "fetched_at")
            .agg(F.sort_array(F.collect_set("list")).alias("lists"), F.max(F.struct(F.length("entry"), "entry")).alias("longest"))
            .select("page_id", "url", "fetched_at", (F.size("lists") > 0).alias("blocked"), "lists", F.col("longest.entry").alias("entry")))
