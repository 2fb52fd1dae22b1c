"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmetry.runtime import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``edges (a, b)``: the smallest id that can be reached.

    Alternates two steps until nothing changes. Each node first points its larger
    neighbours, then its smaller ones, to the least id it sees. The number
    of turns grows with the logarithm of the largest component. Neighbours are
    reduced to their minimum before the shuffle, and the minima are dealt out anew before they are joined to the
    links, as adaptive execution splits a hub's links only if both sides come straight from a shuffle.
    Rows with a NULL end are left out; a row that links a node to itself makes a
    component of its own.
    """
    checkpoint_root(edges.sparkSession)
    tasks = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    nodes = links.select("a").union(links.select(F.col("b").alias("a"))).distinct()
    links, before = links.where("a <> b"), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")).repartition(tasks)
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = links.groupBy("a").agg(F.min("b").alias("least")).repartition(tasks)
        links = (links.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
                 .where("a <> b").distinct().checkpoint())
        now = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (nodes.join(links, "a", "left")
            .select(F.col("a").alias("id"), F.coalesce("b", "a").alias("component")))
