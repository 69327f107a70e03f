"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from particula.llm.storage import discard, written


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node that has an edge the smallest node it can reach.

    `edges` has long columns `a` and `b`; direction, repeats and loops do not matter, and
    edges with a null end are ignored. Returns `node` and `component` for every node except
    each component's smallest. Alternating large-star and small-star steps shrink every
    component to a star around its smallest node in about log(nodes) steps. Each step is an
    aggregate and a join over the edges, written once; only a checksum reaches the driver.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = written(edges, "edges"), None
    while True:
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before or now[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, last = now, edges
        edges = written(_small_star(_large_star(edges).distinct()).distinct(), "edges")
        discard(last)
