"""Connected components of a graph that lives in tables, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake import storage


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest member) for every node of ``links`` (columns ``a`` and ``b``).

    Every round hangs the neighbours of each node on the smallest of them, until all
    components are stars.  Rounds grow with the logarithm of the longest path; each is
    written to the shared folder, so that no lineage builds up.
    """
    edges = _written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.where("a != b").select("a", "b").union(edges.where("a != b").select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        larger = larger.union(edges.where("a = b")).distinct()
        down = larger.groupBy("a").agg(F.min("b").alias("least"))
        edges = _written(larger.join(down, "a").select(F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("x")).select("x.a", F.col("x.least").alias("b")).distinct())
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))


def _written(edges: DataFrame) -> DataFrame:
    path = storage.fresh_dir(edges.sparkSession, "component-links")
    edges.write.parquet(path)
    return edges.sparkSession.read.parquet(path)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
