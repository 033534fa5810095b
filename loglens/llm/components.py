"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.storage import materialize


def with_least_neighbour(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a").withColumn("least", F.least("a", "least"))


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)`` but the roots, which
    are the least nodes of their components.

    Links are rehung in turns, larger neighbours and then smaller ones to the
    least neighbour, until only stars around roots are left; the number of turns
    grows with the logarithm of the nodes. Each turn is written out, so a lost
    executor repeats one turn at most.
    """
    spark = links.sparkSession
    edges = materialize(spark, links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = with_least_neighbour(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        near = with_least_neighbour(large.distinct())
        small = near.select("b", "least").union(near.select("a", "least")).toDF("a", "b").filter("a <> b")
        edges = materialize(spark, small.distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.toDF("node", "root")
        before = now
