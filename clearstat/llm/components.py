"""Connected components of a link table by alternating star contractions.

Each step hangs the neighbours of every vertex on its smallest one. Steps are aggregations and
joins whose results are written to the shared scratch folder, so no task needs all links of a
well-connected vertex and a lost executor only repeats its own part of one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .blocks import materialize


def _only_stars(edges: DataFrame) -> bool:
    """Whether every vertex hangs on one centre at most, and no centre hangs on another."""
    ends = F.explode(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")),
                             F.struct(F.col("b").alias("id"), F.lit(0).alias("hangs"), F.lit(1).alias("holds"))))
    vertices = edges.select(ends.alias("v")).groupBy("v.id").agg(F.sum("v.hangs").alias("hangs"), F.max("v.holds").alias("holds"))
    return not vertices.agg(F.max(F.expr("hangs > 1 or hangs + holds > 1"))).first()[0]


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every vertex in the columns ``a`` and ``b`` of ``links``."""
    edges = materialize(spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links")
    while not _only_stars(edges):
        # Larger neighbours of each vertex move to the smallest vertex around it.
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct()
        # The vertex and its smaller neighbours move to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).filter("a <> b").distinct()
        edges = materialize(spark, small, "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(edges.select("b", "b").distinct())
