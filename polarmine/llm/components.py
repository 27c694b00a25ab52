"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarmine.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (columns ``a`` and ``b``) that is not its own root.

    The root is the smallest node of the component.  In each round every node
    first hands its larger neighbours, then its smaller ones, to the smallest node
    it knows, until each component is a star around its root.  Every round is
    written, so the plan does not grow.
    """
    stars = written(_oriented(edges), "edges")
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = (both.join(least, "a").where(F.col("b") > F.col("a"))
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
        larger = _oriented(larger)
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = written(_oriented(smaller.unionByName(least.withColumnRenamed("low", "b"))), "edges")
        seen = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if seen == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = seen


def _oriented(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node."""
    return (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .where(F.col("a") != F.col("b")).distinct())
