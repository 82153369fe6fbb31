"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwise.llm.shared import hot_values, join_salted, stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for each node of ``links`` (``a``, ``b``, both long).

    Links are first redirected downwards until each node has one smaller
    neighbour.  The resulting trees are then flattened, halving their depth
    each time.  Links in either direction, repeated ones and loops are fine;
    an empty table gives no rows.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    while True:
        edges = stored(edges.distinct(), "links")
        lowest = edges.groupBy("high").agg(F.min("low").alias("lowest"), F.count("*").alias("n"))
        several = lowest.where("n > 1").select("high", "lowest")
        if several.isEmpty():
            break
        redirected = edges.join(several, "high").where("low > lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
        edges = lowest.select("high", F.col("lowest").alias("low")).unionAll(redirected)

    trees = edges
    while True:
        # Where "low" is itself below another node, go on from there.
        inner = trees.select(F.col("high").alias("low"), F.col("low").alias("lower"))
        above = trees.select("low").distinct()
        inner = inner.join(above, "low", "left_semi")
        if inner.isEmpty():
            break
        hot = hot_values(trees, "low")
        trees = stored(
            join_salted(trees, inner, "low", "high", hot).select("high", F.coalesce("lower", "low").alias("low")), "trees"
        )
    roots = trees.select(F.col("low").alias("node")).distinct().withColumn("component", F.col("node"))
    return trees.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(roots)
