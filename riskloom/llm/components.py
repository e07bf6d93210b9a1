"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from riskloom.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node it can reach.

    ``links`` has two long columns, ``a`` and ``b``; nodes without links do not appear in the result
    (``node``, ``component``).  Links are re-hung from larger to smaller nodes until every component is a
    star around its smallest node, which takes a number of steps that grows with the logarithm of the
    number of nodes.  Every step works on joins and sums alone, so a node may have any number of links.
    """
    shared_dir(links.sparkSession)  # checkpoints need the shared folder
    edges = (links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .where("u != v").distinct().checkpoint())
    state = None
    while True:
        # Every larger neighbour of a node moves to the smallest in its neighbourhood.
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hung = (both.where("v > u").join(least, "u")
                .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        # Then each node's smaller neighbours, and the node itself, move to the smallest of them.
        least = hung.groupBy("u").agg(F.min("v").alias("m"))
        edges = (hung.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = now
