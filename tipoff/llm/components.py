"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.session import stage


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for each node in ``links`` (a, b): the component is its smallest node.

    In turn, every node's larger neighbours and then its smaller ones are linked to the
    least of them, until each node is linked to its component alone. A node of many
    links is only ever counted by partial minima and joined.
    """
    edges = stage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), spark, "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        # Larger neighbours.
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = edges.where("a != b").distinct()
        edges = stage(edges, spark, "links")
        # Smaller neighbours, and the node itself.
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = stage(edges.where("a != b").distinct(), spark, "links")
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.toDF("node", "component").union(roots)
