"""Connected components of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchline.session import new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: every node points its larger neighbours to its
    smallest one, then all of its smaller neighbours. Chains of any length shrink in a few
    rounds, and there is no limit on their number. Steps are grouped minima and equi-joins, so
    a node with very many links is never gathered. Each round is written to the shared work
    folder. Nulls and links of a node to itself are ignored.
    """
    spark, folder = links.sparkSession, new_work_dir(links.sparkSession, "components")
    edges = (links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    turn, before = 0, None
    while True:
        path = f"{folder}/{turn}"
        edges.write.parquet(path)
        edges = spark.read.schema(edges.schema).parquet(path)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        turn, before = turn + 1, state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = (both.join(least, "a").where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = (large.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
