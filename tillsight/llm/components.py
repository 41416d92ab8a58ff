"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.session import new_state_dir


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """``links`` of (node, other) with ``low``, the smallest of a node's links and itself.

    Both sides of the join come fresh out of a shuffle of their own, so that Spark can
    split a node with very many links over several tasks.
    """
    low = links.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    return links.join(low.withColumnRenamed("node", "low_node"),
                      F.col("node") == F.col("low_node")).drop("low_node")


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """The component of every node that has an edge to another node.

    ``edges`` holds pairs of longs. Returns ``node`` and ``component``, the smallest node
    reachable. Each round links every node to the smallest of its neighbours, first
    for the larger ones and then for the smaller ones, until only stars are left; the
    number of rounds grows with the logarithm of the graph's size. Rounds are written to
    shared storage, so a lost executor costs one round at most. Nulls and self-links
    are ignored.
    """
    spark = edges.sparkSession
    folder = new_state_dir(spark, "components")

    def stored(table: DataFrame, round_no: int) -> tuple[DataFrame, tuple]:
        path = f"{folder}/{round_no}"
        table.write.parquet(path)
        table = spark.read.schema("node long, other long").parquet(path)
        check = F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
        return table, tuple(table.agg(F.count(F.lit(1)), check).first())

    a, b = F.col(left).cast("long"), F.col(right).cast("long")
    tree, state = stored(
        edges.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .distinct(), 0)
    round_no = 1
    while state[0]:
        both = tree.unionByName(tree.select(F.col("other").alias("node"),
                                            F.col("node").alias("other")))
        large = (_smallest_neighbour(both).filter("other > node")
                 .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
        small = _smallest_neighbour(large)
        small = (small.filter("other > low")
                 .select(F.col("other").alias("node"), F.col("low").alias("other"))
                 .unionByName(small.select("node", F.col("low").alias("other")))
                 .distinct())
        before = state
        tree, state = stored(small, round_no)
        round_no += 1
        if state == before:
            break
    return tree.select("node", F.col("other").alias("component")).unionByName(
        tree.select("other", "other").distinct().toDF("node", "component"))
