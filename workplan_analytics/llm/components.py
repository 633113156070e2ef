"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workplan_analytics.llm.storage import keep


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``id, component``: each linked id with the smallest id it can reach.

    ``links`` has two id columns, in any direction and with repeats; pairs of
    equal ids are ignored. In each round every node joins the neighbour (or
    itself) that comes first, by id in the first round and in a new random
    order in each later one, and the links move to the joined nodes. A star
    around its smallest id vanishes at once, and any graph is expected to lose
    a constant share of its nodes, so the rounds grow with the logarithm of the
    longest path. No node's neighbours are ever gathered in one place.
    """
    a, b = links.columns
    edges = keep(spark, links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a != b").distinct(), "links")
    joined: DataFrame | None = None
    turn = 0
    while not edges.isEmpty():
        def rank(node: str, turn: int = turn) -> Column:
            return F.struct((F.xxhash64(node, F.lit(turn)) if turn else F.lit(0)).alias("order"), F.col(node).alias("node"))

        both = edges.union(edges.select("b", "a"))
        step = keep(spark, both.groupBy("a").agg(F.min(rank("b")).alias("first")).select(
            F.col("a").alias("node"), F.least("first", rank("a"))["node"].alias("to")), "component-step")
        to_a = step.select(F.col("node").alias("a"), F.col("to").alias("to_a"))
        to_b = step.select(F.col("node").alias("b"), F.col("to").alias("to_b"))
        edges = keep(spark, edges.join(to_a, "a").join(to_b, "b").where("to_a != to_b").select(
            F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
        joined = step.withColumnRenamed("node", "id") if joined is None else joined.join(
            step.withColumnRenamed("to", "next"), joined["to"] == step["node"], "left").select(
            "id", F.coalesce("next", "to").alias("to"))
        turn += 1
    if joined is None:
        return edges.toDF("id", "component")
    joined = keep(spark, joined, "components")
    return joined.join(joined.groupBy("to").agg(F.min("id").alias("component")), "to").select("id", "component")
