"""Trees given as parent links, walked by doubling.

Every row points to its parent; a chain climbs until a row whose parent is
NULL or does not exist (a top). In each round all pointers jump twice as far,
so a chain of a thousand rows takes ten rounds and a table of rows stays a
table of rows: no list of all ancestors is built. Chains may run into a loop.
Every round is written to the shared folder, which cuts the lineage and lets
the job go on when an executor is lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workplan_analytics.session import stored

Merge = Callable[[DataFrame, list[str]], DataFrame]


def parent_links(rows: DataFrame, parent: str, label: str | None = None) -> DataFrame:
    """``node, parent, label`` for each ``id`` once; the parent is NULL where
    it does not exist."""
    ids = rows.select(F.col("id").alias("_known")).distinct()
    text = F.col(label) if label else F.lit(None).cast("string")
    links = rows.select(F.col("id").alias("node"), F.col(parent).alias("_parent"), text.alias("label")).dropDuplicates(["node"])
    return links.join(ids, links["_parent"] == ids["_known"], "left").select("node", F.col("_known").alias("parent"), "label")


def unlabelled(links: DataFrame) -> DataFrame:
    """The links without labels, for walks that need no path."""
    return links.withColumn("label", F.lit(None).cast("string"))


def climb(links: DataFrame) -> DataFrame:
    """``node, top, steps, path``: the top of each node, how far away it is
    and the labels from the top down to the node, joined by '/'. All but the
    node are NULL where the chain runs into a loop."""
    start = links.select("node", F.col("parent").alias("jump"), F.when(F.col("parent").isNull(), F.col("node")).alias("top"),
                         F.col("parent").isNotNull().cast("long").alias("steps"), F.col("label").alias("path"))
    rows = stored(start, "tree-climb")
    left = rows.where("top IS NULL").count()
    while left:
        ahead = rows.select(F.col("node").alias("_at"), F.col("jump").alias("_jump"), F.col("top").alias("_top"),
                            F.col("steps").alias("_steps"), F.col("path").alias("_path"))
        moved = rows.where("top IS NULL").join(ahead, F.col("jump") == F.col("_at")).select(
            "node", F.col("_jump").alias("jump"), F.col("_top").alias("top"), (F.col("steps") + F.col("_steps")).alias("steps"),
            F.concat("_path", F.lit("/"), "path").alias("path"))
        rows = stored(rows.where("top IS NOT NULL").unionByName(moved), "tree-climb")
        before, left = left, rows.where("top IS NULL").count()
        # Some node is at every distance up to the longest, so a round that
        # reaches no further top leaves nothing but loops.
        if left == before:
            break
    reached = F.col("top").isNotNull()
    return rows.select("node", "top", F.when(reached, F.col("steps")).alias("steps"), F.when(reached, F.col("path")).alias("path"))


def loops(links: DataFrame, climbed: DataFrame) -> DataFrame:
    """``node, loop``: the nodes that are their own ancestors, with the least
    node of their loop."""
    lost = climbed.where("top IS NULL").select("node")
    rows = stored(links.join(lost, "node", "left_semi").select("node", F.col("parent").alias("jump"), F.col("node").alias("loop")),
                  "tree-loops")
    size, reach = rows.count(), 1
    while reach < size:
        ahead = rows.select(F.col("node").alias("_at"), F.col("jump").alias("_jump"), F.col("loop").alias("_loop"))
        rows = stored(rows.join(ahead, F.col("jump") == F.col("_at")).select(
            "node", F.col("_jump").alias("jump"), F.least("loop", "_loop").alias("loop")), "tree-loops")
        reach *= 2
    # After so many steps every pointer is inside a loop, and all of it is hit.
    return rows.join(rows.select(F.col("jump").alias("node")).distinct(), "node", "left_semi").select("node", "loop")


def subtree_totals(links: DataFrame, values: DataFrame, merge: Merge) -> DataFrame:
    """``values`` added up over each node and all nodes below it.

    ``values`` has a ``node`` and further columns, which ``merge(rows, keys)``
    adds up under the same names. Nodes without any value in their subtree have
    no row. The nodes of a loop are below each other, so they share one total.
    """
    ring = stored(loops(links, climb(unlabelled(links))), "tree-loops")

    def to_ring(rows: DataFrame, column: str) -> DataFrame:
        of = ring.select(F.col("node").alias("_node"), F.col("loop").alias("_loop"))
        return rows.join(of, rows[column] == of["_node"], "left").withColumn(column, F.coalesce("_loop", column)).drop("_node", "_loop")

    outside = links.where("parent IS NOT NULL").join(ring, "node", "left_anti").select("node", F.col("parent").alias("jump"))
    jumps = stored(to_ring(outside, "jump"), "tree-jumps")
    known = values.join(links.select("node"), "node", "left_semi")
    totals = stored(merge(to_ring(known, "node"), ["node"]), "tree-totals")
    while not jumps.isEmpty():
        # The nodes from 2^k to 2^(k+1) - 1 steps below are those that have
        # summed up their own 2^k levels and whose pointer ends here.
        passed = totals.join(jumps, "node").drop("node").withColumnRenamed("jump", "node")
        totals = stored(merge(totals.unionByName(passed), ["node"]), "tree-totals")
        ahead = jumps.select(F.col("node").alias("_at"), F.col("jump").alias("_jump"))
        jumps = stored(jumps.join(ahead, F.col("jump") == F.col("_at")).select("node", F.col("_jump").alias("jump")), "tree-jumps")
    members = to_ring(links.select("node", F.col("node").alias("_group")), "_group")
    return members.join(totals.withColumnRenamed("node", "_total_of"), F.col("_group") == F.col("_total_of")).drop("_group", "_total_of")
