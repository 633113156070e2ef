"""Trees by doubling against walks over single chains."""

import random

from pyspark.sql import functions as F

from workplan_analytics.operators.hierarchy import climb, loops, parent_links, subtree_totals


def total(rows, keys):
    return rows.groupBy(*keys).agg(F.sum("n").alias("n"))


def links_of(spark, parents):
    rows = spark.createDataFrame([(i, p, str(i)) for i, p in parents.items()], "id long, up long, name string")
    return parent_links(rows, "up", "name").cache()


def walk(parents, node):
    """The node and its ancestors, and whether the chain ends."""
    chain = []
    while node in parents and node not in chain:
        chain.append(node)
        node = parents[node]
    return chain, node not in chain


def test_random_trees_with_loops(spark):
    rng = random.Random(4)
    parents = {i: rng.choice([None, 999, *range(60), *range(60)]) for i in range(60)} | {60 + i: 59 + i for i in range(30)}
    links = links_of(spark, parents)
    climbed = climb(links).cache()
    want = {}
    for node in parents:
        chain, ends = walk(parents, node)
        want[node] = (chain[-1], len(chain) - 1, "/".join(map(str, reversed(chain)))) if ends else (None, None, None)
    assert {r.node: (r.top, r.steps, r.path) for r in climbed.collect()} == want

    on_loop = {n: min(walk(parents, n)[0]) for n in parents if not walk(parents, n)[1] and n in walk(parents, parents[n])[0]}
    assert on_loop and {r.node: r.loop for r in loops(links, climbed).collect()} == on_loop

    values = {n: n + 1 for n in parents if n % 3}
    found = subtree_totals(links, spark.createDataFrame(list(values.items()), "node long, n long"), total)
    sums = {}
    for node, n in values.items():
        for above in walk(parents, node)[0]:
            sums[above] = sums.get(above, 0) + n
    assert {r.node: r.n for r in found.collect()} == sums


def test_long_loop_keeps_one_row_for_each_node(spark):
    size = 1000
    links = links_of(spark, {i: (i + 1) % size for i in range(size)} | {size: 0})
    found = subtree_totals(links, spark.range(size + 1).select(F.col("id").alias("node"), F.lit(1).alias("n")), total)
    assert {(r.node, r.n) for r in found.collect()} == {(i, size + 1) for i in range(size)} | {(size, 1)}


def test_no_rows(spark):
    links = links_of(spark, {1: None}).limit(0)
    assert climb(links).count() == 0
    assert subtree_totals(links, spark.createDataFrame([], "node long, n long"), total).count() == 0
