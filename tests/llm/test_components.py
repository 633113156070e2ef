import random

from workplan_analytics.llm.components import components


def smallest_reachable(links):
    parent = {x: x for pair in links for x in pair}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in parent}


def test_random_graph_path_and_star(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(130)]
    links += [(1000 + i, 1001 + i) for i in range(60)]
    links += [(2000, 2001 + i) for i in range(50)] + [(2000, 2001)]
    links = [(a, b) for a, b in links if a != b]
    found = components(spark, spark.createDataFrame(links + [(7777, 7777)], "x long, y long")).collect()
    assert {r.id: r.component for r in found} == smallest_reachable(links)
    assert len(found) == len({r.id for r in found})


def test_no_links(spark):
    assert components(spark, spark.createDataFrame([], "x long, y long")).count() == 0
