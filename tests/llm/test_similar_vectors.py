from math import acos, pi

import numpy as np

from tests.llm.test_components import smallest_reachable
from workplan_analytics.llm.similar_vectors import CODE_BITS, link_buckets, similar_vectors


def test_links_match_brute_force(spark):
    rng = np.random.default_rng(9)
    centres = rng.standard_normal((12, 32))
    x = np.concatenate([c + 0.12 * rng.standard_normal((n, 32)) for c, n in zip(centres, range(2, 60, 5))]
                       + [c + 0.28 * rng.standard_normal((4, 32)) for c in centres] + [rng.standard_normal((200, 32))])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    found = {r.vec_id: r for r in similar_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    assert len(found) == len(rows)
    got, want = np.array([found[i].n_links for i in range(len(x))]), linked.sum(1)
    assert (got <= want).all() and got.sum() >= 0.97 * want.sum()
    reach = smallest_reachable([(int(a), int(b)) for a, b in zip(*np.nonzero(linked))])
    assert np.mean([found[i].component_id == reach.get(i, i) for i in found]) >= 0.99


def test_odd_vectors(spark):
    v = [1.0, 2.0, 3.0]
    rows = [(1, v), (2, None), (3, [0.0] * 3), (4, [float("nan"), 1.0, 1.0]), (5, [None, 1.0, 1.0]), (6, [2.0, 4.0, 6.0]), (7, [1.0]), (8, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(spark, table).collect()}
    assert found == {**{i: (0, i, True) for i in range(1, 9)}, 1: (1, 1, True), 6: (1, 1, False)}
    assert similar_vectors(spark, table.limit(0)).count() == 0


def test_large_tables_find_as_many_links():
    rng = np.random.default_rng(4)
    for n in (50_000, 30_000_000):
        bits, tables = link_buckets(n, 0.9)
        differs = rng.random((1_000, CODE_BITS - 64)) < acos(0.9) / pi
        drawn = [rng.choice(CODE_BITS - 64, bits, replace=False) for _ in range(tables)]
        assert np.any([~differs[:, at].any(1) for at in drawn], axis=0).mean() > 0.975


def test_each_length_is_compared_among_itself(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (2, [2.0, 4.0, 6.0]), (3, [1.0, 2.0, 3.0, 0.0]), (4, [1.0, 2.0, 3.0, 0.1]), (5, [1.0] * 700)]
    found = similar_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (0, 5)}
