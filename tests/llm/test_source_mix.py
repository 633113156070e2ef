import pytest

from tests.llm.odd_rows import COLUMNS, ODD, documents
from workplan_analytics.llm.source_mix import mix_sources, repeat_to_mix


def expected_targets(sizes):
    """Shares by weight; what a capped source frees goes to the others."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left = {}, float(sum(sizes.values()))
    while len(target) < len(names):
        open_names = [s for s in names if s not in target]
        level = left / sum(weight[s] for s in open_names)
        over = [s for s in open_names if level * weight[s] > 3 * sizes[s]]
        for s in over or open_names:
            target[s] = 3.0 * sizes[s] if over else level * weight[s]
            left -= target[s]
    return target


def test_targets_and_budgets(spark):
    shape = {"a": (2, 10), "b": (300, 7), "Ä": (5, 30), "c": (40, 1), None: (9, 4)}
    rows, i = [], 0
    for source, (n, words) in shape.items():
        for _ in range(n):
            i += 1
            rows.append((i, "w " * words, None, source, None, 0, "", "", 0))
    docs = spark.createDataFrame(rows, COLUMNS)
    found = mix_sources(spark, docs).collect()
    want = expected_targets({s: n * w for s, (n, w) in shape.items()})
    assert len(found) == len(rows)
    for source, target in want.items():
        of_source = [r for r in found if r.source == source]
        assert of_source[0].target == pytest.approx(target)
        assert sum(r.taken for r in of_source) == pytest.approx(target, abs=0.51)
        assert all(0 <= r.taken <= 3 * r.size for r in of_source)
    assert sorted(found) == sorted(mix_sources(spark, docs.repartition(5)).collect())
    mixed = repeat_to_mix(docs, mix_sources(spark, docs)).collect()
    assert sum(len(r.text.split()) for r in mixed) == sum(r.taken for r in found)


def test_odd_rows_and_empty_table(spark):
    found = {r.doc_id: r for r in mix_sources(spark, documents(spark, ODD, source=None)).collect()}
    assert set(found) == set(ODD)
    assert [found[i].size for i in (1, 2, 3, 4)] == [0, 0, 0, 1]
    assert all(r.taken == r.size for r in found.values())
    assert mix_sources(spark, documents(spark, {1: "x"}).limit(0)).count() == 0
    assert mix_sources(spark, documents(spark, {1: None})).first().taken == 0
