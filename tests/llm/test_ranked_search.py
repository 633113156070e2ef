import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.odd_rows import ODD, documents
from workplan_analytics.llm.ranked_search import K2Treap, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_by_hand(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def by_hand(docs, items, k):
    """Scores of every document for every item, from the definition."""
    counted = [(i, Counter(terms_by_hand(t))) for i, t in docs]
    lengths = [sum(c.values()) for _, c in counted if c]
    n_docs, total = len(lengths), sum(lengths)
    rows = []
    for item, text in items:
        scored = []
        for doc, times in counted:
            m = 75 + 25 * sum(times.values()) * n_docs // total if total else 0
            score = 0
            for term in terms_by_hand(text):
                df = sum(term in c for _, c in counted)
                if times[term]:
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (
                        1_000_000_000 * times[term] // (1000 * times[term] + 12 * m))
            if score > 0:
                scored.append((-score, doc is None, doc))
        rows += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:k], 1)]
    return rows


@pytest.mark.parametrize("n_rows, n_columns", [(1, 1), (1, 40), (300, 1), (5, 3000), (700, 60), (64, 64)])
def test_grid_finds_the_best_columns(n_rows, n_columns):
    rng = np.random.default_rng(n_rows)
    values = rng.integers(1, 9, (n_rows, n_columns)) * (rng.random((n_rows, n_columns)) < 0.3)
    rows, columns = np.nonzero(values)
    grid = K2Treap(rows, columns, values[rows, columns], n_rows, n_columns)
    for _ in range(5):
        some = rng.choice(n_rows, min(n_rows, 4), replace=False)
        weights = rng.integers(0, 4, len(some)).astype(float)
        sums = weights @ values[some]
        expected = [int(c) for c in np.lexsort((np.arange(n_columns), -sums))[:20] if sums[c] > 0]
        found, scores = grid.best(some, weights, 20)
        assert found.tolist() == expected and scores.tolist() == sums[expected].tolist()


def test_matches_equal_those_by_definition(spark):
    rng = np.random.default_rng(7)
    words = [f"w{n}" for n in range(60)] + ["Ünï", "ÜNÏ", "A-b", "x_y"]
    texts = {**ODD, **{100 + n: " ".join(rng.choice(words, int(rng.integers(1, 40)))) for n in range(150)}}
    docs = documents(spark, texts).union(documents(spark, {100: texts[100], 9: "w1 w2 w3"}).replace(9, None, "doc_id"))
    asked = [(1, "w1 w2 W3 w3 w59"), (1, "ünï Ünï a b"), (2, None), (3, " - "), (4, "absent"), (None, "one word a"), (5, " ".join(words))]
    items = spark.createDataFrame([(i, t, "z", 1) for i, t in asked], "item_id long, text string, id string, score int")
    found = ranked_search(spark, docs.repartition(5), items).collect()
    expected = by_hand([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], asked, 20)
    assert Counter(map(tuple, found)) == Counter(expected)


def test_empty_tables(spark):
    docs, items = documents(spark, {1: "x"}), spark.createDataFrame([(1, "x")], "item_id long, text string")
    assert ranked_search(spark, docs, items.limit(0)).count() == 0
    assert ranked_search(spark, docs.limit(0), items).count() == 0
