import os
from collections import Counter

import numpy as np
import pytest

from pyspark.sql import functions as F

from tests.llm.odd_rows import ODD, documents
from workplan_analytics.llm.token_alignment import align, align_tokenizers, link_support, read_tokenizers

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

TEXTS = {**ODD, 20: "It's 1234 don't...  two  spaces", 21: " \n lead\n\n and trail \n", 22: "a▁b", 23: "<|endoftext|> <s> 　 x  y",
         24: "Straßenbahn, naïve façade; 東京 \U0001f600!", 25: "one two", 26: "one two", 27: "two one " * 300, 28: "\t", 29: " "}


def by_hand(texts):
    """Groups and links of every text, from whole texts and sets of ends."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_json, b_model = read_tokenizers()
    a, b = Tokenizer.from_str(a_json), SentencePieceProcessor(model_proto=b_model)
    a.encode_special_tokens = True
    out = {}
    for key, text in texts.items():
        whole = " " + (text or "")
        coded = a.encode(whole, add_special_tokens=False)
        ids_a, ids_b = coded.ids, b.encode(text or "")
        size_b = [1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in ids_b]
        # Characters that a token stands for, as the vocabulary writes each byte as one.
        size_a = [len(t) for t in coded.tokens]
        if not text or sum(size_b) != len(whole.encode()):
            out[key] = ([], [], [], [])
            continue
        ends_a, ends_b = np.cumsum(size_a), np.cumsum(size_b)
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            to_i, to_j = int(np.searchsorted(ends_a, end)) + 1, int(np.searchsorted(ends_b, end)) + 1
            groups.append((ids_a[i:to_i], ids_b[j:to_j]))
            i, j = to_i, to_j
        links = [(ids_a[i], ids_b[j]) for i in range(len(ids_a)) for j in range(len(ids_b))
                 if max(ends_a[i] - size_a[i], ends_b[j] - size_b[j]) < min(ends_a[i], ends_b[j])] if len(ids_a) < 3000 else None
        out[key] = (ids_a, ids_b, groups, links)
    return out


def written(groups) -> str:
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


def test_groups_and_links_equal_those_found_by_hand(spark):
    rows = {r.doc_id: r for r in align_tokenizers(documents(spark, TEXTS).repartition(2), *read_tokenizers()).collect()}
    assert rows.keys() == TEXTS.keys()
    for key, (a, b, groups, links) in by_hand(TEXTS).items():
        r = rows[key]
        assert (r.n_a, r.n_b, r.n_groups, r.groups) == (len(a), len(b), len(groups), written(groups)), key
        assert r.n_links == len(a) + len(b) - len(groups) == sum(x.n for x in r.links)
        if links is not None:
            assert {(x.a, x.b): x.n for x in r.links} == Counter(links)


def test_support_counts_documents_over_the_corpus(spark):
    texts = {k: t for k, t in TEXTS.items() if not t or len(t) < 1000}
    aligned = align_tokenizers(documents(spark, texts), *read_tokenizers()).withColumn("row", F.col("doc_id"))
    found = {r.row: (r.n_best, r.count_sum) for r in link_support(spark, aligned).collect()}
    hand = by_hand(texts)
    count = Counter(pair for *_, links in hand.values() for pair in set(links))
    best = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    for key, (*_, links) in hand.items():
        expected = (sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links)) if links else None
        assert found.get(key) == expected


def test_stretches_and_irregular_groups_on_random_ends():
    rng = np.random.default_rng(4)
    for _ in range(200):
        n = int(rng.integers(1, 60))
        a, b = (np.union1d(rng.choice(n, int(rng.integers(0, n))), [n - 1]) + 1 for _ in range(2))
        i, j = align(a, b, np.zeros(1, np.int64), np.zeros(1, np.int64))
        starts_a, starts_b = np.append(0, a[:-1]), np.append(0, b[:-1])
        expected = {(x, y) for x in range(len(a)) for y in range(len(b)) if max(starts_a[x], starts_b[y]) < min(a[x], b[y])}
        assert len(i) == len(expected) and set(zip(i.tolist(), j.tolist())) == expected


def test_empty_table(spark):
    none = align_tokenizers(documents(spark, {1: "x"}).limit(0), *read_tokenizers())
    assert none.count() == 0
    assert link_support(spark, none.withColumn("row", F.col("doc_id"))).count() == 0
