import random
import tracemalloc
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.odd_rows import ODD, documents
from workplan_analytics.llm import text_likelihood
from workplan_analytics.llm.text_likelihood import (
    Costs, _block_grams, _different, _grams, _mix, _packed, _singles, _unpacked, gram_counts, new_mixer, score_texts, sections,
)


def test_scores(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("etaoin") for _ in range(rng.randrange(1, 7))) for _ in range(80)]
    texts = {i: " ".join(rng.choice(vocabulary) for _ in range(80)) for i in range(100, 200)} | ODD | {300: "zxqj kvwq " * 40}
    learn = {i for i in texts if i % 5}
    found = {r.doc_id: r for r in score_texts(spark, documents(spark, texts), F.col("doc_id") % 5 != 0).collect()}
    assert set(found) == set(texts)
    counts = Counter(w for i in learn for w in [*(texts[i] or "").lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)
    for i, text in texts.items():
        tokens = [*(text or "").lower().split(), None]
        want = sum(log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens)
        assert found[i].base_score == pytest.approx(want)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert found[i].score < 0
    typical = [found[i].bits_per_byte for i in range(100, 200, 5)]
    assert max(typical) < 3 < found[300].bits_per_byte


def test_words_hold_the_whole_text():
    text = "a  b\nc\n\n d \n" * 3
    joined = b"".join(part[7:] for part in sections(text))
    assert joined == text.encode() + b"\0"


def test_empty_table(spark):
    assert score_texts(spark, documents(spark, {1: "x"}).limit(0), F.lit(True)).count() == 0


def test_copies_and_null_ids_keep_their_rows(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b"), (None, "a b"), (None, None), (2, "c d"), (2, "d")]
    found = score_texts(spark, spark.createDataFrame(rows, "doc_id long, text string"), F.col("text") != "d").collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known) for r in found) == Counter(
        [(1, 4, 4), (1, 4, 4), (None, 3, 3), (None, 3, 3), (None, 1, 1), (2, 3, 3), (2, 2, 2)])
    assert len({r.score for r in found if r.doc_id == 1}) == 1


def test_training_may_use_any_column(spark):
    docs = documents(spark, {1: "a b", 2: "a c"})
    assert {r.train_tokens for r in score_texts(spark, docs, F.col("size") == 5).collect()} == {6}
    assert {r.train_tokens for r in score_texts(spark, docs, F.col("lang") == "en").collect()} == {0}


def test_gram_counts_cover_every_byte(spark):
    texts = ["ab ab\nabc", "ab"]
    counts = gram_counts(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    want = Counter()
    for text in texts:
        coded = bytes(7) + text.encode() + b"\0"
        want.update(coded[i - 7:i + 1] for i in range(7, len(coded)))
    assert {r.gram.to_bytes(8, "big", signed=True): r.n for r in counts} == want


def test_word_order_counts(spark):
    # Made-up texts: "red" is always followed by "fox" and "big" by "cat".
    rng = random.Random(5)
    texts = {i: " ".join(rng.choice(["red fox", "big cat"]) for _ in range(60)) for i in range(1, 40)}
    texts |= {100: "red fox big cat " * 15, 101: "red cat big fox " * 15}
    found = {r.doc_id: r.score for r in score_texts(spark, documents(spark, texts), F.col("doc_id") < 100).collect()}
    assert found[100] > found[101] + 10


def test_sections_keep_the_contexts_of_long_texts(monkeypatch):
    text = "some words é of a text " * 20
    whole = np.concatenate([_grams(part) for part in sections(text)])
    monkeypatch.setattr(text_likelihood, "SECTION", 50)
    assert len(list(sections(text))) > 5
    assert (np.concatenate([_grams(part) for part in sections(text)]) == whole).all()


def test_different_grams_take_little_memory():
    grams = np.random.default_rng(5).integers(0, 1 << 63, 300_000).astype(np.uint64) % np.uint64(200_000)
    tracemalloc.start()
    different, place = _different(grams)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (different[place] == grams).all() and len(different) == len(set(grams.tolist()))
    assert peak < 40 * len(grams)


def test_single_precision_keeps_every_value():
    halves = np.arange(1 << 16, dtype=np.uint16).view(np.float16)
    halves = halves[np.isfinite(halves)]
    assert (_singles(halves) == halves.astype(np.float32)).all()


def test_grams_of_a_block_are_held_once():
    block = [part for text in ("some words " * 20_000, "other ones " * 30_000) for part in sections(text)]
    tracemalloc.start()
    grams = _block_grams(block[:1] * 10)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.5 * grams.nbytes
    assert (_block_grams(block) == np.concatenate([*map(_grams, block)])).all()


def test_remembered_costs_are_those_of_the_model(monkeypatch):
    monkeypatch.setattr(text_likelihood, "REMEMBERED_BITS", 6)
    rng = np.random.default_rng(5)
    model = new_mixer(rng.normal(size=text_likelihood.SLOTS * 256).astype(np.float32), rng.integers(0, 9, text_likelihood.SLOTS))
    costs = Costs(model)
    for _ in range(5):
        grams = rng.integers(0, 200, 300).astype(np.uint64)
        assert (costs.of(grams) == _mix(model, grams)).all()


def test_packed_numbers_come_back():
    for numbers in (np.array([0, 1, 1 << 63, (1 << 64) - 1], np.uint64), np.array([1, 300, (1 << 31) - 1], np.int32)):
        assert (_unpacked(_packed(numbers), len(numbers), numbers.dtype.type) == numbers).all()


def test_only_ascii_letters_are_lowered_and_only_ascii_space_splits(spark):
    texts = {1: "\u00c9A \u00e9a\u00a0b", 2: "\u00c9a\x0b\u00e9A\u00a0B", 3: "\u00e9a"}
    found = {r.doc_id: r for r in score_texts(spark, documents(spark, texts), F.col("doc_id") == 1).collect()}
    assert [(found[i].n_tokens, found[i].n_known) for i in texts] == [(3, 3), (3, 3), (2, 1)]
    assert found[1].base_score == found[2].base_score


def test_rare_words_score_as_frequent_ones_do(spark, monkeypatch):
    docs = documents(spark, {1: "a a a a a b b c", 2: "a b c d", 3: "a e e", 4: None})
    score = lambda: {r.doc_id: (r.n_tokens, r.n_known, round(r.base_score, 9)) for r in score_texts(spark, docs, F.col("doc_id") < 3).collect()}
    frequent = score()
    monkeypatch.setattr(text_likelihood, "FREQUENT_WORDS", 1)
    assert score() == frequent
    assert [frequent[i][:2] for i in (1, 2, 3, 4)] == [(9, 9), (5, 5), (4, 2), (1, 1)]
