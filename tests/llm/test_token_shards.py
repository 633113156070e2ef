import os

import numpy as np
import pytest

from tests.llm.odd_rows import ODD, documents
from workplan_analytics.llm.packing import read_tokenizer
from workplan_analytics.llm.token_shards import WaveletMatrix, read_token_shards, write_token_shards


@pytest.mark.parametrize("n, kinds", [(0, 1), (1, 1), (700, 1), (5000, 2), (5000, 700), (513, 50000)])
def test_matrix_answers_as_a_plain_array(n, kinds):
    rng = np.random.default_rng(n + kinds)
    ids = (rng.zipf(1.3, n) % kinds * 7).astype("<u4")
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.of(ids).to_bytes())
    assert matrix.tokens().tolist() == ids.tolist()
    places = rng.integers(0, n, 50) if n else np.zeros(0, int)
    assert matrix.at(places).tolist() == ids[places].tolist()
    for token in [*ids[:20].tolist(), 3]:
        start, stop = sorted(rng.integers(0, n + 1, 2).tolist())
        expected = start + np.flatnonzero(ids[start:stop] == token)
        assert matrix.count(token, start, stop) == len(expected)
        assert matrix.places(token, start, stop).tolist() == expected.tolist()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_shards_give_the_tokens_back_in_order_of_ids(spark, tmp_path):
    from tokenizers import Tokenizer

    texts = {**ODD, -5: "the first <|endoftext|> one", 30: "last, İ."}
    docs = documents(spark, texts).union(documents(spark, {4: "one"})).union(documents(spark, {9: "no id"}).replace(9, None, "doc_id"))
    write_token_shards(docs.repartition(3), read_tokenizer(), str(tmp_path / "shards"), shard_tokens=4)
    shards = spark.read.parquet(str(tmp_path / "shards"))
    assert shards.count() == len(shards.inputFiles()) > 3
    rows = sorted(read_token_shards(spark, str(tmp_path / "shards")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *sorted([*texts, 4])]
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1].tolist()]
    tokenizer = Tokenizer.from_str(read_tokenizer())
    for r in rows:
        text = "no id" if r.doc_id is None else texts[r.doc_id] or ""
        assert np.frombuffer(r.tokens, "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_empty_table(spark, tmp_path):
    write_token_shards(documents(spark, {1: "x"}).limit(0), read_tokenizer(), str(tmp_path / "none"))
    assert read_token_shards(spark, str(tmp_path / "none")).count() == 0
