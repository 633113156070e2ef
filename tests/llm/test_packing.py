import os
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.odd_rows import ODD, documents
from workplan_analytics.llm.packing import pack, pack_documents, read_tokenizer, sequence_rooms

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_every_token_is_packed_once_without_padding():
    lengths = np.random.default_rng(1).integers(1, 6000, 300)
    filled, covered = defaultdict(int), defaultdict(int)
    for doc, start, length, sequence, offset in pack(lengths):
        assert start == covered[doc] and offset == filled[sequence] and length > 0
        covered[doc] += length
        filled[sequence] += length
    assert [covered[i] for i in range(300)] == lengths.tolist()
    assert all(n == 2048 or n & (n - 1) == 0 for n in filled.values())
    assert sequence_rooms(5000).sum() == 5000


@needs_tokenizer
@pytest.mark.parametrize("special_tokens", [True, False])
def test_pieces_give_the_texts_back(spark, special_tokens):
    from tokenizers import Tokenizer

    text = "The Quick brown-fox, café ΣΑΣ 12 isn't \"here\"...\nNFD: é <|endoftext|> ÀÉ _x_ don't."
    parts = ["İ", "ı", "é", "<|endoftext|>", "<|startoftext|>", "|>", "Word", "12", ".", ",'", "\t", "\u0307", "ß", "Σ", "\u00a0"]
    rng = np.random.default_rng(2)
    mixed = " ".join("".join(rng.choice(parts, 3)) for _ in range(3000))
    texts = {**ODD, 20: text, 21: text * 400, 22: mixed}
    rows = pack_documents(documents(spark, texts).repartition(3), read_tokenizer(), special_tokens=special_tokens).collect()
    tokenizer = Tokenizer.from_str(read_tokenizer())
    tokenizer.encode_special_tokens = not special_tokens
    for i, t in texts.items():
        pieces = sorted((r.start, r.ids) for r in rows if r.doc_id == i)
        ids = np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]


@needs_tokenizer
def test_empty_table(spark):
    assert pack_documents(documents(spark, {1: "x"}).limit(0), read_tokenizer()).count() == 0
