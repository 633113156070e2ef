"""Cost-balanced packing of documents into training sequences.

Each task turns its documents into token ids and packs them block by block:
the longest document goes first, always to the sequence with the lowest
estimated attention cost that still has room for it. Nothing is shuffled and a
task holds one block at a time. A document longer than a sequence fills whole
ones first; one that fits nowhere is cut to fill the emptiest sequence.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from workplan_analytics.llm.storage import table

SEQUENCE_TOKENS = 2048
#: Tokens packed together: more leave no less padding, but need more memory.
BLOCK_TOKENS = 1 << 20
END_ID = 1
#: Marks the end of a word; no UTF-8 text has this byte.
WORD_END = b"\xff"
#: Cost of a document of n tokens: n for the layers, n * n / this for attention.
ATTENTION_SCALE = 4096
PIECES = ("start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


class WordIds(dict):
    """Token ids of words, as little-endian unsigned 32-bit numbers, for
    vocabularies that drop white space and so encode every word on its own.

    Words are encoded when first asked for and remembered, up to ``room`` of
    them. Punctuation after a word is encoded apart, as the vocabulary does.
    Words of letters take the vocabulary's merges straight from tiktoken, which
    gives the same ids several times faster. Special tokens written in a text
    have their own ids, or those of their letters if ``special_tokens`` is off.
    """

    def __init__(self, tokenizer_json: str, special_tokens: bool = True, room: int = 400_000):
        super().__init__()
        from tokenizers import Tokenizer

        self.room = room
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = not special_tokens
        self.merge = _merger(json.loads(tokenizer_json)["model"])

    def __missing__(self, word: str) -> bytes:
        if len(self) > self.room:
            self.clear()
        plain = word.lower()
        if plain.isalpha() and (plain.isascii() or ("\u03a3" not in word and unicodedata.is_normalized("NFC", word))):
            ids = self[plain] if plain != word else np.array(self.merge(plain.encode() + WORD_END), "<u4").tobytes()
        elif (stem := word.rstrip(punctuation)) != word and stem.lower().isalpha():
            ids = self[stem] + self[word[len(stem):]]
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))), "<u4")


def _merger(model: dict) -> Callable[[bytes], list[int]]:
    """tiktoken's encoder for the same merges: it joins the neighbours whose
    union has the lowest id, which is the order of the merges here."""
    from tiktoken import Encoding

    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    ranks = {}
    for token, i in model["vocab"].items():
        letters = token.removesuffix("</w>")
        if all(c in byte_of for c in letters):
            ranks[bytes(byte_of[c] for c in letters) + WORD_END * (letters != token)] = i
    return Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece


@cache
def word_ids(tokenizer_json: str, special_tokens: bool = True) -> WordIds:
    """One table per Python process, kept between tasks."""
    return WordIds(tokenizer_json, special_tokens)


def sequence_rooms(tokens: int, size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Lengths of the sequences that ``tokens`` fill exactly: full ones, then
    one of each power of two that the rest is made of, which needs no padding."""
    rest = tokens % size
    return np.array([size] * (tokens // size) + [1 << k for k in range(size.bit_length(), -1, -1) if rest >> k & 1], np.int64)


def pack(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` of documents with
    these lengths; together they cover every token once."""
    full, rest = np.divmod(lengths, size)
    sequence = 0
    for doc in np.flatnonzero(full):
        for k in range(full[doc]):
            yield doc, k * size, size, sequence, 0
            sequence += 1
    rooms = sequence_rooms(int(rest.sum()), size)
    left, cost = rooms.copy(), np.zeros(len(rooms))
    for doc in np.argsort(-rest, kind="stable"):
        start, todo = int(full[doc]) * size, int(rest[doc])
        while todo:
            to = int(np.argmin(np.where(left >= todo, cost, np.inf)))
            if left[to] < todo:
                to = int(np.argmax(left))
            n = min(todo, int(left[to]))
            yield doc, start, n, sequence + to, int(rooms[to] - left[to])
            left[to] -= n
            cost[to] += n + n * n / ATTENTION_SCALE
            start, todo = start + n, todo - n


def pack_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                   size: int = SEQUENCE_TOKENS, block_tokens: int = BLOCK_TOKENS, end_id: int = END_ID, special_tokens: bool = True) -> DataFrame:
    """One row per piece: the id, ``start`` (tokens of the document before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and
    ``ids`` (little-endian unsigned 32-bit numbers).

    Every document ends with ``end_id``; a null or empty text is that id alone.
    Special tokens written in a text count as such, unless ``special_tokens`` is
    off: then they are ordinary text.
    Each row is a document of its own, also where ids repeat or are null. Other
    columns are ignored; an empty table gives an empty result. Sequence ids are
    unique and depend on how the input is split into tasks.
    """
    id_kind = docs.schema[id_col].dataType
    id_type = to_arrow_type(id_kind)
    names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer_json, special_tokens)
        types = [id_type, *[pa.int64()] * 5, pa.binary()]
        next_sequence = TaskContext.get().partitionId() << 33
        block: list[tuple[object, np.ndarray]] = []

        def packed() -> pa.RecordBatch:
            nonlocal next_sequence
            lengths = np.array([len(ids) for _, ids in block], np.int64)
            rows = [(block[d][0], s, n, lengths[d], next_sequence + q, o, block[d][1][s:s + n].tobytes())
                    for d, s, n, q, o in pack(lengths, size)]
            next_sequence = max(r[4] for r in rows) + 1
            block.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        waiting = 0
        for batch in batches:
            for key, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                ids = known.encode(text or "")
                block.append((key, np.append(ids, np.uint32(end_id)).astype("<u4")))
                waiting += len(ids) + 1
                if waiting >= block_tokens:
                    yield packed()
                    waiting = 0
        if block:
            yield packed()

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {id_kind.simpleString()}, {PIECES}").withColumnRenamed("id", id_col)


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer's definition; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences, with a checksum of each piece."""
    return pack_documents(table(spark, folder, "documents"), read_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
