"""Alignment of the token ids that two tokenizers give the same texts.

Both tokenizers cut a text at byte offsets. The two arrays of token ends are
compared at the current shift between their positions: probes of doubling
length jump over stretches where tokens match one to one. Where one stops, the
irregular group is walked token by token until both sides end together, which
gives the shift for the next stretch. A task does this for many stretches of
words at once, as both sides always end where a word does.

Spark then counts over all texts how many hold each pair of linked ids. Most
links are of common pairs, of which there is a bounded number; these are looked
up in place, and only the rare ones travel to their counts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workplan_analytics.llm.storage import keep, table

#: How byte-level vocabularies of this kind split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space next to other white space, or at an end, may be part of a longer
#: token. Neither tokenizer joins text across any other space.
BLANK = r"[\s\p{Z}\x0b\x1c-\x1f\x{85}]"
UNEVEN = f"^{BLANK}|{BLANK}$| {BLANK}|{BLANK} "
#: Characters of words that a task remembers, bytes of text aligned together,
#: and words in a stretch.
KEPT_CHARS, BLOCK_BYTES, STRETCH = 5_000_000, 2_000_000, 32
#: Pairs that hold at least this share of all (text, pair) rows are common;
#: there can be no more than 200,000 of them.
COMMON_SHARE = 1 / 200_000
COLUMNS = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a:int,b:int,n:int>>"


class ByteTokens:
    """A byte-level vocabulary in the JSON format of the tokenizers library.
    Special tokens in a text are ordinary text."""

    def __init__(self, definition: str):
        from tiktoken import Encoding

        parsed = json.loads(definition)
        special = {t["content"] for t in parsed["added_tokens"]}
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        letters = [chr(b) for b in plain] + [chr(256 + k) for k in range(256 - len(plain))]
        byte_of = dict(zip(letters, [*plain, *sorted(set(range(256)) - set(plain))]))
        ranks = {bytes(byte_of[c] for c in t): i for t, i in parsed["model"]["vocab"].items() if t not in special}
        self.bytes_of = {i: t for t, i in ranks.items()}
        self.encoding = Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: list[str]) -> list[list[int]]:
        """The ids of each word with a space before it."""
        return [self.encoding.encode_ordinary(" " + w) for w in words]


class PieceTokens:
    """A sentencepiece model with byte fallback, which puts a space first."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        pieces = ((i, self.model.id_to_piece(i)) for i in range(self.model.vocab_size()))
        self.bytes_of = {i: bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("\u2581", " ").encode()
                         for i, p in pieces}

    def encode(self, words: list[str]) -> list[list[int]]:
        return self.model.encode(words, num_threads=1)


class Side:
    """Token ids of all words known so far, for one tokenizer."""

    def __init__(self, tokens: ByteTokens | PieceTokens):
        self.tokens = tokens
        self.sizes = np.zeros(max(tokens.bytes_of) + 1, np.int64)
        self.sizes[list(tokens.bytes_of)] = list(map(len, tokens.bytes_of.values()))
        self.forget()

    def forget(self) -> None:
        self.ids, self.first, self.count = (np.zeros(0, np.int64) for _ in range(3))

    def learn(self, words: list[str]) -> np.ndarray:
        """Encode new words; says for each whether its tokens spell it."""
        coded = self.tokens.encode(words)
        count = np.fromiter(map(len, coded), np.int64, len(coded))
        self.first = np.append(self.first, len(self.ids) + np.cumsum(count) - count)
        self.count = np.append(self.count, count)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(coded), np.int64, count.sum()))
        spelt = self.tokens.bytes_of.__getitem__
        if b"".join(map(spelt, chain.from_iterable(coded))) == "".join([" " + w for w in words]).encode():
            return np.ones(len(words), bool)
        return np.array([b"".join(map(spelt, ids)) == b" " + w.encode() for w, ids in zip(words, coded)])

    def text(self, words: np.ndarray) -> np.ndarray:
        """The ids of a text that consists of these words."""
        count = self.count[words]
        return self.ids[np.repeat(self.first[words] - np.cumsum(count) + count, count) + np.arange(count.sum())]


class Words:
    """Numbers of the words of texts, remembered between blocks."""

    def __init__(self, *sides: Side):
        self.sides = sides
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.chars, self.spelt = 0, np.zeros(0, bool)
        for side in self.sides:
            side.forget()

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The words of all texts in a row, and how many each text has. Texts
        that are empty or not spelt by their tokens have none; a text with
        uneven white space is one word."""
        if self.chars > KEPT_CHARS:
            self.forget()
        uneven = pc.match_substring_regex(texts, UNEVEN)
        parts = pc.split_pattern(pc.if_else(uneven, "", texts), " ")
        starts, coded = parts.offsets.to_numpy()[:-1], parts.flatten().dictionary_encode()
        whole = texts.filter(uneven).to_pylist()
        words = coded.dictionary.to_pylist() + whole
        new = [w for w in dict.fromkeys(words) if w not in self.number]
        if new:
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            self.spelt = np.append(self.spelt, np.logical_and.reduce([s.learn(new) for s in self.sides]))
            self.chars += sum(map(len, new))
        numbers = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        index = coded.indices.to_numpy().astype(np.int64)
        index[starts[uneven.to_numpy(zero_copy_only=False)]] = np.arange(len(words) - len(whole), len(words))
        found, count = numbers[index], np.diff(starts, append=len(index))
        good = np.logical_and.reduceat(self.spelt[found], starts) & (pc.binary_length(texts).to_numpy() > 0)
        return found[np.repeat(good, count)], count * good


def align(ends_a: np.ndarray, ends_b: np.ndarray, starts_a: np.ndarray, starts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of positions whose tokens overlap, in no particular order.

    The ends of both sides rise strictly. ``starts_a`` and ``starts_b`` are
    positions at which tokens of both sides begin together, the first included;
    the stretches between them are worked on side by side.
    """
    at, shift, stop = starts_a.copy(), starts_b - starts_a, np.append(starts_a[1:], len(ends_a))
    linked = []
    while len(at):
        running, length = np.arange(len(at)), 1
        while len(running):
            i = at[running, None] + np.arange(length)
            j = i + shift[running, None]
            same = (ends_a.take(i, mode="clip") == ends_b.take(j, mode="clip")) & (i < stop[running, None])
            n = np.where(same.all(1), length, same.argmin(1))
            matched = np.arange(length) < n[:, None]
            linked.append((i[matched], j[matched]))
            at[running] += n
            running, length = running[n == length], length * 2
        left = at < stop
        at, shift, stop = at[left], shift[left], stop[left]
        apart = np.arange(len(at))
        while len(apart):
            i = at[apart]
            j = i + shift[apart]
            linked.append((i, j))
            a, b = ends_a[i], ends_b[j]
            at[apart] += a <= b
            shift[apart] += (b <= a).astype(np.int64) - (a <= b)
            apart = apart[a != b]
    if not linked:
        return starts_a, starts_b
    return np.concatenate([i for i, _ in linked]), np.concatenate([j for _, j in linked])


def _before(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values) - values


class Aligner:
    def __init__(self, byte_tokens: str, piece_tokens: bytes):
        self.a, self.b = Side(ByteTokens(byte_tokens)), Side(PieceTokens(piece_tokens))
        self.words = Words(self.a, self.b)
        self.size = max(len(self.a.sizes), len(self.b.sizes))
        self.written = pa.array([f"{i}{end}" for end in (",", "|", ";", "") for i in range(self.size)])

    def _groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The groups as text; ``ends`` says where the tokens of each text end."""
        ends_a, ends_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        order = np.zeros(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.append(0, ends_b)[_before(last_a)]] = a + self.size * last_a
        order[np.arange(len(b)) + ends_a[_before(last_b)]] = b + 2 * self.size * last_b
        order[np.unique(ends[ends > 0]) - 1] += self.size
        texts = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), self.written.take(pa.array(order)))
        return pc.binary_join(texts, "")

    def rows(self, texts: pa.Array) -> list[pa.Array]:
        """The columns of ``align_tokenizers`` for some texts without nulls."""
        words, n_words = self.words.of(texts)
        a, b = self.a.text(words), self.b.text(words)
        ends_a, ends_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        linked_a, linked_b = align(ends_a, ends_b, *[_before(s.count[words])[::STRETCH] for s in (self.a, self.b)])
        closing = ends_a[linked_a] == ends_b[linked_b]
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[linked_a[closing]] = last_b[linked_b[closing]] = 1

        row = np.repeat(np.arange(len(texts)), n_words)
        row_a = np.repeat(row, self.a.count[words])
        n_a, n_b = (np.bincount(row, s.count[words], len(texts)).astype(np.int64) for s in (self.a, self.b))
        pairs, times = np.unique((row_a[linked_a] * self.size + a[linked_a]) * self.size + b[linked_b], return_counts=True)
        of_row, of_a, of_b = pairs // self.size ** 2, pairs // self.size % self.size, pairs % self.size
        links = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in (of_a, of_b, times)], ["a", "b", "n"])
        return [pa.array(n_a), pa.array(n_b), pa.array(np.bincount(row_a[last_a > 0], minlength=len(texts))),
                pa.array(np.bincount(row_a[linked_a], minlength=len(texts))),
                self._groups(a, b, last_a, last_b, np.cumsum(n_a + n_b)),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(of_row, np.arange(len(texts) + 1)), pa.int32()), links)]


def align_tokenizers(docs: DataFrame, byte_tokens: str, piece_tokens: bytes, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``groups`` and ``links``.

    Side a is a byte-level vocabulary (the JSON text of the tokenizers library)
    and side b a sentencepiece model; each encodes the text with one space put
    before it. ``groups`` holds the smallest groups of tokens that cover the
    same bytes, as ``a1,a2|b1;a3|b2,b3``. ``links`` has each pair of ids whose
    tokens overlap, with the number ``n`` of such places. Null and empty texts,
    and texts that the tokens do not spell byte for byte, have no tokens: their
    numbers are 0, ``groups`` is empty and so is ``links``. Ids may repeat or be
    null. Other columns are ignored; an empty table gives an empty result.
    """
    names = ["id", *[c.split()[0] for c in COLUMNS.split(", ")]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_tokens, piece_tokens)
        for batch in batches:
            size = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
            cuts = np.flatnonzero(np.diff(size // BLOCK_BYTES)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                part = batch.slice(start, end - start)
                if part.num_rows:
                    yield pa.RecordBatch.from_arrays([part["id"], *aligner.rows(part["text"])], names)

    return docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).mapInArrow(
        run, f"id {docs.schema[id_col].dataType.simpleString()}, {COLUMNS}").withColumnRenamed("id", id_col)


def link_support(spark: SparkSession, aligned: DataFrame) -> DataFrame:
    """``row, n_best, count_sum`` for rows with a unique ``row`` and ``links``.

    The count of an id pair is the number of rows that link it. ``count_sum``
    adds it up over the links of a row, and ``n_best`` is the number of links
    whose count is the highest that their id of side a has with any other.
    """
    pairs = aligned.select("row", F.inline("links"))
    counts = keep(spark, pairs.groupBy("a", "b").agg(F.count("*").alias("count")), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    known = keep(spark, counts.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best")), "best-pairs")
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    is_common = F.col("count") >= max(1, total * COMMON_SHARE)
    common, rare = F.broadcast(known.where(is_common)), known.where(~is_common)
    sums = [F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")]
    near = pairs.join(common, ["a", "b"]).groupBy("row").agg(*sums)
    far = pairs.join(common, ["a", "b"], "left_anti").join(rare, ["a", "b"]).groupBy("row").agg(*sums)
    return near.union(far).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def read_tokenizers(folder: str | None = None, byte_tokens: str = "byte_bpe_50k.json",
                    piece_tokens: str = "piece_bpe_32k.model") -> tuple[str, bytes]:
    """Definitions of both tokenizers; the folder defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, byte_tokens), encoding="utf-8") as a, open(os.path.join(folder, piece_tokens), "rb") as b:
        return a.read(), b.read()


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document, and how well
    the corpus supports each document's links."""
    aligned = align_tokenizers(table(spark, folder, "documents"), *read_tokenizers()).withColumns({
        "groups_sha256": F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise(""),
        "row": F.monotonically_increasing_id()}).drop("groups")
    aligned = keep(spark, aligned, "aligned")
    return aligned.drop("links").join(link_support(spark, aligned), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256")
