"""Token ids of a corpus in compressed shards that can be searched.

A shard is one file with the tokens of consecutive documents as a wavelet
matrix: one plane of bits for each bit of the ids, every plane ordered by the
bits above it. Counts of ones along the planes give the token at a place, how
often an id occurs in a range and where, without unpacking the shard. Frequent
ids get small codes, so the upper planes are almost empty and compress well.

Spark writes and reads the files as Parquet with one row each, so they may lie
on any file system and a lost executor leaves no half-written shard behind.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from workplan_analytics.llm.packing import read_tokenizer, word_ids
from workplan_analytics.llm.storage import new_folder, table

END_ID = 2
#: Tokens after which a shard ends, with its current document.
SHARD_TOKENS = 1 << 21
BLOCK = 512
#: For each place in a block, the bits before it, as eight 64-bit words.
BITS_BEFORE = np.packbits(np.tri(BLOCK, k=-1, dtype=np.uint8), axis=1, bitorder="little").view("<u8")


class Plane:
    """A row of bits with counts of ones before each block of 512."""

    def __init__(self, packed: np.ndarray, n: int):
        self.n = n
        self.words = np.append(packed, np.zeros(-len(packed) % (BLOCK // 8) + BLOCK // 8, np.uint8)).view("<u8").reshape(-1, BLOCK // 64)
        ones = np.bitwise_count(self.words).sum(1, dtype=np.int64)
        self.before = np.cumsum(ones) - ones
        self.zeros = n - int(ones.sum())

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.words.view(np.uint8).ravel(), count=self.n, bitorder="little").astype(bool)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at // BLOCK, at % BLOCK // 64] >> (at % 64).astype(np.uint64)).astype(np.int64) & 1

    def ones_before(self, at: np.ndarray) -> np.ndarray:
        block = at // BLOCK
        return self.before[block] + np.bitwise_count(self.words[block] & BITS_BEFORE[at % BLOCK]).sum(-1, dtype=np.int64)

    def find(self, bit: int, k: np.ndarray) -> np.ndarray:
        """Places of the ``k``-th ones or zeros, counted from 0."""
        before = self.before if bit else np.arange(len(self.before)) * BLOCK - self.before
        block = np.searchsorted(before, k, "right") - 1
        bits = np.unpackbits(self.words[block].view(np.uint8), axis=1, bitorder="little") == bit
        return block * BLOCK + (np.cumsum(bits, 1) > (k - before[block])[:, None]).argmax(1)


class WaveletMatrix:
    """A sequence of token ids. ``symbols`` has the ids by falling frequency;
    ``planes`` the bits of their places in it, the highest first."""

    def __init__(self, n: int, symbols: np.ndarray, planes: list[np.ndarray]):
        self.n, self.symbols, self.packed = n, symbols, planes

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        times = np.bincount(ids)
        symbols = np.argsort(-times, kind="stable")[:np.count_nonzero(times)].astype("<u4")
        place = np.empty(len(times), np.min_scalar_type(len(times)))
        place[symbols] = np.arange(len(symbols))
        codes, planes = place[ids], []
        for k in reversed(range(max(len(symbols) - 1, 0).bit_length())):
            bits = codes & (1 << k) != 0
            planes.append(np.packbits(bits, bitorder="little"))
            codes = np.concatenate([codes[~bits], codes[bits]])
        return cls(len(ids), symbols, planes)

    def to_bytes(self) -> bytes:
        """Two 64-bit numbers (tokens and distinct ids), the ids, the planes."""
        return np.array([self.n, len(self.symbols)], "<u8").tobytes() + self.symbols.tobytes() + b"".join(p.tobytes() for p in self.packed)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        n, distinct = map(int, np.frombuffer(data, "<u8", 2))
        planes = np.frombuffer(data, np.uint8, offset=16 + 4 * distinct)
        return cls(n, np.frombuffer(data, "<u4", distinct, 16), list(planes.reshape(max(distinct - 1, 0).bit_length(), (n + 7) // 8)))

    @cached_property
    def planes(self) -> list[Plane]:
        return [Plane(p, self.n) for p in self.packed]

    def tokens(self) -> np.ndarray:
        """All ids in order."""
        codes = np.zeros(self.n, np.min_scalar_type(1 << len(self.packed)))
        for k, plane in enumerate(reversed(self.packed)):
            bits = np.unpackbits(plane, count=self.n, bitorder="little").astype(bool)
            zeros = self.n - np.count_nonzero(bits)
            merged = np.empty_like(codes)
            merged[~bits], merged[bits] = codes[:zeros], codes[zeros:] | codes.dtype.type(1 << k)
            codes = merged
        return self.symbols[codes]

    def at(self, places: np.ndarray) -> np.ndarray:
        """The ids at some places."""
        at, code = np.asarray(places, np.int64), np.zeros(len(places), np.int64)
        for plane in self.planes:
            bit, ones = plane.get(at), plane.ones_before(at)
            code, at = code * 2 + bit, np.where(bit, plane.zeros + ones, at - ones)
        return self.symbols[code]

    def _range(self, token: int, start: int, stop: int) -> tuple[int, np.ndarray]:
        """The code of an id and where its occurrences lie below all planes."""
        code = np.flatnonzero(self.symbols == token)
        if not len(code):
            return 0, np.zeros(2, np.int64)
        ends = np.clip([start, stop], 0, self.n)
        for k, plane in enumerate(self.planes):
            ones = plane.ones_before(ends)
            ends = plane.zeros + ones if code[0] >> (len(self.planes) - 1 - k) & 1 else ends - ones
        return int(code[0]), ends

    def count(self, token: int, start: int, stop: int) -> int:
        """How often an id occurs from ``start`` to before ``stop``."""
        _, ends = self._range(token, start, stop)
        return max(int(ends[1] - ends[0]), 0)

    def places(self, token: int, start: int, stop: int) -> np.ndarray:
        """Where an id occurs from ``start`` to before ``stop``."""
        code, (first, last) = self._range(token, start, stop)
        found = []
        for some in range(first, last, 1 << 12):
            at = np.arange(some, min(some + (1 << 12), last))
            for k, plane in enumerate(reversed(self.planes)):
                at = plane.find(1, at - plane.zeros) if code >> k & 1 else plane.find(0, at)
            found.append(at)
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def write_token_shards(docs: DataFrame, tokenizer_json: str, path: str, id_col: str = "doc_id",
                       text_col: str = "text", end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the token ids of all texts to new files in ``path``, by rising id.

    ``end_id`` follows every document, and is all that a null or empty one has.
    Every row counts as a document, also where ids repeat; null ids come first.
    A shard is a row with ``part`` and ``shard`` (its place), ``ids`` and
    ``sizes`` of its documents, ``n_tokens`` and ``tokens``, a wavelet matrix.
    Other columns are ignored; an empty table gives no rows.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer_json)
        part, shard = TaskContext.get().partitionId(), 0
        end, waiting, size = np.array([end_id], "<u4"), [], 0

        def packed() -> pa.RecordBatch:
            nonlocal shard
            ids, tokens = zip(*waiting)
            one = [[part], [shard], [list(ids)], [list(map(len, tokens))], [size], [WaveletMatrix.of(np.concatenate(tokens)).to_bytes()]]
            shard, waiting[:] = shard + 1, []
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(one, types)], names)

        for batch in batches:
            for key, text in zip(batch["id"], batch["text"]):
                tokens = np.append(known.encode(text.as_py() or ""), end)
                waiting.append((key.as_py(), tokens))
                size += len(tokens)
                if size >= shard_tokens:
                    yield packed()
                    size = 0
        if waiting:
            yield packed()

    names = ["part", "shard", "ids", "sizes", "n_tokens", "tokens"]
    types = [pa.int64(), pa.int64(), pa.list_(to_arrow_type(docs.schema[id_col].dataType)), pa.list_(pa.int32()), pa.int64(), pa.binary()]
    # The place in the table makes the order of equal ids the same in every run.
    plain = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))
    plain.repartitionByRange("id", "row").sortWithinPartitions("id", "row").select("id", "text").mapInArrow(
        pack, f"part long, shard long, ids array<{kind}>, sizes array<int>, n_tokens long, tokens binary").write.option(
        "maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def read_token_shards(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """The documents of all shards: the id, ``start`` (tokens of all documents
    before it), ``n_tokens`` and ``tokens`` (little-endian unsigned 32-bit ids)."""
    shards = spark.read.parquet(path)
    kind = shards.schema["ids"].dataType.elementType.simpleString()
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    starts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")
    placed = shards.select("part", "shard", within.alias("shard_start"), "n_tokens").join(starts, "part").select(
        "part", "shard", (F.col("part_start") + F.col("shard_start")).alias("first"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                tokens = WaveletMatrix.from_bytes(batch["tokens"][k].as_py()).tokens()
                ends = np.append(0, np.cumsum(batch["sizes"][k].values.to_numpy(), dtype=np.int64))
                texts = [tokens[a:b].tobytes() for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([batch["ids"][k].values, pa.array(ends[:-1] + batch["first"][k].as_py()),
                                                  pa.array(np.diff(ends)), pa.array(texts, pa.binary())], ["id", "start", "n_tokens", "tokens"])

    return shards.select("part", "shard", "ids", "sizes", "tokens").join(F.broadcast(placed), ["part", "shard"]).mapInArrow(
        unpack, f"id {kind}, start long, n_tokens long, tokens binary").withColumnRenamed("id", id_col)


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tokens of all documents to shards, and read them back with a
    checksum for each document."""
    path = new_folder(spark, "token-shards")
    write_token_shards(table(spark, folder, "documents"), read_tokenizer(), path)
    return read_token_shards(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
