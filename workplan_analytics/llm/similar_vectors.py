"""Near-duplicate vectors by binary codes of a random rotation.

The signs of a rotated vector are its code; with one stored factor the code
gives an unbiased estimate of any inner product, and a bound on its error. Parts
of the codes pick candidate pairs, the estimates drop those that are surely too
far apart, and only the rest are computed from the vectors.

Dense groups make no pairs among themselves: vectors within half the permitted
angle of a common leader are linked to each other for certain, so such a ball
is counted, not compared.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from math import acos, ceil, comb, cos, log2, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workplan_analytics.llm.components import components
from workplan_analytics.llm.storage import keep, table

MIN_COSINE = 0.9
#: Bits of a code: 64 travel with every candidate, the others choose buckets.
CODE_BITS = 512
#: Buckets of each vector when looking for leaders; those missed only cost time.
LEADER_TABLES = 10
#: Share of the links at exactly the least cosine that are expected to be found,
#: whatever the size of the table; closer pairs are found more often. Each
#: vector has at least and at most so many buckets for it.
RECALL = 0.99
LINK_TABLES, MOST_TABLES = 24, 1024
#: Standard deviations an estimate may be off before a pair is dropped.
CONFIDENCE = 4.5
SEED = 11


@lru_cache(maxsize=4)
def rotation(dims: int) -> np.ndarray:
    """``CODE_BITS`` rows of a random rotation of as many dimensions or more,
    as far as vectors of ``dims`` components, padded with zeros, need them."""
    size = max(CODE_BITS, dims)
    q, _ = np.linalg.qr(np.random.default_rng(SEED).standard_normal((size, CODE_BITS)))
    return q.T[:, :dims] * sqrt(size / CODE_BITS)


def _same_length(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of each batch by the length of their vectors."""
    for batch in batches:
        lengths = batch[column].value_lengths().to_numpy()
        for dims in np.unique(lengths):
            yield int(dims), batch.filter(pa.array(lengths == dims))


def link_buckets(n: int, min_cosine: float) -> tuple[int, int]:
    """Bits of a bucket and number of tables for ``n`` vectors. Longer buckets
    are missed more often, so they come with more tables."""
    drawn, share = CODE_BITS - 64, acos(min_cosine) / pi
    chance = [comb(drawn, d) * share ** d * (1 - share) ** (drawn - d) for d in range(drawn + 1)]

    def found(tables: int) -> float:
        return sum(c * (1 - (1 - comb(drawn - d, bits) / comb(drawn, bits)) ** tables) for d, c in enumerate(chance))

    bits = bucket_bits(n)
    while bits and found(MOST_TABLES) < RECALL:
        bits -= 1
    return bits, bisect_left(range(MOST_TABLES), RECALL, lo=LINK_TABLES, key=found) if bits else 1


def bucket_bits(n: int) -> int:
    return max(8, ceil(log2(n)) - 2)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Unit vectors in double precision."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _signs(codes: pa.Array) -> np.ndarray:
    """One row of 0 and 1 per code."""
    words = codes.flatten().to_numpy(zero_copy_only=False).view(np.uint8).reshape(len(codes), -1)
    return np.unpackbits(words, axis=1, bitorder="little")


def encode(vectors: DataFrame) -> DataFrame:
    """``id, dims, code, factor`` of ``id, vector``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dims, batch in _same_length(batches, "vector"):
            turned = _matrix(batch["vector"]) @ rotation(dims).T
            codes = np.packbits(turned > 0, axis=1, bitorder="little").view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch["id"], pa.array(np.full(len(codes), dims)), pa.array(list(codes), pa.list_(pa.int64())),
                pa.array(np.abs(turned).sum(1) / sqrt(CODE_BITS))], ["id", "dims", "code", "factor"])

    return vectors.mapInArrow(run, "id long, dims long, code array<long>, factor double")


def buckets(codes: DataFrame, tables: int, bits: int, seed: int) -> DataFrame:
    """A row per vector and table: ``bucket`` (the vector's length, the table and
    ``bits`` drawn bits of the code), 64 other bits as ``sketch``, and the
    columns besides the code's."""
    schema = codes.drop("dims", "code", "factor").schema
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(seed)
        drawn = [64 + rng.choice(CODE_BITS - 64, bits, replace=False) for _ in range(tables)]
        for batch in batches:
            signs = _signs(batch["code"])
            sketch = pa.array(np.packbits(signs[:, :64], axis=1, bitorder="little").view(np.int64)[:, 0] if len(signs) else [], pa.int64())
            first = batch["dims"].to_numpy() * tables
            for k, at in enumerate(drawn):
                bucket = signs[:, at].astype(np.int64) @ (1 << np.arange(bits)) + (first + k << bits)
                yield pa.RecordBatch.from_arrays([pa.array(bucket, pa.int64()), sketch, *[batch[c] for c in names]], ["bucket", "sketch", *names])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    return codes.mapInArrow(run, f"bucket long, sketch long, {fields}")


def _close(a: str, b: str, cosine: float) -> Column:
    """Whether two sketches differ in no more bits than the angle explains."""
    share = acos(cosine) / np.pi
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= ceil(64 * share + CONFIDENCE * sqrt(64 * share * (1 - share)))


def exact_cosines(pairs: DataFrame, codes: DataFrame, vectors: DataFrame, min_cosine: float) -> DataFrame:
    """The pairs ``a, b`` whose vectors have at least ``min_cosine``. A first
    pass reads the code of ``a`` and the vector of ``b`` and keeps the pairs
    whose estimate may reach it; only these are computed in full."""
    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dims, batch in _same_length(batches, "vb"):
            factor = batch["factor"].to_numpy()
            value = ((_signs(batch["code"]) * 2.0 - 1) * (_matrix(batch["vb"]) @ rotation(dims).T)).sum(1) / sqrt(CODE_BITS) / factor
            error = CONFIDENCE * np.sqrt(np.maximum(1 / factor ** 2 - 1, 0) / (min(dims, CODE_BITS) - 1 or 1))
            yield batch.filter(pa.array(value + error >= min_cosine)).select(["a", "b", "vb"])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, batch in _same_length(batches, "va"):
            value = (_matrix(batch["va"]) * _matrix(batch["vb"])).sum(1)
            yield batch.filter(pa.array(value >= min_cosine)).select(["a", "b"])

    kind = vectors.schema["vector"].dataType.simpleString()
    likely = pairs.join(codes.select(F.col("id").alias("a"), "code", "factor"), "a").join(
        vectors.select(F.col("id").alias("b"), F.col("vector").alias("vb")), "b").select(
        "a", "b", "code", "factor", "vb").mapInArrow(estimate, f"a long, b long, vb {kind}")
    return likely.join(vectors.select(F.col("id").alias("a"), F.col("vector").alias("va")), "a").mapInArrow(
        compute, "a long, b long").distinct()


def similar_vectors(spark: SparkSession, rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    min_cosine: float = MIN_COSINE) -> DataFrame:
    """``id_col, n_links, component_id, kept`` for every row.

    Two vectors are linked when their cosine is at least ``min_cosine``;
    ``n_links`` counts a vector's links, ``component_id`` is the smallest id
    that links reach and ``kept`` marks that vector. Vectors that are null or
    zero, or hold null or non-finite components, have no links; others are
    linked only to vectors of their own length. Ids are unique but for copies
    of rows, which count once. Other columns are ignored.
    """
    value = F.col(vector_col)
    fine = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(value, lambda x: x != 0)
    vectors = rows.where(fine).select(F.col(id_col).cast("long").alias("id"), value.alias("vector"))
    n = vectors.count()
    own = rows.select(id_col)
    if not n:
        return own.withColumns({"n_links": F.lit(0).cast("long"), "component_id": F.col(id_col), "kept": F.lit(True)})
    codes = keep(spark, encode(vectors.dropDuplicates(["id"])), "vector-codes")
    bits = bucket_bits(n)
    link_bits, link_tables = link_buckets(n, min_cosine)

    # A leader is the first vector of some bucket and in no earlier one's ball.
    half = cos(acos(min_cosine) / 2) + 1e-9
    placed = buckets(codes, LEADER_TABLES, bits, seed=1)
    firsts = keep(spark, placed.groupBy("bucket").agg(F.min(F.struct("id", "sketch")).alias("first"), F.count("*").alias("size")).where(
        "size > 1").select("bucket", "first"), "bucket-firsts")
    tries = placed.join(firsts, "bucket").where((F.col("id") > F.col("first.id")) & _close("sketch", "first.sketch", half)).select(
        F.col("id").alias("a"), F.col("first.id").alias("b")).distinct()
    near = keep(spark, exact_cosines(tries, codes, vectors, half), "near-leaders")
    balls = keep(spark, near.join(near.select(F.col("a").alias("b")).distinct(), "b", "left_anti").groupBy("a").agg(
        F.min("b").alias("leader")), "balls")
    sizes = balls.groupBy("leader").agg((F.count("*") + 1).alias("ball"))
    members = balls.union(sizes.select("leader", "leader")).join(sizes, "leader").select(F.col("a").alias("id"), "leader", "ball")

    # Links between balls: in a bucket, everything against all but its largest ball.
    led = codes.join(members, "id", "left").withColumns({
        "leader": F.coalesce("leader", "id"), "ball": F.coalesce("ball", F.lit(1).cast("long"))})
    placed = buckets(led, link_tables, link_bits, seed=2).repartition("bucket")
    largest = placed.groupBy("bucket").agg(F.min(F.struct((-F.col("ball")).alias("n"), "leader")).alias("top"), F.count("*").alias("size")).where("size > 1")
    others = keep(spark, placed.join(largest, "bucket").where("leader != top.leader").select(
        "bucket", F.col("id").alias("other"), F.col("sketch").alias("other_sketch"), F.col("leader").alias("other_leader")), "other-balls")
    tries = placed.join(others, "bucket").where(
        (F.col("leader") != F.col("other_leader")) & _close("sketch", "other_sketch", min_cosine)).select(
        F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b")).distinct()
    links = keep(spark, exact_cosines(tries, codes, vectors, min_cosine), "vector-links")

    across = links.select("a").union(links.select("b")).groupBy("a").agg(F.count("*").alias("n")).withColumnRenamed("a", "id")
    within = members.select("id", (F.col("ball") - 1).alias("n"))
    counts = across.union(within).groupBy("id").agg(F.sum("n").alias("n_links"))
    found = components(spark, links.union(balls.select("a", "leader")))
    return own.join(counts, own[id_col] == counts["id"], "left").drop("id").join(
        found, own[id_col] == found["id"], "left").select(
        id_col, F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component", id_col).alias("component_id")).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return similar_vectors(spark, table(spark, folder, "embeddings"))
