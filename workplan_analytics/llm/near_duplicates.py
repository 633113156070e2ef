"""Near-duplicate documents by one-permutation MinHash.

One hash per shingle fills all bins of a signature; empty bins borrow from a
full one drawn at random for each bin. Bands of bins put similar documents into
common buckets. A bucket of any size yields one candidate per member, against
a centre, and full shingle sets confirm every link.

A bucket that then still holds different components, such as the texts of one
template, is split by further bands into ever finer parts, each with centres
of its own. Only texts that are more alike than the template makes them stay
together, and there are never more than two candidates for each member of a part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workplan_analytics.llm.components import components
from workplan_analytics.llm.storage import keep, table
from workplan_analytics.llm.text import let, lower_ascii, words

#: 42 bands of 6 bins: documents at a similarity of 0.8 share a band with a
#: chance of 0.999997, at 0.3 with one of 0.03.
BANDS, ROWS = 42, 6
SIMILARITY_PCT = 80
#: How far the bands lie apart that split a mixed bucket, for each finer level:
#: each way gives parts of its own, so that similar texts meet in some.
FINER = ((1, 5), (2, 11), (3, 17))
#: The most members drawn from a part for others to be compared with.
CENTRES = 8
#: Documents at a similarity of 0.8 have this many bands in common with a chance
#: of 0.999; candidates with fewer are not worth a look at their full sets.
COMMON_BANDS = 4


def shingle_hashes(text: Column, size: int) -> Column:
    """Hashes of the runs of ``size`` words; of all words where there are fewer."""
    def of_words(w: Column) -> Column:
        runs = F.transform(F.slice(w, 1, F.greatest(F.size(w) - (size - 1), F.lit(0))),
                           lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, size)]))
        return F.when(F.size(w) >= size, runs).when(F.size(w) > 0, F.array(F.xxhash64(F.concat_ws(" ", w)))).otherwise(
            F.array().cast("array<bigint>"))

    return let(words(lower_ascii(text)), of_words)


class Signer:
    """Signatures of sets of 64-bit hashes, as one key per band."""

    def __init__(self, bands: int = BANDS, rows: int = ROWS, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.bands, self.rows, bins = bands, rows, bands * rows
        self.edges = (np.arange(bins, dtype=np.uint64) * np.uint64(2 ** 64 // bins)).astype(np.uint64)
        self.donors = rng.permuted(np.tile(np.arange(bins), (bins, 1)), axis=1)
        self.factors = rng.integers(1, 2 ** 63, size=(bands, rows), dtype=np.uint64) | np.uint64(1)
        self.offsets = rng.integers(1, 2 ** 63, size=bands, dtype=np.uint64)

    def keys(self, sorted_set: np.ndarray) -> np.ndarray:
        first = np.searchsorted(sorted_set, self.edges)
        following = np.append(first[1:], len(sorted_set))
        full = first < following
        value = sorted_set[np.minimum(first, len(sorted_set) - 1)]
        empty = np.flatnonzero(~full)
        if len(empty):
            donors = self.donors[empty]
            value[empty] = value[donors[np.arange(len(empty)), full[donors].argmax(1)]]
        value = (value ^ (value >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (value.reshape(self.bands, self.rows) * self.factors).sum(1, dtype=np.uint64) + self.offsets
        return (mixed ^ (mixed >> np.uint64(29))).view(np.int64)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, digest, bands``; equal sets have equal digests."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = Signer()
        for batch in batches:
            hashes = batch["hashes"]
            values, ends = hashes.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.cumsum(hashes.value_lengths())
            sets = [np.unique(h) for h in np.split(values, ends[:-1])] if len(ends) else []
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([signer.keys(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ], ["doc_id", "n_shingles", "digest", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", shingle_hashes(F.col("text"), size).alias("hashes")).mapInArrow(
        sign, f"doc_id {kind}, n_shingles long, digest binary, bands array<long>")


def confirm(pairs: DataFrame, sets: DataFrame, similarity_pct: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb")), "b")
    common = F.size(F.array_intersect("sa", "sb"))
    return both.withColumn("common", common).where(
        100 * F.col("common") >= similarity_pct * (F.size("sa") + F.size("sb") - F.col("common"))).select("a", "b")


def _merged(spark: SparkSession, found: DataFrame, links: DataFrame) -> DataFrame:
    """``id, component`` after ``links`` have joined some of the components."""
    of_a = found.select(F.col("id").alias("a"), F.col("component").alias("x"))
    of_b = found.select(F.col("id").alias("b"), F.col("component").alias("y"))
    between = links.join(of_a, "a", "left").join(of_b, "b", "left").select(F.coalesce("x", "a").alias("x"), F.coalesce("y", "b").alias("y"))
    wider = components(spark, between).select(F.col("id").alias("component"), F.col("component").alias("wider"))
    singles = wider.select(F.col("component").alias("id"), "component").join(found, "id", "left_anti")
    return found.union(singles).join(wider, "component", "left").select("id", F.coalesce("wider", "component").alias("component"))


def _finer_parts(part: Column, band: Column, bands: Column) -> list[Column]:
    """The keys of the bucket and of its parts, of all levels, that a member falls into."""
    found, level = [part], [(part, band)]
    for ways in FINER:
        further = [(whole, (at + way) % BANDS) for whole, at in level for way in ways]
        level = [(F.xxhash64(whole, at, F.get(bands, at)), at) for whole, at in further]
        found += [key for key, _ in level]
    return found


def _finer_candidates(spark: SparkSession, members: DataFrame, signed: DataFrame, found: DataFrame, similarity_pct: int) -> DataFrame:
    """Pairs ``a, b`` across components, from ever finer parts of the buckets
    that hold several. ``members`` has ``bucket, band, doc_id``.

    In each bucket the largest component stays where it is. Only the members of
    the others are sent to their parts, to meet members drawn from each: the
    more, the fewer are sent there."""
    placed = members.join(found, members["doc_id"] == found["id"], "left").select(
        "bucket", "band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    largest = placed.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.max(F.struct("n", "component"))["component"].alias("largest"), F.count("*").alias("several")).where("several > 1")
    mixed = keep(spark, placed.join(largest.select("bucket", "largest"), "bucket"), "mixed-buckets")
    known = keep(spark, mixed.select("doc_id", "component").distinct().join(signed, "doc_id").select(
        "doc_id", "component", F.col("n_shingles").alias("n"), "bands"), "texts-in-mixed-buckets")

    finer = {f"part_{i}": key for i, key in enumerate(_finer_parts(F.col("bucket"), F.col("band"), F.col("bands")))}
    parts = keep(spark, mixed.join(known.select("doc_id", "bands"), "doc_id").select(
        "doc_id", "component", (F.col("component") != F.col("largest")).alias("moves"), *[key.alias(name) for name, key in finer.items()]), "parts")
    drawn = [F.min_by("doc_id", F.xxhash64("doc_id", "part", F.lit(i))).alias(f"centre_{i}") for i in range(CENTRES)]
    centres = reduce(DataFrame.union, [parts.select(F.col(name).alias("part"), "doc_id", "component", "moves") for name in finer]).groupBy("part").agg(
        *drawn, F.min("component").alias("low"), F.max("component").alias("high"),
        F.count("*").alias("members"), F.count_if("moves").alias("moving")).where("low != high")
    met = keep(spark, parts.where("moves").select("doc_id", F.explode(F.array(*finer)).alias("part")).join(centres, "part"), "met-in-parts")
    pairs = reduce(DataFrame.union, [met.where(F.lit(i) * F.col("moving") < F.col("members")).select("doc_id", F.col(f"centre_{i}").alias("centre"))
                                      for i in range(CENTRES)]).where("doc_id != centre").distinct()

    x, y = (known.select(*[F.col(c).alias(f"{side}_{c}") for c in known.columns]) for side in "xy")
    near = pairs.join(x, F.col("doc_id") == F.col("x_doc_id")).join(y, F.col("centre") == F.col("y_doc_id"))
    return near.where((F.col("x_component") != F.col("y_component"))
                      & (100 * F.least("x_n", "y_n") >= similarity_pct * F.greatest("x_n", "y_n"))
                      & (F.size(F.array_intersect("x_bands", "y_bands")) >= COMMON_BANDS)).select(
        F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 5,
                    similarity_pct: int = SIMILARITY_PCT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked when their sets of ``shingle_words``-word shingles
    (A-Z in lower case) have a Jaccard similarity of at least
    ``similarity_pct`` percent; ``component_id`` is the smallest id reachable
    by links and ``kept`` marks that document. Texts without words are linked
    with nothing. ``doc_id`` is never null and unique but for copies of rows,
    which get equal results; only ``doc_id`` and ``text`` are read.
    """
    signed = keep(spark, signatures(docs, shingle_words), "signatures")
    copies = keep(spark, signed.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first")), "copies")
    firsts = signed.join(copies.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    members = firsts.select("doc_id", F.posexplode("bands").alias("band", "bucket"))
    centre = F.min_by("doc_id", F.xxhash64("doc_id", "bucket"))
    shared = keep(spark, members.groupBy("bucket").agg(centre.alias("centre"), F.count("*").alias("size")).where(
        "size > 1").select("bucket", "centre"), "centres")
    members = keep(spark, members.join(shared, "bucket"), "buckets")
    ids = members.select("doc_id").distinct()
    sets = keep(spark, docs.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(
        "doc_id", F.array_distinct(shingle_hashes(F.col("text"), shingle_words)).alias("shingles")), "shingle-sets")

    pairs = members.where("doc_id != centre").select(
        F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct()
    found = keep(spark, components(spark, keep(spark, confirm(pairs, sets, similarity_pct), "links")), "components")
    finer = _finer_candidates(spark, members, firsts, found, similarity_pct).join(pairs, ["a", "b"], "left_anti")
    links = keep(spark, confirm(finer, sets, similarity_pct), "finer-links")
    if not links.isEmpty():
        found = keep(spark, _merged(spark, found, links), "components")

    grouped = copies.join(found, copies["first"] == found["id"], "left").select(
        "digest", F.coalesce("component", "first").alias("component"))
    return signed.join(grouped, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by their two-word shingles."""
    return near_duplicates(spark, table(spark, folder, "documents"), shingle_words=2)
