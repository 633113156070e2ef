"""Likelihood of texts under a language model learned from the corpus.

The model predicts the bits of each byte of a text from the bytes before it,
across words. Predictors with contexts of one to seven bytes look their odds up
in hashed tables, counted over all training texts; weights chosen by a gate mix
them in the logistic domain, and a last table refines the result by the preceding
byte. Weights and refinement are learned online, in small blocks of bits, from
all training texts. Equal stretches of eight bytes are learned from together, and
a task remembers what the stretches it has scored cost.

A word-frequency score with exact counts stands beside it as a yardstick.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import filterfalse
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workplan_analytics.llm.storage import keep, table

#: Lengths of the contexts in bytes, and slots for each (powers of 2); a slot has the odds of
#: 255 bit nodes. Contexts that share a slot share its odds.
CONTEXTS = {1: 256, 2: 1 << 12, 3: 1 << 13, 4: 1 << 14, 7: 1 << 14}
LONGEST, SLOTS = max(CONTEXTS), sum(CONTEXTS.values())
#: Weights are chosen by how often the two longest contexts were seen, in
#: steps of a factor of 4 from never to over 16,000 times.
STEPS = 9
GATES = STEPS * STEPS
#: Bytes of text counted together, or scored together, and how many of their
#: different stretches are mixed at once.
BLOCK_BYTES, SCORED_BYTES, MIX_TOGETHER = 4_000_000, 500_000, 8_000
#: A task remembers the cost of 2 to the power of this many stretches.
REMEMBERED_BITS = 22
#: Stretches are counted in 2 to the power of this many parts.
PARTS_BITS = 10
#: Steps of the log odds that are refined.
REFINED = 50
#: Bytes that the weights learn from in one step.
LEARN_TOGETHER = 2_000
#: Counts of a context table sent at once.
CELLS_SENT = 200_000
#: Bytes of a text taken at once.
SECTION = 1_000_000
#: At most so many of the most frequent words are looked up in a table that
#: every task holds.
FREQUENT_WORDS = 100_000
#: Different words that a task counts before it sends their counts.
WORDS_HELD = 200_000


class Mixer(NamedTuple):
    odds: np.ndarray      # log odds by context slot and bit node, in single precision
    seen: np.ndarray      # step of the count by context slot
    weights: np.ndarray   # by gate and predictor
    refine: np.ndarray    # by preceding byte and rounded log odds


def sections(text: str | bytes) -> Iterator[bytes]:
    """The text, A-Z in lower case, and its end in pieces, each after the
    ``LONGEST`` bytes before it."""
    coded = bytes(LONGEST) + (text.encode("utf-8", "replace") if isinstance(text, str) else text).lower() + b"\0"
    for at in range(LONGEST, len(coded), SECTION):
        yield coded[at - LONGEST:at + SECTION]


def _grams(section: bytes) -> np.ndarray:
    """Every byte of a section with the ``LONGEST`` bytes before it, as one number."""
    return np.ndarray(len(section) - LONGEST, ">u8", section, strides=(1,)).astype(np.uint64)


def _block_grams(block: list[bytes]) -> np.ndarray:
    """The grams of all sections of a block, in order."""
    grams, at = np.empty(sum(len(section) - LONGEST for section in block), np.uint64), 0
    for section in block:
        size = len(section) - LONGEST
        grams[at:at + size] = _grams(section)
        at += size
    return grams


def _blocks(texts: Iterable[str | bytes], most: int) -> Iterator[tuple[list[int], list[bytes]]]:
    """Sections of the texts, with the number of each one's text."""
    of, block, size = [], [], 0
    for i, text in enumerate(texts):
        for section in sections(text):
            of.append(i)
            block.append(section)
            size += len(section)
            if size > most:
                yield of, block
                of, block, size = [], [], 0
    if of:
        yield of, block


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers in order, packed with equal places of their bytes together."""
    kind = numbers.dtype
    places = [(numbers >> kind.type(8 * place)).astype(np.uint8).tobytes() for place in range(kind.itemsize)]
    return pa.Codec("zstd", 1).compress(b"".join(places), asbytes=True)


def _unpacked(packed: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    unpacked = np.frombuffer(pa.Codec("zstd").decompress(packed, size * width, asbytes=True), np.uint8).reshape(width, size)
    numbers = np.zeros(size, kind)
    for place, part in enumerate(unpacked):
        numbers |= part.astype(kind) << kind(8 * place)
    return numbers


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    """The table row of each context, one array per context length."""
    out, start = [], 0
    for length, slots in CONTEXTS.items():
        context = (grams >> np.uint64(8)) & np.uint64((1 << 8 * length) - 1)
        mixed = context * np.uint64(0x9E3779B97F4A7C15)
        out.append(((mixed ^ (mixed >> np.uint64(32))) & np.uint64(slots - 1)).view(np.int64) + start)
        start += slots
    return out


def gram_counts(texts: DataFrame) -> DataFrame:
    """``gram, n``: every byte of the texts with the bytes before it, and how
    often they occur together. Each task sends its counts packed by part."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in _blocks((text.as_py() for batch in batches for text in batch["text"]), BLOCK_BYTES):
            grams = _block_grams(block)
            grams.sort()
            first = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
            n, grams = np.diff(first, append=len(grams)).astype(np.int32), grams[first]
            part = ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - PARTS_BITS)).astype(np.int16)
            order = np.argsort(part, kind="stable")
            parts, sizes = np.unique(part[order], return_counts=True)
            ends = np.cumsum(sizes)[:-1]
            packed = [[*map(_packed, np.split(of[order], ends))] for of in (grams, n)]
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(sizes, pa.int32()), *(pa.array(of, pa.binary()) for of in packed)],
                                             ["part", "size", "grams", "counts"])

    def add(part: pd.DataFrame) -> pd.DataFrame:
        grams, n = (np.concatenate([_unpacked(*row, kind) for row in zip(part[name], part["size"])])
                    for name, kind in (("grams", np.uint64), ("counts", np.int32)))
        order = np.argsort(grams)
        grams = grams[order]
        first = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
        return pd.DataFrame({"gram": grams[first].view(np.int64), "n": np.add.reduceat(n[order].astype(np.int64), first)})

    coded = texts.select(F.col("text").cast("binary"))
    return coded.mapInArrow(count, "part int, size int, grams binary, counts binary").groupBy("part").applyInPandas(add, "gram long, n long")


def slot_odds(grams: DataFrame) -> DataFrame:
    """``slot, odds, step`` for every context slot seen: log odds of a one at
    each node of the next byte's bits, and how often it was seen, in steps."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SLOTS * 256, np.int64)
        for batch in batches:
            keys = batch["gram"].to_numpy().view(np.uint64)
            for rows in _slots(keys):
                np.add.at(total, rows * 256 + (keys & np.uint64(255)).astype(np.int64), batch["n"].to_numpy())
        seen = np.flatnonzero(total)
        for at in range(0, len(seen), CELLS_SENT):
            cells = seen[at:at + CELLS_SENT]
            yield pd.DataFrame({"slot": cells >> 8, "byte": cells & 255, "n": total[cells]})

    def odds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = np.zeros((len(batch), 256), np.float32)
            for row, (of, n) in enumerate(zip(batch["bytes"], batch["counts"])):
                counts[row, of] = n
            nodes, steps = bit_odds(counts)
            yield pd.DataFrame({"slot": batch["slot"], "odds": [row.tobytes() for row in nodes], "step": steps})

    cells = grams.mapInPandas(count, "slot long, byte int, n long").groupBy("slot", "byte").agg(F.sum("n").alias("n"))
    slots = cells.groupBy("slot").agg(F.collect_list(F.struct("byte", "n")).alias("seen"))
    return slots.select("slot", F.col("seen.byte").alias("bytes"), F.col("seen.n").alias("counts")).mapInPandas(
        odds, "slot long, odds binary, step int")


def bit_odds(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odds and step of each row of 256 byte counts."""
    odds, level = np.zeros(counts.shape, np.float16), counts
    for depth in reversed(range(8)):
        zeros, ones = level[:, 0::2], level[:, 1::2]
        odds[:, 1 << depth:2 << depth] = np.log((ones + 0.3) / (zeros + 0.3))
        level = zeros + ones
    return odds, np.ceil(np.log2(level[:, 0] + 1) / 2).clip(0, STEPS - 1).astype(np.int8)


def odds_table(slots: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The odds of all slots as one array, and their steps. There are at most
    ``SLOTS`` rows of half a kilobyte, whatever the size of the corpus."""
    odds, steps = np.zeros((SLOTS, 256), np.float16), np.zeros(SLOTS, np.int8)
    for row in slots.toLocalIterator():
        odds[row.slot], steps[row.slot] = np.frombuffer(row.odds, np.float16), row.step
    return _singles(odds.reshape(-1)), steps


def _singles(halves: np.ndarray) -> np.ndarray:
    """Half-precision numbers, none infinite, in single precision. Moving their
    bits into place gives the same values as a cast in a quarter of its time."""
    bits = halves.view(np.int16).astype(np.int32)
    bits <<= 13
    bits &= -0x70002000
    return bits.view(np.float32) * np.float32(2.0 ** 112)


def _different(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different grams, those with like contexts together, and the place of
    each gram among them."""
    order = np.argsort((grams >> np.uint64(8)).byteswap() | (grams & np.uint64(255)))
    grams = grams[order]
    first = np.r_[True, grams[1:] != grams[:-1]]
    place = np.empty(len(grams), np.int32)
    place[order] = np.cumsum(first, dtype=np.int32) - 1
    return grams[first], place


def _mix(model: Mixer, grams: np.ndarray, counts: np.ndarray | None = None, rate: float = 0.02) -> np.ndarray:
    """Bits needed for the last byte of each gram. With ``counts`` the weights
    and the refinement also learn from every bit seen. Arrays have a row for
    each bit of the byte."""
    byte, before = (grams & np.uint64(255)).astype(np.int64), ((grams >> np.uint64(8)) & np.uint64(255)).astype(np.int64)
    rows = _slots(grams)
    gate = model.seen[rows[-1]].astype(np.int64) * STEPS + model.seen[rows[-2]]
    depth = np.arange(8)[:, None]
    node = (byte | 256) >> (8 - depth)
    one = np.unpackbits(byte.astype(np.uint8)[None], axis=0).astype(np.float32)
    weights = model.weights.T.astype(np.float32, "C").take(gate, 1)
    x = [model.odds.take(row * 256 + node, mode="clip") for row in rows]
    mixed = x[0] * weights[0]
    for weight, odds in zip(weights[1:], x[1:]):
        mixed += weight * odds
    np.clip(mixed, -11.5, 11.5, out=mixed)
    at = (mixed + 12) * 2
    low = at.astype(np.int32)
    part = at - low.astype(np.float32)
    cell = before * REFINED + low
    refine = model.refine.astype(np.float32).ravel()
    refined = refine.take(cell) * (1 - part) + refine.take(cell + 1) * part
    final = (mixed + refined) * (0.5 - one)
    cost = np.multiply.reduce(1 + np.exp(final, out=final), 0, np.float64)
    if counts is not None:
        miss = (one - 1 / (1 + np.exp(-mixed))) * counts
        size = np.bincount(gate, counts, GATES) + 1
        model.weights[:] += rate * np.stack([np.bincount(gate, (miss * odds).sum(0), GATES) for odds in x], 1) / size[:, None]
        miss = (one - 1 / (1 + np.exp(-refined))) * counts
        cell += depth * refine.size
        to, shares = np.stack([cell, cell + 1]), np.stack([1 - part, part])
        step, size = (np.bincount(to.ravel(), (of * shares).ravel(), 8 * refine.size) for of in (miss, counts))
        model.refine[:] += (step / (size + 20)).reshape(8, *model.refine.shape).sum(0)
    return np.log2(cost)


class Costs:
    """Bits needed for the last byte of grams. Grams seen before are looked up,
    as long as no other one has taken their place."""

    def __init__(self, model: Mixer):
        self.model, self.grams, self.bits = model, np.zeros(1 << REMEMBERED_BITS, np.uint64), np.zeros(1 << REMEMBERED_BITS)
        self.grams[0] = 1  # The place of gram 0, which has not been seen yet.

    @staticmethod
    def _places(grams: np.ndarray) -> np.ndarray:
        return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - REMEMBERED_BITS)).view(np.int64)

    def of(self, grams: np.ndarray) -> np.ndarray:
        places = self._places(grams)
        new, costs = np.flatnonzero(self.grams[places] != grams), self.bits[places]
        if len(new):
            different, which = _different(grams[new])
            bits = np.concatenate([_mix(self.model, different[at:at + MIX_TOGETHER]) for at in range(0, len(different), MIX_TOGETHER)])
            costs[new] = bits[which]
            places = self._places(different)
            self.grams[places] = different
            stays = self.grams[places] == different
            self.bits[places[stays]] = bits[stays]
        return costs


def new_mixer(odds: np.ndarray, seen: np.ndarray) -> Mixer:
    return Mixer(odds, seen, np.full((GATES, len(CONTEXTS)), 1.2 / len(CONTEXTS)), np.tile(np.arange(REFINED) / 2 - 12, (256, 1)))


def learn_mixer(grams: DataFrame, odds) -> Mixer:
    """Weights and refinement, learned online by each task from its share of
    the grams and averaged by the number of bytes seen."""
    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, seen = new_mixer(*odds.value), 0
        for batch in batches:
            keys, n = batch["gram"].to_numpy().view(np.uint64), batch["n"].to_numpy()
            order = np.random.default_rng(3).permutation(len(keys))
            for part in np.array_split(order, max(1, len(order) // LEARN_TOGETHER)):
                _mix(model, keys[part], n[part])
            seen += int(n.sum())
        if seen:
            values = np.r_[model.weights.ravel(), model.refine.ravel()]
            yield pd.DataFrame({"at": np.arange(len(values)), "n": seen, "value": values * seen})

    start = new_mixer(*odds.value)
    parts = grams.mapInPandas(learn, "at int, n long, value double").groupBy("at").agg(
        (F.sum("value") / F.sum("n")).alias("value")).orderBy("at").collect()
    if not parts:
        return start
    weights, refine = np.split(np.array([row.value for row in parts]), [start.weights.size])
    return Mixer(start.odds, start.seen, weights.reshape(start.weights.shape), refine.reshape(start.refine.shape))


def learn_model(spark: SparkSession, texts: DataFrame) -> tuple[Broadcast, np.ndarray, np.ndarray]:
    """Odds and steps, held once by each executor, weights and refinement."""
    grams = keep(spark, gram_counts(texts), "gram-counts")
    odds = spark.sparkContext.broadcast(odds_table(keep(spark, slot_odds(grams), "slot-odds")))
    learned = learn_mixer(grams, odds)
    return odds, learned.weights, learned.refine


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, c``: how often each word occurs. The end of a text is the word
    without bytes."""
    def sent(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(text.as_py().lower().split())
                counts[b""] += 1
                if len(counts) >= WORDS_HELD:
                    yield sent(counts)
                    counts.clear()
        yield sent(counts)

    coded = texts.select(F.col("text").cast("binary"))
    return coded.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("c"))


def score_texts(spark: SparkSession, docs: DataFrame, training: Column) -> DataFrame:
    """Word-frequency and model scores (log10 probabilities) of every text.

    ``docs`` needs ``doc_id`` and ``text``; ``training`` says by columns of
    ``docs`` which texts to learn from (null: not). A-Z count as lower case. A
    null text is an empty one: its end is all there is to predict. Repeated rows
    and null ids keep a row each. Other columns are ignored. ``bits_per_byte``
    gives the model's cost relative to the length.

    The base score is that of add-0.1 smoothed word frequencies. Frequent words
    are scored where the text is read; only rare ones travel to their counts.
    """
    plain = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    learn_from = plain.where("training").select("text")
    odds, weights, refine = learn_model(spark, learn_from)
    counts = keep(spark, word_counts(learn_from), "word-counts")
    sizes = counts.groupBy(F.length(F.bin("c")).alias("bits")).agg(F.sum("c").alias("c"), F.count("*").alias("words")).collect()
    total, distinct = sum(size.c for size in sizes), sum(size.words for size in sizes)
    every = total + 0.1 * (distinct + 1)
    held, least = 0, 63
    for size in sorted(sizes, reverse=True):
        held += size.words
        if held > FREQUENT_WORDS:
            break
        least = size.bits
    common = counts.where(F.col("c") >= 1 << (least - 1)).toArrow()
    frequent = spark.sparkContext.broadcast(dict(zip(
        common["word"].to_pylist(), np.log10((common["c"].to_numpy() + 0.1) / every).tolist())))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs, known = Costs(Mixer(*odds.value, weights, refine)), frequent.value
        for batch in batches:
            bits = np.zeros(batch.num_rows)
            for of, block in _blocks((text.as_py() for text in batch["text"]), SCORED_BYTES):
                starts = np.cumsum([0, *(len(section) - LONGEST for section in block[:-1])])
                np.add.at(bits, of, np.add.reduceat(costs.of(_block_grams(block)), starts))
            sizes, base, rare = [], [], []
            for text in batch["text"]:
                tokens = [*text.as_py().lower().split(), b""]
                sizes.append(len(tokens))
                rare.append([*filterfalse(known.__contains__, tokens)])
                base.append(sum(filter(None, map(known.get, tokens))))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row"], pc.add(pc.binary_length(batch["text"]).cast(pa.int64()), 1), pa.array(bits),
                 pa.array(sizes, pa.int64()), pa.array(base, pa.float64()), pa.array(rare, pa.list_(pa.binary()))],
                ["doc_id", "row", "n_bytes", "bits", "n_tokens", "base", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = plain.select("doc_id", F.monotonically_increasing_id().alias("row"), F.col("text").cast("binary"))
    scored = keep(spark, rows.mapInArrow(
        score, f"doc_id {kind}, row long, n_bytes long, bits double, n_tokens long, base double, rare array<binary>"), "scored-texts")
    token = F.xxhash64("word").alias("token")  # Numbers are joined faster than words.
    rare_words = scored.select("row", F.explode("rare").alias("word")).select("row", token)
    looked_up = rare_words.join(counts.select(token, "c"), "token", "left").groupBy("row").agg(
        F.count_if(F.col("c").isNull()).alias("unknown"), F.sum(F.log10((F.coalesce("c", F.lit(0)) + 0.1) / every)).alias("rest"))
    return scored.join(looked_up, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_tokens") - F.coalesce("unknown", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest", F.lit(0.0))).alias("base_score"), (-F.col("bits") * float(np.log10(2))).alias("score"),
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"))


def held_out() -> Column:
    """Whether a document is kept from training (one in ten)."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(10)) == 0


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The likelihood of every document."""
    scored = score_texts(spark, table(spark, folder, "documents"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
