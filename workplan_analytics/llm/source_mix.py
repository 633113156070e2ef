"""Mixing sources to target weights.

Documents get a hash-random key and are sorted by it within their source.
Running totals of their word counts, computed in parallel ranges of the key,
say which documents a source's budget takes; the one on the edge is cut, so a
budget is met to the word. A budget above the source's size takes whole extra
epochs first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workplan_analytics.llm.storage import keep, table
from workplan_analytics.llm.text import word_count

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
#: The key's leading bits split each source into this many ranges, so that a
#: source with a third of all rows is sorted by many tasks.
KEY_RANGES = 4096


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Target words per source from ``(source, size)`` rows, one per document.

    Sources, by code point with null last, weigh ``weights`` in turn and share
    the total of all sizes; no target exceeds ``max_epochs`` times its source's
    size, and what that frees goes to the others by weight. In the order of
    size per weight the capped sources come first; taking one more of them as
    capped raises the level of the rest until the true one is reached, so the
    highest level is the answer. The windows see one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))))
    ranked = per_source.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(max_epochs))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest, everything = (order.rowsBetween(Window.unboundedPreceding, -1),
                                order.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy())
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    levels = ranked.withColumn("level", level).withColumn(
        "share", F.max("level").over(everything))
    return levels.select("source", "source_size", F.least("cap", F.col("share") * F.col("weight")).alias("target"))


def mix_sources(spark: SparkSession, docs: DataFrame, weights: Sequence[int] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
                seed: int = 17, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken`` per document, and
    the columns named in ``carry``.

    ``docs`` needs ``doc_id, source, text``; further columns are ignored. A
    null text has size 0 and is never taken. Reruns take the same documents:
    order is by hash of ``doc_id``, then ``doc_id``, then size; rows equal in
    all three are interchangeable. An empty table gives an empty result.
    """
    sizes = keep(spark, docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *carry), "mix-sizes")
    targets = source_targets(sizes, weights, max_epochs).withColumns({
        "epochs": F.floor(F.col("target") / F.greatest("source_size", F.lit(1))),
    }).withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))

    key = F.xxhash64("doc_id", F.lit(seed))
    keyed = sizes.withColumn("key", key).withColumn("range", F.shiftrightunsigned("key", 64 - KEY_RANGES.bit_length() + 1))
    ranges = keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size")).withColumn(
        "range_start", F.sum("range_size").over(Window.partitionBy("source").orderBy("range")) - F.col("range_size"))
    plan = ranges.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))).select(
        "r.source", "r.range", "r.range_start", "t.source_size", "t.target", "t.epochs", "t.rest")
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = keyed.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    start = F.col("p.range_start") + F.col("d.before")
    part = F.least(F.col("d.size"), F.greatest(F.col("p.rest") - start, F.lit(0)))
    return placed.alias("d").join(
        plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.range") == F.col("p.range")),
    ).select("d.doc_id", "d.source", "d.size", "p.source_size", "p.target",
             (F.col("p.epochs") * F.col("d.size") + part).cast("long").alias("taken"), *[F.col(f"d.{c}") for c in carry])


def repeat_to_mix(docs: DataFrame, mix: DataFrame, row: str = "doc_id") -> DataFrame:
    """The documents as the mix takes them: one row per epoch, the last one cut
    after the words still needed. ``row`` names a column that tells the rows
    apart and that the mix carries; documents that the mix does not take are
    absent."""
    size, taken = F.col("__size"), F.col("__taken")
    wanted = mix.where("taken > 0").select(row, F.col("size").alias("__size"), F.col("taken").alias("__taken"))
    epochs = F.transform(F.sequence(F.lit(0), F.ceil(taken / size) - 1), lambda k: F.least(size, taken - k * size))
    rows = docs.join(wanted, row).withColumn("__take", F.explode(epochs))
    spaced = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    cut = F.concat_ws("", F.slice(spaced, F.lit(1), F.col("__take").cast("int")))
    text = F.when(F.col("__take") == size, F.col("text")).otherwise(cut)
    return rows.withColumn("text", text).select(docs.columns)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the production mix takes of every document."""
    return mix_sources(spark, table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")
