"""Pairs of similar word sets, found without comparing all pairs.

Words are ordered from the rarest to the commonest. Two sets that are similar
enough share at least two of their first words, so the pairs of words at the
start of each set lead to all similar ones. A word that many sets hold stands
at the end of most of them, and even sets of common words only meet where two
of these words coincide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workplan_analytics.session import stored


def _word_pairs(first_words: Column) -> Column:
    return F.flatten(F.transform(first_words, lambda w, i: F.transform(
        F.slice(first_words, i + 2, F.size(first_words)), lambda v: F.concat_ws(" ", w, v))))


def similar_sets(sets: DataFrame, similarity_pct: int) -> DataFrame:
    """``a, b, common, either``: pairs of different sets that have at least
    ``similarity_pct`` percent of the words of either in common.

    ``sets`` has a unique ``id`` and ``words``, different words without spaces.
    ``a`` is the smaller set, or has the lower id. The percentage must be above
    66, so that different sets that are similar share two words or more.
    """
    if similarity_pct <= 66:
        raise ValueError("similarity_pct must be above 66")
    sizes = sets.withColumn("size", F.size("words"))
    words = sizes.select("id", "size", F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("times"))
    ordered = words.join(counts, "word").groupBy("id", "size").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("times", "word"))), lambda x: x["word"]).alias("words"))
    # Of n words, a similar set has the share s, or 2s / (1 + s) if it is no smaller.
    least = F.expr(f"({similarity_pct} * size + 99) div 100")
    least_of_larger = F.expr(f"({2 * similarity_pct} * size + {99 + similarity_pct}) div {100 + similarity_pct}")

    def keyed(shared: Column) -> Column:
        return F.explode(_word_pairs(F.slice("words", F.lit(1), (F.col("size") - shared + 2).cast("int")))).alias("key")

    ordered = stored(ordered, "word-sets")
    smaller = ordered.select(F.struct("size", "id").alias("x"), keyed(least_of_larger))
    larger = ordered.select(F.struct("size", "id").alias("y"), keyed(least))
    pairs = smaller.join(larger, "key").where((F.col("x") < F.col("y")) & (100 * F.col("x.size") >= similarity_pct * F.col("y.size"))).select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
    both = pairs.join(ordered.select(F.col("id").alias("a"), F.col("words").alias("of_a")), "a").join(
        ordered.select(F.col("id").alias("b"), F.col("words").alias("of_b")), "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b") - common).alias("either")).where(
        100 * F.col("common") >= similarity_pct * F.col("either"))
