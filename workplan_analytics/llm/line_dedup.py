"""Removal of passages that earlier text already holds.

A text is read as a sequence of lines, split further after sentence ends so
that a passage is found wherever it starts within a line. Every window of
consecutive lines has a fingerprint, and so has every long line by itself. Each
fingerprint is compared with the first place that has it, never with all
others, and lines are deleted where an earlier place has the same. As no window
is left out, a longer run is found whole, even if its parts first occurred in
different places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workplan_analytics.llm.storage import keep, table
from workplan_analytics.llm.text import let

#: A line with its end, up to a line break or the end of a sentence; the
#: matches of a text, joined, give the text again.
LINE = r"[^.!?\n]*+[.!?\n]++[\x20\x09-\x0D]*+|[^.!?\n]++"
WINDOW = 2
#: Shorter repeated runs are left alone: short sentences recur by chance.
MIN_CHARS = 100


def lines_of(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LINE), F.lit(0))


def _fingerprints(lines: Column, window: int) -> Column:
    """``hash, pos, n`` of every ``n`` lines that are compared: each window, and
    each ``long`` line. ``lines`` has the ``hash`` of each and whether it is long."""
    windows = F.transform(F.slice(lines, 1, F.greatest(F.size(lines) - (window - 1), F.lit(0))), lambda x, i: F.struct(
        F.xxhash64(x["hash"], *[F.get(lines, i + k)["hash"] for k in range(1, window)]).alias("hash"),
        i.alias("pos"), F.lit(window).alias("n")))
    single = F.transform(lines, lambda x, i: F.struct(
        x["hash"].alias("hash"), F.when(x["long"], i).alias("pos"), F.lit(1).alias("n")))
    return F.concat(windows, F.filter(single, lambda x: x["pos"].isNotNull()))


def repeated_lines(spark: SparkSession, docs: DataFrame, window: int = WINDOW, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id`` and ``repeats``, the sorted positions of lines that some
    earlier place (by document id, then position) also has: in a run of at
    least ``window`` lines, or by themselves if they have ``min_chars``
    characters without the white space around them."""
    lines = F.transform(F.transform(lines_of(F.col("text")), lambda s: F.trim(s, F.lit(" \t\n\x0b\x0c\r"))),
                        lambda s: F.struct(F.xxhash64(s).alias("hash"), (F.length(s) >= min_chars).alias("long")))
    hashed = keep(spark, docs.select("doc_id", lines.alias("lines")), "line-hashes")
    marks = hashed.select("doc_id", F.inline(let(F.col("lines"), lambda x: _fingerprints(x, window))))
    # Written first, so that the join below can split a very common line over tasks.
    firsts = keep(spark, marks.groupBy("hash").agg(F.min(F.struct("doc_id", "pos")).alias("first"), F.count("*").alias("times")).where(
        "times > 1").select("hash", "first"), "first-places")
    later = marks.join(firsts, "hash").where(F.struct("doc_id", "pos") > F.col("first"))
    runs = F.collect_set(F.struct("pos", "n"))
    return later.groupBy("doc_id").agg(F.array_sort(F.array_distinct(F.flatten(F.transform(
        runs, lambda r: F.sequence(r["pos"], r["pos"] + r["n"] - 1))))).alias("repeats"))


def _cut(lines: Column, repeats: Column, min_chars: int) -> Column:
    """Runs of consecutive repeats of at least ``min_chars`` characters, and
    the text that is left without them."""
    starts = F.filter(repeats, lambda x, i: F.coalesce(F.get(repeats, i - 1) != x - 1, F.lit(True)))
    ends = F.filter(repeats, lambda x, i: F.coalesce(F.get(repeats, i + 1) != x + 1, F.lit(True)))
    runs = F.transform(F.arrays_zip(starts.alias("from"), ends.alias("to")), lambda r: F.struct(
        r["from"].alias("from"), r["to"].alias("to"),
        F.length(F.array_join(F.slice(lines, r["from"] + 1, r["to"] - r["from"] + 1), "")).alias("chars")))

    def rest(r: Column) -> Column:
        between = F.transform(F.sequence(F.lit(0), F.size(r)), lambda k: let(
            F.coalesce(F.get(r, k - 1)["to"] + 1, F.lit(0)), lambda a: F.array_join(F.slice(
                lines, a + 1, F.coalesce(F.get(r, k)["from"], F.size(lines)) - a), "")))
        return F.struct(F.array_join(between, "").alias("text"), r.alias("removed"))

    return let(F.filter(runs, lambda r: r["chars"] >= min_chars), rest)


def dedup_lines(spark: SparkSession, docs: DataFrame, window: int = WINDOW, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``removed``: an
    array of the cut runs (``from`` and ``to`` line, ``chars``).

    Any run of at least ``window`` lines that occurs earlier is found, and any
    single line of ``min_chars`` characters; runs with fewer characters stay. The first place of a passage stays,
    by ``doc_id`` and position, so something of each passage is always left.
    ``doc_id`` is unique but for exact copies of rows, which are judged alike
    and never against each other. Null texts stay null. Other columns pass
    through; a column named ``removed`` is replaced.
    """
    found = repeated_lines(spark, docs.select("doc_id", "text"), window, min_chars)
    kept = [c for c in docs.columns if c != "removed"]
    joined = docs.select(kept).alias("d").join(found.alias("f"), F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")), "left")
    cut = F.when(F.col("f.repeats").isNotNull(), let(
        lines_of(F.col("d.text")), lambda lines: let(F.col("f.repeats"), lambda r: _cut(lines, r, min_chars))))
    out = joined.withColumn("__cut", cut)
    text = F.when(F.size("__cut.removed") > 0, F.col("__cut.text")).otherwise(F.col("d.text"))
    return out.select(*[text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in kept],
                      F.coalesce("__cut.removed", F.array().cast("array<struct<from:int,to:int,chars:int>>")).alias("removed"))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier documents hold."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return dedup_lines(spark, docs).select("doc_id", "text", "removed", F.aggregate(
        "removed", F.lit(0).cast("long"), lambda n, r: n + r["chars"]).alias("removed_chars"))
