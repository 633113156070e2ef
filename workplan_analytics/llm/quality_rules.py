"""Quality rules: a table of thresholds compiled into one Spark projection.

Every rule bounds a ratio of two measures of the text. The measures, the
ratios and the verdict are built-in expressions of a single projection, so the
table is read once, nothing is shuffled and no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workplan_analytics.llm.storage import table
from workplan_analytics.llm.text import let, words

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with as was be by on not are this from at or an "
    "le la les de des du un une et en est que pour dans qui sur par au pas ne "
    "der die das und ist von zu den mit ein eine nicht auf im als auch sich des dem "
    "el los las del y que una por con para se no su al lo como más o"
).split()


class Rule(NamedTuple):
    """Reject a text when ``measure / per`` lies outside ``low`` to ``high``."""

    name: str
    measure: str
    per: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("word_length", "word_chars", "n_words", low=2.0, high=20.0),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("letters", "n_letters", "word_chars", low=0.6),
    Rule("capitals", "n_capitals", "n_letters", high=0.5),
    Rule("stop_words", "n_stop_words", "n_words", low=0.01),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
)


def repeated_words(w: Column, span: int = 3) -> Column:
    """How many words lie in a window of ``span`` words that occurs at least
    twice in the array ``w``. Windows are sorted by hash with their positions,
    so equal ones are neighbours: n log n steps, whatever the repetition."""

    def covered(hashes: Column) -> Column:
        by_hash = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = let(by_hash, lambda s: F.transform(s, lambda e, k: F.when(
            (F.get(s, k - 1)["h"] == e["h"]) | (F.get(s, k + 1)["h"] == e["h"]), e["i"])))
        return let(F.array_sort(F.array_compact(repeats)), lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.least(F.lit(span), F.coalesce(F.get(p, k + 1) - x, F.lit(span)))),
            F.lit(0), lambda a, x: a + x))

    hashes = F.transform(F.slice(w, 1, F.greatest(F.size(w) - (span - 1), F.lit(0))),
                         lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, span)]))
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def _measures(text: Column, w: Column) -> Column:
    """All measures of a text as one struct; ``w`` holds its words."""
    def lines_measures(lines: Column) -> list[Column]:
        return [F.size(lines), F.size(lines) - F.size(F.array_distinct(lines))]

    joined = F.concat_ws("", w)
    lines = let(F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
                lambda x: F.array(*lines_measures(x)))
    return F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(joined).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
        F.length(F.regexp_replace(text, r"\P{L}+", "")).cast("long").alias("n_letters"),
        F.length(F.regexp_replace(text, r"[^A-Z]+", "")).cast("long").alias("n_capitals"),
        F.size(F.filter(w, lambda x: x.isin(*dict.fromkeys(STOP_WORDS)))).cast("long").alias("n_stop_words"),
    )


def quality_rules(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES,
                  min_words: int = 50, max_repeat_pct: int = 50) -> DataFrame:
    """``docs`` without the text, with its measures, the names of the rules it
    broke (``failed``), ``base_failed`` and ``kept``.

    Base rules: fewer than ``min_words`` words, or more than ``max_repeat_pct``
    percent of the words inside repeated three-word windows. A null text counts
    as empty and fails. Repeated rows are judged alike; other columns pass
    through, except that columns named like a result are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    m = F.col("__measures")
    named = ["n_words", "word_chars", "n_symbols", "n_repeat_words", "n_letters", "n_capitals", "n_stop_words"]
    ratio = {r.name: F.col(r.measure) / F.nullif(F.col(r.per), F.lit(0)) for r in rules}
    broken = [F.when((ratio[r.name] < r.low if r.low is not None else F.lit(False))
                     | (ratio[r.name] > r.high if r.high is not None else F.lit(False)), F.lit(r.name)) for r in rules]
    out = docs.withColumn("__measures", let(words(text), lambda w: _measures(text, w))).drop(text_col)
    out = out.withColumns({n: m[n] for n in named} | {
        "n_lines": F.get(m["lines"], F.lit(0)).cast("long"), "n_dup_lines": F.get(m["lines"], F.lit(1)).cast("long")})
    out = out.drop("__measures").withColumns({
        "base_failed": (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words")),
        "failed": F.array_compact(F.array(*broken))})
    return out.withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")
