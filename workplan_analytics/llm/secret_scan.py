"""Secret scan with multipart credential linking.

Passwords in assignments, access keys and long hexadecimal strings are reported
wherever they stand. Weaker signs (a bare 40-character key, an account name, a
service address) are reported only when the parts that complete a credential
stand close by in the same text. Closeness is an interval join on cells of the
text: each cell keeps, per role, only its first and last part, so a text with
thousands of parts makes no pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workplan_analytics.llm.storage import keep, table
from workplan_analytics.llm.text import let


class Kind(NamedTuple):
    """A pattern; matches whose ``group`` is under ``min_length`` are dropped.
    ``hint`` is a cheap test that every text with a match passes."""

    name: str
    role: str
    pattern: str
    hint: str
    group: int = 0
    min_length: int = 1


VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
STRONG = (
    Kind("assign", "secret", rf"((?i:password|passwd|secret|token|api_?key)){VALUE}", "[:=]", group=2, min_length=8),
    Kind("access", "identifier", r"AKIA[A-Z0-9]+", "AKIA", min_length=16),
    Kind("hex", "secret", r"(?<![0-9a-f])[0-9a-f]{32,}", "[0-9a-f]{32}", min_length=32),
)
WEAK = (
    Kind("key", "secret", r"(?<![\w+/=-])(?=[a-zA-Z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{40}(?![\w+/=-])",
         r"[A-Za-z0-9+/]{40}", min_length=40),
    Kind("account", "identifier", rf"((?i:client_?id|user_?name|user|login|account)){VALUE}", "[:=]", group=2, min_length=3),
    Kind("endpoint", "endpoint", r"[a-z][a-z0-9+.-]*://[^\s\"'<>]+", "://"),
)
KINDS = STRONG + WEAK
ROLES = ("identifier", "secret", "endpoint")
#: Parts of one credential start at most this many characters apart.
SCOPE = 400
SPAN = "array<struct<start:int,kind:int,end:int>>"


def spans(text: Column, kind: Kind) -> Column:
    """Matches as ``start, kind, end`` in characters. The text between matches
    and the matches themselves give the positions, as running lengths."""
    def placed(parts: Column) -> Column:
        steps = F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found")), lambda acc, p: F.struct(
            (acc["at"] + p["gap"] + p["length"]).alias("at"),
            F.when(p["value"] >= kind.min_length, F.array_append(acc["found"], F.struct(
                (acc["at"] + p["gap"]).alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                (acc["at"] + p["gap"] + p["length"]).alias("end")))).otherwise(acc["found"]).alias("found")))
        return steps["found"]

    def matches(group: int) -> Column:
        return F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(group))

    parts = F.zip_with(F.zip_with(matches(0), matches(kind.group), lambda m, v: F.struct(F.length(m).alias("length"), F.length(v).alias("value"))),
                       F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(matches(0))),
                       lambda m, gap: F.struct(F.length(gap).alias("gap"), m["length"].alias("length"), m["value"].alias("value")))
    return F.when(text.rlike(kind.hint), let(parts, placed)).otherwise(F.array().cast(SPAN))


def linked_parts(parts: DataFrame, scope: int) -> DataFrame:
    """Of the rows ``doc_id, start, kind, end`` the weak ones that complete a
    credential: an identifier next to a secret, a secret next to an identifier
    or endpoint, an endpoint next to both."""
    role = F.get(F.array(*[F.lit(k.role) for k in KINDS]), F.col("kind"))
    rows = parts.withColumns({"role": role, "cell": F.floor(F.col("start") / scope)})
    edges = rows.groupBy("doc_id", "cell").agg(*[
        f(F.when(F.col("role") == r, F.col("start"))).alias(f"{name}_{r}")
        for r in ROLES for name, f in (("first", F.min), ("last", F.max))])
    shifted = edges.select("*", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("shift"))
    near = shifted.groupBy(F.col("doc_id").alias("near_id"), (F.col("cell") + F.col("shift")).alias("near_cell")).agg(*[
        F.max(F.when(F.col("shift") == s, F.col(f"{side}_{r}"))).alias(f"{name}_{r}")
        for r in ROLES for name, side, s in (("before", "last", 1), ("here", "first", 0), ("after", "first", -1))])
    both = rows.where(F.col("kind") >= len(STRONG)).join(
        near, F.col("doc_id").eqNullSafe(F.col("near_id")) & (F.col("cell") == F.col("near_cell")))

    def has(r: str) -> Column:
        return F.coalesce(F.col(f"here_{r}").isNotNull() | (F.col(f"before_{r}") >= F.col("start") - scope)
                          | (F.col(f"after_{r}") <= F.col("start") + scope), F.lit(False))

    complete = (F.when(F.col("role") == "identifier", has("secret"))
                .when(F.col("role") == "secret", has("identifier") | has("endpoint"))
                .otherwise(has("identifier") & has("secret")))
    return both.where(complete).select("doc_id", "start", "kind", "end")


def scan_secrets(spark: SparkSession, docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``doc_id, base, linked`` for every row of ``docs``: the strong spans and
    the weak ones that neighbours confirm, as sorted arrays of ``start, kind,
    end`` (characters, end exclusive; ``kind`` numbers ``KINDS``).

    Weak spans that overlap strong ones are left out. Null texts have no spans.
    Rows that share an id are taken for copies. Only ``doc_id`` and ``text``
    are read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(
        "doc_id", F.array_sort(F.concat(*[spans(text, k) for k in STRONG])).alias("base"),
        F.concat(*[spans(text, k) for k in WEAK]).alias("weak"))
    found = keep(spark, found.withColumn("weak", F.filter("weak", lambda w: ~F.exists(
        "base", lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"])))), "secret-parts")
    parts = found.where(F.size("weak") > 0).select("doc_id", F.inline(F.concat("base", "weak"))).distinct()
    linked = linked_parts(parts, scope).groupBy(F.col("doc_id").alias("linked_id")).agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("linked"))
    return found.join(linked, F.col("doc_id").eqNullSafe(F.col("linked_id")), "left").select(
        "doc_id", "base", F.coalesce("linked", F.array().cast(SPAN)).alias("linked"))


def span_list(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k.name) for k in KINDS])
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _is_kind(i: int) -> Callable[[Column], Column]:
    return lambda s: s["kind"] == i


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: counts, a digest of the strong spans and
    the list of all spans."""
    found = scan_secrets(spark, table(spark, folder, "documents"))
    counts = {f"n_{k.name}": F.size(F.filter("base", _is_kind(i))).cast("long") for i, k in enumerate(STRONG)}
    return found.withColumns(counts).select(
        "doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
        span_list(F.array_sort(F.concat("base", "linked"))).alias("spans"))
