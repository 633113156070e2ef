"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, folder)``: it works on the rows
that the stage before kept, and ``folder`` holds the snapshot's other tables.
All stages but the last return the columns of ``documents``; further columns
keep their values, also under names that operators use. Null texts count as
empty and pass all stages but the mix, which takes words. Rows without an id and
repeated rows are mixed and packed like others. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workplan_analytics.llm.line_dedup import dedup_lines
from workplan_analytics.llm.near_duplicates import near_duplicates
from workplan_analytics.llm.packing import pack_documents, read_tokenizer
from workplan_analytics.llm.source_mix import mix_sources, repeat_to_mix
from workplan_analytics.llm.storage import keep, table
from workplan_analytics.llm.toxicity import labels_to_learn, score_toxicity


def apart(docs: DataFrame, *names: str) -> DataFrame:
    """``docs`` with its columns of these names out of an operator's way."""
    return docs.withColumnsRenamed({name: f"__own_{name}" for name in names if name in docs.columns})


def restored(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from the result of an operator on ``apart(docs)``."""
    return result.select(*[F.col(f"__own_{c}").alias(c) if f"__own_{c}" in result.columns else F.col(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the toxicity classifier does not reject."""
    labels = labels_to_learn(table(spark, folder, "labels"))
    return restored(score_toxicity(apart(docs, "score", "predicted"), labels).where("predicted = 0"), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without passages that earlier ones hold. A document of
    which no word is left goes; one that had none before stays."""
    cut = dedup_lines(spark, apart(docs, "removed")).where((F.size("removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    changed = F.size("removed") > 0
    return restored(cut.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(
        docs.schema["n_chars"].dataType)), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the lowest id."""
    found = near_duplicates(spark, docs)
    return docs.join(found.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mix of sources takes them, a row for each
    time; the last one of a source may be cut short."""
    rows = keep(spark, docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    return repeat_to_mix(rows, mix_sources(spark, rows, carry=["__row"]), "__row").withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, in pieces placed in training sequences."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over the ``documents`` of a snapshot folder, each
    written as Parquet and read again by the next."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
