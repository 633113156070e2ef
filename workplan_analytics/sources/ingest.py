"""Snapshot ingestion: read the raw tables with their declared schemas,
drop exact repeats, quarantine conflicting rows and write conformed tables.

Per table, rows are shuffled once by id; within that partitioning Spark
groups identical rows (counting repeats) and flags ids that carry more than
one distinct row, with no further exchange. Conformed tables hold one row
per id. All tables are written into a new version folder that is marked
complete only when every table succeeded, so a failed run never replaces
the previous snapshot.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workplan_analytics.sources.schemas import TABLE_NAMES, TABLE_SCHEMAS, has_deleted_at
from workplan_analytics.sources.tables import SchemaError, Tables, conform, load_tables
from workplan_analytics.sources.versions import latest_version, mark_complete, new_version

REASON_NULL_ID = "id nulo"
REASON_CONFLICT = "id com valores diferentes"


def read_raw(spark: SparkSession, source: str, table: str, fmt: str = "parquet") -> DataFrame:
    """One raw table, checked against and cast to its declared schema."""
    path = posixpath.join(source, f"{table}.{fmt}") if fmt == "parquet" else posixpath.join(source, table)
    try:
        df = spark.read.format(fmt).load(path)
    except Exception as exc:
        raise SchemaError(f"table {table} cannot be read from {path}: {exc}") from exc
    return conform(df, table)


def classify(df: DataFrame) -> DataFrame:
    """Distinct rows with their repeat count ``_n`` and a ``_conflito`` flag
    (the id has another, different row). NULL ids are flagged too."""
    cols = df.columns
    keyed = df.filter(F.col("id").isNotNull()).repartition("id")
    distinct_rows = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_id = F.count(F.lit(1)).over(Window.partitionBy("id"))
    keyed_rows = distinct_rows.withColumn("_conflito", per_id > 1).withColumn("_nulo", F.lit(False))
    null_rows = (df.filter(F.col("id").isNull()).withColumn("_n", F.lit(1).cast("bigint"))
                 .withColumn("_conflito", F.lit(False)).withColumn("_nulo", F.lit(True)))
    return keyed_rows.unionByName(null_rows)


def snapshot_ingest(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> tuple[str, DataFrame]:
    """Ingests the twelve tables of ``source`` into a new version under
    ``target``. Returns the version folder and per-table counts: read,
    dropped repeats, quarantined, written and live written rows.

    Every table and declared column is checked before anything is written.
    """
    raw = {name: read_raw(spark, source, name, fmt) for name in TABLE_NAMES}
    version = new_version(target)
    stats = []
    for name in TABLE_NAMES:
        staged_path = posixpath.join(version, "_classificado", name)
        classify(raw[name]).write.mode("errorifexists").parquet(staged_path)
        staged = spark.read.parquet(staged_path)
        cols = list(TABLE_SCHEMAS[name].fieldNames())
        ok = ~F.col("_conflito") & ~F.col("_nulo")
        staged.filter(ok).select(*cols).write.mode("errorifexists").parquet(posixpath.join(version, "tabelas", f"{name}.parquet"))
        (staged.filter(~ok)
         .withColumn("motivo", F.when(F.col("_nulo"), REASON_NULL_ID).otherwise(REASON_CONFLICT))
         .withColumnRenamed("_n", "repeticoes").drop("_conflito", "_nulo")
         .write.mode("errorifexists").parquet(posixpath.join(version, "quarentena", name)))
        live = F.col("deleted_at").isNull() if has_deleted_at(name) else F.lit(True)
        stats.append(staged.agg(
            F.lit(name).alias("tabela"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("linhas_lidas"),
            F.coalesce(F.sum(F.when(ok, F.col("_n") - 1)), F.lit(0)).cast("bigint").alias("linhas_repetidas"),
            F.coalesce(F.sum(F.when(~ok, F.col("_n"))), F.lit(0)).cast("bigint").alias("linhas_quarentena"),
            F.count_if(ok).cast("bigint").alias("linhas_gravadas"),
            F.count_if(ok & live).cast("bigint").alias("linhas_ativas")))
    mark_complete(spark, version)
    result = stats[0]
    for s in stats[1:]:
        result = result.unionByName(s)
    return version, result


def load_ingested(spark: SparkSession, target: str) -> Tables:
    """The latest complete snapshot that was ingested under ``target``."""
    version = latest_version(spark, target)
    if version is None:
        raise SchemaError(f"no complete snapshot under {target}")
    return load_tables(spark, posixpath.join(version, "tabelas"))
