"""Intermediate tables in the shared folder all executors can read."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from workplan_analytics.session import shared_run_folder


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir``.

    Only a session on a single machine (``local[...]``) may leave the setting
    out; it then gets a temporary folder.
    """
    if (not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir()
            and spark.sparkContext.master.startswith("local[")):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shared-"))
    return shared_run_folder(spark, purpose)


def keep(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet into a new shared folder and read it back.

    This computes the rows once, cuts the lineage and survives the loss of
    executors.
    """
    path = new_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a snapshot folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
