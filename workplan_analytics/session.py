"""Spark session settings and shared storage locations.

Jobs that cut lineage or write intermediate results use the cluster's
shared checkpoint folder, named by ``spark.checkpoint.dir``; it is read
from the session and never replaced by a machine-local folder.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a deployment should carry (spark-defaults or submit flags):
# adaptive execution re-plans joins from runtime sizes, coalesces small
# shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app: str = "workplan-analytics", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set on the context if
    only the configuration names it. Fails when neither does."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    return posixpath.join(checkpoint_root(spark).rstrip("/"), f"{purpose}-{uuid.uuid4().hex}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new shared folder and read back: computed once, with
    a short lineage and a known size, and safe when executors are lost."""
    path = shared_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder that a job keeps for its outputs on one source, the same in
    every run, below ``spark.checkpoint.dir``. It is where a job publishes or
    goes on unless its caller names another folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return posixpath.join(root.rstrip("/"), "outputs", job, hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16])
