"""Versioned output folders.

A job that publishes several tables writes them into a new version folder
named by UTC time and a random suffix, and marks the version complete only
after every table was written. Readers take the latest complete version, so
a failed or stopped run never replaces the previous one, and nothing is
deleted.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

MARKER = "_COMPLETE"


def new_version(root: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return posixpath.join(root.rstrip("/"), f"v{stamp}-{uuid.uuid4().hex[:8]}")


def mark_complete(spark: SparkSession, version: str) -> None:
    spark.createDataFrame([(posixpath.basename(version),)], "versao string").coalesce(1).write.mode(
        "errorifexists").text(posixpath.join(version, MARKER))


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version folder under ``root``, or None."""
    try:
        markers = spark.read.text(posixpath.join(root.rstrip("/"), "v*", MARKER))
    except Exception:
        return None
    row = markers.agg(F.max("value").alias("v")).first()
    return posixpath.join(root.rstrip("/"), row["v"]) if row and row["v"] else None
