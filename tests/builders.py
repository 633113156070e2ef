"""Small hand-built snapshots for edge-case tests. All rows are made up for
the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from workplan_analytics.sources.schemas import TABLE_SCHEMAS
from workplan_analytics.sources.tables import Tables


def ts(y, m, d, h=0, mi=0):
    return dt.datetime(y, m, d, h, mi)


def rows(table: str, *records: dict) -> list[tuple]:
    names = TABLE_SCHEMAS[table].fieldNames()
    return [tuple(r.get(n) for n in names) for r in records]


def snapshot(spark: SparkSession, **tables: list[dict]) -> Tables:
    frames = {name: spark.createDataFrame(rows(name, *recs), TABLE_SCHEMAS[name]) for name, recs in tables.items()}
    return Tables.from_frames(spark, frames)


def dec(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))
