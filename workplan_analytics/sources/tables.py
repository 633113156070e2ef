"""The bundle of snapshot tables an indicator reads.

``load_tables`` checks each table against its declared schema the first
time it is used and fails on a missing table or column. Tables are read
lazily, so a query only touches the files it needs, and Spark prunes
columns and pushes filters down to the scan.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Hashable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workplan_analytics.session import stored
from workplan_analytics.sources.schemas import TABLE_NAMES, TABLE_SCHEMAS, table_schema


class SchemaError(ValueError):
    """A table or a declared column is missing, or has an incompatible type."""


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared:
        return True
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(declared, T.LongType) and isinstance(found, integral):
        return True
    if isinstance(declared, T.TimestampNTZType) and isinstance(found, (T.TimestampType, T.DateType)):
        return True
    if isinstance(declared, T.DecimalType) and isinstance(found, (T.DecimalType,) + integral):
        return True
    return False


def conform(df: DataFrame, table: str) -> DataFrame:
    """Selects the declared columns with their declared types, or fails.

    Keys may be text instead of numbers, if all keys of the table are."""
    found = {f.name: f.dataType for f in df.schema.fields}
    text_keys = isinstance(found.get("id"), T.StringType)
    declared = table_schema(table, T.StringType()) if text_keys else TABLE_SCHEMAS[table]
    missing = [f.name for f in declared.fields if f.name not in found]
    if missing:
        raise SchemaError(f"table {table}: missing columns {missing}")
    bad = [f.name for f in declared.fields if not _compatible(found[f.name], f.dataType)]
    if bad:
        raise SchemaError(f"table {table}: incompatible types for {bad}")
    return df.select([
        F.col(f.name) if found[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in declared.fields
    ])


class Tables:
    """Named access to the snapshot tables, read on first use.

    Built either from a folder (``load_tables``) or from ready DataFrames
    (``Tables.from_frames``), which is how tests pass small inputs.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                 frames: Mapping[str, DataFrame] | None = None) -> None:
        self.spark = spark
        self.path = path
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._results: dict[tuple[str, Hashable], DataFrame] | None = None

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Tables":
        conformed = {name: conform(df, name) for name, df in frames.items()}
        keys = {df.schema["id"].dataType for df in conformed.values()} or {T.LongType()}
        if len(keys) > 1:
            raise SchemaError("some tables have text keys and some have numbers")
        for name in TABLE_NAMES:
            if name not in conformed:
                conformed[name] = spark.createDataFrame([], table_schema(name, *keys))
        return cls(spark, frames=conformed)

    def sharing(self) -> "Tables":
        """The same tables for a job that computes several indicators: what
        they have in common (see ``once``) is written once and read by all."""
        shared = Tables(self.spark, self.path, self.fmt, self._frames)
        shared._results = {}
        return shared

    def once(self, name: str, parameters: Hashable, build: Callable[[], DataFrame]) -> DataFrame:
        """``build()``, which depends on the parameters only. In a job that
        shares results, equal calls after the first read what that one wrote."""
        if self._results is None:
            return build()
        if (name, parameters) not in self._results:
            self._results[name, parameters] = stored(build(), name)
        return self._results[name, parameters]

    def table_path(self, name: str) -> str:
        if self.path is None:
            raise SchemaError(f"table {name} is not available")
        return os.path.join(self.path, f"{name}.{self.fmt}") if self.fmt == "parquet" else os.path.join(
            self.path, name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise KeyError(name)
        if name not in self._frames:
            reader = self.spark.read
            if self.fmt == "parquet":
                df = reader.parquet(self.table_path(name))
            elif self.fmt == "csv":
                df = reader.schema(TABLE_SCHEMAS[name]).option("header", True).csv(self.table_path(name))
            else:
                df = reader.format(self.fmt).load(self.table_path(name))
            self._frames[name] = conform(df, name)
        return self._frames[name]

    # Short names used throughout the queries.
    @property
    def un(self) -> DataFrame:
        return self["unidades"]

    @property
    def us(self) -> DataFrame:
        return self["usuarios"]

    @property
    def tm(self) -> DataFrame:
        return self["tipos_modalidades"]

    @property
    def ta(self) -> DataFrame:
        return self["tipos_avaliacoes"]

    @property
    def tan(self) -> DataFrame:
        return self["tipos_avaliacoes_notas"]

    @property
    def pe(self) -> DataFrame:
        return self["planos_entregas"]

    @property
    def pee(self) -> DataFrame:
        return self["planos_entregas_entregas"]

    @property
    def pt(self) -> DataFrame:
        return self["planos_trabalhos"]

    @property
    def pte(self) -> DataFrame:
        return self["planos_trabalhos_entregas"]

    @property
    def ptc(self) -> DataFrame:
        return self["planos_trabalhos_consolidacoes"]

    @property
    def av(self) -> DataFrame:
        return self["avaliacoes"]

    @property
    def prog(self) -> DataFrame:
        return self["planos_entregas_entregas_progressos"]


def load_tables(spark: SparkSession, path: str, fmt: str = "parquet", check: bool = True) -> Tables:
    """Snapshot of the twelve tables under ``path`` (``<table>.parquet`` each).

    With ``check`` every table is opened once and validated now, so a
    missing table or column fails before any query runs.
    """
    t = Tables(spark, path, fmt)
    if check:
        for name in TABLE_NAMES:
            try:
                t[name]
            except SchemaError:
                raise
            except Exception as exc:
                raise SchemaError(f"table {name} cannot be read from {path}: {exc}") from exc
        if len({t[name].schema["id"].dataType for name in TABLE_NAMES}) > 1:
            raise SchemaError(f"some tables in {path} have text keys and some have numbers")
    return t
