"""Writing results for spreadsheets and other readers."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workplan_analytics.sources.versions import mark_complete, new_version

_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "escape": '"',
}
# Reading tells an empty text (quoted) from NULL by a mark that no text holds.
_EMPTY = "\x00"


def spreadsheet_columns(df: DataFrame, decimals: dict[str, int] | None = None) -> DataFrame:
    """Formats every column as text: integers as plain digits, the named
    double columns with a fixed number of decimals (dot separator), other
    values as Spark renders them; NULL stays NULL."""
    decimals = decimals or {}
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in decimals:
            c = F.format_string(f"%.{decimals[f.name]}f", c)
        elif isinstance(f.dataType, T.StringType):
            pass
        else:
            c = c.cast("string")
        out.append(F.when(F.col(f.name).isNotNull(), c).alias(f.name))
    return df.select(out)


def export_csv(df: DataFrame, path: str, decimals: dict[str, int] | None = None, single_file: bool = True) -> None:
    """Writes a UTF-8 CSV with one header line, comma separated and quoted
    where needed, into the new folder ``path``.

    ``single_file`` gathers the rows into one file for spreadsheet use; keep
    it for aggregated results, not for row-level outputs of large inputs.
    """
    out = spreadsheet_columns(df, decimals)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)


def publish_csv(df: DataFrame, root: str, decimals: dict[str, int] | None = None) -> str:
    """Exports ``df`` as a new complete version under ``root`` and returns
    its folder; the latest complete version replaces earlier ones for
    readers, and nothing is deleted."""
    version = new_version(root)
    export_csv(df, posixpath.join(version, "csv"), decimals)
    mark_complete(df.sparkSession, version)
    return posixpath.join(version, "csv")


def read_csv_as_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Reads an exported CSV back with every column as a string."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    text = spark.read.options(**{**_CSV_OPTIONS, "emptyValue": _EMPTY, "multiLine": "true"}).schema(schema).csv(path)
    return text.select([F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)).alias(c) for c in columns])


def export(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Writes a result as Parquet (or another Spark format) into the new folder ``path``."""
    df.write.mode("errorifexists").format(fmt).save(path)
