"""Reading the tables straight from the operational database.

Each table is read in parallel ranges of its id (``partitionColumn`` with
bounds taken from the table), so every executor reads a slice and no
single connection pulls the whole table. The result is checked against the
declared schema like a snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workplan_analytics.sources.schemas import TABLE_NAMES
from workplan_analytics.sources.tables import Tables, conform


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               partitions: int = 64) -> DataFrame:
    """One table in ``partitions`` id ranges; ids must be numeric."""
    bounds = (spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b", properties=properties)
              .select(F.col("lo").cast("long"), F.col("hi").cast("long")).first())
    if bounds is None or bounds[0] is None:
        df = spark.read.jdbc(url, table, properties=properties)
    else:
        df = spark.read.jdbc(url, table, column="id", lowerBound=bounds[0], upperBound=bounds[1] + 1,
                             numPartitions=partitions, properties=properties)
    return conform(df, table)


def load_jdbc(spark: SparkSession, url: str, properties: dict[str, str], partitions: int = 64) -> Tables:
    """The twelve tables read from the database as a table bundle."""
    frames = {name: read_table(spark, url, name, properties, partitions) for name in TABLE_NAMES}
    return Tables(spark, frames=frames)
