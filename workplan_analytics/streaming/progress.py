"""Running daily counts of progress records and reporting deliveries, fed
by the progress records as a stream in recording order. Records may arrive
months after their as-of day and may repeat; each counts once, in its own
day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workplan_analytics.functions.exact import cents, rounded_ratio
from workplan_analytics.sources.schemas import table_schema
from workplan_analytics.streaming.incremental import IncrementalAggregate


def fact_schema(key_type: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("mes", T.DateType()), T.StructField("dia", T.DateType()), T.StructField("id", key_type),
        T.StructField("entrega_id", key_type), T.StructField("valor", T.DecimalType(5, 2))])


RESULT_SCHEMA = T.StructType([
    T.StructField("dia", T.DateType()), T.StructField("registros", T.LongType()),
    T.StructField("entregas", T.LongType()), T.StructField("valor_medio", T.DoubleType())])


def progress_facts(batch: DataFrame) -> DataFrame:
    return (batch.filter(F.col("deleted_at").isNull() & F.col("data_progresso").isNotNull())
            .select(F.trunc("data_progresso", "month").alias("mes"), F.to_date("data_progresso").alias("dia"), "id",
                    F.col("plano_entrega_entrega_id").alias("entrega_id"),
                    F.col("progresso_realizado").alias("valor")))


def daily_progress(facts: DataFrame) -> DataFrame:
    """Per day: distinct records, distinct deliveries, mean value (2 decimals)."""
    return facts.groupBy("dia").agg(
        F.count(F.lit(1)).alias("registros"),
        F.count_distinct("entrega_id").alias("entregas"),
        rounded_ratio(F.sum(cents("valor")), F.count("valor") * F.lit(100), 2).alias("valor_medio"))


def progress_aggregate(spark: SparkSession, root: str, key_type: T.DataType = T.LongType()) -> IncrementalAggregate:
    """Facts are stored by month, so the number of files doesn't grow with days."""
    return IncrementalAggregate(spark, root, fact_schema(key_type), ["mes"], ["dia"], progress_facts, daily_progress)


def progress_stream_daily(spark: SparkSession, source: str, root: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Streams the progress records found at ``source`` (a folder or glob of
    Parquet files) into the incremental daily aggregate under ``root`` and
    returns its current result. Another run on the same ``root`` goes on where
    the last one ended."""
    key_type = spark.read.parquet(source).schema["id"].dataType
    stream = (spark.readStream.schema(table_schema("planos_entregas_entregas_progressos", key_type))
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))
    agg = progress_aggregate(spark, root, key_type)
    agg.run(stream)
    return agg.result(RESULT_SCHEMA)
