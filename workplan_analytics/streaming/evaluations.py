"""Running monthly work-plan grade statistics per unit, fed by evaluations
as a stream in arrival order. Late evaluations update their own month;
repeated evaluations count once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workplan_analytics.functions.exact import rounded_ratio
from workplan_analytics.operators.populations import grade_rows
from workplan_analytics.sources.schemas import table_schema
from workplan_analytics.sources.tables import Tables
from workplan_analytics.streaming.incremental import IncrementalAggregate


def fact_schema(key_type: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("mes", T.DateType()), T.StructField("id", key_type),
        T.StructField("unidade_id", key_type), T.StructField("nota", T.LongType())])


def result_schema(key_type: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("unidade_id", key_type), T.StructField("mes", T.DateType()),
        T.StructField("avaliacoes", T.LongType()), T.StructField("media_nota", T.DoubleType()),
        T.StructField("qtd_nota_2", T.LongType()), T.StructField("qtd_nota_5", T.LongType())])


def evaluation_facts(t: Tables):
    """Batch -> live work-plan evaluations joined to closing, plan (any, no
    period or deletion test) and grade row, with unit id, month and grade."""
    closings = t.ptc.select(F.col("id").alias("_cid"), F.col("plano_trabalho_id").alias("_ptid"))
    plans = t.pt.select(F.col("id").alias("_ptid2"), "unidade_id")
    grades = grade_rows(t)

    def facts(batch: DataFrame) -> DataFrame:
        ev = batch.filter(F.col("deleted_at").isNull() & F.col("plano_trabalho_consolidacao_id").isNotNull())
        j = (ev.join(closings, ev["plano_trabalho_consolidacao_id"] == closings["_cid"])
             .join(plans, F.col("_ptid") == plans["_ptid2"])
             .join(grades, ev["tipo_avaliacao_nota_id"] == grades["_gid"]))
        return j.select(F.trunc("created_at", "month").alias("mes"), "id", "unidade_id", "nota")

    return facts


def monthly_grades(facts: DataFrame) -> DataFrame:
    g = F.col("nota")
    return facts.groupBy("unidade_id", "mes").agg(
        F.count(F.lit(1)).alias("avaliacoes"),
        rounded_ratio(F.sum(g), F.count(g), 2).alias("media_nota"),
        F.count_if(g == 2).alias("qtd_nota_2"),
        F.count_if(g == 5).alias("qtd_nota_5"))


def evaluation_stream_grades(t: Tables, source: str, root: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Streams the evaluations at ``source`` into the incremental monthly
    aggregate under ``root`` and returns its current result. Another run on the
    same ``root`` goes on where the last one ended."""
    spark, key_type = t.spark, t.pt.schema["id"].dataType
    stream = (spark.readStream.schema(table_schema("avaliacoes", key_type))
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))
    agg = IncrementalAggregate(spark, root, fact_schema(key_type), ["mes"], ["unidade_id", "mes"],
                               evaluation_facts(t), monthly_grades)
    agg.run(stream)
    return agg.result(result_schema(key_type))
