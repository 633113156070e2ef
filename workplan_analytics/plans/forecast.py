"""Forecast of delivery completion: for live deliveries due in the cycle,
the probability of reaching the target, learned from deliveries due in
earlier cycles.

Features describe each delivery as it stood at a cut-off date, the earlier
of the cycle start and sixty days before the deadline, so training rows
(earlier deadlines) and scored rows see the same kind of information:
target size, staffing by links made until then (work plans, employees, total
effort), the last progress reported by the cut-off, and the completion rate of
the owner unit's deliveries that were due before it. A logistic regression (Spark MLlib, trained
with distributed aggregation) produces the probability.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workplan_analytics.functions.exact import cents
from workplan_analytics.operators.populations import is_complete, live_deliveries, owned_delivery_plans, valid_target
from workplan_analytics.params import Params
from workplan_analytics.session import stored
from workplan_analytics.sources.tables import Tables

LEAD_DAYS = 60
FEATURES = ["log_meta", "meta_padrao", "duracao_dias", "log_planos", "log_servidores", "forca_total",
            "progresso_conhecido", "registros_conhecidos", "taxa_historica_unidade"]


def _deliveries(t: Tables, p: Params) -> DataFrame:
    d = (live_deliveries(t, p).filter(valid_target() & F.col("data_fim").isNotNull())
         .select(F.col("id").alias("id_entrega"), "plano_entrega_id", "progresso_esperado", "progresso_realizado",
                 "data_inicio", F.to_date("data_fim").alias("prazo")))
    plans = owned_delivery_plans(t, p, in_period=False).select("plano_entrega_id", "unidade_sigla")
    cutoff = F.least(F.date_sub("prazo", LEAD_DAYS), F.lit(p.start))
    return (d.join(plans, "plano_entrega_id")
            .withColumn("corte", cutoff)
            .withColumn("concluida", is_complete().cast("double")))


def _staffing(t: Tables, deliveries: DataFrame) -> DataFrame:
    """Plans, employees and effort linked to each delivery before its cut-off."""
    plans = t.pt.filter(F.col("deleted_at").isNull()).select(F.col("id").alias("_ptid"), "usuario_id")
    links = t.pte.filter(F.col("plano_entrega_entrega_id").isNotNull()).dropDuplicates(["id"])
    cut = deliveries.select(F.col("id_entrega").alias("_eid"), "corte")
    known = links.join(cut, links["plano_entrega_entrega_id"] == cut["_eid"]).where(F.col("created_at") < F.col("corte").cast("timestamp_ntz"))
    j = known.join(plans, known["plano_trabalho_id"] == plans["_ptid"])
    return j.groupBy(F.col("plano_entrega_entrega_id").alias("id_entrega")).agg(
        F.count_distinct("plano_trabalho_id").alias("n_planos"),
        F.count_distinct("usuario_id").alias("n_servidores"),
        F.sum(F.coalesce("forca_trabalho", F.lit(0))).cast("double").alias("forca_total"))


def _known_progress(t: Tables, deliveries: DataFrame) -> DataFrame:
    recs = (t.prog.filter(F.col("deleted_at").isNull() & F.col("progresso_realizado").isNotNull()
                          & F.col("plano_entrega_entrega_id").isNotNull())
            .select("id", F.col("plano_entrega_entrega_id").alias("_eid"), "data_progresso", "created_at",
                    "progresso_realizado"))
    cut = deliveries.select(F.col("id_entrega").alias("_eid2"), "corte", "progresso_esperado")
    j = (recs.join(cut, recs["_eid"] == cut["_eid2"])
         .filter(F.col("created_at") < F.col("corte").cast("timestamp_ntz"))
         .dropDuplicates(["_eid", "id"]))
    return j.groupBy(F.col("_eid").alias("id_entrega")).agg(
        F.max_by(F.col("progresso_realizado") / F.col("progresso_esperado"),
                 F.struct("data_progresso", "created_at", "id")).cast("double").alias("progresso_conhecido"),
        F.count(F.lit(1)).alias("registros_conhecidos"))


def _unit_history(deliveries: DataFrame) -> DataFrame:
    """``_sigla, _corte, taxa_historica_unidade``: for each unit and cut-off the
    completion rate of deliveries due earlier, drawn towards one half when they
    are few. Deliveries are counted per day first, so the running totals see at
    most one row for each unit and day."""
    due = deliveries.select("unidade_sigla", F.col("prazo").alias("dia"), F.lit(1).alias("n"), "concluida")
    asked = deliveries.select("unidade_sigla", F.col("corte").alias("dia"), F.lit(0).alias("n"), F.lit(0.0).alias("concluida"))
    days = due.unionByName(asked).groupBy("unidade_sigla", "dia").agg(F.sum("n").alias("n"), F.sum("concluida").alias("c"))
    earlier = Window.partitionBy("unidade_sigla").orderBy("dia").rowsBetween(Window.unboundedPreceding, -1)
    done, all_due = (F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("c", "n"))
    return days.select(F.col("unidade_sigla").alias("_sigla"), F.col("dia").alias("_corte"),
                       ((done + 1) / (all_due + 2)).alias("taxa_historica_unidade"))


def delivery_features(t: Tables, p: Params) -> DataFrame:
    """One row per live valid delivery with a deadline: features, the
    label (completed) and whether it is a training row (deadline before the
    cycle) or to be scored (deadline in the cycle)."""
    d = _deliveries(t, p)
    train_flag = F.col("prazo") < F.lit(p.start)
    score_flag = (F.col("prazo") >= F.lit(p.start)) & (F.col("prazo") <= F.lit(p.end))
    d = d.filter(train_flag | score_flag).withColumn("treino", train_flag)
    history = _unit_history(d)
    f = (d.join(_staffing(t, d), "id_entrega", "left").join(_known_progress(t, d), "id_entrega", "left")
         .join(history, F.col("unidade_sigla").eqNullSafe(F.col("_sigla")) & (F.col("corte") == F.col("_corte")), "left"))
    target = cents("progresso_esperado").cast("double") / 100.0
    return f.select(
        "id_entrega", "unidade_sigla", "prazo", "treino", "concluida",
        F.log1p(target).alias("log_meta"),
        (target == 100.0).cast("double").alias("meta_padrao"),
        F.coalesce(F.datediff("prazo", F.to_date("data_inicio")), F.lit(0)).cast("double").alias("duracao_dias"),
        F.log1p(F.coalesce("n_planos", F.lit(0))).alias("log_planos"),
        F.log1p(F.coalesce("n_servidores", F.lit(0))).alias("log_servidores"),
        F.coalesce("forca_total", F.lit(0.0)).alias("forca_total"),
        F.coalesce("progresso_conhecido", F.lit(0.0)).alias("progresso_conhecido"),
        F.coalesce("registros_conhecidos", F.lit(0)).cast("double").alias("registros_conhecidos"),
        F.coalesce("taxa_historica_unidade", F.lit(0.5)).alias("taxa_historica_unidade"))


def completion_model(train: DataFrame) -> PipelineModel:
    """Fits scaler and logistic regression on training rows."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="concluida", maxIter=50, regParam=0.01),
    ])
    return pipeline.fit(train)


def delivery_completion_forecast(t: Tables, p: Params = Params(), threshold: float = 0.5) -> DataFrame:
    """Probability that each live delivery due in the cycle reaches its
    target, from a model fitted on deliveries due before the cycle. The features
    are written once, as scaling, fitting and scoring all read them."""
    feats = stored(delivery_features(t, p), "delivery-features")
    model = completion_model(feats.filter("treino"))
    scored = model.transform(feats.filter(~F.col("treino")))
    prob = vector_to_array("probability")[1]
    return scored.select("id_entrega", "unidade_sigla", "prazo", prob.alias("probabilidade_conclusao"),
                         (prob >= threshold).alias("previsao_conclusao"))
