"""Delivery execution indicators: completion of deliveries per owner unit,
attainment of each delivery's target and a unit attainment score, with
their variants and the delivery audits.

The owner of a delivery is the unit that owns its delivery plan
(``planos_entregas.unidade_id``), joined inner. Deliveries are first reduced
to one row of counts per delivery plan, so the large deliveries table never
meets the unit table row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workplan_analytics.functions.exact import cents, pct, rounded_ratio
from workplan_analytics.functions.predicates import band, due_in, live, overlaps
from workplan_analytics.functions.text import blank_to_null, delivery_name, description_or_ni
from workplan_analytics.operators.populations import (
    RATIO_DIGITS,
    delivery_counts_by_plan,
    is_complete,
    live_deliveries,
    owned_delivery_plans,
    plans_in_period,
    unit_labels,
    valid_target,
)
from workplan_analytics.params import Params
from workplan_analytics.sources.tables import Tables

# Performance bands of completion rates and attainment scores.
PERFORMANCE_BANDS = [
    (">=", 90, "A - Alto desempenho"),
    (">=", 70, "B - Bom desempenho"),
    (">=", 50, "C - Desempenho intermediario"),
]
PERFORMANCE_DEFAULT = "D - Baixo desempenho"

# Execution status of one delivery, on its rounded attainment rate.
ATTAINMENT_STATUS = [
    (">", 100, "Superexecutada"),
    ("==", 100, "Concluida"),
    (">=", 70, "Parcialmente cumprida"),
    (">", 0, "Em andamento"),
]
ATTAINMENT_DEFAULT = "Nao executada"


def performance_band(c: Column | str, p: Params) -> Column:
    return band(c, PERFORMANCE_BANDS, PERFORMANCE_DEFAULT, p)


def _counts_by_owner(t: Tables, p: Params) -> DataFrame:
    """Per-plan delivery counts of live plans in the period, with the owner."""
    counts = delivery_counts_by_plan(t, p)
    plans = owned_delivery_plans(t, p)
    return counts.join(plans, "plano_entrega_id")


def delivery_completion(t: Tables, p: Params = Params()) -> DataFrame:
    """Share of valid deliveries (target > 0) completed per owner acronym,
    with the share due in the period and a performance band."""
    rows = _counts_by_owner(t, p)
    agg = rows.groupBy("unidade_sigla").agg(
        F.min(F.when(F.col("n_valid") > 0, F.col("unidade_nome"))).alias("unidade_nome"),
        F.sum("n_base").alias("total_cadastradas"),
        F.sum("n_valid").alias("total_no_ciclo"),
        F.sum("n_due").alias("total_vence_no_periodo"),
        F.sum("n_complete").alias("total_concluidas"))
    return (agg.filter(F.col("total_no_ciclo") > 0)
            .withColumn("total_cadastradas",
                        F.when(F.col("unidade_sigla").isNotNull(), F.col("total_cadastradas")))
            .withColumn("proporcao_vence_no_periodo_perc", pct("total_vence_no_periodo", "total_no_ciclo", 1))
            .withColumn("taxa_cumprimento_perc", pct("total_concluidas", "total_no_ciclo", 2))
            .withColumn("grupo_performance", performance_band("taxa_cumprimento_perc", p))
            .select("unidade_sigla", "unidade_nome", "total_cadastradas", "total_no_ciclo",
                    "total_vence_no_periodo", "proporcao_vence_no_periodo_perc", "total_concluidas",
                    "taxa_cumprimento_perc", "grupo_performance"))


def completion_with_deleted(t: Tables, p: Params = Params()) -> DataFrame:
    """``delivery_completion`` in audit mode: soft-deleted plans and
    deliveries count too."""
    return delivery_completion(t, p.audit())


def unit_report(t: Tables, p: Params = Params(), siglas: Sequence[str] = ("SEDE",)) -> DataFrame:
    """The completion indicator restricted to chosen acronyms (exact match),
    filtered on the result so totals are those of the full indicator."""
    return delivery_completion(t, p).filter(F.col("unidade_sigla").isin(*siglas))


def _due_deliveries(t: Tables, p: Params) -> DataFrame:
    """Live valid deliveries due in the period, of live plans with an owner
    unit; the plan's own dates are not tested."""
    d = (live_deliveries(t, p).filter(valid_target() & due_in("data_fim", p))
         .select(F.col("id").alias("id_entrega"), "plano_entrega_id", "descricao", "descricao_entrega",
                 "progresso_esperado", "progresso_realizado"))
    plans = owned_delivery_plans(t, p, in_period=False).select("plano_entrega_id", "unidade_sigla")
    return d.join(plans, "plano_entrega_id")


def attainment_rate() -> Column:
    """100 * coalesce(actual, 0) / target, signed, rounded to 2 decimals."""
    return pct(cents(F.coalesce("progresso_realizado", F.lit(0))), cents("progresso_esperado"), 2)


def delivery_attainment(t: Tables, p: Params = Params()) -> DataFrame:
    """Each delivery due in the period with target, actual, signed and
    uncapped attainment rate and one of five execution statuses."""
    return (_due_deliveries(t, p)
            .withColumn("taxa_atingimento_perc", attainment_rate())
            .select("unidade_sigla", "id_entrega",
                    delivery_name().alias("nome_entrega"),
                    description_or_ni("descricao_entrega").alias("descricao_entrega"),
                    F.col("progresso_esperado").alias("meta_planejada"),
                    F.col("progresso_realizado").alias("meta_executada"),
                    "taxa_atingimento_perc",
                    band("taxa_atingimento_perc", ATTAINMENT_STATUS, ATTAINMENT_DEFAULT, p).alias("status_entrega")))


def attainment_three_way(t: Tables, p: Params = Params()) -> DataFrame:
    """Deliveries due in the period as over, on or under target, comparing
    actual and target exactly."""
    a = F.coalesce(F.col("progresso_realizado"), F.lit(0))
    tgt = F.col("progresso_esperado")
    status = (F.when(a > tgt, "Superexecutada").when(a == tgt, "No alvo").otherwise("Subexecutada"))
    return (_due_deliveries(t, p)
            .select("unidade_sigla", "id_entrega", delivery_name().alias("nome_entrega"),
                    F.col("progresso_esperado").alias("meta_planejada"),
                    F.col("progresso_realizado").alias("meta_executada"),
                    status.alias("status_meta")))


def attainment_score(t: Tables, p: Params = Params()) -> DataFrame:
    """100 x the unweighted mean of abs(actual) / abs(target) over valid
    deliveries of plans in the period, per owner acronym, with a band."""
    rows = _counts_by_owner(t, p).filter(F.col("n_valid") > 0)
    agg = rows.groupBy("unidade_sigla").agg(
        F.min("unidade_nome").alias("unidade_nome"),
        F.sum("n_valid").alias("total_no_ciclo"),
        F.sum("ratio_sum").alias("ratio_sum"))
    score = rounded_ratio(F.col("ratio_sum") * F.lit(100),
                          F.col("total_no_ciclo").cast("decimal(38,0)") * F.lit(10**RATIO_DIGITS), 2)
    return (agg.withColumn("score_atingimento_perc", score)
            .withColumn("grupo_performance", performance_band("score_atingimento_perc", p))
            .select("unidade_sigla", "unidade_nome", "total_no_ciclo", "score_atingimento_perc",
                    "grupo_performance"))


def attainment_score_weighted(t: Tables, p: Params = Params()) -> DataFrame:
    """Sum of actuals over sum of targets of valid deliveries per owner
    acronym, signed, with a band."""
    rows = _counts_by_owner(t, p).filter(F.col("n_valid") > 0)
    agg = rows.groupBy("unidade_sigla").agg(
        F.min("unidade_nome").alias("unidade_nome"),
        F.sum("n_valid").alias("total_no_ciclo"),
        F.sum("actual_sum").alias("a"), F.sum("target_sum").alias("b"))
    return (agg.withColumn("score_ponderado_perc", pct("a", "b", 2))
            .withColumn("grupo_performance", performance_band("score_ponderado_perc", p))
            .select("unidade_sigla", "unidade_nome", "total_no_ciclo", "score_ponderado_perc", "grupo_performance"))


def target_coverage(t: Tables, p: Params = Params(), max_missing: float = 20.0,
                    min_due: float = 60.0) -> DataFrame:
    """Per owner acronym, the share of deliveries without a valid target
    (flagged over 20%) and the due share (flagged under 60%)."""
    rows = _counts_by_owner(t, p)
    agg = rows.groupBy("unidade_sigla").agg(
        F.sum("n_base").alias("total_cadastradas"),
        F.sum("n_valid").alias("_valid"),
        F.sum("n_due").alias("_due"))
    due = pct("_due", "_valid", 1)
    return (agg.withColumn("sem_meta_valida", F.col("total_cadastradas") - F.col("_valid"))
            .withColumn("perc_sem_meta", pct("sem_meta_valida", "total_cadastradas", 2))
            .withColumn("alerta_meta", F.col("perc_sem_meta") > F.lit(max_missing))
            .withColumn("proporcao_vence_no_periodo_perc", due)
            .withColumn("alerta_vencimento", F.col("proporcao_vence_no_periodo_perc") < F.lit(min_due))
            .select("unidade_sigla", "total_cadastradas", "sem_meta_valida", "perc_sem_meta", "alerta_meta",
                    "proporcao_vence_no_periodo_perc", "alerta_vencimento"))


def period_comparison(t: Tables, years: Sequence[int] = (2023, 2024, 2025, 2026),
                      p: Params = Params()) -> DataFrame:
    """Completion per owner acronym for consecutive yearly cycles, with the
    change in rate from the previous year.

    One pass: each live delivery plan is exploded into the cycles it
    overlaps, and per-plan delivery counts are summed per (acronym, year).
    """
    import datetime as dt

    cycles = F.array(*[F.struct(F.lit(y).alias("ano"), F.lit(dt.date(y, 1, 1)).alias("s"),
                                F.lit(dt.date(y, 12, 31)).alias("e")) for y in years])
    ds, de = F.to_date("data_inicio"), F.to_date("data_fim")
    plans = (t.pe.filter(live("deleted_at", p))
             .select(F.col("id").alias("plano_entrega_id"), F.col("unidade_id").alias("_owner"),
                     F.explode(F.filter(cycles, lambda c: (ds <= c["e"]) & (de >= c["s"]))).alias("c"))
             .select("plano_entrega_id", "_owner", F.col("c.ano").alias("ano")))
    units = unit_labels(t, key="_uid")
    owned = plans.join(units, plans["_owner"] == units["_uid"], "inner")
    counts = delivery_counts_by_plan(t, p).select("plano_entrega_id", "n_valid", "n_complete")
    agg = (owned.join(counts, "plano_entrega_id").groupBy("unidade_sigla", "ano")
           .agg(F.sum("n_valid").alias("total_no_ciclo"), F.sum("n_complete").alias("total_concluidas"))
           .filter(F.col("total_no_ciclo") > 0)
           .withColumn("taxa_cumprimento_perc", pct("total_concluidas", "total_no_ciclo", 2)))
    w = Window.partitionBy("unidade_sigla").orderBy("ano")
    prev_rate = F.lag("taxa_cumprimento_perc").over(w)
    prev_year = F.lag("ano").over(w)
    change = F.when(prev_year == F.col("ano") - 1,
                    F.round(F.col("taxa_cumprimento_perc") - prev_rate, 2))
    return (agg.withColumn("variacao_pp", change)
            .select("unidade_sigla", F.col("ano").cast("int").alias("ano"), "total_no_ciclo", "total_concluidas",
                    "taxa_cumprimento_perc", "variacao_pp"))


def unstaffed_deliveries(t: Tables, p: Params = Params()) -> DataFrame:
    """Live deliveries of delivery plans in the period that no live work plan
    of the period links to."""
    candidates = (live_deliveries(t, p)
                  .select(F.col("id").alias("id_entrega"), "plano_entrega_id", "descricao", "descricao_entrega",
                          "progresso_esperado")
                  .join(owned_delivery_plans(t, p).select("plano_entrega_id", "unidade_sigla"), "plano_entrega_id"))
    plans = plans_in_period(t, p).select("plano_trabalho_id")
    staffed = (t.pte.filter(F.col("plano_entrega_entrega_id").isNotNull())
               .join(plans, t.pte["plano_trabalho_id"] == plans["plano_trabalho_id"], "left_semi")
               .select(F.col("plano_entrega_entrega_id").alias("id_entrega")).distinct())
    return (candidates.join(staffed, "id_entrega", "left_anti")
            .select("id_entrega", "unidade_sigla", delivery_name().alias("nome_entrega"),
                    F.coalesce(valid_target(), F.lit(False)).alias("valida")))


# ---------------------------------------------------------------- audits


def _blank(c: str) -> Column:
    return blank_to_null(c).isNull()


def _quality_columns() -> list[Column]:
    def n(cond: Column, name: str) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint").alias(name)

    target = F.col("progresso_esperado")
    return [
        n(F.col("deleted_at").isNull(), "ativos"),
        n(F.col("deleted_at").isNotNull(), "excluidos"),
        n(target.isNull() | (target == 0), "sem_meta_valida"),
        n(F.col("progresso_realizado").isNull(), "sem_realizacao"),
        n(_blank("descricao") & _blank("descricao_entrega"), "sem_nome"),
    ]


def delivery_quality(t: Tables) -> DataFrame:
    """Profile of all deliveries: totals, deleted, missing targets, actuals and names."""
    return t.pee.agg(F.count(F.lit(1)).alias("total_registros"), *_quality_columns())


def delivery_preflight(t: Tables) -> DataFrame:
    """``delivery_quality`` plus deliveries without a parent plan key."""
    no_plan = F.sum(F.when(F.col("plano_entrega_id").isNull(), 1).otherwise(0)).cast("bigint")
    return t.pee.agg(F.count(F.lit(1)).alias("total_registros"), no_plan.alias("sem_plano_pai"),
                     *_quality_columns())


def active_deliveries(t: Tables) -> DataFrame:
    """Distinct live delivery ids, the load check of a snapshot."""
    return t.pee.filter(F.col("deleted_at").isNull()).agg(F.count_distinct("id").alias("total_entregas_ativas"))


def preview_deliveries(t: Tables, n: int = 200) -> DataFrame:
    """The n smallest delivery ids with both texts and the derived name
    (NULL when both are blank)."""
    return (t.pee.select("id", "descricao", "descricao_entrega",
                         delivery_name(default=None).alias("nome_entrega"))
            .orderBy("id").limit(n))


def deliveries_with_unit(t: Tables) -> DataFrame:
    """Every delivery with its executing unit (NULL when missing), derived
    name and record status."""
    units = unit_labels(t, "unidade_sigla", "unidade_nome", "_uid")
    d = t.pee.select("id", F.col("unidade_id").alias("_exec"), "descricao", "descricao_entrega", "deleted_at")
    return (d.join(units, d["_exec"] == units["_uid"], "left")
            .select("id", "unidade_sigla", "unidade_nome", delivery_name(default=None).alias("nome_entrega"),
                    F.when(F.col("deleted_at").isNull(), "ATIVO").otherwise("EXCLUIDO").alias("status_registro")))
