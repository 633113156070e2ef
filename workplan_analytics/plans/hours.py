"""Planned-hours indicators: business-day hours of work plans in the cycle,
spread over deliveries by each link's effort percentage, and their share of
the unit's capacity.

Plan hours are business days of the plan clipped to the period times the
hours per day. Allocations are kept as whole numbers (hours x effort in
hundredths of a percent) until the final rounding, so sums are exact.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workplan_analytics.functions.calendar import months_of, with_business_span
from workplan_analytics.functions.exact import cents, rounded_ratio
from workplan_analytics.functions.predicates import band
from workplan_analytics.functions.text import delivery_name, description_or_ni
from workplan_analytics.operators.populations import (
    ALLOCATION_SCALE,
    allocations,
    plan_links,
    plans_in_period,
    plan_business_hours as _plan_hours,
    with_unit,
)
from workplan_analytics.params import Params
from workplan_analytics.sources.tables import Tables

# Movable holidays a caller may add; the ones used by default for 2025
# (Carnival Monday and Tuesday, Good Friday, Corpus Christi).
MOVABLE_HOLIDAYS_2025 = (dt.date(2025, 3, 3), dt.date(2025, 3, 4), dt.date(2025, 4, 18), dt.date(2025, 6, 19))

# Good Friday and Corpus Christi, which most agencies close on.
CHURCH_HOLIDAYS = (dt.date(2025, 4, 18), dt.date(2025, 6, 19), dt.date(2026, 4, 3), dt.date(2026, 6, 4))
#: The planning cycles that the workforce is sized from.
SIZING_PERIOD = (dt.date(2023, 1, 1), dt.date(2026, 6, 30))

# Allocation status of a unit on its rounded allocated share.
ALLOCATION_STATUS = [("<", 40, "Subalocada"), (">", 100, "Sobrealocada")]
ALLOCATION_DEFAULT = "Normal"


def _hours(c: str) -> F.Column:
    return rounded_ratio(F.col(c), F.lit(ALLOCATION_SCALE), 2)


def plan_business_hours(t: Tables, p: Params = Params(), extra_holidays: Iterable[dt.date] = ()) -> DataFrame:
    """Business days and planned hours of each live work plan overlapping the
    period, clipped to it; plans without a business day have no row."""
    return (_plan_hours(t, p, extra_holidays)
            .select("plano_trabalho_id", "unidade_id", "usuario_id", "dias_uteis",
                    F.col("horas_planejadas").cast("bigint").alias("horas_planejadas")))


def _allocated_by_unit(t: Tables, p: Params, extra_holidays: Iterable[dt.date]) -> DataFrame:
    """Allocation sums per (plan unit id, delivery id), before names."""
    extra = frozenset(extra_holidays)
    return t.once("allocated-hours", (p, extra), lambda: allocations(t, p, extra).groupBy("unidade_id", "entrega_id").agg(
        F.sum("alocacao").alias("alocacao")))


def _delivery_lookup(t: Tables) -> DataFrame:
    """Deliveries (no deletion test) with derived name and description."""
    return t.pee.select(F.col("id").alias("_eid"), F.col("plano_entrega_id").alias("id_plano_entrega"),
                        delivery_name().alias("_nome_entrega"),
                        description_or_ni("descricao_entrega").alias("_descricao"))


def _with_delivery(df: DataFrame, t: Tables) -> DataFrame:
    d = _delivery_lookup(t)
    return (df.join(d, df["entrega_id"] == d["_eid"], "left").drop("_eid")
            .withColumn("nome_entrega", F.coalesce("_nome_entrega", F.lit("N.I.")))
            .withColumn("descricao_entrega", F.coalesce("_descricao", F.lit("N.I.")))
            .drop("_nome_entrega", "_descricao"))


def planned_hours(t: Tables, p: Params = Params(), extra_holidays: Iterable[dt.date] = ()) -> DataFrame:
    """Hours allocated to each delivery by the cycle's work plans, per plan
    unit (acronym and name), with the delivery's plan and its dates."""
    per_unit = with_unit(_allocated_by_unit(t, p, extra_holidays), t)
    summed = (per_unit.groupBy("unidade_sigla", "unidade_nome", "entrega_id")
              .agg(F.sum("alocacao").alias("alocacao")))
    plans = t.pe.select(F.col("id").alias("_peid"), F.to_date("data_inicio").alias("inicio_vigencia_plano_entrega"),
                        F.to_date("data_fim").alias("fim_vigencia_plano_entrega"))
    full = _with_delivery(summed, t)
    full = full.join(plans, full["id_plano_entrega"] == plans["_peid"], "left")
    return (full.select("unidade_sigla", "unidade_nome", F.col("entrega_id").alias("id_entrega"), "nome_entrega",
                        "id_plano_entrega", "inicio_vigencia_plano_entrega", "fim_vigencia_plano_entrega",
                        _hours("alocacao").alias("total_horas_planejadas_entrega")))


def planned_hours_extra_holidays(t: Tables, p: Params = Params(),
                                 holidays: Iterable[dt.date] = MOVABLE_HOLIDAYS_2025) -> DataFrame:
    """``planned_hours`` with caller-supplied movable holidays also removed
    from business days."""
    return planned_hours(t, p, extra_holidays=holidays)


def unit_capacity(t: Tables, p: Params, extra_holidays: Iterable[dt.date] = ()) -> DataFrame:
    """Sum of plan hours per unit acronym over all its plans in the cycle."""
    per_unit = _plan_hours(t, p, extra_holidays).groupBy("unidade_id").agg(F.sum("horas_planejadas").alias("h"))
    return (with_unit(per_unit, t).groupBy("unidade_sigla")
            .agg(F.sum("h").cast("decimal(38,0)").alias("capacidade")))


def _share_columns(df: DataFrame) -> DataFrame:
    cap_units = F.col("capacidade") * F.lit(ALLOCATION_SCALE)
    return (df.withColumn("horas_planejadas_entrega", _hours("alocacao"))
            .withColumn("total_horas_disponiveis_unidade", F.col("capacidade").cast("double"))
            .withColumn("proporcao_horas_perc",
                        rounded_ratio(F.col("alocacao") * F.lit(100), cap_units, 2)))


def planned_hours_share(t: Tables, p: Params = Params()) -> DataFrame:
    """Hours per delivery name in each unit acronym as a share of the
    acronym's planned capacity; same-named deliveries merge."""
    per_unit = _with_delivery(with_unit(_allocated_by_unit(t, p, ()), t), t)
    by_name = (per_unit.groupBy("unidade_sigla", "nome_entrega")
               .agg(F.min("unidade_nome").alias("unidade_nome"),
                    F.min("descricao_entrega").alias("descricao_entrega"),
                    F.sum("alocacao").alias("alocacao")))
    return (_share_columns(by_name.join(unit_capacity(t, p), "unidade_sigla"))
            .select("unidade_sigla", "unidade_nome", "nome_entrega", "descricao_entrega",
                    "horas_planejadas_entrega", "total_horas_disponiveis_unidade", "proporcao_horas_perc"))


def hours_share_by_delivery(t: Tables, p: Params = Params()) -> DataFrame:
    """``planned_hours_share`` with one row per delivery id, so same-named
    deliveries stay apart."""
    per_unit = _with_delivery(with_unit(_allocated_by_unit(t, p, ()), t), t)
    by_id = (per_unit.groupBy("unidade_sigla", "entrega_id")
             .agg(F.min("unidade_nome").alias("unidade_nome"),
                  F.min("nome_entrega").alias("nome_entrega"),
                  F.min("descricao_entrega").alias("descricao_entrega"),
                  F.sum("alocacao").alias("alocacao")))
    return (_share_columns(by_id.join(unit_capacity(t, p), "unidade_sigla"))
            .select("unidade_sigla", F.col("entrega_id").alias("id_entrega"), "unidade_nome", "nome_entrega",
                    "descricao_entrega", "horas_planejadas_entrega", "total_horas_disponiveis_unidade",
                    "proporcao_horas_perc"))


def unallocated_capacity(t: Tables, p: Params = Params(), low: float = 40.0, high: float = 100.0) -> DataFrame:
    """Per unit acronym, capacity minus hours allocated to deliveries, with
    the allocated share flagged under 40% or over 100%."""
    allocated = (with_unit(_allocated_by_unit(t, p, ()), t).groupBy("unidade_sigla")
                 .agg(F.sum("alocacao").alias("alocacao")))
    cap = unit_capacity(t, p)
    j = cap.join(allocated, "unidade_sigla", "left").withColumn(
        "alocacao", F.coalesce(F.col("alocacao"), F.lit(0).cast("decimal(38,0)")))
    cap_units = F.col("capacidade") * F.lit(ALLOCATION_SCALE)
    rules = [("<", low, "Subalocada"), (">", high, "Sobrealocada")]
    return (j.select("unidade_sigla",
                     F.col("capacidade").cast("double").alias("capacidade_horas"),
                     _hours("alocacao").alias("horas_alocadas"),
                     rounded_ratio(cap_units - F.col("alocacao"), F.lit(ALLOCATION_SCALE), 2).alias("horas_nao_alocadas"),
                     rounded_ratio(F.col("alocacao") * F.lit(100), cap_units, 2).alias("perc_alocado"))
            .withColumn("situacao", band("perc_alocado", rules, ALLOCATION_DEFAULT, p)))


def plan_hours_quantiles(t: Tables, p: Params = Params(), accuracy: int = 10000) -> DataFrame:
    """Per unit acronym, approximate median and 90th percentile of planned
    hours per plan (Greenwald-Khanna sketch), with exact count and maximum."""
    hours = with_unit(_plan_hours(t, p).select("unidade_id", "horas_planejadas"), t)
    q = F.percentile_approx(F.col("horas_planejadas").cast("bigint"), [0.5, 0.9], accuracy)
    return (hours.groupBy("unidade_sigla")
            .agg(F.count(F.lit(1)).alias("qtd_planos"), q.alias("_q"),
                 F.max("horas_planejadas").cast("bigint").alias("horas_max"))
            .select("unidade_sigla", "qtd_planos", F.col("_q")[0].cast("bigint").alias("horas_p50"),
                    F.col("_q")[1].cast("bigint").alias("horas_p90"), "horas_max"))


def concurrent_work_plans(t: Tables, p: Params = Params()) -> DataFrame:
    """Employees with a business day that two or more of their live plans cover:
    the number of such days, the most plans on one day and the hours that the
    hours indicators count beyond one plan a day.

    Each plan opens and closes at a place on the scale of business days; a
    running sum over these places says how many plans are open in between, so
    no day is listed and no plans are compared with each other.
    """
    spans = with_business_span(plans_in_period(t, p).where("usuario_id IS NOT NULL"), t.spark, p).where("ate > antes")
    turns = (spans.select("usuario_id", F.explode(F.array(F.struct(F.col("antes").alias("em"), F.lit(1).alias("n")),
                                                          F.struct(F.col("ate").alias("em"), F.lit(-1).alias("n")))).alias("v"))
             .groupBy("usuario_id", "v.em").agg(F.sum("v.n").alias("n")))
    order = Window.partitionBy("usuario_id").orderBy("em")
    stretches = turns.select("usuario_id", F.sum("n").over(order).alias("planos"), (F.lead("em").over(order) - F.col("em")).alias("dias"))
    return stretches.where("planos > 1").groupBy("usuario_id").agg(
        F.sum("dias").cast("bigint").alias("dias_sobrepostos"), F.max("planos").cast("bigint").alias("max_planos"),
        (F.sum(F.col("dias") * (F.col("planos") - 1)) * p.hours_per_day).cast("bigint").alias("horas_excedentes"))


def workforce_sizing(t: Tables, p: Params = Params(*SIZING_PERIOD), extra_holidays: Iterable[dt.date] = CHURCH_HOLIDAYS) -> DataFrame:
    """Per unit acronym and month: employees with a plan, planned capacity, hours
    on deliveries and the full-time equivalents that these hours make up.

    A plan's hours in a month are a difference of running counts of business
    days, so a plan leads to one row a month, not one a day, and its months add
    up to its hours in the whole period.
    """
    extra = list(extra_holidays)
    plans = with_business_span(plans_in_period(t, p), t.spark, p, extra_holidays=extra).where("ate > antes")
    effort = (plan_links(plans.select("plano_trabalho_id"), t).groupBy("plano_trabalho_id")
              .agg(F.sum(F.coalesce(cents("forca_trabalho"), F.lit(0))).alias("forca")))
    first, last = F.greatest(F.to_date("data_inicio"), F.lit(p.start)), F.least(F.to_date("data_fim"), F.lit(p.end))
    months = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("interval 1 month"))
    hours = (F.least("ate", "mes_ate") - F.greatest("antes", "mes_antes")) * p.hours_per_day
    monthly = (with_unit(plans, t).join(effort, "plano_trabalho_id", "left")
               .select("unidade_sigla", "usuario_id", "antes", "ate", F.coalesce("forca", F.lit(0)).alias("forca"), F.explode(months).alias("mes"))
               .join(months_of(t.spark, p, extra), "mes").withColumn("horas", hours).where("horas > 0"))
    return (monthly.groupBy("unidade_sigla", "mes")
            .agg(F.count_distinct("usuario_id").alias("servidores"), F.sum("horas").alias("horas"),
                 F.sum(F.col("horas") * F.col("forca")).alias("alocacao"), F.first("dias_uteis_mes").alias("dias"))
            .select("unidade_sigla", "mes", "servidores", F.col("horas").cast("double").alias("capacidade_horas"),
                    _hours("alocacao").alias("horas_alocadas"),
                    rounded_ratio("alocacao", F.col("dias") * (ALLOCATION_SCALE * p.hours_per_day)).alias("equivalentes_integrais")))
