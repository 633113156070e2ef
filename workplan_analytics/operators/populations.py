"""Row sets shared by several indicators.

Each function returns a lazy DataFrame with pruned columns. Large inputs are
reduced on ids (filtered, de-duplicated, pre-aggregated) before names are
attached, so that joins to units and employees happen on small results and
a hot key (one unit or one catch-all delivery holding a large share of the
rows) is absorbed by map-side partial aggregation instead of one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workplan_analytics.functions.calendar import with_business_days
from workplan_analytics.functions.exact import cents
from workplan_analytics.functions.grades import grade_value
from workplan_analytics.functions.predicates import due_in, live, overlaps
from workplan_analytics.functions.text import or_ni
from workplan_analytics.params import Params
from workplan_analytics.sources.tables import Tables

# ---------------------------------------------------------------- units


def unit_labels(t: Tables, sigla: str = "unidade_sigla", nome: str = "unidade_nome",
                key: str = "unidade_id") -> DataFrame:
    """Units (deleted included) keyed by id with acronym and name as stored."""
    return t.un.select(F.col("id").alias(key), F.col("sigla").alias(sigla), F.col("nome").alias(nome))


def with_unit(df: DataFrame, t: Tables, key: str = "unidade_id", sigla: str = "unidade_sigla",
              nome: str = "unidade_nome", not_informed: bool = True) -> DataFrame:
    """Left-joins the unit of ``key``; missing units or values become 'N.I.'."""
    labels = unit_labels(t, "_sigla", "_nome", "_uid")
    joined = df.join(labels, df[key] == labels["_uid"], "left").drop("_uid")
    if not_informed:
        return joined.withColumn(sigla, or_ni("_sigla")).withColumn(nome, or_ni("_nome")).drop("_sigla", "_nome")
    return joined.withColumnRenamed("_sigla", sigla).withColumnRenamed("_nome", nome)


def employee_names(t: Tables) -> DataFrame:
    return t.us.select(F.col("id").alias("_usid"), F.col("nome").alias("_usnome"))


def with_employee(df: DataFrame, t: Tables, key: str = "usuario_id", nome: str = "nome_servidor") -> DataFrame:
    """Left-joins the employee's name; 'N.I.' when missing or NULL."""
    names = employee_names(t)
    return (df.join(names, df[key] == names["_usid"], "left").drop("_usid")
            .withColumn(nome, or_ni("_usnome")).drop("_usnome"))


# ---------------------------------------------------------------- work plans


def plans_in_period(t: Tables, p: Params) -> DataFrame:
    """Live work plans whose validity overlaps the period."""
    return (t.pt.filter(live("deleted_at", p) & overlaps("data_inicio", "data_fim", p))
            .select(F.col("id").alias("plano_trabalho_id"), "usuario_id", "unidade_id",
                    "tipo_modalidade_id", "data_inicio", "data_fim"))


def live_plans(t: Tables, p: Params | None = None) -> DataFrame:
    """Live work plans with no period test."""
    return (t.pt.filter(live("deleted_at", p))
            .select(F.col("id").alias("plano_trabalho_id"), "usuario_id", "unidade_id", "tipo_modalidade_id",
                    "data_inicio", "data_fim"))


def regime_name(t: Tables, df: DataFrame, key: str = "tipo_modalidade_id", out: str = "modalidade") -> DataFrame:
    """Left-joins the regime name; 'N.I.' for a NULL, unknown or unnamed regime."""
    tm = t.tm.select(F.col("id").alias("_tmid"), F.col("nome").alias("_tmnome"))
    return (df.join(tm, df[key] == tm["_tmid"], "left").drop("_tmid")
            .withColumn(out, or_ni("_tmnome")).drop("_tmnome"))


def plan_links(plans: DataFrame, t: Tables, keep_unlinked: bool = False) -> DataFrame:
    """Links with a delivery key of the given plans, one row per link id.

    Link deletion is ignored. Rows repeating a link id are copies and count
    once; distinct link ids repeating a plan-delivery pair each count. The
    de-duplication keys include the plan id, so after a shuffle join on the
    plan id it needs no further exchange.
    """
    links = (t.pte.filter(F.col("plano_entrega_entrega_id").isNotNull())
             .select(F.col("id").alias("vinculo_id"), F.col("plano_trabalho_id").alias("_ptid"),
                     F.col("plano_entrega_entrega_id").alias("entrega_id"), "forca_trabalho"))
    how = "left" if keep_unlinked else "inner"
    joined = plans.join(links, plans["plano_trabalho_id"] == links["_ptid"], how).drop("_ptid")
    return joined.dropDuplicates(["plano_trabalho_id", "vinculo_id"])


def plan_business_hours(t: Tables, p: Params, extra_holidays: Iterable[dt.date] = ()) -> DataFrame:
    """Live plans overlapping the period with their business days and hours.

    Plans with no business day in the clipped interval (including plans that
    end before they start) are dropped.
    """
    extra = frozenset(extra_holidays)
    return t.once("plan-hours", (p, extra), lambda: with_business_days(plans_in_period(t, p), t.spark, p, extra_holidays=extra)
                  .filter(F.col("dias_uteis") > 0).withColumn("horas_planejadas", F.col("dias_uteis") * F.lit(p.hours_per_day)))


def allocations(t: Tables, p: Params, extra_holidays: Iterable[dt.date] = ()) -> DataFrame:
    """Plan hours spread over links by effort percentage.

    ``alocacao`` is hours x effort in hundredths of a percent, a whole
    number; the allocated hours are ``alocacao / 10000``. Keeping it integral
    makes sums and the final rounding exact.
    """
    hours = plan_business_hours(t, p, extra_holidays)
    links = plan_links(hours, t)
    effort = F.coalesce(cents("forca_trabalho"), F.lit(0))
    return links.withColumn("alocacao", F.col("horas_planejadas").cast("decimal(38,0)") * effort)


# ALLOCATION_SCALE turns ``alocacao`` into hours.
ALLOCATION_SCALE = 10000


# ---------------------------------------------------------------- deliveries


def owned_delivery_plans(t: Tables, p: Params, in_period: bool = True) -> DataFrame:
    """Live delivery plans (optionally overlapping the period) with their owner unit.

    The owner unit is joined inner: a plan without an existing owner unit
    drops out. Deleted units are used.
    """
    cond = live("deleted_at", p)
    if in_period:
        cond = cond & overlaps("data_inicio", "data_fim", p)
    plans = t.pe.filter(cond).select(F.col("id").alias("plano_entrega_id"), F.col("unidade_id").alias("_owner"))
    units = unit_labels(t, key="_uid")
    return plans.join(units, plans["_owner"] == units["_uid"], "inner").drop("_uid")


def live_deliveries(t: Tables, p: Params) -> DataFrame:
    return t.pee.filter(live("deleted_at", p))


def valid_target() -> Column:
    return F.col("progresso_esperado") > 0


def is_complete() -> Column:
    return F.coalesce(F.col("progresso_realizado"), F.lit(0)) >= F.col("progresso_esperado")


def delivery_counts_by_plan(t: Tables, p: Params) -> DataFrame:
    """Per delivery plan: live deliveries, valid, due and complete counts,
    and the sum of attainment ratios (units of 10^-12, see ``ratio_units``)."""
    valid = valid_target()
    return t.once("delivery-counts", p, lambda: live_deliveries(t, p)
            .groupBy("plano_entrega_id")
            .agg(F.count(F.lit(1)).alias("n_base"),
                 F.count_if(valid).alias("n_valid"),
                 F.count_if(valid & due_in("data_fim", p)).alias("n_due"),
                 F.count_if(valid & is_complete()).alias("n_complete"),
                 F.sum(F.when(valid, ratio_units())).alias("ratio_sum"),
                 F.sum(F.when(valid, cents(F.coalesce("progresso_realizado", F.lit(0))))).alias("actual_sum"),
                 F.sum(F.when(valid, cents("progresso_esperado"))).alias("target_sum")))


RATIO_DIGITS = 12


def ratio_units() -> Column:
    """abs(coalesce(actual, 0)) / abs(target), half-up to 12 decimals, as a
    whole number of 10^-12 units (decimal(38,0))."""
    a = F.abs(cents(F.coalesce("progresso_realizado", F.lit(0)))).cast("decimal(38,0)")
    b = F.abs(cents("progresso_esperado")).cast("decimal(38,0)")
    q = F.call_function("div", a * F.lit(2 * 10**RATIO_DIGITS) + b, b * F.lit(2))
    return F.when(b > 0, q.cast("decimal(38,0)"))


# ---------------------------------------------------------------- evaluations


def grade_rows(t: Tables) -> DataFrame:
    """Grade rows with their decoded 1-5 value."""
    return t.tan.select(F.col("id").alias("_gid"), grade_value("nota").alias("nota"))


def live_evaluations(t: Tables, p: Params | None = None) -> DataFrame:
    return t.av.filter(live("deleted_at", p))


def pt_evaluations(t: Tables, p: Params, in_period: bool = True) -> DataFrame:
    """Live evaluations of cycle closings of live work plans in the period.

    One row per evaluation id with the plan's unit id and the decoded grade
    (NULL when it does not decode). The grade row is joined inner. The
    evaluator, the type and the plan's employee, regime and validity come along.
    """
    av = (live_evaluations(t, p).filter(F.col("plano_trabalho_consolidacao_id").isNotNull())
          .select(F.col("id").alias("avaliacao_id"), F.col("plano_trabalho_consolidacao_id").alias("_cid"),
                  F.col("tipo_avaliacao_nota_id").alias("_nid"), "avaliador_id", "tipo_avaliacao_id", "created_at"))
    closings = t.ptc.select(F.col("id").alias("_cid2"), F.col("plano_trabalho_id").alias("_ptid"))
    plans = plans_in_period(t, p) if in_period else live_plans(t, p)
    plans = plans.select(F.col("plano_trabalho_id").alias("_ptid2"), "unidade_id", "usuario_id", "tipo_modalidade_id",
                         "data_inicio", "data_fim")
    cp = closings.join(plans, closings["_ptid"] == plans["_ptid2"], "inner").drop("_ptid", "_ptid2")
    ev = av.join(cp, av["_cid"] == cp["_cid2"], "inner").dropDuplicates(["_cid", "avaliacao_id"]).drop("_cid2")
    grades = grade_rows(t)
    return ev.join(grades, ev["_nid"] == grades["_gid"], "inner").drop("_nid", "_gid", "_cid")


def pe_evaluations(t: Tables, p: Params) -> DataFrame:
    """Live evaluations of live delivery plans in the period, one row per id,
    keyed by the delivery plan's unit id, with the decoded grade."""
    av = (live_evaluations(t, p).filter(F.col("plano_entrega_id").isNotNull())
          .select(F.col("id").alias("avaliacao_id"), F.col("plano_entrega_id").alias("_peid"),
                  F.col("tipo_avaliacao_nota_id").alias("_nid")))
    plans = (t.pe.filter(live("deleted_at", p) & overlaps("data_inicio", "data_fim", p))
             .select(F.col("id").alias("_peid2"), "unidade_id"))
    ev = av.join(plans, av["_peid"] == plans["_peid2"], "inner").dropDuplicates(["_peid", "avaliacao_id"])
    grades = grade_rows(t)
    return ev.join(grades, ev["_nid"] == grades["_gid"], "inner").drop("_nid", "_gid", "_peid", "_peid2")


def grade_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    """Additive grade statistics per key: total (NULL grades included),
    count and sum of decoded grades, min, max and the 1-5 histogram."""
    g = F.col("nota")
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"),
        F.count(g).alias("n_graded"),
        F.sum(g).alias("grade_sum"),
        F.min(g).alias("nota_minima"),
        F.max(g).alias("nota_maxima"),
        *[F.count_if(g == k).alias(f"qtd_nota_{k}") for k in range(1, 6)],
    )


def merge_grade_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    """Re-aggregates ``grade_stats`` rows to coarser keys."""
    return df.groupBy(*keys).agg(
        F.sum("total").alias("total"),
        F.sum("n_graded").alias("n_graded"),
        F.sum("grade_sum").alias("grade_sum"),
        F.min("nota_minima").alias("nota_minima"),
        F.max("nota_maxima").alias("nota_maxima"),
        *[F.sum(f"qtd_nota_{k}").alias(f"qtd_nota_{k}") for k in range(1, 6)],
    )
