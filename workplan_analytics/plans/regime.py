"""Work-regime indicators: how employees with plans in a cycle split across
work regimes (on-site, hybrid, remote), overall and per unit, plus the
regime audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workplan_analytics.functions.exact import pct
from workplan_analytics.operators.populations import live_plans, plans_in_period, regime_name, unit_labels
from workplan_analytics.functions.text import or_ni
from workplan_analytics.params import Params
from workplan_analytics.sources.tables import Tables


def _staffed_plans(t: Tables, p: Params) -> DataFrame:
    """Plans of the cycle that name an employee, with the regime name."""
    plans = plans_in_period(t, p).filter(F.col("usuario_id").isNotNull())
    return regime_name(t, plans)


def regime_share(t: Tables, p: Params = Params()) -> DataFrame:
    """Distinct employees per regime name and each regime's share of the sum
    of those counts (an employee in two regimes counts in both)."""
    counts = (_staffed_plans(t, p).groupBy("modalidade")
              .agg(F.count_distinct("usuario_id").alias("total_servidores")))
    total = F.sum("total_servidores").over(Window.partitionBy())
    return (counts.withColumn("proporcao_perc", pct("total_servidores", total)))


def regime_share_by_unit(t: Tables, p: Params = Params()) -> DataFrame:
    """Distinct employees per (unit acronym, regime) and the regime's share
    within the acronym; units sharing an acronym merge."""
    pairs = _staffed_plans(t, p).select("unidade_id", "modalidade", "usuario_id").distinct()
    units = unit_labels(t, "_sigla", "_nome", "_uid")
    labelled = (pairs.join(units, pairs["unidade_id"] == units["_uid"], "left")
                .withColumn("unidade_sigla", or_ni("_sigla")).withColumn("unidade_nome", or_ni("_nome")))
    counts = (labelled.groupBy("unidade_sigla", "modalidade")
              .agg(F.min("unidade_nome").alias("unidade_nome"),
                   F.count_distinct("usuario_id").alias("total_servidores")))
    total = F.sum("total_servidores").over(Window.partitionBy("unidade_sigla"))
    return (counts.withColumn("proporcao_na_unidade_perc", pct("total_servidores", total))
            .select("unidade_sigla", "unidade_nome", "modalidade", "total_servidores", "proporcao_na_unidade_perc"))


def regime_share_latest(t: Tables, p: Params = Params()) -> DataFrame:
    """Each employee once, under the regime of their latest-starting plan in
    the cycle (ties to the smallest regime name)."""
    plans = _staffed_plans(t, p)
    # Smallest (far future - start) is the latest start; the struct order then
    # breaks ties on the regime name. An aggregate, not a window, so one
    # employee with very many plans is reduced map-side.
    far = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    latest = (plans.groupBy("usuario_id")
              .agg(F.min(F.struct((far - F.col("data_inicio")).alias("k"), F.col("modalidade"))).alias("m"))
              .select(F.col("m.modalidade").alias("modalidade")))
    counts = latest.groupBy("modalidade").agg(F.count(F.lit(1)).alias("total_servidores"))
    total = F.sum("total_servidores").over(Window.partitionBy())
    return (counts.withColumn("proporcao_perc", pct("total_servidores", total)))


def regime_share_headcount(t: Tables, p: Params = Params()) -> DataFrame:
    """Share of the cycle's distinct employees who had a plan in each regime;
    shares may total more than 100.

    One rollup gives the distinct count per regime and over all regimes; the
    grand-total row is read back with a window over the few result rows.
    """
    plans = _staffed_plans(t, p)
    rolled = (plans.rollup("modalidade")
              .agg(F.count_distinct("usuario_id").alias("total_servidores"), F.grouping_id().alias("_g")))
    people = F.max(F.when(F.col("_g") == 1, F.col("total_servidores"))).over(Window.partitionBy())
    return (rolled.withColumn("_people", people).filter(F.col("_g") == 0)
            .withColumn("proporcao_perc", pct("total_servidores", "_people"))
            .select("modalidade", "total_servidores", "proporcao_perc"))


def regime_share_approx(t: Tables, p: Params = Params(), rsd: float = 0.01) -> DataFrame:
    """``regime_share`` with HyperLogLog++ distinct counts, for inputs where
    exact distinct counting per regime is too costly."""
    counts = (_staffed_plans(t, p).groupBy("modalidade")
              .agg(F.approx_count_distinct("usuario_id", rsd).cast("bigint").alias("total_servidores")))
    total = F.sum("total_servidores").over(Window.partitionBy())
    return (counts.withColumn("proporcao_perc", pct("total_servidores", total)))


# ---------------------------------------------------------------- audits


def regime_catalog(t: Tables) -> DataFrame:
    """Every regime row, deleted or not, names exactly as stored."""
    return t.tm.select("id", "nome", "descricao")


def regime_fill_rate(t: Tables) -> DataFrame:
    """Live plans with and without a regime reference (dangling ids count as filled)."""
    filled = F.col("tipo_modalidade_id").isNotNull()
    agg = live_plans(t).agg(
        F.count(F.lit(1)).alias("total_planos"),
        F.sum(F.when(~filled, 1).otherwise(0)).cast("bigint").alias("sem_modalidade"),
        F.sum(F.when(filled, 1).otherwise(0)).cast("bigint").alias("com_modalidade"))
    return agg.withColumn("perc_preenchido", pct("com_modalidade", "total_planos", 1))


def plans_by_regime(t: Tables) -> DataFrame:
    """Live plans per regime name, no period test."""
    return (regime_name(t, live_plans(t)).groupBy("modalidade")
            .agg(F.count(F.lit(1)).alias("total_planos")))


def regime_fill_by_unit(t: Tables, low: float = 80.0, critical: float = 50.0) -> DataFrame:
    """Per unit acronym, live plans carrying a regime, flagged under 80% and 50%."""
    per_unit = (live_plans(t).groupBy("unidade_id")
                .agg(F.count(F.lit(1)).alias("n"), F.count("tipo_modalidade_id").alias("filled")))
    units = unit_labels(t, "_sigla", "_nome", "_uid")
    labelled = (per_unit.join(units, per_unit["unidade_id"] == units["_uid"], "left")
                .withColumn("unidade_sigla", or_ni("_sigla")))
    agg = labelled.groupBy("unidade_sigla").agg(F.sum("n").alias("total_planos"),
                                                 F.sum("filled").alias("com_modalidade"))
    share = pct("com_modalidade", "total_planos", 1)
    return (agg.withColumn("perc_preenchido", share)
            .withColumn("abaixo_80", F.col("perc_preenchido") < F.lit(low))
            .withColumn("abaixo_50", F.col("perc_preenchido") < F.lit(critical)))
