"""Development of indicators over successive cycles."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workplan_analytics.functions.exact import rounded_units, units_to_double
from workplan_analytics.operators.populations import plans_in_period, pt_evaluations, regime_name, with_unit
from workplan_analytics.params import Params
from workplan_analytics.plans.workload import owner_band
from workplan_analytics.sources.tables import Tables

Cycles = Sequence[tuple[dt.date, dt.date]]

#: From the first half of 2023 to the first half of 2026.
HALF_YEARS: Cycles = [(dt.date(2023 + h // 2, 1 + h % 2 * 6, 1), dt.date(2023 + h // 2, 6 + h % 2 * 6, 30 + h % 2)) for h in range(7)]


def in_each_cycle(plans: DataFrame, cycles: Cycles) -> DataFrame:
    """Rows of plans once for each cycle that they overlap, with its number
    and first day."""
    known = F.array(*[F.struct(F.lit(i).alias("numero"), F.lit(start).alias("ciclo"), F.lit(end).alias("fim"))
                      for i, (start, end) in enumerate(cycles)])
    start, end = F.to_date("data_inicio"), F.to_date("data_fim")
    met = F.explode(F.filter(known, lambda c: (start <= c["fim"]) & (end >= c["ciclo"])))
    return plans.withColumn("_c", met).withColumns({"numero": F.col("_c.numero"), "ciclo": F.col("_c.ciclo")}).drop("_c")


def indicator_trends(t: Tables, cycles: Cycles = HALF_YEARS, base: Params = Params()) -> DataFrame:
    """Work regimes, shared responsibility and extreme grades per unit acronym
    in each cycle, with the change from the cycle before.

    Plans and evaluations are read once and dealt to the cycles that they fall
    into. The change is that of the rounded values, and NULL where the cycle
    before has no row.
    """
    p = base.with_period(min(start for start, _ in cycles), max(end for _, end in cycles))
    at = ["numero", "ciclo", "unidade_sigla"]

    def shares(counts: DataFrame, name: str, category: str) -> DataFrame:
        total = F.sum("n").over(Window.partitionBy(*at))
        return counts.select(*at, F.lit(name).alias("indicador"), F.col(category).alias("categoria"), "n", total.alias("total"))

    plans = in_each_cycle(plans_in_period(t, p).where("usuario_id IS NOT NULL"), cycles)
    people = plans.select("numero", "ciclo", "unidade_id", "tipo_modalidade_id", "usuario_id").distinct()
    regimes = with_unit(regime_name(t, people), t).groupBy(*at, "modalidade").agg(F.count_distinct("usuario_id").alias("n"))

    links = t.pte.where("plano_entrega_entrega_id IS NOT NULL").select(
        F.col("plano_trabalho_id").alias("_ptid"), F.col("plano_entrega_entrega_id").alias("entrega_id"))
    owners = plans.join(links, F.col("plano_trabalho_id") == F.col("_ptid")).select(
        "numero", "ciclo", "unidade_id", "usuario_id", "entrega_id").distinct()
    groups = (with_unit(owners, t).groupBy(*at, "entrega_id").agg(F.count_distinct("usuario_id").alias("k"))
              .groupBy(*at, owner_band("k", base).alias("faixa")).agg(F.count("*").alias("n")))

    per_unit = in_each_cycle(pt_evaluations(t, p), cycles).groupBy("numero", "ciclo", "unidade_id").agg(
        F.count("*").alias("total"), F.count_if(F.col("nota") == 2).alias("low"), F.count_if(F.col("nota") == 5).alias("high"))
    grades = with_unit(per_unit, t).groupBy(*at).agg(*[F.sum(c).alias(c) for c in ("total", "low", "high")])
    extremes = F.explode(F.array(*[
        F.struct(F.lit(name).alias("indicador"), F.lit(label).alias("categoria"), F.col(count).alias("n"))
        for name, label, count in (("inadequate_share", "Inadequado", "low"), ("exceptional_share", "Excepcional", "high"))]))

    rows = (shares(regimes, "regime_share_by_unit", "modalidade")
            .unionByName(shares(groups, "responsibility_degree", "faixa"))
            .unionByName(grades.withColumn("_e", extremes).select(*at, "_e.*", "total")))
    series = Window.partitionBy("unidade_sigla", "indicador", "categoria").orderBy("numero")
    valued = rows.withColumn("_v", rounded_units(F.col("n") * 100, "total"))
    before = F.when(F.lag("numero").over(series) == F.col("numero") - 1, F.lag("_v").over(series))
    return valued.withColumn("_change", F.col("_v") - before).select(
        "unidade_sigla", "indicador", "categoria", "ciclo", units_to_double("_v").alias("valor"),
        units_to_double("_change").alias("variacao_pp"))
