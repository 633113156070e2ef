"""Several indicators of a cycle side by side."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workplan_analytics.functions.exact import pct
from workplan_analytics.operators.populations import merge_grade_stats
from workplan_analytics.params import Params
from workplan_analytics.plans import evaluation, execution, hours, workload
from workplan_analytics.sources.tables import Tables

#: The programme's running cycle, from July to June: six hours a day, Good
#: Friday and Corpus Christi off, and a delivery partly done from 80 percent on.
CURRENT_CYCLE = Params(dt.date(2025, 7, 1), dt.date(2026, 6, 30), hours_per_day=6, holidays=hours.CHURCH_HOLIDAYS,
                       limits={"Parcialmente cumprida": 80})


def cycle_scorecard(t: Tables, p: Params = CURRENT_CYCLE, siglas: Collection[str] | None = None) -> DataFrame:
    """One row per unit acronym with its completion, attainment, partly done
    deliveries, capacity, largest share of it and grades in the cycle.

    An indicator without the acronym gives NULL. ``siglas`` restricts the rows,
    not their values. Deliveries, plans, links and evaluations are reduced once
    and read by all indicators."""
    t = t.sharing()
    partly = F.count_if(F.col("status_entrega") == "Parcialmente cumprida").alias("entregas_parciais")
    grades = merge_grade_stats(evaluation.pt_grade_stats(t, p), ["unidade_sigla"])
    parts = [
        execution.delivery_completion(t, p).select("unidade_sigla", "taxa_cumprimento_perc"),
        execution.attainment_score(t, p).select("unidade_sigla", "score_atingimento_perc"),
        execution.delivery_attainment(t, p).groupBy("unidade_sigla").agg(partly),
        hours.unallocated_capacity(t, p).select("unidade_sigla", "capacidade_horas", "perc_alocado"),
        hours.planned_hours_share(t, p).groupBy("unidade_sigla").agg(F.max("proporcao_horas_perc").alias("maior_parcela_perc")),
        grades.select("unidade_sigla", evaluation.mean_grade().alias("media_nota_pt"), pct("qtd_nota_2", "total").alias("perc_inadequado"),
                      pct("qtd_nota_5", "total").alias("perc_excepcional")),
    ]
    rows = reduce(lambda a, b: a.join(b, "unidade_sigla", "full"), [x.where("unidade_sigla IS NOT NULL") for x in parts])
    return rows if siglas is None else rows.where(F.col("unidade_sigla").isin(*siglas))


def indicator_values(t: Tables, p: Params = Params()) -> DataFrame:
    """Four indicators in one long table: ``indicador, unidade_sigla, id`` (of
    the delivery, employee or unit) and ``valor``, to compare snapshots."""
    t = t.sharing()
    sources = {
        "delivery_attainment": (execution.delivery_attainment, "id_entrega", "taxa_atingimento_perc"),
        "workload_distribution": (workload.workload_distribution, "id_servidor", "qtd_entregas_por_servidor"),
        "hours_share_by_delivery": (hours.hours_share_by_delivery, "id_entrega", "horas_planejadas_entrega"),
        "evaluation_coherence": (evaluation.evaluation_coherence, "unidade_id", "diferenca_direcional"),
    }
    return reduce(DataFrame.unionByName, [
        query(t, p).select(F.lit(name).alias("indicador"), "unidade_sigla", F.col(key).alias("id"), F.col(value).cast("double").alias("valor"))
        for name, (query, key, value) in sources.items()])
