"""Physical plans keep filters at the scan and avoid nested-loop joins and
Python UDFs; the completion forecast uses only what was known in time and
learns from reported progress."""

import re
import datetime as dt
import math
import os

from pyspark.sql import functions as F

from tests.builders import dec, snapshot, ts
from workplan_analytics import jobs
from workplan_analytics.params import Params
from workplan_analytics.plans import forecast, workload
from workplan_analytics.sources.tables import Tables, load_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filters_reach_the_scan(spark, sf001):
    plan = _plan(jobs.planned_hours(spark, sf001))
    assert "PushedFilters: [IsNotNull(data_inicio), IsNotNull(data_fim), IsNull(deleted_at)" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_core_indicators_have_no_nested_loop_or_python(spark, sf001):
    for name in ("delivery_completion", "planned_hours_share", "evaluation_coherence", "workload_distribution",
                 "responsibility_degree", "regime_share_by_unit"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "NestedLoopJoin" not in plan, name
        assert "EvalPython" not in plan, name


def test_forecast_learns_from_reported_progress(spark):
    """Made-up deliveries that are completed if most was reported done long
    before the deadline. Those due in 2025 are not rated yet."""
    due = {i: dt.datetime(2023 + i % 3, 1 + i % 12, 1 + i % 28) for i in range(1, 121)}
    ahead = {i: i % 7 < 4 for i in due}
    t = snapshot(
        spark, unidades=[{"id": 1, "sigla": "A"}], planos_entregas=[{"id": 1, "unidade_id": 1}],
        planos_entregas_entregas=[{"id": i, "plano_entrega_id": 1, "progresso_esperado": dec(100), "data_inicio": ts(2022, 6, 1), "data_fim": d,
                                   "progresso_realizado": dec(100 if ahead[i] and d.year < 2025 else 30)} for i, d in due.items()],
        planos_entregas_entregas_progressos=[
            {"id": i, "plano_entrega_entrega_id": i, "progresso_realizado": dec(80 + i % 9 if ahead[i] else 20 + i % 9),
             "data_progresso": d - dt.timedelta(days=500), "created_at": d - dt.timedelta(days=500)} for i, d in due.items()])
    found = {r.id_entrega: r.previsao_conclusao for r in forecast.delivery_completion_forecast(t).collect()}
    assert found == {i: ahead[i] for i, d in due.items() if d.year == 2025}
    assert len(set(found.values())) == 2


def test_forecast_features_know_nothing_after_the_cut_off(spark):
    """Made-up deliveries of one unit; the cut-off of the last is 2024-05-02."""
    due = {1: ts(2024, 2, 1), 2: ts(2024, 3, 1), 5: ts(2024, 4, 1), 3: ts(2024, 6, 20), 4: ts(2024, 7, 1)}
    done = {1: 100, 2: 10, 5: 100, 3: 100, 4: 100}
    t = snapshot(
        spark, unidades=[{"id": 1, "sigla": "A"}], planos_entregas=[{"id": 1, "unidade_id": 1}],
        planos_entregas_entregas=[{"id": i, "plano_entrega_id": 1, "progresso_esperado": dec(100), "progresso_realizado": dec(done[i]),
                                   "data_inicio": ts(2024, 1, 1), "data_fim": d} for i, d in due.items()],
        planos_trabalhos=[{"id": 1, "usuario_id": 7}, {"id": 2, "usuario_id": 8}],
        planos_trabalhos_entregas=[
            {"id": 1, "plano_trabalho_id": 1, "plano_entrega_entrega_id": 4, "forca_trabalho": dec(40), "created_at": ts(2024, 5, 1)},
            {"id": 2, "plano_trabalho_id": 2, "plano_entrega_entrega_id": 4, "forca_trabalho": dec(50), "created_at": ts(2024, 5, 2)}])
    found = {r.id_entrega: r for r in forecast.delivery_features(t, Params()).collect()}
    assert found[4].forca_total == 40 and found[4].log_servidores == math.log(2)
    # Due before the cut-off were three, two of them completed; before that of the first there was none.
    assert found[4].taxa_historica_unidade == 3 / 5 and found[1].taxa_historica_unidade == 1 / 2


def test_forecast_computes_its_features_once(spark, sf0001):
    found = forecast.delivery_completion_forecast(load_tables(spark, sf0001))
    assert found.count() and "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_overallocated_plans_count_links_per_delivery_first(spark):
    day = {"data_inicio": ts(2025, 1, 1), "data_fim": ts(2025, 12, 31), "unidade_id": 1}
    links = [(1, 1, 7, 60), (1, 1, 7, 60), (2, 1, 7, 30), (3, 1, 8, 20), (4, 2, 7, 100), (5, 3, None, 200), (6, 4, 9, 150)]
    t = snapshot(spark, unidades=[{"id": 1, "sigla": "A"}], planos_trabalhos=[{"id": i, "usuario_id": i + 10, **day} for i in (1, 1, 2, 3)],
                 planos_trabalhos_entregas=[{"id": i, "plano_trabalho_id": p, "plano_entrega_entrega_id": d, "forca_trabalho": dec(f)}
                                            for i, p, d, f in links])
    found = workload.overallocated_plans(t)
    assert [tuple(r) for r in found.collect()] == [(1, 11, "A", 3, 2, dec(110))]
    assert re.search(r"hashpartitioning\(plano_trabalho_id#\d+L, plano_entrega_entrega_id#", _plan(found))
