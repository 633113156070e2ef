"""Queries over months and days, compared with a count of every day or month
by hand on random plans and records, and on a snapshot where the data lie."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from tests.builders import dec, snapshot, ts
from workplan_analytics import jobs
from workplan_analytics.functions.calendar import FIXED_HOLIDAYS
from workplan_analytics.params import Params
from workplan_analytics.plans import execution, hours, progress

DAY = dt.timedelta(days=1)


def business_days(start, end, extra=()):
    days = (start + k * DAY for k in range((end - start).days + 1))
    return [d for d in days if d.weekday() < 5 and d.strftime("%m-%d") not in FIXED_HOLIDAYS and d not in extra]


def random_plans(rng, n, first):
    def moment():
        return ts(first.year, 1, 1) + dt.timedelta(days=rng.randint(-60, 500), hours=rng.choice([0, 0, 23]))

    return [{"id": i, "usuario_id": rng.choice([None, 1, 2, 3, 4, 5]), "unidade_id": rng.choice([None, 1, 2, 3, 77]),
             "data_inicio": (a := moment()), "data_fim": rng.choice([a + dt.timedelta(days=rng.randint(-5, 200)), a, None]),
             "deleted_at": rng.choice([None] * 9 + [ts(2025, 1, 1)])} for i in range(n)]


def covered(plan, start, end, extra=()):
    if plan["deleted_at"] or not plan["data_fim"]:
        return []
    return business_days(max(plan["data_inicio"].date(), start), min(plan["data_fim"].date(), end), extra)


def test_concurrent_plans_equal_a_count_of_days(spark):
    plans = random_plans(random.Random(1), 40, dt.date(2025, 1, 1))
    p = Params()
    per_day = defaultdict(lambda: defaultdict(int))
    for plan in plans:
        for day in covered(plan, p.start, p.end):
            per_day[plan["usuario_id"]][day] += 1
    expected = {(u, sum(n > 1 for n in days.values()), max(days.values()), 8 * sum(n - 1 for n in days.values()))
                for u, days in per_day.items() if u and max(days.values()) > 1}
    found = {tuple(r) for r in hours.concurrent_work_plans(snapshot(spark, planos_trabalhos=plans), p).collect()}
    assert found == expected and expected


def test_excess_hours_are_those_beyond_days_covered_once(spark):
    weekend = [{"id": 1, "usuario_id": 1, "data_inicio": ts(2025, 3, 3), "data_fim": ts(2025, 3, 9)},
               {"id": 2, "usuario_id": 1, "data_inicio": ts(2025, 3, 8), "data_fim": ts(2025, 3, 14)}]
    assert hours.concurrent_work_plans(snapshot(spark, planos_trabalhos=weekend)).count() == 0


def test_workforce_equals_a_count_of_days(spark):
    rng = random.Random(2)
    plans = random_plans(rng, 40, dt.date(2025, 1, 1))
    links = [{"id": k, "plano_trabalho_id": rng.randrange(40), "plano_entrega_entrega_id": rng.choice([None, 1, 2]),
              "forca_trabalho": rng.choice([None, dec(33.33), dec(50), dec(100)])} for k in range(60)]
    units = [{"id": 1, "sigla": "A", "nome": "a"}, {"id": 2, "sigla": "A", "nome": "b"}, {"id": 3, "nome": "c"}]
    t = snapshot(spark, planos_trabalhos=plans, planos_trabalhos_entregas=links + links[:5], unidades=units)
    p, extra = Params(dt.date(2025, 1, 15), dt.date(2026, 2, 10)), hours.CHURCH_HOLIDAYS
    sums = defaultdict(lambda: [set(), 0, 0])
    for plan in plans:
        effort = sum(int((link["forca_trabalho"] or 0) * 100) for link in links
                     if link["plano_trabalho_id"] == plan["id"] and link["plano_entrega_entrega_id"])
        for day in covered(plan, p.start, p.end, extra):
            row = sums["A" if plan["unidade_id"] in (1, 2) else "N.I.", day.replace(day=1)]
            row[0].add(plan["usuario_id"])
            row[1] += 8
            row[2] += 8 * effort
    found = {(r.unidade_sigla, r.mes): r for r in hours.workforce_sizing(t, p, extra).collect()}
    assert found.keys() == sums.keys()
    for (sigla, month), (people, capacity, allocated) in sums.items():
        r = found[sigla, month]
        whole = len(business_days(month, (month + 31 * DAY).replace(day=1) - DAY, extra))
        assert (r.servidores, r.capacidade_horas) == (len(people - {None}), capacity)
        assert r.horas_alocadas == pytest.approx(allocated / 10000, abs=0.0051)
        assert r.equivalentes_integrais == pytest.approx(allocated / 10000 / 8 / whole, abs=0.0051)


def test_timeline_equals_the_progress_known_at_each_month_end(spark):
    rng = random.Random(3)

    def moment():
        return ts(2024, 10, 1) + dt.timedelta(days=rng.randint(0, 500), hours=rng.choice([0, 12, 23]))

    records = [{"id": k, "plano_entrega_entrega_id": rng.choice([None, *range(12)]), "data_progresso": rng.choice([None] + [moment()] * 9),
                "created_at": moment(), "progresso_realizado": rng.choice([None, dec(10), dec(50), dec(100)]),
                "deleted_at": rng.choice([None] * 9 + [ts(2025, 1, 1)])} for k in range(150)]
    t = snapshot(
        spark, unidades=[{"id": 1, "sigla": "A"}, {"id": 2, "sigla": None}, {"id": 3, "sigla": "A"}, {"id": 4, "sigla": "NADA"}],
        planos_entregas=[{"id": k, "unidade_id": k, "data_inicio": ts(2025, 1, 1), "data_fim": ts(2025, 12, 31)} for k in (1, 2, 3, 4, 9)],
        planos_entregas_entregas=[{"id": k, "plano_entrega_id": rng.choice([1, 2, 3, 9]), "progresso_esperado": rng.choice([dec(50), dec(100), dec(0)])}
                                  for k in range(12)] + [{"id": 50, "plano_entrega_id": 4, "progresso_esperado": dec(5)}],
        planos_entregas_entregas_progressos=records + records[:20])
    check_timeline(t)


def check_timeline(t):
    found = {(r.unidade_sigla, r.fim_mes): (r.entregas_validas, r.entregas_com_registro, r.entregas_concluidas)
             for r in progress.completion_timeline(t).collect()}
    valid = {r.unidade_sigla: r.total_no_ciclo for r in execution.delivery_completion(t).collect()}
    plans = {r.id: r for r in t.pe.collect()}
    units = {r.id: r.sigla for r in t.un.collect()}
    p = Params()
    owner = {d.id: (units[plan.unidade_id], d.progresso_esperado) for d in t.pee.collect()
             if (plan := plans.get(d.plano_entrega_id)) and plan.unidade_id in units and not (d.deleted_at or plan.deleted_at)
             and (d.progresso_esperado or 0) > 0 and plan.data_inicio and plan.data_fim
             and plan.data_inicio.date() <= p.end and plan.data_fim.date() >= p.start}
    ends = [dt.date(2025 + m // 12, m % 12 + 1, 1) - DAY for m in range(1, 13)]
    assert found.keys() == {(s, e) for s in valid for e in ends}
    for end in ends:
        known = {r.plano_entrega_entrega_id: r.progresso_realizado for r in progress.delivery_progress_as_of(t, end).collect()}
        for sigla, n in valid.items():
            mine = [(target, known.get(d)) for d, (s, target) in owner.items() if s == sigla]
            assert found[sigla, end] == (n, sum(v is not None for _, v in mine), sum(v is not None and v >= target for target, v in mine))


def test_timeline_of_a_snapshot(spark, sf0001):
    check_timeline(jobs.Tables(spark, sf0001))
