"""Unit hierarchy and progress history against brute-force Python versions."""

import datetime as dt
from decimal import Decimal

from tests.builders import dec, snapshot, ts
from workplan_analytics.params import Params
from workplan_analytics.plans import hierarchy, progress

# A made-up tree with a dangling parent, a NULL acronym and a loop.
UNITS = [
    {"id": 1, "sigla": "SEDE", "unidade_pai_id": None},
    {"id": 2, "sigla": "DIR", "unidade_pai_id": 1},
    {"id": 3, "sigla": None, "unidade_pai_id": 2},
    {"id": 4, "sigla": "ORF", "unidade_pai_id": 999},
    {"id": 5, "sigla": "X", "unidade_pai_id": 6},
    {"id": 6, "sigla": "Y", "unidade_pai_id": 5},
    {"id": 7, "sigla": "Z", "unidade_pai_id": 6},
]


def brute_paths(units):
    by_id = {u["id"]: u for u in units}
    out = {}
    for u in units:
        chain, seen, cur = [], set(), u
        while True:
            if cur["id"] in seen:
                out[u["id"]] = (None, None, None, False)
                break
            seen.add(cur["id"])
            chain.append(cur)
            parent = cur["unidade_pai_id"]
            if parent is None or parent not in by_id:
                path = "/".join((c["sigla"] or "N.I.") for c in reversed(chain))
                out[u["id"]] = (cur["id"], len(chain) - 1, path, parent is not None)
                break
            cur = by_id[parent]
    return out


def test_paths_match_brute_force(spark):
    t = snapshot(spark, unidades=UNITS)
    got = {r["id"]: (r["raiz_id"], r["nivel"], r["caminho"], r["pai_ausente"])
           for r in hierarchy.unit_hierarchy_paths(t).collect()}
    assert got == brute_paths(UNITS)


def test_subtree_completion_rolls_up_and_visits_loops_once(spark):
    pe = [{"id": 40 + u, "unidade_id": u, "data_inicio": ts(2025, 1, 1), "data_fim": ts(2025, 12, 31)}
          for u in (1, 2, 3, 5, 7)]
    pee = [{"id": 100 + u, "plano_entrega_id": 40 + u, "progresso_esperado": dec(100),
            "progresso_realizado": dec(100 if u % 2 else 50)} for u in (1, 2, 3, 5, 7)]
    t = snapshot(spark, unidades=UNITS, planos_entregas=pe, planos_entregas_entregas=pee)
    got = {r["unidade_id"]: (r["entregas_validas"], r["entregas_concluidas"])
           for r in hierarchy.unit_subtree_completion(t, Params()).collect()}
    assert got == {1: (3, 2), 2: (2, 1), 3: (1, 1), 5: (2, 2), 6: (2, 2), 7: (1, 1)}


# Made-up progress records, with a late record and an exact repeat.
RECORDS = [
    {"id": 1, "plano_entrega_entrega_id": 9, "data_progresso": ts(2025, 6, 1), "progresso_realizado": dec(10), "created_at": ts(2025, 6, 1)},
    {"id": 2, "plano_entrega_entrega_id": 9, "data_progresso": ts(2025, 6, 20), "progresso_realizado": dec(30), "created_at": ts(2025, 8, 1)},
    {"id": 3, "plano_entrega_entrega_id": 9, "data_progresso": ts(2025, 6, 10), "progresso_realizado": dec(20), "created_at": ts(2025, 6, 30, 23)},
    {"id": 3, "plano_entrega_entrega_id": 9, "data_progresso": ts(2025, 6, 10), "progresso_realizado": dec(20), "created_at": ts(2025, 6, 30, 23)},
    {"id": 4, "plano_entrega_entrega_id": 8, "data_progresso": ts(2025, 7, 2), "progresso_realizado": dec(5), "created_at": ts(2025, 7, 2)},
    {"id": 5, "plano_entrega_entrega_id": None, "data_progresso": ts(2025, 1, 2), "progresso_realizado": dec(5), "created_at": ts(2025, 1, 2)},
]


def test_progress_as_of_ignores_records_known_later(spark):
    t = snapshot(spark, planos_entregas_entregas_progressos=RECORDS)
    rows = progress.delivery_progress_as_of(t, dt.date(2025, 6, 30)).collect()
    assert [(r["plano_entrega_entrega_id"], r["progresso_realizado"], r["registros"]) for r in rows] == [
        (9, Decimal("20.00"), 2)]


def test_progress_merge_is_idempotent(spark):
    pee = [{"id": 9, "progresso_realizado": dec(1), "updated_at": ts(2025, 6, 5)},
           {"id": 8, "progresso_realizado": dec(2), "updated_at": ts(2025, 9, 1)}]
    t = snapshot(spark, planos_entregas_entregas=pee, planos_entregas_entregas_progressos=RECORDS)
    first = {r["id"]: (r["progresso_realizado"], r["updated_at"], r["fonte"])
             for r in progress.delivery_progress_merge(t).collect()}
    assert first == {9: (Decimal("30.00"), ts(2025, 8, 1), "progresso"), 8: (Decimal("2.00"), ts(2025, 9, 1), "cadastro")}
    again = [{"id": k, "progresso_realizado": v[0], "updated_at": v[1]} for k, v in first.items()]
    t2 = snapshot(spark, planos_entregas_entregas=again, planos_entregas_entregas_progressos=RECORDS)
    second = {r["id"]: (r["progresso_realizado"], r["updated_at"]) for r in progress.delivery_progress_merge(t2).collect()}
    assert second == {k: v[:2] for k, v in first.items()}
