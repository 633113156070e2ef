"""Grades for publication against a recursion over a small made-up tree."""

import random

from tests.builders import snapshot, ts
from workplan_analytics.plans.hierarchy import publishable_grades

# Unit 8 and 9 are each other's parents; 10 hangs below them; 5 has an unknown parent.
PARENTS = {1: None, 2: 1, 3: 2, 4: 2, 5: 77, 6: 5, 7: 3, 8: 9, 9: 8, 10: 8}


def test_small_groups_join_the_unit_above(spark):
    rng = random.Random(8)
    plans = [{"id": i, "usuario_id": rng.choice([None, *range(1, 25)]), "unidade_id": rng.choice([None, 55, *PARENTS]),
              "tipo_modalidade_id": rng.choice([1, 2]), "data_inicio": ts(2025, 1, 1), "data_fim": ts(2025, 6, 1)} for i in range(1, 90)]
    grades = {i: rng.randrange(1, 7) for i in range(1, 90)}
    t = snapshot(spark, unidades=[{"id": u, "unidade_pai_id": p} for u, p in PARENTS.items()], planos_trabalhos=plans,
                 tipos_modalidades=[{"id": 1, "nome": "Presencial"}, {"id": 2, "nome": "Remoto"}],
                 planos_trabalhos_consolidacoes=[{"id": i, "plano_trabalho_id": i} for i in grades],
                 tipos_avaliacoes_notas=[{"id": g, "nota": f'"{g}"'} for g in range(1, 7)],
                 avaliacoes=[{"id": i, "plano_trabalho_consolidacao_id": i, "tipo_avaliacao_nota_id": g} for i, g in grades.items()] * 2)
    want = {}
    for regime, name in ((1, "Presencial"), (2, "Remoto")):
        def group(unit):
            """What the unit passes up: (employee, grade) of a small group."""
            rows = [(p["usuario_id"], grades[p["id"]]) for p in plans if p["unidade_id"] == unit and p["tipo_modalidade_id"] == regime
                    and p["usuario_id"] is not None and grades[p["id"]] < 6]
            rows += [r for child, up in PARENTS.items() if up == unit and child not in (8, 9) for r in group(child)]
            people = len({u for u, _ in rows})
            if people < 5:
                return rows
            total = sum(g for _, g in rows)
            want[unit, name] = (people, len(rows), (200 * total + len(rows)) // (2 * len(rows)) / 100)
            return []

        for top in (1, 5, 8, 9):
            group(top)
    found = {(r.unidade_id, r.modalidade): (r.servidores, r.avaliacoes, r.media_nota) for r in publishable_grades(t).collect()}
    assert len(want) > 3 and found == want
    assert publishable_grades(snapshot(spark)).count() == 0
