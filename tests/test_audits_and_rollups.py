"""Reference audit and subtree grades on small made-up snapshots."""

from tests.builders import snapshot, ts
from workplan_analytics.plans.hierarchy import unit_rollup_grades


def test_subtree_grades_average_evaluations_not_units(spark):
    units = [{"id": 1, "sigla": "TOP"}, {"id": 2, "sigla": "SUB", "unidade_pai_id": 1}, {"id": 3, "sigla": "NONE", "unidade_pai_id": 1}]
    plans = [{"id": 10 + u, "unidade_id": u, "data_inicio": ts(2025, 1, 1), "data_fim": ts(2025, 12, 31)} for u in (1, 2)]
    closings = [{"id": 20 + u, "plano_trabalho_id": 10 + u} for u in (1, 2)]
    grades = [{"id": 1, "nota": '"Adequado"'}, {"id": 2, "nota": '"Excepcional"'}, {"id": 3, "nota": '"Outro"'}]
    evaluations = [{"id": i, "plano_trabalho_consolidacao_id": 20 + u, "tipo_avaliacao_nota_id": g}
                   for i, (u, g) in enumerate([(1, 1), (2, 2), (2, 2), (2, 3)])]
    t = snapshot(spark, unidades=units, planos_trabalhos=plans, planos_trabalhos_consolidacoes=closings,
                 tipos_avaliacoes_notas=grades, avaliacoes=evaluations)
    found = {r.unidade_sigla: (r.total_avaliacoes_pt, r.media_nota_pt, r.qtd_nota_3, r.qtd_nota_5) for r in unit_rollup_grades(t).collect()}
    assert found == {"TOP": (4, 4.33, 1, 2), "SUB": (3, 5.0, 0, 2)}
