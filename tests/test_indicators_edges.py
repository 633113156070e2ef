"""Indicator edge cases on small made-up snapshots."""

import datetime as dt

from tests.builders import dec, snapshot, ts
from workplan_analytics.params import Params
from workplan_analytics.plans import evaluation, execution, hours, regime, workload

UNITS = [
    {"id": 1, "sigla": "AAA", "nome": "Unidade A"},
    {"id": 2, "sigla": "AAA", "nome": "Outra A"},   # shared acronym, different name
    {"id": 3, "sigla": "BBB", "nome": "Unidade B"},
]


def test_overlap_clipping_and_no_working_day(spark):
    plans = [
        {"id": 10, "usuario_id": 100, "unidade_id": 1, "data_inicio": ts(2024, 10, 1), "data_fim": ts(2025, 3, 31)},
        {"id": 11, "usuario_id": 101, "unidade_id": 1, "data_inicio": ts(2025, 4, 19), "data_fim": ts(2025, 4, 21)},
        {"id": 12, "usuario_id": 102, "unidade_id": 1, "data_inicio": ts(2025, 6, 10), "data_fim": ts(2025, 6, 1)},
        {"id": 13, "usuario_id": 103, "unidade_id": 1, "data_inicio": ts(2025, 12, 31, 23, 59), "data_fim": ts(2026, 1, 5)},
        {"id": 14, "usuario_id": 104, "unidade_id": 1, "data_inicio": None, "data_fim": ts(2025, 5, 1)},
        {"id": 15, "usuario_id": 105, "unidade_id": 1, "data_inicio": ts(2024, 1, 1), "data_fim": ts(2025, 1, 1)},
    ]
    t = snapshot(spark, unidades=UNITS, planos_trabalhos=plans)
    got = {r["plano_trabalho_id"]: (r["dias_uteis"], r["horas_planejadas"])
           for r in hours.plan_business_hours(t, Params()).collect()}
    # 2025-12-31 is a Wednesday; 2025-01-01 is a holiday, so plan 15 has no working day.
    assert got == {10: (63, 504), 13: (1, 8)}


def test_repeated_and_deleted_links_and_null_effort(spark):
    plans = [{"id": 10, "usuario_id": 100, "unidade_id": 1, "data_inicio": ts(2025, 1, 6), "data_fim": ts(2025, 1, 10)}]
    links = [
        {"id": 1, "plano_trabalho_id": 10, "plano_entrega_entrega_id": 500, "forca_trabalho": dec(60)},
        {"id": 2, "plano_trabalho_id": 10, "plano_entrega_entrega_id": 500, "forca_trabalho": dec(60)},
        {"id": 2, "plano_trabalho_id": 10, "plano_entrega_entrega_id": 500, "forca_trabalho": dec(60)},  # exact copy
        {"id": 3, "plano_trabalho_id": 10, "plano_entrega_entrega_id": 501, "forca_trabalho": None,
         "deleted_at": ts(2025, 2, 1)},
    ]
    deliveries = [{"id": 500, "descricao": " ", "descricao_entrega": None},
                  {"id": 501, "descricao": None, "descricao_entrega": ""}]
    t = snapshot(spark, unidades=UNITS, planos_trabalhos=plans, planos_trabalhos_entregas=links,
                 planos_entregas_entregas=deliveries)
    ph = {r["id_entrega"]: r["total_horas_planejadas_entrega"] for r in hours.planned_hours(t, Params()).collect()}
    assert ph == {500: 48.0, 501: 0.0}
    share = hours.planned_hours_share(t, Params()).collect()
    assert len(share) == 1 and share[0]["nome_entrega"] == "N.I." and share[0]["proporcao_horas_perc"] == 120.0
    wl = workload.workload_distribution(t, Params()).collect()
    assert [(r["qtd_entregas_por_servidor"], r["posicao_relativa_media"]) for r in wl] == [(2, "Na media")]


def test_completion_bands_validity_and_owner_unit(spark):
    pe = [{"id": 7, "unidade_id": 1, "data_inicio": ts(2025, 1, 1), "data_fim": ts(2025, 12, 31)},
          {"id": 8, "unidade_id": 99, "data_inicio": ts(2025, 1, 1), "data_fim": ts(2025, 12, 31)}]
    pee = [
        {"id": 1, "plano_entrega_id": 7, "unidade_id": 3, "progresso_esperado": dec(999.99),
         "progresso_realizado": dec(999.98), "data_fim": ts(2025, 5, 1)},
        {"id": 2, "plano_entrega_id": 7, "unidade_id": 3, "progresso_esperado": dec(10),
         "progresso_realizado": dec(-5), "data_fim": ts(2026, 5, 1)},
        {"id": 3, "plano_entrega_id": 7, "progresso_esperado": dec(0), "progresso_realizado": dec(1)},
        {"id": 4, "plano_entrega_id": 7, "progresso_esperado": None},
        {"id": 5, "plano_entrega_id": 7, "progresso_esperado": dec(100), "progresso_realizado": None,
         "data_fim": ts(2025, 6, 1)},
        {"id": 6, "plano_entrega_id": 8, "progresso_esperado": dec(100), "progresso_realizado": dec(100)},
    ]
    t = snapshot(spark, unidades=UNITS, planos_entregas=pe, planos_entregas_entregas=pee)
    [c] = execution.delivery_completion(t, Params()).collect()
    assert (c["unidade_sigla"], c["total_cadastradas"], c["total_no_ciclo"], c["total_vence_no_periodo"],
            c["total_concluidas"]) == ("AAA", 5, 3, 2, 0)
    assert c["proporcao_vence_no_periodo_perc"] == 66.7 and c["grupo_performance"] == "D - Baixo desempenho"
    att = {r["id_entrega"]: (r["taxa_atingimento_perc"], r["status_entrega"])
           for r in execution.delivery_attainment(t, Params()).collect()}
    assert att == {1: (100.0, "Concluida"), 5: (0.0, "Nao executada")}
    [s] = execution.attainment_score(t, Params()).collect()
    # ratios 999.98/999.99, |-5|/10, 0 -> mean 0.49999... x 100
    assert s["score_atingimento_perc"] == 50.0 and s["total_no_ciclo"] == 3


def test_grades_shares_and_coherence(spark):
    pt = [{"id": 10, "usuario_id": 1, "unidade_id": 3, "data_inicio": ts(2025, 1, 1), "data_fim": ts(2025, 6, 30)}]
    ptc = [{"id": 20, "plano_trabalho_id": 10}]
    pe = [{"id": 30, "unidade_id": 3, "data_inicio": ts(2025, 1, 1), "data_fim": ts(2025, 12, 31)}]
    tan = [{"id": 1, "nota": '"Inadequado"'}, {"id": 2, "nota": '"Outro"'}, {"id": 3, "nota": '"Excepcional"'}]
    av = [
        {"id": 100, "plano_trabalho_consolidacao_id": 20, "tipo_avaliacao_nota_id": 1},
        {"id": 100, "plano_trabalho_consolidacao_id": 20, "tipo_avaliacao_nota_id": 1},  # copy
        {"id": 101, "plano_trabalho_consolidacao_id": 20, "tipo_avaliacao_nota_id": 2},
        {"id": 102, "plano_entrega_id": 30, "tipo_avaliacao_nota_id": 3},
        {"id": 103, "plano_trabalho_consolidacao_id": 20, "tipo_avaliacao_nota_id": 1, "deleted_at": ts(2025, 1, 1)},
    ]
    t = snapshot(spark, unidades=UNITS, planos_trabalhos=pt, planos_trabalhos_consolidacoes=ptc,
                 planos_entregas=pe, tipos_avaliacoes_notas=tan, avaliacoes=av)
    [g] = evaluation.grade_summary(t, Params()).collect()
    assert (g["total_avaliacoes_pt"], g["media_nota_pt"], g["qtd_nota_2"], g["faixa_desempenho"]) == (2, 2.0, 1, "Inadequado")
    [i] = evaluation.inadequate_share(t, Params()).collect()
    assert i["perc_inadequado"] == 50.0 and i["nivel_alerta"] == "Atencao critica"
    [c] = evaluation.evaluation_coherence(t, Params()).collect()
    assert (c["diferenca_direcional"], c["classificacao_coerencia"], c["direcao_divergencia"]) == (
        -3.0, "Alta divergencia", "PE > PT")


def test_regime_variants_for_an_employee_with_two_regimes(spark):
    tm = [{"id": 1, "nome": "Presencial"}, {"id": 2, "nome": "Teletrabalho"}]
    pt = [
        {"id": 10, "usuario_id": 1, "unidade_id": 1, "tipo_modalidade_id": 1, "data_inicio": ts(2025, 1, 1), "data_fim": ts(2025, 3, 1)},
        {"id": 11, "usuario_id": 1, "unidade_id": 1, "tipo_modalidade_id": 2, "data_inicio": ts(2025, 4, 1), "data_fim": ts(2025, 6, 1)},
    ]
    t = snapshot(spark, unidades=UNITS, tipos_modalidades=tm, planos_trabalhos=pt)
    assert sorted(r["proporcao_perc"] for r in regime.regime_share(t, Params()).collect()) == [50.0, 50.0]
    assert sorted(r["proporcao_perc"] for r in regime.regime_share_headcount(t, Params()).collect()) == [100.0, 100.0]
    assert [(r["modalidade"], r["proporcao_perc"]) for r in regime.regime_share_latest(t, Params()).collect()] == [
        ("Teletrabalho", 100.0)]


def test_empty_tables_give_zero_totals_and_null_sums(spark):
    t = snapshot(spark)
    [q] = execution.delivery_quality(t).collect()
    assert q["total_registros"] == 0 and q["ativos"] is None
    assert execution.delivery_completion(t, Params()).count() == 0
    assert dt.date(2025, 1, 1) == Params().start
