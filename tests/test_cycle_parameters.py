import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.builders import dec, snapshot, ts
from workplan_analytics import jobs
from workplan_analytics.__main__ import main
from workplan_analytics.params import Params
from workplan_analytics.plans import evaluation, execution, hours
from workplan_analytics.plans.scorecard import cycle_scorecard, indicator_values
from workplan_analytics.sources.schemas import TABLE_NAMES, is_key
from workplan_analytics.sources.tables import SchemaError, Tables, load_tables


def test_scorecard_equals_the_single_indicators(spark, sf0001):
    t, p = load_tables(spark, sf0001), Params(dt.date(2024, 3, 1), dt.date(2025, 2, 28), hours_per_day=6, holidays=hours.CHURCH_HOLIDAYS,
                                               limits={"Parcialmente cumprida": 80})
    found = {r.unidade_sigla: r for r in cycle_scorecard(t, p).collect()}

    def expected(df, key, value):
        return {r[key]: r[value] for r in df.collect() if r[key] is not None}

    rates = expected(execution.delivery_completion(t, p), "unidade_sigla", "taxa_cumprimento_perc")
    scores = expected(execution.attainment_score(t, p), "unidade_sigla", "score_atingimento_perc")
    used = expected(hours.unallocated_capacity(t, p), "unidade_sigla", "perc_alocado")
    capacity = expected(hours.unallocated_capacity(t, p), "unidade_sigla", "capacidade_horas")
    statuses = execution.delivery_attainment(t, p).where("unidade_sigla IS NOT NULL").collect()
    partly = {s.unidade_sigla: sum(80 <= r.taxa_atingimento_perc < 100 for r in statuses if r.unidade_sigla == s.unidade_sigla) for s in statuses}
    grades = {r.unidade_sigla for r in evaluation.grade_summary(t, p).collect()}
    assert found.keys() == {*rates, *scores, *used, *partly, *grades}
    for sigla, r in found.items():
        assert (r.taxa_cumprimento_perc, r.score_atingimento_perc, r.perc_alocado, r.capacidade_horas, r.entregas_parciais) == (
            rates.get(sigla), scores.get(sigla), used.get(sigla), capacity.get(sigla), partly.get(sigla))
    one = cycle_scorecard(t, p, siglas=["SEDE"]).collect()
    assert one == [found["SEDE"]]


def test_hours_holidays_and_limits_change_the_results(spark):
    t = snapshot(
        spark, unidades=[{"id": 1, "sigla": "A"}], planos_entregas=[{"id": 1, "unidade_id": 1, "data_inicio": ts(2025, 1, 1), "data_fim": ts(2025, 12, 31)}],
        planos_entregas_entregas=[{"id": k, "plano_entrega_id": 1, "progresso_esperado": dec(100), "progresso_realizado": dec(v), "data_fim": ts(2025, 6, 1)}
                                  for k, v in enumerate([75, 85, 100])],
        planos_trabalhos=[{"id": 1, "usuario_id": 1, "unidade_id": 1, "data_inicio": ts(2025, 4, 14), "data_fim": ts(2025, 4, 20)}],
        planos_trabalhos_entregas=[{"id": 1, "plano_trabalho_id": 1, "plano_entrega_entrega_id": 1, "forca_trabalho": dec(50)}])
    row = cycle_scorecard(t, Params()).first()
    assert (row.entregas_parciais, row.capacidade_horas, row.maior_parcela_perc) == (2, 40, 50)
    row = cycle_scorecard(t, Params(hours_per_day=6, holidays=(dt.date(2025, 4, 18),), limits={"Parcialmente cumprida": 80})).first()
    assert (row.entregas_parciais, row.capacidade_horas, row.maior_parcela_perc) == (1, 24, 50)
    assert hours.planned_hours_share(t, Params(holidays=(dt.date(2025, 4, 18),))).first().horas_planejadas_entrega == 16


def test_a_period_must_not_end_before_it_starts():
    with pytest.raises(ValueError):
        Params(dt.date(2025, 1, 2), dt.date(2025, 1, 1))


def test_another_cycle_runs_from_the_command_line(spark, sf0001, tmp_path):
    main(["delivery_completion", sf0001, str(tmp_path / "out"), "--start", "2024-01-01", "--end", "2024-12-31", "--unit", "SEDE"])
    expected = jobs.delivery_completion(spark, sf0001, Params(dt.date(2024, 1, 1), dt.date(2024, 12, 31))).where("unidade_sigla = 'SEDE'")
    assert spark.read.parquet(str(tmp_path / "out")).collect() == expected.collect()
    with pytest.raises(SystemExit):
        main(["grade_scale", sf0001, str(tmp_path / "other"), "--hours-per-day", "6"])


def test_text_keys_give_the_same_indicators(spark, sf0001):
    t = load_tables(spark, sf0001)
    texts = {n: t[n].select([F.format_string("k-%d", c).alias(c) if is_key(c) else F.col(c) for c in t[n].columns]) for n in TABLE_NAMES}
    texts = {n: df.select([F.when(F.col(c) != "k-null", F.col(c)).alias(c) if is_key(c) else F.col(c) for c in df.columns]) for n, df in texts.items()}
    found = indicator_values(Tables.from_frames(spark, texts)).collect()
    expected = indicator_values(t).withColumn("id", F.format_string("k-%d", "id")).collect()
    assert sorted(map(str, found)) == sorted(map(str, expected)) and found
    with pytest.raises(SchemaError):
        Tables.from_frames(spark, {**texts, "unidades": t.un})
