"""Files added later, long periods, time zones, spreadsheet texts and
evaluations without a month must all be handled. All rows are made up."""

import datetime as dt
import os
import tempfile
import time

from tests.builders import dec, rows, snapshot, ts
from workplan_analytics.params import Params
from workplan_analytics.plans import hours, progress, workload
from workplan_analytics.sources.export import export_csv, read_csv_as_text
from workplan_analytics.sources.schemas import TABLE_SCHEMAS
from workplan_analytics.sources.tables import load_tables
from workplan_analytics.streaming.evaluations import evaluation_stream_grades


def test_files_added_later_are_read(spark):
    folder = tempfile.mkdtemp(prefix="wa-grow-")
    path = os.path.join(folder, "unidades.parquet")
    for n in (1, 2):
        spark.createDataFrame(rows("unidades", {"id": n}), TABLE_SCHEMAS["unidades"]).write.mode("append").parquet(path)
        assert load_tables(spark, folder, check=False).un.count() == n


def test_sixty_year_period(spark):
    p = Params(dt.date(1970, 1, 1), dt.date(2030, 12, 31))
    plan = {"id": 1, "usuario_id": 1, "unidade_id": 1, "data_inicio": ts(2025, 3, 3), "data_fim": ts(2025, 3, 7)}
    t = snapshot(spark, planos_trabalhos=[plan], unidades=[{"id": 1, "sigla": "A"}])
    [r] = hours.plan_business_hours(t, p).collect()
    assert (r["dias_uteis"], r["horas_planejadas"]) == (5, 40)


def test_as_of_day_does_not_depend_on_the_local_time_zone(spark, monkeypatch):
    records = [{"id": i, "plano_entrega_entrega_id": 9, "data_progresso": ts(2025, 6, 30), "progresso_realizado": dec(i), "created_at": at}
               for i, at in ((1, ts(2025, 6, 30, 23)), (2, ts(2025, 7, 1, 1)))]
    t = snapshot(spark, planos_entregas_entregas_progressos=records)
    monkeypatch.setenv("TZ", "America/Sao_Paulo")
    time.tzset()
    try:
        [r] = progress.delivery_progress_as_of(t, dt.date(2025, 6, 30)).collect()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert r["progresso_realizado"] == 1


def test_spreadsheet_texts_read_back_unchanged(spark):
    texts = ['say "hi", twice', "", "two\nlines", " spaced ", None, '"', "back\\slash"]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    path = os.path.join(tempfile.mkdtemp(prefix="wa-csv-"), "out")
    export_csv(df, path)
    back = read_csv_as_text(spark, path, ["n", "text"]).collect()
    assert {int(r.n): r.text for r in back} == dict(enumerate(texts))


def test_stream_keeps_evaluations_without_a_month(spark):
    t = snapshot(spark, planos_trabalhos=[{"id": 1, "unidade_id": 5}], planos_trabalhos_consolidacoes=[{"id": 2, "plano_trabalho_id": 1}],
                 tipos_avaliacoes_notas=[{"id": 3, "nota": '"Adequado"'}], unidades=[{"id": 5, "sigla": "A"}])
    source = tempfile.mkdtemp(prefix="wa-eval-")
    records = [{"id": i, "plano_trabalho_consolidacao_id": 2, "tipo_avaliacao_nota_id": 3, "created_at": at}
               for i, at in ((1, None), (2, None), (3, ts(2025, 2, 1)))]
    data = spark.createDataFrame(rows("avaliacoes", *records), TABLE_SCHEMAS["avaliacoes"])
    root = tempfile.mkdtemp(prefix="wa-grades-")
    for part in ("part0", "part1"):
        data.write.parquet(os.path.join(source, part))
        found = evaluation_stream_grades(t, os.path.join(source, "part*"), root).collect()
        assert sorted(r["avaliacoes"] for r in found) == [1, 2]


def test_workload_mean_covers_units_without_an_acronym(spark):
    plans = [{"id": i, "usuario_id": i, "unidade_id": 1, "data_inicio": ts(2025, 1, 1), "data_fim": ts(2025, 12, 31)} for i in (1, 2)]
    links = [{"id": k, "plano_trabalho_id": p, "plano_entrega_entrega_id": d} for k, (p, d) in enumerate([(1, 7), (2, 7), (2, 8)])]
    t = snapshot(spark, planos_trabalhos=plans, planos_trabalhos_entregas=links, unidades=[{"id": 1, "sigla": None}],
                 usuarios=[{"id": 1, "nome": "a"}, {"id": 2, "nome": "b"}])
    found = {r["id_servidor"]: (r["qtd_entregas_por_servidor"], r["media_entregas_por_servidor_unidade"])
             for r in workload.workload_distribution(t).collect()}
    assert found == {1: (1, 1.5), 2: (2, 1.5)}
