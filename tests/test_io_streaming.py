"""Ingestion, export round trip and the incremental streaming aggregates."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.builders import dec, rows, snapshot, ts
from workplan_analytics.params import Params
from workplan_analytics.plans import execution, reports
from workplan_analytics.sources.export import read_csv_as_text
from workplan_analytics.sources.ingest import snapshot_ingest
from workplan_analytics.sources.schemas import TABLE_NAMES, TABLE_SCHEMAS
from workplan_analytics.streaming import progress as progress_stream


def _write_snapshot(spark, folder, **tables):
    for name in TABLE_NAMES:
        recs = tables.get(name, [])
        spark.createDataFrame(rows(name, *recs), TABLE_SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_ingest_drops_repeats_and_quarantines_conflicts(spark):
    src = tempfile.mkdtemp(prefix="wa-src-")
    units = [{"id": 1, "sigla": "A"}, {"id": 1, "sigla": "A"}, {"id": 2, "sigla": "B"}, {"id": 2, "sigla": "C"},
             {"id": 3, "sigla": "D", "deleted_at": ts(2025, 1, 1)}]
    _write_snapshot(spark, src, unidades=units)
    target = tempfile.mkdtemp(prefix="wa-dst-")
    version, stats = snapshot_ingest(spark, src, target)
    got = {r["tabela"]: r for r in stats.collect()}
    u = got["unidades"]
    assert (u["linhas_lidas"], u["linhas_repetidas"], u["linhas_quarentena"], u["linhas_gravadas"], u["linhas_ativas"]) == (5, 1, 2, 2, 1)
    for r in got.values():
        assert r["linhas_lidas"] == r["linhas_repetidas"] + r["linhas_quarentena"] + r["linhas_gravadas"]
    written = spark.read.parquet(os.path.join(version, "tabelas", "unidades.parquet"))
    assert written.groupBy("id").count().filter("count > 1").count() == 0


def test_ingest_fails_before_writing_on_missing_column(spark):
    import pytest

    from workplan_analytics.sources.tables import SchemaError

    src = tempfile.mkdtemp(prefix="wa-src-")
    _write_snapshot(spark, src)
    bad = os.path.join(tempfile.mkdtemp(prefix="wa-bad-"), "snap")
    for name in TABLE_NAMES:
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        if name == "avaliacoes":
            df = df.drop("tipo_avaliacao_nota_id")
        df.write.parquet(os.path.join(bad, f"{name}.parquet"))
    target = tempfile.mkdtemp(prefix="wa-dst-")
    with pytest.raises(SchemaError):
        snapshot_ingest(spark, bad, target)
    assert os.listdir(target) == []


def test_export_round_trip_keeps_values(spark):
    pe = [{"id": 7, "unidade_id": 1, "data_inicio": ts(2025, 1, 1), "data_fim": ts(2025, 12, 31)}]
    pee = [{"id": i, "plano_entrega_id": 7, "progresso_esperado": dec(100),
            "progresso_realizado": dec(100 if i < 23 else 0), "data_fim": ts(2025, 3, 1)} for i in range(160)]
    # Made-up unit name with accents, a comma and surrounding spaces.
    units = [{"id": 1, "sigla": " AB ", "nome": "Núcleo, \"Sul\" "}]
    t = snapshot(spark, unidades=units, planos_entregas=pe, planos_entregas_entregas=pee)
    back = reports.result_export(t, Params(), tempfile.mkdtemp(prefix="wa-exp-"))
    [r] = back.collect()
    assert r["unidade_sigla"] == " AB " and r["unidade_nome"] == "Núcleo, \"Sul\" "
    assert r["taxa_cumprimento_perc"] == "14.38" and r["proporcao_vence_no_periodo_perc"] == "100.0"
    assert r["total_cadastradas"] == "160"


def test_progress_stream_counts_each_record_once_across_restarts(spark):
    src = tempfile.mkdtemp(prefix="wa-stream-")
    schema = TABLE_SCHEMAS["planos_entregas_entregas_progressos"]
    # Made-up records: file 2 repeats record 1 and brings a record late for an earlier day.
    batches = [
        [{"id": 1, "plano_entrega_entrega_id": 9, "data_progresso": ts(2025, 1, 1), "progresso_realizado": dec(10)},
         {"id": 2, "plano_entrega_entrega_id": 8, "data_progresso": ts(2025, 1, 2), "progresso_realizado": dec(20)}],
        [{"id": 1, "plano_entrega_entrega_id": 9, "data_progresso": ts(2025, 1, 1), "progresso_realizado": dec(10)},
         {"id": 3, "plano_entrega_entrega_id": 8, "data_progresso": ts(2025, 1, 1), "progresso_realizado": dec(15)},
         {"id": 4, "plano_entrega_entrega_id": 8, "data_progresso": ts(2025, 1, 1), "progresso_realizado": None,
          "deleted_at": ts(2025, 2, 1)}],
        [{"id": 5, "plano_entrega_entrega_id": 9, "data_progresso": ts(2025, 1, 1), "progresso_realizado": None}],
    ]
    root = tempfile.mkdtemp(prefix="wa-agg-")
    for i, b in enumerate(batches):
        spark.createDataFrame(rows("planos_entregas_entregas_progressos", *b), schema).coalesce(1).write.parquet(
            os.path.join(src, f"part{i}"))
        # Each run restarts the query from its checkpoint and reads only new files.
        result = progress_stream.progress_stream_daily(spark, os.path.join(src, "part*"), root)
    got = {r["dia"].isoformat(): (r["registros"], r["entregas"], r["valor_medio"]) for r in result.collect()}
    assert got == {"2025-01-01": (3, 2, 12.5), "2025-01-02": (1, 1, 20.0)}


def test_files_of_one_run_are_counted_together(spark, tmp_path):
    """Also when the run before was stopped after receiving its files."""
    schema = TABLE_SCHEMAS["planos_entregas_entregas_progressos"]
    source, root = str(tmp_path / "source"), str(tmp_path / "root")
    agg = progress_stream.progress_aggregate(spark, root)

    def receive(days):
        for day in days:  # made-up records; each file repeats record 0
            records = [{"id": i, "plano_entrega_entrega_id": 1, "data_progresso": ts(2025, 1, 1)} for i in (0, day)]
            spark.createDataFrame(rows("planos_entregas_entregas_progressos", *records), schema).coalesce(1).write.parquet(
                os.path.join(source, f"part{day}"))

    receive(range(1, 4))
    agg.initialise()
    (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(source, "part*")).writeStream
     .foreachBatch(agg.receive).option("checkpointLocation", agg.checkpoint_path).trigger(availableNow=True).start().awaitTermination())
    receive(range(4, 6))
    [found] = progress_stream.progress_stream_daily(spark, os.path.join(source, "part*"), root).collect()
    assert (found["registros"], found["entregas"]) == (6, 1)
    assert spark.read.parquet(agg.result_path).count() == 1
