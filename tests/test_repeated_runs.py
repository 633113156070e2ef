"""Jobs that publish or go on: what a reader sees after another run."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.builders import dec, snapshot, ts
from workplan_analytics import jobs
from workplan_analytics.params import Params
from workplan_analytics.plans import progress
from workplan_analytics.plans.reports import cycle_folder
from workplan_analytics.sources.ingest import load_ingested
from workplan_analytics.sources.versions import latest_version


def counts(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_progress_in_small_runs_equals_a_single_run(spark, tmp_path):
    rng = random.Random(5)
    records = [{"id": k, "plano_entrega_entrega_id": rng.choice([None, 99, 1, 1, 2, 3, 4]), "data_progresso": ts(2025, rng.randint(1, 12), 3),
                "created_at": ts(2025, 1 + k // 10, 1 + k % 10 // 2), "progresso_realizado": rng.choice([None, dec(k)])} for k in range(60)]
    deliveries = [{"id": k, "progresso_realizado": dec(500), "updated_at": ts(2025, 2 * k - 1, 1), "descricao": f"d{k}"} for k in (1, 2, 3, 4)]

    def tables(n):
        return snapshot(spark, planos_entregas_entregas=deliveries, planos_entregas_entregas_progressos=records[:n] + records[:n:7])

    target = str(tmp_path / "deliveries")
    for n in (0, 13, 14, 40, 40, 60):
        version = progress.upsert_progress(tables(n), target)
        assert latest_version(spark, target) == version
        assert counts(spark.read.parquet(f"{version}/atualizacoes")) == counts(progress.delivery_progress_merge(tables(n)))
    (tmp_path / "deliveries" / "v9999-stopped").mkdir()  # a run that was stopped before it was complete
    version = progress.upsert_progress(tables(60), target)
    assert counts(spark.read.parquet(f"{version}/atualizacoes")) == counts(progress.delivery_progress_merge(tables(60)))
    kept = spark.read.parquet(f"{version}/planos_entregas_entregas.parquet")
    assert {(r.id, r.descricao) for r in kept.collect()} == {(k, f"d{k}") for k in (1, 2, 3, 4)}
    quarantined = [r.id for r in spark.read.parquet(f"{target}/v*/quarentena").collect()]
    assert sorted(quarantined) == [r["id"] for r in records if r["plano_entrega_entrega_id"] in (None, 99) and r["progresso_realizado"] is not None]


@pytest.mark.parametrize("name", ["progress_stream_daily", "evaluation_stream_grades"])
def test_a_second_run_of_a_stream_counts_nothing_twice(spark, sf0001, tmp_path, name):
    first, second = (counts(getattr(jobs, name)(spark, sf0001, target=str(tmp_path / name))) for _ in range(2))
    assert first == second and first


def test_an_ingested_snapshot_is_read_like_any_other_and_replaced_as_a_whole(spark, sf0001, tmp_path):
    target = str(tmp_path / "snapshot")
    first = counts(jobs.snapshot_ingest(spark, sf0001, target))
    before = latest_version(spark, target)
    assert counts(jobs.snapshot_ingest(spark, sf0001, target)) == first and latest_version(spark, target) > before
    t = load_ingested(spark, target)
    written = {r[0]: r[4] for r in first}
    assert t.av.count() == written["avaliacoes"] == t.av.select(F.count_distinct("id")).first()[0]


def test_a_cycle_report_replaces_only_its_own_cycle(spark, sf0001, tmp_path):
    target, other = str(tmp_path / "reports"), Params(dt.date(2024, 1, 1), dt.date(2024, 12, 31))
    jobs.cycle_indicator_report(spark, sf0001, target=target)
    jobs.cycle_indicator_report(spark, sf0001, other, target)
    kept, replaced = latest_version(spark, cycle_folder(target, Params())), latest_version(spark, cycle_folder(target, other))
    jobs.cycle_indicator_report(spark, sf0001, other, target)
    assert latest_version(spark, cycle_folder(target, Params())) == kept and latest_version(spark, cycle_folder(target, other)) > replaced
