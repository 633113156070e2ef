"""Cycle publication: all indicators of one evaluation cycle written as
tables and spreadsheet files, and the spreadsheet export of one indicator."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workplan_analytics.params import Params
from workplan_analytics.plans import audits, evaluation, execution, hours, regime, workload
from workplan_analytics.sources.export import export_csv, publish_csv, read_csv_as_text
from workplan_analytics.sources.tables import Tables
from workplan_analytics.sources.versions import mark_complete, new_version

# The thirteen outputs of the twelve indicators of a cycle, in publication order.
CYCLE_OUTPUTS = (
    ("regime_share", regime.regime_share),
    ("regime_share_by_unit", regime.regime_share_by_unit),
    ("delivery_completion", execution.delivery_completion),
    ("delivery_attainment", execution.delivery_attainment),
    ("attainment_score", execution.attainment_score),
    ("workload_distribution", workload.workload_distribution),
    ("responsibility_degree", workload.responsibility_degree),
    ("planned_hours", hours.planned_hours),
    ("planned_hours_share", hours.planned_hours_share),
    ("grade_summary", evaluation.grade_summary),
    ("inadequate_share", evaluation.inadequate_share),
    ("exceptional_share", evaluation.exceptional_share),
    ("evaluation_coherence", evaluation.evaluation_coherence),
)


def cycle_folder(root: str, p: Params) -> str:
    return posixpath.join(root.rstrip("/"), f"ciclo={p.start.isoformat()}_{p.end.isoformat()}")


def cycle_indicator_report(t: Tables, p: Params, root: str) -> tuple[str, DataFrame]:
    """Runs the pre-flight audit, then computes the thirteen outputs of the
    cycle and writes each as Parquet and as CSV with a header into a new
    version of the cycle's folder. Other cycles are untouched; the latest
    complete version of a cycle supersedes earlier ones.

    Returns the version folder and one row per output with its row count,
    read back from what was written.
    """
    t = t.sharing()
    version = new_version(cycle_folder(root, p))
    audits.publish_preflight(t, posixpath.join(version, "preflight_audit"))
    counts = []
    for name, query in CYCLE_OUTPUTS:
        table_path = posixpath.join(version, "tabelas", name)
        query(t, p).write.mode("errorifexists").parquet(table_path)
        written = t.spark.read.parquet(table_path)
        export_csv(written, posixpath.join(version, "csv", name), single_file=False)
        counts.append(written.agg(F.lit(name).alias("indicador"), F.count(F.lit(1)).alias("linhas")))
    mark_complete(t.spark, version)
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return version, out


# Fixed decimals of delivery_completion's rate columns in the spreadsheet.
COMPLETION_DECIMALS = {"proporcao_vence_no_periodo_perc": 1, "taxa_cumprimento_perc": 2}


def result_export(t: Tables, p: Params, root: str) -> DataFrame:
    """Exports delivery completion as a spreadsheet-ready CSV under ``root``
    and returns the file read back with every column as text."""
    df = execution.delivery_completion(t, p)
    folder = publish_csv(df.orderBy(F.desc("taxa_cumprimento_perc"), "unidade_sigla"), root, COMPLETION_DECIMALS)
    return read_csv_as_text(t.spark, folder, df.columns)
