"""Runnable jobs: each takes a SparkSession and a snapshot folder and returns
the query's DataFrame. Jobs about an evaluation cycle also take its ``Params``
(by default the 2025 cycle, 8 hours per business day, soft-deleted rows
excluded). Jobs that publish tables or go on from an earlier run keep them in
``target``, by default a folder of their own for each snapshot folder.

These are the entry points of the command line (``python -m
workplan_analytics``) and of scheduled runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workplan_analytics.params import Params
from workplan_analytics.plans import evaluation, execution, hours, regime, workload
from workplan_analytics.plans import insights
from workplan_analytics.plans import audits, catalogue, fairness, forecast, hierarchy, progress, reports, scorecard, trends
from workplan_analytics.session import output_folder
from workplan_analytics.sources.ingest import snapshot_ingest as _ingest
from workplan_analytics.streaming import evaluations as _ev_stream
from workplan_analytics.streaming import progress as _prog_stream
from workplan_analytics.sources.tables import Tables
from workplan_analytics.sources.versions import new_version


def _t(spark: SparkSession, path: str) -> Tables:
    return Tables(spark, path)


# Work regime
def regime_share(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return regime.regime_share(_t(spark, path), p)


def regime_share_by_unit(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return regime.regime_share_by_unit(_t(spark, path), p)


def regime_share_latest(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return regime.regime_share_latest(_t(spark, path), p)


def regime_share_headcount(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return regime.regime_share_headcount(_t(spark, path), p)


def regime_share_approx(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return regime.regime_share_approx(_t(spark, path), p)


def regime_catalog(spark: SparkSession, path: str) -> DataFrame:
    return regime.regime_catalog(_t(spark, path))


def regime_fill_rate(spark: SparkSession, path: str) -> DataFrame:
    return regime.regime_fill_rate(_t(spark, path))


def plans_by_regime(spark: SparkSession, path: str) -> DataFrame:
    return regime.plans_by_regime(_t(spark, path))


def regime_fill_by_unit(spark: SparkSession, path: str) -> DataFrame:
    return regime.regime_fill_by_unit(_t(spark, path))


# Delivery execution
def delivery_completion(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return execution.delivery_completion(_t(spark, path), p)


def delivery_attainment(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return execution.delivery_attainment(_t(spark, path), p)


def attainment_score(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return execution.attainment_score(_t(spark, path), p)


def completion_with_deleted(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return execution.completion_with_deleted(_t(spark, path), p)


def attainment_three_way(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return execution.attainment_three_way(_t(spark, path), p)


def attainment_score_weighted(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return execution.attainment_score_weighted(_t(spark, path), p)


def target_coverage(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return execution.target_coverage(_t(spark, path), p)


def period_comparison(spark: SparkSession, path: str) -> DataFrame:
    return execution.period_comparison(_t(spark, path))


def unit_report(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return execution.unit_report(_t(spark, path), p, ("SEDE",))


def unstaffed_deliveries(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return execution.unstaffed_deliveries(_t(spark, path), p)


def delivery_quality(spark: SparkSession, path: str) -> DataFrame:
    return execution.delivery_quality(_t(spark, path))


def delivery_preflight(spark: SparkSession, path: str) -> DataFrame:
    return execution.delivery_preflight(_t(spark, path))


def active_deliveries(spark: SparkSession, path: str) -> DataFrame:
    return execution.active_deliveries(_t(spark, path))


def preview_deliveries(spark: SparkSession, path: str) -> DataFrame:
    return execution.preview_deliveries(_t(spark, path))


def deliveries_with_unit(spark: SparkSession, path: str) -> DataFrame:
    return execution.deliveries_with_unit(_t(spark, path))


# Workload
def workload_distribution(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return workload.workload_distribution(_t(spark, path), p)


def workload_with_idle(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return workload.workload_with_idle(_t(spark, path), p)


def responsibility_degree(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return workload.responsibility_degree(_t(spark, path), p)


def top_loaded_employees(spark: SparkSession, path: str) -> DataFrame:
    return workload.top_loaded_employees(_t(spark, path))


def effort_fill_by_unit(spark: SparkSession, path: str) -> DataFrame:
    return workload.effort_fill_by_unit(_t(spark, path))


def overallocated_plans(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return workload.overallocated_plans(_t(spark, path), p)


def duplicate_links(spark: SparkSession, path: str) -> DataFrame:
    return workload.duplicate_links(_t(spark, path))


def employee_reregistrations(spark: SparkSession, path: str) -> DataFrame:
    return workload.employee_reregistrations(_t(spark, path))


def link_quality(spark: SparkSession, path: str) -> DataFrame:
    return workload.link_quality(_t(spark, path))


def work_plan_quality(spark: SparkSession, path: str) -> DataFrame:
    return workload.work_plan_quality(_t(spark, path))


def plans_by_year(spark: SparkSession, path: str) -> DataFrame:
    return workload.plans_by_year(_t(spark, path))


def active_work_plans(spark: SparkSession, path: str) -> DataFrame:
    return workload.active_work_plans(_t(spark, path))


def active_units(spark: SparkSession, path: str) -> DataFrame:
    return workload.active_units(_t(spark, path))


# Planned hours
def plan_business_hours(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return hours.plan_business_hours(_t(spark, path), p)


def planned_hours(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return hours.planned_hours(_t(spark, path), p)


def planned_hours_share(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return hours.planned_hours_share(_t(spark, path), p)


def planned_hours_extra_holidays(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return hours.planned_hours_extra_holidays(_t(spark, path), p)


def hours_share_by_delivery(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return hours.hours_share_by_delivery(_t(spark, path), p)


def unallocated_capacity(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return hours.unallocated_capacity(_t(spark, path), p)


def plan_hours_quantiles(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return hours.plan_hours_quantiles(_t(spark, path), p)


# Evaluation
def grade_summary(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return evaluation.grade_summary(_t(spark, path), p)


def inadequate_share(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return evaluation.inadequate_share(_t(spark, path), p)


def exceptional_share(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return evaluation.exceptional_share(_t(spark, path), p)


def not_executed_share(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return evaluation.not_executed_share(_t(spark, path), p)


def evaluation_coherence(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return evaluation.evaluation_coherence(_t(spark, path), p)


def units_missing_pe_evaluation(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return evaluation.units_missing_pe_evaluation(_t(spark, path), p)


def evaluation_type_catalog(spark: SparkSession, path: str) -> DataFrame:
    return evaluation.evaluation_type_catalog(_t(spark, path))


def grade_scale(spark: SparkSession, path: str) -> DataFrame:
    return evaluation.grade_scale(_t(spark, path))


def evaluations_by_type(spark: SparkSession, path: str) -> DataFrame:
    return evaluation.evaluations_by_type(_t(spark, path))


def sample_pt_evaluations(spark: SparkSession, path: str) -> DataFrame:
    return evaluation.sample_pt_evaluations(_t(spark, path))


def sample_pe_evaluations(spark: SparkSession, path: str) -> DataFrame:
    return evaluation.sample_pe_evaluations(_t(spark, path))


def grade_distribution(spark: SparkSession, path: str) -> DataFrame:
    return evaluation.grade_distribution(_t(spark, path))


# Combined diagnostics

def execution_diagnosis(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return insights.execution_diagnosis(_t(spark, path), p)


def grading_profile(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return insights.grading_profile(_t(spark, path), p)


def evaluation_diagnosis(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return insights.evaluation_diagnosis(_t(spark, path), p)


def grade_reliability(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return insights.grade_reliability(_t(spark, path), p)


def regime_vs_outcomes(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return insights.regime_vs_outcomes(_t(spark, path), p)


def execution_vs_evaluation(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return insights.execution_vs_evaluation(_t(spark, path), p)


def workload_vs_completion(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return insights.workload_vs_completion(_t(spark, path), p)


def ownership_vs_completion(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return insights.ownership_vs_completion(_t(spark, path), p)


def hours_vs_attainment(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return insights.hours_vs_attainment(_t(spark, path), p)


def concentration_vs_grade(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return insights.concentration_vs_grade(_t(spark, path), p)


def sole_owner_risk(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return insights.sole_owner_risk(_t(spark, path), p)


def consistency_report(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return insights.consistency_report(_t(spark, path), p)


# Hierarchy, progress history, snapshot audits and publication


def unit_hierarchy_paths(spark: SparkSession, path: str) -> DataFrame:
    return hierarchy.unit_hierarchy_paths(_t(spark, path))


def unit_subtree_completion(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return hierarchy.unit_subtree_completion(_t(spark, path), p)


def delivery_progress_as_of(spark: SparkSession, path: str) -> DataFrame:
    return progress.delivery_progress_as_of(_t(spark, path))


def delivery_progress_merge(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    version = progress.upsert_progress(_t(spark, path), target or output_folder(spark, "deliveries", path))
    return spark.read.parquet(f"{version}/atualizacoes")


def table_census(spark: SparkSession, path: str) -> DataFrame:
    return audits.table_census(_t(spark, path))


def preflight_audit(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    return audits.publish_preflight(_t(spark, path), new_version(target or output_folder(spark, "preflight-audit", path)))


def snapshot_ingest(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    _, stats = _ingest(spark, path, target or output_folder(spark, "snapshot", path))
    return stats


def cycle_indicator_report(spark: SparkSession, path: str, p: Params = Params(), target: str | None = None) -> DataFrame:
    _, counts = reports.cycle_indicator_report(_t(spark, path), p, target or output_folder(spark, "cycle-report", path))
    return counts


def result_export(spark: SparkSession, path: str, p: Params = Params(), target: str | None = None) -> DataFrame:
    return reports.result_export(_t(spark, path), p, target or output_folder(spark, "export", path))


def _file_as_stream_source(folder: str, table: str) -> str:
    # A glob that matches exactly the table's file, so the file source can
    # stream a single Parquet file.
    name = f"{table}.parquet"
    return f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}]"


def progress_stream_daily(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    source = _file_as_stream_source(path, "planos_entregas_entregas_progressos")
    return _prog_stream.progress_stream_daily(spark, source, target or output_folder(spark, "progress-stream", path))


def evaluation_stream_grades(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    source = _file_as_stream_source(path, "avaliacoes")
    return _ev_stream.evaluation_stream_grades(_t(spark, path), source, target or output_folder(spark, "evaluation-stream", path))


def delivery_completion_forecast(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return forecast.delivery_completion_forecast(_t(spark, path), p)


def unit_rollup_grades(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return hierarchy.unit_rollup_grades(_t(spark, path), p)


def delivery_progress_lag(spark: SparkSession, path: str) -> DataFrame:
    return progress.delivery_progress_lag(_t(spark, path))


def reference_audit(spark: SparkSession, path: str) -> DataFrame:
    return audits.reference_audit(_t(spark, path))


# Whole cycles
def evaluator_leniency(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return evaluation.evaluator_leniency(_t(spark, path), p)


def similar_delivery_names(spark: SparkSession, path: str) -> DataFrame:
    return catalogue.similar_delivery_names(_t(spark, path))


def completion_timeline(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return progress.completion_timeline(_t(spark, path), p)


def concurrent_work_plans(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return hours.concurrent_work_plans(_t(spark, path), p)


def workforce_sizing(spark: SparkSession, path: str) -> DataFrame:
    return hours.workforce_sizing(_t(spark, path))


def cycle_scorecard(spark: SparkSession, path: str, p: Params = scorecard.CURRENT_CYCLE) -> DataFrame:
    return scorecard.cycle_scorecard(_t(spark, path), p)


def evaluation_coverage(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return evaluation.evaluation_coverage(_t(spark, path), p)


def indicator_trends(spark: SparkSession, path: str) -> DataFrame:
    return trends.indicator_trends(_t(spark, path))


def mutual_evaluations(spark: SparkSession, path: str) -> DataFrame:
    return fairness.mutual_evaluations(_t(spark, path))


def regime_effect(spark: SparkSession, path: str, p: Params = fairness.ALL_CYCLES) -> DataFrame:
    return fairness.regime_effect(_t(spark, path), p)


def delivery_cascade(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return hierarchy.delivery_cascade(_t(spark, path), p)


def publishable_grades(spark: SparkSession, path: str, p: Params = Params()) -> DataFrame:
    return hierarchy.publishable_grades(_t(spark, path), p)
