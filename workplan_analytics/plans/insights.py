"""Combined diagnostics: indicators read together per unit (execution
profile, grading profile, evaluation diagnosis, reliability of grades) and
cross-indicator comparisons (regime against outcomes, workload and
ownership against completion, hours against attainment), plus a
per-acronym consistency report of the invariants the indicators keep.

Cut-offs the programme leaves to the analyst are parameters; their defaults
are the documented ones. Indicators are reduced to one row per acronym (or
unit) before they are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workplan_analytics.functions.exact import pct, rounded_ratio
from workplan_analytics.functions.predicates import band, live, overlaps
from workplan_analytics.operators.populations import (
    ALLOCATION_SCALE,
    RATIO_DIGITS,
    allocations,
    grade_stats,
    is_complete,
    live_deliveries,
    merge_grade_stats,
    pt_evaluations,
    ratio_units,
    valid_target,
    with_unit,
)
from workplan_analytics.params import Params
from workplan_analytics.plans import evaluation, execution, hours, regime, workload
from workplan_analytics.sources.tables import Tables


def _hundredths(c: Column | str) -> Column:
    """A value rounded to 2 decimals, as a whole number of hundredths."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col * F.lit(100)).cast("bigint")


def _mean_of_rounded(c: str) -> Column:
    """Unweighted mean of 2-decimal values, exact, rounded half away from zero."""
    return rounded_ratio(F.sum(_hundredths(c)), F.count(F.col(c)) * F.lit(100), 2)


def execution_diagnosis(t: Tables, p: Params = Params(), high_rate: float = 90, over_score: float = 110,
                        high_score: float = 90, low_rate: float = 50, partial_score: float = 70,
                        low_score: float = 50, mid_rate_low: float = 50, mid_rate_high: float = 70) -> DataFrame:
    """Completion rate and attainment score of each owner acronym read
    together as an execution profile."""
    c = execution.delivery_completion(t, p).select("unidade_sigla", "total_no_ciclo", "taxa_cumprimento_perc")
    s = execution.attainment_score(t, p).select(F.col("unidade_sigla").alias("_s"), "score_atingimento_perc")
    j = c.join(s, c["unidade_sigla"].eqNullSafe(s["_s"])).drop("_s")
    r, sc = F.col("taxa_cumprimento_perc"), F.col("score_atingimento_perc")
    diag = (F.when((r >= high_rate) & (sc > over_score), "Metas subestimadas")
            .when((r >= high_rate) & (sc >= high_score), "Execucao consistente")
            .when((r < low_rate) & (sc >= partial_score), "Execucao parcial generalizada")
            .when((r < low_rate) & (sc < low_score), "Subexecucao real")
            .when((r >= mid_rate_low) & (r < mid_rate_high) & (sc >= high_score), "Distribuicao bimodal")
            .otherwise("Outro"))
    return (j.withColumn("diagnostico", diag)
            .select("unidade_sigla", "total_no_ciclo", "taxa_cumprimento_perc", "score_atingimento_perc",
                    "diagnostico"))


def grading_profile(t: Tables, p: Params = Params(), high_inadequate: float = 15,
                    high_exceptional: float = 20) -> DataFrame:
    """Inadequate and exceptional grade shares of each unit combined into a
    grading-scale usage profile."""
    s = evaluation.pt_grade_stats(t, p)
    s = (s.withColumn("perc_inadequado", pct("qtd_nota_2", "total", 2))
         .withColumn("perc_excepcional", pct("qtd_nota_5", "total", 2)))
    hi_i = F.col("perc_inadequado") >= high_inadequate
    hi_e = F.col("perc_excepcional") >= high_exceptional
    profile = (F.when(~hi_i & hi_e, "Diferenciado").when(hi_i & hi_e, "Polarizado")
               .when(hi_i & ~hi_e, "Problematico").otherwise("Conservador"))
    return (s.select("unidade_sigla", "unidade_nome", F.col("total").alias("total_avaliacoes_pt"),
                     "perc_inadequado", "perc_excepcional", profile.alias("perfil")))


def evaluation_diagnosis(t: Tables, p: Params = Params(), high_mean: float = 3.5, high_exceptional: float = 20,
                         coherent_gap: float = 1, lenient_gap: float = 2, pro_forma_band: float = 0.25,
                         low_mean: float = 2.5) -> DataFrame:
    """Mean grade, exceptional share and coherence gap of each unit read
    together, to tell real excellence from leniency and pro-forma grading."""
    coh = evaluation.evaluation_coherence(t, p).select(
        "unidade_id", "unidade_sigla", "unidade_nome", "media_nota_pt", "diferenca_direcional")
    exc = evaluation.exceptional_share(t, p).select(
        F.col("unidade_sigla").alias("_sg"), F.col("unidade_nome").alias("_nm"), "perc_excepcional")
    j = coh.join(exc, (coh["unidade_sigla"] == exc["_sg"]) & (coh["unidade_nome"] == exc["_nm"]), "left")
    m, x, d = F.col("media_nota_pt"), F.col("perc_excepcional"), F.col("diferenca_direcional")
    ad = F.abs(d)
    diag = (F.when((m >= high_mean) & (x >= high_exceptional) & (ad <= coherent_gap), "Excelencia genuina")
            .when((m >= high_mean) & (x >= high_exceptional) & (d > lenient_gap), "Avaliacao por cordialidade")
            .when((F.abs(m - 3) <= pro_forma_band) & (x == 0) & (ad <= pro_forma_band), "Uso pro forma")
            .when((m < low_mean) & (x == 0) & ((ad <= coherent_gap) | (d < 0)), "Problemas reconhecidos")
            .when((m >= low_mean) & (m < high_mean) & (x < high_exceptional) & (ad <= coherent_gap),
                  "Desempenho medio consistente")
            .otherwise("Outro"))
    return (j.select("unidade_id", "unidade_sigla", "unidade_nome", "media_nota_pt", "perc_excepcional",
                     "diferenca_direcional", diag.alias("diagnostico")))


def grade_reliability(t: Tables, p: Params = Params(), concentration: float = 0.9,
                      min_evaluations: int = 5) -> DataFrame:
    """Flags fragile grade results per unit: a single grade used, most
    grades on one value, or too few evaluations."""
    s = evaluation.pt_grade_stats(t, p)
    qty = [F.col(f"qtd_nota_{k}") for k in range(1, 6)]
    decoded = qty[0] + qty[1] + qty[2] + qty[3] + qty[4]
    largest = F.greatest(*qty)
    return (s.withColumn("avaliacoes_decodificadas", decoded)
            .select("unidade_sigla", "unidade_nome", F.col("total").alias("total_avaliacoes_pt"),
                    "avaliacoes_decodificadas",
                    (F.col("total") - F.col("avaliacoes_decodificadas")).alias("nao_decodificadas"),
                    F.coalesce(F.col("nota_minima") == F.col("nota_maxima"), F.lit(False)).alias("nota_unica"),
                    F.when(F.col("avaliacoes_decodificadas") > 0,
                           largest * F.lit(100) >= F.col("avaliacoes_decodificadas") * F.lit(round(concentration * 100)))
                    .otherwise(F.lit(False)).alias("concentracao_90"),
                    (F.col("total") < min_evaluations).alias("poucas_avaliacoes")))


def regime_vs_outcomes(t: Tables, p: Params = Params()) -> DataFrame:
    """Completion, attainment, workload and grades averaged over the units
    whose dominant work regime is the same."""
    by_unit = regime.regime_share_by_unit(t, p)
    dominant = (by_unit.groupBy("unidade_sigla")
                .agg(F.min(F.struct((-F.col("total_servidores")).alias("k"), F.col("modalidade"))).alias("m"))
                .select("unidade_sigla", F.col("m.modalidade").alias("modalidade_dominante")))
    rate = execution.delivery_completion(t, p).select("unidade_sigla", "taxa_cumprimento_perc")
    score = execution.attainment_score(t, p).select("unidade_sigla", "score_atingimento_perc")
    load = (workload.workload_distribution(t, p).groupBy("unidade_sigla")
            .agg(F.first("media_entregas_por_servidor_unidade").alias("media_entregas")))
    per_sigla = (dominant.join(rate, "unidade_sigla", "left").join(score, "unidade_sigla", "left")
                 .join(load, "unidade_sigla", "left"))
    main = per_sigla.groupBy("modalidade_dominante").agg(
        F.count(F.lit(1)).alias("qtd_unidades"),
        _mean_of_rounded("taxa_cumprimento_perc").alias("media_taxa_cumprimento"),
        _mean_of_rounded("score_atingimento_perc").alias("media_score_atingimento"),
        _mean_of_rounded("media_entregas").alias("media_entregas_por_servidor"))
    grades = (evaluation.grade_summary(t, p).select("unidade_sigla", "media_nota_pt")
              .join(dominant, "unidade_sigla")
              .groupBy("modalidade_dominante").agg(_mean_of_rounded("media_nota_pt").alias("media_nota_pt")))
    return (main.join(grades, "modalidade_dominante", "left")
            .select("modalidade_dominante", "qtd_unidades", "media_taxa_cumprimento", "media_score_atingimento",
                    "media_entregas_por_servidor", "media_nota_pt"))


def _grade_by_sigla(t: Tables, p: Params) -> DataFrame:
    """Work-plan evaluation count and mean grade per acronym, all unit names together."""
    s = merge_grade_stats(evaluation.pt_grade_stats(t, p), ["unidade_sigla"])
    return s.select("unidade_sigla", F.col("total").alias("total_avaliacoes_pt"),
                    rounded_ratio("grade_sum", "n_graded", 2).alias("media_nota_pt"))


def execution_vs_evaluation(t: Tables, p: Params = Params()) -> DataFrame:
    """Acronym scorecard: completion beside mean work-plan grade and the
    largest evaluation coherence gap."""
    c = (execution.delivery_completion(t, p).filter(F.col("unidade_sigla").isNotNull())
         .select("unidade_sigla", "taxa_cumprimento_perc", "grupo_performance"))
    g = _grade_by_sigla(t, p).filter(F.col("unidade_sigla").isNotNull())
    gap = (evaluation.evaluation_coherence(t, p).filter(F.col("unidade_sigla").isNotNull())
           .groupBy("unidade_sigla").agg(F.max("diferenca_absoluta").alias("maior_diferenca_absoluta")))
    return (c.join(g, "unidade_sigla", "full").join(gap, "unidade_sigla", "full")
            .select("unidade_sigla", "taxa_cumprimento_perc", "grupo_performance", "total_avaliacoes_pt",
                    "media_nota_pt", "maior_diferenca_absoluta"))


def _valid_deliveries(t: Tables, p: Params) -> DataFrame:
    """Live deliveries with target > 0 in live delivery plans overlapping
    the period, with completion flag and attainment ratio."""
    plans = t.pe.filter(live("deleted_at", p) & overlaps("data_inicio", "data_fim", p)).select(
        F.col("id").alias("_peid"))
    d = live_deliveries(t, p).filter(valid_target())
    return (d.join(plans, d["plano_entrega_id"] == plans["_peid"], "left_semi")
            .select(F.col("id").alias("entrega_id"), is_complete().alias("concluida"), ratio_units().alias("ratio")))


def workload_vs_completion(t: Tables, p: Params = Params()) -> DataFrame:
    """Completion and attainment of the deliveries employees work on, by the
    employee's position against the unit's mean workload."""
    positions = workload.workload_distribution(t, p).select(
        "unidade_sigla", F.col("id_servidor").alias("usuario_id"), "posicao_relativa_media")
    pairs = (with_unit(workload.assignment_triples(t, p), t)
             .select("unidade_sigla", "usuario_id", "entrega_id").distinct())
    kept = (pairs.join(positions, ["unidade_sigla", "usuario_id"])
            .join(_valid_deliveries(t, p), "entrega_id"))
    stats = kept.groupBy("posicao_relativa_media").agg(
        F.count(F.lit(1)).alias("qtd_pares_validos"),
        F.count_if("concluida").alias("qtd_pares_concluidos"),
        F.sum("ratio").alias("_ratio"))
    people = positions.groupBy("posicao_relativa_media").agg(F.count(F.lit(1)).alias("qtd_servidores"))
    out = people.join(stats, "posicao_relativa_media", "left")
    score = rounded_ratio(F.col("_ratio") * F.lit(100),
                          F.col("qtd_pares_validos").cast("decimal(38,0)") * F.lit(10**RATIO_DIGITS), 2)
    return (out.select("posicao_relativa_media", "qtd_servidores",
                       F.coalesce("qtd_pares_validos", F.lit(0)).alias("qtd_pares_validos"),
                       F.coalesce("qtd_pares_concluidos", F.lit(0)).alias("qtd_pares_concluidos"),
                       pct("qtd_pares_concluidos", "qtd_pares_validos", 2).alias("taxa_cumprimento_perc"),
                       score.alias("score_atingimento_perc")))


def ownership_vs_completion(t: Tables, p: Params = Params()) -> DataFrame:
    """Completion rate of deliveries by how many employees share them."""
    owners = workload.delivery_owners(t, p).select("unidade_sigla", "entrega_id", "tamanho_grupo_responsavel")
    kept = owners.join(_valid_deliveries(t, p), "entrega_id")
    return (kept.groupBy("tamanho_grupo_responsavel")
            .agg(F.count(F.lit(1)).alias("qtd_entregas"), F.count_if("concluida").alias("qtd_concluidas"))
            .withColumn("taxa_cumprimento_perc", pct("qtd_concluidas", "qtd_entregas", 2)))


# Planned-hours buckets, by upper bound in hours (inclusive).
HOUR_BUCKETS = ((40, "1-40 h"), (160, "41-160 h"), (480, "161-480 h"))
HOUR_BUCKET_ZERO, HOUR_BUCKET_TOP = "0 h", "481+ h"


def hours_vs_attainment(t: Tables, p: Params = Params(), buckets=HOUR_BUCKETS) -> DataFrame:
    """Attainment of deliveries due in the period by buckets of the planned
    hours allocated to them."""
    due = execution.delivery_attainment(t, p).select("id_entrega", "taxa_atingimento_perc", "status_entrega")
    alloc = (allocations(t, p).groupBy(F.col("entrega_id").alias("id_entrega"))
             .agg(F.sum("alocacao").alias("alocacao")))
    j = due.join(alloc, "id_entrega", "left").withColumn(
        "alocacao", F.coalesce(F.col("alocacao"), F.lit(0).cast("decimal(38,0)")))
    a = F.col("alocacao")
    bucket = F.when(a == 0, HOUR_BUCKET_ZERO)
    for upper, label in buckets:
        bucket = bucket.when(a <= F.lit(upper * ALLOCATION_SCALE), label)
    bucket = bucket.otherwise(HOUR_BUCKET_TOP)
    done = F.col("status_entrega").isin("Concluida", "Superexecutada")
    return (j.withColumn("faixa_horas", bucket).groupBy("faixa_horas")
            .agg(F.count(F.lit(1)).alias("qtd_entregas"),
                 _mean_of_rounded("taxa_atingimento_perc").alias("media_taxa_atingimento"),
                 F.count_if(done).alias("qtd_concluidas"))
            .withColumn("perc_concluidas", pct("qtd_concluidas", "qtd_entregas", 2)))


def concentration_vs_grade(t: Tables, p: Params = Params(), threshold: float = 50) -> DataFrame:
    """The largest single delivery name's share of an acronym's capacity,
    flagged over 50%, beside the acronym's mean work-plan grade."""
    share = (hours.planned_hours_share(t, p).groupBy("unidade_sigla")
             .agg(F.max("proporcao_horas_perc").alias("maior_proporcao_horas_perc")))
    grades = _grade_by_sigla(t, p).select("unidade_sigla", "media_nota_pt")
    return (share.join(grades, "unidade_sigla", "left")
            .select("unidade_sigla", "maior_proporcao_horas_perc",
                    (F.col("maior_proporcao_horas_perc") > threshold).alias("concentrada"), "media_nota_pt"))


def sole_owner_risk(t: Tables, p: Params = Params()) -> DataFrame:
    """Per employee, deliveries they alone carry in their acronym, the hours
    planned on them and whether they are also above the unit's mean workload."""
    triples = with_unit(workload.assignment_triples(t, p), t).select("unidade_sigla", "entrega_id", "usuario_id")
    sole = (workload.delivery_owners(t, p).filter(F.col("qtd_servidores") == 1)
            .select("unidade_sigla", "entrega_id"))
    exclusive = triples.join(sole, ["unidade_sigla", "entrega_id"]).distinct()
    alloc = (with_unit(allocations(t, p).filter(F.col("usuario_id").isNotNull())
                       .select("unidade_id", "usuario_id", "entrega_id", "alocacao"), t)
             .groupBy("unidade_sigla", "usuario_id", "entrega_id").agg(F.sum("alocacao").alias("alocacao")))
    per_emp = (exclusive.join(alloc, ["unidade_sigla", "usuario_id", "entrega_id"], "left")
               .groupBy("unidade_sigla", "usuario_id")
               .agg(F.count(F.lit(1)).alias("qtd_entregas_exclusivas"),
                    F.coalesce(F.sum("alocacao"), F.lit(0).cast("decimal(38,0)")).alias("alocacao")))
    wl = workload.workload_distribution(t, p).select(
        "unidade_sigla", F.col("id_servidor").alias("usuario_id"), "nome_servidor", "posicao_relativa_media")
    return (per_emp.join(wl, ["unidade_sigla", "usuario_id"], "left")
            .select("unidade_sigla", F.col("usuario_id").alias("id_servidor"), "nome_servidor",
                    "qtd_entregas_exclusivas",
                    rounded_ratio("alocacao", F.lit(ALLOCATION_SCALE), 2).alias("horas_exclusivas"),
                    F.coalesce(F.col("posicao_relativa_media") == workload.ABOVE, F.lit(False)).alias("sobrecarregado")))


def consistency_report(t: Tables, p: Params = Params()) -> DataFrame:
    """Per acronym, pass or fail on the invariants between indicators; a
    check is NULL when an input it needs is missing. Deliveries, links and
    evaluations are reduced once and read by all checks."""
    t = t.sharing()
    c = execution.delivery_completion(t, p).select(
        "unidade_sigla", F.col("total_no_ciclo").alias("c_total"), "total_cadastradas", "taxa_cumprimento_perc")
    s = execution.attainment_score(t, p).select(
        "unidade_sigla", F.col("total_no_ciclo").alias("s_total"), "score_atingimento_perc")
    share = hours.planned_hours_share(t, p)
    ph = (hours.planned_hours(t, p).groupBy("unidade_sigla", "nome_entrega")
          .agg(F.sum(_hundredths("total_horas_planejadas_entrega")).alias("_ph"), F.count(F.lit(1)).alias("_n")))
    hours_ok = (share.select("unidade_sigla", "nome_entrega", _hundredths("horas_planejadas_entrega").alias("_sh"))
                .join(ph, ["unidade_sigla", "nome_entrega"], "left")
                .groupBy("unidade_sigla")
                .agg(F.bool_and(F.coalesce(F.abs(F.col("_sh") - F.col("_ph")) <= F.col("_n"), F.lit(False)))
                     .alias("horas_batem")))
    shares_ok = (share.groupBy("unidade_sigla")
                 .agg((F.sum(_hundredths("proporcao_horas_perc")) <= F.lit(10000) + F.count(F.lit(1)))
                      .alias("proporcoes_ate_100")))
    hist = (evaluation.grade_summary(t, p).groupBy("unidade_sigla")
            .agg(F.bool_and(sum(F.col(f"qtd_nota_{k}") for k in range(1, 6)) == F.col("total_avaliacoes_pt"))
                 .alias("histograma_completo")))
    keys = (c.select("unidade_sigla").union(s.select("unidade_sigla")).union(shares_ok.select("unidade_sigla"))
            .union(hist.select("unidade_sigla")).filter(F.col("unidade_sigla").isNotNull()).distinct())
    j = (keys.join(c, "unidade_sigla", "left").join(s, "unidade_sigla", "left")
         .join(hours_ok, "unidade_sigla", "left").join(shares_ok, "unidade_sigla", "left")
         .join(hist, "unidade_sigla", "left"))
    return (j.select("unidade_sigla",
                     (F.col("c_total") == F.col("s_total")).alias("mesmo_total_no_ciclo"),
                     (_hundredths("score_atingimento_perc") >= _hundredths("taxa_cumprimento_perc") - 1)
                     .alias("score_maior_taxa"),
                     (F.col("total_cadastradas") >= F.col("c_total")).alias("cadastradas_maior_ciclo"),
                     "horas_batem", "proporcoes_ate_100", "histograma_completo"))
