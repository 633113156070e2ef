"""Evaluation indicators: grades given to work-plan cycle closings per unit
(mean, range, histogram, shares of the low and high grades) and the
coherence between work-plan and delivery-plan grades, plus the evaluation
audits.

Grades decode from the stored label to 1-5 (see ``functions.grades``);
labels that do not decode count in totals but not in means or histograms.
Evaluations repeating an id are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workplan_analytics.functions.exact import pct, rounded_ratio, rounded_units, units_to_double
from workplan_analytics.functions.grades import unquoted_label
from workplan_analytics.functions.predicates import band, due_in, live
from workplan_analytics.operators.effects import two_way_effects
from workplan_analytics.operators.populations import (
    grade_stats,
    live_evaluations,
    merge_grade_stats,
    pe_evaluations,
    pt_evaluations,
    with_unit,
)
from workplan_analytics.params import Params
from workplan_analytics.sources.tables import Tables

# Performance band of a unit's rounded mean grade.
GRADE_BANDS = [
    (">=", 4.5, "Excepcional"),
    (">=", 3.5, "Alto desempenho"),
    (">=", 2.5, "Adequado"),
    (">=", 1.5, "Inadequado"),
]
GRADE_DEFAULT = "Nao executado"

# Alert level of the share of low grades (grade 2, or grade 1).
ALERT_LEVELS = [(">=", 30, "Atencao critica"), (">=", 15, "Atencao moderada"), (">=", 5, "Observacao")]
ALERT_DEFAULT = "Baixa prevalencia"

# Recognition level of the share of grade 5.
RECOGNITION_LEVELS = [(">=", 40, "Reconhecimento elevado"), (">=", 20, "Desempenho diferenciado"),
                      (">=", 5, "Destaque pontual")]
RECOGNITION_DEFAULT = "Escala subutilizada"


def pt_grade_stats(t: Tables, p: Params) -> DataFrame:
    """Grade statistics of the cycle's work-plan evaluations per unit
    (acronym and name, 'N.I.' when missing), reduced on the unit id first."""
    per_id = t.once("unit-grades", p, lambda: grade_stats(pt_evaluations(t, p), ["unidade_id"]))
    return merge_grade_stats(with_unit(per_id, t), ["unidade_sigla", "unidade_nome"])


def mean_grade(total: str = "grade_sum", n: str = "n_graded") -> Column:
    return rounded_ratio(F.col(total), F.col(n), 2)


def grade_summary(t: Tables, p: Params = Params()) -> DataFrame:
    """Per unit, count, mean, range and 1-5 histogram of work-plan
    evaluation grades of plans in the cycle, with a performance band."""
    s = pt_grade_stats(t, p).withColumn("media_nota_pt", mean_grade())
    return (s.select("unidade_sigla", "unidade_nome", F.col("total").alias("total_avaliacoes_pt"), "media_nota_pt",
                     "nota_minima", "nota_maxima", *[f"qtd_nota_{k}" for k in range(1, 6)],
                     band("media_nota_pt", GRADE_BANDS, GRADE_DEFAULT, p).alias("faixa_desempenho")))


def _grade_share(t: Tables, p: Params, grade: int, qty: str, share: str, level: str,
                 rules: list, default: str) -> DataFrame:
    s = pt_grade_stats(t, p)
    return (s.select("unidade_sigla", "unidade_nome", F.col("total").alias("total_avaliacoes_pt"),
                     F.col(f"qtd_nota_{grade}").alias(qty))
            .withColumn(share, pct(qty, "total_avaliacoes_pt", 2))
            .withColumn(level, band(share, rules, default, p)))


def inadequate_share(t: Tables, p: Params = Params()) -> DataFrame:
    """Per unit, share of work-plan evaluations graded Inadequado (2), with
    an alert level; grade 1 is not included."""
    return _grade_share(t, p, 2, "qtd_inadequado", "perc_inadequado", "nivel_alerta", ALERT_LEVELS, ALERT_DEFAULT)


def not_executed_share(t: Tables, p: Params = Params()) -> DataFrame:
    """Per unit, share of work-plan evaluations graded Nao executado (1),
    the case the inadequate share leaves out."""
    return _grade_share(t, p, 1, "qtd_nao_executado", "perc_nao_executado", "nivel_alerta",
                        ALERT_LEVELS, ALERT_DEFAULT)


def exceptional_share(t: Tables, p: Params = Params()) -> DataFrame:
    """Per unit, share of work-plan evaluations graded Excepcional (5), with
    a recognition level."""
    return _grade_share(t, p, 5, "qtd_excepcional", "perc_excepcional", "nivel_reconhecimento",
                        RECOGNITION_LEVELS, RECOGNITION_DEFAULT)


def _side(ev: DataFrame, prefix: str) -> DataFrame:
    """Count and mean (in hundredths) per non-NULL unit id."""
    return (grade_stats(ev.filter(F.col("unidade_id").isNotNull()), ["unidade_id"])
            .select("unidade_id", F.col("total").alias(f"total_avaliacoes_{prefix}"),
                    rounded_units("grade_sum", "n_graded", 2).alias(f"_m_{prefix}")))


def evaluation_coherence(t: Tables, p: Params = Params()) -> DataFrame:
    """Per unit id with both sides, the gap between the mean work-plan grade
    and the mean delivery-plan grade (each rounded first), classified by
    size and direction."""
    pt_side = _side(pt_evaluations(t, p), "pt")
    pe_side = _side(pe_evaluations(t, p), "pe")
    gap = F.col("_m_pt") - F.col("_m_pe")
    j = pt_side.join(pe_side, "unidade_id").withColumn("_gap", gap)
    size = (F.when(F.abs("_gap") <= 100, "Coerente").when(F.abs("_gap") <= 200, "Divergencia moderada")
            .otherwise("Alta divergencia"))
    direction = F.when(F.col("_gap") > 0, "PT > PE").when(F.col("_gap") < 0, "PE > PT").otherwise("Sem diferenca")
    return (with_unit(j, t)
            .select("unidade_id", "unidade_sigla", "unidade_nome", "total_avaliacoes_pt",
                    units_to_double("_m_pt").alias("media_nota_pt"), "total_avaliacoes_pe",
                    units_to_double("_m_pe").alias("media_nota_pe"),
                    units_to_double(F.abs("_gap")).alias("diferenca_absoluta"),
                    units_to_double("_gap").alias("diferenca_direcional"),
                    size.alias("classificacao_coerencia"), direction.alias("direcao_divergencia")))


def units_missing_pe_evaluation(t: Tables, p: Params = Params(), reverse: bool = False) -> DataFrame:
    """Unit ids with work-plan evaluations in the cycle and no delivery-plan
    evaluation (a NULL id qualifies); ``reverse`` gives the converse."""
    pt_units = pt_evaluations(t, p).select("unidade_id").distinct()
    pe_units = pe_evaluations(t, p).select("unidade_id").distinct()
    left, right = (pe_units, pt_units) if reverse else (pt_units, pe_units)
    return left.join(right, "unidade_id", "left_anti")


# ---------------------------------------------------------------- audits


def evaluation_type_catalog(t: Tables) -> DataFrame:
    """Live evaluation types."""
    return t.ta.filter(F.col("deleted_at").isNull()).select("id", "nome", "descricao")


def grade_scale(t: Tables) -> DataFrame:
    """Every grade row with its stored label unquoted (not trimmed or folded)."""
    return t.tan.select("id", unquoted_label("nota").alias("nota_texto"), "descricao")


def _distinct_evaluations(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(["id"])


def evaluations_by_type(t: Tables) -> DataFrame:
    """Evaluations (deleted included) per type name, with live and deleted counts."""
    per_type = (_distinct_evaluations(t.av.select("id", "tipo_avaliacao_id", "deleted_at"))
                .groupBy("tipo_avaliacao_id")
                .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("deleted_at").isNull()).alias("ativos"),
                     F.count_if(F.col("deleted_at").isNotNull()).alias("excluidos")))
    types = t.ta.select(F.col("id").alias("_tid"), F.col("nome").alias("tipo_avaliacao"))
    return (per_type.join(types, per_type["tipo_avaliacao_id"] == types["_tid"])
            .groupBy("tipo_avaliacao")
            .agg(F.sum("total").alias("total"), F.sum("ativos").alias("ativos"), F.sum("excluidos").alias("excluidos")))


def _typed_grades(t: Tables, df: DataFrame) -> DataFrame:
    types = t.ta.select(F.col("id").alias("_tid"), F.col("nome").alias("tipo_avaliacao"))
    grades = t.tan.select(F.col("id").alias("_gid"), F.col("nota").alias("valor_nota"),
                          F.col("descricao").alias("descricao_nota"))
    return (df.join(types, df["tipo_avaliacao_id"] == types["_tid"])
            .join(grades, df["tipo_avaliacao_nota_id"] == grades["_gid"]).drop("_tid", "_gid"))


def _sample(t: Tables, key: str, n: int) -> DataFrame:
    rows = (live_evaluations(t).filter(F.col(key).isNotNull())
            .select("id", "tipo_avaliacao_id", "tipo_avaliacao_nota_id", "created_at"))
    return (_typed_grades(t, _distinct_evaluations(rows))
            .orderBy("id").limit(n)
            .select("id", "tipo_avaliacao", "valor_nota", "descricao_nota", "created_at"))


def sample_pt_evaluations(t: Tables, n: int = 20) -> DataFrame:
    """The n smallest ids of live work-plan evaluations with type and raw grade."""
    return _sample(t, "plano_trabalho_consolidacao_id", n)


def sample_pe_evaluations(t: Tables, n: int = 20) -> DataFrame:
    """The n smallest ids of live delivery-plan evaluations with type and raw grade."""
    return _sample(t, "plano_entrega_id", n)


def grade_distribution(t: Tables) -> DataFrame:
    """Live evaluations per (type, raw stored grade, grade description)."""
    per_ids = (_distinct_evaluations(live_evaluations(t).select("id", "tipo_avaliacao_id", "tipo_avaliacao_nota_id"))
               .groupBy("tipo_avaliacao_id", "tipo_avaliacao_nota_id").agg(F.count(F.lit(1)).alias("n")))
    return (_typed_grades(t, per_ids)
            .groupBy("tipo_avaliacao", "valor_nota", "descricao_nota")
            .agg(F.sum("n").alias("total_avaliacoes")))


def evaluator_leniency(t: Tables, p: Params = Params()) -> DataFrame:
    """How generous each evaluator of the cycle's work plans is, apart from how
    well the units they evaluate do: their mean grade, and the grade that they
    would give in an average unit. With few evaluations that is drawn towards
    the mean of all grades."""
    graded = pt_evaluations(t, p).where("avaliador_id IS NOT NULL AND nota IS NOT NULL")
    return two_way_effects(graded, "avaliador_id", "unidade_id", "nota").select(
        "avaliador_id", F.col("n").alias("avaliacoes"), (F.col("total") / F.col("n")).alias("media_notas"),
        (F.col("mean") + F.col("effect")).alias("nota_ajustada"))


def evaluation_coverage(t: Tables, p: Params = Params()) -> DataFrame:
    """Per unit acronym, how many work-plan cycles ('PT') and delivery plans
    ('PE') that closed in the period have an evaluation, and the median days
    until the first one. Evaluations are reduced to one row per closing or plan
    before the join, so repeated ones change nothing."""
    def first_evaluations(key: str) -> DataFrame:
        return live_evaluations(t, p).where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.min("created_at").alias("avaliado_em"))

    plans = t.pt.where(live("deleted_at", p)).select(F.col("id").alias("_pt"), "unidade_id")
    closings = t.ptc.where(live("deleted_at", p) & due_in("data_fim", p)).select("id", "data_fim", "plano_trabalho_id")
    pt = closings.join(plans, closings["plano_trabalho_id"] == plans["_pt"]).select("id", "data_fim", "unidade_id")
    pe = t.pe.where(live("deleted_at", p) & due_in("data_fim", p)).select("id", "data_fim", "unidade_id")
    sides = []
    for name, closed, key in (("PT", pt, "plano_trabalho_consolidacao_id"), ("PE", pe, "plano_entrega_id")):
        first = first_evaluations(key)
        sides.append(closed.join(first, closed["id"] == first["_key"], "left").select(
            F.lit(name).alias("dimensao"), "unidade_id", F.col("_key").isNotNull().alias("avaliado"),
            F.date_diff(F.to_date("avaliado_em"), F.to_date("data_fim")).alias("dias")))
    return (with_unit(sides[0].unionByName(sides[1]), t).groupBy("unidade_sigla", "dimensao")
            .agg(F.count("*").alias("encerrados"), F.count_if("avaliado").alias("avaliados"), F.median("dias").alias("mediana_dias"))
            .select("unidade_sigla", "dimensao", "encerrados", "avaliados", pct("avaliados", "encerrados").alias("perc_avaliado"), "mediana_dias"))
