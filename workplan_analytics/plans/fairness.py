"""Whether grades depend on who grades whom and under which work regime."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workplan_analytics.functions.exact import rounded_ratio
from workplan_analytics.operators.populations import pt_evaluations, regime_name
from workplan_analytics.params import Params
from workplan_analytics.sources.tables import Tables

#: The type of evaluation in which employees are meant to grade themselves.
SELF_EVALUATION = "Autoavalia\u00e7\u00e3o"
#: All half-years on record; a change of regime shows only over years.
ALL_CYCLES = Params(dt.date(2023, 1, 1), dt.date(2026, 6, 30))


def mutual_evaluations(t: Tables, p: Params = Params()) -> DataFrame:
    """Employees who graded each other's work plans, or their own, at any time,
    beside the grades that they give to others.

    Evaluations are first added up for each evaluator and employee, so an
    evaluator with very many of them is no burden.
    """
    own_type = t.ta.where(F.col("nome") == SELF_EVALUATION).select(F.col("id").alias("tipo_avaliacao_id"))
    graded = (pt_evaluations(t, p, in_period=False).where("nota IS NOT NULL AND avaliador_id IS NOT NULL AND usuario_id IS NOT NULL")
              .join(own_type, "tipo_avaliacao_id", "left_anti"))
    pairs = graded.groupBy(F.col("avaliador_id").alias("de"), F.col("usuario_id").alias("para")).agg(
        F.count("*").alias("n"), F.sum("nota").alias("s"))
    others = pairs.where("de <> para").groupBy(F.col("de").alias("_de")).agg(F.sum("n").alias("n_all"), F.sum("s").alias("s_all"))
    # Grades to the employee themself are in neither total.
    rest = [F.when(F.col("de") == F.col("para"), F.lit(0)).otherwise(F.col(c)) for c in ("n", "s")]
    sides = pairs.join(others, F.col("de") == F.col("_de"), "left").select(
        "de", "para", "n", rounded_ratio("s", "n").alias("media"),
        rounded_ratio(F.col("s_all") - rest[1], F.col("n_all") - rest[0]).alias("demais"))
    a, b = sides.where("de <= para").alias("a"), sides.where("de >= para").alias("b")
    return a.join(b, (F.col("a.de") == F.col("b.para")) & (F.col("a.para") == F.col("b.de"))).select(
        F.col("a.de").alias("servidor_a"), F.col("a.para").alias("servidor_b"),
        F.col("a.n").alias("avaliacoes_ab"), F.col("a.media").alias("media_ab"), F.col("a.demais").alias("media_a_demais"),
        F.col("b.n").alias("avaliacoes_ba"), F.col("b.media").alias("media_ba"), F.col("b.demais").alias("media_b_demais"))


def regime_effect(t: Tables, p: Params = ALL_CYCLES) -> DataFrame:
    """How the same employees are graded under two work regimes, on average.

    Grades count relative to the mean of their unit, so neither strict units nor
    strong employees who prefer one regime blur the comparison.
    """
    graded = pt_evaluations(t, p).where("nota IS NOT NULL").groupBy("unidade_id", "usuario_id", "tipo_modalidade_id").agg(
        F.count("*").alias("n"), F.sum("nota").alias("s"))
    units = graded.groupBy(F.col("unidade_id").alias("_unit")).agg((F.sum("s") / F.sum("n")).alias("unit_mean"))
    relative = graded.where("usuario_id IS NOT NULL").join(units, F.col("unidade_id").eqNullSafe(F.col("_unit")))
    means = (regime_name(t, relative).withColumn("modalidade", F.trim("modalidade")).where("modalidade <> 'N.I.'")
             .groupBy("usuario_id", "modalidade").agg((F.sum(F.col("s") - F.col("n") * F.col("unit_mean")) / F.sum("n")).alias("m")))
    a = means.select("usuario_id", F.col("modalidade").alias("modalidade_a"), F.col("m").alias("m_a"))
    b = means.select("usuario_id", F.col("modalidade").alias("modalidade_b"), F.col("m").alias("m_b"))
    change = F.col("m_b") - F.col("m_a")
    return a.join(b, "usuario_id").where("modalidade_a < modalidade_b").groupBy("modalidade_a", "modalidade_b").agg(
        F.count("*").alias("servidores"), F.round(F.avg(change), 6).alias("diferenca_media"),
        F.round(F.stddev_samp(change) / F.sqrt(F.count("*")), 6).alias("erro_padrao"))
