"""Unit hierarchy: each unit's chain to its top unit, delivery completion and
grades rolled up over each unit's subtree, and grades for publication. Also the
hierarchy of deliveries that serve higher ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workplan_analytics.functions.exact import pct, rounded_ratio
from workplan_analytics.functions.predicates import band, live, overlaps
from workplan_analytics.operators.hierarchy import climb, loops, parent_links, subtree_totals, unlabelled
from workplan_analytics.operators.populations import (
    ALLOCATION_SCALE,
    allocations,
    grade_stats,
    is_complete,
    live_deliveries,
    merge_grade_stats,
    owned_delivery_plans,
    pt_evaluations,
    regime_name,
    valid_target,
)
from workplan_analytics.params import Params
from workplan_analytics.plans.evaluation import GRADE_BANDS, GRADE_DEFAULT, mean_grade
from workplan_analytics.session import stored
from workplan_analytics.sources.tables import Tables


def _unit_links(t: Tables) -> DataFrame:
    return stored(parent_links(t.un.select("id", "unidade_pai_id", F.coalesce("sigla", F.lit("N.I.")).alias("sigla")),
                               "unidade_pai_id", "sigla"), "unit-links")


def unit_hierarchy_paths(t: Tables) -> DataFrame:
    """Per unit: top unit id, depth, acronym path from the top down and
    whether the top's parent is dangling; NULL path for units whose chain
    loops."""
    paths = climb(_unit_links(t))
    parents = t.un.select(F.col("id").alias("_top"), F.col("unidade_pai_id").isNotNull().alias("_ausente"))
    return (paths.join(parents, paths["top"] == parents["_top"], "left")
            .select(F.col("node").alias("id"), F.col("top").alias("raiz_id"), F.col("steps").cast("int").alias("nivel"),
                    F.col("path").alias("caminho"), F.coalesce("_ausente", F.lit(False)).alias("pai_ausente")))


def unit_subtree_completion(t: Tables, p: Params = Params()) -> DataFrame:
    """Delivery completion of each unit together with every unit below it."""
    plans = t.pe.filter(live("deleted_at", p) & overlaps("data_inicio", "data_fim", p)).select(
        F.col("id").alias("_peid"), F.col("unidade_id").alias("owner"))
    per_plan = (live_deliveries(t, p).filter(valid_target()).groupBy("plano_entrega_id")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_complete()).alias("c")))
    per_owner = (per_plan.join(plans, per_plan["plano_entrega_id"] == plans["_peid"])
                 .groupBy("owner").agg(F.sum("n").alias("n"), F.sum("c").alias("c")))
    def add_up(rows: DataFrame, keys: list[str]) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("c").alias("c"))

    rolled = subtree_totals(_unit_links(t), per_owner.withColumnRenamed("owner", "node"), add_up)
    units = t.un.select("id", "sigla")
    return (rolled.join(units, rolled["node"] == units["id"])
            .select(F.col("node").alias("unidade_id"), F.col("sigla").alias("unidade_sigla"), F.col("n").alias("entregas_validas"),
                    F.col("c").alias("entregas_concluidas"), pct("c", "n", 2).alias("taxa_cumprimento_perc")))


def unit_rollup_grades(t: Tables, p: Params = Params()) -> DataFrame:
    """Grade statistics of the cycle's work-plan evaluations for each unit
    together with every unit below it. The mean is over evaluations, not over
    units; units without any evaluation in their subtree are left out."""
    per_unit = grade_stats(pt_evaluations(t, p), ["unidade_id"])
    rolled = subtree_totals(_unit_links(t), per_unit.withColumnRenamed("unidade_id", "node"), merge_grade_stats)
    units = t.un.select("id", "sigla")
    return (rolled.join(units, rolled["node"] == units["id"]).withColumn("media_nota_pt", mean_grade())
            .select(F.col("node").alias("unidade_id"), F.col("sigla").alias("unidade_sigla"),
                    F.col("total").alias("total_avaliacoes_pt"), "media_nota_pt", *[f"qtd_nota_{k}" for k in range(1, 6)],
                    band("media_nota_pt", GRADE_BANDS, GRADE_DEFAULT, p).alias("faixa_desempenho")))


def delivery_cascade(t: Tables, p: Params = Params()) -> DataFrame:
    """Deliveries that others serve, directly or through further ones: how deep
    and wide their tree is, how much of it was completed in the cycle and the
    hours planned on all of it. Deliveries whose chain runs into a loop have no
    top and are left out."""
    climbed = climb(stored(parent_links(t.pee.select("id", "entrega_pai_id"), "entrega_pai_id"), "delivery-links"))
    plans = owned_delivery_plans(t, p).select(F.col("plano_entrega_id").alias("_peid"))
    hours = allocations(t, p).groupBy(F.col("entrega_id").alias("_eid")).agg(F.sum("alocacao").alias("alocacao"))
    rows = t.pee.select("id", "unidade_id", "plano_entrega_id", (live("deleted_at", p) & valid_target()).alias("_valid"),
                        is_complete().alias("_complete"))
    tree = (climbed.where("top IS NOT NULL").join(rows, F.col("node") == F.col("id"))
            .join(plans, F.col("plano_entrega_id") == F.col("_peid"), "left").join(hours, F.col("id") == F.col("_eid"), "left"))
    valid = F.col("_valid") & F.col("_peid").isNotNull()
    return (tree.groupBy(F.col("top").alias("id_entrega"))
            .agg(F.max("steps").alias("niveis"), F.count("*").alias("entregas"), F.count_distinct("unidade_id").alias("unidades"),
                 F.count_if(valid).alias("entregas_validas"), F.count_if(valid & F.col("_complete")).alias("entregas_concluidas"),
                 F.coalesce(F.sum("alocacao"), F.lit(0)).alias("_alocacao"))
            .where("niveis > 0")
            .withColumn("horas_planejadas", rounded_ratio("_alocacao", F.lit(ALLOCATION_SCALE))).drop("_alocacao"))


def publishable_grades(t: Tables, p: Params = Params(), least: int = 5) -> DataFrame:
    """Mean work-plan grades per unit and regime that tell nothing about single
    people: a group of fewer than ``least`` employees joins the unit above.

    What a unit passes up are fewer than ``least`` employees for each regime, so
    little data moves. It goes level by level, as a unit's group is only known
    when all units below it have decided. Top units and units that are their own
    ancestors pass nothing up.
    """
    links = unlabelled(_unit_links(t))
    ring = loops(links, climb(links)).select("node", F.lit(True).alias("_ring"))
    cut = stored(links.join(ring, "node", "left").withColumn("parent", F.when(F.col("_ring").isNull(), F.col("parent"))).drop("_ring"),
                 "unit-links")
    levels = stored(climb(cut).select("node", "steps").join(cut.select("node", "parent"), "node"), "unit-levels")
    people = (pt_evaluations(t, p).where("nota IS NOT NULL AND usuario_id IS NOT NULL")
              .groupBy("unidade_id", "tipo_modalidade_id", "usuario_id").agg(F.count("*").alias("n"), F.sum("nota").alias("s")))
    columns = ["unidade_id", "modalidade", "usuario_id", "n", "s"]
    own = stored(regime_name(t, people).join(levels, F.col("unidade_id") == F.col("node")).select(*columns, "steps"), "grades-by-person")
    passed, published = own.select(*columns).limit(0), []
    for level in range(own.agg(F.coalesce(F.max("steps"), F.lit(0))).first()[0], -1, -1):
        here = stored(own.where(F.col("steps") == level).select(*columns).unionByName(passed)
                      .groupBy("unidade_id", "modalidade", "usuario_id").agg(F.sum("n").alias("n"), F.sum("s").alias("s")), "grades-of-level")
        groups = stored(here.groupBy("unidade_id", "modalidade").agg(
            F.count("*").alias("servidores"), F.sum("n").alias("avaliacoes"), F.sum("s").alias("s")), "groups-of-level")
        published.append(groups.where(F.col("servidores") >= least))
        small = groups.where(F.col("servidores") < least).select("unidade_id", "modalidade")
        passed = (here.join(small, ["unidade_id", "modalidade"], "left_semi")
                  .join(levels.where("parent IS NOT NULL"), F.col("unidade_id") == F.col("node"))
                  .select(F.col("parent").alias("unidade_id"), "modalidade", "usuario_id", "n", "s"))
    return reduce(DataFrame.unionByName, published).select(
        "unidade_id", "modalidade", "servidores", "avaliacoes", rounded_ratio("s", "avaliacoes").alias("media_nota"))
