"""Workload indicators: distinct deliveries per employee against the unit
mean, how many employees share each delivery, plus the link and work-plan
audits.

The population is the links (with a delivery key) of live work plans of
the cycle that name an employee. Link deletion is ignored and deliveries
are not looked up, so dangling delivery keys count. Links are reduced to
distinct (unit id, employee, delivery) triples before unit and employee
names are attached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workplan_analytics.functions.exact import pct, rounded_ratio
from workplan_analytics.functions.predicates import band
from workplan_analytics.operators.populations import (
    live_plans,
    plan_links,
    plans_in_period,
    with_employee,
    with_unit,
)
from workplan_analytics.params import Params
from workplan_analytics.sources.tables import Tables

# Position of an employee's delivery count against the unit's rounded mean.
ABOVE, BELOW, AT = "Acima da media", "Abaixo da media", "Na media"

# Owner-count bands of a delivery.
OWNER_BANDS = [("==", 1, "1 servidor"), ("==", 2, "2 servidores"), ("==", 3, "3 servidores")]
OWNER_DEFAULT = "4+ servidores"


def owner_band(c: Column | str, p: Params) -> Column:
    return band(c, OWNER_BANDS, OWNER_DEFAULT, p)


def assignment_triples(t: Tables, p: Params, keep_idle: bool = False) -> DataFrame:
    """Distinct (unidade_id, usuario_id, entrega_id) of the cycle's staffed
    plans; with ``keep_idle`` a plan without links keeps a NULL delivery."""
    plans = (plans_in_period(t, p).filter(F.col("usuario_id").isNotNull())
             .select("plano_trabalho_id", "unidade_id", "usuario_id"))
    links = (t.pte.filter(F.col("plano_entrega_entrega_id").isNotNull())
             .select(F.col("plano_trabalho_id").alias("_ptid"), F.col("plano_entrega_entrega_id").alias("entrega_id")))
    how = "left" if keep_idle else "inner"
    return (plans.join(links, plans["plano_trabalho_id"] == links["_ptid"], how)
            .select("unidade_id", "usuario_id", "entrega_id").distinct())


def _employee_workload(t: Tables, p: Params, keep_idle: bool) -> DataFrame:
    triples = with_unit(assignment_triples(t, p, keep_idle), t)
    per_emp = (triples.groupBy("unidade_sigla", "usuario_id")
               .agg(F.min("unidade_nome").alias("unidade_nome"),
                    F.count_distinct("entrega_id").alias("qtd_entregas_por_servidor")))
    means = per_emp.groupBy(F.col("unidade_sigla").alias("_sigla")).agg(
        rounded_ratio(F.sum("qtd_entregas_por_servidor"), F.count(F.lit(1)), 2).alias("media_entregas_por_servidor_unidade"))
    q, m = F.col("qtd_entregas_por_servidor"), F.col("media_entregas_por_servidor_unidade")
    position = F.when(q > m, ABOVE).when(q < m, BELOW).otherwise(AT)
    return (with_employee(per_emp, t)
            .join(means, F.col("unidade_sigla").eqNullSafe(F.col("_sigla")))
            .withColumn("posicao_relativa_media", position)
            .select("unidade_sigla", "unidade_nome", F.col("usuario_id").alias("id_servidor"), "nome_servidor",
                    "qtd_entregas_por_servidor", "media_entregas_por_servidor_unidade", "posicao_relativa_media"))


def workload_distribution(t: Tables, p: Params = Params()) -> DataFrame:
    """Distinct deliveries per employee within each unit acronym, against the
    acronym's mean (rounded to 2 decimals)."""
    return _employee_workload(t, p, keep_idle=False)


def workload_with_idle(t: Tables, p: Params = Params()) -> DataFrame:
    """``workload_distribution`` keeping employees whose plans have no
    linked delivery, counted as zero, also in the mean."""
    return _employee_workload(t, p, keep_idle=True)


def delivery_owners(t: Tables, p: Params) -> DataFrame:
    """Per (unit acronym, delivery id): distinct employees, the owner band
    and the smallest unit name; a delivery shared between acronyms counts in
    each with only that acronym's employees."""
    triples = with_unit(assignment_triples(t, p), t)
    return (triples.groupBy("unidade_sigla", "entrega_id")
            .agg(F.count_distinct("usuario_id").alias("qtd_servidores"),
                 F.min("unidade_nome").alias("unidade_nome"))
            .withColumn("tamanho_grupo_responsavel", owner_band("qtd_servidores", p)))


def responsibility_degree(t: Tables, p: Params = Params()) -> DataFrame:
    """Histogram per unit acronym of deliveries by number of distinct
    employees responsible for them."""
    owners = delivery_owners(t, p)
    hist = (owners.groupBy("unidade_sigla", "tamanho_grupo_responsavel")
            .agg(F.count(F.lit(1)).alias("total_entregas_na_categoria"),
                 F.min("unidade_nome").alias("_nome")))
    name = F.min("_nome").over(Window.partitionBy("unidade_sigla"))
    return (hist.withColumn("unidade_nome", name)
            .select("unidade_sigla", "unidade_nome", "tamanho_grupo_responsavel", "total_entregas_na_categoria"))


def top_loaded_employees(t: Tables, k: int = 20) -> DataFrame:
    """The k employees with most distinct deliveries over all their live
    plans (no period test), per (employee, name, unit acronym)."""
    plans = live_plans(t).select("plano_trabalho_id", "unidade_id", "usuario_id")
    links = (t.pte.filter(F.col("plano_entrega_entrega_id").isNotNull())
             .select(F.col("plano_trabalho_id").alias("_ptid"), F.col("plano_entrega_entrega_id").alias("entrega_id")))
    triples = (plans.join(links, plans["plano_trabalho_id"] == links["_ptid"])
               .select("unidade_id", "usuario_id", "entrega_id").distinct())
    labelled = with_employee(with_unit(triples, t), t)
    counts = (labelled.groupBy("usuario_id", "nome_servidor", "unidade_sigla")
              .agg(F.count_distinct("entrega_id").alias("qtd_entregas_vinculadas")))
    return (counts.orderBy(F.desc("qtd_entregas_vinculadas"), F.asc("unidade_sigla"),
                           F.asc_nulls_first("usuario_id"))
            .limit(k)
            .select(F.col("usuario_id").alias("id_servidor"), "nome_servidor", "unidade_sigla",
                    "qtd_entregas_vinculadas"))


def effort_fill_by_unit(t: Tables) -> DataFrame:
    """Per unit acronym, the share of links of live plans with a positive
    effort percentage."""
    links = plan_links(live_plans(t).select("plano_trabalho_id", "unidade_id"), t)
    per_unit = (links.groupBy("unidade_id")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("forca_trabalho") > 0).alias("filled")))
    agg = (with_unit(per_unit, t).groupBy("unidade_sigla")
           .agg(F.sum("n").alias("total_vinculos"), F.sum("filled").alias("com_forca_trabalho")))
    return (agg.withColumn("perc_preenchido", pct("com_forca_trabalho", "total_vinculos", 1)))


def overallocated_plans(t: Tables, p: Params = Params(), limit_pct: int = 100) -> DataFrame:
    """Plans of the cycle whose links' effort percentages add up to more than 100.

    Links are counted per delivery before they are counted per plan, each with a
    shuffle of its own, so no task holds the links of its plans several times.
    """
    links = (t.pte.filter(F.col("plano_entrega_entrega_id").isNotNull())
             .select("id", "plano_trabalho_id", "plano_entrega_entrega_id", "forca_trabalho")
             .dropDuplicates(["plano_trabalho_id", "id"]))
    per_delivery = links.groupBy("plano_trabalho_id", "plano_entrega_entrega_id").agg(
        F.count("id").alias("n"), F.sum(F.coalesce("forca_trabalho", F.lit(0))).alias("forca"))
    per_plan = (per_delivery.groupBy(F.col("plano_trabalho_id").alias("_ptid"))
                .agg(F.sum("n").alias("qtd_vinculos"), F.count(F.lit(1)).alias("qtd_entregas"),
                     F.sum("forca").cast("decimal(20,2)").alias("total_forca_trabalho"))
                .filter(F.col("total_forca_trabalho") > F.lit(limit_pct)))
    plans = plans_in_period(t, p).select("plano_trabalho_id", "unidade_id", "usuario_id").dropDuplicates(["plano_trabalho_id"])
    return (with_unit(plans.join(per_plan, plans["plano_trabalho_id"] == per_plan["_ptid"]), t)
            .select("plano_trabalho_id", "usuario_id", "unidade_sigla", "qtd_vinculos", "qtd_entregas",
                    "total_forca_trabalho"))


def duplicate_links(t: Tables) -> DataFrame:
    """Plan-delivery pairs recorded more than once, under several link ids
    or as exactly repeated rows."""
    rows = (t.pte.filter(F.col("plano_trabalho_id").isNotNull() & F.col("plano_entrega_entrega_id").isNotNull())
            .groupBy("plano_trabalho_id", "plano_entrega_entrega_id", "id")
            .agg(F.count(F.lit(1)).alias("n"), F.first("forca_trabalho").alias("forca_trabalho")))
    return (rows.groupBy("plano_trabalho_id", "plano_entrega_entrega_id")
            .agg(F.sum("n").alias("qtd_linhas"), F.count(F.lit(1)).alias("qtd_ids"),
                 F.sum(F.coalesce("forca_trabalho", F.lit(0))).cast("decimal(20,2)").alias("soma_forca_trabalho"))
            .filter(F.col("qtd_linhas") > 1))


def employee_reregistrations(t: Tables) -> DataFrame:
    """Registration numbers held by more than one employee id."""
    us = t.us.filter(F.col("matricula").isNotNull()).select("matricula", "id", "nome")
    groups = (us.groupBy("matricula")
              .agg(F.count_distinct("id").alias("qtd_ids"),
                   F.count_distinct("nome").alias("nomes_distintos"))
              .filter(F.col("qtd_ids") > 1))
    members = us.join(groups.select("matricula"), "matricula", "left_semi").select("matricula", "id").distinct()
    plans = t.pt.filter(F.col("usuario_id").isNotNull()).groupBy("usuario_id").agg(F.count(F.lit(1)).alias("n"))
    per_reg = (members.join(plans, members["id"] == plans["usuario_id"], "left")
               .groupBy("matricula")
               .agg(F.sort_array(F.collect_list("id")).alias("ids"),
                    F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("qtd_planos")))
    return (groups.join(per_reg, "matricula")
            .select("matricula", "qtd_ids", "ids", "nomes_distintos", "qtd_planos"))


# ---------------------------------------------------------------- audits


def _n(cond: Column, name: str) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint").alias(name)


def link_quality(t: Tables) -> DataFrame:
    """Profile of links (one per id): missing delivery key and NULL, zero or
    above-100 effort."""
    f = F.col("forca_trabalho")
    return (t.pte.select("id", "plano_entrega_entrega_id", "forca_trabalho").dropDuplicates(["id"])
            .agg(F.count(F.lit(1)).alias("total_vinculos"),
                 _n(F.col("plano_entrega_entrega_id").isNull(), "sem_id_entrega"),
                 _n(f.isNull(), "forca_trabalho_nula"),
                 _n(f == 0, "forca_trabalho_zero"),
                 _n(f > 100, "forca_trabalho_acima_100")))


def work_plan_quality(t: Tables) -> DataFrame:
    """Profile of all work plans: deleted, and missing employee, unit or dates."""
    return t.pt.agg(
        F.count(F.lit(1)).alias("total_planos"),
        _n(F.col("deleted_at").isNull(), "ativos"),
        _n(F.col("deleted_at").isNotNull(), "excluidos"),
        _n(F.col("usuario_id").isNull(), "sem_servidor"),
        _n(F.col("unidade_id").isNull(), "sem_unidade"),
        _n(F.col("data_inicio").isNull() | F.col("data_fim").isNull(), "sem_vigencia"))


def plans_by_year(t: Tables) -> DataFrame:
    """Live work plans per start year."""
    return (t.pt.filter(F.col("deleted_at").isNull() & F.col("data_inicio").isNotNull())
            .groupBy(F.year("data_inicio").cast("int").alias("ano_inicio"))
            .agg(F.count(F.lit(1)).alias("total_planos_ativos")))


def active_work_plans(t: Tables) -> DataFrame:
    """Distinct live work-plan ids, no period test."""
    return t.pt.filter(F.col("deleted_at").isNull()).agg(F.count_distinct("id").alias("total_planos_ativos"))


def active_units(t: Tables) -> DataFrame:
    """Distinct live unit ids."""
    return t.un.filter(F.col("deleted_at").isNull()).agg(F.count_distinct("id").alias("total_unidades"))
