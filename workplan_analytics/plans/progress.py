"""Delivery progress history: the progress known on a given date, and the
upsert of newly recorded progress into the deliveries table.

Progress records arrive late (recorded weeks after their as-of date) and
may repeat; rows repeating an id are copies and count once. The winning
record of a delivery is the one with the greatest as-of date, then the
greatest recording time, then the greatest id, taken with an aggregate so a
delivery with very many records is reduced map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workplan_analytics.functions.exact import pct
from workplan_analytics.operators.populations import live_deliveries, owned_delivery_plans, valid_target
from workplan_analytics.params import Params
from workplan_analytics.sources.tables import Tables
from workplan_analytics.sources.versions import latest_version, mark_complete, new_version


def usable_records(t: Tables) -> DataFrame:
    """Live records with an as-of date and a value, one per id."""
    return (t.prog.filter(F.col("deleted_at").isNull() & F.col("data_progresso").isNotNull()
                          & F.col("progresso_realizado").isNotNull())
            .select("id", "plano_entrega_entrega_id", "data_progresso", "progresso_realizado", "created_at"))


def _winner() -> F.Column:
    return F.max(F.struct("data_progresso", "created_at", "id", "progresso_realizado"))


def delivery_progress_as_of(t: Tables, as_of: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """Each delivery's progress as known at the end of ``as_of``: records
    dated up to that day and recorded before the next day."""
    # As text: a Python datetime would be moved by the driver's time zone.
    next_day = F.lit((as_of + dt.timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    recs = (usable_records(t)
            .filter(F.col("plano_entrega_entrega_id").isNotNull()
                    & (F.to_date("data_progresso") <= F.lit(as_of))
                    & (F.col("created_at") < next_day))
            .dropDuplicates(["plano_entrega_entrega_id", "id"]))
    return (recs.groupBy("plano_entrega_entrega_id")
            .agg(_winner().alias("w"), F.count(F.lit(1)).alias("registros"))
            .select("plano_entrega_entrega_id", F.col("w.data_progresso").alias("data_progresso"),
                    F.col("w.progresso_realizado").alias("progresso_realizado"), "registros"))


def applicable_progress(t: Tables, records: DataFrame | None = None) -> DataFrame:
    """Per delivery, the winning record among those recorded after the
    delivery's last update (of all usable records, or of some)."""
    recs = (usable_records(t) if records is None else records).filter(F.col("plano_entrega_entrega_id").isNotNull())
    d = t.pee.select(F.col("id").alias("_did"), F.col("updated_at").alias("_upd"))
    applies = recs.join(d, recs["plano_entrega_entrega_id"] == d["_did"]).filter(F.col("created_at") > F.col("_upd"))
    return applies.groupBy("plano_entrega_entrega_id").agg(_winner().alias("w"))


def _with_winners(t: Tables, winners: DataFrame) -> DataFrame:
    d = t.pee.select("id", "progresso_realizado", "updated_at")
    j = d.join(winners, (d["id"] == winners["plano_entrega_entrega_id"]) & (F.col("w.created_at") > d["updated_at"]), "left")
    has = F.col("w").isNotNull()
    return j.select("id",
                    F.when(has, F.col("w.progresso_realizado")).otherwise(F.col("progresso_realizado"))
                    .alias("progresso_realizado"),
                    F.when(has, F.col("w.created_at")).otherwise(F.col("updated_at")).alias("updated_at"),
                    F.when(has, F.lit("progresso")).otherwise(F.lit("cadastro")).alias("fonte"))


def delivery_progress_merge(t: Tables) -> DataFrame:
    """Every delivery with its latest reported actual: the winning newer
    progress record when there is one ('progresso'), else the stored value
    ('cadastro'). Applying the same records again changes nothing."""
    return _with_winners(t, applicable_progress(t))


def unmatched_progress(t: Tables, records: DataFrame) -> DataFrame:
    """Records whose delivery id is NULL or names no delivery, one per id, with
    the reason, for quarantine."""
    d = t.pee.select(F.col("id").alias("_did"))
    unknown = records.join(d, records["plano_entrega_entrega_id"] == d["_did"], "left_anti").dropDuplicates(["id"])
    return unknown.withColumn(
        "motivo", F.when(F.col("plano_entrega_entrega_id").isNull(), "entrega nula").otherwise("entrega inexistente"))


def upsert_progress(t: Tables, target: str) -> str:
    """Brings the deliveries table under ``target`` up to date with the progress
    log and returns the new version's folder.

    A version holds the deliveries, the winning record of each, the quarantined
    new records and how far the log was read (``posicao``: the records of its
    last instant). It counts only once it is marked complete, all at once. The
    next run reads just the records after that position, so none is applied or
    quarantined twice, also after a stop; many small runs and a single one give
    the same table."""
    spark, before = t.spark, latest_version(t.spark, target)
    records, winners, position = usable_records(t), None, None
    if before:
        position = spark.read.parquet(f"{before}/posicao")
        last = position.agg(F.max("created_at")).first()[0]
        if last is not None:
            records = (records.where(F.col("created_at") >= F.lit(last.isoformat()).cast("timestamp_ntz"))
                       .join(position.select("id"), "id", "left_anti"))
        winners = spark.read.parquet(f"{before}/vencedores")
    version = new_version(target)
    new = applicable_progress(t, records)
    both = new if winners is None else new.unionByName(winners).groupBy("plano_entrega_entrega_id").agg(F.max("w").alias("w"))
    both.write.parquet(f"{version}/vencedores")
    _with_winners(t, spark.read.parquet(f"{version}/vencedores")).write.parquet(f"{version}/atualizacoes")
    updates = spark.read.parquet(f"{version}/atualizacoes").drop("fonte")
    t.pee.drop("progresso_realizado", "updated_at").join(updates, "id").select(*t.pee.columns).write.parquet(
        f"{version}/planos_entregas_entregas.parquet")
    unmatched_progress(t, records).write.parquet(f"{version}/quarentena")
    read = usable_records(t).select("created_at", "id")
    read = read if position is None else read.unionByName(position)
    read.join(read.agg(F.max("created_at").alias("created_at")), "created_at").distinct().write.parquet(f"{version}/posicao")
    mark_complete(spark, version)
    return version


def delivery_progress_lag(t: Tables) -> DataFrame:
    """Days between a progress record's date and its recording, rounded up:
    exact 50th, 95th and 99th percentiles and the maximum, overall and per unit
    of the delivery plan (NULL where a record leads to none). They tell how
    long a stream has to wait for late records.

    Records are counted per delay first, so the percentiles come from a short
    histogram, however many records a unit has."""
    a_day = 24 * 3600 * 1_000_000
    delay = F.ceil(F.timestamp_diff("MICROSECOND", F.col("data_progresso"), F.col("created_at")) / a_day).alias("dias")
    counts = (t.prog.filter("deleted_at IS NULL AND data_progresso IS NOT NULL AND created_at IS NOT NULL")
              .dropDuplicates(["id"]).groupBy("plano_entrega_entrega_id", delay).agg(F.count(F.lit(1)).alias("n")))
    deliveries = t.pee.select(F.col("id").alias("_did"), "plano_entrega_id")
    plans = t.pe.select(F.col("id").alias("_pid"), "unidade_id")
    per_unit = (counts.join(deliveries, counts["plano_entrega_entrega_id"] == deliveries["_did"], "left")
                .join(plans, F.col("plano_entrega_id") == F.col("_pid"), "left")
                .groupBy(F.lit("unidade").alias("nivel"), "unidade_id", "dias").agg(F.sum("n").alias("n")))
    overall = counts.groupBy(F.lit("geral").alias("nivel"), F.lit(None).cast(t.pe.schema["unidade_id"].dataType).alias("unidade_id"), "dias").agg(
        F.sum("n").alias("n"))
    group = Window.partitionBy("nivel", "unidade_id")
    ranked = (per_unit.unionByName(overall).withColumn("ate", F.sum("n").over(group.orderBy("dias")))
              .withColumn("total", F.sum("n").over(group)))
    return ranked.groupBy("nivel", "unidade_id").agg(
        F.sum("n").alias("registros"),
        *[F.min(F.when(100 * F.col("ate") >= q * F.col("total"), F.col("dias"))).alias(f"p{q}_dias") for q in (50, 95, 99)],
        F.max("dias").alias("max_dias"))


def completion_timeline(t: Tables, p: Params = Params()) -> DataFrame:
    """Per owner acronym and month-end of the period, how many valid deliveries
    had reached their target by what was recorded until then.

    A record counts from the first month-end by which it was both dated and
    recorded. Each delivery keeps its winning record of every month, and only
    changes of its state are added up, so the records are read once for all
    months and a delivery with very many of them leads to one row a month.
    """
    def month(day: F.Column) -> F.Column:
        return 12 * F.year(day) + F.month(day) - (12 * p.start.year + p.start.month)

    last = 12 * (p.end.year - p.start.year) + p.end.month - p.start.month
    known_from = F.greatest(month(F.greatest(F.to_date("data_progresso"), F.to_date("created_at"))), F.lit(0))
    by_month = (usable_records(t).where("created_at IS NOT NULL AND plano_entrega_entrega_id IS NOT NULL")
                .groupBy("plano_entrega_entrega_id", known_from.alias("m")).agg(_winner().alias("w")).where(F.col("m") <= last))
    deliveries = (live_deliveries(t, p).where(valid_target()).join(owned_delivery_plans(t, p), "plano_entrega_id")
                  .select("id", "progresso_esperado", "unidade_sigla"))
    history = Window.partitionBy("id").orderBy("m")
    done = (F.max("w").over(history)["progresso_realizado"] >= F.col("progresso_esperado")).cast("int")
    states = deliveries.join(by_month, F.col("id") == F.col("plano_entrega_entrega_id")).withColumn("done", done)
    changes = states.select("unidade_sigla", "m", F.lit(0).alias("valid"), (F.row_number().over(history) == 1).cast("int").alias("known"),
                            (F.col("done") - F.lag("done", 1, 0).over(history)).alias("done"))
    all_months = deliveries.groupBy("unidade_sigla").agg(F.count("*").alias("valid")).select(
        "unidade_sigla", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("m"), "valid", F.lit(0).alias("known"), F.lit(0).alias("done"))
    until = Window.partitionBy("unidade_sigla").orderBy("m")
    return (changes.unionByName(all_months).groupBy("unidade_sigla", "m").agg(*[F.sum(c).alias(c) for c in ("valid", "known", "done")])
            .select("unidade_sigla", F.last_day(F.add_months(F.lit(p.start), F.col("m"))).alias("fim_mes"), F.col("valid").alias("entregas_validas"),
                    F.sum("known").over(until).alias("entregas_com_registro"), F.sum("done").over(until).alias("entregas_concluidas"))
            .withColumn("taxa_cumprimento_perc", pct("entregas_concluidas", "entregas_validas")))
