"""Business-day calendar of a period and business days of clipped intervals.

A business day is a weekday that is not one of the fixed national holidays
below, nor a movable holiday of the cycle or of the caller. The calendar has one row per day
of the period, so Spark knows its size and broadcasts it unless the period is
extremely long.

Business days of [lo, hi] inside the period come from two equi-lookups on
the calendar's running count, ``through(hi) - before(lo)``, instead of a
range join of intervals against days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workplan_analytics.params import Params

# Fixed national holidays, as month-day, observed every year.
FIXED_HOLIDAYS = ("01-01", "04-21", "05-01", "09-07", "10-12", "11-02", "11-15", "11-20", "12-25")


def is_business_day(day: Column, extra_holidays: Iterable[dt.date] = ()) -> Column:
    """Weekday (not Saturday or Sunday) that is no fixed or extra holiday."""
    cond = ~F.dayofweek(day).isin(1, 7) & ~F.date_format(day, "MM-dd").isin(*FIXED_HOLIDAYS)
    extra = sorted(set(extra_holidays))
    if extra:
        cond = cond & ~day.isin(*[F.lit(d) for d in extra])
    return cond


def business_calendar(spark: SparkSession, p: Params,
                      extra_holidays: Iterable[dt.date] = ()) -> DataFrame:
    """One row per day of the period: dia, util (0/1), through, before.

    ``through`` counts business days from the period start up to and
    including the day; ``before`` up to the day before.
    """
    n_days = (p.end - p.start).days + 1
    days = spark.range(0, n_days, 1, numPartitions=1).select(
        F.date_add(F.lit(p.start), F.col("id").cast("int")).alias("dia"))
    util = is_business_day(F.col("dia"), {*extra_holidays, *p.holidays}).cast("int")
    running = Window.orderBy("dia").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.withColumn("util", util)
            .withColumn("through", F.sum("util").over(running))
            .withColumn("before", F.col("through") - F.col("util")))


def with_business_span(df: DataFrame, spark: SparkSession, p: Params,
                       start: str = "data_inicio", end: str = "data_fim",
                       extra_holidays: Iterable[dt.date] = ()) -> DataFrame:
    """Adds ``antes`` and ``ate``: business days of the period before the
    interval [date(start), date(end)] begins and up to its end.

    They place the interval on a scale of business days only, so lengths,
    overlaps and parts of intervals are differences of these counts. Rows must
    already overlap the period (a NULL date would otherwise clip to the whole
    period, since ``greatest`` skips NULLs). Inverted intervals get an ``ate``
    that is not above ``antes``.
    """
    cal = business_calendar(spark, p, extra_holidays)
    lo_side = cal.select(F.col("dia").alias("_lo"), F.col("before").alias("antes"))
    hi_side = cal.select(F.col("dia").alias("_hi"), F.col("through").alias("ate"))
    clipped = (df
               .withColumn("_lo", F.greatest(F.to_date(F.col(start)), F.lit(p.start)))
               .withColumn("_hi", F.least(F.to_date(F.col(end)), F.lit(p.end))))
    return clipped.join(lo_side, "_lo").join(hi_side, "_hi").drop("_lo", "_hi")


def with_business_days(df: DataFrame, spark: SparkSession, p: Params,
                       start: str = "data_inicio", end: str = "data_fim",
                       extra_holidays: Iterable[dt.date] = (),
                       out: str = "dias_uteis") -> DataFrame:
    """Adds business days of [date(start), date(end)] clipped to the period.

    See ``with_business_span``; inverted intervals get a count of 0 or less,
    and callers keep positive counts.
    """
    spans = with_business_span(df, spark, p, start, end, extra_holidays)
    return spans.withColumn(out, (F.col("ate") - F.col("antes")).cast("bigint")).drop("antes", "ate")


def months_of(spark: SparkSession, p: Params, extra_holidays: Iterable[dt.date] = ()) -> DataFrame:
    """One row per month that the period touches: ``mes`` (its first day),
    ``mes_antes`` and ``mes_ate`` (business days of the period before the month
    and up to its end) and ``dias_uteis_mes`` (of the whole month, also where
    the period covers only a part)."""
    first = p.start.replace(day=1)
    last = (p.end.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    inside = F.col("dia").between(F.lit(p.start), F.lit(p.end))
    months = (business_calendar(spark, p.with_period(first, last), extra_holidays)
              .groupBy(F.trunc("dia", "month").alias("mes"))
              .agg(F.sum("util").alias("dias_uteis_mes"), F.sum(F.when(inside, F.col("util")).otherwise(0)).alias("_days")))
    running = F.sum("_days").over(Window.orderBy("mes"))
    return months.select("mes", "dias_uteis_mes", (running - F.col("_days")).alias("mes_antes"), running.alias("mes_ate"))
