"""Exact rounding, bands, names, grade decoding and business days."""

import datetime as dt

from pyspark.sql import functions as F

from workplan_analytics.functions.calendar import business_calendar
from workplan_analytics.functions.exact import pct, rounded_ratio
from workplan_analytics.functions.grades import grade_value, unquoted_label
from workplan_analytics.functions.text import delivery_name
from workplan_analytics.params import Params


def test_pct_rounds_half_away_from_zero_exactly(spark):
    df = spark.createDataFrame([(23, 160), (1, 3), (2, 3), (0, 5), (5, 0), (-1, 8)], "a long, b long")
    got = [r[0] for r in df.select(pct("a", "b", 2)).collect()]
    # 23/160 = 14.375 exactly: doubles give 14.37, exact rounding 14.38.
    assert got == [14.38, 33.33, 66.67, 0.0, None, -12.5]


def test_one_decimal_and_examples_of_the_manual(spark):
    df = spark.createDataFrame([(55, 60), (38, 45), (12, 20)], "a long, b long")
    assert [r[0] for r in df.select(pct("a", "b", 1)).collect()] == [91.7, 84.4, 60.0]
    shares = spark.createDataFrame([(312,), (248,), (157,), (34,)], "n long")
    total = 312 + 248 + 157 + 34
    assert [r[0] for r in shares.select(pct("n", F.lit(total), 2)).collect()] == [41.54, 33.02, 20.91, 4.53]


def test_rounded_ratio_of_means(spark):
    df = spark.createDataFrame([(12, 3), (11, 3), (7, 2)], "a long, b long")
    assert [r[0] for r in df.select(rounded_ratio("a", "b", 2)).collect()] == [4.0, 3.67, 3.5]


def test_delivery_name_trims_spaces_not_tabs(spark):
    df = spark.createDataFrame([("  A ", "B"), ("   ", " C "), (None, "\t"), (None, "  "), ("", None)],
                               "descricao string, descricao_entrega string")
    got = [r[0] for r in df.select(delivery_name()).collect()]
    assert got == ["A", "C", "\t", "N.I.", "N.I."]


def test_grade_decoding_accepts_labels_digits_and_rejects_others(spark):
    labels = ['"Adequado"', '"Inadequado "', "Não executado", "3", '"EXCEPCIONAL"', '"Outro"', None,
              '"Não executado"', '"Excepcional"', '"Alto desempenho"']
    df = spark.createDataFrame([(x,) for x in labels], "nota string")
    got = [r[0] for r in df.select(grade_value("nota")).collect()]
    assert got == [3, 2, 1, 3, None, None, None, None, 5, 4]
    texts = [r[0] for r in df.select(unquoted_label("nota")).collect()]
    assert texts[:4] == ["Adequado", "Inadequado ", "Não executado", "3"]


def test_business_days_of_2025_with_and_without_movable_holidays(spark):
    p = Params()
    full = business_calendar(spark, p).agg(F.sum("util")).first()[0]
    fewer = business_calendar(spark, p, [dt.date(2025, 4, 18), dt.date(2025, 6, 19)]).agg(F.sum("util")).first()[0]
    assert (full, fewer) == (256, 254)


def test_params_reject_inverted_period():
    import pytest

    with pytest.raises(ValueError):
        Params(dt.date(2025, 2, 1), dt.date(2025, 1, 1))
