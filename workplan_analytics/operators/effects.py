"""Two-way effects: what rows and columns of a sparse table add to its values.

Each value is read as ``mean + effect of its row + effect of its column``. The
effects minimise the squared errors plus the squares of all effects, which has
one solution and draws effects with little evidence towards 0.

Given the column effects, each row's effect follows directly, so only those of
the columns are unknown. They solve a symmetric linear system that is never
built: conjugate gradients need its product with a vector, two joins with the
table of counts and two aggregates. Each step writes one row per column, and
only four sums reach the driver. The number of steps depends on how rows and
columns are connected, hardly on their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workplan_analytics.session import stored

#: Steps end when the error has fallen to this share of the first one.
PRECISION = 1e-11


def two_way_effects(values: DataFrame, row: str, column: str, value: str, precision: float = PRECISION) -> DataFrame:
    """``row, n, total, mean, effect`` for each value of the column ``row``.

    ``n`` and ``total`` count and add up its values, ``mean`` is that of all
    values. NULL is a row, or a column, of its own. Repeated cells all count;
    rows without a value don't. An empty table gives an empty result.
    """
    cells = stored(values.where(F.col(value).isNotNull()).groupBy(
        F.col(row).alias("row"), F.struct(F.col(row)).alias("r"), F.struct(F.col(column)).alias("c")).agg(
        F.count("*").alias("n"), F.sum(value).cast("double").alias("s")), "effect-cells")
    count, total = cells.agg(F.sum("n"), F.sum("s")).first()
    mean = total / count if count else 0.0

    rows = cells.groupBy("r").agg(F.first("row").alias("row"), F.sum("n").alias("row_n"), F.sum("s").alias("row_s"))
    cells = stored(cells.drop("row").join(rows.drop("row"), "r").withColumn("w", F.col("n") / (F.col("row_n") + 1)), "effect-cells")
    rest = F.col("s") - F.col("n") * mean
    of_row = F.col("row_s") - F.col("row_n") * mean
    state = cells.groupBy("c").agg(
        (F.sum("n") + 1.0).alias("d"), (F.sum("n") + 1 - F.sum(F.col("n") * F.col("w"))).alias("scale"),
        F.sum(rest - F.col("w") * of_row).alias("left")).select(
        "c", "d", "scale", F.lit(0.0).alias("x"), "left", (F.col("left") / F.col("scale")).alias("p"))

    first = None
    while True:
        along = cells.join(state.select("c", "p"), "c").groupBy("r").agg(F.sum(F.col("n") * F.col("p")).alias("t"))
        back = cells.join(along, "r").groupBy("c").agg(F.sum(F.col("w") * F.col("t")).alias("y"))
        state = stored(state.join(back, "c").withColumn("q", F.col("d") * F.col("p") - F.col("y")).drop("y"), "effect-step")
        error, curve, mixed, square = state.agg(
            F.sum(F.col("left") ** 2 / F.col("scale")), F.sum(F.col("p") * F.col("q")),
            F.sum(F.col("left") * F.col("q") / F.col("scale")), F.sum(F.col("q") ** 2 / F.col("scale"))).first()
        if not curve:
            break
        first = first or error
        step = error / curve
        after = max(error - 2 * step * mixed + step ** 2 * square, 0.0)
        state = state.withColumns({"x": F.col("x") + step * F.col("p"), "left": F.col("left") - step * F.col("q")}).withColumn(
            "p", F.col("left") / F.col("scale") + after / error * F.col("p")).drop("q")
        if after <= precision ** 2 * first:
            break
    explained = cells.join(state.select("c", "x"), "c").groupBy("r").agg(F.sum(F.col("n") * F.col("x")).alias("t"))
    return rows.join(explained, "r").select(
        F.col("row").alias(row), F.col("row_n").alias("n"), F.col("row_s").alias("total"), F.lit(mean).alias("mean"),
        ((of_row - F.col("t")) / (F.col("row_n") + 1)).alias("effect"))
