"""Period, soft-delete and banding predicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from workplan_analytics.params import Params


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def overlaps(start: Column | str, end: Column | str, p: Params) -> Column:
    """Closed interval [date(start), date(end)] meets the period; a NULL date fails.

    Written on the raw columns so that Parquet receives the bounds as
    pushed filters.
    """
    return (F.to_date(_col(start)) <= F.lit(p.end)) & (F.to_date(_col(end)) >= F.lit(p.start))


def due_in(c: Column | str, p: Params) -> Column:
    """date(c) lies in the period, both ends included."""
    d = F.to_date(_col(c))
    return (d >= F.lit(p.start)) & (d <= F.lit(p.end))


def live(deleted_at: Column | str, p: Params | None = None) -> Column:
    """Row is not soft-deleted, or audit mode keeps every row."""
    if p is not None and p.include_deleted:
        return F.lit(True)
    return _col(deleted_at).isNull()


def band(value: Column | str, rules: Sequence[tuple[str, float, str]], default: str, p: Params | None = None) -> Column:
    """First matching threshold wins; a NULL value falls to ``default``.

    ``rules`` holds (operator, threshold, label) with operator one of
    ``>=``, ``>``, ``<=``, ``<``, ``==``; ``p.limits`` may give a label another
    threshold.
    """
    v = _col(value)
    ops = {
        ">=": lambda t: v >= t,
        ">": lambda t: v > t,
        "<=": lambda t: v <= t,
        "<": lambda t: v < t,
        "==": lambda t: v == t,
    }
    expr = None
    limits = p.limits if p else {}
    for op, threshold, label in rules:
        cond = ops[op](F.lit(limits.get(label, threshold)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
