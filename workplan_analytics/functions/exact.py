"""Exact, half-away-from-zero rounding of ratios.

Shares, rates and means decide bands, so they must round like exact
arithmetic: ``round(23 / 160 * 100, 2)`` is 14.37 in doubles but 14.38
exactly. Every ratio here is taken between integral columns (counts, or
decimals scaled to integers) and rounded with integer division:

    units = sign(a) * ((2 * |a| * 10^n + b) div (2 * b))      for b > 0

which is ``a / b`` rounded half away from zero to ``n`` decimals, in units
of ``10^-n``. The double is produced last, by one correctly rounded
division, so it is the closest double to the decimal result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_units(num: Column | str, den: Column | str, digits: int = 2) -> Column:
    """``num / den`` rounded half away from zero, in units of 10^-digits (bigint).

    NULL when ``den`` is NULL or not positive; ``num`` and ``den`` must hold
    whole numbers.
    """
    n = _col(num).cast(_WIDE)
    d = _col(den).cast(_WIDE)
    q = F.call_function("div", F.abs(n) * F.lit(2 * 10**digits) + d, d * F.lit(2))
    return F.when(d > 0, F.when(n < 0, -q).otherwise(q))


def rounded_ratio(num: Column | str, den: Column | str, digits: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` decimals, as double."""
    return (rounded_units(num, den, digits).cast("double") / F.lit(float(10**digits))).cast("double")


def pct(num: Column | str, den: Column | str, digits: int = 2) -> Column:
    """``100 * num / den`` rounded half away from zero; NULL when ``den`` is 0."""
    return rounded_ratio(_col(num).cast(_WIDE) * F.lit(100), den, digits)


def units_to_double(units: Column | str, digits: int = 2) -> Column:
    """Turns a count of 10^-digits units into its double value."""
    return (_col(units).cast("double") / F.lit(float(10**digits))).cast("double")


def cents(c: Column | str) -> Column:
    """A decimal(p,2) value as a whole number of hundredths (bigint)."""
    return (_col(c) * F.lit(100)).cast("bigint")
