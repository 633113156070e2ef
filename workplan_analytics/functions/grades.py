"""Grade labels as stored in the grade table, and their 1-5 values.

A grade row keeps its label as JSON text (``"Adequado"`` with the quotes),
but installations also hold bare labels, digits and labels with stray
spaces. Decoding takes the JSON string value when the text is one, else the
raw text, trims spaces and maps the exact label or digit to its value.
Anything else (other words, other case, a combining accent) is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The grade scale, value 1 to 5, with labels exactly as the programme writes
# them (precomposed accent in the first label).
GRADE_LABELS = {
    "N\u00e3o executado": 1,
    "Inadequado": 2,
    "Adequado": 3,
    "Alto desempenho": 4,
    "Excepcional": 5,
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unquoted_label(nota: Column | str = "nota") -> Column:
    """The JSON string value of a stored label, or the label as stored."""
    n = _col(nota)
    return F.coalesce(F.when(F.ltrim(n).startswith('"'), F.get_json_object(n, "$")), n)


def grade_value(nota: Column | str = "nota") -> Column:
    """Grade 1-5 (bigint) of a stored label, NULL when it does not decode."""
    label = F.trim(unquoted_label(nota))
    expr = None
    mapping = list(GRADE_LABELS.items()) + [(str(v), v) for v in range(1, 6)]
    for text, value in mapping:
        cond = label == F.lit(text)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.cast("bigint")
