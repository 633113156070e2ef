"""Text rules for delivery names and descriptions.

``trim`` removes spaces only; a tab is kept and makes a text non-blank.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_INFORMED = "N.I."


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, NULL when it is NULL or empty after trimming spaces."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def delivery_name(descricao: Column | str = "descricao",
                  descricao_entrega: Column | str = "descricao_entrega",
                  default: str | None = NOT_INFORMED) -> Column:
    """First non-blank of trimmed ``descricao`` and ``descricao_entrega``."""
    parts = [blank_to_null(descricao), blank_to_null(descricao_entrega)]
    if default is not None:
        parts.append(F.lit(default))
    return F.coalesce(*parts)


def description_or_ni(c: Column | str = "descricao_entrega") -> Column:
    """Trimmed description, 'N.I.' when NULL or blank."""
    return F.coalesce(blank_to_null(c), F.lit(NOT_INFORMED))


def or_ni(c: Column | str) -> Column:
    """The value, or 'N.I.' when it is NULL."""
    return F.coalesce(_col(c), F.lit(NOT_INFORMED))
