"""Column expressions shared by the queries: exact rounding, period and
soft-delete predicates, bands, delivery names, grade decoding and the
business-day calendar."""

from workplan_analytics.functions.exact import cents, pct, rounded_ratio, rounded_units
from workplan_analytics.functions.predicates import band, due_in, live, overlaps
from workplan_analytics.functions.text import blank_to_null, delivery_name, description_or_ni
from workplan_analytics.functions.grades import grade_value, unquoted_label

__all__ = [
    "cents",
    "pct",
    "rounded_ratio",
    "rounded_units",
    "band",
    "due_in",
    "live",
    "overlaps",
    "blank_to_null",
    "delivery_name",
    "description_or_ni",
    "grade_value",
    "unquoted_label",
]
