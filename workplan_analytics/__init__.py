"""Results-based workforce management analytics on Spark.

The package computes the performance indicators of a results-based
work-planning programme (work-regime mix, delivery completion and target
attainment, workload and planned hours, evaluation grades), together with
data-quality audits, variants and cross-indicator diagnostics, from a
snapshot of the operational tables.

Every query is a lazy DataFrame transformation built from Spark's own
functions; nothing is collected to the driver.
"""

from workplan_analytics.params import Params

__all__ = ["Params"]
