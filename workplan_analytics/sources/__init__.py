"""Reading and writing snapshots of the work-planning tables."""

from workplan_analytics.sources.schemas import TABLE_NAMES, TABLE_SCHEMAS
from workplan_analytics.sources.tables import Tables, load_tables

__all__ = ["TABLE_NAMES", "TABLE_SCHEMAS", "Tables", "load_tables"]
