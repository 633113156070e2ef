"""Independent SQL statements of what some queries return, written for
DuckDB over the snapshot tables registered as views under their own names.
The test-suite compares the Spark queries with them; each
lives beside its query's module as ``plans/<query>.sql``."""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("workplan_analytics.plans")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
