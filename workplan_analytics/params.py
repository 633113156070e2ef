"""Cycle parameters shared by the indicators."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Params:
    """One evaluation cycle.

    start, end: closed period, compared by day.
    include_deleted: audit mode, keeps soft-deleted plans, deliveries and
        evaluations where an indicator would otherwise drop them.
    hours_per_day: working hours credited per business day.
    holidays: movable holidays, which are no business days either.
    limits: other thresholds for bands and statuses, by their label, such as
        ``{"Parcialmente cumprida": 80}``.
    """

    start: dt.date = dt.date(2025, 1, 1)
    end: dt.date = dt.date(2025, 12, 31)
    include_deleted: bool = False
    hours_per_day: int = 8
    holidays: tuple[dt.date, ...] = ()
    limits: Mapping[str, float] = field(default_factory=dict, compare=False)

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(f"period start {self.start} is after its end {self.end}")
        if self.hours_per_day < 0:
            raise ValueError("hours_per_day must not be negative")

    def with_period(self, start: dt.date, end: dt.date) -> "Params":
        return replace(self, start=start, end=end)

    def audit(self) -> "Params":
        return replace(self, include_deleted=True)


def year_cycle(year: int, base: Params | None = None) -> Params:
    """Calendar-year cycle, January 1 to December 31."""
    base = base or Params()
    return base.with_period(dt.date(year, 1, 1), dt.date(year, 12, 31))
