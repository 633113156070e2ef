"""Command line: run one query on a snapshot and write its result.

    python -m workplan_analytics <query> <snapshot-folder> <new-output-folder> [--csv]
        [--start 2024-01-01 --end 2024-12-31] [--include-deleted] [--hours-per-day 6]
        [--holiday 2024-03-29]... [--limit "Parcialmente cumprida=80"]... [--unit SEDE]...

The snapshot folder holds one ``<table>.parquet`` per table. The output
folder must not exist yet; results are written as Parquet, or as CSV with
a header with ``--csv``. The other options set the evaluation cycle; queries
that are not about a cycle reject them.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from dataclasses import replace

from pyspark.sql import functions as F

from workplan_analytics import jobs
from workplan_analytics.params import Params
from workplan_analytics.session import build_session
from workplan_analytics.sources.export import export, export_csv


def available() -> list[str]:
    return sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                  and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__)


def _limit(text: str) -> tuple[str, float]:
    label, value = text.rsplit("=", 1)
    return label, float(value)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="workplan_analytics", description=__doc__.splitlines()[0])
    p.add_argument("query", choices=available())
    p.add_argument("snapshot")
    p.add_argument("output")
    p.add_argument("--csv", action="store_true", help="write CSV with a header instead of Parquet")
    p.add_argument("--start", type=dt.date.fromisoformat, help="first day of the cycle")
    p.add_argument("--end", type=dt.date.fromisoformat, help="last day of the cycle")
    p.add_argument("--include-deleted", action="store_true", default=None, help="count soft-deleted rows too")
    p.add_argument("--hours-per-day", type=int)
    p.add_argument("--holiday", dest="holidays", type=dt.date.fromisoformat, action="append", help="a movable holiday")
    p.add_argument("--limit", dest="limits", type=_limit, action="append", help="another threshold for a band, as LABEL=VALUE")
    p.add_argument("--unit", dest="units", action="append", help="keep only the rows of this unit acronym")
    return p


def cycle(default: Params, args: argparse.Namespace) -> Params:
    """The query's own cycle with what the caller changes."""
    given = {name: getattr(args, name) for name in ("start", "end", "include_deleted", "hours_per_day") if getattr(args, name) is not None}
    if args.holidays:
        given["holidays"] = tuple(args.holidays)
    if args.limits:
        given["limits"] = {**default.limits, **dict(args.limits)}
    return replace(default, **given)


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    job = getattr(jobs, args.query)
    default = inspect.signature(job).parameters.get("p")
    changed = cycle(default.default if default else Params(), args)
    if default is None and (changed != Params() or args.limits):
        parser().error(f"{args.query} is not about an evaluation cycle")
    spark = build_session()
    df = job(spark, args.snapshot, changed) if default else job(spark, args.snapshot)
    if args.units:
        df = df.where(F.col("unidade_sigla").isin(*args.units))
    if args.csv:
        export_csv(df, args.output, single_file=False)
    else:
        export(df, args.output)


if __name__ == "__main__":
    main()
