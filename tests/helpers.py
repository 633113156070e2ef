"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ("unidades", "usuarios", "tipos_modalidades", "tipos_avaliacoes", "tipos_avaliacoes_notas",
          "planos_entregas", "planos_entregas_entregas", "planos_trabalhos", "planos_trabalhos_entregas",
          "planos_trabalhos_consolidacoes", "avaliacoes", "planos_entregas_entregas_progressos")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, (dt.date, dt.datetime)) else x.isoformat())
                 for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: [(x is None, str(x)) for x in r])


def assert_same_rows(actual, expected) -> None:
    a, e = normalised(actual), normalised(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    diffs = [(x, y) for x, y in zip(a, e) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
