"""Comparing a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

from paylens.sources.star import LOOKUP_SCHEMAS, OFFER_TABLE

TABLES = ["fact_transaction_2019", "fact_transaction_2020", *LOOKUP_SCHEMAS, OFFER_TABLE]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def same_rows(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    """Order-insensitive comparison of two bags of rows."""
    a = sorted([tuple(_norm(v) for v in r) for r in left], key=_sort_key)
    b = sorted([tuple(_norm(v) for v in r) for r in right], key=_sort_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        for u, w in zip(x, y):
            if isinstance(u, float) and isinstance(w, (float, int)) and not isinstance(w, bool):
                if not math.isclose(u, float(w), rel_tol=1e-9, abs_tol=1e-9):
                    return False, f"first difference: {x} vs {y}"
            elif u != w:
                return False, f"first difference: {x} vs {y}"
    return True, ""
