"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "candlewick" / "jobs" / "sql"
TABLES = ["coin_messages", "fx_messages", "coin_ticks", "fx_ticks", "coin_trades", "listing_snapshots", "fx_snapshots", "events"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        if Path(f"{root}/{t}.parquet").exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((0, "") if isinstance(v, float) else (1, repr(v)) for v in row)


def same_rows(a, b, rel=1e-9) -> tuple[bool, str]:
    """Multiset equality of row tuples; floats compare with a relative tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in a), key=lambda r: (_key(r), repr(r)))
    b = sorted((tuple(_norm(v) for v in r) for r in b), key=lambda r: (_key(r), repr(r)))
    if len(a) != len(b):
        return False, f"{len(a)} rows vs {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not (math.isclose(u, v, rel_tol=rel, abs_tol=1e-9) or (math.isnan(u) and math.isnan(v))):
                    return False, f"{x} vs {y}"
            elif u != v:
                return False, f"{x} vs {y}"
    return True, ""


def oracle(root: str, name: str, sql: str | None = None):
    con = duck(root)
    res = con.execute(sql or (SQL_DIR / f"{name}.sql").read_text())
    return [d[0] for d in res.description], res.fetchall()
