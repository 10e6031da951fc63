"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

TABLES = [
    "check_rules", "lov_rules", "column_tags", "crm_customer", "crm_address", "validation_results",
    "debug_log", "process_logging", "customer_patches", "schema_columns", "orders", "audited_verdicts",
]


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df, digits: int = 6, drop: tuple[str, ...] = ()):
    cols = [c for c in df.columns if c not in drop]
    return [tuple(_norm(r[c], digits) for c in cols) for r in df.select(*cols).collect()], cols


def duck_rows(con, sql: str, digits: int = 6, drop: tuple[str, ...] = ()):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    keep = [i for i, c in enumerate(cols) if c not in drop]
    return [tuple(_norm(r[i], digits) for i in keep) for r in res.fetchall()], [cols[i] for i in keep]


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same(df, con, sql: str, digits: int = 6, drop: tuple[str, ...] = (), ordered: bool = False):
    """Same columns and the same multiset of rows (or sequence if ``ordered``)."""
    got, gcols = spark_rows(df, digits, drop)
    want, wcols = duck_rows(con, sql, digits, drop)
    assert gcols == wcols, f"columns differ: {gcols} vs {wcols}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    if got != want:
        gs, ws = set(got), set(want)
        only_g = [r for r in got if r not in ws][:5]
        only_w = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} duckdb {len(want)}; only spark {only_g}; only duckdb {only_w}"
        )
