"""Comparing rows of Spark with those of DuckDB or of a plain computation."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = (
    "jobs_raw",
    "production_raw",
    "job_changes",
    "production_changes",
    "landing_lines",
    "intent_files",
    "phrase_lookup",
)


def data_dir(name: str) -> str:
    """A folder of the test data (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_rows(root: str, sql: str) -> list[tuple]:
    """Rows of ``sql`` run by DuckDB with the raw tables of ``root`` as views."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x).__name__), str(x)) for x in row)


def assert_same_rows(actual: list, expected: list, tol: float = 1e-9):
    """Multiset equality of rows; floats compared with a relative tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, float):
                assert math.isclose(va, ve, rel_tol=tol, abs_tol=tol), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
