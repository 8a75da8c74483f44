"""Shared fixtures: one local Spark session, the test tables and a DuckDB oracle."""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import pytest

from stakescope.session import build_session

TABLES = [
    "transaction_ops", "accounts", "cycles", "baker_cycles",
    "transfers", "eras", "validators", "delegators",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="stakescope-ckpt-", dir="/tmp")
    s = build_session("stakescope-tests", master="local[4]", shuffle_partitions=4, checkpoint_dir=ckpt)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_for(sf001)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _close(a, b, rel=1e-6, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19] if len(str(a)) != len(str(b)) else a == b
    return a == b


def rows_of_spark(df, cols):
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def rows_of_duck(con, sql, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(row[i]) for i in idx) for row in res.fetchall()]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) else (1, f"{v:+030.10f}") for v in row)


def assert_same_rows(got, want, rel=1e-6, abs_=1e-9, keys: int | None = None):
    """Compare two row lists as multisets, floats within tolerance.

    Rows are sorted on their first ``keys`` columns (all by default), which
    must identify a row.
    """
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    k = keys or len(got[0]) if got else 0
    g = sorted(got, key=lambda r: _sort_key(r[:k]))
    w = sorted(want, key=lambda r: _sort_key(r[:k]))
    bad = []
    for a, b in zip(g, w):
        if not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
            bad.append((a, b))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def check_against_sql(spark_df, con, sql, key_cols, value_cols, rel=1e-6, abs_=1e-9):
    cols = list(key_cols) + list(value_cols)
    got = rows_of_spark(spark_df, cols)
    want = rows_of_duck(con, sql, cols)
    assert_same_rows(got, want, rel=rel, abs_=abs_, keys=len(key_cols))
    return len(got)
