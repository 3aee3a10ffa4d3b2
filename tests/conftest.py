"""Shared fixtures: one local session for the test run, data folders and a DuckDB comparer."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pytest

from slotflow.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    state = tempfile.mkdtemp(prefix="slotflow-tests-")
    session = build_session("local[8]", "slotflow-tests", 8,
                            extra={"spark.checkpoint.dir": state, "spark.driver.memory": "8g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")


def norm_value(v):
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm_value(x)) for k, x in v.asDict().items()))
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm_value(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def norm_rows(rows, columns=None):
    out = []
    for r in rows:
        values = [r[c] for c in columns] if columns is not None else list(r)
        out.append(tuple(norm_value(v) for v in values))
    return sorted(out, key=repr)


def duck_rows(sql: str, folder: str, tables, columns=None):
    import duckdb
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    con.execute("SET TimeZone='UTC'")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    con.close()
    if columns is not None:
        idx = [names.index(c) for c in columns]
        rows = [tuple(r[i] for i in idx) for r in rows]
    return norm_rows(rows)
