"""Every job with expected SQL returns exactly what the SQL returns, run by
DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
from importlib import resources

import duckdb
import pytest

from shoplens.operators import expected_sql
from shoplens.plans import jobs

from conftest import TABLES

NAMES = sorted(p.name[:-4] for p in resources.files("shoplens.operators").iterdir()
               if p.name.endswith(".sql"))


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, _duck(folder)


def test_every_sql_file_has_a_job():
    assert NAMES and all(hasattr(jobs, n) or n == "current_customers" for n in NAMES)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_expected_sql(spark, dataset, name):
    folder, con = dataset
    df = getattr(jobs, name)(spark, folder)
    expected = con.execute(expected_sql(name)).fetchall()
    columns = [d[0] for d in con.description]
    assert df.columns == columns
    got = _rows(df.collect())
    want = _rows(expected)
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            if isinstance(x, decimal.Decimal) and isinstance(y, decimal.Decimal):
                assert x == y
    assert got == want
