"""Every job with a SQL statement of its result returns what DuckDB returns for it, over real tables."""

from __future__ import annotations

import importlib
import os
import pkgutil

import duckdb
import pytest

import fleetqc.plans
from fleetqc.plans.oracles import oracle_queries
from fleetqc.sources.schemas import SCHEMAS
from tests.compare import assert_same_rows


def _jobs() -> dict:
    jobs = {}
    for info in pkgutil.iter_modules(fleetqc.plans.__path__):
        module = importlib.import_module(f"fleetqc.plans.{info.name}")
        for name in dir(module):
            obj = getattr(module, name)
            if callable(obj) and getattr(obj, "__module__", None) == module.__name__:
                jobs.setdefault(name, obj)
    return jobs


JOBS = _jobs()
ORACLES = oracle_queries()


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, medium_dir, name):
    assert name in JOBS, f"no job named {name}"
    expected = duck(medium_dir, ORACLES[name])
    actual = JOBS[name](spark, medium_dir).toPandas()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    """The same comparison over tables full of nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the scale folders")
    expected = duck(odd, ORACLES[name])
    actual = JOBS[name](spark, odd).toPandas()
    assert_same_rows(actual, expected)
