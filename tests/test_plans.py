"""Plan checks: batch jobs stay on the JVM and their scans prune columns."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

import fleetqc.plans

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
STREAMING = {"telemetry_stream_ingest", "stream_limit_alerts", "stream_capability", "stream_run_rules"}


def _batch_jobs():
    jobs = {}
    for info in pkgutil.iter_modules(fleetqc.plans.__path__):
        module = importlib.import_module(f"fleetqc.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in STREAMING:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"] and len(inspect.signature(fn).parameters) == 2:
                jobs[name] = fn
    return jobs


JOBS = _batch_jobs()


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_in_batch_plans(spark, small_dir, name):
    plan = physical_plan(JOBS[name](spark, small_dir))
    assert not [node for node in PYTHON_NODES if node in plan], plan


def test_key_filters_and_projection_reach_the_scan(spark, small_dir):
    """A filter on panel and time passes the deduplication and reaches Parquet; unused columns are not read."""
    from pyspark.sql import functions as F

    from fleetqc.operators.current import current_readings
    from fleetqc.sources.tables import read_table

    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = (
        current_readings(read_table(spark, small_dir, "panel_performance"))
        .where(F.col("panel_id") == "SITE_A_REF0001")
        .where(F.col("timestamp") >= F.lit("2023-07-01 00:00:00").cast("timestamp_ntz"))
        .select("panel_id", "power_output_kw")
    )
    scan = [line for line in physical_plan(df).split("\n") if "FileScan parquet" in line][0]
    assert "EqualTo(panel_id,SITE_A_REF0001)" in scan and "GreaterThanOrEqual(timestamp" in scan
    assert "panel_temperature_c" not in scan and "irradiance_w_m2" not in scan
