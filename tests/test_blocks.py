"""Work on telemetry is cut by the number of readings, so that no task grows with the table."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from fleetqc.operators import condition, spc
from fleetqc.operators.current import current_readings
from fleetqc.operators.profile import data_quality
from fleetqc.plans import condition as condition_plans
from fleetqc.plans import links
from fleetqc.plans import spc as spc_plans
from fleetqc.sources.schemas import PANEL_PERFORMANCE, SCHEMAS

START = dt.datetime(2023, 1, 1)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A thousand readings of one panel, and an empty registry."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = spark.range(1000).select(
        F.lit("P1").alias("panel_id"),
        F.timestamp_add("HOUR", F.col("id").cast("int"), F.lit(START)).cast("timestamp_ntz").alias("timestamp"),
        (F.col("id") % 7).cast("double").alias("value"),
    )
    known = {"panel_id": "panel_id", "timestamp": "timestamp", "received_at": "timestamp", "power_output_kw": "value", "efficiency_percent": "value"}
    known |= {"irradiance_w_m2": F.lit(500.0), "site_id": F.lit("S1")}
    columns = {f.name: known.get(f.name, F.lit(None)) for f in PANEL_PERFORMANCE.fields}
    cast = [(F.col(c) if isinstance(c, str) else c).cast(PANEL_PERFORMANCE[name].dataType).alias(name) for name, c in columns.items()]
    rows.select(*cast).write.parquet(f"{folder}/panel_performance.parquet")
    spark.createDataFrame([], SCHEMAS["panel_registry"]).write.parquet(f"{folder}/panel_registry.parquet")
    return folder


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr("fleetqc.session.ROWS_PER_BLOCK", 90)


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "query",
    [
        spc_plans.run_rule_counts,
        spc_plans.same_side_runs,
        spc_plans.two_of_three_alerts,
        spc_plans.stuck_sensor_runs,
        spc_plans.fleet_individuals_chart,
        spc_plans.moving_range,
        spc_plans.rolling_range,
        spc_plans.trend_runs,
        condition_plans.efficiency_change_points,
        links.orphan_readings,
    ],
)
def test_a_longer_table_is_cut_into_more_blocks(spark, tables, capsys, query):
    assert re.search(r"hashpartitioning\([^)]*, 12\)", plan(query(spark, tables), capsys))


def test_readings_are_counted_before_their_panels_are_looked_up(spark, tables, capsys):
    found = links.orphan_readings(spark, tables)
    assert "LeftAnti" not in plan(found, capsys)
    assert [(r.panel_id, r.readings) for r in found.collect()] == [("P1", 1000)]


def test_rows_are_compared_in_more_partitions_for_a_longer_table(spark, tables, capsys):
    table = spark.read.parquet(f"{tables}/panel_performance.parquet")
    found = data_quality({"t": table.unionByName(table)}, {"t": ["panel_id", "timestamp"]})
    assert re.search(r"hashpartitioning\(panel_id[^)]*, 23\)", plan(found, capsys))
    row = found.first()
    assert (row.row_count, row.distinct_rows, row.distinct_keys) == (2000, 1000, 1000)


def test_days_around_failures_are_never_sent_whole(spark, tables, capsys):
    day = dt.date(2023, 1, 15)
    repaired = spark.createDataFrame([("E1", "P1", day, day, "Crack")], "event_id string, panel_id string, failure_date date, repair_date date, failure_type string")
    effects = condition.repair_effects(spark.read.parquet(f"{tables}/panel_performance.parquet"), repaired)
    assert not re.search(r"Broadcast\w+ \[panel_id#\d+, day#", plan(effects, capsys))
    assert effects.first().compared == 1


def test_a_constant_run_may_span_blocks(spark):
    values = [1.0, 2.0, *[5.0] * 60, 3.0, *[4.0] * 7, *[0.0] * 9, *[6.0] * 8]
    series = spark.createDataFrame([("a", i, v) for i, v in enumerate(values)] + [("b", i, 5.0) for i in range(8)], "g string, t int, value double")
    runs = spc.constant_runs(series, ["t"], ["g"]).collect()
    assert sorted((r.g, r.value, r.run_start, r.run_end, r.readings) for r in runs) == [("a", 5.0, 2, 61, 60), ("a", 6.0, 79, 86, 8), ("b", 5.0, 0, 7, 8)]
