"""Engineering models and weather checks on worked examples."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetqc.operators import enrich


def test_asset_age(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2024, 6, 1),), (None,)], "installation_date date")
    ages = [r[0] for r in df.select(enrich.age_months("installation_date")).collect()]
    assert ages[0] == pytest.approx(11.990802, abs=1e-6) and ages[1] == 0.0 and ages[2] is None


def test_expected_power_and_observed_efficiency(spark):
    df = spark.createDataFrame([(800.0, 45.0, 20.0, 0.2944)], "g double, t double, e double, p double")
    row = df.select(enrich.expected_power(F.col("g"), F.col("t"), F.col("e")).alias("x")).first()
    assert row.x == pytest.approx(0.2944)
    readings = spark.createDataFrame(
        [("P", 0.2944, 800.0, 18.0), ("P", 0.5, 100.0, 0.0)], "panel_id string, power_output_kw double, irradiance_w_m2 double, efficiency_percent double"
    )
    got = [(r.observed_efficiency, r.difference) for r in enrich.with_observed_efficiency(readings).collect()]
    assert got[0][0] == pytest.approx(18.4) and got[1] == (0.0, 0.0)


def test_repair_estimate(spark):
    df = spark.createDataFrame(
        [("hot_spots", 3, 24.0, 3000.0), ("Unknown", 3, 24.0, 1.0), ("soiling", 6, 1.0, 1.0), ("soiling", 1, 0.0, 10.0)],
        "failure_type string, severity_level int, downtime_hours double, repair_cost_usd double",
    )
    rows = enrich.with_repair_estimate(df).collect()
    assert rows[0].estimated_cost == pytest.approx(2175.48) and rows[0].difference == pytest.approx(824.52)
    assert rows[1].estimated_cost is None and rows[2].estimated_cost is None
    assert rows[3].estimated_cost == 60.0


def test_repair_schedule(spark):
    df = spark.createDataFrame(
        [("E1", dt.date(2023, 1, 1), 30.0, 3, dt.date(2023, 1, 2)), ("E2", dt.date(2023, 1, 1), 2.0, 9, None)],
        "event_id string, failure_date date, downtime_hours double, severity_level int, repair_date date",
    )
    rows = {r.event_id: r for r in enrich.with_repair_schedule(df).collect()}
    assert rows["E1"].expected_repair_date == dt.date(2023, 1, 2) and rows["E1"].date_matches and rows["E1"].overrun_hours == 6.0
    assert rows["E2"].nominal_hours is None and rows["E2"].date_matches is None


def test_weather_range_violations_count_non_null_only(spark):
    rows = [("S", 50.0, 101.0, -1.0, 0, " cloudy"), ("S", 20.0, 50.0, 3.0, 3, "sunny"), ("S", None, None, None, None, None)]
    df = spark.createDataFrame(rows, "site_id string, ambient_temperature_c double, humidity_percent double, wind_speed_ms double, dust_level int, weather_condition string")
    got = {r.column_name: (r.checked, r.violations) for r in enrich.weather_range_violations(df).collect()}
    assert got == {"ambient_temperature_c": (2, 1), "humidity_percent": (2, 1), "wind_speed_ms": (2, 1), "dust_level": (2, 1), "weather_condition": (2, 1)}


def test_weather_residuals_at_night_ignore_condition(spark):
    df = spark.createDataFrame(
        [("S", dt.datetime(2023, 3, 21, 2), 10.0, 60.0, 5.0, 3, None, 0.5, 0.0, 50.0)],
        "site_id string, timestamp timestamp_ntz, ambient_temperature_c double, humidity_percent double, wind_speed_ms double, dust_level int, weather_condition string, uv_index double, precipitation_mm double, air_quality_index double",
    )
    row = enrich.with_weather_residuals(df).first()
    assert row.uv_residual == pytest.approx(0.5) and row.dust_residual == 0.0
    assert row.air_quality_residual == pytest.approx(0.0, abs=1e-9)


def test_maintenance_due_needs_the_maintenance_hour(spark):
    df = spark.createDataFrame(
        [("P", dt.datetime(2023, 1, 1, 10), 12.05), ("P", dt.datetime(2023, 1, 1, 12), 12.05), ("P", dt.datetime(2023, 1, 2, 10), 13.0)],
        "panel_id string, timestamp timestamp_ntz, panel_age_months double",
    )
    assert [r.timestamp.hour for r in enrich.maintenance_due(df).collect()] == [10]


def test_time_grid_includes_both_ends_and_skips_reversed_spans(spark):
    keys = spark.createDataFrame(
        [("P1", dt.datetime(2023, 1, 1, 0), dt.datetime(2023, 1, 1, 18)), ("P2", dt.datetime(2023, 1, 2), dt.datetime(2023, 1, 1))],
        "panel_id string, first timestamp_ntz, last timestamp_ntz",
    )
    slots = enrich.time_grid(keys, ["panel_id"], "first", "last", "6 hours").collect()
    assert [r.slot.hour for r in slots] == [0, 6, 12, 18] and {r.panel_id for r in slots} == {"P1"}


def test_cyclic_baseline(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 3, 21, 12),), (dt.datetime(2023, 3, 21, 0),)], "ts timestamp_ntz")
    rows = enrich.with_cyclic_baseline(df, "ts", 100.0, "b").collect()
    assert rows[0].b == pytest.approx(100 * 1.3, rel=1e-3) and rows[1].b == pytest.approx(100.0, rel=1e-3)
