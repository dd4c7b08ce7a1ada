"""Panel master, replacement, daily summary, cost development, wear-out and variation, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from fleetqc.operators import assets, condition, cost, reliability
from fleetqc.streaming import daily

REGISTRY = (
    "panel_id string, site_id string, panel_type string, installation_date date, rated_power_kw double, "
    "manufacturer string, serial_number string, warranty_years int, decommissioned_date date"
)
LOAD = "panel_id string, timestamp timestamp_ntz, received_at timestamp_ntz, power_output_kw double, efficiency_percent double, irradiance_w_m2 double"
NOON = dt.datetime(2023, 5, 1, 12)
HOUR = dt.timedelta(hours=1)


def test_master_reconciles_registry_and_telemetry(spark):
    day, later = dt.date(2020, 1, 1), dt.date(2021, 1, 1)
    registry = [("a", "S", "mono-crystalline ", None, 0.4, "M", "1", 10, None), ("b", "S", "unknown", day, 0.4, "M", "2", 10, None)]
    telemetry = [("a", "S", "thin_film", later), ("a", "S", None, day), ("c", "T", "Thin Film", None), ("c", "U", None, None)]
    readings = spark.createDataFrame(telemetry, "panel_id string, site_id string, panel_type string, installation_date date")
    got = {r.panel_id: r for r in assets.panel_master(spark.createDataFrame(registry, REGISTRY), readings).collect()}
    assert got["a"][1:5] == (True, "S", "monocrystalline", day) and got["a"].conflicts == ["panel_type"]
    assert got["b"][1:5] == (True, "S", None, day) and got["b"].conflicts == []
    assert got["c"][1:6] == (False, "T", "thin_film", None, None) and len(got) == 3


def test_payback_of_the_worked_example(spark):
    panels = [(p, "S", kind, None, power, "M", "1", 10, None) for p, kind, power in [("a", "monocrystalline", 0.4), ("b", "Thin Film", 0.5), ("c", None, 0.4), ("d", "thin_film", 0.0)]]
    failures = spark.createDataFrame([("a", 60.0), ("a", 40.0), ("a", None)], "panel_id string, repair_cost_usd double")
    schema = "panel_id string, irradiance_w_m2 double, panel_temperature_c double, power_output_kw double"
    readings = [("a", 1000.0, 25.0, 0.35), ("a", 500.0, 25.0, 0.15), ("a", 100.0, 25.0, 9.0), ("a", 900.0, None, 9.0), ("b", 1000.0, 25.0, 0.6)]
    got = {r.panel_id: tuple(r)[1:] for r in assets.replacement_payback(spark.createDataFrame(panels, REGISTRY), failures, spark.createDataFrame(readings, schema)).collect()}
    assert got["a"] == pytest.approx((480, 100, 0.05, 114.6, 4.188482), rel=1e-6)
    assert got["b"][:4] == pytest.approx((400, 0, -0.1, -29.2)) and got["b"][4] is None and len(got) == 2


def test_daily_summary_does_not_depend_on_the_loads(spark, tmp_path):
    rng = random.Random(3)
    rows = [("a", NOON, NOON, 0.2, None, 800.0), ("a", NOON + HOUR, NOON + HOUR, 0.1, float("nan"), 800.0), ("a", NOON, NOON + 90 * HOUR, 0.3, 18.0, 800.0)]
    for _ in range(300):
        at = NOON + rng.randrange(200) * HOUR
        rows.append((rng.choice("bc"), at, at + dt.timedelta(minutes=rng.randrange(20000), seconds=len(rows) % 60, microseconds=len(rows)), rng.random(), 17.0, rng.choice([50.0, 500.0])))
    whole = spark.createDataFrame(rows, LOAD)
    expected = sorted(daily.summarize_days(daily.current_readings(whole)).collect())
    a = expected[0]
    assert a[:3] == ("a", NOON.date(), 2) and a[3:6] == pytest.approx((0.2, 0.3, 18.0)) and a[6] == NOON + 90 * HOUR
    loads = [spark.createDataFrame(rows[i::4], LOAD) for i in range(4)]
    for i in (2, 0, 3, 1, 0):  # out of order, and one of them twice
        daily.apply_load(spark, loads[i], str(i), str(tmp_path))
    daily.apply_load(spark, loads[0].limit(0), "empty", str(tmp_path))
    got = sorted(daily.read_summary(spark, str(tmp_path)).collect())
    assert [r[:3] + r[6:] for r in got] == [r[:3] + r[6:] for r in expected]
    assert [r[3:6] for r in got] == [pytest.approx(r[3:6]) for r in expected]


def test_daily_summary_leaves_other_days_as_they_are(spark, tmp_path):
    for i in range(2):
        at = NOON + 24 * i * HOUR
        before = {p: p.stat().st_mtime_ns for p in tmp_path.glob("summary/day=*/*.parquet")}
        daily.apply_load(spark, spark.createDataFrame([("a", at, at, 0.2, 17.0, 800.0)], LOAD), str(i), str(tmp_path))
    assert len(before) == 1 and all(p.stat().st_mtime_ns == changed for p, changed in before.items())


def test_cost_development_of_the_worked_example(spark):
    january = dt.date(2023, 1, 5)
    rows = [("1", january, 100.0, dt.datetime(2023, 1, 20)), ("1", january, 150.0, dt.datetime(2023, 3, 3)), ("1", january, 150.0, dt.datetime(2023, 3, 3))]
    rows += [("2", dt.date(2023, 2, 9), 70.0, dt.datetime(2023, 3, 1)), ("2", None, 70.0, dt.datetime(2023, 3, 2)), ("3", dt.date(2030, 1, 1), 9.0, dt.datetime(2023, 1, 1))]
    schema = "event_id string, failure_date date, repair_cost_usd double, updated_at timestamp_ntz"
    got = sorted(tuple(r) for r in cost.cost_development(spark.createDataFrame(rows, schema)).collect())
    first = [dt.date(2023, m, 1) for m in (1, 2, 3, 4)]
    assert got == [
        (first[0], first[1], 1, 100.0, pytest.approx(200 / 3)),
        (first[0], first[2], 1, 100.0, pytest.approx(200 / 3)),
        (first[0], first[3], 1, 150.0, 100.0),
        (first[1], first[2], 0, 0.0, None),
        (first[1], first[3], 0, 0.0, None),
    ]


PANEL = "panel_id string, installation_date date, decommissioned_date date"
FAILURE = "panel_id string, failure_date date, failure_type string"
START, END = dt.date(2021, 1, 1), dt.date(2024, 1, 1)


def test_wear_out_of_new_panels_has_a_closed_form(spark):
    panels = [(p, START, None) for p in "abcd"]
    days = [10, 400, 700, 1000]
    failures = [("a", START + dt.timedelta(days=d), "Hot Spots") for d in days] + [("b", END, "late"), ("b", START, None)]
    (r,) = reliability.wear_out(spark.createDataFrame(panels, PANEL), spark.createDataFrame(failures, FAILURE), START, END).collect()
    span = (END - START).days
    shape = len(days) / sum(math.log(span / (d + 0.5)) for d in days)
    assert (r.failure_type, r.failures) == ("hot_spots", 4)
    assert (r.shape, r["rate"]) == pytest.approx((shape, 4 / (4 * (span / 365.25) ** shape)), rel=1e-9)


def test_wear_out_has_the_greatest_likelihood(spark):
    rng = random.Random(5)
    panels = [(str(i), dt.date(2016, 1, 1) + dt.timedelta(days=rng.randrange(1500)), None if i % 3 else dt.date(2022, 6, 1)) for i in range(60)]
    failures = []
    for i in range(300):
        at = START + dt.timedelta(days=int(1090 * (1 - rng.random() ** 3)))
        failures.append((str(rng.randrange(60)), at, "wear"))
    failures += [(p, START, "early") for p, installed, _ in panels if installed > dt.date(2019, 6, 1)]
    got = {r.failure_type: r for r in reliability.wear_out(spark.createDataFrame(panels, PANEL), spark.createDataFrame(failures, FAILURE), START, END).collect()}
    installed = {p: i for p, i, _ in panels}
    windows = {p: ((START - i).days / 365.25, ((d or END) - i).days / 365.25) for p, i, d in panels}
    ages = [((at - installed[p]).days + 0.5) / 365.25 for p, at, kind in failures if kind == "wear"]
    ages = [t for t, (p, _, _) in zip(ages, failures) if t < windows[p][1]]

    def likelihood(shape, rate):
        return sum(math.log(rate * shape * t ** (shape - 1)) for t in ages) - rate * sum(b**shape - a**shape for a, b in windows.values())

    wear = got["wear"]
    best = likelihood(wear.shape, wear["rate"])
    assert wear.failures == len(ages)
    assert wear["rate"] * sum(b**wear.shape - a**wear.shape for a, b in windows.values()) == pytest.approx(len(ages), rel=1e-9)
    for step in (0.999, 1.001):
        assert likelihood(wear.shape * step, wear["rate"]) < best and likelihood(wear.shape, wear["rate"] * step) < best
    # Failures only at the very start of what was observed of old panels: ever smaller shapes fit better.
    assert got["early"].shape is None and got["early"]["rate"] is None


def test_variance_sources_of_the_worked_example(spark):
    levels = ["site_id", "panel_type", "panel_id"]
    rows = [("S", "T", "a", 18.0), ("S", "T", "a", 20.0), ("S", "T", "b", 14.0), ("S", "T", "b", 16.0), ("S", "T", "c", None)]
    schema = "site_id string, panel_type string, panel_id string, v double"
    table = spark.createDataFrame(rows, schema)
    got = {r.source: tuple(r)[1:] for r in condition.variance_sources(table, "v", levels).collect()}
    assert got == {"site_id": (1, 0, 0), "panel_type": (1, 0, 0), "panel_id": (2, 16, 80), "reading": (4, 4, 20)}
    equal = condition.variance_sources(table.withColumn("v", F.lit(18.1)), "v", levels).collect()
    assert [(r.sum_of_squares, r.share_pct) for r in equal] == [(0, None)] * 4
    assert condition.variance_sources(table.where("v > 99"), "v", levels).count() == 0
