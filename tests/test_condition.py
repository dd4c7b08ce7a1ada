"""Jobs on the condition of panels, on rows built in the test with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from fleetqc.operators import condition, reliability
from fleetqc.plans.condition import clear_sky_irradiance_residuals

NOON = dt.datetime(2023, 5, 1, 12)
READING = "panel_id string, timestamp timestamp_ntz, site_id string, panel_type string, power_output_kw double, efficiency_percent double, irradiance_w_m2 double"


def reading(panel, at, power=None, efficiency=None, irradiance=800.0, site="S", kind="thin_film"):
    return panel, at, site, kind, power, efficiency, irradiance


def days(n):
    return dt.timedelta(days=n)


def test_change_point_of_the_worked_example(spark):
    rows = [("a", NOON + days(i), v) for i, v in enumerate([20.0, 20.0, 16.0, 16.0])]
    rows += [("flat", NOON + days(i), 18.0) for i in range(5)] + [("one", NOON, 18.0)]
    rows += [("tie", NOON + days(i), v) for i, v in enumerate([1.0, 2.0, 1.0])]
    got = {r.panel_id: r for r in condition.change_points(spark.createDataFrame(rows, "panel_id string, timestamp timestamp_ntz, value double")).collect()}
    assert set(got) == {"a", "tie"}
    assert got["a"][1:] == (4, NOON + days(2), 20.0, 16.0, -4.0, pytest.approx(100))
    assert got["tie"].change_timestamp == NOON + days(1) and got["tie"].explained_pct == pytest.approx(25)


@pytest.mark.parametrize("blocks", [1, 7])
def test_change_points_match_a_search_of_all_splits(spark, blocks):
    rng, rows, expected = random.Random(blocks), [], {}
    for panel, n in [("hot", 900), ("b", 40), ("c", 2), ("d", 3)]:
        values = [round(rng.gauss(18 if i < n * 0.7 else 17, 0.5), 2) for i in range(n)]
        rows += [(panel, NOON + days(i), v) for i, v in enumerate(values)]
        mean = sum(values) / n

        def gain(k):
            return k * (n - k) / n * (sum(values[:k]) / k - sum(values[k:]) / (n - k)) ** 2

        best = max(range(1, n), key=gain)
        expected[panel] = (NOON + days(best), 100 * gain(best) / sum((v - mean) ** 2 for v in values))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(blocks))
    try:
        found = condition.change_points(spark.createDataFrame(rows, "panel_id string, timestamp timestamp_ntz, value double")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {r.panel_id: (r.change_timestamp, pytest.approx(r.explained_pct)) for r in found} == expected


def test_output_relative_to_peers(spark):
    rows = [reading(p, NOON, v) for p, v in [("a", 0.2), ("b", 0.3), ("c", 0.4)]]
    rows += [reading(p, NOON + days(1), v) for p, v in [("a", 0.2), ("b", 0.3)]]  # too few peers
    rows += [reading(p, NOON + days(2), 0.0) for p in "abc"] + [reading("d", NOON, 9.0, irradiance=100.0), reading("d", NOON, 9.0, kind=None)]
    got = {r.panel_id: (r.compared_readings, round(r.relative_output_pct, 4)) for r in condition.relative_output(spark.createDataFrame(rows, READING)).collect()}
    assert got == {"a": (1, 66.6667), "b": (1, 100.0), "c": (1, 133.3333)}


def test_repairs_compare_the_days_around_them(spark):
    failed, repaired = dt.date(2023, 5, 10), dt.date(2023, 5, 12)
    schema = "event_id string, panel_id string, failure_date date, repair_date date, failure_type string"
    events = [("1", "a", failed, repaired, "Hot Spots"), ("2", "b", failed, repaired, "hot_spots"), ("3", "c", failed, repaired, "hot_spots")]
    events += [("4", "a", repaired, failed, "soiling"), ("5", "a", failed, None, "soiling"), ("6", "c", failed, repaired, None)]
    start, end = dt.datetime(2023, 5, 10), dt.datetime(2023, 5, 13)
    second = dt.timedelta(seconds=1)
    rows = [reading("a", start - days(30), efficiency=10.0), reading("a", start - second, efficiency=14.0), reading("a", start - days(30) - second, efficiency=99.0)]
    rows += [reading("a", start, efficiency=99.0), reading("a", end - second, efficiency=99.0), reading("a", end, efficiency=15.0)]
    rows += [reading("a", end + days(30) - second, efficiency=17.0), reading("a", end + days(30), efficiency=99.0)]
    rows += [reading("b", start - days(1), efficiency=10.0), reading("b", end, efficiency=12.0), reading("c", end, efficiency=12.0)]
    repaired_events = condition.repaired_failures(spark.createDataFrame(events, schema))
    got = {r.failure_type: tuple(r)[1:] for r in condition.repair_effects(spark.createDataFrame(rows, READING), repaired_events).collect()}
    # Changes of 4 and 2: mean 3, deviation sqrt(2), so t = 3 / (sqrt(2) / sqrt(2)).
    assert got == {"hot_spots": (3, 2, 11.0, 14.0, 3.0, pytest.approx(3.0)), None: (1, 0, None, None, None, None)}


def test_energy_leaves_out_long_gaps(spark):
    hours = [(0, 0.1), (6, 0.3), (12.5, 5.0), (13.5, 1.0)]
    rows = [reading("a", NOON + dt.timedelta(hours=h), p, irradiance=1000.0) for h, p in hours]
    rows += [reading("b", NOON, 1.0), reading("b", NOON + dt.timedelta(hours=1), 1.0)]
    intervals = condition.energy_intervals(spark.createDataFrame(rows, READING))
    assert sorted(round(r.energy_kwh, 6) for r in intervals.collect()) == [1.0, 1.2, 3.0]
    panels = spark.createDataFrame([("a", 0.6), ("b", None)], "panel_id string, rated_power_kw double")
    (row,) = condition.energy_yield(intervals, panels).collect()
    assert (row.month, row.panel_hours, round(row.energy_kwh, 6), round(row.performance_ratio, 6)) == (dt.date(2023, 5, 1), 8.0, 5.2, 100.0)


def test_dry_days_follow_the_last_rain(spark):
    first = dt.datetime(2023, 3, 1)
    weather = spark.createDataFrame([("S", first, 2.0), ("S", first + days(3), 0.1), ("S", first + days(1), 0.0), ("S", first, 2.0)], "site_id string, timestamp timestamp_ntz, precipitation_mm double")
    rows = [("S", first + days(i), float(i)) for i in range(-1, 5)] + [("S", first + days(4), 6.0), ("T", first, 1.0)]
    got = condition.soiling(spark.createDataFrame(rows, "site_id string, timestamp timestamp_ntz, residual double"), weather).collect()
    # March 1 to 5 have 0, 1, 2, 0 and 1 dry days.
    assert {r.dry_days: (r.days, r.readings, r.mean_residual) for r in got} == {0: (2, 2, 1.5), 1: (2, 3, 11 / 3), 2: (1, 1, 2.0)}


def test_correlations_use_complete_pairs(spark):
    rows = [("S", 1.0, 1, 5.0), ("S", 2.0, 2, 5.0), ("S", 3.0, 3, 5.0), ("S", 100.0, None, 5.0), ("S", None, 9, 6.0), ("T", 1.0, 1, None)]
    got = condition.correlations(spark.createDataFrame(rows, "site_id string, m double, x int, y double"), ["m"], ["x", "y"]).collect()
    assert {(r.site_id, r.driver): (r.n, r.correlation and round(r.correlation, 9)) for r in got} == {("S", "x"): (3, 1.0), ("S", "y"): (4, None), ("T", "x"): (1, None), ("T", "y"): (0, None)}


def test_clear_sky_of_the_worked_examples(spark, tmp_path):
    columns = "panel_id string, timestamp timestamp_ntz, irradiance_w_m2 double, received_at timestamp_ntz, power_output_kw double, efficiency_percent double"
    rows = [("a", dt.datetime(2023, 3, 21, h, 40), v, NOON, 1.0, 1.0) for h, v in [(12, 900.0), (19, 5.0), (5, None)]]
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/panel_performance.parquet")
    got = {r.timestamp.hour: (round(r.clear_sky_w_m2, 6), round(r.residual_w_m2, 6)) for r in clear_sky_irradiance_residuals(spark, str(tmp_path)).collect()}
    assert got == {12: (1440.0, -540.0), 19: (0.0, 5.0)}


def test_failure_rate_counts_every_observed_day_once(spark):
    start, end = dt.date(2021, 1, 1), dt.date(2024, 1, 1)
    panels = [("a", dt.date(2018, 6, 1), None), ("b", dt.date(2022, 2, 28), dt.date(2023, 3, 1)), ("c", end, None), ("d", None, None), ("e", start, start)]
    failures = [("a", dt.date(2020, 12, 31)), ("a", start), ("a", dt.date(2023, 12, 31)), ("a", end), ("b", dt.date(2023, 2, 28)), ("b", dt.date(2023, 3, 1)), ("x", start), ("a", None)]
    expected: dict = {}
    for name, installed, gone in panels:
        day = max(installed or end, start)
        while day < min(gone or end, end):
            row = expected.setdefault(int((day - installed).days / 365.25), [0, 0])
            row[0] += 1
            row[1] += failures.count((name, day))
            day += days(1)
    table = spark.createDataFrame(panels, "panel_id string, installation_date date, decommissioned_date date")
    got = reliability.failure_rate_by_age(table, spark.createDataFrame(failures, "panel_id string, failure_date date"), start, end).collect()
    assert {r.age_years: [round(r.panel_years * 365.25), r.failures] for r in got} == expected
    assert all(math.isclose(r.failures_per_panel_year, r.failures / r.panel_years) for r in got)


def test_recurring_failures_of_the_worked_example(spark):
    rows = [("a", dt.date(2023, 1, 1), "soiling"), ("a", dt.date(2023, 1, 11), "Soiling "), ("a", dt.date(2023, 6, 1), "soiling"), ("a", None, "soiling")]
    rows += [("b", dt.date(2023, 10, 2), "corrosion"), ("b", dt.date(2023, 12, 31), "corrosion"), ("b", dt.date(2023, 10, 2), "corrosion"), ("c", dt.date(2023, 1, 1), "hot_spots")]
    got = reliability.recurrences(spark.createDataFrame(rows, "panel_id string, failure_date date, failure_type string"), 90, dt.date(2023, 10, 2)).collect()
    assert {r.failure_type: tuple(r)[1:] for r in got} == {
        "soiling": (3, 1, pytest.approx(100 / 3), 10.0),
        "corrosion": (2, 2, 100.0, 90.0),
        "hot_spots": (1, 0, 0.0, None),
    }


def test_work_orders_are_numbered_by_urgency(spark):
    end, day = dt.date(2023, 12, 31), dt.date(2023, 5, 1)
    schema = "panel_id string, failure_date date, repair_date date, severity_level int, failure_type string, downtime_hours double, repair_cost_usd double"
    rows = [
        ("late", day + days(9), None, 5, "soiling", 1.0, 1.0),
        ("early", day, None, 5, "Hot Spots", 0.0, 1.0),
        ("early", None, end + days(1), 1, None, None, 1.0),
        ("undated", None, None, 5, "corrosion", None, None),
        ("b", day, None, 2, "soiling", None, None),
        ("a", day, None, 2, "soiling", None, None),
        ("unrated", day, None, None, None, None, None),
        ("gone", day, None, 5, None, None, None),
        ("repaired", day, end, 5, None, None, None),
        ("future", end + days(1), None, 5, None, None, None),
    ]
    panels = spark.createDataFrame([("early", "S", "n1", None), ("gone", "S", "n2", end), ("a", "S", "n3", end + days(1))], "panel_id string, site_id string, serial_number string, decommissioned_date date")
    got = reliability.work_orders(spark.createDataFrame(rows, schema), panels, end).orderBy("priority").collect()
    assert [(r.priority, r.panel_id) for r in got] == list(enumerate(["early", "late", "undated", "a", "b", "unrated"], 1))
    # Materials for hot spots cost 250, three times at severity 5.
    assert tuple(got[0])[2:] == ("S", "n1", 2, 5, day, ["hot_spots"], 750.0)
    assert tuple(got[5])[2:] == (None, None, 1, None, day, [], None)

