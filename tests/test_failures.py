"""Pareto, reliability and cost operators on worked examples."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetqc.functions.columns import normalize_failure_type
from fleetqc.operators import cost, pareto, reliability

D = dt.date
SCHEMA = "event_id string, panel_id string, site_id string, failure_date date, failure_type string, repair_cost_usd double, downtime_hours double, repair_time_hours double, root_cause string"


def failures(spark):
    rows = [
        ("E1", "P1", "S", D(2023, 1, 1), "corrosion", 100.0, 10.0, None, "soiling"),
        ("E2", "P1", "S", D(2023, 1, 11), "Soiling ", 300.0, 30.0, None, "aging"),
        ("E3", "P1", "S", D(2023, 1, 11), "soiling", 200.0, 100.0, None, None),
        ("E4", "P1", "S", D(2023, 3, 2), "CORROSION", 10000.0, 500.0, None, "manufacturing_defect"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_normalized_failure_type(spark):
    df = spark.createDataFrame([(" Hot Spots",), ("micro-cracks",), ("HOT_SPOTS",), (" ",), (None,)], "t string")
    assert [r[0] for r in df.select(normalize_failure_type("t")).collect()] == ["hot_spots", "micro_cracks", "hot_spots", None, None]


def test_pareto_shares(spark):
    cats = ["a"] * 5 + ["b"] * 3 + ["c", "d", None]
    df = spark.createDataFrame([(c,) for c in cats], "c string")
    rows = pareto.pareto_by_count(df, "c").orderBy("rank").collect()
    assert [r.cumulative_pct for r in rows] == [50.0, 80.0, 90.0, 100.0]
    few = pareto.vital_few(pareto.pareto_by_count(df, "c")).orderBy("rank").collect()
    assert [r.category for r in few] == ["a", "b"]


def test_failure_gaps_example(spark):
    rows = reliability.failure_gaps(failures(spark)).orderBy("failure_date", "event_id").collect()
    assert [r.gap_hours for r in rows] == [None, 240.0, 0.0, 1200.0]


def test_mtbf_examples(spark):
    assert reliability.mtbf(failures(spark), ["panel_id"]).first().mtbf_hours == 480.0
    one = failures(spark).where("event_id = 'E1'")
    row = reliability.mtbf(one, ["panel_id"]).first()
    assert row.mtbf_hours == 4320.0 and row.fallback_used
    same_day = failures(spark).where("event_id in ('E2', 'E3')")
    assert reliability.mtbf(same_day, ["panel_id"]).first().mtbf_hours == 0.1
    undated = failures(spark).where("event_id in ('E1', 'E2')").withColumn("failure_date", F.when(F.col("event_id") == "E2", F.col("failure_date")))
    assert reliability.mtbf(undated, ["panel_id"]).first().mtbf_hours == 2160.0


def test_reliability_examples(spark):
    row = reliability.reliability_metrics(failures(spark), ["site_id"]).first()
    assert (row.mtbf_hours, row.mttr_hours, row.availability_pct, row.failure_rate) == (480.0, 160.0, 75.0, 0.002083)
    bare = failures(spark).where("event_id = 'E1'").withColumn("downtime_hours", F.lit(None).cast("double"))
    row = reliability.reliability_metrics(bare, ["site_id"]).first()
    assert (row.mtbf_hours, row.mttr_hours, row.availability_pct) == (4320.0, 8.0, 99.82)


def test_mtbf_trend_example(spark):
    rows = [(f"E{i}", "S", D(2023, 1, 5)) for i in range(3)] + [("E9", "S", D(2023, 3, 1))]
    df = spark.createDataFrame(rows, "event_id string, site_id string, failure_date date")
    trend = reliability.mtbf_trend(reliability.monthly_failures(df, ["site_id"]), ["site_id"]).orderBy("month").collect()
    assert [(r.months_elapsed, r.mtbf_trend_hours) for r in trend] == [(1, 240.0), (3, 540.0)]


def test_cost_examples(spark):
    df = failures(spark)
    s = cost.repair_cost_summary(df, ["site_id"]).first()
    assert (s.total_cost, s.mean_cost, s.max_cost) == (10600.0, 2650.0, 10000.0)
    d = cost.downtime_cost(df, ["site_id"]).first()
    assert (d.total_downtime_cost, d.mean_downtime_cost) == (64000.0, 16000.0)
    typed = df.withColumn("failure_type", normalize_failure_type("failure_type"))
    ranked = {r.failure_type: (r.total_cost, r.rank) for r in cost.cost_by_category(typed, "failure_type").collect()}
    assert ranked == {"corrosion": (10100.0, 1), "soiling": (500.0, 2)}
    adjusted = sorted(r.adjusted_cost for r in cost.downtime_adjusted_cost(df.withColumn("severity_level", F.lit(1))).collect())
    assert adjusted == pytest.approx([110.0, 390.0, 400.0])


def test_cumulative_cost_and_step_curve(spark):
    run = cost.cumulative_cost(failures(spark)).orderBy("position").collect()
    assert [r.cumulative_cost for r in run] == [100.0, 400.0, 600.0, 10600.0]
    curve = cost.cost_step_curve(failures(spark)).orderBy("point").collect()
    assert [r.cumulative_cost for r in curve] == [0.0, 0.0, 100.0, 100.0, 400.0, 400.0, 600.0, 600.0, 10600.0, 10600.0]
    assert curve[0].ts == dt.datetime(2022, 12, 2) and curve[-1].ts == dt.datetime(2023, 4, 1)


def test_null_cost_adds_zero_to_the_running_total(spark):
    df = failures(spark).withColumn("repair_cost_usd", F.when(F.col("event_id") != "E2", F.col("repair_cost_usd")))
    run = cost.cumulative_cost(df).orderBy("position").collect()
    assert [r.cumulative_cost for r in run] == [100.0, 100.0, 300.0, 10300.0]


def test_preventable_weights(spark):
    row = cost.preventable_cost(failures(spark), ["site_id"]).first()
    assert row.preventable_cost == pytest.approx(100 * 0.8 + 300 * 0.1 + 200 * 0.5 + 10000 * 0.2)


def test_daily_availability_splits_downtime_over_days(spark):
    panels = spark.createDataFrame(
        [("P1", "S", dt.date(2022, 1, 1), None), ("P2", "S", dt.date(2023, 1, 2), dt.date(2023, 1, 3))],
        "panel_id string, site_id string, installation_date date, decommissioned_date date",
    )
    fails = spark.createDataFrame(
        [("E1", "S", dt.date(2023, 1, 1), 30.0), ("E2", "S", dt.date(2023, 1, 3), 0.0)],
        "event_id string, site_id string, failure_date date, downtime_hours double",
    )
    sites = spark.createDataFrame([("S",), ("T",)], "site_id string")
    rows = reliability.daily_availability(fails, panels, sites, dt.date(2023, 1, 1), dt.date(2023, 1, 3))
    got = {(r.site_id, r.day): (r.panels_in_service, r.lost_hours, r.availability_pct) for r in rows.collect()}
    assert got[("S", D(2023, 1, 1))] == (1, 24.0, 0.0)
    assert got[("S", D(2023, 1, 2))][0:2] == (2, 6.0) and got[("S", D(2023, 1, 2))][2] == pytest.approx(87.5)
    assert got[("S", D(2023, 1, 3))] == (1, 0.0, 100.0)
    assert got[("T", D(2023, 1, 1))] == (0, 0.0, None)
