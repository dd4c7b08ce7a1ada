"""Control limits and run rules on worked examples."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetqc.operators import spc

SERIES = [10.0, 12.0, 11.0, 13.0, 12.0, 14.0, 13.0, 30.0]
T0 = dt.datetime(2023, 1, 1)


def series(spark, values, panel="P1"):
    rows = [(panel, T0 + dt.timedelta(hours=6 * i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "panel_id string, timestamp timestamp_ntz, value double").where(F.col("value").isNotNull())


def test_xbar_limits_example(spark):
    row = spc.xbar_limits(series(spark, SERIES), ["panel_id"]).first()
    assert row.n == 8 and row.cl == pytest.approx(14.375)
    assert row.std_dev == pytest.approx(6.435116, abs=1e-6)
    assert row.ucl == pytest.approx(18.088062, abs=1e-6) and row.lcl == pytest.approx(10.661938, abs=1e-6)


def test_xbar_single_value_uses_floor(spark):
    row = spc.xbar_limits(series(spark, [5.0]), ["panel_id"]).first()
    assert row.std_dev is None and row.ucl == pytest.approx(5.000577)


def test_individuals_limits_example(spark):
    row = spc.individuals_limits(series(spark, SERIES), ["timestamp"], ["panel_id"]).first()
    assert row.mean_moving_range == pytest.approx(26 / 7)
    assert row.ucl == pytest.approx(24.255, abs=1e-3) and row.lcl == pytest.approx(4.495, abs=1e-3)


def test_constant_panel_collapses_on_centre_line(spark):
    row = spc.individuals_limits(series(spark, [0.1, 0.1, 0.1]), ["timestamp"], ["panel_id"]).first()
    assert row.std_dev == 0.0 and row.cl == 0.1 and row.ucl == row.lcl == row.cl


def test_single_value_has_no_limits(spark):
    row = spc.individuals_limits(series(spark, [3.0]), ["timestamp"], ["panel_id"]).first()
    assert row.ucl is None and row.lcl is None and row.mean_moving_range is None


def test_moving_range_skips_missing_values(spark):
    rows = spc.with_moving_range(series(spark, [1.0, None, 4.0]), ["timestamp"], ["panel_id"]).orderBy("timestamp").collect()
    assert [r.moving_range for r in rows] == [None, 3.0]


def test_rolling_and_range_limits_example(spark):
    rows = spc.with_rolling_range(series(spark, SERIES), ["timestamp"], ["panel_id"]).orderBy("timestamp").collect()
    assert [r.rolling_range for r in rows] == [None, None, None, None, 3.0, 3.0, 3.0, 18.0]
    lim = spc.range_limits(series(spark, SERIES), ["timestamp"], ["panel_id"]).first()
    assert lim.cl == pytest.approx(6.75) and lim.ucl == pytest.approx(14.2695) and lim.lcl == 0.0
    assert spc.range_limits(series(spark, [5.0, 5.0, 5.0]), ["timestamp"], ["panel_id"]).count() == 0


def test_value_on_a_limit_is_in_control(spark):
    df = series(spark, [3.0, 0.0, 0.0, 3.1]).withColumn("ucl", F.lit(3.0)).withColumn("lcl", F.lit(-3.0))
    flags = [r.f for r in df.orderBy("timestamp").select(spc.beyond(F.col("value"), F.col("ucl"), F.col("lcl")).alias("f")).collect()]
    assert flags == [False, False, False, True]


def _hits(spark, values, rule, cl=0.0, s=1.0):
    base = spark.createDataFrame([("P1", cl, s, None, None)], "panel_id string, cl double, std_dev double, ucl double, lcl double")
    out = spc.run_rule_hits(series(spark, values), ["timestamp"], ["panel_id"], baseline=base)
    return [r[0] for r in out.orderBy("timestamp").select(f"hits_{rule}").collect()]


def test_same_side_examples(spark):
    assert _hits(spark, [1.0] * 8, "seven_consecutive") == [1, 2, 2, 2, 2, 2, 2, 1]
    assert _hits(spark, [1, 1, 1, 0, 1, 1, 1, 1], "seven_consecutive") == [0] * 8


def test_trend_examples(spark):
    up = [-0.3, -0.2, -0.1, 0.0, 0.1, 0.2, 0.3]
    assert _hits(spark, up, "trend") == [1] * 7
    assert _hits(spark, up + [0.4], "trend") == [1, 2, 2, 2, 2, 2, 2, 1]
    assert _hits(spark, [1, 2, 3, 3, 4, 5, 6, 7], "trend") == [0] * 8


def test_two_of_three_examples(spark):
    assert _hits(spark, [2.5, 0.0, -2.5], "two_of_three") == [1, 1, 1]
    assert _hits(spark, [0.0, 2.5, 2.5, 0.0], "two_of_three") == [1, 2, 2, 1]
    assert _hits(spark, [2.5, 2.5], "two_of_three") == [0, 0]


def test_constant_panel_has_no_same_side_hits(spark):
    out = spc.run_rule_hits(series(spark, [2.0] * 9), ["timestamp"], ["panel_id"])
    assert [r.hits_seven_consecutive for r in out.collect()] == [0] * 9


def test_rule_counts_list_every_rule(spark):
    hits = spc.run_rule_hits(series(spark, SERIES), ["timestamp"], ["panel_id"])
    counts = {r.rule: (r.hits, r.points) for r in spc.rule_counts(hits, ["panel_id"]).collect()}
    assert set(counts) == set(spc.RULES)
    assert counts["trend"] == (0, 0)


def test_revised_limits_remove_outliers(spark):
    values = [10.0, 10.2, 9.9, 10.1, 10.0, 9.8, 10.1, 10.0, 10.2, 9.9, 10.0, 30.0]
    row = spc.revised_individuals_limits(series(spark, values), ["timestamp"], ["panel_id"]).first()
    assert row.rounds >= 1 and row.n_kept <= 11 and row.ucl < 30.0


def test_fleet_series_spans_panels(spark):
    df = series(spark, [1.0, 2.0], "A").unionByName(series(spark, [5.0, 5.0], "B"))
    rows = spc.control_chart(df, ["panel_id", "timestamp"], [], keep_position=True).orderBy("_pos").collect()
    assert [r._pos for r in rows] == [1, 2, 3, 4]
    assert [r.moving_range for r in rows] == [None, 1.0, 3.0, 0.0]


def test_constant_runs_span_blocks_and_skip_zero(spark):
    values = [0.217] * 30 + [0.1, 0.2] + [0.0] * 10 + [0.5] * 8 + [0.4] * 7 + [0.3, None, 0.3, 0.3, 0.3, 0.3, 0.3, 0.3, 0.3]
    runs = spc.constant_runs(series(spark, values), ["timestamp"], ["panel_id"]).orderBy("run_start").collect()
    assert [(r.value, r.readings) for r in runs] == [(0.217, 30), (0.5, 8), (0.3, 8)]
    assert runs[0].run_start == T0 and runs[0].run_end == T0 + dt.timedelta(hours=6 * 29)


def test_range_chart_flags_ranges_beyond_the_range_limit(spark):
    rows = spc.range_chart(series(spark, SERIES), ["timestamp"], ["panel_id"]).orderBy("timestamp").collect()
    assert [(r.rolling_range, r.out_of_control) for r in rows] == [(3.0, False), (3.0, False), (3.0, False), (18.0, True)]
    assert rows[0].cl == pytest.approx(6.75) and rows[0].ucl == pytest.approx(14.2695) and rows[0].lcl == 0.0
    assert spc.range_chart(series(spark, [5.0, 5.0, 5.0]), ["timestamp"], ["panel_id"]).count() == 0
