"""Capability indices, grades, histogram and overlay on worked examples."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fleetqc.operators import capability as cap


def values(spark, xs, group="S"):
    return spark.createDataFrame([(group, x) for x in xs], "site_id string, v double")


def test_indices_example(spark):
    row = cap.capability_indices(values(spark, [17.0, 18.0, 19.0]), "v", by=["site_id"]).first()
    assert row.mean == 18.0 and row.std_dev == 1.0
    assert row.cp == pytest.approx(7 / 6) and row.cpu == pytest.approx(4 / 3) and row.cpl == pytest.approx(1.0) and row.cpk == pytest.approx(1.0)


def test_zero_spread_gives_signed_infinity(spark):
    row = cap.capability_indices(values(spark, [30.0, 30.0]), "v", by=["site_id"]).first()
    assert row.cp == math.inf and row.cpu == -math.inf and row.cpl == math.inf and row.cpk == -math.inf


def test_single_value_gives_null_indices(spark):
    row = cap.capability_indices(values(spark, [18.0]), "v", by=["site_id"]).first()
    assert row.cp is None and row.cpk is None


def test_second_routine_reports_infinity_without_spread(spark):
    row = cap.capability_with_target(values(spark, [18.0]), "v", by=["site_id"]).first()
    assert row.target == 18.5 and row.cp == row.cpk == math.inf


@pytest.mark.parametrize("cpk,grade", [(1.67, "Excellent"), (1.66, "Adequate"), (1.33, "Adequate"), (1.0, "Marginal"), (0.99, "Inadequate"), (None, "Inadequate"), (math.inf, "Excellent")])
def test_grades(spark, cpk, grade):
    df = spark.createDataFrame([(cpk,)], "cpk double")
    assert df.select(cap.capability_grade(F.col("cpk"))).first()[0] == grade


def test_histogram_bins_sum_to_n_and_keep_empty_bins(spark):
    df = values(spark, [15.0, 15.5, 22.0, 22.0, 18.0])
    rows = cap.histogram(df, "v", by=["site_id"]).orderBy("bin").collect()
    assert len(rows) == 30 and sum(r["count"] for r in rows) == 5
    assert rows[-1]["count"] == 2 and rows[0]["count"] == 1
    assert rows[0].bin_start == 15.0 and rows[-1].bin_end == pytest.approx(22.0)


def test_histogram_widens_a_constant_series(spark):
    rows = cap.histogram(values(spark, [5.0, 5.0]), "v", by=["site_id"]).orderBy("bin").collect()
    assert rows[0].bin_start == 4.5 and rows[-1].bin_end == pytest.approx(5.5) and rows[15]["count"] == 2


def test_overlay_peak_equals_tallest_bin(spark):
    df = values(spark, [15.0, 16.0, 16.0, 17.0, 18.0, 18.0, 18.0, 20.0])
    curve = cap.normal_overlay(df, "v", by=["site_id"])
    tallest = cap.histogram(df, "v", by=["site_id"]).agg(F.max("count")).first()[0]
    assert curve.count() == 100 and curve.agg(F.max("y")).first()[0] == pytest.approx(tallest)
    assert cap.normal_overlay(values(spark, [3.0, 3.0]), "v", by=["site_id"]).count() == 0


def test_spec_compliance_counts(spark):
    row = cap.spec_compliance(values(spark, [14.9, 15.0, 22.0, 22.1]), "v", by=["site_id"]).first()
    assert (row.below, row.within, row.above) == (1, 2, 1) and row.within_pct == 50.0
