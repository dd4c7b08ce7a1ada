"""Jobs on small telemetry tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetqc.operators.profile import numeric_summary
from fleetqc.plans import quality, spc
from fleetqc.sources.schemas import PANEL_PERFORMANCE

JUNE, JULY = dt.datetime(2023, 6, 1), dt.datetime(2023, 7, 10)


def telemetry(spark, folder, rows) -> str:
    """A telemetry table with (panel, time, power) readings; returns its folder."""
    df = spark.createDataFrame(rows, "panel_id string, timestamp timestamp_ntz, power_output_kw double")
    given = {"received_at": F.col("timestamp"), "site_id": F.substring("panel_id", 1, 6)}
    columns = [
        (F.col(f.name) if f.name in df.columns else given.get(f.name, F.lit(None))).cast(f.dataType).alias(f.name)
        for f in PANEL_PERFORMANCE.fields
    ]
    df.select(*columns).write.parquet(f"{folder}/panel_performance.parquet")
    return str(folder)


def hourly(panel: str, start: dt.datetime, values) -> list:
    return [(panel, start + dt.timedelta(hours=i), float(v)) for i, v in enumerate(values)]


def test_range_limit_alerts(spark, tmp_path):
    rows = hourly("SITE_A_1", JUNE, [10, 12, 11, 13, 12]) + hourly("SITE_A_1", JULY, [12, 12, 12, 12, 18, 19, 12])
    rows += hourly("SITE_A_2", JUNE, [5, 5, 5, 5]) + hourly("SITE_A_2", JULY, [1, 9, 1, 9, 1])  # too short a baseline
    rows += hourly("SITE_A_3", JUNE, [4] * 5) + hourly("SITE_A_3", JULY, [4, 4.5])  # a baseline of equal values
    found = spc.range_limit_alerts(spark, telemetry(spark, tmp_path, rows)).orderBy("panel_id", "timestamp").collect()
    assert [(r.panel_id, r.timestamp, r.rolling_range) for r in found] == [
        ("SITE_A_1", JULY + dt.timedelta(hours=5), 7.0),
        ("SITE_A_1", JULY + dt.timedelta(hours=6), 7.0),
        ("SITE_A_3", JULY + dt.timedelta(hours=1), 0.5),
    ]
    assert (found[0].cl, found[0].ucl) == (3.0, pytest.approx(6.342)) and found[2].ucl == 0


def test_baseline_limit_alerts(spark, tmp_path):
    rows = hourly("SITE_A_1", JUNE, [10, 12, 10, 12]) + hourly("SITE_A_1", JULY, [11, 30, -5])
    found = spc.baseline_limit_alerts(spark, telemetry(spark, tmp_path, rows)).orderBy("timestamp").collect()
    assert [r.value for r in found] == [30, -5]


def test_power_capability_by_site(spark, tmp_path):
    rows = hourly("SITE_A_1", JUNE, [0.3, 0.4, 0.5, float("nan")]) + hourly("SITE_B_1", JUNE, [0.45])
    a, b = quality.power_capability_by_site(spark, telemetry(spark, tmp_path, rows)).orderBy("site_id").collect()
    assert (a.n, a.target) == (3, 0.4)
    assert [a.mean, a.std_dev, a.cp, a.cpu, a.cpl, a.cpk] == pytest.approx([0.4, 0.1, 1 / 3, 1 / 3, 1 / 3, 1 / 3])
    assert (b.n, b.mean, b.std_dev, b.cpk) == (1, 0.45, None, None)


def test_numeric_summary_with_many_ties(spark):
    rows = [(0, 1.0, None), (0, 1.0, None), (0, 2.0, None), (7, 4.0, None), (None, float("nan"), None)]
    summary = numeric_summary(spark.createDataFrame(rows, "ties int, few double, empty double")).collect()
    found = {r.column_name: (r["count"], r.min, r.q25, r.q50, r.q75, r.max) for r in summary}
    assert found == {"ties": (4, 0, 0, 0, 1.75, 7), "few": (4, 1, 1, 1.5, 2.5, 4), "empty": (0, None, None, None, None, None)}


def test_numeric_summary_does_not_grow_with_repeats(spark):
    df = spark.range(100_000).select(F.when(F.col("id") % 100 == 0, F.col("id")).otherwise(0).alias("mostly_zero"))
    r = numeric_summary(df).first()
    assert (r["count"], r.q25, r.q75, r.max) == (100_000, 0, 0, 99_900)
