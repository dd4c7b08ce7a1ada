"""Jobs that write tables: every analysis has its own, and uploads build on the last run's failure table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetqc.functions.frames import join_spread
from fleetqc.operators.capability import histogram
from fleetqc.plans.ingest import failure_reports_ingest
from fleetqc.sources.schemas import SCHEMAS


def test_a_second_upload_starts_from_the_first_result(spark, tmp_path):
    # Two crew uploads made up for this test; the second one replaces the first.
    stored = spark.createDataFrame([], SCHEMAS["failure_events"])
    row = {c: "" for c in SCHEMAS["failure_reports_raw"].fieldNames()} | {"source_file": "a.csv", "line_no": 2, "panel_id": "SITE_A_P1", "failure_date": "2023-10-23"}
    row |= {"failure_type": "soiling", "severity_level": "3", "site_id": "SITE_A", "repair_cost_usd": "10"}
    for name, event in [("first", "EVT_0000000001"), ("second", "EVT_0000000002")]:
        stored.write.parquet(f"{tmp_path}/{name}/failure_events.parquet")
        spark.createDataFrame([row | {"event_id": event}], SCHEMAS["failure_reports_raw"]).write.parquet(f"{tmp_path}/{name}/failure_reports_raw.parquet")
    run = f"{tmp_path}/run"
    first = failure_reports_ingest(spark, f"{tmp_path}/first", run)
    assert [(r.event_id, r.failure_date) for r in first.collect()] == [("EVT_0000000001", dt.date(2023, 10, 23))]
    second = failure_reports_ingest(spark, f"{tmp_path}/second", run)
    assert sorted(r.event_id for r in second.collect()) == ["EVT_0000000001", "EVT_0000000002"]
    assert first.count() == 1


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_groups_are_joined_in_slices(spark, how):
    rows = spark.range(1000).select(F.when(F.col("id") < 900, "hot").when(F.col("id") < 950, F.lit(None)).otherwise(F.col("id").cast("string")).alias("k"), "id")
    groups = rows.select("k").distinct().where("k is null or k <> '999'").withColumn("name", F.concat(F.lit("n"), F.coalesce("k", F.lit("null"))))
    got = join_spread(rows, groups, ["k"], "id", how).collect()
    assert len(got) == (1000 if how == "left" else 999)
    assert all(r.name == (None if r.k == "999" else f"n{r.k or 'null'}") for r in got)


def test_histogram_counts_repeated_values(spark):
    rows = [("S", 0.0)] * 50 + [("S", 1.0), ("S", 3.0), ("S", None), (None, 2.0)]
    got = histogram(spark.createDataFrame(rows, "site_id string, v double"), "v", ["site_id"], bins=3).collect()
    assert {(r.site_id, r.bin): r["count"] for r in got} == {("S", 1): 50, ("S", 2): 1, ("S", 3): 1, (None, 1): 0, (None, 2): 1, (None, 3): 0}
