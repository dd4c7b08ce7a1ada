"""Streams give the batch answer, whatever the files, their order, the micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetqc.functions.columns import moments, ntz
from fleetqc.operators import spc
from fleetqc.operators.current import current_readings
from fleetqc.plans import streams
from fleetqc.sources.tables import read_table
from fleetqc.streaming import ingest, monitor

MONITOR_FROM = dt.datetime(2023, 7, 1)
ARRIVALS = ["in order", "out of order", "by site"]


@pytest.fixture(scope="module")
def table(spark, small_dir):
    return read_table(spark, small_dir, "panel_performance")


@pytest.fixture(scope="module")
def power(spark, table):
    return spc.value_series(current_readings(table), "power_output_kw", ["panel_id", "timestamp"])


def run_twice(table, arrivals: str, run) -> None:
    """Write the telemetry as four files; ``run`` the stream after two of them and again after the others."""
    part = F.ntile(4).over(Window.orderBy("received_at"))
    if arrivals == "by site":
        part = F.least(F.ascii(F.substring("panel_id", 6, 1)) - 64, F.lit(4))
    parts = table.withColumn("_part", part)
    folder = tempfile.mkdtemp(prefix="arrivals-")
    for i, n in enumerate([1, 4, 3, 2] if arrivals == "out of order" else [1, 2, 3, 4]):
        parts.where(F.col("_part") == n).drop("_part").coalesce(1).write.parquet(f"{folder}/panel_performance_{i}.parquet")
        if i % 2:
            run(f"{folder}/panel_performance_*.parquet/*.parquet")


@pytest.mark.parametrize("arrivals", ARRIVALS)
def test_ingest_equals_current_readings(spark, table, arrivals):
    out = tempfile.mkdtemp(prefix="ingest-")
    run_twice(
        table, arrivals, lambda files: ingest.start_readings_ingest(spark, files, f"{out}/table", f"{out}/ck", 1).awaitTermination()
    )
    got, want = ingest.read_readings(spark, f"{out}/table"), current_readings(table)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("arrivals", ARRIVALS)
def test_alerts_equal_batch(spark, table, power, arrivals):
    out = tempfile.mkdtemp(prefix="alerts-")
    spread = power.where(F.col("timestamp") < ntz(MONITOR_FROM)).groupBy("panel_id").agg(*moments("value"))
    limits = spread.select("panel_id", (F.col("mean") + F.col("std_dev")).alias("ucl"), (F.col("mean") - F.col("std_dev")).alias("lcl"))
    limits.write.parquet(f"{out}/limits")
    run_twice(
        table,
        arrivals,
        lambda files: monitor.start_limit_alerts(
            spark, files, f"{out}/limits", f"{out}/alerts", f"{out}/ck", MONITOR_FROM, 1
        ).awaitTermination(),
    )
    got = [tuple(r) for r in monitor.read_alerts(spark, f"{out}/alerts").select("panel_id", "timestamp", "received_at").collect()]
    bounds = {r.panel_id: (r.lcl, r.ucl) for r in spark.read.parquet(f"{out}/limits").where("ucl is not null").collect()}
    want = set()
    for r in table.where(F.col("timestamp") >= ntz(MONITOR_FROM)).select("panel_id", "timestamp", "received_at", "power_output_kw").collect():
        low, high = bounds.get(r.panel_id, (float("-inf"), float("inf")))
        if r.power_output_kw is not None and (r.power_output_kw < low or r.power_output_kw > high):
            want.add((r.panel_id, r.timestamp, r.received_at))
    assert want and len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("arrivals", ARRIVALS)
def test_panel_status_equals_latest_reading(spark, table, arrivals):
    out = tempfile.mkdtemp(prefix="status-")
    run_twice(table, arrivals, lambda files: monitor.start_panel_status(spark, files, f"{out}/status", f"{out}/ck", files_per_batch=1).awaitTermination())
    got = monitor.read_panel_status(spark, f"{out}/status").select("panel_id", *monitor.STATUS)
    rows = current_readings(table)
    last = rows.groupBy("panel_id").agg(F.max("timestamp").alias("timestamp"))
    expected = rows.join(last, ["panel_id", "timestamp"]).select("panel_id", "site_id", "timestamp", "received_at", "power_output_kw", "efficiency_percent")
    assert got.count() == last.count() == expected.count()
    assert got.exceptAll(expected).isEmpty()


def test_panel_status_takes_corrections_and_measures_silence(spark):
    noon, out = dt.datetime(2023, 5, 1, 12), tempfile.mkdtemp(prefix="status-")
    hour = dt.timedelta(hours=1)
    rows = [("a", noon, noon, 1.0), ("a", noon, noon + hour, float("nan")), ("a", noon - hour, noon + 9 * hour, 3.0), ("b", noon + 1.5 * hour, noon, 4.0)]
    columns = "panel_id string, timestamp timestamp_ntz, received_at timestamp_ntz, power_output_kw double"
    for i, row in enumerate(rows):
        spark.createDataFrame([row], columns).coalesce(1).write.parquet(f"{out}/in/panel_performance_{i}.parquet")
    monitor.start_panel_status(spark, f"{out}/in/*.parquet/*.parquet", f"{out}/status", f"{out}/ck", files_per_batch=1).awaitTermination()
    got = {r.panel_id: (r.last_timestamp, r.last_received_at, r.power_output_kw, r.silent_hours) for r in monitor.read_panel_status(spark, f"{out}/status").collect()}
    assert got == {"a": (noon, noon + hour, None, 1.5), "b": (noon + 1.5 * hour, noon, 4.0, 0.0)}


@pytest.mark.parametrize("arrivals", ARRIVALS)
def test_capability_equals_batch(spark, table, arrivals):
    out = tempfile.mkdtemp(prefix="cap-")
    sink = monitor.capability_sink(spark, f"{out}/state")
    run_twice(table, arrivals, lambda files: monitor.run_finalizing(spark, sink, files, f"{out}/ck", files_per_batch=1))
    cur = current_readings(monitor.within_lateness(table)).where(F.col("efficiency_percent").isNotNull())
    day = F.to_date("timestamp").cast("timestamp_ntz").alias("window_start")
    want = {(r.site_id, r.window_start): (r.n, r.mean) for r in cur.groupBy("site_id", day).agg(*moments("efficiency_percent")).collect()}
    rows = sink.results().collect()
    got = {(r.site_id, r.window_start): (r.n, r.mean) for r in rows}
    assert want and len(rows) == len(want) and got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1])


@pytest.mark.parametrize("arrivals", ARRIVALS)
def test_run_rules_equal_batch(spark, table, power, arrivals):
    before = power.where(F.col("timestamp") < ntz(MONITOR_FROM))
    out = tempfile.mkdtemp(prefix="rules-")
    before.groupBy("panel_id").agg(*moments("value")).select("panel_id", F.col("mean").alias("cl"), "std_dev").write.parquet(f"{out}/baseline")
    baseline = spark.read.parquet(f"{out}/baseline")
    sink = monitor.run_rules_sink(spark, f"{out}/state", baseline, MONITOR_FROM)
    run_twice(table, arrivals, lambda files: monitor.run_finalizing(spark, sink, files, f"{out}/ck", files_per_batch=1))
    got = [tuple(r) for r in sink.results().select("panel_id", "rule", "end_timestamp").collect()]

    watched = spc.value_series(current_readings(monitor.within_lateness(table)), "power_output_kw", ["panel_id", "timestamp"])
    series: dict[str, list] = {}
    for r in watched.where(F.col("timestamp") >= ntz(MONITOR_FROM)).orderBy("panel_id", "timestamp").collect():
        series.setdefault(r.panel_id, []).append((r.timestamp, r.value))
    want = set()
    for r in baseline.where("std_dev is not null").collect():
        points = series.get(r.panel_id, [])
        for i, (time, _) in enumerate(points):
            seven, three = [v for _, v in points[i - 6 : i + 1]] if i >= 6 else [], [v for _, v in points[i - 2 : i + 1]] if i >= 2 else []
            if seven and (all(v > r.cl for v in seven) or all(v < r.cl for v in seven)):
                want.add((r.panel_id, "seven_consecutive", time))
            steps = [b - a for a, b in zip(seven, seven[1:])]
            if seven and (all(s > 0 for s in steps) or all(s < 0 for s in steps)):
                want.add((r.panel_id, "trend", time))
            if max(sum(v > r.cl + 2 * r.std_dev for v in three), sum(v < r.cl - 2 * r.std_dev for v in three)) >= 2:
                want.add((r.panel_id, "two_of_three", time))
    assert want and len(got) == len(want) and set(got) == want


@pytest.mark.parametrize(
    "job", [streams.telemetry_stream_ingest, streams.stream_limit_alerts, streams.stream_capability, streams.stream_run_rules]
)
def test_a_job_started_again_resumes(spark, small_dir, job):
    run_dir = tempfile.mkdtemp(prefix="job-")
    first = job(spark, small_dir, run_dir)
    n = first.count()
    again = job(spark, small_dir, run_dir)
    assert again.exceptAll(first).isEmpty() and again.count() == n
