"""Streaming jobs over the telemetry files of a folder.

Each job runs its stream over the files present (``availableNow``) and returns
the final table.  Its checkpoint, state and output lie in ``run_dir``, a folder
that all executors share.  A job that is started again with the same ``run_dir``
resumes where it stopped and reads only new files; baselines stay as the first
run fixed them.  Without ``run_dir`` a job begins anew in a folder of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetqc.functions.columns import moments
from fleetqc.plans.common import BASELINE_END, baseline_cut, power_series
from fleetqc.plans.spc import baseline_limits
from fleetqc.session import new_run_dir
from fleetqc.sources.tables import read_table
from fleetqc.streaming import daily, ingest, monitor
from fleetqc.streaming.finalizing import saved
from fleetqc.streaming.sources import telemetry_files


def _fixed_by_first_run(spark: SparkSession, path: str, compute: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, computed and written there if it does not exist yet."""
    if saved(spark, path) is None:
        compute().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def telemetry_stream_ingest(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream telemetry into the readings table, one current row per panel and reading time."""
    run = run_dir or new_run_dir(spark, "telemetry_stream_ingest")
    query = ingest.start_readings_ingest(spark, telemetry_files(tables_dir), f"{run}/readings", f"{run}/checkpoint")
    query.awaitTermination()
    return ingest.read_readings(spark, f"{run}/readings")


def stream_limit_alerts(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Alert on arriving telemetry outside each panel's fixed first-half baseline limits."""
    run = run_dir or new_run_dir(spark, "stream_limit_alerts")

    def limits() -> DataFrame:
        return baseline_limits(power_series(spark, tables_dir)).where("ucl is not null and lcl is not null").select("panel_id", "ucl", "lcl")

    _fixed_by_first_run(spark, f"{run}/limits", limits)
    query = monitor.start_limit_alerts(
        spark, telemetry_files(tables_dir), f"{run}/limits", f"{run}/alerts", f"{run}/checkpoint", BASELINE_END
    )
    query.awaitTermination()
    return monitor.read_alerts(spark, f"{run}/alerts").select("panel_id", "timestamp", "received_at", "value", "ucl", "lcl")


def live_panel_status(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The latest state of every panel as telemetry streams in, and how long each has been silent."""
    run = run_dir or new_run_dir(spark, "live_panel_status")
    monitor.start_panel_status(spark, telemetry_files(tables_dir), f"{run}/status", f"{run}/checkpoint").awaitTermination()
    return monitor.read_panel_status(spark, f"{run}/status")


def daily_panel_summary(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """One summary row per panel and day, brought up to date with each quarter's arrivals in turn."""
    run = run_dir or new_run_dir(spark, "daily_panel_summary")
    arrivals = read_table(spark, tables_dir, "panel_performance")
    quarter = F.trunc("received_at", "quarter")
    for start in sorted(r.start for r in arrivals.select(quarter.alias("start")).distinct().collect()):
        end = F.add_months(F.lit(start), 3).cast("timestamp_ntz")
        load = arrivals.where((F.col("received_at") >= F.lit(start).cast("timestamp_ntz")) & (F.col("received_at") < end))
        daily.apply_load(spark, load, f"from-{start}", run)
    return daily.read_summary(spark, run)


def stream_capability(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Daily efficiency capability per site over streaming telemetry, 14 days of lateness allowed."""
    run = run_dir or new_run_dir(spark, "stream_capability")
    sink = monitor.capability_sink(spark, f"{run}/state")
    monitor.run_finalizing(spark, sink, telemetry_files(tables_dir), f"{run}/checkpoint")
    return sink.results().select("site_id", "window_start", "window_end", "n", "mean", "std_dev", "cpk")


def stream_run_rules(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run-rule windows in each panel's streaming telemetry against its first-half baseline."""
    run = run_dir or new_run_dir(spark, "stream_run_rules")

    def centre() -> DataFrame:
        before = power_series(spark, tables_dir).where(F.col("timestamp") < baseline_cut())
        return before.groupBy("panel_id").agg(*moments("value")).select("panel_id", F.col("mean").alias("cl"), "std_dev")

    baseline = _fixed_by_first_run(spark, f"{run}/baseline", centre)
    sink = monitor.run_rules_sink(spark, f"{run}/state", baseline, BASELINE_END)
    monitor.run_finalizing(spark, sink, telemetry_files(tables_dir), f"{run}/checkpoint")
    return sink.results().select("panel_id", "rule", "end_timestamp")
