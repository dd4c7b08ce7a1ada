"""Jobs that join telemetry, failures, weather and the asset registry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetqc.functions.columns import normalize_failure_type
from fleetqc.operators import link, spc
from fleetqc.plans.common import PANEL_KEYS, PANEL_ORDER, failures, readings, readings_on
from fleetqc.sources.tables import distinct_weather, read_table

SCORECARD_YEAR = 2023


def _weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_weather(read_table(spark, tables_dir, "environmental_data"))


def readings_with_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current reading with its site's weather of that hour (NULL when none)."""
    rows = readings(spark, tables_dir).select("panel_id", "timestamp", "site_id", "power_output_kw", "efficiency_percent")
    cols = ["ambient_temperature_c", "humidity_percent", "wind_speed_ms", "weather_condition"]
    return link.with_hour_weather(rows, _weather(spark, tables_dir), cols)


def readings_before_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each failed panel's telemetry summarised over the seven days before the failure."""
    records = failures(spark, tables_dir)
    return link.readings_before_failure(readings_on(spark, tables_dir, link.lookback_days(records)), records)


def failures_with_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each failure record with its site's weather of the failure day."""
    return link.failures_with_weather(failures(spark, tables_dir), _weather(spark, tables_dir))


def orphan_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure records whose panel is missing from the asset registry."""
    registry = read_table(spark, tables_dir, "panel_registry")
    return link.orphans(failures(spark, tables_dir), registry).select("event_id", "panel_id", "site_id")


def orphan_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panels reporting telemetry that are missing from the registry, with reading counts."""
    per_panel = readings(spark, tables_dir).groupBy("panel_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return link.orphans(per_panel, read_table(spark, tables_dir, "panel_registry"))


def failure_precursor_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of failures with an out-of-control power reading on the panel in the week before."""
    series = spc.value_series(readings(spark, tables_dir), "power_output_kw", ["panel_id", "timestamp"])
    charted = spc.control_chart(series, PANEL_ORDER, PANEL_KEYS)
    flagged = charted.where(F.col("out_of_control")).select("panel_id", F.to_date("timestamp").alias("day"))
    signals = link.signal_before(failures(spark, tables_dir), flagged)
    grouped = signals.groupBy(normalize_failure_type("failure_type").alias("failure_type")).agg(
        F.count(F.lit(1)).alias("failures"), F.count_if("has_signal").cast("long").alias("with_signal")
    )
    return grouped.withColumn("signal_share", 100.0 * F.col("with_signal") / F.col("failures"))


def monthly_site_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and month of 2023: readings, daylight efficiency, failures, cost and downtime."""
    start = dt.date(SCORECARD_YEAR, 1, 1)
    sites = read_table(spark, tables_dir, "sites").select("site_id").distinct()
    months = F.sequence(F.lit(start), F.lit(dt.date(SCORECARD_YEAR, 12, 1)), F.expr("INTERVAL 1 MONTH"))
    grid = sites.select("site_id", F.explode(months).alias("month"))
    day_eff = F.when(F.col("irradiance_w_m2") > link.DAYLIGHT_IRRADIANCE, F.col("efficiency_percent"))
    per_month_readings = (
        readings(spark, tables_dir)
        .where(F.year("timestamp") == SCORECARD_YEAR)
        .groupBy("site_id", F.trunc("timestamp", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("readings"), F.avg(day_eff).alias("mean_efficiency"))
    )
    per_month_failures = (
        failures(spark, tables_dir)
        .where(F.year("failure_date") == SCORECARD_YEAR)
        .groupBy("site_id", F.trunc("failure_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("failures"),
            F.coalesce(F.sum("repair_cost_usd"), F.lit(0.0)).alias("repair_cost"),
            F.coalesce(F.sum("downtime_hours"), F.lit(0.0)).alias("downtime_hours"),
        )
    )
    out = grid.join(per_month_readings, ["site_id", "month"], "left").join(per_month_failures, ["site_id", "month"], "left")
    return out.select(
        "site_id",
        "month",
        F.coalesce(F.col("readings"), F.lit(0)).cast("long").alias("readings"),
        "mean_efficiency",
        F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"),
        F.coalesce(F.col("repair_cost"), F.lit(0.0)).alias("repair_cost"),
        F.coalesce(F.col("downtime_hours"), F.lit(0.0)).alias("downtime_hours"),
    )


def failure_types_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per normalized type against the failure day's prevailing weather condition at the site."""
    return link.failures_by_weather(failures(spark, tables_dir), _weather(spark, tables_dir))
