"""Control-chart jobs on panel power output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetqc.functions.frames import join_spread
from fleetqc.operators import spc
from fleetqc.plans.common import PANEL_KEYS, PANEL_ORDER, baseline_cut, power_series


def xbar_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-panel x-bar limits of power output (factor 0.577 on the sample deviation)."""
    return spc.xbar_limits(power_series(spark, tables_dir), PANEL_KEYS)


def moving_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moving range of consecutive power readings of each panel in time order."""
    rows = spc.with_moving_range(power_series(spark, tables_dir, ranged=True), PANEL_ORDER, PANEL_KEYS, presorted=True)
    return rows.select("panel_id", "timestamp", "value", "moving_range")


def individuals_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-panel individuals limits of power output from the mean moving range."""
    return spc.individuals_limits(power_series(spark, tables_dir, ranged=True), PANEL_ORDER, PANEL_KEYS, presorted=True)


def rolling_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range of every full, overlapping five-reading window of each panel's power."""
    rows = spc.with_rolling_range(power_series(spark, tables_dir, ranged=True), PANEL_ORDER, PANEL_KEYS, presorted=True)
    return rows.where(F.col("rolling_range").isNotNull()).select("panel_id", "timestamp", "rolling_range")


def range_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-panel range chart limits from overlapping five-reading ranges."""
    return spc.range_limits(power_series(spark, tables_dir, ranged=True), PANEL_ORDER, PANEL_KEYS, presorted=True)


def control_chart_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every power reading with its panel's individuals limits and out-of-control flag."""
    rows = spc.control_chart(power_series(spark, tables_dir, ranged=True), PANEL_ORDER, PANEL_KEYS, presorted=True)
    return rows.select("panel_id", "timestamp", "value", "cl", "ucl", "lcl", "out_of_control")


def out_of_control_panels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each panel's power limits and its number of out-of-control readings."""
    rows = spc.control_chart(power_series(spark, tables_dir, ranged=True), PANEL_ORDER, PANEL_KEYS, presorted=True)
    return rows.groupBy("panel_id").agg(
        F.count("value").alias("n"),
        F.max("cl").alias("cl"),
        F.max("ucl").alias("ucl"),
        F.max("lcl").alias("lcl"),
        F.count_if("out_of_control").cast("long").alias("out_of_control_count"),
    )


def baseline_limits(series: DataFrame, presorted: bool = False) -> DataFrame:
    """Individuals limits per panel from readings before 1 July 2023, held fixed."""
    before = series.where(F.col("timestamp") < baseline_cut())
    return spc.individuals_limits(before, PANEL_ORDER, PANEL_KEYS, presorted=presorted)


def baseline_limit_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second-half 2023 power readings beyond limits fixed from the first-half baseline."""
    series = power_series(spark, tables_dir, ranged=True)
    limits = baseline_limits(series, presorted=True).where(F.col("ucl").isNotNull() & F.col("lcl").isNotNull())
    monitored = series.where(F.col("timestamp") >= baseline_cut())
    return spc.beyond_fixed_limits(monitored, limits).select("panel_id", "timestamp", "value", "ucl", "lcl")


def fleet_individuals_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fleet-wide power series in (panel_id, timestamp) order with global individuals limits.

    Moving ranges span panel boundaries: the fleet is charted as one process.
    """
    rows = spc.control_chart(
        power_series(spark, tables_dir, ranged=True), ["panel_id", "timestamp"], by=[], keep_position=True, presorted=True
    )
    return rows.select(
        F.col("_pos").alias("position"),
        "panel_id",
        "timestamp",
        "value",
        "moving_range",
        "cl",
        "ucl",
        "lcl",
        "out_of_control",
    )


def revised_individuals_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-panel individuals limits after repeatedly removing out-of-control readings."""
    return spc.revised_individuals_limits(power_series(spark, tables_dir, ranged=True), PANEL_ORDER, PANEL_KEYS, presorted=True)


def _hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spc.run_rule_hits(power_series(spark, tables_dir, ranged=True), PANEL_ORDER, PANEL_KEYS, presorted=True)


def same_side_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run rule 2: windows of seven readings on one side of the panel's centre line."""
    return _hits(spark, tables_dir).select(
        "panel_id", "timestamp", "value", F.col("hits_seven_consecutive").alias("hits")
    )


def trend_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run rule 3: windows of seven strictly rising or strictly falling readings."""
    return _hits(spark, tables_dir).select("panel_id", "timestamp", "value", F.col("hits_trend").alias("hits"))


def two_of_three_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run rule 4: windows of three readings with two beyond two standard deviations."""
    return _hits(spark, tables_dir).select(
        "panel_id", "timestamp", "value", F.col("hits_two_of_three").alias("hits")
    )


def run_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits and flagged readings of all four run rules for every panel."""
    return spc.rule_counts(_hits(spark, tables_dir), PANEL_KEYS)


def stuck_sensor_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of eight or more identical non-zero power readings of a panel: a stuck sensor."""
    runs = spc.constant_runs(power_series(spark, tables_dir, ranged=True), PANEL_ORDER, PANEL_KEYS, presorted=True)
    return runs.select("panel_id", "value", "run_start", "run_end", "readings")


def range_chart_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every full five-reading rolling range of a panel with its range limits and out-of-control flag."""
    rows = spc.range_chart(power_series(spark, tables_dir, ranged=True), PANEL_ORDER, PANEL_KEYS, presorted=True)
    return rows.select("panel_id", "timestamp", "rolling_range", "cl", "ucl", "lcl", "out_of_control")


def range_limit_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling power ranges of the second half of 2023 above limits fixed from the first half."""
    series = power_series(spark, tables_dir, ranged=True)
    before = series.where(F.col("timestamp") < baseline_cut())
    limits = spc.range_limits(before, PANEL_ORDER, PANEL_KEYS, presorted=True).select("panel_id", "cl", "ucl")
    ranges = spc.with_rolling_range(series, PANEL_ORDER, PANEL_KEYS, presorted=True).where(F.col("timestamp") >= baseline_cut())
    joined = join_spread(ranges, limits, PANEL_KEYS, "timestamp")
    return joined.where(F.col("rolling_range") > F.col("ucl")).select("panel_id", "timestamp", "rolling_range", "cl", "ucl")
