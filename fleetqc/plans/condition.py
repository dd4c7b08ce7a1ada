"""Jobs on the condition of panels: faults, peers, repairs, energy, soiling and what drives output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetqc.operators import condition, enrich, link
from fleetqc.operators.current import current_readings
from fleetqc.plans.common import failures, readings, readings_on
from fleetqc.session import table_blocks
from fleetqc.sources.tables import distinct_weather, read_table, registry_panels

YEAR = 2023
MEASURES = ["power_output_kw", "efficiency_percent"]
PANEL_DRIVERS = ["irradiance_w_m2", "panel_temperature_c", "panel_age_months"]
WEATHER_DRIVERS = ["ambient_temperature_c", "humidity_percent", "wind_speed_ms", "dust_level", "precipitation_mm"]


def _sorted_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current readings, range-partitioned and sorted by panel and time."""
    raw = read_table(spark, tables_dir, "panel_performance")
    return current_readings(raw, range_blocks=table_blocks(raw))


def efficiency_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The moment at which each panel's daylight efficiency shifted most, with the level before and after."""
    series = condition.daylight(_sorted_readings(spark, tables_dir)).where("efficiency_percent is not null")
    return condition.change_points(series.withColumnRenamed("efficiency_percent", "value"), presorted=True)


def underperforming_panels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each panel's power against panels of the same type at the same site and moment."""
    return condition.relative_output(readings(spark, tables_dir))


def repair_effectiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daylight efficiency before failures and after their repairs, per failure type."""
    repaired = condition.repaired_failures(failures(spark, tables_dir))
    near = readings_on(spark, tables_dir, condition.compared_days(repaired))
    return condition.repair_effects(near, repaired, blocks=table_blocks(read_table(spark, tables_dir, "panel_performance")))


def monthly_energy_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy produced per site and month of 2023, with the performance ratio against rated power."""
    intervals = condition.energy_intervals(_sorted_readings(spark, tables_dir), presorted=True).where(F.year("timestamp") == YEAR)
    return condition.energy_yield(intervals, registry_panels(read_table(spark, tables_dir, "panel_registry")))


def soiling_by_dry_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daylight efficiency against expectation by days since the last rain, per site."""
    return condition.soiling(enrich.with_degraded_efficiency(readings(spark, tables_dir)), read_table(spark, tables_dir, "environmental_data"))


def performance_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of power and efficiency with irradiance, temperature, age and weather, per site."""
    weather = distinct_weather(read_table(spark, tables_dir, "environmental_data"))
    weather = weather.select("site_id", "timestamp", *[condition.valid_weather(c).alias(c) for c in WEATHER_DRIVERS])
    rows = link.with_hour_weather(condition.daylight(readings(spark, tables_dir)), weather, WEATHER_DRIVERS)
    return condition.correlations(rows, MEASURES, PANEL_DRIVERS + WEATHER_DRIVERS)


def clear_sky_irradiance_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured irradiance of each reading minus that of a clear sky on its day and hour."""
    rows = readings(spark, tables_dir).where("irradiance_w_m2 is not null")
    rows = enrich.with_cyclic_baseline(rows, "timestamp", enrich.CLEAR_SKY_W_M2, "clear_sky_w_m2", seasonal_amplitude=0.3, daily=0.8)
    clear = F.when(F.hour("timestamp").between(6, 18), F.col("clear_sky_w_m2")).otherwise(F.lit(0.0))
    return rows.select("panel_id", "timestamp", clear.alias("clear_sky_w_m2"), (F.col("irradiance_w_m2") - clear).alias("residual_w_m2"))


def efficiency_variance_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of site, panel type, panel and single readings in the variation of daylight efficiency."""
    rows = condition.daylight(readings(spark, tables_dir)).where("panel_type is not null")
    found = condition.variance_sources(rows, "efficiency_percent", ["site_id", "panel_type", "panel_id"])
    return found.withColumn("source", F.regexp_replace("source", "_id$", ""))
