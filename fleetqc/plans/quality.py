"""Capability jobs on panel efficiency, against the 15 to 22 percent specification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetqc.functions.columns import hour_start, normalize_condition
from fleetqc.operators import capability as cap
from fleetqc.plans.common import readings
from fleetqc.sources.tables import distinct_weather, read_table

EFF = "efficiency_percent"
DAYLIGHT_IRRADIANCE = 100.0


def _efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current readings' efficiency (NaN already NULL), night zeros included."""
    return readings(spark, tables_dir).select("panel_id", "site_id", "timestamp", EFF, "irradiance_w_m2")


def capability_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cp, CPU, CPL and Cpk of efficiency per site."""
    return cap.capability_indices(_efficiency(spark, tables_dir), EFF, by=["site_id"])


def capability_with_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capability per site reported as +inf without spread, with the 18.5 target echoed."""
    return cap.capability_with_target(_efficiency(spark, tables_dir), EFF, by=["site_id"])


def power_capability_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capability of power output per site against 0.3 to 0.5 kW, with the 0.4 kW target echoed."""
    idx = cap.capability_indices(readings(spark, tables_dir), "power_output_kw", cap.POWER_USL, cap.POWER_LSL, by=["site_id"])
    return idx.select("site_id", "n", "mean", "std_dev", F.lit(cap.POWER_TARGET).alias("target"), "cp", "cpu", "cpl", "cpk")


def panel_capability_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capability grade of every panel with more than ten efficiency values."""
    idx = cap.capability_indices(_efficiency(spark, tables_dir), EFF, by=["panel_id"])
    return idx.where(F.col("n") >= cap.MIN_CAPABILITY_VALUES).select(
        "panel_id", "n", "mean", "std_dev", "cpk", cap.capability_grade(F.col("cpk")).alias("grade")
    )


def efficiency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty equal-width efficiency bins per site, empty bins included."""
    return cap.histogram(_efficiency(spark, tables_dir), EFF, by=["site_id"])


def normal_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal curve over each site's efficiency histogram, scaled to its tallest bin."""
    return cap.normal_overlay(_efficiency(spark, tables_dir), EFF, by=["site_id"])


def spec_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Efficiency readings below, within and above specification per site."""
    return cap.spec_compliance(_efficiency(spark, tables_dir), EFF, by=["site_id"])


def _readings_weather_hour(spark: SparkSession, tables_dir: str, rows: DataFrame) -> DataFrame:
    """Attach the site's weather of the reading's hour (left join; one match at most)."""
    weather = distinct_weather(read_table(spark, tables_dir, "environmental_data")).withColumnRenamed(
        "timestamp", "_hour"
    )
    keyed = rows.withColumn("_hour", hour_start("timestamp"))
    return keyed.join(weather, ["site_id", "_hour"], "left").drop("_hour")


def weather_efficiency_capability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daylight efficiency capability per weather condition of the reading's hour."""
    day = _efficiency(spark, tables_dir).where(
        (F.col("irradiance_w_m2") > DAYLIGHT_IRRADIANCE) & F.col(EFF).isNotNull()
    )
    joined = _readings_weather_hour(spark, tables_dir, day.select("site_id", "timestamp", EFF))
    conditioned = joined.select(normalize_condition("weather_condition").alias("weather_condition"), EFF).where(
        F.col("weather_condition").isNotNull()
    )
    idx = cap.capability_indices(conditioned, EFF, by=["weather_condition"])
    return idx.select("weather_condition", "n", "mean", "std_dev", "cpk")


def monthly_capability_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cp and Cpk of daylight efficiency per site and calendar month, to follow capability drift."""
    day = _efficiency(spark, tables_dir).where(
        (F.col("irradiance_w_m2") > DAYLIGHT_IRRADIANCE) & F.col(EFF).isNotNull()
    ).withColumn("month", F.trunc("timestamp", "month"))
    idx = cap.capability_indices(day, EFF, by=["site_id", "month"])
    return idx.select("site_id", "month", "n", "mean", "std_dev", "cp", "cpk")
