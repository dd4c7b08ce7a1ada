"""Jobs that compare engineering models with the measured tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetqc.functions.columns import normalize_label
from fleetqc.operators import cost, enrich
from fleetqc.plans.common import failures, readings
from fleetqc.sources.tables import distinct_weather, read_table, registry_panels


def _registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry_panels(read_table(spark, tables_dir, "panel_registry"))


def asset_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age in months of every registered panel on 1 January 2024."""
    panels = _registry(spark, tables_dir).where(F.col("installation_date").isNotNull())
    return panels.select("panel_id", "installation_date", enrich.age_months("installation_date").alias("age_months"))


def degraded_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected efficiency after yearly degradation, and the measured residual, per daylight reading."""
    rows = enrich.with_degraded_efficiency(readings(spark, tables_dir))
    return rows.select("panel_id", "timestamp", "expected_efficiency", "residual")


def expected_power_shortfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected power from irradiance, temperature and degraded efficiency, and the shortfall."""
    rows = enrich.with_expected_power(readings(spark, tables_dir))
    return rows.select("panel_id", "timestamp", "expected_power_kw", "shortfall_kw")


def observed_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Efficiency recomputed from power and irradiance against the stored value."""
    rows = enrich.with_observed_efficiency(readings(spark, tables_dir))
    return rows.select("panel_id", "timestamp", "observed_efficiency", "difference")


def maintenance_due(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings in a scheduled six-monthly maintenance slot."""
    rows = enrich.maintenance_due(readings(spark, tables_dir))
    return rows.select("panel_id", "timestamp", "panel_age_months", "maintenance_flag")


def missing_reading_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-hourly slots of 2023 without a reading, per panel, between its first and last."""
    return enrich.reading_slots(readings(spark, tables_dir))


def weather_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured site weather minus the seasonal and daily baselines."""
    weather = distinct_weather(read_table(spark, tables_dir, "environmental_data"))
    return enrich.with_weather_residuals(weather)


def weather_range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather values outside their valid range or set, per site and column."""
    weather = distinct_weather(read_table(spark, tables_dir, "environmental_data"))
    return enrich.weather_range_violations(weather)


def repair_cost_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each failure's estimated repair cost from materials, labour and severity, against the bill."""
    rows = enrich.with_repair_estimate(failures(spark, tables_dir))
    return rows.select("event_id", "failure_type", "severity_level", "repair_cost_usd", "estimated_cost", "difference")


def repair_schedule_overrun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downtime against the nominal duration for the severity, and the recorded repair date."""
    return enrich.with_repair_schedule(failures(spark, tables_dir))


def expected_vs_observed_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures expected at five percent a year of panel age against failures observed, per site."""
    panels = _registry(spark, tables_dir).where(F.col("installation_date").isNotNull())
    panels = panels.select(
        "panel_id", "site_id", (enrich.FAILURE_RATE_PER_YEAR * enrich.age_years("installation_date")).alias("_expected")
    )
    observed = failures(spark, tables_dir).groupBy("panel_id").agg(F.count(F.lit(1)).alias("_observed"))
    joined = panels.join(observed, "panel_id", "left")
    return joined.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("panels"),
        F.sum("_expected").alias("expected_failures"),
        F.coalesce(F.sum("_observed"), F.lit(0)).cast("long").alias("observed_failures"),
    )


def warranty_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair cost still under warranty per registry site, cover falling to zero at ten years."""
    dated = failures(spark, tables_dir).where(
        F.col("failure_date").isNotNull() & F.col("repair_cost_usd").isNotNull()
    ).select("panel_id", "failure_date", "repair_cost_usd")
    panels = _registry(spark, tables_dir).where(F.col("installation_date").isNotNull()).select(
        "panel_id", "site_id", "installation_date"
    )
    matched = dated.join(panels, "panel_id")
    share = cost.warranty_share("installation_date", "failure_date")
    return matched.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("matched_failures"),
        F.sum("repair_cost_usd").alias("total_cost"),
        F.sum(F.col("repair_cost_usd") * share).alias("warranty_exposure"),
    )


def panel_degradation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each panel's fitted yearly efficiency loss against its type's nominal degradation rate."""
    return enrich.degradation_rates(readings(spark, tables_dir))


def warranty_claims_by_manufacturer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair cost still under warranty per manufacturer and panel type, with the share recorded as covered."""
    panels = _registry(spark, tables_dir).withColumn("panel_type", normalize_label("panel_type"))
    return cost.warranty_by_group(failures(spark, tables_dir), panels, ["manufacturer", "panel_type"])
