"""Data preview and profiling jobs over the fleet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetqc.functions.columns import normalize_failure_type
from fleetqc.operators import profile
from fleetqc.plans.common import readings
from fleetqc.sources.schemas import NATURAL_KEYS, SCHEMAS
from fleetqc.sources.tables import read_table

TELEMETRY_MEASURES = [
    "power_output_kw",
    "efficiency_percent",
    "panel_temperature_c",
    "irradiance_w_m2",
    "panel_age_months",
    "maintenance_flag",
]
PREVIEW_ROWS = 10


def _all_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in SCHEMAS}


def table_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, column count and time span of every fleet table."""
    return profile.table_overview(_all_tables(spark, tables_dir))


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of the telemetry measures, as stored."""
    return profile.numeric_summary(read_table(spark, tables_dir, "panel_performance"), TELEMETRY_MEASURES)


def numeric_summary_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The telemetry numeric summary with approximate quartiles."""
    return profile.numeric_summary_approx(read_table(spark, tables_dir, "panel_performance"), TELEMETRY_MEASURES)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and missing-value count of every column of every fleet table."""
    return profile.column_profile(_all_tables(spark, tables_dir))


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeats, key conflicts and missing cells of every fleet table."""
    return profile.data_quality(_all_tables(spark, tables_dir), NATURAL_KEYS)


def _distinct(spark: SparkSession, tables_dir: str, approx: bool) -> DataFrame:
    telemetry = read_table(spark, tables_dir, "panel_performance")
    failed = read_table(spark, tables_dir, "failure_events")
    return profile.distinct_counts(telemetry, failed, normalize_failure_type("failure_type"), approx)


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct panels, sites, failed panels and failure types."""
    return _distinct(spark, tables_dir, approx=False)


def distinct_counts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimates of the distinct counts, for very large fleets."""
    return _distinct(spark, tables_dir, approx=True)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten current readings in (timestamp, panel_id) order."""
    order = [F.col("timestamp").asc(), F.col("panel_id").asc()]
    # A top-k preview: each partition keeps its ten first rows before the merge.
    first = readings(spark, tables_dir).orderBy(*order).limit(PREVIEW_ROWS)
    cols = [c for c in first.columns]
    return first.select(F.row_number().over(Window.orderBy(*order)).alias("position"), *cols)
