"""Fixed schemas of the fleet tables.

Every table is read with its schema rather than an inferred one, so a typo in a
file cannot silently change a column's type, and the scans can prune columns
and push filters down.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SITES = _schema(
    ("site_id", StringType()),
    ("site_name", StringType()),
    ("capacity_mw", DoubleType()),
    ("commissioned_year", IntegerType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)

ENVIRONMENTAL_DATA = _schema(
    ("timestamp", TimestampNTZType()),
    ("site_id", StringType()),
    ("ambient_temperature_c", DoubleType()),
    ("humidity_percent", DoubleType()),
    ("wind_speed_ms", DoubleType()),
    ("dust_level", IntegerType()),
    ("weather_condition", StringType()),
    ("uv_index", DoubleType()),
    ("precipitation_mm", DoubleType()),
    ("air_quality_index", DoubleType()),
)

PANEL_REGISTRY = _schema(
    ("panel_id", StringType()),
    ("site_id", StringType()),
    ("panel_type", StringType()),
    ("installation_date", DateType()),
    ("rated_power_kw", DoubleType()),
    ("manufacturer", StringType()),
    ("serial_number", StringType()),
    ("warranty_years", IntegerType()),
    ("decommissioned_date", DateType()),
)

PANEL_PERFORMANCE = _schema(
    ("panel_id", StringType()),
    ("timestamp", TimestampNTZType()),
    ("power_output_kw", DoubleType()),
    ("efficiency_percent", DoubleType()),
    ("panel_temperature_c", DoubleType()),
    ("irradiance_w_m2", DoubleType()),
    ("panel_age_months", DoubleType()),
    ("maintenance_flag", IntegerType()),
    ("site_id", StringType()),
    ("panel_type", StringType()),
    ("installation_date", DateType()),
    ("received_at", TimestampNTZType()),
)

FAILURE_EVENTS = _schema(
    ("event_id", StringType()),
    ("panel_id", StringType()),
    ("failure_date", DateType()),
    ("failure_type", StringType()),
    ("severity_level", IntegerType()),
    ("detection_method", StringType()),
    ("repair_cost_usd", DoubleType()),
    ("downtime_hours", DoubleType()),
    ("repair_time_hours", DoubleType()),
    ("repair_date", DateType()),
    ("root_cause", StringType()),
    ("preventable", BooleanType()),
    ("warranty_covered", BooleanType()),
    ("site_id", StringType()),
    ("notes", StringType()),
    ("updated_at", TimestampNTZType()),
)

_RAW_TEXT_COLUMNS = (
    "event_id",
    "panel_id",
    "failure_date",
    "failure_type",
    "severity_level",
    "detection_method",
    "repair_cost_usd",
    "downtime_hours",
    "repair_time_hours",
    "repair_date",
    "root_cause",
    "preventable",
    "warranty_covered",
    "site_id",
)

FAILURE_REPORTS_RAW = StructType(
    [StructField("source_file", StringType(), True), StructField("line_no", LongType(), True)]
    + [StructField(name, StringType(), True) for name in _RAW_TEXT_COLUMNS]
)

SCHEMAS: dict[str, StructType] = {
    "sites": SITES,
    "environmental_data": ENVIRONMENTAL_DATA,
    "panel_registry": PANEL_REGISTRY,
    "panel_performance": PANEL_PERFORMANCE,
    "failure_events": FAILURE_EVENTS,
    "failure_reports_raw": FAILURE_REPORTS_RAW,
}

# Natural key of every table: rows equal in these columns describe the same thing.
NATURAL_KEYS: dict[str, tuple[str, ...]] = {
    "sites": ("site_id",),
    "environmental_data": ("site_id", "timestamp"),
    "panel_registry": ("panel_id",),
    "panel_performance": ("panel_id", "timestamp"),
    "failure_events": ("event_id",),
    "failure_reports_raw": ("source_file", "line_no"),
}

# Columns each analysis table must carry: the analysis schema of the three
# tables the batch analysis loads (telemetry without its arrival time, failure
# records without notes and version time, and the full weather table).
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "panel_performance": tuple(f.name for f in PANEL_PERFORMANCE.fields if f.name != "received_at"),
    "failure_events": tuple(
        f.name for f in FAILURE_EVENTS.fields if f.name not in ("notes", "updated_at")
    ),
    "environmental_data": tuple(f.name for f in ENVIRONMENTAL_DATA.fields),
}

FAILURE_RECORD_FIELDS: tuple[str, ...] = REQUIRED_COLUMNS["failure_events"]
