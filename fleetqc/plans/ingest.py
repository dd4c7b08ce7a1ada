"""Ingest and export jobs: current tables, analysis-table loading, crew uploads, file export.

Jobs that write a table write it below the session's shared folder
(``spark.checkpoint.dir``), in a fresh folder per run, and return the table
as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetqc.operators.current import current_failures as latest_failures
from fleetqc.operators.current import current_readings as latest_readings
from fleetqc.session import new_run_dir, table_blocks
from fleetqc.sources import crew_reports
from fleetqc.sources.files import load_tables, read_csv, read_json, write_csv, write_json
from fleetqc.sources.schemas import FAILURE_EVENTS, REQUIRED_COLUMNS
from fleetqc.sources.tables import read_table
from fleetqc.streaming.finalizing import saved


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def current_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate telemetry to one current row per panel and reading time; write the readings table.

    The table is written range-clustered by (panel_id, timestamp), so the
    row-group statistics of its files let a scan for some panels or a time span
    skip the rest.
    """
    raw = read_table(spark, tables_dir, "panel_performance")
    current = latest_readings(raw, range_blocks=table_blocks(raw))
    return write_table(current, f"{new_run_dir(spark, 'current_readings')}/readings")


def current_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse failure record versions to one current record per event; write the failure table."""
    current = latest_failures(read_table(spark, tables_dir, "failure_events"))
    return write_table(current, f"{new_run_dir(spark, 'current_failures')}/failures")


def load_fleet_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the three analysis tables, register them by name, report sizes and missing columns."""
    _, report = load_tables(spark, tables_dir, REQUIRED_COLUMNS)
    return report


def coerce_failure_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed failure records from the crew uploads, with a validity flag per row."""
    return crew_reports.coerce_reports(read_table(spark, tables_dir, "failure_reports_raw"))


def failure_reports_ingest(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Quarantine invalid uploads and upsert the valid ones into the failure history by event id.

    Every run writes a new version of the failure table below ``run_dir``, and
    the next run with that folder starts from it. The first one starts from the
    stored failure records.
    """
    run = run_dir or new_run_dir(spark, "failure_reports_ingest")
    earlier = saved(spark, f"{run}/failures")
    version = earlier.agg(F.max("version")).first()[0] if earlier else None
    if version is None:
        history, version = latest_failures(read_table(spark, tables_dir, "failure_events")), 0
    else:
        history = earlier.where(F.col("version") == version).drop("version")
    raw = read_table(spark, tables_dir, "failure_reports_raw")
    coerced = crew_reports.coerce_reports(raw)
    crew_reports.quarantine(raw, coerced).write.mode("overwrite").parquet(f"{run}/quarantine/version={version + 1}")
    return write_table(crew_reports.merge_reports(history, coerced), f"{run}/failures/version={version + 1}")


def export_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current failure records as CSV with a header and read them back."""
    current = latest_failures(read_table(spark, tables_dir, "failure_events"))
    path = write_csv(current, "failure_events", new_run_dir(spark, "export_csv"))
    return read_csv(spark, path, FAILURE_EVENTS)


def export_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current failure records as JSON Lines with ISO dates and read them back."""
    current = latest_failures(read_table(spark, tables_dir, "failure_events"))
    path = write_json(current, "failure_events", new_run_dir(spark, "export_json"))
    return read_json(spark, path, FAILURE_EVENTS)
