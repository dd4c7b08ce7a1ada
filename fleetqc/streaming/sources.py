"""Streaming telemetry sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetqc.sources.schemas import PANEL_PERFORMANCE


def telemetry_files(tables_dir: str) -> str:
    """Glob of telemetry files in a folder: the table file and any later arrival files."""
    return f"{tables_dir.rstrip('/')}/panel_performance*.parquet"


def telemetry_stream(spark: SparkSession, pattern: str, files_per_batch: int | None = None) -> DataFrame:
    """Read telemetry Parquet files as a stream with the fixed schema, oldest files first."""
    reader = spark.readStream.schema(PANEL_PERFORMANCE).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(pattern)
