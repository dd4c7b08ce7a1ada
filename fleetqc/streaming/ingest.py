"""Streaming ingest of telemetry into the readings table.

Each micro-batch is reduced to its latest row per (panel_id, timestamp) and
written to the table's log under its batch id.  The readings table is the
log with the latest ``received_at`` per key.  So an upsert never rewrites old
files.  A micro-batch replayed after a restart overwrites its own folder,
which makes the write idempotent.  Late rows of any age are applied, because
the latest arrival wins on read.  :func:`compact_readings` rewrites the log as
one current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetqc.operators.current import current_readings, latest_per_key
from fleetqc.sources.schemas import PANEL_PERFORMANCE
from fleetqc.streaming.sources import telemetry_stream

KEYS = ["panel_id", "timestamp"]


def _upsert_batch(table_dir: str):
    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest = current_readings(batch)
        latest.write.mode("overwrite").parquet(f"{table_dir}/log/batch_id={batch_id}")

    return upsert


def start_readings_ingest(
    spark: SparkSession,
    source_pattern: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops after the files present."""
    stream = telemetry_stream(spark, source_pattern, files_per_batch)
    writer = stream.writeStream.foreachBatch(_upsert_batch(table_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The readings table: the latest arrival per (panel_id, timestamp) over the whole log."""
    log = spark.read.schema(PANEL_PERFORMANCE).parquet(f"{table_dir}/log")
    return latest_per_key(log.select(*PANEL_PERFORMANCE.fieldNames()), KEYS, "received_at")


def compact_readings(spark: SparkSession, table_dir: str, target_dir: str) -> DataFrame:
    """Rewrite the log as one current table in ``target_dir`` and return it."""
    read_readings(spark, table_dir).write.mode("overwrite").parquet(target_dir)
    return spark.read.schema(PANEL_PERFORMANCE).parquet(target_dir)
