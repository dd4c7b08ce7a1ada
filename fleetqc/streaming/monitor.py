"""Streaming quality monitors on arriving telemetry.

* :func:`start_limit_alerts`: readings beyond fixed baseline limits, appended
  to a table of alerts.
* :func:`start_panel_status`: the latest state of every panel.
* :func:`capability_sink`: daily efficiency capability per site, emitted once
  a day is settled.
* :func:`run_rules_sink`: run-rule windows per panel against a fixed centre line
  and spread, emitted at each window's last point once it is settled.

Files may arrive in any order: a result that a later file changes is replaced.

The two sinks build on :class:`fleetqc.streaming.finalizing.FinalizingSink`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetqc.functions.columns import nan_to_null, ntz
from fleetqc.functions.frames import with_scalar_row
from fleetqc.operators import capability as cap
from fleetqc.operators import spc
from fleetqc.operators.current import latest_per_key
from fleetqc.streaming.finalizing import LAST, FinalizingSink, saved
from fleetqc.streaming.sources import telemetry_stream

LATENESS = dt.timedelta(days=14)
ALERT_KEYS = ["panel_id", "timestamp", "received_at"]
STREAM_RULES = ("seven_consecutive", "trend", "two_of_three")


def within_lateness(batch: DataFrame, lateness: dt.timedelta = LATENESS) -> DataFrame:
    """Rows received no later than ``lateness`` after their reading time."""
    bound = F.timestamp_add("SECOND", F.lit(int(lateness.total_seconds())), F.col("timestamp"))
    return batch.where(F.col("received_at") <= bound)


def start_limit_alerts(
    spark: SparkSession,
    source_pattern: str,
    limits_path: str,
    alerts_dir: str,
    checkpoint_dir: str,
    monitor_from: dt.datetime,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Alert on arriving readings whose power is strictly outside their panel's fixed limits.

    ``limits_path`` holds ``panel_id, ucl, lcl``.  A corrected re-send is a
    different row and is judged on its own value.  Each micro-batch writes its
    alerts under its batch id, so a batch replayed after a restart replaces its
    own; :func:`read_alerts` returns the table, repeats in other batches once.
    """
    limits = spark.read.parquet(limits_path)

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("timestamp") >= ntz(monitor_from)).select(*ALERT_KEYS, nan_to_null("power_output_kw").alias("value"))
        alerts = spc.beyond_fixed_limits(rows, limits).dropDuplicates(ALERT_KEYS)
        alerts.write.mode("overwrite").parquet(f"{alerts_dir}/batch_id={batch_id}")

    stream = telemetry_stream(spark, source_pattern, files_per_batch)
    writer = stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(availableNow=True).start()


def read_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """The alerts of all micro-batches, one for each arrived reading."""
    return spark.read.parquet(alerts_dir).drop("batch_id").dropDuplicates(ALERT_KEYS)


STATUS = ["site_id", "last_timestamp", "last_received_at", "power_output_kw", "efficiency_percent"]


def start_panel_status(
    spark: SparkSession, source_pattern: str, status_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Keep the latest reading of every panel current; it stops after the files present.

    Each micro-batch is reduced to one row per panel and merged with the newest
    status before it into a new version, written under its batch id. A batch
    replayed after a restart starts from the same version and replaces its own.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "panel_id",
            "site_id",
            F.col("timestamp").alias("last_timestamp"),
            F.col("received_at").alias("last_received_at"),
            nan_to_null("power_output_kw").alias("power_output_kw"),
            nan_to_null("efficiency_percent").alias("efficiency_percent"),
        )
        before = _status_version(spark, status_dir, batch_id)
        rows = rows if before is None else rows.unionByName(before)
        newest = F.max_by(F.struct(*STATUS), F.struct("last_timestamp", "last_received_at")).alias("s")
        rows.groupBy("panel_id").agg(newest).select("panel_id", "s.*").write.mode("overwrite").parquet(f"{status_dir}/batch_id={batch_id}")

    stream = telemetry_stream(spark, source_pattern, files_per_batch)
    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(availableNow=True).start()


def _status_version(spark: SparkSession, status_dir: str, before: int) -> DataFrame | None:
    """The newest status that a batch before ``before`` wrote."""
    versions = saved(spark, status_dir)
    newest = versions and versions.where(F.col("batch_id") < before).agg(F.max("batch_id")).first()[0]
    return None if newest is None else versions.where(F.col("batch_id") == newest).drop("batch_id")


def read_panel_status(spark: SparkSession, status_dir: str) -> DataFrame:
    """The newest status, with the hours since each panel's last reading up to the last one of any panel."""
    status = _status_version(spark, status_dir, LAST)
    latest = status.agg(F.max("last_timestamp").alias("_latest"))
    silent = F.timestamp_diff("MICROSECOND", F.col("last_timestamp"), F.col("_latest")) / 3.6e9
    return with_scalar_row(status, latest).select("panel_id", *STATUS, silent.alias("silent_hours"))


def _latest(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["panel_id", "timestamp"], "received_at")


def capability_sink(
    spark: SparkSession,
    root: str,
    usl: float = cap.EFFICIENCY_USL,
    lsl: float = cap.EFFICIENCY_LSL,
    lateness: dt.timedelta = LATENESS,
) -> FinalizingSink:
    """Daily efficiency capability per site, each day emitted once it is settled."""

    def accept(batch: DataFrame) -> DataFrame:
        rows = within_lateness(batch, lateness)
        return rows.select("panel_id", "timestamp", "received_at", "site_id", nan_to_null("efficiency_percent").alias("efficiency_percent"))

    def emit(spark: SparkSession, rows: DataFrame, batch_id: int, changed: DataFrame | None) -> DataFrame:
        current = _latest(rows)
        valued = current.where(F.col("efficiency_percent").isNotNull())
        idx = cap.capability_indices(valued, "efficiency_percent", usl, lsl, by=["site_id", "day"])
        start_ts = F.col("day").cast("timestamp_ntz")
        return idx.select(
            "day",
            "site_id",
            start_ts.alias("window_start"),
            (start_ts + F.expr("INTERVAL 1 DAY")).alias("window_end"),
            "n",
            "mean",
            "std_dev",
            "cpk",
        )

    return FinalizingSink(spark, root, accept, emit, lateness, unit="day")


def run_rules_sink(
    spark: SparkSession,
    root: str,
    baseline: DataFrame,
    monitor_from: dt.datetime,
    lateness: dt.timedelta = LATENESS,
) -> FinalizingSink:
    """Run-rule windows per panel against a fixed ``cl`` and ``std_dev`` per panel.

    ``baseline`` holds ``panel_id, cl, std_dev``; panels with NULL
    ``std_dev`` are skipped.  Per panel the last six settled points are kept as
    state, so windows spanning micro-batches are found; a panel with new rows
    before them is computed from its whole series again.  One row per complete
    window meeting a rule, at its last point: ``panel_id, rule, end_timestamp``.
    """
    limits = baseline.where(F.col("std_dev").isNotNull()).select(
        "panel_id", "cl", "std_dev", F.lit(None).cast("double").alias("ucl"), F.lit(None).cast("double").alias("lcl")
    )

    def accept(batch: DataFrame) -> DataFrame:
        rows = within_lateness(batch, lateness).where(F.col("timestamp") >= ntz(monitor_from))
        return rows.select("panel_id", "timestamp", "received_at", nan_to_null("power_output_kw").alias("value"))

    def emit(spark: SparkSession, rows: DataFrame, batch_id: int, changed: DataFrame | None) -> DataFrame:
        current = _latest(rows)
        fresh = current.where(F.col("value").isNotNull()).join(limits.select("panel_id"), "panel_id", "left_semi")
        fresh = fresh.select("panel_id", "timestamp", "value", F.lit(True).alias("_new"))
        tail = _previous_tail(spark, root, batch_id)
        if tail is not None and changed is not None:
            tail = tail.join(changed, "panel_id", "left_anti")
        series = fresh if tail is None else fresh.unionByName(tail.withColumn("_new", F.lit(False)))
        hits = spc.run_rule_hits(series, ["timestamp"], ["panel_id"], baseline=limits)
        ends = hits.where(F.col("_new")).select(
            "panel_id",
            F.explode(
                F.array_compact(F.array(*[F.when(F.col(f"end_{r}"), F.lit(r)) for r in STREAM_RULES]))
            ).alias("rule"),
            F.col("timestamp").alias("end_timestamp"),
        )
        if batch_id != LAST:
            # The state for the next span: each panel's last six points, found by the block windows.
            last = hits.where(F.col("near_end")).select("panel_id", "timestamp", "value")
            last.write.mode("overwrite").parquet(f"{root}/tail/batch_id={batch_id}")
        return ends

    return FinalizingSink(spark, root, accept, emit, lateness, unit="panel_id")


def _previous_tail(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The last six settled points per panel, as kept by the previous emission."""
    tails = saved(spark, f"{root}/tail")
    earlier = tails and tails.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
    return None if earlier is None else tails.where(F.col("batch_id") == earlier).select("panel_id", "timestamp", "value")


def run_finalizing(
    spark: SparkSession,
    sink: FinalizingSink,
    source_pattern: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    finish: bool = True,
) -> None:
    """Run a finalizing sink over the files present; with ``finish`` close the input."""
    stream = telemetry_stream(spark, source_pattern, files_per_batch)
    query = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    if finish:
        sink.finish()
