"""Current versions of telemetry readings and failure records.

Telemetry arrives with repeats, late rows and corrected re-sends; failure
records are saved in versions.  These operators keep the latest arrival per
natural key.  The key is fine-grained, so no key holds more than a handful of
rows and the work spreads evenly whatever the skew between panels.

Repeats are a few percent of the rows, so reducing before the shuffle saves
little.  The telemetry deduplication therefore shuffles on the key first and
keeps the latest row of each key with a row-number window on the reduce side.
With ``range_blocks`` the shuffle is a range partitioning on ``(panel_id,
timestamp)``: the output is then already cut into ordered blocks, sorted, for
:func:`fleetqc.operators.sequence.ordered_blocks` with ``presorted=True``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetqc.functions.columns import nan_to_null
from fleetqc.session import block_count


def latest_per_key(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Rows of a key that share the greatest version are copies, so the choice
    among them does not matter.  Implemented as ``max_by`` over a struct of the
    other columns, which aggregates partially before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(version)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(
        *df.columns
    )


READING_KEYS = ["panel_id", "timestamp"]


def latest_by_window(
    df: DataFrame, keys: list[str], version: str, range_blocks: int | None = None, blocks: int | None = None
) -> DataFrame:
    """One row per key, the greatest ``version`` winning, shuffled on the key first."""
    n = range_blocks or blocks or block_count(df.sparkSession)
    shuffled = df.repartitionByRange(n, *keys) if range_blocks else df.repartition(n, *keys)
    newest = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return shuffled.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).drop("_rank")


def current_readings(panel_performance: DataFrame, range_blocks: int | None = None, blocks: int | None = None) -> DataFrame:
    """One current reading per (panel_id, timestamp), the latest ``received_at`` winning.

    NaN power or efficiency becomes NULL; every other value passes unchanged,
    including negative power and clock-reset timestamps.  With
    ``range_blocks`` the result is range-partitioned and sorted by
    (panel_id, timestamp); ``blocks`` only sets the number of its partitions.
    """
    latest = latest_by_window(panel_performance, READING_KEYS, "received_at", range_blocks, blocks)
    return latest.withColumns(
        {
            "power_output_kw": nan_to_null("power_output_kw"),
            "efficiency_percent": nan_to_null("efficiency_percent"),
        }
    )


def current_failures(failure_events: DataFrame) -> DataFrame:
    """One current record per event_id, the latest ``updated_at`` winning."""
    return latest_per_key(failure_events, ["event_id"], "updated_at")
