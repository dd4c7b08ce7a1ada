"""Inputs shared by the named jobs: current readings, current failures and series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetqc.functions.columns import ntz
from fleetqc.operators.current import current_failures, current_readings
from fleetqc.operators.spc import value_series
from fleetqc.session import table_blocks
from fleetqc.sources.tables import read_table

PANEL_ORDER = ["timestamp"]
PANEL_KEYS = ["panel_id"]
BASELINE_END = dt.datetime(2023, 7, 1)


def readings(spark: SparkSession, tables_dir: str, ranged: bool = False) -> DataFrame:
    """Current readings: one row per (panel_id, timestamp), latest arrival winning.

    With ``ranged`` a panel's consecutive readings lie together, so that sums
    per panel and month are nearly complete before they are shuffled.
    """
    raw = read_table(spark, tables_dir, "panel_performance")
    blocks = table_blocks(raw)
    return current_readings(raw, range_blocks=blocks if ranged else None, blocks=blocks)


def readings_on(spark: SparkSession, tables_dir: str, days: DataFrame) -> DataFrame:
    """Current readings of the panels and days in ``days`` (``panel_id``, ``day``).

    Both belong to a reading's key, so other rows are left out before the
    shuffle that finds the current ones. The days are many times as many as the
    failures they come from, so they are shuffled and never sent whole.
    """
    raw = read_table(spark, tables_dir, "panel_performance")
    blocks, keys = table_blocks(raw), ["panel_id", "day"]
    dated = raw.withColumn("day", F.to_date("timestamp")).repartition(blocks, *keys)
    wanted = days.select(*keys).repartition(blocks, *keys).hint("merge")
    return current_readings(dated.join(wanted, keys, "left_semi").drop("day"), blocks=blocks)


def failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current failure records: one row per event_id, latest saved version winning."""
    return current_failures(read_table(spark, tables_dir, "failure_events"))


def power_series(spark: SparkSession, tables_dir: str, ranged: bool = False) -> DataFrame:
    """Per panel, the non-null power of current readings: ``panel_id, timestamp, value``.

    With ``ranged`` the series comes range-partitioned and sorted by
    (panel_id, timestamp), ready for the ordered operators with ``presorted``.
    """
    raw = read_table(spark, tables_dir, "panel_performance")
    blocks = table_blocks(raw)
    current = current_readings(raw, range_blocks=blocks if ranged else None, blocks=blocks)
    return value_series(current, "power_output_kw", ["panel_id", "timestamp"])


def baseline_cut() -> F.Column:
    """Start of the monitored half year: limits come from readings before it."""
    return ntz(BASELINE_END)
