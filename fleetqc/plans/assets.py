"""Jobs on panels as assets: their master table and the return on replacing them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetqc.operators import assets
from fleetqc.plans.common import failures, readings
from fleetqc.plans.ingest import write_table
from fleetqc.session import new_run_dir
from fleetqc.sources.tables import read_table, registry_panels

YEAR_END = dt.date(2023, 12, 31)


def panel_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One complete row per panel, reconciled from registry and telemetry; write the master table."""
    registry = registry_panels(read_table(spark, tables_dir, "panel_registry"))
    master = assets.panel_master(registry, readings(spark, tables_dir))
    return write_table(master, f"{new_run_dir(spark, 'panel_master')}/panels")


def panel_replacement_payback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years until the saved repairs and regained energy pay for replacing each panel in service."""
    panels = registry_panels(read_table(spark, tables_dir, "panel_registry"))
    in_service = panels.where(F.col("decommissioned_date").isNull() | (F.col("decommissioned_date") > F.lit(YEAR_END)))
    year = failures(spark, tables_dir).where(F.year("failure_date") == YEAR_END.year)
    return assets.replacement_payback(in_service, year, readings(spark, tables_dir))
