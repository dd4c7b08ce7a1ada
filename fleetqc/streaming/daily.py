"""A table with one summary row per panel and day, kept current as telemetry arrives in loads.

Each load is written to the log of readings under its own name. Then the days
that it has rows of are summarised again from the log, and replace those days in the
summary table; its other days stay as they are. So late and corrected readings count
whatever their age, and a load that is applied again, also after a failure
half way, changes nothing. The log is divided by month and sorted by day, the
summary divided by day, so a load reads and writes little beyond the days it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetqc.operators.current import current_readings
from fleetqc.operators.enrich import DAYLIGHT_IRRADIANCE
from fleetqc.session import block_count

READING = ["panel_id", "timestamp", "received_at", "power_output_kw", "efficiency_percent", "irradiance_w_m2"]
LOGGED = "panel_id string, timestamp timestamp_ntz, received_at timestamp_ntz, power_output_kw double, efficiency_percent double, irradiance_w_m2 double, day date, load string, month date"
SUMMARY = "panel_id string, readings bigint, mean_power_kw double, max_power_kw double, mean_efficiency double, last_received_at timestamp_ntz, day date"


def summarize_days(readings: DataFrame) -> DataFrame:
    """Per panel and day of current readings: their number, power, daylight efficiency and latest arrival."""
    return readings.groupBy("panel_id", F.to_date("timestamp").alias("day")).agg(
        F.count("*").alias("readings"),
        F.avg("power_output_kw").alias("mean_power_kw"),
        F.max("power_output_kw").alias("max_power_kw"),
        F.avg(F.when(F.col("irradiance_w_m2") > DAYLIGHT_IRRADIANCE, F.col("efficiency_percent"))).alias("mean_efficiency"),
        F.max("received_at").alias("last_received_at"),
    )


def apply_load(spark: SparkSession, load: DataFrame, name: str, table_dir: str) -> None:
    """Bring the summary table in ``table_dir`` up to date with one load of telemetry, known by ``name``."""
    blocks = block_count(spark)
    day = F.to_date("timestamp")
    arrived = load.where("timestamp is not null").select(*READING, day.alias("day"), F.trunc(day, "month").alias("month"))
    arrived = arrived.repartitionByRange(blocks, "day", "panel_id", "timestamp")
    arrived.write.mode("overwrite").partitionBy("month").parquet(f"{table_dir}/log/load={name}")
    log = spark.read.schema(LOGGED).parquet(f"{table_dir}/log")
    # One entry for each calendar day in the load, whatever its number of rows.
    touched = log.where(F.col("load") == name).select("month", "day").distinct().collect()
    if touched:
        months, days = {r.month for r in touched}, {r.day for r in touched}
        rows = log.where(F.col("month").isin(months) & F.col("day").isin(days)).select(*READING)
        summary = summarize_days(current_readings(rows)).repartitionByRange(blocks, "day", "panel_id")
        summary.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{table_dir}/summary")


def read_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """The summary table, one row per panel and day."""
    rows = spark.read.schema(SUMMARY).parquet(f"{table_dir}/summary")
    return rows.select("panel_id", "day", *[c for c in rows.columns if c not in ("panel_id", "day")])
