"""Failure-record jobs: Pareto rankings, reliability and cost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetqc.functions.columns import normalize_failure_type, normalize_label, sum_or_zero
from fleetqc.operators import cost, pareto, reliability
from fleetqc.plans.common import failures
from fleetqc.sources.tables import read_table, registry_panels

RECORDS_BEGIN = dt.date(2021, 1, 1)
RECORDS_END = dt.date(2024, 1, 1)
RECURRENCE_DAYS = 90


def pareto_failure_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure types ranked by number of failures, with cumulative counts and shares."""
    ranked = pareto.pareto_by_count(failures(spark, tables_dir), normalize_failure_type("failure_type"), name="failure_type")
    return ranked.select(
        "failure_type", F.col("count").alias("failure_count"), F.col("rank").cast("int").alias("rank"), "cumulative_count", "cumulative_pct"
    )


def pareto_cost_by_root_cause(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root causes ranked by total repair cost, with cumulative cost shares."""
    ranked = pareto.pareto_by_weight(
        failures(spark, tables_dir), normalize_label("root_cause"), "repair_cost_usd", name="root_cause"
    )
    return ranked.select(
        "root_cause",
        F.col("count").alias("failure_count"),
        F.col("total").alias("total_cost"),
        F.col("rank").cast("int").alias("rank"),
        F.col("cumulative_total").alias("cumulative_cost"),
        "cumulative_pct",
    )


def vital_few_failure_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure types up to and including the first that brings the cumulative share to 80%."""
    return pareto.vital_few(pareto_failure_types(spark, tables_dir)).select(
        "failure_type", "rank", "failure_count", "cumulative_pct"
    )


def failure_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours between consecutive failures of each panel in date order."""
    gaps = reliability.failure_gaps(failures(spark, tables_dir).select("panel_id", "event_id", "failure_date"))
    return gaps.select("panel_id", "event_id", "failure_date", "gap_hours")


def mtbf_by_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean time between failures per panel, with the 4320-hour fallback."""
    return reliability.mtbf(failures(spark, tables_dir), by=["panel_id"])


def reliability_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MTBF, MTTR, availability and failure rate per site, rounded half to even."""
    return reliability.reliability_metrics(failures(spark, tables_dir), by=["site_id"])


def monthly_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per site and calendar month."""
    return reliability.monthly_failures(failures(spark, tables_dir), by=["site_id"])


def mtbf_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expanding MTBF per site and month."""
    return reliability.mtbf_trend(monthly_failures(spark, tables_dir), by=["site_id"])


def worst_panels_top20(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty panels with the most failures, with their cost and MTBF."""
    per_panel = failures(spark, tables_dir).groupBy("panel_id").agg(
        *reliability.mtbf_columns(), sum_or_zero("repair_cost_usd").alias("total_cost")
    )
    # A top-k report: Spark keeps the 20 best rows of each partition and merges them.
    top = per_panel.orderBy(F.col("failures").desc(), F.col("total_cost").desc(), F.col("panel_id").asc()).limit(20)
    order = Window.orderBy(F.col("failures").desc(), F.col("total_cost").desc(), F.col("panel_id").asc())
    return top.select(
        F.row_number().over(order).alias("rank"),
        "panel_id",
        F.col("failures").alias("failure_count"),
        "total_cost",
        "mtbf_hours",
    )


def repair_cost_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, mean and maximum repair cost per site."""
    return cost.repair_cost_summary(failures(spark, tables_dir), by=["site_id"])


def downtime_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of lost production per site at 100 dollars per downtime hour."""
    return cost.downtime_cost(failures(spark, tables_dir), by=["site_id"])


def cost_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair cost per normalized failure type, ranked by total."""
    typed = failures(spark, tables_dir).withColumn("failure_type", normalize_failure_type("failure_type"))
    ranked = cost.cost_by_category(typed, "failure_type")
    return ranked.select("failure_type", "total_cost", "mean_cost", "cost_count", F.col("rank").cast("int"))


def monthly_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair cost per site and calendar month of failure."""
    return cost.monthly_cost(failures(spark, tables_dir), by=["site_id"])


def plausible_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current failure records with plausible cost and downtime."""
    return cost.plausible_failures(failures(spark, tables_dir))


def downtime_adjusted_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair cost of each plausible failure scaled up by its downtime."""
    return cost.downtime_adjusted_cost(failures(spark, tables_dir))


def cumulative_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet-wide running total of repair cost in failure date order."""
    running = cost.cumulative_cost(failures(spark, tables_dir))
    return running.select("position", "event_id", "failure_date", "repair_cost_usd", "cumulative_cost")


def cost_step_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step curve of cumulative fleet repair cost over time."""
    return cost.cost_step_curve(failures(spark, tables_dir))


def preventable_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair cost per site weighted by how preventable each root cause is."""
    return cost.preventable_cost(failures(spark, tables_dir), by=["site_id"])


def pareto_failure_types_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The failure-type Pareto ranking computed separately for every site."""
    ranked = pareto.pareto_by_count(
        failures(spark, tables_dir), normalize_failure_type("failure_type"), by=["site_id"], name="failure_type"
    )
    return ranked.select(
        "site_id", "failure_type", F.col("count").alias("failure_count"), F.col("rank").cast("int").alias("rank"), "cumulative_count", "cumulative_pct"
    )


def mtbf_by_failure_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean time between failures of each normalized failure type across the fleet."""
    typed = failures(spark, tables_dir).withColumn("failure_type", normalize_failure_type("failure_type"))
    return reliability.mtbf(typed.where(F.col("failure_type").isNotNull()), by=["failure_type"])


def daily_fleet_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and day of 2023: panels in service, panel-hours lost to downtime, availability."""
    registry = registry_panels(read_table(spark, tables_dir, "panel_registry"))
    sites = read_table(spark, tables_dir, "sites")
    return reliability.daily_availability(failures(spark, tables_dir), registry, sites, dt.date(2023, 1, 1), dt.date(2023, 12, 31))


def failure_rate_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per panel-year at each year of panel age, over the years with failure records."""
    panels = registry_panels(read_table(spark, tables_dir, "panel_registry"))
    return reliability.failure_rate_by_age(panels, failures(spark, tables_dir), RECORDS_BEGIN, RECORDS_END)


def recurring_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the same fault returns on the same panel within 90 days, per failure type."""
    last_judged = RECORDS_END - dt.timedelta(days=1 + RECURRENCE_DAYS)
    return reliability.recurrences(failures(spark, tables_dir), RECURRENCE_DAYS, last_judged)


def maintenance_work_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One prioritized work order per panel with unrepaired failures at the end of 2023."""
    panels = registry_panels(read_table(spark, tables_dir, "panel_registry"))
    return reliability.work_orders(failures(spark, tables_dir), panels, RECORDS_END - dt.timedelta(days=1))


def repair_cost_development(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each month's reported failures and repair cost grew at later month ends."""
    return cost.cost_development(read_table(spark, tables_dir, "failure_events"))


def failure_wear_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each failure type's rate changes with panel age: early failures or wear-out."""
    panels = registry_panels(read_table(spark, tables_dir, "panel_registry"))
    return reliability.wear_out(panels, failures(spark, tables_dir), RECORDS_BEGIN, RECORDS_END)
