"""Failure cost: totals, downtime cost, cost by type and month, running totals.

A pandas-style sum of nothing is 0, so totals use ``coalesce(sum, 0)``; means
and maxima of nothing stay NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetqc.functions.columns import lookup, normalize_label, safe_ratio, sum_or_zero
from fleetqc.functions.frames import with_scalar_row
from fleetqc.operators.sequence import running_total

DOWNTIME_RATE_USD = 100.0
MAX_PLAUSIBLE_COST = 10000.0
MAX_PLAUSIBLE_DOWNTIME = 500.0
STEP_MARGIN_DAYS = 30

# Share of a failure's cost that better maintenance could have avoided, by root cause.
PREVENTABLE_WEIGHTS = {
    "manufacturing_defect": 0.2,
    "soiling": 0.8,
    "aging": 0.1,
    "thermal_stress": 0.4,
}
DEFAULT_PREVENTABLE_WEIGHT = 0.5

# Warranty cover falls linearly from full at installation to nothing at this age.
WARRANTY_COVER_YEARS = 10.0


def repair_cost_summary(df: DataFrame, by: Sequence[str] = (), cost: str = "repair_cost_usd") -> DataFrame:
    """Per group: ``total_cost`` (0 when none), ``mean_cost`` and ``max_cost``."""
    return df.groupBy(*by).agg(
        sum_or_zero(cost).alias("total_cost"), F.avg(cost).alias("mean_cost"), F.max(cost).alias("max_cost")
    )


def downtime_cost(df: DataFrame, by: Sequence[str] = (), rate: float = DOWNTIME_RATE_USD) -> DataFrame:
    """Per group: total and mean of ``downtime_hours * rate``."""
    lost = F.col("downtime_hours") * rate
    return df.groupBy(*by).agg(
        F.coalesce(F.sum(lost), F.lit(0.0)).alias("total_downtime_cost"), F.avg(lost).alias("mean_downtime_cost")
    )


def cost_by_category(df: DataFrame, category: str, cost: str = "repair_cost_usd") -> DataFrame:
    """Per non-null category: total (0 when none), mean, count of costs, and rank by total."""
    per = (
        df.where(F.col(category).isNotNull())
        .groupBy(category)
        .agg(sum_or_zero(cost).alias("total_cost"), F.avg(cost).alias("mean_cost"), F.count(cost).alias("cost_count"))
    )
    order = Window.orderBy(F.col("total_cost").desc(), F.col(category).asc())
    return per.withColumn("rank", F.row_number().over(order))


def monthly_cost(df: DataFrame, by: Sequence[str] = (), date: str = "failure_date", cost: str = "repair_cost_usd") -> DataFrame:
    """Cost per group and calendar month of the failure date; no gap filling."""
    return (
        df.where(F.col(date).isNotNull())
        .groupBy(*by, F.trunc(date, "month").alias("month"))
        .agg(sum_or_zero(cost).alias("total_cost"))
    )


def plausible_failures(
    df: DataFrame, max_cost: float = MAX_PLAUSIBLE_COST, max_hours: float = MAX_PLAUSIBLE_DOWNTIME
) -> DataFrame:
    """Records with ``0 < cost < max_cost`` and ``0 < downtime < max_hours``; NULL fails."""
    c, h = F.col("repair_cost_usd"), F.col("downtime_hours")
    return df.where((c > 0) & (c < max_cost) & (h > 0) & (h < max_hours))


def downtime_adjusted_cost(df: DataFrame) -> DataFrame:
    """On plausible records, ``cost * (1 + downtime / 100)`` with type and severity as stored."""
    return plausible_failures(df).select(
        "event_id",
        "failure_type",
        "severity_level",
        (F.col("repair_cost_usd") * (1 + F.col("downtime_hours") / 100.0)).alias("adjusted_cost"),
    )


def cumulative_cost(df: DataFrame, date: str = "failure_date", key: str = "event_id") -> DataFrame:
    """Fleet-wide running total of cost in (date, key) order; NULL cost adds 0."""
    dated = df.where(F.col(date).isNotNull()).select(key, date, "repair_cost_usd")
    return running_total(dated, "repair_cost_usd", [date, key], name="cumulative_cost")


def cost_step_curve(df: DataFrame, date: str = "failure_date", key: str = "event_id") -> DataFrame:
    """The drawn step curve of cumulative cost: ``2n + 2`` points numbered from 0.

    Point 0 is 30 days before the first failure at cost 0.  Failure ``i``
    gives point ``2i - 1`` one hour before it with the total before it and
    point ``2i`` at its time with the total including it.  Point ``2n + 1`` is
    30 days after the last failure at the grand total.
    """
    running = cumulative_cost(df, date, key)
    at = F.col(date).cast("timestamp_ntz")
    cost = F.coalesce(F.col("repair_cost_usd"), F.lit(0.0))
    steps = running.select(
        F.explode(
            F.array(
                F.struct(
                    (2 * F.col("position") - 1).alias("point"),
                    (at - F.expr("INTERVAL 1 HOUR")).alias("ts"),
                    (F.col("cumulative_cost") - cost).alias("cumulative_cost"),
                ),
                F.struct(
                    (2 * F.col("position")).alias("point"),
                    at.alias("ts"),
                    F.col("cumulative_cost").alias("cumulative_cost"),
                ),
            )
        ).alias("_p")
    ).select("_p.*")
    ends = running.agg(
        F.min(at).alias("_first"),
        F.max(at).alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        F.max_by("cumulative_cost", "position").alias("_total"),
    ).where(F.col("_n") > 0)
    margin = F.expr(f"INTERVAL {STEP_MARGIN_DAYS} DAYS")
    start = ends.select(F.lit(0).cast("long").alias("point"), (F.col("_first") - margin).alias("ts"), F.lit(0.0).alias("cumulative_cost"))
    end = ends.select(
        (2 * F.col("_n") + 1).cast("long").alias("point"), (F.col("_last") + margin).alias("ts"), F.col("_total").alias("cumulative_cost")
    )
    return start.unionByName(steps.select(F.col("point").cast("long"), "ts", "cumulative_cost")).unionByName(end)


def preventable_cost(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group: total cost and cost weighted by how preventable each root cause is."""
    weight = F.coalesce(lookup(normalize_label("root_cause"), PREVENTABLE_WEIGHTS), F.lit(DEFAULT_PREVENTABLE_WEIGHT))
    return df.groupBy(*by).agg(
        sum_or_zero("repair_cost_usd").alias("total_cost"),
        F.coalesce(F.sum(F.col("repair_cost_usd") * weight), F.lit(0.0)).alias("preventable_cost"),
    )


def warranty_share(install: str, at: str) -> F.Column:
    """Warranty share ``max(0, 1 - age_years / 10)`` with ``age_years = days / 365.25``."""
    age_years = F.datediff(F.col(at), F.col(install)) / 365.25
    return F.greatest(F.lit(0.0), 1 - age_years / WARRANTY_COVER_YEARS)


def warranty_by_group(failures: DataFrame, panels: DataFrame, by: Sequence[str]) -> DataFrame:
    """Matched failures, repair cost and the cost still under warranty, per registry group.

    Failures with a date and a cost are joined on ``panel_id`` to registry
    panels with an installation date; ``covered_share`` is the share of the
    matched failures whose record says ``warranty_covered``.
    """
    dated = failures.where(F.col("failure_date").isNotNull() & F.col("repair_cost_usd").isNotNull()).select(
        "panel_id", "failure_date", "repair_cost_usd", "warranty_covered"
    )
    registry = panels.where(F.col("installation_date").isNotNull()).select("panel_id", "installation_date", *by)
    matched = dated.join(registry, "panel_id")
    share = warranty_share("installation_date", "failure_date")
    return matched.groupBy(*by).agg(
        F.count(F.lit(1)).alias("matched_failures"),
        F.sum("repair_cost_usd").alias("total_cost"),
        F.sum(F.col("repair_cost_usd") * share).alias("warranty_exposure"),
        F.avg(F.col("warranty_covered").cast("double")).alias("covered_share"),
    )


def cost_development(versions: DataFrame) -> DataFrame:
    """Failures and repair cost of each month as they were known at every later month end.

    ``versions`` holds all saved versions of the failure records. A version
    counts from the first month start after it was saved until a later one
    replaces it. Versions are added up by month and by the month starts they
    last for before those are listed, so the list stays as small as the calendar.
    """

    def next_month(date: str) -> Column:
        return F.add_months(F.trunc(date, "month"), 1)

    dated = versions.select("event_id", "updated_at", "repair_cost_usd", F.trunc("failure_date", "month").alias("month"), next_month("updated_at").alias("since"))
    months = with_scalar_row(dated.where("month is not null").select("month").distinct(), dated.agg(F.max("since").alias("end")))
    grid = months.where(F.add_months("month", 1) <= F.col("end"))
    grid = grid.select("month", "end", F.explode(F.sequence(F.add_months("month", 1), F.col("end"), F.expr("interval 1 month"))).alias("as_of"))

    known = dated.groupBy("event_id", "since").agg(F.max_by(F.struct("month", "repair_cost_usd"), "updated_at").alias("v"))
    replaced = F.lead("since").over(Window.partitionBy("event_id").orderBy("since"))
    spans = known.select("v.*", "since", replaced.alias("replaced")).groupBy("month", "since", "replaced").agg(F.count("*").alias("n"), F.sum("repair_cost_usd").alias("cost"))
    valid = (F.col("as_of") >= F.col("since")) & (F.col("replaced").isNull() | (F.col("as_of") < F.col("replaced")))
    found = grid.join(spans, "month").where(valid).groupBy("month", "as_of").agg(F.sum("n").alias("n"), F.sum("cost").alias("cost"))
    rows = grid.join(found, ["month", "as_of"], "left").select("month", "as_of", F.coalesce("n", F.lit(0)).alias("failures"), F.coalesce("cost", F.lit(0.0)).alias("total_cost"))
    final = F.max_by("total_cost", "as_of").over(Window.partitionBy("month"))
    return rows.withColumn("final_pct", safe_ratio(100 * F.col("total_cost"), final))
