"""Reliability: failure gaps, MTBF, MTTR, availability and failure-rate trends.

MTBF of a group is the mean gap between its consecutive dated failures.  The
mean of consecutive gaps telescopes to ``(last - first) / (dated - 1)``, so it
is one aggregation with no sort.  With fewer than two dated failures the
observation window of 4320 hours (six months) is divided by the number of
failures, and ``fallback_used`` says so.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetqc.functions.columns import normalize_failure_type, safe_ratio
from fleetqc.functions.frames import with_scalar_row
from fleetqc.operators.enrich import DAYS_PER_YEAR, with_repair_estimate
from fleetqc.operators.sequence import block_window, core_rows, ordered_blocks

OBSERVATION_HOURS = 4320.0
MTBF_FLOOR = 0.1
MTTR_FLOOR = 0.1
DEFAULT_MTTR_HOURS = 8.0
MTTR_COLUMNS = ("repair_time_hours", "downtime_hours", "repair_duration_hours")
HOURS_PER_MONTH = 720.0
SHAPE_RANGE = (1e-5, 1e5)
SHAPE_HALVINGS = 55


def failure_gaps(
    df: DataFrame, date: str = "failure_date", order_by: Sequence[str] = ("failure_date", "event_id"), by: Sequence[str] = ("panel_id",)
) -> DataFrame:
    """Hours since the group's previous failure in date order; NULL for the first."""
    dated = df.where(F.col(date).isNotNull())
    framed = ordered_blocks(dated, list(order_by), list(by), before=1)
    w = block_window(list(order_by), list(by))
    framed = framed.withColumn("gap_hours", 24.0 * F.datediff(F.col(date), F.lag(date).over(w)))
    return core_rows(framed)


def mtbf_columns(date: str = "failure_date", observation_hours: float = OBSERVATION_HOURS) -> list:
    """Aggregate columns ``failures, dated, mtbf_hours, fallback_used`` for a grouped frame."""
    d = F.col(date)
    failures = F.count(F.lit(1))
    dated = F.count(d)
    span_hours = 24.0 * F.datediff(F.max(d), F.min(d))
    mean_gap = span_hours / (dated - 1)
    fallback = F.try_divide(F.lit(observation_hours), failures)
    raw = F.when(dated >= 2, mean_gap).otherwise(fallback)
    return [
        failures.alias("failures"),
        dated.alias("dated"),
        F.greatest(raw, F.lit(MTBF_FLOOR)).alias("mtbf_hours"),
        (dated < 2).alias("fallback_used"),
    ]


def mtbf(df: DataFrame, by: Sequence[str] = (), date: str = "failure_date") -> DataFrame:
    """Per group: ``failures, dated, mtbf_hours, fallback_used``."""
    return df.groupBy(*by).agg(*mtbf_columns(date))


def mttr_column() -> "F.Column":
    """Mean of the first repair-duration column with any value; else 8 hours; floor 0.1.

    The choice is per group and per column, not per row.
    """
    means = [F.avg(c) for c in MTTR_COLUMNS[:2]]
    return F.greatest(F.coalesce(*means, F.lit(DEFAULT_MTTR_HOURS)), F.lit(MTTR_FLOOR))


def reliability_metrics(df: DataFrame, by: Sequence[str] = (), rounded: bool = True) -> DataFrame:
    """Per group: ``failure_count, mtbf_hours, mttr_hours, availability_pct, failure_rate``.

    Computed unrounded, then rounded half to even: 2 places for MTBF, MTTR
    and availability, 6 for the rate.
    """
    stats = df.groupBy(*by).agg(*mtbf_columns(), mttr_column().alias("mttr_hours"))
    mtbf_h, mttr_h = F.col("mtbf_hours"), F.col("mttr_hours")
    out = stats.select(
        *by,
        F.col("failures").alias("failure_count"),
        mtbf_h.alias("mtbf_hours"),
        mttr_h.alias("mttr_hours"),
        F.try_divide(100.0 * mtbf_h, mtbf_h + mttr_h).alias("availability_pct"),
        F.try_divide(F.lit(1.0), mtbf_h).alias("failure_rate"),
    )
    if not rounded:
        return out
    return out.select(
        *by,
        "failure_count",
        F.bround("mtbf_hours", 2).alias("mtbf_hours"),
        F.bround("mttr_hours", 2).alias("mttr_hours"),
        F.bround("availability_pct", 2).alias("availability_pct"),
        F.bround("failure_rate", 6).alias("failure_rate"),
    )


def monthly_failures(df: DataFrame, by: Sequence[str] = (), date: str = "failure_date") -> DataFrame:
    """Failures per group and calendar month (first day); months without failures absent."""
    return (
        df.where(F.col(date).isNotNull())
        .groupBy(*by, F.trunc(date, "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("failure_count"))
    )


def mtbf_trend(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Expanding MTBF per month: ``720 * months since the first month (inclusive) / failures so far``.

    Runs over the monthly table, one row per group and month.
    """
    order = Window.partitionBy(*by).orderBy("month")
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    first = F.min("month").over(Window.partitionBy(*by))
    elapsed = (F.months_between(F.col("month"), first).cast("int") + 1).alias("months_elapsed")
    cumulative = F.sum("failure_count").over(running).alias("cumulative_failures")
    out = monthly.select(*by, "month", elapsed, cumulative)
    return out.withColumn("mtbf_trend_hours", HOURS_PER_MONTH * F.col("months_elapsed") / F.col("cumulative_failures"))


def daily_availability(
    failures: DataFrame,
    panels: DataFrame,
    sites: DataFrame,
    start: "dt.date",
    end: "dt.date",
) -> DataFrame:
    """Per site and day from ``start`` to ``end`` (both included): panel-hours available.

    A failure takes its panel down from 00:00 of its failure date for
    ``downtime_hours``; the lost hours are split over the days they cover,
    so a failure fans out to at most ``downtime / 24 + 1`` days.  Panels in
    service come from the registry as a running sum of installation (+1) and
    decommissioning (-1) events per site, never a panel-by-day grid.
    ``availability_pct = 100 * (1 - lost_hours / (24 * panels_in_service))``.
    """
    t0 = F.col("failure_date").cast("timestamp_ntz")
    t1 = F.timestamp_add("MICROSECOND", (F.col("downtime_hours") * 3.6e9).cast("long"), t0)
    down = failures.where(F.col("failure_date").isNotNull() & (F.col("downtime_hours") > 0)).select(
        "site_id", t0.alias("_t0"), t1.alias("_t1")
    )
    days = down.withColumn("day", F.explode(F.sequence(F.to_date("_t0"), F.to_date("_t1"))))
    day_start = F.col("day").cast("timestamp_ntz")
    day_end = day_start + F.expr("INTERVAL 1 DAY")
    overlap = F.expr("timestampdiff(MICROSECOND, greatest(_t0, cast(day AS timestamp_ntz)), least(_t1, cast(day AS timestamp_ntz) + INTERVAL 1 DAY))")
    lost = days.where(day_start < F.col("_t1")).withColumn("_h", F.greatest(overlap, F.lit(0)) / 3.6e9)
    lost = lost.where(day_end > F.col("_t0")).groupBy("site_id", "day").agg(F.sum("_h").alias("lost_hours"))
    events = panels.where(F.col("installation_date").isNotNull()).select(
        "site_id", F.explode(F.array(
            F.struct(F.col("installation_date").alias("day"), F.lit(1).alias("delta")),
            F.struct(F.col("decommissioned_date").alias("day"), F.lit(-1).alias("delta")),
        )).alias("_e")
    ).select("site_id", "_e.day", "_e.delta").where(F.col("day").isNotNull())
    per_day = events.groupBy("site_id", "day").agg(F.sum("delta").alias("delta"))
    grid = sites.select("site_id").distinct().select(
        "site_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")
    )
    # Events before the first day are folded into it, so the running sum starts right.
    clipped = per_day.withColumn("day", F.greatest(F.col("day"), F.lit(start))).where(F.col("day") <= F.lit(end))
    clipped = clipped.groupBy("site_id", "day").agg(F.sum("delta").alias("delta"))
    running = Window.partitionBy("site_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    in_service = grid.join(clipped, ["site_id", "day"], "left").withColumn(
        "panels_in_service", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(running).cast("long")
    )
    out = in_service.join(lost, ["site_id", "day"], "left").withColumn("lost_hours", F.coalesce(F.col("lost_hours"), F.lit(0.0)))
    capacity = 24.0 * F.col("panels_in_service")
    return out.select(
        "site_id",
        "day",
        "panels_in_service",
        "lost_hours",
        F.when(capacity > 0, 100.0 * (1 - F.col("lost_hours") / capacity)).alias("availability_pct"),
    )


def observed_panels(panels: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``panel_id``, ``installation_date`` and the observed days of each panel, from ``first`` up to but without ``last``."""
    first = F.greatest("installation_date", F.lit(start))
    last = F.least("decommissioned_date", F.lit(end))
    return panels.where("installation_date is not null").select("panel_id", "installation_date", first.alias("first"), last.alias("last")).where("first < last")


def _age(date: str) -> Column:
    """Days since the panel's installation."""
    return F.datediff(date, "installation_date")


def failure_rate_by_age(panels: DataFrame, failures: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Failures per panel-year at each whole year of panel age.

    A panel is observed from its installation or ``start``, whichever is later,
    up to its decommissioning or ``end``. Its time is divided into years of age
    by whole days, so every observed day belongs to one row; panels have one
    row for each year of age, not for each day. Failures on other days are left out.
    """
    observed = observed_panels(panels, start, end)
    year = F.floor(F.col("day") / DAYS_PER_YEAR).cast("int")
    spans = observed.select(_age("first").alias("from"), _age("last").alias("to"))
    years = F.sequence(F.floor(F.col("from") / DAYS_PER_YEAR).cast("int"), F.floor((F.col("to") - 1) / DAYS_PER_YEAR).cast("int"))
    spans = spans.select("from", "to", F.explode(years).alias("age_years"))
    days = F.least("to", F.ceil((F.col("age_years") + 1) * DAYS_PER_YEAR)) - F.greatest("from", F.ceil(F.col("age_years") * DAYS_PER_YEAR))
    time = spans.groupBy("age_years").agg((F.sum(days) / DAYS_PER_YEAR).alias("panel_years"))
    hits = failures.select("panel_id", "failure_date").join(observed, "panel_id").where("failure_date >= first and failure_date < last")
    hits = hits.select(_age("failure_date").alias("day")).groupBy(year.alias("age_years")).agg(F.count("*").alias("failures"))
    rows = time.join(hits, "age_years", "left").withColumn("failures", F.coalesce("failures", F.lit(0)))
    return rows.select("age_years", "panel_years", "failures", (F.col("failures") / F.col("panel_years")).alias("failures_per_panel_year"))


def wear_out(panels: DataFrame, failures: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Fit per failure type how the failure rate changes with panel age.

    A panel observed from age a to b (in years) is expected to have
    ``rate * (b^shape - a^shape)`` failures. The estimates have the greatest
    likelihood; both are NULL where it has no maximum. With the ages at
    failure t, the shape is where ``1 / shape + mean(ln t)`` equals the slope of
    ``ln sum(b^shape - a^shape)``, and their difference only falls.

    All panels enter as one net count for each day of age at which observation
    ends or begins, a list no longer than the days since the oldest panel was
    installed. Ages are taken relative to the greatest, so no power overflows.
    """
    observed = observed_panels(panels, start, end)
    bounds = F.explode(F.array(F.struct(_age("last").alias("day"), F.lit(1).alias("n")), F.struct(_age("first").alias("day"), F.lit(-1).alias("n"))))
    net = observed.select(bounds.alias("b")).groupBy("b.day").agg(F.sum("b.n").cast("double").alias("n")).where("n != 0")
    exposure = net.agg(
        F.max("day").alias("oldest"),
        F.coalesce(F.sum(F.when(F.col("day") == 0, F.col("n"))), F.lit(0.0)).alias("new"),
        F.array_sort(F.collect_list(F.when(F.col("day") > 0, F.struct("day", "n")))).alias("bounds"),
    )
    exposure = exposure.select(
        "oldest", "new", F.transform("bounds", lambda b: F.struct(F.log(b["day"] / F.col("oldest")).alias("x"), b["n"].alias("n"))).alias("bounds")
    )
    hits = failures.select("panel_id", "failure_date", normalize_failure_type("failure_type").alias("failure_type")).where("failure_type is not null")
    hits = hits.join(observed, "panel_id").where("failure_date >= first and failure_date < last")
    ages = hits.groupBy("failure_type", _age("failure_date").alias("day")).agg(F.count("*").alias("n"))
    types = with_scalar_row(ages, exposure.select("oldest")).groupBy("failure_type").agg(
        F.sum("n").alias("failures"), (F.sum(F.col("n") * F.log((F.col("day") + 0.5) / F.col("oldest"))) / F.sum("n")).alias("mean_log")
    )
    rows = with_scalar_row(types, exposure)

    def total(term) -> Column:
        return F.aggregate("bounds", F.lit(0.0), lambda sum_, b: sum_ + b["n"] * term(b["x"]))

    def expected(shape: Column) -> Column:
        # The net counts add up to 0, so 1 can be taken from every power; small shapes keep their digits.
        return total(lambda x: F.expm1(shape * x)) - F.col("new")

    def slope(shape: Column) -> Column:
        return 1 / shape + F.col("mean_log") - total(lambda x: F.exp(shape * x) * x) / expected(shape)

    def halve(span: Column, _: Column) -> Column:
        middle = (span["low"] + span["high"]) / 2
        rising = slope(F.exp(middle)) > 0
        return F.struct(F.when(rising, middle).otherwise(span["low"]).alias("low"), F.when(rising, span["high"]).otherwise(middle).alias("high"))

    # As the shape nears 0 the difference stays positive if a panel was observed from its first day.
    at_zero = F.col("mean_log") - safe_ratio(total(lambda x: x * x), 2 * total(lambda x: x))
    has_maximum = (F.col("new") < 0) | (at_zero > 0)
    widest = F.struct(F.lit(math.log(SHAPE_RANGE[0])).alias("low"), F.lit(math.log(SHAPE_RANGE[1])).alias("high"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(SHAPE_HALVINGS)), widest, halve, lambda span: F.exp((span["low"] + span["high"]) / 2))
    fitted = rows.withColumn("shape", F.when(has_maximum, found))
    rate = F.exp(F.log("failures") - F.col("shape") * F.log(F.col("oldest") / DAYS_PER_YEAR) - F.log(expected(F.col("shape"))))
    return fitted.select("failure_type", "failures", "shape", rate.alias("rate"))


def recurrences(failures: DataFrame, days: int, judged_until: dt.date) -> DataFrame:
    """How often the same type of failure returns on the same panel within ``days``, per type.

    Failures of one panel, type and date are counted first, so the search for
    the next date sees a panel's distinct dates only. Failures after
    ``judged_until`` count as recurrences, but are not judged themselves.
    """
    dated = failures.select("panel_id", "failure_date", normalize_failure_type("failure_type").alias("failure_type"))
    dated = dated.where("failure_date is not null and failure_type is not null").groupBy("panel_id", "failure_type", "failure_date").agg(F.count("*").alias("n"))
    following = F.lead("failure_date").over(Window.partitionBy("panel_id", "failure_type").orderBy("failure_date"))
    gap = F.datediff(following, "failure_date")
    judged = dated.withColumn("gap", F.when(gap <= days, gap)).where(F.col("failure_date") <= F.lit(judged_until))
    again = F.coalesce(F.sum(F.when(F.col("gap").isNotNull(), F.col("n"))), F.lit(0))
    result = judged.groupBy("failure_type").agg(F.sum("n").alias("judged"), again.alias("recurred"), F.sum(F.col("gap") * F.col("n")).alias("_days"))
    return result.select("failure_type", "judged", "recurred", (100 * F.col("recurred") / F.col("judged")).alias("recurrence_pct"), safe_ratio(F.col("_days"), F.col("recurred")).alias("mean_days"))


def work_orders(failures: DataFrame, panels: DataFrame, as_of: dt.date) -> DataFrame:
    """One order per panel with failures that are open at the end of ``as_of``, numbered by urgency.

    The most severe come first, then those open longest, then the smallest
    panel id; missing values come last. The order is cut into ranges, so
    numbering does not pass through one task. Panels out of service have none.
    """
    day = F.lit(as_of)
    is_open = (F.col("failure_date").isNull() | (F.col("failure_date") <= day)) & (F.col("repair_date").isNull() | (F.col("repair_date") > day))
    orders = with_repair_estimate(failures.where(is_open)).groupBy("panel_id").agg(
        F.count("*").alias("open_failures"),
        F.max("severity_level").alias("severity"),
        F.min("failure_date").alias("oldest_failure_date"),
        F.array_sort(F.collect_set("failure_type")).alias("failure_types"),
        F.sum("estimated_cost").alias("estimated_cost"),
    )
    known = panels.select("panel_id", "site_id", "serial_number", "decommissioned_date")
    orders = orders.join(known, "panel_id", "left").where(F.col("decommissioned_date").isNull() | (F.col("decommissioned_date") > day))
    ranked = orders.select(
        "*",
        F.coalesce(-F.col("severity"), F.lit(2**31 - 1)).alias("_urgency"),
        F.col("oldest_failure_date").isNull().alias("_undated"),
    )
    ranked = core_rows(ordered_blocks(ranked, ["_urgency", "_undated", "oldest_failure_date", "panel_id"]), keep_position=True)
    return ranked.select(
        F.col("_pos").alias("priority"), "panel_id", "site_id", "serial_number", "open_failures", "severity", "oldest_failure_date", "failure_types", "estimated_cost"
    )
