"""The state of panels over time: sudden shifts, peers, repairs, energy, soiling and drivers.

All functions take current readings: one row per panel and reading time.
Readings are reduced to sums per panel, day or group before anything is joined
to them, so a panel with a large share of all rows costs no more than its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetqc.functions.columns import moments, normalize_failure_type, safe_ratio
from fleetqc.functions.frames import join_keys, with_scalar_row
from fleetqc.operators.enrich import DAYLIGHT_IRRADIANCE, WEATHER_RANGES
from fleetqc.operators.sequence import block_window, ordered_blocks
from fleetqc.session import block_count, shared_dir

#: Gains that differ by less than this share count as equal.
SAME_GAIN = 1e-9
MIN_PEERS = 3
COMPARED_DAYS = 30
MAX_INTERVAL_HOURS = 6


def daylight(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("irradiance_w_m2") > DAYLIGHT_IRRADIANCE)


def change_points(series: DataFrame, key: str = "panel_id", order: str = "timestamp", value: str = "value", presorted: bool = False) -> DataFrame:
    """For each key, the split of its ordered values that separates two levels best.

    A split's gain is ``k (n - k) / n`` times the squared difference of the
    means before and after it. With values less their overall mean that is
    ``n P^2 / (k (n - k))``, where ``P`` sums the first ``k``. Sums within a block
    come from a window, those of earlier blocks from a table with one row for
    each key and block, so a long series spreads over many tasks. Of equal
    gains the earliest split wins; keys whose values are all equal have none.
    """
    rows = ordered_blocks(series.select(key, order, value), [order], by=[key], presorted=presorted)
    block = rows.groupBy(key, "_block").agg(
        F.count("*").alias("_n"), F.avg(value).alias("_mean"), F.var_pop(value).alias("_var"), F.min(value).alias("_lo"), F.max(value).alias("_hi")
    )
    whole = Window.partitionBy(key)
    earlier = whole.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    n = F.sum("_n").over(whole)
    block = block.select("*", n.alias("n"), (F.sum(F.col("_n") * F.col("_mean")).over(whole) / n).alias("mean"), F.min("_lo").over(whole).alias("lo"), F.max("_hi").over(whole).alias("hi"))
    apart = F.col("_mean") - F.col("mean")
    block = block.where("lo < hi").select(
        key,
        "_block",
        "n",
        "mean",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum(F.col("_n") * apart).over(earlier), F.lit(0.0)).alias("_sum_before"),
        F.sum(F.col("_n") * (F.col("_var") + apart * apart)).over(whole).alias("_squares"),
    )
    before = block_window([order], [key]).rowsBetween(Window.unboundedPreceding, -1)
    splits = rows.join(block, [key, "_block"]).select(
        key,
        "_block",
        order,
        "n",
        "mean",
        "_squares",
        (F.col("_n_before") + F.count(value).over(before)).alias("k"),
        (F.col("_sum_before") + F.coalesce(F.sum(F.col(value) - F.col("mean")).over(before), F.lit(0.0))).alias("total"),
    )
    k, left, total = F.col("k"), F.col("n") - F.col("k"), F.col("total")
    gain = total * total * F.col("n") / (k.cast("double") * left)
    splits = splits.where("k > 0").withColumn("gain", gain)
    # A block's best splits are few; only they meet those of the key's other blocks.
    for group in (Window.partitionBy(key, "_block"), whole):
        splits = splits.withColumn("_best", F.max("gain").over(group)).where(F.col("gain") >= (1 - SAME_GAIN) * F.col("_best"))
    first = splits.groupBy(key).agg(F.min_by(F.struct(order, "n", "mean", "k", "total", "gain", "_squares"), order).alias("s")).select(key, "s.*")
    return first.select(
        key,
        "n",
        F.col(order).alias("change_timestamp"),
        (F.col("mean") + total / k).alias("mean_before"),
        (F.col("mean") - total / left).alias("mean_after"),
        (-total / left - total / k).alias("shift"),
        (100 * F.col("gain") / F.col("_squares")).alias("explained_pct"),
    )


def relative_output(readings: DataFrame, peers: Sequence[str] = ("site_id", "panel_type", "timestamp")) -> DataFrame:
    """Each panel's power as a percentage of the median of its peers at the same moments.

    Groups of fewer than ``MIN_PEERS`` readings, or with a median of 0 or less, are
    left out. The exact median keeps a count for each distinct power of a group.
    """
    rows = daylight(readings).where("power_output_kw is not null and panel_type is not null").select("panel_id", *peers, "power_output_kw")
    groups = rows.groupBy(*peers).agg(F.count("*").alias("_peers"), F.median("power_output_kw").alias("_median"))
    groups = groups.where((F.col("_peers") >= MIN_PEERS) & (F.col("_median") > 0))
    return rows.join(groups, list(peers)).groupBy("panel_id").agg(
        F.count("*").alias("compared_readings"), (100 * F.sum("power_output_kw") / F.sum("_median")).alias("relative_output_pct")
    )


def repaired_failures(failures: DataFrame) -> DataFrame:
    """Failures with a repair that does not precede them, and their normalized type."""
    rows = failures.where("failure_date is not null and repair_date >= failure_date")
    return rows.select("event_id", "panel_id", "failure_date", "repair_date", normalize_failure_type("failure_type").alias("failure_type"))


def compared_days(repaired: DataFrame, days: int = COMPARED_DAYS) -> DataFrame:
    """``event_id``, ``panel_id``, ``day`` and ``after`` for the days before each failure and after its repair."""
    before = F.sequence(F.date_sub("failure_date", days), F.date_sub("failure_date", 1))
    after = F.sequence(F.date_add("repair_date", 1), F.date_add("repair_date", days))
    spans = F.explode(F.array(F.struct(F.lit(False).alias("after"), before.alias("days")), F.struct(F.lit(True).alias("after"), after.alias("days")))).alias("s")
    return repaired.select("event_id", "panel_id", spans).select("event_id", "panel_id", "s.after", F.explode("s.days").alias("day"))


def repair_effects(readings: DataFrame, repaired: DataFrame, days: int = COMPARED_DAYS, blocks: int | None = None) -> DataFrame:
    """Per failure type, daylight efficiency before failures and after their repairs, with a paired t-statistic.

    Each failure compares the mean of its panel's readings on the ``days``
    days before it with that of the days after the repair; it counts if both exist.
    Days and readings meet in ``blocks`` partitions.
    """
    blocks = blocks or block_count(readings.sparkSession)
    usable = daylight(readings).where("efficiency_percent is not null").select("panel_id", F.to_date("timestamp").alias("day"), "efficiency_percent")
    daily = usable.repartition(blocks, "panel_id", "day").groupBy("panel_id", "day").agg(F.sum("efficiency_percent").alias("total"), F.count("*").alias("n"))

    def mean(after: bool) -> Column:
        side = F.col("after") == after
        return safe_ratio(F.sum(F.when(side, F.col("total"))), F.sum(F.when(side, F.col("n"))))

    # Sixty days for each failure are more rows than Spark expects of them; a merge join sends none of them whole.
    wanted = compared_days(repaired, days).repartition(blocks, "panel_id", "day").hint("merge")
    found = wanted.join(daily, ["panel_id", "day"]).groupBy("event_id").agg(mean(False).alias("before"), mean(True).alias("after"))
    both = found.where("before is not null and after is not null").withColumn("change", F.col("after") - F.col("before"))
    rows = repaired.select("event_id", "failure_type").join(both, "event_id", "left")
    result = rows.groupBy("failure_type").agg(F.count("*").alias("failures"), F.avg("before").alias("mean_before"), F.avg("after").alias("mean_after"), *moments("change"))
    error = F.when(F.col("std_dev") > 0, F.col("std_dev") / F.sqrt(F.col("n")))
    return result.select("failure_type", "failures", F.col("n").alias("compared"), "mean_before", "mean_after", F.col("mean").alias("mean_change"), (F.col("mean") / error).alias("t_statistic"))


def energy_intervals(readings: DataFrame, presorted: bool = False) -> DataFrame:
    """``hours``, ``energy_kwh`` and ``sun_hours`` between consecutive readings at most six hours apart.

    Power and irradiance change linearly in between; ``sun_hours`` is the time at
    1,000 W/m2 that would bring the same irradiation. Longer gaps are left out.
    """
    series = readings.where("power_output_kw is not null and irradiance_w_m2 is not null").select("panel_id", "timestamp", "site_id", "power_output_kw", "irradiance_w_m2")
    rows = ordered_blocks(series, ["timestamp"], by=["panel_id"], after=1, presorted=presorted)
    following = block_window(["timestamp"], ["panel_id"])

    def mean(column: str) -> Column:
        return (F.col(column) + F.lead(column).over(following)) / 2

    apart = F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.lead("timestamp").over(following)) / 3.6e9
    rows = rows.select("panel_id", "site_id", "timestamp", "_core", apart.alias("hours"), mean("power_output_kw").alias("power"), mean("irradiance_w_m2").alias("irradiance"))
    rows = rows.where(F.col("_core") & (F.col("hours") <= MAX_INTERVAL_HOURS))
    return rows.select("panel_id", "site_id", "timestamp", "hours", (F.col("power") * F.col("hours")).alias("energy_kwh"), (F.col("irradiance") / 1000 * F.col("hours")).alias("sun_hours"))


def energy_yield(intervals: DataFrame, panels: DataFrame) -> DataFrame:
    """Energy per site and month, and the share of what the panels' rated power would have given."""
    month = F.to_date(F.date_format("timestamp", "yyyy-MM-01")).alias("month")
    sums = [F.sum(c).alias(c) for c in ("hours", "energy_kwh", "sun_hours")]
    per_panel = intervals.groupBy("panel_id", "site_id", month).agg(*sums)
    rated = panels.where("rated_power_kw > 0").select("panel_id", "rated_power_kw")
    rows = per_panel.join(rated, "panel_id", "left")
    known = F.when(F.col("rated_power_kw").isNotNull(), F.col("energy_kwh"))
    return rows.groupBy("site_id", "month").agg(
        F.sum("hours").alias("panel_hours"),
        F.sum("energy_kwh").alias("energy_kwh"),
        (100 * safe_ratio(F.sum(known), F.sum(F.col("rated_power_kw") * F.col("sun_hours")))).alias("performance_ratio"),
    )


def soiling(residuals: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean efficiency residual per site and number of days since its last rain.

    Readings are summed by day first. The last rain day is then carried forward
    over the days of a site, whichever of them have readings or weather.
    """
    day = F.to_date("timestamp").alias("day")
    daily = residuals.groupBy("site_id", day).agg(F.count("*").alias("n"), F.sum("residual").alias("total"))
    rain = weather.where("precipitation_mm > 0").select("site_id", day).distinct().withColumn("rain", F.col("day"))
    days = join_keys(daily, rain, ["site_id", "day"], "full")
    latest = F.last("rain", ignorenulls=True).over(Window.partitionBy("site_id").orderBy("day"))
    days = days.withColumn("dry_days", F.datediff("day", latest)).where("n > 0 and dry_days is not null")
    return days.groupBy("site_id", "dry_days").agg(F.count("*").alias("days"), F.sum("n").alias("readings"), (F.sum("total") / F.sum("n")).alias("mean_residual"))


def valid_weather(column: str) -> Column:
    """A weather value, or null outside its valid range."""
    low, high = WEATHER_RANGES.get(column, (None, None))
    return F.col(column) if low is None else F.when(F.col(column).between(low, high), F.col(column))


def correlations(rows: DataFrame, measures: Sequence[str], drivers: Sequence[str], by: str = "site_id") -> DataFrame:
    """Pearson correlation of every measure with every driver per group, in one aggregation.

    Each pair uses the rows where both exist. Without two distinct values on
    either side there is no correlation.
    """
    found = []
    for measure in measures:
        for driver in drivers:
            x, y = F.col(measure).cast("double"), F.col(driver).cast("double")
            x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
            varied = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
            ratio = safe_ratio(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
            within = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio))
            found.append(F.struct(F.lit(measure).alias("measure"), F.lit(driver).alias("driver"), F.count(x).alias("n"), F.when(varied, within).alias("correlation")))
    return rows.groupBy(by).agg(F.array(*found).alias("found")).select(by, F.explode("found").alias("f")).select(by, "f.*")


def variance_sources(rows: DataFrame, value: str, levels: Sequence[str]) -> DataFrame:
    """How much of a value's variation lies between the groups of each level, and within the smallest.

    ``levels`` go from the largest groups to the smallest, each inside the one
    before it. A level's sum of squares compares the mean of each group with that
    of the next larger one, weighted by rows; ``reading`` stands for single rows.
    Rows are read once, to one row for each of the smallest groups.
    """
    v, low, high = F.col(value), F.min(value), F.max(value)
    same = low == high  # equal values have exactly their mean, and no spread
    spread = F.when(same, 0.0).otherwise(F.var_pop(v) * F.count(v)).alias("within")
    shared_dir(rows.sparkSession)
    smallest = rows.where(v.isNotNull()).groupBy(*levels).agg(F.count(v).alias("n"), low.alias("low"), high.alias("high"), F.when(same, low).otherwise(F.avg(v)).alias("mean"), spread)
    smallest = smallest.checkpoint()
    found = smallest.agg(F.lit("reading").alias("source"), F.sum("n").alias("groups"), F.sum("within").alias("sum_of_squares"))
    groups = smallest
    for i in reversed(range(len(levels))):
        mean = F.when(F.min("low") == F.max("high"), F.min("low")).otherwise(F.sum(F.col("n") * F.col("mean")) / F.sum("n"))
        larger = groups.groupBy(*levels[:i]).agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), mean.alias("mean"))
        outer = larger.select(*levels[:i], F.col("mean").alias("outer"))
        compared = join_keys(groups, outer, levels[:i]) if i else with_scalar_row(groups, outer)
        squares = F.sum(F.col("n") * F.pow(F.col("mean") - F.col("outer"), 2))
        found = found.unionByName(compared.agg(F.lit(levels[i]).alias("source"), F.count("*").alias("groups"), squares.alias("sum_of_squares")))
        groups = larger
    found = found.where("sum_of_squares is not null")
    total = found.agg(F.sum("sum_of_squares").alias("_total"))
    return with_scalar_row(found, total).select("source", "groups", "sum_of_squares", safe_ratio(100 * F.col("sum_of_squares"), F.col("_total")).alias("share_pct"))
