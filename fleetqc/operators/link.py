"""Joins between the fleet tables: weather context, look-back windows, integrity checks.

Look-back joins ("readings in the seven days before a failure") never pair a
failure with all of a panel's readings.  Each failure is expanded into its
seven calendar days, and readings are first reduced to one row per panel and
day.  The join is then an equi-join on ``(panel_id, day)`` with a fan-out of
seven.  A panel with a tenth of the fleet's readings costs no more than any
other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetqc.functions.columns import hour_start, normalize_condition, normalize_failure_type, normalize_label

LOOKBACK_DAYS = 7
DAYLIGHT_IRRADIANCE = 100.0


def weather_hour_key(ts: str | Column = "timestamp") -> Column:
    return hour_start(ts)


def with_hour_weather(rows: DataFrame, weather: DataFrame, columns: list[str]) -> DataFrame:
    """Left-join each row to its site's weather row of the same hour (at most one)."""
    w = weather.select(F.col("site_id").alias("_w_site"), F.col("timestamp").alias("_w_hour"), *columns)
    keyed = rows.withColumn("_hour", weather_hour_key())
    joined = keyed.join(
        w, (keyed["site_id"] == w["_w_site"]) & (keyed["_hour"] == w["_w_hour"]), "left"
    )
    return joined.drop("_hour", "_w_site", "_w_hour")


def lookback_days(failures: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """``(event_id, panel_id, day)`` for each of the ``days`` calendar days before a failure."""
    dated = failures.where(F.col("failure_date").isNotNull())
    span = F.sequence(F.date_sub("failure_date", days), F.date_sub("failure_date", 1))
    return dated.select("event_id", "panel_id", F.explode(span).alias("day"))


def daily_reading_stats(readings: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per panel and day wanted: reading count, power sum, count and min, daylight efficiency sums."""
    day_rows = readings.withColumn("day", F.to_date("timestamp"))
    day_rows = day_rows.join(wanted.select("panel_id", "day").distinct(), ["panel_id", "day"], "left_semi")
    daylight_eff = F.when(F.col("irradiance_w_m2") > DAYLIGHT_IRRADIANCE, F.col("efficiency_percent"))
    return day_rows.groupBy("panel_id", "day").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("power_output_kw").alias("_p_sum"),
        F.count("power_output_kw").alias("_p_n"),
        F.min("power_output_kw").alias("_p_min"),
        F.sum(daylight_eff).alias("_e_sum"),
        F.count(daylight_eff).alias("_e_n"),
    )


def readings_before_failure(readings: DataFrame, failures: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per dated failure: readings of its panel in the ``days`` days before the failure date."""
    wanted = lookback_days(failures, days)
    daily = daily_reading_stats(readings, wanted)
    joined = wanted.join(daily, ["panel_id", "day"], "left")
    per_event = joined.groupBy("event_id").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_readings"),
        F.try_divide(F.sum("_p_sum"), F.sum("_p_n")).alias("mean_power_kw"),
        F.min("_p_min").alias("min_power_kw"),
        F.try_divide(F.sum("_e_sum"), F.sum("_e_n")).alias("mean_efficiency"),
    )
    base = failures.where(F.col("failure_date").isNotNull()).select("event_id", "panel_id", "failure_date")
    return base.join(per_event, "event_id", "left").select(
        "event_id",
        "panel_id",
        "failure_date",
        F.coalesce(F.col("n_readings"), F.lit(0)).cast("long").alias("n_readings"),
        "mean_power_kw",
        "min_power_kw",
        "mean_efficiency",
    )


def daily_weather(weather: DataFrame) -> DataFrame:
    """Per site and calendar day: hours, mean temperature and humidity, max wind, rain."""
    return weather.groupBy("site_id", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("weather_hours"),
        F.avg("ambient_temperature_c").alias("mean_temperature_c"),
        F.avg("humidity_percent").alias("mean_humidity_percent"),
        F.max("wind_speed_ms").alias("max_wind_ms"),
        F.sum("precipitation_mm").alias("total_precipitation_mm"),
        F.count_if(normalize_label("weather_condition") == "rainy").alias("rainy_hours"),
    )


def failures_with_weather(failures: DataFrame, weather: DataFrame) -> DataFrame:
    """Each failure with its site's weather of the failure day (counts 0 without weather)."""
    daily = daily_weather(weather)
    joined = failures.join(
        daily,
        (failures["site_id"] == daily["site_id"]) & (failures["failure_date"] == daily["day"]),
        "left",
    )
    return joined.select(
        "event_id",
        failures["site_id"],
        "failure_date",
        F.coalesce(F.col("weather_hours"), F.lit(0)).cast("long").alias("weather_hours"),
        "mean_temperature_c",
        "mean_humidity_percent",
        "max_wind_ms",
        "total_precipitation_mm",
        F.coalesce(F.col("rainy_hours"), F.lit(0)).cast("long").alias("rainy_hours"),
    )


def orphans(child: DataFrame, parent: DataFrame, key: str = "panel_id") -> DataFrame:
    """Rows of ``child`` whose key matches no key of ``parent`` (exact comparison).

    An outer join, since Spark may move an anti join below the aggregation that
    made ``child``, and then shuffles all its rows by a key of very unequal shares.
    """
    known = parent.select(key).distinct().withColumn("_known", F.lit(True))
    return child.join(known, key, "left").where(F.col("_known").isNull()).select(*child.columns)


def signal_before(failures: DataFrame, flagged_days: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Each dated failure with ``has_signal``: a flagged ``(panel_id, day)`` in the look-back."""
    wanted = lookback_days(failures, days)
    hit = wanted.join(flagged_days.select("panel_id", "day").distinct(), ["panel_id", "day"], "left_semi")
    hit_events = hit.select("event_id").distinct().withColumn("has_signal", F.lit(True))
    dated = failures.where(F.col("failure_date").isNotNull())
    return dated.join(hit_events, "event_id", "left").withColumn(
        "has_signal", F.coalesce(F.col("has_signal"), F.lit(False))
    )


def prevailing_condition(weather: DataFrame) -> DataFrame:
    """Per site and day, the normalized weather condition with the most hours (ties alphabetical).

    Hours per (site, day, condition) are a small aggregate; the winner is the
    condition with the greatest count, the first in alphabetical order among
    equal counts.
    """
    hours = (
        weather.select("site_id", F.to_date("timestamp").alias("day"), normalize_condition("weather_condition").alias("condition"))
        .where(F.col("condition").isNotNull())
        .groupBy("site_id", "day", "condition")
        .agg(F.count(F.lit(1)).alias("hours"))
    )
    top = hours.groupBy("site_id", "day").agg(F.max("hours").alias("_top"))
    winners = hours.join(top, ["site_id", "day"]).where(F.col("hours") == F.col("_top"))
    return winners.groupBy("site_id", "day").agg(F.min("condition").alias("condition"))


def failures_by_weather(failures: DataFrame, weather: DataFrame) -> DataFrame:
    """Failure counts per normalized failure type and the failure day's prevailing site condition."""
    days = prevailing_condition(weather)
    dated = failures.where(F.col("failure_date").isNotNull()).select(
        "site_id", F.col("failure_date").alias("day"), normalize_failure_type("failure_type").alias("failure_type")
    )
    joined = dated.join(days, ["site_id", "day"], "left")
    return joined.groupBy("failure_type", F.col("condition").alias("weather_condition")).agg(
        F.count(F.lit(1)).alias("failures")
    )
