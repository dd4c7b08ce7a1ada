"""Engineering models applied to measured tables, and the measured residuals.

Each model is a deterministic formula for what a panel, a repair or the
weather *should* look like: asset age, efficiency after yearly degradation,
expected power from irradiance and temperature, the seasonal and daily
weather baselines, repair cost from materials and labour.  Comparing the model
with the measurement shows where the fleet departs from it.  Everything here
is a Catalyst expression over one row, or a join to a small constant table.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetqc.functions.columns import hour_start, lookup, normalize_condition, normalize_failure_type

DAYS_PER_MONTH = 30.44
DAYS_PER_YEAR = 365.25
OBSERVATION_END = dt.date(2024, 1, 1)
DAYLIGHT_IRRADIANCE = 100.0
PANEL_AREA_M2 = 2.0
TEMPERATURE_COEFFICIENT = -0.004
REFERENCE_TEMPERATURE_C = 25.0
MAINTENANCE_INTERVAL_MONTHS = 6.0
MAINTENANCE_TOLERANCE_MONTHS = 0.1
MAINTENANCE_HOUR = 10
READING_STEP_HOURS = 6
FAILURE_RATE_PER_YEAR = 0.05
#: Noon irradiance under a clear sky at the equinox, before the daily rise.
CLEAR_SKY_W_M2 = 800.0

# Nominal efficiency midpoint (percent) and yearly degradation rate per panel type.
PANEL_BASE_EFFICIENCY = {"monocrystalline": 20.0, "polycrystalline": 16.5, "thin_film": 14.0}
PANEL_DEGRADATION_RATE = {"monocrystalline": 0.006, "polycrystalline": 0.008, "thin_film": 0.010}

# Typical materials cost (USD, midpoint of the configured range) per failure type.
REPAIR_MATERIALS_USD = {
    "hot_spots": 250.0,
    "micro_cracks": 190.0,
    "connector_failure": 125.0,
    "inverter_issues": 900.0,
    "soiling": 60.0,
    "corrosion": 375.0,
    "electrical_degradation": 500.0,
}
# Repair cost multiplier per severity level 1 to 5.
SEVERITY_COST_MULTIPLIER = {1: 1.0, 2: 1.2, 3: 1.5, 4: 2.0, 5: 3.0}
# Nominal repair duration in hours per severity level 1 to 5.
SEVERITY_NOMINAL_HOURS = {1: 2.0, 2: 8.0, 3: 24.0, 4: 72.0, 5: 168.0}
LABOUR_USD_PER_HOUR = 50.0
DOWNTIME_USD_PER_DAY = 0.32
MIN_REPAIR_COST_USD = 50.0

# UV attenuation by weather condition.
UV_CONDITION_FACTOR = {"sunny": 1.0, "partly_cloudy": 0.8, "cloudy": 0.5, "rainy": 0.2}

# Valid ranges (inclusive) of the weather measurements, and the allowed conditions.
WEATHER_RANGES = {
    "ambient_temperature_c": (-10.0, 45.0),
    "humidity_percent": (20.0, 95.0),
    "wind_speed_ms": (0.0, 15.0),
    "dust_level": (1.0, 5.0),
}
WEATHER_CONDITIONS = ("sunny", "partly_cloudy", "cloudy", "rainy")


def _as_of(as_of: dt.date) -> Column:
    return F.lit(as_of).cast("date")


def age_months(installed: str | Column, as_of: dt.date = OBSERVATION_END) -> Column:
    """``max(0, whole days from installation to as_of / 30.44)``."""
    inst = F.col(installed) if isinstance(installed, str) else installed
    days = F.datediff(_as_of(as_of), inst)
    return F.when(days.isNotNull(), F.greatest(F.lit(0.0), days / DAYS_PER_MONTH))


def age_years(installed: str | Column, as_of: dt.date = OBSERVATION_END) -> Column:
    """``max(0, days from installation to as_of / 365.25)``."""
    inst = F.col(installed) if isinstance(installed, str) else installed
    days = F.datediff(_as_of(as_of), inst)
    return F.when(days.isNotNull(), F.greatest(F.lit(0.0), days / DAYS_PER_YEAR))


def with_degraded_efficiency(readings: DataFrame) -> DataFrame:
    """Daylight readings of known panel type with ``expected_efficiency`` and ``residual``."""
    base = lookup("panel_type", PANEL_BASE_EFFICIENCY)
    rate = lookup("panel_type", PANEL_DEGRADATION_RATE)
    rows = readings.where(
        (F.col("irradiance_w_m2") > DAYLIGHT_IRRADIANCE)
        & F.col("efficiency_percent").isNotNull()
        & F.col("panel_age_months").isNotNull()
        & F.col("panel_type").isin(*PANEL_BASE_EFFICIENCY)
    )
    expected = base * (1 - rate * F.col("panel_age_months") / 12.0)
    return rows.withColumn("expected_efficiency", expected).withColumn(
        "residual", F.col("efficiency_percent") - F.col("expected_efficiency")
    )


def expected_power(irradiance: Column, temperature: Column, efficiency_pct: Column) -> Column:
    """``max(0, G/1000 * E/100 * area * (1 + coeff * (T - 25)))`` in kW."""
    raw = (
        irradiance / 1000.0
        * efficiency_pct / 100.0
        * PANEL_AREA_M2
        * (1 + TEMPERATURE_COEFFICIENT * (temperature - REFERENCE_TEMPERATURE_C))
    )
    return F.when(raw.isNotNull(), F.greatest(F.lit(0.0), raw))


def with_expected_power(readings: DataFrame) -> DataFrame:
    """Degraded-efficiency readings with power and temperature: ``expected_power_kw``, ``shortfall_kw``."""
    rows = with_degraded_efficiency(readings).where(
        F.col("power_output_kw").isNotNull() & F.col("panel_temperature_c").isNotNull()
    )
    rows = rows.withColumn(
        "expected_power_kw",
        expected_power(F.col("irradiance_w_m2"), F.col("panel_temperature_c"), F.col("expected_efficiency")),
    )
    return rows.withColumn("shortfall_kw", F.col("expected_power_kw") - F.col("power_output_kw"))


def with_observed_efficiency(readings: DataFrame) -> DataFrame:
    """``observed_efficiency = (P / area) / (G / 1000) * 100`` when ``G > 100``, else 0."""
    g, p = F.col("irradiance_w_m2"), F.col("power_output_kw")
    rows = readings.where(p.isNotNull() & g.isNotNull())
    observed = F.when(g > DAYLIGHT_IRRADIANCE, (p / PANEL_AREA_M2) / (g / 1000.0) * 100.0).otherwise(F.lit(0.0))
    return rows.withColumn("observed_efficiency", observed).withColumn(
        "difference", F.col("efficiency_percent") - F.col("observed_efficiency")
    )


def maintenance_due(readings: DataFrame, hour: int = MAINTENANCE_HOUR) -> DataFrame:
    """Readings in a six-monthly maintenance slot: ``age mod 6 < 0.1`` at the maintenance hour."""
    age = F.col("panel_age_months")
    return readings.where(
        age.isNotNull()
        & (F.pmod(age, F.lit(MAINTENANCE_INTERVAL_MONTHS)) < MAINTENANCE_TOLERANCE_MONTHS)
        & (F.hour("timestamp") == hour)
    )


def reading_slots(readings: DataFrame, year: int = 2023, step_hours: int = READING_STEP_HOURS) -> DataFrame:
    """Per panel: first and last slot of the year, expected, present and missing slots.

    Slots are every ``step_hours`` from midnight.  Readings off the slots or
    outside the year are ignored; no grid is materialised.
    """
    ts = F.col("timestamp")
    on_slot = (
        (F.year(ts) == year)
        & (ts == hour_start(ts))
        & (F.pmod(F.hour(ts), F.lit(step_hours)) == 0)
    )
    per_panel = readings.where(on_slot).groupBy("panel_id").agg(
        F.min(ts).alias("first_slot"), F.max(ts).alias("last_slot"), F.count_distinct(ts).alias("present_slots")
    )
    expected = F.expr("timestampdiff(HOUR, first_slot, last_slot)") / step_hours + 1
    return per_panel.select(
        "panel_id",
        "first_slot",
        "last_slot",
        expected.cast("long").alias("expected_slots"),
        "present_slots",
        (expected.cast("long") - F.col("present_slots")).alias("missing_slots"),
    )


def seasonal(day_of_year: Column, amplitude: float) -> Column:
    """``S(a) = 1 + a sin(2 pi (doy - 80) / 365)``: peaks near the summer solstice."""
    return 1 + amplitude * F.sin(2 * math.pi * (day_of_year - 80) / 365.0)


def with_weather_residuals(weather: DataFrame) -> DataFrame:
    """Measured weather minus noise-free seasonal and daily baselines.

    A residual is NULL when its measurement, or a measured input of its
    baseline, is NULL.  A NULL condition only affects the daytime UV baseline.
    """
    d = F.dayofyear("timestamp")
    h = F.hour("timestamp")
    temp = F.col("ambient_temperature_c")
    hum = F.col("humidity_percent")
    wind = F.col("wind_speed_ms")
    cond = normalize_condition("weather_condition")
    temp_base = 15.0 * seasonal(d, 0.6) + 8.0 * F.sin(2 * math.pi * (h - 6) / 24.0)
    hum_raw = (70.0 - 1.5 * (temp - 15.0)) * seasonal(d, 0.2)
    hum_base = F.when(hum_raw.isNotNull(), F.least(F.lit(95.0), F.greatest(F.lit(20.0), hum_raw)))
    wind_base = 3.0 * seasonal(d, -0.3) + 2.0
    dust_base = F.when(
        hum.isNotNull() & wind.isNotNull(),
        3 + F.when(hum < 40, 1).otherwise(0) + F.when(wind > 5, 1).otherwise(0),
    )
    daytime = (h >= 6) & (h <= 18)
    uv_base = F.when(
        daytime, 8.0 * F.sin(math.pi * (h - 6) / 12.0) * lookup(cond, UV_CONDITION_FACTOR) * seasonal(d, 0.4)
    ).otherwise(F.lit(0.0))
    air_factor = F.when(cond == "rainy", 0.7).when(cond == "sunny", 1.2).otherwise(1.0)
    air_base = 50.0 * seasonal(d, -0.3) * air_factor
    return weather.select(
        "site_id",
        "timestamp",
        (temp - temp_base).alias("temperature_residual"),
        (hum - hum_base).alias("humidity_residual"),
        (wind - wind_base).alias("wind_residual"),
        (F.col("dust_level") - dust_base).cast("double").alias("dust_residual"),
        (F.col("uv_index") - uv_base).alias("uv_residual"),
        (F.col("air_quality_index") - air_base).alias("air_quality_residual"),
    )


def weather_range_violations(weather: DataFrame, by: tuple[str, ...] = ("site_id",)) -> DataFrame:
    """Per site and checked weather column: non-null values, and those outside the valid range or set."""
    return range_violations(weather, WEATHER_RANGES, {"weather_condition": WEATHER_CONDITIONS}, by)


def range_violations(
    df: DataFrame,
    ranges: dict[str, tuple[float, float]],
    allowed: dict[str, tuple[str, ...]] | None = None,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Per group and column: ``checked`` non-null values and ``violations`` among them.

    A value violates its column's inclusive ``ranges`` entry, or is not one of
    its ``allowed`` values (compared exactly).  One aggregation, then one row
    per column.
    """
    allowed = allowed or {}
    aggs = []
    for column, (lo, hi) in ranges.items():
        c = F.col(column)
        aggs += [F.count(c).alias(f"{column}__checked"), F.count_if((c < lo) | (c > hi)).alias(f"{column}__violations")]
    for column, values in allowed.items():
        c = F.col(column)
        aggs += [F.count(c).alias(f"{column}__checked"), F.count_if(~c.isin(*values)).alias(f"{column}__violations")]
    per_group = df.groupBy(*by).agg(*aggs)
    names = [*ranges, *allowed]
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(n).alias("column_name"),
                    F.col(f"{n}__checked").cast("long").alias("checked"),
                    F.col(f"{n}__violations").cast("long").alias("violations"),
                )
                for n in names
            ]
        )
    ).alias("_v")
    return per_group.select(*by, stacked).select(*by, "_v.*")


def with_repair_estimate(failures: DataFrame) -> DataFrame:
    """``estimated_cost = max(50, (materials + 50 h + 0.32 h / 24) * multiplier)`` and the difference.

    NULL when the failure type is unknown, severity is outside 1 to 5, or
    downtime is missing.
    """
    ftype = normalize_failure_type("failure_type")
    materials = lookup(ftype, REPAIR_MATERIALS_USD)
    multiplier = lookup(F.col("severity_level"), SEVERITY_COST_MULTIPLIER)
    h = F.col("downtime_hours")
    raw = (materials + LABOUR_USD_PER_HOUR * h + DOWNTIME_USD_PER_DAY * h / 24.0) * multiplier
    estimate = F.when(raw.isNotNull(), F.greatest(F.lit(MIN_REPAIR_COST_USD), raw))
    return failures.withColumn("failure_type", ftype).withColumn("estimated_cost", estimate).withColumn(
        "difference", F.col("repair_cost_usd") - F.col("estimated_cost")
    )


def with_repair_schedule(failures: DataFrame) -> DataFrame:
    """Expected repair date (failure date plus downtime), nominal hours and overrun."""
    rows = failures.where(F.col("failure_date").isNotNull() & F.col("downtime_hours").isNotNull())
    micros = (F.col("downtime_hours") * 3.6e9).cast("long")
    start = F.col("failure_date").cast("timestamp_ntz")
    expected = F.to_date(F.timestamp_add("MICROSECOND", micros, start))
    nominal = lookup(F.col("severity_level"), SEVERITY_NOMINAL_HOURS)
    return rows.select(
        "event_id",
        "severity_level",
        "downtime_hours",
        nominal.alias("nominal_hours"),
        (F.col("downtime_hours") - nominal).alias("overrun_hours"),
        expected.alias("expected_repair_date"),
        F.when(F.col("repair_date").isNotNull(), F.col("repair_date") == expected).alias("date_matches"),
    )


def degradation_rates(readings: DataFrame) -> DataFrame:
    """Per panel, the fitted loss of daylight efficiency with age against its type's nominal rate.

    The slope of efficiency on ``panel_age_months`` comes from one
    aggregation (sample covariance over sample variance).  With the model
    ``base * (1 - rate * age / 12)``, the observed yearly rate is
    ``-12 * slope / base``.  Panels without spread in age have no slope.
    """
    rows = readings.where(
        (F.col("irradiance_w_m2") > DAYLIGHT_IRRADIANCE)
        & F.col("efficiency_percent").isNotNull()
        & F.col("panel_age_months").isNotNull()
        & F.col("panel_type").isin(*PANEL_BASE_EFFICIENCY)
    )
    fitted = rows.groupBy("panel_id", "panel_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.covar_samp("panel_age_months", "efficiency_percent"), F.var_samp("panel_age_months")).alias("slope_per_month"),
    )
    base = lookup("panel_type", PANEL_BASE_EFFICIENCY)
    nominal = lookup("panel_type", PANEL_DEGRADATION_RATE)
    observed = -12.0 * F.col("slope_per_month") / base
    return fitted.select(
        "panel_id",
        "panel_type",
        "n",
        "slope_per_month",
        observed.alias("observed_rate_per_year"),
        nominal.alias("nominal_rate_per_year"),
        (observed - nominal).alias("excess_rate_per_year"),
    )


def time_grid(
    df: DataFrame,
    by: list[str],
    start: str,
    end: str,
    step: str = "1 hour",
) -> DataFrame:
    """A regular grid per key from its ``start`` to its ``end`` column, both included.

    ``df`` holds one row per key with the two timestamp columns (for example
    each panel's first and last reading, or its installation date and the end
    of the year); rows whose start is after their end give no slots.
    Left-join readings to the grid to see missing slots.
    """
    s, e = F.col(start).cast("timestamp_ntz"), F.col(end).cast("timestamp_ntz")
    slots = F.when(s <= e, F.sequence(s, e, F.expr(f"INTERVAL {step}")))
    return df.select(*by, F.explode(slots).alias("slot"))


def with_cyclic_baseline(
    df: DataFrame, ts: str, base: float | str, name: str, seasonal_amplitude: float = 0.2, daily: float = 0.3
) -> DataFrame:
    """Add ``name`` = ``base * S(seasonal) * D(daily)`` for the timestamp ``ts``.

    ``S(a) = 1 + a sin(2 pi (day of year - 80) / 365)``; ``D(b) = 1 + b sin(pi (hour - 6) / 12)``
    for hours 6 to 18 and 1 at night.
    """
    b = F.col(base) if isinstance(base, str) else F.lit(float(base))
    h = F.hour(ts)
    day = F.when((h >= 6) & (h <= 18), 1 + daily * F.sin(math.pi * (h - 6) / 12.0)).otherwise(F.lit(1.0))
    return df.withColumn(name, b * seasonal(F.dayofyear(ts), seasonal_amplitude) * day)
