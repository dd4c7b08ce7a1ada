"""Panels as assets: one reconciled record for each, and whether replacing one pays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetqc.functions.columns import lookup, normalize_panel_type, safe_ratio, sum_or_zero
from fleetqc.operators.enrich import DAYLIGHT_IRRADIANCE

#: Attributes that both the registry and the telemetry carry.
SHARED = ("site_id", "panel_type", "installation_date")

REPLACEMENT_USD_PER_KW = {"monocrystalline": 1200.0, "polycrystalline": 1000.0, "thin_film": 800.0}
POWER_LOSS_PER_DEGREE = 0.004
RATED_TEMPERATURE_C = 25.0
RATED_IRRADIANCE = 1000.0
SUN_HOURS_PER_YEAR = 8 * 365
USD_PER_KWH = 0.10


def panel_master(registry: DataFrame, readings: DataFrame) -> DataFrame:
    """One row per panel of the registry or the telemetry, with the attributes of both reconciled.

    The registry's value wins; where it has none, the panel's most frequent one
    in the telemetry does, the smallest of equally frequent ones. ``conflicts``
    names the attributes on which the two sources differ.
    """
    reported = readings.withColumn("panel_type", normalize_panel_type("panel_type")).groupBy("panel_id")
    reported = reported.agg(*[F.mode(c, deterministic=True).alias(f"_{c}") for c in SHARED])
    known = registry.withColumn("panel_type", normalize_panel_type("panel_type")).withColumn("registered", F.lit(True))
    rows = known.join(reported, "panel_id", "full")
    conflicts = F.array_compact(F.array(*[F.when(F.col(c) != F.col(f"_{c}"), F.lit(c)) for c in sorted(SHARED)]))
    return rows.select(
        "panel_id",
        F.coalesce("registered", F.lit(False)).alias("registered"),
        *[F.coalesce(c, f"_{c}").alias(c) for c in SHARED],
        "rated_power_kw",
        "manufacturer",
        "serial_number",
        "warranty_years",
        "decommissioned_date",
        conflicts.alias("conflicts"),
    )


def replacement_payback(panels: DataFrame, failures: DataFrame, readings: DataFrame) -> DataFrame:
    """Years until the repairs and the energy that a new panel saves have paid for it.

    ``failures`` are those of one year. The lost power is what a new panel
    would give at each daylight reading's irradiance and temperature, less what was
    measured; per panel it follows from two means, so readings never meet the panels one by one.
    """
    kind = normalize_panel_type("panel_type")
    priced = panels.where("rated_power_kw > 0").select("panel_id", "rated_power_kw", (F.col("rated_power_kw") * lookup(kind, REPLACEMENT_USD_PER_KW)).alias("replacement_cost"))
    repairs = failures.groupBy("panel_id").agg(sum_or_zero("repair_cost_usd").alias("repairs"))
    usable = readings.where((F.col("irradiance_w_m2") > DAYLIGHT_IRRADIANCE) & F.col("panel_temperature_c").isNotNull() & F.col("power_output_kw").isNotNull())
    ideal = F.col("irradiance_w_m2") / RATED_IRRADIANCE * (1 - POWER_LOSS_PER_DEGREE * (F.col("panel_temperature_c") - RATED_TEMPERATURE_C))
    output = usable.groupBy("panel_id").agg(F.avg(ideal).alias("ideal"), F.avg("power_output_kw").alias("power"))
    rows = priced.where("replacement_cost is not null").join(repairs, "panel_id", "left").join(output, "panel_id", "left")
    rows = rows.select(
        "panel_id",
        "replacement_cost",
        F.coalesce("repairs", F.lit(0.0)).alias("repair_cost"),
        (F.col("rated_power_kw") * F.col("ideal") - F.col("power")).alias("lost_power_kw"),
    )
    energy = F.coalesce("lost_power_kw", F.lit(0.0)) * SUN_HOURS_PER_YEAR * USD_PER_KWH
    rows = rows.withColumn("yearly_saving", F.col("repair_cost") + energy)
    return rows.withColumn("payback_years", F.when(F.col("yearly_saving") > 0, safe_ratio(F.col("replacement_cost"), F.col("yearly_saving"))))
