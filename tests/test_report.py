"""Scorecard text: sentences, recommendations and number formatting."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from fleetqc.functions.columns import format_fixed
from fleetqc.operators.current import current_failures, current_readings


def card(spark, **values):
    base = {
        "site_id": "S", "n_power": 10, "cpk": 1.2, "grade": "Marginal", "mtbf_hours": 480.0, "availability_pct": 75.0,
        "total_cost": 10600.0, "mean_cost": 2650.0, "efficiency_out_of_control": 0, "mttr_hours": 160.0,
        "n_efficiency": 20, "failure_count": 4, "typed_failures": 4, "costed_failures": 4,
    }
    base.update(values)
    schema = ("site_id string, n_power bigint, cpk double, grade string, mtbf_hours double, availability_pct double, total_cost double, "
              "mean_cost double, efficiency_out_of_control bigint, mttr_hours double, n_efficiency bigint, failure_count bigint, "
              "typed_failures bigint, costed_failures bigint")
    cols = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple(base[c] for c in cols)], schema)


def test_fixed_formatting_rounds_half_to_even_and_prints_infinity(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (math.inf,), (-math.inf,), (1234567.891,)], "x double")
    got = [r[0] for r in df.select(format_fixed(F.col("x"), 2)).collect()]
    assert got == ["0.12", "2.67", "inf", "-inf", "1234567.89"]
