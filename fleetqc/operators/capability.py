"""Process capability: Cp, Cpk and friends, grades, histograms and spec compliance.

``Cp = (USL - LSL) / 6s``, ``CPU = (USL - mean) / 3s``, ``CPL = (mean - LSL) / 3s``
and ``Cpk = min(CPU, CPL)``, with ``s`` the sample standard deviation.  The
performance indices Pp and Ppk are the same numbers for this data and are not
repeated.  Limits may be literals or columns (from a joined specification
table).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetqc.functions.columns import INF, moments, signed_ratio
from fleetqc.functions.frames import join_keys, join_spread, with_scalar_row

EFFICIENCY_LSL = 15.0
EFFICIENCY_USL = 22.0
EFFICIENCY_TARGET = 18.5
POWER_LSL, POWER_TARGET, POWER_USL = 0.3, 0.4, 0.5
MIN_CAPABILITY_VALUES = 11
HISTOGRAM_BINS = 30
OVERLAY_POINTS = 100

# Cpk thresholds of the capability grades, highest first.
GRADES = (("Excellent", 1.67), ("Adequate", 1.33), ("Marginal", 1.0))
FALLBACK_GRADE = "Inadequate"


def _lit(x: float | Column) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def index_columns(mean: Column, s: Column, usl: float | Column, lsl: float | Column) -> dict[str, Column]:
    """Cp, CPU, CPL and Cpk.  ``s = 0`` gives signed infinities (NULL for 0/0); NULL ``s`` gives NULL."""
    usl, lsl = _lit(usl), _lit(lsl)
    cp = signed_ratio(usl - lsl, 6 * s)
    cpu = signed_ratio(usl - mean, 3 * s)
    cpl = signed_ratio(mean - lsl, 3 * s)
    cpk = F.when(cpu.isNotNull() & cpl.isNotNull(), F.least(cpu, cpl))
    return {"cp": cp, "cpu": cpu, "cpl": cpl, "cpk": cpk}


def capability_indices(
    df: DataFrame,
    value: str,
    usl: float = EFFICIENCY_USL,
    lsl: float = EFFICIENCY_LSL,
    by: Sequence[str] = (),
) -> DataFrame:
    """Per group: ``n, mean, std_dev, cp, cpu, cpl, cpk`` of the non-null values."""
    stats = df.where(F.col(value).isNotNull()).groupBy(*by).agg(*moments(value))
    idx = index_columns(F.col("mean"), F.col("std_dev"), usl, lsl)
    return stats.select(*by, "n", "mean", "std_dev", *[c.alias(k) for k, c in idx.items()])


def capability_with_target(
    df: DataFrame,
    value: str,
    usl: float = EFFICIENCY_USL,
    lsl: float = EFFICIENCY_LSL,
    target: float | None = EFFICIENCY_TARGET,
    by: Sequence[str] = (),
) -> DataFrame:
    """As :func:`capability_indices`, but every index is +inf unless ``s > 0``.

    ``target`` defaults to the midpoint of the limits and is only echoed.
    """
    stats = df.where(F.col(value).isNotNull()).groupBy(*by).agg(*moments(value))
    s = F.col("std_dev")
    spread = s > 0
    idx = index_columns(F.col("mean"), s, usl, lsl)
    tgt = (usl + lsl) / 2 if target is None else target
    return stats.select(
        *by,
        "n",
        "mean",
        "std_dev",
        F.lit(float(tgt)).alias("target"),
        *[F.when(spread, c).otherwise(F.lit(INF)).alias(k) for k, c in idx.items()],
    )


def capability_grade(cpk: Column) -> Column:
    """Excellent at Cpk >= 1.67, Adequate >= 1.33, Marginal >= 1.0, else Inadequate (NULL too)."""
    graded = None
    for name, threshold in GRADES:
        graded = F.when(cpk >= threshold, F.lit(name)) if graded is None else graded.when(cpk >= threshold, F.lit(name))
    return graded.otherwise(F.lit(FALLBACK_GRADE))


def histogram(
    df: DataFrame, value: str, by: Sequence[str] = (), bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """``bins`` equal-width bins over each group's [min, max]; the last bin also holds max.

    A constant group is widened by 0.5 on each side.  Empty bins are kept with
    count 0.  Equal values are counted first, so a value that very many rows
    share is one row from then on.  The per-group extent is a small aggregate
    joined back to the values, and the bin grid is generated per group.
    """
    values = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    extent = values.groupBy(*by).agg(F.min(value).alias("_lo0"), F.max(value).alias("_hi0"))
    same = F.col("_lo0") == F.col("_hi0")
    extent = extent.select(
        *by,
        F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    attached = join_spread(values, extent, by, value, "left") if by else with_scalar_row(values, extent)
    binned = attached.select(
        *by,
        "_n",
        F.least(F.lit(bins), (F.floor((F.col(value) - F.col("_lo")) / F.col("_w")) + 1).cast("int")).alias("bin"),
    )
    counts = binned.groupBy(*by, "bin").agg(F.sum("_n").alias("count"))
    grid = extent.select(*by, "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    full = join_keys(grid, counts, [*by, "bin"], "left")
    return full.select(
        *by,
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_start"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def normal_overlay(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    points: int = OVERLAY_POINTS,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Normal density at ``points`` evenly spaced x from min to max, scaled to the tallest bin.

    Only groups with ``s > 0``.  The curve's largest sampled value equals the
    largest bin count of :func:`histogram`.
    """
    values = df.where(F.col(value).isNotNull())
    stats = values.groupBy(*by).agg(
        *moments(value), F.min(value).alias("_lo"), F.max(value).alias("_hi")
    ).where(F.col("std_dev") > 0)
    tallest = histogram(df, value, by, bins).groupBy(*by).agg(F.max("count").alias("_tallest"))
    curve = stats.select(
        *by, "mean", "std_dev", "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    )
    x = F.col("_lo") + F.col("point") * (F.col("_hi") - F.col("_lo")) / (points - 1)
    z = (x - F.col("mean")) / F.col("std_dev")
    curve = curve.withColumn("x", x).withColumn("_f", F.exp(-z * z / 2))
    peak = curve.groupBy(*by).agg(F.max("_f").alias("_peak"))
    scaled = join_keys(join_keys(curve, peak, by, "inner"), tallest, by, "inner") if by else (
        with_scalar_row(with_scalar_row(curve, peak), tallest)
    )
    return scaled.select(
        *by,
        F.col("point").cast("int").alias("point"),
        "x",
        (F.col("_f") * F.col("_tallest") / F.col("_peak")).alias("y"),
    )


def spec_compliance(
    df: DataFrame,
    value: str,
    usl: float = EFFICIENCY_USL,
    lsl: float = EFFICIENCY_LSL,
    by: Sequence[str] = (),
) -> DataFrame:
    """Counts and shares of values below, within (inclusive) and above the limits."""
    v = F.col(value)
    stats = df.where(v.isNotNull()).groupBy(*by).agg(
        F.count(v).alias("n"),
        F.count_if(v < lsl).cast("long").alias("below"),
        F.count_if((v >= lsl) & (v <= usl)).cast("long").alias("within"),
        F.count_if(v > usl).cast("long").alias("above"),
    )
    return stats.select(
        *by,
        "n",
        "below",
        "within",
        "above",
        *[(100.0 * F.col(c) / F.col("n")).alias(f"{c}_pct") for c in ("below", "within", "above")],
    )

