"""Pareto analysis: categories ranked by count or weight with cumulative shares.

The ranking runs over the aggregated categories, a table with one row per
category, so the ordered windows here are over small data.  Ties in the
ranking break by category name, so results do not depend on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VITAL_FEW_SHARE = 80.0


def _rank(per_category: DataFrame, category: str, measure: str, by: Sequence[str]) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.col(measure).desc(), F.col(category).asc())
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*by)
    return per_category.withColumns(
        {
            "rank": F.row_number().over(order),
            "_cum": F.sum(measure).over(running),
            "_all": F.sum(measure).over(whole),
        }
    )


def pareto_by_count(df: DataFrame, category: str | Column, by: Sequence[str] = (), name: str = "category") -> DataFrame:
    """Per category: ``count``, ``rank``, ``cumulative_count``, ``cumulative_pct``.

    NULL categories are dropped.  ``cumulative_pct`` is 100 at the last rank.
    """
    cat = F.col(category) if isinstance(category, str) else category
    counted = (
        df.select(*by, cat.alias(name)).where(F.col(name).isNotNull()).groupBy(*by, name).agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = _rank(counted, name, "count", by)
    return ranked.select(
        *by,
        name,
        "count",
        "rank",
        F.col("_cum").alias("cumulative_count"),
        (100.0 * F.col("_cum") / F.col("_all")).alias("cumulative_pct"),
    )


def pareto_by_weight(
    df: DataFrame, category: str | Column, weight: str, by: Sequence[str] = (), name: str = "category"
) -> DataFrame:
    """Per category: ``count``, ``total`` of the weight (NULL adds 0), ranks and cumulative shares.

    ``cumulative_pct`` is NULL when the grand total is 0.
    """
    cat = F.col(category) if isinstance(category, str) else category
    summed = (
        df.select(*by, cat.alias(name), F.col(weight))
        .where(F.col(name).isNotNull())
        .groupBy(*by, name)
        .agg(F.count(F.lit(1)).alias("count"), F.coalesce(F.sum(weight), F.lit(0.0)).alias("total"))
    )
    ranked = _rank(summed, name, "total", by)
    return ranked.select(
        *by,
        name,
        "count",
        "total",
        "rank",
        F.col("_cum").alias("cumulative_total"),
        F.try_divide(100.0 * F.col("_cum"), F.col("_all")).alias("cumulative_pct"),
    )


def vital_few(pareto: DataFrame, by: Sequence[str] = (), threshold: float = VITAL_FEW_SHARE) -> DataFrame:
    """Categories up to and including the first whose cumulative share reaches ``threshold``."""
    order = Window.partitionBy(*by).orderBy("rank")
    previous = F.coalesce(F.lag("cumulative_pct").over(order), F.lit(0.0))
    return pareto.withColumn("_prev", previous).where(F.col("_prev") < threshold).drop("_prev")
