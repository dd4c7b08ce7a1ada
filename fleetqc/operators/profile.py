"""Data profiles: table overview, numeric summaries, column profiles, distinct counts.

Each profile is a handful of aggregations that combine partially before any
shuffle.  Exact quartiles count each distinct value, add the counts up in the
order of the values with :mod:`fleetqc.operators.sequence`, and read the two
neighbours of each quantile position, so no task has to hold a column's values; the approximate variant uses ``percentile_approx``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from fleetqc.functions.frames import with_scalar_row
from fleetqc.operators.sequence import running_total
from fleetqc.session import table_blocks

QUARTILES = (("q25", 0.25), ("q50", 0.5), ("q75", 0.75))
APPROX_ACCURACY = 10000
# HyperLogLog++ relative standard deviation.  0.0075 selects 2^15 registers
# (about 0.57% standard error), so a 2% error bound holds at 3.5 standard
# errors; small counts fall in the exact-like linear-counting range.
APPROX_DISTINCT_RSD = 0.0075


def numeric_columns(df: DataFrame) -> list[str]:
    """Numeric columns of a frame (booleans are not numeric)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def _is_floating(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (DoubleType, FloatType))


def missing(df: DataFrame, column: str) -> F.Column:
    """NULL, or NaN for floating-point columns."""
    c = F.col(column)
    return c.isNull() | F.isnan(c) if _is_floating(df, column) else c.isNull()


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` for every non-missing value of the columns, as doubles."""
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    ).alias("_cell")
    values = df.select(cells).select("_cell.column_name", "_cell.value")
    return values.where(F.col("value").isNotNull() & ~F.isnan("value"))


def _basic_stats(values: DataFrame) -> DataFrame:
    return values.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def _with_all_columns(stats: DataFrame, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep columns without values as rows of NULL statistics."""
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(stats, "column_name", "left")


def numeric_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact linear-interpolated quartiles and max per column."""
    columns = list(columns or numeric_columns(df))
    values = long_values(df, columns)
    stats = _basic_stats(values)
    # Repeats are counted before they are shuffled, so a value that fills a column is one row.
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("repeats"))
    ranked = running_total(counts, "repeats", ["value"], ["column_name"], name="_upto")
    # One row per column: a bounded table.
    ranked = ranked.join(F.broadcast(stats.select("column_name", "count")), "column_name")

    def value_at(place: F.Column) -> F.Column:
        return F.max(F.when((place >= F.col("_upto") - F.col("repeats")) & (place < F.col("_upto")), F.col("value")))

    quartiles = []
    for name, p in QUARTILES:
        place = (F.col("count") - 1) * p
        low, high = value_at(F.floor(place)), value_at(F.ceil(place))
        quartiles.append((low + F.max(place - F.floor(place)) * (high - low)).alias(name))
    wide = ranked.groupBy("column_name").agg(*quartiles)
    out = _with_all_columns(stats.join(wide, "column_name", "left"), df, columns)
    return out.select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean",
        "std",
        "min",
        *[q for q, _ in QUARTILES],
        "max",
    )


def numeric_summary_approx(
    df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """As :func:`numeric_summary`, with ``percentile_approx`` quartiles (rank error ~ 1/accuracy)."""
    columns = list(columns or numeric_columns(df))
    values = long_values(df, columns)
    stats = values.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.percentile_approx("value", [p for _, p in QUARTILES], accuracy).alias("_q"),
        F.max("value").alias("max"),
    )
    out = _with_all_columns(stats, df, columns)
    return out.select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean",
        "std",
        "min",
        *[F.col("_q")[i].alias(q) for i, (q, _) in enumerate(QUARTILES)],
        "max",
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: ``position``, ``data_type`` and ``missing`` (NULL or NaN)."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(*[F.count_if(missing(df, c)).alias(c) for c in df.columns])
        cells = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(i + 1).alias("position"),
                        F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                        F.col(c).cast("long").alias("missing"),
                    )
                    for i, c in enumerate(df.columns)
                ]
            )
        ).alias("_c")
        parts.append(counts.select(F.lit(name).alias("table_name"), cells).select("table_name", "_c.*"))
    return _union(parts)


def table_overview(tables: Mapping[str, DataFrame], ts: str = "timestamp") -> DataFrame:
    """Per table: ``row_count``, ``column_count`` and the first and last ``ts`` (NULL without it)."""
    parts = []
    for name, df in tables.items():
        has_ts = ts in df.columns
        parts.append(
            df.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.lit(len(df.columns)).alias("column_count"),
                (F.min(ts) if has_ts else F.lit(None).cast("timestamp_ntz")).alias("first_timestamp"),
                (F.max(ts) if has_ts else F.lit(None).cast("timestamp_ntz")).alias("last_timestamp"),
            )
        )
    return _union(parts)


def data_quality(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per table: stored rows, distinct rows, distinct natural keys and missing cells.

    Distinct rows treat NULL as equal to NULL and NaN as equal to NaN, as
    Spark's grouping does.  Rows are dealt out by their key once, into more
    partitions for a larger table, and both are counted there.
    """
    parts = []
    for name, df in tables.items():
        sizes = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            sum((F.count_if(missing(df, c)) for c in df.columns), F.lit(0)).cast("long").alias("null_cells"),
        )
        per_key = df.repartition(table_blocks(df), *keys[name]).distinct().groupBy(*keys[name]).agg(F.count(F.lit(1)).alias("_rows"))
        distinct = per_key.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("distinct_rows"), F.count(F.lit(1)).alias("distinct_keys"))
        # Two one-row aggregates side by side.
        row = with_scalar_row(sizes, distinct)
        parts.append(row.select(F.lit(name).alias("table_name"), "row_count", "distinct_rows", "distinct_keys", "null_cells"))
    return _union(parts)


def distinct_counts(readings: DataFrame, failures: DataFrame, failure_type: F.Column, approx: bool = False) -> DataFrame:
    """Distinct panels and sites reporting telemetry, failed panels and failure types."""
    if approx:
        def count_of(c):
            return F.approx_count_distinct(c, APPROX_DISTINCT_RSD)
    else:
        def count_of(c):
            return F.count_distinct(c)
    telemetry = readings.agg(count_of("panel_id").alias("panels"), count_of("site_id").alias("sites"))
    failed = failures.agg(
        count_of("panel_id").alias("affected_panels"), count_of(failure_type).alias("failure_types")
    )
    return with_scalar_row(telemetry, failed).select(
        *[F.col(c).cast("long").alias(c) for c in ("panels", "sites", "affected_panels", "failure_types")]
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
