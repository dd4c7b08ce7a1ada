"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space, including the no-break space that spreadsheets leave behind.
_OUTER_SPACE = "^[\\s\u00a0]+|[\\s\u00a0]+$"

INF = float("inf")

PANEL_TYPES = ("monocrystalline", "polycrystalline", "thin_film")


def ntz(value) -> Column:
    """A naive ``datetime`` as a ``timestamp_ntz`` literal, independent of any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_start(ts: str | Column) -> Column:
    """The start of a naive timestamp's hour.

    ``date_trunc`` would go through the session's time zone, where hours can be missing.
    """
    c = col(ts).cast("timestamp_ntz")
    return c - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(c), F.extract(F.lit("SECOND"), c))


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that comparisons and aggregates treat it as missing.

    Spark orders NaN above every number, so ``NaN > 1`` is true; converting it
    on entry keeps run rules and limits honest.
    """
    c = col(c)
    return F.when(~F.isnan(c), c)


def strip(c: str | Column) -> Column:
    """Remove outer white space, no-break spaces included."""
    return F.regexp_replace(col(c), _OUTER_SPACE, "")


def empty_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def normalize_failure_type(c: str | Column) -> Column:
    """Canonical failure type: trimmed, lower-cased, runs of spaces or hyphens as ``_``.

    ``' Hot Spots'``, ``'HOT_SPOTS'`` and ``'hot-spots'`` all become
    ``'hot_spots'``; an empty result is NULL.
    """
    cleaned = F.regexp_replace(F.lower(strip(c)), "[\\s\u00a0\\-]+", "_")
    return empty_to_null(cleaned)


def normalize_panel_type(c: str | Column) -> Column:
    """One of ``PANEL_TYPES``, whatever the case, hyphens, underscores and white space; other text is NULL."""
    plain = F.regexp_replace(F.lower(col(c)), "(?U)[\\s_-]+", "")
    return lookup(plain, {kind.replace("_", ""): kind for kind in PANEL_TYPES})


def normalize_condition(c: str | Column) -> Column:
    """Canonical weather condition: trimmed, lower-cased, spaces as underscores."""
    return empty_to_null(F.translate(F.lower(strip(c)), " ", "_"))


def normalize_label(c: str | Column) -> Column:
    """Trimmed, lower-cased text with empty values as NULL (root causes and the like)."""
    return empty_to_null(F.lower(strip(c)))


def signed_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` that keeps the sign of a division by zero.

    A zero denominator gives positive or negative infinity by the sign of the
    numerator and NULL for ``0 / 0``; a NULL operand gives NULL.  Spark's ANSI
    division would raise instead.
    """
    return (
        F.when(numerator.isNull() | denominator.isNull(), F.lit(None).cast("double"))
        .when(denominator != 0, numerator / denominator)
        .when(numerator > 0, F.lit(INF))
        .when(numerator < 0, F.lit(-INF))
    )


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, NULL when the denominator is zero or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def lookup(c: str | Column, table: dict) -> Column:
    """Map a column through a small constant dictionary; unknown keys give NULL."""
    pairs = []
    for key, value in table.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), col(c))


def sum_or_zero(c: str | Column) -> Column:
    """Sum that is 0 rather than NULL when there is nothing to add."""
    return F.coalesce(F.sum(col(c)), F.lit(0.0))


def moments(value: str | Column, prefix: str = "") -> list[Column]:
    """Count, mean and sample standard deviation of a value column.

    A group whose values are all equal gets its value as the mean and exactly 0
    as the deviation; floating-point sums would otherwise leave a residue such
    as 1e-17, which flags every point against limits that should be flat.
    """
    v = col(value)
    lo, hi = F.min(v), F.max(v)
    n = F.count(v)
    constant = (lo == hi) & (n > 1)
    return [
        n.alias(f"{prefix}n"),
        F.when(lo == hi, lo).otherwise(F.avg(v)).alias(f"{prefix}mean"),
        F.when(constant, F.lit(0.0)).otherwise(F.stddev_samp(v)).alias(f"{prefix}std_dev"),
    ]


def format_fixed(c: Column, places: int, grouping: bool = False) -> Column:
    """Fixed-point text with ``places`` decimals, rounded half to even.

    Infinities print as ``inf`` and ``-inf``, as Python does.  Without grouping
    the thousands separators are removed.
    """
    text = F.format_number(c, places)
    if not grouping:
        text = F.regexp_replace(text, ",", "")
    return (
        F.when(c == F.lit(INF), F.lit("inf"))
        .when(c == F.lit(-INF), F.lit("-inf"))
        .otherwise(text)
    )
