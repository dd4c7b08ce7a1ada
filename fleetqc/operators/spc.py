"""Statistical process control: control limits, control charts and run rules.

A *series* is a value column with group keys ``by`` and a total order
``order_by`` within each group.  Missing values are removed before any
differencing, so a NULL reading neither breaks nor creates a moving range.

Limits follow the usual Six Sigma shop formulas:

* x-bar: ``CL = mean``, ``CL +/- 0.577 s``.  The A2 factor is applied to the
  sample standard deviation of single readings, without subgroups; about
  half of normal data falls outside these narrow limits, so charts use the
  individuals limits.
* individuals: ``CL +/- 2.66 mean(MR)``; a mean moving range of 0 or NULL is
  replaced by ``s / 1.128``.
* range: ``CL = mean`` of overlapping five-value ranges, ``UCL = 2.114 CL``, ``LCL = 0``.

Every ordered computation goes through :mod:`fleetqc.operators.sequence`, so a
panel with a tenth of the fleet's rows, or a fleet-wide series, is split over
many tasks.  Group statistics are plain aggregations and combine partially
before the shuffle; they return to the rows through a join on (group, block),
which moves only the small side.  Group keys must be present: rows whose
group key is NULL belong to no series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetqc.functions.columns import moments, nan_to_null
from fleetqc.functions.frames import join_keys, join_spread, with_scalar_row
from fleetqc.operators.sequence import block_window, core_rows, ordered_blocks

XBAR_FACTOR = 0.577
XBAR_FLOOR = 0.001
IMR_FACTOR = 2.66
D2 = 1.128
RANGE_D4 = 2.114
RANGE_SPAN = 5
RULE_RUN = 7
TWO_OF_THREE_SIGMA = 2.0

RULES = ("beyond_limits", "seven_consecutive", "trend", "two_of_three")


def value_series(df: DataFrame, value: str | Column, keys: Sequence[str], name: str = "value") -> DataFrame:
    """Project ``keys`` and the value, with NaN as NULL and missing values removed."""
    v = F.col(value) if isinstance(value, str) else value
    return df.select(*keys, nan_to_null(v).alias(name)).where(F.col(name).isNotNull())


def keyed(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows with every group key present; a reading without a panel or site is in no series."""
    cond = None
    for k in by:
        term = F.col(k).isNotNull()
        cond = term if cond is None else cond & term
    return series if cond is None else series.where(cond)


def attach_to_blocks(rows: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Attach per-group statistics to rows that carry ``_block``, without moving the rows.

    After a block window the rows are hash-partitioned by ``(by..., _block)``.
    The statistics are expanded to one row per group and block, a table about
    the size of the group count, and joined on ``(by..., _block)``.  Only
    that small side is shuffled, and a group holding a tenth of the rows
    causes no skew.
    """
    if not by:
        return with_scalar_row(rows, stats)
    blocks = rows.select(*by, "_block").distinct()
    per_block = blocks.join(stats, list(by))
    return rows.join(per_block, [*by, "_block"], "left")


def _limits_from(rows: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Individuals limits from rows that carry their ``moving_range``."""
    stats = rows.groupBy(*by).agg(*moments(value), F.avg("moving_range").alias("mean_moving_range"))
    mmr = F.col("mean_moving_range")
    spread = F.when(mmr > 0, mmr).otherwise(F.col("std_dev") / D2)
    return stats.select(
        *by,
        "n",
        F.col("mean").alias("cl"),
        "std_dev",
        "mean_moving_range",
        (F.col("mean") + IMR_FACTOR * spread).alias("ucl"),
        (F.col("mean") - IMR_FACTOR * spread).alias("lcl"),
    )


def xbar_limits(series: DataFrame, by: Sequence[str] = (), value: str = "value") -> DataFrame:
    """``CL = mean``, ``CL +/- 0.577 s``; ``s`` of 0 or NULL uses 0.001 for the limits."""
    stats = keyed(series, by).groupBy(*by).agg(*moments(value))
    s = F.when(F.col("std_dev") > 0, F.col("std_dev")).otherwise(F.lit(XBAR_FLOOR))
    return stats.select(
        *by,
        "n",
        F.col("mean").alias("cl"),
        "std_dev",
        (F.col("mean") + XBAR_FACTOR * s).alias("ucl"),
        (F.col("mean") - XBAR_FACTOR * s).alias("lcl"),
    )


def with_moving_range(
    series: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    value: str = "value",
    keep_position: bool = False,
    presorted: bool = False,
) -> DataFrame:
    """Add ``moving_range = |x - previous x|`` within each group; NULL for the first value.

    ``presorted`` says the series is already range-partitioned and sorted by
    ``(by..., order_by...)``, which saves a shuffle.
    """
    framed = _moving_range_blocks(series, order_by, by, value, presorted)
    return core_rows(framed, keep_position)


def _moving_range_blocks(
    series: DataFrame, order_by: Sequence[str], by: Sequence[str], value: str, presorted: bool
) -> DataFrame:
    framed = ordered_blocks(keyed(series, by), order_by, by, before=1, presorted=presorted)
    w = block_window(order_by, by)
    return framed.withColumn("moving_range", F.abs(F.col(value) - F.lag(value).over(w))).where(F.col("_core"))


def individuals_limits(
    series: DataFrame, order_by: Sequence[str], by: Sequence[str] = (), value: str = "value", presorted: bool = False
) -> DataFrame:
    """Per group: ``n, cl, std_dev, mean_moving_range, ucl, lcl`` of the individuals chart."""
    return _limits_from(with_moving_range(series, order_by, by, value, presorted=presorted), by, value)


def control_chart(
    series: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    value: str = "value",
    keep_position: bool = False,
    presorted: bool = False,
) -> DataFrame:
    """Every value with its group's individuals limits and ``out_of_control``.

    A value strictly above UCL or strictly below LCL is out of control; a value
    on a limit is not, and NULL limits flag nothing.
    """
    rows = _moving_range_blocks(series, order_by, by, value, presorted)
    limits = _limits_from(rows, by, value).select(*by, "cl", "ucl", "lcl")
    charted = attach_to_blocks(rows, limits, by)
    charted = charted.withColumn("out_of_control", beyond(F.col(value), F.col("ucl"), F.col("lcl")))
    return core_rows(charted, keep_position)


def beyond(value: Column, ucl: Column, lcl: Column) -> Column:
    """Rule 1: strictly outside the limits; NULL limits give false."""
    return F.coalesce((value > ucl) | (value < lcl), F.lit(False))


def with_rolling_range(
    series: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    value: str = "value",
    span: int = RANGE_SPAN,
    presorted: bool = False,
) -> DataFrame:
    """Add ``rolling_range``: max minus min of each full window of ``span`` values, else NULL."""
    framed = ordered_blocks(keyed(series, by), order_by, by, before=span - 1, presorted=presorted)
    frame = block_window(order_by, by).rowsBetween(-(span - 1), 0)
    full = F.count(F.col(value)).over(frame) == span
    framed = framed.withColumn(
        "rolling_range", F.when(full, F.max(value).over(frame) - F.min(value).over(frame))
    )
    return core_rows(framed)


def range_limits(
    series: DataFrame, order_by: Sequence[str], by: Sequence[str] = (), value: str = "value", presorted: bool = False
) -> DataFrame:
    """``CL = mean`` rolling range, ``UCL = 2.114 CL``, ``LCL = 0``; groups of 5 or more values."""
    rows = with_rolling_range(series, order_by, by, value, presorted=presorted)
    stats = rows.groupBy(*by).agg(*moments(value), F.avg("rolling_range").alias("cl"))
    return stats.where(F.col("n") >= RANGE_SPAN).select(
        *by,
        "n",
        "cl",
        (F.col("cl") * RANGE_D4).alias("ucl"),
        F.lit(0.0).alias("lcl"),
        "std_dev",
    )


def range_chart(
    series: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    value: str = "value",
    presorted: bool = False,
) -> DataFrame:
    """Every full five-value rolling range with its group's range limits and ``out_of_control``.

    The range chart compares ranges with range limits (not raw values with
    them).  Groups with fewer than five values have no limits and no points.
    """
    span = RANGE_SPAN
    framed = ordered_blocks(keyed(series, by), order_by, by, before=span - 1, presorted=presorted)
    frame = block_window(order_by, by).rowsBetween(-(span - 1), 0)
    full = F.count(F.col(value)).over(frame) == span
    rows = framed.withColumn(
        "rolling_range", F.when(full, F.max(value).over(frame) - F.min(value).over(frame))
    ).where(F.col("_core"))
    stats = rows.groupBy(*by).agg(F.count(value).alias("_n"), F.avg("rolling_range").alias("cl")).where(F.col("_n") >= span)
    limits = stats.select(*by, "cl", (F.col("cl") * RANGE_D4).alias("ucl"), F.lit(0.0).alias("lcl"))
    charted = attach_to_blocks(rows.where(F.col("rolling_range").isNotNull()), limits, by).where(F.col("cl").isNotNull())
    rr = F.col("rolling_range")
    return core_rows(charted.withColumn("out_of_control", (rr > F.col("ucl")) | (rr < F.col("lcl"))))


def run_rule_hits(
    series: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    value: str = "value",
    baseline: DataFrame | None = None,
    presorted: bool = False,
) -> DataFrame:
    """Per value, how many rule windows contain it, for the four run rules.

    * ``hits_beyond_limits``: 1 when the value is strictly outside its
      group's individuals limits.
    * ``hits_seven_consecutive``: windows of seven consecutive values all
      strictly above, or all strictly below, the centre line.
    * ``hits_trend``: windows of seven values with six strictly rising, or
      six strictly falling, steps.
    * ``hits_two_of_three``: full windows of three values of which at least two
      lie strictly beyond ``CL +/- 2 s``, on either side.

    The centre line and ``s`` are the group's exact mean and sample standard
    deviation, or the ``cl`` and ``std_dev`` columns of ``baseline`` when
    given.  The output also carries ``cl``, ``std_dev``, ``ucl`` and ``lcl``,
    the window-end flags ``end_<rule>`` and ``near_end`` (the value is among
    its group's last six, which a stream keeps as state).
    """
    reach = RULE_RUN - 1
    framed = ordered_blocks(keyed(series, by), order_by, by, before=reach, after=reach, presorted=presorted)
    w = block_window(order_by, by)
    v = F.col(value)
    framed = framed.withColumn("_prev", F.lag(value).over(w)).withColumn(
        "moving_range", F.abs(v - F.col("_prev"))
    )
    if baseline is None:
        stats = _limits_from(framed.where(F.col("_core")), by, value).select(
            *by, "cl", "std_dev", "ucl", "lcl"
        )
    else:
        stats = baseline.select(*by, "cl", "std_dev", "ucl", "lcl")
    framed = attach_to_blocks(framed, stats, by)
    cl, s = F.col("cl"), F.col("std_dev")
    framed = framed.withColumns(
        {
            "_above": (v > cl).cast("int"),
            "_below": (v < cl).cast("int"),
            "_up": F.coalesce(v > F.col("_prev"), F.lit(False)).cast("int"),
            "_down": F.coalesce(v < F.col("_prev"), F.lit(False)).cast("int"),
            "_far": F.coalesce((v > cl + TWO_OF_THREE_SIGMA * s) | (v < cl - TWO_OF_THREE_SIGMA * s), F.lit(False)).cast(
                "int"
            ),
        }
    )
    back7 = w.rowsBetween(-reach, 0)
    back6 = w.rowsBetween(-(reach - 1), 0)
    back3 = w.rowsBetween(-2, 0)
    framed = framed.withColumns(
        {
            "_end_side": (
                (F.sum("_above").over(back7) == RULE_RUN) | (F.sum("_below").over(back7) == RULE_RUN)
            ).cast("int"),
            "_end_trend": (
                (F.sum("_up").over(back6) == reach) | (F.sum("_down").over(back6) == reach)
            ).cast("int"),
            "_end_two": ((F.count(v).over(back3) == 3) & (F.sum("_far").over(back3) >= 2)).cast("int"),
        }
    )
    ahead7 = w.rowsBetween(0, reach)
    ahead3 = w.rowsBetween(0, 2)
    framed = framed.withColumns(
        {
            "hits_beyond_limits": beyond(v, F.col("ucl"), F.col("lcl")).cast("int"),
            "hits_seven_consecutive": F.sum("_end_side").over(ahead7).cast("int"),
            "hits_trend": F.sum("_end_trend").over(ahead7).cast("int"),
            "hits_two_of_three": F.sum("_end_two").over(ahead3).cast("int"),
            "end_seven_consecutive": F.col("_end_side") == 1,
            "end_trend": F.col("_end_trend") == 1,
            "end_two_of_three": F.col("_end_two") == 1,
            # Among the group's last six values: fewer than six later values follow.
            "near_end": F.count(F.lit(1)).over(w.rowsBetween(1, reach)) < reach,
        }
    )
    helpers = ["_prev", "_above", "_below", "_up", "_down", "_far", "_end_side", "_end_trend", "_end_two"]
    return core_rows(framed.drop(*helpers))


def rule_counts(hits: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group and rule: ``hits`` (window hits summed) and ``points`` (values with a hit)."""
    aggs = []
    for rule in RULES:
        c = F.col(f"hits_{rule}")
        aggs += [
            F.sum(c).cast("long").alias(f"{rule}__hits"),
            F.count_if(c > 0).cast("long").alias(f"{rule}__points"),
        ]
    per_group = hits.groupBy(*by).agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(rule).alias("rule"),
                    F.col(f"{rule}__hits").alias("hits"),
                    F.col(f"{rule}__points").alias("points"),
                )
                for rule in RULES
            ]
        )
    ).alias("_r")
    return per_group.select(*by, stacked).select(*by, "_r.rule", "_r.hits", "_r.points")


def beyond_fixed_limits(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """Readings strictly outside their panel's given ``ucl`` and ``lcl``, with these limits."""
    joined = join_spread(rows, limits.select("panel_id", "ucl", "lcl"), ["panel_id"], "timestamp")
    return joined.where((F.col("value") > F.col("ucl")) | (F.col("value") < F.col("lcl")))


def revised_individuals_limits(
    series: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str],
    value: str = "value",
    max_rounds: int = 10,
    presorted: bool = False,
) -> DataFrame:
    """Individuals limits revised by removing out-of-control values until none remain.

    A round computes the limits of each group's kept values (moving ranges
    between values adjacent among those kept) and removes the values strictly
    outside.  A group stops after a round that removes nothing, or after
    ``max_rounds`` rounds that removed something.

    The series is cut into ordered blocks once, which are then sorted and
    checkpointed; the checkpoint keeps their partitioning by (group, block), so
    the rounds run their windows and joins without moving the rows again.  The previous kept value of a block's first row comes from a
    small per-block table of last kept values.  Each round works only on the
    groups that removed values in the round before; the others are final.

    Output per group: ``rounds``, ``n_kept``, ``cl``, ``ucl``, ``lcl``.
    """
    if not by:
        raise ValueError("revised_individuals_limits needs group keys")
    by = list(by)
    order_by = list(order_by)
    part = [*by, "_block"]
    framed = ordered_blocks(series, order_by, by, presorted=presorted)
    data = (
        framed.select(*by, *order_by, value, "_block", "_pos", F.lit(True).alias("_kept"))
        .sortWithinPartitions(*part, *order_by)
        .checkpoint(eager=True)
    )
    in_block = Window.partitionBy(*part).orderBy(*order_by)
    earlier_blocks = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    kept = F.col("_kept")

    def limits_of(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        tails = rows.where(kept).groupBy(*part).agg(F.max_by(value, "_pos").alias("_tail"))
        carry = tails.select(*part, F.last("_tail", ignorenulls=True).over(earlier_blocks).alias("_carry"))
        prev = F.coalesce(
            F.last(F.when(kept, F.col(value)), ignorenulls=True).over(in_block.rowsBetween(Window.unboundedPreceding, -1)),
            F.col("_carry"),
        )
        with_mr = rows.join(carry, part, "left").withColumn("moving_range", F.when(kept, F.abs(F.col(value) - prev)))
        limits = _limits_from(with_mr.where(kept), by, value)
        return with_mr.drop("_carry", "moving_range"), limits, carry.select(*part)

    removals = None
    settled = []
    active = data
    for round_no in range(1, max_rounds + 1):
        rows, limits, block_keys = limits_of(active)
        # One row per active group: small, fixed so that the final union does not recompute it.
        limits = limits.checkpoint(eager=True)
        per_block = block_keys.join(limits.select(*by, "cl", "ucl", "lcl"), by)
        flagged = rows.join(per_block, part, "left").withColumn(
            "_out", kept & F.coalesce((F.col(value) > F.col("ucl")) | (F.col(value) < F.col("lcl")), F.lit(False))
        )
        flagged = flagged.drop("cl", "ucl", "lcl").checkpoint(eager=True)
        touched = flagged.where(F.col("_out")).select(*by).distinct()
        if touched.isEmpty():
            settled.append(limits)
            active = None
            break
        # Groups that removed nothing are final; only the others go on.
        settled.append(limits.join(touched, by, "left_anti"))
        tagged = touched.withColumn("_round", F.lit(round_no))
        removals = tagged if removals is None else removals.unionByName(tagged)
        blocks = flagged.select(*part).distinct().join(touched, by, "left_semi")
        active = flagged.join(blocks, part, "left_semi").withColumn("_kept", kept & ~F.col("_out")).drop("_out")
    if active is not None:
        settled.append(limits_of(active)[1])
    limits = settled[0]
    for more in settled[1:]:
        limits = limits.unionByName(more)
    if removals is None:
        rounds = limits.select(*by, F.lit(0).alias("rounds"))
    else:
        rounds = removals.groupBy(*by).agg(F.count(F.lit(1)).cast("int").alias("rounds"))
    limited = join_keys(limits, rounds, by, "left")
    return limited.select(
        *by,
        F.coalesce(F.col("rounds"), F.lit(0)).cast("int").alias("rounds"),
        F.col("n").alias("n_kept"),
        "cl",
        "ucl",
        "lcl",
    )


def constant_runs(
    series: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str],
    value: str = "value",
    min_length: int = 8,
    presorted: bool = False,
) -> DataFrame:
    """Runs of at least ``min_length`` consecutive equal, non-zero values: a stuck sensor.

    Runs are first summed up within each block, where the rows already are.
    Only long ones and those at a block's edge go on; an edge piece that does
    not start with a change continues the piece before it, so a run may span
    any number of blocks.  Output per run: ``by..., value, run_start, run_end,
    readings``.
    """
    framed = ordered_blocks(keyed(series, by), order_by, by, before=1, presorted=presorted)
    w = block_window(order_by, by)
    prev = F.lag(value).over(w)
    changes = framed.withColumn("_change", F.when(prev.isNull() | (F.col(value) != prev), 1).otherwise(0)).where("_core")
    numbered = changes.withColumn("_piece", F.sum("_change").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    at = order_by[0]
    pieces = numbered.groupBy(*by, "_block", "_piece").agg(
        F.max(value).alias("value"),
        F.min(at).alias("run_start"),
        F.max(at).alias("run_end"),
        F.count(F.lit(1)).alias("readings"),
        F.max("_change").alias("_starts"),
    )
    block = Window.partitionBy(*by, "_block")
    pieces = pieces.withColumns({"_first": F.min("_piece").over(block), "_last": F.max("_piece").over(block)})
    pieces = pieces.where((F.col("readings") >= min_length) | F.col("_piece").isin(F.col("_first"), F.col("_last")))
    in_order = Window.partitionBy(*by).orderBy("run_start").rowsBetween(Window.unboundedPreceding, 0)
    runs = pieces.withColumn("_run", F.sum("_starts").over(in_order)).groupBy(*by, "_run").agg(
        F.max("value").alias("value"),
        F.min("run_start").alias("run_start"),
        F.max("run_end").alias("run_end"),
        F.sum("readings").alias("readings"),
    )
    return runs.where((F.col("readings") >= min_length) & (F.col("value") != 0)).drop("_run")
