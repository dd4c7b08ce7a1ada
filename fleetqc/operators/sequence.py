"""Ordered series at any scale: blocks with halos, global positions, running totals.

Control charts and run rules look at a series in order: a value and the one
before it, or seven values in a row.  A plain ``Window.partitionBy(group)``
puts a whole group into one task.  That fails when one panel holds a tenth of
the fleet's rows, and a fleet-wide series has one group only.

:func:`ordered_blocks` cuts the total order ``(by..., order_by...)`` into
contiguous blocks with a range shuffle.  Hot groups spread over many blocks and
small ones share a block.  It numbers the rows within each block, and a
checkpoint to the shared folder fixes those numbers.  Every branch then sees
the same blocks, and a lost executor recomputes nothing upstream.  The rows
within ``before`` positions ahead of a block and ``after`` positions behind it
are copied into the block as halo rows (``_core = false``).  Window functions
partitioned by ``(*by, "_block")`` then see every neighbour they need.  Keep
only the core rows afterwards.

The rows then meet by ``(*by, "_block")`` in as many partitions as there are
blocks.  A longer series so needs more tasks, not larger ones.

The block table has one row per block, so it is broadcast with a proven size
bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetqc.functions.frames import join_keys
from fleetqc.session import block_count, shared_dir

_LOCAL_BITS = 33
_INTERNAL = ("_block", "_core", "_pos")


def _ranked(
    df: DataFrame, keys: list[str], blocks: int | None, presorted: bool = False
) -> tuple[DataFrame, DataFrame, int]:
    """Range-partition and sort by ``keys``; number rows within blocks; checkpoint.

    With ``presorted`` the frame is already range-partitioned by ``keys`` (as
    :func:`fleetqc.operators.current.current_readings` leaves it with
    ``range_blocks``), so only the sort within partitions remains.  Returns the
    rows with ``_block``, ``_pos`` (1-based global position), the block
    table ``(_block, _n, _start, _ord)`` and the number of partitions.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n_blocks = blocks or block_count(spark)
    ranged = df if presorted else df.repartitionByRange(n_blocks, *keys)
    ranged = (
        ranged.sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    parts = ranged.rdd.getNumPartitions()
    ranged = ranged.withColumns(
        {
            "_block": F.shiftright("_mid", _LOCAL_BITS).cast("int"),
            "_local": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
        }
    ).drop("_mid")
    # One row per non-empty block; a window without partitioning is fine here
    # because the table never has more rows than there are blocks.
    in_order = Window.orderBy("_block")
    table = ranged.groupBy("_block").agg(F.count(F.lit(1)).alias("_n"))
    table = table.select(
        "_block",
        "_n",
        (F.sum("_n").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias(
            "_start"
        ),
        F.row_number().over(in_order).alias("_ord"),
    )
    rows = ranged.join(F.broadcast(table), "_block").withColumn(
        "_pos", F.col("_start") + F.col("_local") + 1
    )
    return rows, table, parts


def ordered_blocks(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    before: int = 0,
    after: int = 0,
    blocks: int | None = None,
    presorted: bool = False,
) -> DataFrame:
    """Cut the order ``(by..., order_by...)`` into blocks and add halo rows.

    ``(by..., order_by...)`` must be a total order: no two rows may share all
    of those values.  The result has every input column plus ``_block``,
    ``_core`` and ``_pos``.  Compute windows over
    ``Window.partitionBy(*by, "_block").orderBy(*order_by)``, then keep the
    rows where ``_core`` is true.  ``_pos`` numbers the rows 1 to N in the
    total order, across groups.
    """
    keys = [*by, *order_by]
    rows, table, parts = _ranked(df, keys, blocks, presorted)
    payload = [*df.columns, "_block", "_pos"]
    core = rows.select(*payload, F.lit(True).alias("_core"))
    if before <= 0 and after <= 0:
        return core.repartition(max(parts, 1), *by, "_block") if by else core
    # Rows near a block edge, sent to every other block whose core lies within
    # reach.  Blocks are never empty, so a target is at most `before` blocks
    # ahead or `after` blocks back.
    edge = rows.where(
        (F.col("_local") < after) | (F.col("_local") >= F.col("_n") - before)
    ).withColumn("_target_ord", F.explode(F.sequence(F.col("_ord") - after, F.col("_ord") + before)))
    edge = edge.where(F.col("_target_ord") != F.col("_ord"))
    targets = table.select(
        F.col("_ord").alias("_target_ord"),
        F.col("_block").alias("_target_block"),
        F.col("_start").alias("_target_start"),
        F.col("_n").alias("_target_n"),
    )
    edge = edge.join(F.broadcast(targets), "_target_ord")
    first = F.col("_target_start") + 1
    last = F.col("_target_start") + F.col("_target_n")
    pos = F.col("_pos")
    needed = ((pos < first) & (pos >= first - before)) | ((pos > last) & (pos <= last + after))
    halo = edge.where(needed).select(
        *df.columns,
        F.col("_target_block").alias("_block"),
        "_pos",
        F.lit(False).alias("_core"),
    )
    return core.unionByName(halo).repartition(max(parts, 1), *by, "_block")


def block_window(order_by: Sequence[str], by: Sequence[str] = ()):
    """The window spec to use over the output of :func:`ordered_blocks`."""
    return Window.partitionBy(*by, "_block").orderBy(*order_by)


def core_rows(df: DataFrame, keep_position: bool = False) -> DataFrame:
    """Keep the block's own rows and drop the helper columns."""
    drop = [c for c in _INTERNAL if c != "_pos" or not keep_position]
    return df.where(F.col("_core")).drop(*drop)


def running_total(
    df: DataFrame,
    value: str | Column,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    name: str = "running_total",
    blocks: int | None = None,
) -> DataFrame:
    """Running sum of ``value`` in the total order ``(by..., order_by...)``, per group.

    NULL values add 0.  The sum within a block is a window over the block; the
    total of the group's earlier blocks comes from a small per-block table.
    Adds ``name`` and ``position`` (1-based, global across groups).
    """
    v = F.coalesce(value if isinstance(value, Column) else F.col(value), F.lit(0.0)).cast("double")
    keys = [*by, *order_by]
    rows, _, parts = _ranked(df.withColumn("_v", v), keys, blocks)
    rows = rows.select(*df.columns, "_v", "_block", "_pos").repartition(max(parts, 1), *by, "_block")
    in_block = Window.partitionBy(*by, "_block").orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    rows = rows.withColumn("_within", F.sum("_v").over(in_block))
    # Totals of each group in each block, then the sum over the group's earlier
    # blocks.  This table has at most (groups + blocks) rows.
    per_block = rows.groupBy(*by, "_block").agg(F.sum("_v").alias("_block_total"))
    earlier = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.select(
        *by, "_block", F.coalesce(F.sum("_block_total").over(earlier), F.lit(0.0)).alias("_before")
    )
    out = join_keys(rows, per_block, [*by, "_block"])
    return out.select(
        *df.columns,
        (F.col("_before") + F.col("_within")).alias(name),
        F.col("_pos").alias("position"),
    )
