"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetqc.session import block_count

def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping one copy of the keys.

    Group keys such as ``site_id`` may be NULL, and a NULL group is still a
    group; a plain ``join(on=keys)`` would drop it.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("join_keys needs at least one key")
    renamed = right.select(
        *[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns]
    )
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    if how in ("left", "left_outer", "inner", "leftouter"):
        return joined.drop(*[f"_r_{k}" for k in keys])
    if how in ("full", "full_outer", "outer", "fullouter"):
        fixed = {k: F.coalesce(left[k], renamed[f"_r_{k}"]) for k in keys}
        cols = [fixed[c].alias(c) if c in fixed else left[c] for c in left.columns]
        cols += [renamed[c] for c in renamed.columns if not c.startswith("_r_") or c[3:] not in keys]
        return joined.select(*cols)
    raise ValueError(f"unsupported join type {how!r}")


def join_spread(rows: DataFrame, groups: DataFrame, keys: Sequence[str], spread_by: str, how: str = "inner") -> DataFrame:
    """:func:`join_keys` of many rows with one row per group, for groups of very unequal size.

    A group with more than an equal share of the rows is dealt into slices of at
    most that share, by the hash of ``spread_by``, and every slice gets a copy of
    the group's row. Fewer groups than there are shuffle partitions can be that
    large, so the list of them is broadcast.
    """
    parts = block_count(rows.sparkSession)
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    shares = with_scalar_row(sizes, sizes.agg(F.sum("_size").alias("_total")))
    large = shares.select(*keys, F.ceil(F.col("_size") * parts / F.col("_total")).cast("int").alias("_slices"))
    large = F.broadcast(large.where("_slices > 1"))
    slices = F.coalesce("_slices", F.lit(1))
    dealt = join_keys(rows, large, keys, "left").withColumn("_slice", F.pmod(F.xxhash64(spread_by), slices).cast("int"))
    copies = join_keys(groups, large, keys, "left").withColumn("_slice", F.explode(F.sequence(F.lit(0), slices - 1)))
    return join_keys(dealt.drop("_slices"), copies.drop("_slices"), [*keys, "_slice"], how).drop("_slice")


def with_scalar_row(df: DataFrame, row: DataFrame) -> DataFrame:
    """Append the columns of a one-row frame (a global aggregate) to every row of ``df``.

    ``row`` must be a global aggregation, which has exactly one row, so the
    broadcast is bounded by construction; it plays the role of a scalar
    subquery whose value every row needs.
    """
    return df.crossJoin(F.broadcast(row))
