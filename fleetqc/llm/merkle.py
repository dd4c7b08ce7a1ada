"""A Merkle manifest of a dataset: every record can be proven to belong to one root digest.

Records are the leaves of one tree for each value of a grouping column, and the
trees' roots are the leaves of the tree above them. Up to eight consecutive
nodes become the SHA-256 of their digests in order. On every level each node
is joined with its siblings, whose places follow from its own, and the first
node of a group then emits the parent. Nothing is gathered in one task: trees are cut into
ranges, and a level has an eighth of the nodes of the one below.

A record's path holds, for each level, the digests ``left`` and ``right`` of it.
:func:`folded` recomputes the root from a record's digest and this path, so a
changed record shows without reading any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetqc.llm.tables import fixed
from fleetqc.operators.sequence import ordered_blocks

FAN = 8
PATH = "array<struct<left:string,right:string>>"


def record_digest(*columns: str | Column) -> Column:
    """The SHA-256 of a record: each value as its UTF-8 length, a colon and the value, or ``-`` for null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that a record with this digest and path leads to."""
    return F.aggregate(path, digest, lambda below, level: F.sha2(F.concat(level["left"], below, level["right"]), 256))


def proof_digest(path: Column) -> Column:
    """The SHA-256 of all digests of a path, level by level."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def placed(leaves: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Number the leaves of each ``tree`` from 0 as ``place``, and add the tree's ``size``.

    The order is cut into ranges; a large tree spreads over many of them.
    """
    rows = ordered_blocks(leaves, order_by, by=["tree"])
    whole = Window.partitionBy("tree")
    starts = rows.groupBy("tree", "_block").agg(F.min("_pos").alias("first"), F.count("*").alias("n"))
    starts = starts.select("tree", "_block", F.min("first").over(whole).alias("_start"), F.sum("n").over(whole).alias("size"))
    return rows.join(starts, ["tree", "_block"]).select(*leaves.columns, (F.col("_pos") - F.col("_start")).alias("place"), "size")


def with_siblings(nodes: DataFrame) -> DataFrame:
    """Join every node with the others of its group, as the text of their digests to its ``left`` and ``right``."""
    slot = F.col("place") % FAN
    shifted = F.array(*[F.col("place") - slot + (slot + shift) % FAN for shift in range(1, FAN)])
    sent = nodes.select("tree", "size", slot.alias("slot"), "digest", F.explode(shifted).alias("place")).where("place < size")
    siblings = sent.groupBy("tree", "place").agg(F.sort_array(F.collect_list(F.struct("slot", "digest"))).alias("_siblings"))

    def side(keep) -> Column:
        return F.coalesce(F.array_join(F.transform(F.filter("_siblings", lambda s: keep(s["slot"])), lambda s: s["digest"]), ""), F.lit(""))

    joined = nodes.join(siblings, ["tree", "place"], "left")
    return joined.select(*nodes.columns, side(lambda s: s < slot).alias("left"), side(lambda s: s > slot).alias("right"))


def levels(leaves: DataFrame) -> list[DataFrame]:
    """All nodes with their siblings, a table for each level from the leaves up. A tree ends where it has one node."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    found = [fixed(with_siblings(leaves))]
    while largest > 1:
        first = found[-1].where((F.col("size") > 1) & (F.col("place") % FAN == 0))
        parents = first.select(
            "tree",
            (F.col("place") / FAN).cast("long").alias("place"),
            F.ceil(F.col("size") / FAN).alias("size"),
            F.sha2(F.concat("digest", "right"), 256).alias("digest"),
        )
        found.append(fixed(with_siblings(parents)))
        largest = -(-largest // FAN)
    return found


def roots(found: list[DataFrame]) -> DataFrame:
    """The last node of each tree as ``tree`` and ``root``."""
    ends = [level.where("size = 1").select("tree", F.col("digest").alias("root")) for level in found]
    whole = ends[0]
    for end in ends[1:]:
        whole = whole.unionByName(end)
    return whole


def with_paths(found: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with ``root`` and ``path``, where ``tops`` has each tree's root and the path from there on."""
    nodes = None
    for level in reversed(found):
        columns = [F.col(c) for c in level.columns]
        ended = level.where("size = 1").join(tops, "tree").select(*columns, "root", "path")
        if nodes is not None:
            above = nodes.select("tree", F.col("place").alias("_above"), "root", F.col("path").alias("_path"))
            going = level.where("size > 1").withColumn("_above", (F.col("place") / FAN).cast("long")).join(above, ["tree", "_above"])
            own = F.array(F.struct("left", "right")).cast(PATH)
            ended = ended.unionByName(going.select(*columns, "root", F.concat(own, "_path").alias("path")))
        nodes = ended
    return nodes


def manifest(docs: DataFrame, columns: Sequence[str], by: str = "lang", id_col: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """``id_col``, ``leaf``, ``subroot``, ``root`` and ``path`` of every record, and the columns named in ``keep``.

    ``leaf`` is the digest of ``columns`` in the order given. Within each value
    of ``by`` the leaves ascend by id; null comes first in both orders.
    Repeated rows are leaves of their own. An empty table has no rows and no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(by).cast("string")), F.lit(""))
    kept = F.struct(F.col(id_col), *keep).alias("row")
    leaves = docs.select(tree.alias("tree"), F.col(id_col).alias("id"), record_digest(*columns).alias("digest"), kept)
    below = levels(placed(leaves, ["id", "digest"]).drop("id"))
    subroots = roots(below).select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("root").alias("digest"))
    above = levels(placed(subroots, ["of"]))
    root = roots(above).first()
    tops = with_paths(above, roots(above).select("tree", "root", F.array().cast(PATH).alias("path")))
    tops = tops.select(F.col("of").alias("tree"), F.col("digest").alias("root"), "path")
    return with_paths(below, tops).select(
        F.col("row")[id_col].alias(id_col),
        F.col("digest").alias("leaf"),
        F.col("root").alias("subroot"),
        F.lit(root and root.root).cast("string").alias("root"),
        "path",
        *[F.col("row")[c].alias(c) for c in keep],
    )
