"""Nearest neighbours by multi-probe locality-sensitive hashing for Euclidean distance.

A table hashes a vector by several random projections, each cut into slots of
one width (p-stable hashing). A query visits its own bucket and then buckets
whose slots differ by one step in some projections, in the order of their
estimated success: the nearer the query lies to a slot's border, the likelier
its neighbours lie beyond it (Lv et al., 2007). The candidates of all tables
are merged and ranked by their exact distance.

A bucket's vectors and the queries that visit it meet as blocks of bounded
size, so large buckets are spread over tasks, and pairs exist only inside a
block's distance matrix.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetqc.llm.tables import fixed

#: Most vectors, and most queries, that a block is meant to hold.
BLOCK = 512
#: Large buckets are broadcast up to this number and shuffled beyond it.
BROADCAST_ROWS = 200_000


class Tables(NamedTuple):
    """Projections (table, place, dimension), offsets, multipliers that make one key, and the slot width."""

    projections: np.ndarray
    offsets: np.ndarray
    factors: np.ndarray
    width: float


def draw_tables(dimension: int, width: float, tables: int, places: int, seed: int = 7) -> Tables:
    """Random projections with normal (2-stable) entries."""
    rng = np.random.default_rng(seed)
    projections = rng.standard_normal((tables, places, dimension))
    return Tables(projections, rng.random((tables, places)), rng.integers(1 << 62, size=(tables, places)) | 1, width)


def slots(model: Tables, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket keys (vector, table) and where in its slot each projection lies, from 0 to 1."""
    position = np.einsum("tpd,nd->ntp", model.projections, vectors) / model.width + model.offsets
    slot = np.floor(position)
    return (slot.astype(np.int64) * model.factors).sum(axis=2), position - slot


def probing_order(places: int, probes: int) -> list[tuple[int, ...]]:
    """The ``probes`` likeliest sets of borders to cross, as ranks of the borders by distance.

    Borders are ranked by their expected distances, and sets are taken from a
    heap by the sum of the squared distances. A set never crosses both borders
    of one projection.
    """
    n = 2 * places
    ranks = np.arange(1, n + 1, dtype=float)
    near = ranks * (ranks + 1) / (4 * (places + 1) * (places + 2))
    far = n + 1 - ranks
    cost = np.where(ranks <= places, near, 1 - far / (places + 1) + far * (far + 1) / (4 * (places + 1) * (places + 2)))
    heap, found = [(cost[0], (0,))], [()]
    while heap and len(found) < probes:
        total, chosen = heapq.heappop(heap)
        if len({min(r, n - 1 - r) for r in chosen}) == len(chosen):
            found.append(chosen)
        last = chosen[-1]
        if last + 1 < n:
            heapq.heappush(heap, (total - cost[last] + cost[last + 1], (*chosen[:-1], last + 1)))
            heapq.heappush(heap, (total + cost[last + 1], (*chosen, last + 1)))
    return found


def probe_keys(model: Tables, vectors: np.ndarray, order: list[tuple[int, ...]]) -> np.ndarray:
    """The keys that each vector visits, (vector, table, probe)."""
    keys, place = slots(model, vectors)
    borders = np.concatenate((place, 1 - place), axis=2)
    steps = np.concatenate((-model.factors, model.factors), axis=1)[None].repeat(len(vectors), axis=0)
    ranked = np.take_along_axis(steps, np.argsort(borders, axis=2, kind="stable"), axis=2)
    return np.stack([keys + ranked[:, :, list(chosen)].sum(axis=2) for chosen in order], axis=2)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Distinct ``vec_id`` and ``vector`` (doubles) without null, zero or non-finite vectors."""
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).dropDuplicates(["vec_id"])


def _matrix(column: pa.Array) -> np.ndarray:
    if len(column.value_lengths().unique()) > 1:
        raise ValueError("vectors of unequal length")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def sample_width(sample: np.ndarray, k: int, factor: float) -> float:
    """Slot width: ``factor`` times the median distance to the k-th neighbour among the sample's distinct vectors."""
    sample = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
    squares = (sample**2).sum(axis=1)
    near = [np.partition(np.maximum(squares + squares[i] - 2 * sample @ sample[i], 0), min(k, len(sample) - 1))[min(k, len(sample) - 1)] for i in range(0, len(sample), 10)]
    return factor * float(np.sqrt(np.median(near))) or 1.0


def _spread(df: DataFrame, sizes: DataFrame, copies: bool) -> DataFrame:
    """Add ``part``: rows of a large bucket get one of its parts, or with ``copies`` all of them."""
    joined = df.join(sizes, ["table", "key"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    if copies:
        return joined.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    return joined.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")).drop("parts")


def _large(df: DataFrame) -> DataFrame:
    sizes = df.groupBy("table", "key").count().where(F.col("count") > BLOCK)
    sizes = fixed(sizes.select("table", "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("parts")))
    return F.broadcast(sizes) if sizes.count() <= BROADCAST_ROWS else sizes


def _closest(k: int):
    """For each query of the joined blocks, its ``k`` nearest vectors in an Arrow batch."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            for asked, members in zip(batch.column("queries"), batch.column("members")):
                q_id, v_id = (x.values.field("vec_id").to_numpy() for x in (asked, members))
                q, v = (_matrix(x.values.field("vector")) for x in (asked, members))
                rough = (q**2).sum(axis=1)[:, None] + (v**2).sum(axis=1) - 2 * q @ v.T
                slack = 1e-9 * (1 + np.abs(rough).max())
                last = min(k, len(v_id) - 1)
                limit = np.partition(rough, last, axis=1)[:, last] + slack
                at, to = np.nonzero(rough <= limit[:, None])
                other = q_id[at] != v_id[to]
                at, to = at[other], to[other]
                exact = np.sqrt(((q[at] - v[to]) ** 2).sum(axis=1))
                found.append(_first(q_id[at], v_id[to], exact, k))
            if found:
                query, vector, score = _first(*(np.concatenate(c) for c in zip(*found)), k)
                yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(vector), pa.array(score)], ["query_id", "vec_id", "score"])

    return rows


def _first(query: np.ndarray, vector: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` smallest scores of each query, each vector once, ties to the smaller id."""
    order = np.lexsort((vector, score, query))
    query, vector, score = query[order], vector[order], score[order]
    new = np.ones(len(query), bool)
    new[1:] = (query[1:] != query[:-1]) | (vector[1:] != vector[:-1])
    query, vector, score = query[new], vector[new], score[new]
    start = np.searchsorted(query, query)
    keep = np.arange(len(query)) - start < k
    return query[keep], vector[keep], score[keep]


def _blocks(df: DataFrame, name: str) -> DataFrame:
    """All rows in blocks of about ``BLOCK``, as arrays in column ``name``."""
    part = F.pmod(F.xxhash64("vec_id"), F.lit(df.count() // BLOCK + 1))
    return df.groupBy(part.alias("part")).agg(F.collect_list(F.struct("vec_id", "vector")).alias(name)).select(name)


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    tables: int = 6,
    places: int = 8,
    probes: int = 80,
    factor: float = 2.2,
    sample: int = 2000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (Euclidean distance) of the ``k`` nearest found.

    Every vector is indexed. The slot width comes from at most ``sample``
    vectors, the first by the hash of their id. Ids are integers that identify
    a vector: a query never finds its own id, and repeated rows count once.
    Vectors that are null or zero or hold null or non-finite components take no
    part; all others must have the same length. Queries whose buckets hold fewer
    than ``k`` others are compared with every vector, so a query has fewer than
    ``k`` rows only if there are fewer other vectors.
    """
    rows, asked = usable(vectors, id_col, vector_col), usable(queries, id_col, vector_col)
    some = rows.orderBy(F.xxhash64("vec_id")).limit(sample).select("vector").toArrow()["vector"].combine_chunks()
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not len(some):
        return empty
    points = _matrix(some)
    model = draw_tables(points.shape[1], sample_width(points, k, factor), tables, places)
    order = probing_order(places, probes)

    def keyed(df: DataFrame, probing: bool) -> DataFrame:
        def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    x = _matrix(batch.column("vector"))
                    found = probe_keys(model, x, order) if probing else slots(model, x)[0][:, :, None]
                    lists = pa.array(list(found.reshape(len(x), -1)), pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "vector", "keys"])

        found = df.select(F.col("vec_id").cast("long"), "vector").mapInArrow(keys, "vec_id long, vector array<double>, keys array<long>")
        each = found.select("vec_id", "vector", F.posexplode("keys").alias("i", "key"))
        return each.select("vec_id", "vector", F.floor(F.col("i") / (len(order) if probing else 1)).cast("int").alias("table"), "key")

    index, visits = keyed(rows, False), keyed(asked, True)
    block = F.collect_list(F.struct("vec_id", "vector"))
    large, crowded = _large(index.select("table", "key")), _large(visits.select("table", "key"))
    members = _spread(index, large, False).groupBy("table", "key", "part").agg(block.alias("members"))
    groups = _spread(visits, crowded, False).groupBy("table", "key", "part").agg(block.alias("queries")).drop("part")
    met = _spread(groups, large, True).join(members, ["table", "key", "part"]).select("queries", "members")
    best = met.mapInArrow(_closest(k), "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))

    def ranked(df: DataFrame) -> DataFrame:
        return df.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    found = fixed(ranked(best))
    served = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    every, short = (df.select(F.col("vec_id").cast("long"), "vector") for df in (rows, asked))
    short = fixed(short.join(served, "vec_id", "left_anti"))
    if short.isEmpty():
        return found
    pairs = _blocks(short, "queries").crossJoin(_blocks(every, "members"))
    exact = pairs.mapInArrow(_closest(k), "query_id long, vec_id long, score double").distinct()
    return found.join(served.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").select(*found.columns).union(ranked(exact))
