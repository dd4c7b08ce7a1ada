"""Whitening of embeddings: uncorrelated components of unit variance.

The principal directions come from the singular values of the centred vectors,
never from a product of the data with itself, which would lose half of the
digits. Every partition reduces its rows block by block to one small triangle
(QR), and triangles are merged in a tree of groups of fixed size. The last
triangle has as many rows as a vector has entries, whatever the size of the
table, and :mod:`fleetqc.llm.bidiagonal` finds its directions at the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetqc.llm.bidiagonal import right_singular
from fleetqc.llm.tables import fixed

#: Triangles merged by one task.
FAN = 32
TRIANGLE = "part long, triangle binary"


class Whitening(NamedTuple):
    """What :func:`fit` learned from ``n`` vectors.

    ``sums`` holds the sum of each entry (exact for whole numbers), ``variances``
    those along the principal directions, the greatest first, ``directions`` the
    first of these as columns, and ``total`` the variance of all entries.
    """

    n: int
    sums: list
    variances: np.ndarray
    directions: np.ndarray
    total: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """The rows less the mean; whole numbers are subtracted before anything is rounded."""
        if rows.dtype.kind != "i":
            return rows - np.array(self.sums) / self.n
        near = [s // self.n for s in self.sums]
        rest = np.array([s - m * self.n for s, m in zip(self.sums, near)]) / self.n
        return (rows - np.array(near, np.int64)) - rest

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        """The rows' components, scaled to unit variance."""
        return self.centred(rows) @ self.directions / np.sqrt(self.variances[: self.directions.shape[1]])


def complete(vector: str) -> Column:
    """Whether a vector exists and all of its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))), F.lit(False))


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of vectors of equal length as the rows of a matrix."""
    values = vectors.flatten()
    return values.to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def reduced(blocks: Iterable[np.ndarray], width: int) -> bytes:
    """The triangle whose square equals that of all rows together."""
    triangle = np.zeros((0, width))
    for block in blocks:
        triangle = np.linalg.qr(np.vstack((triangle, block)), "r")
    return np.vstack((triangle, np.zeros((width - len(triangle), width)))).tobytes()


def triangle(vectors: DataFrame, vector_col: str, model: Whitening, whitened: bool = False) -> np.ndarray:
    """The triangle of all centred (or whitened) vectors of a table."""
    width = model.directions.shape[1] if whitened else len(model.sums)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = model.whitened if whitened else model.centred
        found = reduced((change(matrix(b.column(0), len(model.sums))) for b in batches), width)
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "triangle": [found]})

    def merge(group: pa.Table) -> pa.Table:
        blocks = (np.frombuffer(x.as_buffer()).reshape(width, width) for x in group["triangle"])
        return pa.table({"part": group["part"].slice(0, 1), "triangle": pa.array([reduced(blocks, width)], pa.binary())})

    rows = vectors.where(complete(vector_col)).select(vector_col)
    parts = fixed(rows.mapInArrow(reduce_partition, TRIANGLE))
    while (count := parts.count()) > FAN:
        parts = fixed(parts.groupBy(F.col("part") % -(-count // FAN)).applyInArrow(merge, TRIANGLE))
    last = (np.frombuffer(bytes(r.triangle)).reshape(width, width) for r in parts.orderBy("part").collect())
    return np.frombuffer(reduced(last, width)).reshape(width, width)


def fit(vectors: DataFrame, components: int, vector_col: str = "embedding") -> Whitening:
    """Learn the first ``components`` whitening directions from all complete vectors.

    Vectors that are null or hold null or non-finite entries take no part.
    Directions without variance are left out, so there can be fewer; a table
    without complete vectors has none. Vectors of unequal length raise a
    ``ValueError``. Repeated rows count as often as they occur.
    """
    rows = vectors.where(complete(vector_col)).select(F.col(vector_col).alias("vector"))
    entries = rows.select(F.posexplode("vector").alias("place", "value")).groupBy("place")
    sums = entries.agg(F.sum("value").alias("total"), F.count("*").alias("n")).orderBy("place").collect()
    if len({r.n for r in sums}) > 1:
        raise ValueError(f"{vector_col} holds vectors of unequal length")
    model = Whitening(sums[0].n if sums else 0, [r.total for r in sums], np.zeros(0), np.zeros((len(sums), 0)), 0.0)
    if not model.n:
        return model
    squares, directions = right_singular(triangle(vectors, vector_col, model), components)
    variances = squares / model.n
    return model._replace(variances=variances, directions=directions, total=float(variances.sum()))


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "embedding") -> DataFrame:
    """All columns of the complete vectors' rows, and ``whitened``, an array with a value for each direction.

    A column of that name is replaced.
    """
    rows = vectors.where(complete(vector_col)).drop(*({"whitened"} - {vector_col}))
    place = rows.columns.index(vector_col)
    names = [c for c in rows.columns if c != "whitened"]
    schema = T.StructType([*rows.select(*names).schema, T.StructField("whitened", T.ArrayType(T.DoubleType(), False))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.whitened(matrix(batch.column(place), len(model.sums))) if batch.num_rows else np.zeros((0, 0))
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * found.shape[1]
            values = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))
            kept = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*kept, values], names=[*names, "whitened"])

    return rows.mapInArrow(run, schema)


def identity_error(vectors: DataFrame, model: Whitening, vector_col: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity, by its worst entry."""
    if not model.directions.shape[1]:
        return 0.0
    root = triangle(vectors, vector_col, model, whitened=True)
    return float(np.abs(root.T @ root / model.n - np.eye(len(root))).max())


def scaled_distance(vector: Column, model: Whitening) -> Column:
    """The squared distance of a vector of whole numbers from the mean, times the square of ``n``.

    This is a whole number and exact; null where it exceeds 64 bits.
    """
    sums = F.array(*[F.lit(s).cast("long") for s in model.sums])
    apart = F.zip_with(vector, sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.n).cast("long")), s))
    return F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
