"""Reading the corpus tables, mapping over texts in Arrow batches, and cutting lineage."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetqc.session import shared_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def texts_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``doc_id`` and ``text``, whatever else ``docs`` has."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def map_rows(
    df: DataFrame, rows: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch | list]], schema: T.StructType
) -> DataFrame:
    """Map Arrow batches; ``rows`` yields lists of columns in the order of ``schema``."""
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in rows(batch):
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, arrow)],
                    schema=arrow,
                )

    return df.mapInArrow(run, schema)


def fixed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the folder that all executors share.

    What follows reads those files, so a lost executor costs no recomputation
    and results that depend on the order of rows stay the same.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
