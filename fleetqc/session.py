"""Session helpers: the shared work folder and sensible defaults."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: A block of a stored table has about this many rows, however large the table is.
ROWS_PER_BLOCK = 500_000


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared folder for checkpoints and written tables.

    The folder is read from ``spark.checkpoint.dir`` (or the SparkContext's
    checkpoint directory).  A local-mode session without one gets a
    temporary folder of its own.  Jobs write intermediate tables and streaming
    checkpoints below it, so it must be reachable by every executor (HDFS,
    S3, ABFS, ...).  The SparkContext is pointed at it as well, so that
    ``DataFrame.checkpoint`` writes there.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if conf_dir:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        # A single-machine session: its own temporary folder is shared by all its threads.
        local_dir = tempfile.mkdtemp(prefix="fleetqc-")
        sc.setCheckpointDir(local_dir)
        return local_dir
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at a folder shared by all executors"
    )


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/fleetqc/{job}/{uuid.uuid4().hex}"


def block_count(spark: SparkSession) -> int:
    """Number of blocks an ordered series is cut into: the shuffle partition count."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200


def table_blocks(table: DataFrame) -> int:
    """Number of blocks a stored table is cut into, so that a block doesn't grow with the table.

    Counting a Parquet table reads no column, only the row counts of its files.
    """
    return max(block_count(table.sparkSession), -(-table.count() // ROWS_PER_BLOCK))
