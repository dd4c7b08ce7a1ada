"""A micro-batch sink that emits results once event time is settled, and again if it changes.

A row received more than the lateness bound after its ``timestamp`` is ignored.
While telemetry arrives in ``received_at`` order, no accepted row can come for
days before ``max(received_at) - lateness``: these days are settled.  Files may
also arrive out of order (one file for each site, say), so a settled day can
still change.  Each micro-batch:

1. writes its accepted rows to a log under its batch id, partitioned by day;
2. notes which units of the result (days, or panels) have new rows on settled days;
3. calls ``emit`` with the rows of newly settled days and all settled rows of
   those units, and writes the result under its batch id;
4. records ``(max received_at, settled until)`` as its progress.

A unit's newest computation replaces what earlier ones said about it.  Every
write overwrites the folder of its batch id, so a batch replayed after a restart
replaces its own output, and no result is lost or repeated.
:meth:`FinalizingSink.finish` adds the results of the days that are not settled
when bounded input ends; they hold until more input comes.  All state lives in
tables below ``root``; the streaming checkpoint only tracks which files were read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetqc.functions.columns import ntz
from fleetqc.sources.schemas import PANEL_PERFORMANCE

BEGINNING = dt.datetime(1900, 1, 1)
END_OF_TIME = dt.datetime(9999, 12, 30)
LAST = 1 << 62
Emit = Callable[[SparkSession, DataFrame, int, DataFrame | None], DataFrame]


def saved(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None while nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class FinalizingSink:
    """``foreachBatch`` sink driving incremental, exactly-once results.

    ``accept`` filters and projects a micro-batch; it must keep ``timestamp``
    and ``received_at``.  ``emit(spark, rows, batch_id, changed)`` returns the
    results for ``rows``, with column ``unit``; ``changed`` lists the units that
    are computed anew from all their settled rows (None for the closing results).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        accept: Callable[[DataFrame], DataFrame],
        emit: Emit,
        lateness: dt.timedelta,
        unit: str,
        source_schema: StructType = PANEL_PERFORMANCE,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.accept = accept
        self.emit = emit
        self.lateness = lateness
        self.unit = unit
        empty = spark.createDataFrame([], source_schema)
        self.log_schema = self._logged(empty).schema

    def _logged(self, batch: DataFrame) -> DataFrame:
        return self.accept(batch).withColumn("day", F.to_date("timestamp"))

    def _progress(self, before: int = LAST) -> tuple[int, dt.datetime | None, dt.datetime]:
        """The last batch before ``before`` with its latest arrival and settled horizon."""
        progress = saved(self.spark, f"{self.root}/progress")
        row = progress and progress.where(F.col("batch_id") < before).orderBy(F.col("batch_id").desc()).first()
        return (row["batch_id"], row["max_received"], row["final_until"]) if row else (-1, None, BEGINNING)

    def log(self) -> DataFrame:
        return self.spark.read.schema(self.log_schema).parquet(f"{self.root}/log")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is read several times; keep it for the duration of this call only.
        batch = batch.persist()
        try:
            self._process(batch, batch_id)
        finally:
            batch.unpersist()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        accepted = self._logged(batch)
        clustered = accepted.hint("rebalance", "day")
        clustered.write.mode("overwrite").partitionBy("day").parquet(f"{self.root}/log/batch_id={batch_id}")
        _, seen_before, start = self._progress(batch_id)
        # One scalar per micro-batch: the latest arrival time in it.
        latest = batch.agg(F.max("received_at")).first()[0]
        candidates = [t for t in (seen_before, latest) if t is not None]
        if not candidates:
            return
        seen = max(candidates)
        until = max(start, dt.datetime.combine((seen - self.lateness).date(), dt.time()))
        changed_path = f"{self.root}/changed/batch_id={batch_id}"
        accepted.where(F.col("timestamp") < ntz(start)).select(self.unit).distinct().write.mode("overwrite").parquet(changed_path)
        changed = self.spark.read.parquet(changed_path)
        if until > start or not changed.isEmpty():
            rows = self._days(start, until).unionByName(self._settled_rows(changed, start))
            self.emit(self.spark, rows, batch_id, changed).write.mode("overwrite").parquet(f"{self.root}/results/batch_id={batch_id}")
        self.spark.createDataFrame(
            [(seen, until)], "max_received timestamp_ntz, final_until timestamp_ntz"
        ).write.mode("overwrite").parquet(f"{self.root}/progress/batch_id={batch_id}")

    def _days(self, start: dt.datetime, end: dt.datetime) -> DataFrame:
        return self.log().where((F.col("day") >= F.lit(start.date())) & (F.col("day") < F.lit(end.date())))

    def _settled_rows(self, changed: DataFrame, start: dt.datetime) -> DataFrame:
        """All rows before ``start`` of the changed units."""
        first = BEGINNING.date()
        if self.unit == "day":
            first = changed.agg(F.min("day")).first()[0] or start.date()
        return self._days(dt.datetime.combine(first, dt.time()), start).join(changed, self.unit, "left_semi")

    def finish(self) -> None:
        """End of bounded input: add the results of all days that are not settled yet."""
        last, _, start = self._progress()
        path = f"{self.root}/closing/after={last}"
        if saved(self.spark, path) is None:
            self.emit(self.spark, self._days(start, END_OF_TIME), LAST, None).write.mode("overwrite").parquet(path)

    def results(self) -> DataFrame:
        """The newest results of every unit, with the closing ones if no input came after them."""
        results, closing = saved(self.spark, f"{self.root}/results"), saved(self.spark, f"{self.root}/closing")
        if closing is not None:
            closing = closing.where(F.col("after") == self._progress()[0]).drop("after")
        if results is None:
            return closing
        changed = self.spark.read.parquet(f"{self.root}/changed").groupBy(self.unit).agg(F.max("batch_id").alias("_since"))
        results = results.join(changed, self.unit, "left").where(F.col("_since").isNull() | (F.col("batch_id") >= F.col("_since")))
        results = results.drop("batch_id", "_since")
        return results if closing is None else results.unionByName(closing)
