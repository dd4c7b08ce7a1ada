"""CSV and JSON files in and out, and loading the analysis tables by name.

CSV keeps a header and no index column.  Fields are quoted when needed, with
a doubled quote as the escape, so free-text notes with commas, quotes, line
breaks and non-ASCII letters survive a round trip; the reader must then use
``multiLine``.  JSON is written as JSON Lines (one record per line, so the
files stay splittable) with ISO 8601 dates and microsecond timestamps.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from fleetqc.sources.schemas import SCHEMAS
from fleetqc.sources.tables import table_path

DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}
_CSV_WRITE = {**_CSV_OPTIONS, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "quoteAll": "false"}
# A quoted empty field ("") is an empty string and an unquoted one is NULL.  The
# reader marks quoted empty fields with a control character so that they are
# not taken for NULL, and the marker is turned back into "" afterwards.
_EMPTY_MARK = "\u0000"
_CSV_READ = {**_CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "emptyValue": _EMPTY_MARK}
_JSON_OPTIONS = {
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def _folder(name: str, directory: str, suffix: str) -> str:
    stem = name[: -len(suffix)] if name.lower().endswith(suffix) else name
    return f"{directory.rstrip('/')}/{stem}{suffix}"


def write_csv(df: DataFrame, name: str, directory: str) -> str:
    """Write a folder ``<directory>/<name>.csv`` of CSV parts with a header; returns the folder."""
    path = _folder(name, directory, ".csv")
    df.write.mode("overwrite").options(**_CSV_WRITE).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read CSV with a header; with no schema the column types are inferred."""
    reader = spark.read.options(**_CSV_READ)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    df = reader.csv(path)
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)) for c in text})


def write_json(df: DataFrame, name: str, directory: str) -> str:
    """Write a folder ``<directory>/<name>.json`` of JSON Lines parts; returns the folder."""
    path = _folder(name, directory, ".json")
    df.write.mode("overwrite").options(**_JSON_OPTIONS).json(path)
    return path


def read_json(spark: SparkSession, path: str, schema: StructType | None = None, multi_line: bool = False) -> DataFrame:
    """Read JSON Lines, or with ``multi_line`` a JSON array of records."""
    reader = spark.read.options(**_JSON_OPTIONS).option("multiLine", str(multi_line).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def check_columns(spark: SparkSession, df: DataFrame, required: Sequence[str]) -> DataFrame:
    """``(column, present)`` for each required column, from the schema alone (no scan)."""
    have = set(df.columns)
    return spark.createDataFrame([(c, c in have) for c in required], "column string, present boolean")


def load_tables(
    spark: SparkSession, tables_dir: str, required: Mapping[str, Sequence[str]]
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load tables with their fixed schemas, register them as views, and report problems.

    Every table is tried; a missing table or missing column does not stop the
    others.  Returns the loaded tables and one report row per table:
    ``table_name, row_count, column_count, missing_columns``.
    """
    loaded: dict[str, DataFrame] = {}
    reports = []
    for name, needed in required.items():
        path = table_path(tables_dir, name)
        try:
            stored = spark.read.parquet(path).columns
        except AnalysisException:
            stored = None
        if stored is None:
            reports.append(spark.createDataFrame([(name, 0, 0, sorted(needed))], _REPORT_DDL))
            continue
        fixed = SCHEMAS[name]
        present = [f.name for f in fixed.fields if f.name in stored]
        absent = sorted(c for c in needed if c not in stored)
        table = spark.read.schema(fixed).parquet(path)
        table.createOrReplaceTempView(name)
        loaded[name] = table
        reports.append(
            table.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.lit(len(present)).alias("column_count"),
                F.array(*[F.lit(c) for c in absent]).cast("array<string>").alias("missing_columns"),
            )
        )
    report = reports[0]
    for extra in reports[1:]:
        report = report.unionByName(extra)
    return loaded, report


_REPORT_DDL = "table_name string, row_count bigint, column_count int, missing_columns array<string>"
