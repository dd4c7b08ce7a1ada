"""Reading the fleet tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetqc.sources.schemas import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one fleet table with its fixed schema.

    Columns keep the stored order.  Only the columns a job selects are read
    and its filters reach the Parquet scan.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class FleetTables:
    """Lazy access to the fleet tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def sites(self) -> DataFrame:
        return self.read("sites")

    @property
    def environmental_data(self) -> DataFrame:
        return self.read("environmental_data")

    @property
    def panel_registry(self) -> DataFrame:
        return self.read("panel_registry")

    @property
    def panel_performance(self) -> DataFrame:
        return self.read("panel_performance")

    @property
    def failure_events(self) -> DataFrame:
        return self.read("failure_events")

    @property
    def failure_reports_raw(self) -> DataFrame:
        return self.read("failure_reports_raw")


def distinct_weather(environment: DataFrame) -> DataFrame:
    """Weather with exact repeats removed: one row per site and hour.

    Rows equal in (site_id, timestamp) are copies, so keeping one row per key
    is the same as removing exact repeats and costs a narrower shuffle.
    """
    return environment.dropDuplicates(["site_id", "timestamp"])


def registry_panels(registry: DataFrame) -> DataFrame:
    """The asset registry with exact repeats removed: one row per panel_id."""
    return registry.where(F.col("panel_id").isNotNull()).dropDuplicates(["panel_id"])
