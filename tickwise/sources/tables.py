"""Read the stored tables of a folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``name`` from ``folder`` with its declared schema (no inference).

    Only the columns a query uses are read, and filters on them reach the
    Parquet scan.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy accessor: ``Tables(spark, folder).tick_feed`` is a DataFrame."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
