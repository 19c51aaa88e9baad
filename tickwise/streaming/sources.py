"""Streaming reads of stored tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickwise import schemas


def stream_path(folder: str, name: str) -> str:
    """A file-source path for table ``name``: its folder, or a one-file glob
    when the table is a single Parquet file."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, folder: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(folder, name))
