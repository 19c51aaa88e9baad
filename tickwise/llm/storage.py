"""Reading corpus tables and cutting long plans with written intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickwise.session import job_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    The result no longer depends on the steps before it: it survives lost
    executors, and reading it twice does not compute it twice.
    """
    spark = df.sparkSession
    path = job_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def held(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """``df`` as a written table that is deleted when the block ends.

    For tables that nothing lazy reads afterwards, so that a long job does not
    keep the disk space of all its steps.
    """
    spark = df.sparkSession
    path = job_folder(spark, job)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        made = spark._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names`` for columns to add, changed where ``df`` has such columns."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"{name}_"
        out.append(name)
    return out
