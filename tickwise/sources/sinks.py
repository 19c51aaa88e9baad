"""Table sinks: date-partitioned Parquet written idempotently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise.functions.timeparse import utc_date
from tickwise.session import job_folder


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the
    partitions present in ``df`` (a rerun of a range replaces that range)."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col)
       .parquet(path))


def exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def held_keys(df: DataFrame, path: str, key: str, partition_col: str | None = None) -> DataFrame:
    """The keys in the table at ``path`` that rows of ``df`` could repeat.

    Only the partitions and the range of keys that ``df`` has are read, so the
    cost follows what is appended and not what is stored.
    """
    low, high, parts = df.agg(F.min(key), F.max(key), F.collect_set(partition_col or F.lit(0))).first()
    held = df.sparkSession.read.schema(df.schema).parquet(path).where(F.col(key).between(F.lit(low), F.lit(high)))
    return (held.where(F.col(partition_col).isin(parts)) if partition_col else held).select(key)


def append_new(df: DataFrame, path: str, key: str, partition_col: str | None = None) -> None:
    """Append the rows of ``df`` whose ``key`` the table at ``path`` does not hold yet.

    A key is always stored in the same partition.
    """
    if exists(df.sparkSession, path):
        df = df.join(held_keys(df, path, key, partition_col), key, "left_anti").select(df.columns)
    df.write.mode("append").partitionBy(*([partition_col] if partition_col else [])).parquet(path)


def write_feature_history(spark: SparkSession, features: DataFrame, out: str | None,
                          job: str = "feature_history") -> DataFrame:
    """Write feature rows partitioned by the UTC date of ``computed_at``; read back."""
    path = out or job_folder(spark, job)
    rows = features.withColumn("computed_date", utc_date(F.col("computed_at")))
    overwrite_partitions(rows, path, "computed_date")
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def list_versions(spark: SparkSession, store: str) -> list[int]:
    """Version numbers of ``store/version=N`` folders, ascending."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(store)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("version=") and name[len("version="):].isdigit():
            out.append(int(name[len("version="):]))
    return sorted(out)
