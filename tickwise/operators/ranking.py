"""Per-key arrival numbering and row-count windows without hot-key tasks.

``with_arrival_rank`` numbers each key's rows 1..n in ``order`` order. A
per-key ``row_number`` would put a hot key in one task, so rows are cut into
contiguous ``order`` segments: each (key, segment) is numbered locally and
offset by the row count of the key's earlier segments, taken from a small
per-(key, segment) count table.

``with_row_window`` then groups rows by (key, rank bucket) and copies the
last ``width - 1`` rows of each bucket into the next, so a window over the
previous ``width`` rows of a key is always complete inside one group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F


def with_arrival_rank(df: DataFrame, key: str, order: str, rows_per_segment: int = 2_000_000,
                      out: str = "rank") -> DataFrame:
    stats = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if stats is None or not stats["n"]:
        return df.withColumn(out, F.lit(None).cast("long"))
    n_seg = max(1, math.ceil(stats["n"] / rows_per_segment))
    span = float(stats["hi"] - stats["lo"] + 1)
    seg = F.floor((F.col(order) - F.lit(stats["lo"])).cast("double") * F.lit(float(n_seg))
                  / F.lit(span)).cast("long")
    d = df.withColumn("__seg", seg)
    local = F.row_number().over(Window.partitionBy(key, "__seg").orderBy(order))
    if n_seg == 1:
        return d.withColumn(out, local.cast("long")).drop("__seg")
    counts = d.groupBy(key, "__seg").agg(F.count(F.lit(1)).alias("__c"))
    offsets = counts.select(key, "__seg", (F.sum("__c").over(
        Window.partitionBy(key).orderBy("__seg").rowsBetween(Window.unboundedPreceding, Window.currentRow))
        - F.col("__c")).alias("__off"))
    return (d.join(offsets, [key, "__seg"], "left")
            .withColumn(out, (F.col("__off") + local).cast("long"))
            .drop("__seg", "__off"))


def with_row_window(df: DataFrame, key: str, rank: str, width: int, bucket_rows: int = 1_000_000) -> DataFrame:
    """Add ``__part`` and ``__copy``: rows grouped by (key, ``__part``) hold
    every row's previous ``width - 1`` rows; ``__copy`` rows are context only."""
    bucket_rows = max(bucket_rows, width)
    b = F.floor((F.col(rank) - 1) / F.lit(bucket_rows)).cast("long")
    near_end = (F.col(rank) - 1) % F.lit(bucket_rows) >= F.lit(bucket_rows - (width - 1))
    return (df.withColumn("__b", b)
            .withColumn("__shift", F.explode(F.when(near_end, F.array(F.lit(0), F.lit(1)))
                                             .otherwise(F.array(F.lit(0)))))
            .withColumn("__part", F.col("__b") + F.col("__shift"))
            .withColumn("__copy", F.col("__shift") == 1)
            .drop("__b", "__shift"))
