"""Seeded stratified train/test split that is exact per label and order-free.

Each row gets a 64-bit hash of the seed and its values, so the assignment
depends on neither row order nor partitioning. Per label, the test split
takes the ``round(share * n)`` rows with the smallest hashes. Finding that
cut needs no global sort: rows are counted per (label, hash bucket) in a
table of at most ``2 ** bucket_bits`` rows per label; buckets wholly below
the cut go to test, buckets above go to train, and only the one bucket
that straddles the cut is ranked row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def stratified_split(df: DataFrame, label: str = "label", seed: int = 42, test_share: float = 0.2,
                     hash_cols: list[str] | None = None, bucket_bits: int = 16) -> DataFrame:
    """Add ``split`` = 'train' or 'test'."""
    cols = hash_cols or [c for c in df.columns]
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    d = df.withColumn("__h", h).withColumn(
        "__bk", F.shiftrightunsigned(F.col("__h"), 64 - bucket_bits))
    counts = d.groupBy(label, "__bk").agg(F.count(F.lit(1)).alias("__c"))
    per_label = Window.partitionBy(label)
    upto = per_label.orderBy("__bk").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.select(
        label, "__bk", "__c",
        F.floor(F.sum("__c").over(per_label) * F.lit(test_share) + F.lit(0.5)).alias("__target"),
        (F.sum("__c").over(upto) - F.col("__c")).alias("__before"))
    # At most 2 ** bucket_bits rows per label value: bounded, so broadcast.
    d = d.join(F.broadcast(counts), [label, "__bk"])
    whole_test = F.col("__before") + F.col("__c") <= F.col("__target")
    whole_train = F.col("__before") >= F.col("__target")
    settled = d.where(whole_test | whole_train).withColumn(
        "split", F.when(whole_test, "test").otherwise("train"))
    straddle = d.where(~(whole_test | whole_train))
    order = [F.col("__h")] + [F.col(c) for c in cols]
    rank = F.row_number().over(Window.partitionBy(label, "__bk").orderBy(*order))
    straddle = straddle.withColumn(
        "split", F.when(F.col("__before") + rank <= F.col("__target"), "test").otherwise("train"))
    return (settled.unionByName(straddle)
            .drop("__h", "__bk", "__c", "__target", "__before"))
