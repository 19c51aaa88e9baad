"""Training labels from the feature history.

``next_avg_price`` is the next emitted row's ``avg_price_5m`` of the same
symbol in ``computed_at`` order. A plain ``lead`` over a per-symbol window
would put a hot symbol in one task, so rows are grouped by (symbol, time
bucket): ``lead`` inside the bucket, and the bucket's last row takes the
first value of the symbol's next non-empty bucket from a small per-bucket
table. Rows tied on (symbol, computed_at) are identical copies, so their
order never changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tickwise import schemas

US = 1_000_000


def with_next_value(df: DataFrame, key: str, time_col: str, value: str, out: str,
                    bucket_s: int = 3600) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same ``key`` by ``time_col``."""
    b = F.floor(F.unix_micros(time_col) / F.lit(bucket_s * US)).cast("long")
    d = df.withColumn("__b", b)
    firsts = (d.groupBy(key, "__b")
              .agg(F.min_by(F.col(value), F.col(time_col)).alias("__first")))
    nxt = firsts.select(key, "__b", F.lead("__first").over(
        Window.partitionBy(key).orderBy("__b")).alias("__next_first"))
    w = Window.partitionBy(key, "__b").orderBy(time_col)
    return (d.join(nxt, [key, "__b"], "left")
            .withColumn(out, F.when(F.lead(F.lit(1)).over(w).isNotNull(), F.lead(value).over(w))
                        .otherwise(F.col("__next_first")))
            .drop("__b", "__next_first"))


def next_avg_price(history: DataFrame) -> DataFrame:
    return with_next_value(history, "symbol", "computed_at", "avg_price_5m", "next_avg_price")


def direction_labels(history: DataFrame) -> DataFrame:
    """Rows with a next row: the model features, ``next_avg_price`` and ``label``
    (1 when the next mean price is strictly higher, so a tie is 0)."""
    n = next_avg_price(history.select("symbol", "computed_at", *schemas.MODEL_FEATURES))
    return (n.where(F.col("avg_price_5m").isNotNull() & F.col("next_avg_price").isNotNull())
            .select("symbol", "computed_at", *schemas.MODEL_FEATURES, "next_avg_price",
                    (F.col("next_avg_price") > F.col("avg_price_5m")).cast("int").alias("label")))


def number_in_time_order(df: DataFrame, time_col: str = "computed_at", tie: str = "symbol",
                         rows_per_piece: int = 2_000_000) -> DataFrame:
    """Add ``pos`` 1..n by (time, tie) without a single-task global window.

    Hours are cut into equal pieces of time, the busier the more, so that each
    holds about ``rows_per_piece`` rows. Rows are numbered within a piece, which
    is offset by the row count of the pieces before it (a prefix sum over a
    small table).
    """
    t = F.unix_micros(time_col)
    d = df.withColumn("__hour", F.floor(t / (3600 * US)))
    pieces = d.groupBy("__hour").agg(F.ceil(F.count(F.lit(1)) / rows_per_piece).alias("__pieces"))
    piece = F.floor((t - F.col("__hour") * 3600 * US) * F.col("__pieces") / (3600 * US))
    d = d.join(pieces, "__hour").withColumn("__piece", piece).drop("__pieces")
    counts = d.groupBy("__hour", "__piece").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select("__hour", "__piece", (F.sum("__n").over(Window.orderBy("__hour", "__piece").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)) - F.col("__n")).alias("__off"))
    w = Window.partitionBy("__hour", "__piece").orderBy(time_col, tie)
    return (d.join(offsets, ["__hour", "__piece"])
            .withColumn("pos", F.col("__off") + F.row_number().over(w))
            .drop("__hour", "__piece", "__off"))
