"""How many ticks wait for a feature row, over all symbols together.

A tick waits from its arrival until its symbol's next emitting tick. So each
tick changes the backlog: one that emits nothing adds one, an emitting one takes
away all of its symbol's waiting ticks. The backlog is the running total of these
changes in arrival order. Arrivals are cut into segments; each segment works alone
and takes what lies before it, per symbol and in all, from small tables with one
row per segment.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

ROWS_PER_SEGMENT = 2_000_000
_BEFORE = (Window.unboundedPreceding, -1)
_UP_TO = (Window.unboundedPreceding, Window.currentRow)


def with_segments(df: DataFrame, order: str, rows: int, out: str = "seg") -> DataFrame:
    """Add ``out``, a number that cuts ``df`` into stretches of ``order`` of about ``rows`` rows each."""
    low, high, n = df.agg(F.min(order), F.max(order), F.count(F.lit(1))).first()
    if not n:
        return df.withColumn(out, F.lit(0).cast("long"))
    width = max(1, math.ceil((high - low + 1) / math.ceil(n / rows)))
    return df.withColumn(out, F.expr(f"({order} - {low}) div {width}"))


def with_backlog(ticks: DataFrame, rows_per_segment: int = ROWS_PER_SEGMENT) -> DataFrame:
    """Add ``backlog``, the ticks of all symbols that wait once each tick has arrived.

    ``ticks`` has ``arrival_seq``, unique, ``symbol`` and ``emits``, whether the tick emits a feature row.
    """
    t = with_segments(ticks, "arrival_seq", rows_per_segment)
    waits = F.count_if(~F.col("emits"))
    own = Window.partitionBy("symbol", "seg").orderBy("arrival_seq")
    t = t.withColumn("waited", waits.over(own.rowsBetween(*_UP_TO)))
    # Ticks that waited up to the symbol's last emission within the segment; null before the first.
    t = t.withColumn("covered", F.max(F.when(F.col("emits"), F.col("waited"))).over(own.rowsBetween(*_BEFORE)))

    # What a symbol leaves waiting at the end of a segment goes on to the next one, until it emits.
    ends = t.groupBy("symbol", "seg").agg(F.max("waited").alias("all"),
                                          F.max(F.when(F.col("emits"), F.col("waited"))).alias("done"))
    by_symbol = Window.partitionBy("symbol").orderBy("seg")
    ends = ends.withColumn("total", F.sum("all").over(by_symbol.rowsBetween(*_UP_TO)))
    settled = F.max(F.col("total") - F.col("all") + F.col("done")).over(by_symbol.rowsBetween(*_BEFORE))
    ends = ends.select("symbol", "seg", (F.col("total") - F.col("all") - F.coalesce(settled, F.lit(0))).alias("carried"))

    taken = F.col("waited") - F.coalesce(F.col("covered"), -F.col("carried"))
    t = t.join(ends, ["symbol", "seg"]).withColumn("change", F.when(F.col("emits"), -taken).otherwise(F.lit(1)))
    totals = t.groupBy("seg").agg(F.sum("change").alias("change"))
    # One row per segment, so one task holds them all easily.
    before = totals.select("seg", F.coalesce(F.sum("change").over(Window.orderBy("seg").rowsBetween(*_BEFORE)),
                                             F.lit(0)).alias("before"))
    running = F.sum("change").over(Window.partitionBy("seg").orderBy("arrival_seq").rowsBetween(*_UP_TO))
    return (t.join(before, "seg").withColumn("backlog", F.col("before") + running)
            .select(*ticks.columns, "backlog"))
