"""Typed ticks from the tick topic, with the feature job's defaults.

A tick message may lack any field. The feature job reads it leniently:
a missing symbol is ``UNKNOWN``, a missing id is empty, missing numbers
are 0, and a time that is not ISO-8601 with an offset falls back to the
consumer clock (``arrived_at``). A NaN price cannot enter a window, so
such ticks are set aside as rejects instead of stopping the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickwise.functions.timeparse import parse_iso_offset


def with_tick_defaults(tick_feed: DataFrame) -> DataFrame:
    """Apply the defaults to every row (NaN prices kept, see ``split_nan``)."""
    parsed = parse_iso_offset(F.col("event_time"))
    return tick_feed.select(
        "arrival_seq",
        F.coalesce("event_id", F.lit("")).alias("event_id"),
        F.coalesce("symbol", F.lit("UNKNOWN")).alias("symbol"),
        F.coalesce("price", F.lit(0.0)).alias("price"),
        F.coalesce("volume", F.lit(0).cast("long")).alias("volume"),
        F.coalesce("bid", F.lit(0.0)).alias("bid"),
        F.coalesce("ask", F.lit(0.0)).alias("ask"),
        F.coalesce(parsed, F.col("arrived_at")).alias("event_ts"),
        parsed.isNull().alias("ts_defaulted"),
        "source",
        "arrived_at",
    )


def typed_ticks(tick_feed: DataFrame) -> DataFrame:
    """Ticks that may enter the feature windows: defaults applied, NaN dropped."""
    return with_tick_defaults(tick_feed).where(~F.isnan("price"))


def nan_price_rejects(tick_feed: DataFrame) -> DataFrame:
    """Raw tick rows whose price is NaN, with the reason they were set aside."""
    return (tick_feed.where(F.col("price").isNotNull() & F.isnan("price"))
            .withColumn("reason", F.lit("nan_price")))


def window_input(tick_feed: DataFrame) -> DataFrame:
    """The columns the trailing windows need: ``arrival_seq, symbol, price, volume, ts``."""
    return typed_ticks(tick_feed).select(
        "arrival_seq", "symbol", "price", "volume", F.col("event_ts").alias("ts"))
