"""Price candles: what happened to each symbol's price in every minute of trading."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickwise.functions.timeparse import parse_iso_offset, utc_floor


def first_deliveries(tick_feed: DataFrame) -> DataFrame:
    """Ticks with a price above 0, once each: of those that share an ``event_id`` the first to arrive, and all without one.

    Defaults as for the feature windows: an absent symbol is ``UNKNOWN``, an absent volume 0, and a time that is not
    ISO-8601 falls back to the arrival.
    """
    ticks = tick_feed.where((F.col("price") > 0) & ~F.isnan("price")).select(
        "event_id", "arrival_seq", F.coalesce("symbol", F.lit("UNKNOWN")).alias("symbol"), "price",
        F.coalesce("volume", F.lit(0)).cast("long").alias("volume"),
        F.coalesce(parse_iso_offset(F.col("event_time")), F.col("arrived_at")).alias("tick_time"))
    rest = [c for c in ticks.columns if c != "event_id"]
    once = (ticks.where(F.col("event_id").isNotNull()).groupBy("event_id")
            .agg(F.min(F.struct(*rest)).alias("tick")).select("tick.*"))  # arrival_seq comes first, so the least one wins
    return once.unionByName(ticks.where(F.col("event_id").isNull()).select(rest))


def candles(ticks: DataFrame, seconds: int = 60) -> DataFrame:
    """Open, high, low, close, volume, volume-weighted price and number of ticks per symbol and ``seconds`` of tick time.

    Ticks are summed up before they are shuffled, so a busy minute is no large task. A late tick belongs to the minute of
    its own time; without volume the weighted price is 0.
    """
    order = F.struct("tick_time", "arrival_seq")
    return (ticks.groupBy("symbol", utc_floor(F.col("tick_time"), seconds).alias("minute_start"))
            .agg(F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
                 F.max_by("price", order).alias("close"), F.sum("volume").alias("volume"),
                 F.sum(F.col("price") * F.col("volume")).alias("value"), F.count(F.lit(1)).alias("n_trades"))
            .select("symbol", "minute_start", "open", "high", "low", "close", "volume",
                    F.when(F.col("volume") == 0, 0.0).otherwise(F.try_divide("value", "volume")).alias("vwap"), "n_trades"))
