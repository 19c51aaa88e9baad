"""Trade-frame decoding, tick identity, volume, quotes, tick messages and defaults."""

import json
import math

import pytest
from pyspark.sql import functions as F
from tickwise.sources.ticks import typed_ticks, with_tick_defaults

CAPTURED = "2026-03-02 10:00:00"


def frames(spark, bodies):
    rows = [(i, "c0", b) for i, b in enumerate(bodies)]
    return (spark.createDataFrame(rows, "i int, conn_id string, body string")
            .withColumn("received_at", F.to_timestamp(F.lit(CAPTURED)))
            .select("received_at", "conn_id", "body", "i"))


@pytest.mark.parametrize("text,parsed", [
    ("2026-03-02T10:00:00.123000+00:00", True), ("2026-03-02T10:00:00.123Z", True),
    ("2026-03-02T12:00:00+02:00", True), ("2026-03-02 25:61:00", False), ("1772449200123", False),
    ("Tuesday", False), ("n/a", False), ("", False), (None, False), ("2026", False),
    ("2026-03-02T10:00:00", False), ("58135-06-05T05:23:18.000Z", False)])
def test_tick_time_parsing(spark, text, parsed):
    df = spark.createDataFrame([(1, "X", 1.0, text)], "arrival_seq long, symbol string, price double, event_time string") \
        .select("arrival_seq", F.lit(None).cast("string").alias("event_id"), "symbol", "price",
                F.lit(None).cast("long").alias("volume"), F.lit(None).cast("double").alias("bid"),
                F.lit(None).cast("double").alias("ask"), "event_time", F.lit(None).cast("string").alias("source"),
                F.to_timestamp(F.lit("2026-03-02 09:00:00")).alias("arrived_at"))
    r = with_tick_defaults(df).first()
    assert r.ts_defaulted == (not parsed)
    if parsed:
        assert str(r.event_ts) == "2026-03-02 10:00:00.123000"[: len(str(r.event_ts))] or r.event_ts.hour == 10
    else:
        assert str(r.event_ts) == "2026-03-02 09:00:00"
    assert r.event_id == "" and r.volume == 0 and r.bid == 0.0 and r.ask == 0.0


def test_nan_prices_are_set_aside(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, None), (3, 5.0)], "arrival_seq long, price double") \
        .select("arrival_seq", F.lit("e").alias("event_id"), F.lit(None).cast("string").alias("symbol"), "price",
                F.lit(1).cast("long").alias("volume"), F.lit(1.0).alias("bid"), F.lit(1.0).alias("ask"),
                F.lit("x").alias("event_time"), F.lit("s").alias("source"),
                F.to_timestamp(F.lit("2026-03-02 09:00:00")).alias("arrived_at"))
    out = {r.arrival_seq: r for r in typed_ticks(df).collect()}
    assert set(out) == {2, 3} and out[2].price == 0.0 and out[2].symbol == "UNKNOWN"
