"""Stretches in which a symbol's online features had expired."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tickwise.functions.timeparse import seconds_between
from tickwise.operators.asof import US, rows_around
from tickwise.operators.labels import with_next_value
from tickwise.operators.store import ONLINE_TTL_S


def _expiry(computed_at: Column, ttl_s: int) -> Column:
    return F.timestamp_micros(F.unix_micros(computed_at) + ttl_s * US)


def outages(history: DataFrame, ttl_s: int = ONLINE_TTL_S) -> DataFrame:
    """``symbol, started_at, ended_at, duration_s`` of every outage; the last two are null while it is open.

    A feature row is live until just before ``ttl_s`` seconds have passed. The
    time before a symbol's first row is no outage, nor is a gap of exactly
    ``ttl_s``. Copies of a row change nothing.
    """
    rows = history.select("symbol", "computed_at").distinct()
    gaps = with_next_value(rows, "symbol", "computed_at", "computed_at", "ended_at")
    started = _expiry(F.col("computed_at"), ttl_s)
    return (gaps.select("symbol", started.alias("started_at"), "ended_at")
            .where(F.col("ended_at").isNull() | (F.col("ended_at") > F.col("started_at")))
            .withColumn("duration_s", seconds_between(F.col("started_at"), F.col("ended_at"))))


def with_requests(found: DataFrame, requests: DataFrame, history: DataFrame, symbol: Column,
                  ttl_s: int = ONLINE_TTL_S) -> DataFrame:
    """Add ``requests``, how many asked for ``symbol`` during each outage.

    A request falls into an outage if the latest feature row before it had
    expired. Requests are matched hour by hour, so a long outage with many of
    them is counted by many tasks.
    """
    asked = requests.select(symbol.alias("asked"), "requested_at").where(F.col("asked").isNotNull())
    rows = history.select("symbol", "computed_at").distinct()
    near = rows_around(asked, rows, probe_key="asked", probe_time="requested_at", ref_key="symbol", ref_time="computed_at")
    expired = _expiry(F.col("before.computed_at"), ttl_s)
    counts = (near.where(F.col("requested_at") >= expired).groupBy(F.col("asked").alias("symbol"), expired.alias("started_at"))
              .agg(F.count(F.lit(1)).alias("requests")))
    return (found.join(counts, ["symbol", "started_at"], "left")
            .withColumn("requests", F.coalesce("requests", F.lit(0)).cast("long")))
