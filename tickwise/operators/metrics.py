"""Serving metrics over the prediction log and the API access log."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from tickwise.functions.timeparse import utc_floor

# Upper bounds (seconds) of the prediction latency histogram buckets.
LATENCY_BUCKETS_S = (0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, float("inf"))
SLA_MS = 100.0
# Requests per client and minute allowed on each rate-limited route.
ROUTE_LIMITS = {"predict": 100, "features": 300}


def unique_predictions(log: DataFrame) -> DataFrame:
    """Rows equal in every column are one prediction written twice."""
    return log.dropDuplicates()


def prediction_counts(log: DataFrame) -> DataFrame:
    return (unique_predictions(log).groupBy("symbol", "prediction")
            .agg(F.count(F.lit(1)).alias("predictions")))


def latency_histogram(log: DataFrame, bounds=LATENCY_BUCKETS_S) -> DataFrame:
    """Cumulative bucket counts (``le``), with the total seconds and count."""
    s = F.col("latency_ms") / 1000.0
    p = unique_predictions(log)
    agg = p.agg(*[F.count_if(s <= F.lit(b)).alias(f"b{i}") for i, b in enumerate(bounds)],
                F.sum(s).alias("sum_s"), F.count(F.lit(1)).alias("total"))
    rows = F.array(*[F.struct(F.lit(float(b)).alias("le"), F.col(f"b{i}").alias("cumulative"))
                     for i, b in enumerate(bounds)])
    return agg.select(F.explode(rows).alias("r"), "sum_s", "total").select(
        "r.le", "r.cumulative", F.coalesce("sum_s", F.lit(0.0)).alias("sum_s"), "total")


def value_at(values: DataFrame, column: str, rank: int, bins: int = 4096, few: int = 100_000) -> float:
    """The value at place ``rank``, from 0, of ``column`` in ascending order.

    Each pass counts rows in equal ranges and goes on with the one that holds
    the place, until ``few`` rows are left or the range is a single value; only
    then are values ordered. No task holds all values, however many there are.
    """
    while True:
        low, high, n = values.agg(F.min(column), F.max(column), F.count(column)).first()
        if low == high:
            return low
        if n <= few:
            return values.orderBy(column).offset(rank).select(column).first()[0]
        width = high / bins - low / bins
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        for row in values.groupBy(place.alias("bin")).agg(F.count(F.lit(1)).alias("n")).orderBy("bin").collect():
            if rank < row.n:
                break
            rank -= row.n
        values = values.where(place == row.bin)


def latency_sla(log: DataFrame, sla_ms: float = SLA_MS) -> DataFrame:
    """Breaches of the latency target, exact p99 (linear interpolation) and the latest latency."""
    p = unique_predictions(log).select("latency_ms", "logged_at").checkpoint()
    place = 0.99 * (p.count() - 1)
    below, above = (value_at(p, "latency_ms", round_(place)) if place >= 0 else None for round_ in (math.floor, math.ceil))
    p99 = below + (place - math.floor(place)) * (above - below) if place >= 0 else None
    return p.agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("latency_ms") >= sla_ms).alias("breaches"),
                 F.max_by("latency_ms", F.struct("logged_at", "latency_ms")).alias("last_ms")
                 ).select("n", "breaches", F.try_divide("breaches", "n").alias("breach_share"),
                          F.lit(p99).cast("double").alias("p99_ms"), "last_ms")


def latency_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p99 per model version and UTC hour (rank error 1/accuracy)."""
    p = unique_predictions(log).withColumn("hour_start", utc_floor(F.col("logged_at"), 3600))
    q = F.percentile_approx("latency_ms", [0.5, 0.99], accuracy)
    return (p.groupBy("model_ver", "hour_start").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("model_ver", "hour_start", "n", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p99_ms")))


def request_counts(calls: DataFrame) -> DataFrame:
    return calls.groupBy("method", "path", "status").agg(F.count(F.lit(1)).alias("calls"))


def route_of(path):
    return (F.when(path == "/predict", "predict")
            .when(path.startswith("/features/"), "features"))


def rate_limit_breaches(calls: DataFrame, limits=ROUTE_LIMITS) -> DataFrame:
    """Client minutes over a route's per-minute limit, with the excess."""
    limit = F.lit(None).cast("long")
    for route, n in limits.items():
        limit = F.when(F.col("route") == route, F.lit(n)).otherwise(limit)
    c = (calls.withColumn("route", route_of(F.col("path"))).where(F.col("route").isNotNull())
         .withColumn("minute_start", utc_floor(F.col("called_at"), 60)))
    g = c.groupBy("client_ip", "route", "minute_start").agg(F.count(F.lit(1)).alias("calls"))
    return (g.withColumn("limit", limit).where(F.col("calls") > F.col("limit"))
            .select("client_ip", "route", "minute_start", "calls",
                    (F.col("calls") - F.col("limit")).alias("excess")))
