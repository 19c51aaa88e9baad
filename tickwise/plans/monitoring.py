"""Health of the live service, from what it has stored: expired features, backlog and predictions that came true."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise.functions.symbols import unicode_upper
from tickwise.functions.timeparse import utc_date, utc_floor
from tickwise.operators import backlog, outages
from tickwise.operators.asof import rows_around
from tickwise.operators.metrics import unique_predictions
from tickwise.operators.throttle import emitting_ticks
from tickwise.sources.tables import Tables
from tickwise.sources.ticks import typed_ticks

#: Ticks that may wait for a feature row before the feature job counts as behind.
LAG_TARGET = 1000


def feature_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch in which a symbol's online features had expired, with the requests made meanwhile.

    Such requests are scored on zeros, so the longest stretches with the most
    requests show where predictions were worthless.
    """
    t = Tables(spark, folder)
    found = outages.outages(t.feature_log)
    return outages.with_requests(found, t.score_requests, t.feature_log, unicode_upper(F.col("symbol")))


def consumer_lag(spark: SparkSession, folder: str, target: int = LAG_TARGET,
                 rows_per_segment: int = backlog.ROWS_PER_SEGMENT) -> DataFrame:
    """Per minute of arrival: ticks, the greatest and the last backlog, and whether it stayed below ``target``."""
    ticks = typed_ticks(Tables(spark, folder).tick_feed)
    emitted = emitting_ticks(ticks.select("arrival_seq", "symbol", F.col("event_ts").alias("ts")))
    marked = (ticks.select("arrival_seq", "symbol", "arrived_at")
              .join(emitted.select("arrival_seq", F.lit(True).alias("emits")), "arrival_seq", "left")
              .withColumn("emits", F.coalesce("emits", F.lit(False))))
    waiting = backlog.with_backlog(marked, rows_per_segment)
    return (waiting.groupBy(utc_floor(F.col("arrived_at"), 60).alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("arrived"), F.max("backlog").alias("max_backlog"),
                 F.max_by("backlog", "arrival_seq").alias("end_backlog"))
            .withColumn("within_target", F.col("max_backlog") < target))


def live_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per model version and day: logged predictions, those whose outcome is known, and how many came true.

    The outcome is the direction from the last mean price before a prediction
    to the first one after it; equal prices are DOWN, as in training.
    """
    t = Tables(spark, folder)
    prices = t.feature_log.select("symbol", "computed_at", "avg_price_5m")
    p = rows_around(unique_predictions(t.prediction_log), prices, probe_key="symbol", probe_time="logged_at",
                    ref_key="symbol", ref_time="computed_at")
    known = F.col("before").isNotNull() & F.col("after").isNotNull()
    up = F.col("after.avg_price_5m") > F.col("before.avg_price_5m")
    counts = (p.withColumns({"known": known, "up": known & up})
              .groupBy("model_ver", utc_date(F.col("logged_at")).alias("log_date"))
              .agg(F.count(F.lit(1)).alias("n"), F.count_if("known").alias("resolved"),
                   F.count_if(F.col("known") & (F.col("up") == (F.col("prediction") == "UP"))).alias("hits"),
                   F.count_if("up").alias("ups"), F.avg(F.when(F.col("known"), F.col("probability"))).alias("mean")))
    share = lambda column: F.when(F.col("resolved") > 0, F.col(column) / F.col("resolved"))
    return counts.select("model_ver", "log_date", "n", "resolved", "hits", share("hits").alias("accuracy"),
                         share("ups").alias("up_share"), F.col("mean").alias("mean_probability"))


# The same results in DuckDB, written straight from the definitions; the tests compare the two.
FEATURE_OUTAGES_SQL = """
WITH r AS (SELECT DISTINCT symbol, computed_at FROM feature_log),
o AS (
  SELECT symbol, computed_at + INTERVAL 120 SECOND AS started_at,
         lead(computed_at) OVER (PARTITION BY symbol ORDER BY computed_at) AS ended_at
  FROM r)
SELECT symbol, started_at, ended_at, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_s,
       (SELECT count(*) FROM score_requests q
        WHERE upper(q.symbol) = o.symbol AND q.requested_at >= started_at
          AND (ended_at IS NULL OR q.requested_at < ended_at)) AS requests
FROM o WHERE ended_at IS NULL OR ended_at > started_at
"""

LIVE_ACCURACY_SQL = """
WITH p AS (SELECT DISTINCT * FROM prediction_log),
x AS (
  SELECT p.*,
    (SELECT arg_max(avg_price_5m, computed_at) FROM feature_log f
     WHERE f.symbol = p.symbol AND f.computed_at <= p.logged_at) AS b,
    (SELECT arg_min(avg_price_5m, computed_at) FROM feature_log f
     WHERE f.symbol = p.symbol AND f.computed_at > p.logged_at) AS a
  FROM p)
SELECT model_ver, CAST(logged_at AT TIME ZONE 'UTC' AS DATE) AS log_date, count(*) AS n,
       count(*) FILTER (b IS NOT NULL AND a IS NOT NULL) AS resolved,
       count(*) FILTER (b IS NOT NULL AND a IS NOT NULL AND (a > b) = (prediction = 'UP')) AS hits,
       hits / nullif(resolved, 0) AS accuracy, count(*) FILTER (a > b) / nullif(resolved, 0) AS up_share,
       avg(probability) FILTER (b IS NOT NULL AND a IS NOT NULL) AS mean_probability
FROM x GROUP BY ALL
"""
