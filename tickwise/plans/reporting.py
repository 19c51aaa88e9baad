"""Reports over the feature history, ticks, predictions and the API log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise.functions.timeparse import seconds_between
from tickwise.operators import candles, metrics, reporting, store
from tickwise.plans.store import DEFAULT_AS_OF
from tickwise.sources.tables import Tables


def feature_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Feature values scaled into [0, 1] for display."""
    return reporting.scaled_features(Tables(spark, folder).feature_log)


def signal_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Momentum band and 0..99 strength score of each feature row."""
    h = Tables(spark, folder).feature_log
    band, score = reporting.momentum_band(F.col("momentum_1m"))
    return h.select("symbol", "computed_at", "momentum_1m", band.alias("band"), score.alias("score"))


def confidence_bands(spark: SparkSession, folder: str) -> DataFrame:
    """STRONG or MODERATE for each logged prediction by its confidence."""
    p = Tables(spark, folder).prediction_log
    return p.select("symbol", "logged_at", "prediction", "confidence",
                    reporting.strength(F.col("confidence")).alias("strength"))


def trade_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Trades per second implied by each row's five-minute trade count."""
    h = Tables(spark, folder).feature_log
    return h.select("symbol", "computed_at", "trade_count_5m",
                    reporting.trades_per_second(F.col("trade_count_5m")).alias("trades_per_s"))


def feature_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Fourteen equal-width bins per model feature with counts and the modal bin."""
    return reporting.feature_histogram(Tables(spark, folder).feature_log)


def _positive_ticks(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder).tick_feed
    return reporting.positive_price_ticks(t).select(
        "arrival_seq", F.coalesce("symbol", F.lit("UNKNOWN")).alias("symbol"), "price")


def price_ema(spark: SparkSession, folder: str) -> DataFrame:
    """Span-6 exponential mean of each symbol's last 120 positive prices."""
    return reporting.price_ema(_positive_ticks(spark, folder))


def price_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Open, high, low, close, volume and volume-weighted price per symbol and minute, redelivered ticks counted once."""
    return candles.candles(candles.first_deliveries(Tables(spark, folder).tick_feed))


def recent_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, the last 120 positive-price ticks numbered from the newest."""
    return reporting.recent_history(_positive_ticks(spark, folder))


def symbol_dashboard(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One overview row per listed symbol at ``as_of``."""
    t = Tables(spark, folder)
    f = store.latest_per_symbol(t.feature_log, as_of)
    p = (t.prediction_log.where(F.col("logged_at") <= F.lit(as_of)).groupBy("symbol")
         .agg(F.max_by(F.struct("prediction", "confidence"), F.struct("logged_at", "confidence")).alias("p")))
    band, score = reporting.momentum_band(F.col("momentum_1m"))
    age = seconds_between(F.col("computed_at"), F.lit(as_of))
    return (t.instruments.select("symbol").join(f, "symbol", "left").join(p, "symbol", "left")
            .select("symbol", "computed_at", "current_price", "momentum_1m", age.alias("age_s"),
                    F.coalesce(age < store.FRESH_S, F.lit(False)).alias("fresh"),
                    F.when(F.col("computed_at").isNotNull(), band).alias("band"),
                    F.when(F.col("computed_at").isNotNull(), score).alias("score"),
                    reporting.trades_per_second(F.col("trade_count_5m")).alias("trades_per_s"),
                    F.col("p.prediction").alias("prediction"), F.col("p.confidence").alias("confidence"),
                    F.when(F.col("p.confidence").isNotNull(), reporting.strength(F.col("p.confidence")))
                    .alias("strength")))


def prediction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct logged predictions per symbol and direction."""
    return metrics.prediction_counts(Tables(spark, folder).prediction_log)


def latency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative latency histogram in seconds with sum and count."""
    return metrics.latency_histogram(Tables(spark, folder).prediction_log)


def latency_sla(spark: SparkSession, folder: str) -> DataFrame:
    """Breaches of the 100 ms target, exact p99 and the latest latency."""
    return metrics.latency_sla(Tables(spark, folder).prediction_log)


def latency_p99_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and p99 latency per model version and hour."""
    return metrics.latency_quantiles(Tables(spark, folder).prediction_log)


def request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """API calls per method, path and status."""
    return metrics.request_counts(Tables(spark, folder).api_calls)


def rate_limit_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Client minutes over the per-client request limits."""
    return metrics.rate_limit_breaches(Tables(spark, folder).api_calls)


PRICE_EMA_SQL = """
WITH t AS (
  SELECT arrival_seq, coalesce(symbol, 'UNKNOWN') AS symbol, price,
         row_number() OVER (PARTITION BY coalesce(symbol, 'UNKNOWN') ORDER BY arrival_seq) AS k
  FROM tick_feed WHERE price > 0 AND NOT isnan(price)
)
SELECT a.arrival_seq, a.symbol, a.price,
       sum(pow(5.0 / 7.0, a.k - b.k) * b.price) / sum(pow(5.0 / 7.0, a.k - b.k)) AS ema
FROM t a JOIN t b ON a.symbol = b.symbol AND b.k <= a.k AND b.k > a.k - 120
GROUP BY a.arrival_seq, a.symbol, a.price
"""

RECENT_HISTORY_SQL = """
SELECT symbol, pos::INTEGER AS pos, arrival_seq, price FROM (
  SELECT coalesce(symbol, 'UNKNOWN') AS symbol, arrival_seq, price,
         row_number() OVER (PARTITION BY coalesce(symbol, 'UNKNOWN') ORDER BY arrival_seq DESC) AS pos
  FROM tick_feed WHERE price > 0 AND NOT isnan(price))
WHERE pos <= 120
"""

LATENCY_SLA_SQL = """
WITH p AS (SELECT DISTINCT * FROM prediction_log)
SELECT count(*) AS n, count(*) FILTER (WHERE latency_ms >= 100) AS breaches,
       (count(*) FILTER (WHERE latency_ms >= 100))::DOUBLE / count(*) AS breach_share,
       quantile_cont(latency_ms, 0.99) AS p99_ms,
       arg_max(latency_ms, (logged_at, latency_ms)) AS last_ms
FROM p
"""

RATE_LIMIT_SQL = """
WITH c AS (
  SELECT client_ip,
         CASE WHEN path = '/predict' THEN 'predict' WHEN starts_with(path, '/features/') THEN 'features' END AS route,
         time_bucket(INTERVAL 1 MINUTE, called_at) AS minute_start
  FROM api_calls)
SELECT client_ip, route, minute_start, count(*) AS calls,
       count(*) - CASE route WHEN 'predict' THEN 100 ELSE 300 END AS excess
FROM c WHERE route IS NOT NULL
GROUP BY client_ip, route, minute_start
HAVING count(*) > CASE route WHEN 'predict' THEN 100 ELSE 300 END
"""


def service_metrics(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One metrics snapshot in exposition form: ``metric, labels, value``.

    - ``predictions_total{symbol,prediction}``: distinct logged predictions
    - ``prediction_latency_seconds_bucket{le}``, ``_sum``, ``_count``
    - ``http_requests_total{method,path,status}``: API calls
    - ``feature_age_seconds{symbol}``: age at ``as_of`` of each symbol's latest feature row
    - ``drift_share``: share of drifted model features in the drift check at ``as_of``
    """
    from tickwise.plans.drift import summary_at
    t = Tables(spark, folder)
    m = F.create_map
    preds = metrics.prediction_counts(t.prediction_log).select(
        F.lit("predictions_total").alias("metric"),
        m(F.lit("symbol"), F.col("symbol"), F.lit("prediction"), F.col("prediction")).alias("labels"),
        F.col("predictions").cast("double").alias("value"))
    hist = metrics.latency_histogram(t.prediction_log)
    buckets = hist.select(F.lit("prediction_latency_seconds_bucket").alias("metric"),
                          m(F.lit("le"), F.when(F.col("le") == float("inf"), F.lit("+Inf"))
                            .otherwise(F.col("le").cast("string"))).alias("labels"),
                          F.col("cumulative").cast("double").alias("value"))
    totals = hist.limit(1).select(F.explode(F.array(
        F.struct(F.lit("prediction_latency_seconds_sum").alias("metric"), F.col("sum_s").alias("value")),
        F.struct(F.lit("prediction_latency_seconds_count").alias("metric"),
                 F.col("total").cast("double").alias("value")))).alias("r")).select(
        "r.metric", F.create_map().cast("map<string,string>").alias("labels"), "r.value")
    calls = metrics.request_counts(t.api_calls).select(
        F.lit("http_requests_total").alias("metric"),
        m(F.lit("method"), F.col("method"), F.lit("path"), F.col("path"), F.lit("status"),
          F.col("status").cast("string")).alias("labels"),
        F.col("calls").cast("double").alias("value"))
    ages = store.freshness(t.instruments, t.feature_log, as_of).where(F.col("age_s").isNotNull()).select(
        F.lit("feature_age_seconds").alias("metric"), m(F.lit("symbol"), F.col("symbol")).alias("labels"),
        F.col("age_s").alias("value"))
    drift_share = summary_at(spark, folder, as_of).select(
        F.lit("drift_share").alias("metric"), F.create_map().cast("map<string,string>").alias("labels"),
        F.col("drift_score").alias("value"))
    return preds.unionByName(buckets).unionByName(totals).unionByName(calls).unionByName(ages) \
        .unionByName(drift_share)

FEATURE_SCALE_SQL = """
SELECT symbol, computed_at,
       least(abs(momentum_1m) * 500, 1.0) AS momentum_s,
       least(abs(avg_price_5m / CASE WHEN current_price > 1 THEN current_price ELSE 100 END), 1.0) AS avg_price_s,
       least(abs(vwap_10m / CASE WHEN current_price > 1 THEN current_price ELSE 100 END), 1.0) AS vwap_s,
       least(volatility_10m * 100, 1.0) AS volatility_s,
       least(trade_count_5m / 5000.0, 1.0) AS count_s
FROM feature_log
"""

SIGNAL_BANDS_SQL = """
SELECT symbol, computed_at, momentum_1m,
       CASE WHEN abs(momentum_1m) > 0.003 THEN 'AGGRESSIVE' WHEN abs(momentum_1m) > 0.001 THEN 'MODERATE'
            ELSE 'NEUTRAL' END AS band,
       least(trunc(abs(momentum_1m) * 20000)::BIGINT, 99)::INTEGER AS score
FROM feature_log
"""

CONFIDENCE_BANDS_SQL = """
SELECT symbol, logged_at, prediction, confidence,
       CASE WHEN confidence > 0.65 THEN 'STRONG' ELSE 'MODERATE' END AS strength
FROM prediction_log
"""

TRADE_THROUGHPUT_SQL = """
SELECT symbol, computed_at, trade_count_5m, round(trade_count_5m / 300.0, 1) AS trades_per_s FROM feature_log
"""

PREDICTION_COUNTS_SQL = """
SELECT symbol, prediction, count(*) AS predictions FROM (SELECT DISTINCT * FROM prediction_log)
GROUP BY symbol, prediction
"""

LATENCY_HISTOGRAM_SQL = """
WITH p AS (SELECT DISTINCT * FROM prediction_log),
b AS (SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 'inf'::DOUBLE]) AS le)
SELECT b.le, count(p.latency_ms) FILTER (WHERE p.latency_ms / 1000 <= b.le) AS cumulative,
       (SELECT sum(latency_ms / 1000) FROM p) AS sum_s, (SELECT count(*) FROM p) AS total
FROM b, p GROUP BY b.le
"""

REQUEST_COUNTS_SQL = "SELECT method, path, status, count(*) AS calls FROM api_calls GROUP BY method, path, status"

SYMBOL_DASHBOARD_SQL = """
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY computed_at DESC) AS rn
                          FROM feature_log WHERE computed_at <= TIMESTAMPTZ '2026-03-05 00:00:00+00') WHERE rn = 1),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY logged_at DESC, confidence DESC) AS rn
                     FROM prediction_log WHERE logged_at <= TIMESTAMPTZ '2026-03-05 00:00:00+00') WHERE rn = 1)
SELECT i.symbol, f.computed_at, f.current_price, f.momentum_1m,
       (epoch_us(TIMESTAMPTZ '2026-03-05 00:00:00+00') - epoch_us(f.computed_at)) / 1e6 AS age_s,
       coalesce((epoch_us(TIMESTAMPTZ '2026-03-05 00:00:00+00') - epoch_us(f.computed_at)) / 1e6 < 30, false)
         AS fresh,
       CASE WHEN f.computed_at IS NULL THEN NULL WHEN abs(f.momentum_1m) > 0.003 THEN 'AGGRESSIVE'
            WHEN abs(f.momentum_1m) > 0.001 THEN 'MODERATE' ELSE 'NEUTRAL' END AS band,
       CASE WHEN f.computed_at IS NOT NULL THEN least(trunc(abs(f.momentum_1m) * 20000)::BIGINT, 99)::INTEGER END
         AS score,
       round(f.trade_count_5m / 300.0, 1) AS trades_per_s,
       p.prediction, p.confidence,
       CASE WHEN p.confidence IS NULL THEN NULL WHEN p.confidence > 0.65 THEN 'STRONG' ELSE 'MODERATE' END
         AS strength
FROM instruments i LEFT JOIN f ON f.symbol = i.symbol LEFT JOIN p ON p.symbol = i.symbol
"""

PRICE_CANDLES_SQL = """
WITH t AS (
  SELECT arrival_seq, coalesce(symbol, 'UNKNOWN') AS symbol, price, coalesce(volume, 0) AS volume,
         coalesce(CASE WHEN regexp_full_match(event_time,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
                  THEN try_cast(event_time AS TIMESTAMPTZ) END, arrived_at) AS ts,
         event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY arrival_seq) = 1 AS counts
  FROM tick_feed WHERE price > 0 AND NOT isnan(price))
SELECT symbol, make_timestamp(epoch_us(ts) // 60000000 * 60000000) AS minute_start,
       arg_min(price, (ts, arrival_seq)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, arrival_seq)) AS close, sum(volume)::BIGINT AS volume,
       coalesce(sum(price * volume) / nullif(sum(volume), 0), 0) AS vwap, count(*) AS n_trades
FROM t WHERE counts GROUP BY ALL
"""
