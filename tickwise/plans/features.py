"""Trailing-window feature jobs over the tick history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise.functions.numeric import round_div_half_away
from tickwise.operators import windows
from tickwise.operators.windows import WindowPlan
from tickwise.sources.tables import Tables
from tickwise.sources.ticks import window_input
from tickwise.sources import sinks


def _ticks(spark: SparkSession, folder: str) -> DataFrame:
    return window_input(Tables(spark, folder).tick_feed)


def feature_vector(spark: SparkSession, folder: str, plan: WindowPlan = WindowPlan()) -> DataFrame:
    """For every tick, the six features the live feature job computes after it."""
    return windows.feature_vectors(_ticks(spark, folder), plan)


def trailing_window(spark: SparkSession, folder: str, plan: WindowPlan = WindowPlan()) -> DataFrame:
    """For every tick and window length, the window's size, sums and first arrival."""
    return windows.window_summary(_ticks(spark, folder), plan)


def avg_price(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price over the trailing 1 minute (unrounded) and 5 minutes (4 places)."""
    plan = WindowPlan(windows_s=(60, 300))
    s = windows.trailing_sums(_ticks(spark, folder), plan)
    scale = 10 ** plan.price_scale
    avg1 = F.col("sp_60").cast("double") / F.col("n_60") / F.lit(float(scale))
    avg5 = (round_div_half_away(F.col("sp_300"), F.col("n_300") * F.lit(scale // 10 ** 4))
            .cast("double") / 1e4)
    return s.select("arrival_seq", "symbol", avg1.alias("avg_price_1m"), avg5.alias("avg_price_5m"))


def momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Relative gap between each tick's price and its symbol's 1-minute mean."""
    return feature_vector(spark, folder).select("arrival_seq", "symbol", "momentum_1m")


def vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Volume-weighted average price over the trailing 10 minutes."""
    return feature_vector(spark, folder).select("arrival_seq", "symbol", "vwap_10m")


def volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Population standard deviation of price over the trailing 10 minutes."""
    return feature_vector(spark, folder).select("arrival_seq", "symbol", "volatility_10m")


def trade_count(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks in the trailing 5-minute window."""
    plan = WindowPlan(windows_s=(300,))
    return (windows.trailing_sums(_ticks(spark, folder), plan)
            .select("arrival_seq", "symbol", F.col("n_300").alias("trade_count_5m")))


def late_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Late ticks, their effective time and the 1-minute count on that time."""
    return windows.late_tick_marks(_ticks(spark, folder))


def feature_backfill(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Recompute every tick's features and write them as a date-partitioned history.

    Rerunning replaces the dates it covers (dynamic partition overwrite), so
    a backfill of a date range never duplicates rows.
    """
    fv = feature_vector(spark, folder)
    return sinks.write_feature_history(spark, fv, out, job="feature_backfill").drop("computed_date")


# DuckDB statement of the per-tick features, written straight from the
# definition: every pair (tick, earlier-or-same arrival of its symbol) whose
# effective time lies within the window. Used by the tests as an oracle.
TICKS_SQL = r"""
WITH ticks AS (
  SELECT arrival_seq,
         coalesce(symbol, 'UNKNOWN') AS symbol,
         coalesce(price, 0.0) AS price,
         coalesce(volume, 0) AS volume,
         coalesce(CASE WHEN regexp_full_match(event_time,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
                  THEN try_cast(event_time AS TIMESTAMPTZ) END, arrived_at) AS ts
  FROM tick_feed
  WHERE price IS NULL OR NOT isnan(price)
), m AS (
  SELECT *, epoch_us(ts) AS tu,
         max(epoch_us(ts)) OVER (PARTITION BY symbol ORDER BY arrival_seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mu
  FROM ticks
), pairs AS (
  SELECT a.arrival_seq, a.symbol, a.mu, a.price, a.ts,
         b.arrival_seq AS b_seq, b.price AS b_price, b.volume AS b_volume, a.mu - b.mu AS age
  FROM m a JOIN m b
    ON a.symbol = b.symbol AND b.arrival_seq <= a.arrival_seq AND b.mu >= a.mu - 600000000
)
"""

FEATURE_VECTOR_SQL = TICKS_SQL + r"""
, w AS (
  SELECT arrival_seq, symbol, mu, price,
         count(*) FILTER (WHERE age <= 60000000) AS n1,
         sum(b_price) FILTER (WHERE age <= 60000000) AS s1,
         count(*) FILTER (WHERE age <= 300000000) AS n5,
         sum(round(b_price * 1e8)::HUGEINT) FILTER (WHERE age <= 300000000) AS sp5,
         count(*) AS n10,
         sum(round(b_price * 1e8)::HUGEINT) AS sp10,
         sum(round(b_price * 1e8)::HUGEINT * round(b_price * 1e8)::HUGEINT) AS spp10,
         sum(round(b_price * 1e8)::HUGEINT * b_volume) AS spv10,
         sum(b_volume) AS sv10
  FROM pairs GROUP BY arrival_seq, symbol, mu, price
)
SELECT arrival_seq, symbol, make_timestamp(mu) AS computed_at,
       round(price, 4) AS current_price,
       round(sp5::DOUBLE / n5 / 1e8, 4) AS avg_price_5m,
       CASE WHEN s1 / n1 > 0 THEN round((price - s1 / n1) / (s1 / n1), 6) ELSE 0.0 END AS momentum_1m,
       CASE WHEN sv10 = 0 THEN 0.0 ELSE round(spv10::DOUBLE / sv10 / 1e8, 4) END AS vwap_10m,
       CASE WHEN n10 < 2 THEN 0.0
            ELSE round(sqrt((n10 * spp10 - sp10 * sp10)::DOUBLE / (n10::DOUBLE * n10) / 1e16), 6) END
         AS volatility_10m,
       n5 AS trade_count_5m
FROM w
"""

TRAILING_WINDOW_SQL = TICKS_SQL + r"""
SELECT arrival_seq, window_s, symbol,
       count(*) AS n_ticks,
       sum(round(b_price * 1e8)::HUGEINT)::DOUBLE / 1e8 AS sum_price,
       sum(b_volume) AS sum_volume,
       min(b_seq) AS first_seq
FROM pairs, (VALUES (60), (300), (600)) AS w(window_s)
WHERE age <= window_s * 1000000
GROUP BY arrival_seq, window_s, symbol
"""

LATE_TICKS_SQL = TICKS_SQL + r"""
SELECT arrival_seq, symbol, ts AS tick_time, make_timestamp(mu) AS effective_time,
       epoch_us(ts) < mu AS late, (mu - epoch_us(ts)) / 1e6 AS lag_s,
       count(*) FILTER (WHERE age <= 60000000) AS count_1m
FROM pairs GROUP BY arrival_seq, symbol, ts, mu
"""


def emit_throttle(spark: SparkSession, folder: str, interval_s: float = 0.5) -> DataFrame:
    """Ticks that emit a feature row: at most one per symbol per half second of effective time."""
    from tickwise.operators.throttle import emitting_ticks
    return emitting_ticks(_ticks(spark, folder).select("arrival_seq", "symbol", "ts"), interval_s)


def tick_latency(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per symbol and UTC hour of arrival: ticks, the share that arrived late
    (behind an earlier-arrived, later-timed tick), and approximate median and
    99th percentile of the delay from tick time to ``arrived_at`` in seconds.

    The delay is what the feature-freshness target (about 2 s) is measured on;
    ticks whose time fell back to ``arrived_at`` have delay 0.
    """
    from tickwise.functions.timeparse import utc_floor
    feed = Tables(spark, folder).tick_feed
    marks = windows.late_tick_marks(window_input(feed))
    arrived = typed_arrivals(feed)
    d = marks.join(arrived, "arrival_seq").withColumn(
        "delay_s", (F.unix_micros("arrived_at") - F.unix_micros("tick_time")) / 1e6)
    q = F.percentile_approx("delay_s", [0.5, 0.99], accuracy)
    return (d.groupBy("symbol", utc_floor(F.col("arrived_at"), 3600).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("ticks"), F.avg(F.col("late").cast("double")).alias("late_share"),
                 q.alias("q"))
            .select("symbol", "hour_start", "ticks", "late_share",
                    F.col("q")[0].alias("p50_delay_s"), F.col("q")[1].alias("p99_delay_s")))


def typed_arrivals(feed: DataFrame) -> DataFrame:
    from tickwise.sources.ticks import typed_ticks
    return typed_ticks(feed).select("arrival_seq", "arrived_at")


def emit_rate(spark: SparkSession, folder: str, interval_s: float = 0.5) -> DataFrame:
    """Per symbol and minute of effective time: emitted feature rows and the
    most rows emitted within one second, which the throttle bounds by
    ``1 / interval`` (2 rows per second at 0.5 s)."""
    from tickwise.functions.timeparse import utc_floor
    e = emit_throttle(spark, folder, interval_s)
    per_second = (e.groupBy("symbol", utc_floor(F.col("emitted_at"), 1).alias("second"))
                  .agg(F.count(F.lit(1)).alias("n")))
    return (per_second.groupBy("symbol", utc_floor(F.col("second"), 60).alias("minute_start"))
            .agg(F.sum("n").alias("rows"), F.max("n").alias("max_per_second"))
            .select("symbol", "minute_start", F.col("rows").cast("long"), F.col("max_per_second").cast("long")))
