"""Feature store jobs: history scans, views, online snapshot and lookups."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise import schemas
from tickwise.functions.symbols import unicode_upper
from tickwise.functions.timeparse import seconds_between
from tickwise.operators import store
from tickwise.session import job_folder
from tickwise.sources.tables import Tables, table_path

# End of the stored history; the default "now" of the point-in-time reports.
DEFAULT_AS_OF = datetime(2026, 3, 5, tzinfo=timezone.utc)


def feature_history_scan(spark: SparkSession, folder: str, start: datetime | None = None,
                         end: datetime | None = None, symbols: list[str] | None = None) -> DataFrame:
    """Feature history in ``[start, end)`` for ``symbols``, with its declared schema."""
    return store.scan_history(Tables(spark, folder).feature_log, start, end, symbols)


def feature_view_select(spark: SparkSession, folder: str) -> DataFrame:
    """The model's ordered five-feature vector per history row.

    Raises ``ValueError`` when the stored history lacks one of the features,
    which a declared schema would read as nulls.
    """
    stored = spark.read.parquet(table_path(folder, "feature_log")).columns
    if missing := [f for f in schemas.MODEL_FEATURES if f not in stored]:
        raise ValueError(f"the feature history has no column {', '.join(missing)}")
    return store.select_view(Tables(spark, folder).feature_log)


def online_upsert(spark: SparkSession, folder: str, snapshot: str | None = None) -> DataFrame:
    """Latest feature row per symbol with its expiry, merged into a versioned snapshot."""
    latest = store.online_rows(Tables(spark, folder).feature_log)
    return store.upsert_snapshot(spark, latest, snapshot or job_folder(spark, "online_snapshot"))


def online_expiry(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Online rows still live at ``as_of`` (each expires 120 s after its write)."""
    return store.live_rows(Tables(spark, folder).feature_log, as_of)


def online_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's online features as the store held them at request time."""
    t = Tables(spark, folder)
    out = store.online_features_at(t.score_requests.select("request_id", "requested_at", "symbol"),
                                   t.feature_log, unicode_upper(F.col("symbol")))
    return out.select("request_id", "symbol_key", "found", "computed_at", *schemas.SERVED_FEATURES)


def point_in_time_join(spark: SparkSession, folder: str, ttl_s: int = 300) -> DataFrame:
    """Each request with the latest feature row of its symbol within the TTL, never later."""
    t = Tables(spark, folder)
    out = store.point_in_time(t.score_requests.select("request_id", "requested_at", "symbol"),
                              t.feature_log, unicode_upper(F.col("symbol")), ttl_s)
    return out.select("request_id", "symbol_key", "requested_at", "computed_at", *schemas.SERVED_FEATURES)


def symbol_validate(spark: SparkSession, folder: str, whitelist=schemas.DEFAULT_WHITELIST,
                    rejects: str | None = None) -> DataFrame:
    """Upper-case each requested symbol; accept it only if whitelisted."""
    v = store.validate_symbols(Tables(spark, folder).score_requests, whitelist)
    out = v.select("request_id", F.col("symbol_norm").alias("symbol"), "valid")
    (v.where(~F.col("valid")).select("request_id", "requested_at", "client_ip", "symbol")
     .write.mode("overwrite").parquet(rejects or job_folder(spark, "symbol_rejects")))
    return out


def feature_lookup(spark: SparkSession, folder: str, whitelist=schemas.DEFAULT_WHITELIST,
                   rejects: str | None = None) -> DataFrame:
    """Bulk feature endpoint: validation, online features, computed time and freshness."""
    t = Tables(spark, folder)
    v = store.validate_symbols(t.score_requests.select("request_id", "requested_at", "symbol"), whitelist)
    (v.where(~F.col("valid")).select("request_id", "requested_at", "symbol")
     .write.mode("overwrite").parquet(rejects or job_folder(spark, "feature_lookup_rejects")))
    looked = store.online_features_at(v, t.feature_log,
                                      F.when(F.col("valid"), F.col("symbol_norm")))
    age = F.when(F.col("found"), seconds_between(F.col("computed_at"), F.col("requested_at")))
    valid = F.col("valid")
    return looked.select(
        "request_id", F.when(valid, F.col("symbol_norm")).alias("symbol"), "valid",
        F.when(valid, F.col("found")).alias("found"),
        *[F.when(valid, F.col(f)).alias(f) for f in schemas.SERVED_FEATURES],
        F.when(valid & F.col("found"), F.col("computed_at")).alias("computed_at"),
        F.when(valid, age).alias("age_s"),
        F.when(valid, F.coalesce(F.col("found") & (age < store.FRESH_S), F.lit(False))).alias("fresh"))


def feature_freshness(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per listed symbol: age of its latest feature row at ``as_of`` and freshness."""
    t = Tables(spark, folder)
    return store.freshness(t.instruments, t.feature_log, as_of)


POINT_IN_TIME_SQL = """
SELECT r.request_id, upper(r.symbol) AS symbol_key, r.requested_at,
       f.computed_at, f.avg_price_5m, f.momentum_1m, f.vwap_10m, f.volatility_10m,
       f.trade_count_5m, f.current_price
FROM score_requests r
LEFT JOIN LATERAL (
  SELECT * FROM feature_log f
  WHERE f.symbol = upper(r.symbol)
    AND f.computed_at <= r.requested_at
    AND f.computed_at >= r.requested_at - INTERVAL 300 SECOND
  ORDER BY f.computed_at DESC LIMIT 1
) f ON TRUE
"""

ONLINE_LOOKUP_SQL = """
SELECT r.request_id, upper(r.symbol) AS symbol_key, f.computed_at IS NOT NULL AS found,
       f.computed_at,
       coalesce(f.avg_price_5m, 0.0) AS avg_price_5m, coalesce(f.momentum_1m, 0.0) AS momentum_1m,
       coalesce(f.vwap_10m, 0.0) AS vwap_10m, coalesce(f.volatility_10m, 0.0) AS volatility_10m,
       coalesce(f.trade_count_5m::DOUBLE, 0.0) AS trade_count_5m,
       coalesce(f.current_price, 0.0) AS current_price
FROM score_requests r
LEFT JOIN LATERAL (
  SELECT * FROM (
    SELECT * FROM feature_log f
    WHERE f.symbol = upper(r.symbol) AND f.computed_at <= r.requested_at
    ORDER BY f.computed_at DESC LIMIT 1) x
  WHERE r.requested_at < x.computed_at + INTERVAL 120 SECOND
) f ON TRUE
"""

FEATURE_FRESHNESS_SQL = """
SELECT i.symbol, l.last_computed_at,
       (epoch_us(TIMESTAMPTZ '2026-03-05 00:00:00+00') - epoch_us(l.last_computed_at)) / 1e6 AS age_s,
       coalesce((epoch_us(TIMESTAMPTZ '2026-03-05 00:00:00+00') - epoch_us(l.last_computed_at)) / 1e6 < 30,
                false) AS fresh
FROM instruments i
LEFT JOIN (SELECT symbol, max(computed_at) AS last_computed_at FROM feature_log
           WHERE computed_at <= TIMESTAMPTZ '2026-03-05 00:00:00+00' GROUP BY symbol) l
  ON i.symbol = l.symbol
"""

ONLINE_EXPIRY_SQL = """
SELECT symbol, computed_at,
       (epoch_us(TIMESTAMPTZ '2026-03-05 00:00:00+00') - epoch_us(computed_at)) / 1e6 AS age_s,
       avg_price_5m, momentum_1m, vwap_10m, volatility_10m, trade_count_5m, current_price
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY computed_at DESC) AS rn
      FROM feature_log WHERE computed_at <= TIMESTAMPTZ '2026-03-05 00:00:00+00')
WHERE rn = 1 AND TIMESTAMPTZ '2026-03-05 00:00:00+00' < computed_at + INTERVAL 120 SECOND
"""

SYMBOL_VALIDATE_SQL = """
SELECT request_id, upper(symbol) AS symbol,
       coalesce(upper(symbol) IN ('BTCUSDT', 'ETHUSDT', 'SOLUSDT'), false) AS valid
FROM score_requests
"""

ONLINE_UPSERT_SQL = """
SELECT symbol, avg_price_5m, momentum_1m, vwap_10m, volatility_10m, trade_count_5m, current_price, computed_at,
       computed_at + INTERVAL 120 SECOND AS expires_at
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY computed_at DESC) AS rn FROM feature_log)
WHERE rn = 1
"""
