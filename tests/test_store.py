"""Feature store: views, snapshot, expiry, lookups and point-in-time joins."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tickwise.operators import store
from tickwise.plans import store as jobs
from tests.helpers import assert_frames_match, duck

T0 = datetime(2026, 3, 2, 12, 0, tzinfo=timezone.utc)
HIST = ("symbol string, avg_price_5m double, momentum_1m double, vwap_10m double, volatility_10m double, "
        "trade_count_5m long, current_price double, computed_at timestamp")


def history(spark, rows):
    """rows: (symbol, seconds after T0, avg price)."""
    data = [(s, a, 0.001, a, 0.1, 10, None, T0 + timedelta(seconds=t)) for s, t, a in rows]
    return spark.createDataFrame(data, HIST)


def requests(spark, rows):
    data = [(i, T0 + timedelta(seconds=t), "198.51.100.1", s) for i, (s, t) in enumerate(rows)]
    return spark.createDataFrame(data, "request_id long, requested_at timestamp, client_ip string, symbol string")


def test_point_in_time_never_returns_a_later_row(spark):
    h = history(spark, [("BTCUSDT", 0, 1.0), ("BTCUSDT", 100, 2.0), ("BTCUSDT", 400, 3.0)])
    r = requests(spark, [("btcusdt", 50), ("BTCUSDT", 100), ("BTCUSDT", 399), ("BTCUSDT", 700), ("BTCUSDT", 701),
                         (None, 500), ("ETHUSDT", 500)])
    out = {x.request_id: x for x in store.point_in_time(r, h, F.upper("symbol")).collect()}
    assert out[0].avg_price_5m == 1.0 and out[1].avg_price_5m == 2.0 and out[2].avg_price_5m == 2.0
    assert out[3].avg_price_5m == 3.0            # exactly 300 s old: inclusive
    assert out[4].avg_price_5m is None           # older than the time-to-live
    assert out[5].computed_at is None and out[6].computed_at is None


def test_pit_across_buckets(spark):
    h = history(spark, [("BTCUSDT", 3590, 7.0)])
    r = requests(spark, [("BTCUSDT", 3610)])
    from tickwise.operators.asof import asof_latest
    out = asof_latest(r.withColumn("k", F.col("symbol")), h, probe_key="k", probe_time="requested_at",
                      ref_key="symbol", ref_time="computed_at", lookback_s=300, bucket_s=300).first()
    assert out.ref.avg_price_5m == 7.0


def test_online_row_expires_after_120_seconds(spark):
    h = history(spark, [("BTCUSDT", 0, 1.0)])
    r = requests(spark, [("BTCUSDT", 119.999), ("BTCUSDT", 120)])
    out = {x.request_id: x for x in store.online_features_at(r, h, F.col("symbol")).collect()}
    assert out[0].found and out[0].avg_price_5m == 1.0 and out[0].current_price == 0.0
    assert not out[1].found and out[1].avg_price_5m == 0.0 and out[1].computed_at is None


def test_live_rows(spark):
    h = history(spark, [("A", 0, 1.0), ("B", 100, 2.0), ("B", 500, 3.0)])
    live = {r.symbol: r for r in store.live_rows(h, T0 + timedelta(seconds=200)).collect()}
    assert set(live) == {"B"} and live["B"].avg_price_5m == 2.0 and live["B"].age_s == 100.0


def test_snapshot_only_moves_forward(spark, tmp_path):
    path = str(tmp_path / "snap")
    newer = store.online_rows(history(spark, [("A", 100, 2.0)]))
    older = store.online_rows(history(spark, [("A", 50, 1.0), ("B", 10, 5.0)]))
    store.upsert_snapshot(spark, newer, path)
    snap = {r.symbol: r for r in store.upsert_snapshot(spark, older, path).collect()}
    assert snap["A"].avg_price_5m == 2.0 and snap["B"].avg_price_5m == 5.0
    assert snap["A"].expires_at - snap["A"].computed_at == timedelta(seconds=120)


def test_view_fails_on_missing_column(spark):
    h = history(spark, [("A", 0, 1.0)]).drop("vwap_10m")
    with pytest.raises(ValueError):
        store.select_view(h)


def test_validation_laws(spark):
    # Symbols as a client might type them; made up for the test.
    texts = ["btcusdt", " BTCUSDT", "ＢＴＣＵＳＤＴ", "BTC-USDT", "", None, "SolUsdt", "AAPL"]
    r = spark.createDataFrame(list(enumerate(texts)), "request_id long, symbol string")
    out = [x.valid for x in store.validate_symbols(r).orderBy("request_id").collect()]
    assert out == [True, False, False, False, False, False, True, False]


@pytest.mark.parametrize("name,sql,key", [
    ("point_in_time_join", jobs.POINT_IN_TIME_SQL, ["request_id"]),
    ("online_lookup", jobs.ONLINE_LOOKUP_SQL, ["request_id"]),
    ("feature_freshness", jobs.FEATURE_FRESHNESS_SQL, ["symbol"]),
    ("online_expiry", jobs.ONLINE_EXPIRY_SQL, ["symbol"]),
])
def test_matches_sql(spark, sf01, name, sql, key):
    assert_frames_match(getattr(jobs, name)(spark, sf01).toPandas(), duck(sf01, sql), key)


def test_feature_lookup_fields(spark, sf01):
    out = jobs.feature_lookup(spark, sf01).toPandas()
    invalid = out[~out.valid]
    assert invalid.symbol.isna().all() and invalid.found.isna().all() and invalid.fresh.isna().all()
    valid = out[out.valid]
    assert (valid.fresh.astype(bool) <= valid.found.astype(bool)).all()
    assert valid[~valid.found.astype(bool)].computed_at.isna().all()
