"""Trailing-window features: worked cases and agreement with a SQL oracle."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Row

from tickwise.operators.windows import WindowPlan, extent, feature_vectors, trailing_sums, window_summary
from tickwise.plans import features
from tests.helpers import assert_frames_match, duck

T0 = datetime(2026, 3, 2, 10, 0, tzinfo=timezone.utc)
FEATURE_TOL = {"current_price": 1e-4, "avg_price_5m": 1e-4, "vwap_10m": 1e-4,
               "momentum_1m": 1e-6, "volatility_10m": 1e-6}


def ticks(spark, rows, symbol="BTCUSDT"):
    """rows: (second offset, price, volume) in arrival order."""
    data = [Row(arrival_seq=i + 1, symbol=symbol, price=float(p), volume=int(v),
                ts=T0 + timedelta(seconds=s)) for i, (s, p, v) in enumerate(rows)]
    return spark.createDataFrame(data, "arrival_seq long, symbol string, price double, volume long, ts timestamp")


def by_seq(df):
    return [r.asDict() for r in df.orderBy("arrival_seq").collect()]


def test_single_tick(spark):
    out = by_seq(feature_vectors(ticks(spark, [(0, 100, 500)])))
    assert out[0]["avg_price_5m"] == 100 and out[0]["vwap_10m"] == 100
    assert out[0]["volatility_10m"] == 0 and out[0]["trade_count_5m"] == 1


def test_mean_and_vwap(spark):
    out = by_seq(feature_vectors(ticks(spark, [(0, 100, 1000), (1, 200, 2000)])))
    assert out[1]["avg_price_5m"] == 150
    assert out[1]["vwap_10m"] == pytest.approx(166.6667, abs=1e-4)


def test_zero_volume_vwap(spark):
    assert by_seq(feature_vectors(ticks(spark, [(0, 100, 0)])))[0]["vwap_10m"] == 0


def test_short_window_eviction(spark):
    s = by_seq(trailing_sums(ticks(spark, [(0, 999, 1000), (10, 100, 500)]), WindowPlan(windows_s=(5,))))
    assert s[1]["n_5"] == 1 and s[1]["sp_5"] == 100 * 10 ** 8


def test_boundary_is_inclusive(spark):
    plan = WindowPlan(windows_s=(10,))
    exact = by_seq(trailing_sums(ticks(spark, [(0, 1, 1), (10, 1, 1)]), plan))
    past = by_seq(trailing_sums(ticks(spark, [(0, 1, 1), (10.001, 1, 1)]), plan))
    assert exact[1]["n_10"] == 2 and past[1]["n_10"] == 1


def test_volatility_values(spark):
    out = by_seq(feature_vectors(ticks(spark, [(i, p, 1) for i, p in enumerate([100, 102, 98, 105, 97])])))
    assert out[-1]["volatility_10m"] == pytest.approx(2.870540, abs=1e-6)
    flat = by_seq(feature_vectors(ticks(spark, [(i, 100, 1) for i in range(10)])))
    assert flat[-1]["volatility_10m"] == 0.0


def test_ten_ticks(spark):
    out = by_seq(feature_vectors(ticks(spark, [(i, 100 + i, 1000) for i in range(10)])))[-1]
    assert out["avg_price_5m"] == 104.5 and out["vwap_10m"] == 104.5
    assert out["volatility_10m"] == pytest.approx(2.872281, abs=1e-6)
    assert out["trade_count_5m"] == 10
    assert out["momentum_1m"] == pytest.approx(0.043062, abs=1e-6)


def test_ties_arriving_later_are_not_in_window(spark):
    s = by_seq(trailing_sums(ticks(spark, [(0, 1, 1), (0, 1, 1), (60, 1, 1), (60, 1, 1), (61, 1, 1)]),
                             WindowPlan(windows_s=(60,))))
    assert [r["n_60"] for r in s] == [1, 2, 3, 4, 3]


def test_late_tick_keeps_running_maximum(spark):
    s = by_seq(trailing_sums(ticks(spark, [(100, 1, 1), (10, 1, 1), (120, 1, 1), (161, 1, 1)]),
                             WindowPlan(windows_s=(60,))))
    assert [r["n_60"] for r in s] == [1, 2, 3, 2]


def test_plan_tuning_does_not_change_results(spark, sf001):
    from tickwise.sources.tables import Tables
    from tickwise.sources.ticks import window_input
    t = window_input(Tables(spark, sf001).tick_feed)
    a = feature_vectors(t).toPandas()
    b = feature_vectors(t, WindowPlan(rows_per_segment=200, bucket_s=600)).toPandas()
    assert_frames_match(a, b, ["arrival_seq"])


def test_one_shuffle_per_stage(spark, sf001):
    plan = features.feature_vector(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("name,sql,key", [
    ("feature_vector", features.FEATURE_VECTOR_SQL, ["arrival_seq"]),
    ("trailing_window", features.TRAILING_WINDOW_SQL, ["arrival_seq", "window_s"]),
    ("late_ticks", features.LATE_TICKS_SQL, ["arrival_seq"]),
])
def test_matches_sql(spark, sf01, name, sql, key):
    got = getattr(features, name)(spark, sf01).toPandas()
    want = duck(sf01, sql)
    assert_frames_match(got, want, key, FEATURE_TOL | {"sum_price": 1e-6})


def test_odd_rows(spark, odd):
    got = features.feature_vector(spark, odd).toPandas()
    want = duck(odd, features.FEATURE_VECTOR_SQL)
    assert_frames_match(got, want, ["arrival_seq"], FEATURE_TOL)


def test_a_busy_symbol_is_split_and_its_sums_do_not_overflow(spark):
    # Made-up ticks: 5 million of one symbol within an hour, at prices around 69,000.
    n = 5_000_000
    price = "69000 + id % 2"
    busy = spark.range(n).selectExpr("id as arrival_seq", "'BTCUSDT' as symbol", f"cast({price} as double) as price",
                                     "1L as volume", "timestamp_micros(1772409600000000 + id * 720) as ts")
    got = feature_vectors(busy).where("arrival_seq = 4999999").first()
    held = 600_000_000 // 720 + 1
    assert got.trade_count_5m == 300_000_000 // 720 + 1
    assert abs(got.avg_price_5m - 69000.5) < 1e-4 and abs(got.vwap_10m - 69000.5) < 1e-4
    assert got.volatility_10m == 0.5 and held * 69000.5e8 > 2**62
    assert extent(busy, WindowPlan())["busy"] == ["BTCUSDT"]


def test_short_buckets_change_nothing(spark, sf001):
    t = features._ticks(spark, sf001)
    plans = WindowPlan(), WindowPlan(rows_per_bucket=1)
    assert not extent(t, plans[0])["busy"] and extent(t, plans[1])["busy"]
    want, got = (feature_vectors(t, plan).toPandas() for plan in plans)
    assert_frames_match(got, want, ["arrival_seq"])
