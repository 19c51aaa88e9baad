"""Reports: bands, throughput, histogram, exponential mean and recent history."""

import pytest
from pyspark.sql import functions as F

from tickwise.operators import candles, metrics, reporting
from tickwise.plans import reporting as jobs
from tests.helpers import assert_frames_match, duck


def test_bands_and_throughput(spark):
    df = spark.createDataFrame([(0.0024, 2341)], "m double, n long")
    band, score = reporting.momentum_band(F.col("m"))
    r = df.select(band.alias("b"), score.alias("s"), reporting.trades_per_second(F.col("n")).alias("t")).first()
    assert (r.b, r.s, r.t) == ("MODERATE", 47, 7.8)
    assert df.select(reporting.strength(F.lit(0.65)).alias("x")).first().x == "MODERATE"


def test_ema_example(spark):
    df = spark.createDataFrame([(i, "A", float(p)) for i, p in enumerate([100, 101, 102, 103])],
                               "arrival_seq long, symbol string, price double")
    out = [r.ema for r in reporting.price_ema(df).orderBy("arrival_seq").collect()]
    assert out == pytest.approx([100, 100.583333, 101.220183, 101.907658], abs=1e-6)


def test_ema_rank_buckets_do_not_change_results(spark):
    df = spark.createDataFrame([(i, "A" if i % 3 else "B", float(100 + (i * 7) % 13)) for i in range(900)],
                               "arrival_seq long, symbol string, price double")
    a = reporting.price_ema(df).toPandas()
    b = reporting.price_ema(df, rows_per_segment=50, bucket_rows=130).toPandas()
    assert_frames_match(a, b, ["arrival_seq"])


def test_histogram_covers_every_value(spark, sf01):
    h = jobs.feature_histogram(spark, sf01).toPandas()
    assert len(h) == 70 and (h.groupby("feature").modal.sum() == 1).all()
    n = spark.read.parquet(f"{sf01}/feature_log.parquet").count()
    assert (h.groupby("feature").n_values.sum() <= n).all()
    assert (h.groupby("feature").n_values.sum() >= n - 10).all()


def test_latency_histogram_is_cumulative(spark, sf01):
    h = jobs.latency_histogram(spark, sf01).orderBy("le").toPandas()
    assert (h.cumulative.diff().fillna(0) >= 0).all() and h.cumulative.iloc[-1] == h.total.iloc[0]


def test_approx_quantiles_within_rank_error(spark, sf01):
    log = metrics.unique_predictions(spark.read.parquet(f"{sf01}/prediction_log.parquet")).toPandas()
    log["hour_start"] = log.logged_at.dt.floor("h")
    got = jobs.latency_p99_approx(spark, sf01).toPandas()
    for _, r in got.iterrows():
        g = log[(log.model_ver == r.model_ver) & (log.hour_start.dt.tz_localize(None) == r.hour_start)]
        x = sorted(g.latency_ms)
        for q, v in ((0.5, r.p50_ms), (0.99, r.p99_ms)):
            target = -(-q * len(x) // 1)
            ranks = [i + 1 for i, y in enumerate(x) if y == v]
            assert any(abs(k - target) <= 0.01 * len(x) + 1 for k in ranks)


@pytest.mark.parametrize("name,sql,key", [
    ("price_ema", jobs.PRICE_EMA_SQL, ["arrival_seq"]),
    ("recent_history", jobs.RECENT_HISTORY_SQL, ["symbol", "pos"]),
    ("latency_sla", jobs.LATENCY_SLA_SQL, ["n"]),
    ("price_candles", jobs.PRICE_CANDLES_SQL, ["symbol", "minute_start"]),
    ("rate_limit_audit", jobs.RATE_LIMIT_SQL, ["client_ip", "route", "minute_start"]),
])
def test_matches_sql(spark, sf01, name, sql, key):
    assert_frames_match(getattr(jobs, name)(spark, sf01).toPandas(), duck(sf01, sql), key, {"ema": 1e-9})


def test_histogram_matches_numpy(spark, sf01):
    import numpy as np
    h = jobs.feature_histogram(spark, sf01).toPandas()
    log = spark.read.parquet(f"{sf01}/feature_log.parquet").toPandas()
    for f in ["avg_price_5m", "momentum_1m", "vwap_10m", "volatility_10m", "trade_count_5m"]:
        v = log[f].astype(float).to_numpy()
        v = v[~np.isnan(v)]
        counts, edges = np.histogram(v, bins=14)
        got = h[h.feature == f].sort_values("bin")
        assert list(got.n_values) == list(counts), f
        assert np.allclose(got.lo.to_numpy(), edges[:-1], rtol=0, atol=1e-9 * max(1, abs(edges).max()))
        assert got[got.modal].bin.iloc[0] == int(np.argmax(counts)) + 1


def test_exact_places_need_few_values_at_a_time(spark):
    values = sorted([0.1, 0.1, 5000.0] + [i % 97 / 7 for i in range(500)])
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for rank in (0, 1, 250, 497, 501, 502):
        assert metrics.value_at(df, "x", rank, bins=5, few=4) == values[rank]


def test_latency_of_no_predictions(spark, sf01):
    row = metrics.latency_sla(spark.read.parquet(f"{sf01}/prediction_log.parquet").limit(0)).first()
    assert row.n == 0 and row.p99_ms is None and row.breach_share is None


def test_redelivered_ticks_change_no_candle(spark, odd):
    feed = spark.read.parquet(f"{odd}/tick_feed.parquet")
    again = feed.where("event_id is not null").withColumn("arrival_seq", F.col("arrival_seq") + 10**12).withColumn("price", F.col("price") * 2)
    rows = [{tuple(r) for r in candles.candles(candles.first_deliveries(df)).drop("vwap").collect()} for df in (feed, feed.union(again))]
    # A second copy only counts where the first had no usable price.
    assert rows[0] and len(rows[0] - rows[1]) == 0
