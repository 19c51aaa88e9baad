"""Labels, ordering, split and evaluation metrics."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tickwise.operators import evaluation, labels, split

T0 = datetime(2026, 3, 2, 12, 0, tzinfo=timezone.utc)
HIST = ("symbol string, avg_price_5m double, momentum_1m double, vwap_10m double, volatility_10m double, "
        "trade_count_5m long, current_price double, computed_at timestamp")


def history(spark, means, symbol="BTCUSDT", step_s=1.0):
    data = [(symbol, float(m), 0.0, float(m), 0.0, 1, float(m), T0 + timedelta(seconds=i * step_s))
            for i, m in enumerate(means)]
    return spark.createDataFrame(data, HIST)


def test_labels_from_next_mean(spark):
    out = labels.direction_labels(history(spark, [100, 101, 101, 99])).orderBy("computed_at").collect()
    assert [r.label for r in out] == [1, 0, 0]
    assert [r.next_avg_price for r in out] == [101, 101, 99]


def test_next_value_crosses_time_buckets(spark):
    h = history(spark, [1, 2, 3, 4, 5], step_s=1800)
    out = labels.with_next_value(h, "symbol", "computed_at", "avg_price_5m", "nxt", bucket_s=3600)
    got = [r.nxt for r in out.orderBy("computed_at").collect()]
    assert got == [2, 3, 4, 5, None]


def test_duplicate_copies_point_at_each_other(spark):
    copies = history(spark, [100, 100]).withColumn("computed_at", F.lit(T0).cast("timestamp"))
    h = copies.unionByName(history(spark, [0, 105]).where(F.col("avg_price_5m") == 105))
    got = sorted(-1 if r.next_avg_price is None else r.next_avg_price for r in labels.next_avg_price(h).collect())
    assert got == [-1, 100, 105]


@pytest.mark.parametrize("rows_per_piece", [1_000_000, 3])
def test_time_order_numbering(spark, rows_per_piece):
    h = history(spark, list(range(50)), step_s=600).unionByName(
        history(spark, list(range(50)), symbol="ETHUSDT", step_s=600))
    out = labels.number_in_time_order(h, rows_per_piece=rows_per_piece).orderBy("pos").collect()
    assert [r.pos for r in out] == list(range(1, 101))
    assert all((a.computed_at, a.symbol) <= (b.computed_at, b.symbol) for a, b in zip(out, out[1:]))


@pytest.mark.parametrize("bits", [16, 2])
def test_split_is_exact_per_label(spark, bits):
    df = spark.range(1000).select(F.col("id"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    out = split.stratified_split(df, bucket_bits=bits).groupBy("label", "split").count().collect()
    c = {(r.label, r.split): r["count"] for r in out}
    assert c[(1, "test")] == round(0.2 * 334) and c[(0, "test")] == round(0.2 * 666)


def test_split_does_not_depend_on_order(spark):
    df = spark.range(500).select("id", (F.col("id") % 2).cast("int").alias("label"))
    a = {r.id: r.split for r in split.stratified_split(df).collect()}
    b = {r.id: r.split for r in split.stratified_split(df.repartition(7).orderBy(F.rand(3))).collect()}
    c = {r.id: r.split for r in split.stratified_split(df, seed=7).collect()}
    assert a == b and a != c


def test_auc_with_ties(spark):
    df = spark.createDataFrame([(0.8, 1), (0.5, 1), (0.5, 0), (0.2, 0)], "score double, label int")
    r = evaluation.roc_auc(df).first()
    assert r.auc == pytest.approx(0.875) and r.n_pos == 2 and r.n_neg == 2
    assert evaluation.roc_auc(df.where("label = 1")).first().auc is None


def test_auc_matches_pairwise_count(spark):
    import random
    rnd = random.Random(5)
    rows = [(round(rnd.random(), 2), rnd.randint(0, 1)) for _ in range(400)]
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    got = evaluation.roc_auc(spark.createDataFrame(rows, "score double, label int"), bucket_bits=3).first().auc
    assert got == pytest.approx(want, abs=1e-12)


def test_confusion_metrics_zero_denominators(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "label int, predicted int")
    r = evaluation.confusion_metrics(df).first()
    assert r.accuracy == 1.0 and r.precision_up == 0.0 and r.recall_up == 0.0 and r.f1_up == 0.0
