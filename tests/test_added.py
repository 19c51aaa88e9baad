"""Arrival delay, emit rate and the time cut-off split."""

from pyspark.sql import functions as F

from tickwise.plans import features, training


def test_emit_rate_respects_the_throttle(spark, sf001):
    r = features.emit_rate(spark, sf001)
    assert r.agg(F.max("max_per_second")).first()[0] <= 2
    assert r.agg(F.sum("rows")).first()[0] == features.emit_throttle(spark, sf001).count()


def test_tick_latency_counts_every_tick(spark, sf001):
    lat = features.tick_latency(spark, sf001)
    n = features.feature_vector(spark, sf001).count()
    assert lat.agg(F.sum("ticks")).first()[0] == n
    assert lat.where((F.col("late_share") < 0) | (F.col("late_share") > 1)).count() == 0


def test_time_split_puts_test_after_train(spark, sf01):
    s = training.time_split(spark, sf01)
    train_max = s.where("split = 'train'").agg(F.max("computed_at")).first()[0]
    test_min = s.where("split = 'test'").agg(F.min("computed_at")).first()[0]
    assert train_max <= test_min
    share = s.agg(F.avg((F.col("split") == "test").cast("double"))).first()[0]
    assert 0.17 < share < 0.23
