"""The momentum rule and model-probability calls."""

import pytest
from pyspark.sql import functions as F

from tickwise.operators import scoring


@pytest.mark.parametrize("m,pred,conf,prob", [
    (0.0024, "UP", 0.62, 0.62), (-0.02, "DOWN", 0.95, 0.05), (0.0, "UP", 0.5, 0.5)])
def test_rule(spark, m, pred, conf, prob):
    r = scoring.rule_calls(spark.createDataFrame([(m,)], "momentum_1m double")).first()
    assert (r.prediction, r.confidence, r.probability) == (pred, conf, prob)


def test_probability_calls(spark):
    df = spark.createDataFrame([(0.5,), (0.49999,), (0.73456,)], "p double")
    out = scoring.calls_from_probability(df, F.col("p")).collect()
    assert [r.prediction for r in out] == ["UP", "DOWN", "UP"]
    assert [r.confidence for r in out] == [0.5, 0.5, 0.7346]


def test_feature_map(spark):
    df = spark.createDataFrame([(1.234567, 0.1, 2.0, 0.3, 5.0, 9.87654)],
                               "avg_price_5m double, momentum_1m double, vwap_10m double, volatility_10m double, "
                               "trade_count_5m double, current_price double")
    m = df.select(scoring.served_feature_map().alias("m")).first().m
    assert m["avg_price_5m"] == 1.2346 and m["current_price"] == 9.8765 and len(m) == 6
