"""Throttle rules, and stream results equal to batch for any split and restart."""

import glob
import os
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickwise.operators.throttle import emitting_ticks
from tickwise.plans import features
from tickwise.streaming import jobs

T0 = datetime(2026, 3, 2, 10, tzinfo=timezone.utc)


def test_throttle_example(spark):
    df = spark.createDataFrame([(i + 1, "A", T0 + timedelta(seconds=s)) for i, s in enumerate([0, 0.4, 0.7, 1.1, 1.3])],
                               "arrival_seq long, symbol string, ts timestamp")
    out = sorted(r.arrival_seq for r in emitting_ticks(df).collect())
    assert out == [1, 3, 5]


def test_throttle_segments_agree(spark):
    import random
    rnd = random.Random(2)
    rows, t = [], 0.0
    for i in range(3000):
        t += rnd.choice([0.0, 0.05, 0.1, 0.3, 0.45, 0.6, 2.0])
        late = rnd.random() < 0.05
        rows.append((i, rnd.choice("AB"), T0 + timedelta(seconds=t - (30 if late else 0))))
    df = spark.createDataFrame(rows, "arrival_seq long, symbol string, ts timestamp")
    whole = sorted(r.arrival_seq for r in emitting_ticks(df).collect())
    split = sorted(r.arrival_seq for r in emitting_ticks(df, segment_rows=20, min_segment_s=5).collect())
    pdf = pd.DataFrame(rows, columns=["seq", "sym", "ts"]).sort_values("seq")
    want = []
    for _, g in pdf.groupby("sym"):
        m, last = None, None
        for seq, ts in zip(g.seq, g.ts):
            m = ts if m is None else max(m, ts)
            if last is None or (m - last).total_seconds() >= 0.5:
                want.append(seq)
                last = m
    assert whole == split == sorted(want)


def staged(spark, folder, tmp_path, parts):
    """tick_feed cut into ``parts`` files by arrival order, for a multi-batch stream."""
    src = tmp_path / "src"
    t = spark.read.parquet(f"{folder}/tick_feed.parquet")
    t.repartitionByRange(parts, "arrival_seq").sortWithinPartitions("arrival_seq") \
        .write.mode("overwrite").parquet(str(src / "tick_feed.parquet"))
    # A file source takes files in modification-time order: stamp them in arrival order.
    for i, f in enumerate(sorted(glob.glob(f"{src}/tick_feed.parquet/part-*.parquet"))):
        os.utime(f, (1_700_000_000 + i, 1_700_000_000 + i))
    return str(src)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_stream_equals_batch_across_micro_batches_and_restart(spark, request, data, tmp_path):
    sf001 = request.getfixturevalue(data)
    src = staged(spark, sf001, tmp_path, 6)
    files = sorted(glob.glob(f"{src}/tick_feed.parquet/part-*.parquet"))
    held = str(tmp_path / "held")
    os.makedirs(held)
    for f in files[3:]:
        os.rename(f, os.path.join(held, os.path.basename(f)))
    out = str(tmp_path / "out")
    jobs.stream_features(spark, src, out=out, max_files_per_trigger=1)
    for f in sorted(glob.glob(f"{held}/*.parquet")):
        os.rename(f, os.path.join(f"{src}/tick_feed.parquet", os.path.basename(f)))
    stream = jobs.stream_features(spark, src, out=out, max_files_per_trigger=2).toPandas()
    batch = features.feature_vector(spark, sf001).toPandas()
    emitted = features.emit_throttle(spark, sf001).toPandas()
    assert sorted(stream.arrival_seq) == sorted(emitted.arrival_seq)
    m = stream.merge(batch, on="arrival_seq", suffixes=("_s", "_b"))
    for c in ["current_price", "avg_price_5m", "momentum_1m", "vwap_10m", "volatility_10m", "trade_count_5m"]:
        assert ((m[c + "_s"] - m[c + "_b"]).abs() <= 1e-9).all(), c


def test_feature_stream_sinks(spark, sf001, tmp_path):
    out = str(tmp_path / "fs")
    hist = jobs.feature_stream(spark, sf001, out=out)
    raw = spark.read.parquet(f"{out}/raw_ticks")
    assert raw.count() == spark.read.parquet(f"{sf001}/tick_feed.parquet").where(
        F.col("price").isNull() | ~F.isnan("price")).count()
    assert hist.count() == features.emit_throttle(spark, sf001).count()
    online = spark.read.parquet(f"{out}/online")
    assert online.groupBy("symbol").count().where("count > 1").count() == 0


def test_prediction_counts_stream_dedups_across_batches(spark, sf001, tmp_path):
    src = tmp_path / "log"
    log = spark.read.parquet(f"{sf001}/prediction_log.parquet")
    log.unionByName(log.limit(50)).repartition(5).write.parquet(str(src / "prediction_log.parquet"))
    got = jobs.prediction_counts_stream(spark, str(src), out=str(tmp_path / "o"), max_files_per_trigger=1)
    want = log.dropDuplicates().groupBy("symbol", "prediction").count()
    diff = got.join(want, ["symbol", "prediction"], "full").where(
        F.col("predictions").isNull() | F.col("count").isNull() | (F.col("predictions") != F.col("count")))
    assert diff.count() == 0
