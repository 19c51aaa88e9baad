"""Outages, backlog and live accuracy: known answers, plain replays and SQL."""

import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tickwise.operators import backlog, outages
from tickwise.operators.asof import rows_around
from tickwise.plans import features, monitoring
from tests.helpers import assert_frames_match, duck

T0 = datetime(2026, 3, 2, 12, 0, tzinfo=timezone.utc)


def at(seconds):
    return T0 + timedelta(seconds=seconds)


def history(spark, rows):
    return spark.createDataFrame([(s, at(t), float(p)) for s, t, p in rows],
                                 "symbol string, computed_at timestamp, avg_price_5m double")


def test_outages_with_requests(spark):
    rows = history(spark, [("A", 0, 1), ("A", 0, 1), ("A", 120, 1), ("A", 240.5, 1), ("A", 500_000, 1), ("B", 7, 1)])
    asked = spark.createDataFrame([("a", at(t)) for t in (-5, 119, 240.2, 240.5, 360.4, 360.5, 100_000, 499_999.9, 500_000)]
                                  + [("B", at(9_000_000)), (None, at(1000)), ("C", at(5)), (" A", at(400))],
                                  "symbol string, requested_at timestamp")
    got = outages.with_requests(outages.outages(rows), asked, rows, F.upper("symbol")).collect()
    utc = lambda t: t and t.astimezone(timezone.utc)
    assert {(r.symbol, utc(r.started_at), utc(r.ended_at), r.duration_s, r.requests) for r in got} == {
        ("A", at(240), at(240.5), 0.5, 1),            # a gap of exactly 120 s before it is none
        ("A", at(360.5), at(500_000), 499_639.5, 3),  # over days
        ("A", at(500_120), None, None, 0), ("B", at(127), None, None, 1)}


def test_rows_around_look_both_ways_over_any_gap(spark):
    r = random.Random(3)
    ref = [(r.choice("AB"), r.randrange(0, 400_000, 7), i) for i in range(120)]
    ref = list({(s, t): (s, t, i) for s, t, i in ref}.values())  # no ties
    probes = [(r.choice(["A", "B", "C", None]), r.choice([t for _, t, _ in ref] + [r.randrange(500_000)])) for _ in range(300)]
    got = rows_around(spark.createDataFrame([(i, s, at(t)) for i, (s, t) in enumerate(probes)], "i int, k string, t timestamp"),
                      history(spark, ref), probe_key="k", probe_time="t", ref_key="symbol", ref_time="computed_at").collect()
    assert len(got) == len(probes)
    for row in got:
        key, t = probes[row.i]
        own = sorted((u, p) for s, u, p in ref if s == key)
        before, after = [p for u, p in own if u <= t], [p for u, p in own if u > t]
        assert (row.before and row.before.avg_price_5m) == (before[-1] if before else None)
        assert (row.after and row.after.avg_price_5m) == (after[0] if after else None)


@pytest.mark.parametrize("rows_per_segment", [7, 1_000_000])
def test_backlog_equals_a_replay(spark, rows_per_segment):
    r = random.Random(5)
    ticks = [(10 * i + r.randrange(9), r.choice("AAAAABC"), r.random() < 0.2) for i in range(400)]
    waiting, want = {}, {}
    for seq, symbol, emits in ticks:
        waiting[symbol] = 0 if emits else waiting.get(symbol, 0) + 1
        want[seq] = sum(waiting.values())
    df = spark.createDataFrame(ticks, "arrival_seq long, symbol string, emits boolean")
    assert {x.arrival_seq: x.backlog for x in backlog.with_backlog(df, rows_per_segment).collect()} == want


def test_backlog_of_no_ticks(spark):
    assert backlog.with_backlog(spark.createDataFrame([], "arrival_seq long, symbol string, emits boolean")).count() == 0


def test_lag_by_minute_equals_a_replay(spark, sf001, odd):
    for folder in (sf001, odd):
        emitted = {r.arrival_seq for r in features.emit_throttle(spark, folder).collect()}
        ticks = duck(folder, """SELECT arrival_seq, coalesce(symbol, 'UNKNOWN') AS symbol, epoch_us(arrived_at) // 60000000 AS m
                                FROM tick_feed WHERE price IS NULL OR NOT isnan(price) ORDER BY arrival_seq""")
        waiting, total, want = {}, 0, {}
        for seq, symbol, minute in ticks.itertuples(index=False):
            total -= waiting.get(symbol, 0)
            waiting[symbol] = 0 if seq in emitted else waiting.get(symbol, 0) + 1
            total += waiting[symbol]
            n, most, _ = want.get(minute, (0, 0, 0))
            want[minute] = (n + 1, max(most, total), total)
        got = monitoring.consumer_lag(spark, folder, target=20, rows_per_segment=500).collect()
        assert {int(r.minute_start.timestamp()) // 60: (r.arrived, r.max_backlog, r.end_backlog) for r in got} == want
        assert all(r.within_target == (r.max_backlog < 20) for r in got)


def test_predictions_resolve_over_days(spark, tmp_path):
    day = 86_400
    full = "symbol string, avg_price_5m double, momentum_1m double, vwap_10m double, volatility_10m double, " \
           "trade_count_5m long, current_price double, computed_at timestamp"
    rows = [("A", 0, 10.0), ("A", 5 * day, 11.0), ("A", 5 * day + 1, 11.0)]
    spark.createDataFrame([(s, p, 0.0, p, 0.0, 1, p, at(t)) for s, t, p in rows], full).write.parquet(
        f"{tmp_path}/feature_log.parquet")
    log = [("A", "UP", 0.7, 0), ("A", "UP", 0.7, 0), ("A", "DOWN", 0.3, 60), ("A", "UP", 0.9, 5 * day), ("A", "UP", 0.9, 6 * day),
           ("B", "UP", 0.6, 60)]
    spark.createDataFrame([(s, d, 0.7, p, "v1", 5.0, at(t)) for s, d, p, t in log],
                          "symbol string, prediction string, confidence double, probability double, model_ver string, "
                          "latency_ms double, logged_at timestamp").write.parquet(f"{tmp_path}/prediction_log.parquet")
    got = {r.log_date: tuple(r)[2:] for r in monitoring.live_accuracy(spark, str(tmp_path)).collect()}
    assert got == {date(2026, 3, 2): (3, 2, 1, 0.5, 1.0, 0.5), date(2026, 3, 7): (1, 1, 0, 0.0, 0.0, 0.9),
                   date(2026, 3, 8): (1, 0, 0, None, None, None)}


@pytest.mark.parametrize("name", ["feature_outages", "live_accuracy"])
def test_jobs_equal_their_sql(spark, sf01, odd, name):
    keys = {"feature_outages": ["symbol", "started_at"], "live_accuracy": ["model_ver", "log_date"]}
    for folder in (sf01, odd):
        got = getattr(monitoring, name)(spark, folder).toPandas()
        assert_frames_match(got, duck(folder, getattr(monitoring, f"{name.upper()}_SQL")), keys[name])
