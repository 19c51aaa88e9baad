"""Drift statistics against closed forms and a brute-force model of the tests."""

import math
import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.operators import drift
from tickwise.plans import drift as jobs

AS_OF = datetime(2026, 3, 5, tzinfo=timezone.utc)
HIST = ("symbol string, avg_price_5m double, momentum_1m double, vwap_10m double, volatility_10m double, "
        "trade_count_5m long, current_price double, computed_at timestamp")


def history(spark, baseline, current, symbol="BTCUSDT"):
    """Rows whose five features all equal the given values, placed in each side's window."""
    rows = []
    for i, v in enumerate(baseline):
        t = AS_OF - timedelta(hours=47) + timedelta(seconds=i)
        rows.append((symbol, float(v), float(v), float(v), float(v), int(v), None, t))
    for i, v in enumerate(current):
        t = AS_OF - timedelta(minutes=59) + timedelta(seconds=i)
        rows.append((symbol, float(v), float(v), float(v), float(v), int(v), None, t))
    return spark.createDataFrame(rows, HIST)


def feature_stats(spark, h):
    rows = drift.side_rows(h, AS_OF)
    return {r.feature: r for r in drift.feature_tests(drift.long_values(rows, ["as_of"]), ["as_of"]).collect()}


def test_worked_example(spark):
    t = feature_stats(spark, history(spark, [1, 2, 3, 4], [3, 4, 5, 6]))["avg_price_5m"]
    assert t.ks == 0.5
    assert t.wasserstein == pytest.approx(2.0)
    assert t.normed == pytest.approx(1.788854, abs=1e-6)


def brute(b, c):
    b, c = np.sort(b), np.sort(c)
    vals = np.unique(np.concatenate([b, c]))
    fb = np.searchsorted(b, vals, side="right") / len(b)
    fc = np.searchsorted(c, vals, side="right") / len(c)
    ks = np.max(np.abs(fb - fc))
    w1 = np.sum(np.abs(fb - fc)[:-1] * np.diff(vals))
    return ks, w1


def kolmogorov_sf_series(lam):
    if lam <= 0:
        return 1.0
    return min(1.0, max(0.0, 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 10000))))


def test_random_samples_match_brute_force(spark):
    rnd = random.Random(11)
    b = [rnd.randint(0, 60) for _ in range(400)]
    c = [rnd.randint(10, 80) for _ in range(90)]
    t = feature_stats(spark, history(spark, b, c))["avg_price_5m"]
    ks, w1 = brute(np.array(b, float), np.array(c, float))
    assert t.ks == pytest.approx(ks, abs=1e-12) and t.wasserstein == pytest.approx(w1, abs=1e-9)
    lam = ks * math.sqrt(400 * 90 / 490)
    assert t.ks_p == pytest.approx(kolmogorov_sf_series(lam), abs=1e-9)


@pytest.mark.parametrize("lam", [0.05, 0.3, 0.8, 1.0, 1.17, 1.19, 2.0, 3.5])
def test_kolmogorov_tail(spark, lam):
    got = spark.range(1).select(drift.kolmogorov_sf(F.lit(lam)).alias("p")).first().p
    assert got == pytest.approx(kolmogorov_sf_series(lam), abs=1e-9)


@pytest.mark.parametrize("x,dof,want", [(3.841459, 1, 0.05), (5.991465, 2, 0.05), (7.814728, 3, 0.05),
                                        (9.487729, 4, 0.05), (1.0, 3, 0.801252)])
def test_chi_square_tail(spark, x, dof, want):
    got = spark.range(1).select(drift.chi2_sf(F.lit(x), F.lit(dof)).alias("p")).first().p
    assert got == pytest.approx(want, abs=2e-6)


def test_test_selection_and_frequency_tests(spark):
    b = [1, 2, 3] * 40
    t = feature_stats(spark, history(spark, b, [1, 2, 3] * 5))
    chosen = {r.feature: r for r in drift.chosen_test(
        drift.feature_tests(drift.long_values(drift.side_rows(history(spark, b, [1, 2, 3] * 5), AS_OF), ["as_of"]),
                            ["as_of"]), ["as_of"]).collect()}
    assert chosen["avg_price_5m"].test == "chisquare" and chosen["avg_price_5m"].score == 1.0
    assert not chosen["avg_price_5m"].drifted
    unseen = feature_stats(spark, history(spark, b, [1, 2, 9] * 5))["avg_price_5m"]
    assert unseen.chi_p == 0.0
    assert t["avg_price_5m"].js == pytest.approx(0.0, abs=1e-12)


def test_psi_example(spark):
    # Baseline split evenly over the two ends, current three quarters at the top.
    h = history(spark, [0] * 50 + [10] * 50, [0] * 25 + [10] * 75)
    p = {r.feature: r for r in drift.psi(drift.side_rows(h, AS_OF), ["as_of"]).collect()}
    assert p["avg_price_5m"].psi == pytest.approx(0.274653, abs=1e-6) and p["avg_price_5m"].alert


def test_planted_shift_is_flagged_and_identical_samples_are_not(spark):
    rnd = random.Random(3)
    base = [rnd.gauss(100, 5) for _ in range(300)]
    same = history(spark, base, base[:60])
    shifted = history(spark, base, [x + 20 for x in base[:60]])
    s_same = drift.summaries(drift.side_rows(same, AS_OF), ["as_of"]).first()
    s_shift = drift.summaries(drift.side_rows(shifted, AS_OF), ["as_of"]).first()
    assert s_same.status == "ok" and not s_same.drift_detected
    assert s_shift.drift_detected and s_shift.n_drifted_features == 5


def test_insufficient_data(spark):
    s = drift.summaries(drift.side_rows(history(spark, [1] * 100, [1] * 20), AS_OF), ["as_of"]).first()
    assert s.status == "insufficient_data" and s.drift_score == 0 and s.column_drift == {}


def test_shared_counts_equal_single_instants(spark, sf01):
    from tickwise.sources.tables import Tables
    h = Tables(spark, sf01).feature_log
    last = h.agg(F.max("computed_at")).first()[0].astimezone(timezone.utc)  # a window that ends on a row
    as_ofs = [AS_OF, AS_OF - timedelta(hours=2), AS_OF - timedelta(minutes=90), AS_OF - timedelta(hours=24, seconds=1), last]
    rows, values = (df.collect() for df in drift.counts_at(h, as_ofs))
    for as_of in as_ofs:
        side = drift.side_rows(h, as_of)
        own = lambda found, *names: {tuple(r[n] for n in names) for r in found if r.as_of.astimezone(timezone.utc) == as_of}
        one = drift.row_counts(side, ["as_of"]).collect()
        assert own(rows, "baseline_samples", "current_samples") == {(r.baseline_samples, r.current_samples) for r in one}
        names = ("feature", "value", "cb", "cc")
        one = drift.value_counts(drift.long_values(side, ["as_of"]), ["as_of"]).collect()
        assert own(values, *names) == {tuple(r[n] for n in names) for r in one}


def test_any_instant_is_stored_as_its_check_says(spark, sf01, tmp_path):
    as_of = AS_OF - timedelta(hours=11, minutes=30)
    stored = jobs.drift_report_store(spark, sf01, [as_of - timedelta(hours=1), as_of], str(tmp_path / "store")).first()
    check = jobs.drift_check(spark, sf01, as_of, str(tmp_path / "one"), str(tmp_path / "alerts")).first()
    assert check.status == "ok" and (stored.status, stored.drift_score, stored.drift_detected, stored.generated_at) == (
        check.status, check.drift_score, check.drift_detected, check.generated_at)


def test_trend_gives_the_checks_of_every_hour(spark, sf01):
    trend = jobs.drift_trend(spark, sf01).collect()
    assert len(trend) == 360
    drifted = {}
    for r in trend:
        drifted[r.as_of] = drifted.get(r.as_of, 0) + r.drifted
    assert drifted == {r.as_of: r.n_drifted_features for r in jobs.drift_backfill(spark, sf01).collect()}
    assert any(drifted.values())
    one = {r.feature: tuple(r) for r in jobs.column_drift(spark, sf01).collect()}
    assert {r.feature: (r.feature, r.test, r.score, r.drifted) for r in trend if r.as_of.astimezone(timezone.utc) == AS_OF} == one
    for r in trend:
        assert r.first_drifted_at == min((x.as_of for x in trend if x.feature == r.feature and x.drifted), default=None)


def test_verdict_cap_and_worst_feature(spark, sf01):
    columns = {r.feature: r for r in jobs.column_drift(spark, sf01).collect()}
    n = sum(r.drifted for r in columns.values())
    assert tuple(jobs.dataset_drift(spark, sf01).first()) == (n, 5, n / 5, n / 5 >= 0.5)
    worst = jobs.worst_feature(spark, sf01).first()
    assert worst.score == max(r.score for r in columns.values()) and columns[worst.feature].score == worst.score
    sides = {r.side: r.n_rows for r in jobs.drift_windows(spark, sf01).collect()}
    got = {r.side: r["count"] for r in jobs.drift_sample_cap(spark, sf01, cap=50).groupBy("side").count().collect()}
    assert got == {side: min(50, rows) for side, rows in sides.items() if rows}


def test_backfill_matches_single_checks(spark, sf01):
    back = {r.as_of: r for r in jobs.drift_backfill(spark, sf01).collect()}
    assert len(back) == 72
    for as_of in (AS_OF, AS_OF - timedelta(hours=5)):
        single = jobs.summary_at(spark, sf01, as_of).first()
        b = back[as_of.replace(tzinfo=None)] if as_of.replace(tzinfo=None) in back else back[as_of]
        assert (b.status, b.drift_score, b.baseline_samples, b.current_samples) == \
            (single.status, single.drift_score, single.baseline_samples, single.current_samples)
        assert b.column_drift == single.column_drift


def test_report_store(spark, tmp_path):
    store = str(tmp_path / "reports")
    assert jobs.latest_report(spark, store).first().status == "no_report"
    rows = spark.createDataFrame(
        [("ok", True, 0.6, 0.2, 3, 5, {"a": 1.0}, 200, 20, AS_OF),
         ("ok", False, 0.2, 0.2, 1, 5, {"a": 0.1}, 200, 20, AS_OF - timedelta(hours=1))],
        "status string, drift_detected boolean, drift_score double, threshold double, n_drifted_features int, "
        "n_total_features int, column_drift map<string,double>, baseline_samples bigint, current_samples bigint, "
        "generated_at timestamp")
    jobs.append_reports(spark, rows, store)
    jobs.append_reports(spark, rows.where(F.col("drift_score") == 0.6), store)
    assert spark.read.json(store).count() == 2
    latest = jobs.latest_report(spark, store).first()
    assert latest.drift_score == 0.6 and latest.drift_detected


def test_missing_values_grid(spark):
    h = history(spark, [1.0] * 5, []).withColumn("vwap_10m", F.lit(float("nan")))
    m = drift.missing_values(drift.side_rows(h, AS_OF), ["as_of"], spark.createDataFrame([(AS_OF,)], "as_of timestamp"))
    rows = {(r.side, r.feature): r for r in m.collect()}
    assert len(rows) == 10
    assert rows[("baseline", "vwap_10m")].n_missing == 5 and rows[("baseline", "vwap_10m")].missing_share == 1.0
    assert rows[("current", "vwap_10m")].n_rows == 0 and rows[("current", "vwap_10m")].missing_share is None
