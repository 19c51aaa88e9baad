"""Physical plans: shuffles of the flagship, pushdown and pruning, and no Python
outside the stateful and throttle operators."""

from tickwise.plans import drift, features, reporting, store


def physical(df) -> str:
    """The final physical plan (after adaptive re-planning) of an executed query."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    if "== Final Plan ==" in plan:
        plan = plan.split("== Final Plan ==", 1)[1].split("== Initial Plan ==", 1)[0]
    return plan


def test_feature_vector_plan(spark, sf001):
    plan = physical(features.feature_vector(spark, sf001))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    big = [line for line in plan.splitlines() if "Exchange hashpartitioning(symbol" in line
           and ("seg" in line or "part" in line)]
    # One shuffle of the ticks per stage: running maximum, then window sums.
    assert len(big) == 2, big


def test_scans_prune_and_push_down(spark, sf001):
    df = store.feature_history_scan(spark, sf001, symbols=["BTCUSDT"]).select("symbol", "avg_price_5m")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(symbol,BTCUSDT)" in plan
    assert "ReadSchema: struct<symbol:string,avg_price_5m:double>" in plan
    drift_plan = drift.drift_windows(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(computed_at,2026-03-03 00:00:00.0)" in drift_plan
    assert "ReadSchema: struct<computed_at:timestamp>" in drift_plan


def test_recent_history_limits_before_the_shuffle(spark, sf001):
    plan = physical(reporting.recent_history(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_no_cartesian_products(spark, sf001):
    from tickwise.plans import lifecycle
    for df in (drift.drift_windows(spark, sf001), lifecycle.promotion_gate(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
