"""The direction model: fitting, saved trees and what scoring does with them."""

from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from tickwise.operators import scoring, training as trees
from tickwise import schemas
from tickwise.operators.lifecycle import NoProductionModel, validate_serving
from tickwise.operators.registry import Registry
from tickwise.plans import lifecycle, serving, store, training
from tickwise.session import REGISTRY_SETTING
from tickwise.sources.tables import Tables


def _rows(spark, label, n=4000, seed=0):
    """Made-up rows with two features that matter together and one that doesn't."""
    random = np.random.default_rng(seed)
    data = pd.DataFrame(random.normal(size=(n, 3)), columns=["a", "b", "c"])
    return spark.createDataFrame(data.assign(label=label(data, random).astype(int)))


def _either(data, _):
    return (data.a > 0) ^ (data.b > 0.3)


def test_trees_learn_an_interaction_and_score_like_the_fitted_model(spark, monkeypatch):
    fitted, keep = [], trees.stored_trees
    monkeypatch.setattr(trees, "stored_trees", lambda s, model, rounds, f: fitted.append(model) or keep(s, model, len(model.treeWeights), f))
    model = trees.fit(_rows(spark, _either), trees.BoostingParams(rounds=25, learning_rate=0.3), ("a", "b", "c"))
    new = _rows(spark, _either, seed=1)
    theirs = fitted[0].transform(new.withColumn("features", array_to_vector(F.array("a", "b", "c"))))
    both = scoring.model_probability(model, theirs, ("a", "b", "c")).select(
        "label", "p_up", vector_to_array("probability")[1].alias("p")).toPandas()
    assert np.allclose(both.p_up, both.p, atol=1e-12)
    assert ((both.p_up > 0.5) == both.label).mean() > 0.95
    shares = dict(model.importances(("a", "b", "c")))
    assert abs(sum(shares.values()) - 1) < 1e-9 and shares["c"] < 0.05


def test_the_rounds_end_after_the_patience():
    assert trees.best_round([3, 2, 1, 2, 2, 0], 2) == (3, True)
    assert trees.best_round([3, 2, 1, 2, 2, 0], 3) == (6, False)
    assert trees.best_round([1.0], 5) == (1, False)


def test_noise_ends_the_rounds_early(spark):
    noise = _rows(spark, lambda data, random: random.integers(0, 2, len(data)), n=1500)
    params = trees.BoostingParams(patience=4)
    model = trees.fit(noise, params, ("a", "b", "c"))
    assert len(model.trees) + params.patience <= model.rounds_run < params.rounds


def test_a_model_that_keeps_improving_is_fitted_in_full_only_once(spark, monkeypatch):
    fits = []

    class Recorded(trees.GBTClassifier):
        def fit(self, rows):
            fits.append((self.getMaxIter(), rows.rdd.getNumPartitions()))
            return super().fit(rows)

    monkeypatch.setattr(trees, "GBTClassifier", Recorded)
    params = trees.BoostingParams(rounds=16, patience=2, partitions=2, rows_per_partition=1000)
    model = trees.fit(_rows(spark, _either), params, ("a", "b", "c"))
    assert len(model.trees) == 16
    assert fits == [(3, 4), (16, 4)]


def test_leaves_keep_their_least_rows(spark):
    params = trees.BoostingParams(rounds=2, min_rows_per_leaf=200, validation_share=0.0)
    assert all(len(t) == 1 for t in trees.fit(_rows(spark, _either, n=300), params, ("a", "b", "c")).trees)


def test_classifier_gives_each_test_row_a_probability(spark, sf001):
    out = training.train_classifier(spark, sf001).toPandas()
    assert len(out) and out.probability.between(0, 1).all()
    again = training.train_classifier(spark, sf001).toPandas()
    assert sorted(out.probability) == sorted(again.probability)


def test_model_score_walks_the_saved_production_trees(spark, sf001):
    version, model = serving.production_trees(spark, sf001)
    got = serving.model_score(spark, sf001).toPandas()
    assert set(got.model_version) == {f"v{version}"}
    raw = {r.request_id: r for r in serving.scored_requests(spark, sf001).collect()}
    nodes_of = [t.nodes for t in Tables(spark, sf001).model_trees.where(f"version = {version}").collect()]
    for row in got.head(40).itertuples():
        total = 0.0
        for nodes in nodes_of:
            node = nodes[0]
            while node.feature:
                node = nodes[node.left if float(raw[row.request_id][node.feature]) <= node.threshold else node.right]
            total += node.value
        assert abs(row.probability - 1 / (1 + np.exp(-total))) <= 5.001e-5


def test_one_class_is_reported_and_not_trained_on(spark, tmp_path, monkeypatch, sf001):
    # Prices that only fall are made up so that every label is DOWN.
    t = Tables(spark, sf001)
    rows = t.feature_log.where("symbol = 'BTCUSDT'").selectExpr("* except(avg_price_5m)", "1e6 - unix_seconds(computed_at) / 1e4 avg_price_5m")
    rows.dropDuplicates(["computed_at"]).write.parquet(str(tmp_path / "feature_log.parquet"))
    for name in ("model_versions", "stage_changes"):
        getattr(t, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    monkeypatch.setattr(trees, "fit", lambda *a, **k: pytest.fail("trained on one class"))
    run = training.training_run(spark, str(tmp_path), registry=str(tmp_path / "registry")).first()
    assert run.auc is None and not run.promoted
    assert spark.read.parquet(str(tmp_path / "registry/runs")).first().status == "insufficient_data"


def test_without_a_production_version_the_listing_fails_and_the_rule_scores(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    for name in ("model_versions", "feature_log", "score_requests", "model_trees"):
        getattr(t, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    t.stage_changes.limit(0).write.parquet(str(tmp_path / "stage_changes.parquet"))
    with pytest.warns(UserWarning, match="no model version is in Production"):
        listing = lifecycle.production_model(spark, str(tmp_path), checks=str(tmp_path / "checks"))
    assert listing.count() == t.model_versions.count() and not listing.where("serving").count()
    assert [r.valid for r in spark.read.parquet(str(tmp_path / "checks")).collect()] == [False]
    with pytest.raises(NoProductionModel):
        validate_serving(listing)
    assert {r.model_version for r in serving.model_score(spark, str(tmp_path)).collect()} == {"fallback-v0"}


def test_the_setting_lets_scoring_find_a_trained_model(spark, sf001, tmp_path):
    before = set(r.model_version for r in serving.model_score(spark, sf001).select("model_version").distinct().collect())
    spark.conf.set(REGISTRY_SETTING, str(tmp_path / "registry"))
    try:
        run = training.training_run(spark, sf001, params=trees.BoostingParams(rounds=2)).first()
        Registry(spark, str(tmp_path / "registry")).request_stage(Tables(spark, sf001).stage_changes, run.version, "Production", datetime(2026, 3, 6))
        assert {r.model_ver for r in serving.batch_predict(spark, sf001).collect()} == {f"v{run.version}"}
    finally:
        spark.conf.unset(REGISTRY_SETTING)
    assert {r.model_version for r in serving.model_score(spark, sf001).collect()} == before


def test_both_models_are_rescored_on_rows_unseen_by_either(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    for name in ("feature_log", "stage_changes", "model_trees"):
        getattr(t, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    # Models are made up to be as old as the middle of the history, so that half of it is unseen.
    made = datetime(2026, 3, 3, 12, tzinfo=timezone.utc)
    t.model_versions.withColumn("creation_timestamp", F.lit(int(made.timestamp() * 1000))).write.parquet(
        str(tmp_path / "model_versions.parquet"))
    got = lifecycle.champion_rescore(spark, str(tmp_path)).first()
    unseen = training.direction_label(spark, sf001).where(F.col("computed_at") > F.lit(made)).toPandas()
    assert got.n_rows == len(unseen) and got.promote == (got.improvement >= 0)
    for version, auc in ((got.champion_version, got.champion_auc), (got.challenger_version, got.challenger_auc)):
        model = Registry(spark, str(tmp_path / "none")).load_model(version, t.model_trees)
        score = model.raw_score({f: unseen[f].to_numpy(float) for f in schemas.MODEL_FEATURES})
        up, down = score[unseen.label == 1], score[unseen.label == 0]
        assert auc == pytest.approx(((up[:, None] > down).mean() + (up[:, None] == down).mean() / 2), abs=1e-9)


def test_a_history_without_a_feature_is_refused(spark, sf001, tmp_path):
    Tables(spark, sf001).feature_log.drop("vwap_10m").write.parquet(str(tmp_path / "feature_log.parquet"))
    with pytest.raises(ValueError, match="vwap_10m"):
        store.feature_view_select(spark, str(tmp_path))


def test_a_large_training_set_is_grouped_without_losing_rows(spark, monkeypatch):
    weights = []

    class Recorded(trees.GBTClassifier):
        def fit(self, rows):
            weights.append((rows.count(), rows.agg(F.sum("weight")).first()[0]))
            return super().fit(rows)

    monkeypatch.setattr(trees, "GBTClassifier", Recorded)
    # Made-up values, rounded so that many rows share their bins; -0.0 is among them.
    rows = _rows(spark, _either, n=20_000).select(*(F.round(c, 0).alias(c) for c in "abc"), "label")
    # Without draws, both models see the same rows in each round.
    every = {"rounds": 10, "validation_share": 0.0, "row_sampling": 1.0, "feature_sampling": 1.0}
    model = trees.fit(rows, trees.BoostingParams(partitions=2, rows_per_partition=1000, **every), ("a", "b", "c"))
    groups, total = weights[0]
    assert groups < 2000 and total == pytest.approx(20_000)
    single = trees.fit(rows, trees.BoostingParams(**every), ("a", "b", "c"))
    one, other = (scoring.model_probability(m, rows, ("a", "b", "c")).toPandas().p_up for m in (model, single))
    assert one.std() > 0.1 and (one - other).abs().mean() < 0.005


def test_classifier_trained_on_groups_gives_each_test_row_a_probability(spark, sf001, monkeypatch):
    keep, calls = trees._grouped, []
    monkeypatch.setattr(trees, "_grouped", lambda *a: calls.append(a) or keep(*a))
    params = trees.BoostingParams(rounds=3, partitions=1, rows_per_partition=100)
    out, again = (training.train_classifier(spark, sf001, params).toPandas() for _ in range(2))
    test = training.stratified_split(spark, sf001).where("split = 'test'").count()
    assert len(calls) == 2 and len(out) == test and out.probability.between(0, 1).all()
    assert out.probability.nunique() > 1 and sorted(out.probability) == sorted(again.probability)


def test_groups_keep_the_least_rows_of_a_leaf(spark):
    rows = _rows(spark, _either, n=3000).select(F.round("a", 0).alias("a"), "label")
    few = trees.BoostingParams(rounds=2, min_rows_per_leaf=1600, validation_share=0.0, partitions=1, rows_per_partition=1000)
    assert all(len(t) == 1 for t in trees.fit(rows, few, ("a",)).trees)
