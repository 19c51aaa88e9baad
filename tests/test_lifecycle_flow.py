"""Retraining registers a version, requests its stage, and scoring follows it."""

from pyspark.sql import functions as F

from tickwise.operators import lifecycle
from tickwise.operators.registry import Registry
from tickwise.plans import serving, training
from tickwise.sources.tables import Tables


def test_training_run_registers_and_scoring_follows(spark, sf01, tmp_path):
    reg = str(tmp_path / "registry")
    run = training.training_run(spark, sf01, registry=reg).first()
    assert run.version == 37 and run.n_train + run.n_test == training.class_balance(spark, sf01).first().n_samples
    assert run.champion_version == 33 and 0.0 <= run.auc <= 1.0
    assert run.promoted == (run.improvement >= 0)
    r = Registry(spark, reg)
    assert any(len(nodes) > 1 for nodes in r.load_model(37, Tables(spark, sf01).model_trees).trees)
    versions, changes, stages = training.current_stages(spark, sf01, r)
    stage = {x.version: x.stage for x in stages.collect()}
    assert stage[37] == ("Production" if run.promoted else "Staging")
    if run.promoted:
        assert stage[33] == "Archived"
    preds = serving.batch_predict(spark, sf01, registry=reg, out=str(tmp_path / "bp"))
    expected = "v37" if run.promoted else "v33"
    assert preds.where(F.col("model_ver") != expected).count() == 0
    listing = lifecycle.production_listing(versions, stages)
    assert lifecycle.validate_serving(listing) == (37 if run.promoted else 33)
