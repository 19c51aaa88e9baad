"""Bulk scoring jobs: validation, online features, model or rule, prediction log."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise import schemas
from tickwise.operators import scoring, store
from tickwise.operators.registry import Registry
from tickwise.plans.training import current_stages
from tickwise.session import job_folder, registry_folder
from tickwise.sources import sinks
from tickwise.sources.tables import Tables

PREDICTION_COLS = ["symbol", "prediction", "confidence", "probability", "model_ver", "latency_ms", "logged_at"]


def scored_requests(spark: SparkSession, folder: str, whitelist=schemas.DEFAULT_WHITELIST,
                    rejects: str | None = None) -> DataFrame:
    """Valid requests with their online features (rejects written aside)."""
    t = Tables(spark, folder)
    v = store.validate_symbols(t.score_requests, whitelist)
    if rejects:
        v.where(~F.col("valid")).drop("symbol_norm", "valid").write.mode("overwrite").parquet(rejects)
    valid = v.where("valid").select("request_id", "requested_at", F.col("symbol_norm").alias("symbol_in"))
    history = t.feature_log.where(F.col("symbol").isin(*whitelist))  # no other symbol is asked for
    looked = store.online_features_at(valid, history, F.col("symbol_in"))
    return looked.drop("symbol_in").withColumnRenamed("symbol_key", "symbol")


def rule_score(spark: SparkSession, folder: str, whitelist=schemas.DEFAULT_WHITELIST) -> DataFrame:
    """Momentum-rule predictions for valid requests, with the served feature map."""
    r = scoring.rule_calls(scored_requests(spark, folder, whitelist))
    return r.select("request_id", "symbol", "prediction", "confidence", "probability",
                    scoring.served_feature_map().alias("features"),
                    F.lit(scoring.FALLBACK_VERSION).alias("model_version"))


def production_version(spark: SparkSession, folder: str, registry: Registry | None = None) -> int | None:
    _, _, stages = current_stages(spark, folder, registry)
    row = stages.where(F.col("stage") == "Production").select("version").first()
    return int(row["version"]) if row else None


def production_trees(spark: SparkSession, folder: str, registry: Registry | None = None):
    """The Production version and its saved trees; ``(None, None)`` when none can serve.

    Versions, stage changes and trees are those of the folder's tables, with
    what later training runs added to ``registry``.
    """
    version = production_version(spark, folder, registry)
    if version is None:
        return None, None
    model = (registry or Registry(spark, job_folder(spark, "registry"))).load_model(version, Tables(spark, folder).model_trees)
    return (version, model) if model else (None, None)


def _model_calls(scored: DataFrame, model, version: int) -> DataFrame:
    p = scoring.model_probability(model, scored)
    return scoring.calls_from_probability(p, F.col("p_up")).withColumn(
        "model_ver", F.lit(f"v{version}"))


def model_score(spark: SparkSession, folder: str, registry: str | None = None,
                whitelist=schemas.DEFAULT_WHITELIST) -> DataFrame:
    """Predictions of the Production classifier on the requests' online features."""
    registry = registry_folder(spark, registry)
    version, model = production_trees(spark, folder, Registry(spark, registry) if registry else None)
    if model is None:
        return rule_score(spark, folder, whitelist)
    calls = _model_calls(scored_requests(spark, folder, whitelist), model, version)
    return calls.select("request_id", "symbol", "prediction", "confidence", "probability",
                        scoring.served_feature_map().alias("features"),
                        F.col("model_ver").alias("model_version"))


def predictions(spark: SparkSession, folder: str, registry: Registry | None,
                whitelist=schemas.DEFAULT_WHITELIST, rejects: str | None = None) -> DataFrame:
    """Model predictions when the Production model loads, else the rule.

    Bulk scoring has no per-request latency; ``latency_ms`` records the
    measured time to resolve and load the model for this run (0 for the rule).
    """
    scored = scored_requests(spark, folder, whitelist, rejects)
    started = time.perf_counter()
    version, model = production_trees(spark, folder, registry)
    if model is not None:
        calls = _model_calls(scored, model, version)
        latency = (time.perf_counter() - started) * 1000.0
    else:
        calls = scoring.rule_calls(scored).withColumn("model_ver", F.lit(scoring.FALLBACK_VERSION))
        latency = 0.0
    return calls.select("request_id", "symbol", "prediction", "confidence", "probability", "model_ver",
                        F.lit(max(latency, 0.0)).alias("latency_ms"),
                        F.col("requested_at").alias("logged_at"))


def append_prediction_log(spark: SparkSession, preds: DataFrame, path: str) -> DataFrame:
    """Append predictions to the log table once per request.

    The table keeps ``request_id``, so a rerun appends only requests it does not
    hold yet.
    """
    rows = preds.select("request_id", *PREDICTION_COLS)
    sinks.append_new(rows, path, "request_id")
    return spark.read.schema(rows.schema).parquet(path)


def prediction_log_sink(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append rule-scored predictions to the prediction log (idempotent on rerun)."""
    rule = scoring.rule_calls(scored_requests(spark, folder)).select(
        "request_id", "symbol", "prediction", "confidence", "probability",
        F.lit(scoring.FALLBACK_VERSION).alias("model_ver"), F.lit(0.0).alias("latency_ms"),
        F.col("requested_at").alias("logged_at"))
    written = append_prediction_log(spark, rule, out or job_folder(spark, "prediction_log"))
    return written.select(*PREDICTION_COLS)


def batch_predict(spark: SparkSession, folder: str, registry: str | None = None,
                  out: str | None = None, whitelist=schemas.DEFAULT_WHITELIST) -> DataFrame:
    """Bulk prediction: validate, look up online features, score with the
    Production model (or the rule when none loads), log every prediction and
    count predictions per symbol and direction.

    Writes under one job folder: ``rejects/``, ``prediction_log/`` and
    ``prediction_counts/``. Returns the predictions logged by this run.
    """
    root = out or job_folder(spark, "batch_predict")
    registry = registry_folder(spark, registry)
    reg = Registry(spark, registry) if registry else None
    preds = predictions(spark, folder, reg, whitelist, rejects=f"{root}/rejects").checkpoint()
    append_prediction_log(spark, preds, f"{root}/prediction_log")
    (preds.groupBy("symbol", "prediction").count().withColumnRenamed("count", "predictions")
     .write.mode("overwrite").parquet(f"{root}/prediction_counts"))
    return preds
