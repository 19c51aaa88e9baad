"""Model registry jobs: stage replay, production listing and the promotion gate."""

from __future__ import annotations

import warnings
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise.operators import evaluation, labels, lifecycle, scoring
from tickwise.operators.registry import Registry
from tickwise.session import job_folder
from tickwise.sources.tables import Tables


def stage_history(spark: SparkSession, folder: str, rejects: str | None = None) -> DataFrame:
    """Each registered version's stage after replaying the stage requests.

    Rejected requests (invalid stage text or unregistered version) are
    written with their reason to ``rejects``.
    """
    t = Tables(spark, folder)
    (lifecycle.classify_changes(t.stage_changes, t.model_versions).where(~F.col("accepted"))
     .select("change_id", "version", "stage", "changed_at", "reason")
     .write.mode("overwrite").parquet(rejects or job_folder(spark, "stage_rejects")))
    return lifecycle.replay_stages(t.stage_changes, t.model_versions)


def production_model(spark: SparkSession, folder: str, checks: str | None = None) -> DataFrame:
    """Versions newest first with ``serving`` marking the single Production one.

    The listing is validated: a row with ``valid`` and, if no version is in
    Production, the ``reason`` is appended to the table ``checks``, and a warning
    is given. The rows come back either way.
    """
    t = Tables(spark, folder)
    listing = lifecycle.production_listing(t.model_versions,
                                           lifecycle.replay_stages(t.stage_changes, t.model_versions))
    try:
        lifecycle.validate_serving(listing)
        reason = None
    except lifecycle.NoProductionModel as error:
        reason = str(error)
        warnings.warn(reason, stacklevel=2)
    spark.createDataFrame([(datetime.now(timezone.utc), reason is None, reason)],
                          "checked_at timestamp, valid boolean, reason string").write.mode("append").parquet(
        checks or job_folder(spark, "production_checks", "shared"))
    return listing


def promotion_gate(spark: SparkSession, folder: str, threshold: float = 0.0) -> DataFrame:
    """Production or Staging for the newest ready version against the champion."""
    t = Tables(spark, folder)
    stages = lifecycle.replay_stages(t.stage_changes, t.model_versions)
    return lifecycle.promotion_decision(t.model_versions, stages, threshold)


def champion_rescore(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the Production model and the newest ready one by AUC on rows that neither was trained on.

    Stored AUCs come from different test sets. Here both models score all
    labelled rows that are later than the creation of both, and the challenger
    should be promoted if it is at least as good. An AUC is null without both
    labels, without a champion or without saved trees, and then counts as 0.
    """
    t = Tables(spark, folder)
    pair = lifecycle.promotion_decision(t.model_versions, lifecycle.replay_stages(t.stage_changes, t.model_versions)).first()
    compared = {"champion": pair.champion_version, "challenger": pair.challenger_version}
    known = [v for v in compared.values() if v is not None]
    made = t.model_versions.where(F.col("version").isin(known)).agg(F.max("creation_timestamp")).first()[0]
    later = F.unix_micros("computed_at") > F.lit(made) * 1000 if made is not None else F.lit(True)
    unseen = labels.direction_labels(t.feature_log).where(later).checkpoint()
    registry = Registry(spark, job_folder(spark, "registry"))
    auc = {}
    for role, version in compared.items():
        model = registry.load_model(version, t.model_trees) if version is not None else None
        auc[role] = (evaluation.roc_auc(scoring.model_probability(model, unseen), score="p_up").first() or [None])[0] if model else None
    gain = (auc["challenger"] or 0.0) - (auc["champion"] or 0.0)
    return spark.createDataFrame(
        [(compared["champion"], auc["champion"], compared["challenger"], auc["challenger"], unseen.count(), gain, gain >= 0)],
        "champion_version bigint, champion_auc double, challenger_version bigint, challenger_auc double, n_rows bigint, "
        "improvement double, promote boolean")
