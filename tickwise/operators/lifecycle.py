"""Model registry lifecycle: stage replay, production pick and promotion gate.

Replay rule: changes apply in ``change_id`` order. A change is accepted when
its capitalised stage (first character upper, rest lower, nothing trimmed)
is one of Production, Staging, Archived, None and its version is
registered. An accepted change sets its version's stage; a change to
Production also archives every other version then in Production.

This is evaluated without a sequential loop: a version's final stage is its
last accepted stage, except that a last stage of Production is Archived if
any accepted Production change follows it (that promotion archived it, and
its ``since`` is the first such promotion).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

STAGES = ("Production", "Staging", "Archived", "None")


def capitalise(text: Column) -> Column:
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substring(text, 2, 1 << 30)))


def classify_changes(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """Each change with ``stage_cap``, ``accepted`` and ``reason`` (null when accepted)."""
    known = versions.select("version").distinct().withColumn("__known", F.lit(True))
    c = changes.withColumn("stage_cap", capitalise(F.col("stage"))).join(known, "version", "left")
    reason = (F.when(~F.col("stage_cap").isin(list(STAGES)) | F.col("stage_cap").isNull(), "invalid_stage")
              .when(F.col("__known").isNull(), "unknown_version"))
    return c.withColumn("reason", reason).withColumn("accepted", reason.isNull()).drop("__known")


def replay_stages(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """``version, stage, since, accepted`` for every registered version."""
    c = classify_changes(changes, versions).where("accepted")
    # The registry log is small (one row per stage request), so a global
    # window over change_id is cheap.
    later_promo = Window.orderBy("change_id").rowsBetween(1, Window.unboundedFollowing)
    promo = F.when(F.col("stage_cap") == "Production", F.struct("change_id", "changed_at"))
    c = c.withColumn("__next_promo", F.min(promo).over(later_promo))
    last = (c.groupBy("version")
            .agg(F.max_by(F.struct("stage_cap", "changed_at", "__next_promo"), F.col("change_id")).alias("l"),
                 F.count(F.lit(1)).alias("accepted")))
    archived = (F.col("l.stage_cap") == "Production") & F.col("l.__next_promo").isNotNull()
    last = last.select(
        "version",
        F.when(archived, "Archived").otherwise(F.col("l.stage_cap")).alias("stage"),
        F.when(archived, F.col("l.__next_promo.changed_at")).otherwise(F.col("l.changed_at")).alias("since"),
        "accepted")
    return (versions.select("version").distinct().join(last, "version", "left")
            .select("version", F.coalesce("stage", F.lit("None")).alias("stage"), "since",
                    F.coalesce("accepted", F.lit(0).cast("long")).alias("accepted")))


def production_listing(versions: DataFrame, stages: DataFrame) -> DataFrame:
    """Versions newest first with stage, run id, creation time, AUC and ``serving``."""
    return (versions.join(stages.select("version", "stage"), "version", "left")
            .select("version", F.coalesce("stage", F.lit("None")).alias("stage"), "run_id",
                    F.timestamp_millis("creation_timestamp").alias("created_at"), "roc_auc",
                    (F.col("stage") == "Production").alias("serving"))
            .orderBy(F.desc("version")))


class NoProductionModel(RuntimeError):
    pass


def validate_serving(listing: DataFrame) -> int:
    """The Production version; raises ``NoProductionModel`` when there is none."""
    rows = listing.where("serving").select("version").limit(2).collect()
    if not rows:
        raise NoProductionModel("no model version is in Production")
    if len(rows) > 1:
        raise NoProductionModel("more than one model version is in Production")
    return int(rows[0]["version"])


def promotion_decision(versions: DataFrame, stages: DataFrame, threshold: float = 0.0) -> DataFrame:
    """One row: challenger (highest READY version) against the Production champion."""
    v = versions.join(stages.select("version", "stage"), "version", "left")
    entry = F.struct("version", "roc_auc")
    j = v.agg(
        F.max_by(F.when(F.col("status") == "READY", entry), F.when(F.col("status") == "READY", F.col("version")))
        .alias("c"),
        F.max_by(F.when(F.col("stage") == "Production", entry),
                 F.when(F.col("stage") == "Production", F.col("version"))).alias("p"))
    champ_version = F.when(F.col("p.version") != F.col("c.version"), F.col("p.version"))
    champ_auc = F.coalesce(F.when(champ_version.isNotNull(), F.col("p.roc_auc")), F.lit(0.0))
    chall_auc = F.coalesce(F.col("c.roc_auc"), F.lit(0.0))
    return j.select(F.col("c.version").alias("challenger_version"), chall_auc.alias("challenger_auc"),
                    champ_version.alias("champion_version"), champ_auc.alias("champion_auc"),
                    (chall_auc - champ_auc).alias("improvement"),
                    F.when(chall_auc - champ_auc >= threshold, "Production").otherwise("Staging")
                    .alias("decision"))
