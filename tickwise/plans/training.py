"""Label, split, train, evaluate and gate the direction classifier."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickwise import schemas
from tickwise.functions.timeparse import utc_date
from tickwise.operators import evaluation, labels, lifecycle, scoring, split, training
from tickwise.operators.registry import Registry
from tickwise.session import job_folder, registry_folder
from tickwise.sources.tables import Tables

SPLIT_HASH_COLS = ["symbol", "computed_at", *schemas.MODEL_FEATURES, "next_avg_price", "label"]


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return labels.direction_labels(Tables(spark, folder).feature_log)


def next_avg_price(spark: SparkSession, folder: str) -> DataFrame:
    """Each history row with the next emitted row's 5-minute mean price."""
    h = Tables(spark, folder).feature_log.select("symbol", "computed_at", "avg_price_5m")
    return labels.next_avg_price(h)


def direction_label(spark: SparkSession, folder: str) -> DataFrame:
    """UP (1) when the symbol's next 5-minute mean price is higher, else DOWN (0)."""
    return _labels(spark, folder)


def training_order(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Labelled rows numbered in time order, written for export and read back."""
    ordered = labels.number_in_time_order(_labels(spark, folder)).select("pos", "symbol", "computed_at", "label")
    path = out or job_folder(spark, "training_set")
    ordered.repartitionByRange("pos").sortWithinPartitions("pos").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Number of labelled rows and the share labelled UP."""
    return _labels(spark, folder).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.coalesce(F.sum("label"), F.lit(0)).cast("long").alias("n_up"),
        F.avg(F.col("label").cast("double")).alias("up_share"))


def stratified_split(spark: SparkSession, folder: str, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Seeded 80/20 split that keeps each label's share."""
    return (split.stratified_split(_labels(spark, folder), seed=seed, test_share=test_share,
                                   hash_cols=SPLIT_HASH_COLS)
            .select("symbol", "computed_at", "label", "split"))


def _rule_rows(spark: SparkSession, folder: str) -> DataFrame:
    lab = _labels(spark, folder)
    return lab.withColumn("predicted", (F.col("momentum_1m") >= 0).cast("int"))


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, precision, recall and F1 for UP of the momentum rule."""
    return evaluation.confusion_metrics(_rule_rows(spark, folder))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """AUC of the momentum rule's UP probability against the labels."""
    lab = _labels(spark, folder).withColumn("score", scoring.rule_probability(F.col("momentum_1m")))
    return evaluation.roc_auc(lab)


def rule_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and UTC day: how often the momentum rule calls the next move."""
    r = _rule_rows(spark, folder).withColumn("trade_date", utc_date(F.col("computed_at")))
    return (r.groupBy("symbol", "trade_date")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("predicted") == F.col("label")).alias("hits"),
                 F.avg(F.col("label").cast("double")).alias("up_share"),
                 F.avg(F.col("predicted").cast("double")).alias("predicted_up_share"))
            .select("symbol", "trade_date", "n", "hits", (F.col("hits") / F.col("n")).alias("accuracy"),
                    "up_share", "predicted_up_share"))


def _split_rows(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return split.stratified_split(_labels(spark, folder), seed=seed, hash_cols=SPLIT_HASH_COLS)


def fitted_classifier(spark: SparkSession, folder: str, params: training.BoostingParams):
    """Split rows and a classifier fitted on the folder's current training rows."""
    rows = _split_rows(spark, folder, params.seed).checkpoint()
    return rows, training.fit(rows.where(F.col("split") == "train"), params)


def train_classifier(spark: SparkSession, folder: str,
                     params: training.BoostingParams = training.BoostingParams(),
                     out: str | None = None) -> DataFrame:
    """Fit the boosted trees on the train split; UP probability of each test row.

    The fitted model is saved under ``out``.
    """
    rows, model = fitted_classifier(spark, folder, params)
    Registry(spark, out or job_folder(spark, "direction_model")).save_model(0, model)
    test = scoring.model_probability(model, rows.where(F.col("split") == "test"))
    return test.select("symbol", "computed_at", "label", F.col("p_up").alias("probability"))


def feature_importance(spark: SparkSession, folder: str,
                       params: training.BoostingParams = training.BoostingParams()) -> DataFrame:
    """Relative importance of each model feature in the fitted classifier."""
    _, model = fitted_classifier(spark, folder, params)
    df = spark.createDataFrame(model.importances(), "feature string, importance double")
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("feature")))
    return df.withColumn("importance_rank", rank.cast("int"))


def current_stages(spark: SparkSession, folder: str, registry: Registry | None = None):
    t = Tables(spark, folder)
    versions = registry.versions(t.model_versions) if registry else t.model_versions
    changes = registry.stage_changes(t.stage_changes) if registry else t.stage_changes
    return versions, changes, lifecycle.replay_stages(changes, versions)


def training_run(spark: SparkSession, folder: str, registry: str | None = None,
                 params: training.BoostingParams = training.BoostingParams(),
                 now: datetime | None = None) -> DataFrame:
    """Daily retraining, end to end, as one batch job.

    Labels the history, splits it, fits, measures AUC and accuracy on the
    test split, compares with the Production champion, saves the model
    under a new version, registers it, requests Production (archiving the
    previous one by the replay rule) or Staging, and appends a run row, all in
    ``registry``. Without one, the setting ``spark.tickwise.registry`` names it,
    and scoring jobs then find the new version; otherwise it is a fresh folder.
    """
    reg = Registry(spark, registry_folder(spark, registry) or job_folder(spark, "registry"))
    versions, changes, stages = current_stages(spark, folder, reg)
    run_id = uuid.uuid4().hex
    now = now or datetime.now(timezone.utc)
    rows = _split_rows(spark, folder, params.seed).checkpoint()
    counts = rows.agg(F.count_if(F.col("split") == "train").alias("n_train"),
                      F.count_if(F.col("split") == "test").alias("n_test"),
                      F.avg(F.col("label").cast("double")).alias("up_share"),
                      F.countDistinct("label").alias("n_classes")).first()
    version = int(versions.agg(F.max("version")).first()[0] or 0) + 1
    champ = stages.where(F.col("stage") == "Production").join(versions, "version") \
        .select("version", "roc_auc").first()
    champion_version = int(champ["version"]) if champ else None
    champion_auc = float(champ["roc_auc"]) if champ and champ["roc_auc"] is not None else 0.0
    schema = ("run_id string, version bigint, n_train bigint, n_test bigint, up_share double, auc double, "
              "accuracy double, champion_version bigint, champion_auc double, improvement double, "
              "promoted boolean")
    if counts["n_classes"] is None or counts["n_classes"] < 2 or counts["n_test"] == 0:
        run = spark.createDataFrame([(run_id, version, counts["n_train"], counts["n_test"], counts["up_share"],
                                      None, None, champion_version, champion_auc, None, False)], schema)
        reg.append_run(_run_record(run, "insufficient_data", params))
        return run
    model = training.fit(rows.where(F.col("split") == "train"), params)
    test = scoring.model_probability(model, rows.where(F.col("split") == "test"))
    auc = evaluation.roc_auc(test.withColumnRenamed("p_up", "score")).first()["auc"]
    calls = evaluation.confusion_metrics(test.withColumn("predicted", (F.col("p_up") >= 0.5).cast("int"))).first()
    accuracy = calls["accuracy"]
    improvement = (auc or 0.0) - champion_auc
    promoted = improvement >= 0
    reg.save_model(version, model)
    reg.register_version({"version": version, "run_id": run_id,
                          "creation_timestamp": int(now.timestamp() * 1000), "status": "READY",
                          "roc_auc": auc, "accuracy": accuracy,
                          "n_samples": int(counts["n_train"] + counts["n_test"])})
    reg.request_stage(changes, version, "Production" if promoted else "Staging", now)
    run = spark.createDataFrame([(run_id, version, counts["n_train"], counts["n_test"], counts["up_share"],
                                  auc, accuracy, champion_version, champion_auc, improvement, promoted)], schema)
    reg.append_run(_run_record(run, "ok", params, calls.asDict(), dict(model.importances())))
    return run


def _run_record(run: DataFrame, status: str, params: training.BoostingParams, metrics: dict | None = None,
                importances: dict[str, float] | None = None) -> DataFrame:
    """A run's row in the run table: its result, settings, further metrics and importances."""
    more = {name: F.lit((metrics or {}).get(name)).cast("double") for name in ("precision_up", "recall_up", "f1_up")}
    pairs = [F.lit(x) for pair in (importances or {}).items() for x in pair]
    shares = F.create_map(*pairs) if pairs else F.lit(None)
    return run.withColumns({**more, "importances": shares.cast("map<string,double>"), "status": F.lit(status),
                            "params": F.lit(repr(params))})


# DuckDB statements of the labelled training rows and the rule's metrics.
NEXT_AVG_PRICE_SQL = """
SELECT symbol, computed_at, avg_price_5m,
       lead(avg_price_5m) OVER (PARTITION BY symbol ORDER BY computed_at) AS next_avg_price
FROM feature_log
"""

DIRECTION_LABEL_SQL = """
SELECT symbol, computed_at, avg_price_5m, momentum_1m, vwap_10m, volatility_10m, trade_count_5m,
       next_avg_price, (next_avg_price > avg_price_5m)::INTEGER AS label
FROM (""" + NEXT_AVG_PRICE_SQL.replace("SELECT symbol, computed_at, avg_price_5m,",
                                       "SELECT symbol, computed_at, avg_price_5m, momentum_1m, vwap_10m, "
                                       "volatility_10m, trade_count_5m,") + """)
WHERE avg_price_5m IS NOT NULL AND next_avg_price IS NOT NULL
"""

CLASS_BALANCE_SQL = """
SELECT count(*) AS n_samples, coalesce(sum(label), 0)::BIGINT AS n_up, avg(label::DOUBLE) AS up_share
FROM (""" + DIRECTION_LABEL_SQL + ")"

CLASSIFICATION_METRICS_SQL = """
WITH r AS (SELECT label, (momentum_1m >= 0)::INTEGER AS predicted FROM (""" + DIRECTION_LABEL_SQL + """)),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp,
             count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn,
             count(*) FILTER (WHERE label = predicted) AS hits FROM r),
m AS (SELECT n, CASE WHEN n > 0 THEN hits / n ELSE 0 END AS accuracy,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision_up,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall_up FROM c)
SELECT n, accuracy::DOUBLE AS accuracy, precision_up::DOUBLE AS precision_up, recall_up::DOUBLE AS recall_up,
       (CASE WHEN precision_up + recall_up > 0 THEN 2 * precision_up * recall_up / (precision_up + recall_up)
             ELSE 0 END)::DOUBLE AS f1_up
FROM m
"""

ROC_AUC_SQL = """
WITH r AS (
  SELECT label, CASE WHEN momentum_1m >= 0 THEN least(0.5 + 50 * abs(momentum_1m), 0.95)
                     ELSE 1 - least(0.5 + 50 * abs(momentum_1m), 0.95) END AS score
  FROM (""" + DIRECTION_LABEL_SQL + """)),
g AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM r GROUP BY score),
a AS (SELECT score, pos, neg,
             coalesce(sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS pos_above FROM g)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(neg * pos_above + 0.5 * pos * neg) / (sum(pos)::DOUBLE * sum(neg)) END AS auc,
       sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg
FROM a
"""

RULE_BACKTEST_SQL = """
WITH r AS (SELECT symbol, (computed_at AT TIME ZONE 'UTC')::DATE AS trade_date, label,
                  (momentum_1m >= 0)::INTEGER AS predicted FROM (""" + DIRECTION_LABEL_SQL + """))
SELECT symbol, trade_date, count(*) AS n, count(*) FILTER (WHERE predicted = label) AS hits,
       (count(*) FILTER (WHERE predicted = label))::DOUBLE / count(*) AS accuracy,
       avg(label::DOUBLE) AS up_share, avg(predicted::DOUBLE) AS predicted_up_share
FROM r GROUP BY symbol, trade_date
"""


def time_split(spark: SparkSession, folder: str, test_share: float = 0.2) -> DataFrame:
    """Train/test split of the labelled rows by a time cut-off: the latest
    ``test_share`` of rows by ``computed_at`` are test, so overlapping
    trailing windows cannot leak from test into train. The cut-off is the
    approximate quantile of ``computed_at`` (one small aggregate)."""
    lab = _labels(spark, folder).withColumn("__t", F.unix_micros("computed_at"))
    cut = lab.agg(F.percentile_approx("__t", 1.0 - test_share, 10_000).alias("c")).first()["c"]
    if cut is None:
        return lab.select("symbol", "computed_at", "label", F.lit("train").alias("split"))
    return lab.select("symbol", "computed_at", "label",
                      F.when(F.col("__t") > F.lit(cut), "test").otherwise("train").alias("split"))
