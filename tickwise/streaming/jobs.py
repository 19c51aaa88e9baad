"""Streaming jobs over stored tables read as file streams.

Each job runs to the end of the available input (``availableNow``) with a
checkpoint, writes its sinks, and returns what it wrote, read back. All
``foreachBatch`` writes go to a folder named by the batch id and replace it,
so a batch replayed after a failure leaves no duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise import schemas
from tickwise.functions.timeparse import utc_date
from tickwise.operators import scoring, store
from tickwise.operators.registry import Registry, _exists
from tickwise.operators.windows import WindowPlan
from tickwise.session import job_folder, registry_folder
from tickwise.sources.tables import Tables
from tickwise.sources.ticks import with_tick_defaults
from tickwise.streaming.features import FEATURE_COLS, stream_feature_rows
from tickwise.streaming.sources import read_stream


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _batch_writer(path: str, partition: str | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        w = batch.write.mode("overwrite")
        if partition:
            w = w.partitionBy(partition)
        w.parquet(f"{path}/batch={batch_id}")
    return write


def _read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def tick_stream_source(spark: SparkSession, folder: str, out: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The tick topic as a typed stream with defaults applied (NaN kept)."""
    root = out or job_folder(spark, "tick_stream")
    typed = with_tick_defaults(read_stream(spark, folder, "tick_feed", max_files_per_trigger))
    _run(typed.writeStream.format("parquet").option("path", f"{root}/ticks"), f"{root}/_checkpoint")
    return spark.read.schema(typed.schema).parquet(f"{root}/ticks")


def _typed_tick_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None) -> DataFrame:
    return with_tick_defaults(read_stream(spark, folder, "tick_feed", max_files_per_trigger))


def _feature_rows_schema(spark: SparkSession):
    return ("arrival_seq long, symbol string, computed_at timestamp, current_price double, "
            "avg_price_5m double, momentum_1m double, vwap_10m double, volatility_10m double, "
            "trade_count_5m long, computed_date date")


def stream_features(spark: SparkSession, folder: str, out: str | None = None, plan: WindowPlan = WindowPlan(),
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stateful per-symbol windows over the tick stream; emitted feature rows."""
    root = out or job_folder(spark, "stream_features")
    typed = _typed_tick_stream(spark, folder, max_files_per_trigger)
    ticks = typed.where(~F.isnan("price")).select("arrival_seq", "symbol", "price", "volume",
                                                  F.col("event_ts").alias("ts"))
    rows = stream_feature_rows(ticks, plan)
    _run(rows.writeStream.format("parquet").option("path", f"{root}/features"), f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/features").select(*FEATURE_COLS)


def feature_stream(spark: SparkSession, folder: str, out: str | None = None, plan: WindowPlan = WindowPlan(),
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The live feature job as two checkpointed streaming queries over the tick topic.

    - raw query: every non-NaN tick to ``raw_ticks/`` (by event date); NaN
      prices to ``rejects/``;
    - feature query: stateful windows and throttle; emitted rows to the
      date-partitioned ``feature_history/``, and the latest row per symbol
      (with a 120 s expiry) merged into the versioned ``online/`` snapshot.

    Returns the feature history, read back.
    """
    root = out or job_folder(spark, "feature_stream")
    typed = _typed_tick_stream(spark, folder, max_files_per_trigger)

    def raw_batch(batch: DataFrame, batch_id: int) -> None:
        good = batch.where(~F.isnan("price")).select(
            "arrival_seq", "event_id", "symbol", "price", "volume", "bid", "ask", "event_ts",
            F.col("arrived_at").alias("ingested_at"), utc_date(F.col("event_ts")).alias("event_date"))
        good.write.mode("overwrite").partitionBy("event_date").parquet(f"{root}/raw_ticks/batch={batch_id}")
        batch.where(F.isnan("price")).write.mode("overwrite").parquet(f"{root}/rejects/batch={batch_id}")

    _run(typed.writeStream.foreachBatch(raw_batch), f"{root}/_checkpoint_raw")

    ticks = typed.where(~F.isnan("price")).select("arrival_seq", "symbol", "price", "volume",
                                                  F.col("event_ts").alias("ts"))
    rows = stream_feature_rows(ticks, plan)

    def feature_batch(batch: DataFrame, batch_id: int) -> None:
        hist = batch.withColumn("computed_date", utc_date(F.col("computed_at"))).persist()
        hist.write.mode("overwrite").partitionBy("computed_date").parquet(
            f"{root}/feature_history/batch={batch_id}")
        written = batch.sparkSession.read.schema(hist.schema).parquet(f"{root}/feature_history/batch={batch_id}")
        store.upsert_snapshot(batch.sparkSession, store.online_rows(written), f"{root}/online")
        hist.unpersist()

    _run(rows.writeStream.foreachBatch(feature_batch), f"{root}/_checkpoint_features")
    return _read_batches(spark, f"{root}/feature_history", _feature_rows_schema(spark) + ", batch int") \
        .select(*FEATURE_COLS)


def feature_history_sink(spark: SparkSession, folder: str, out: str | None = None,
                         plan: WindowPlan = WindowPlan(), max_files_per_trigger: int | None = None) -> DataFrame:
    """Emitted feature rows appended once to the date-partitioned history."""
    root = out or job_folder(spark, "feature_history_sink")
    typed = _typed_tick_stream(spark, folder, max_files_per_trigger)
    ticks = typed.where(~F.isnan("price")).select("arrival_seq", "symbol", "price", "volume",
                                                  F.col("event_ts").alias("ts"))
    rows = stream_feature_rows(ticks, plan).withColumn("computed_date", utc_date(F.col("computed_at")))
    _run(rows.writeStream.foreachBatch(_batch_writer(f"{root}/history", "computed_date")),
         f"{root}/_checkpoint")
    return _read_batches(spark, f"{root}/history", _feature_rows_schema(spark) + ", batch int") \
        .select(*FEATURE_COLS, "computed_date")


def prediction_counts_stream(spark: SparkSession, folder: str, out: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Running distinct-prediction counts per symbol and direction over the log stream.

    Copies are removed by streaming deduplication on every column, whose
    state holds each distinct row once (exact across micro-batches and
    restarts; no watermark, so no late copy is ever dropped).
    """
    root = out or job_folder(spark, "prediction_counts_stream")
    log = read_stream(spark, folder, "prediction_log", max_files_per_trigger)
    counts = log.dropDuplicates().groupBy("symbol", "prediction").agg(F.count(F.lit(1)).alias("predictions"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/counts")

    _run(counts.writeStream.outputMode("complete").foreachBatch(write), f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/counts")


def stream_predict(spark: SparkSession, folder: str, registry: str | None = None, out: str | None = None,
                   whitelist=schemas.DEFAULT_WHITELIST, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score the request stream with online features and the current Production model.

    Each micro-batch resolves the Production version again (so a promotion
    takes effect at the next batch), looks up online features as of each
    request against the feature history, scores with the model or the rule,
    appends predictions to ``prediction_log/batch=N`` and invalid requests to
    ``rejects/batch=N``.
    """
    from tickwise.plans.serving import production_trees
    root = out or job_folder(spark, "stream_predict")
    registry = registry_folder(spark, registry)
    reg = Registry(spark, registry) if registry else None
    requests = read_stream(spark, folder, "score_requests", max_files_per_trigger)
    history = Tables(spark, folder).feature_log.where(F.col("symbol").isin(*whitelist))

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        v = store.validate_symbols(batch, whitelist)
        v.where(~F.col("valid")).drop("symbol_norm", "valid").write.mode("overwrite").parquet(
            f"{root}/rejects/batch={batch_id}")
        valid = v.where("valid").select("request_id", "requested_at", F.col("symbol_norm").alias("symbol_in"))
        bounds = valid.agg(F.min("requested_at").alias("lo"), F.max("requested_at").alias("hi")).first()
        if bounds["lo"] is None:
            return
        # Only rows that can be live for this batch's requests; the bounds are
        # plain predicates, so they prune a date-partitioned history.
        recent = history.where((F.col("computed_at") > F.lit(bounds["lo"]) - F.expr(
            f"INTERVAL {store.ONLINE_TTL_S} SECONDS")) & (F.col("computed_at") <= F.lit(bounds["hi"])))
        looked = store.online_features_at(valid, recent, F.col("symbol_in")).drop("symbol_in") \
            .withColumnRenamed("symbol_key", "symbol")
        version, model = production_trees(spark, folder, reg)
        if model is not None:
            calls = scoring.calls_from_probability(scoring.model_probability(model, looked), F.col("p_up")) \
                .withColumn("model_ver", F.lit(f"v{version}"))
        else:
            calls = scoring.rule_calls(looked).withColumn("model_ver", F.lit(scoring.FALLBACK_VERSION))
        calls.select("request_id", "symbol", "prediction", "confidence", "probability", "model_ver",
                     F.col("requested_at").alias("logged_at")) \
            .write.mode("overwrite").parquet(f"{root}/prediction_log/batch={batch_id}")

    _run(requests.writeStream.foreachBatch(score_batch), f"{root}/_checkpoint")
    return _read_batches(spark, f"{root}/prediction_log",
                         "request_id long, symbol string, prediction string, confidence double, "
                         "probability double, model_ver string, logged_at timestamp, batch int") \
        .drop("batch")
