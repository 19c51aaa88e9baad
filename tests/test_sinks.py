"""Written tables: partitioning, reruns without duplicates, rejects and run records."""

from pyspark.sql import functions as F

from tickwise.plans import features, serving, store
from tickwise.sources import sinks


def test_backfill_rerun_replaces(spark, sf001, tmp_path):
    out = str(tmp_path / "history")
    first = features.feature_backfill(spark, sf001, out=out).count()
    again = features.feature_backfill(spark, sf001, out=out).count()
    assert first == again == features.feature_vector(spark, sf001).count()
    parts = spark.read.parquet(out).select("computed_date").distinct().count()
    assert parts >= 3


def test_prediction_log_is_idempotent(spark, sf001, tmp_path):
    out = str(tmp_path / "log")
    a = serving.prediction_log_sink(spark, sf001, out=out).count()
    b = serving.prediction_log_sink(spark, sf001, out=out).count()
    assert a == b and (serving.prediction_log_sink(spark, sf001, out=out)
                       .where(F.col("model_ver") != "fallback-v0").count() == 0)


def test_online_snapshot_versions(spark, sf001, tmp_path):
    out = str(tmp_path / "online")
    store.online_upsert(spark, sf001, snapshot=out)
    snap = store.online_upsert(spark, sf001, snapshot=out)
    assert snap.count() == snap.select("symbol").distinct().count()
    from tickwise.sources.sinks import list_versions
    assert list_versions(spark, out) == [1, 2]


def test_an_append_reads_what_it_touches(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.range(100).selectExpr("id", "id div 10 as day")
    sinks.append_new(rows, path, "id", "day")
    late = spark.createDataFrame([(42, 4), (45, 4), (400, 4), (77, 7)], "id long, day long")
    held = sinks.held_keys(late, path, "id", "day")
    assert {r.id for r in held.collect()} == set(range(42, 50)) | set(range(70, 80))
    folders = {name.rsplit("/", 2)[1] for name in held.inputFiles()}
    plan = held._jdf.queryExecution().executedPlan().toString()
    assert folders >= {"day=4", "day=7"} and "day#" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(id,42)" in plan and "LessThanOrEqual(id,400)" in plan
    for _ in range(2):
        sinks.append_new(late, path, "id", "day")
    assert spark.read.parquet(path).count() == 101
