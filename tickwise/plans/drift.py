"""Drift jobs over the feature history: samples, per-feature tests, summaries,
the hourly backfill, per-symbol checks and the report store."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickwise import schemas
from tickwise.operators import drift
from tickwise.plans.store import DEFAULT_AS_OF
from tickwise.session import job_folder
from tickwise.sources.tables import Tables

BACKFILL_FIRST = datetime(2026, 3, 2, 1, tzinfo=timezone.utc)
BACKFILL_LAST = datetime(2026, 3, 5, tzinfo=timezone.utc)
KEYS = ["as_of"]


def _rows(spark: SparkSession, folder: str, as_of: datetime, group=None) -> DataFrame:
    return drift.side_rows(Tables(spark, folder).feature_log, as_of, group)


def _key_row(spark: SparkSession, as_of: datetime) -> DataFrame:
    return spark.createDataFrame([(as_of,)], "as_of timestamp")


def drift_windows(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Both sides' bounds, sizes and whether each is large enough."""
    rows = _rows(spark, folder, as_of)
    w = drift.windows_for(as_of)
    counts = rows.agg(F.count_if(F.col("side") == "baseline").alias("b"),
                      F.count_if(F.col("side") == "current").alias("c"))
    sides = F.array(
        F.struct(F.lit("baseline").alias("side"), F.lit(w["baseline"][0]).alias("window_start"),
                 F.lit(w["baseline"][1]).alias("window_end"), F.col("b").alias("n_rows"),
                 F.lit(drift.MIN_BASELINE_ROWS).alias("min_rows")),
        F.struct(F.lit("current").alias("side"), F.lit(w["current"][0]).alias("window_start"),
                 F.lit(w["current"][1]).alias("window_end"), F.col("c").alias("n_rows"),
                 F.lit(drift.MIN_CURRENT_ROWS).alias("min_rows")))
    return counts.select(F.inline(sides)).select(
        "side", "window_start", "window_end", F.col("n_rows").cast("long"),
        (F.col("n_rows") > F.col("min_rows")).alias("enough"))


def drift_sample_cap(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                     cap: int = 2000) -> DataFrame:
    """At most ``cap`` rows per side, in no defined order (a limit per side)."""
    h = Tables(spark, folder).feature_log
    w = drift.windows_for(as_of)
    (b0, b1), (c0, c1) = w["baseline"], w["current"]
    t = F.col("computed_at")
    cols = ["symbol", "computed_at", *schemas.MODEL_FEATURES]
    base = h.where((t >= F.lit(b0)) & (t < F.lit(b1))).select(F.lit("baseline").alias("side"), *cols).limit(cap)
    cur = h.where((t >= F.lit(c0)) & (t <= F.lit(c1))).select(F.lit("current").alias("side"), *cols).limit(cap)
    return base.unionByName(cur)


def _tests(spark: SparkSession, folder: str, as_of: datetime) -> DataFrame:
    rows = _rows(spark, folder, as_of)
    tests = drift.feature_tests(drift.long_values(rows, KEYS), KEYS)
    grid = drift.all_features(_key_row(spark, as_of))
    return grid.join(tests, ["as_of", "feature"], "left")


def drift_ks(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Two-sample KS statistic and asymptotic p-value per model feature."""
    t = _tests(spark, folder, as_of)
    return t.select("feature", F.coalesce("n_baseline", F.lit(0)).cast("long").alias("n_baseline"),
                    F.coalesce("n_current", F.lit(0)).cast("long").alias("n_current"),
                    "ks", F.col("ks_p").alias("p_value"),
                    F.coalesce(F.col("ks_p") <= drift.KS_ALPHA, F.lit(False)).alias("drifted"))


def drift_wasserstein(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Wasserstein distance per model feature, normalised by the baseline spread."""
    t = _tests(spark, folder, as_of)
    return t.select("feature", F.col("wasserstein").alias("distance"), "normed",
                    F.coalesce(F.col("normed") >= drift.DISTANCE_DRIFT, F.lit(False)).alias("drifted"))


def column_drift(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The test chosen per model feature, its score and verdict."""
    t = _tests(spark, folder, as_of).fillna({"k_b": 0, "n_baseline": 0})
    return drift.chosen_test(t, KEYS).select("feature", "test", "score", "drifted")


def drift_psi(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Population stability index per model feature over ten baseline bins."""
    p = drift.psi(_rows(spark, folder, as_of), KEYS)
    grid = drift.all_features(_key_row(spark, as_of))
    return (grid.join(p, ["as_of", "feature"], "left")
            .select("feature", "psi", F.coalesce("alert", F.lit(False)).alias("alert")))


def missing_values(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Missing counts and shares per side and model feature."""
    m = drift.missing_values(_rows(spark, folder, as_of), KEYS, _key_row(spark, as_of))
    return m.select("side", "feature", "n_rows", "n_missing", "missing_share")


def dataset_drift(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Number and share of drifted model features and the data-set verdict."""
    c = column_drift(spark, folder, as_of)
    n_total = len(schemas.MODEL_FEATURES)
    return c.agg(F.count_if("drifted").cast("int").alias("n_drifted")).select(
        "n_drifted", F.lit(n_total).alias("n_total"), (F.col("n_drifted") / F.lit(float(n_total))).alias("share"),
        (F.col("n_drifted") / F.lit(float(n_total)) >= drift.DATASET_DRIFT_SHARE).alias("dataset_drift"))


def worst_feature(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The feature with the highest reported score (ties: first by name)."""
    c = column_drift(spark, folder, as_of)
    return c.orderBy(F.desc_nulls_last("score"), F.asc("feature")).limit(1).select("feature", "score", "test")


def _summary(spark: SparkSession, folder: str, as_of: datetime, group=None) -> DataFrame:
    keys = ["as_of", *(group or [])]
    return drift.summaries(_rows(spark, folder, as_of, group), keys)


def summary_at(spark: SparkSession, folder: str, as_of: datetime) -> DataFrame:
    s = _summary(spark, folder, as_of)
    empty = drift.empty_summary_row(spark, as_of)
    return empty.join(s.select("as_of"), "as_of", "left_anti").unionByName(s)


def drift_check(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                store: str | None = None, alerts: str | None = None) -> DataFrame:
    """The hourly drift job: one summary, stored; a drifted result raises the
    retraining alert (a row appended to ``alerts``). Failures propagate."""
    s = summary_at(spark, folder, as_of).select(
        "status", "drift_detected", "drift_score", "threshold", "n_drifted_features", "n_total_features",
        "column_drift", "baseline_samples", "current_samples", F.col("as_of").alias("generated_at")).checkpoint()
    root = store or job_folder(spark, "drift_reports")
    append_reports(spark, s, root)
    if s.where("drift_detected").count() > 0:
        (s.where("drift_detected").select("generated_at", "drift_score", F.lit("retrain").alias("action"))
         .write.mode("append").json(alerts or job_folder(spark, "drift_alerts", "shared")))
    return s


def summaries_at(spark: SparkSession, history: DataFrame, as_ofs: list[datetime]) -> DataFrame:
    """Drift summaries for many instants in one job; an instant with no rows
    on either side gets the insufficient-data summary."""
    s = drift.summarised(*drift.counts_at(history, as_ofs), KEYS)
    grid = spark.createDataFrame([(a,) for a in as_ofs], "as_of timestamp")
    filled = grid.join(s, "as_of", "left")
    empty_map = F.create_map().cast("map<string,double>")
    defaults = {"status": F.lit("insufficient_data"), "drift_detected": F.lit(False), "drift_score": F.lit(0.0),
                "threshold": F.lit(drift.FEATURE_THRESHOLD), "n_drifted_features": F.lit(0),
                "n_total_features": F.lit(len(schemas.MODEL_FEATURES)), "column_drift": empty_map,
                "baseline_samples": F.lit(0).cast("long"), "current_samples": F.lit(0).cast("long")}
    return filled.select("as_of", *[F.coalesce(F.col(c), d).alias(c) for c, d in defaults.items()])


def _hours(first: datetime, last: datetime) -> list[datetime]:
    return [first + timedelta(hours=i) for i in range(int((last - first).total_seconds() // 3600) + 1)]


def drift_backfill(spark: SparkSession, folder: str, first: datetime = BACKFILL_FIRST,
                   last: datetime = BACKFILL_LAST) -> DataFrame:
    """The drift check for every full hour in ``[first, last]``, in one job."""
    s = summaries_at(spark, Tables(spark, folder).feature_log, _hours(first, last))
    return s.select("as_of", "status", "drift_detected", "drift_score", "n_drifted_features", "column_drift",
                    "baseline_samples", "current_samples")


def drift_trend(spark: SparkSession, folder: str, first: datetime = BACKFILL_FIRST,
                last: datetime = BACKFILL_LAST) -> DataFrame:
    """Test, score and verdict of every model feature for every full hour in
    ``[first, last]``, with the first hour in which the feature drifted.

    An hour with too few rows on a side has no test and no drift.
    """
    as_ofs = _hours(first, last)
    rows, values = drift.counts_at(Tables(spark, folder).feature_log, as_ofs)
    chosen = drift.chosen_test(drift.tests_of_counts(values, KEYS), KEYS)
    chosen = chosen.join(rows.where(drift.enough_rows()).select("as_of"), "as_of")
    grid = drift.all_features(spark.createDataFrame([(a,) for a in as_ofs], "as_of timestamp"))
    found = grid.join(chosen, ["as_of", "feature"], "left").withColumn("drifted", F.coalesce("drifted", F.lit(False)))
    drifted_at = F.min(F.when(F.col("drifted"), F.col("as_of"))).over(Window.partitionBy("feature"))
    return found.select("as_of", "feature", "test", "score", "drifted", drifted_at.alias("first_drifted_at"))


def drift_per_symbol(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The drift check per symbol instead of pooling all symbols."""
    s = _summary(spark, folder, as_of, ["symbol"])
    return s.select("symbol", "status", "baseline_samples", "current_samples", "n_drifted_features",
                    "drift_score", "drift_detected")


REPORT_COLS = ["status", "drift_detected", "drift_score", "threshold", "n_drifted_features", "n_total_features",
               "column_drift", "baseline_samples", "current_samples", "generated_at"]


def append_reports(spark: SparkSession, reports: DataFrame, store: str) -> None:
    """Append summaries to the JSON report store, one report per ``generated_at``.

    Reports are partitioned by their instant; writing the same instant again
    replaces its partition (dynamic overwrite), so it is kept once.
    """
    (reports.select(*REPORT_COLS, F.date_format("generated_at", "yyyyMMddHHmmss").alias("report_at"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("report_at")
     .json(store))


def latest_report(spark: SparkSession, store: str) -> DataFrame:
    """The stored report with the latest ``generated_at``, or the no-report default."""
    from tickwise.operators.registry import _exists
    schema = ("status string, drift_score double, drift_detected boolean, generated_at timestamp")
    default = spark.createDataFrame([("no_report", 0.0, False, None)], schema)
    if not _exists(spark, store):
        return default
    reports = spark.read.schema(
        "status string, drift_detected boolean, drift_score double, threshold double, "
        "n_drifted_features int, n_total_features int, column_drift map<string,double>, "
        "baseline_samples bigint, current_samples bigint, generated_at timestamp").json(store)
    latest = reports.orderBy(F.desc("generated_at")).limit(1).select(
        "status", "drift_score", "drift_detected", "generated_at")
    return latest.unionByName(default).orderBy(F.col("generated_at").desc_nulls_last()).limit(1)


def drift_report_store(spark: SparkSession, folder: str, as_ofs: list[datetime] | None = None,
                       store: str | None = None) -> DataFrame:
    """Run the check for each instant, append each summary, read back the latest."""
    root = store or job_folder(spark, "drift_report_store")
    if as_ofs is None:
        as_ofs = _hours(BACKFILL_FIRST, BACKFILL_LAST)
    if as_ofs:
        s = summaries_at(spark, Tables(spark, folder).feature_log, list(as_ofs))
        append_reports(spark, s.withColumnRenamed("as_of", "generated_at"), root)
    return latest_report(spark, root)


# DuckDB statements of the samples and the distribution distances, at the
# default instant 2026-03-05 00:00 UTC.
_SIDES_SQL = """
WITH s AS (
  SELECT CASE WHEN computed_at < TIMESTAMPTZ '2026-03-04 00:00:00+00' THEN 'baseline' ELSE 'current' END AS side, *
  FROM feature_log
  WHERE (computed_at >= TIMESTAMPTZ '2026-03-03 00:00:00+00' AND computed_at < TIMESTAMPTZ '2026-03-04 00:00:00+00')
     OR (computed_at >= TIMESTAMPTZ '2026-03-04 23:00:00+00' AND computed_at <= TIMESTAMPTZ '2026-03-05 00:00:00+00')
), v AS (
  SELECT side, 'avg_price_5m' AS feature, avg_price_5m AS value FROM s UNION ALL
  SELECT side, 'momentum_1m', momentum_1m FROM s UNION ALL
  SELECT side, 'vwap_10m', vwap_10m FROM s UNION ALL
  SELECT side, 'volatility_10m', volatility_10m FROM s UNION ALL
  SELECT side, 'trade_count_5m', trade_count_5m::DOUBLE FROM s
)
"""

DRIFT_WINDOWS_SQL = """
WITH w AS (
  SELECT 'baseline' AS side, TIMESTAMPTZ '2026-03-03 00:00:00+00' AS window_start,
         TIMESTAMPTZ '2026-03-04 00:00:00+00' AS window_end, 100 AS min_rows
  UNION ALL SELECT 'current', TIMESTAMPTZ '2026-03-04 23:00:00+00', TIMESTAMPTZ '2026-03-05 00:00:00+00', 10)
SELECT w.side, w.window_start, w.window_end, count(f.computed_at) AS n_rows, count(f.computed_at) > w.min_rows AS enough
FROM w LEFT JOIN feature_log f
  ON (w.side = 'baseline' AND f.computed_at >= w.window_start AND f.computed_at < w.window_end)
  OR (w.side = 'current' AND f.computed_at >= w.window_start AND f.computed_at <= w.window_end)
GROUP BY w.side, w.window_start, w.window_end, w.min_rows
"""

MISSING_VALUES_SQL = _SIDES_SQL + """
, grid AS (SELECT * FROM (VALUES ('baseline'), ('current')) a(side),
           (VALUES ('avg_price_5m'), ('momentum_1m'), ('vwap_10m'), ('volatility_10m'), ('trade_count_5m')) b(feature))
SELECT g.side, g.feature, count(v.side) AS n_rows,
       count(v.side) FILTER (WHERE v.value IS NULL OR isnan(v.value) OR isinf(v.value)) AS n_missing,
       CASE WHEN count(v.side) > 0 THEN (count(v.side) FILTER (
            WHERE v.value IS NULL OR isnan(v.value) OR isinf(v.value)))::DOUBLE / count(v.side) END AS missing_share
FROM grid g LEFT JOIN v ON g.side = v.side AND g.feature = v.feature
GROUP BY g.side, g.feature
"""

_CDF_SQL = _SIDES_SQL + """
, ok AS (SELECT * FROM v WHERE value IS NOT NULL AND NOT isnan(value)),
n AS (SELECT feature, count(*) FILTER (WHERE side = 'baseline') AS nb,
             count(*) FILTER (WHERE side = 'current') AS nc,
             stddev_pop(value) FILTER (WHERE side = 'baseline') AS sd FROM ok GROUP BY feature),
c AS (SELECT feature, value, count(*) FILTER (WHERE side = 'baseline') AS cb,
             count(*) FILTER (WHERE side = 'current') AS cc FROM ok GROUP BY feature, value),
cdf AS (SELECT c.feature, c.value,
               sum(cb) OVER (PARTITION BY c.feature ORDER BY c.value) / n.nb AS fb,
               sum(cc) OVER (PARTITION BY c.feature ORDER BY c.value) / n.nc AS fc,
               lead(c.value) OVER (PARTITION BY c.feature ORDER BY c.value) - c.value AS step
        FROM c JOIN n USING (feature) WHERE n.nb > 0 AND n.nc > 0),
d AS (SELECT feature, max(abs(fb - fc)) AS ks, sum(coalesce(abs(fb - fc) * step, 0)) AS w1
      FROM cdf GROUP BY feature)
"""

DRIFT_KS_SQL = _CDF_SQL + """
, lam AS (SELECT n.feature, n.nb, n.nc, d.ks, d.ks * sqrt(n.nb * n.nc / (n.nb + n.nc)) AS l
          FROM n LEFT JOIN d USING (feature)),
p AS (SELECT feature, CASE WHEN l IS NULL THEN NULL WHEN l = 0 THEN 1.0
                      ELSE least(greatest(2 * (SELECT sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END
                                                          * exp(-2 * k * k * l * l)) FROM range(1, 20001) r(k)),
                                          0.0), 1.0) END AS p_value
      FROM lam)
SELECT lam.feature, lam.nb AS n_baseline, lam.nc AS n_current, lam.ks, p.p_value,
       coalesce(p.p_value <= 0.05, false) AS drifted
FROM lam JOIN p USING (feature)
"""

DRIFT_WASSERSTEIN_SQL = _CDF_SQL + """
SELECT n.feature, d.w1 AS distance, d.w1 / greatest(coalesce(n.sd, 0), 0.001) AS normed,
       coalesce(d.w1 / greatest(coalesce(n.sd, 0), 0.001) >= 0.1, false) AS drifted
FROM n LEFT JOIN d USING (feature)
"""

DRIFT_PSI_SQL = _SIDES_SQL + """
, ok AS (SELECT * FROM v WHERE value IS NOT NULL AND NOT isnan(value)),
r AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM ok WHERE side = 'baseline' GROUP BY feature),
b AS (SELECT ok.side, ok.feature,
             CASE WHEN r.hi > r.lo THEN least(greatest(floor((ok.value - r.lo) / ((r.hi - r.lo) / 10)) + 1, 1), 10)
                  WHEN ok.value <= r.lo THEN 1 ELSE 10 END AS bin
      FROM ok JOIN r USING (feature)),
t AS (SELECT feature, count(*) FILTER (WHERE side = 'baseline') AS tb, count(*) FILTER (WHERE side = 'current') AS tc
      FROM b GROUP BY feature),
g AS (SELECT r.feature, k AS bin FROM r, range(1, 11) x(k)),
sh AS (SELECT g.feature, g.bin,
             count(b.side) FILTER (WHERE b.side = 'baseline') / t.tb AS bs,
             CASE WHEN t.tc > 0 THEN count(b.side) FILTER (WHERE b.side = 'current') / t.tc END AS cs
      FROM g JOIN t USING (feature) LEFT JOIN b ON b.feature = g.feature AND b.bin = g.bin
      GROUP BY g.feature, g.bin, t.tb, t.tc),
q AS (SELECT feature, CASE WHEN bs = 0 THEN 0.0001 ELSE bs END AS bs,
             CASE WHEN cs = 0 THEN 0.0001 ELSE cs END AS cs FROM sh)
SELECT feature, sum((cs - bs) * ln(cs / bs)) AS psi, coalesce(sum((cs - bs) * ln(cs / bs)) > 0.2, false) AS alert
FROM q GROUP BY feature
"""
