"""Feature store operators: history scans, feature views, the online snapshot,
expiry, online and point-in-time lookups, freshness and symbol validation."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tickwise import schemas
from tickwise.functions.symbols import unicode_upper
from tickwise.functions.timeparse import seconds_between
from tickwise.operators.asof import asof_latest

ONLINE_TTL_S = 120
FRESH_S = 30


@dataclass(frozen=True)
class FeatureView:
    """A named, ordered set of features of one entity, with a time-to-live."""

    name: str
    entity: str = "symbol"
    timestamp_field: str = "computed_at"
    features: tuple[str, ...] = schemas.MODEL_FEATURES
    ttl_s: int = 300
    dtypes: dict = field(default_factory=lambda: {f: "double" for f in schemas.MODEL_FEATURES}
                         | {"trade_count_5m": "bigint"})


DIRECTION_MODEL_VIEW = FeatureView("direction_model_v1")


def scan_history(history: DataFrame, start: datetime | None = None, end: datetime | None = None,
                 symbols: list[str] | None = None) -> DataFrame:
    """Feature rows with ``start <= computed_at < end`` and symbol in ``symbols``.

    The filters are plain column predicates, so they reach the Parquet scan
    (and prune ``computed_date`` partitions of a partitioned history).
    """
    out = history
    if start is not None:
        out = out.where(F.col("computed_at") >= F.lit(start))
    if end is not None:
        out = out.where(F.col("computed_at") < F.lit(end))
    if symbols is not None:
        out = out.where(F.col("symbol").isin(list(symbols)))
    return out.select("symbol", *schemas.MODEL_FEATURES, "current_price", "computed_at")


def select_view(history: DataFrame, view: FeatureView = DIRECTION_MODEL_VIEW) -> DataFrame:
    """``symbol, computed_at, features``: the view's features as an ordered
    array of doubles. Fails before reading rows if a feature column is missing."""
    missing = [f for f in view.features if f not in history.columns]
    if missing:
        raise ValueError(f"feature view {view.name} needs missing columns {missing}")
    return history.select(view.entity, view.timestamp_field,
                          F.array(*[F.col(f).cast("double") for f in view.features]).alias("features"))


def latest_per_symbol(history: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """The row with the greatest ``computed_at`` per symbol (at or before ``as_of``).

    A partial ``max_by`` per task, so a hot symbol costs one row per task in
    the shuffle.
    """
    h = history if as_of is None else history.where(F.col("computed_at") <= F.lit(as_of))
    cols = [c for c in history.columns if c != "symbol"]
    return (h.groupBy("symbol")
            .agg(F.max_by(F.struct(*cols), F.col("computed_at")).alias("r"))
            .select("symbol", *[F.col(f"r.{c}").alias(c) for c in cols]))


def online_rows(history: DataFrame, ttl_s: int = ONLINE_TTL_S) -> DataFrame:
    """The online snapshot: latest row per symbol with ``expires_at``."""
    latest = latest_per_symbol(history.select("symbol", *schemas.SERVED_FEATURES, "computed_at"))
    return latest.select("symbol", *schemas.SERVED_FEATURES, "computed_at",
                         (F.col("computed_at") + F.expr(f"INTERVAL {ttl_s} SECONDS")).alias("expires_at"))


def upsert_snapshot(spark: SparkSession, latest: DataFrame, store: str) -> DataFrame:
    """Merge ``latest`` into the versioned snapshot under ``store``.

    Each run writes ``store/version=N`` from the previous version and the new
    rows, keeping per symbol the row with the later ``computed_at``, so a
    rerun never replaces a row by an older one. Returns the new version.
    """
    from tickwise.sources.sinks import list_versions
    versions = list_versions(spark, store)
    merged = latest
    if versions:
        previous = spark.read.schema(latest.schema).parquet(f"{store}/version={versions[-1]}")
        merged = latest_per_symbol(previous.unionByName(latest))
    nxt = (versions[-1] + 1) if versions else 1
    merged.write.mode("overwrite").parquet(f"{store}/version={nxt}")
    return spark.read.schema(latest.schema).parquet(f"{store}/version={nxt}")


def live_rows(history: DataFrame, as_of: datetime, ttl_s: int = ONLINE_TTL_S) -> DataFrame:
    """Online rows still live at ``as_of``: latest row at or before it, shown
    only while ``as_of < computed_at + ttl``."""
    latest = latest_per_symbol(history.select("symbol", *schemas.SERVED_FEATURES, "computed_at"), as_of)
    age = seconds_between(F.col("computed_at"), F.lit(as_of))
    return (latest.where(age < ttl_s)
            .select("symbol", "computed_at", age.alias("age_s"), *schemas.SERVED_FEATURES))


def online_features_at(requests: DataFrame, history: DataFrame, key: Column,
                       ttl_s: int = ONLINE_TTL_S) -> DataFrame:
    """For each request, the online row its symbol had at ``requested_at``.

    Adds ``symbol_key``, ``found``, ``computed_at`` and the six served
    features as doubles, 0.0 when not found or null.
    """
    reqs = requests.withColumn("symbol_key", key)
    ref = history.select("symbol", "computed_at", *schemas.SERVED_FEATURES)
    m = asof_latest(reqs, ref, probe_key="symbol_key", probe_time="requested_at",
                    ref_key="symbol", ref_time="computed_at", lookback_s=ttl_s,
                    lower_inclusive=False, payload="online")
    feats = [F.coalesce(F.col(f"online.{f}").cast("double"), F.lit(0.0)).alias(f)
             for f in schemas.SERVED_FEATURES]
    return m.select(*requests.columns, "symbol_key", F.col("online").isNotNull().alias("found"),
                    F.col("online.computed_at").alias("computed_at"), *feats)


def point_in_time(requests: DataFrame, history: DataFrame, key: Column, ttl_s: int = 300) -> DataFrame:
    """For each request, the latest feature row of its symbol in
    ``[requested_at - ttl, requested_at]``; never a later one."""
    reqs = requests.withColumn("symbol_key", key)
    ref = history.select("symbol", "computed_at", *schemas.SERVED_FEATURES)
    m = asof_latest(reqs, ref, probe_key="symbol_key", probe_time="requested_at",
                    ref_key="symbol", ref_time="computed_at", lookback_s=ttl_s,
                    lower_inclusive=True, payload="pit")
    return m.select(*requests.columns, "symbol_key", F.col("pit.computed_at").alias("computed_at"),
                    *[F.col(f"pit.{f}").alias(f) for f in schemas.SERVED_FEATURES])


def validate_symbols(requests: DataFrame, whitelist=schemas.DEFAULT_WHITELIST,
                     column: str = "symbol") -> DataFrame:
    """Add ``symbol_norm`` (Unicode upper case, untrimmed) and ``valid``."""
    norm = unicode_upper(F.col(column))
    return requests.withColumn("symbol_norm", norm).withColumn(
        "valid", F.coalesce(norm.isin(list(whitelist)), F.lit(False)))


def freshness(instruments: DataFrame, history: DataFrame, as_of: datetime,
              fresh_s: int = FRESH_S) -> DataFrame:
    """Per listed symbol: latest ``computed_at`` at or before ``as_of``, its age
    in seconds and whether it is fresh (unknown age is never fresh)."""
    last = (history.where(F.col("computed_at") <= F.lit(as_of))
            .groupBy("symbol").agg(F.max("computed_at").alias("last_computed_at")))
    age = seconds_between(F.col("last_computed_at"), F.lit(as_of))
    return (instruments.select("symbol").join(last, "symbol", "left")
            .select("symbol", "last_computed_at", age.alias("age_s"),
                    F.coalesce(age < fresh_s, F.lit(False)).alias("fresh")))
