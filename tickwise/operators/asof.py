"""As-of join: for each probe row, the latest lookup row of its key at or
before the probe time, within a look-back.

Spark has no public as-of join, and a range join on (key, time window)
multiplies rows by the lookup rate. Instead both sides are unioned and
one window pass carries the last lookup row forward:

- Rows are grouped by (key, time bucket), not by key alone, so a hot key is
  spread over many tasks. A bucket is at least as long as the look-back, so
  a probe can only need lookup rows of its own or the previous bucket;
  lookup rows in the last ``lookback`` of a bucket are copied into the
  next one.
- Within a bucket, rows are ordered by time with lookup rows before
  probes at the same instant (so "at or before" is inclusive), and
  ``last(..., ignorenulls)`` over a growing frame picks the latest
  lookup row in linear time.
- A lookup row older than the look-back is discarded afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

US = 1_000_000


def asof_latest(probes: DataFrame, lookup: DataFrame, *, probe_key: str, probe_time: str,
                ref_key: str, ref_time: str, lookback_s: float, lower_inclusive: bool = True,
                bucket_s: int = 3600, payload: str = "ref") -> DataFrame:
    """Add struct column ``payload`` with the matched lookup row (or null).

    The match is the lookup row with the same key and the greatest
    ``ref_time`` in ``[probe_time - lookback, probe_time]`` (lower end open
    when ``lower_inclusive`` is false). Ties on time pick any one row, so use
    this where tied rows are equal. A null probe key matches nothing.
    """
    lookback_us = int(round(lookback_s * US))
    bucket_us = max(int(bucket_s * US), lookback_us + 1)
    ref_cols = list(lookup.columns)
    ref = lookup.where(F.col(ref_key).isNotNull()).select(
        F.col(ref_key).alias("__key"), F.unix_micros(ref_time).alias("__t"),
        F.struct(*[F.col(c) for c in ref_cols]).alias("__ref"))
    bucket = F.floor(F.col("__t") / F.lit(bucket_us)).cast("long")
    near_end = F.col("__t") >= (bucket + 1) * F.lit(bucket_us) - F.lit(lookback_us)
    ref = (ref.withColumn("__b", bucket)
           .withColumn("__shift", F.explode(F.when(near_end, F.array(F.lit(0), F.lit(1)))
                                            .otherwise(F.array(F.lit(0)))))
           .select("__key", "__t", (F.col("__b") + F.col("__shift")).alias("__part"),
                   F.lit(0).alias("__side"), "__ref"))
    probe_cols = probes.columns
    pr = probes.select(
        F.col(probe_key).alias("__key"), F.unix_micros(probe_time).alias("__t"),
        F.floor(F.unix_micros(probe_time) / F.lit(bucket_us)).cast("long").alias("__part"),
        F.lit(1).alias("__side"), F.lit(None).cast(ref.schema["__ref"].dataType).alias("__ref"),
        F.struct(*[F.col(c) for c in probe_cols]).alias("__probe"))
    ref = ref.withColumn("__probe", F.lit(None).cast(pr.schema["__probe"].dataType))
    both = ref.unionByName(pr)
    w = (Window.partitionBy("__key", "__part").orderBy("__t", "__side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = both.select("__side", "__t", "__probe",
                          F.last(F.when(F.col("__side") == 0,
                                        F.struct(F.col("__t").alias("t"), F.col("__ref").alias("row"))),
                                 ignorenulls=True).over(w).alias("__m"))
    matched = matched.where(F.col("__side") == 1)
    age = F.col("__t") - F.col("__m.t")
    within = (age <= F.lit(lookback_us)) if lower_inclusive else (age < F.lit(lookback_us))
    return matched.select(*[F.col(f"__probe.{c}").alias(c) for c in probe_cols],
                          F.when(within, F.col("__m.row")).alias(payload))


def rows_around(probes: DataFrame, lookup: DataFrame, *, probe_key: str, probe_time: str, ref_key: str,
                ref_time: str, bucket_s: int = 3600) -> DataFrame:
    """Add structs ``before`` and ``after``: the nearest lookup rows on both sides, however far away.

    ``before`` is the lookup row of the same key with the greatest time at or
    before the probe's, ``after`` the one with the smallest time later than it;
    each is null if there is none. Ties on time pick any one row. A null key
    matches nothing.

    Both sides meet per (key, time bucket), so neither a hot key nor a long gap
    is one task. A bucket without the wanted row takes it from a small table of
    each bucket's first and last lookup row, carried over the buckets of its key.
    """
    def keyed(df: DataFrame, key: str, time: str) -> list:
        t = F.unix_micros(time)
        return [F.col(key).alias("__key"), t.alias("__t"), F.floor(t / F.lit(bucket_s * US)).cast("long").alias("__b")]

    ref = lookup.where(F.col(ref_key).isNotNull()).select(
        *keyed(lookup, ref_key, ref_time), F.struct(*lookup.columns).alias("__ref"))
    pr = probes.select(*keyed(probes, probe_key, probe_time), F.struct(*probes.columns).alias("__probe"))
    both = ref.withColumn("__probe", F.lit(None).cast(pr.schema["__probe"].dataType)).unionByName(
        pr.withColumn("__ref", F.lit(None).cast(ref.schema["__ref"].dataType)))
    is_ref = F.col("__ref").isNotNull()

    edges = both.groupBy("__key", "__b").agg(F.min_by("__ref", F.when(is_ref, F.col("__t"))).alias("__first"),
                                             F.max_by("__ref", F.when(is_ref, F.col("__t"))).alias("__last"))
    buckets = Window.partitionBy("__key")
    past = buckets.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    coming = buckets.orderBy(F.desc("__b")).rowsBetween(Window.unboundedPreceding, -1)
    carried = edges.select("__key", "__b", F.last("__last", ignorenulls=True).over(past).alias("__past"),
                           F.last("__first", ignorenulls=True).over(coming).alias("__coming"))

    # At one instant lookup rows come first in both orders of reading, so "after" is strictly later.
    rows = Window.partitionBy("__key", "__b")
    upto = rows.orderBy("__t", F.desc(is_ref)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    beyond = rows.orderBy(F.desc("__t"), is_ref).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = both.select("__key", "__b", "__probe", F.last("__ref", ignorenulls=True).over(upto).alias("__before"),
                       F.last("__ref", ignorenulls=True).over(beyond).alias("__after")).where("__probe is not null")
    return near.join(carried, ["__key", "__b"], "left").select(
        "__probe.*", F.coalesce("__before", "__past").alias("before"), F.coalesce("__after", "__coming").alias("after"))
