"""Feature drift between a baseline and a current sample of the feature history.

Everything is computed as grouped aggregations keyed by (as_of, optional
group such as symbol, feature), so one check, an hourly backfill and a
per-symbol check are the same plan with different keys:

1. ``side_rows``: history rows tagged ``baseline`` (``[as_of-48h, as_of-24h)``)
   or ``current`` (``[as_of-1h, as_of]``). For many instants, ``counts_at``
   counts what their overlapping windows share only once.
2. ``value_counts``: per key and distinct value, baseline and current counts
   (null and NaN left out): a partial aggregate, so duplicates and hot
   values cost nothing extra.
3. Empirical CDFs over the sorted distinct values for KS and Wasserstein.
   Values are cut into ordered buckets per key; bucket totals give each
   bucket its starting cumulative count (a small prefix table) and a running
   sum inside the bucket does the rest, so no key sorts all its values in
   one task.
4. Frequency tests (chi-square, Jensen-Shannon) and PSI are sums over the
   same per-value or per-bin counts.

p-values use closed forms (no SciPy): the asymptotic Kolmogorov
distribution in its two convergent series, and chi-square tails for up to
four degrees of freedom through ``erfc``.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickwise import schemas
from tickwise.functions.numeric import finite, round_half_away

BASELINE_FROM_H, BASELINE_TO_H, CURRENT_H = 48, 24, 1
MIN_BASELINE_ROWS, MIN_CURRENT_ROWS = 100, 10
FEATURE_THRESHOLD = 0.2          # reported threshold of the summary
DATASET_DRIFT_SHARE = 0.5        # share of drifted features that flags the data set
KS_ALPHA = 0.05
CHI2_ALPHA = 0.05
DISTANCE_DRIFT = 0.1             # Wasserstein (normed) and Jensen-Shannon
SMALL_SAMPLE = 1000              # baseline values at or below: KS / chi-square
FEW_VALUES = 5                   # distinct baseline values at or below: frequency tests
PSI_BINS = 10
PSI_ALERT = 0.2
PSI_FLOOR = 0.0001
CDF_BUCKETS = 4096
CDF_BUCKET_VALUES = 200_000
US = 1_000_000


# ---------------------------------------------------------------- samples

def windows_for(as_of: datetime) -> dict[str, tuple[datetime, datetime]]:
    return {"baseline": (as_of - timedelta(hours=BASELINE_FROM_H), as_of - timedelta(hours=BASELINE_TO_H)),
            "current": (as_of - timedelta(hours=CURRENT_H), as_of)}


def side_rows(history: DataFrame, as_of: datetime, group: list[str] | None = None) -> DataFrame:
    """Rows of both sides for one instant: ``as_of, *group, side, <features>``.

    The time ranges are plain predicates on ``computed_at``, so they reach
    the Parquet scan.
    """
    w = windows_for(as_of)
    (b0, b1), (c0, c1) = w["baseline"], w["current"]
    t = F.col("computed_at")
    in_b = (t >= F.lit(b0)) & (t < F.lit(b1))
    in_c = (t >= F.lit(c0)) & (t <= F.lit(c1))
    rows = history.where(in_b | in_c)
    return rows.select(F.lit(as_of).alias("as_of"), *(group or []),
                       F.when(in_b, "baseline").otherwise("current").alias("side"),
                       *schemas.MODEL_FEATURES)


HOUR_US = 3600 * US


def _pieces(as_ofs: list[datetime]) -> tuple[list[tuple], list[tuple]]:
    """Cut time where a window of any instant starts or ends, hour by hour.

    Returns ``(hour, cuts)`` for every hour that a window touches, and
    ``(hour, piece, as_of, side)`` for every window that holds a piece of one.
    """
    spans, cuts = [], {}
    for as_of in as_ofs:
        for side, ends in windows_for(as_of).items():
            low, high = (round(end.timestamp() * US) for end in ends)
            high += side == "current"  # its end is inside
            spans.append((as_of, side, low, high))
            for hour in range(low // HOUR_US, (high - 1) // HOUR_US + 1):
                cuts.setdefault(hour, set())
            for cut in (low, high):
                if cut % HOUR_US and cut // HOUR_US in cuts:
                    cuts[cut // HOUR_US].add(cut)
    within = {hour: sorted(found) for hour, found in cuts.items()}
    members = []
    for as_of, side, low, high in spans:
        for hour in range(low // HOUR_US, (high - 1) // HOUR_US + 1):
            starts = [hour * HOUR_US, *within[hour]]
            members += [(hour, piece, as_of, side) for piece, start in enumerate(starts) if low <= start < high]
    return list(within.items()), members


def counts_at(history: DataFrame, as_ofs: list[datetime]) -> tuple[DataFrame, DataFrame]:
    """``row_counts`` and ``value_counts`` by ``as_of`` for many instants in one job.

    Windows overlap, so rows are first counted per piece of time that all
    windows hold or leave as a whole; each instant then adds up its pieces.
    """
    spark = history.sparkSession
    hours, members = _pieces(as_ofs)
    hours = spark.createDataFrame(hours, "hour long, cuts array<long>")
    members = F.broadcast(spark.createDataFrame(members, "hour long, piece int, as_of timestamp, side string"))
    t = F.unix_micros("computed_at")
    spans = [end for as_of in (min(as_ofs), max(as_ofs)) for ends in windows_for(as_of).values() for end in ends]
    rows = (history.where(F.col("computed_at").between(F.lit(min(spans)), F.lit(max(spans))))
            .withColumn("hour", F.floor(t / HOUR_US)).join(F.broadcast(hours), "hour")
            .withColumn("piece", F.size(F.filter("cuts", lambda cut: cut <= t)))
            .select("hour", "piece", F.lit("").alias("side"), *schemas.MODEL_FEATURES))
    values = long_values(rows, ["hour", "piece"]).where(F.col("value").isNotNull() & ~F.isnan("value"))

    def by_instant(df: DataFrame, keys: list[str], names: tuple[str, str]) -> DataFrame:
        pieces = df.groupBy("hour", "piece", *keys).agg(F.count(F.lit(1)).alias("n")).join(members, ["hour", "piece"])
        return pieces.groupBy("as_of", *keys).agg(*(
            F.sum(F.when(F.col("side") == side, F.col("n")).otherwise(0)).alias(name)
            for side, name in zip(("baseline", "current"), names)))

    return (by_instant(rows, [], ("baseline_samples", "current_samples")),
            by_instant(values, ["feature", "value"], ("cb", "cc")))


def row_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``*keys, baseline_samples, current_samples`` (rows, not values)."""
    return rows.groupBy(*keys).agg(F.count_if(F.col("side") == "baseline").alias("baseline_samples"),
                                   F.count_if(F.col("side") == "current").alias("current_samples"))


def long_values(rows: DataFrame, keys: list[str], features=schemas.MODEL_FEATURES) -> DataFrame:
    """``*keys, side, feature, value`` with every feature value as a double."""
    kv = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                             for f in features])).alias("kv")
    return rows.select(*keys, "side", kv).select(*keys, "side", "kv.feature", "kv.value")


def value_counts(values: DataFrame, keys: list[str]) -> DataFrame:
    v = values.where(F.col("value").isNotNull() & ~F.isnan("value"))
    return v.groupBy(*keys, "feature", "value").agg(
        F.count_if(F.col("side") == "baseline").alias("cb"),
        F.count_if(F.col("side") == "current").alias("cc"))


# ---------------------------------------------------------------- special functions

def erfc(x: Column) -> Column:
    """Complementary error function, fractional error below 1.2e-7 (x >= 0)."""
    z = F.abs(x)
    t = 1.0 / (1.0 + 0.5 * z)
    coeffs = [-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
              0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277]
    poly = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        poly = F.lit(c) + t * poly
    return t * F.exp(-z * z + poly)


def chi2_sf(x: Column, dof: Column) -> Column:
    """Upper tail of the chi-square distribution for 1 to 4 degrees of freedom."""
    half = x / 2.0
    root = F.sqrt(half)
    return (F.when(dof == 1, erfc(root))
            .when(dof == 2, F.exp(-half))
            .when(dof == 3, erfc(root) + F.sqrt(2.0 * x / math.pi) * F.exp(-half))
            .when(dof == 4, F.exp(-half) * (1.0 + half)))


def kolmogorov_sf(lam: Column) -> Column:
    """``P(K > lambda)`` of the Kolmogorov distribution, i.e.
    ``2 * sum_{k>=1} (-1)^(k-1) exp(-2 k^2 lambda^2)``, clipped to [0, 1].

    For small lambda the alternating series converges slowly, so the equal
    Jacobi-theta form of the distribution function is used there.
    """
    small = F.lit(1.0) - F.lit(math.sqrt(2 * math.pi)) / lam * F.aggregate(
        F.sequence(F.lit(1), F.lit(8)), F.lit(0.0),
        lambda acc, k: acc + F.exp(-((2 * k - 1) ** 2) * F.lit(math.pi ** 2) / (8.0 * lam * lam)))
    large = F.lit(2.0) * F.aggregate(
        F.sequence(F.lit(1), F.lit(100)), F.lit(0.0),
        lambda acc, k: acc + F.when(k % 2 == 1, 1.0).otherwise(-1.0) * F.exp(-2.0 * k * k * lam * lam))
    p = F.when(lam <= 0, F.lit(1.0)).when(lam < 1.18, small).otherwise(large)
    return F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))


# ---------------------------------------------------------------- per-feature tests

def _cdf(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Per-value counts with inclusive running sums ``rb, rc`` over sorted values
    and ``next_value``, computed per (key, value bucket) with bucket offsets."""
    k = [*keys, "feature"]
    rng = counts.groupBy(*k).agg(F.min("value").alias("__lo"), F.max("value").alias("__hi"),
                                 F.count(F.lit(1)).alias("__distinct"))
    # Enough buckets that each holds about CDF_BUCKET_VALUES distinct values.
    rng = rng.withColumn("__nb", F.least(F.ceil(F.col("__distinct") / F.lit(CDF_BUCKET_VALUES)),
                                          F.lit(CDF_BUCKETS)).cast("int"))
    c = counts.join(rng, k)
    span = F.col("__hi") - F.col("__lo")
    bk = F.when(span > 0, F.least(F.floor((F.col("value") - F.col("__lo")) / span * F.col("__nb")),
                                  F.col("__nb") - 1)).otherwise(F.lit(0)).cast("int")
    c = c.withColumn("__bk", bk).drop("__lo", "__hi", "__distinct", "__nb")
    per_bucket = c.groupBy(*k, "__bk").agg(F.sum("cb").alias("__sb"), F.sum("cc").alias("__sc"),
                                           F.min("value").alias("__first"))
    before = Window.partitionBy(*k).orderBy("__bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *k, "__bk", F.coalesce(F.sum("__sb").over(before), F.lit(0)).alias("__ob"),
        F.coalesce(F.sum("__sc").over(before), F.lit(0)).alias("__oc"),
        F.lead("__first").over(Window.partitionBy(*k).orderBy("__bk")).alias("__next_first"))
    inner = Window.partitionBy(*k, "__bk").orderBy("value")
    upto = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (c.join(offsets, [*k, "__bk"])
            .select(*k, "value", "cb", "cc",
                    (F.col("__ob") + F.sum("cb").over(upto)).alias("rb"),
                    (F.col("__oc") + F.sum("cc").over(upto)).alias("rc"),
                    F.coalesce(F.lead("value").over(inner), F.col("__next_first")).alias("next_value")))


def feature_tests(values: DataFrame, keys: list[str]) -> DataFrame:
    """``tests_of_counts`` for ``long_values``."""
    return tests_of_counts(value_counts(values, keys), keys)


def tests_of_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and feature, from ``value_counts``: sizes, distinct baseline
    values, KS statistic and p-value, Wasserstein distance (raw and normed),
    chi-square p-value and Jensen-Shannon distance."""
    k = [*keys, "feature"]
    # Every statistic below reads the per-value counts; materialise them once
    # (a reliable checkpoint, so the exploded input is scanned a single time).
    counts = counts.checkpoint()
    sizes = counts.groupBy(*k).agg(F.sum("cb").alias("n_b"), F.sum("cc").alias("n_c"),
                                   F.count_if(F.col("cb") > 0).alias("k_b"),
                                   F.count_if((F.col("cb") == 0) & (F.col("cc") > 0)).alias("unseen"),
                                   F.sum(F.col("cb") * F.col("value")).alias("__sum_b"))
    mean_b = sizes.select(*k, F.try_divide(F.col("__sum_b"), F.col("n_b")).alias("__mean_b"))
    spread = (counts.where(F.col("cb") > 0).join(mean_b, k)
              .groupBy(*k).agg(F.sqrt(F.sum(F.col("cb") * (F.col("value") - F.col("__mean_b")) ** 2)
                                      / F.sum("cb")).alias("sd_b")))
    sizes = sizes.drop("__sum_b")
    cdf = _cdf(counts, keys).join(sizes, k)
    fb = F.try_divide(F.col("rb"), F.col("n_b"))
    fc = F.try_divide(F.col("rc"), F.col("n_c"))
    gap = F.abs(fb - fc)
    dist = cdf.groupBy(*k).agg(
        F.max(gap).alias("ks"),
        F.sum(F.coalesce(gap * (F.col("next_value") - F.col("value")), F.lit(0.0))).alias("w1"))
    # Frequency tests over baseline values, used when there are few of them.
    p = F.try_divide(F.col("cb"), F.col("n_b"))
    q = F.try_divide(F.col("cc"), F.col("n_c"))
    e = p * F.col("n_c")
    m = (p + q) / 2

    def xlogy(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log(a / b)).otherwise(F.lit(0.0))

    freq = counts.join(sizes, k).groupBy(*k).agg(
        F.sum(F.when(F.col("cb") > 0, F.try_divide((F.col("cc") - e) * (F.col("cc") - e), e))).alias("chi2"),
        F.sum(0.5 * xlogy(p, m) + 0.5 * xlogy(q, m)).alias("js_div"))
    out = sizes.join(dist, k, "left").join(freq, k, "left").join(spread, k, "left")
    empty = (F.col("n_b") == 0) | (F.col("n_c") == 0)
    lam = F.col("ks") * F.sqrt(F.try_divide(F.col("n_b") * F.col("n_c"), F.col("n_b") + F.col("n_c")))
    chi_p = (F.when(F.col("unseen") > 0, F.lit(0.0))
             .when(F.col("k_b") <= 1, F.lit(1.0))
             .otherwise(chi2_sf(F.col("chi2"), F.col("k_b") - 1)))
    return out.select(
        *k, F.col("n_b").cast("long").alias("n_baseline"), F.col("n_c").cast("long").alias("n_current"),
        "k_b", F.when(~empty, F.col("ks")).alias("ks"), F.when(~empty, kolmogorov_sf(lam)).alias("ks_p"),
        F.when(~empty, F.col("w1")).alias("wasserstein"),
        F.when(~empty, F.col("w1") / F.greatest(F.coalesce("sd_b", F.lit(0.0)), F.lit(0.001))).alias("normed"),
        F.when(~empty, chi_p).alias("chi_p"),
        F.when(~empty, F.sqrt(F.greatest(F.col("js_div"), F.lit(0.0)))).alias("js"))


def chosen_test(tests: DataFrame, keys: list[str]) -> DataFrame:
    """Pick the test per feature from sample size and distinct values:
    ``test, score`` (4 places) and ``drifted``."""
    few = F.col("k_b") <= FEW_VALUES
    small = F.col("n_baseline") <= SMALL_SAMPLE
    test = (F.when(few & small, "chisquare").when(few, "jensenshannon")
            .when(small, "ks").otherwise("wasserstein"))
    raw = (F.when(few & small, F.col("chi_p")).when(few, F.col("js"))
           .when(small, F.col("ks_p")).otherwise(F.col("normed")))
    drifted = (F.when(few & small, raw < CHI2_ALPHA).when(few, raw >= DISTANCE_DRIFT)
               .when(small, raw <= KS_ALPHA).otherwise(raw >= DISTANCE_DRIFT))
    return tests.select(*keys, "feature", test.alias("test"), round_half_away(raw, 4).alias("score"),
                        F.coalesce(drifted, F.lit(False)).alias("drifted"))


def all_features(keys_df: DataFrame, features=schemas.MODEL_FEATURES) -> DataFrame:
    return keys_df.select("*", F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"))


def enough_rows() -> Column:
    """Whether both sides of ``row_counts`` are large enough to compare."""
    return (F.col("baseline_samples") > MIN_BASELINE_ROWS) & (F.col("current_samples") > MIN_CURRENT_ROWS)


def summaries(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One drift summary per key, from tagged rows."""
    return summarised(row_counts(rows, keys), value_counts(long_values(rows, keys), keys), keys)


def summarised(counts: DataFrame, values: DataFrame, keys: list[str]) -> DataFrame:
    """One drift summary per key, from ``row_counts`` and ``value_counts``:
    status, verdicts and the per-feature score map."""
    chosen = chosen_test(tests_of_counts(values, keys), keys)
    per_key = chosen.groupBy(*keys).agg(
        F.count_if("drifted").cast("int").alias("n_drifted"),
        F.map_from_entries(F.collect_list(F.struct("feature", "score"))).alias("scores"))
    ok = enough_rows()
    n_total = len(schemas.MODEL_FEATURES)
    n_drifted = F.when(ok, F.coalesce("n_drifted", F.lit(0))).otherwise(F.lit(0)).cast("int")
    score = round_half_away(n_drifted / F.lit(float(n_total)), 4)
    return counts.join(per_key, keys, "left").select(
        *keys, F.when(ok, "ok").otherwise("insufficient_data").alias("status"),
        (score >= DATASET_DRIFT_SHARE).alias("drift_detected"), score.alias("drift_score"),
        F.lit(FEATURE_THRESHOLD).alias("threshold"), n_drifted.alias("n_drifted_features"),
        F.lit(n_total).alias("n_total_features"),
        F.when(ok, F.coalesce("scores", F.create_map().cast("map<string,double>")))
        .otherwise(F.create_map().cast("map<string,double>")).alias("column_drift"),
        "baseline_samples", "current_samples")


def empty_summary_row(spark, as_of: datetime) -> DataFrame:
    """The summary of an instant with no rows on either side."""
    return spark.createDataFrame(
        [(as_of, "insufficient_data", False, 0.0, FEATURE_THRESHOLD, 0, len(schemas.MODEL_FEATURES), {}, 0, 0)],
        "as_of timestamp, status string, drift_detected boolean, drift_score double, threshold double, "
        "n_drifted_features int, n_total_features int, column_drift map<string,double>, "
        "baseline_samples bigint, current_samples bigint")


# ---------------------------------------------------------------- PSI and missing values

def psi(rows: DataFrame, keys: list[str], bins: int = PSI_BINS) -> DataFrame:
    """Population stability index per feature over equal-width baseline bins."""
    v = long_values(rows, keys).where(F.col("value").isNotNull() & ~F.isnan("value"))
    k = [*keys, "feature"]
    rng = v.where(F.col("side") == "baseline").groupBy(*k).agg(F.min("value").alias("lo"),
                                                               F.max("value").alias("hi"))
    j = v.join(rng, k, "left")
    width = (F.col("hi") - F.col("lo")) / bins
    b = (F.when(F.col("hi") > F.col("lo"),
                F.least(F.greatest(F.floor((F.col("value") - F.col("lo")) / width) + 1, F.lit(1)), F.lit(bins)))
         .when(F.col("value") <= F.col("lo"), F.lit(1)).otherwise(F.lit(bins))).cast("int")
    per_bin = j.where(F.col("lo").isNotNull()).groupBy(*k, b.alias("bin")).agg(
        F.count_if(F.col("side") == "baseline").alias("nb"), F.count_if(F.col("side") == "current").alias("nc"))
    totals = per_bin.groupBy(*k).agg(F.sum("nb").alias("tb"), F.sum("nc").alias("tc"))
    grid = rng.select(*k, F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    g = (grid.join(per_bin, [*k, "bin"], "left").join(totals, k)
         .select(*k, F.coalesce("nb", F.lit(0)).alias("nb"), F.coalesce("nc", F.lit(0)).alias("nc"), "tb", "tc"))

    def share(n: str, t: str) -> Column:
        s = F.try_divide(F.col(n), F.col(t))
        return F.when(s == 0, F.lit(PSI_FLOOR)).otherwise(s)

    bs, cs = share("nb", "tb"), share("nc", "tc")
    out = g.groupBy(*k).agg(F.sum((cs - bs) * F.log(cs / bs)).alias("psi"),
                            F.max("tc").alias("tc"))
    out = out.withColumn("psi", F.when(F.col("tc") > 0, F.col("psi")))
    return out.select(*k, "psi", F.coalesce(F.col("psi") > PSI_ALERT, F.lit(False)).alias("alert"))


def missing_values(rows: DataFrame, keys: list[str], key_rows: DataFrame,
                   sides=("baseline", "current")) -> DataFrame:
    """Missing (null, NaN, infinite) counts and shares per side and feature.

    ``key_rows`` lists the keys to report, so an empty side still gets its
    rows (with ``n_rows`` 0 and a null share).
    """
    per = rows.groupBy(*keys, "side").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(~finite(F.col(f).cast("double"))).alias(f) for f in schemas.MODEL_FEATURES])
    long = per.select(*keys, "side", "n_rows", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("n_missing")) for f in schemas.MODEL_FEATURES]))
        .alias("kv")).select(*keys, "side", "kv.feature", "n_rows", "kv.n_missing")
    grid = all_features(key_rows.select(*keys, F.explode(F.array(*[F.lit(s) for s in sides])).alias("side")))
    return (grid.join(long, [*keys, "side", "feature"], "left")
            .select(*keys, "side", "feature", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                    F.coalesce("n_missing", F.lit(0)).cast("long").alias("n_missing"),
                    F.try_divide(F.col("n_missing"), F.col("n_rows")).alias("missing_share")))
