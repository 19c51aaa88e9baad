"""Display-oriented reports over feature rows, ticks and predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickwise import schemas
from tickwise.operators.ranking import with_arrival_rank, with_row_window

AGGRESSIVE_ABOVE = 0.003
MODERATE_ABOVE = 0.001
SCORE_SLOPE = 20000
STRONG_ABOVE = 0.65
EMA_SPAN = 6
EMA_WINDOW = 120
HISTORY_DEPTH = 120
HISTOGRAM_BINS = 14


def momentum_band(momentum: Column) -> tuple[Column, Column]:
    """Band (AGGRESSIVE, MODERATE, NEUTRAL) and a 0..99 strength score."""
    m = F.abs(momentum)
    band = (F.when(m > AGGRESSIVE_ABOVE, "AGGRESSIVE").when(m > MODERATE_ABOVE, "MODERATE")
            .otherwise("NEUTRAL"))
    score = F.least((m * F.lit(float(SCORE_SLOPE))).cast("long"), F.lit(99)).cast("int")
    return band, score


def strength(confidence: Column) -> Column:
    return F.when(confidence > STRONG_ABOVE, "STRONG").otherwise("MODERATE")


def trades_per_second(count_5m: Column) -> Column:
    return F.round(count_5m / F.lit(300.0), 1)


def scaled_features(history: DataFrame) -> DataFrame:
    """Each feature scaled into [0, 1] for display, capped at 1."""
    base = F.when(F.col("current_price") > 1, F.col("current_price")).otherwise(F.lit(100.0))
    return history.select(
        "symbol", "computed_at",
        F.least(F.abs("momentum_1m") * 500, F.lit(1.0)).alias("momentum_s"),
        F.least(F.abs(F.col("avg_price_5m") / base), F.lit(1.0)).alias("avg_price_s"),
        F.least(F.abs(F.col("vwap_10m") / base), F.lit(1.0)).alias("vwap_s"),
        F.least(F.col("volatility_10m") * 100, F.lit(1.0)).alias("volatility_s"),
        F.least(F.col("trade_count_5m") / F.lit(5000.0), F.lit(1.0)).alias("count_s"))


def feature_histogram(history: DataFrame, features=schemas.MODEL_FEATURES, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins per feature over all values, empty bins included.

    Values are unpivoted to (feature, value); the per-feature range is a
    one-row-per-feature aggregate, broadcast back (bounded by the feature
    count). Bin ``k`` is ``[lo_k, hi_k)`` with ``lo_k = lo + (k-1) * width``;
    the maximum falls in the last bin.
    """
    long = history.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
        .alias("kv")).select("kv.feature", "kv.value")
    long = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    rng = long.groupBy("feature").agg(F.min("value").alias("vmin"), F.max("value").alias("vmax"))
    lo = F.when(F.col("vmin") == F.col("vmax"), F.col("vmin") - 0.5).otherwise(F.col("vmin"))
    hi = F.when(F.col("vmin") == F.col("vmax"), F.col("vmax") + 0.5).otherwise(F.col("vmax"))
    rng = rng.select("feature", lo.alias("lo0"), hi.alias("hi0"), ((hi - lo) / bins).alias("width"))

    def edge(k: Column) -> Column:
        return F.when(k >= bins, F.col("hi0")).otherwise(F.col("lo0") + k * F.col("width"))

    v = long.join(F.broadcast(rng), "feature")
    b0 = F.least(F.greatest(F.floor((F.col("value") - F.col("lo0")) / F.col("width")) + 1, F.lit(1)),
                 F.lit(bins)).cast("int")
    v = v.withColumn("b0", b0)
    b = (F.when((F.col("b0") > 1) & (F.col("value") < edge(F.col("b0") - 1)), F.col("b0") - 1)
         .when((F.col("b0") < bins) & (F.col("value") >= edge(F.col("b0"))), F.col("b0") + 1)
         .otherwise(F.col("b0")))
    counts = v.groupBy("feature", b.alias("bin")).agg(F.count(F.lit(1)).alias("n_values"))
    grid = rng.select("feature", "lo0", "hi0", "width",
                      F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = (grid.join(counts, ["feature", "bin"], "left")
           .select("feature", "bin", edge(F.col("bin") - 1).alias("lo"), edge(F.col("bin")).alias("hi"),
                   F.coalesce("n_values", F.lit(0).cast("long")).alias("n_values")))
    first_max = F.min_by(F.col("bin"), F.struct(-F.col("n_values"), F.col("bin"))).over(Window.partitionBy("feature"))
    return out.select("feature", F.col("bin").cast("int"), "lo", "hi", ((F.col("lo") + F.col("hi")) / 2).alias("centre"),
                      "n_values", (F.col("bin") == first_max).alias("modal"))


def positive_price_ticks(ticks: DataFrame) -> DataFrame:
    return ticks.where(F.col("price").isNotNull() & ~F.isnan("price") & (F.col("price") > 0))


def price_ema(ticks: DataFrame, span: int = EMA_SPAN, depth: int = EMA_WINDOW,
              rows_per_segment: int = 2_000_000, bucket_rows: int = 1_000_000) -> DataFrame:
    """Adjusted exponential mean with ``r = 1 - 2/(span+1)`` over each tick's
    last ``depth`` positive prices (its own included), per symbol.

    Input: ``arrival_seq, symbol, price`` of positive-price ticks. The last
    ``depth`` rows of a symbol are found by arrival rank, so a hot symbol is
    spread over rank buckets (see ``ranking``).
    """
    r = 1.0 - 2.0 / (span + 1)
    ranked = with_arrival_rank(ticks.select("arrival_seq", "symbol", "price"), "symbol", "arrival_seq",
                               rows_per_segment)
    parts = with_row_window(ranked, "symbol", "rank", depth, bucket_rows)
    w = Window.partitionBy("symbol", "__part").orderBy("rank")
    # sum_i r^i * x[t-i] as fixed-weight lags (generated code, one pass), and
    # the weight total in closed form over the m = min(rank, depth) prices seen.
    num = F.col("price")
    for i in range(1, depth):
        num = num + F.lit(r ** i) * F.coalesce(F.lag("price", i).over(w), F.lit(0.0))
    m = F.least(F.col("rank"), F.lit(depth))
    den = (F.lit(1.0) - F.pow(F.lit(r), m)) / F.lit(1.0 - r)
    return (parts.select("arrival_seq", "symbol", "price", "__copy", (num / den).alias("ema"))
            .where(~F.col("__copy")).drop("__copy"))


def recent_history(ticks: DataFrame, depth: int = HISTORY_DEPTH) -> DataFrame:
    """Per symbol the last ``depth`` ticks by arrival, ``pos`` 1 = most recent.

    A rank filter on a window lets Spark limit each group before the
    shuffle (window group limit), so a hot symbol sends only ``depth`` rows
    per task.
    """
    w = Window.partitionBy("symbol").orderBy(F.desc("arrival_seq"))
    return (ticks.select("symbol", "arrival_seq", "price", F.row_number().over(w).alias("pos"))
            .where(F.col("pos") <= depth)
            .select("symbol", F.col("pos").cast("int"), "arrival_seq", "price"))
