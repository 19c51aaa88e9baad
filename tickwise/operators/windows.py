"""Per-symbol trailing windows over ticks in arrival order.

Semantics
---------
Ticks of one symbol are processed in arrival order (``arrival_seq``). A
tick's effective time ``M`` is the running maximum of tick time over the
symbol's ticks that arrived so far, itself included, so a late tick is
never reordered: it is timed as "now" for the feature job. The ``W``-second
window of a tick holds the symbol's ticks that arrived up to and including
it whose ``M`` is at least its own ``M - W``. Both ends are inclusive, and
ticks tied on time that arrive later are not yet in the window.

Because ``M`` never decreases in arrival order, every window is a
contiguous run of arrivals ending at the tick itself. Its sums are a
difference of two running sums: everything up to this arrival, minus
everything whose ``M`` is older than ``M - W``. Both are growing frames
that Spark evaluates in one linear pass over one sort, instead of
re-aggregating a sliding frame per row.

Plan at scale
-------------
A symbol can carry a large share of all ticks, so no step partitions by
symbol alone:

1. Running maximum (two passes). Arrivals are cut into contiguous
   ``arrival_seq`` segments. A small table of per-(symbol, segment) maxima
   gives each segment the maximum of everything before it (a prefix over
   segments), joined back by (symbol, segment). AQE broadcasts that table
   while it is small and shuffles it otherwise. The running maximum inside
   a segment is a window over (symbol, segment).
2. Window sums. Ticks are grouped by (symbol, bucket of ``M``). A bucket is
   at least as long as the longest window, so a tick's window can only
   reach into the previous bucket; ticks in the last ``W_max`` seconds of a
   bucket are also copied into the next one, flagged as copies, and dropped
   after the sums. Copies add ``W_max / bucket`` of the rows. A symbol with
   more than ``rows_per_bucket`` ticks in some hour gets the shortest
   buckets, so that its hours are spread over several tasks.

Exact arithmetic
----------------
Prices are summed as integers at a fixed decimal scale (``price_scale``
digits). Sums of prices can pass 64 bits, so their upper and lower halves are
summed apart, each as a long, and put together in ``decimal(38,0)``; squares
and price-volume products are decimals throughout. Means and VWAP are rounded
by exact integer division. Squares are taken around the whole part of the mean,
which is exact and keeps them small, so equal prices give exactly zero.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, functions as F

from tickwise.functions.numeric import round_div_half_away, round_half_away

US = 1_000_000
_HALF = 31  # bits of a scaled price's lower half; each half can be summed over 2**31 ticks


@dataclass(frozen=True)
class WindowPlan:
    """Tuning of the trailing-window plan; results never depend on it.

    windows_s:        window lengths in seconds.
    bucket_s:         length of the ``M`` buckets of step 2; raised to the
                      longest window if smaller.
    rows_per_segment: target arrivals per ``arrival_seq`` segment of step 1.
    rows_per_bucket:  ticks in an hour from which a symbol gets the shortest
                      buckets.
    price_scale:      decimal digits kept when prices are summed as integers.
    """

    windows_s: tuple[int, ...] = (60, 300, 600)
    bucket_s: int = 3600
    rows_per_segment: int = 2_000_000
    rows_per_bucket: int = 1_000_000
    price_scale: int = 8

    def bucket_us(self, busy: list[str]) -> Column:
        """Length of a tick's bucket; the ``busy`` symbols have the shortest."""
        short = max(self.windows_s) * US
        return F.when(F.col("symbol").isin(busy), short).otherwise(max(self.bucket_s * US, short)).cast("long")


def _scaled_price(price: Column, scale: int) -> Column:
    return F.round(price * F.lit(10.0 ** scale)).cast("long")


def extent(ticks: DataFrame, plan: WindowPlan) -> Row:
    """First and last arrival ``lo`` and ``hi``, the number ``n`` of ticks, and the ``busy`` symbols."""
    hourly = ticks.groupBy("symbol", F.floor(F.unix_micros("ts") / (3600 * US))).agg(
        F.min("arrival_seq").alias("lo"), F.max("arrival_seq").alias("hi"), F.count(F.lit(1)).alias("n"))
    return hourly.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
                      F.collect_set(F.when(F.col("n") > plan.rows_per_bucket, F.col("symbol"))).alias("busy")).first()


def with_effective_time(ticks: DataFrame, plan: WindowPlan = WindowPlan(), stats: Row | None = None) -> DataFrame:
    """Add ``mu``: the running maximum of ``ts`` (epoch micros) per symbol.

    Input columns: ``arrival_seq, symbol, ts`` (plus any others, kept).
    ``stats`` is the ticks' ``extent``, if it is known already.
    """
    t = ticks.withColumn("tu", F.unix_micros("ts"))
    stats = stats or t.agg(F.min("arrival_seq").alias("lo"), F.max("arrival_seq").alias("hi"),
                           F.count(F.lit(1)).alias("n")).first()
    if stats is None or stats["n"] == 0:
        return t.withColumn("mu", F.col("tu")).withColumn("seg", F.lit(0).cast("long"))
    n_seg = max(1, math.ceil(stats["n"] / plan.rows_per_segment))
    span = float(stats["hi"] - stats["lo"] + 1)
    seg = F.floor((F.col("arrival_seq") - F.lit(stats["lo"])).cast("double")
                  * F.lit(float(n_seg)) / F.lit(span)).cast("long")
    t = t.withColumn("seg", seg)
    within = Window.partitionBy("symbol", "seg").orderBy("arrival_seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    if n_seg == 1:
        return t.withColumn("mu", F.max("tu").over(within))
    seg_max = t.groupBy("symbol", "seg").agg(F.max("tu").alias("seg_max"))
    before = Window.partitionBy("symbol").orderBy("seg").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = seg_max.select("symbol", "seg", F.max("seg_max").over(before).alias("carry"))
    return (t.join(carry, ["symbol", "seg"], "left")
            .withColumn("mu", F.greatest(F.coalesce("carry", "tu"), F.max("tu").over(within)))
            .drop("carry"))


def trailing_sums(ticks: DataFrame, plan: WindowPlan = WindowPlan(),
                  with_first_seq: bool = False) -> DataFrame:
    """Window sizes and exact sums for every tick and window length.

    Input: ``arrival_seq, symbol, price, volume, ts``. Output keeps those and
    adds ``mu`` and, for each window ``W``: ``n_W`` (ticks), ``sp_W`` (sum of
    scaled prices), ``sv_W`` (sum of volumes), ``spp_W`` (sum of squared scaled
    prices) and ``spv_W`` (sum of scaled price times volume), and optionally
    ``first_seq_W``. Sums of prices and products are ``decimal(38,0)``.
    """
    wmax_us = max(plan.windows_s) * US
    stats = extent(ticks, plan)
    bucket_us = plan.bucket_us(stats["busy"])
    t = with_effective_time(ticks, plan, stats).drop("seg", "tu")
    t = (t.withColumn("P", _scaled_price(F.col("price"), plan.price_scale))
         .withColumn("P_high", F.shiftright("P", _HALF)).withColumn("P_low", F.col("P").bitwiseAND((1 << _HALF) - 1))
         .withColumn("PP", F.col("P").cast("decimal(20,0)") * F.col("P").cast("decimal(20,0)"))
         .withColumn("PV", F.col("P").cast("decimal(20,0)") * F.col("volume").cast("decimal(20,0)"))
         .withColumn("one", F.lit(1).cast("long")))
    bucket = F.floor(F.col("mu") / bucket_us).cast("long")
    near_end = F.col("mu") >= (bucket + 1) * bucket_us - F.lit(wmax_us)
    t = (t.withColumn("bucket", bucket)
         .withColumn("shift", F.explode(F.when(near_end, F.array(F.lit(0), F.lit(1)))
                                        .otherwise(F.array(F.lit(0)))))
         .withColumn("part", F.col("bucket") + F.col("shift"))
         .withColumn("is_copy", F.col("shift") == 1)
         .drop("bucket", "shift"))

    sums = {"one": "n", "P_high": "high", "P_low": "low", "volume": "sv", "PP": "spp", "PV": "spv"}
    upto = (Window.partitionBy("symbol", "part").orderBy("mu", "arrival_seq")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cols = [F.sum(src).over(upto).alias(f"run_{src}") for src in sums]
    if with_first_seq:
        cols += [F.lead("arrival_seq").over(
            Window.partitionBy("symbol", "part").orderBy("mu", "arrival_seq")).alias("next_seq"),
            F.min("arrival_seq").over(upto).alias("part_first_seq")]
    t = t.select("*", *cols)

    out = []
    for w in plan.windows_s:
        older = (Window.partitionBy("symbol", "part").orderBy("mu")
                 .rangeBetween(Window.unboundedPreceding, -(w * US + 1)))
        # Squares and price-volume products are only needed on the longest window.
        wanted = sums if w == max(plan.windows_s) else {k: sums[k] for k in ("one", "P_high", "P_low", "volume")}
        for src, name in wanted.items():
            run = F.col(f"run_{src}")
            zero = F.lit(0).cast("decimal(38,0)" if src in ("PP", "PV") else "long")
            out.append((run - F.coalesce(F.sum(src).over(older), zero)).alias(f"{name}_{w}"))
        if with_first_seq:
            out.append(F.coalesce(F.max("next_seq").over(older), F.col("part_first_seq"))
                       .alias(f"first_seq_{w}"))
    t = t.select(*ticks.columns, "mu", "is_copy", *out).where(~F.col("is_copy")).drop("is_copy")
    halves = {w: (F.col(f"high_{w}").cast("decimal(20,0)"), F.col(f"low_{w}")) for w in plan.windows_s}
    return (t.withColumns({f"sp_{w}": (high * F.lit(1 << _HALF).cast("decimal(10,0)") + low).cast("decimal(38,0)")
                           for w, (high, low) in halves.items()})
            .drop(*(f"{half}_{w}" for w in plan.windows_s for half in ("high", "low"))))


def feature_columns(sums: DataFrame, plan: WindowPlan = WindowPlan()) -> DataFrame:
    """The six served features from ``trailing_sums`` (60, 300 and 600 s windows).

    avg_price_5m   mean price over 300 s, 4 places
    momentum_1m    (price - a) / a with a the unrounded 60 s mean, 0 if a <= 0, 6 places
    vwap_10m       sum(price * volume) / sum(volume) over 600 s, 0 without volume, 4 places
    volatility_10m population standard deviation of price over 600 s, 0 below 2 ticks, 6 places
    trade_count_5m ticks over 300 s
    current_price  the tick's price, 4 places; computed_at is ``M``.
    """
    s = plan.price_scale
    unit4 = F.lit(10 ** (s - 4)).cast("decimal(38,0)")
    avg5 = (round_div_half_away(F.col("sp_300"), F.col("n_300").cast("decimal(38,0)") * unit4)
            .cast("double") / 1e4)
    avg1 = F.col("sp_60").cast("double") / F.col("n_60") / F.lit(10.0 ** s)
    momentum = F.when(avg1 > 0, (F.col("price") - avg1) / avg1).otherwise(F.lit(0.0))
    vwap = F.when(F.col("sv_600") == 0, F.lit(0.0)).otherwise(
        round_div_half_away(F.col("spv_600"), F.col("sv_600").cast("decimal(38,0)") * unit4)
        .cast("double") / 1e4)
    n, mean = F.col("n_600"), F.expr("sp_600 div n_600")
    rest = (F.col("sp_600") - mean * n.cast("decimal(20,0)")).cast("double")
    # Sum of squares around the mean's whole part, then around the mean itself.
    around = F.col("spp_600") - mean * (F.col("sp_600") * 2 - mean * n.cast("decimal(20,0)")).cast("decimal(38,0)")
    variance = (around.cast("double") - rest * rest / n) / n / F.lit(10.0 ** (2 * s))
    volatility = F.when(F.col("n_600") < 2, F.lit(0.0)).otherwise(F.sqrt(variance))
    return sums.select(
        "arrival_seq", "symbol",
        F.timestamp_micros("mu").alias("computed_at"),
        round_half_away(F.col("price"), 4).alias("current_price"),
        avg5.alias("avg_price_5m"),
        round_half_away(momentum, 6).alias("momentum_1m"),
        vwap.alias("vwap_10m"),
        round_half_away(volatility, 6).alias("volatility_10m"),
        F.col("n_300").alias("trade_count_5m"),
    )


def feature_vectors(ticks: DataFrame, plan: WindowPlan = WindowPlan()) -> DataFrame:
    """For every tick, the six features the live job would emit after it."""
    return feature_columns(trailing_sums(ticks, plan), plan)


def window_summary(ticks: DataFrame, plan: WindowPlan = WindowPlan()) -> DataFrame:
    """One row per tick and window length: size, sums and first arrival in it.

    Columns: ``arrival_seq, window_s, symbol, n_ticks, sum_price, sum_volume,
    first_seq``. ``sum_price`` is the exact integer sum at ``price_scale``
    digits converted once to double.
    """
    sums = trailing_sums(ticks, plan, with_first_seq=True)
    scale = F.lit(10.0 ** plan.price_scale)
    per_window = [F.struct(F.lit(w).alias("window_s"), F.col(f"n_{w}").alias("n_ticks"),
                           (F.col(f"sp_{w}").cast("double") / scale).alias("sum_price"),
                           F.col(f"sv_{w}").alias("sum_volume"),
                           F.col(f"first_seq_{w}").alias("first_seq"))
                  for w in plan.windows_s]
    return (sums.select("arrival_seq", "symbol", F.explode(F.array(*per_window)).alias("w"))
            .select("arrival_seq", "w.window_s", "symbol", "w.n_ticks", "w.sum_price",
                    "w.sum_volume", "w.first_seq"))


def late_tick_marks(ticks: DataFrame, plan: WindowPlan = WindowPlan(windows_s=(60,))) -> DataFrame:
    """Mark late ticks and give the effective time the windows use for them.

    ``effective_time`` is ``M``; ``late`` is true when the tick's own time is
    before it; ``lag_s`` is the gap in seconds; ``count_1m`` the ticks in the
    60-second window measured on effective time.
    """
    sums = trailing_sums(ticks, plan)
    w = plan.windows_s[0]
    return sums.select(
        "arrival_seq", "symbol", F.col("ts").alias("tick_time"),
        F.timestamp_micros("mu").alias("effective_time"),
        (F.unix_micros("ts") < F.col("mu")).alias("late"),
        ((F.col("mu") - F.unix_micros("ts")) / US).alias("lag_s"),
        F.col(f"n_{w}").alias("count_1m"))
