"""Emit throttle: which ticks emit a feature row, at most one per symbol per
interval of effective time.

Rule: a symbol's first tick emits; a later tick emits when its effective
time ``M`` is at least ``interval`` after the ``M`` of the last *emitted*
tick. Ticks tied on ``M`` after an emitting tick never emit, so only the
first arrival at each distinct ``M`` can emit, and the rule is a greedy walk
over a symbol's sorted distinct ``M`` values: from an emitted value ``v``
jump to the first value ``>= v + interval``.

The walk is sequential per symbol, so a hot symbol must not be one task.
The plan splits each symbol's values into time segments and composes them:

1. Per (symbol, segment): the first emission inside a segment depends only
   on the threshold carried in (last emission before it, plus interval),
   and that threshold is below ``v0 + interval`` (``v0`` the segment's first
   value). So the possible first emissions are the values within one
   interval of ``v0`` (plus "none"). For each candidate start the segment's
   walk gives its last emission; walks that meet share the rest (memoised).
   Output: a small transfer table per segment.
2. Per symbol: fold the transfer tables in segment order to get each
   segment's incoming threshold. The table has one row per candidate, so
   its size is bounded by the ticks in the first interval of each segment.
3. Per (symbol, segment): walk from the incoming threshold and emit.

Every walk costs one binary search per emission, and emissions are bounded
by segment length / interval, however many ticks arrive.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tickwise.operators.windows import US, WindowPlan, with_effective_time

INTERVAL_S = 0.5
SEGMENT_ROWS = 1_000_000     # target distinct values per segment
MIN_SEGMENT_S = 10
NO_THRESHOLD = np.iinfo(np.int64).min


def _walk(v: np.ndarray, start: int, interval: int) -> list[int]:
    out = []
    i = start
    n = len(v)
    while i < n:
        out.append(i)
        i = int(np.searchsorted(v, v[i] + interval, side="left"))
    return out


def _transfer(v: np.ndarray, interval: int) -> list[tuple[int, int, int | None]]:
    """``(lo, hi, last)``: an incoming threshold ``thr`` with ``lo < thr <= hi``
    starts the walk at the candidate whose walk ends at value ``last``
    (``None``: no emission, the threshold passes through)."""
    n = len(v)
    c = int(np.searchsorted(v, v[0] + interval, side="left"))
    final = {}
    rows = []
    for j in range(min(c, n - 1), -1, -1):
        path = []
        i = j
        while i < n and i not in final:
            path.append(i)
            i = int(np.searchsorted(v, v[i] + interval, side="left"))
        end = final[i] if i < n else (path[-1] if path else None)
        for p in path:
            final[p] = end
        lo = int(v[j - 1]) if j > 0 else int(NO_THRESHOLD)
        rows.append((lo, int(v[j]), int(v[final[j]])))
    if c >= n:
        rows.append((int(v[n - 1]), int(np.iinfo(np.int64).max), None))
    return rows


def _distinct_values(ticks: DataFrame, plan: WindowPlan, segment_rows: int, min_segment_s: float) -> DataFrame:
    """Distinct effective times per symbol with their first arrival, cut into
    time segments sized per symbol: about ``segment_rows`` values each, so a
    sparse symbol is one segment and a hot one is split."""
    m = with_effective_time(ticks.select("arrival_seq", "symbol", "ts"), plan)
    d = m.groupBy("symbol", "mu").agg(F.min("arrival_seq").alias("first_seq"))
    per_symbol = d.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("__n"), F.min("mu").alias("__lo"), F.max("mu").alias("__hi"))
    length = F.ceil(F.greatest(F.lit(float(min_segment_s * US)),
                               (F.col("__hi") - F.col("__lo") + 1).cast("double") * segment_rows
                               / F.col("__n"))).cast("long")
    per_symbol = per_symbol.select(
        "symbol", length.alias("__len"),
        # A symbol whose values fall in one segment needs no carried threshold.
        (F.floor(F.col("__lo") / length) == F.floor(F.col("__hi") / length)).alias("single"))
    return (d.join(per_symbol, "symbol")
            .withColumn("seg", F.floor(F.col("mu") / F.col("__len")).cast("long")).drop("__len"))


def emitting_ticks(ticks: DataFrame, interval_s: float = INTERVAL_S, segment_rows: int = SEGMENT_ROWS,
                   plan: WindowPlan = WindowPlan(), min_segment_s: float = MIN_SEGMENT_S) -> DataFrame:
    """``arrival_seq, symbol, emitted_at`` of the ticks that emit.

    Input: ``arrival_seq, symbol, ts``. The distinct-value table is
    checkpointed (reliably, under the session checkpoint folder) because the
    first and last step both read it. Symbols that fit in one segment skip
    the transfer and fold steps: their walk starts at their first value.
    """
    interval = int(round(interval_s * US))
    if min_segment_s * US <= interval:
        raise ValueError("segments must be longer than the throttle interval")
    distinct = _distinct_values(ticks, plan, segment_rows, min_segment_s).checkpoint()

    def transfer(key, pdf):
        v = np.sort(pdf["mu"].to_numpy(dtype=np.int64))
        rows = _transfer(v, interval)
        return pd.DataFrame({"symbol": key[0], "seg": key[1],
                             "lo": [r[0] for r in rows], "hi": [r[1] for r in rows],
                             "last": pd.array([r[2] for r in rows], dtype="Int64")})

    def emit(key, pdf):
        pdf = pdf.sort_values("mu")
        v = pdf["mu"].to_numpy(dtype=np.int64)
        thr = int(pdf["thr"].iloc[0])
        start = 0 if thr == NO_THRESHOLD else int(np.searchsorted(v, thr, side="left"))
        idx = _walk(v, start, interval)
        sel = pdf.iloc[idx]
        return pd.DataFrame({"arrival_seq": sel["first_seq"].to_numpy(), "symbol": key[0],
                             "mu": sel["mu"].to_numpy()})

    schema = "arrival_seq long, symbol string, mu long"
    single = (distinct.where("single").withColumn("thr", F.lit(int(NO_THRESHOLD)))
              .groupBy("symbol", "seg").applyInPandas(emit, schema))
    split = distinct.where(~F.col("single"))
    if split.limit(1).count() == 0:
        return single.select("arrival_seq", "symbol", F.timestamp_micros("mu").alias("emitted_at"))

    table = split.groupBy("symbol", "seg").applyInPandas(
        transfer, "symbol string, seg long, lo long, hi long, last long")

    def fold(key, pdf):
        pdf = pdf.sort_values(["seg", "hi"])
        out_seg, out_thr = [], []
        last_emit = None
        for seg, g in pdf.groupby("seg", sort=True):
            thr = NO_THRESHOLD if last_emit is None else last_emit + interval
            hit = g[(g["lo"] < thr) & (thr <= g["hi"])] if thr != NO_THRESHOLD else g.iloc[:1]
            out_seg.append(seg)
            out_thr.append(thr)
            if len(hit):
                nxt = hit.iloc[0]["last"]
                if not pd.isna(nxt):
                    last_emit = int(nxt)
        return pd.DataFrame({"symbol": key[0], "seg": out_seg, "thr": out_thr})

    incoming = table.groupBy("symbol").applyInPandas(fold, "symbol string, seg long, thr long")

    joined = split.join(incoming, ["symbol", "seg"])
    out = joined.groupBy("symbol", "seg").applyInPandas(emit, schema).unionByName(single)
    return out.select("arrival_seq", "symbol", F.timestamp_micros("mu").alias("emitted_at"))


class _Trailing:
    """Ticks and sums of one window, moved along tick by tick."""

    def __init__(self, length_us: int):
        self.length, self.start, self.sums = length_us, 0, [0, 0, 0, 0]

    def _count(self, p: int, v: int, sign: int) -> None:
        for i, x in enumerate((p, v, p * p, p * v)):
            self.sums[i] += sign * x

    def advance(self, m: list[int], p: list[int], v: list[int]) -> None:
        """Take in the last tick and let go of those that are now too old."""
        self._count(p[-1], v[-1], 1)
        while m[self.start] < m[-1] - self.length:
            self._count(p[self.start], v[self.start], -1)
            self.start += 1


class SymbolWindows:
    """Trailing windows and throttle of one symbol, updated tick by tick.

    Used by the streaming feature operator. Sums are exact integers at the
    same price scale as the batch plan and the roundings are the same, so
    stream and batch give the same rows. Each window keeps its start and its
    sums, so a tick costs the same however many ticks a window holds.
    """

    def __init__(self, plan: WindowPlan = WindowPlan(), interval_s: float = INTERVAL_S,
                 state: tuple | None = None):
        self.scale = 10 ** plan.price_scale
        self.interval = int(round(interval_s * US))
        self.windows = {w: _Trailing(w * US) for w in plan.windows_s}
        self.longest = self.windows[max(plan.windows_s)]
        self.seq, self.m, self.p, self.v = [], [], [], []
        self.mu, self.last_emit, self.emitted = None, None, False
        if state:
            *ticks, self.mu, self.last_emit, self.emitted = state
            for tick in zip(*ticks):
                self._append(*tick)

    def state(self) -> tuple:
        k = self.longest.start
        return (self.seq[k:], self.m[k:], self.p[k:], self.v[k:], self.mu, self.last_emit, self.emitted)

    def _scaled(self, price: float) -> int:
        x = price * float(self.scale)
        return int(np.floor(x + 0.5)) if x >= 0 else -int(np.floor(-x + 0.5))

    def _append(self, seq: int, mu: int, p: int, v: int) -> None:
        for column, value in zip((self.seq, self.m, self.p, self.v), (seq, mu, p, v)):
            column.append(value)
        for window in self.windows.values():
            window.advance(self.m, self.p, self.v)
        old = self.longest.start
        if old > len(self.m) // 2:  # rare enough that moving the rest costs little per tick
            del self.seq[:old], self.m[:old], self.p[:old], self.v[:old]
            for window in self.windows.values():
                window.start -= old

    def add(self, seq: int, tu: int, price: float, volume: int) -> dict | None:
        """Add one tick; return its feature row when it emits."""
        self.mu = tu if self.mu is None else max(self.mu, tu)
        self._append(seq, self.mu, self._scaled(price), int(volume))
        if self.emitted and self.mu - self.last_emit < self.interval:
            return None
        self.emitted, self.last_emit = True, self.mu
        return self._features(seq, self.mu, price)

    def _features(self, seq: int, mu: int, price: float) -> dict:
        (n1, (sp1, *_)), (n5, (sp5, *_)), (n10, (sp10, sv10, spp10, spv10)) = (
            (len(self.m) - self.windows[w].start, self.windows[w].sums) for w in (60, 300, 600))
        unit4 = self.scale // 10 ** 4
        avg5 = _round_div(sp5, n5 * unit4) / 1e4
        avg1 = float(sp1) / n1 / float(self.scale)
        momentum = (price - avg1) / avg1 if avg1 > 0 else 0.0
        vwap = 0.0 if sv10 == 0 else _round_div(spv10, sv10 * unit4) / 1e4
        mean = sp10 // n10 if sp10 >= 0 else -(-sp10 // n10)  # towards 0, as SQL divides
        rest = float(sp10 - mean * n10)
        around = float(spp10 - mean * (2 * sp10 - mean * n10))
        vol = 0.0 if n10 < 2 else float(np.sqrt((around - rest * rest / n10) / n10 / float(self.scale) ** 2))
        return {"arrival_seq": seq, "mu": mu, "current_price": round_half_up(price, 4),
                "avg_price_5m": avg5, "momentum_1m": round_half_up(momentum, 6), "vwap_10m": vwap,
                "volatility_10m": round_half_up(vol, 6), "trade_count_5m": n5}


def _round_div(num: int, den: int) -> int:
    sign = (1 if num >= 0 else -1) * (1 if den >= 0 else -1)
    a, b = abs(num), abs(den)
    return sign * ((2 * a + b) // (2 * b))


def round_half_up(x: float, places: int) -> float:
    """Round like Spark's ``round``: HALF_UP on the shortest decimal text."""
    from decimal import ROUND_HALF_UP, Decimal
    if x != x or x in (float("inf"), float("-inf")):
        return x
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))
