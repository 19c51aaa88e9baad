"""The stateful streaming feature operator.

``groupBy(symbol).applyInPandasWithState`` keeps, per symbol, the ticks of
the last ``W_max`` seconds of effective time, the running maximum time and
the time of the last emitted row. Each micro-batch's rows for a symbol are
sorted by ``arrival_seq`` across all Arrow chunks before they are applied,
so results do not depend on how the stream is cut into micro-batches. The
state is checkpointed with the query, so a restart resumes exactly.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickwise.operators.throttle import INTERVAL_S, SymbolWindows
from tickwise.operators.windows import WindowPlan

OUTPUT_SCHEMA = ("arrival_seq long, symbol string, mu long, current_price double, avg_price_5m double, "
                 "momentum_1m double, vwap_10m double, volatility_10m double, trade_count_5m long")
STATE_SCHEMA = ("seqs array<long>, ms array<long>, ps array<long>, vs array<long>, mu long, "
                "last_emit long, emitted boolean")
FEATURE_COLS = ["arrival_seq", "symbol", "computed_at", "current_price", "avg_price_5m", "momentum_1m",
                "vwap_10m", "volatility_10m", "trade_count_5m"]


def _updater(plan: WindowPlan, interval_s: float):
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ticks = pd.concat(list(batches), ignore_index=True).sort_values("arrival_seq", kind="stable")
        win = SymbolWindows(plan, interval_s, state.get if state.exists else None)
        rows = []
        for seq, tu, price, volume in zip(ticks["arrival_seq"], ticks["tu"], ticks["price"], ticks["volume"]):
            out = win.add(int(seq), int(tu), float(price), int(volume))
            if out is not None:
                rows.append(out)
        state.update(win.state())
        frame = pd.DataFrame(rows, columns=["arrival_seq", "mu", "current_price", "avg_price_5m",
                                            "momentum_1m", "vwap_10m", "volatility_10m", "trade_count_5m"])
        frame.insert(1, "symbol", key[0])
        yield frame
    return update


def stream_feature_rows(ticks: DataFrame, plan: WindowPlan = WindowPlan(),
                        interval_s: float = INTERVAL_S) -> DataFrame:
    """Emitted feature rows of a (streaming or batch) tick DataFrame with
    columns ``arrival_seq, symbol, price, volume, ts`` (NaN prices removed)."""
    t = ticks.select("arrival_seq", "symbol", "price", "volume", F.unix_micros("ts").alias("tu"))
    out = t.groupBy("symbol").applyInPandasWithState(
        _updater(plan, interval_s), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return out.withColumn("computed_at", F.timestamp_micros("mu")).select(*FEATURE_COLS)
