"""Declared schemas of the stored tables. Readers never infer."""

from pyspark.sql import types as T

S, D, L, I, TS, B = (T.StringType(), T.DoubleType(), T.LongType(),
                     T.IntegerType(), T.TimestampType(), T.BooleanType())


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INSTRUMENTS = _struct(("symbol", S), ("base_asset", S), ("quote_asset", S),
                      ("status", S), ("price_decimals", I), ("listed_at", TS))

TICK_FEED = _struct(("arrival_seq", L), ("event_id", S), ("symbol", S),
                    ("price", D), ("volume", L), ("bid", D), ("ask", D),
                    ("event_time", S), ("source", S), ("arrived_at", TS))

TRADE_ENVELOPES = _struct(("received_at", TS), ("conn_id", S), ("body", S))

FEATURE_LOG = _struct(("symbol", S), ("avg_price_5m", D), ("momentum_1m", D),
                      ("vwap_10m", D), ("volatility_10m", D),
                      ("trade_count_5m", L), ("current_price", D),
                      ("computed_at", TS))

SCORE_REQUESTS = _struct(("request_id", L), ("requested_at", TS),
                         ("client_ip", S), ("symbol", S))

PREDICTION_LOG = _struct(("symbol", S), ("prediction", S), ("confidence", D),
                         ("probability", D), ("model_ver", S),
                         ("latency_ms", D), ("logged_at", TS))

API_CALLS = _struct(("call_id", L), ("called_at", TS), ("client_ip", S),
                    ("method", S), ("path", S), ("status", I),
                    ("duration_ms", D))

MODEL_VERSIONS = _struct(("version", L), ("run_id", S),
                         ("creation_timestamp", L), ("status", S),
                         ("roc_auc", D), ("accuracy", D), ("n_samples", L))

# Boosted trees of the registered versions, one row per tree; node 0 is the root.
MODEL_TREES = _struct(("tree_id", L), ("version", L), ("tree_no", I),
                      ("nodes", T.ArrayType(_struct(("feature", S), ("threshold", D), ("left", I),
                                                    ("right", I), ("value", D)))))

STAGE_CHANGES = _struct(("change_id", L), ("version", L), ("stage", S),
                        ("changed_at", TS))

TABLES = {
    "instruments": INSTRUMENTS,
    "tick_feed": TICK_FEED,
    "trade_envelopes": TRADE_ENVELOPES,
    "feature_log": FEATURE_LOG,
    "score_requests": SCORE_REQUESTS,
    "prediction_log": PREDICTION_LOG,
    "api_calls": API_CALLS,
    "model_versions": MODEL_VERSIONS,
    "model_trees": MODEL_TREES,
    "stage_changes": STAGE_CHANGES,
}

# The five features the direction model sees, in model order, and the six
# the online store serves (the model set plus the last trade price).
MODEL_FEATURES = ("avg_price_5m", "momentum_1m", "vwap_10m",
                  "volatility_10m", "trade_count_5m")
SERVED_FEATURES = MODEL_FEATURES + ("current_price",)

# Default symbol whitelist of the serving endpoints.
DEFAULT_WHITELIST = ("BTCUSDT", "ETHUSDT", "SOLUSDT")
