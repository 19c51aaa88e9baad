"""Direction scoring: the momentum fallback rule and the boosted-tree model."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tickwise import schemas
from tickwise.functions.numeric import round_half_away

FALLBACK_VERSION = "fallback-v0"
RULE_SLOPE = 50.0
RULE_CAP = 0.95


def rule_probability(momentum: Column, slope: float = RULE_SLOPE, cap: float = RULE_CAP) -> Column:
    """UP probability of the momentum rule: ``c = min(0.5 + slope*|m|, cap)``,
    ``c`` when ``m >= 0`` and ``1 - c`` otherwise."""
    c = F.least(F.lit(0.5) + F.lit(slope) * F.abs(momentum), F.lit(cap))
    return F.when(momentum >= 0, c).otherwise(F.lit(1.0) - c)


def rule_calls(df: DataFrame, momentum: str = "momentum_1m", slope: float = RULE_SLOPE,
               cap: float = RULE_CAP) -> DataFrame:
    """Add ``prediction, confidence, probability`` (4 places) from the rule."""
    m = F.col(momentum)
    c = F.least(F.lit(0.5) + F.lit(slope) * F.abs(m), F.lit(cap))
    up = m >= 0
    return df.select("*",
                     F.when(up, "UP").otherwise("DOWN").alias("prediction"),
                     round_half_away(c, 4).alias("confidence"),
                     round_half_away(F.when(up, c).otherwise(F.lit(1.0) - c), 4).alias("probability"))


def calls_from_probability(df: DataFrame, probability: Column) -> DataFrame:
    """Add ``prediction`` (UP when p >= 0.5), ``confidence`` and ``probability`` (4 places)."""
    p = probability
    return df.select("*",
                     F.when(p >= 0.5, "UP").otherwise("DOWN").alias("prediction"),
                     round_half_away(F.when(p >= 0.5, p).otherwise(F.lit(1.0) - p), 4).alias("confidence"),
                     round_half_away(p, 4).alias("probability"))


def served_feature_map(names=schemas.SERVED_FEATURES) -> Column:
    """``map<string,double>`` of the served features, each rounded to 4 places."""
    return F.map_from_arrays(F.array(*[F.lit(n) for n in names]),
                             F.array(*[round_half_away(F.col(n).cast("double"), 4) for n in names]))


def model_probability(model, df: DataFrame, features=schemas.MODEL_FEATURES) -> DataFrame:
    """Add ``p_up``, the UP probability by a ``TreeModel``; null features count as 0."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(*columns: pd.Series) -> pd.Series:
        return pd.Series(1 / (1 + np.exp(-shared.value.raw_score(dict(zip(features, columns))))))

    return df.withColumn("p_up", probability(*[F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features]))
