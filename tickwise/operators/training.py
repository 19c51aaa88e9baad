"""Boosted trees for the direction classifier: fitting, storing and scoring.

Spark ML grows the trees on all training rows. They are kept as plain lists of
nodes, the form in which models are stored and scored.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from math import ceil

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import QuantileDiscretizer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise import schemas
from tickwise.session import job_folder


@dataclass(frozen=True)
class BoostingParams:
    """Boosted-tree settings: up to ``rounds`` trees, ending early when the loss
    on a validation slice of the training rows has not improved for ``patience``
    rounds."""

    rounds: int = 200
    patience: int = 20
    learning_rate: float = 0.05
    max_depth: int = 6
    min_rows_per_leaf: int = 20
    row_sampling: float = 0.8
    feature_sampling: float = 0.8
    seed: int = 42
    validation_share: float = 0.1
    max_bins: int = 64
    partitions: int = 8  #: least number of parts that the training rows are dealt into
    rows_per_partition: int = 200_000  #: a larger training set is grouped, and dealt into more parts, of so many rows
    rows_per_group: int = 50  #: most rows that stand or fall together when rows are drawn for a tree


def _node(feature=None, threshold=None, left=None, right=None, value=None) -> dict:
    return {"feature": feature, "threshold": threshold, "left": left, "right": right, "value": value}


@dataclass
class TreeModel:
    """Trees as lists of nodes: a row goes left if its feature is at most the
    threshold; the leaves' values add up to the log odds of UP."""

    trees: list[list[dict]]
    gains: dict[str, float] = field(default_factory=dict)
    rounds_run: int = 0

    def raw_score(self, columns: dict[str, np.ndarray]) -> np.ndarray:
        n = len(next(iter(columns.values())))
        total = np.zeros(n)
        names = list(columns)
        values = np.stack([np.asarray(columns[c], float) for c in names], 1)
        for nodes in self.trees:
            feature = np.array([names.index(x["feature"]) if x["feature"] else -1 for x in nodes])
            threshold, value = (np.array([x[k] if x[k] is not None else 0.0 for x in nodes]) for k in ("threshold", "value"))
            left, right = (np.array([x[k] or 0 for x in nodes]) for k in ("left", "right"))
            at = np.zeros(n, int)
            while len(inner := np.flatnonzero(feature[at] >= 0)):
                node = at[inner]
                low = values[inner, feature[node]] <= threshold[node]
                at[inner] = np.where(low, left[node], right[node])
            total += value[at]
        return total

    def importances(self, features=schemas.MODEL_FEATURES) -> list[tuple[str, float]]:
        """Each feature's share of the loss its splits removed; the shares sum to 1."""
        total = sum(self.gains.values())
        return [(f, self.gains.get(f, 0.0) / total if total else 0.0) for f in features]


def best_round(losses: list[float], patience: int) -> tuple[int, bool]:
    """The round with the least loss before ``patience`` rounds bring no better one, and whether they ran out."""
    best = 0
    for i, loss in enumerate(losses):
        if loss < losses[best]:
            best = i
        elif i - best >= patience:
            return best + 1, True
    return best + 1, False


def stored_trees(spark: SparkSession, model: GBTClassificationModel, rounds: int, features) -> TreeModel:
    """The first ``rounds`` trees of a fitted model as nodes, read from its saved form."""
    folder = job_folder(spark, "boosted_trees")
    model.write().save(folder)
    weights, out = model.treeWeights, TreeModel([[] for _ in range(rounds)], rounds_run=len(model.treeWeights))
    saved = spark.read.parquet(f"{folder}/data").where(F.col("treeID") < rounds)
    for tree, node in saved.select("treeID", "nodeData").orderBy("treeID", "nodeData.id").collect():
        if node.leftChild < 0:
            # The fitted model gives UP the probability 1 / (1 + exp(-2 * score)).
            out.trees[tree].append(_node(value=2 * weights[tree] * node.prediction))
            continue
        name = features[node.split.featureIndex]
        out.trees[tree].append(_node(name, node.split.leftCategoriesOrThreshold[0], node.leftChild, node.rightChild))
        out.gains[name] = out.gains.get(name, 0.0) + weights[tree] * node.gain * node.impurityStats[0]
    return out


def _grouped(rows: DataFrame, n: int, params: BoostingParams, features) -> tuple[DataFrame, dict[str, list[float]]]:
    """Weighted rows that give the same histograms as the ``n`` ``rows``, and the largest value of each bin.

    Trees split features at the edges of bins only, so rows with all features in
    the same bins and with one label are alike to them. Such rows become one with
    their number as weight, or several of equal weight where they are many, so
    that each tree still draws its share of them. Edges are quantiles of some
    100,000 different rows, chosen by a hash.
    """
    bins = [f"{f}_bin" for f in features]
    some = rows.where(F.pmod("order", F.lit(ceil(n / 100_000))) == 0).dropDuplicates(["order"])
    if some.isEmpty():  # only with few different rows
        some = rows.dropDuplicates(["order"])
    binning = QuantileDiscretizer(inputCols=list(features), outputCols=bins, numBuckets=params.max_bins,
                                  relativeError=0.0).fit(some)
    # As plain numbers: bins as they come are marked as categories, which trees would take in any order.
    numbers = [F.col(b).cast("int").alias(b) for b in bins]
    groups = (binning.transform(rows).groupBy(*numbers, "label", "held").agg(F.count("*").alias("n"))
              .withColumn("parts", F.ceil(F.col("n") / params.rows_per_group).cast("int"))
              .withColumn("part", F.explode(F.sequence(F.lit(1), "parts"))))
    # A bin holds the values below its upper edge.
    largest = {f: [float(np.nextafter(edge, -np.inf)) for edge in edges[1:]]
               for f, edges in zip(features, binning.getSplitsArray())}
    return groups.select(*(F.col(b).alias(f) for b, f in zip(bins, features)), "label", "held",
                         (F.col("n") / F.col("parts")).alias("weight"),
                         F.xxhash64(F.lit(params.seed), *bins, "label", "held", "part").alias("order")), largest


def fit(train: DataFrame, params: BoostingParams = BoostingParams(), features=schemas.MODEL_FEATURES,
        label: str = "label") -> TreeModel:
    """Fit on all rows of ``train``; a slice of them, chosen by a hash, only ends the rounds early.

    Spark ML has no patience of its own, so a short fit comes first. If it was
    still getting better at its end, one fit with all rounds follows, cut where
    the patience ran out. Rows are dealt and sorted by their values, into parts
    whose number depends on the rows alone, so the same rows and seed give the
    same trees. In a large training set, rows that no split can part are
    grouped first, as there are far fewer groups than rows.
    """
    spark = train.sparkSession
    # Adding 0 turns -0.0 into 0.0, which bins would tell apart.
    values = train.select(*((F.coalesce(F.col(f).cast("double"), F.lit(0.0)) + F.lit(0.0)).alias(f) for f in features),
                          F.col(label).cast("double").alias("label"), F.xxhash64(F.lit(params.seed), *train.columns).alias("order"))
    held = F.pmod(F.col("order"), F.lit(10_000)) < params.validation_share * 10_000
    values, n, largest = values.withColumns({"held": held, "weight": F.lit(1.0)}), train.count(), None
    if n > params.partitions * params.rows_per_partition:
        values, largest = _grouped(values, n, params, features)
        values = values.checkpoint()
        n = values.count()
    parts = max(params.partitions, ceil(n / params.rows_per_partition))
    rows = (VectorAssembler(inputCols=list(features), outputCol="features").transform(values)
            .select("features", "label", "order", "held", "weight")
            .repartition(parts, "order").sortWithinPartitions("order", "label").checkpoint())
    slice_, kept = rows.where("held"), rows.where("not held")
    watched = bool(slice_.head(1)) and bool(kept.head(1))
    fitted = kept if watched else rows
    leaf = {"minInstancesPerNode": params.min_rows_per_leaf}
    if largest is not None:  # a leaf's least rows are a share of the weight, which has to be below a half
        total = fitted.agg(F.sum("weight")).first()[0]
        leaf = {"weightCol": "weight", "minWeightFractionPerNode": min(params.min_rows_per_leaf / total, 0.4999)}
    rounds = min(params.rounds, params.patience + params.patience // 2) if watched else params.rounds
    while True:
        model = GBTClassifier(
            maxIter=rounds, stepSize=params.learning_rate, maxDepth=params.max_depth, maxBins=params.max_bins,
            subsamplingRate=params.row_sampling, featureSubsetStrategy=str(params.feature_sampling), seed=params.seed,
            **leaf).fit(fitted)
        best, ended = best_round(model.evaluateEachIteration(slice_), params.patience) if watched else (rounds, True)
        if ended or rounds == params.rounds:
            found = stored_trees(spark, model, best, features)
            return found if largest is None else _with_values(found, largest)
        rounds = params.rounds


def _with_values(model: TreeModel, largest: dict[str, list[float]]) -> TreeModel:
    """A model of bin numbers as one of the features' values."""
    for node in (node for nodes in model.trees for node in nodes if node["feature"]):
        node["threshold"] = largest[node["feature"]][int(node["threshold"])]
    return model
