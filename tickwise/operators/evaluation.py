"""Classification metrics as aggregations (no rows reach the driver)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tickwise.functions.numeric import safe_div


def confusion_metrics(df: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """``n, accuracy, precision_up, recall_up, f1_up``; a zero denominator gives 0."""
    y, p = F.col(label) == 1, F.col(predicted) == 1
    c = df.agg(F.count(F.lit(1)).alias("n"),
               F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
               F.count_if(y & ~p).alias("fn"), F.count_if(F.col(label) == F.col(predicted)).alias("hits"))
    precision = safe_div(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"), 0.0)
    recall = safe_div(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double"), 0.0)
    return c.select("n", safe_div(F.col("hits").cast("double"), F.col("n").cast("double"), 0.0).alias("accuracy"),
                    precision.alias("precision_up"), recall.alias("recall_up"),
                    safe_div(2 * precision * recall, precision + recall, 0.0).alias("f1_up"))


def roc_auc(df: DataFrame, score: str = "score", label: str = "label",
            bucket_bits: int = 12, group: list[str] | None = None) -> DataFrame:
    """Area under the ROC curve with half credit for ties: ``auc, n_pos, n_neg``.

    Rows are first reduced to counts per distinct score (a partial
    aggregate). For each score we need the positives with a higher score:
    scores are cut into ordered buckets by their rank in ``[0, 1]``, bucket
    totals give each bucket the positives above it (a small prefix sum), and
    a running sum inside the bucket does the rest, so no step puts all
    scores in one task. Scores outside [0, 1] are clipped to the end buckets
    for partitioning only; the order used is the score itself.
    """
    keys = group or []
    g = (df.groupBy(*keys, score)
         .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")))
    nb = 2 ** bucket_bits
    g = g.withColumn("bk", F.least(F.greatest(F.floor(F.col(score) * nb), F.lit(0)), F.lit(nb - 1)))
    totals = g.groupBy(*keys, "bk").agg(F.sum("pos").alias("bpos"))
    above = totals.select(*keys, "bk", F.coalesce(F.sum("bpos").over(
        Window.partitionBy(*keys).orderBy(F.desc("bk")).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("pos_above_bucket"))
    inner = Window.partitionBy(*keys, "bk").orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, -1)
    g = (g.join(above, [*keys, "bk"])
         .withColumn("pos_above", F.col("pos_above_bucket") + F.coalesce(F.sum("pos").over(inner), F.lit(0))))
    agg = g.groupBy(*keys).agg(
        F.sum(F.col("neg") * F.col("pos_above") + F.col("pos") * F.col("neg") * 0.5).alias("credit"),
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("credit") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return agg.select(*keys, auc.alias("auc"), F.col("n_pos").cast("long"), F.col("n_neg").cast("long"))
