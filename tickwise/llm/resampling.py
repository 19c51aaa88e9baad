"""Draw documents that look like a target collection: importance resampling.

Runs of words are hashed into buckets. Counts of the buckets in the corpus and
in the target give each bucket a gain, the log of how much more frequent it is in
the target, and a document's weight is the sum of the gains of its runs. Weights
plus Gumbel noise, largest first, are a weighted draw without replacement. The
noise follows a hash of the id, so a draw can be repeated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.grams import grams_of
from tickwise.llm.ordering import START, borders, placed
from tickwise.llm.storage import saved
from tickwise.llm.words import slices

BUCKETS = 10_000
#: Gains, weights and noise are whole thousandths, so that sums are exact in any order.
UNIT = 1000
#: Text that is looked up at a time.
SLICE_BYTES = 1 << 20
#: Drawn documents that one task puts in order.
PART_ROWS = 4_000_000


def bucket_counts(texts: DataFrame, words: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How often runs of 1 to ``words`` words fall into each bucket, over all rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                grams = grams_of(part["text"], words, buckets)
                np.add.at(total, grams.bucket, grams.count)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[full])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in found.collect():  # one row for each bucket at most
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log of a bucket's share in the target over its share in the corpus, each count raised by one."""
    s, t = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(UNIT * math.log((b + 1.0) * s / ((a + 1.0) * t)))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def weighted(docs: DataFrame, target: DataFrame, words: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every document.

    ``target`` has a column ``text``; with no words in it, all documents are
    weighted against an even spread. Null and empty texts weigh 0; repeated rows
    count each time. Other columns are ignored.
    """
    gain = gains(bucket_counts(docs, words, buckets), bucket_counts(target, words, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                grams = grams_of(part["text"], words, buckets)
                weight = np.zeros(part.num_rows, np.int64)
                np.add.at(weight, grams.text, gain[grams.bucket][grams.slot])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(grams.words.astype(np.int64)),
                     pa.array(np.bincount(grams.text, minlength=part.num_rows)), pa.array(weight)],
                    names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def noise(seed: int) -> Column:
    """Gumbel noise from a hash of the seed and the id; a null id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-UNIT * F.log(-F.log(even))).cast("long")


def resampled(docs: DataFrame, target: DataFrame, percent: int, words: int = 1, buckets: int = BUCKETS,
              least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, by their likeness to ``target``.

    Returns a row for every document: ``doc_id``, ``n_features``, ``weight``,
    ``score`` (weight and noise) and ``rank``, from 1 for the highest score, or
    null if it was not drawn. Ties go to the smaller id, null first. Null and
    empty texts weigh 0. The share is rounded down, so few documents may give
    none. See ``weighted`` for the columns used.
    """
    scored = saved(weighted(docs, target, words, buckets).withColumn("score", F.col("weight") + noise(seed)), "resampling")
    able = F.col("n_words") >= least_words
    n, low, high = scored.where(able).agg(F.count("*"), F.min("score"), F.max("score")).first()
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    draw = n * percent // 100
    if not draw:
        return scored.withColumn("rank", F.lit(None).cast("long")).select(columns)
    key = (F.lit(high) - F.col("score")).alias("key")
    bits = (high - low).bit_length()
    targets = np.array([*range(PART_ROWS, draw, PART_ROWS), draw])
    slack = np.where(targets == draw, 0, PART_ROWS // 4)
    *parts, last = borders(scored.where(able).select(key, F.lit(1).alias("size")), targets, slack,
                           tuple(range(max(bits - 16, 0), 0, -8)) + (0,))
    # A tie may run past the last place; all of it is put in order, and what is too much is left out.
    taken = able & (F.lit(high) - F.col("score") < (last.key if last.rows >= draw else last.key + 1))
    order = placed(scored.where(taken).withColumn("key", key), "key", "doc_id", [START, *parts], "rank", "part")
    rank = F.col("rank") + 1
    return (order.withColumn("rank", F.when(rank <= draw, rank)).select(columns)
            .union(scored.where(~taken).withColumn("rank", F.lit(None).cast("long")).select(columns)))
