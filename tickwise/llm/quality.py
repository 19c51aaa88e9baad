"""Text quality by pairwise ranking.

The score is linear in a few measures of a text and is learned from preference
pairs: of a good and a bad text, the good one should score higher
(Bradley-Terry, logistic loss on the difference of the measures). A quantile of
the scores of known texts then parts good from bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.samples import labelled_sample
from tickwise.llm.words import WHITE_SPACE, slices, text_bytes, words_of

#: Labelled documents of each label that training reads at most.
SAMPLE = 2000
#: A text is kept if its score, from 0 to 1, is at least this.
KEEP = 0.3

_CLASSES = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "other script": range(128, 256),
    "sentence mark": b".,;:?'\"-()", "symbol": b"!#$%&*+/<=>@[\\]^_`{|}~", "line": b"\n",
}


def measures(column: pa.Array) -> np.ndarray:
    """One row of measures for each text; all 0 for a text without words."""
    if not len(column):
        return np.zeros((0, len(_CLASSES) + 4))
    data, at = text_bytes(column)
    words = words_of(column, WHITE_SPACE)
    length, size = words.count(), np.maximum(np.diff(at), 1)
    members = np.stack([np.isin(np.arange(256), list(codes)) for codes in _CLASSES.values()], 1).astype(float)
    bytes_of = np.stack([np.bincount(data[a:b], minlength=256) for a, b in zip(at[:-1], at[1:])])
    shares = (bytes_of @ members / size[:, None]).T
    letters = shares[0] + shares[1] + shares[3]
    pairs, hashes = words.runs(2)
    text = words.text_of(pairs)
    _, one = np.unique(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True)
    n = np.bincount(text, minlength=len(length))
    again = np.where(n > 0, np.bincount(text[one], minlength=len(length)) / np.maximum(n, 1), 1)
    table = np.stack([*shares, shares[0] / np.maximum(letters, 1e-9), again, np.minimum(length, 50) / 50,
                      np.minimum(np.diff(at) / np.maximum(length, 1), 20) / 20], 1)
    # Small shares differ in kind, so roots tell more than the shares themselves.
    return np.where(length[:, None] > 0, np.sqrt(table), 0)


@dataclass
class QualityModel:
    """Weights of the measures, and the score that parts good from bad."""

    mean: np.ndarray
    scale: np.ndarray
    weight: np.ndarray
    cut: float = 0.0

    def rank(self, column: pa.Array) -> np.ndarray:
        return (measures(column) - self.mean) / self.scale @ self.weight

    def score(self, column: pa.Array) -> np.ndarray:
        """Scores from 0 to 1 that are ``KEEP`` at the cut."""
        x = self.rank(column) - self.cut + np.log(KEEP / (1 - KEEP))
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(texts: list[str], good: np.ndarray, pairs: int = 20_000, steps: int = 400, rate: float = 0.3,
          seed: int = 1) -> QualityModel:
    """Learn weights from random pairs of a good and a bad text, then the cut.

    The cut is the quantile of the bad texts' scores below which the fewest
    good texts and the most bad ones lie, with a good text lost counting twice.
    With one label or none every text passes, or none does.
    """
    good = np.asarray(good, bool)
    rows = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
    # A part at a time, so that the measures' working memory does not grow with the texts.
    table = np.concatenate([measures(rows["text"][:0]), *(measures(part["text"]) for part in slices(rows, "text"))])
    model = QualityModel(np.zeros(table.shape[1]), np.ones(table.shape[1]), np.zeros(table.shape[1]))
    if good.all() or not good.any():
        model.cut = -1.0 if good.all() else 1.0
        return model
    model.mean, model.scale = table.mean(0), table.std(0) + 1e-6
    table = (table - model.mean) / model.scale
    random = np.random.default_rng(seed)
    better, worse = (random.choice(np.flatnonzero(side), pairs) for side in (good, ~good))
    difference = table[better] - table[worse]
    for _ in range(steps):
        lost = 1 / (1 + np.exp(np.clip(difference @ model.weight, -30, 30)))
        model.weight += rate * (lost @ difference / pairs - 1e-3 * model.weight)
    rank = table @ model.weight
    cuts = np.quantile(rank[~good], np.linspace(0, 1, 201))
    loss = [2 * (rank[good] <= c).mean() + (rank[~good] > c).mean() for c in cuts]
    cut = cuts[int(np.argmin(loss))]
    above = rank[rank > cut]  # part the two in the middle of the gap
    model.cut = float((cut + above.min()) / 2 if len(above) else cut)
    return model


def quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Score every whole text of ``docs`` for quality; texts from ``KEEP`` on are good.

    Learns from ``labels`` (``doc_id``, ``quality`` 0 or 1), from at most
    ``sample`` documents of each label, and reads nothing but texts. Returns
    the columns of ``docs`` and ``score``, from 0 to 1, for each row.

    Null, empty and wordless texts all get one score, that of a text whose
    measures are 0. Labels that are null or without a document are passed over;
    equal texts score alike. A column ``score`` of ``docs`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        train(*labelled_sample(docs, labels, "quality", {1: sample, 0: sample})))
    rest = [c for c in docs.columns if c != "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.append_column("score", pa.array(shared.value.score(part["text"])))

    rows = docs.select(rest)
    return rows.mapInArrow(score, rows.withColumn("score", F.lit(0.0)).schema)
