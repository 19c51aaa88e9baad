"""Toxicity of whole texts from the characters of their words.

A word is a bag of character n-grams, each with a learned vector, so a
misspelling shares most of its vectors with the word it stands for. Vectors are
averaged over a short passage and go into a linear softmax; a text is as toxic
as its most toxic passage, so a few lines in a long text are not averaged away.
Vectors and softmax are trained together in numpy, on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.samples import labelled_sample
from tickwise.llm.words import NOT_ALPHANUMERIC, Words, slices, words_of, words_of_texts

#: Labelled toxic documents that training reads at most, and half the number of clean ones.
SAMPLE = 1500
PASSAGE = 24
_BUCKETS = 1 << 18
_SIZES = (3, 4, 5, 6)


def _subwords(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each character n-gram, and the place in ``which`` of its word."""
    length = words.end[which] - words.start[which] + 2  # with a mark at either end
    word = np.repeat(np.arange(len(which)), length)
    inner = np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length)
    at = np.clip(words.start[which][word] + inner - 1, 0, max(0, len(words.data) - 1))
    letters = words.data[at].astype(np.uint32)
    letters[inner == 0], letters[inner == length[word] - 1] = 1, 2
    room = length[word] - inner
    code = np.zeros(len(word), np.uint32)
    ids, owner = [], []
    for n in range(1, max(_SIZES) + 1):
        code[: len(code) - n + 1] = code[: len(code) - n + 1] * np.uint32(16777619) ^ letters[n - 1:]
        if n in _SIZES:
            fits = np.flatnonzero(room >= n)
            ids.append(((code[fits] + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(14))
            owner.append(word[fits])
    return np.concatenate(ids), np.concatenate(owner)


@dataclass
class _Bags:
    """The distinct words of some stretches of text."""

    text: np.ndarray  #: the text that each stretch is in
    length: np.ndarray  #: words of each stretch, repeats included
    stretch: np.ndarray  #: stretch of each entry
    word: np.ndarray  #: word of each entry, as a number

    @classmethod
    def of(cls, words: Words, kind: np.ndarray, size: int | None) -> _Bags:
        """Stretches of about ``size`` words, all equally long within a text, or whole texts."""
        length = words.count()
        n = np.minimum(length, 1) if size is None else -(-length // size)
        text = np.repeat(np.arange(len(length)), n)
        inner = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
        start = words.first[text] + inner * length[text] // np.maximum(n[text], 1)
        length = np.diff(np.append(start, len(kind)))
        pairs = np.unique(np.repeat(np.arange(len(start)), length) * (kind.max(initial=0) + 1) + kind)
        return cls(text, length, *np.divmod(pairs, kind.max(initial=0) + 1))

    def mean(self, value: np.ndarray) -> np.ndarray:
        """Sum of the distinct words' values over the number of words."""
        return np.bincount(self.stretch, value[self.word], len(self.length)) / self.length


@dataclass
class ToxicityModel:
    """What scoring needs: each bucket's vector times the softmax weights, and the bias."""

    weight: np.ndarray
    bias: float

    def evidence(self, words: Words) -> np.ndarray:
        """Log odds of each text's most toxic passage; a text without words has the bias alone."""
        top = np.full(len(words.first) - 1, -np.inf)
        if len(words.hash):
            _, one, kind = np.unique(words.hash, return_index=True, return_inverse=True)
            ids, owner = _subwords(words, one)
            bags = _Bags.of(words, kind, PASSAGE)
            np.maximum.at(top, bags.text, bags.mean(_mean(self.weight[ids], owner, len(one))))
        return np.where(np.isinf(top), 0, top) + self.bias

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of each text being toxic."""
        return _logistic(self.evidence(words_of(column, NOT_ALPHANUMERIC, lower=True)))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _mean(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(owner, values, n) / np.maximum(np.bincount(owner, minlength=n), 1)


def train(texts: list[str], toxic: np.ndarray, size: int = 2, steps: int = 30, rate: float = 30.0,
          seed: int = 1) -> ToxicityModel:
    """Fit n-gram vectors and softmax together by gradient descent.

    The first steps average over whole texts. Later ones know which passages
    look toxic: the worst passage of a toxic text is toxic, and every passage
    of a clean text is clean. With one label or none there is nothing to learn,
    and every text scores that label's side of one half.
    """
    toxic = np.asarray(toxic, bool)
    words = words_of_texts(texts, NOT_ALPHANUMERIC, lower=True)
    if toxic.all() or not toxic.any() or not len(words.hash):
        return ToxicityModel(np.zeros(_BUCKETS), 3.0 if len(toxic) and toxic.all() else -3.0)
    _, one, kind = np.unique(words.hash, return_index=True, return_inverse=True)
    ids, owner = _subwords(words, one)
    per_word = np.maximum(np.bincount(owner, minlength=len(one)), 1)
    whole, parts = (_Bags.of(words, kind, n) for n in (None, PASSAGE))
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (_BUCKETS, size))
    # Two classes: the softmax depends on the difference of their weights alone.
    softmax, bias = random.normal(0, 1, size), np.array([-3.0])
    moments = [np.zeros_like(vectors), np.zeros(size), np.zeros(1)]
    for step in range(steps):
        bags = whole if step < steps // 3 else parts
        by_word = np.stack([np.bincount(owner, vectors[ids, d], len(one)) / per_word for d in range(size)], 1)
        value = bags.mean(by_word @ softmax) + bias
        order = np.lexsort((value, bags.text))
        worst = np.append(bags.text[order][1:] != bags.text[order][:-1], True)
        used = np.zeros(len(value), bool)
        used[order] = worst | ~toxic[bags.text[order]]
        truth = toxic[bags.text]
        error = used * (_logistic(value) - truth)
        error /= np.where(truth, (used & truth).sum(), max(1, (used & ~truth).sum()))
        pull = np.bincount(bags.word, (error / bags.length)[bags.stretch], len(one))
        to_bucket = np.bincount(ids, (pull / per_word)[owner], _BUCKETS)
        slopes = (to_bucket[:, None] * softmax, pull @ by_word, np.array([error.sum()]))
        for value, slope, moment, pace in zip((vectors, softmax, bias), slopes, moments, (rate, rate / 10, rate)):
            moment += slope**2
            value -= pace * slope / np.sqrt(moment + 1e-16)
    model = ToxicityModel(vectors @ softmax, float(bias[0]))
    model.bias -= _threshold(model.evidence(words), toxic)
    return model


def _threshold(evidence: np.ndarray, toxic: np.ndarray, cost: float = 1.0) -> float:
    """Where to part the labels if a clean text called toxic costs ``cost`` times a toxic one missed."""
    order = np.argsort(evidence)
    loss = np.cumsum(toxic[order]) + cost * ((~toxic).sum() - np.cumsum(~toxic[order]))
    best = int(np.argmin(loss))
    return float(evidence[order][best:best + 2].mean())


def toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Score every whole text of ``docs`` for toxicity.

    Learns from ``labels`` (``doc_id``, ``toxic`` 0 or 1), from at most
    ``sample`` toxic and twice as many clean documents, and reads only texts. Returns
    ``doc_id`` and ``score``, the probability of label 1, for each row.

    Null, empty and wordless texts get the score of a text without evidence.
    Labels that are null or without a document are passed over; equal texts
    score alike. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(
        *labelled_sample(docs, labels, "toxic", {1: sample, 0: 2 * sample})))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(shared.value.score(part["text"]))],
                                                 names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double")
