"""Token counts of whole texts from the lengths of their words.

A text's count is the sum over its pieces, each a word with the space before
it. Lengths come from two tiers: a small table of the corpus' most frequent
pieces, built once and sent to every worker, and the worker's own cache, which
encodes a piece when it first meets it. No piece is ever shuffled but the few
thousand that each task proposes for the table.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.bpe import encode, encoder

#: Pieces in the shared table, each of at most LONGEST characters: a few MB.
FREQUENT = 1 << 16
LONGEST = 32
#: Pieces that a worker's cache, or a task's count, holds before it is thinned out.
CACHED = 1 << 20

#: White space before a space: the split at the space is then not certain to be a token's end.
_UNSURE = re.compile(r"\s ")


def pieces(text: str) -> tuple[str, list[str]]:
    """The text before the first sure split, and the pieces after it without their leading space.

    A split is sure at a space that follows another kind of character.
    """
    first, *rest = text.split(" ")
    if _UNSURE.search(text) or not first:
        joined = [first]
        for piece in rest:
            if not joined[-1] or joined[-1][-1].isspace():
                joined[-1] += " " + piece
            else:
                joined.append(piece)
        first, *rest = joined
    return first, rest


class Lengths(dict):
    """Token counts by piece: the frequent ones given, others encoded when first asked for."""

    def __init__(self, path: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.codec, self.frequent = encoder(path), frequent

    def __missing__(self, piece: str) -> int:
        if len(self) > CACHED + len(self.frequent):
            self.clear()
            self.update(self.frequent)
        n = len(encode(self.codec, " " + piece))
        if len(piece) <= 256:
            self[piece] = n
        return n

    def count(self, text: str) -> int:
        first, rest = pieces(text)
        return len(encode(self.codec, first)) + sum(map(self.__getitem__, rest))


_CACHES: dict[str, Lengths] = {}  # by tokenizer file; a worker process keeps its cache between tasks


def _proposed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most frequent pieces of one task."""
    found: Counter[str] = Counter()
    for batch in batches:
        for text in batch["text"].to_pylist():
            found.update(pieces(text or "")[1])
            if len(found) > CACHED:
                found = Counter(dict(found.most_common(CACHED // 4)))
    top = [(w, n) for w, n in found.most_common(FREQUENT // 4) if len(w) <= LONGEST]
    yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()),
                                      pa.array([n for _, n in top], pa.int64())], names=["piece", "n"])


def frequent_lengths(docs: DataFrame, tokenizer: str) -> dict[str, int]:
    """Token counts of the corpus' most frequent pieces."""
    top = (docs.select("text").mapInArrow(_proposed, "piece string, n long").groupBy("piece")
           .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(FREQUENT))
    codec = encoder(tokenizer)
    return {r.piece: len(encode(codec, " " + r.piece)) for r in top.collect()}


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Count bytes and tokens of every whole text.

    ``tokenizer`` is the path, on every machine, of a byte-level BPE tokenizer
    file. Returns ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row;
    both are 0 for null and empty texts. Rows that repeat are counted alike;
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent_lengths(docs, tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _CACHES.get(tokenizer)
        if lengths is None or lengths.frequent is not shared.value:
            lengths = _CACHES[tokenizer] = Lengths(tokenizer, shared.value)
        for batch in batches:
            found = np.array([lengths.count(text) if text else 0 for text in batch["text"].to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(found)],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long")
