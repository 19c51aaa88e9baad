"""Removal of passages that repeat: every run of words that also starts earlier
in the corpus is cut from the later place.

A first pass counts windows in a count-min sketch; a second pass groups exactly
only those windows that the sketch says may repeat. To keep the sketch small,
windows are counted by their anchor, the run of eight words in the window with
the smallest hash: equal windows have equal anchors at different places, so an
anchor occurs at least as often as any window it stands for, and neighbouring
windows mostly share one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.llm.sketch import repeated_hashes, text_bytes_total
from tickwise.llm.words import WHITE_SPACE, Words, mix, slices, words_of

WINDOW = 20
_ANCHOR = 8


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Window starts, each one's anchor place, and the places and hashes of all runs."""
    k = min(_ANCHOR, window)
    starts = words.starts(window)
    at, hashes = words.runs(k)
    # Anchor of a window: the leftmost smallest of its runs. Runs of one text lie side by side.
    first = np.searchsorted(at, starts)
    best = np.arange(len(at))
    reach, span = 1, window - k + 1
    while reach < span:  # best[i]: place of the smallest hash among runs i to i + reach - 1
        step = min(reach, span - reach)
        other = np.append(best[step:], best[-1:].repeat(min(step, len(best))))[: len(best)]
        best = np.where(hashes[other] < hashes[best], other, best)
        reach += step
    return starts, best[first] if len(first) else first, at, hashes


def _occurrences(words: Words, window: int) -> np.ndarray:
    """Hashes of the distinct anchor places."""
    _, anchor, _, hashes = _anchors(words, window)
    return hashes[np.unique(anchor)]


def repeated_starts(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Starts of windows that begin earlier elsewhere: ``doc_id``, ``text_key``, ``start``.

    ``docs`` has ``doc_id``, ``text`` and ``text_key``, a hash of the text that
    tells rows with one id but different texts apart.
    """
    spark = docs.sparkSession
    text = docs.select("text")

    def count(batch: pa.RecordBatch) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint64), *(
            _occurrences(words_of(part["text"], WHITE_SPACE), window) for part in slices(batch, "text"))])

    shared = spark.sparkContext.broadcast(repeated_hashes(text, count, text_bytes_total(text, "text") // 40, cells=16))
    schema = pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int64()), ("later", pa.bool_()),
                        ("hashes", pa.list_(pa.int64()))])

    def windows(part: pa.RecordBatch) -> list[np.ndarray]:
        words = words_of(part["text"], WHITE_SPACE)
        starts, anchor, _, hashes = _anchors(words, window)
        chosen = shared.value(hashes)[anchor]
        at = starts[chosen]
        row = words.text_of(at)
        key = part["text_key"].to_numpy(zero_copy_only=False)[row].astype(np.int64)
        return [words.run_hashes(at, window, second=True), hashes[anchor[chosen]], row,
                (key << 32) + at - words.first[row]]

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, found = 0, []
            for part in slices(batch, "text"):
                found.append(windows(part))
                found[-1][2] += first
                first += part.num_rows
            if not found:
                continue
            h, anchor, row, place = (np.concatenate(c) for c in zip(*found))
            ids = batch["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()[row]
            # Of equal windows in a batch only the first is compared further, so a
            # very common one stays a small group; the others are dealt out by document.
            order = np.lexsort((place, ids, anchor, h))
            h_, anchor_, ids_, place_ = (x[order] for x in (h, anchor, ids, place))
            later = np.zeros(len(h), bool)
            later[order[1:]] = ((h_[1:] == h_[:-1]) & (anchor_[1:] == anchor_[:-1])
                                & ((ids_[1:] != ids_[:-1]) | (place_[1:] != place_[:-1])))
            anchor = np.where(later, mix(ids.view(np.uint64) ^ (place >> 32).view(np.uint64)), anchor)
            h = np.where(later, np.uint64(0), h)
            # Neighbouring windows with one anchor travel as one row.
            cut = np.ones(len(h), bool)
            cut[1:] = ((anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)
                       | (later[1:] != later[:-1]))
            at = np.flatnonzero(cut)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[at].view(np.int64)), batch["doc_id"].take(pa.array(row[at])), pa.array(place[at]),
                 pa.array(later[at]), pa.ListArray.from_arrays(pa.array(np.append(at, len(h)).astype(np.int32)),
                                                               pa.array(h.view(np.int64)))], schema=schema)

    runs = docs.select("doc_id", "text", "text_key").mapInArrow(
        candidates, "anchor long, doc_id long, place long, later boolean, hashes array<long>").repartition("anchor")
    found = (runs.select("anchor", "doc_id", "later", "place", F.posexplode("hashes").alias("i", "hash"))
             .withColumn("place", F.col("place") + F.col("i")))
    place = F.struct("doc_id", "place")
    first = F.min(F.when(~F.col("later"), place)).over(Window.partitionBy("anchor", "hash"))
    later = found.withColumn("first", first).where(F.col("later") | (place > F.col("first")))
    return later.select("doc_id", F.shiftright("place", 32).cast("int").alias("text_key"),
                        F.col("place").bitwiseAND(0xFFFFFFFF).cast("int").alias("start"))


def _cut(part: pa.RecordBatch, window: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Kept text, words and removed words of each row."""
    words = words_of(part["text"], WHITE_SPACE)
    lists = part["starts"].fill_null([]) if part["starts"].null_count else part["starts"]
    n = len(words.start)
    change = np.zeros(n + 1, np.int64)
    at = np.repeat(words.first[:-1], lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
    at = at + lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + window, -1)
    kept = np.cumsum(change[:-1]) == 0
    return joined(words, kept), words.count(), counts(words, ~kept)


def counts(words: Words, flags: np.ndarray) -> np.ndarray:
    """How many words of each text are flagged."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[words.first[1:]] - total[words.first[:-1]]


def joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    data = words.data.copy()
    which = np.flatnonzero(kept)
    text = words.text_of(which)
    last = np.ones(len(which), bool)
    last[:-1] = text[1:] != text[:-1]
    gap = words.end[which][~last]  # a separator follows every word but a text's last
    data[gap] = 0x20
    change = np.zeros(len(data) + 2, np.int8)
    change[words.start[which]] += 1
    change[words.end[which] + ~last] -= 1
    mask = np.cumsum(change[: len(data)], dtype=np.int8).astype(bool)
    size = np.zeros(len(words.first) - 1, np.int64)
    np.add.at(size, text, words.end[which] - words.start[which] + ~last)
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(size), pa.py_buffer(offsets), pa.py_buffer(data[mask]))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut every word covered by ``window`` words that also start earlier.

    Words are separated by ASCII white space and compared unchanged. Earlier
    means a smaller ``doc_id``, or the same document and an earlier start; all
    windows are judged on the input. Returns ``doc_id``, ``text`` (the kept
    words joined by one space), ``n_words`` and ``n_removed`` for every row.

    Null and empty texts give an empty text. A null id counts as the smallest.
    Equal rows are one document and stay alike; rows with one id but different
    texts are different documents, in an order set by a hash of their text.
    Other columns are ignored. An empty table gives an empty result.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.shiftright(F.xxhash64("text"), 34).cast("int").alias("text_key"))
    starts = (repeated_starts(keyed, window).groupBy("doc_id", "text_key")
              .agg(F.collect_set("start").alias("starts")))
    both = keyed.join(starts.withColumnsRenamed({"doc_id": "id", "text_key": "key"}),
                      F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text, words, removed = _cut(part, window)
                yield pa.RecordBatch.from_arrays([part["doc_id"], text, pa.array(words), pa.array(removed)],
                                                 names=schema.names)

    return both.select("doc_id", "text", "starts").mapInArrow(cut, schema)
