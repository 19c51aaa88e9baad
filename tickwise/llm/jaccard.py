"""Exact join of documents whose sets of word shingles are similar, as groups.

Shingles are put in one order: those seen once in the corpus first, then by
hash. Two similar sets must share a shingle among the first few of both, so a
set whose first few occur nowhere else is done. The others are counted again
among themselves, and the repeated shingles of their prefixes are indexed.

The index lists of the prefixes are used with two relations between sets:

- within a list, entries stand in blocks of equal set size and position. What
  is left of a set after a position bounds the overlap that a first common
  shingle there can lead to, so whole blocks are skipped without looking at
  their sets;
- in each list, one set (the one with the fewest unshared shingles) is compared
  with all others first. A set that is similar to it takes over its answers:
  they are in one group, and pairs inside a group need no comparison. Only
  pairs that still lie in different groups are compared afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import components
from tickwise.llm.sketch import Repeated, repeated_hashes, text_bytes_total
from tickwise.llm.storage import saved
from tickwise.llm.words import WHITE_SPACE, Words, mix, slices, words_of

SHINGLE = 4
SIMILARITY = 85  # in hundredths
_PARTS = (1, 16, 256)  # one set in so many is looked at to tell how common a shingle is

_SETS = "doc_id long, n int, set_id binary, shingles array<long>"
_ENTRIES = "set_id binary, n int, shingle long, p int"


def _shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each shingle, with repeats.

    A text of fewer than ``k`` words has its whole sequence as one shingle.
    """
    at, hashes = words.runs(k)
    texts, found = [words.text_of(at)], [hashes]
    length = words.count()
    for short in range(1, k):
        whole = np.flatnonzero(length == short)
        if len(whole):
            texts.append(whole)
            found.append(mix(words.run_hashes(words.first[whole], short) + np.uint64(short)))
    return np.concatenate(texts), np.concatenate(found)


def _distinct(texts: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles without repeats, ordered by text and hash, and each text's bounds."""
    order = np.lexsort((hashes, texts))
    texts, hashes = texts[order], hashes[order]
    new = np.ones(len(texts), bool)
    new[1:] = (texts[1:] != texts[:-1]) | (hashes[1:] != hashes[:-1])
    texts, hashes = texts[new], hashes[new]
    return texts, hashes, np.searchsorted(texts, np.arange(n + 1))


def _identity(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """128 bits for each set that depend on its members only."""
    out = np.zeros((len(bounds) - 1, 2), np.uint64)
    for half, salt in enumerate((0x1234567, 0x89ABCDF)):
        total = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(mix(hashes + np.uint64(salt)), out=total[1:])
        out[:, half] = total[bounds[1:]] - total[bounds[:-1]]
    return out


def _before(flags: np.ndarray) -> np.ndarray:
    """How many flags are set before each place."""
    return np.concatenate([[0], np.cumsum(flags)])


def _prefix(size: np.ndarray, similarity: int) -> np.ndarray:
    """Length of the prefix that every similar set meets: size - ceil(similarity * size) + 1."""
    return np.where(size > 0, size + (-similarity * size) // 100 + 1, 0)


def _rows(part: pa.RecordBatch, k: int, similarity: int, repeats: Repeated) -> pa.RecordBatch:
    """Size and identity of each row's set, and the set itself if its prefix has a repeated shingle."""
    n_rows = part.num_rows
    texts, hashes, bounds = _distinct(*_shingles(words_of(part["text"], WHITE_SPACE, lower=True), k), n_rows)
    size, ids, single = np.diff(bounds), _identity(hashes, bounds), _before(~repeats(hashes))
    single = single[bounds[1:]] - single[bounds[:-1]]
    sets, seen = [None] * n_rows, set()
    for i in np.flatnonzero(_prefix(size, similarity) > single):
        if (key := ids[i].tobytes()) not in seen:  # equal sets are kept once
            seen.add(key)
            sets[i] = hashes[bounds[i]:bounds[i + 1]].view(np.int64)
    keys = pa.BinaryArray.from_buffers(pa.binary(), n_rows, [
        None, pa.py_buffer(np.arange(0, 16 * n_rows + 1, 16, dtype=np.int32)), pa.py_buffer(ids.tobytes())])
    return pa.RecordBatch.from_arrays(
        [part["doc_id"], pa.array(size.astype(np.int32)), keys, pa.array(sets, pa.list_(pa.int64()))],
        names=["doc_id", "n", "set_id", "shingles"])


def _members(sets: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of all sets of a batch, and each set's size."""
    lists = sets["shingles"]
    return (lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64),
            lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))


def _entries(sets: DataFrame, similarity: int) -> DataFrame:
    """Index entries: the repeated shingles in each set's prefix, with their places.

    Rarer shingles come first. How common one is shows in the nested parts of
    the sets in which it still repeats. Any order gives the same result; this
    one keeps what a large group shares out of the prefixes of its outliers.
    """
    total = sets.agg(F.coalesce(F.sum(F.size("shingles")), F.lit(0))).first()[0]
    levels = [repeated_hashes(sets.where(F.pmod(F.xxhash64("set_id"), F.lit(part)) == 0).select("shingles"),
                              lambda batch: _members(batch)[0], total // part, cells=32) for part in _PARTS]
    shared = sets.sparkSession.sparkContext.broadcast(levels)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, size = _members(batch)
            row = np.repeat(np.arange(len(size)), size)
            common = sum(repeats(hashes).astype(np.int8) for repeats in shared.value)
            order = np.lexsort((hashes, common, row))
            place = np.arange(len(hashes)) - np.repeat(np.cumsum(size) - size, size)
            keep = np.flatnonzero((common[order] > 0) & (place < _prefix(size, similarity)[row]))
            yield pa.RecordBatch.from_arrays(
                [batch["set_id"].take(pa.array(row[keep])), pa.array(size[row[keep]].astype(np.int32)),
                 pa.array(hashes[order[keep]].view(np.int64)), pa.array(place[keep].astype(np.int32))],
                names=["set_id", "n", "shingle", "p"])

    return sets.mapInArrow(index, _ENTRIES)


def _possible(n: str, p: str, m: str, q: str, similarity: int) -> Column:
    """Whether sets of sizes n and m can be similar if places p and q hold their first common shingle."""
    return F.expr(f"least({n} - {p}, {m} - {q}) * {100 + similarity} >= {similarity} * ({n} + {m})")


def _similar(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Pairs ``a``, ``b`` whose sets are similar, by comparing the sets themselves."""
    both = (pairs.join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b")
            .join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, keep = batch["x"], batch["y"], np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                a, b = (np.asarray(c[i].values).view(np.uint64) for c in (x, y))
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep[i] = 100 * common >= similarity * (len(a) + len(b) - common)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return both.select("a", "b", "x", "y").mapInArrow(compare, "a binary, b binary")


def similar_documents(docs: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """Group documents whose sets of ``shingle``-word runs have that similarity.

    Words are separated by ASCII white space, with A-Z in lower case. Two
    documents are linked when intersection and union of their sets are at
    least ``similarity`` hundredths apart; no link is missed. Returns, for each
    row, ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` that links lead to.

    A text of fewer words is one shingle. Null, empty and blank texts have no
    shingles, link with nothing and are their own component. Rows with equal
    texts are linked, also if they share an id. A null id is passed over when
    the smallest is sought. Other columns are ignored.
    """
    spark = docs.sparkSession
    text = docs.select("text")

    def count(batch: pa.RecordBatch) -> np.ndarray:
        found = [np.zeros(0, np.uint64)]
        for part in slices(batch, "text"):
            found.append(_distinct(*_shingles(words_of(part["text"], WHITE_SPACE, lower=True), shingle),
                                   part.num_rows)[1])
        return np.concatenate(found)

    shared = spark.sparkContext.broadcast(repeated_hashes(text, count, text_bytes_total(text, "text") // 6, rows=1))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield _rows(part, shingle, similarity, shared.value)

    rows = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(index, _SETS),
                 "similar_documents")
    sets = saved(rows.where("shingles is not null").select("set_id", "shingles").dropDuplicates(["set_id"]),
                 "similar_documents")
    entries = saved(_entries(sets, similarity), "similar_documents")
    head = (entries.groupBy("shingle").agg(F.min(F.struct("p", "set_id", "n")).alias("head"), F.count("*").alias("c"))
            .where("c > 1").select("shingle", F.col("head.set_id").alias("a"), F.col("head.n").alias("m"),
                                   F.col("head.p").alias("q")))
    near = (entries.join(head, "shingle").where("set_id != a").where(_possible("n", "p", "m", "q", similarity))
            .select("a", F.col("set_id").alias("b")).distinct())
    links = saved(_similar(near, sets, similarity), "similar_documents")
    groups = saved(components(links), "similar_documents")
    rest = _similar(_open_pairs(entries, groups, similarity), sets, similarity)
    more = saved(rest, "similar_documents")
    if not more.isEmpty():
        found = groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more)
        groups = components(found)
    return _labelled(rows, groups)


def _open_pairs(entries: DataFrame, groups: DataFrame, similarity: int) -> DataFrame:
    """Pairs that share an index list and may be similar, but lie in different groups so far."""
    placed = (entries.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("root", F.coalesce("root", "set_id")))
    mixed = placed.groupBy("shingle").agg(F.min("root").alias("l"), F.max("root").alias("h")).where("l < h")
    placed = saved(placed.join(mixed.select("shingle"), "shingle", "left_semi"), "similar_documents")
    block = placed.groupBy("shingle", "root", "n", "p").agg(F.count("*").alias("c"))
    other = block.select("shingle", F.col("root").alias("root2"), F.col("n").alias("m"), F.col("p").alias("q"))
    open_blocks = block.join(other, [block["shingle"] == other["shingle"], F.col("root") < F.col("root2"),
                                     _possible("n", "p", "m", "q", similarity)]).drop(other["shingle"], "c")
    one = placed.select("shingle", "root", "n", "p", F.col("set_id").alias("a"))
    two = placed.select("shingle", F.col("root").alias("root2"), F.col("n").alias("m"), F.col("p").alias("q"),
                        F.col("set_id").alias("b"))
    return (open_blocks.join(one, ["shingle", "root", "n", "p"]).join(two, ["shingle", "root2", "m", "q"])
            .select("a", "b").distinct())


def _labelled(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The smallest document id of each row's group."""
    ids = (rows.select("doc_id", "n", "set_id")
           .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
           .select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("root", "set_id").alias("root")))
    least = ids.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least"), F.count("*").alias("c"))
    return (ids.join(least.where("c > 1").drop("c"), "root", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.coalesce("least", "doc_id")).otherwise(F.col("doc_id"))
                    .alias("component_id")))
