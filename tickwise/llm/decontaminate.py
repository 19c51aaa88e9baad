"""Benchmark passages in documents, by multi-pattern search over words.

Each benchmark item gives windows of consecutive words. The search follows Wu
and Manber with words as the letters: the text is probed only at every
``window - block + 1``-th word, since any occurrence covers one probed block.
A block that no window holds rules out all places around it at once; a known
block gives the places at which a window could start. There the window's last
block picks a bucket of windows, and the words themselves are compared.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import saved
from tickwise.llm.words import NOT_ALPHANUMERIC, Words, slices, words_of

WINDOW = 10
_BLOCK = 3
#: Benchmark text that one broadcast index covers. A larger benchmark is searched in several passes.
INDEX_BYTES = 32 << 20


def _lookup(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A table from each key to its values: sorted keys, bounds and values."""
    order = np.argsort(keys, kind="stable")
    unique, at = np.unique(keys[order], return_index=True)
    return unique, np.append(at, len(keys)), values[order]


def _find(table: tuple[np.ndarray, np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the key and value of each match."""
    unique, bounds, values = table
    slot = np.minimum(np.searchsorted(unique, keys), len(unique) - 1)
    hit = np.flatnonzero(unique[slot] == keys)
    n = bounds[slot[hit] + 1] - bounds[slot[hit]]
    inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.repeat(hit, n), values[np.repeat(bounds[slot[hit]], n) + inner]


class WindowIndex:
    """Windows of one length: shift blocks, suffix buckets and the windows' words."""

    def __init__(self, words: Words, starts: np.ndarray, length: int, items: list[str]):
        self.length, self.block = length, min(_BLOCK, length)
        held: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        place: dict[tuple[bytes, ...], int] = {}
        for at, text in zip(starts.tolist(), words.text_of(starts).tolist()):
            key = _content(words, at, length)
            held[key].add(items[text])
            place.setdefault(key, at)
        self.windows, self.items = list(held), [sorted(x) for x in held.values()]
        at = np.fromiter(place.values(), np.int64)
        steps = np.arange(self.step)
        blocks = words.run_hashes((at[:, None] + steps).ravel(), self.block)
        pairs = np.unique(np.stack([blocks, np.tile(steps, len(at)).astype(np.uint64)]), axis=1)
        self.shifts = _lookup(pairs[0], pairs[1].astype(np.int64))
        self.ends = _lookup(words.run_hashes(at + self.step - 1, self.block), np.arange(len(at)))
        self.known = np.zeros(1 << 16, bool)
        self.known[blocks >> np.uint64(48)] = True

    @property
    def step(self) -> int:
        return self.length - self.block + 1

    def search(self, words: Words) -> Iterator[tuple[int, int]]:
        """Word at which a window occurs, and the window's number."""
        probe = np.arange(self.step - 1, len(words.hash) - self.block + 1, self.step)
        blocks = words.run_hashes(probe, self.block)
        maybe = self.known[blocks >> np.uint64(48)]
        hit, shift = _find(self.shifts, blocks[maybe])
        start = np.unique(probe[maybe][hit] - shift)
        start = start[(start >= 0) & (start + self.length <= len(words.hash))]
        start = start[words.text_of(start) == words.text_of(start + self.length - 1)]
        hit, window = _find(self.ends, words.run_hashes(start + self.step - 1, self.block))
        for at, number in zip(start[hit].tolist(), window.tolist()):
            if _content(words, at, self.length) == self.windows[number]:
                yield at, number


def _content(words: Words, at: int, length: int) -> tuple[bytes, ...]:
    return tuple(words.data[s:e].tobytes() for s, e in zip(words.start[at:at + length], words.end[at:at + length]))


def window_indexes(items: list[tuple[str, str]], window: int) -> list[WindowIndex]:
    """An index for each window length in ``items`` (id, text): shorter items are one window each."""
    words = words_of(pa.array([text for _, text in items], pa.string()), NOT_ALPHANUMERIC, lower=True)
    ids, length = [name for name, _ in items], words.count()
    found = [(words.starts(window), window)]
    found += [(words.first[:-1][length == n], n) for n in range(1, window)]
    return [WindowIndex(words, starts, n, ids) for starts, n in found if len(starts)]


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """Items with text, a bounded amount at a time."""
    held, size = [], 0
    rows = benchmark.where("item_id is not null and text is not null")
    for row in rows.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        held.append((row[0], row[1]))
        size += len(row[1])
        if size >= INDEX_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def _search(rows: DataFrame, items: list[tuple[str, str]], window: int) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(window_indexes(items, window))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part["text"], NOT_ALPHANUMERIC, lower=True)
                hits: dict[int, set[int]] = defaultdict(set)
                found: dict[int, set[str]] = defaultdict(set)
                for index in shared.value:
                    for at, number in index.search(words):
                        text = int(words.text_of(at))
                        hits[text].update(range(at - int(words.first[text]), at - int(words.first[text]) + index.length))
                        found[text].update(index.items[number])
                merged = [[sorted(set(old) | new[i]) if i in new else old for i, old in enumerate(column.to_pylist())]
                          for column, new in ((part["hits"], hits), (part["items"], found))]
                for name, values in zip(("hits", "items"), merged):
                    part = part.set_column(part.schema.get_field_index(name), name,
                                           pa.array(values, part.schema.field(name).type))
                yield part.set_column(part.schema.get_field_index("n_words"), "n_words",
                                      pa.array(words.count().astype(np.int64)))

    return rows.mapInArrow(search, rows.schema)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Find passages of ``benchmark`` (``item_id``, ``text``) in ``docs``.

    Words are runs of letters and digits, A-Z in lower case, and characters
    beyond ASCII. A window is ``window`` consecutive words of an item; an item
    of fewer words is one window. Returns ``doc_id``, ``text``, ``n_words``,
    ``hits`` (numbers of the words inside any occurrence, from 0) and
    ``items`` (ids, as sorted strings, of items with an occurring window) for
    every row of ``docs``.

    Null, empty and wordless texts have no words and no hits; such items, and
    items without an id, occur nowhere. Rows that repeat or share ids are
    judged alone. Other columns are ignored; an empty benchmark hits nothing.
    """
    rows = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                       F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))
    passes = _passes(benchmark)
    rows = _search(rows, next(passes, []), window)
    for items in passes:  # each pass adds to what the ones before found
        rows = _search(saved(rows, "benchmark_hits"), items, window)
    return rows
