"""Which hashes occur more than once in a corpus, by a merged count-min sketch.

Each task counts its own hashes in a sketch with counters that stop at two, so
a counter is two bits: seen, and seen again. Sketches of all tasks are merged
cell by cell; those of very many tasks in two levels, so that merges stay small.
A count is never too low: a hash that occurs twice is always reported, and a
few single ones are too.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.words import mix

#: Cells in one row of the merged table; 128 KB per bitmap.
BLOCK_BITS = 20
#: The merged sketch is broadcast; it never takes more than 2**30 bits (128 MB).
MAX_BITS = 30
#: Hashes that a task gathers before it sends a sketch of them.
GATHERED = 4_000_000
#: Tasks whose sketches are merged at once. Merged sketches hardly compress, so a second level is costly to send.
MERGED = 256

_PART = "row int, block int, part int, seen binary, again binary"


def bits_for(n: int, cells: int, rows: int = 2) -> int:
    """Bits of a sketch row so that ``n`` hashes have at least ``cells`` cells each over all one or two rows."""
    return min(MAX_BITS + 1 - rows, max(BLOCK_BITS, math.ceil(math.log2(max(1, n) * cells / rows))))


def _cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    return ((mix(hashes) if row else hashes) >> np.uint64(64 - bits)).astype(np.int64)


def _pack(cells: np.ndarray) -> bytes:
    flags = np.zeros(1 << BLOCK_BITS, bool)
    flags[cells] = True
    return pa.compress(np.packbits(flags), codec="zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, (1 << BLOCK_BITS) // 8, codec="zstd"), np.uint8)


def _emit(hashes: np.ndarray, bits: int, part: int, rows: int) -> Iterator[pa.RecordBatch]:
    low = (1 << BLOCK_BITS) - 1
    for row in range(rows):
        cells = np.sort(_cells(hashes, row, bits))
        twice = cells[1:][cells[1:] == cells[:-1]]
        edges = np.arange((1 << (bits - BLOCK_BITS)) + 1) << BLOCK_BITS
        at, again = np.searchsorted(cells, edges), np.searchsorted(twice, edges)
        full = np.flatnonzero(np.diff(at))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(full), row, np.int32)), pa.array(full.astype(np.int32)),
             pa.array(np.full(len(full), part, np.int32)),
             pa.array([_pack(cells[at[b]:at[b + 1]] & low) for b in full], pa.binary()),
             pa.array([_pack(twice[again[b]:again[b + 1]] & low) for b in full], pa.binary())],
            names=["row", "block", "part", "seen", "again"])


def _merge(group: pd.DataFrame) -> pd.DataFrame:
    seen = again = np.zeros((1 << BLOCK_BITS) // 8, np.uint8)
    for s, a in zip(group["seen"], group["again"]):
        s = _unpack(s)
        again = again | _unpack(a) | (seen & s)
        seen = seen | s
    pack = lambda x: pa.compress(x, codec="zstd", asbytes=True)
    return group.iloc[:1].assign(part=-1, seen=[pack(seen)], again=[pack(again)])


class Repeated:
    """The merged sketch: tells which hashes may occur more than once."""

    def __init__(self, bits: int, rows: list[np.ndarray]):
        self.bits, self.rows = bits, rows

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for row, bitmap in enumerate(self.rows):
            cells = _cells(hashes, row, self.bits)
            found &= (bitmap[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
        return found


def repeated_hashes(df: DataFrame, hashes: Callable[[pa.RecordBatch], np.ndarray], expected: int,
                    cells: int = 4, rows: int = 2) -> Repeated:
    """Count ``hashes`` of all rows of ``df`` and return what occurs again.

    ``expected`` is the rough number of hashes; with ``cells`` a hash it sets the
    sketch's size up to a fixed bound. Past the bound more single hashes are reported as repeated,
    which costs the caller work and never a result. One row in place of two halves what tasks
    send, and with few cells a hash it reports hardly more.
    """
    bits = bits_for(expected, cells, rows)
    fan = max(1, math.ceil(df.rdd.getNumPartitions() / MERGED))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, n = TaskContext.get().partitionId() % fan, [], 0
        for batch in batches:
            held.append(hashes(batch))
            n += len(held[-1])
            if n >= GATHERED:
                yield from _emit(np.concatenate(held), bits, part, rows)
                held, n = [], 0
        if n:
            yield from _emit(np.concatenate(held), bits, part, rows)

    parts = df.mapInArrow(count, _PART)
    merged = parts.groupBy("row", "block", "part").applyInPandas(_merge, _PART)
    if fan > 1:
        merged = merged.groupBy("row", "block").applyInPandas(_merge, _PART)
    tables = [np.zeros((1 << bits) // 8, np.uint8) for _ in range(rows)]
    size = (1 << BLOCK_BITS) // 8
    for r in merged.select("row", "block", "again").collect():  # bounded by MAX_BITS
        tables[r.row][r.block * size:(r.block + 1) * size] = _unpack(bytes(r.again))
    return Repeated(bits, tables)


def text_bytes_total(df: DataFrame, text: str) -> int:
    """Bytes of text in all rows, to size a sketch."""
    return df.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
