"""Words of whole text columns as arrays: byte spans, 64-bit word hashes and
hashes of runs of words.

Everything works on the UTF-8 bytes of a batch of texts at once. A word is a
maximal run of word bytes, so any rule that names its separators among the
ASCII characters (``[^ \\t\\n]+`` and the like) is followed exactly. Hashes
depend on the content alone and are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

_MASK = (1 << 64) - 1


def _splitmix(seed: int, n: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit numbers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd multiplier and of its inverse modulo 2**64."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = max(n + 1, 1 << 20)
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        return self.up, self.down


_BYTE = _Powers(0xD6E8FEB86659FD93)
_RUN = (_Powers(0xA0761D6478BD642F), _Powers(0xE7037ED1A0B428DB))
_LETTERS = _splitmix(7, 256)

#: Bytes that separate words: the space and the control characters from tab to carriage return.
WHITE_SPACE = frozenset([0x20, *range(0x09, 0x0E)])
#: Bytes that separate words when only ASCII letters and digits, and all other scripts, make words, in lower case.
NOT_ALPHANUMERIC = frozenset([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


@dataclass
class Words:
    """Words of some texts. Word ``i`` of text ``d`` is ``first[d] + i``."""

    data: np.ndarray  #: the texts' bytes, lower-cased if that was asked for
    start: np.ndarray  #: first byte of each word
    end: np.ndarray  #: the byte after each word
    first: np.ndarray  #: first word of each text; one more entry than texts
    hash: np.ndarray  #: 64-bit hash of each word
    totals: dict[bool, np.ndarray] = field(default_factory=dict, repr=False)  #: running sums that run hashes share

    def count(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self, word: np.ndarray) -> np.ndarray:
        """Number of the text that each word is in."""
        return np.searchsorted(self.first, word, "right") - 1

    def starts(self, k: int) -> np.ndarray:
        """Words at which a run of ``k`` words inside one text starts."""
        inside = np.ones(len(self.hash), bool)
        ends, length = self.first[1:], self.count()
        for back in range(1, k):
            inside[(ends - back)[length >= back]] = False
        return np.flatnonzero(inside)

    def run_hashes(self, at: np.ndarray, k: int, second: bool = False) -> np.ndarray:
        """Hashes of the runs of ``k`` words that start at ``at``.

        ``second`` picks an independent hash of the same runs, for 128 bits in all.
        """
        up, down = _RUN[second].to(len(self.hash))
        if second not in self.totals:
            total = self.totals[second] = np.zeros(len(self.hash) + 1, np.uint64)
            np.cumsum(mix(self.hash + np.uint64(second)) * up[: len(self.hash)], out=total[1:])
        total = self.totals[second]
        return mix((total[at + k] - total[at]) * down[at])

    def runs(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all runs of ``k`` words inside one text."""
        at = self.starts(k)
        return at, self.run_hashes(at, k)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offsets of its values; null counts as empty."""
    column = column.cast(pa.large_binary())
    column = column.fill_null(b"") if column.null_count else column
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def words_of(column: pa.Array, separators: frozenset[int], lower: bool = False) -> Words:
    """Words between ``separators`` (ASCII codes); ``lower`` maps A-Z to a-z first."""
    data, at = text_bytes(column)
    if lower:
        to = np.arange(256, dtype=np.uint8)
        to[65:91] += 32
        data = to[data]
    inner = np.ones(256, bool)
    inner[list(separators)] = False
    word = inner[data]
    n = len(data)
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = word[:-1], word[1:]
    edges = at[(at > 0) & (at < n)]
    before[edges] = False
    after[edges - 1] = False
    start = np.flatnonzero(word & ~before)
    end = np.flatnonzero(word & ~after) + 1
    up, down = _BYTE.to(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_LETTERS[data] * up[:n], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start])
    return Words(data, start, end, np.searchsorted(start, at), hashes)


def slices(batch: pa.RecordBatch, column: str, size: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``size`` bytes of text, or one longer text."""
    _, at = text_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        to = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
        yield batch.slice(row, to - row)
        row = to


def words_of_texts(texts: list[str], separators: frozenset[int], lower: bool = False) -> Words:
    """``words_of`` for many texts, a few at a time, so that only the words themselves take memory."""
    column = pa.array(texts, pa.string())
    parts = [words_of(part["text"], separators, lower)
             for part in slices(pa.RecordBatch.from_arrays([column], names=["text"]), "text")]
    if not parts:
        return words_of(column, separators, lower)
    byte = np.cumsum([0, *(len(w.data) for w in parts)])
    word = np.cumsum([0, *(len(w.hash) for w in parts)])
    return Words(np.concatenate([w.data for w in parts]), np.concatenate([w.start + b for w, b in zip(parts, byte)]),
                 np.concatenate([w.end + b for w, b in zip(parts, byte)]),
                 np.concatenate([*(w.first[:-1] + n for w, n in zip(parts, word)), word[-1:]]),
                 np.concatenate([w.hash for w in parts]))
