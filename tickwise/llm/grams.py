"""Distinct runs of words in a batch of texts: an open-addressed table in NumPy.

All occurrences in a batch are looked up at once. Keys are 64-bit xxHash values
of a run's bytes; where two occurrences meet in a slot their bytes are compared
too, so different runs never share one.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tickwise.llm.words import NOT_ALPHANUMERIC, words_of

#: The five primes of the 64-bit xxHash.
_P1, _P2, _P3, _P4, _P5 = map(np.uint64, (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


class Bytes:
    """Bytes that can be read eight at a time from any place."""

    def __init__(self, data: np.ndarray):
        self.data = np.concatenate([data, np.zeros(8, np.uint8)])
        self.eight = np.ndarray(len(data) + 1, "<u8", self.data, strides=(1,))

    def lanes(self, start: np.ndarray, left: np.ndarray) -> np.ndarray:
        """The next eight bytes of each span; bytes beyond the ``left`` ones are zero."""
        spare = (8 - np.clip(left, 1, 8)).astype(np.uint64) * np.uint64(8)
        return self.eight[start] << spare >> spare


def _round(lane: np.ndarray) -> np.ndarray:
    return _turn(lane * _P2, 31) * _P1


def xxh64(data: Bytes, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """64-bit xxHash, seed 0, of every span of bytes."""
    out = length.astype(np.uint64) + _P5
    at, left = start.copy(), length.copy()
    long = np.flatnonzero(length >= 32)
    if len(long):
        four = np.empty((4, len(long)), np.uint64)
        four[:] = np.array([_P1, _P2, 0, 0], np.uint64)[:, None]
        four[0] += _P2
        four[3] -= _P1
        open_ = np.arange(len(long))
        while len(open_):
            which = long[open_]
            for k in range(4):
                four[k, open_] = _turn(four[k, open_] + data.eight[at[which] + 8 * k] * _P2, 31) * _P1
            at[which] += 32
            left[which] -= 32
            open_ = open_[left[which] >= 32]
        total = sum(_turn(four[k], bits) for k, bits in enumerate((1, 7, 12, 18)))
        for k in range(4):
            total = (total ^ _round(four[k])) * _P1 + _P4
        out[long] = total + length[long].astype(np.uint64)
    while len(which := np.flatnonzero(left >= 8)):
        out[which] = _turn(out[which] ^ _round(data.eight[at[which]]), 27) * _P1 + _P4
        at[which] += 8
        left[which] -= 8
    which = np.flatnonzero(left >= 4)
    out[which] = _turn(out[which] ^ ((data.eight[at[which]] & np.uint64(0xFFFFFFFF)) * _P1), 23) * _P2 + _P3
    at[which] += 4
    left[which] -= 4
    while len(which := np.flatnonzero(left > 0)):
        out[which] = _turn(out[which] ^ (data.data[at[which]].astype(np.uint64) * _P5), 11) * _P1
        at[which] += 1
        left[which] -= 1
    out = (out ^ (out >> np.uint64(33))) * _P2
    out = (out ^ (out >> np.uint64(29))) * _P3
    return out ^ (out >> np.uint64(32))


def _equal(data: Bytes, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether the bytes from ``a`` and from ``b`` on are equal, span by span."""
    same, open_, done = np.ones(len(a), bool), np.arange(len(a)), 0
    while len(open_):
        left = length[open_] - done
        equal = data.lanes(a[open_] + done, left) == data.lanes(b[open_] + done, left)
        same[open_] = equal
        done += 8
        open_ = open_[equal & (left > 8)]
    return same


def interned(data: Bytes, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A slot id for every span, the same for equal bytes, and the first span of each slot.

    Spans try the slot that their hash names, then the next ones, all spans at a time.
    """
    hashes = xxh64(data, start, length)
    size = 1 << (2 * len(start) + 1).bit_length()
    owner = np.full(size, -1, np.int64)
    at = (hashes & np.uint64(size - 1)).astype(np.int64)
    open_ = np.arange(len(start))
    while len(open_):
        free = open_[owner[at[open_]] < 0]
        owner[at[free[::-1]]] = free[::-1]  # of several spans the first one gets the slot
        held = owner[at[open_]]
        match = (hashes[held] == hashes[open_]) & (length[held] == length[open_])
        check = np.flatnonzero(match)
        match[check] = _equal(data, start[held[check]], start[open_[check]], length[open_[check]])
        open_ = open_[~match]
        at[open_] = (at[open_] + 1) & (size - 1)
    used = np.flatnonzero(owner >= 0)
    number = np.empty(size, np.int64)
    number[used] = np.arange(len(used))
    return number[at], owner[used]


@dataclass
class Grams:
    """Every run of 1 to ``most`` words of some texts, by occurrence and by slot."""

    text: np.ndarray  #: text that each occurrence is in
    slot: np.ndarray  #: slot of each occurrence
    bucket: np.ndarray  #: bucket of each slot
    count: np.ndarray  #: occurrences of each slot
    words: np.ndarray  #: words of each text


def grams_of(texts: pa.Array, most: int, buckets: int) -> Grams:
    """Runs of 1 to ``most`` words, joined by one space, with A-Z in lower case.

    A run's bucket is the CRC-32 of its bytes modulo ``buckets``.
    """
    words = words_of(texts, NOT_ALPHANUMERIC, lower=True)
    # The words alone, each with one space behind it.
    step = np.zeros(len(words.data) + 1, np.int8)
    step[words.start] += 1
    step[words.end] -= 1
    end = np.cumsum(words.end - words.start + 1) - 1
    start = end - (words.end - words.start)
    spaced = np.full(int(end[-1]) + 1 if len(end) else 0, 0x20, np.uint8)
    letter = np.ones(len(spaced), bool)
    letter[end] = False
    spaced[letter] = words.data[np.cumsum(step[:-1], dtype=np.int8).view(bool)]

    runs = [(at, k) for k in range(1, most + 1) for at in [words.starts(k)]]
    first = np.concatenate([start[at] for at, _ in runs])
    length = np.concatenate([end[at + k - 1] for at, k in runs]) - first
    slot, owner = interned(Bytes(spaced), first, length)
    raw = spaced.tobytes()
    bucket = np.array([zlib.crc32(raw[a:b]) % buckets for a, b in
                       zip(first[owner].tolist(), (first + length)[owner].tolist())], np.int64)
    return Grams(np.concatenate([words.text_of(at) for at, _ in runs]), slot, bucket,
                 np.bincount(slot, minlength=len(owner)), words.count())
