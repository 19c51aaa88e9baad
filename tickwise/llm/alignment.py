"""Line up the tokens that two tokenizers make of the same texts.

Each tokenizer says where its tokens lie in a text. Where such a span ends between
two characters, the end is taken from it. Tokens that share a character with the
next one, and byte-fallback tokens, have no such end; theirs follow from the bytes
they decode to. Places where tokens of both end cut a text into groups, and all
tokens of a group are linked.

No token of either kind runs on from a word into the space after it. So every word
is lined up once, with the space before it, and a worker keeps what it knows.

How many documents link two ids tells a regular pair from a chance one. Counts are
joined back in two tiers: those of the most frequent pairs are sent to every
worker, and only what is left of each document is shuffled to the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickwise.llm.bpe import byte_letters, encoder
from tickwise.llm.storage import saved
from tickwise.llm.token_counts import pieces
from tickwise.llm.words import slices, text_bytes

#: Words after which a worker forgets those it has not met lately, about 300 bytes each; longer ones are not kept.
KEPT, LONGEST = 3 << 17, 48
#: Words that are lined up in one go.
TOGETHER = 1000
#: Pairs whose counts are sent to every worker, 17 bytes each.
FREQUENT = 1 << 20
#: Pairs that a task gathers before it counts them.
GATHERED = 1 << 23
#: Bytes of packed pairs that are looked up at a time.
PACKED = 1 << 22
#: Links of one group that are listed one by one; larger groups are counted by distinct ids.
LISTED = 1 << 12


class Word(NamedTuple):
    """What is known of a word with the space before it."""

    n_a: int
    n_b: int
    n_groups: int
    n_links: int
    groups: str
    pairs: bytes  #: code of each link's pair, but for those in large groups
    more: tuple[tuple[np.ndarray, np.ndarray], ...]  #: codes and numbers of links in large groups


class ByteLevel:
    """Tokens and ends by a byte-level BPE file of the tokenizers library."""

    def __init__(self, path: str):
        encoder(path)  # refuses files whose tokens can run across a space
        self.codec = Tokenizer.from_file(path)
        self.codec.encode_special_tokens = True  # their strings in a text are plain text
        self.codec.no_padding()
        self.codec.no_truncation()
        letters = byte_letters()
        self.bytes = [bytes(letters[c] for c in self.codec.id_to_token(i) if c in letters)
                      for i in range(self.codec.get_vocab_size())]

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, ends in bytes, and which ends are sure."""
        found = self.codec.encode(text, add_special_tokens=False)
        spans = np.fromiter(chain.from_iterable(found.offsets), np.int64).reshape(-1, 2)
        raw = np.frombuffer(text.encode(), np.uint8)
        place = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))  # first byte of each character
        return np.array(found.ids, np.int64), place[spans[:, 1]], np.append(spans[1:, 0] >= spans[:-1, 1], True)


class Pieces:
    """Tokens and ends by a sentencepiece model, which itself puts a space before a text."""

    def __init__(self, path: str):
        self.codec = SentencePieceProcessor(model_file=path)
        words = self.codec.id_to_piece(list(range(self.codec.get_piece_size())))
        if any("▁" in word.lstrip("▁") for word in words):
            raise ValueError(f"{path} has pieces that run across a space")
        self.bytes = [bytes([int(word[3:5], 16)]) if self.codec.is_byte(i) else word.replace("▁", " ").encode()
                      for i, word in enumerate(words)]

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, ends in bytes, and which ends are sure, for a text that starts with a space."""
        found = self.codec.encode(text[1:], return_type="proto").pieces
        ids, end = np.fromiter(chain.from_iterable(map(attrgetter("id", "end"), found)), np.int64).reshape(-1, 2).T
        end = end + 1
        # The span of a byte is empty, but for the last byte of a character.
        return ids, end, np.diff(end, prepend=1) > 0


class Aligner:
    """Lines up texts word by word; keeps the words it has met."""

    def __init__(self, a: str, b: str):
        self.sides = ByteLevel(a), Pieces(b)
        self.lengths = [np.array([len(word) for word in side.bytes]) for side in self.sides]
        n_a, n_b = map(len, self.lengths)
        self.code = pair_type(n_a, n_b)
        # Ids as text with the mark behind them: another id of the side follows, the other side, a group, a word.
        self.names = [f"{i}{mark}" for n, marks in ((n_a, ",|"), (n_b, ",;\n")) for mark in marks for i in range(n)]
        self.words: dict[str, Word | None] = {}
        self.older: dict[str, Word | None] = {}

    def _spelt(self, text: str) -> list[np.ndarray] | None:
        """Ids and ends of A, then of B; None if one side's tokens don't spell the text."""
        raw, out = text.encode(), []
        for side, length in zip(self.sides, self.lengths):
            ids, end, sure = side.tokens(text)
            if b"".join(map(side.bytes.__getitem__, ids.tolist())) != raw:
                return None
            total = np.cumsum(length[ids])
            last = np.maximum.accumulate(np.where(sure, np.arange(len(ids)), -1))
            out += [ids, np.where(last < 0, total, end[last] + total - total[last])]
        return out

    def _texts(self, a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, closing: np.ndarray) -> list[str]:
        """The groups of each word as text; ``closing`` are the last groups of the words."""
        size_a, size_b = map(len, self.lengths)
        a_last, b_last = np.cumsum(n_a) - 1, np.cumsum(n_b) - 1
        after_a, after_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        after_a[a_last] = size_a
        after_b[b_last] = size_b
        after_b[b_last[closing]] = 2 * size_b
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(b_last + 1 - n_b, n_a)] = a + after_a
        order[np.arange(len(b)) + np.repeat(a_last + 1, n_b)] = 2 * size_a + b + after_b
        return "".join(map(self.names.__getitem__, order.tolist())).split("\n")

    def learn(self, words: list[str]) -> None:
        """Line up some words in one go; where the tokens don't spell them, each half alone."""
        found = self._spelt(" " + " ".join(words))
        if found is None:
            half = len(words) // 2
            if half:
                self.learn(words[:half])
                self.learn(words[half:])
            else:
                self.words[words[0]] = None
            return
        a, a_end, b, b_end = found
        cuts = np.intersect1d(a_end, b_end, assume_unique=True)
        a_at, b_at = (np.append(0, np.searchsorted(end, cuts, "right")) for end in (a_end, b_end))
        n_a, n_b = np.diff(a_at), np.diff(b_at)
        # A word's end is a cut, so a word is a run of groups.
        group = np.append(0, np.searchsorted(cuts, np.cumsum([len(w.encode()) + 1 for w in words]), "right"))
        texts = self._texts(a, b, n_a, n_b, group[1:] - 1)
        # Every token of A meets all tokens of B in its group.
        large = n_a * n_b > LISTED
        partners = np.repeat(np.where(large, 0, n_b), n_a)
        last = np.cumsum(partners)
        other = np.arange(last[-1]) + np.repeat(np.repeat(b_at[:-1], n_a) - last + partners, partners)
        pairs = (np.repeat(a, partners) * len(self.lengths[1]) + b[other]).astype(self.code).tobytes()
        place = np.append(0, last)[a_at] * self.code.itemsize
        total = np.append(0, np.cumsum(n_a * n_b))
        more: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for g in np.flatnonzero(large).tolist():
            more.setdefault(int(np.searchsorted(group, g, "right")) - 1, []).append(
                self._counted(a[a_at[g]:a_at[g + 1]], b[b_at[g]:b_at[g + 1]]))
        each = zip(*(np.diff(x[group]).tolist() for x in (a_at, b_at)), np.diff(group).tolist(),
                   np.diff(total[group]).tolist(), texts, place[group[:-1]].tolist(), place[group[1:]].tolist())
        for k, (word, (*numbers, text, start, end)) in enumerate(zip(words, each)):
            self.words[word] = Word(*numbers, text, pairs[start:end], tuple(more.get(k, ())))

    def _counted(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs of a group, and how often each is linked."""
        (a, of_a), (b, of_b) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
        return ((a[:, None] * len(self.lengths[1]) + b).ravel().astype(self.code), np.outer(of_a, of_b).ravel())

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, str, bytes, bytes]]:
        """The columns of ``aligned``, but for the id, for each text."""
        split = []
        for text in texts:
            first, rest = pieces(text or "")
            if rest and not rest[-1]:  # a space at the end goes with the word before it
                rest.pop()
                first, *rest = [first, *rest][:-1] + [[first, *rest][-1] + " "]
            split.append([first, *rest] if text else [])
        if len(self.words) > KEPT:  # words not met again before the next time are forgotten
            self.older, self.words = self.words, {}
        unknown = []
        for word in set().union(*split).difference(self.words):
            if word in self.older:
                self.words[word] = self.older[word]
            else:
                unknown.append(word)
        # White space at the end of a text would join with a space after it.
        joined = [w for w in unknown if w and not w[-1].isspace()]
        for at in range(0, len(joined), TOGETHER):
            self.learn(joined[at:at + TOGETHER])
        for word in unknown:
            if word not in self.words:
                self.learn([word])
        for words in split:
            known = list(map(self.words.__getitem__, words))
            if not known or None in known:
                yield 0, 0, 0, 0, "", b"", b""
                continue
            n_a, n_b, n_groups, n_links, groups, codes, more = zip(*known)
            pairs, times = np.unique(np.frombuffer(b"".join(codes), self.code), return_counts=True)
            if extra := list(chain.from_iterable(more)):
                pairs, at = np.unique(np.concatenate([pairs, *(x for x, _ in extra)]), return_inverse=True)
                counts = np.concatenate([times, *(n for _, n in extra)])
                times = np.zeros(len(pairs), np.int64)
                np.add.at(times, at, counts)
            yield (sum(n_a), sum(n_b), sum(n_groups), sum(n_links), ";".join(groups), pairs.tobytes(),
                   times.astype("<i8").tobytes())
        for word in [w for w in unknown if len(w) > LONGEST]:
            del self.words[word]


def pair_type(n_a: int, n_b: int) -> np.dtype:
    """Little-endian type for the code of a pair of ids, ``a * n_b + b``."""
    return np.dtype("<u4" if n_a * n_b < 1 << 32 else "<u8")


_ALIGNERS: dict[tuple[str, str], Aligner] = {}  # a worker process keeps its words between tasks
_COLUMNS = {"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(),
            "groups": pa.string(), "pairs": pa.binary(), "times": pa.binary()}


def aligned(docs: DataFrame, a: str, b: str) -> DataFrame:
    """Line up the tokens of every whole text, by a byte-level BPE file ``a`` and a sentencepiece model ``b``.

    Both are paths on every machine, and both sides encode a space and the text,
    without special tokens. Returns for each row ``doc_id``, ``n_a`` and ``n_b``
    (tokens), ``n_groups``, ``n_links`` and ``groups``, such as
    ``a1,a2|b1;a3|b2,b3``. For ``with_support``, ``pairs`` packs the codes of the
    linked pairs of ids, each once, and ``times`` the links of each. Null and empty
    texts, and texts that one side's tokens don't spell, such as those with
    U+2581, have no tokens. Repeated rows are lined up alike; other columns are
    ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (a, b) not in _ALIGNERS:
            _ALIGNERS[a, b] = Aligner(a, b)
        for batch in batches:
            for part in slices(batch, "text"):
                columns = zip(*_ALIGNERS[a, b].align(part["text"].to_pylist()))
                yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, columns, _COLUMNS.values())],
                                                 names=["doc_id", *_COLUMNS])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary")


def _counts(pairs: list[np.ndarray]) -> pa.RecordBatch:
    codes, n = np.unique(np.concatenate(pairs), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(codes.astype(np.int64)), pa.array(n)], names=["pair", "n"])


def pair_counts(rows: DataFrame, code: np.dtype) -> DataFrame:
    """For each linked ``pair`` of ids ``n``, the number of rows that hold it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in slices(batch, "pairs", PACKED):
                held.append(text_bytes(part["pairs"])[0].view(code))
                size += len(held[-1])
                if size >= GATHERED:
                    yield _counts(held)
                    held, size = [], 0
        if size:
            yield _counts(held)

    return rows.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


class Support:
    """Documents of the most frequent pairs, and whether each is an id's best, by the pairs' codes in order."""

    def __init__(self, pairs: np.ndarray, n: np.ndarray, best: np.ndarray):
        # A last entry that no pair equals, so that every place exists.
        self.pairs, self.n, self.best = np.append(pairs, -1), np.append(n, 0), np.append(best, False)

    def places(self, part: pa.RecordBatch, code: np.dtype) -> tuple[np.ndarray, ...]:
        """Pairs of some rows, their links, where each row's start, their places here, and whether they are here."""
        packed, at = text_bytes(part["pairs"])
        pairs, times = packed.view(code).astype(np.int64), text_bytes(part["times"])[0].view("<i8")
        place = np.searchsorted(self.pairs[:-1], pairs)
        return pairs, times, at // code.itemsize, place, self.pairs[place] == pairs


def with_support(rows: DataFrame, a: str, b: str) -> DataFrame:
    """Add how regular the links of each row of ``aligned`` are over all rows.

    ``n_best`` counts links to the partner, or one of those, that an id of A has in
    the most documents, and ``count_sum`` adds up the documents of all links.
    ``rows`` must be a written table with a column ``row`` that numbers its rows.
    """
    n_b = SentencePieceProcessor(model_file=b).get_piece_size()
    code = pair_type(Tokenizer.from_file(a).get_vocab_size(), n_b)
    best = F.col("n") == F.max("n").over(Window.partitionBy(F.expr(f"pair div {n_b}")))
    counts = saved(pair_counts(rows, code).withColumn("best", best), "pair_counts")
    least, taken = 1, 0
    for size in counts.groupBy("n").agg(F.count("*").alias("pairs")).orderBy(F.desc("n")).toLocalIterator():
        taken += size.pairs
        if taken > FREQUENT:  # pairs in so few documents don't fit
            least = size.n + 1
            break
    known = counts.where(F.col("n") >= least).toPandas().sort_values("pair")
    shared = rows.sparkSession.sparkContext.broadcast(
        Support(*(known[name].to_numpy(kind) for name, kind in (("pair", "i8"), ("n", "i8"), ("best", "?")))))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [name for name in batch.schema.names if name not in ("pairs", "times")]
            for part in slices(batch, "pairs", PACKED):
                _, times, at, place, there = shared.value.places(part, code)
                sums = []
                for value in (shared.value.best, shared.value.n):
                    total = np.append(0, np.cumsum(np.where(there, value[place], 0) * times))
                    sums.append(pa.array(total[at[1:]] - total[at[:-1]]))
                yield pa.RecordBatch.from_arrays([*map(part.column, kept), *sums], names=[*kept, "n_best", "count_sum"])

    def left_over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "pairs", PACKED):
                pairs, times, at, _, there = shared.value.places(part, code)
                rare = np.flatnonzero(~there)
                row = part["row"].to_numpy()[np.searchsorted(at, rare, "right") - 1]
                yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(pairs[rare]), pa.array(times[rare])],
                                                 names=["row", "pair", "times"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in rows.drop("pairs", "times").dtypes)
    found = rows.mapInArrow(add_up, f"{schema}, n_best long, count_sum long")
    if least == 1:
        return found
    rare = (rows.select("row", "pairs", "times").mapInArrow(left_over, "row long, pair long, times long")
            .join(counts.where(F.col("n") < least), "pair").groupBy("row")
            .agg(F.sum(F.col("best").cast("long") * F.col("times")).alias("rare_best"),
                 F.sum(F.col("times") * F.col("n")).alias("rare_sum")))
    return (found.join(rare, "row", "left")
            .withColumn("n_best", F.col("n_best") + F.coalesce("rare_best", F.lit(0)))
            .withColumn("count_sum", F.col("count_sum") + F.coalesce("rare_sum", F.lit(0)))
            .drop("rare_best", "rare_sum"))
