"""BPE encoding and decoding of whole texts with reuse of shared chunks.

Texts are cut into chunks where a rolling hash over a few words says so, so
documents that share a passage share its chunks wherever the passage stands.
Each chunk is encoded once per worker and kept. Tokens next to a join can
differ from the whole text's, so joins are repaired: the text around a join is
encoded again, from the last sure break before it to the first one after it.
A break is sure where white space follows another character, because the split
pattern never matches across it; from there on, the ids of chunk and whole text
agree. A chunk without a sure break becomes part of the join.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.bpe import encoder
from tickwise.llm.words import WHITE_SPACE, slices, text_bytes, words_of

#: A chunk starts at one word in so many, chosen by the hash of it and its two neighbours.
CHUNK_WORDS = 64
#: Bytes of chunks that a worker keeps.
KEPT_BYTES = 64 << 20
_BREAK = re.compile(r"(?<=\S)(?=[ \n\t\r])")


class ChunkEncoder:
    """Encodes texts chunk by chunk; keeps what it has encoded."""

    def __init__(self, path: str):
        self.codec = encoder(path)
        self.chunks: dict[bytes, tuple[str, np.ndarray, str] | None] = {}
        self.joins: dict[str, np.ndarray] = {}
        self.size = 0

    def _ids(self, text: str) -> np.ndarray:
        return self.codec.encode_to_numpy(text, allowed_special="all")

    def _chunk(self, raw: bytes) -> tuple[str, np.ndarray, str] | None:
        """Text before the first sure break, ids up to the last one, text after it."""
        if raw not in self.chunks:
            if self.size > KEPT_BYTES:
                self.chunks, self.joins, self.size = {}, {}, 0
            text = raw.decode()
            first, last = _BREAK.search(text), _last_break(text)
            self.chunks[raw] = first and (text[: first.start()], self._ids(text[first.start():last]), text[last:])
            self.size += 6 * len(raw) + 200
        return self.chunks[raw]

    def _join(self, text: str) -> np.ndarray:
        if len(text) > 100:
            return self._ids(text)
        if text not in self.joins:
            self.joins[text] = self._ids(text)
            self.size += 300
        return self.joins[text]

    def encode(self, chunks: list[bytes]) -> np.ndarray:
        """Ids of the text that the chunks make up."""
        out, open_text = [], []
        for raw in chunks:
            part = self._chunk(raw)
            if part is None:
                open_text.append(raw.decode())
            else:
                out += [self._join("".join(open_text) + part[0]), part[1]]
                open_text = [part[2]]
        return np.concatenate([*out, self._join("".join(open_text))])


def _last_break(text: str) -> int:
    """Place of the last sure break, or 0."""
    at = len(text)
    while at := max(text.rfind(c, 0, at) for c in " \n\t\r") + 1:
        at -= 1
        if at and not text[at - 1].isspace():
            return at
    return 0


def chunks_of(part: pa.RecordBatch, column: str = "text", every: int = CHUNK_WORDS) -> Iterator[list[bytes]]:
    """The chunks of each text; joined, they are the text."""
    words = words_of(part[column], WHITE_SPACE)
    at, hashes = words.runs(3)
    _, bounds = text_bytes(part[column])
    # A cut lies inside a text, so a text's bounds and its cuts are all the places to split at.
    cuts = np.union1d(bounds, words.start[at[hashes % np.uint64(every) == 0] + 1])
    raw, edge = words.data.tobytes(), np.searchsorted(cuts, bounds)
    places = cuts.tolist()
    for first, last in zip(edge[:-1].tolist(), edge[1:].tolist()):
        yield [raw[a:b] for a, b in zip(places[first:last], places[first + 1:last + 1])]


def encoded(docs: DataFrame, tokenizer: str, every: int = CHUNK_WORDS) -> DataFrame:
    """Encode every whole text with a byte-level BPE tokenizer file, and decode it again.

    ``tokenizer`` is the path of the file on every machine. Returns ``doc_id``,
    ``ids`` (as little-endian unsigned 32-bit integers, one after the other),
    ``n_tokens`` and ``decoded``, the text that the ids stand for, for each row.
    Strings of special tokens in a text become those tokens. Null and empty
    texts have no ids and decode to an empty text; rows that repeat are encoded
    alike. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ChunkEncoder(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = [coder.encode(chunks) for chunks in chunks_of(part, "text", every)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                     pa.array([len(x) for x in ids], pa.int64()),
                     pa.array([coder.codec.decode_bytes(x.tolist()).decode("utf-8", "replace") for x in ids],
                              pa.string())],
                    names=["doc_id", "ids", "n_tokens", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, ids binary, n_tokens long, decoded string")
