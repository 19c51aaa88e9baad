"""Even shards of a corpus by an exact histogram sort.

Documents are ordered by a key that is a hash of the text and then of the id, so
equal texts lie side by side. Exact counts of bytes between candidate keys give
the borders between shards, and every document moves once, straight to its
place. A group of equal texts stays in one shard unless it is too large for the
shards to be even; only then does a border run through it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.ordering import START, borders, placed
from tickwise.llm.storage import free_names, held

#: How far a border may lie from its exact place, as a part of a shard.
TOLERANCE = 0.001
#: Bytes that one task sorts and writes, and the most such parts in all.
PART_BYTES = 256 << 20
MOST_PARTS = 1 << 14
#: A key has 31 bits from the text, then these many from the id.
ID_BITS = 32
#: Key bits below a candidate border, pass by pass; borders lie between texts until ID_BITS is reached.
_STEPS = (47, 39, ID_BITS, 24, 16, 8, 0)


def sort_key() -> Column:
    """Place of a document in the order: by its text, then by its id. Null counts as empty text."""
    text = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), ID_BITS + 1)
    return F.shiftleft(text, ID_BITS).bitwiseOR(F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - ID_BITS))


def text_size() -> Column:
    """UTF-8 bytes of a text and one for its end, so that empty texts count too."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def sharded(docs: DataFrame, shards: int, tolerance: float = TOLERANCE, part_bytes: int = PART_BYTES) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, the document's place in its shard, to every document.

    Shards have nearly equal bytes (``text_size``): their borders are off by at
    most ``tolerance`` of a shard or half a document, whichever is more. Slots
    have no gaps. Equal texts follow each other, and no more shards than needed
    hold them. Null counts as an empty text. Rows with the same text and id
    can't be told apart and stay together; an id can be null. All columns stay,
    but an input column named ``shard`` or ``slot`` is replaced. With no rows the
    result is empty; with fewer documents than shards some shards are.
    """
    docs = docs.drop("shard", "slot")
    with held(docs.select(sort_key().alias("key"), text_size().alias("size")), "shards") as sizes:
        total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
        each = max(1, min(MOST_PARTS // shards, -(-total // (shards * part_bytes))))
        edge = np.arange(1, shards * each)
        # Borders between two parts of one shard only spread the work, so they need not be exact.
        slack = np.where(edge % each == 0, tolerance * total / shards, 0.25 * total / (shards * each))
        at = borders(sizes, edge * (total / (shards * each)), slack, _STEPS) if total else []
    parts = [START, *sorted(at, key=lambda b: b.key)]
    key, part = free_names(docs, "key", "part")
    rows = placed(docs.withColumn(key, sort_key()), key, "doc_id", parts, "slot", part)
    first = F.array(*(F.lit(b.rows).cast("long") for b in parts[::each]))  # rows before each shard
    shard = F.floor(F.col(part) / each).cast("int")
    return rows.withColumn("shard", shard).withColumn("slot", F.col("slot") - first[F.col("shard")]).drop(key, part)


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write documents as Parquet under ``path``, one folder ``shard=N`` for each shard, in the order of their slots."""
    sharded(docs, shards).write.partitionBy("shard").parquet(path)
