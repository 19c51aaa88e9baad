"""Shards, draws by likeness and token alignment against plain versions of what they promise.

All texts are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickwise.llm import alignment, grams, resampling, shards
from tickwise.llm.jobs import PIECE_MODEL, tokenizer_path
from tickwise.llm.storage import saved

SCHEMA = "doc_id long, text string, part string, key int, shard string, score double, rank int"
ODD = [None, "", " ", "  ", "a", " a ", "a  b ", "\n", "a\n b\t c", "x▁y", "🧿😀é 中文字 🧿x", "-" * 3000, "a " + "=" * 3000,
       "<|endoftext|> <s> </s>", "ﬁ Å b", "\x00 \x01a", "é " * 500, "same line", "same line"]


def texts(n=300, seed=5):
    """Texts of which a third are one text, with odd ones among them."""
    r = random.Random(seed)
    words = ["".join(r.choice("abcdéß") for _ in range(r.randint(1, 7))) for _ in range(200)]
    own = [" ".join(r.choices(words, k=r.randint(1, 90))) for _ in range(n)]
    return ODD + [own[0] if i % 3 == 0 else text for i, text in enumerate(own)]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, "y", 0.5, 2) for i, t in rows], SCHEMA)


@pytest.mark.parametrize("part_bytes", [1 << 20, 300])
def test_shards_are_even_and_gapless(spark, part_bytes):
    rows = list(enumerate(texts()))
    got = shards.sharded(table(spark, rows), 4, part_bytes=part_bytes).collect()
    assert {(r.doc_id, r.text, r.part, r.key) for r in got} == {(i, t, "x", 1) for i, t in rows} and len(got) == len(rows)
    size, slots, of_text = Counter(), defaultdict(list), defaultdict(dict)
    for r in got:
        size[r.shard] += len((r.text or "").encode()) + 1
        slots[r.shard].append(r.slot)
        of_text[r.text or ""].setdefault(r.shard, []).append(r.slot)
    largest = max(len((t or "").encode()) + 1 for _, t in rows)
    assert max(size.values()) - min(size.values()) <= 2 * largest
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    for places in of_text.values():  # equal texts lie side by side, also from one shard to the next
        assert all(max(found) - min(found) == len(found) - 1 for found in places.values())
        assert max(places) - min(places) == len(places) - 1
    assert sum(len(places) > 1 for places in of_text.values()) <= 3


def test_shards_of_odd_tables(spark, tmp_path):
    empty = shards.sharded(table(spark, []), 4)
    assert empty.count() == 0 and {"shard", "slot"} < set(empty.columns)
    again = shards.sharded(table(spark, [(None, "a"), (None, "a"), (1, None), (1, None)]), 8).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in again) == [(0, "a"), (0, "a"), (1, ""), (1, "")]
    path = str(tmp_path / "out")
    shards.write_shards(table(spark, list(enumerate(texts(40)))), 3, path)
    back = spark.read.parquet(path)
    assert back.count() == 40 + len(ODD) and back.select("shard").distinct().count() == 3


def test_hashes_equal_the_xxhash_librarys():
    r = np.random.default_rng(1)
    raw = r.integers(0, 256, 3000).astype(np.uint8)
    start, length = r.integers(0, 2500, 800), r.integers(0, 200, 800)
    got = grams.xxh64(grams.Bytes(raw), start, length).tolist()
    assert got == [xxhash.xxh64_intdigest(raw.tobytes()[a:a + n]) for a, n in zip(start, length)]


def test_equal_bytes_share_a_slot_even_if_hashes_clash(monkeypatch):
    raw = np.frombuffer(b"one two one three two one", np.uint8)
    start, length = np.array([0, 4, 8, 12, 18, 22]), np.array([3, 3, 3, 5, 3, 3])
    monkeypatch.setattr(grams, "xxh64", lambda data, start, length: np.zeros(len(start), np.uint64))
    slot, owner = grams.interned(grams.Bytes(raw), start, length)
    assert slot[0] == slot[2] == slot[5] and slot[1] == slot[4] and len(set(slot.tolist())) == len(owner) == 3


def plain_draw(rows, target, percent, most, buckets=500):
    def features(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        runs = [" ".join(words[i:i + k]) for k in range(1, most + 1) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    found = {i: features(t) for i, t in rows}
    s, t = Counter(), Counter()
    for _, own in found.values():
        s.update(own)
    for text in target:
        t.update(features(text)[1])
    n, m = s.total() + buckets, t.total() + buckets
    gain = [math.floor(1000 * math.log((t[b] + 1) * n / ((s[b] + 1) * m))) for b in range(buckets)]
    out, able = {}, []
    for i, (words, own) in found.items():
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own)
        out[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
        able += [i] * (words >= 20)
    for rank, i in enumerate(sorted(able, key=lambda i: (-out[i][2], i))[:len(able) * percent // 100]):
        out[i][3] = rank + 1
    return {i: tuple(v) for i, v in out.items()}


@pytest.mark.parametrize(("most", "percent"), [(1, 10), (3, 50), (1, 100), (2, 0)])
def test_draws_follow_the_target(spark, monkeypatch, most, percent):
    monkeypatch.setattr(resampling, "PART_ROWS", 20)
    rows, target = list(enumerate(texts())), [texts()[-1], texts()[-2], None, ""]
    bench = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resampled(table(spark, rows), bench, percent, words=most, buckets=500, seed=7)
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == plain_draw(rows, target, percent, most)


def test_draws_from_odd_tables(spark):
    none = spark.createDataFrame([], "text string")
    assert resampling.resampled(table(spark, []), none, 10).count() == 0
    got = resampling.resampled(table(spark, [(None, "a b " * 20), (3, None), (3, None)]), none, 100).collect()
    assert sorted((r.doc_id or 0, r.n_features, r.rank) for r in got)[0] == (0, 40, 1)
    assert [(r.n_features, r.weight, r["rank"]) for r in got if r.doc_id] == [(0, 0, None)] * 2


def plain_alignment(text, a, b, a_bytes, b_bytes):
    """Numbers, groups and linked pairs from the bytes of all tokens of the whole text."""
    ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ((), ())
    spelt = [[side[i] for i in own] for side, own in zip((a_bytes, b_bytes), ids)]
    if not text or any(b"".join(s) != (" " + text).encode() for s in spelt):
        return (0, 0, 0, 0, ""), Counter()
    ends = [np.cumsum([len(x) for x in s]).tolist() for s in spelt]
    at, groups, pairs = [0, 0], [], Counter()
    for cut in sorted(set(ends[0]) & set(ends[1])):
        to = [ends[k].index(cut) + 1 for k in (0, 1)]
        own = [ids[k][at[k]:to[k]] for k in (0, 1)]
        groups.append("|".join(",".join(map(str, x)) for x in own))
        for x, n in Counter(own[0]).items():
            for y, m in Counter(own[1]).items():
                pairs[x, y] += n * m
        at = to
    return (len(ids[0]), len(ids[1]), len(groups), pairs.total(), ";".join(groups)), pairs


@pytest.mark.parametrize("frequent", [1 << 20, 30])
def test_tokens_line_up(spark, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    paths = tokenizer_path(), tokenizer_path(PIECE_MODEL)
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    sides = alignment.ByteLevel(paths[0]).bytes, alignment.Pieces(paths[1]).bytes
    rows = list(enumerate(texts(60)))
    want = {i: plain_alignment(t, a, b, *sides) for i, t in rows}
    docs = Counter(pair for _, pairs in want.values() for pair in pairs)
    best = Counter()
    for (x, _), n in docs.items():
        best[x] = max(best[x], n)
    found = alignment.aligned(table(spark, rows), *paths).selectExpr("*", "doc_id as row")
    got = alignment.with_support(saved(found, "alignment"), *paths).collect()
    assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in got} == {
        i: (*numbers, sum(n for p, n in pairs.items() if docs[p] == best[p[0]]), sum(n * docs[p] for p, n in pairs.items()))
        for i, (numbers, pairs) in want.items()}


def test_no_texts_line_up(spark):
    paths = tokenizer_path(), tokenizer_path(PIECE_MODEL)
    empty = saved(alignment.aligned(table(spark, []), *paths).selectExpr("*", "doc_id as row"), "alignment")
    assert alignment.with_support(empty, *paths).count() == 0
