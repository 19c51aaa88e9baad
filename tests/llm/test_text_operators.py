"""Operators on documents against plain versions of what they promise.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tickwise.llm import decontaminate, encoding, jaccard, lines, passages, sketch, token_counts
from tickwise.llm.words import NOT_ALPHANUMERIC, words_of, words_of_texts
from tickwise.llm.jobs import tokenizer_path

SCHEMA = "doc_id long, text string, score double, n_words string, starts int"  # with names that the operators use


def documents(seed=1, n=60):
    """Texts that share passages, lines and near copies, with odd ones among them."""
    r = random.Random(seed)
    vocabulary = ["".join(r.choice("abcdé") for _ in range(r.randint(1, 6))) for _ in range(300)]
    passage = [" ".join(r.choices(vocabulary, k=30)) for _ in range(5)]
    texts = []
    for _ in range(n):
        own = [" ".join(r.choices(vocabulary, k=r.randint(1, 40))) for _ in range(r.randint(1, 4))]
        texts.append("\n".join(own + r.choices(passage, k=r.randint(0, 2))))
    for i in range(0, n, 4):  # near copies
        words = texts[i].split(" ")
        words[r.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [texts[0], texts[1], None, "", "  \n\t ", "one", "One", "a b c", "x" * 50_000, "a " * 3000,
              "same " * 45, "tail\x0bof\x1cwords", "<|endoftext|> b  c  d"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 0.5, "x", 1) for i, t in documents()], SCHEMA)


def test_later_windows_are_cut(docs):
    seen, want = set(), {}
    for i, text in documents():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone[at:at + 20] = [True] * 20
            seen.add(window)
        want[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    got = passages.remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == want
    assert sum(g for _, g, _ in want.values()) > 100


def test_similar_documents_share_a_component(docs):
    sets = {}
    for i, text in documents():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[at:at + 4]) for at in range(max(1, len(words) - 3))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}


def test_benchmark_passages_are_found(spark, docs):
    texts = [t for _, t in documents()]
    items = [(1, texts[3]), (2, texts[3].upper()), (3, "one"), (4, None), (5, "..."), (6, "a b c"), (None, texts[5])]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        for at in range(max(1, len(words) - 9)) if words and item else ():
            windows[tuple(words[at:at + 10])].add(str(item))
    want = {}
    for i, text in documents():
        words, hits, found = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if items_of := windows.get(tuple(words[at:at + size])):
                    hits |= set(range(at, at + size))
                    found |= items_of
        want[i] = (len(words), sorted(hits), sorted(found))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.benchmark_hits(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.hits, r["items"]) for r in got} == want


def test_a_large_benchmark_is_searched_in_passes(spark, docs, monkeypatch):
    benchmark = spark.createDataFrame([(i, t) for i, t in documents()[:6]], "item_id long, text string")
    rows = lambda: {tuple(map(str, r)) for r in decontaminate.benchmark_hits(docs, benchmark).collect()}
    once = rows()
    monkeypatch.setattr(decontaminate, "INDEX_BYTES", 400)
    assert rows() == once


def test_token_ids_equal_the_tokenizer_librarys(docs):
    library = Tokenizer.from_file(tokenizer_path())
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in documents()}
    for every in (2, 64):
        got = encoding.encoded(docs, tokenizer_path(), every).collect()
        assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in got} == want
        assert {r.doc_id: r.decoded for r in got} == {i: t or "" for i, t in documents()}
    counts = token_counts.token_counts(docs, tokenizer_path()).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in counts} == {
        i: (len((t or "").encode()), len(want[i])) for i, t in documents()}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_lines_within_the_edits_go(spark, edits):
    r = random.Random(edits)
    base = ["".join(r.choice("abcdé ") for _ in range(r.randint(2, 30))) + "end" for _ in range(25)]

    def changed(line, n):
        for _ in range(n):
            at = r.randrange(len(line))
            line = line[:at] + r.choice(["", "a", "é" + line[at]]) + line[at + 1:]
        return line

    rows = [(i, "\n".join(changed(r.choice(base), r.choice([0, 0, 1, 2, 3])) if r.random() < 0.9 else r.choice(["", " "])
                          for _ in range(r.randint(1, 5)))) for i in range(50)] + [(50, None), (51, "")]
    first = {}
    for i, text in rows:
        for no, line in enumerate((text or "").split("\n")):
            first.setdefault(line, (i, no))
    near = lambda a, b: min(len(a), len(b)) >= 12 and abs(len(a) - len(b)) <= edits and distance(a, b) <= edits
    stays = lambda line, place: not line.strip(" ") or (
        first[line] == place and not any(p < place and near(line, other) for other, p in first.items()))
    want = {i: t and "\n".join(x for no, x in enumerate(t.split("\n")) if stays(x, (i, no))) for i, t in rows}
    got = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), edits, 12).collect()
    assert {x.doc_id: x.text for x in got} == want


def test_lines_with_changed_words_go(spark):
    r = random.Random(4)
    word = lambda: "".join(r.choices("abcdefgh", k=r.randint(2, 9)))
    base = [[word() for _ in range(n)] for n in (5, 7, 8, 9, 23, 24, 25, 47, 48, 50, 90)]

    def changed(words, n):
        words = list(words)
        for _ in range(n):
            at = r.randrange(len(words))
            words[at:at + 1] = r.choice([[word()], [word()], [], [words[at], word()]])
        return words

    rows = [(i, " ".join(changed(r.choice(base), r.randint(0, 4)))) for i in range(150)]
    allowed = lambda n: max([k for least, k in lines.CHANGED_WORDS if n >= least], default=0)

    def near(a, b):
        x, y = a.split(" "), b.split(" ")
        most = allowed(min(len(x), len(y)))
        return a == b or abs(len(a) - len(b)) <= 1 and distance(a, b) <= 1 and min(len(a), len(b)) >= 24 or (
            abs(len(x) - len(y)) <= most and distance(x, y) <= most)

    want = {i for i, text in rows if any(near(text, other) for _, other in rows[:i])}
    got = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"),
                                      changed=lines.CHANGED_WORDS).where("n_removed > 0").collect()
    assert {x.doc_id for x in got} == want and 20 < len(want) < 130


def test_many_variants_of_a_line_are_seldom_compared_in_full(spark, monkeypatch):
    r, compared = random.Random(6), []
    word = lambda: "".join(r.choices("abcdefgh", k=9))
    base, rows = [word() for _ in range(80)], []
    for i in range(200):  # any two differ in about five words, where three may change
        words = list(base)
        for at in r.sample(range(80), 3 if i else 0):
            words[at] = word()
        rows.append((i, words))
    rows[0] = (0, [word() if at % 20 == 0 else w for at, w in enumerate(base)])
    want = {i for i, x in rows if any(sum(a != b for a, b in zip(x, y)) <= 3 for _, y in rows[:i])}
    saved = lines.saved
    monkeypatch.setattr(lines, "saved", lambda df, job: compared.append(saved(df, job)) or compared[-1])
    got = lines.remove_repeated_lines(spark.createDataFrame([(i, " ".join(x)) for i, x in rows], "doc_id long, text string"),
                                      changed=lines.CHANGED_WORDS).where("n_removed > 0").collect()
    assert {x.doc_id for x in got} == want
    assert sum(df.count() for df in compared if df.columns == ["a", "b", "gap"]) < 100


def test_only_wanted_lines_are_fetched(spark):
    docs = spark.createDataFrame([(i, f"{i} first\n{i} second", i) for i in range(3000)], "doc_id long, text string, text_key long")
    places = lines._lines(docs).where("doc_id % 300 = 0 and no = 1").select("place")
    got = {(x.place.doc_id, x.place.no): x.line for x in lines._texts(docs, places).collect()}
    assert len(got) < 100 and all(got[i, 1] == f"{i} second" for i in range(0, 3000, 300))


def test_null_and_repeated_ids_and_empty_tables(spark, docs):
    text = documents()[2][1] + " " + " ".join(map(str, range(40)))
    odd = spark.createDataFrame([(None, text), (None, text), (1, text), (1, "other"), (2, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, text)], "item_id long, text string")
    operators = [passages.remove_repeated_passages, jaccard.similar_documents, lines.remove_repeated_lines,
                 lambda d: decontaminate.benchmark_hits(d, benchmark), lambda d: encoding.encoded(d, tokenizer_path()),
                 lambda d: token_counts.token_counts(d, tokenizer_path())]
    for operator in operators:
        assert operator(odd).count() == 5
        assert operator(odd.limit(0)).count() == 0
    cut = {(r.doc_id, r.n_words): r.n_removed for r in passages.remove_repeated_passages(odd).collect()}
    n = len(text.split())
    assert cut == {(None, n): 0, (1, n): n, (1, 1): 0, (2, 0): 0}


def test_texts_read_in_parts_give_the_same_words():
    texts = ["", "One two", None, "x" * 300_000 + " end", "été 2 one", ""] * 3
    whole = words_of(pa.array(texts, pa.string()), NOT_ALPHANUMERIC, lower=True)
    parts = words_of_texts(texts, NOT_ALPHANUMERIC, lower=True)
    for name in ("data", "start", "end", "first", "hash"):
        assert (getattr(whole, name) == getattr(parts, name)).all(), name


def test_repeated_hashes_are_found_in_one_table_and_by_any_merge(spark, monkeypatch):
    once, twice = np.split(np.random.default_rng(1).integers(0, 1 << 63, 4000).astype(np.uint64), [3000])
    df = spark.createDataFrame([(int(h),) for h in [*twice, *once, *twice]], "h long").repartition(7)
    found = []
    for merged in (256, 2):
        monkeypatch.setattr(sketch, "MERGED", merged)
        repeats = sketch.repeated_hashes(df, lambda batch: batch["h"].to_numpy().view(np.uint64), 5000, rows=1)
        assert len(repeats.rows) == 1 and repeats(twice).all() and repeats(once).mean() < 0.05
        found.append(repeats.rows[0])
    assert (found[0] == found[1]).all()
