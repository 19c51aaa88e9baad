"""The stages of the training corpus on rows with odd ids, texts and column names.

All texts are made up for the tests.
"""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, n_chars long, key string, Score double, part int"
PASSAGE = "the quick brown fox jumps over the lazy dog while twelve green parrots watch"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, len(t or ""), f"k{n}", n / 2, n) for n, (i, t) in enumerate(rows)], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    r = random.Random(4)
    words = "winter market river stone garden letter morning window table paper".split()
    good = [". ".join(" ".join(r.choices(words, k=9)).capitalize() for _ in range(6)) + "." for _ in range(60)]
    bad = ["".join(r.choice("#$%^&*@!~ 0123") for _ in range(200)) for _ in range(60)]
    texts = [t for pair in zip(good, bad) for t in pair]
    documents(spark, list(enumerate(texts))).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(len(texts))], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_a_leaked_passage_takes_its_own_row_only(spark, folder):
    docs = documents(spark, [(None, f"so {PASSAGE} too"), (None, "clean"), (7, PASSAGE.upper()), (7, "clean as well"), (8, None), (9, "")])
    kept = corpus_pipeline.without_benchmarks(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(tuple(r)[3:] for r in kept.collect()) == [("k1", 0.5, 1), ("k3", 1.5, 3), ("k4", 2.0, 4), ("k5", 2.5, 5)]


def test_quality_keeps_columns_of_any_name(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.good_documents(spark, docs, folder)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert {r.doc_id for r in rows} == set(range(0, 120, 2)) and all(r.Score == r.part / 2 for r in rows)


def test_one_row_of_each_group_stays_as_it_was(spark, folder):
    text = " ".join(f"w{i}" for i in range(60))
    docs = documents(spark, [(5, text), (3, text + " end"), (3, text + " end"), (None, text), (9, "alone"), (10, None), (11, "")])
    kept = corpus_pipeline.one_of_each_group(spark, docs, folder)
    assert kept.columns == docs.columns
    rows = {(r.doc_id, r.text, r.key[0]) for r in kept.collect()}
    assert rows == {(3, text + " end", "k"), (9, "alone", "k"), (10, None, "k"), (11, "", "k")}


def test_all_stages_run_and_end_in_token_ids(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "ids", "n_tokens"]
    rows = out.collect()
    assert rows and all(r.doc_id % 2 == 0 and len(r.ids) == 4 * r.n_tokens for r in rows)


def test_no_documents(spark, folder):
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
