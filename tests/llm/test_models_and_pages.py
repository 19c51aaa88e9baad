"""Classifiers, nearest vectors, page texts and the pipeline, on made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickwise.llm import components, html, neighbours, quality, toxicity

CLEAN = "river table window garden music paper winter summer bridge village kitchen letter morning".split()


def labelled(spark, n=400):
    """Made-up texts: every fourth has an insult of an invented language, every fifth is noise."""
    r = random.Random(5)
    rows = []
    for i in range(n):
        words = r.choices(CLEAN, k=r.randint(10, 120))
        if i % 4 == 0:
            for _ in range(1 + len(words) // 40):
                words.insert(r.randrange(len(words)), "grumblefax" + r.choice(["", "es", "ing", "ar"]))
        text = " ".join(words)
        rows.append((i, " ".join(w.upper() + "$$%!" for w in words) if i % 5 == 0 else text, int(i % 4 == 0), int(i % 5 != 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")


def test_toxicity_holds_for_unseen_texts_and_misspellings(spark):
    rows = labelled(spark)
    labels = rows.where("doc_id < 300").select("doc_id", "toxic")
    new = spark.createDataFrame([(1000, "river grumblefaxx table"), (1001, "river table"), (1002, None), (1003, "")],
                                "doc_id long, text string")
    got = {r.doc_id: r.score for r in toxicity.toxicity(rows.select("doc_id", "text").union(new), labels).collect()}
    held = [(got[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)]
    assert np.mean(held) > 0.95 and got[1000] > 0.5 > got[1001]
    assert got[1002] == got[1003] < 0.5


def test_quality_ranks_noise_below_prose(spark):
    rows = labelled(spark)
    labels = rows.where("doc_id < 300").select("doc_id", "quality")
    got = {r.doc_id: r.score for r in quality.quality(rows.select("doc_id", "text"), labels).collect()}
    assert all((got[i] >= quality.KEEP) == (i % 5 != 0) for i in range(300, 400))


@pytest.mark.parametrize("operator, label", [(toxicity.toxicity, "toxic"), (quality.quality, "quality")])
def test_without_labels_every_text_gets_a_score(spark, operator, label):
    rows = labelled(spark, 8)
    assert operator(rows.select("doc_id", "text"), rows.select("doc_id", label).limit(0)).where("score between 0 and 1").count() == 8
    assert operator(rows.select("doc_id", "text").limit(0), rows.select("doc_id", label)).count() == 0


def test_nearest_vectors(spark):
    random_ = np.random.default_rng(3)
    matrix = random_.normal(size=(3000, 16))
    matrix[100:140] = matrix[100]  # equal vectors tie
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [1.0, None] * 8), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10).toPandas()
    found = 0
    for query in range(0, 3000, 100):
        score = (matrix * matrix[query]).sum(1)
        score[query] = -np.inf
        best = np.lexsort((np.arange(3000), -score))[:10]
        own = got[got.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11))
        assert np.allclose(own.score, score[own.vec_id], rtol=1e-12)
        found += len(set(best) & set(own.vec_id))
    assert found >= 0.9 * 300
    assert got[got.query_id == 100].sort_values("rank").vec_id.tolist() == list(range(101, 111))
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


PAGE = ("<!DOCTYPE html><html><head><title>T</title><script>var a='<p>';</script></head><body><div class='site-header'>Top"
        "</div><nav><a href=/>Home</a></nav><div id=cookie-notice>We use</div>{main}<div class='comments'><p>Nice</div>"
        "<form>Mail <input></form><footer>&copy; x</footer>")


def test_pages_give_their_article(spark):
    article = "<article><h1>A &amp; B</h1><p>x<b>y</b>z&nbsp; q<br>r<aside>ad</aside><p>\n last</article>"
    plain = "<div class=content><h1>Title</h1><p>Words of the text.</div><div class=more><a href=1>one</a> <a href=2>two</a></div>"
    rows = [(i, f"https://a.example/{i}", PAGE.format(main=article)) for i in range(5)]
    rows += [(10 + i, f"https://b.example/{i}", PAGE.format(main=plain)) for i in range(5)]
    rows += [(20, None, None), (21, "not a url", ""), (22, "https://c.example", "only < text")]
    got = {r.page_id: r.text for r in html.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {got[i] for i in range(5)} == {"A & B xyz q r last"}
    assert {got[10 + i] for i in range(5)} == {"Title Words of the text."}
    assert (got[20], got[21], got[22]) == ("", "", "only < text")


def texts_of(spark, pages):
    rows = [(i, "https://a.example/", page) for i, page in enumerate(pages)]
    got = html.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(got, key=lambda r: r.page_id)]


def test_what_recurs_on_a_host_is_left_out_of_articles(spark):
    page = ("<body><article><h1>Title {0}</h1><p>Text {0}, <b>with</b> more.</p><div class=box>Read our <b>offers</b></div>"
            "<div class=comments>Nice {0}</div></article>")
    assert texts_of(spark, [page.format(i) for i in range(6)]) == [f"Title {i} Text {i}, with more." for i in range(6)]


def test_names_alone_do_not_rule_out_articles(spark):
    pages = ["<body class='single right-sidebar'><p>One text</p></body>",
             "<body><article class='post comments-open'>Two</article><p>Other</p>",
             "<body><main>Three<section class='related-work'>Earlier</section><table class='search-results'><td>9</table></main>",
             "<body><div class='with sidebar'>Four</div>"]
    assert texts_of(spark, pages) == ["One text", "Two", "Three Earlier 9", "Four"]


def test_headings_that_recur_stay_above_their_text(spark):
    page = ("<article><h1>Title {0}</h1><h2>Summary</h2><p>Short {0}.</p><section><h2>Conclusion</h2><p>End {0}.</p></section>"
            "<div class=promo>Subscribe now</div></article>")
    for n in (1, 2, 3, 8):
        got = texts_of(spark, [page.format(i) for i in range(n)])
        promo = "" if n >= html.RECURS else " Subscribe now"
        assert got == [f"Title {i} Summary Short {i}. Conclusion End {i}.{promo}" for i in range(n)]


def test_an_article_counts_in_a_wrapper_named_for_what_is_beside_it(spark):
    pages = ["<div class='layout has-sidebar'><article>The whole story, at length</article></div><p>Other</p>",
             "<div class=sidebar><article>Teaser</article></div><p>The whole story, at length</p>",
             "<div class=comments><article>A long reply by a reader of this page</article></div><p>The story</p>"]
    assert texts_of(spark, pages) == ["The whole story, at length"] * 2 + ["The story"]


def test_odd_page_tables(spark):
    schema = "page_id long, url string, html string, host string, text int"
    assert html.extracted(spark.createDataFrame([], schema)).count() == 0
    long = "<article>" + "<p>word &amp; word</p>" * 30_000
    rows = html.extracted(spark.createDataFrame([(1, "https://a.example", long, "h", 1)] * 2, schema)).collect()
    assert [r.text for r in rows] == [" ".join(["word & word"] * 30_000)] * 2


def test_deep_containers_and_late_names_count(spark):
    deep = "<div>" * 40
    pages = [f"<body>{deep}<article>Text</article><div>Other</div>",
             f"<body><p>Text</p>{deep}<div class=sidebar>Other</div>",
             "<body><p>Text</p><div class='a b c d e f g h i sidebar'>Other</div>"]
    assert texts_of(spark, pages) == ["Text"] * 3


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(99, 129), (7, 7)]
    got = {r.node: r.root for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 99 for i in range(99, 130)}


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    r = random.Random(9)
    rows = labelled(spark, 200)
    unique = [" ".join("".join(r.choices("abcdefg", k=6)) for _ in range(60)) for _ in range(20)]
    extra = [(1000 + i, t) for i, t in enumerate(unique)] + [(2000, "start " + unique[0] + " end of it"), (2001, None)]
    docs = rows.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    docs = docs.select("doc_id", "text", F.lit("en").alias("lang"), F.lit("s").alias("source"),
                       F.char_length("text").cast("long").alias("n_chars"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows.select("doc_id", "quality", "toxic").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, unique[3])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality", "lines", "near_copies", "benchmark", "tokens"]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    kept = {x.doc_id for x in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert kept >= {1000 + i for i in range(20) if i != 3} and not kept & {1003, 2000}
    assert not {i for i in kept if i < 200 and i % 5 == 0}


def test_copies_with_two_changed_words_leave_one(spark):
    words = [f"w{i}" for i in range(100)]
    changed = [w if i not in (30, 70) else "new" for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, "other")], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()} == {1, 3}


def test_rows_with_repeated_or_null_ids_leave_one(spark):
    text = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcd"]
    rows = [(1, text[0]), (1, text[0]), (None, text[0]), (None, text[1]), (None, text[1]), (2, text[2]),
            (2, text[2] + " end"), (2, text[3]), (4, None), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, (r.text or "-")[0]) for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(1, "a"), (None, "b"), (2, "c"), (2, "d"), (4, "-"), (5, "-")], key=str)
