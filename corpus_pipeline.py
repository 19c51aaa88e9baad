"""From raw documents to token ids: the stages of the training corpus, in order.

Each stage takes ``(spark, docs, folder)``, works on all documents that the one
before it kept, and returns the columns of ``documents``; the last one returns
token ids. ``folder`` holds the labels and the benchmark.

Rows are told apart by id and text: ids can repeat or be null, and rows equal in
both share every decision. Null and empty texts are documents like any other.
Further columns come back unchanged, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import decontaminate, encoding, jaccard, lines, quality
from tickwise.llm.jobs import held_out, tokenizer_path
from tickwise.llm.storage import free_names, saved, table


def _row_key() -> Column:
    """What tells a row apart from rows with another id or text."""
    return F.xxhash64("doc_id", "text")


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows the text, where both are there."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality ranking accepts."""
    labels = table(spark, folder, "labels").where(~held_out())
    aside = {c: name for c in docs.columns if c.lower() == "score" for name in free_names(docs, "score")}
    scored = quality.quality(docs.withColumnsRenamed(aside), labels).where(F.col("score") >= quality.KEEP)
    return scored.select(*(F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that stand earlier in the corpus."""
    return _with_length(lines.remove_repeated_lines(docs, changed=lines.CHANGED_WORDS).select(docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies.

    Near copies share four fifths of their runs of five words. A null id comes
    last. Of rows equal in id and text one stays.
    """
    key = _row_key()
    groups = jaccard.similar_documents(docs.select(key.alias("doc_id"), "text"), shingle=5, similarity=80)
    members = docs.groupBy(key.alias("key")).agg(F.first("doc_id").alias("doc_id"), F.count("*").alias("n"))
    members = saved(members.join(groups.select(F.col("doc_id").alias("key"), "component_id").distinct(), "key"),
                    "near_copies")
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key")).alias("first"))
    kept = members.join(first.select(F.col("first.key").alias("key"), F.lit(True).alias("kept")), "key", "left")
    # Only rows that go or repeat are looked up; they are few beside the texts.
    special = saved(kept.where("kept is null or n > 1").select("key", "kept"), "near_copies")
    name, = free_names(docs, "key")
    keyed, special = docs.withColumn(name, key), special.withColumnRenamed("key", name)
    once = keyed.join(special, name, "left_anti").drop(name)
    repeated = keyed.join(special.where("kept"), name, "left_semi").dropDuplicates([name]).drop(name)
    return once.unionByName(repeated)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    hits = decontaminate.benchmark_hits(docs.select(_row_key().alias("doc_id"), "text"), table(spark, folder, "benchmark"))
    name, = free_names(docs, "key")
    found = hits.where(F.size("hits") > 0).select(F.col("doc_id").alias(name)).distinct()
    return docs.withColumn(name, _row_key()).join(found, name, "left_anti").select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and their number."""
    return encoding.encoded(docs, tokenizer_path()).select("doc_id", "ids", "n_tokens")


STAGES = [
    ("quality", good_documents),
    ("lines", without_repeated_lines),
    ("near_copies", one_of_each_group),
    ("benchmark", without_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` of ``folder``; each result is written before the next stage reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), f"pipeline/{name}")
    return STAGES[-1][1](spark, docs, folder)
