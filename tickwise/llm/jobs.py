"""Corpus jobs over a folder of tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (alignment, decontaminate, encoding, html, jaccard, lines, neighbours, passages, quality,
                          resampling, shards, token_counts, toxicity)
from tickwise.llm.storage import saved, table

TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024


def held_out() -> Column:
    """Whether a document is kept from training: every fifth, by a hash of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file, if not named the byte-level one, in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _judged(scored: DataFrame, least: float) -> DataFrame:
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, from a model trained on the labels that are not held out."""
    labels = table(spark, folder, "labels").where(~held_out())
    return _judged(toxicity.toxicity(table(spark, folder, "documents"), labels), 0.5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from a ranking trained on the labels that are not held out."""
    labels = table(spark, folder, "labels").where(~held_out())
    return _judged(quality.quality(table(spark, folder, "documents").select("doc_id", "text"), labels), quality.KEEP)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stand earlier in the corpus, up to an edit or a few changed words."""
    return lines.remove_repeated_lines(table(spark, folder, "documents"), changed=lines.CHANGED_WORDS).select(
        "doc_id", "text", "n_lines", "n_removed")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that start earlier in the corpus, as a digest."""
    return passages.remove_repeated_passages(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", _sha256(F.col("text")).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    return encoding.encoded(table(spark, folder, "documents"), tokenizer_path()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), _sha256(F.col("decoded")).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    return token_counts.token_counts(table(spark, folder, "documents"), tokenizer_path()).withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items they are from."""
    found = decontaminate.benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_words", F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), _sha256(F.array_join("items", ",")).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard.similar_documents(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html.extracted(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard, of 16 with nearly equal bytes, and place in it for every document."""
    docs = table(spark, folder, "documents").select(
        "doc_id", "text", shards.text_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return shards.sharded(docs, 16).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                           F.lit(None).cast("int").alias("grown_shard"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by the likeness of their words to the benchmark's."""
    return resampling.resampled(table(spark, folder, "documents"), table(spark, folder, "benchmark"), percent=10)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens line up in every document, and how regular the links are."""
    paths = tokenizer_path(), tokenizer_path(PIECE_MODEL)
    digest = F.when(F.col("groups") == "", "").otherwise(_sha256(F.col("groups")))
    rows = alignment.aligned(table(spark, folder, "documents"), *paths).withColumn("groups_sha256", digest).drop("groups")
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "alignment")
    return alignment.with_support(rows, *paths).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
