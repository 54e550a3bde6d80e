"""The operators applied to whole tables: each function takes (spark, folder of Parquet tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import byte_bpe, jaccard_join, language_model, line_templates, mixing, near_duplicates, permutation_index, site_quality, syncmers, token_alignment, toxicity

RANKS = "byte_bpe_50k.tiktoken"
BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
TOXIC_FROM = 0.5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its probabilities of poor quality signs and toxicity, and the verdict."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    scores = toxicity.fit_chain(docs, labels, ["quality", "toxic"]).score(docs)
    return scores.withColumn("toxic", F.col("p_toxic") >= TOXIC_FROM)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth, by inner product."""
    return permutation_index.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under a model learned from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return language_model.score_documents(_table(spark, folder, "documents"), held_out)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document with digests of its ids and of the bytes decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    return byte_bpe.encode_texts(_table(spark, folder, "documents"), ranks, with_ids=False)


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint beside that of an edited version."""
    return syncmers.fingerprint_edits(_table(spark, folder, "documents"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near-duplicates that it belongs to."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that a mix with weighted sources takes from it."""
    mix = mixing.mix_sources(_table(spark, folder, "documents"))
    return mix.withColumn("taken", F.col("copies") * F.col("size"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality from its text and its site.

    The URL of a web page ends in the number of the document that it shows.
    """
    number = F.regexp_extract("url", r"/([0-9]{1,18})(?:\.[a-z]+)?/?(?:[?#].*)?$", 1)
    addresses = _table(spark, folder, "pages").select(F.nullif(number, F.lit("")).cast("long").alias("doc_id"), "url").filter("doc_id IS NOT NULL")
    return site_quality.site_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"), addresses)


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return line_templates.drop_recurring_lines(_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group that similarity of at least 0.9 in its three-word runs links it to."""
    return jaccard_join.similarity_groups(_table(spark, folder, "documents"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common their pairs are."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_LEVEL, PIECES))
    return token_alignment.align_tokenizers(_table(spark, folder, "documents"), *files)
