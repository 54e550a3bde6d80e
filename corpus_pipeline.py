"""Prepares the documents of a corpus for training: five filters and transformations in a row.

Each stage takes (spark, docs, folder of tables) and returns what it keeps; ``run`` writes every
stage's result to the shared checkpoint folder and reads it back as the next stage's input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import byte_bpe, line_templates, mixing, near_duplicates, toxicity
from strata.llm.queries import RANKS, TOXIC_FROM
from strata.llm.storage import stored


def _numbered(docs: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """``docs`` stored with a number per row, and that column's name, which no other column has.

    Ids may be missing or repeat, so rows are joined by this number.
    """
    row = "_" * max(map(len, docs.columns)) + "row"
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), purpose), row


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity chain does not reject."""
    chain = toxicity.fit_chain(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), ["quality", "toxic"])
    return toxicity.without_toxic(docs, chain, "toxic", TOXIC_FROM)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without recurring lines; one that consists of nothing else goes."""
    cleaned = line_templates.drop_recurring_lines(docs).filter("dropped_lines = 0 OR kept_lines > 0")
    return cleaned.withColumn("n_chars", F.when(F.col("dropped_lines") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    rows, row = _numbered(docs, "numbered-documents")
    groups = near_duplicates.near_duplicates(rows, row).select(F.col("doc_id").alias("row"), "component_id")
    placed = groups.join(rows.select(F.col(row).alias("row"), "doc_id"), "row")
    first = placed.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    return rows.join(first.select(F.col("first.row").alias(row)), row, "left_semi").drop(row)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    rows, row = _numbered(docs, "numbered-documents")
    taken = mixing.mix_sources(rows, row_key=row).filter("copies > 0").select(F.col("row_key").alias(row), F.explode(F.array_repeat(F.lit(True), F.col("copies"))).alias(f"{row}_taken"))
    return rows.join(taken, row).drop(row, f"{row}_taken")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return byte_bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_by_source),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
