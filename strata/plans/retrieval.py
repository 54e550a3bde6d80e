"""Retrieval over the text mart: rank context paragraphs for a free-text question (BM25).

Scoring is relational. Each paragraph is tokenised once; its length comes from the token
array, and only tokens that occur in the question survive a broadcast semi-join (the
question's terms are a handful, bounded by the question, not by the data). Document
frequencies, the average length (a scalar subquery) and the final top-k are aggregates,
so nothing but the k answers reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import materialize

# Letters and digits form words; everything else separates them.
TOKEN_SPLIT = "[^\\p{L}\\p{N}]+"
K1, B = 1.2, 0.75


def tokens(text: Column) -> Column:
    """Lower-cased word tokens of a text column (empty pieces dropped)."""
    return F.filter(F.split(F.lower(text), TOKEN_SPLIT), lambda t: t != "")


def search(documents: DataFrame, question: str, k: int = 5, id_col: str = "movie_id",
           text_col: str = "llm_context_document") -> DataFrame:
    """The ``k`` paragraphs most relevant to ``question`` by BM25, best first.

    Every paragraph is ranked by itself, also those that share an id or have none. Ties are broken
    by the id (NULL last), then the text. Returns (rank, id, title when present, score, text).
    """
    spark = documents.sparkSession
    # The question's distinct terms, tokenised exactly like the paragraphs.
    query = spark.createDataFrame([(question,)], "q string").select(
        F.explode(tokens(F.col("q"))).alias("term")).distinct()
    # Stored once, so that the row numbers are the same wherever the paragraphs are read below.
    docs = materialize(documents.select(F.monotonically_increasing_id().alias("__doc"), F.col(id_col).alias("__id"),
                                        *[c for c in ("title",) if c in documents.columns], F.col(text_col).alias("__text")))
    docs = docs.withColumn("__tokens", tokens(F.col("__text"))).withColumn("__len", F.size("__tokens"))
    n_docs = docs.agg(F.count(F.lit(1))).scalar()
    avg_len = docs.agg(F.avg("__len")).scalar()
    hits = (docs.select("__doc", "__len", F.explode("__tokens").alias("term"))
            .join(F.broadcast(query), "term", "left_semi")
            .groupBy("__doc", "__len", "term").agg(F.count(F.lit(1)).alias("__tf")))
    df = hits.groupBy("term").agg(F.count(F.lit(1)).alias("__df"))
    idf = F.log(F.lit(1.0) + (n_docs - F.col("__df") + F.lit(0.5)) / (F.col("__df") + F.lit(0.5)))
    weight = idf * F.col("__tf") * F.lit(K1 + 1) / (
        F.col("__tf") + F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col("__len") / avg_len))
    scores = (hits.join(F.broadcast(df), "term").withColumn("__w", weight)
              .groupBy("__doc").agg(F.sum("__w").alias("score")))
    order = [F.col("score").desc(), F.col("__id").asc_nulls_last(), F.col("__text").asc(), F.col("__doc").asc()]
    ranked = scores.join(docs.drop("__tokens", "__len"), "__doc").orderBy(*order).limit(k)
    # Numbering the k answers: a single partition of k rows.
    ranked = ranked.withColumn("rank", F.row_number().over(
        Window.orderBy(*order)))
    cols = ["rank", F.col("__id").alias(id_col)] + (["title"] if "title" in documents.columns else []) \
        + ["score", F.col("__text").alias(text_col)]
    return ranked.select(*cols)
