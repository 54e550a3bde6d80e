"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1_000_000


def labelled_sample(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, categories: list[str], max_rows: int) -> DataFrame:
    """About ``max_rows`` documents that have all ``categories`` labelled, or all if there are fewer.

    Rows are chosen by a hash of the id, so reruns agree. Only ids and labels of the chosen rows
    are broadcast; texts stay where they are read. Returns ``doc_id``, ``text`` (NULL as empty)
    and the categories as doubles.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), *[F.col(c).cast("double").alias(c) for c in categories]).dropna()
    share = min(1.0, max_rows / max(known.count(), 1))
    known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(_STEPS)) < round(share * _STEPS)).dropDuplicates(["doc_id"])
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return texts.join(F.broadcast(known), "doc_id")
