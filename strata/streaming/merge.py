"""Per-load merges into keyed tables, instead of rebuilding them from the whole history.

The target is partitioned by a hash bucket of its key. Merging a load rewrites only the
buckets the load touches (dynamic partition overwrite): the stored rows of those buckets
and the load's rows compete under the table's survivorship order, and the merged buckets
are checkpointed first so the write never reads the files it replaces.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.contracts import enforce_schema
from strata.operators.dedup import keep_best
from strata.plans import silver
from strata.plans.schemas import SILVER
from strata.session import materialize, path_exists

BUCKET = "__bucket"
STAMP = "ingestion_datetime"


def merge_load(spark: SparkSession, target: str, load: DataFrame, keys: Sequence[str],
               order: Sequence[Column], buckets: int = 64) -> None:
    """Merge one load into the bucketed Parquet table at ``target`` (created if absent)."""
    incoming = load.withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    # Only a missing table starts empty; a failed read must stop the merge, or it would replace stored rows.
    if path_exists(spark, target):
        stored = spark.read.parquet(target)
        touched = incoming.select(BUCKET).distinct()
        # ``touched`` holds at most ``buckets`` values, so broadcasting it is bounded.
        candidates = stored.join(F.broadcast(touched), BUCKET, "left_semi").unionByName(incoming)
    else:
        candidates = incoming
    merged = materialize(keep_best(candidates, [*keys], order))
    # One writer per touched bucket, so a merge adds one file per rewritten bucket.
    (merged.repartition(BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(target))


def merge_by_load(spark: SparkSession, feed: DataFrame, target: str, prepare: Callable[[DataFrame], DataFrame],
                  keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Merge ``feed`` one load at a time in ascending stamp order; return the target."""
    stamps = [r[0] for r in feed.select(STAMP).distinct().orderBy(STAMP).collect()]
    for stamp in stamps:
        merge_load(spark, target, prepare(feed.filter(F.col(STAMP) == F.lit(stamp))), keys, order)
    return spark.read.parquet(target).drop(BUCKET)


def financial_order() -> list[Column]:
    """Best value first: revenue, then budget (NULLs last), then newest load, then raw texts."""
    return [F.col("receita_usd").desc_nulls_last(), F.col("orcamento_usd").desc_nulls_last(),
            F.col(STAMP).desc_nulls_last(), F.col("revenue").asc_nulls_first(), F.col("budget").asc_nulls_first()]


def financials_merge(spark: SparkSession, feed: DataFrame, target: str) -> DataFrame:
    """Per raw id, the best-value money row, maintained load by load."""
    merged = merge_by_load(spark, feed, target, silver.parse_financials, ["id"], financial_order())
    return merged.select("id", "orcamento_usd", "receita_usd", STAMP)


def movies_merge(spark: SparkSession, feed: DataFrame, target: str) -> DataFrame:
    """Per canonical work key, the cleansed movie row of the newest load, maintained load by load."""
    order = ([F.col(STAMP).desc_nulls_last(), F.col("id").asc_nulls_last()]
             + [F.col(c).asc_nulls_first() for c in silver.INFO_COLUMNS if c != "id"])

    def prepare(load: DataFrame) -> DataFrame:
        return silver.keep_canonical_rows(load)

    merged = merge_by_load(spark, feed, target, prepare, ["chave"], order)
    return enforce_schema(silver.cleanse_movies(merged), SILVER["silver_movies"], strict=False)
