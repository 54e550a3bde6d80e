"""Audits of the raw feeds and of the gold grain.

They answer "how dirty is the input and what does the pipeline drop", over whole tables,
with aggregates that combine map-side.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import lenient_int, sentinel_clean
from strata.plans.gold import movie_id_text
from strata.sources.quotes import quote_day

STAMP = "ingestion_datetime"


def repetition_profile(table_name: str, df: DataFrame, stamp: str = STAMP) -> DataFrame:
    """Rows, distinct records ignoring the stamp, loads, same-load repeats and the repeat ratio."""
    record = [c for c in df.columns if c != stamp]
    per_stamp = df.groupBy(*record, stamp).agg(F.count(F.lit(1)).alias("__n"))
    per_record = per_stamp.groupBy(*record).agg(F.sum("__n").alias("__rows"), F.count(F.lit(1)).alias("__stamped"))
    loads = df.agg(F.count_distinct(stamp)).scalar()
    summary = per_record.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("rows_total"),
        F.count(F.lit(1)).alias("records_distinct"),
        F.coalesce(F.sum("__stamped"), F.lit(0)).cast("bigint").alias("__distinct_with_stamp"))
    return summary.select(
        F.lit(table_name).alias("table_name"), "rows_total", "records_distinct",
        loads.cast("bigint").alias("loads"),
        (F.col("rows_total") - F.col("__distinct_with_stamp")).alias("rows_in_same_load_repeats"),
        (F.col("rows_total") / F.col("records_distinct")).cast("double").alias("repeat_ratio"))


def raw_duplicate_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        part = repetition_profile(name, df)
        out = part if out is None else out.unionByName(part)
    return out


def id_collisions(table_name: str, df: DataFrame, id_col: str = "id") -> DataFrame:
    """Integer ids reached from two or more distinct raw id texts by the lenient cast."""
    per_text = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("__rows")).withColumn("id_filme", lenient_int(id_col))
    grouped = per_text.filter(F.col("id_filme").isNotNull()).groupBy("id_filme").agg(
        F.count(F.lit(1)).alias("raw_variants"), F.sum("__rows").alias("rows"))
    return grouped.filter(F.col("raw_variants") >= 2).select(
        F.lit(table_name).alias("table_name"), "id_filme", "raw_variants", F.col("rows").cast("bigint"))


def id_collision_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        part = id_collisions(name, df)
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_work_report(info: DataFrame) -> DataFrame:
    """Valid universal ids carried by two or more distinct local id texts."""
    valid = info.withColumn("__t", sentinel_clean("tconst")).filter(F.col("__t").isNotNull())
    per_work = valid.groupBy(F.col("__t").alias("tconst")).agg(
        F.count_distinct("id").alias("local_ids"), F.count(F.lit(1)).alias("rows"))
    return per_work.filter(F.col("local_ids") >= 2).withColumn("redundant_ids", F.col("local_ids") - 1)


def orphan_review_audit(silver_reviews: DataFrame, dim_movies: DataFrame) -> DataFrame:
    """Review ids (NULL included) with no catalogue movie; their reviews drop out of the summary."""
    per_id = silver_reviews.groupBy("id_filme").agg(F.count(F.lit(1)).alias("reviews"))
    orphans = per_id.withColumn("__id", movie_id_text()).join(
        dim_movies.select(F.col("id_filme").alias("__id")), "__id", "left_anti")
    return orphans.select("id_filme", "reviews")


def fact_grain_audit(fact: DataFrame, dim_movies: DataFrame) -> DataFrame:
    repeated = fact.groupBy("sk_movie_id").agg(F.count(F.lit(1)).alias("fact_rows")).filter(F.col("fact_rows") > 1)
    return repeated.join(dim_movies.select("sk_movie_id", "id_filme"), "sk_movie_id").select(
        "sk_movie_id", "id_filme", "fact_rows")


def late_quote_report(quotes: DataFrame, max_lag_days: int = 3) -> DataFrame:
    """Quote days first landed more than ``max_lag_days`` after the day they quote.

    The landing day is the UTC calendar date of the first load stamp, computed from epoch
    seconds so it does not depend on the session time zone.
    """
    per_day = quotes.groupBy(quote_day("dataHoraCotacao").alias("data_cotacao")).agg(
        F.min(STAMP).alias("first_loaded"))
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("first_loaded") / F.lit(86400)).cast("int"))
    out = per_day.filter(F.col("data_cotacao").isNotNull()).withColumn(
        "lag_days", F.datediff(utc_day, F.col("data_cotacao")).cast("int"))
    return out.filter(F.col("lag_days") > max_lag_days)
