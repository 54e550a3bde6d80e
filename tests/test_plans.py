"""Physical-plan properties the pipeline relies on at scale."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.functions import lenient_int, parse_money, repair_text
from strata.plans import jobs, questions, silver
from strata.plans.pipeline import MoviePipeline
from strata.plans.vocabulary import RAW_TABLES
from strata.sources.feeds import RawFeeds
from strata.sources.lakehouse import Lakehouse


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_survivorship_is_reduced_before_the_shuffle(spark, small):
    metrics = spark.read.parquet(f"{small}/movies_metrics.parquet")
    text = plan(silver.build_engagement(metrics))
    before_exchange = text.split("Exchange hashpartitioning")[1]
    assert "WindowGroupLimit" in before_exchange and "Partial" in before_exchange


def test_ranking_takes_the_top_k_before_the_single_partition(spark, small):
    p = MoviePipeline.from_folder(spark, small, dt.date(2026, 12, 31))
    lines = plan(questions.revenue_ranking(p.fact_performance, p.dim_movies)).splitlines()
    window = [i for i, line in enumerate(lines) if "Window [rank(" in line][0]
    below = [line for line in lines[window + 1:] if "Join" in line or "TakeOrderedAndProject(limit=10" in line]
    assert "TakeOrderedAndProject" in below[0]


def test_ranking_with_thousands_of_equal_revenues(spark):
    fact = spark.range(5000).select(F.col("id").alias("sk_movie_id"), F.when(F.col("id") == 4999, 9).otherwise(7).alias("receita_usd"),
                                    F.lit(1).alias("receita_brl"))
    movies = spark.range(5000).select(F.col("id").alias("sk_movie_id"), F.format_string("%05d", 5000 - F.col("id")).alias("titulo"))
    got = [(r.posicao_ranking, r.titulo) for r in questions.revenue_ranking(fact, movies).collect()]
    assert got == [(1, "00001")] + [(2, f"{i:05d}") for i in range(2, 11)]


def test_scans_read_only_needed_columns(spark, small):
    credits = spark.read.parquet(f"{small}/credits_tags.parquet")
    text = plan(silver.build_genres(credits))
    schema = [line for line in text.splitlines() if "FileScan" in line][0]
    assert "genres" in schema and "cast" not in schema and "production_companies" not in schema


def test_bucketed_gold_tables_join_without_shuffle(spark, small):
    lake = Lakehouse.scratch(spark, "plan-test")
    raw = RawFeeds(spark, small)
    jobs.bronze_to_silver(lake, {t: raw.table(t) for t in RAW_TABLES}).collect()
    jobs.silver_to_gold(lake, dt.date(2026, 12, 31)).collect()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = lake.read("gold", "fact_movies_performance")
        bridge = lake.read("gold", "bridge_movie_company")
        joined = fact.join(bridge, "sk_movie_id").select("sk_movie_id", "sk_company_id", F.col("lucro_usd"))
        text = plan(joined)
        assert "SortMergeJoin" in text and "Exchange" not in text
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_text_rules_compute_their_steps_once(spark):
    texts = spark.createDataFrame([("a", "b", "c", "d", "e", dt.datetime(2026, 1, 1))],
                                  "id string, cast string, directors string, writers string, production_companies string, ingestion_datetime timestamp")

    def count(df, function: str) -> int:
        return df._jdf.queryExecution().optimizedPlan().toString().count(f"{function}(")

    assert count(texts.select(repair_text("cast").alias("x")), "regexp_replace") == 4
    assert count(texts.select(parse_money("cast").alias("x")), "regexp_replace") == 1
    assert count(texts.select(lenient_int("id").alias("x")), "regexp_replace") == 1
    assert count(silver.build_entities(texts), "initcap") == 1
