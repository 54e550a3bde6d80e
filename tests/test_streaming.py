"""Streaming and per-load merges agree with the batch pipeline over the same table."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans import rules, silver
from strata.streaming.merge import financials_merge, movies_merge
from strata.streaming.quotes import daily_rate_stream
from strata.streaming.reviews import ingest_stream, new_reviews_per_load, review_totals
from tests.compare import normalize, spark_rows

STAMP = "ingestion_datetime"


def land_by_load(df, folder, key=None):
    """Write one Parquet folder per load, oldest first, with increasing file times."""
    key = key if key is not None else F.col(STAMP)
    values = [r[0] for r in df.select(key.alias("k")).distinct().orderBy("k").collect()]
    for i, v in enumerate(values):
        path = f"{folder}/load-{i:04d}"
        df.filter(key == F.lit(v)).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_700_000_000 + i, 1_700_000_000 + i))
    return values


@pytest.fixture(scope="module")
def reviews(spark, small):
    return spark.read.parquet(f"{small}/movie_reviews.parquet")


def test_ingest_survives_restart_exactly_once(spark, reviews):
    root = tempfile.mkdtemp(prefix="strata-stream-")
    cut = F.col(STAMP) < F.lit("2026-12-27 00:00:00").cast("timestamp")
    land_by_load(reviews.filter(cut), f"{root}/landing/a")
    ingest_stream(spark, f"{root}/landing/*/*", f"{root}/sink", f"{root}/ck")
    land_by_load(reviews.filter(~cut), f"{root}/landing/b")
    ingest_stream(spark, f"{root}/landing/*/*", f"{root}/sink", f"{root}/ck")
    assert normalize(spark_rows(spark.read.parquet(f"{root}/sink"))) == normalize(spark_rows(reviews))


def test_new_reviews_per_load(spark, reviews):
    root = tempfile.mkdtemp(prefix="strata-new-")
    land_by_load(reviews, f"{root}/landing")
    got = {r[STAMP]: (r.rows, r.new_reviews)
           for r in new_reviews_per_load(spark, f"{root}/landing/*", f"{root}/out", f"{root}/ck").collect()}
    first = rules.distinct_reviews(reviews).groupBy("first_seen").count()
    expected_new = {r.first_seen: r["count"] for r in first.collect()}
    expected_rows = {r[STAMP]: r["count"] for r in reviews.groupBy(STAMP).count().collect()}
    assert got == {k: (expected_rows[k], expected_new.get(k, 0)) for k in expected_rows}


def test_review_totals_match_batch(spark, reviews):
    root = tempfile.mkdtemp(prefix="strata-totals-")
    land_by_load(reviews, f"{root}/landing")
    got = review_totals(spark, f"{root}/landing/*", f"{root}/out", f"{root}/ck")
    batch = silver.build_reviews(reviews).groupBy("id_filme").agg(
        F.count(F.lit(1)).alias("reviews"), F.round(F.avg("nota_usuario"), 2).alias("avg_rating"))
    assert normalize(spark_rows(got)) == normalize(spark_rows(batch))


def test_many_small_files_are_few_batches(spark, reviews):
    root = tempfile.mkdtemp(prefix="strata-files-")
    reviews.repartition(12).write.parquet(f"{root}/landing/load")
    review_totals(spark, f"{root}/landing/*", f"{root}/out", f"{root}/ck")
    assert [name for name in os.listdir(f"{root}/ck/commits") if name.isdigit()] == ["0"]


def test_reviews_seen_before_a_restart_are_not_new(spark):
    root = tempfile.mkdtemp(prefix="strata-seen-")
    # Made-up reviews; a missing name differs from an empty one.
    days = [[("1", "Ana", "7", "ok"), ("1", None, "7", "ok")], [("1", "Ana", "7", "ok"), ("1", "", "7", "ok")],
            [("1", "", "7", "ok"), ("1", None, "7", "ok"), ("2", "Ana", "7", "ok"), ("2", "Ana", "7", "ok")]]
    for day, rows in enumerate(days, 1):
        load = spark.createDataFrame(rows, "id string, nome string, nota string, comentario string")
        load.withColumn(STAMP, F.lit(f"2026-12-0{day}").cast("timestamp")).write.parquet(f"{root}/landing/load-{day}")
        if day > 1:
            got = new_reviews_per_load(spark, f"{root}/landing/*", f"{root}/out", f"{root}/ck")
    assert [(r.rows, r.new_reviews) for r in got.orderBy(STAMP).collect()] == [(2, 2), (2, 1), (4, 1)]


def test_quote_stream_matches_batch_series(spark, small):
    quotes = spark.read.parquet(f"{small}/usd_quotes.parquet")
    root = tempfile.mkdtemp(prefix="strata-quotes-")
    land_by_load(quotes, f"{root}/landing", F.date_format(F.col(STAMP), "yyyy-MM"))
    got = daily_rate_stream(spark, f"{root}/landing/*", f"{root}/out", f"{root}/ck")
    assert normalize(spark_rows(got)) == normalize(spark_rows(silver.build_fx_daily(quotes)))


def test_merges_match_rebuilds(spark, small):
    fin = spark.read.parquet(f"{small}/movies_financials.parquet")
    merged = financials_merge(spark, fin, tempfile.mkdtemp(prefix="strata-fin-") + "/t")
    assert normalize(spark_rows(merged)) == normalize(spark_rows(rules.dedup_best_value(fin)))
    info = spark.read.parquet(f"{small}/movies_info.parquet")
    movies = movies_merge(spark, info, tempfile.mkdtemp(prefix="strata-mov-") + "/t")
    assert normalize(spark_rows(movies)) == normalize(spark_rows(silver.build_movies(info)))
