"""Gold tables refreshed load by load against tables built at once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.plans import jobs, refresh, registry
from strata.plans.vocabulary import RAW_TABLES
from strata.sources.lakehouse import Lakehouse
from tests.conftest import tables


def run(lake, raw):
    jobs.bronze_to_silver(lake, raw)
    reached = refresh.refresh_gold(lake, raw["movies_info"], registry.register_movies(lake, raw["movies_info"]))
    jobs.keep_silver_snapshot(lake)
    return {r.movie_key for r in reached.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_a_refresh_equals_a_full_rebuild(spark, scale):
    raw = {n: spark.read.parquet(f"{tables(scale)}/{n}.parquet") for n in RAW_TABLES}
    refreshed, rebuilt = Lakehouse.scratch(spark, "refreshed"), Lakehouse.scratch(spark, "rebuilt")
    run(refreshed, {n: df.filter(F.col("ingestion_datetime") < "2026-12-29") for n, df in raw.items()})
    run(refreshed, raw)
    run(rebuilt, raw)
    for name in ("movies", "movie_genres", "movie_people", "movie_companies", "movie_reviews", "performance", "documents"):
        a, b = refreshed.read(refresh.LAYER, name), rebuilt.read(refresh.LAYER, name)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name
    # Nothing changed since, so nothing is rebuilt.
    assert run(refreshed, raw) == set()


def test_only_reached_movies_are_rebuilt(spark, small):
    raw = {n: spark.read.parquet(f"{small}/{n}.parquet") for n in RAW_TABLES}
    lake = Lakehouse.scratch(spark, "reached")
    run(lake, raw)
    movie = lake.read(refresh.LAYER, "movies").filter("id_filme IS NOT NULL").orderBy("movie_key").first()
    row = raw["movie_reviews"].limit(1).withColumns({"id": F.lit(movie.id_filme), "comentario": F.lit("made up for the test")})
    same_id = {r.movie_key for r in lake.read(refresh.LAYER, "movies").filter(F.col("id_filme") == movie.id_filme).collect()}
    assert run(lake, raw | {"movie_reviews": raw["movie_reviews"].union(row)}) == same_id
