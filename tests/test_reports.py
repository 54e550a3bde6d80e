"""Curation reports on a few hand-written rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.plans import reports
from strata.plans.pipeline import MoviePipeline

INFO = ("id string, tconst string, title string, original_title string, release_date string, runtime string, "
        "original_language string, status string, overview string, tagline string, ingestion_datetime timestamp")


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 12, n)


def info(spark, *rows):
    return spark.createDataFrame([(i, t, title, None, "2020-01-02", "90", "en", "Released", None, None, day(n)) for i, t, title, n in rows], INFO)


def test_genre_pairs_count_movies(spark):
    genres = spark.createDataFrame([(1, "Action"), (2, "Drama"), (3, "War")], "sk_genre_id long, nome_genero string")
    links = spark.createDataFrame([(1, 2), (1, 1), (2, 1), (2, 2), (2, 3), (3, 3)], "sk_movie_id long, sk_genre_id long")
    got = {tuple(r) for r in reports.genre_cooccurrence(links, genres).collect()}
    assert got == {("Action", "Drama", 2), ("Action", "War", 1), ("Drama", "War", 1)}


def test_same_title_and_year_are_suspected(spark):
    movies = spark.createDataFrame([(1, "7", "A  Film", 2000), (2, None, "a film", 2000), (3, "9", "A Film", 2001), (4, "1", None, 2000), (5, "2", None, 2000)],
                                   "sk_movie_id long, id_filme string, titulo string, ano_lancamento int")
    got = sorted(tuple(r) for r in reports.suspected_duplicate_works(movies).collect())
    assert got == [(1, "7", "A  Film", 2000, 1, 2), (2, None, "a film", 2000, 1, 2)]


def test_a_version_lasts_until_the_content_changes(spark):
    rows = info(spark, ("1", "tt1", "Old", 1), ("1", "tt1", "Old", 2), ("1", "tt1", "New", 4), ("1", "tt1", "Old", 5), (None, None, "Lost", 3))
    got = {(r.chave, r.versao): (r.titulo, r.valid_from, r.valid_to) for r in reports.movie_version_history(rows).collect()}
    assert got == {("tt1", 1): ("Old", day(1), day(4)), ("tt1", 2): ("New", day(4), day(5)), ("tt1", 3): ("Old", day(5), None),
                   (None, 1): ("Lost", day(3), None)}


def test_bursts_need_more_than_the_multiple(spark):
    rows = []
    for load, (one, two) in enumerate([(1, 1), (1, 0), (3, 4)], start=1):
        rows += [("1", f"a{load}-{i}", "5", None, day(load)) for i in range(one)] + [("2", f"b{load}-{i}", "5", None, day(load)) for i in range(two)]
    rows += [("1", "a1-0", "5", None, day(3)), ("x", "c", "5", None, day(3))]
    reviews = spark.createDataFrame(rows, "id string, nome string, nota string, comentario string, ingestion_datetime timestamp")
    assert [tuple(r) for r in reports.review_burst_report(reviews).collect()] == [(2, day(3), 4, 0.5)]


def test_changes_between_snapshots(spark):
    schema = "id_filme int, valor int, ingestion_datetime timestamp"
    before = spark.createDataFrame([(1, 1, day(1)), (2, 2, day(1)), (3, 3, day(1)), (None, 4, day(1)), (5, 5, day(1)), (5, 5, day(1))], schema)
    now = spark.createDataFrame([(1, 1, day(2)), (2, 9, day(2)), (None, 4, day(2)), (None, 8, day(2)), (5, 5, day(2)), (5, 6, day(2))], schema)
    got = {tuple(r) for r in reports.change_report({"silver_movies": before, "silver_genres": before}, {"silver_movies": now, "silver_genres": now}).collect()}
    assert got == {("silver_movies", 6, 6, 1, 1, 2), ("silver_genres", 6, 6, 3, 3, 0)}
    same = reports.change_report({"silver_movies": now}, {"silver_movies": now}).first()
    assert tuple(same)[3:] == (0, 0, 0)


def test_broken_and_unused_keys_are_counted(spark):
    key = "sk_movie_id long, sk_genre_id long, sk_person_id long, sk_company_id long"
    parent = spark.createDataFrame([(i, i, i, i) for i in (1, 2, 3)], key)
    child = spark.createDataFrame([(1, 1, 1, 1), (1, 1, 1, 1), (None, 1, 1, 1), (9, 1, 1, 1)], key)
    tables = {child_name: child for child_name, _, _ in reports.GOLD_REFERENCES} | {parent_name: parent for _, _, parent_name in reports.GOLD_REFERENCES}
    got = {(r.child_table, r.key_column): (r.child_rows, r.orphan_rows, r.unused_keys) for r in reports.gold_key_audit(tables).collect()}
    assert len(got) == 8 and got["fact_performance", "sk_movie_id"] == (4, 2, 2) and got["bridge_movie_genre", "sk_genre_id"] == (4, 0, 2)
    empty = reports.gold_key_audit({name: df.limit(0) for name, df in tables.items()})
    assert [tuple(r)[3:] for r in empty.collect()] == [(0, 0, 0)] * 8


def test_dropped_ids_with_what_they_lose(spark):
    from strata.plans.silver import build_movies
    catalogue = info(spark, ("1", "tt1", "A", 1), ("2", "tt1", "A", 2), ("3", None, "B", 1))
    reviews = spark.createDataFrame([(1,), (1,), (3,)], "id_filme int")
    money = spark.createDataFrame([(1, 5)], "id_filme int, receita_usd int").withColumn("receita_usd", F.col("receita_usd").cast("decimal(18,2)"))
    got = reports.dropped_id_impact(catalogue, build_movies(catalogue, keep_key=True), reviews, reviews.filter("id_filme = 3"), money).collect()
    assert [tuple(r) for r in got] == [("tt1", 1, 2, 2, 0, 5)]


def test_tables_are_stored_checked_and_read_by_column(spark, small):
    pipeline = MoviePipeline.from_folder(spark, small)
    movies = pipeline.checked("dim_movies")
    assert pipeline.lake.read("gold", "dim_movies").count() == movies.count() > 0
    log = pipeline.lake.read("gold", "tb_data_quality_log").collect()
    assert [(r.check_name, r.passed) for r in log] == [("unicidade_sk_movie_id", True)]
    scan = [line for line in movies.select("titulo")._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    assert len(scan) == 1 and "sinopse" not in scan[0]
