"""Stable movie keys, rates known at a time, and the revenue cube, on made-up rows and the small tables."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from strata.operators.asof import known_at
from strata.plans import registry, reports
from strata.plans.entrypoints import quote_in_force_at_load, stable_movie_keys
from strata.plans.pipeline import MoviePipeline
from strata.plans.silver import build_fx_daily
from strata.sources.lakehouse import Lakehouse
from tests.conftest import tables
from tests.test_reports import info


def test_new_works_shift_no_key(spark):
    rows = info(spark, ("5", "tt2", "b", 1), ("9", None, "c", 1), (None, None, "n", 2), ("1", "tt1", "a", 2), ("5", "tt2", "b2", 2), ("0", "tt0", "z", 3), ("9", None, "c", 3))
    lake = Lakehouse.scratch(spark, "keys")
    expected = {"9": 1, "tt2": 2, "tt1": 3, None: 4, "tt0": 5}
    for day, known in ((1, 2), (2, 4), (2, 4), (3, 5)):
        load = rows.filter(F.dayofmonth("ingestion_datetime") == day)
        keys = registry.register_movies(lake, load)
        assert {r.chave: r.movie_key for r in keys.collect()} == dict(itertools.islice(expected.items(), known))
    at_once = registry.described_keys(registry.register_movies(Lakehouse.scratch(spark, "keys"), rows), rows)
    assert {r.chave: (r.movie_key, r.titulo) for r in at_once.collect()} == {"9": (1, "c"), "tt2": (2, "b2"), "tt1": (3, "a"), None: (4, "n"), "tt0": (5, "z")}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_keys_have_no_gaps_and_one_row_per_work(spark, scale):
    got = stable_movie_keys(spark, tables(scale)).orderBy("movie_key").collect()
    assert [r.movie_key for r in got] == list(range(1, len(got) + 1)) and len({r.chave for r in got}) == len(got)
    order = [(r.first_loaded, r.chave is None, (r.chave or "").encode()) for r in got]
    assert order == sorted(order)


def test_known_at_equals_a_lookup_per_row(spark):
    facts = [(t, v) for t, v in ((3, "b"), (3, "a"), (5, "a"), (9, "c"), (40, "b"), (41, "z"))]
    times = [None, 0, 2, 3, 3, 4, 8, 9, 10, 39, 40, 100]
    got = known_at(spark.createDataFrame([(t,) for t in times], "t int"), spark.createDataFrame(facts, "t int, v string"), "t", ["v"])
    assert {r.t: r.known and r.known.v for r in got.collect()} == {t: max((v for s, v in facts if s <= t), default=None) for t in times if t is not None}


def test_figures_keep_the_rate_of_their_first_load(spark, small):
    quotes = spark.read.parquet(f"{small}/usd_quotes.parquet")
    got = quote_in_force_at_load(spark, small).collect()
    assert len({(r.id, r.receita_usd) for r in got}) == len(got) > 0
    for first in {r.first_loaded for r in got}:
        last = build_fx_daily(quotes.filter(F.col("ingestion_datetime") <= F.lit(first))).orderBy(F.desc("data_cotacao")).first()
        assert {(r.data_cotacao, r.cotacao_compra) for r in got if r.first_loaded == first} == {(last.data_cotacao, last.cotacao_compra) if last else (None, None)}


def test_every_subtotal_equals_its_own_question(spark, small):
    p = MoviePipeline.from_folder(spark, small)
    cube = reports.revenue_cube(p.dim_movies, p.fact_performance, p.bridge_movie_genre, p.dim_genres, p.bridge_movie_company, p.dim_companies).collect()
    year = {r.sk_movie_id: {r.ano_lancamento} for r in p.dim_movies.collect()}
    genre, company = {}, {}
    for r in p.bridge_movie_genre.join(p.dim_genres, "sk_genre_id").collect():
        genre.setdefault(r.sk_movie_id, set()).add(r.nome_genero)
    for r in p.bridge_movie_company.join(p.dim_companies, "sk_company_id").collect():
        company.setdefault(r.sk_movie_id, set()).add(r.nome_produtora)
    facts = [(r.sk_movie_id, r.receita_usd) for r in p.fact_performance.collect()]
    wanted = {}
    for chosen in itertools.product([True, False], repeat=3):
        name, groups = ",".join(itertools.compress(reports.CUBE, chosen)), {}
        for movie in year:
            values = [of.get(movie) or {None} if use else {None} for of, use in zip((year, genre, company), chosen, strict=True)]
            for key in itertools.product(*values):
                groups.setdefault(key, set()).add(movie)
        revenue = {}
        for movie, amount in facts:
            revenue.setdefault(movie, []).append(amount)
        for key, movies in groups.items():
            amounts = [a for m in movies for a in revenue.get(m, []) if a is not None]
            wanted[name, *key] = (len(movies), sum(amounts) if amounts else None)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in cube} == wanted and len(cube) == len(wanted)
