"""Invariants of the gold star schema, and each gold-level question restated over the
collected gold tables (DuckDB or plain Python) as an independent brute-force check."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict, deque

import duckdb
import pytest
from pyspark.sql import functions as F

from strata.plans import audits, network, questions
from strata.plans.pipeline import CHECK_DATE, MoviePipeline
from tests.compare import normalize, spark_rows

GOLD = ("dim_movies", "dim_genres", "dim_people", "dim_companies", "dim_reviews", "bridge_movie_genre",
        "bridge_movie_person", "bridge_movie_company", "fact_performance", "context_documents")


@pytest.fixture(scope="module")
def pipe(spark, medium):
    return MoviePipeline.from_folder(spark, medium, CHECK_DATE)


@pytest.fixture(scope="module")
def db(pipe):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in GOLD + ("silver_reviews", "silver_fx_daily"):
        con.register(name, getattr(pipe, name).toArrow())
    return con


def same(df, con, sql):
    assert normalize(spark_rows(df)) == normalize(con.sql(sql).fetchall())


@pytest.mark.parametrize("dim,key", [("dim_movies", "sk_movie_id"), ("dim_genres", "sk_genre_id"),
                                     ("dim_people", "sk_person_id"), ("dim_companies", "sk_company_id"),
                                     ("dim_reviews", "sk_review_id")])
def test_keys_are_one_to_n(db, dim, key):
    n, lo, hi, distinct = db.sql(f"SELECT count(*), min({key}), max({key}), count(DISTINCT {key}) FROM {dim}").fetchall()[0]
    assert (lo, hi, distinct) == (1, n, n)


def test_movie_keys_follow_id_order(db):
    ids = [r[0] for r in db.sql("SELECT TRY_CAST(id_filme AS INTEGER) FROM dim_movies ORDER BY sk_movie_id").fetchall()]
    present = [i for i in ids if i is not None]
    assert present == sorted(present) and all(i is None for i in ids[len(present):])


def test_bridges_have_no_orphans(db):
    for bridge, dim, key in [("bridge_movie_genre", "dim_genres", "sk_genre_id"),
                             ("bridge_movie_person", "dim_people", "sk_person_id"),
                             ("bridge_movie_company", "dim_companies", "sk_company_id")]:
        assert db.sql(f"SELECT count(*) FROM {bridge} b ANTI JOIN dim_movies USING (sk_movie_id)").fetchall()[0][0] == 0
        assert db.sql(f"SELECT count(*) FROM {bridge} b ANTI JOIN {dim} USING ({key})").fetchall()[0][0] == 0
        assert db.sql(f"SELECT count(*) - count(DISTINCT (sk_movie_id, {key})) FROM {bridge}").fetchall()[0][0] == 0


def test_fact_covers_every_movie_and_documents_never_null(db):
    assert db.sql("SELECT count(*) FROM dim_movies ANTI JOIN fact_performance USING (sk_movie_id)").fetchall()[0][0] == 0
    n_dim = db.sql("SELECT count(*) FROM dim_movies").fetchall()[0][0]
    docs = db.sql("SELECT count(*), count(llm_context_document) FROM context_documents").fetchall()[0]
    assert docs == (n_dim, n_dim)


def test_document_template(db, pipe):
    row = db.sql("""SELECT d.movie_id, d.llm_context_document, m.titulo, m.ano_lancamento, m.sinopse
                    FROM context_documents d JOIN dim_movies m ON d.movie_id = m.id_filme
                    WHERE m.titulo IS NOT NULL AND m.ano_lancamento IS NOT NULL LIMIT 1""").fetchall()[0]
    assert row[1].startswith(f"O filme {row[2].strip()}, lançado no ano de {row[3]}, faturou ")
    assert row[1].endswith(f"o filme possui a seguinte sinopse: {row[4].strip() if row[4] else 'Sinopse não disponível.'}")


def test_six_questions(db, pipe):
    same(questions.total_revenue(pipe.fact_performance), db,
         "SELECT CAST(sum(receita_brl) AS DECIMAL(18,2)) FROM fact_performance")
    same(questions.movies_per_genre(pipe.bridge_movie_genre, pipe.dim_genres), db,
         "SELECT nome_genero, count(*) FROM bridge_movie_genre JOIN dim_genres USING (sk_genre_id) GROUP BY 1")
    same(questions.top_popularity(pipe.fact_performance, pipe.dim_movies), db,
         """SELECT titulo, popularidade FROM fact_performance JOIN dim_movies USING (sk_movie_id)
            ORDER BY popularidade DESC NULLS LAST, titulo ASC NULLS LAST, sk_movie_id LIMIT 5""")
    same(questions.revenue_ranking(pipe.fact_performance, pipe.dim_movies), db,
         """SELECT CAST(rank() OVER (ORDER BY receita_usd DESC) AS INTEGER) AS r, titulo, receita_usd, receita_brl
            FROM fact_performance JOIN dim_movies USING (sk_movie_id) WHERE receita_usd IS NOT NULL
            ORDER BY r, titulo ASC NULLS LAST, sk_movie_id LIMIT 10""")
    window = """WITH a AS (SELECT max(data_lancamento) AS anchor FROM dim_movies
                           WHERE status_filme = 'Lançado' AND data_lancamento <= DATE '2026-12-31')"""
    same(questions.top_actors_recent(pipe.dim_movies, pipe.bridge_movie_person, pipe.dim_people, CHECK_DATE), db,
         window + """SELECT nome_pessoa, count(*) AS n FROM dim_movies
            JOIN bridge_movie_person USING (sk_movie_id) JOIN dim_people USING (sk_person_id) CROSS JOIN a
            WHERE status_filme = 'Lançado' AND tipo_pessoa = 'Ator'
              AND data_lancamento BETWEEN CAST(anchor - INTERVAL 24 MONTH AS DATE) AND anchor
            GROUP BY 1 ORDER BY n DESC, nome_pessoa LIMIT 5""")
    same(questions.top_companies_profit(pipe.dim_movies, pipe.fact_performance, pipe.bridge_movie_company,
                                        pipe.dim_companies, CHECK_DATE), db,
         window + """SELECT nome_produtora, CAST(sum(lucro_usd) AS DECIMAL(18,2)) AS p FROM dim_movies
            JOIN fact_performance USING (sk_movie_id) JOIN bridge_movie_company USING (sk_movie_id)
            JOIN dim_companies USING (sk_company_id) CROSS JOIN a
            WHERE status_filme = 'Lançado'
              AND data_lancamento BETWEEN CAST(anchor - INTERVAL 60 MONTH AS DATE) AND anchor
            GROUP BY 1 ORDER BY p DESC NULLS LAST, nome_produtora LIMIT 5""")


def test_further_analytics(db, pipe):
    same(questions.catalogue_status_by_year(pipe.dim_movies), db,
         "SELECT ano_lancamento, status_filme, count(*) FROM dim_movies GROUP BY ALL")
    same(questions.people_filmography(pipe.dim_people, pipe.bridge_movie_person, pipe.dim_movies), db,
         """SELECT nome_pessoa, tipo_pessoa, count(DISTINCT sk_movie_id), min(ano_lancamento), max(ano_lancamento)
            FROM dim_people JOIN bridge_movie_person USING (sk_person_id) JOIN dim_movies USING (sk_movie_id)
            GROUP BY ALL""")
    same(questions.genre_revenue_by_year(pipe.dim_movies, pipe.bridge_movie_genre, pipe.dim_genres,
                                         pipe.fact_performance), db,
         """WITH m AS (SELECT DISTINCT ano_lancamento, nome_genero, sk_movie_id FROM bridge_movie_genre
                       JOIN dim_genres USING (sk_genre_id) JOIN dim_movies USING (sk_movie_id))
            SELECT ano_lancamento, nome_genero, count(DISTINCT m.sk_movie_id), CAST(sum(f.receita_usd) AS DECIMAL(28,2))
            FROM m LEFT JOIN fact_performance f USING (sk_movie_id) GROUP BY ALL""")
    same(questions.company_profit_by_year(pipe.dim_movies, pipe.bridge_movie_company, pipe.dim_companies,
                                          pipe.fact_performance), db,
         """WITH m AS (SELECT DISTINCT nome_produtora, ano_lancamento, sk_movie_id FROM bridge_movie_company
                       JOIN dim_companies USING (sk_company_id) JOIN dim_movies USING (sk_movie_id)
                       WHERE status_filme = 'Lançado')
            SELECT nome_produtora, ano_lancamento, count(DISTINCT m.sk_movie_id), CAST(sum(f.lucro_usd) AS DECIMAL(28,2))
            FROM m LEFT JOIN fact_performance f USING (sk_movie_id) GROUP BY ALL""")
    same(questions.user_vs_critic_rating_gap(pipe.dim_reviews, pipe.fact_performance), db,
         """SELECT sk_movie_id, qtd_avaliacoes_usuarios, nota_media_usuarios, nota_media_tmdb,
                   nota_media_usuarios - nota_media_tmdb
            FROM dim_reviews JOIN fact_performance USING (sk_movie_id)
            WHERE nota_media_usuarios IS NOT NULL AND nota_media_tmdb IS NOT NULL""")
    same(questions.revenue_at_release_rate(pipe.fact_performance, pipe.dim_movies, pipe.silver_fx_daily), db,
         """SELECT sk_movie_id, receita_usd, data_lancamento, cotacao_compra,
                   CAST(round(CAST(receita_usd AS DECIMAL(38,2)) * CAST(cotacao_compra AS DECIMAL(38,4)), 2) AS DECIMAL(18,2))
            FROM fact_performance JOIN dim_movies USING (sk_movie_id)
            LEFT JOIN silver_fx_daily ON data_cotacao = data_lancamento WHERE receita_usd IS NOT NULL""")
    same(audits.orphan_review_audit(pipe.silver_reviews, pipe.dim_movies), db,
         """SELECT id_filme, count(*) FROM silver_reviews r
            WHERE NOT EXISTS (SELECT 1 FROM dim_movies m WHERE m.id_filme = CAST(r.id_filme AS VARCHAR)) GROUP BY 1""")
    same(audits.fact_grain_audit(pipe.fact_performance, pipe.dim_movies), db,
         """SELECT sk_movie_id, id_filme, count(*) FROM fact_performance JOIN dim_movies USING (sk_movie_id)
            GROUP BY ALL HAVING count(*) > 1""")


def test_director_actor_pairs_match_full_pairing(db, pipe):
    same(network.top_director_actor_pairs(pipe.bridge_movie_person, pipe.dim_people), db,
         """WITH c AS (SELECT DISTINCT sk_movie_id, nome_pessoa, tipo_pessoa FROM bridge_movie_person
                       JOIN dim_people USING (sk_person_id))
            SELECT d.nome_pessoa AS director, a.nome_pessoa AS actor, count(DISTINCT d.sk_movie_id) AS movies
            FROM c d JOIN c a ON d.sk_movie_id = a.sk_movie_id
            WHERE d.tipo_pessoa = 'Diretor' AND a.tipo_pessoa = 'Ator'
            GROUP BY 1, 2 ORDER BY movies DESC, director, actor LIMIT 20""")


def _actor_edges(db):
    return db.sql("""SELECT sk_person_id, sk_movie_id, nome_pessoa FROM bridge_movie_person
                     JOIN dim_people USING (sk_person_id) WHERE tipo_pessoa = 'Ator'""").fetchall()


def test_actor_components_and_hops(db, pipe):
    edges = _actor_edges(db)
    by_movie, by_actor = defaultdict(set), defaultdict(set)
    for p, m, _ in edges:
        by_movie[m].add(p)
        by_actor[p].add(m)
    component = {}
    for start in sorted(by_actor):
        if start in component:
            continue
        seen, queue = {start}, deque([start])
        while queue:
            for m in by_actor[queue.popleft()]:
                for q in by_movie[m] - seen:
                    seen.add(q)
                    queue.append(q)
        for q in seen:
            component[q] = (min(seen), len(seen))
    got = {r.sk_person_id: (r.component, r.component_size)
           for r in network.cast_collaboration_components(pipe.bridge_movie_person, pipe.dim_people).collect()}
    assert got == component
    credits = defaultdict(int)
    names = {}
    for p, _, n in edges:
        credits[p] += 1
        names[p] = n
    source = sorted(credits, key=lambda p: (-credits[p], names[p], p))[0]
    dist, queue = {source: 0}, deque([source])
    while queue:
        p = queue.popleft()
        for m in by_actor[p]:
            for q in by_movie[m]:
                if q not in dist:
                    dist[q] = dist[p] + 1
                    queue.append(q)
    got = {r.sk_person_id: r.hops for r in network.degrees_from_top_actor(pipe.bridge_movie_person, pipe.dim_people).collect()}
    assert got == dist


def test_work_components(spark, medium):
    info = spark.read.parquet(f"{medium}/movies_info.parquet")
    got = {r.id_filme: (r.component, r.component_size) for r in network.work_id_components(info).collect()}
    con = duckdb.connect()
    rows = con.sql(f"""SELECT DISTINCT TRY_CAST(regexp_extract(trim(id), '^([+-]?\\d+)', 1) AS INTEGER) AS i,
                              CASE WHEN upper(trim(tconst, ' ')) IN ('UNKNOWN','NÃO INFORMADO','NAO INFORMADO','NONE','N/A','NULL','')
                                   THEN NULL ELSE trim(tconst, ' ') END AS t
                       FROM read_parquet('{medium}/movies_info.parquet')
                       WHERE regexp_full_match(trim(id), '[+-]?\\d+(\\.\\d*)?')""").fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for i, t in rows:
        if i is None:
            continue
        find(("i", i))
        if t is not None:
            a, b = find(("i", i)), find(("t", t))
            if a != b:
                parent[a] = b
    groups = defaultdict(list)
    for node in list(parent):
        if node[0] == "i":
            groups[find(node)].append(node[1])
    expected = {i: (min(g), len(g)) for g in groups.values() for i in g}
    assert got == expected


def test_sketches_meet_their_error_bounds(db, pipe):
    exact = dict(db.sql("""SELECT id_filme, count(DISTINCT nome_usuario) FROM silver_reviews
                           WHERE id_filme IS NOT NULL GROUP BY 1""").fetchall())
    est = {r.id_filme: r.reviewers_est for r in network.approx_distinct_reviewers(pipe.silver_reviews).collect()}
    assert set(est) == set(exact)
    good = sum(abs(est[k] - v) <= max(2, 0.05 * v) for k, v in exact.items())
    assert good >= 0.97 * len(exact) and all(est[k] <= 2 * max(v, 1) for k, v in exact.items())
    ratings = defaultdict(list)
    for k, v in db.sql("SELECT id_filme, nota_usuario FROM silver_reviews WHERE id_filme IS NOT NULL "
                       "AND nota_usuario IS NOT NULL").fetchall():
        ratings[k].append(v)
    for r in network.approx_rating_median(pipe.silver_reviews).collect():
        values = sorted(ratings[r.id_filme])
        target = math.ceil(len(values) / 2)
        positions = [i + 1 for i, v in enumerate(values) if v == r.median_est]
        assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * len(values))
    counts = dict(db.sql("""SELECT nome_pessoa, count(*) FROM bridge_movie_person JOIN dim_people USING (sk_person_id)
                            WHERE tipo_pessoa = 'Ator' GROUP BY 1""").fetchall())
    total = sum(counts.values())
    got = {r.nome_pessoa: r.credits_est for r in network.frequent_actors(pipe.bridge_movie_person, pipe.dim_people).collect()}
    assert {k for k, v in counts.items() if v >= 0.001 * total} <= set(got)
    assert all(counts[k] >= 0.0005 * total and abs(v - counts[k]) <= 0.0005 * total for k, v in got.items())


def test_plans_stay_in_the_jvm(pipe):
    for name in ("silver_movies", "silver_entities", "fact_performance", "context_documents"):
        plan = getattr(pipe, name)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_anchor_column_is_lazy_scalar(pipe):
    anchor = questions.anchor_date(pipe.dim_movies, dt.date(2026, 12, 31)).collect()[0].anchor
    assert anchor is None or anchor <= dt.date(2026, 12, 31)
    assert F is not None


def test_search_matches_brute_force_bm25(pipe):
    import re
    from strata.plans.retrieval import search
    question = "drama lançado em 2020 estrelado por Jebraxmais Geasnurjejeth"
    docs = [(r.movie_id, r.llm_context_document) for r in pipe.context_documents.collect()]
    tokenised = {d: [t for t in re.split(r"[^\w]+|_", text.lower()) if t] for d, text in docs}
    terms = {t for t in re.split(r"[^\w]+|_", question.lower()) if t}
    n = len(docs)
    avg = sum(len(t) for t in tokenised.values()) / n
    df = {t: sum(1 for toks in tokenised.values() if t in toks) for t in terms}
    scores = {}
    for d, toks in tokenised.items():
        s = 0.0
        for t in terms:
            tf = toks.count(t)
            if tf:
                idf = math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5))
                s += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(toks) / avg))
        if s > 0:
            scores[d] = s
    expected = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    got = [(r.movie_id, r.score, r.rank) for r in search(pipe.context_documents, question, 5).collect()]
    got.sort(key=lambda r: r[2])
    assert [g[0] for g in got] == [e[0] for e in expected]
    assert all(abs(g[1] - e[1]) < 1e-9 for g, e in zip(got, expected))
