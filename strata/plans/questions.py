"""Business questions over the gold star schema, and further analytics on it.

Top-k answers sort with a total order (ties broken by name, then key) and take the first k
rows, which Spark plans as a per-partition top-k followed by a merge of k rows per
partition. Trailing windows are anchored on a scalar subquery, so the plans stay lazy and
no cross join is needed.
"""

from __future__ import annotations

from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.plans.vocabulary import ACTOR, ACTOR_WINDOW_MONTHS, COMPANY_WINDOW_MONTHS, RELEASED
from strata.sources.quotes import SERVICE_TIME_ZONE

MONEY = "decimal(18,2)"
WIDE_MONEY = "decimal(28,2)"


def _released_not_after(dim_movies: DataFrame, as_of: date | None) -> DataFrame:
    last_day = as_of or datetime.now(ZoneInfo(SERVICE_TIME_ZONE)).date()
    return dim_movies.filter((F.col("status_filme") == RELEASED) & (F.col("data_lancamento") <= F.lit(last_day)))


def anchor_column(dim_movies: DataFrame, as_of: date | None = None) -> Column:
    """The latest release date that has happened (scalar subquery; NULL if none)."""
    return _released_not_after(dim_movies, as_of).agg(F.max("data_lancamento")).scalar()


def anchor_date(dim_movies: DataFrame, as_of: date | None = None) -> DataFrame:
    """One row: the anchor and the starts of the 24- and 60-month trailing windows."""
    anchor = _released_not_after(dim_movies, as_of).agg(F.max("data_lancamento").alias("anchor"))
    return anchor.select("anchor",
                         F.add_months("anchor", -ACTOR_WINDOW_MONTHS).alias("start_24"),
                         F.add_months("anchor", -COMPANY_WINDOW_MONTHS).alias("start_60"))


def released_in_window(dim_movies: DataFrame, months: int, as_of: date | None = None) -> DataFrame:
    """Released movies dated between ``anchor - months`` and the anchor, both inclusive."""
    anchor = anchor_column(dim_movies, as_of)
    return dim_movies.filter((F.col("status_filme") == RELEASED)
                             & F.col("data_lancamento").between(F.add_months(anchor, -months), anchor))


def total_revenue(fact: DataFrame) -> DataFrame:
    """Exact sum of local-currency revenue over all fact rows (NULL if none or if it overflows)."""
    return fact.agg(F.try_sum("receita_brl").try_cast(MONEY).alias("receita_total_brl"))


def top_popularity(fact: DataFrame, dim_movies: DataFrame, k: int = 5) -> DataFrame:
    rows = fact.select("sk_movie_id", "popularidade").join(dim_movies.select("sk_movie_id", "titulo"), "sk_movie_id")
    return (rows.orderBy(F.col("popularidade").desc_nulls_last(), F.col("titulo").asc_nulls_last(),
                         F.col("sk_movie_id").asc())
            .limit(k).select("titulo", "popularidade"))


def movies_per_genre(bridge_genre: DataFrame, dim_genres: DataFrame) -> DataFrame:
    counted = (bridge_genre.groupBy("sk_genre_id").agg(F.count(F.lit(1)).alias("quantidade_filmes"))
               .join(F.broadcast(dim_genres.select("sk_genre_id", "nome_genero")), "sk_genre_id"))
    return counted.select("nome_genero", "quantidade_filmes").orderBy(F.col("quantidade_filmes").desc(),
                                                                      F.col("nome_genero").asc())


def revenue_ranking(fact: DataFrame, dim_movies: DataFrame, k: int = 10) -> DataFrame:
    """The k highest revenues with RANK() positions (ties share a rank and leave a gap).

    The k rows are chosen first and only they are ranked: every row with a higher revenue is
    among them, so their ranks are those of the whole table, however many rows tie.
    """
    by_title = [F.col("titulo").asc_nulls_last(), F.col("sk_movie_id").asc()]
    rows = (fact.filter(F.col("receita_usd").isNotNull())
            .select("sk_movie_id", "receita_usd", "receita_brl")
            .join(dim_movies.select("sk_movie_id", "titulo"), "sk_movie_id"))
    top = rows.orderBy(F.col("receita_usd").desc(), *by_title).limit(k)
    ranked = top.withColumn("posicao_ranking", F.rank().over(Window.orderBy(F.col("receita_usd").desc())))
    return (ranked.orderBy("posicao_ranking", *by_title)
            .select(F.col("posicao_ranking").cast("int"), "titulo", "receita_usd", "receita_brl"))


def top_actors_recent(dim_movies: DataFrame, bridge_person: DataFrame, dim_people: DataFrame,
                      as_of: date | None = None, k: int = 5) -> DataFrame:
    movies = released_in_window(dim_movies, ACTOR_WINDOW_MONTHS, as_of).select("sk_movie_id")
    actors = dim_people.filter(F.col("tipo_pessoa") == ACTOR).select("sk_person_id", "nome_pessoa")
    credits = bridge_person.join(movies, "sk_movie_id").join(actors, "sk_person_id")
    counted = credits.groupBy("nome_pessoa").agg(F.count(F.lit(1)).alias("quantidade_participacoes"))
    return counted.orderBy(F.col("quantidade_participacoes").desc(), F.col("nome_pessoa").asc()).limit(k)


def top_companies_profit(dim_movies: DataFrame, fact: DataFrame, bridge_company: DataFrame,
                         dim_companies: DataFrame, as_of: date | None = None, k: int = 5) -> DataFrame:
    """Companies by total USD profit of their movies released in the trailing 60 months;
    each company gets a movie's whole profit."""
    movies = released_in_window(dim_movies, COMPANY_WINDOW_MONTHS, as_of).select("sk_movie_id")
    rows = (movies.join(fact.select("sk_movie_id", "lucro_usd"), "sk_movie_id")
            .join(bridge_company.select("sk_movie_id", "sk_company_id"), "sk_movie_id")
            .join(dim_companies.select("sk_company_id", "nome_produtora"), "sk_company_id"))
    totals = rows.groupBy("nome_produtora").agg(F.try_sum("lucro_usd").try_cast(MONEY).alias("lucro_total_usd"))
    return totals.orderBy(F.col("lucro_total_usd").desc_nulls_last(), F.col("nome_produtora").asc()).limit(k)


# ---------------------------------------------------------------- further analytics
def catalogue_status_by_year(dim_movies: DataFrame) -> DataFrame:
    return dim_movies.groupBy("ano_lancamento", "status_filme").agg(F.count(F.lit(1)).alias("movies"))


def people_filmography(dim_people: DataFrame, bridge_person: DataFrame, dim_movies: DataFrame) -> DataFrame:
    """Per person and role: distinct movies and the span of their release years."""
    credits = bridge_person.select("sk_person_id", "sk_movie_id").join(
        dim_movies.select("sk_movie_id", "ano_lancamento"), "sk_movie_id")
    per_person = credits.groupBy("sk_person_id").agg(
        F.count_distinct("sk_movie_id").alias("movies"),
        F.min("ano_lancamento").alias("first_year"),
        F.max("ano_lancamento").alias("last_year"))
    return per_person.join(dim_people.select("sk_person_id", "nome_pessoa", "tipo_pessoa"), "sk_person_id").select(
        "nome_pessoa", "tipo_pessoa", "movies", "first_year", "last_year")


def _per_movie_sum(fact: DataFrame, measure: str, alias: str) -> DataFrame:
    return fact.groupBy("sk_movie_id").agg(F.try_sum(measure).alias(alias))


def genre_revenue_by_year(dim_movies: DataFrame, bridge_genre: DataFrame, dim_genres: DataFrame,
                          fact: DataFrame) -> DataFrame:
    """Movies and exact USD revenue per (release year, genre); a movie counts in each genre."""
    movies = (bridge_genre.select("sk_movie_id", "sk_genre_id")
              .join(F.broadcast(dim_genres.select("sk_genre_id", "nome_genero")), "sk_genre_id")
              .join(dim_movies.select("sk_movie_id", "ano_lancamento"), "sk_movie_id")
              .select("ano_lancamento", "nome_genero", "sk_movie_id").distinct())
    rows = movies.join(_per_movie_sum(fact, "receita_usd", "__rev"), "sk_movie_id", "left")
    return rows.groupBy("ano_lancamento", "nome_genero").agg(
        F.count(F.lit(1)).alias("movies"),
        F.try_sum("__rev").try_cast(WIDE_MONEY).alias("revenue_usd"))


def company_profit_by_year(dim_movies: DataFrame, bridge_company: DataFrame, dim_companies: DataFrame,
                           fact: DataFrame) -> DataFrame:
    """Released movies and exact USD profit per (company, release year)."""
    released = dim_movies.filter(F.col("status_filme") == RELEASED).select("sk_movie_id", "ano_lancamento")
    movies = (bridge_company.select("sk_movie_id", "sk_company_id")
              .join(released, "sk_movie_id")
              .join(dim_companies.select("sk_company_id", "nome_produtora"), "sk_company_id")
              .select("nome_produtora", "ano_lancamento", "sk_movie_id").distinct())
    rows = movies.join(_per_movie_sum(fact, "lucro_usd", "__profit"), "sk_movie_id", "left")
    return rows.groupBy("nome_produtora", "ano_lancamento").agg(
        F.count(F.lit(1)).alias("movies"),
        F.try_sum("__profit").try_cast(WIDE_MONEY).alias("profit_usd"))


def user_vs_critic_rating_gap(dim_reviews: DataFrame, fact: DataFrame) -> DataFrame:
    rows = dim_reviews.select("sk_movie_id", "qtd_avaliacoes_usuarios", "nota_media_usuarios").join(
        fact.select("sk_movie_id", "nota_media_tmdb"), "sk_movie_id")
    rows = rows.filter(F.col("nota_media_usuarios").isNotNull() & F.col("nota_media_tmdb").isNotNull())
    return rows.select("sk_movie_id", F.col("qtd_avaliacoes_usuarios").alias("reviews"), "nota_media_usuarios",
                       "nota_media_tmdb",
                       (F.col("nota_media_usuarios") - F.col("nota_media_tmdb")).cast("double").alias("gap"))


def fx_monthly_average(fx_daily: DataFrame) -> DataFrame:
    return fx_daily.groupBy(F.trunc("data_cotacao", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.avg(F.col("cotacao_compra").cast("double")).alias("avg_rate"),
        F.min("cotacao_compra").alias("min_rate"),
        F.max("cotacao_compra").alias("max_rate"))


def revenue_at_release_rate(fact: DataFrame, dim_movies: DataFrame, fx_daily: DataFrame) -> DataFrame:
    """Each fact row's USD revenue converted at the rate of its own release day."""
    rows = (fact.filter(F.col("receita_usd").isNotNull()).select("sk_movie_id", "receita_usd")
            .join(dim_movies.select("sk_movie_id", "data_lancamento"), "sk_movie_id"))
    rates = fx_daily.select(F.col("data_cotacao").alias("data_lancamento"), "cotacao_compra")
    rows = rows.join(rates, "data_lancamento", "left")
    return rows.select("sk_movie_id", "receita_usd", "data_lancamento", "cotacao_compra",
                       F.round(F.try_multiply("receita_usd", "cotacao_compra"), 2).try_cast(MONEY)
                       .alias("receita_brl_release"))
