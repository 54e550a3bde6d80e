"""Gold builders: dimensions with dense surrogate keys, bridges, the performance fact and
the retrieval text mart.

Joins are plain equi-joins; Spark (with AQE) picks broadcast or sort-merge from measured
sizes. Only the genre dimension is hinted for broadcast, because the closed genre
vocabulary bounds it to 19 rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import format_money
from strata.operators.contracts import enforce_schema
from strata.operators.dedup import collapse_repeats, keep_best
from strata.operators.keys import assign_dense_keys, assign_keys_to_wide_rows
from strata.plans.schemas import GOLD
from strata.plans.vocabulary import (
    ACTOR,
    COMPANY_ROLE,
    DIRECTOR,
    DOCUMENT_TEMPLATE,
    FALLBACK_ACTORS,
    FALLBACK_DIRECTORS,
    FALLBACK_MONEY,
    FALLBACK_SYNOPSIS,
    FALLBACK_TITLE,
    FALLBACK_YEAR,
    MAX_DOCUMENT_ACTORS,
    PERSON_ROLES,
)

STAMP = "ingestion_datetime"
MOVIE_ORDER = ["id_filme", "titulo", "titulo_original", "data_lancamento", "ano_lancamento", "duracao_minutos",
               "idioma_original", "status_filme"]
MOVIE_TIE_COLUMNS = ["sinopse", "frase_divulgacao", STAMP]


def movie_id_text(col: str = "id_filme"):
    """The decimal text of an integer movie id, the join key into the movie dimension."""
    return F.col(col).cast("string")


# ---------------------------------------------------------------- dimensions
def build_dim_movies(silver_movies: DataFrame) -> DataFrame:
    """One row per silver work, keyed 1..N by id; equal ids are ordered by the remaining stored
    columns, so every build from the same silver table gives the same keys. NULLs come last."""
    ties = [F.col(c).asc_nulls_last() for c in MOVIE_TIE_COLUMNS]
    keyed = assign_keys_to_wide_rows(silver_movies, MOVIE_ORDER, ties, "sk_movie_id")
    return enforce_schema(keyed.withColumn("id_filme", movie_id_text()), GOLD["dim_movies"], strict=False)


def build_dim_genres(silver_genres: DataFrame) -> DataFrame:
    genres = collapse_repeats(silver_genres.filter(F.col("nome_genero").isNotNull()), ["nome_genero"], STAMP)
    return enforce_schema(assign_dense_keys(genres, [F.col("nome_genero").asc()], "sk_genre_id"), GOLD["dim_genres"])


def build_dim_people(silver_entities: DataFrame) -> DataFrame:
    people = silver_entities.filter(F.col("tipo_entidade").isin(list(PERSON_ROLES)))
    people = collapse_repeats(people, ["nome_entidade", "tipo_entidade"], STAMP).select(
        F.col("nome_entidade").alias("nome_pessoa"), F.col("tipo_entidade").alias("tipo_pessoa"), STAMP)
    keyed = assign_dense_keys(people, [F.col("tipo_pessoa").asc(), F.col("nome_pessoa").asc()], "sk_person_id")
    return enforce_schema(keyed, GOLD["dim_people"])


def build_dim_companies(silver_entities: DataFrame) -> DataFrame:
    companies = silver_entities.filter(F.col("tipo_entidade") == COMPANY_ROLE)
    companies = collapse_repeats(companies, ["nome_entidade"], STAMP).withColumnRenamed("nome_entidade", "nome_produtora")
    keyed = assign_dense_keys(companies, [F.col("nome_produtora").asc()], "sk_company_id")
    return enforce_schema(keyed, GOLD["dim_companies"])


def review_summary(silver_reviews: DataFrame) -> DataFrame:
    """Per movie id: all reviews counted, mean of non-NULL ratings (half-up, 2 places), latest stamp."""
    return silver_reviews.groupBy("id_filme").agg(
        F.count(F.lit(1)).cast("int").alias("qtd_avaliacoes_usuarios"),
        F.round(F.avg("nota_usuario"), 2).alias("nota_media_usuarios"),
        F.max(STAMP).alias(STAMP),
    )


def build_dim_reviews(silver_reviews: DataFrame, dim_movies: DataFrame) -> DataFrame:
    summary = review_summary(silver_reviews).withColumn("__id", movie_id_text())
    matched = summary.join(dim_movies.select(F.col("id_filme").alias("__id"), "sk_movie_id"), "__id")
    keyed = assign_dense_keys(matched.drop("__id", "id_filme"), [F.col("sk_movie_id").asc()], "sk_review_id")
    return enforce_schema(keyed, GOLD["dim_reviews"])


# ---------------------------------------------------------------- bridges
def _movie_keys(dim_movies: DataFrame) -> DataFrame:
    return dim_movies.select(F.col("id_filme").alias("__id"), "sk_movie_id")


def build_bridge_movie_genre(silver_genres: DataFrame, dim_movies: DataFrame, dim_genres: DataFrame) -> DataFrame:
    rows = silver_genres.withColumn("__id", movie_id_text())
    linked = (rows.join(_movie_keys(dim_movies), "__id")
              .join(F.broadcast(dim_genres.select("nome_genero", "sk_genre_id")), "nome_genero"))
    return enforce_schema(collapse_repeats(linked, ["sk_movie_id", "sk_genre_id"], STAMP), GOLD["bridge_movie_genre"])


def build_bridge_movie_person(silver_entities: DataFrame, dim_movies: DataFrame, dim_people: DataFrame) -> DataFrame:
    rows = (silver_entities.filter(F.col("tipo_entidade").isin(list(PERSON_ROLES)))
            .withColumn("__id", movie_id_text())
            .withColumnsRenamed({"nome_entidade": "nome_pessoa", "tipo_entidade": "tipo_pessoa"}))
    linked = (rows.join(_movie_keys(dim_movies), "__id")
              .join(dim_people.select("nome_pessoa", "tipo_pessoa", "sk_person_id"), ["nome_pessoa", "tipo_pessoa"]))
    return enforce_schema(collapse_repeats(linked, ["sk_movie_id", "sk_person_id"], STAMP), GOLD["bridge_movie_person"])


def build_bridge_movie_company(silver_entities: DataFrame, dim_movies: DataFrame, dim_companies: DataFrame) -> DataFrame:
    rows = (silver_entities.filter(F.col("tipo_entidade") == COMPANY_ROLE)
            .withColumn("__id", movie_id_text())
            .withColumnRenamed("nome_entidade", "nome_produtora"))
    linked = (rows.join(_movie_keys(dim_movies), "__id")
              .join(dim_companies.select("nome_produtora", "sk_company_id"), "nome_produtora"))
    return enforce_schema(collapse_repeats(linked, ["sk_movie_id", "sk_company_id"], STAMP), GOLD["bridge_movie_company"])


# ---------------------------------------------------------------- fact
def build_fact(dim_movies: DataFrame, silver_financials: DataFrame, silver_engagement: DataFrame) -> DataFrame:
    """Every movie with its money and engagement measures (NULL where unknown).

    Ids that collide after the integer cast (``7`` and ``07``) give one row per combination;
    the load stamp comes from the financial row, else the engagement row.
    """
    fin = silver_financials.select(movie_id_text().alias("__fid"), "orcamento_usd", "receita_usd", "lucro_usd",
                                   "orcamento_brl", "receita_brl", "lucro_brl", F.col(STAMP).alias("__fts"))
    eng = silver_engagement.select(movie_id_text().alias("__eid"), "popularidade", "nota_media_tmdb",
                                   "qtd_votos_tmdb", "nota_media_imdb", "qtd_votos_imdb", F.col(STAMP).alias("__ets"))
    movies = dim_movies.select("sk_movie_id", "id_filme")
    fact = (movies.join(fin, movies["id_filme"] == fin["__fid"], "left")
            .join(eng, movies["id_filme"] == eng["__eid"], "left")
            .withColumn(STAMP, F.coalesce("__fts", "__ets")))
    return enforce_schema(fact, GOLD["fact_performance"], strict=False)


# ---------------------------------------------------------------- text mart
def render_template(template: str, slots: dict) -> Column:
    """``concat`` of the template's literal text and one column per ``{slot}``; every slot
    column carries its own fallback, so the result is never NULL."""
    parts = re.split(r"\{(\w+)\}", template)
    pieces = [F.lit(p) if i % 2 == 0 else slots[p] for i, p in enumerate(parts) if i % 2 or p]
    return F.concat(*pieces)


def _first_names(pairs: DataFrame, n: int) -> DataFrame:
    """Per movie, the first ``n`` names in ascending order, comma-joined.

    ``row_number() <= n`` is reduced map-side (partial window group limit), so a movie with
    a huge cast never gathers more than ``n`` names per task.
    """
    w = Window.partitionBy("sk_movie_id").orderBy(F.col("nome_pessoa").asc())
    top = pairs.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= n)
    return top.groupBy("sk_movie_id").agg(
        F.array_join(F.array_sort(F.collect_list("nome_pessoa")), ", ").alias("atores"))


def _credited(bridge_person: DataFrame, dim_people: DataFrame, role: str) -> DataFrame:
    """(movie key, name) of one role. Already distinct: bridge pairs are distinct and a name
    has one person key per role, so no extra shuffle is needed to deduplicate."""
    people = dim_people.filter(F.col("tipo_pessoa") == role).select("sk_person_id", "nome_pessoa")
    return bridge_person.select("sk_movie_id", "sk_person_id").join(people, "sk_person_id") \
        .select("sk_movie_id", "nome_pessoa")


def actor_names(bridge_person: DataFrame, dim_people: DataFrame, n: int = MAX_DOCUMENT_ACTORS) -> DataFrame:
    """Per movie key, the first ``n`` distinct actor names ascending, joined by ', '."""
    return _first_names(_credited(bridge_person, dim_people, ACTOR), n)


def director_names(bridge_person: DataFrame, dim_people: DataFrame) -> DataFrame:
    """Per movie key, all distinct director names ascending, joined by ', '."""
    return (_credited(bridge_person, dim_people, DIRECTOR).groupBy("sk_movie_id")
            .agg(F.array_join(F.array_sort(F.collect_set("nome_pessoa")), ", ").alias("diretores")))


def build_context_documents(dim_movies: DataFrame, fact: DataFrame, bridge_person: DataFrame,
                            dim_people: DataFrame, keep_key: bool = False) -> DataFrame:
    """One never-NULL retrieval paragraph per movie row of the dimension, with its key if asked for."""
    actors = actor_names(bridge_person, dim_people)
    directors = director_names(bridge_person, dim_people)
    one_fact = keep_best(fact.select("sk_movie_id", "receita_usd", "orcamento_usd"), ["sk_movie_id"],
                         [F.col("receita_usd").desc_nulls_last(), F.col("orcamento_usd").desc_nulls_last()])
    joined = (dim_movies.select("sk_movie_id", "id_filme", "titulo", "ano_lancamento", "sinopse", STAMP)
              .join(one_fact, "sk_movie_id", "left")
              .join(actors, "sk_movie_id", "left")
              .join(directors, "sk_movie_id", "left"))

    slots = {
        "title": F.coalesce(F.trim("titulo"), F.lit(FALLBACK_TITLE)),
        "year": F.coalesce(F.col("ano_lancamento").cast("string"), F.lit(FALLBACK_YEAR)),
        "revenue": format_money(F.col("receita_usd"), fallback=FALLBACK_MONEY),
        "budget": format_money(F.col("orcamento_usd"), fallback=FALLBACK_MONEY),
        "actors": F.coalesce("atores", F.lit(FALLBACK_ACTORS)),
        "directors": F.coalesce("diretores", F.lit(FALLBACK_DIRECTORS)),
        "synopsis": F.coalesce(F.trim("sinopse"), F.lit(FALLBACK_SYNOPSIS)),
    }
    document = render_template(DOCUMENT_TEMPLATE, slots)
    out = joined.select(F.col("id_filme").alias("movie_id"), F.col("titulo").alias("title"),
                        document.alias("llm_context_document"), STAMP, "sk_movie_id")
    return out if keep_key else enforce_schema(out.drop("sk_movie_id"), GOLD["context_documents"])
