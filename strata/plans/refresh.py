"""Upkeep of the gold tables from what a run changed in silver, instead of a full rebuild.

These tables carry the lasting movie keys and name genres, people and companies, so no row changes
because others were added. A run compares silver with the state of the run before, finds the movies
that changed rows reach, and computes anew only theirs. A new exchange rate changes the silver amounts
and so reaches every movie with money; a work whose kept id changes is reached by itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans import gold, silver
from strata.plans.vocabulary import COMPANY_ROLE, PERSON_ROLES, SILVER_TABLES
from strata.session import materialize
from strata.sources.lakehouse import Lakehouse

LAYER = "gold_current"
BUCKETS = 64
MEASURED_BY_ID = ("silver_financials", "silver_engagement", "silver_reviews", "silver_genres", "silver_entities")


def changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` whose rows are not the same in both tables.

    Rows are summed up to one number per key and table, so nothing but these numbers is shuffled.
    """
    digest = F.xxhash64(*[F.struct(c) for c in sorted(after.columns)]).cast("decimal(38,0)")
    signed = after.select(key, digest.alias("digest"), F.lit(1).alias("n")).unionByName(before.select(key, (-digest).alias("digest"), F.lit(-1).alias("n")))
    return signed.groupBy(key).agg(F.sum("digest").alias("digest"), F.sum("n").alias("n")).filter("digest != 0 OR n != 0").select(key)


def gold_rows(works: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows of every gold table for ``works``: cleansed catalogue rows with their ``movie_key``."""
    movies = works.withColumnRenamed("movie_key", "sk_movie_id").withColumn("id_filme", gold.movie_id_text())
    ids = movies.select(F.col("id_filme").alias("id"), "sk_movie_id")

    def of_movies(name: str) -> DataFrame:
        return tables[name].withColumn("id", gold.movie_id_text()).join(ids, "id").drop("id", "id_filme")

    people = of_movies("silver_entities").withColumn("person", F.struct("nome_entidade", "tipo_entidade"))
    credited = people.filter(F.col("tipo_entidade").isin(list(PERSON_ROLES))).select(
        "sk_movie_id", F.col("person").alias("sk_person_id"), F.col("nome_entidade").alias("nome_pessoa"), F.col("tipo_entidade").alias("tipo_pessoa")).distinct()
    fact = gold.build_fact(movies, tables["silver_financials"], tables["silver_engagement"])
    reviews = gold.review_summary(tables["silver_reviews"]).withColumn("id", gold.movie_id_text()).join(ids, "id").drop("id", "id_filme")
    dim_people = credited.select("sk_person_id", "nome_pessoa", "tipo_pessoa").distinct()
    documents = gold.build_context_documents(movies, fact, credited, dim_people, keep_key=True)
    found = {
        "movies": movies,
        "movie_genres": of_movies("silver_genres").select("sk_movie_id", "nome_genero").distinct(),
        "movie_people": credited.drop("sk_person_id"),
        "movie_companies": people.filter(F.col("tipo_entidade") == COMPANY_ROLE).select("sk_movie_id", F.col("nome_entidade").alias("nome_produtora")).distinct(),
        "movie_reviews": reviews,
        "performance": fact,
        "documents": documents,
    }
    return {name: rows.withColumnRenamed("sk_movie_id", "movie_key") for name, rows in found.items()}


def refresh_gold(lake: Lakehouse, info: DataFrame, keys: DataFrame, previous: str = "silver_previous") -> DataFrame:
    """Bring the gold tables up to the stored silver tables; returns the keys of the movies rebuilt.

    ``info`` is the raw catalogue, ``keys`` the table of lasting movie keys, and ``previous`` the layer
    with the silver tables that gold was last refreshed from. The first call builds everything. Movies
    lie in ``BUCKETS`` partitions; those with a rebuilt movie are rewritten, other rows as they are.
    A refresh that was interrupted can be repeated.
    """
    registered = keys.select(F.col("chave").alias("registered"), "movie_key")
    works = silver.build_movies(info, keep_key=True).join(registered, F.col("chave").eqNullSafe(F.col("registered"))).drop("chave", "registered")
    works = materialize(works)
    now = {name: lake.read("silver", table) for name, table in SILVER_TABLES.items()}
    if lake.exists(LAYER, "documents"):
        stored = lake.read(LAYER, "movies").drop("bucket")
        own = changed_keys(stored, works.withColumn("id_filme", gold.movie_id_text()), "movie_key")
        ids = reduce(DataFrame.union, [changed_keys(lake.read(previous, SILVER_TABLES[name]), now[name], "id_filme") for name in MEASURED_BY_ID]).distinct()
        reached = materialize(own.union(works.join(ids, "id_filme").select("movie_key")).distinct())
    else:
        reached = works.select("movie_key")
    bucket = F.pmod("movie_key", F.lit(BUCKETS)).cast("int").alias("bucket")
    touched = reached.select(bucket).distinct()
    rebuilt = gold_rows(works.join(reached, "movie_key", "left_semi"), now)
    for name, rows in rebuilt.items():
        rows = rows.select("*", bucket)
        if lake.exists(LAYER, name):
            # Rows of other movies in the same partitions.
            rest = lake.read(LAYER, name).join(F.broadcast(touched), "bucket", "left_semi").join(reached, "movie_key", "left_anti")
            rows = materialize(rows.unionByName(rest))
        lake.replace_partitions(rows.repartition(BUCKETS, "bucket"), LAYER, name, "bucket", touched)
    return reached
