"""Collaboration and identity networks of the catalogue, and sketch-based summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import lenient_int, sentinel_clean
from strata.operators.graph import bipartite_components, bipartite_hops
from strata.plans.vocabulary import ACTOR, DIRECTOR
from strata.session import materialize


def work_id_components(info: DataFrame) -> DataFrame:
    """Local ids grouped into works by following shared universal ids transitively."""
    rows = info.select(lenient_int("id").alias("id_filme"), sentinel_clean("tconst").alias("tconst"))
    ids = rows.select("id_filme").filter(F.col("id_filme").isNotNull()).distinct()
    linked = bipartite_components(rows, "id_filme", "tconst")
    labels = ids.join(linked, "id_filme", "left").withColumn("component", F.coalesce("component", "id_filme"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("id_filme", F.col("component").cast("int"), "component_size")


def _actor_credits(bridge_person: DataFrame, dim_people: DataFrame) -> DataFrame:
    actors = dim_people.filter(F.col("tipo_pessoa") == ACTOR).select("sk_person_id", "nome_pessoa")
    return bridge_person.select("sk_movie_id", "sk_person_id").join(actors, "sk_person_id")


def cast_collaboration_components(bridge_person: DataFrame, dim_people: DataFrame) -> DataFrame:
    """Actors connected through chains of shared movies, with the component's smallest key and size."""
    labels = bipartite_components(_actor_credits(bridge_person, dim_people), "sk_person_id", "sk_movie_id")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("sk_person_id", "component", "component_size")


def degrees_from_top_actor(bridge_person: DataFrame, dim_people: DataFrame) -> DataFrame:
    """Fewest shared-movie links from the most-credited actor to every reachable actor."""
    credits = _actor_credits(bridge_person, dim_people)
    counts = credits.groupBy("sk_person_id", "nome_pessoa").agg(F.count(F.lit(1)).alias("__credits"))
    source = counts.orderBy(F.col("__credits").desc(), F.col("nome_pessoa").asc(), F.col("sk_person_id").asc()).limit(1)
    hops = bipartite_hops(credits, "sk_person_id", "sk_movie_id", source.select("sk_person_id"))
    names = credits.select("sk_person_id", "nome_pessoa").distinct()
    return hops.join(names, "sk_person_id").select("sk_person_id", "nome_pessoa", F.col("hops").cast("int"))


def top_director_actor_pairs(bridge_person: DataFrame, dim_people: DataFrame, k: int = 20) -> DataFrame:
    """The k (director, actor) name pairs sharing the most movies, found without listing all pairs.

    The pairs of the k busiest directors come first. If the k-th best of them shares T movies, the
    answer only holds pairs that share at least T, and so only people with at least T movies: their
    credits are paired in a second and last pass.
    """
    people = dim_people.filter(F.col("tipo_pessoa").isin(ACTOR, DIRECTOR)).select("sk_person_id", "nome_pessoa", "tipo_pessoa")
    credits = (bridge_person.select("sk_movie_id", "sk_person_id").join(people, "sk_person_id")
               .select("sk_movie_id", "nome_pessoa", "tipo_pessoa").distinct())
    per_name = credits.groupBy("nome_pessoa", "tipo_pessoa").agg(F.count(F.lit(1)).alias("__movies"))
    credits = materialize(credits.join(per_name, ["nome_pessoa", "tipo_pessoa"]))
    directors = credits.filter(F.col("tipo_pessoa") == DIRECTOR).withColumnRenamed("nome_pessoa", "director").drop("tipo_pessoa")
    actors = credits.filter(F.col("tipo_pessoa") == ACTOR).withColumnRenamed("nome_pessoa", "actor").drop("tipo_pessoa")

    def best_pairs(directors: DataFrame, actors: DataFrame) -> DataFrame:
        pairs = directors.drop("__movies").join(actors.drop("__movies"), "sk_movie_id").groupBy("director", "actor").agg(
            F.count(F.lit(1)).alias("movies"))
        return pairs.orderBy(F.col("movies").desc(), "director", "actor").limit(k)

    busiest = directors.select("director", "__movies").distinct().orderBy(F.col("__movies").desc(), "director").limit(k)
    # ``busiest`` holds k names.
    found = best_pairs(directors.join(F.broadcast(busiest.select("director")), "director", "left_semi"), actors).agg(
        F.count(F.lit(1)).alias("pairs"), F.min("movies").alias("fewest")).first()
    fewest = found.fewest if found.pairs == k else 1
    return best_pairs(directors.filter(F.col("__movies") >= fewest), actors.filter(F.col("__movies") >= fewest))


def approx_distinct_reviewers(silver_reviews: DataFrame, log_size: int = 13) -> DataFrame:
    """Distinct reviewers per movie from HyperLogLog sketches merged map-side.

    A sketch has at most ``2 ** log_size`` cells (about 1% error) and stays a short list for movies
    with few reviewers. Names get a prefix because sketches pass over empty texts.
    """
    name = F.concat(F.lit("="), F.col("nome_usuario"))
    return silver_reviews.filter(F.col("id_filme").isNotNull()).groupBy("id_filme").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(name, log_size)).alias("reviewers_est"))


def approx_rating_median(silver_reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median user rating per movie from mergeable quantile sketches (a value of the data)."""
    rated = silver_reviews.filter(F.col("id_filme").isNotNull() & F.col("nota_usuario").isNotNull())
    return rated.groupBy("id_filme").agg(F.percentile_approx("nota_usuario", 0.5, accuracy).alias("median_est"))


def frequent_actors(bridge_person: DataFrame, dim_people: DataFrame, support: float = 0.001) -> DataFrame:
    """Actors credited on at least ``support`` of all actor credits.

    Counts come from a partial aggregate per actor (a few bytes per actor per task), and the
    total from a scalar subquery, so the answer is exact and never gathers credits in one place.
    """
    credits = _actor_credits(bridge_person, dim_people)
    total = credits.agg(F.count(F.lit(1))).scalar()
    counts = credits.groupBy("nome_pessoa").agg(F.count(F.lit(1)).alias("credits_est"))
    return counts.filter(F.col("credits_est") >= F.lit(support) * total)

