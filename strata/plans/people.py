"""Questions about the people behind the movies: doubtful spellings, and influence through shared casts."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans.vocabulary import ACTOR
from strata.session import materialize

DAMPING = 0.85
MOST_EDITS = 2
LETTERS_PER_EDIT = 5


def _shortened_spellings(names: DataFrame) -> DataFrame:
    """Each ``name`` with every spelling, as ``short``, that lacks up to ``edits`` (1 or 2) of its letters.

    ``i`` and ``j`` are the places of the letters left out, 0 for none.
    """
    size = F.length("name")
    first = F.explode(F.sequence(F.lit(0), F.when(F.col("edits") > 1, size - 1).otherwise(0)))
    second = F.explode(F.sequence(F.when(F.col("i") == 0, 0).otherwise(F.col("i") + 1), size))
    places = names.select("name", first.alias("i")).select("name", "i", second.alias("j"))
    short = F.concat(F.expr("substring(name, 1, i - 1)"), F.expr("substring(name, i + 1, j - i - 1)"), F.expr("substring(name, j + 1)"))
    return places.select("name", F.xxhash64(short).alias("short"))


def name_variants(dim_people: DataFrame, bridge_person: DataFrame) -> DataFrame:
    """Pairs of names at most two letters apart, one in five of the shorter name, with their movies.

    Two names that few edits apart have a spelling in common once as many letters are left out of each.
    So names meet in an index of their shortened spellings, and no name is held against all others.
    """
    # A name of 20 letters has about 200 shortened spellings, so few names are work for many tasks.
    partitions = int(dim_people.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = dim_people.select(F.col("nome_pessoa").alias("name")).repartition(partitions, "name").distinct()
    edits = F.least(F.floor(F.length("name") / LETTERS_PER_EDIT), F.lit(MOST_EDITS))
    entries = _shortened_spellings(names.withColumn("edits", edits).filter("edits > 0"))
    # The index is far larger than the table of names that Spark judges its size by, so it must not be broadcast.
    met = (entries.toDF("name_a", "short").hint("merge").join(entries.toDF("name_b", "short"), "short")
           .filter("name_a < name_b").select("name_a", "name_b").distinct())
    allowed = F.least(F.floor(F.least(F.length("name_a"), F.length("name_b")) / LETTERS_PER_EDIT), F.lit(MOST_EDITS))
    pairs = materialize(met.withColumn("distance", F.levenshtein("name_a", "name_b")).filter(F.col("distance") <= allowed))

    credits = bridge_person.join(dim_people.select("sk_person_id", "nome_pessoa"), "sk_person_id").select(F.col("nome_pessoa").alias("name"), "sk_movie_id").distinct()
    named = pairs.select(F.col("name_a").alias("name")).union(pairs.select("name_b")).distinct()
    credits = materialize(credits.join(named, "name", "left_semi"))
    counts = credits.groupBy("name").agg(F.count(F.lit(1)).alias("movies"))
    shared = (pairs.join(credits.toDF("name_a", "sk_movie_id"), "name_a").join(credits.toDF("name_b", "sk_movie_id"), ["name_b", "sk_movie_id"])
              .groupBy("name_a", "name_b").agg(F.count(F.lit(1)).alias("movies_shared")))
    joined = (pairs.join(counts.toDF("name_a", "movies_a"), "name_a", "left").join(counts.toDF("name_b", "movies_b"), "name_b", "left")
              .join(shared, ["name_a", "name_b"], "left"))
    return joined.select("name_a", "name_b", "distance", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("movies_a", "movies_b", "movies_shared")])


def cast_influence(dim_people: DataFrame, bridge_person: DataFrame, fact: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Actors by how closely shared casts tie them to movies with high revenue.

    Movies start with their share of all revenue. Score passes from movies to their actors and back, in
    equal parts, damped at each step, until no actor's score still grows by more than ``tolerance`` of
    itself in a round. Scores only grow, so an actor reached late is not missed. Links are used
    as they are; pairs of actors are never listed.
    """
    actors = dim_people.filter(F.col("tipo_pessoa") == ACTOR).select("sk_person_id", "nome_pessoa")
    # Every round moves all links, so these hold the two keys only; sizes are kept with movies and actors.
    links = materialize(bridge_person.select("sk_movie_id", "sk_person_id").join(actors.select("sk_person_id"), "sk_person_id"))
    casts, roles = (links.groupBy(side).agg(F.count(F.lit(1)).alias(name)) for side, name in (("sk_movie_id", "cast_size"), ("sk_person_id", "roles")))
    revenue = fact.groupBy("sk_movie_id").agg(F.coalesce(F.max("receita_usd"), F.lit(0)).cast("double").alias("revenue"))
    movies = casts.join(revenue, "sk_movie_id", "left").withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
    total = movies.agg(F.sum("revenue")).scalar()
    start = materialize(movies.select("sk_movie_id", "cast_size", F.when(total > 0, (1 - DAMPING) * F.col("revenue") / total).otherwise(0.0).alias("start")))

    def passed_on(scores: DataFrame, side: str, size: str, other: str) -> DataFrame:
        shares = scores.select(side, (F.col("score") / F.col(size)).alias("share"))
        return links.join(shares, side).groupBy(other).agg((DAMPING * F.sum("share")).alias("score"))

    first = passed_on(start.withColumnRenamed("start", "score"), "sk_movie_id", "cast_size", "sk_person_id")
    scores = materialize(first.join(roles, "sk_person_id"))
    for _ in itertools.count():
        passed = passed_on(scores, "sk_person_id", "roles", "sk_movie_id")
        movie_scores = start.join(passed, "sk_movie_id").withColumn("score", F.col("start") + F.col("score"))
        new = passed_on(movie_scores, "sk_movie_id", "cast_size", "sk_person_id")
        new = materialize(new.join(scores.withColumnRenamed("score", "before"), "sk_person_id"))
        settled = new.filter(F.col("score") - F.col("before") > tolerance * F.col("score")).isEmpty()
        scores = new.drop("before")
        if settled:
            break
    return scores.join(actors, "sk_person_id").select("sk_person_id", "nome_pessoa", F.col("score").alias("influence"))
