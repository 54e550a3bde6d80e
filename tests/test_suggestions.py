"""Suggested ratings and genres are better than guessing on rows the models have not seen."""

from __future__ import annotations

import random

from strata.plans.suggestions import predict_ratings, suggest_genres

REVIEWS = "id_filme int, nome_usuario string, nota_usuario double, comentario_usuario string"


def test_ratings_follow_words_and_movie(spark):
    # Made-up reviews: the words tell the rating, movie 3 is liked by all.
    pick = random.Random(1)
    rows = []
    for i in range(1500):
        word, rating = pick.choice([("awful", 1.0), ("dull", 4.0), ("great", 9.0)])
        movie = pick.randrange(6)
        text = " ".join([word, *pick.choices(["plot", "cast", "music", "scene", "end"], k=4)])
        rows.append((movie, f"user {i % 400}", min(rating + (movie == 3), 10.0), text))
    rows += [(1, "a", None, "AWFUL plot!"), (1, "b", None, "great music"), (3, None, None, None), (None, None, None, "dull")]
    result = {r.comentario_usuario: r for r in predict_ratings(spark.createDataFrame(rows, REVIEWS)).collect()}
    assert len(result) == 4 and all(0 <= r.predicted_rating <= 10 for r in result.values())
    assert result["AWFUL plot!"].predicted_rating < 3 < 7 < result["great music"].predicted_rating
    assert result["dull"].model_error < 0.5 * result["dull"].mean_error


def test_no_ratings_give_no_predictions(spark):
    assert predict_ratings(spark.createDataFrame([(1, "a", None, "fine")], REVIEWS)).count() == 0
    assert predict_ratings(spark.createDataFrame([], REVIEWS)).count() == 0


def test_genres_follow_the_synopsis(spark):
    # Made-up synopses: each genre has words of its own among common ones.
    pick = random.Random(2)
    own = {"Comedy": ["joke", "clown", "laugh"], "Crime": ["heist", "police", "murder"], "Drama": ["tears", "family", "loss"]}
    movies, genres = [], []
    for i in range(600):
        genre = pick.choice(list(own))
        movies.append((i, f"Movie {i}", " ".join(pick.choices(own[genre], k=3) + pick.choices(["man", "town", "day"], k=5))))
        genres.append((i, genre))
    movies += [(900, "Untitled", "A clown and a joke in town"), (901, "Untitled", "Murder! The police"), (902, None, None), (None, "x", "joke")]
    got = suggest_genres(spark.createDataFrame(movies, "id_filme int, titulo string, sinopse string"),
                         spark.createDataFrame(genres, "id_filme int, nome_genero string")).collect()
    assert {(r.id_filme, r.genre) for r in got if r.probability > 0.5} == {(900, "Comedy"), (901, "Crime")}
    assert got[0].top_accuracy > 0.9 > 0.6 > got[0].usual_accuracy
    none = spark.createDataFrame([], "id_filme int, nome_genero string")
    assert suggest_genres(spark.createDataFrame(movies, "id_filme int, titulo string, sinopse string"), none).count() == 0
