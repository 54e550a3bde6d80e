"""Models that fill gaps of the catalogue: ratings of unrated reviews and genres of movies without any.

Texts become counts of hashed words, so a model has a fixed size however many words there are, and
Spark sums gradients or counts over the executors. Each model is measured on rows kept out of its
training before its suggestions are returned.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.plans.vocabulary import GENRES, NO_COMMENT

HASHED_WORDS = 1 << 16
HELD_OUT_SHARE = 10


def words(*texts: Column) -> Column:
    """All lower-cased words of the texts; none where they are NULL or hold no letter or digit."""
    joined = F.lower(F.concat_ws(" ", *texts))
    return F.filter(F.split(joined, r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _held_out(*columns: str) -> Column:
    """One row in ``HELD_OUT_SHARE``, chosen by content, so that reruns and repeated rows agree."""
    return F.pmod(F.xxhash64(*columns), F.lit(HELD_OUT_SHARE)) == 0


def predict_ratings(reviews: DataFrame, penalty: float = 0.02) -> DataFrame:
    """Ratings from 0 to 10 for the reviews that have none, learnt from those that do.

    ``reviews`` are silver reviews. The rating is a sum of weights for the words of the comment, the
    movie and the reviewer, fitted by least squares with ``penalty`` on large weights. ``model_error``
    and ``mean_error`` are the root mean square errors, on held-out reviews, of the model and of always
    guessing the mean; the mean is predicted where the model doesn't beat it. No rated review gives no row.
    """
    comment = F.when(F.col("comentario_usuario") != NO_COMMENT, F.col("comentario_usuario"))
    about = F.array_compact(F.array(F.concat(F.lit("movie "), F.col("id_filme").cast("string")),
                                    F.concat(F.lit("reviewer "), F.col("nome_usuario"))))
    rows = reviews.select("id_filme", "nome_usuario", "comentario_usuario", F.col("nota_usuario").cast("double").alias("rating"),
                          F.concat(about, words(comment)).alias("terms"))
    rows = HashingTF(inputCol="terms", outputCol="features", numFeatures=HASHED_WORDS, binary=True).transform(rows).drop("terms")
    held = _held_out("id_filme", "nome_usuario", "comentario_usuario")
    rated, unrated = rows.filter("rating is not null"), rows.filter("rating is null")
    training = rated.filter(~held)
    mean = training.agg(F.avg("rating")).first()[0]
    if mean is None:
        return _rated(unrated.filter("false"), F.lit(None), F.lit(None), F.lit(None))
    model = LinearRegression(labelCol="rating", regParam=penalty, standardization=False, solver="l-bfgs", maxIter=50).fit(training)
    guess = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(10.0))
    errors = model.transform(rated.filter(held)).agg(F.sqrt(F.avg((guess - F.col("rating")) ** 2)), F.sqrt(F.avg((F.lit(mean) - F.col("rating")) ** 2))).first()
    better = errors[0] is not None and errors[0] < errors[1]
    return _rated(model.transform(unrated), guess if better else F.lit(mean), F.lit(errors[0]), F.lit(errors[1]))


def _rated(rows: DataFrame, rating: Column, model_error: Column, mean_error: Column) -> DataFrame:
    return rows.select("id_filme", "nome_usuario", "comentario_usuario", F.round(rating.cast("double"), 2).alias("predicted_rating"),
                       model_error.cast("double").alias("model_error"), mean_error.cast("double").alias("mean_error"))


def suggest_genres(movies: DataFrame, genres: DataFrame, at_least: float = 0.2) -> DataFrame:
    """Genres for the silver ``movies`` that have none, from the words of their title and synopsis.

    Every genre of a catalogued movie counts that movie's words (naive Bayes). A movie gets its most
    probable genre, and further ones that reach the probability ``at_least``, best first. Movies
    without any word get none. ``top_accuracy`` is the share of held-out movies whose most probable
    genre is one of theirs, ``usual_accuracy`` that of always naming the most common genre.
    """
    texts = movies.filter("id_filme is not null").select("id_filme", "titulo", words(F.col("titulo"), F.col("sinopse")).alias("terms")).filter(F.size("terms") > 0)
    rows = HashingTF(inputCol="terms", outputCol="features", numFeatures=HASHED_WORDS).transform(texts).drop("terms")
    known = genres.filter(F.col("id_filme").isNotNull() & F.col("nome_genero").isin(list(GENRES))).select("id_filme", "nome_genero").distinct()
    labelled = rows.join(known, "id_filme")
    training = labelled.filter(~_held_out("id_filme"))
    # At most one row per genre of the fixed list. The model numbers only genres that it was trained on.
    learnt = [r.nome_genero for r in training.groupBy("nome_genero").count().orderBy(F.col("count").desc(), "nome_genero").collect()]
    if not learnt:
        return rows.select("id_filme", "titulo", F.lit("").alias("genre"), *[F.lit(0.0).alias(c) for c in ("probability", "top_accuracy", "usual_accuracy")]).filter("false")
    names = F.array(*[F.lit(g) for g in learnt])
    model = NaiveBayes(smoothing=0.1).fit(training.withColumn("label", (F.array_position(names, F.col("nome_genero")) - 1).cast("double")))
    tested = (model.transform(labelled.filter(_held_out("id_filme"))).groupBy("id_filme", "titulo")
              .agg(F.max((F.get(names, F.col("prediction").cast("int")) == F.col("nome_genero")).cast("int")).alias("top"),
                   F.max((F.col("nome_genero") == learnt[0]).cast("int")).alias("usual")))
    top, common = tested.agg(F.avg("top"), F.avg("usual")).first()
    scored = model.transform(rows.join(known, "id_filme", "left_anti")).select("id_filme", "titulo", F.posexplode(vector_to_array("probability")).alias("place", "probability"))
    best = F.max("probability").over(Window.partitionBy("id_filme", "titulo"))
    chosen = scored.withColumn("best", best).filter((F.col("probability") == F.col("best")) | (F.col("probability") >= at_least))
    return chosen.select("id_filme", "titulo", F.get(names, F.col("place")).alias("genre"), F.round("probability", 4).alias("probability"),
                         F.lit(top).cast("double").alias("top_accuracy"), F.lit(common).cast("double").alias("usual_accuracy"))
