"""Reports for the people who curate the catalogue and review a daily run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import canonical_key, lenient_int
from strata.operators.dedup import keep_best
from strata.plans import silver

STAMP = "ingestion_datetime"

# Columns that identify a row of each silver table; the others are identified by their whole rows.
SILVER_KEYS = {
    "silver_fx_daily": ["data_cotacao"],
    "silver_movies": ["id_filme"],
    "silver_financials": ["id_filme"],
    "silver_engagement": ["id_filme"],
}

# Every key reference of the gold star schema: table, key column, table that defines the key.
GOLD_REFERENCES = (
    ("dim_reviews", "sk_movie_id", "dim_movies"),
    ("bridge_movie_genre", "sk_movie_id", "dim_movies"),
    ("bridge_movie_person", "sk_movie_id", "dim_movies"),
    ("bridge_movie_company", "sk_movie_id", "dim_movies"),
    ("fact_performance", "sk_movie_id", "dim_movies"),
    ("bridge_movie_genre", "sk_genre_id", "dim_genres"),
    ("bridge_movie_person", "sk_person_id", "dim_people"),
    ("bridge_movie_company", "sk_company_id", "dim_companies"),
)


def _stacked(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _total(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


# ---------------------------------------------------------------- catalogue curation
def genre_cooccurrence(bridge_movie_genre: DataFrame, dim_genres: DataFrame) -> DataFrame:
    """For each two genres that label a movie together, how many movies they do.

    Movies with the same set of genres are counted first, so pairs are made once per set. A set
    is no larger than the fixed genre vocabulary.
    """
    named = bridge_movie_genre.join(dim_genres.select("sk_genre_id", "nome_genero"), "sk_genre_id")
    sets = named.groupBy("sk_movie_id").agg(F.array_sort(F.collect_set("nome_genero")).alias("genres"))
    counted = sets.groupBy("genres").agg(F.count(F.lit(1)).alias("movies"))
    pairs = F.flatten(F.transform("genres", lambda a, i: F.transform(
        F.slice("genres", i + 2, F.size("genres")), lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")))))
    return counted.select("movies", F.inline(pairs)).groupBy("genre_a", "genre_b").agg(F.sum("movies").alias("movies"))


def suspected_duplicate_works(dim_movies: DataFrame) -> DataFrame:
    """Movies that share title and release year with others, although no universal id joins them.

    Titles are compared in lower case, runs of spaces as one. ``group_key`` is the smallest movie
    key of the group.
    """
    movies = dim_movies.filter(F.col("titulo").isNotNull() & F.col("ano_lancamento").isNotNull()).select(
        "sk_movie_id", "id_filme", "titulo", "ano_lancamento", F.lower(F.regexp_replace("titulo", " +", " ")).alias("__title"))
    groups = movies.groupBy("__title", "ano_lancamento").agg(
        F.min("sk_movie_id").alias("group_key"), F.count(F.lit(1)).alias("group_size")).filter("group_size > 1")
    return movies.join(groups, ["__title", "ano_lancamento"]).select(
        "sk_movie_id", "id_filme", "titulo", "ano_lancamento", "group_key", "group_size")


def dropped_id_impact(info: DataFrame, movies: DataFrame, reviews: DataFrame, entities: DataFrame,
                      financials: DataFrame) -> DataFrame:
    """Local ids that the catalogue drops because it keeps one row per work, and what hangs on them.

    ``movies`` are the kept rows with their work key (``chave``). Reviews, credits and revenue are
    those of the dropped id, which the gold tables no longer reach.
    """
    ids = info.select(canonical_key("tconst", "id").alias("chave"), lenient_int("id").alias("id_filme")).dropna().distinct()
    dropped = ids.join(movies.select("id_filme").dropna().distinct(), "id_filme", "left_anti")
    kept = movies.select("chave", F.col("id_filme").alias("kept_id_filme"))
    per_id = [reviews.groupBy("id_filme").agg(F.count(F.lit(1)).alias("reviews")),
              entities.groupBy("id_filme").agg(F.count(F.lit(1)).alias("credits")),
              financials.groupBy("id_filme").agg(F.sum("receita_usd").cast("decimal(28,2)").alias("receita_usd"))]
    out = dropped.join(kept, "chave", "left")
    for amounts in per_id:
        out = out.join(amounts, "id_filme", "left")
    return out.select("chave", "id_filme", "kept_id_filme", F.coalesce("reviews", F.lit(0)).alias("reviews"),
                      F.coalesce("credits", F.lit(0)).alias("credits"), "receita_usd")


def movie_version_history(info: DataFrame) -> DataFrame:
    """Every version of each work with the time it was valid; the current one has no end.

    A load that repeats a work unchanged adds no version, and one without the work ends none. A
    work has at most one row per load, so its history is short.
    """
    keyed = info.withColumn("chave", canonical_key("tconst", "id"))
    order = [F.col("id").asc_nulls_last()] + [F.col(c).asc_nulls_first() for c in silver.INFO_COLUMNS if c != "id"]
    loads = silver.cleanse_movies(keep_best(keyed, ["chave", STAMP], order))
    columns = [c for c in loads.columns if c not in ("chave", STAMP)]
    in_time = Window.partitionBy("chave").orderBy(STAMP)
    content = F.struct(*columns)
    changed = loads.withColumns({"__first": F.row_number().over(in_time) == 1, "__before": F.lag(content).over(in_time)}).filter(
        F.col("__first") | ~content.eqNullSafe(F.col("__before")))
    return changed.select("chave", F.row_number().over(in_time).alias("versao"), *columns, F.col(STAMP).alias("valid_from"),
                          F.lead(STAMP).over(in_time).alias("valid_to"))


# ---------------------------------------------------------------- reviews
def review_burst_report(reviews: DataFrame, multiple: int = 3, trailing_loads: int = 7) -> DataFrame:
    """Movies whose new reviews in one load exceed ``multiple`` times their average over the loads before.

    A review is new in the first load that holds it. Loads without new reviews of a movie count as
    zero in its average. The first load has nothing to compare with and is never reported.
    """
    # One row per load, so numbering them in one task is cheap.
    loads = reviews.select(STAMP).distinct().withColumn("load", F.row_number().over(Window.orderBy(STAMP)))
    first_seen = reviews.groupBy(*silver.REVIEW_COLUMNS).agg(F.min(STAMP).alias(STAMP))
    new = first_seen.withColumn("id_filme", lenient_int("id")).filter(F.col("id_filme").isNotNull()).groupBy(
        "id_filme", STAMP).agg(F.count(F.lit(1)).alias("new_reviews"))
    before = Window.partitionBy("id_filme").orderBy("load").rangeBetween(-trailing_loads, -1)
    counted = new.join(loads, STAMP).withColumns({
        "__earlier": F.coalesce(F.sum("new_reviews").over(before), F.lit(0)),
        "__loads": F.least(F.col("load") - 1, F.lit(trailing_loads)),
    })
    burst = (F.col("load") > 1) & (F.col("new_reviews") * F.col("__loads") > multiple * F.col("__earlier"))
    return counted.filter(burst).select("id_filme", STAMP, "new_reviews", (F.col("__earlier") / F.col("__loads")).alias("trailing_avg"))


# ---------------------------------------------------------------- review of a run
def gold_key_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per key reference of the star schema: rows, rows whose key leads nowhere, and keys never used."""
    parts = []
    for child, key, parent in GOLD_REFERENCES:
        used = tables[child].groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("rows"))
        known = tables[parent].select(F.col(key).alias("key"), F.lit(True).alias("known")).distinct()
        parts.append(used.join(known, "key", "full").agg(
            _total("rows").alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("rows"))), F.lit(0)).alias("orphan_rows"),
            F.count_if(F.col("rows").isNull()).alias("unused_keys"),
        ).select(F.lit(child).alias("child_table"), F.lit(key).alias("key_column"), F.lit(parent).alias("parent_table"),
                 "child_rows", "orphan_rows", "unused_keys"))
    return _stacked(parts)


def change_report(before: Mapping[str, DataFrame], now: Mapping[str, DataFrame]) -> DataFrame:
    """Rows added, removed and changed per table between two snapshots, load stamps aside.

    Equal rows cancel out one for one. Of the rows then left under one key, as many as both
    snapshots have are changed; the rest are added or removed.
    """
    parts = []
    for name, current in now.items():
        columns = [c for c in current.columns if c != STAMP]
        sides = before[name].select(*columns, F.lit(1).alias("__p"), F.lit(0).alias("__c")).unionByName(
            current.select(*columns, F.lit(0).alias("__p"), F.lit(1).alias("__c")))
        rows = sides.groupBy(*columns).agg(F.sum("__p").alias("__p"), F.sum("__c").alias("__c"))
        equal = F.least("__p", "__c")
        keys = rows.groupBy(*SILVER_KEYS.get(name, columns)).agg(
            F.sum("__p").alias("__rows_before"), F.sum("__c").alias("__rows_now"),
            F.sum(F.col("__p") - equal).alias("__old"), F.sum(F.col("__c") - equal).alias("__new"))
        keys = keys.withColumns({
            "__added": F.greatest(F.col("__new") - F.col("__old"), F.lit(0)),
            "__removed": F.greatest(F.col("__old") - F.col("__new"), F.lit(0)),
            "__changed": F.least("__old", "__new"),
        })
        totals = [_total(f"__{c}").alias(c) for c in ("rows_before", "rows_now", "added", "removed", "changed")]
        parts.append(keys.agg(*totals).select(F.lit(name).alias("table_name"), "rows_before", "rows_now", "added", "removed", "changed"))
    return _stacked(parts)


# ---------------------------------------------------------------- revenue
CUBE = ("ano_lancamento", "nome_genero", "nome_produtora")


def revenue_cube(dim_movies: DataFrame, fact: DataFrame, bridge_genre: DataFrame, dim_genres: DataFrame,
                 bridge_company: DataFrame, dim_companies: DataFrame) -> DataFrame:
    """Movies and revenue by year, genre and company, with the subtotals of every choice among them.

    A movie is listed once under each of its genres and once under none, for the subtotals over all
    genres; likewise for companies and the year. So it is in every row at most once, and plain counts
    and sums are exact although a movie has several genres. A movie without a value counts under NULL.
    """
    revenue = fact.groupBy("sk_movie_id").agg(F.sum("receita_usd").cast("decimal(28,2)").alias("receita_usd"))
    movies = dim_movies.select("sk_movie_id", "ano_lancamento").join(revenue, "sk_movie_id", "left")

    def listed(links: DataFrame, names: DataFrame, key: str, name: str) -> DataFrame:
        own = dim_movies.select("sk_movie_id").join(links.join(names, key).select("sk_movie_id", name).distinct(), "sk_movie_id", "left")
        return own.withColumn(f"by_{name}", F.lit(True)).unionByName(
            dim_movies.select("sk_movie_id", F.lit(None).cast("string").alias(name), F.lit(False).alias(f"by_{name}")))

    entries = (movies.join(listed(bridge_genre, dim_genres, "sk_genre_id", "nome_genero"), "sk_movie_id")
               .join(listed(bridge_company, dim_companies, "sk_company_id", "nome_produtora"), "sk_movie_id")
               .withColumn("by_ano_lancamento", F.explode(F.array(F.lit(True), F.lit(False)))))
    entries = entries.withColumn("ano_lancamento", F.when(F.col("by_ano_lancamento"), F.col("ano_lancamento")))
    totals = entries.groupBy(*[f"by_{c}" for c in CUBE], *CUBE).agg(F.count(F.lit(1)).alias("movies"), F.sum("receita_usd").cast("decimal(28,2)").alias("receita_usd"))
    grouped_by = F.concat_ws(",", *[F.when(F.col(f"by_{c}"), F.lit(c)) for c in CUBE])
    return totals.select(grouped_by.alias("grouped_by"), *CUBE, "movies", "receita_usd")
