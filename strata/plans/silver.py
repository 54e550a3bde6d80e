"""Silver builders: typed, cleansed snapshots rebuilt in full from the whole raw history.

Each builder is a pure function of raw DataFrames. Cleansing is column expressions only;
survivorship uses ``keep_best`` (map-side reduced per key) and repeats are collapsed with
partial aggregation, so a hot key never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import (
    accept_name,
    canonical_key,
    clean_token,
    convert_currency,
    default_blank,
    lenient_int,
    parse_date,
    parse_money,
    popularity_unless_shifted,
    read_count,
    read_plain_double,
    read_rating,
    repair_text,
    safe_percentage,
    sentinel_clean,
    split_list,
    title_case_token,
    translate_status,
    trim_spaces,
)
from strata.operators.contracts import enforce_schema
from strata.operators.dedup import collapse_repeats, keep_best, keep_latest
from strata.operators.reshape import unpivot_tagged
from strata.operators.timeseries import gap_filled_series
from strata.plans.schemas import SILVER
from strata.plans.vocabulary import (
    CREDIT_ROLES,
    GENRES,
    NO_COMMENT,
    STATUS_FALLBACK,
    STATUS_LABELS,
)
from strata.sources.quotes import quote_day

STAMP = "ingestion_datetime"

INFO_COLUMNS = ["id", "tconst", "title", "original_title", "release_date", "runtime",
                "original_language", "status", "overview", "tagline"]
METRIC_TIES = ["popularity", "vote_average", "vote_count", "averageRating", "numVotes"]
REVIEW_COLUMNS = ["id", "nome", "nota", "comentario"]


# ---------------------------------------------------------------- exchange rate
def last_quote_per_day(quotes: DataFrame) -> DataFrame:
    """The kept quote of each quote day: greatest time text, then newest load, then greater rate."""
    dated = quotes.withColumn("data_cotacao", quote_day("dataHoraCotacao")).filter(F.col("data_cotacao").isNotNull())
    return keep_best(dated, ["data_cotacao"], [F.col("dataHoraCotacao").desc_nulls_last(),
                                               F.col(STAMP).desc_nulls_last(),
                                               F.col("cotacaoCompra").desc_nulls_last()])


def build_fx_daily(quotes: DataFrame, with_source_day: bool = False) -> DataFrame:
    """Gap-free daily buying-rate series at four places, carried forward over gaps.

    The series spans the first to the last kept day; the forward fill runs over one row per
    calendar day, which the calendar bounds, not the number of quotes.
    """
    kept = last_quote_per_day(quotes).select(
        "data_cotacao",
        F.col("cotacaoCompra").try_cast("decimal(18,4)").alias("cotacao_compra"),
        STAMP,
    )
    filled = gap_filled_series(kept, "data_cotacao", ["cotacao_compra", STAMP],
                               observed_flag="filled_from" if with_source_day else None)
    if with_source_day:
        return filled
    return enforce_schema(filled, SILVER["silver_fx_daily"])


def latest_rate(fx_daily: DataFrame) -> Column:
    """The rate of the latest series day as a scalar subquery (NULL when there are no quotes)."""
    return fx_daily.agg(F.max_by("cotacao_compra", "data_cotacao")).scalar()


# ---------------------------------------------------------------- catalogue
def keep_canonical_rows(info: DataFrame) -> DataFrame:
    """One raw catalogue row per canonical work key (``chave``): newest load, then smallest
    id text (NULL last), then the smallest remaining columns, NULL first."""
    keyed = info.withColumn("chave", canonical_key("tconst", "id"))
    order = ([F.col(STAMP).desc_nulls_last(), F.col("id").asc_nulls_last()]
             + [F.col(c).asc_nulls_first() for c in INFO_COLUMNS if c != "id"])
    return keep_best(keyed, ["chave"], order)


def cleanse_movies(rows: DataFrame) -> DataFrame:
    """Typed, cleansed catalogue columns (``chave`` is kept for ordering downstream)."""
    release = parse_date("release_date")
    return rows.select(
        lenient_int("id").alias("id_filme"),
        sentinel_clean("title").alias("titulo"),
        sentinel_clean("original_title").alias("titulo_original"),
        release.alias("data_lancamento"),
        F.year(release).alias("ano_lancamento"),
        lenient_int("runtime").alias("duracao_minutos"),
        sentinel_clean("original_language").alias("idioma_original"),
        translate_status("status", STATUS_LABELS, STATUS_FALLBACK).alias("status_filme"),
        repair_text("overview").alias("sinopse"),
        sentinel_clean("tagline").alias("frase_divulgacao"),
        F.col(STAMP),
        F.col("chave"),
    )


def build_movies(info: DataFrame, keep_key: bool = False) -> DataFrame:
    """One cleansed row per canonical work; losing ids are not remapped."""
    movies = cleanse_movies(keep_canonical_rows(info))
    return movies if keep_key else enforce_schema(movies, SILVER["silver_movies"], strict=False)


# ---------------------------------------------------------------- money
def parse_financials(fin: DataFrame) -> DataFrame:
    return fin.withColumns({"orcamento_usd": parse_money("budget"), "receita_usd": parse_money("revenue")})


def keep_best_financials(fin: DataFrame) -> DataFrame:
    """Per raw id text, the row with the largest parsed revenue, then budget (NULLs last),
    then the newest load, then the smallest raw texts. Whole rows are kept, never merged."""
    parsed = parse_financials(fin)
    return keep_best(parsed, ["id"], [F.col("receita_usd").desc_nulls_last(),
                                      F.col("orcamento_usd").desc_nulls_last(),
                                      F.col(STAMP).desc_nulls_last(),
                                      F.col("revenue").asc_nulls_first(),
                                      F.col("budget").asc_nulls_first()])


def build_financials(fin: DataFrame, rate: Column) -> DataFrame:
    """Per raw id: USD amounts, local-currency amounts at one rate, profit and margin.

    ``rate`` is a scalar column (the latest daily rate, four places). Local profit is the
    difference of the two rounded local amounts; margin divides by revenue.
    """
    best = keep_best_financials(fin)
    budget, revenue = F.col("orcamento_usd"), F.col("receita_usd")
    with_brl = best.select(
        lenient_int("id").alias("id_filme"),
        budget.alias("orcamento_usd"),
        revenue.alias("receita_usd"),
        convert_currency(budget, rate).alias("orcamento_brl"),
        convert_currency(revenue, rate).alias("receita_brl"),
        F.try_subtract(revenue, budget).try_cast("decimal(18,2)").alias("lucro_usd"),
        F.col(STAMP),
    )
    out = with_brl.withColumns({
        "lucro_brl": F.try_subtract("receita_brl", "orcamento_brl").try_cast("decimal(18,2)"),
        "margem_lucro_percentual": safe_percentage(F.col("lucro_usd"), F.col("receita_usd")),
    })
    return enforce_schema(out, SILVER["silver_financials"])


# ---------------------------------------------------------------- engagement
def build_engagement(metrics: DataFrame) -> DataFrame:
    """Per raw id the newest load's metrics (deduplicated before cleaning), with shifted
    popularity nulled, ratings bounded to [0, 10] and vote counts to >= 0."""
    latest = keep_latest(metrics, ["id"], STAMP, METRIC_TIES)
    out = latest.select(
        lenient_int("id").alias("id_filme"),
        popularity_unless_shifted("popularity", "vote_count", "averageRating", "numVotes").alias("popularidade"),
        read_rating("vote_average").alias("nota_media_tmdb"),
        read_count("vote_count").alias("qtd_votos_tmdb"),
        read_rating("averageRating").alias("nota_media_imdb"),
        read_count("numVotes").alias("qtd_votos_imdb"),
        F.col(STAMP),
    )
    return enforce_schema(out, SILVER["silver_engagement"])


# ---------------------------------------------------------------- reviews
def distinct_raw_reviews(reviews: DataFrame, with_history: bool = False) -> DataFrame:
    """Collapse repeated appends into distinct raw reviews (exact text, NULL equals NULL)."""
    if with_history:
        return collapse_repeats(reviews, REVIEW_COLUMNS, STAMP, first_seen="first_seen", loads="loads")
    return collapse_repeats(reviews, REVIEW_COLUMNS, STAMP)


def cleanse_reviews(distinct: DataFrame) -> DataFrame:
    rating = read_plain_double("nota")
    return distinct.select(
        lenient_int("id").alias("id_filme"),
        trim_spaces("nome").alias("nome_usuario"),
        F.when(rating.between(0, 10), rating).alias("nota_usuario"),
        default_blank("comentario", NO_COMMENT).alias("comentario_usuario"),
        F.col(STAMP),
    )


def build_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct user reviews with trimmed names, ratings in [0, 10] and a default comment."""
    return enforce_schema(cleanse_reviews(distinct_raw_reviews(reviews)), SILVER["silver_reviews"])


# ---------------------------------------------------------------- genres and credits
def genre_tokens(credits: DataFrame) -> DataFrame:
    """(movie id, stamp, clean token) for every piece of every genre list; each piece is
    cleaned once inside the array, before the explode."""
    pieces = credits.select(lenient_int("id").alias("id_filme"), STAMP, F.explode(split_list("genres")).alias("piece"))
    return pieces.withColumn("token", clean_token("piece"))


def build_genres(credits: DataFrame) -> DataFrame:
    """Distinct (movie, canonical genre) pairs; complementary credit rows add up."""
    tokens = genre_tokens(credits).filter(F.col("token").isin(list(GENRES)))
    pairs = tokens.select("id_filme", F.col("token").alias("nome_genero"), STAMP)
    return enforce_schema(collapse_repeats(pairs, ["id_filme", "nome_genero"], STAMP), SILVER["silver_genres"])


def credit_lists(credits: DataFrame) -> DataFrame:
    """(movie id, stamp, role, array of raw pieces) for each of the four credit lists, in one
    scan; the movie id is read once per credit row."""
    keyed = credits.withColumn("id_filme", lenient_int("id"))
    long = unpivot_tagged(keyed, ["id_filme", STAMP], CREDIT_ROLES, value_col="names", tag_col="tipo_entidade")
    return long.select("id_filme", STAMP, "tipo_entidade", split_list("names").alias("pieces"))


def credit_tokens(credits: DataFrame) -> DataFrame:
    """(movie id, stamp, role, raw piece) for every piece of the four credit lists."""
    return credit_lists(credits).select("id_filme", STAMP, "tipo_entidade", F.explode("pieces").alias("raw_token"))


def build_entities(credits: DataFrame) -> DataFrame:
    """Distinct (movie, name, role) credits, deduplicated only after splitting.

    Pieces are cleaned inside the lists, so each once. The outer explode keeps Spark from testing
    first whether a list is empty, for which it would clean all pieces twice; its NULLs go with the junk."""
    names = F.explode_outer(F.transform("pieces", title_case_token)).alias("nome_entidade")
    named = credit_lists(credits).select("id_filme", names, "tipo_entidade", STAMP).filter(accept_name("nome_entidade").isNotNull())
    out = collapse_repeats(named, ["id_filme", "nome_entidade", "tipo_entidade"], STAMP)
    return enforce_schema(out, SILVER["silver_entities"])
