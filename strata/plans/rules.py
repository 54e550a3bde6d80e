"""Rule tables: every distinct raw value of a feed column next to what a cleansing rule
makes of it. They document and audit each rule over the whole feed; distinct values are
found with a partial aggregate, so repeated values are combined before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import (
    canonical_key,
    clean_token,
    lenient_int,
    normalize_name,
    parse_date,
    parse_money,
    popularity_unless_shifted,
    read_count,
    read_rating,
    repair_text,
    sentinel_clean,
    split_list,
    translate_status,
)
from strata.operators.dedup import keep_latest
from strata.plans import silver
from strata.plans.vocabulary import CREDIT_ROLES, GENRES, STATUS_FALLBACK, STATUS_LABELS

STAMP = "ingestion_datetime"


def distinct_values(df: DataFrame, *columns: str) -> DataFrame:
    """Distinct texts over one or more columns, NULL kept once, as column ``raw``."""
    out = None
    for c in columns:
        part = df.select(F.col(c).alias("raw"))
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def null_sentinels(info: DataFrame) -> DataFrame:
    return distinct_values(info, "title").select("raw", sentinel_clean("raw").alias("cleaned"))


def translate_category(info: DataFrame) -> DataFrame:
    return distinct_values(info, "status").select(
        "raw", translate_status("raw", STATUS_LABELS, STATUS_FALLBACK).alias("status_filme"))


def parse_dates(info: DataFrame) -> DataFrame:
    parsed = parse_date("raw")
    return distinct_values(info, "release_date").select(
        "raw", parsed.alias("data_lancamento"), F.year(parsed).alias("ano_lancamento"))


def repair_synopses(info: DataFrame) -> DataFrame:
    return distinct_values(info, "overview").select("raw", repair_text("raw").alias("sinopse"))


def parse_amounts(financials: DataFrame) -> DataFrame:
    return distinct_values(financials, "budget", "revenue").select("raw", parse_money("raw").alias("amount_usd"))


def parse_metrics(metrics: DataFrame) -> DataFrame:
    return distinct_values(metrics, "vote_average", "vote_count", "averageRating", "numVotes").select(
        "raw", read_rating("raw").alias("as_rating"), read_count("raw").alias("as_count"))


def column_shift(metrics: DataFrame) -> DataFrame:
    cols = ["popularity", "vote_count", "averageRating", "numVotes"]
    return metrics.select(*cols).distinct().withColumn(
        "popularidade", popularity_unless_shifted(*cols))


def lenient_ints(info: DataFrame) -> DataFrame:
    return distinct_values(info, "runtime", "id").select("raw", lenient_int("raw").alias("value"))


def canonical_keys(info: DataFrame) -> DataFrame:
    return info.select("tconst", "id").distinct().withColumn("chave", canonical_key("tconst", "id"))


def split_genre_tokens(credits: DataFrame) -> DataFrame:
    lists = credits.select("genres").filter(F.col("genres").isNotNull()).distinct()
    pieces = lists.select("genres", F.explode(split_list("genres")).alias("piece"))
    tokens = pieces.select("genres", clean_token("piece").alias("token")).distinct()
    return tokens.withColumn("canonical", F.col("token").isin(list(GENRES)))


def normalize_names(credits: DataFrame) -> DataFrame:
    lists = None
    for c in CREDIT_ROLES:
        part = credits.select(F.col(f"`{c}`").alias("names"))
        lists = part if lists is None else lists.unionByName(part)
    tokens = lists.select(F.explode(split_list("names")).alias("raw_token")).distinct()
    return tokens.withColumn("name", normalize_name("raw_token"))


# ---------------------------------------------------------------- survivorship views
def dedup_latest(metrics: DataFrame) -> DataFrame:
    return keep_latest(metrics, ["id"], STAMP, silver.METRIC_TIES)


def dedup_canonical(info: DataFrame) -> DataFrame:
    kept = silver.keep_canonical_rows(info)
    return kept.select("chave", *silver.INFO_COLUMNS, STAMP)


def dedup_best_value(financials: DataFrame) -> DataFrame:
    return silver.keep_best_financials(financials).select("id", "orcamento_usd", "receita_usd", STAMP)


def last_per_day(quotes: DataFrame) -> DataFrame:
    return silver.last_quote_per_day(quotes).select("data_cotacao", "cotacaoCompra", "dataHoraCotacao", STAMP)


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    return silver.distinct_raw_reviews(reviews, with_history=True)


def calendar_gap_fill(quotes: DataFrame) -> DataFrame:
    """Calendar days without a quote, the day their rate was carried from, and the gap length."""
    series = silver.build_fx_daily(quotes, with_source_day=True)
    gaps = series.filter(F.col("filled_from") < F.col("data_cotacao"))
    return gaps.select("data_cotacao", "filled_from", "cotacao_compra",
                       F.datediff("data_cotacao", "filled_from").cast("int").alias("gap_length"))

