"""The silver and gold quality suites: each check logs its counts and never stops the run."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.quality import check_predicates, check_unique, union_results
from strata.plans.vocabulary import GOLD_TABLES, SILVER_TABLES

# Columns whose values must not repeat, and the check's name in the log.
UNIQUE = {
    "silver_fx_daily": "data_cotacao",
    "silver_movies": "id_filme",
    "silver_financials": "id_filme",
    "silver_engagement": "id_filme",
    "dim_movies": "sk_movie_id",
    "dim_genres": "sk_genre_id",
    "dim_people": "sk_person_id",
    "dim_companies": "sk_company_id",
    "dim_reviews": "sk_review_id",
    "fact_performance": "sk_movie_id",
}


def _rules(name: str) -> dict:
    """Rules that every row of the table should meet."""
    return {
        "silver_fx_daily": {"cotacao_compra_positiva": F.col("cotacao_compra") > 0},
        "silver_movies": {"titulo_obrigatorio": F.col("titulo").isNotNull()},
        "silver_financials": {"lucro_consistente": F.col("lucro_usd").isNull()
                              | (F.col("lucro_usd") == F.col("receita_usd") - F.col("orcamento_usd"))},
        "silver_engagement": {"faixa_nota_tmdb": F.col("nota_media_tmdb").between(0, 10)},
        "silver_reviews": {"faixa_nota_usuario": F.col("nota_usuario").between(0, 10),
                           "comentario_preenchido": F.col("comentario_usuario").isNotNull()},
        "silver_genres": {"genero_canonico_preenchido": F.col("nome_genero").isNotNull()},
        "silver_entities": {"nome_entidade_obrigatorio": F.col("nome_entidade").isNotNull()},
        "fact_performance": {"contagem_registros_valida": F.col("sk_movie_id").isNotNull()},
    }.get(name, {})


def table_checks(name: str, table: DataFrame, checked_at: datetime | None = None) -> DataFrame | None:
    """The checks of one silver or gold table, by its builder name (``silver_movies``), or None if
    it has none. The rules of a table are evaluated in a single pass."""
    stored_name = f"silver.{SILVER_TABLES[name]}" if name in SILVER_TABLES else f"gold.{GOLD_TABLES[name]}"
    results = []
    if name in UNIQUE:
        results.append(check_unique(table, stored_name, f"unicidade_{UNIQUE[name]}", [UNIQUE[name]], checked_at))
    if rules := _rules(name):
        results.append(check_predicates(table, stored_name, rules, checked_at))
    return union_results(results)


def silver_quality_suite(tables: Mapping[str, DataFrame], checked_at: datetime | None = None) -> DataFrame:
    """Twelve checks over the silver tables, keyed by builder name."""
    return union_results([table_checks(name, tables[name], checked_at) for name in SILVER_TABLES])


def gold_quality_suite(tables: Mapping[str, DataFrame], checked_at: datetime | None = None) -> DataFrame:
    """Seven checks: unique keys of the five dimensions, and unique, non-NULL fact keys."""
    results = [table_checks(name, tables[name], checked_at) for name in GOLD_TABLES]
    return union_results([r for r in results if r is not None])
