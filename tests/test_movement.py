"""Revenue after each run from one pass, against a fact rebuilt from the raw rows of each run."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from strata.plans import gold, silver
from strata.plans.entrypoints import revenue_movement_by_run
from tests.conftest import tables


def rebuilt(spark, folder):
    """(run date, rate, dollar total, local total) of every run, each built anew from its raw rows."""
    raw = {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in ("movies_info", "movies_financials", "movies_metrics", "usd_quotes")}
    out = []
    for run in sorted(r[0] for r in raw["movies_info"].select(F.to_date("ingestion_datetime")).distinct().collect()):
        past = {n: df.filter(F.to_date("ingestion_datetime") <= F.lit(run)) for n, df in raw.items()}
        rate = silver.latest_rate(silver.build_fx_daily(past["usd_quotes"]))
        movies = silver.build_movies(past["movies_info"]).select(F.lit(1).cast("long").alias("sk_movie_id"), F.col("id_filme").cast("string").alias("id_filme"))
        fact = gold.build_fact(movies, silver.build_financials(past["movies_financials"], rate), silver.build_engagement(past["movies_metrics"]))
        out.append((run, *fact.agg(rate, F.sum("receita_usd"), F.sum("receita_brl")).first()))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_run_equals_a_rebuild(spark, scale):
    got = revenue_movement_by_run(spark, tables(scale)).orderBy("run_date").collect()
    wanted = rebuilt(spark, tables(scale))
    assert [tuple(r)[:4] for r in got] == wanted
    assert tuple(got[0])[4:] == (None, None, None)
    for before, row in zip(got, got[1:], strict=False):
        effect = (before.receita_total_usd * (row.cotacao_compra - before.cotacao_compra)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert row.rate_effect_brl == effect and row.data_effect_brl == row.receita_total_brl - before.receita_total_brl - effect
