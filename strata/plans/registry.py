"""Movie keys that never change: a table of every work ever loaded, which later runs only extend.

``dim_movies`` numbers its rows anew on each run, so references stored outside the gold layer would
come to point at other movies. They should use these keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import canonical_key
from strata.operators.keys import assign_dense_keys
from strata.plans import silver
from strata.sources.lakehouse import Lakehouse

STAMP = "ingestion_datetime"
KEY_TABLE = "movie_keys"


def register_movies(lake: Lakehouse, info: DataFrame) -> DataFrame:
    """Give every work in ``info`` that has no key yet the next number; returns the whole key table.

    ``info`` holds raw catalogue rows: those of new loads, or of all. Works are numbered in the order of
    their first load, within a load by the binary order of ``chave``, NULL last, which is one work. A
    load that was registered before is registered again in the same way, so a run that stopped half
    way can be repeated: the keys given since the oldest load in ``info`` are replaced, and come out
    the same as long as ``info`` has all loads from there on.
    """
    works = info.select(canonical_key("tconst", "id").alias("chave"), F.col(STAMP).alias("first_loaded")).groupBy("chave").agg(F.min("first_loaded").alias("first_loaded"))
    last = F.lit(0).cast("long")
    if lake.exists("gold", KEY_TABLE):
        oldest = info.agg(F.min(STAMP)).scalar()
        known = lake.read("gold", KEY_TABLE).filter(F.col("first_loaded") < oldest)
        works = works.join(known.select(F.col("chave").alias("known")), F.col("chave").eqNullSafe(F.col("known")), "left_anti")
        last = F.coalesce(known.agg(F.max("movie_key")).scalar(), last)
    numbered = assign_dense_keys(works, [F.col("first_loaded").asc(), F.col("chave").asc_nulls_last()], "movie_key")
    lake.write_load(numbered.select((F.col("movie_key") + last).alias("movie_key"), "chave", "first_loaded"), "gold", KEY_TABLE, "first_loaded")
    return lake.read("gold", KEY_TABLE)


def described_keys(keys: DataFrame, info: DataFrame) -> DataFrame:
    """Every key with the id and title that the catalogue keeps for its work now."""
    kept = silver.build_movies(info, keep_key=True).select(F.col("chave").alias("kept"), "id_filme", "titulo")
    return keys.join(kept, F.col("chave").eqNullSafe(F.col("kept")), "left").select("movie_key", "chave", "first_loaded", "id_filme", "titulo")
