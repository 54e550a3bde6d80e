"""Retries, failed reads and repeated keys must not add, lose or hide rows."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from strata.operators.contracts import enforce_schema
from strata.operators.graph import connected_components
from strata.plans.retrieval import search
from strata.streaming.merge import merge_load


def test_failed_read_stops_a_merge(spark, tmp_path):
    target = tmp_path / "table"
    target.mkdir()
    (target / "part-0.parquet").write_bytes(b"not a table")
    load = spark.createDataFrame([("a", 1)], "id string, value int")
    with pytest.raises(Exception, match="(?i)parquet"):
        merge_load(spark, str(target), load, ["id"], [F.col("value").desc()])
    assert (target / "part-0.parquet").read_bytes() == b"not a table"


def test_search_ranks_paragraphs_that_share_or_lack_an_id(spark):
    rows = [(1, "a", "red fox"), (1, "b", "red red hen"), (None, "c", "red red red"), (2, "d", "blue jay")]
    docs = spark.createDataFrame(rows, "movie_id int, title string, llm_context_document string")
    assert [r.title for r in search(docs, "red", 1).collect()] == ["c"]
    assert sorted(r.title for r in search(docs, "red", 5).collect()) == ["a", "b", "c"]


def test_long_chain_is_one_component(spark):
    edges = spark.range(1000).select("id", (F.col("id") + 1).alias("next"))
    assert {r.component for r in connected_components(edges, "id", "next").collect()} == {0}


def test_missing_column_is_refused(spark):
    from strata.plans.schemas import SILVER
    with pytest.raises(Exception):
        enforce_schema(spark.range(1), SILVER["silver_movies"])
