"""The coarse filter loses no row with a partner and drops most others."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.llm.membership import likely_members


@pytest.mark.parametrize("every", [2, 50, 20_000])
def test_likely_members(spark, every):
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("hash"))
    keys = rows.filter(F.col("id") % every == 0).select("hash")
    found = likely_members(rows, keys, "hash")
    assert found.columns == rows.columns
    assert found.join(keys, "hash").count() == keys.count()
    assert found.count() <= keys.count() + 0.15 * rows.count()


def test_no_keys_leave_no_rows(spark):
    rows = spark.range(10).select("id", F.xxhash64("id").alias("hash"))
    assert likely_members(rows, rows.filter("false").select("hash"), "hash").count() == 0
