"""Data-quality checks and their append-only log.

A predicate check fails a row only when its rule is false (an undecidable rule passes); a
uniqueness check counts key values that occur more than once (NULL is a value like any
other). Several predicates over one table are evaluated in one aggregate pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

QUALITY_LOG_SCHEMA = ("table_name string, check_name string, total_records bigint, "
                      "failed_records bigint, passed boolean, checked_at timestamp")


def _clock(checked_at: datetime | None) -> Column:
    when = checked_at or datetime.now(timezone.utc)
    return F.lit(when).cast("timestamp")


def _result_rows(agg: DataFrame, table_name: str, names: Sequence[str], checked_at) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(f"__f{i}").alias("failed_records"))
                      for i, n in enumerate(names)])
    out = agg.select(F.col("__total"), F.inline(pairs))
    return out.select(
        F.lit(table_name).alias("table_name"),
        F.col("check_name"),
        F.col("__total").cast("bigint").alias("total_records"),
        F.col("failed_records").cast("bigint").alias("failed_records"),
        (F.col("failed_records") == 0).alias("passed"),
        _clock(checked_at).alias("checked_at"),
    )


def check_predicates(df: DataFrame, table_name: str, rules: Mapping[str, Column],
                     checked_at: datetime | None = None) -> DataFrame:
    """One result row per named rule, all computed in one pass over ``df``."""
    names = list(rules)
    aggs = [F.count(F.lit(1)).alias("__total")]
    aggs += [F.count_if(~rule).alias(f"__f{i}") for i, rule in enumerate(rules.values())]
    return _result_rows(df.agg(*aggs), table_name, names, checked_at)


def check_predicate(df: DataFrame, table_name: str, check_name: str, rule: Column,
                    checked_at: datetime | None = None) -> DataFrame:
    return check_predicates(df, table_name, {check_name: rule}, checked_at)


def check_unique(df: DataFrame, table_name: str, check_name: str, keys: Sequence[str],
                 checked_at: datetime | None = None) -> DataFrame:
    """Count all rows and the key values that occur in more than one row."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    agg = per_key.agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("__total"),
                      F.count_if(F.col("__n") > 1).alias("__f0"))
    return _result_rows(agg, table_name, [check_name], checked_at)


def union_results(results: Sequence[DataFrame]) -> DataFrame | None:
    out = None
    for r in results:
        out = r if out is None else out.unionByName(r)
    return out


def empty_log(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], QUALITY_LOG_SCHEMA)
