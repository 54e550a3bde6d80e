"""Survivorship: keep one row per key, or collapse exact repeats.

``keep_best`` is written as ``row_number() == 1`` over a window with a total order.
Spark plans that shape with a partial ``WindowGroupLimit`` before the shuffle, so each map
task forwards at most one row per key: a key holding a third of all rows is reduced on the
map side exactly like a partial aggregate, instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_best(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first row under ``order`` (which should be total)."""
    if not keys:
        raise ValueError("keep_best needs at least one key column")
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") == 1).drop("__rank")


def keep_latest(df: DataFrame, keys: Sequence[str], stamp: str = "ingestion_datetime",
                tie_breakers: Sequence[str] = ()) -> DataFrame:
    """The newest row per key; equal stamps fall to the smallest ``tie_breakers`` (NULL first)."""
    order = [F.col(stamp).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tie_breakers]
    return keep_best(df, keys, order)


def collapse_repeats(df: DataFrame, columns: Sequence[str], stamp: str = "ingestion_datetime",
                     first_seen: str | None = None, loads: str | None = None) -> DataFrame:
    """One row per distinct value of ``columns`` (NULL equals NULL) with the greatest stamp.

    Built on ``groupBy`` so repeats are combined map-side before the shuffle.
    """
    aggs = [F.max(stamp).alias(stamp)]
    if first_seen:
        aggs.append(F.min(stamp).alias(first_seen))
    if loads:
        aggs.append(F.count_distinct(stamp).alias(loads))
    return df.groupBy(*columns).agg(*aggs)
