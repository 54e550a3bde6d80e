"""Calendar spines and forward filling for daily series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def calendar_spine(df: DataFrame, date_col: str, out_col: str | None = None,
                   series_keys: Sequence[str] = ()) -> DataFrame:
    """One row per calendar day from the first to the last observed day (per series key).

    The spine is generated from the bounds alone, so its size is the calendar span of the
    data, not its row count.
    """
    out_col = out_col or date_col
    bounds = df.groupBy(*series_keys).agg(F.min(date_col).alias("__lo"), F.max(date_col).alias("__hi"))
    return bounds.select(*series_keys, F.explode(F.sequence("__lo", "__hi")).alias(out_col))


def forward_fill(df: DataFrame, order_col: str, columns: Sequence[str],
                 series_keys: Sequence[str] = ()) -> DataFrame:
    """Carry the last non-NULL value of each column forward in ``order_col`` order.

    Each column is filled independently. Without series keys the window holds one series
    (one row per calendar day), which is bounded by the calendar, not by the data volume.
    """
    w = (Window.partitionBy(*series_keys) if series_keys else Window).orderBy(order_col)
    w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in columns})


def gap_filled_series(observed: DataFrame, date_col: str, value_cols: Sequence[str],
                      series_keys: Sequence[str] = (), observed_flag: str | None = None) -> DataFrame:
    """Left-join observations onto their calendar spine and carry values into the gaps."""
    spine = calendar_spine(observed, date_col, series_keys=series_keys)
    obs = observed.select(*series_keys, date_col, *value_cols)
    if observed_flag:
        obs = obs.withColumn(observed_flag, F.col(date_col))
    joined = spine.join(obs, [*series_keys, date_col], "left")
    cols = list(value_cols) + ([observed_flag] if observed_flag else [])
    return forward_fill(joined, date_col, cols, series_keys)
