"""Reshaping: wide role columns to one long table, and delimited lists to rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import split_list


def unpivot_tagged(df: DataFrame, ids: Sequence[str], columns: Mapping[str, str],
                   value_col: str = "value", tag_col: str = "tag") -> DataFrame:
    """Stack several columns of one table into (ids..., tag, value) in a single scan,
    tagging each value with the label of the column it came from."""
    tagged = df.select(*ids, *[F.col(src).alias(label) for src, label in columns.items()])
    return tagged.unpivot(list(ids), list(columns.values()), tag_col, value_col)


def explode_list(df: DataFrame, list_col: str, token_col: str = "raw_token") -> DataFrame:
    """One row per raw piece of a delimited list (runs of , ; | separate); NULL lists give no rows."""
    return df.withColumn(token_col, F.explode(split_list(list_col)))
