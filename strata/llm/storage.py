"""Working tables that several later steps read, kept in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.session import scratch_root


def stored(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage as ``checkpoint()`` does, survives lost executors, and keeps the
    table compressed and readable by column.
    """
    spark = df.sparkSession
    path = scratch_root(spark, purpose)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
