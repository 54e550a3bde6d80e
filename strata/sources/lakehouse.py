"""Layered table storage: one catalog namespace per layer, tables written through Spark's
own sinks (Parquet by default), full-snapshot overwrite or append-only history."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import scratch_root


class Lakehouse:
    """Tables of the raw, silver and gold layers.

    Each layer is a database ``<prefix><layer>`` located at ``<root>/<layer>``; it is created
    when first needed (``CREATE DATABASE IF NOT EXISTS``). ``overwrite`` replaces a table in
    full, so rerunning a job never adds rows; ``append`` keeps history.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "", fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.fmt = fmt

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str = "lakehouse") -> Lakehouse:
        """A fresh, private lakehouse under the shared checkpoint folder."""
        return cls(spark, scratch_root(spark, purpose), prefix=f"s{uuid.uuid4().hex[:10]}_")

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def namespace(self, layer: str) -> str:
        db = self.database(layer)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{layer}'")
        return db

    def name(self, layer: str, table: str) -> str:
        return f"`{self.database(layer)}`.`{table}`"

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(layer)}.{table}")

    def overwrite(self, df: DataFrame, layer: str, table: str, partition_by=None,
                  bucket_by: tuple[int, str] | None = None) -> str:
        """Replace the table. ``bucket_by=(n, column)`` hash-buckets and sorts it on the column,
        so later joins and aggregations on that column between tables bucketed the same way
        read co-located data without a shuffle."""
        self.namespace(layer)
        if bucket_by:
            # One writer task per bucket, so each bucket is one file rather than one per task.
            df = df.repartition(bucket_by[0], bucket_by[1])
        writer = df.write.format(self.fmt).mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if bucket_by:
            buckets, column = bucket_by
            writer = writer.bucketBy(buckets, column).sortBy(column)
        writer.saveAsTable(self.name(layer, table))
        return self.name(layer, table)

    def append(self, df: DataFrame, layer: str, table: str) -> str:
        self.namespace(layer)
        df.write.format(self.fmt).mode("append").saveAsTable(self.name(layer, table))
        return self.name(layer, table)

    def write_load(self, df: DataFrame, layer: str, table: str, stamp: str) -> str:
        """Add one load, whose rows all have the same ``stamp``, as a partition of its own.

        The partition is replaced if it exists, so a retried run ends with exactly the load's rows
        whatever an interrupted attempt left behind. Other loads are not touched.
        """
        self.namespace(layer)
        if not self.exists(layer, table):
            # The option stays with the table: overwriting replaces only partitions that get rows.
            empty = df.filter("false").write.format(self.fmt).partitionBy(stamp).option("partitionOverwriteMode", "dynamic")
            empty.mode("ignore").saveAsTable(self.name(layer, table))
        columns = self.read(layer, table).columns
        df.select(*columns).write.mode("overwrite").insertInto(self.name(layer, table))
        return self.name(layer, table)

    def replace_partitions(self, df: DataFrame, layer: str, table: str, column: str, replaced: DataFrame) -> str:
        """Replace the partitions of ``column`` listed in ``replaced`` by ``df``; those that get no row go.

        ``df`` must not read from the table itself.
        """
        self.write_load(df, layer, table, column)
        left = df.select(column).distinct()
        for row in replaced.join(left, column, "left_anti").select(F.col(column).cast("string")).collect():
            self.spark.sql(f"ALTER TABLE {self.name(layer, table)} DROP IF EXISTS PARTITION ({column} = '{row[0]}')")
        return self.name(layer, table)

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"
