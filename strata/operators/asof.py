"""As-of lookup by a sorted merge of two time lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import materialize


def known_at(times: DataFrame, facts: DataFrame, time: str, order: Sequence[str]) -> DataFrame:
    """For each distinct ``time`` of ``times``: the greatest row of ``facts`` among those up to that time.

    Rows compare by the columns of ``order`` in turn; with ``time`` as its first, the latest row wins.
    Returns ``time`` and ``known``, a struct of these columns, NULL before the first fact. NULL times
    are left out.

    Both sides are reduced to one row per time, merged in order and cut into ranges. Each range then
    finds its own running greatest, and takes over the greatest of the ranges before it. So neither a
    time that many rows share nor a long time line ends up in one task.
    """
    greatest = facts.groupBy(time).agg(F.max(F.struct(*order)).alias("fact"))
    merged = times.select(time).distinct().withColumn("asked", F.lit(True)).join(greatest, time, "full").filter(F.col(time).isNotNull())
    ranges = materialize(merged.repartitionByRange(time).withColumn("__range", F.spark_partition_id()))
    # One row per range.
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.groupBy("__range").agg(F.max("fact").alias("fact")).select("__range", F.max("fact").over(earlier).alias("carried"))
    so_far = F.max("fact").over(Window.partitionBy("__range").orderBy(time))
    found = ranges.withColumn("own", so_far).filter("asked").join(F.broadcast(carried), "__range")
    return found.select(time, F.when(F.col("own").isNull() | (F.col("carried") > F.col("own")), F.col("carried")).otherwise(F.col("own")).alias("known"))
