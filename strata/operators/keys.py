"""Dense surrogate keys without a single-partition window.

A global ``row_number()`` with no partition columns moves every row into one task. Here the
rows are range-partitioned and sorted by Spark's distributed sort, materialised once in the
shared checkpoint folder (so the sampled range bounds cannot differ between the counting
pass and the numbering pass), numbered inside each partition, and shifted by the running
total of the earlier partitions. That offset table has one row per partition, so it is
bounded by the partition count and safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import materialize

_POSITION_BITS = 33


def assign_dense_keys(df: DataFrame, order: Sequence[Column], key_name: str) -> DataFrame:
    """Add ``key_name``: 1..N with no gaps, following ``order`` (which should be total)."""
    ordered = materialize(df.orderBy(*order))
    numbered = ordered.withColumn("__mid", F.monotonically_increasing_id())
    numbered = numbered.withColumns({
        "__part": F.shiftright(F.col("__mid"), _POSITION_BITS),
        "__pos": F.col("__mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)),
    })
    counts = numbered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select("__part", (F.sum("__n").over(running) - F.col("__n")).alias("__offset"))
    keyed = numbered.join(F.broadcast(offsets), "__part")
    keyed = keyed.withColumn(key_name, (F.col("__offset") + F.col("__pos") + F.lit(1)).cast("bigint"))
    return keyed.drop("__mid", "__part", "__pos", "__offset")


def assign_keys_to_wide_rows(df: DataFrame, lead: Sequence[str], ties: Sequence[Column], key_name: str) -> DataFrame:
    """Like ``assign_dense_keys``, ordered by the ``lead`` columns (NULLs last) and then by ``ties``.

    Only the ``lead`` columns are sorted globally and checkpointed. That gives the first key of each
    distinct lead; the rows themselves move once, to be counted on from there, so long texts
    are compared only between rows that agree in ``lead``. Those should be few and short columns
    that tell almost all rows apart.
    """
    group = F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(lead)])
    counts = df.groupBy(group.alias("__lead")).agg(F.count(F.lit(1)).alias("__n"))
    places = counts.select("__lead", F.explode(F.sequence(F.lit(1).cast("long"), "__n")).alias("__place"))
    order = [F.col(f"__lead.c{i}").asc_nulls_last() for i in range(len(lead))]
    first = (assign_dense_keys(places, [*order, F.col("__place").asc()], "__first")
             .filter("__place = 1").select("__lead", "__first"))
    within = Window.partitionBy("__lead").orderBy(*(ties or [F.lit(1)]))
    keyed = df.withColumn("__lead", group).join(first, "__lead")
    return keyed.withColumn(key_name, F.col("__first") + F.row_number().over(within) - F.lit(1)).drop("__lead", "__first")
