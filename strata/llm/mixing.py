"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected to appear target / source size times. Within the
source the expected copies are summed up in a fixed order, one random offset is added, and a
document is taken once for every whole number its stretch of the sum crosses. Documents are
ordered by size, so large and small ones are taken in proportion and the words taken come
near the target.

The running sum never gathers a source in one task: documents are numbered inside small
groups (source, size class, salt), and a table with one row per group carries the numbers of
documents that come before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SIZE_CLASSES_PER_E = 64
_SALTS = 32


def word_count(text: Column) -> Column:
    """Number of words in ``text``; NULL and blank texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeat: float) -> DataFrame:
    """Add ``target`` to ``sizes`` (one row per source: source, source_size).

    Sources in code point order, NULL last, take the weights in turn and share the total of all
    sizes by weight. No target exceeds ``max_repeat`` times the source's size; what is cut off
    is shared again by weight. The shares are min(limit, level * weight) for the one level at
    which they add up to the total, found from running sums over the sources ordered by the
    level at which each reaches its limit.
    """
    if max_repeat < 1:
        raise ValueError("max_repeat must be at least 1, or the targets can't add up to the total")
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    rows = sizes.select(
        "source", "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")).alias("weight"),
        (F.lit(float(max_repeat)) * F.col("source_size")).alias("limit"),
    ).withColumn("reached", F.col("limit") / F.col("weight"))
    upto = Window.orderBy("reached", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    levels = rows.withColumn(
        "level",
        (F.sum("source_size").over(everything) - F.sum("limit").over(upto) + F.col("limit"))
        / (F.sum("weight").over(everything) - F.sum("weight").over(upto) + F.col("weight")))
    level = F.max(F.when(F.col("level") <= F.col("reached"), F.col("level"))).over(everything)
    return levels.withColumn("share", level).select(
        "source", "source_size", F.least("limit", F.col("share") * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: Sequence[float] = (1.0, 2.0, 3.0), max_repeat: float = 3.0, seed: int = 17, row_key: str | None = None) -> DataFrame:
    """How often each document enters a mix in which sources have their target weights.

    Returns one row per document: ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (words its source should bring) and ``copies``. Reruns give the same copies.
    NULL is a source of its own; documents without words may be taken but bring nothing; repeated
    ids are documents of their own; an empty table gives an empty result. With ``row_key``, a column
    that tells rows with equal ids apart, the result has it as ``row_key``. Other columns are
    ignored, whatever their names.
    """
    key = [] if row_key is None else ["row_key"]
    sized = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), *[F.col(row_key).alias(k) for k in key])
    placed = sized.withColumns({
        "size_class": F.floor(F.log(F.col("size") + F.lit(1.0)) * _SIZE_CLASSES_PER_E),
        "salt": F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(_SALTS)),
        "no_source": F.col("source").isNull(),
        "source_key": F.coalesce("source", F.lit("")),
    })
    group = ["no_source", "source_key", "size_class", "salt"]
    groups = placed.groupBy("source", *group).agg(F.count(F.lit(1)).alias("docs"), F.sum("size").alias("words"))
    targets = source_targets(groups.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeat)
    before = Window.partitionBy("no_source", "source_key").orderBy("size_class", "salt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = (groups.withColumn("before", F.sum("docs").over(before) - F.col("docs"))
               .join(targets.withColumnRenamed("source", "target_source"), F.col("source").eqNullSafe(F.col("target_source")))
               .select(*group, "before", "source_size", "target"))
    numbered = placed.withColumn("position", F.row_number().over(Window.partitionBy(*group).orderBy("size", "doc_id")))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source_key", "no_source"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rank = F.col("before") + F.col("position")
    copies = F.floor(offset + rank * expected) - F.floor(offset + (rank - 1) * expected)
    return numbered.join(offsets, group).select("doc_id", "source", "size", "source_size", "target", copies.cast("int").alias("copies"), *key)
