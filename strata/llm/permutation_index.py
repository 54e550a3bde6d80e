"""Nearest neighbours by inner product through a permutation index.

A vector is represented by its nearest pivots, in order of nearness. The index posts each
vector in the files of those pivots together with the pivot's place in the vector's order.
A query reads the files of its own pivots only and ranks vectors by the footrule distance
between the two orders. In that ranking, vectors are held against the true inner product, a
share of them at a time, until a share brings none that is nearer than those found before; so
a query amid many nearly equal vectors looks at all of them.

The index is cut into blocks of vectors, each with files of its own, and queries come in
blocks too, so a task holds one block of each whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.workers import ship_library

PIVOTS = 256
NEAREST_PIVOTS = 64
RERANK_SHARE = 0.1
VECTORS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 2048


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, longest: float) -> np.ndarray:
    """Indices of each vector's nearest pivots, nearest first.

    All vectors get one more component that brings them to the length of the longest; Euclidean
    nearness then orders as the inner product does for a query, which has 0 there.
    """
    similarity = vectors @ pivots[:, :-1].T
    rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
    similarity += rest[:, None] * pivots[None, :, -1]
    return np.argsort(-similarity, axis=1, kind="stable")[:, :NEAREST_PIVOTS]


class Block:
    """Inverted files of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, longest: float, k: int):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], np.ascontiguousarray(vectors[order])
        # Of equal vectors only the k + 1 with the smallest ids can be among the k nearest.
        _, first, group = np.unique(vectors.view([("", vectors.dtype)] * vectors.shape[1]).ravel(), return_index=True, return_inverse=True)
        by_group = np.argsort(group, kind="stable")
        place = np.empty(len(group), dtype=np.int64)
        place[by_group] = np.arange(len(group)) - np.repeat(np.cumsum(np.bincount(group)) - np.bincount(group), np.bincount(group))
        kept = place <= k
        self.ids, self.group = ids[kept], group[kept]
        self.vectors = vectors[first].astype(np.float64)
        nearest = nearest_pivots(self.vectors, pivots, longest)
        by_pivot = np.argsort(nearest.ravel(), kind="stable")
        rows, places = np.divmod(by_pivot, nearest.shape[1])
        ends = np.cumsum(np.bincount(nearest.ravel(), minlength=len(pivots)))
        self.files = [(rows[a:b], places[a:b]) for a, b in zip(np.concatenate([[0], ends[:-1]]), ends, strict=True)]

    def search(self, query: np.ndarray, query_pivots: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the k nearest vectors found, ``own`` left out."""
        length = len(query_pivots)
        # The footrule distance falls by twice (length - later place) for each pivot that both orders hold.
        closeness = np.zeros(len(self.vectors), dtype=np.int64)
        for place, pivot in enumerate(query_pivots):
            rows, places = self.files[pivot]
            closeness[rows] += length - np.maximum(places, place)
        order, scores = np.argsort(-closeness, kind="stable"), np.full(len(closeness), -np.inf)
        step, least = max(int(np.ceil(RERANK_SHARE * len(order))), 5 * k), -np.inf
        for start in range(0, len(order), step):
            part = order[start:start + step]
            scores[part] = (self.vectors[part] * query).sum(axis=1)
            if start and scores[part].max() < least:
                break
            done = scores[order[:start + step]]
            least = np.partition(done, len(done) - k)[len(done) - k] if len(done) > k else -np.inf
        of_rows = scores[self.group]
        rows = np.flatnonzero((of_rows > -np.inf) & (self.ids != own))
        if len(rows) > k:
            least = np.partition(of_rows[rows], len(rows) - k)[len(rows) - k]
            rows = rows[of_rows[rows] >= least]
        rows = rows[np.lexsort((self.ids[rows], -of_rows[rows]))][:k]
        return self.ids[rows], of_rows[rows]


def _usable(vector: Column) -> Column:
    """Vectors without missing or non-finite components that are not zero throughout."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _blocks(rows: DataFrame, per_block: int, count: int, name: str) -> DataFrame:
    block = F.pmod(F.xxhash64(F.lit(name), "id"), F.lit(-(-count // per_block)))
    return rows.groupBy(block.alias(name)).agg(F.collect_list("id").alias(f"{name}_ids"), F.flatten(F.collect_list("vector")).alias(f"{name}_vectors"))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """For each row with ``is_query`` the ``k`` other rows with the largest inner products found.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product in double
    precision; ties go to the smaller id. Rows without an id and NULL, zero and
    non-finite vectors take no part. The
    pivots are a sample of at most ``PIVOTS`` vectors; every row is indexed and
    searched. Rows with a query's own id are not its neighbours. All vectors must have one length.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = stored(rows.filter(F.col("id").isNotNull() & _usable(F.col("vector"))), "vectors")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    size = rows.agg(F.count(F.lit(1)).alias("all"), F.coalesce(F.sum(F.col("asks").cast("int")), F.lit(0)).alias("queries"), F.max(norm).alias("longest")).first()
    schema = "query_id long, vec_id long, score double"
    if not size["queries"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    step = max(size["all"] // (PIVOTS + PIVOTS // 2), 1)
    # Chosen by content, so that a vector with many copies is one pivot at most.
    chosen = rows.filter(F.pmod(F.xxhash64("vector"), F.lit(step)) == 0).select("vector").distinct().orderBy(F.xxhash64("vector")).limit(PIVOTS)
    pivots = np.array([r["vector"] for r in chosen.collect() or rows.select("vector").limit(1).collect()])
    longest = float(size["longest"])
    pivots = np.column_stack([pivots, np.sqrt(np.maximum(longest ** 2 - (pivots ** 2).sum(axis=1), 0))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, values, asking, queries = (batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in range(4))
                block = Block(ids, values.reshape(len(ids), -1), pivots, longest, k)
                queries = queries.reshape(len(asking), -1)
                orders = np.argsort(-(queries @ pivots[:, :-1].T), axis=1, kind="stable")[:, :NEAREST_PIVOTS]
                found = [block.search(q, order, own, k) for q, order, own in zip(queries, orders, asking, strict=True)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(asking, [len(f[0]) for f in found])), pa.array(np.concatenate([f[0] for f in found])),
                    pa.array(np.concatenate([f[1] for f in found]))], names=["query_id", "vec_id", "score"])

    index = _blocks(rows, VECTORS_PER_BLOCK, size["all"], "block")
    asked = _blocks(rows.filter("asks"), QUERIES_PER_BLOCK, size["queries"], "part")
    n_blocks, n_parts = -(-size["all"] // VECTORS_PER_BLOCK), -(-size["queries"] // QUERIES_PER_BLOCK)
    spread = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))
    met = index.join(spread, "block").repartition(min(n_blocks * n_parts, 10_000), "block", "part")
    found = met.select("block_ids", "block_vectors", "part_ids", "part_vectors").mapInArrow(search, schema)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
