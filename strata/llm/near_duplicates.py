"""Near-duplicate documents by an LSH forest over word shingles.

Every tree of the forest orders all documents by a signature: the smallest hashes of the
document's shingles under the tree's own permutation, in ascending order. Similar documents
share a long prefix in some tree and therefore stand next to each other there. In sparse
regions of an order neighbours share a short prefix, in dense ones a long one, so the depth at
which documents are compared adapts to the region. Neighbours are candidates; parity sketches
rule out those that cannot be similar, and the full shingle sets of the others decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.membership import likely_members
from strata.llm.storage import stored
from strata.llm.workers import ship_library
from strata.operators.graph import connected_components

SHINGLE_WORDS = 5
TREES = 20
DEPTH = 8
LEAST_PREFIX = 2
NEIGHBOURS = 4

_MIX = np.uint64(0x9E3779B97F4A7C15)
_TREE_FACTORS = np.array([xxhash.xxh64_intdigest(f"tree {i}") | 1 for i in range(TREES)], dtype=np.uint64)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the runs of five words in a text, A-Z lower-cased.

    Words are cut at ASCII white space. A text with fewer words has one shingle, all of them; one
    without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    width = min(len(words), SHINGLE_WORDS)
    runs = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        runs = (runs ^ hashes[i:len(words) - width + 1 + i]) * _MIX
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def signatures(runs: np.ndarray) -> np.ndarray:
    """Per tree the ``DEPTH`` smallest permuted hashes, ascending (TREES x DEPTH, big-endian 32-bit)."""
    permuted = (runs[None, :] * _TREE_FACTORS[:, None]) >> np.uint64(32)
    if permuted.shape[1] > DEPTH:
        permuted = np.partition(permuted, DEPTH - 1, axis=1)[:, :DEPTH]
    keys = np.full((TREES, DEPTH), 0xFFFFFFFF, dtype=">u4")
    keys[:, :permuted.shape[1]] = np.sort(permuted, axis=1)
    return keys


def parity_sketch(runs: np.ndarray) -> np.ndarray:
    """Parity of the number of shingles per cell, packed into bytes.

    Two sketches differ in at most as many bits as the sets in shingles. There are two to four cells
    for each shingle, so unrelated sets differ in far more bits than similar ones may.
    """
    cells = max(64, 1 << (2 * len(runs) - 1).bit_length())
    return np.packbits(np.bincount((runs & np.uint64(cells - 1)).astype(np.int64), minlength=cells).astype(np.uint8) & 1)


def unshared_at_most(size: int, other: int, percent: int) -> int:
    """How many shingles may stand in one set only if sets of these sizes are similar by ``percent``."""
    return size + other - 2 * -(-percent * (size + other) // (100 + percent))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, keys, sketches = [], [], [], []
        for text in batch.column(1):
            runs = shingles(text.as_py())
            sizes.append(len(runs))
            digests.append(xxhash.xxh3_128_digest(runs.tobytes()))
            keys.append(signatures(runs).tobytes() if len(runs) else None)
            sketches.append(parity_sketch(runs).tobytes() if len(runs) else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.binary()),
                                          pa.array(sketches, pa.binary())], names=["doc_id", "text_hash", "n_shingles", "digest", "keys", "sketch"])


def _neighbours(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of rows at most ``NEIGHBOURS`` apart that share a long enough prefix, from sorted rows.

    Documents of very different sizes can be similar neither to each other nor to one third document.
    """
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        tree = batch.column(0).to_numpy(zero_copy_only=False)
        key = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=">u4").reshape(-1, DEPTH)
        node = batch.column(2).to_numpy(zero_copy_only=False)
        size = batch.column(3).to_numpy(zero_copy_only=False)
        new = 0
        if last is not None:
            new = len(last[0])
            tree, key, node, size = (np.concatenate([old, now]) for old, now in zip(last, (tree, key, node, size), strict=True))
        left, right = [], []
        for step in range(1, min(NEIGHBOURS, len(node) - 1) + 1):
            shared = np.cumprod(key[:-step] == key[step:], axis=1).sum(axis=1) * (tree[:-step] == tree[step:])
            alike = np.minimum(size[:-step], size[step:]) >= (percent / 100) ** 2 * np.maximum(size[:-step], size[step:])
            near = np.flatnonzero((shared >= LEAST_PREFIX) & alike & (np.arange(step, len(node)) >= new))
            left.append(node[near])
            right.append(node[near + step])
        if left:
            a, b = np.concatenate(left), np.concatenate(right)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])
        last = tree[-NEIGHBOURS:], key[-NEIGHBOURS:], node[-NEIGHBOURS:], size[-NEIGHBOURS:]


def _compare(percent: int):
    """Pairs of sketches that leave room for a link, or for a third document linked to both.

    ``possible`` tells the former; ``alike`` estimates the similarity in percent.
    """
    indirect = max(2 * percent - 100, 0)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, possible, alike = [], [], []
            for s, t, x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), batch.column(4), batch.column(5), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                if len(x) < len(y):
                    x, y = y, x
                while len(x) > len(y):
                    x = x[:len(x) // 2] ^ x[len(x) // 2:]
                bits, cells = int(np.bitwise_count(x ^ y).sum()), 64 * len(x)
                unshared = min(-cells / 2 * np.log(max(1 - 2 * bits / cells, 1e-9)), s + t)
                near.append(bits <= unshared_at_most(s, t, indirect))
                possible.append(bits <= unshared_at_most(s, t, percent))
                alike.append(100 * (s + t - unshared) / (s + t + unshared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(possible, pa.bool_()), pa.array(alike, pa.float64())],
                                             names=["a", "b", "possible", "alike"]).filter(pa.array(near, pa.bool_()))
    return compare


def _similar(percent: int):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = shingles(x.as_py()), shingles(y.as_py())
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return check


def candidate_pairs(signed: DataFrame, percent: int) -> DataFrame:
    """Neighbours in the sorted orders, as nodes ``a`` < ``b``."""
    rows = signed.select("node", "n_shingles", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda i: F.substring(F.col("keys"), i * (4 * DEPTH) + 1, F.lit(4 * DEPTH)))).alias("tree", "key"))
    # Equal keys stand in another order in every tree, so that each brings new neighbours.
    order = ["tree", "key", "tie"]
    ordered = rows.withColumn("tie", F.xxhash64("tree", "node")).repartitionByRange(*order).sortWithinPartitions(*order).select("tree", "key", "node", "n_shingles")
    return ordered.mapInArrow(lambda batches: _neighbours(batches, percent), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """Group documents linked by a Jaccard similarity of their shingle sets of at least ``percent``.

    Returns per row of ``docs``: ``doc_id`` (a whole number), ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept`` (whether it is the document's own). Documents with
    equal sets form one class at once, so large groups of copies cost no pairs. Documents without words
    are linked with nothing. Rows that repeat an id are separate documents, of which all with the
    smallest id of their group are kept. Rows with a NULL id are linked like others; a group of such
    rows only has a NULL ``component_id``, and they are kept in that case alone. Other columns are
    ignored.

    Links are confirmed in rounds. In each, every group tries its most promising neighbour among those
    that a hash puts before it, which joins most of a large group with one pair per member. Once
    few pairs are left per group, all are tried. Then documents that stand beside a group, but are not
    linked to it, are held against its central member and the one nearest to their neighbour, until
    no group grows. Copies of one text that are less like each other than like the text are found this way.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    signed = stored(texts.mapInArrow(_sign, "doc_id long, text_hash long, n_shingles long, digest binary, keys binary, sketch binary"), "signatures")
    classes = signed.filter("n_shingles > 0").groupBy("digest").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first"), *[F.first(c).alias(c) for c in ("n_shingles", "keys", "sketch")])
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "classes")
    sketches = classes.select("node", "n_shingles", "sketch")
    met = candidate_pairs(classes, percent).join(sketches.toDF("a", "size_a", "sketch_a"), "a").join(sketches.toDF("b", "size_b", "sketch_b"), "b")
    pairs = stored(met.select("a", "b", "size_a", "size_b", "sketch_a", "sketch_b").mapInArrow(_compare(percent), "a long, b long, possible boolean, alike double"), "candidates")

    def confirmed(some: DataFrame) -> DataFrame:
        ends = some.select(F.col("a").alias("node")).union(some.select("b")).distinct()
        # Stored, so that its size is known: if it is small, the texts are filtered without a shuffle.
        chosen = stored(classes.join(ends, "node").select("node", F.col("first.doc_id").alias("first_id"), "first.text_hash"), "chosen")
        bodies = likely_members(texts, chosen, "text_hash").join(chosen, "text_hash").filter(F.col("doc_id").eqNullSafe(F.col("first_id"))).dropDuplicates(["node"])
        bodies = stored(bodies.select("node", "text"), "compared-texts")
        joined = some.select("a", "b").join(bodies.toDF("a", "text_a"), "a").join(bodies.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
        return stored(joined.mapInArrow(_similar(percent), "a long, b long"), "links")

    def crossing(some: DataFrame, groups: DataFrame) -> DataFrame:
        placed = some.join(groups.toDF("a", "group_a"), "a", "left").join(groups.toDF("b", "group_b"), "b", "left")
        placed = placed.withColumns({"group_a": F.coalesce("group_a", "a"), "group_b": F.coalesce("group_b", "b")})
        return placed.filter("group_a != group_b")

    def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
        return stored(connected_components(groups.toDF("a", "b").union(links), "a", "b"), "groups")

    links = tried = pairs.select("a", "b").filter("false")
    groups, left_per_group = links.toDF("node", "component"), 4
    # Groups only grow, so a pair that a round leaves out stays out.
    still_open = pairs.filter("possible").select("a", "b", "alike")
    while True:
        rest = stored(crossing(still_open, groups).join(tried, ["a", "b"], "left_anti"), "open-pairs")
        still_open = rest.select("a", "b", "alike")
        first_is_later = F.struct(F.xxhash64("group_a"), "group_a") > F.struct(F.xxhash64("group_b"), "group_b")
        picked = rest.groupBy(F.when(first_is_later, F.col("group_a")).otherwise(F.col("group_b")).alias("group")).agg(
            F.max_by(F.struct("a", "b"), F.struct("alike", "a", "b")).alias("pair"))
        picked = stored(picked.select("pair.a", "pair.b"), "picked-pairs")
        n_rest = rest.count()
        last = n_rest <= left_per_group * picked.count()
        tries = rest.select("a", "b") if last else picked
        if n_rest:
            found = confirmed(tries)
            groups, links, tried = merged(groups, found), links.union(found), tried.union(tries)
        if last:
            break
        left_per_group *= 4

    ends_of = pairs.select(F.col("a").alias("node"), "alike").union(pairs.select("b", "alike"))
    central = stored(ends_of.groupBy("node").agg(F.sum(F.greatest(F.col("alike") - max(2 * percent - 100, 0), F.lit(0.0))).alias("weight")), "central")
    apart = pairs
    while True:
        apart = stored(crossing(apart.select("a", "b"), groups).select("a", "b", "group_a", "group_b"), "apart")
        hubs = groups.join(central, "node").groupBy("component").agg(F.max_by("node", F.struct("weight", -F.col("node"))).alias("hub"))
        linked = links.union(links.select("b", "a")).toDF("node", "other").join(central.toDF("other", "weight"), "other")
        beside = linked.groupBy("node").agg(F.max_by("other", F.struct("weight", -F.col("other"))).alias("hub"))
        by_group = apart.select(F.col("a").alias("x"), F.col("group_b").alias("component")).union(apart.select("b", "group_a")).distinct().join(hubs, "component")
        by_member = apart.select(F.col("a").alias("x"), F.col("b").alias("node")).union(apart.select("b", "a")).join(beside, "node")
        tries = by_group.select("x", "hub").union(by_member.select("x", "hub")).select(F.least("x", "hub").alias("a"), F.greatest("x", "hub").alias("b")).distinct()
        tries = stored(tries.join(tried, ["a", "b"], "left_anti"), "tries")
        found = confirmed(tries)
        if found.isEmpty():
            break
        groups, links, tried = merged(groups, found), links.union(found), tried.union(tries)

    placed = classes.select("digest", "node", F.col("first.doc_id").alias("first_id")).join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = placed.join(smallest, "component").select("digest", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (signed.select("doc_id", "n_shingles", "digest").join(members, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")))
