"""Similarity join of documents by the Jaccard similarity of their word n-grams, by set size.

Small sets are joined by subsets: two sets are similar exactly if they share a subset of a size
that follows from theirs, so each set lists its subsets of these sizes and equal ones link.
Large sets have too many subsets and are joined through inverted lists: of each set the rarest
n-grams are posted, enough of them that similar sets meet in a list. A list is scanned with
parity sketches, which bound the number of n-grams that two sets do not share; pairs within the
bound are confirmed on the full sets. The boundary between small and large is where the costs of
both ways are least.

Equal sets form one class from the start. A scan lists links to one member of each group rather
than all pairs, so the number of pairs stays near that of documents. A last scan covers every
pair that still lies in two groups, which makes the groups exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.membership import likely_members
from strata.llm.sorted_groups import group_starts, whole_groups
from strata.llm.storage import stored
from strata.llm.vectors import tree_sum
from strata.llm.workers import ship_library
from strata.operators.graph import connected_components

COUNTERS = 1 << 20
COUNTER_PARTS = 16
LARGEST_SMALL = 29
LIST_BLOCK = 4096
LIST_KEYS = ["element", "low", "high"]

_MIX = np.uint64(0x9E3779B97F4A7C15)


def needed_overlap(s: int, t: int, percent: int) -> int:
    """Elements that sets of ``s`` and ``t`` elements must share to be similar."""
    return -(-percent * (s + t) // (100 + percent))


def word_runs(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words in a text, A-Z lower-cased; a shorter text is one run."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    width = min(len(words), width)
    runs = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        runs = (runs ^ hashes[i:len(words) - width + 1 + i]) * _MIX
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def _counter(runs: np.ndarray) -> np.ndarray:
    return (runs >> np.uint64(44)).astype(np.int64)


def _count(width: int):
    """One vector of counters per task: in how many of its documents the n-grams of each counter occur."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(counts, _counter(word_runs(text.as_py(), width)), 1)
        leaf = TaskContext.get().partitionId()
        for part, piece in enumerate(np.split(counts, COUNTER_PARTS)):
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([leaf]), pa.array([piece.tobytes()], pa.binary())], names=["part", "leaf", "counts"])
    return count


def sketch(runs: np.ndarray) -> np.ndarray:
    """Parity of the number of elements per cell; two sketches differ in at most as many bits as the sets in elements.

    Half as many cells as elements are enough for unrelated sets to differ in more bits than similar ones may.
    """
    cells = max(512, 1 << (len(runs) // 2).bit_length())
    parity = np.bincount((runs & np.uint64(cells - 1)).astype(np.int64), minlength=cells).astype(np.uint8) & 1
    return np.packbits(parity).view(np.uint64)


def _describe(width: int, percent: int, counts: np.ndarray):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, sketches, rarest, small = [], [], [], [], []
            for text in batch.column(1):
                runs = word_runs(text.as_py(), width)
                n = len(runs)
                sizes.append(n)
                digests.append(xxhash.xxh3_128_digest(runs.tobytes()))
                # A partner shares ``percent`` of the set at least, and so one of the rarest others and one more.
                posted = n - -(-percent * n // 100) + 1 if n and (percent * n // 100 < n - 1 or needed_overlap(n, n + 1, percent) <= n) else 0
                by_count = np.lexsort((runs, counts[_counter(runs)]))[:posted]
                rarest.append(runs[by_count].view(np.int64))
                sketches.append(sketch(runs).tobytes() if posted else None)
                small.append(runs.tobytes() if posted and n <= LARGEST_SMALL else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary()),
                                              pa.array(rarest, pa.list_(pa.int64())), pa.array(small, pa.binary())],
                                             names=["doc_id", "text_hash", "size", "digest", "sketch", "rarest", "runs"])
    return describe


def subset_sizes(size: int, percent: int) -> list[tuple[int, int, int]]:
    """(smaller size, larger size, shared) for every pair of sizes that a similar pair with a set of ``size`` can have."""
    partners = range(-(-percent * size // 100), 100 * size // percent + 1)
    return [(min(size, t), max(size, t), needed_overlap(size, t, percent)) for t in partners if t and needed_overlap(size, t, percent) <= min(size, t)]


def _subsets(percent: int, largest: int):
    """Hashes of all subsets that could be shared with a similar set of up to ``largest`` elements."""
    def subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, value in zip(*batch.columns, strict=True):
                runs = np.frombuffer(value.as_buffer(), np.uint64)
                mixed = (runs ^ (runs >> np.uint64(31))) * _MIX
                for low, high, shared in subset_sizes(len(runs), percent):
                    if high > largest:
                        continue
                    left_out = np.array(list(combinations(range(len(runs)), len(runs) - shared)), dtype=np.int64)
                    keys = mixed.sum() - mixed[left_out].sum(axis=1, dtype=np.uint64) if left_out.size else mixed.sum(keepdims=True)
                    n = len(keys)
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.full(n, low)), pa.array(np.full(n, high)), pa.array(np.full(n, len(runs))), pa.array(np.full(n, node.as_py()))],
                                                     names=["subset", "low", "high", "size", "node"])
    return subsets


def small_links(classes: DataFrame, percent: int, largest: int) -> DataFrame:
    """Links (``a``, ``b``) among sets of up to ``largest`` elements.

    Sets that share a subset are all similar to any one of the smaller size among them.
    """
    keyed = classes.filter(F.col("runs").isNotNull() & (F.col("size") <= largest)).select("node", "runs").mapInArrow(
        _subsets(percent, largest), "subset long, low long, high long, size long, node long")
    centres = keyed.filter("size = low").groupBy("subset", "low", "high").agg(F.min("node").alias("a"))
    return keyed.join(centres, ["subset", "low", "high"]).filter("node != a").select("a", F.col("node").alias("b")).distinct()


def _fold(bits: np.ndarray, words: int) -> np.ndarray:
    """Sketches shortened to ``words`` 64-bit words."""
    while bits.shape[1] > words:
        half = bits.shape[1] // 2
        bits = bits[:, :half] ^ bits[:, half:]
    return bits


def scan_list(nodes: np.ndarray, sizes: np.ndarray, groups: np.ndarray, halves: np.ndarray | None, sketches: list[bytes], percent: int, above: int,
              all_pairs: bool) -> list[tuple[int, int]]:
    """Pairs of one inverted list that may be similar and lie in different ``groups``.

    Rows come in order of size. With ``halves`` only pairs across the two halves count, and only those
    with a set of more than ``above`` elements. Unless ``all_pairs``, a pair joins its groups, and each
    row is paired with one row of a group, the most alike.
    """
    pairs, groups = [], groups.copy()
    words = np.array([len(s) // 8 for s in sketches])
    for level in np.unique(words):
        at = np.flatnonzero(words >= level)
        bits = np.empty((len(at), level), np.uint64)
        for width in np.unique(words[at]):
            of_width = words[at] == width
            bits[of_width] = _fold(np.frombuffer(b"".join(sketches[i] for i in at[of_width]), np.uint64).reshape(-1, width), level)
        ends = np.searchsorted(sizes[at], 100 * sizes[at] // percent, side="right")
        for i in range(int((words[at] == level).sum())):
            later = slice(i + 1, ends[i])
            s, t = sizes[at[i]], sizes[at[later]]
            if not len(t) or t[-1] <= above:
                continue
            unshared = s + t - 2 * (-(-percent * (s + t) // (100 + percent)))
            near = (np.bitwise_count(bits[later] ^ bits[i]).sum(axis=1, dtype=np.int64) <= unshared) & (groups[at[later]] != groups[at[i]]) & (t > above)
            if halves is not None:
                near &= halves[at[later]] != halves[at[i]]
            found = at[later][near]
            if all_pairs:
                pairs += [(nodes[at[i]], nodes[j]) for j in found]
                continue
            while len(found):
                best = found[np.argmin(np.bitwise_count(bits[np.searchsorted(at, found)] ^ bits[i]).sum(axis=1))]
                pairs.append((nodes[at[i]], nodes[best]))
                groups[groups == groups[best]] = groups[at[i]]
                found = found[groups[found] != groups[at[i]]]
    return pairs


def _scan(percent: int, above: int, all_pairs: bool):
    """Scan lists that arrive row by row, in order of list and size."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, LIST_KEYS):
            starts = group_starts(batch, LIST_KEYS)
            low, high, node, size, group, half = (batch.column(c).to_numpy() for c in ("low", "high", "node", "size", "component", "own"))
            sketches, pairs, elements = batch.column("sketch"), [], []
            for a, b in zip(starts, np.append(starts[1:], batch.num_rows), strict=True):
                if b - a > 1:
                    halves = None if low[a] == high[a] else half[a:b]
                    found = scan_list(node[a:b], size[a:b], group[a:b], halves, sketches.slice(a, b - a).to_pylist(), percent, above, all_pairs)
                    pairs += found
                    elements += [batch.column("element")[a].as_py()] * len(found)
            if pairs:
                ends = np.sort(np.array(pairs, dtype=np.int64), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1]), pa.array(elements, pa.int64())], names=["a", "b", "element"])
    return scan


def _sets(width: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([word_runs(t.as_py(), width).tobytes() for t in batch.column(1)], pa.binary())], names=["node", "runs"])
    return sets


def _similar(percent: int):
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return similar


def cheapest_boundary(classes: DataFrame, postings: DataFrame, percent: int) -> int:
    """The largest set size for which listing subsets costs less than scanning lists."""
    sets = {r["size"]: r["n"] for r in classes.filter(F.col("runs").isNotNull()).groupBy("size").agg(F.count(F.lit(1)).alias("n")).collect()}
    scans = {r["size"]: r["n"] for r in postings.filter(F.col("size") <= LARGEST_SMALL).groupBy("size").agg(F.sum("listed").alias("n")).collect()}
    best, boundary, cost = 0, 0, 0
    for size in range(1, LARGEST_SMALL + 1):
        cost += sets.get(size, 0) * sum(comb(size, shared) for _, _, shared in subset_sizes(size, percent)) - scans.get(size, 0)
        if cost <= best:
            best, boundary = cost, size
    return boundary


def similarity_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, percent: int = 90) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of at least ``percent``.

    Returns per row of ``docs``: ``doc_id`` (a whole number), ``n_shingles``, the number of distinct runs
    of ``words`` words, and ``component_id``, the smallest id reachable by links. A document with fewer
    words has one run, all of them; one without words is linked with nothing. Rows with a NULL id are
    linked like others; a group of such rows only has a NULL ``component_id``. Rows that repeat an id
    are separate documents. Other columns are ignored.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    counts = np.zeros((COUNTER_PARTS, COUNTERS // COUNTER_PARTS), np.int64)
    for row in tree_sum(texts.select("text").mapInArrow(_count(words), "part long, leaf long, counts binary")).collect():
        counts[row["part"]] = np.frombuffer(row["counts"], np.int64)
    counts = np.minimum(counts.ravel(), np.iinfo(np.int32).max).astype(np.int32)

    described = stored(texts.mapInArrow(_describe(words, percent, counts), "doc_id long, text_hash long, size long, digest binary, sketch binary, rarest array<long>, runs binary"), "described")
    classes = described.filter("size > 0").groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"), *[F.first(c).alias(c) for c in ("size", "sketch", "rarest", "runs")])
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "classes")
    postings = classes.select("node", "size", F.explode("rarest").alias("element"))
    lists = postings.groupBy("element").agg(F.count(F.lit(1)).alias("listed")).filter("listed > 1")
    postings = stored(postings.join(lists, "element"), "postings")
    small = cheapest_boundary(classes, postings, percent)

    links = stored(small_links(classes, percent, small), "links")
    groups = stored(connected_components(links, "a", "b"), "groups")
    # Sets up to the boundary are in the lists only to meet larger ones. A list longer than a block is
    # dealt over several, and every two of them meet in one task.
    blocks = F.ceil(F.col("listed") / LIST_BLOCK)
    large = postings.filter(F.col("size") * 100 >= percent * (small + 1)).withColumn("own", F.pmod(F.xxhash64("node"), blocks))
    met = large.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    cells = met.select("element", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "size", "own")

    def candidates(cells: DataFrame, groups: DataFrame, all_pairs: bool) -> DataFrame:
        placed = classes.select("node", "sketch").join(groups.toDF("node", "component"), "node", "left")
        rows = cells.join(placed.select("node", F.coalesce("component", "node").alias("component"), "sketch"), "node").select(
            "element", "low", "high", "node", "size", "component", "own", "sketch")
        return rows.repartition(*LIST_KEYS).sortWithinPartitions(*LIST_KEYS, "size", "node").mapInArrow(_scan(percent, small, all_pairs), "a long, b long, element long")

    def confirmed(pairs: DataFrame) -> DataFrame:
        ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        # Stored, so that its size is known: if it is small, the texts are filtered without a shuffle.
        chosen = stored(classes.join(ends, "node").select("node", F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("text_hash")), "chosen")
        bodies = likely_members(texts, chosen, "text_hash").join(chosen, "text_hash").filter(F.col("doc_id").eqNullSafe(F.col("first_id"))).dropDuplicates(["node"])
        sets = stored(bodies.select("node", "text").mapInArrow(_sets(words), "node long, runs binary"), "sets")
        joined = pairs.join(sets.toDF("a", "runs_a"), "a").join(sets.toDF("b", "runs_b"), "b").select("a", "b", "runs_a", "runs_b")
        return joined.mapInArrow(_similar(percent), "a long, b long")

    found = stored(candidates(cells, groups, False), "candidates")
    tried = found.select("a", "b").distinct()
    groups = stored(connected_components(groups.toDF("a", "b").union(confirmed(tried)), "a", "b"), "groups")
    # Lists without a candidate in the first scan have none in the second.
    open_lists = stored(found.select("element").distinct(), "open-lists")
    rest = candidates(cells.join(open_lists, "element", "left_semi"), groups, True).select("a", "b").distinct()
    rest = stored(rest.join(tried, ["a", "b"], "left_anti"), "candidates")
    groups = stored(connected_components(groups.toDF("a", "b").union(confirmed(rest)), "a", "b"), "groups")

    placed = classes.select("digest", "node", F.col("first.doc_id").alias("first_id")).join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = placed.join(smallest, "component").select("digest", "component_id")
    component: Column = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return described.select("doc_id", "size", "digest").join(members, "digest", "left").select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"))
