"""Spelling variants: words of a vocabulary that are one edit apart, grouped under their commonest form.

The vocabulary is searched as sorted lists. A word is held against a list with an edit matrix of
which only the three cells around the diagonal can stay within one edit. Words that follow each
other share a prefix, and the matrix rows of that prefix are computed once for all of them; where
the least cell of a row exceeds one edit, the whole range of words with this prefix is skipped.

Two words one edit apart share their first half or their second half. So each word stands in one
list of words with its first half, and in one of reversed words with its second half. Lists are
searched apart from each other, by all of their words side by side.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.sorted_groups import whole_groups
from strata.llm.storage import stored
from strata.llm.workers import ship_library

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
CELLS_AT_ONCE = 2_000_000

_FAR = np.int8(9)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter()
        for text in batch.column(0).to_pylist():
            # Lower-cases A-Z only, as bytes know no other letters.
            counts.update(LETTERS.findall((text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])


def vocabulary(docs: DataFrame, text: str = "text", min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n``: runs of Latin letters, A-Z lower-cased, with how often they occur in all texts."""
    ship_library(docs.sparkSession)
    counts = docs.select(F.col(text)).mapInArrow(_count, "word string, n long").filter(F.length("word") >= min_letters)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def one_edit_apart(codes: np.ndarray, lengths: np.ndarray, lists: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows exactly one edit apart within sorted lists: (a word of the lesser length, the other).

    ``codes`` holds one word per row, padded with 0, of ``codes.shape[1]`` letters or one less. Words
    of one list stand together, in order, and have the first ``shared`` letters in common.
    """
    rows, width = codes.shape
    same = np.logical_and.accumulate(codes[1:] == codes[:-1], axis=1).sum(axis=1)
    prefix = np.concatenate([[0], np.where(lists[1:] == lists[:-1], same, 0)])
    codes = np.pad(codes, ((0, 0), (0, 2)))
    first = np.flatnonzero(np.concatenate([[True], lists[1:] != lists[:-1]]))
    last = np.append(first[1:], rows)
    of_row = np.repeat(np.arange(len(first)), last - first)
    found = []
    asking = np.flatnonzero(lengths == width - 1)
    # A query is followed along one range of words per prefix: lo to hi, with the matrix cells before,
    # on and after the diagonal.
    step = max(CELLS_AT_ONCE // (40 * width), 1)
    for start in range(0, len(asking), step):
        query = asking[start:start + step]
        lo, hi = first[of_row[query]], last[of_row[query]]
        before, on, after = np.full(len(query), 1, np.int8), np.zeros(len(query), np.int8), np.full(len(query), 1, np.int8)
        for depth in range(shared, width):
            starts = np.append(np.flatnonzero(prefix <= depth), rows)
            begin, end = np.searchsorted(starts, lo), np.searchsorted(starts, hi)
            parent = np.repeat(np.arange(len(query)), end - begin)
            child = np.arange(len(parent)) - np.repeat(np.cumsum(end - begin) - (end - begin), end - begin) + begin[parent]
            query, lo, hi = query[parent], starts[child], starts[child + 1]
            letter = codes[lo, depth]
            new_before = np.minimum(before[parent] + (codes[query, depth - 1] != letter), on[parent] + 1)
            new_on = np.minimum(np.minimum(on[parent] + (codes[query, depth] != letter), after[parent] + 1), new_before + 1)
            new_after = np.minimum(after[parent] + (codes[query, depth + 1] != letter), new_on + 1)
            # Cells beyond the query's end do not exist.
            new_on = np.where(depth + 1 > width - 1, _FAR, new_on)
            new_after = np.where(depth + 2 > width - 1, _FAR, new_after)
            alive = (np.minimum(np.minimum(new_before, new_on), new_after) <= 1) & (letter != 0)
            query, lo, hi, before, on, after = (x[alive] for x in (query, lo, hi, new_before, new_on, new_after))
            if depth + 1 >= width - 1:
                distance = on if depth + 1 == width - 1 else before
                ends = (lengths[lo] == depth + 1) & (distance == 1) & ((lengths[lo] == width) | (lo > query))
                found.append((query[ends], lo[ends]))
            if not len(query):
                break
    return tuple(np.concatenate(side) for side in zip(*found, strict=True)) if found else (np.array([], int), np.array([], int))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in whole_groups(batches, ["width", "backwards", "list"]):
        widths, backwards = batch.column("width").to_numpy(), batch.column("backwards").to_numpy()
        cuts = np.flatnonzero((np.diff(widths) != 0) | (np.diff(backwards) != 0)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(widths)], strict=True):
            width, reverse, part = int(widths[start]), backwards[start] == 1, batch.slice(start, end - start)
            spelled = part.column("spelled").to_pylist()
            codes = np.array(spelled, dtype=f"U{width}").view(np.uint32).reshape(-1, width)
            lengths = np.fromiter(map(len, spelled), np.int64, len(spelled))
            half = (width - 1) // 2
            shared = width - 1 - half if reverse else half
            lists = np.cumsum(np.concatenate([[0], (codes[1:, :shared] != codes[:-1, :shared]).any(axis=1)]))
            a, b = one_edit_apart(codes, lengths, lists, shared)
            if reverse:
                # Pairs with an equal first half are found among the words that are not reversed.
                places = np.arange(1, half + 1)
                other = (codes[a[:, None], lengths[a][:, None] - places] != codes[b[:, None], lengths[b][:, None] - places]).any(axis=1)
                a, b = a[other], b[other]
            if len(a):
                both, near = pa.array(np.concatenate([a, b])), pa.array(np.concatenate([b, a]))
                yield pa.RecordBatch.from_arrays([part.column(c).take(i) for i in (both, near) for c in ("word", "n")], names=["word", "n", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of different words exactly one inserted, deleted or replaced letter apart, from both sides.

    ``words`` has distinct values of ``word`` and ``n``; returns ``word``, ``n``, ``near`` and ``near_n``.
    """
    length = F.length("word")
    width = F.explode(F.array(length, length + 1)).alias("width")
    entries = words.select("word", "n", width).withColumn("half", F.floor((F.col("width") - 1) / 2).cast("int"))
    sides = entries.withColumn("backwards", F.explode(F.array(F.lit(0), F.lit(1))))
    spelled = sides.withColumn("spelled", F.when(F.col("backwards") == 1, F.reverse("word")).otherwise(F.col("word")))
    shared = F.when(F.col("backwards") == 1, F.col("width") - 1 - F.col("half")).otherwise(F.col("half"))
    listed = spelled.select("width", "backwards", F.xxhash64(F.substring("spelled", F.lit(1), shared)).alias("list"), "spelled", "word", "n")
    keys = ["width", "backwards", "list"]
    return listed.repartition(*keys).sortWithinPartitions(*keys, "spelled").mapInArrow(_search, "word string, n long, near string, near_n long")


def variant_groups(words: DataFrame, share: int = 2) -> DataFrame:
    """The form under which each word of a vocabulary belongs.

    ``words`` has distinct values of ``word`` and ``n``, its count. Returns per word: ``form``, the
    commonest word one edit apart if it is at least ``share`` times as common (ties: the smallest in
    code-point order), else NULL; ``root``, where following the forms ends, the word itself without
    a form; ``n``, ``n_near``, the number of words one edit apart, and ``form_n``, the form's count.
    A NULL word is left out.
    """
    ship_library(words.sparkSession)
    words = stored(words.filter("word IS NOT NULL"), "vocabulary")
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    joined = words.join(best, "word", "left").withColumn("form_n", -F.col("best.col1"))
    common = F.col("form_n") >= share * F.col("n")
    forms = stored(joined.select("word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                 F.when(common, F.col("form_n")).alias("form_n")), "forms")
    # Counts grow along the forms, so there are no circles; each round doubles the steps followed.
    roots = forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.toDF("root", "next")
        if roots.join(onward, "root", "left_semi").isEmpty():
            break
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
