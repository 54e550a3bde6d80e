"""The similarity join against all pairs compared one by one, on texts made up here."""

from __future__ import annotations

import random

import numpy as np
import pytest

from strata.llm import jaccard_join

SCHEMA = "doc_id long, text string, size int, node string, a int"


def brute_force(rows, width=3, percent=90):
    """Smallest reachable id per row, from all pairs of rows."""
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        n = min(width, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set())
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    smallest = {}
    for (doc_id, _), x in zip(rows, label, strict=True):
        if doc_id is not None:
            smallest[x] = min(smallest.get(x, doc_id), doc_id)
    return sorted((str(r[0]), len(s), str(smallest.get(x))) for r, s, x in zip(rows, sets, label, strict=True))


def texts():
    """Families of short and long texts with a few words changed, and odd rows."""
    pick, out = random.Random(3), []
    for length in (4, 9, 12, 14, 21, 24, 31, 60, 150, 400):
        for family in range(4):
            base = [f"w{length}x{family}x{i}" for i in range(length)]
            for copy in range(7):
                words = list(base)
                for _ in range(pick.randint(0, 1 + length // 60)):
                    place = pick.choice([0, len(words) - 1, pick.randrange(len(words))])
                    words[place:place + 1] = pick.choice([[], [f"new{copy}"]])
                out.append(" ".join(words))
    return [*out, None, None, "", " \t\n", "One", "one", "two words", "TWO  words", out[0], "x" * 50_000, "é É"]


@pytest.mark.parametrize("boundary", [None, 0, 22])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, boundary):
    if boundary is not None:
        monkeypatch.setattr(jaccard_join, "cheapest_boundary", lambda *_: boundary)
    monkeypatch.setattr(jaccard_join, "LIST_BLOCK", 5)
    rows = list(enumerate(texts()))
    rows += [(None, rows[3][1]), (None, "only without id"), (7, rows[100][1]), (-4, rows[30][1])]
    docs = spark.createDataFrame([(i, t, 1, "n", 2) for i, t in rows], SCHEMA)
    got = sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in jaccard_join.similarity_groups(docs).collect())
    assert got == brute_force(rows)


def test_an_empty_table_gives_no_rows(spark):
    assert jaccard_join.similarity_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sketches_differ_in_no_more_bits_than_sets_in_elements():
    pick = np.random.default_rng(1)
    runs = np.unique(pick.integers(0, 2**63, 500, dtype=np.uint64))
    other = np.unique(np.concatenate([runs[20:], pick.integers(0, 2**63, 15, dtype=np.uint64)]))
    bits = np.bitwise_count(jaccard_join.sketch(runs) ^ jaccard_join.sketch(other)).sum()
    assert 20 <= bits <= 35 and (bits - 35) % 2 == 0


def test_similar_sets_share_a_listed_subset():
    assert jaccard_join.subset_sizes(9, 90) == [(9, 9, 9), (9, 10, 9)]
    assert (18, 20, 18) in jaccard_join.subset_sizes(20, 90)
