"""Spelling variants against all pairs of words, on words made up here."""

from __future__ import annotations

import random

from strata.llm import spelling_variants as sv


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    return any(a[:i] + (a[i + 1:] if len(a) == len(b) else a[i:]) == b[:i] + b[i + 1:] for i in range(len(b)))


def expected(counts, share=2):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best is not None and counts[best] >= share * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word
    return sorted((w, str(form.get(w)), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items())


def rows_of(frame):
    return sorted((r.word, str(r.form), r.root, r.n, r.n_near, r.form_n) for r in frame.collect())


def test_forms_equal_those_of_all_pairs(spark):
    pick, words = random.Random(4), set()
    while len(words) < 700:
        word = "".join(pick.choice("abß") for _ in range(pick.randint(5, 9)))
        words |= {word, word[1:] + "a", word + "b"}
    words = {w for w in words if len(w) >= 5} | {"aaaaa" * 40, "aaaaa" * 40 + "b", "z" * 20_000}
    counts = {w: pick.choice([3, 4, 6, 6, 12, 25, 50]) for w in sorted(words)}
    frame = spark.createDataFrame([(w, n, 1) for w, n in counts.items()] + [(None, 9, 1)], "word string, n long, width int")
    assert rows_of(sv.variant_groups(frame)) == expected(counts)


def test_vocabulary_counts_whole_runs_of_letters(spark):
    texts = ["Straße,straße STRAße straßen1 abcd", "ÉTUDE Étude étude étude étude", None, "", "1 2 3", "中文中文中文"]
    got = {r.word: r.n for r in sv.vocabulary(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert got == {"straße": 3, "étude": 3}


def test_no_words_give_no_rows(spark):
    assert sv.variant_groups(spark.createDataFrame([], "word string, n long")).count() == 0
