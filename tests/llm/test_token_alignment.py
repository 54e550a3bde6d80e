"""Alignment of two tokenizers against a plain walk over both token lists."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from strata.llm import token_alignment
from strata.llm.perfect_hash import PerfectHash

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTE_LEVEL, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = ["The quick brown fox jumps over the lazy dog.", "the dog's 2nd naïve café 😀 中文", "two  spaces", " leading", "line\nbreak\tand tab", "<|endoftext|> is text", "</s><unk>",
         None, "", " ", "x" * 3000, "the quick dog", "the quick dog", "don't"]


def walk(texts):
    """Per text the expected figures, from token bytes laid side by side."""
    a_model = tokenizers.Tokenizer.from_file(BYTE_LEVEL)
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    letters, docs, counts = token_alignment.byte_letters(), [], Counter()
    for text in texts:
        found = a_model.encode(" " + (text or ""), add_special_tokens=False)
        a = [(i, bytes(letters[c] for c in t)) for i, t in zip(found.ids, found.tokens, strict=True)]
        b = [(i, bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()) for i in b_model.encode(text or "") for p in [b_model.id_to_piece(i)]]
        if not text or not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
            docs.append(None)
            continue
        of_a, of_b = ([(i, n) for n, (i, t) in enumerate(side) for _ in t] for side in (a, b))
        links = [pair for n, pair in enumerate(zip(of_a, of_b, strict=True)) if not n or pair != (of_a[n - 1], of_b[n - 1])]
        groups, start = [], 0
        for n in range(1, len(of_a) + 1):
            if n == len(of_a) or (of_a[n] != of_a[n - 1] and of_b[n] != of_b[n - 1]):
                groups.append("|".join(",".join(str(i) for i, _ in dict.fromkeys(side[start:n])) for side in (of_a, of_b)))
                start = n
        pairs = [(x[0], y[0]) for x, y in links]
        counts.update(set(pairs))
        docs.append((len(a), len(b), len(groups), pairs, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    highest = {}
    for (i, _), n in counts.items():
        highest[i] = max(highest.get(i, 0), n)
    return [(0, 0, 0, 0, 0, 0, "") if d is None else (*d[:3], len(d[3]), sum(counts[p] == highest[p[0]] for p in d[3]), sum(counts[p] for p in d[3]), d[4]) for d in docs]


@pytest.mark.parametrize("pairs_per_part, parts_at_once", [(1 << 18, 16), (7, 3)])
def test_figures_equal_a_plain_walk(spark, monkeypatch, pairs_per_part, parts_at_once):
    monkeypatch.setattr(token_alignment, "PAIRS_PER_PART", pairs_per_part)
    monkeypatch.setattr(token_alignment, "PARTS_AT_ONCE", parts_at_once)
    docs = spark.createDataFrame([(None if i == 4 else i // 2, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int")
    got = token_alignment.align_tokenizers(docs, BYTE_LEVEL, PIECES).collect()
    wanted = [(None if i == 4 else i // 2, *figures) for i, figures in enumerate(walk(TEXTS))]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, wanted))


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokenizers(docs, BYTE_LEVEL, PIECES).count() == 0


def test_the_hash_numbers_its_keys_without_gaps_and_knows_strangers():
    keys = np.unique(np.random.default_rng(2).integers(0, 2**63, 20_000, dtype=np.uint64))
    known, strangers = keys[::2], keys[1::2]
    hashed = PerfectHash.build(known)
    assert sorted(hashed.index(known)) == list(range(len(known)))
    assert (hashed.keys[hashed.index(known)] == known).all() and (hashed.index(strangers) == -1).all()
