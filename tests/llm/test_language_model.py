"""The language model's scores are probabilities, and its counts equal a plain restatement."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter
from math import log10
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from strata.llm import language_model as lm


def words_of(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), ""]


@pytest.fixture
def table(spark):
    texts = [" ".join(f"w{(i * j * j) % 23}" if j % 3 else "The" for j in range(i % 40)) for i in range(200)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "the W1 new"), (None, None), (7, "the W1 \u000bÀ"), (7, "the W1 \u000bÀ"), (-5, "")]
    return spark.createDataFrame(rows, "doc_id int, text string").repartition(3)


@pytest.mark.parametrize("tokens_per_block", [500_000, 100])
def test_counts_and_base_score_equal_a_restatement(table, monkeypatch, tokens_per_block):
    monkeypatch.setattr(lm, "TOKENS_PER_BLOCK", tokens_per_block)
    monkeypatch.setattr(lm, "PIECE_BYTES", 3000)
    held = F.coalesce(F.col("doc_id") % 10 == 0, F.lit(False))
    got = sorted(((r.doc_id is None, r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6), r.held_out) for r in lm.score_documents(table, held).collect()))
    rows = [(r.doc_id, words_of(r.text)) for r in table.collect()]
    counts = Counter(w for i, text in rows if i is None or i % 10 for w in text)
    total, distinct = sum(counts.values()), len(counts)
    expected = [(i is None, i or 0, len(text), sum(counts[w] > 0 for w in text), total,
                 round(sum(log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in text), 6), i is not None and i % 10 == 0) for i, text in rows]
    assert got == sorted(expected)


def test_probabilities_after_each_context_sum_to_one(spark):
    random = np.random.default_rng(3)
    words, contexts = np.arange(1, 41, dtype=np.uint64), np.arange(6, dtype=np.uint16)
    counts = random.poisson(random.pareto(0.7, (40, 6)))
    counts[7] = 0  # stands for every unknown word
    counts[:, 5] = 0  # a context that was never seen
    frequent = words[[3, 20]]

    def block(number: int, pairs: list[tuple[int, int]]) -> dict:
        w, c = np.array(sorted(pairs)).T
        return {"block": number, "type_words": words[w].tobytes(), "type_contexts": contexts[c].tobytes(), "type_counts": lm._narrow(counts[w, c])}

    # Words stay whole in a block, but for the frequent ones, whose contexts are spread.
    parts = [[], [], []]
    for w in range(40):
        for c in range(6):
            parts[(w + c * (w in (3, 20))) % 3].append((w, c))
    rows = [block(i, pairs) for i, pairs in enumerate(parts)]
    table = spark.createDataFrame(rows, "block long, type_words binary, type_contexts binary, type_counts binary")
    history = []
    for _ in range(4):
        history.append(lm._next_totals(table, frequent, history))
    blocks = [lm.Block(row, frequent) for row in rows]
    for seed, totals in enumerate(history):
        sums = sum(np.bincount(b.contexts, b.probability(totals), 6) for b in blocks)
        assert np.allclose(sums, 1, atol=1e-9)
        for b in blocks:
            b.resample(totals, seed)


def test_packing_holds_few_bytes_per_token(monkeypatch):
    monkeypatch.setattr(lm.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    text = " ".join(f"w{i % 977}" for i in range(1000))
    batch = pa.RecordBatch.from_arrays([pa.array(range(600)), pa.array([text] * 600), pa.array([i % 10 == 0 for i in range(600)])], names=["doc_id", "text", "held_out"])
    pack = lm._pack(np.array([], dtype=np.uint64), 20)
    tracemalloc.start()
    tokens = sum(len(row["contexts"] or b"") // 2 for packed in pack(iter([batch])) for row in packed.to_pylist())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert tokens == 600 * 1001
    assert peak < 45 * tokens, peak / tokens


def test_scores_sent_back_do_not_grow_with_the_number_of_blocks():
    random = np.random.default_rng(5)
    documents = [" ".join(f"w{w}" for w in random.zipf(1.3, 300) % 5000) for _ in range(200)]
    rows = pa.RecordBatch.from_arrays([pa.array(range(200)), pa.array(documents), pa.array([False] * 200)], names=["doc_id", "text", "held_out"])

    def sent(blocks: int) -> int:
        frequent = np.array([], dtype=np.uint64)
        packed = pa.Table.from_batches(lm._pack(frequent, blocks)(iter([rows])))
        merged = [lm._merge(packed.filter(pc.equal(packed["block"], b))) for b in range(blocks) if b in packed["block"].to_pylist()]
        empty = [np.zeros(lm.CONTEXTS)] * 2
        totals = lm.Totals(60_200, 5000, *empty, 5000, 5000, *[np.array([])] * 3)
        return sum(part.nbytes for block in merged for part in lm._score(frequent, [totals])(iter(block.to_batches())))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lm.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
        assert sent(100) < 1.3 * sent(5)
