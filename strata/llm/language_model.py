"""A hierarchical Pitman-Yor language model, sampled and applied in blocks of words.

Every context (the word before, hashed to one of ``CONTEXTS``) is a restaurant that seats the
words seen after it; all restaurants share one parent, in which each of their tables is a
customer. Gibbs sampling takes the customers of one word out of one restaurant and seats them
again one by one, given everybody else. A word's probability is averaged over several samples.

Tokens are sent once to the block of their word, so a block knows all restaurants' counts of
its words. Blocks are resampled side by side; after each round they exchange only the totals of
the restaurants. Every draw is fixed by a seed, so a later pass repeats the seatings it needs
instead of storing them, and a lost task comes out the same. Words so frequent that they would swell a block are spread over all blocks,
and their totals are exchanged as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.workers import ship_library

CONTEXTS = 1 << 16
DISCOUNT, STRENGTH = 0.8, 1.0
ROUNDS, SAMPLES = 4, 3
TOKENS_PER_BLOCK = 500_000
PIECE_BYTES = 1 << 24
STRETCH = 1 << 16
END = 0

_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Totals:
    """What blocks share of one seating: all tokens and words, customers and tables of every context and
    of the parent, and of each frequent word its tokens and its customers and tables in the parent."""

    tokens: float
    words: float
    customers: np.ndarray
    tables: np.ndarray
    parent_customers: float
    parent_tables: float
    frequent_counts: np.ndarray
    frequent_customers: np.ndarray
    frequent_tables: np.ndarray

    def new_word_pull(self) -> float:
        """Weight of a new table in the parent: all words, and one that stands for the unknown, are equally likely."""
        return (STRENGTH + DISCOUNT * self.parent_tables) / (self.words + 1)


def token_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words of a text, A-Z lower-cased, and of the end that follows them."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)), np.uint64(END))


def seat(customers: np.ndarray, pull: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Tables taken when ``customers`` of one dish sit down in turn; ``pull`` is the weight of a new table.

    The first sixteen are seated one by one, later ones in groups that double the number seated.
    """
    tables = (customers > 0).astype(np.float64)
    seated, active = 1, np.flatnonzero(customers > 1)
    while len(active):
        upto = np.minimum(customers[active], seated + 1 if seated < 16 else 2 * seated)
        arriving = upto - seated
        new = pull[active] / (pull[active] + seated - DISCOUNT * tables[active])
        tables[active] += random.random(len(active)) < new if seated < 16 else np.minimum(random.poisson(arriving * new), arriving)
        seated = seated + 1 if seated < 16 else 2 * seated
        active = active[customers[active] > seated]
    return tables


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of documents of about ``PIECE_BYTES`` of text; a longer document is one of its own."""
    ends = np.cumsum([len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch.column(1).cast(pa.large_binary())])
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(int(np.searchsorted(ends, before + PIECE_BYTES, "right")), start + 1)
        yield batch.slice(start, end - start)
        start = end


def _narrow(values: np.ndarray) -> bytes:
    """Whole numbers in two bytes each if they fit, else in four or eight; ``_widen`` reads them."""
    most = values.max() if len(values) else 0
    size = 2 if most < 1 << 16 else 4 if most < 1 << 32 else 8
    return b"%d" % size + values.astype(f"u{size}").tobytes()


def _widen(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"u{data[:1].decode()}", offset=1).astype(np.int64)


def _places(word: np.ndarray, frequent: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The context and the block of each token, worked out a stretch at a time to hold few wide numbers."""
    context, block = np.empty(len(word), np.uint16), np.empty(len(word), np.uint32)
    for start in range(0, len(word), STRETCH):
        stretch, here = word[start:start + STRETCH], slice(start, start + STRETCH)
        before = np.append(word[start - 1] if start else np.uint64(END), stretch[:-1])
        context[here] = (before * _MIX) >> np.uint64(48)
        spread = np.isin(stretch, frequent)
        block[here] = ((stretch + spread * (context[here].astype(np.uint64) + np.uint64(1))) * _MIX >> np.uint64(20)) % np.uint64(blocks)
    return context, block


def _pack(frequent: np.ndarray, blocks: int):
    """Number the documents of a partition, cut them into tokens and sort those by block, word and context.

    In each piece the documents to learn from come first, so a token's place tells whether it counts. A row
    with a negative block lists the ids of a piece.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        base = partition << 33
        for piece in (p for batch in batches for p in _pieces(batch)):
            held = piece.column(2).to_numpy(zero_copy_only=False).astype(bool)
            documents = np.argsort(held, kind="stable")
            shared = {"base": base, "learned": int((~held).sum())}
            base += len(held)
            ids = piece.column(0).take(pa.array(documents))
            yield pa.RecordBatch.from_pylist([{"block": -1 - partition, "words": ids.fill_null(0).to_numpy().tobytes(),
                                               "runs": ids.is_null().to_numpy(zero_copy_only=False).tobytes(), **shared}], _PACKED)
            texts = [token_hashes(piece.column(1)[i].as_py()) for i in documents.tolist()]
            doc = np.repeat(np.arange(len(texts), dtype=np.uint32), [len(t) for t in texts])
            word = np.concatenate(texts)
            del texts
            context, block = _places(word, frequent, blocks)
            ends = np.cumsum(np.bincount(block))
            by_block = np.argsort(block, kind="stable")
            del block
            for number, (start, end) in enumerate(zip([0, *ends], ends)):
                if start == end:
                    continue
                tokens = by_block[start:end]
                tokens = tokens[np.argsort(word[tokens], kind="stable")]
                words = word[tokens]
                first = np.flatnonzero(np.concatenate([[True], np.diff(words) != 0]))
                yield pa.RecordBatch.from_pylist([{
                    "block": number, "words": words[first].tobytes(), "runs": _narrow(np.diff(np.append(first, end - start))),
                    "contexts": context[tokens].tobytes(), "docs": _narrow(doc[tokens]), **shared}], _PACKED)
    return pack


_PACKED = pa.schema([("block", pa.int64()), ("base", pa.int64()), ("learned", pa.int64()), *[(c, pa.binary()) for c in ("words", "runs", "contexts", "docs")]])
_MERGED = pa.schema([("block", pa.int64()), *[(c, pa.binary()) for c in ("type_words", "type_contexts", "type_counts", "type_tokens", "token_pieces", "token_docs", "bases")],
                     ("documents", pa.list_(pa.struct([("row", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_())])))])


def _list_documents(table: pa.Table) -> pa.Table:
    """The ids that a partition's pieces list, one row per piece."""
    rows = []
    for piece in table.to_pylist():
        ids, missing = np.frombuffer(piece["words"], np.int64).tolist(), np.frombuffer(piece["runs"], np.bool_)
        rows.append({"block": piece["block"], "documents": [
            {"row": piece["base"] + i, "doc_id": None if missing[i] else ids[i], "held_out": i >= piece["learned"]} for i in range(len(ids))]})
    return pa.Table.from_pylist(rows, _MERGED)


def _merge(table: pa.Table) -> pa.Table:
    """One block: its (word, context) types with training counts, and the document of each token."""
    if table.column("block")[0].as_py() < 0:
        return _list_documents(table)
    words, contexts, docs, learned = [], [], [], []
    for row in table.select(["words", "runs", "contexts", "docs", "learned"]).to_pylist():
        words.append(np.repeat(np.frombuffer(row["words"], np.uint64), _widen(row["runs"])))
        contexts.append(np.frombuffer(row["contexts"], np.uint16))
        docs.append(_widen(row["docs"]))
        learned.append(docs[-1] < row["learned"])
    piece = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    word, context, doc, counted = map(np.concatenate, (words, contexts, docs, learned))
    order = np.lexsort((context, word))
    word, context = word[order], context[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(word) != 0) | (np.diff(context) != 0)]))
    return pa.Table.from_pylist([{
        "block": table.column("block")[0].as_py(), "type_words": word[first].tobytes(), "type_contexts": context[first].tobytes(),
        "type_counts": _narrow(np.add.reduceat(counted[order].astype(np.int64), first)), "type_tokens": _narrow(np.diff(np.append(first, len(word)))),
        "token_pieces": _narrow(piece[order]), "token_docs": _narrow(doc[order]), "bases": table.column("base").to_numpy().tobytes()}], _MERGED)


class Block:
    """The restaurants' counts of one block of words, and their seating."""

    def __init__(self, row: dict, frequent: np.ndarray):
        self.block = row["block"]
        words = np.frombuffer(row["type_words"], np.uint64)
        self.contexts = np.frombuffer(row["type_contexts"], np.uint16)
        self.counts = _widen(row["type_counts"])
        first = np.concatenate([[True], np.diff(words) != 0])
        self.word, self.words = np.cumsum(first) - 1, words[first]
        self.frequent = np.flatnonzero(np.isin(self.words, frequent))
        self.frequent_place = np.searchsorted(frequent, self.words[self.frequent])
        self.own = np.ones(len(self.words), dtype=bool)
        self.own[self.frequent] = False
        self.tables = (self.counts > 0).astype(np.float64)
        self.parent = (self.word_sums(self.tables) > 0).astype(np.float64)

    def word_sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.word, values, len(self.words))

    def above(self, totals: Totals) -> np.ndarray:
        """The parent's probability of each word of the block."""
        customers, tables = self.word_sums(self.tables), self.parent.copy()
        customers[self.frequent] = totals.frequent_customers[self.frequent_place]
        tables[self.frequent] = totals.frequent_tables[self.frequent_place]
        return (customers - DISCOUNT * tables + totals.new_word_pull()) / (STRENGTH + totals.parent_customers)

    def probability(self, totals: Totals) -> np.ndarray:
        """Of each (word, context) type. ``totals`` are those of this very seating, so all words add up to one."""
        pull = (STRENGTH + DISCOUNT * totals.tables[self.contexts]) * self.above(totals)[self.word]
        return (self.counts - DISCOUNT * self.tables + pull) / (STRENGTH + totals.customers[self.contexts])

    def resample(self, totals: Totals, seed: int) -> None:
        """Seat all customers again, given the totals of the present seating; ``seed`` fixes the outcome."""
        random = np.random.default_rng([seed, self.block])
        pull = (STRENGTH + DISCOUNT * totals.tables[self.contexts]) * self.above(totals)[self.word]
        self.tables = seat(self.counts, pull, random)
        self.parent = seat(self.word_sums(self.tables).astype(np.int64), np.full(len(self.words), totals.new_word_pull()), random)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row at a time, as a batch may hold many blocks."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _round(frequent: np.ndarray, history: list[Totals]):
    """Repeat the seatings of earlier rounds, seat once more, and sum up the task's blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts, often, parent = np.zeros((2, CONTEXTS)), np.zeros((2, len(frequent))), np.zeros((2, 2))
        for row in _rows(batches):
            block = Block(row, frequent)
            for seed, totals in enumerate(history):
                block.resample(totals, seed)
            contexts += [np.bincount(block.contexts, values, CONTEXTS) for values in (block.counts, block.tables)]
            counts, seated = block.word_sums(block.counts), block.word_sums(block.tables)
            often[:, block.frequent_place] += [counts[block.frequent], seated[block.frequent]]
            parent += [[counts.sum(), (counts[block.own] > 0).sum()], [seated.sum(), block.parent[block.own].sum()]]
        for kind, (a, b) in {"context": contexts, "frequent": often, "parent": parent.T}.items():
            used = np.flatnonzero(a)
            yield pa.RecordBatch.from_arrays([pa.array([kind] * len(used), pa.string()), pa.array(used), pa.array(a[used]), pa.array(b[used])], names=["kind", "key", "a", "b"])
    return run


def _next_totals(blocks: DataFrame, frequent: np.ndarray, history: list[Totals]) -> Totals:
    """Run one round in all blocks; the driver gets one row per context and frequent word."""
    columns = ["block", "type_words", "type_contexts", "type_counts"]
    sums = (blocks.select(*columns).mapInArrow(_round(frequent, history), "kind string, key long, a double, b double")
            .groupBy("kind", "key").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).toPandas())

    def pair(kind: str, size: int) -> np.ndarray:
        rows, values = sums[sums.kind == kind], np.zeros((2, size))
        values[:, rows.key] = rows.a, rows.b
        return values

    customers, tables = pair("context", CONTEXTS)
    counts, seated = pair("frequent", len(frequent))
    (tokens, parent_customers), (words, parent_tables) = pair("parent", 2)
    frequent_tables = (seated > 0).astype(np.float64)
    if history:
        frequent_tables = seat(seated.astype(np.int64), np.full(len(frequent), history[-1].new_word_pull()), np.random.default_rng(len(history)))
    return Totals(tokens, words + (counts > 0).sum(), customers, tables, parent_customers, parent_tables + frequent_tables.sum(), counts, seated, frequent_tables)


def _score(frequent: np.ndarray, history: list[Totals]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block(row, frequent)
            probability = np.zeros(len(block.counts))
            for seed, of_seating in enumerate(history):
                if seed >= len(history) - SAMPLES:
                    probability += block.probability(of_seating) / SAMPLES
                if seed < len(history) - 1:
                    block.resample(of_seating, seed)
            counts = block.word_sums(block.counts)
            counts[block.frequent] = history[-1].frequent_counts[block.frequent_place]
            yield pa.RecordBatch.from_pylist(_parts(row, block.word, np.log10(probability), counts), _PARTS)
    return run


_PARTS = pa.schema([("base", pa.int64()), *[(c, pa.binary()) for c in ("docs", "word_tokens", "word_counts", "type_tokens", "scores")]])


def _parts(row: dict, word: np.ndarray, score: np.ndarray, counts: np.ndarray) -> list[dict]:
    """For each piece with tokens in the block, the documents of its tokens, their words' counts and their scores.

    Tokens stay sorted by word and context, and each word's count and each type's score is written once for all its
    tokens in the piece. So the size follows the number of tokens, however many blocks they are spread over.
    """
    piece = _widen(row["token_pieces"])
    order = np.argsort(piece, kind="stable")
    types = np.repeat(np.arange(len(word)), _widen(row["type_tokens"]))[order]
    docs, new = _widen(row["token_docs"])[order], np.diff(piece[order], prepend=-1) != 0
    type_starts = np.flatnonzero(new | (np.diff(types, prepend=-1) != 0))
    word_starts = np.flatnonzero(new | (np.diff(word[types], prepend=-1) != 0))
    type_tokens, word_tokens = (np.diff(np.append(starts, len(docs))) for starts in (type_starts, word_starts))
    scores, words = score[types[type_starts]], word[types[word_starts]]
    cuts = np.append(np.flatnonzero(new), len(docs))
    of_types, of_words = np.searchsorted(type_starts, cuts), np.searchsorted(word_starts, cuts)
    bases, parts = np.frombuffer(row["bases"], np.int64)[piece[order[cuts[:-1]]]], []
    for i, base in enumerate(bases.tolist()):
        t, w = slice(of_types[i], of_types[i + 1]), slice(of_words[i], of_words[i + 1])
        parts.append({"base": base, "docs": _narrow(docs[cuts[i]:cuts[i + 1]]), "word_tokens": _narrow(word_tokens[w]), "word_counts": _narrow(counts[words[w]]),
                      "type_tokens": _narrow(type_tokens[t]), "scores": scores[t].tobytes()})
    return parts


def _add_up(tokens: float, words: float):
    """Sum the scores of one piece's documents over their tokens in all blocks, given how many tokens and words were learned from."""
    def add(parts: pa.Table) -> pa.Table:
        total = np.zeros((4, max(_widen(d.as_py()).max() for d in parts.column("docs")) + 1))
        for i in range(parts.num_rows):
            part = parts.slice(i, 1).to_pylist()[0]
            docs, counts, of_word = (_widen(part[c]) for c in ("docs", "word_counts", "word_tokens"))
            base = np.log10((counts + 0.1) / (tokens + 0.1 * (words + 1)))
            np.add.at(total[0], docs, 1.0)
            np.add.at(total[1], docs, np.repeat((counts > 0).astype(np.float64), of_word))
            np.add.at(total[2], docs, np.repeat(base, of_word))
            np.add.at(total[3], docs, np.repeat(np.frombuffer(part["scores"]), _widen(part["type_tokens"])))
        return pa.table({"row": parts.column("base")[0].as_py() + np.arange(total.shape[1]), "n_tokens": total[0].astype(np.int64), "n_known": total[1].astype(np.int64),
                         "base_score": total[2], "score": total[3]})
    return add


def _frequent_words(rows: DataFrame, share: float) -> np.ndarray:
    """Words that make up more than ``share`` of the tokens in a sample of the documents, sorted."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words, counts = np.unique(np.concatenate([token_hashes(t.as_py()) for t in batch.column(0)]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])

    step = max(rows.count() // 4000, 1)
    counts = rows.filter(F.pmod(F.xxhash64(F.lit("sample"), "doc_id", F.length("text")), F.lit(step)) == 0).select("text").mapInArrow(count, "word long, n long")
    sums = counts.groupBy("word").agg(F.sum("n").alias("n")).filter("n > 50").toPandas()
    return np.sort(sums.word[sums.n > share * sums.n.sum()].to_numpy(dtype=np.int64).view(np.uint64))


def score_documents(docs: DataFrame, held_out, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the documents without ``held_out`` (a boolean column) and score all of them.

    Returns per document: ``doc_id`` (a whole number), ``held_out``, ``n_tokens`` (words and the end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability from
    smoothed word counts) and ``score`` (log10 probability under the model). A NULL or empty text is
    just its end. Every row is scored by itself, also if its id is NULL or repeated. An empty table
    gives no rows.
    """
    ship_library(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    characters = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(characters // (6 * TOKENS_PER_BLOCK)) + 1
    frequent = _frequent_words(rows, 1 / (2 * blocks)) if blocks > 1 else np.array([], dtype=np.uint64)
    packed = rows.mapInArrow(_pack(frequent, blocks), "block long, base long, learned long, words binary, runs binary, contexts binary, docs binary")
    merged = stored(packed.groupBy("block").applyInArrow(_merge, "block long, type_words binary, type_contexts binary, type_counts binary, type_tokens binary, token_pieces binary, "
                    "token_docs binary, bases binary, documents array<struct<row: long, doc_id: long, held_out: boolean>>"), "model-blocks")
    of_words, history = merged.filter("block >= 0"), []
    for _ in range(ROUNDS + 1):
        history.append(_next_totals(of_words, frequent, history))
    parts = of_words.drop("documents").mapInArrow(_score(frequent, history), "base long, docs binary, word_tokens binary, word_counts binary, type_tokens binary, scores binary")
    sums = parts.groupBy("base").applyInArrow(_add_up(history[-1].tokens, history[-1].words), "row long, n_tokens long, n_known long, base_score double, score double")
    documents = merged.filter("block < 0").select(F.inline("documents"))
    return sums.join(documents, "row").select("doc_id", "held_out", "n_tokens", "n_known", F.lit(int(history[-1].tokens)).cast("long").alias("train_tokens"), "base_score", "score")
