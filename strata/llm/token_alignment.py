"""Alignment of two tokenizers on the same texts, with corpus-wide counts of aligned token pairs.

Both tokenizers cut the same bytes. Tokens whose bytes overlap are linked, and places where both
cut at once divide a text into groups. How many documents link a pair of token ids is counted for
all pairs of the corpus: the distinct pairs get a minimal perfect hash, every task fills a vector
of counts indexed by it, and the vectors are summed as a tree. In a second pass over the documents
their links look up the finished counts, after the key at the index is verified.

Vocabularies bound the number of pairs, not the corpus. They are still hashed in parts, and only
``PARTS_AT_ONCE`` parts are counted and looked up in one pass, so what a task holds does not grow.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.perfect_hash import PerfectHash
from strata.llm.storage import stored
from strata.llm.vectors import tree_sum
from strata.llm.workers import ship_library

PAIRS_PER_PART = 1 << 18
PARTS_AT_ONCE = 16
TOKEN_BYTES_AT_ONCE = 2_000_000

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Vocabularies:
    """Both tokenizers, made from the contents of their files, and the bytes of their tokens."""

    byte_level: bytes
    pieces: bytes

    def __post_init__(self):
        model = json.loads(self.byte_level)
        special, letters = {t["content"] for t in model["added_tokens"]}, byte_letters()
        ranks = {bytes(letters[c] for c in word): i for word, i in model["model"]["vocab"].items() if word not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=self.pieces)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i in range(self.b.get_piece_size()) for p in [self.b.id_to_piece(i)]]

    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        return np.array([len(t) for t in self.a_bytes]), np.array([len(t) for t in self.b_bytes])

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Token ids of a space and the text; none if there is no text or a tokenizer changes its bytes."""
        if not text:
            return [], []
        a, b, whole = self.a.encode_ordinary(" " + text), self.b.encode(text, num_threads=1), (" " + text).encode()
        same = b"".join([self.a_bytes[i] for i in a]) == whole and b"".join([self.b_bytes[i] for i in b]) == whole
        return (a, b) if same else ([], [])


class GroupWriter:
    """Writes groups as ``a1,a2|b1;a3|b2,b3``, ids in decimal."""

    def __init__(self, largest: int):
        self.pieces = np.array([f"{i}{mark}".encode() for i in range(largest + 1) for mark in ",|;"], dtype=object)

    def write(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, cuts: np.ndarray) -> bytes:
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        marked = np.concatenate([a * 3 + np.isin(ends_a, cuts, assume_unique=True), b * 3 + 2 * np.isin(ends_b, cuts, assume_unique=True)])
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        return b"".join(self.pieces[marked[order]].tolist())[:-1]


_ALIGNED = pa.schema([("doc_id", pa.int64()), *[(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")], ("groups_sha256", pa.string()), ("a", pa.binary()), ("b", pa.binary())])


def _align(byte_level: bytes, pieces: bytes):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = Vocabularies(byte_level, pieces)
        len_a, len_b = both.lengths()
        kind_a, kind_b = np.min_scalar_type(len(len_a)), np.min_scalar_type(len(len_b))
        writer = GroupWriter(max(len(len_a), len(len_b)))
        for batch in batches:
            rows = []
            for doc_id, text in zip(*batch.columns, strict=True):
                a, b = (np.array(ids, np.int64) for ids in both.encode(text.as_py()))
                ends_a, ends_b = np.cumsum(len_a[a]), np.cumsum(len_b[b])
                cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
                digest = hashlib.sha256(writer.write(a, b, ends_a, ends_b, cuts)).hexdigest() if len(a) else ""
                rows.append((doc_id.as_py(), len(a), len(b), len(cuts), len(a) + len(b) - len(cuts), digest, a.astype(kind_a).tobytes(), b.astype(kind_b).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _ALIGNED, strict=True)] if rows else [pa.array([], f.type) for f in _ALIGNED], schema=_ALIGNED)
    return align


class Linker:
    """Finds the links of documents again from their stored token ids."""

    def __init__(self, len_a: np.ndarray, len_b: np.ndarray):
        self.len_a, self.len_b = len_a, len_b
        self.kind_a, self.kind_b = np.min_scalar_type(len(len_a)), np.min_scalar_type(len(len_b))

    def links(self, a: pa.Scalar, b: pa.Scalar) -> np.ndarray:
        """One pair code, id of a times the size of b's vocabulary plus id of b, per pair of overlapping tokens."""
        a, b = np.frombuffer(a.as_buffer(), self.kind_a), np.frombuffer(b.as_buffer(), self.kind_b)
        ends_a, ends_b = np.cumsum(self.len_a[a]), np.cumsum(self.len_b[b])
        # Between two neighbouring cuts, of either side, lies what one pair of tokens has in common.
        ends = np.union1d(ends_a, ends_b)
        return a[np.searchsorted(ends_a, ends)].astype(np.uint64) * np.uint64(len(self.len_b)) + b[np.searchsorted(ends_b, ends)]

    def documents(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        return [self.links(a, b) for a, b in zip(batch.column("a"), batch.column("b"), strict=True)]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``TOKEN_BYTES_AT_ONCE``; a longer document is a piece of its own."""
    for batch in batches:
        sizes = np.cumsum([len(a.as_buffer()) for a in batch.column("a")]) // TOKEN_BYTES_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(start, end - start)


def _distinct(linker: Linker):
    """Each task's distinct pair codes."""
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.array([], np.uint64)
        for batch in _pieces(batches):
            seen = np.unique(np.concatenate([seen, *linker.documents(batch)]))
        yield pa.RecordBatch.from_arrays([pa.array(seen.view(np.int64))], names=["pair"])
    return distinct


def _hash_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(batches)
    hashed = PerfectHash.build(rows.column("pair").to_numpy().view(np.uint64))
    yield pa.RecordBatch.from_pylist([{"part": rows.column("part")[0].as_py(), "cells": hashed.cells, "bits": [b.tobytes() for b in hashed.bits], "keys": hashed.keys.tobytes()}],
                                     pa.schema([("part", pa.int64()), ("cells", pa.list_(pa.int64())), ("bits", pa.list_(pa.binary())), ("keys", pa.binary())]))


@dataclass
class Counts:
    """Hashed pairs of some parts, and the number of documents that link each of them."""

    hashes: dict[int, PerfectHash]
    parts: int
    size_b: int
    counts: dict[int, np.ndarray] | None = None
    best: dict[int, np.ndarray] | None = None

    def places(self, pairs: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per part held: its number, which ``pairs`` belong to it, and their indices."""
        of = ((pairs // np.uint64(self.size_b)) % np.uint64(self.parts)).astype(np.int64)
        for part, hashed in self.hashes.items():
            own = np.flatnonzero(of == part)
            index = hashed.index(pairs[own])
            yield part, own[index >= 0], index[index >= 0]

    def finish(self, counts: dict[int, np.ndarray]) -> None:
        """Take the counts over, and mark the highest of each id of a; a part holds all pairs of its ids."""
        self.counts, self.best = counts, {}
        for part, hashed in self.hashes.items():
            ids = (hashed.keys // np.uint64(self.size_b)).astype(np.int64)
            highest = np.zeros(ids.max() + 1, np.int64)
            np.maximum.at(highest, ids, counts[part])
            self.best[part] = counts[part] == highest[ids]


def _count(linker: Linker, table: Counts):
    """One vector of document counts per task and part."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = {part: np.zeros(len(h.keys), np.int64) for part, h in table.hashes.items()}
        for batch in _pieces(batches):
            pairs, docs = np.unique(np.concatenate([np.array([], np.uint64), *map(np.unique, linker.documents(batch))]), return_counts=True)
            for part, own, index in table.places(pairs):
                vectors[part][index] += docs[own]
        leaf = TaskContext.get().partitionId()
        for part, vector in vectors.items():
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([leaf]), pa.array([vector.tobytes()], pa.binary())], names=["part", "leaf", "counts"])
    return count


def _look_up(linker: Linker, table: Counts):
    """Add what the links of the held parts bring to ``n_best`` and ``count_sum``."""
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            documents = linker.documents(batch)
            sizes = [len(d) for d in documents]
            pairs, place = np.unique(np.concatenate([np.array([], np.uint64), *documents]), return_inverse=True)
            count, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
            for part, own, index in table.places(pairs):
                count[own], best[own] = table.counts[part][index], table.best[part][index]
            ends = np.cumsum(sizes, dtype=np.int64)
            for name, values in (("n_best", best), ("count_sum", count)):
                running = np.concatenate([[0], np.cumsum(values[place])])
                total = batch.column(name).to_numpy() + running[ends] - running[ends - sizes]
                batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(total, pa.int64()))
            yield batch
    return look_up


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Align a byte-level tokenizer (a, a JSON file) with a sentencepiece model (b) on every document.

    Both encode a space and the text, special tokens as plain text. Returns per row of ``docs``:
    ``doc_id`` (a whole number), ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of tokens
    that share bytes), ``n_best`` (links whose pair is linked in as many documents as any pair with the
    same id of a), ``count_sum`` (document counts summed over the links) and ``groups_sha256``, the digest
    of the groups written as ``a1,a2|b1;a3|b2,b3``. NULL or empty texts, and those whose bytes a tokenizer
    changes, have no tokens: zeros and an empty digest. Rows that repeat an id, or have none, are
    documents of their own; other columns are ignored.
    """
    ship_library(docs.sparkSession)
    with open(byte_level, "rb") as a_file, open(pieces, "rb") as b_file:
        files = a_file.read(), b_file.read()
    linker = Linker(*Vocabularies(*files).lengths())
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, a binary, b binary"
    aligned = stored(docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(_align(*files), schema), "aligned", compression="zstd")
    ids = aligned.select("a", "b")

    pairs = stored(ids.mapInArrow(_distinct(linker), "pair long").distinct(), "pairs")
    parts, size_b = -(-pairs.count() // PAIRS_PER_PART), len(linker.len_b)
    part = F.pmod(F.floor(F.col("pair") / size_b), F.lit(max(parts, 1)))
    hashed = stored(pairs.withColumn("part", part).groupBy("part").applyInArrow(_hash_part, "part long, cells array<long>, bits array<binary>, keys binary"), "hashes")

    result = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for first in range(0, parts, PARTS_AT_ONCE):
        held = hashed.filter(F.col("part").between(first, first + PARTS_AT_ONCE - 1)).collect()
        table = Counts({r["part"]: PerfectHash(list(r["cells"]), [np.frombuffer(b, np.uint64) for b in r["bits"]], np.frombuffer(r["keys"], np.uint64)) for r in held}, parts, size_b)
        sums = tree_sum(ids.mapInArrow(_count(linker, table), "part long, leaf long, counts binary")).collect()
        table.finish({r["part"]: np.frombuffer(r["counts"], np.int64) for r in sums})
        result = result.mapInArrow(_look_up(linker, table), result.schema)
    return result.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
