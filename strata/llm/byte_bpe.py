"""Byte-level BPE encoding by dynamic programming over prefixes.

For every prefix of a byte string exactly one token can be the last of its encoding. The
encoder stores that token per prefix: the last token of a longer prefix is the one token
ending there that may follow the last token stored where it starts. The table makes appends
exact (only new prefixes are added) and lets an edit keep everything before it.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.workers import ship_library

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_CACHED_PIECES = 400_000


class PrefixEncoder:
    """Encodes byte strings with the ranks of a byte-level BPE vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.lengths = self._lengths_by_ending(ranks)
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self.checked: dict[tuple[int, int], bool] = {}
        for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
            self._learn_halves(token, rank)
        self.checked.clear()

    @staticmethod
    def _lengths_by_ending(ranks: dict[bytes, int]) -> dict[bytes, list[int]]:
        """The lengths that tokens with a given ending of three or four bytes can have, longest first."""
        found: dict[bytes, set[int]] = {}
        for token in ranks:
            for size in (3, 4):
                if len(token) >= size:
                    ending = token[-size:]
                    shorter = {n for n in range(1, size) if ending[-n:] in ranks}
                    found.setdefault(ending, shorter).add(len(token))
        return {ending: sorted(lengths, reverse=True) for ending, lengths in found.items()}

    def _learn_halves(self, token: bytes, rank: int) -> None:
        """Find the merge that makes ``token``: its two halves are the encoding without it."""
        for cut in range(1, len(token)):
            left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
            if left is not None and right is not None and left < rank and right < rank and self._stay_apart(left, right):
                self.halves[rank] = (left, right)
                self.merged[left, right] = rank
                return

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE leaves the boundary between two neighbouring tokens unmerged.

        The tokens are taken apart again, latest merge first. At each step the two parts that
        touch the boundary existed at the same time; had they a merge of their own that comes
        before the merge just undone, BPE would have joined them instead.
        """
        undone = 1 << 60
        while True:
            joint = self.merged.get((left, right))
            if joint is not None and joint < undone:
                return False
            # Single bytes have the lowest ranks, so if the later part is one, both are. Of two equal
            # parts the left one merged first, so the right one is undone first.
            if max(left, right) not in self.halves:
                return True
            if left > right:
                undone, left = left, self.halves[left][1]
            else:
                undone, right = right + 1, self.halves[right][0]

    def _may_follow(self, left: int, right: int) -> bool:
        if len(self.checked) > 1_000_000:
            self.checked.clear()
        self.checked[left, right] = allowed = self._stay_apart(left, right)
        return allowed

    def extend(self, data: bytes, last: list[int]) -> list[int]:
        """Complete ``last``, the last token of each prefix of ``data``, from its present length on."""
        ranks, lengths, checked = self.ranks, self.lengths, self.checked
        for end in range(len(last) + 1, len(data) + 1):
            for length in lengths.get(data[max(end - 4, 0):end]) or lengths.get(data[max(end - 3, 0):end], (2, 1)):
                start = end - length
                if start < 0:
                    continue
                token = ranks.get(data[start:end])
                if token is None:
                    continue
                if start == 0:
                    last.append(token)
                    break
                pair = (last[start - 1], token)
                allowed = checked.get(pair)
                if self._may_follow(*pair) if allowed is None else allowed:
                    last.append(token)
                    break
            else:
                raise ValueError("the vocabulary lacks a single byte")
        return last

    def read_back(self, last: list[int]) -> list[int]:
        """The encoding of the longest prefix in the table."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return ids[::-1]

    def encode(self, data: bytes) -> list[int]:
        return self.read_back(self.extend(data, []))


class EditableEncoding:
    """The encoding of one byte string that follows appends and edits exactly."""

    def __init__(self, encoder: PrefixEncoder, data: bytes = b""):
        self.encoder, self.data = encoder, data
        self.last = encoder.extend(data, [])

    def append(self, more: bytes) -> None:
        self.data += more
        self.encoder.extend(self.data, self.last)

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of the bytes from ``start`` to ``end``; prefixes before them stay."""
        self.data = self.data[:start] + new + self.data[end:]
        del self.last[start:]
        self.encoder.extend(self.data, self.last)

    @property
    def ids(self) -> list[int]:
        return self.encoder.read_back(self.last)


class _Pieces(dict):
    """Encodings of text pieces as little-endian 32-bit ids, made when first asked for."""

    def __init__(self, encoder: PrefixEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encoder.encode(piece.encode("utf-8", "surrogatepass")), dtype="<u4").tobytes()
        if len(piece) < 64:
            if len(self) >= _CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks from the lines of a rank file: a token in base 64, a blank, its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}


def splitter(pattern: str) -> Callable[[str], list[str]]:
    """A function that cuts a text into the matches of ``pattern``.

    Texts of Latin-1 characters only, the bulk of western text, are cut by the same pattern with its
    Unicode classes written out for those 256 characters, which the standard module runs faster.
    """
    everywhere = regex.compile(pattern)
    latin = pattern
    for name in (r"\p{L}", r"\p{N}", r"\s", r"\S"):
        members = "".join(f"\\x{i:02x}" for i in range(256) if regex.fullmatch(name, chr(i)))
        latin = regex.sub(r"\[[^\]]*\]", lambda group: group[0].replace(name, members), latin).replace(name, f"[{members}]")
    quick = re.compile(latin)

    def split(text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return everywhere.findall(text)
        return quick.findall(text)

    return split


_encoders: dict[str, _Pieces] = {}


def _pieces_for(content: bytes) -> _Pieces:
    """One encoder per Python worker and vocabulary."""
    key = hashlib.sha256(content).hexdigest()
    if key not in _encoders:
        _encoders[key] = _Pieces(PrefixEncoder(parse_ranks(content)))
    return _encoders[key]


def encode_texts(docs: DataFrame, rank_file: str, doc_id: str = "doc_id", text: str = "text",
                 split_pattern: str = SPLIT_PATTERN, with_ids: bool = True) -> DataFrame:
    """Encode every whole text and decode the ids again.

    ``rank_file`` lies on the driver's machine; its content, a vocabulary of fixed size, is
    broadcast. Returns ``doc_id``, ``n_tokens``, ``ids`` (binary, little-endian unsigned 32-bit;
    left out unless ``with_ids``), ``ids_sha256`` and ``decoded_sha256`` (of the decoded bytes).
    A NULL or empty text has no tokens. Rows with equal ids stay apart; other columns are ignored.
    """
    ship_library(docs.sparkSession)
    with open(rank_file, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, split = _pieces_for(content.value), splitter(split_pattern)
        tokens = [pieces.encoder.tokens.get(i, b"") for i in range(max(pieces.encoder.tokens) + 1)]
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                encoded, encoded_hash, decoded_hash = [], [], []
                for value in part.column(1).to_pylist():
                    ids = b"".join([pieces[piece] for piece in split(value or "")])
                    encoded.append(ids)
                    encoded_hash.append(hashlib.sha256(ids).hexdigest())
                    decoded = b"".join([tokens[i] for i in np.frombuffer(ids, dtype="<u4").tolist()])
                    decoded_hash.append(hashlib.sha256(decoded).hexdigest())
                columns = {"doc_id": part.column(0), "n_tokens": pa.array([len(ids) // 4 for ids in encoded], pa.int64())}
                if with_ids:
                    columns["ids"] = pa.array(encoded, pa.binary())
                yield pa.RecordBatch.from_pydict(columns | {"ids_sha256": pa.array(encoded_hash, pa.string()), "decoded_sha256": pa.array(decoded_hash, pa.string())})

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, " + "ids binary, " * with_ids + "ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(encode, schema)
