"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other. Each model sees which telling words a document
holds and the probabilities of the categories before its own. While fitting, those
probabilities come from models that have not seen the document (out-of-fold), so that later
models meet the same kind of input as when they are applied.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.labelled import labelled_sample
from strata.llm.logistic import fit_logistic, predict
from strata.llm.workers import ship_library

TELLING_WORDS = 256
FOLDS = 3

_TOKEN = re.compile(r"\w+|[^\w\s]+")


def word_ids(text: str | None) -> np.ndarray:
    """Hashes of the distinct lower-case words and runs of symbols in a text."""
    tokens = set(_TOKEN.findall((text or "").lower()))
    return np.fromiter({crc32(token.encode("utf-8", "replace")) for token in tokens}, np.uint32)


@dataclass
class CategoryModel:
    """One link: weights of telling words, then of the earlier probabilities, then the intercept."""

    words: np.ndarray
    weights: np.ndarray

    def inputs(self, documents: list, earlier: np.ndarray) -> np.ndarray:
        x = np.zeros((len(documents), len(self.words) + earlier.shape[1]), dtype=np.float32)
        for row, words in enumerate(documents):
            x[row, np.flatnonzero(np.isin(self.words, words))] = 1
        x[:, len(self.words):] = earlier
        return x

    def score(self, documents: list, earlier: np.ndarray) -> np.ndarray:
        x = self.inputs(documents, earlier)
        return predict(np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)]), self.weights)


def telling_words(documents: list, target: np.ndarray, most: int = TELLING_WORDS) -> np.ndarray:
    """The words whose presence says most about the category, by the likelihood-ratio statistic."""
    if not documents:
        return np.array([], dtype=np.uint32)
    words, total = np.unique(np.concatenate(documents), return_counts=True)
    inside = np.zeros(len(words))
    if target.any():
        present, counts = np.unique(np.concatenate([d for d, t in zip(documents, target, strict=True) if t]), return_counts=True)
        inside[np.searchsorted(words, present)] = counts
    n, n_in = float(len(target)), float(target.sum())
    statistic = np.zeros(len(words))
    for seen, expected in ((inside, total * n_in / n), (total - inside, total * (n - n_in) / n),
                           (n_in - inside, (n - total) * n_in / n), (n - n_in - total + inside, (n - total) * (n - n_in) / n)):
        statistic += 2 * np.where(seen > 0, seen * np.log(np.maximum(seen, 1e-12) / np.maximum(expected, 1e-12)), 0)
    best = np.argsort(-statistic, kind="stable")[:most]
    return np.sort(words[best[statistic[best] > 10.0]])


def fit_link(documents: list, target: np.ndarray, earlier: np.ndarray) -> CategoryModel:
    model = CategoryModel(telling_words(documents, target), np.array([]))
    model.weights = fit_logistic(model.inputs(documents, earlier), target, ridge=0.1)
    return model


@dataclass
class ToxicityChain:
    """Fitted models by category, in the order in which they are applied."""

    models: dict[str, CategoryModel]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """One row per text, one column per category."""
        documents = [word_ids(text.as_py()) for text in texts]
        earlier = np.zeros((len(documents), 0))
        for model in self.models.values():
            earlier = np.column_stack([earlier, model.score(documents, earlier)])
        return earlier

    def score(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """``doc_id`` and one probability per category, ``p_<category>``, for every document.

        Whole texts are read. A NULL or empty text is scored as one without words; repeated ids
        keep a row each; other columns are ignored.
        """
        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = [pa.array(p) for p in self.probabilities(batch.column(1)).T]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", *[f"p_{c}" for c in self.models]])

        ship_library(docs.sparkSession)
        rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
        id_type = rows.schema["doc_id"].dataType.simpleString()
        return rows.mapInArrow(score, f"doc_id {id_type}, " + ", ".join(f"`p_{c}` double" for c in self.models))


def without_toxic(docs: DataFrame, chain: ToxicityChain, category: str = "toxic", least: float = 0.5, text: str = "text") -> DataFrame:
    """``docs``, all columns as they are, without the rows whose probability is ``least`` or more."""
    ship_library(docs.sparkSession)
    column, link = docs.columns.index(text), list(chain.models).index(category)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(chain.probabilities(batch.column(column))[:, link] < least))

    return docs.mapInArrow(keep, docs.schema)


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], doc_id: str = "doc_id", text: str = "text",
              max_rows: int = 20_000) -> ToxicityChain:
    """Fit one model per category on at most about ``max_rows`` labelled documents.

    ``labels`` holds ``doc_id`` and a 0/1 column per category. The chosen documents are reduced to
    word hashes on the executors; only those reach the driver. Raises ValueError if no labelled
    document is found, as there is nothing to learn from.
    """
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [word_ids(t.as_py()).tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), *batch.columns[1:]], names=["words", "fold", *categories])

    ship_library(docs.sparkSession)
    fold = F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(FOLDS)).cast("int")
    sample = labelled_sample(docs, labels, doc_id, text, categories, max_rows).select("text", fold.alias("fold"), *categories)
    rows = sample.mapInArrow(reduce, "words binary, fold int, " + ", ".join(f"`{c}` double" for c in categories)).toPandas()
    if rows.empty:
        raise ValueError("no labelled documents")
    documents = [np.frombuffer(w, np.uint32) for w in rows.pop("words")]
    folds, earlier, models = rows["fold"].to_numpy(), np.zeros((len(rows), 0)), {}
    for category in categories:
        target = rows[category].to_numpy(dtype=float)
        models[category] = fit_link(documents, target, earlier)
        unseen = np.zeros(len(rows))
        for k in range(FOLDS if category != categories[-1] else 0):
            out, rest = np.flatnonzero(folds == k), np.flatnonzero(folds != k)
            if len(out) and len(rest):
                unseen[out] = fit_link([documents[i] for i in rest], target[rest], earlier[rest]).score([documents[i] for i in out], earlier[out])
        earlier = np.column_stack([earlier, unseen])
    return ToxicityChain(models)
