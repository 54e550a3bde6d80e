"""Document quality from the text itself and from the site that it comes from.

A classifier of words and style gives each document's own evidence. Sites (hosts) and their
sections (first parts of the path) have a quality of their own, estimated from the evidence of all
their documents: a section is drawn toward its host and a host toward the whole corpus, the more so
the fewer documents it has. How strongly is itself estimated from how much sites differ (empirical
Bayes). A document without a known site is judged by its text and the corpus alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.labelled import labelled_sample
from strata.llm.storage import stored
from strata.llm.toxicity import fit_link, word_ids
from strata.llm.workers import ship_library

FEATURES = ["upper_share", "symbol_share", "digit_share", "symbol_words", "distinct_share", "word_length", "log_words"]

_BLANKS = r"[\x20\x09-\x0D]+"


def style_features(df: DataFrame, text: str) -> DataFrame:
    """Add ``FEATURES``, numbers that describe how a text is written; a text without words has zeros."""
    value = F.coalesce(F.col(text), F.lit(""))
    words = F.split(F.trim(F.regexp_replace(value, _BLANKS, " ")), " ")
    with_words = df.withColumn("__words", words)
    n_words, n_chars = F.size("__words"), F.greatest(F.char_length(value), F.lit(1))
    symbols = F.regexp_count(value, F.lit(r"[!-/:-@\[-`{-~]"))
    return with_words.withColumns({
        "upper_share": F.regexp_count(value, F.lit(r"\p{Lu}")) / n_chars,
        "symbol_share": symbols / n_chars,
        "digit_share": F.regexp_count(value, F.lit("[0-9]")) / n_chars,
        "symbol_words": F.least(symbols / n_words, F.lit(1.0)),
        "distinct_share": F.size(F.array_distinct("__words")) / n_words,
        "word_length": F.least(n_chars / n_words, F.lit(50.0)),
        "log_words": F.log(n_words.cast("double")),
    }).drop("__words")


def _log_odds(p: Column) -> Column:
    inside = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(inside / (1 - inside))


def _weight_of_prior(groups: DataFrame, mean: float) -> float:
    """How many documents the prior of a level counts as, from the spread of the group means.

    The spread within groups is taken off first. Groups that differ no more than by chance give
    a heavy prior, groups that differ much a light one.
    """
    row = groups.filter(F.col("docs") > 1).agg(
        F.sum(F.col("docs") * F.pow(F.col("good") / F.col("docs") - F.lit(mean), 2)).alias("between"),
        F.sum("squares").alias("squares"), F.sum(F.pow("good", 2) / F.col("docs")).alias("explained"),
        F.sum("docs").alias("docs"), F.count(F.lit(1)).alias("groups")).first()
    if not row["groups"] or row["docs"] <= row["groups"]:
        return 10.0
    within = max(row["squares"] - row["explained"], 0.0) / (row["docs"] - row["groups"])
    across = (row["between"] - row["groups"] * within) / row["docs"]
    return min(max(within / max(across, 1e-9), 1.0), 10_000.0)


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; NULL if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def section_of(url: Column) -> Column:
    """The first folder of a URL's path; empty for pages at the top."""
    return F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*/([^/?#]+)/", 1)


def text_evidence(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, max_rows: int) -> DataFrame:
    """``doc_id`` and ``evidence``, the probability that a document is good by its words and style."""
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pa.array([word_ids(t.as_py()).tobytes() for t in batch.column(0)], pa.binary())
            yield pa.RecordBatch.from_arrays([words, *batch.columns[1:]], names=["words", *FEATURES, "target"])

    ship_library(docs.sparkSession)
    numbers = [F.col(name).cast("double").alias(name) for name in FEATURES]
    sample = style_features(labelled_sample(docs, labels, doc_id, text, [label], max_rows), "text").select("text", *numbers, F.col(label).alias("target"))
    sample = sample.mapInArrow(reduce, "words binary, " + ", ".join(f"{name} double" for name in [*FEATURES, "target"])).toPandas()
    if sample.empty:
        raise ValueError("no labelled documents")
    x = sample[FEATURES].to_numpy(dtype=float)
    middle, spread = x.mean(axis=0), x.std(axis=0) + 1e-9

    def style(values: np.ndarray) -> np.ndarray:
        scaled = (values - middle) / spread
        return np.hstack([np.clip(scaled, -5, 5), np.minimum(scaled * scaled, 25.0)])

    model = fit_link([np.frombuffer(w, np.uint32) for w in sample["words"]], sample["target"].to_numpy(dtype=float), style(x))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([batch.column(name).to_numpy() for name in FEATURES])
            good = model.score([word_ids(t.as_py()) for t in batch.column(1)], style(values))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(good.astype(float))], names=["doc_id", "evidence"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return style_features(rows, "text").select("doc_id", "text", *numbers).mapInArrow(score, f"doc_id {id_type}, evidence double")


def site_quality(docs: DataFrame, labels: DataFrame, addresses: DataFrame, doc_id: str = "doc_id", text: str = "text", url: str = "url",
                 label: str = "quality", max_rows: int = 20_000) -> DataFrame:
    """The probability that each document is good, from its text, its host and its section there.

    ``addresses`` holds ``doc_id`` and ``url``; of several URLs of a document the first in order counts.
    Returns ``doc_id``, ``host`` and ``section``, ``evidence`` (from the text alone), ``host_quality`` and
    ``path_quality`` (of the document's neighbours there, itself left out), ``quality`` (all combined)
    and ``keep`` (quality of at least one half). The classifier is fitted on about ``max_rows`` labelled
    documents; site statistics cover all documents with a URL. Without a host, both site qualities
    are that of the whole corpus. A NULL text counts as empty; repeated ids keep a row each. Raises
    ValueError if no labelled document is found.
    """
    sites = addresses.select(F.col(doc_id).alias("doc_id"), F.col(url).alias("url")).filter(host_of(F.col("url")).isNotNull()).groupBy("doc_id").agg(F.min("url").alias("url"))
    scored = text_evidence(docs, labels, doc_id, text, label, max_rows).join(sites, "doc_id", "left")
    scored = stored(scored.select("doc_id", host_of(F.col("url")).alias("host"), section_of(F.col("url")).alias("section"), "evidence"), "quality-evidence")

    placed = scored.filter(F.col("host").isNotNull())
    paths = placed.groupBy("host", "section").agg(F.count(F.lit(1)).alias("docs"), F.sum("evidence").alias("good"), F.sum(F.pow("evidence", 2)).alias("squares"))
    hosts = paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("docs", "good", "squares")])
    total = scored.agg(F.avg("evidence")).first()[0]
    prior = 0.5 if total is None else total
    host_weight, path_weight = _weight_of_prior(hosts, prior), _weight_of_prior(paths, prior)

    sums = paths.select("host", "section", F.col("docs").alias("path_docs"), F.col("good").alias("path_good")).join(
        hosts.select("host", F.col("docs").alias("host_docs"), F.col("good").alias("host_good")), "host")
    host_quality = (F.col("host_good") - F.col("evidence") + host_weight * prior) / (F.col("host_docs") - 1 + host_weight)
    path_quality = (F.col("path_good") - F.col("evidence") + path_weight * F.col("host_quality")) / (F.col("path_docs") - 1 + path_weight)
    columns = ["doc_id", "host", "section", "evidence", "host_quality", "path_quality"]
    known = placed.join(sums, ["host", "section"]).withColumn("host_quality", host_quality).withColumn("path_quality", path_quality).select(columns)
    # Kept out of the join, where they would all meet in one task.
    unknown = scored.filter(F.col("host").isNull()).withColumns({"host_quality": F.lit(float(prior)), "path_quality": F.lit(float(prior))}).select(columns)
    odds = _log_odds(F.col("evidence")) - _log_odds(F.lit(prior)) + _log_odds(F.col("path_quality"))
    quality = 1 / (1 + F.exp(-odds))
    return known.union(unknown).withColumns({"quality": quality, "keep": quality >= 0.5})
