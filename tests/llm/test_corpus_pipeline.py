"""Stages of the corpus pipeline on rows with missing and repeated ids and clashing column names."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy int, row int, row_key int, component_id int"


def _rows(spark, *docs):
    return spark.createDataFrame([(i, text, "en", source, len(text or ""), n, n, n, n) for n, (i, text, source) in enumerate(docs)], SCHEMA)


def test_one_document_of_each_near_duplicate_group_stays(spark):
    # Made-up texts: two long ones with an edited copy each, under missing and repeated ids.
    one, two = (" ".join(f"{stem}{i}" for i in range(80)) for stem in ("left", "right"))
    docs = _rows(spark, (7, one, "a"), (3, one + " more", "a"), (3, two, "b"), (None, two + " more", "b"), (None, "only here", None), (None, None, None))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.copy for r in kept.collect()) == [1, 2, 4, 5]


def test_the_mix_takes_each_row_as_often_as_planned(spark):
    docs = _rows(spark, *[(i % 2 or None, f"word{i} " * 5, "ab"[i % 2]) for i in range(40)])
    planned = corpus_pipeline.mixing.mix_sources(docs).agg({"copies": "sum"}).first()[0]
    taken = corpus_pipeline.mix_by_source(spark, docs, "")
    assert taken.columns == docs.columns and taken.count() == planned
    assert taken.groupBy("copy").count().agg({"count": "max"}).first()[0] <= 3
