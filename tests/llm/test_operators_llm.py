"""Operators on small rows made up here, odd ones included, against plain restatements."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from strata.llm import (archives, byte_bpe, language_model, line_templates, mixing, near_duplicates, permutation_index,
                        site_quality, syncmers, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `__lines` int, size int"
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


def prose(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("aeioulnrst") for _ in range(pick.randint(2, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 60)
    edited = base[:30] + ["changed"] + base[31:]
    texts = [" ".join(base), " ".join(edited), " ".join(base).upper(), None, "", " \n\t ", "two words", "Two  WORDS", "x" * 200_000,
             " ".join(prose(2, 4000)), " ".join(prose(3, 60)), "中文 😀 é"]
    return spark.createDataFrame([(i, t, "en", None if i % 3 == 0 else f"s{i % 3}", 0, 1, 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.filter("false")


def test_near_duplicates(docs, nothing):
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert [got[i].component_id for i in range(12)] == [0, 0, 0, 3, 4, 5, 6, 6, 8, 9, 10, 11]
    assert got[0].n_shingles == 56 and got[3].n_shingles == 0 and got[6].n_shingles == 1
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_a_large_group_of_near_copies_is_found_whole(spark):
    base, pick, rows = prose(4, 200), random.Random(5), []
    for i in range(400):
        words = list(base)
        for _ in range(pick.randint(0, 3)):
            words[pick.randrange(200)] = f"edit{i}"
        rows.append((i, " ".join(words)))
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got.filter("kept").count() == 1


def test_copies_that_are_only_like_their_base_form_one_group(spark):
    base, pick, rows = prose(4, 130), random.Random(5), [(0, " ".join(prose(4, 130)))]
    for i in range(1, 10_001):
        words = list(base)
        for place in pick.sample(range(130), 3):
            words[place] = f"edit{i}"
        rows.append((i, " ".join(words)))
    sets = [set(near_duplicates.shingles(text).tolist()) for _, text in rows]
    linked = [i for i, own in enumerate(sets) if len(own & sets[0]) >= 0.75 * len(own | sets[0])]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).toPandas().set_index("doc_id")
    assert len(linked) > 9000 and (got.component_id[linked] == 0).all()


def test_a_group_grows_until_nobody_beside_it_is_linked(spark, monkeypatch):
    # Each copy is like the base only, and only the first one stands beside it.
    base = prose(4, 130)
    rows = [(0, " ".join(base))] + [(i, " ".join("edit" if place in (15 * i, 15 * i + 6, 15 * i + 12) else word for place, word in enumerate(base))) for i in range(1, 5)]

    def chain(classes, percent):
        nodes = classes.select("first.doc_id", "node")
        after = nodes.select((F.col("doc_id") - 1).alias("doc_id"), F.col("node").alias("other"))
        return nodes.join(after, "doc_id").select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))

    monkeypatch.setattr(near_duplicates, "candidate_pairs", chain)
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in got.collect()} == {0}


def test_near_duplicate_groups_equal_all_pairs(spark, medium):
    rows = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text")
    got = near_duplicates.near_duplicates(rows).toPandas().set_index("doc_id").component_id
    sets = {r.doc_id: set(near_duplicates.shingles(r.text).tolist()) for r in rows.collect()}
    group, holders = {i: i for i in sets}, {}
    for i in sorted(sets):
        shared = {}
        for shingle in sets[i]:
            for j in holders.setdefault(shingle, []):
                shared[j] = shared.get(j, 0) + 1
            holders[shingle].append(i)
        for j, both in shared.items():
            if 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    assert got.to_dict() == group


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    one, two = prose(11, 80), prose(12, 80)
    rows = [(5, " ".join(one)), (5, " ".join(two)), (3, " ".join([*one, "more"])), (None, " ".join([*two, "more"])), (None, "alone here"), (None, None)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    found = sorted((tuple(r) for r in got.collect()), key=str)
    assert found == sorted([(5, 76, 3, False), (5, 76, 5, True), (3, 77, 3, True), (None, 77, 5, False), (None, 1, None, True), (None, 0, None, True)], key=str)


def test_mix_meets_targets(spark, docs, nothing):
    rows = [(i, "w " * (1 + i % 7), ["a", "b", None][i % 3] if i % 9 else "tiny") for i in range(3000)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    got["taken"] = got.copies * got["size"]
    sources = got.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(sources.target.sum() - sources["size"].sum()) < 1e-6
    assert (sources.target <= 3 * sources["size"] + 1e-6).all() and got.copies.max() <= 3
    assert (abs(sources.taken / sources.target - 1) < 0.05).all()
    assert mixing.mix_sources(docs).count() == 12 and mixing.mix_sources(nothing).count() == 0


def test_target_above_the_limit_is_shared_again(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 100), ("c", 1)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, [1, 2, 3], 3).collect()}
    assert got == pytest.approx({"a": 66.0, "b": 132.0, "c": 3.0})


def test_fingerprints(docs, nothing):
    got = {r.doc_id: r for r in syncmers.fingerprint_edits(docs).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for i, text in texts.items():
        cut = len(text) // 3
        edited = text[:len(text) - cut] + texts[(i - 1) % 12][:cut]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].n_chars == len(text) and 0 <= got[i].near_edited <= 1
    assert got[9].near_edited > 0.4 and got[1].near_next > 0.5 and got[0].fingerprint == got[2].fingerprint
    assert syncmers.fingerprint_edits(nothing).count() == 0


def test_recurring_lines(spark, docs, nothing):
    own = [" ".join(prose(100 + i, 15)) for i in range(5)]
    rows = [(i, f"{own[i]}\nCopyright 20{10 + i} by the made up company, all rights are reserved by their owners\nshort") for i in range(5)]
    got = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert got[0].text == rows[0][1]
    assert [r.text for r in got[1:]] == [f"{own[i]}\nshort" for i in range(1, 5)]
    # The first three documents are one line each, with a word changed; the first keeps it.
    left = line_templates.drop_recurring_lines(docs).select(docs.columns)
    expected = docs.withColumn("text", F.when(F.col("doc_id").isin(1, 2), F.lit("")).otherwise(F.col("text")))
    assert sorted(map(str, left.collect())) == sorted(map(str, expected.collect()))
    assert line_templates.drop_recurring_lines(nothing).count() == 0


def test_rows_of_numbers_recur_only_as_equal_text(spark):
    rows = [(i, f"{i} {i * 7} {i + 1900}\nrow{i} {i + 3} {i * i}\n7 8 9") for i in range(5)]
    got = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in got] == [rows[0][1]] + [text.removesuffix("\n7 8 9") for _, text in rows[1:]]


def test_words_and_segments_of_a_line_are_worked_out_once(spark):
    lines = spark.createDataFrame([(1, 0, "\tA1  b\x0bc-2d É <*> 7")], "doc_id long, line int, value string")
    assert lines.select(line_templates.line_words(F.col("value"))).first()[0] == ["<*>", "b", "<*>", "é", "<*>", "<*>"]
    plan = line_templates.with_templates(lines, 3, 12)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("slice(words") == 1 + line_templates.SEGMENTS
    assert plan.count("lower(value") == 1


def test_two_documents_are_enough_for_a_long_line(spark):
    long, short = " ".join(prose(7, 60)), " ".join(prose(8, 10))
    rows = [(i, f"{long}\n{short}\n{' '.join(prose(200 + i, 15))}") for i in range(2)]
    got = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in got] == [rows[0][1], rows[1][1].removeprefix(f"{long}\n")]


@pytest.mark.skipif(not os.path.exists(RANKS), reason="needs the rank file in TOKENIZER_DIR")
def test_token_ids(docs, nothing):
    with open(RANKS, "rb") as file:
        ranks = byte_bpe.parse_ranks(file.read())
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in byte_bpe.encode_texts(docs, RANKS).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == expected.encode_ordinary(texts[row.doc_id])
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
    assert byte_bpe.encode_texts(nothing, RANKS).count() == 0
    encoder, pick = byte_bpe.PrefixEncoder(ranks), random.Random(6)
    text = byte_bpe.EditableEncoding(encoder, b"international")
    for _ in range(200):
        start = pick.randint(0, len(text.data))
        text.replace(start, min(start + pick.randint(0, 3), len(text.data)), bytes(pick.choices(b"estinraon", k=pick.randint(0, 4))))
        text.append(b"er")
        assert text.ids == encoder.encode(text.data)


def test_language_model(spark, docs, nothing):
    rows = [(i, " ".join(prose(i % 4, 50))) for i in range(40)] + [(40, None), (41, "never seen")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = language_model.score_documents(table, F.col("doc_id") >= 36).toPandas().set_index("doc_id")
    assert got.n_tokens[40] == 1 and got.n_known[41] == 1 and got.train_tokens[0] == 36 * 51
    assert (got.score[36:40] > got.base_score[36:40] + 20).all() and np.isfinite(got.score).all()
    assert language_model.score_documents(docs, F.lit(False)).count() == 12
    assert language_model.score_documents(nothing, F.lit(False)).count() == 0


def test_nearest_neighbours(spark):
    x = np.random.default_rng(7).normal(size=(3000, 16))
    x[1000:1900] = x[1000]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = permutation_index.nearest_neighbours(table, F.col("vec_id") % 20 == 0, 20).toPandas()
    found = 0
    for query, part in got.groupby("query_id"):
        scores = (x * x[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:20]
        found += len(set(order) & set(part.vec_id))
        assert len(part) == 20
    assert len(got) == 3000 and found / 3000 >= 0.9
    assert permutation_index.nearest_neighbours(table.filter("false"), F.lit(True)).count() == 0


def test_toxicity_and_quality_on_held_out_rows(spark, nothing):
    rows = [(i, " ".join(prose(i, 40)) + (" vilest" if i % 4 == 0 else "") + (" %%% &&& ###" * 20 if i % 5 == 0 else ""), "en", f"s{i % 3}") for i in range(600)] + [(600, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    truth = spark.range(600).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("toxic"), (F.col("id") % 5 != 0).cast("int").alias("quality"))
    labels = truth.filter("doc_id < 400")
    scores = toxicity.fit_chain(docs, labels, ["quality", "toxic"]).score(docs).join(truth, "doc_id").filter("doc_id >= 400").toPandas()
    assert ((scores.p_toxic >= 0.5) == (scores.toxic == 1)).mean() > 0.97
    addresses = docs.select("doc_id", F.concat(F.lit("https://"), "source", F.lit(".example/a/"), "doc_id").alias("url"))
    quality = site_quality.site_quality(docs, labels, addresses)
    held = quality.drop("quality").join(truth, "doc_id").filter("doc_id >= 400").toPandas()
    assert quality.count() == 601 and (held.keep == (held.quality == 1)).mean() > 0.97
    with pytest.raises(ValueError):
        toxicity.fit_chain(nothing, labels, ["toxic"])


def test_sparse_sites_shrink_toward_the_corpus(spark):
    # Made-up sites: one with 200 poor documents, 100 with one poor document and a neighbour each, and good ones without a URL.
    junk = " %%% &&& ###" * 20
    rows = [(i, " ".join(prose(i, 40)) + (junk if i < 400 else "")) for i in range(1000)]
    docs = spark.createDataFrame([*rows, (None, None), (5, "")], "doc_id long, text string")
    urls = [(i, f"http://Big.example:80/x/{i}?a=/b/") for i in range(200)] + [(i, f"https://small{i % 100}.example/{i}") for i in range(200, 400)]
    addresses = spark.createDataFrame([*urls, (5, "http://zzz.example/later"), (6, None), (None, "http://nobody.example/")], "doc_id long, url string")
    labels = spark.range(1000).filter("id % 2 = 0").select(F.col("id").alias("doc_id"), (F.col("id") >= 400).cast("int").alias("quality"))
    got = site_quality.site_quality(docs, labels, addresses).toPandas()
    assert len(got) == 1002 and got.host.nunique() == 101
    prior = got.evidence.mean()
    big, small = got[got.host == "big.example"], got[got.host.fillna("").str.startswith("small")]
    assert set(big.section) == {"x"} and set(small.section) == {""}
    assert big.host_quality.max() < small.host_quality.min() < prior
    assert np.allclose(got[got.host.isna()].path_quality, prior)


def test_archive_conversion(spark, tmp_path):
    payloads = [b"same", b"same", b"", b"\xff\xfe bytes\r\n\r\nWARC/1.1\r\n", b"other"]
    about = b"1 0 made-up\nURL IP-address Archive-date Content-type Archive-length\n"
    content = b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain %d\n%s\n" % (len(about), about)
    for i, payload in enumerate(payloads):
        block = b"HTTP/1.0 200 OK\r\nX-Record-Number: %d\r\n\r\n%s" % (i, payload)
        content += b"http://a.example/a b 1.2.3.4 20010203040506 text/html %d\n%s\n" % (len(block), block)
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "a.arc").write_bytes(content)
    archives.write_warc(archives.read_arc(spark, f"{tmp_path}/arc"), f"{tmp_path}/warc")
    got = {r.number: r for r in archives.read_warc(spark, f"{tmp_path}/warc").collect()}
    for i, payload in enumerate(payloads):
        assert got[i].payload_bytes == len(payload) and got[i].intact
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert got[0].refers_to == 1 and got[0].record_type == "revisit" and got[1].record_type == "response"
    assert got[2].url == "http://a.example/a b" and got[2].date == "2001-02-03T04:05:06Z"


def test_archived_record_numbers_may_be_negative_or_missing():
    head = b"HTTP/1.1 200 OK\r\n%s\r\n"
    numbers = [archives._header_number(head % line) for line in (b"X-Record-Number: -7\r\n", b"x-record-number: 12\r\n", b"", b"X-Record-Number: -\r\n")]
    assert numbers == [-7, 12, None, None]


def test_neighbours_in_order_with_ties_and_missing_ids(spark):
    rows = [(i, [float(i % 7), 1.0]) for i in range(40)] + [(None, [9.0, 9.0]), (-3, [6.0, 1.0]), (50, None)]
    got = permutation_index.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, k=5)
    usable = [(i, v) for i, v in rows if i is not None and v is not None]
    expected = set()
    for q, x in usable:
        if q % 10 == 0:
            near = sorted((-(x[0] * v[0] + x[1] * v[1]), i) for i, v in usable if i != q)[:5]
            expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(near, 1)}
    assert {tuple(r) for r in got.collect()} == expected


def test_fingerprints_without_any_id(spark):
    rows = spark.createDataFrame([(None, "one two three four five six"), (None, None)], "doc_id long, text string")
    got = syncmers.fingerprint_edits(rows).collect()
    assert len(got) == 2 and all(value is not None for r in got for value in r[1:])
