"""Survivorship, dense keys, gap filling, quality checks, ranking and graph operators."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict, deque
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.operators import keys
from strata.operators.dedup import keep_best
from strata.operators.graph import bipartite_components, bipartite_hops, connected_components
from strata.operators.keys import assign_dense_keys, assign_keys_to_wide_rows
from strata.operators.quality import check_predicate, check_unique
from strata.plans import gold, questions, silver
from strata.session import materialize


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_dense_keys_are_gapless_in_order(spark, partitions):
    rows = [(f"name-{(i * 7919) % 1000:04d}", i % 3) for i in range(1000)]
    df = spark.createDataFrame(rows, "name string, grp int").repartition(partitions)
    keyed = assign_dense_keys(df, [F.col("grp").asc(), F.col("name").asc()], "sk")
    got = [(r.grp, r.name, r.sk) for r in keyed.collect()]
    expected = [(g, n, i + 1) for i, (n, g) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))]
    assert sorted(got, key=lambda r: r[2]) == expected


def test_wide_rows_are_numbered_like_a_full_sort_without_sorting_their_texts(spark, monkeypatch):
    rows = [(i % 300 if i % 7 else None, f"t{i % 2}" if i % 5 else None, f"{(i * 7919) % 1000:04d}" * 50) for i in range(1000)]
    df = spark.createDataFrame(rows, "id int, title string, synopsis string").repartition(5)
    sorted_columns = []
    monkeypatch.setattr(keys, "materialize", lambda part: sorted_columns.append(part.columns) or materialize(part))
    keyed = assign_keys_to_wide_rows(df, ["id", "title"], [F.col("synopsis").asc_nulls_last()], "sk")
    expected = sorted(rows, key=lambda r: [(v is None, v or 0 if i == 0 else v or "") for i, v in enumerate(r)])
    assert [tuple(r) for r in keyed.orderBy("sk").collect()] == [(*row, i + 1) for i, row in enumerate(expected)]
    assert sorted_columns == [["__lead", "__place"]]
    assert assign_keys_to_wide_rows(df.limit(0), ["id"], [], "sk").count() == 0


def test_canonical_survivor_prefers_newest_then_smallest_id_text(spark):
    stamp = dt.datetime(2026, 12, 23, 9)
    info = spark.createDataFrame(
        [("999", "tt1", "A", stamp), ("1300214", "tt1", "B", stamp), ("5", "N/A", "C", stamp)],
        "id string, tconst string, title string, ingestion_datetime timestamp")
    for c in silver.INFO_COLUMNS:
        if c not in info.columns:
            info = info.withColumn(c, F.lit(None).cast("string"))
    kept = {r.chave: r.id for r in silver.keep_canonical_rows(info).collect()}
    assert kept == {"tt1": "1300214", "5": "5"}


def test_best_value_keeps_whole_rows(spark):
    old, new = dt.datetime(2026, 12, 23, 9), dt.datetime(2026, 12, 24, 9)
    fin = spark.createDataFrame([("1", None, "100", old), ("1", "50", "90", new), ("1", "70", None, new)],
                                "id string, budget string, revenue string, ingestion_datetime timestamp")
    row = silver.keep_best_financials(fin).collect()[0]
    assert (row.receita_usd, row.orcamento_usd) == (Decimal("100.00"), None)


def test_latest_per_key_with_hot_key(spark):
    rows = [("hot", i, dt.datetime(2026, 1, 1) + dt.timedelta(seconds=i)) for i in range(3000)]
    rows += [(f"k{i}", i, dt.datetime(2026, 1, 1)) for i in range(100)]
    df = spark.createDataFrame(rows, "k string, v int, ts timestamp").repartition(6)
    best = {r.k: r.v for r in keep_best(df, ["k"], [F.col("ts").desc()]).collect()}
    assert best["hot"] == 2999 and len(best) == 101


def test_gap_fill_carries_last_quote_of_the_day(spark):
    quotes = spark.createDataFrame(
        [(5.10, "2026-01-02 10:00:00.000", dt.datetime(2026, 1, 2, 20)),
         (5.15, "2026-01-02 13:00:00.000", dt.datetime(2026, 1, 2, 20)),
         (5.20, "2026-01-05 13:00:00.000", dt.datetime(2026, 1, 5, 20))],
        "cotacaoCompra double, dataHoraCotacao string, ingestion_datetime timestamp")
    got = [(r.data_cotacao.isoformat(), str(r.cotacao_compra))
           for r in silver.build_fx_daily(quotes).orderBy("data_cotacao").collect()]
    assert got == [("2026-01-02", "5.1500"), ("2026-01-03", "5.1500"), ("2026-01-04", "5.1500"),
                   ("2026-01-05", "5.2000")]


def test_quality_counts(spark):
    nums = spark.createDataFrame([(1,), (-1,), (None,)], "x int")
    r = check_predicate(nums, "t", "positive", F.col("x") > 0).collect()[0]
    assert (r.total_records, r.failed_records, r.passed) == (3, 1, False)
    keys = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "k string")
    r = check_unique(keys, "t", "unique_k", ["k"]).collect()[0]
    assert (r.total_records, r.failed_records, r.passed) == (6, 2, False)


def test_review_summary_counts_null_ratings(spark):
    reviews = spark.createDataFrame([(1, 8.0, dt.datetime(2026, 1, 1)), (1, 9.0, dt.datetime(2026, 1, 1)),
                                     (1, None, dt.datetime(2026, 1, 2))],
                                    "id_filme int, nota_usuario double, ingestion_datetime timestamp")
    r = gold.review_summary(reviews).collect()[0]
    assert (r.qtd_avaliacoes_usuarios, r.nota_media_usuarios) == (3, 8.5)


def test_rank_ties_share_position(spark):
    fact = spark.createDataFrame([(1, Decimal("100"), Decimal("1")), (2, Decimal("100"), Decimal("1")),
                                  (3, Decimal("90"), Decimal("1"))],
                                 "sk_movie_id bigint, receita_usd decimal(18,2), receita_brl decimal(18,2)")
    dim = spark.createDataFrame([(1, "b"), (2, "a"), (3, "c")], "sk_movie_id bigint, titulo string")
    got = [(r.posicao_ranking, r.titulo) for r in questions.revenue_ranking(fact, dim).collect()]
    assert got == [(1, "a"), (1, "b"), (3, "c")]


def test_trailing_window_clamps_month_end(spark):
    dim = spark.createDataFrame([("Lançado", dt.date(2024, 2, 29)), ("Lançado", dt.date(2030, 1, 1)),
                                 ("Rumores", dt.date(2024, 6, 1))], "status_filme string, data_lancamento date")
    r = questions.anchor_date(dim, dt.date(2026, 12, 31)).collect()[0]
    assert (r.anchor, r.start_24, r.start_60) == (dt.date(2024, 2, 29), dt.date(2022, 2, 28), dt.date(2019, 2, 28))


def _edges():
    # A small made-up bipartite graph: people 0..59 attached to hubs by arithmetic rules.
    return [(p, f"h{(p * 3) % 17}") for p in range(0, 40)] + [(p, f"h{p % 5 + 100}") for p in range(40, 60)] \
        + [(60, "h200"), (61, "h200"), (61, "h201"), (62, "h201")]


def _brute_components(edges):
    by_hub = defaultdict(set)
    for n, h in edges:
        by_hub[h].add(n)
    parent = {n: n for n, _ in edges}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for members in by_hub.values():
        first, *rest = sorted(members)
        for m in rest:
            a, b = find(first), find(m)
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for n in parent:
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    edges = _edges()
    df = spark.createDataFrame(edges, "node bigint, hub string")
    got = {r.node: r.component for r in bipartite_components(df, "node", "hub").collect()}
    assert got == _brute_components(edges)


def test_hops_match_breadth_first_search(spark):
    edges = _edges()
    df = spark.createDataFrame(edges, "node bigint, hub string")
    source = spark.createDataFrame([(0,)], "node bigint")
    got = {r.node: r.hops for r in bipartite_hops(df, "node", "hub", source).collect()}
    by_hub, by_node = defaultdict(set), defaultdict(set)
    for n, h in edges:
        by_hub[h].add(n)
        by_node[n].add(h)
    dist, queue = {0: 0}, deque([0])
    while queue:
        n = queue.popleft()
        for h in by_node[n]:
            for m in by_hub[h]:
                if m not in dist:
                    dist[m] = dist[n] + 1
                    queue.append(m)
    assert got == dist


def test_components_of_few_edges_take_few_tasks(spark):
    settings = {"spark.sql.shuffle.partitions": "50", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    tracker, group = spark.sparkContext.statusTracker(), "components-of-few-edges"
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        spark.sparkContext.setJobGroup(group, group)
        found = connected_components(spark.range(40).select("id", (F.col("id") + 1).alias("next")), "id", "next")
        stages = {s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds}
        assert sum(info.numCompletedTasks for s in stages if (info := tracker.getStageInfo(s))) < 400
        assert {(r.node, r.component) for r in found.collect()} == {(i, 0) for i in range(41)}
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for k, v in before.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("edges_per_task", [3, 1000])
def test_components_do_not_depend_on_the_number_of_tasks(spark, monkeypatch, edges_per_task):
    monkeypatch.setattr("strata.operators.graph.EDGES_PER_TASK", edges_per_task)
    edges = [(i, i + 1) for i in range(10)] + [(20, 22), (22, 21), (21, 20), (30, 30), (30, None)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert got == {i: 0 for i in range(11)} | {20: 20, 21: 20, 22: 20, 30: 30}
