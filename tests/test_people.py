"""Name variants against all pairs, and influence against the equations it solves."""

from __future__ import annotations

import random

import numpy as np
import pytest

from strata.plans import people
from strata.plans.pipeline import MoviePipeline


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def test_variants_equal_those_of_all_pairs(spark):
    pick, names = random.Random(2), {"Zoë", "Zoé", "Anna", "Anne", "Ann Lee", "An Lee", "José Silva", "Jose Silva", "Jose  Silva"}
    for _ in range(60):
        # Made-up names, each with a few misspellings.
        base = "".join(pick.choice("abcé ") for _ in range(pick.randint(4, 16)))
        names.add(base)
        for _ in range(4):
            letters = list(base)
            for _ in range(pick.randint(1, 3)):
                letters[pick.randrange(len(letters))] = pick.choice(["", "a", "x", "bb"])
            names.add("".join(letters))
    names = sorted(names)
    rows = [(i, n, role) for i, n in enumerate(names) for role in ("Ator", "Diretor")[:1 + i % 2]]
    dim = spark.createDataFrame([(2 * i + (role == "Ator"), n, role) for i, n, role in rows], "sk_person_id long, nome_pessoa string, tipo_pessoa string")
    credits = sorted({(pick.randrange(4), 2 * i + (role == "Ator")) for i, _, role in rows for _ in range(i % 3)})
    bridge = spark.createDataFrame(credits, "sk_movie_id long, sk_person_id long")
    movies = {n: {m for m, key in credits if key // 2 == i} for i, n in enumerate(names)}
    wanted = []
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            distance = edit_distance(a, b)
            if distance <= min(2, min(len(a), len(b)) // 5):
                first, second = sorted((a, b), key=lambda n: n.encode())
                wanted.append((first, second, distance, len(movies[first]), len(movies[second]), len(movies[a] & movies[b])))
    assert sorted(map(tuple, people.name_variants(dim, bridge).collect())) == sorted(wanted) and len(wanted) > 50


def test_index_of_spellings_is_not_broadcast(spark, monkeypatch, tmp_path):
    plans = []
    monkeypatch.setattr(people, "materialize", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or df)
    dim = spark.createDataFrame([(1, "Jose Silva", "Ator"), (2, "José Silva", "Ator")], "sk_person_id long, nome_pessoa string, tipo_pessoa string")
    # Read from a file, the table has a known and small size.
    dim.write.parquet(str(tmp_path / "people"))
    people.name_variants(spark.read.parquet(str(tmp_path / "people")), spark.createDataFrame([(1, 1)], "sk_movie_id long, sk_person_id long"))
    assert "SortMergeJoin" in plans[0] and "BroadcastExchange" not in plans[0]


def test_links_moved_in_every_round_hold_keys_only(spark, monkeypatch):
    stored, keep = [], people.materialize
    monkeypatch.setattr(people, "materialize", lambda df: stored.append(df.columns) or keep(df))
    dim = spark.createDataFrame([(1, "Ana", "Ator"), (2, "Rui", "Ator")], "sk_person_id long, nome_pessoa string, tipo_pessoa string")
    bridge = spark.createDataFrame([(1, 1), (1, 2)], "sk_movie_id long, sk_person_id long")
    found = people.cast_influence(dim, bridge, spark.createDataFrame([(1, 10)], "sk_movie_id long, receita_usd long")).collect()
    assert [r.influence for r in found] == pytest.approx([0.85 / 1.85 / 2] * 2, rel=1e-3)
    assert [sorted(c) for c in stored if {"sk_movie_id", "sk_person_id"} <= set(c)] == [["sk_movie_id", "sk_person_id"]]


@pytest.mark.parametrize("with_revenue", [True, False])
def test_influence_solves_its_equations(spark, small, with_revenue):
    p = MoviePipeline.from_folder(spark, small)
    fact = p.fact_performance if with_revenue else p.fact_performance.filter("false")
    got = {r.sk_person_id: r.influence for r in people.cast_influence(p.dim_people, p.bridge_movie_person, fact).collect()}
    actors = {r.sk_person_id for r in p.dim_people.filter("tipo_pessoa = 'Ator'").collect()}
    links = [(r.sk_movie_id, r.sk_person_id) for r in p.bridge_movie_person.collect() if r.sk_person_id in actors]
    movie_of, actor_of = ({k: i for i, k in enumerate(sorted(set(side)))} for side in zip(*links, strict=True))
    graph = np.zeros((len(movie_of), len(actor_of)))
    for m, a in links:
        graph[movie_of[m], actor_of[a]] = 1
    revenue = np.zeros(len(movie_of))
    for r in fact.collect():
        if r.sk_movie_id in movie_of:
            revenue[movie_of[r.sk_movie_id]] = max(revenue[movie_of[r.sk_movie_id]], float(r.receita_usd or 0))
    share = revenue / (revenue.sum() or 1)
    to_actor, to_movie = 0.85 * (graph / graph.sum(axis=1, keepdims=True)).T, 0.85 * graph / graph.sum(axis=0)
    movie = np.linalg.solve(np.eye(len(movie_of)) - to_movie @ to_actor, 0.15 * share)
    exact = to_actor @ movie
    assert set(got) == set(actor_of)
    assert all(got[k] == pytest.approx(exact[i], rel=1e-3) for k, i in actor_of.items())
    assert sum(got.values()) == pytest.approx(0.85 / 1.85 if with_revenue else 0, rel=1e-3)
