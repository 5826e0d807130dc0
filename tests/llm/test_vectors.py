"""Embedding operators against comparisons of all pairs, on small invented vectors."""

from __future__ import annotations

import numpy as np
import pytest

from vintager.llm.components import component_roots
from vintager.llm import embedding_dedup
from vintager.llm.embedding_dedup import linked, near_duplicate_vectors, robust_graph
from vintager.llm.neighbours import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, score string"
ODD = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [], [1.0]]


@pytest.fixture(scope="module")
def vectors():
    """Random vectors, a tight group that holds a third of them, and exact copies."""
    rng = np.random.default_rng(11)
    points = rng.normal(size=(900, 16))
    points[300:600] = points[300] + rng.normal(scale=0.03, size=(300, 16))
    points[600:620] = points[620:640]
    return points.astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, v.tolist(), i % 2 if i < 300 else None if i == 899 else 1, None) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + [(10_000 + i, v, 1, None) for i, v in enumerate(ODD)], SCHEMA)


def test_nearest_vectors_reach_the_wanted_recall(table, vectors):
    got = nearest_vectors(table, table.filter("vec_id % 20 = 0"), k=10, block=256).toPandas()
    exact, hits = vectors.astype(float), 0
    for query, own in got.groupby("query_id"):
        products = (exact * exact[query]).sum(axis=1)
        products[query] = -np.inf
        best = np.lexsort((np.arange(900), -products))[:10]
        hits += len(set(best) & set(own["vec_id"]))
        assert own["rank"].tolist() == list(range(1, 11))
        assert np.allclose(own["score"], products[own["vec_id"]], rtol=1e-12)
    assert got["query_id"].nunique() == 45 and hits >= 0.9 * 450
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0


@pytest.mark.parametrize("shard", [4096, 128])
def test_near_duplicates_equal_all_pairs(table, vectors, shard):
    got = near_duplicate_vectors(table, shard=shard).toPandas().set_index("vec_id")
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    label = np.array([i % 2 if i < 300 else -1 if i == 899 else 1 for i in range(900)])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label) & (label >= 0)
    np.fill_diagonal(linked, False)
    root = np.arange(900)
    while (low := np.minimum(root, np.where(linked, root, 900).min(axis=1))).tolist() != root.tolist():
        root = low
    assert got.loc[:899, "n_links"].tolist() == linked.sum(axis=1).tolist()
    assert got.loc[:899, "component_id"].tolist() == root.tolist()
    assert got.loc[10_000:, "n_links"].eq(0).all() and len(got) == 907


def test_chains_across_shards_stay_whole(spark):
    # Each vector links to the next one only; every label has one chain, which runs through the shards of several centres.
    turn = np.arange(30) * np.arccos(0.98) * 0.9
    arc = np.stack([np.cos(turn), np.sin(turn)], axis=1).tolist()
    ids = np.random.default_rng(4).permutation(180)
    rows = sorted((int(i), arc[at % 30], at // 30, None) for at, i in enumerate(ids))
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), shard=8).toPandas().set_index("vec_id")
    for chain in ids.reshape(6, 30):
        assert got.loc[chain, "n_links"].tolist() == [1, *[2] * 28, 1]
        assert got.loc[chain, "component_id"].eq(chain.min()).all() and got.loc[chain, "kept"].sum() == 1


@pytest.mark.parametrize("copies", [0, 1500])
def test_rare_pairs_are_found(copies):
    # Few hosts have a partner among the members, alone or beside a large group of copies, and the graph is sparse.
    rng = np.random.default_rng(8)
    members, hosts = rng.normal(size=(2, 3000, 32))
    hosts[7::100] = members[7::100]
    members[:copies], hosts[:copies:2] = members[0], members[0]
    members, hosts = (v / np.linalg.norm(v, axis=1)[:, None] for v in (members, hosts))
    found = linked(hosts, np.full(3000, -1), members, robust_graph(members, degree=4, near=4, far=2), 0.98)
    assert [f.tolist() for f in found] == [np.flatnonzero(a).tolist() for a in hosts @ members.T >= 0.98]


def test_groups_are_found_through_the_graph(vectors, monkeypatch):
    # A third of the vectors in one tight group, and exact copies. Most hosts are never compared with all members.
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    walks = []
    monkeypatch.setattr(embedding_dedup, "greedy_walk", lambda *a, walk=embedding_dedup.greedy_walk: walks.append(a[-1]) or walk(*a))
    found = linked(unit, np.arange(900), unit, robust_graph(unit), 0.98)
    alike = unit @ unit.T >= 0.98
    np.fill_diagonal(alike, False)
    assert [f.tolist() for f in found] == [np.flatnonzero(a).tolist() for a in alike]
    assert walks == [12, 12]  # the narrow search passed its audit


def test_unrelated_vectors_meet_in_one_small_shard_each(spark, monkeypatch):
    kept = {}
    monkeypatch.setattr(embedding_dedup, "stored", lambda df, name, store=embedding_dedup.stored: kept.setdefault(name, store(df, name)))
    points = np.random.default_rng(6).normal(size=(3000, 32)).tolist()
    got = near_duplicate_vectors(spark.createDataFrame([(i, v, 1, None) for i, v in enumerate(points)], SCHEMA), shard=100)
    assert got.filter("n_links = 0 AND kept").count() == 3000 == kept["members"].count()
    assert max(r["count"] for r in kept["members"].groupBy("label", "centre").count().collect()) < 200


def test_empty_vectors(table):
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)] + [(500, 159), (7000, 500)]
    got = component_roots(spark.createDataFrame([*chain, *star, (900, 900), (1, 0)], "x long, y long")).collect()
    assert {r.node: r.root for r in got} == {
        **{i: 0 for i in range(1, 41)}, **{i: 100 for i in [*range(101, 160), 500, 7000]}
    }
