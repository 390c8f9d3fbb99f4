"""Approximate queries meet their stated error bounds against exact answers."""

from __future__ import annotations

import os

import pytest

from friendgraph.plans import approx, graph
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request):
    return os.path.join(data_root(), request.param)


def test_two_hop_reach_within_ten_percent(spark, tables_dir):
    est = {r.user_id: r.reach2_estimate for r in approx.approx_friends_of_friends_counts(spark, tables_dir).collect()}
    exact = {r.user_id: r.reach2 for r in graph.friends_of_friends_counts(spark, tables_dir).collect()}
    assert set(est) == set(exact)
    for user, n in exact.items():
        if n == 0:
            assert est[user] == 0
        else:
            assert abs(est[user] - n) <= 0.1 * n


def test_degree_quantiles_within_rank_error(spark, tables_dir):
    degrees = [r.degree for r in graph.user_degrees(spark, tables_dir).collect()]
    n = len(degrees)
    rows = approx.approx_degree_quantiles(spark, tables_dir).collect()
    assert sorted(r.q for r in rows) == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        assert r.degree in set(degrees)
        assert sum(d < r.degree for d in degrees) <= (r.q + 0.01) * n
        assert sum(d <= r.degree for d in degrees) >= (r.q - 0.01) * n


def test_exact_estimates_equal_exact_answers(spark, tables_dir):
    tri = graph.triangle_total(spark, tables_dir).collect()[0].triangles
    assert approx.approx_triangle_total(spark, tables_dir).collect()[0].triangles_estimate == tri
    counts = {(r.user_a, r.user_b): r.mutual_count for r in graph.mutual_friend_counts(spark, tables_dir).collect()}
    est = {(r.user_a, r.user_b): r.est_mutual for r in approx.approx_mutual_friend_counts(spark, tables_dir).collect()}
    assert est == {k: float(v) for k, v in counts.items()}


def test_similar_users_match_all_pairs_brute_force(spark, tables_dir):
    import itertools

    got = {(r.user_a, r.user_b): r.jaccard_estimate for r in approx.approx_similar_users(spark, tables_dir).collect()}
    sym = {r.user_id: set(r.friends) for r in graph.symmetrized_adjacency(spark, tables_dir).collect()}
    want = {}
    for a, b in itertools.combinations(sorted(sym), 2):
        shared = len(sym[a] & sym[b])
        if shared and shared / len(sym[a] | sym[b]) >= 0.5:
            want[(a, b)] = shared / len(sym[a] | sym[b])
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
