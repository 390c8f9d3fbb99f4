"""Physical-plan properties of the batch queries."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from friendgraph.plans import approx, graph, loading, mutual, profiles, reports
from tests.conftest import data_root

BATCH_QUERIES = [
    loading.load_adjacency,
    loading.adjacency_rejects,
    loading.load_profiles,
    loading.profile_rejects,
    mutual.friend_edges,
    mutual.friendship_pairs,
    mutual.friends_of_user,
    mutual.mutual_friend_ids,
    mutual.mutual_friends_adjacent_pairs,
    mutual.mutual_friends_adjacent_pairs_with_empty,
    mutual.mutual_friends_adjacent_pairs_legacy,
    mutual.mutual_friends_listed_pairs,
    mutual.mutual_friends_between_users,
    profiles.user_ages,
    profiles.oldest_friend_age,
    profiles.top_users_by_oldest_friend,
    profiles.top_users_by_oldest_friend_per_state,
    profiles.mutual_friend_profiles,
    profiles.mutual_friend_profiles_adjacent_pairs,
    profiles.edges_with_friend_profiles,
    profiles.oldest_friend_details,
    profiles.repeated_profile_ids,
    profiles.friends_missing_profiles,
    reports.mutual_friends_report,
    reports.top_report,
    graph.symmetrized_adjacency,
    graph.top_users_by_degree,
    graph.friend_set_jaccard,
    graph.triangles_per_user,
    graph.local_clustering_coefficient,
    graph.graph_quality_report,
    graph.two_hop_mutual_friends,
    graph.friend_suggestions,
    approx.approx_friends_of_friends_counts,
    approx.approx_degree_quantiles,
]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_python_and_no_cartesian(spark, tables_dir, query):
    text = plan(query(spark, tables_dir))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in text


def test_join_strategies(spark, tables_dir):
    assert "BroadcastHashJoin" in plan(profiles.mutual_friend_profiles_broadcast(spark, tables_dir))
    shuffled = plan(profiles.mutual_friend_profiles_shuffle(spark, tables_dir))
    assert "SortMergeJoin" in shuffled


def test_top_k_is_not_a_global_sort(spark, tables_dir):
    text = plan(profiles.top_users_by_oldest_friend(spark, tables_dir))
    assert "TakeOrderedAndProject" in text


def test_per_group_top_k_limits_before_the_shuffle(spark, tables_dir):
    text = plan(profiles.top_users_by_oldest_friend_per_state(spark, tables_dir))
    assert "WindowGroupLimit" in text


def test_broadcast_strategy_falls_back_beyond_the_limit(spark, tables_dir):
    from friendgraph.operators.joins import measured_bytes, with_strategy
    from friendgraph.plans import inputs

    prof = inputs.profiles(spark, tables_dir)
    assert measured_bytes(prof) > 0
    tiny_limit = plan(
        inputs.adjacency(spark, tables_dir)
        .join(with_strategy(prof.withColumnRenamed("line_id", "pl"), "broadcast", max_bytes=1), "user_id")
    )
    assert "SortMergeJoin" in tiny_limit
