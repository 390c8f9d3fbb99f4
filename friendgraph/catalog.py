"""Every query of the library by name, for the command line."""

from __future__ import annotations

from friendgraph.plans import approx, graph, loading, mutual, profiles, reports

QUERIES = {
    "load_adjacency": loading.load_adjacency,
    "adjacency_rejects": loading.adjacency_rejects,
    "load_profiles": loading.load_profiles,
    "profile_rejects": loading.profile_rejects,
    "friend_edges": mutual.friend_edges,
    "friendship_pairs": mutual.friendship_pairs,
    "friends_of_user": mutual.friends_of_user,
    "mutual_friend_ids": mutual.mutual_friend_ids,
    "mutual_friends_adjacent_pairs": mutual.mutual_friends_adjacent_pairs,
    "mutual_friends_adjacent_pairs_with_empty": mutual.mutual_friends_adjacent_pairs_with_empty,
    "mutual_friends_adjacent_pairs_legacy": mutual.mutual_friends_adjacent_pairs_legacy,
    "mutual_friends_listed_pairs": mutual.mutual_friends_listed_pairs,
    "mutual_friends_between_users": mutual.mutual_friends_between_users,
    "user_ages": profiles.user_ages,
    "oldest_friend_age": profiles.oldest_friend_age,
    "top_users_by_oldest_friend": profiles.top_users_by_oldest_friend,
    "top_users_by_oldest_friend_legacy": profiles.top_users_by_oldest_friend_legacy,
    "top_users_by_oldest_friend_per_state": profiles.top_users_by_oldest_friend_per_state,
    "mutual_friend_profiles": profiles.mutual_friend_profiles,
    "mutual_friend_profiles_adjacent_pairs": profiles.mutual_friend_profiles_adjacent_pairs,
    "profiles_of_friends": profiles.profiles_of_friends,
    "edges_with_friend_profiles": profiles.edges_with_friend_profiles,
    "oldest_friend_details": profiles.oldest_friend_details,
    "repeated_profile_ids": profiles.repeated_profile_ids,
    "friends_missing_profiles": profiles.friends_missing_profiles,
    "friend_birthday_reminders": profiles.friend_birthday_reminders,
    "friendships_between_states": profiles.friendships_between_states,
    "signups_by_existing_users": profiles.signups_by_existing_users,
    "mutual_friends_report": reports.mutual_friends_report,
    "listed_pairs_report": reports.listed_pairs_report,
    "between_users_report": reports.between_users_report,
    "friend_profiles_report": reports.friend_profiles_report,
    "top_report": reports.top_report,
    "export_adjacency_text": reports.export_adjacency_text,
    "symmetrized_adjacency": graph.symmetrized_adjacency,
    "user_degrees": graph.user_degrees,
    "degree_histogram": graph.degree_histogram,
    "top_users_by_degree": graph.top_users_by_degree,
    "mutual_friend_counts": graph.mutual_friend_counts,
    "top_pairs_by_mutual_friends": graph.top_pairs_by_mutual_friends,
    "friend_set_jaccard": graph.friend_set_jaccard,
    "triangles_per_user": graph.triangles_per_user,
    "triangle_total": graph.triangle_total,
    "local_clustering_coefficient": graph.local_clustering_coefficient,
    "one_sided_friendships": graph.one_sided_friendships,
    "graph_quality_report": graph.graph_quality_report,
    "two_hop_mutual_friends": graph.two_hop_mutual_friends,
    "friends_of_friends_counts": graph.friends_of_friends_counts,
    "friend_suggestions": graph.friend_suggestions,
    "mutual_friend_profiles_broadcast": profiles.mutual_friend_profiles_broadcast,
    "mutual_friend_profiles_shuffle": profiles.mutual_friend_profiles_shuffle,
    "approx_degree_quantiles": approx.approx_degree_quantiles,
    "approx_daily_active_users": approx.approx_daily_active_users,
    "approx_friends_of_friends_counts": approx.approx_friends_of_friends_counts,
    "approx_mutual_friend_counts": approx.approx_mutual_friend_counts,
    "approx_triangle_total": approx.approx_triangle_total,
    "approx_similar_users": approx.approx_similar_users,
}
