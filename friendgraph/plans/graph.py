"""Graph statistics over the repaired (symmetric) friend graph and the listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.operators import graph as g
from friendgraph.operators import triangles as tri
from friendgraph.operators import twohop
from friendgraph.operators.mutual import mutual_contributions
from friendgraph.operators.quality import graph_quality_report as _quality
from friendgraph.operators.topk import top_k
from friendgraph.plans import inputs
from friendgraph.plans.mutual import _PAIRS_SQL
from friendgraph.sources.tables import read_friend_lines


def _sym_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.symmetric_pairs(inputs.adjacency(spark, tables_dir))


def symmetrized_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friend lists repaired so every friendship is mutual and nobody self-listed."""
    return g.symmetrized_adjacency(inputs.adjacency(spark, tables_dir))


def user_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of friends of each user in the repaired graph."""
    return g.user_degrees(inputs.adjacency(spark, tables_dir))


def degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users have each degree."""
    return g.degree_histogram(user_degrees(spark, tables_dir))


def top_users_by_degree(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k users with the most friends, ranked."""
    return top_k(user_degrees(spark, tables_dir), [F.desc("degree"), F.asc("user_id")], k, "rank").select(
        "rank", "user_id", "degree"
    )


def mutual_friend_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of shared friends of every adjacent pair, zero included."""
    return (
        mutual_contributions(inputs.adjacency(spark, tables_dir))
        .groupBy("user_a", "user_b")
        .agg(F.sum(F.size("m")).cast("int").alias("mutual_count"))
    )


def top_pairs_by_mutual_friends(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k friendships with the most shared friends, ranked."""
    return top_k(
        mutual_friend_counts(spark, tables_dir),
        [F.desc("mutual_count"), F.asc("user_a"), F.asc("user_b")],
        k,
        "rank",
    ).select("rank", "user_a", "user_b", "mutual_count")


def friend_set_jaccard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlap of the two friend sets of every friendship."""
    counts = tri.shared_neighbour_counts(_sym_pairs(spark, tables_dir))
    union = F.col("degree_sum") - F.col("shared")
    return counts.select("user_a", "user_b", "shared", (F.col("shared") / union).alias("jaccard"))


def triangles_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of friend triangles each user belongs to."""
    return tri.triangles_per_user(_sym_pairs(spark, tables_dir))


def triangle_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All friend triangles of the graph."""
    return tri.triangle_total(_sym_pairs(spark, tables_dir))


def local_clustering_coefficient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of a user's friend pairs that are friends themselves (degree >= 2)."""
    pairs = _sym_pairs(spark, tables_dir)
    d = F.col("degree").cast("double")  # a hub's pairs of friends exceed an int
    return (
        tri.triangles_per_user(pairs)
        .join(g.degrees_from_pairs(pairs), "user_id")
        .where(d >= 2)
        .select("user_id", "degree", (F.col("triangles") / (d * (d - 1) / 2)).alias("coefficient"))
    )


def one_sided_friendships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that the listed user does not return."""
    return g.one_sided_friendships(inputs.adjacency(spark, tables_dir))


def graph_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect counts of the friend-list export."""
    return _quality(read_friend_lines(spark, tables_dir))


def two_hop_mutual_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs who are not friends but share a friend, with the shared friends."""
    return twohop.two_hop_mutual_friends(_sym_pairs(spark, tables_dir))


def friends_of_friends_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users exactly two friendships away, per user."""
    return twohop.friends_of_friends_counts(_sym_pairs(spark, tables_dir))


def friend_suggestions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Up to k non-friends per user sharing the most friends."""
    return twohop.friend_suggestions(_sym_pairs(spark, tables_dir), k)


_SYM_SQL = _PAIRS_SQL + """
, sym_edges AS (SELECT user_a AS u, user_b AS v FROM pairs UNION ALL SELECT user_b, user_a FROM pairs)
, sym AS (SELECT u AS user_id, list(v ORDER BY v) AS friends FROM sym_edges GROUP BY u)
, degrees AS (SELECT u AS user_id, CAST(count(*) AS INTEGER) AS degree FROM sym_edges GROUP BY u)
, corners AS (
  SELECT e1.u AS x, e1.v AS y, e2.v AS z FROM sym_edges e1
  JOIN sym_edges e2 ON e1.u = e2.u AND e1.v < e2.v
  JOIN pairs p ON p.user_a = e1.v AND p.user_b = e2.v
)
, tri_user AS (
  SELECT d.user_id, CAST(count(c.x) AS BIGINT) AS triangles
  FROM degrees d LEFT JOIN corners c ON c.x = d.user_id GROUP BY d.user_id
)
, open_wedges AS (
  SELECT e1.v AS user_a, e2.v AS user_b, e1.u AS friend_id FROM sym_edges e1
  JOIN sym_edges e2 ON e1.u = e2.u AND e1.v < e2.v
  WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.user_a = e1.v AND p.user_b = e2.v)
)
, two_hop AS (
  SELECT user_a, user_b, list(friend_id ORDER BY friend_id) AS mutual,
         CAST(count(*) AS INTEGER) AS mutual_count
  FROM open_wedges GROUP BY user_a, user_b
)
"""

SYMMETRIZED_ADJACENCY_SQL = _SYM_SQL + "SELECT user_id, friends FROM sym"

USER_DEGREES_SQL = _SYM_SQL + "SELECT user_id, degree FROM degrees"

DEGREE_HISTOGRAM_SQL = _SYM_SQL + "SELECT degree, count(*) AS users FROM degrees GROUP BY degree"

TOP_USERS_BY_DEGREE_SQL = _SYM_SQL + """
SELECT CAST(row_number() OVER (ORDER BY degree DESC, user_id) AS INTEGER) AS rank, user_id, degree
FROM degrees ORDER BY degree DESC, user_id LIMIT 100
"""

MUTUAL_FRIEND_COUNTS_SQL = _PAIRS_SQL + (
    "SELECT user_a, user_b, CAST(len(mutual) AS INTEGER) AS mutual_count FROM pair_mutual"
)

TOP_PAIRS_BY_MUTUAL_FRIENDS_SQL = _PAIRS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY len(mutual) DESC, user_a, user_b) AS INTEGER) AS rank,
       user_a, user_b, CAST(len(mutual) AS INTEGER) AS mutual_count
FROM pair_mutual ORDER BY len(mutual) DESC, user_a, user_b LIMIT 100
"""

FRIEND_SET_JACCARD_SQL = _SYM_SQL + """
, shared AS (
  SELECT p.user_a, p.user_b, CAST(len(list_intersect(x.friends, y.friends)) AS INTEGER) AS shared,
         len(x.friends) + len(y.friends) AS degree_sum
  FROM pairs p JOIN sym x ON x.user_id = p.user_a JOIN sym y ON y.user_id = p.user_b
)
SELECT user_a, user_b, shared, shared / (degree_sum - shared) AS jaccard FROM shared
"""

TRIANGLES_PER_USER_SQL = _SYM_SQL + "SELECT user_id, triangles FROM tri_user"

TRIANGLE_TOTAL_SQL = _SYM_SQL + "SELECT CAST(count(*) / 3 AS BIGINT) AS triangles FROM corners"

LOCAL_CLUSTERING_COEFFICIENT_SQL = _SYM_SQL + """
SELECT d.user_id, d.degree, t.triangles / (d.degree * (d.degree - 1) / 2) AS coefficient
FROM degrees d JOIN tri_user t USING (user_id) WHERE d.degree >= 2
"""

ONE_SIDED_FRIENDSHIPS_SQL = _PAIRS_SQL + """
SELECT l.user_id, l.friend_id, l.friend_id IN (SELECT user_id FROM adjacency) AS friend_has_line
FROM listings l
WHERE l.user_id <> l.friend_id
  AND NOT EXISTS (SELECT 1 FROM listings r WHERE r.user_id = l.friend_id AND r.friend_id = l.user_id)
"""

TWO_HOP_MUTUAL_FRIENDS_SQL = _SYM_SQL + "SELECT user_a, user_b, mutual FROM two_hop"

FRIENDS_OF_FRIENDS_COUNTS_SQL = _SYM_SQL + """
, ends AS (SELECT user_a AS user_id FROM two_hop UNION ALL SELECT user_b FROM two_hop)
SELECT d.user_id, CAST(count(e.user_id) AS BIGINT) AS reach2
FROM degrees d LEFT JOIN ends e USING (user_id) GROUP BY d.user_id
"""

FRIEND_SUGGESTIONS_SQL = _SYM_SQL + """
, both_ways AS (
  SELECT user_a AS user_id, user_b AS suggested_id, mutual_count FROM two_hop
  UNION ALL SELECT user_b, user_a, mutual_count FROM two_hop
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY mutual_count DESC, suggested_id) AS rank
  FROM both_ways
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, suggested_id, mutual_count FROM ranked WHERE rank <= 10
"""

GRAPH_QUALITY_REPORT_SQL = _PAIRS_SQL + """
, lines_cls AS (
  SELECT p.*,
    CASE WHEN stripped = '' THEN 'blank'
         WHEN len(fields) <> 2 THEN 'field_count'
         WHEN NOT (regexp_full_match(trim(fields[1]), '[0-9]+')
                   AND try_cast(trim(fields[1]) AS BIGINT) IS NOT NULL) THEN 'bad_user' END AS hard_reason,
    CASE WHEN len(fields) = 2 THEN
      len(list_filter(string_split(fields[2], ','), lambda t: trim(t) <> '' AND NOT (regexp_full_match(trim(t), '[0-9]+')
          AND try_cast(trim(t) AS BIGINT) IS NOT NULL))) ELSE 0 END AS n_bad
  FROM friend_line_parts p
)
SELECT 'lines' AS "check", CAST(count(*) AS BIGINT) AS value FROM friend_lines
UNION ALL SELECT 'unusable_lines', count(*) FROM lines_cls WHERE hard_reason IS NOT NULL
UNION ALL SELECT 'dropped_tokens', CAST(coalesce(sum(n_bad), 0) AS BIGINT) FROM lines_cls WHERE hard_reason IS NULL
UNION ALL SELECT 'repeated_lines', count(*) - count(DISTINCT line) FROM friend_lines
UNION ALL SELECT 'split_users', count(*) FROM (SELECT user_id FROM usable_lines GROUP BY user_id HAVING count(*) > 1)
UNION ALL SELECT 'users', count(*) FROM adjacency
UNION ALL SELECT 'listings', count(*) FROM listings WHERE user_id <> friend_id
UNION ALL SELECT 'self_listings', count(*) FROM listings WHERE user_id = friend_id
UNION ALL SELECT 'one_sided', count(*) FROM listings l WHERE l.user_id <> l.friend_id
  AND NOT EXISTS (SELECT 1 FROM listings r WHERE r.user_id = l.friend_id AND r.friend_id = l.user_id)
"""
