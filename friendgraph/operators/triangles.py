"""Triangle enumeration by degree-ordered forward neighbour arrays.

Shared friends, triangle counts and friend-set overlaps all reduce to the
triangles of the undirected friend graph G: if a and b are adjacent and
both list c (c not a or b), then {a, b, c} is a triangle of G.

Listing per pair the whole friend list of each endpoint costs the sum of
squared degrees, which a single celebrity account turns into a quadratic
blow-up. Instead every vertex is ranked by (degree, id) and each edge is
oriented from the lower- to the higher-ranked end. A vertex's forward
neighbours F(x) (higher-ranked neighbours) number at most sqrt(2m), since
each of them has at least as many neighbours as x does. A triangle
u < v < w (by rank) is then found exactly once, on the oriented edge
(u, v), as w in F(u) ∩ F(v) (Chiba and Nishizeki, 1985; the "forward"
algorithm of Schank and Wagner, 2005). The total array volume is
O(m^1.5) however large the hubs grow, and no pair is ever enumerated per
group: the work is two joins and ``array_intersect``.

For directed listings (one-sided friendships) each vertex also carries
Out+(x) (forward neighbours x lists) and In+(x) (forward neighbours that
list x), so a triangle can be attributed to the pairs whose endpoints both
list the third vertex.

Skew: the joins are keyed by hubs, which have many edges; each key's lookup
row is small (a hub has few forward neighbours), and adaptive execution
splits the hot keys (see :func:`friendgraph.operators.joins.split_join`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendgraph.operators.graph import pair_endpoints
from friendgraph.operators.joins import split_join


def vertex_degrees(pairs: DataFrame, self_listed: DataFrame | None = None) -> DataFrame:
    """``user_id, degree, is_self`` in one aggregation over pair endpoints.

    ``self_listed`` (``user_id`` values that list themselves) only sets the
    flag; users listing nobody but themselves are not vertices of the graph.
    """
    ends = pair_endpoints(pairs).select("user_id", F.lit(1).alias("n"), F.lit(False).alias("s"))
    if self_listed is not None:
        ends = ends.unionByName(self_listed.select("user_id", F.lit(0).alias("n"), F.lit(True).alias("s")))
    return (
        ends.groupBy("user_id")
        .agg(F.sum("n").cast("int").alias("degree"), F.bool_or("s").alias("is_self"))
        .where(F.col("degree") > 0)
    )


def oriented_edges(pairs: DataFrame, self_listed: DataFrame | None = None) -> DataFrame:
    """Orient each pair from lower to higher (degree, id) rank.

    Input: ``user_a, user_b, a_lists_b, b_lists_a``. Output:
    ``u, v, u_lists_v, v_lists_u, u_self, v_self, degree_sum`` with
    rank(u) < rank(v) and ``degree_sum`` = deg(u) + deg(v);
    ``*_self`` tells whether that end lists itself (always false without
    ``self_listed``, a table of self-listing ``user_id`` values).
    """
    deg = vertex_degrees(pairs, self_listed)
    da = deg.select(
        F.col("user_id").alias("user_a"), F.col("degree").alias("deg_a"), F.col("is_self").alias("self_a")
    )
    db = deg.select(
        F.col("user_id").alias("user_b"), F.col("degree").alias("deg_b"), F.col("is_self").alias("self_b")
    )
    p = split_join(split_join(pairs, da, "user_a"), db, "user_b")
    a_low = (F.col("deg_a") < F.col("deg_b")) | (
        (F.col("deg_a") == F.col("deg_b")) & (F.col("user_a") < F.col("user_b"))
    )

    def pick(if_a_low: str, otherwise: str, name: str):
        return F.when(a_low, F.col(if_a_low)).otherwise(F.col(otherwise)).alias(name)

    return p.select(
        pick("user_a", "user_b", "u"),
        pick("user_b", "user_a", "v"),
        pick("a_lists_b", "b_lists_a", "u_lists_v"),
        pick("b_lists_a", "a_lists_b", "v_lists_u"),
        pick("self_a", "self_b", "u_self"),
        pick("self_b", "self_a", "v_self"),
        (F.col("deg_a") + F.col("deg_b")).alias("degree_sum"),
    )


_EDGE_FIELDS = ["v", "u_lists_v", "v_lists_u", "u_self", "v_self", "degree_sum"]


def _forward_arrays(oriented: DataFrame, directed: bool) -> DataFrame:
    """Per lower end x: its oriented edges (``out``) and F(x).

    With ``directed`` also Out+(x) = forward neighbours x lists and
    In+(x) = forward neighbours listing x.
    """
    agg = oriented.groupBy(F.col("u").alias("x")).agg(
        F.collect_list(F.struct(*_EDGE_FIELDS)).alias("out")
    )
    # Intersections do not need sorted input; results are sorted once at the end.
    cols = ["x", "out", F.transform("out", lambda e: e["v"]).alias("fwd")]
    if directed:
        cols += [
            F.transform(F.filter("out", lambda e: e["u_lists_v"]), lambda e: e["v"]).alias("fwd_out"),
            F.transform(F.filter("out", lambda e: e["v_lists_u"]), lambda e: e["v"]).alias("fwd_in"),
        ]
    return agg.select(*cols)


def triangle_edges(
    pairs: DataFrame, directed: bool = True, self_listed: DataFrame | None = None
) -> DataFrame:
    """Every oriented edge with both ends' forward arrays attached.

    Returns ``u, v, u_lists_v, v_lists_u, u_self, v_self, degree_sum,
    fwd_u, fwd_v`` and,
    when ``directed``, ``out_u, in_u, out_v, in_v``. Arrays of a vertex
    without forward neighbours are empty, never null.
    """
    arrays = _forward_arrays(oriented_edges(pairs, self_listed), directed)
    names = {"fwd": "fwd"}
    if directed:
        names.update({"fwd_out": "out", "fwd_in": "in"})
    left = arrays.select(
        F.col("x").alias("u"),
        F.explode("out").alias("e"),
        *[F.col(n).alias(f"{s}_u") for n, s in names.items()],
    ).select("u", *[F.col(f"e.{c}").alias(c) for c in _EDGE_FIELDS], *[f"{s}_u" for s in names.values()])
    right = arrays.select(F.col("x").alias("v"), *[F.col(n).alias(f"{s}_v") for n, s in names.items()])
    empty = F.array().cast("array<bigint>")
    return split_join(left, right, "v", "left").select(
        "u",
        *_EDGE_FIELDS,
        *[f"{s}_u" for s in names.values()],
        *[F.coalesce(f"{s}_v", empty).alias(f"{s}_v") for s in names.values()],
    )


def closing_vertices(pairs: DataFrame) -> DataFrame:
    """``u, v, degree_sum, closers``: ``closers = F(u) ∩ F(v)`` per oriented edge.

    Each triangle {u, v, w} of the graph appears once, at its two
    lowest-ranked vertices, as w in ``closers``.
    """
    t = triangle_edges(pairs, directed=False)
    return t.select("u", "v", "degree_sum", F.array_intersect("fwd_u", "fwd_v").alias("closers"))


def triangle_total(pairs: DataFrame) -> DataFrame:
    """One row: ``triangles``, the number of triangles of the graph."""
    return closing_vertices(pairs).agg(
        F.coalesce(F.sum(F.size("closers")), F.lit(0)).cast("bigint").alias("triangles")
    )


def triangles_per_user(pairs: DataFrame) -> DataFrame:
    """``user_id, triangles`` for every user in a pair (zero included)."""
    c = closing_vertices(pairs)
    t = F.size("closers").cast("bigint")
    credits = F.concat(
        F.array(F.struct(F.col("u").alias("user_id"), t.alias("n")), F.struct(F.col("v").alias("user_id"), t.alias("n"))),
        F.transform("closers", lambda w: F.struct(w.alias("user_id"), F.lit(1).cast("bigint").alias("n"))),
    )
    return (
        c.select(F.explode(credits).alias("c"))
        .groupBy("c.user_id")
        .agg(F.sum("c.n").alias("triangles"))
    )


def shared_neighbour_counts(pairs: DataFrame) -> DataFrame:
    """``user_a, user_b, shared, degree_sum`` for every pair of the graph.

    ``shared`` = |N(a) ∩ N(b)|, the number of triangles on the edge.
    """
    c = closing_vertices(pairs)
    u, v = F.col("u"), F.col("v")
    null_sum = F.lit(None).cast("int")

    def credit(x, y, n, degree_sum):
        return F.struct(
            F.least(x, y).alias("user_a"),
            F.greatest(x, y).alias("user_b"),
            n.cast("int").alias("n"),
            degree_sum.alias("degree_sum"),
        )

    credits = F.concat(
        F.array(credit(u, v, F.size("closers"), F.col("degree_sum"))),
        F.transform("closers", lambda w: credit(u, w, F.lit(1), null_sum)),
        F.transform("closers", lambda w: credit(v, w, F.lit(1), null_sum)),
    )
    return (
        c.select(F.explode(credits).alias("c"))
        .groupBy("c.user_a", "c.user_b")
        .agg(F.sum("c.n").cast("int").alias("shared"), F.max("c.degree_sum").alias("degree_sum"))
    )


def pair_key(x, y):
    """(least, greatest) of two id columns as ``user_a, user_b``."""
    return [F.least(x, y).alias("user_a"), F.greatest(x, y).alias("user_b")]
