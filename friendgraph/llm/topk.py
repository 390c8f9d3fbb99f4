"""Exact top-k search by inner product: tiled matrix products and merged top lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from friendgraph.llm.common import saved

BLOCK = 16_384
TILE = 512
FAN = 64


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors."""
    table = table.sort_by("id")
    values = table["vector"].combine_chunks().flatten().to_numpy().astype(float)
    return table["id"].to_numpy(), values.reshape(len(table), -1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products, exact for whole numbers; beyond 64 bits they stay at the largest or smallest."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    exact = whole(a) @ whole(b).T
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query.

    Both inputs have ``id`` (long) and ``vector`` (an array of whole numbers).
    Returns ``query_id, rank, id, score``; ties go to the smaller id, and a
    query gets fewer rows when there are fewer candidates. A query's own id is
    no candidate. Vectors of other lengths, null vectors, vectors that hold a
    null and null ids take no part. Of rows that share an id the largest
    vector counts.

    Blocks of queries meet shards of candidates, each pair in a task; there,
    tiles of the product are reduced to their top lists. The lists are merged
    in a tree, so no task sees those of all shards.
    """

    def dealt(df):
        usable = df.where(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
        return saved(usable.groupBy("id").agg(F.max("vector").alias("vector")).withColumn("dim", F.size("vector")).where("dim > 0"), "vectors")

    queries, candidates = dealt(queries), dealt(candidates)
    blocks, shards = (df.count() // BLOCK + 1 for df in (queries, candidates))

    def place(df, own, parts, other, count):
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts))).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        names, rows, scores = [], [], []
        if len(left) and len(right):
            shard = right["shard"][0].as_py()
            (query_ids, a), (ids, b) = _matrix(left), _matrix(right)
            for q in range(0, len(a), TILE):
                product = _products(a[q : q + TILE], b)
                other = query_ids[q : q + TILE, None] != ids
                product[~other] = np.iinfo(np.int64).min
                # The k-th largest of every row; all that reach it stay until ties are settled.
                least = np.partition(product, -k, axis=1)[:, -k] if k < len(ids) else product.min(1)
                row, column = np.nonzero((product >= least[:, None]) & other)
                found = product[row, column]
                order = np.lexsort((ids[column], ~found, row))
                row, column, found = row[order], column[order], found[order]
                first = np.searchsorted(row, row)
                top = np.arange(len(row)) - first < k
                names.append(query_ids[q + row[top]])
                rows.append(ids[column[top]])
                scores.append(found[top])
            node = np.full(sum(map(len, rows)), shard)
        else:
            node = np.empty(0, np.int64)
        join = lambda x: pa.array(np.concatenate([np.empty(0, np.int64), *x]).astype(np.int64))
        return pa.table({"query_id": join(names), "id": join(rows), "score": join(scores), "node": pa.array(node, pa.int64())})

    left = place(queries, "block", blocks, "shard", shards).groupBy("block", "shard", "dim")
    right = place(candidates, "shard", shards, "block", blocks).groupBy("block", "shard", "dim")
    lists = left.cogroup(right).applyInArrow(search, "query_id long, id long, score long, node long")
    best = [F.col("score").desc(), F.col("id")]
    while shards > FAN:
        shards = -(-shards // FAN)
        lists = lists.withColumn("node", F.col("node") % shards)
        ranked = lists.withColumn("rank", F.row_number().over(Window.partitionBy("query_id", "node").orderBy(*best)))
        lists = ranked.where(F.col("rank") <= k).drop("rank")
    ranked = lists.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*best)))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
