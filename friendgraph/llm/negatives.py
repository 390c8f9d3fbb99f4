"""Hard negatives of anchors: rows of other labels that score a little below an anchor's best positives.

Anchors meet all rows in tiles, and the scores of a tile are one matrix
product by Strassen's recursion. The first pass keeps a short heap of every
anchor's best rows of its own label, which set its score windows; the second
keeps a short heap of other rows for each window. Heaps of different shards
are merged in a tree, so no task sees those of all shards.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendgraph.llm.common import saved

BLOCK = 8_192
TILE = 128
FAN = 64
LEAF = 32
LARGEST = 2**63 - 1


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` from seven products of half the size, down to sides of ``LEAF``.

    Odd sides get a row or column of zeros. Sums of 64-bit integers may wrap
    on the way; what fits 64 bits comes out exact.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return a @ b
    a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    top, middle, left = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:top, :middle], a[:top, middle:], a[top:, :middle], a[top:, middle:]
    b11, b12, b21, b22 = b[:middle, :left], b[:middle, left:], b[middle:, :left], b[middle:, left:]
    p1, p2, p3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    p4, p5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    p6, p7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``a`` and ``b``; beyond 64 bits they stay at the largest or smallest."""
    bound = int(np.abs(a.astype(float)).max(initial=0)) * int(np.abs(b.astype(float)).max(initial=0)) * a.shape[1]
    if bound < LARGEST:
        return strassen(a, b.T)
    return np.clip(strassen(a.astype(object), b.T.astype(object)), -LARGEST, LARGEST).astype(np.int64)


def _columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids in ascending order, with their labels and vectors."""
    table = table.sort_by("id")
    vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    return table["id"].to_numpy(), table["label"].to_numpy(), vectors


def _first(row: np.ndarray, order: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the first ``k`` entries of every row by order, then id."""
    at = np.lexsort((ids, order, row))
    return at[np.arange(len(at)) - np.searchsorted(row[at], row[at]) < k]


def _heaps(keys: dict[str, np.ndarray], order: np.ndarray, ids: np.ndarray, node: int) -> pa.Table:
    """One row for each run of equal keys, with its entries as a heap."""
    values = np.stack([*keys.values()]) if len(order) else np.empty((len(keys), 0), np.int64)
    starts = np.flatnonzero(np.r_[len(order) > 0, (values[:, 1:] != values[:, :-1]).any(0)]) if len(order) else np.empty(0, int)
    entries = pa.StructArray.from_arrays([pa.array(order, pa.int64()), pa.array(ids, pa.int64())], ["order", "id"])
    heaps = pa.ListArray.from_arrays(pa.array(np.r_[starts, len(order)], pa.int32()), entries)
    columns = {name: pa.array(values[i, starts], pa.int64()) for i, name in enumerate(keys)}
    return pa.table({**columns, "node": pa.array(np.full(len(starts), node), pa.int64()), "heap": heaps})


def _positives(k: int) -> Callable[[pa.Table, pa.Table, int], pa.Table]:
    """The best rows of each anchor's own label; rows of other labels aren't multiplied."""

    def search(left: pa.Table, right: pa.Table, node: int) -> pa.Table:
        (anchor_ids, anchor_labels, a), (ids, labels, b) = _columns(left), _columns(right)
        found = [np.empty((3, 0), np.int64)]
        for label in np.intersect1d(anchor_labels, labels):
            mine, theirs = np.flatnonzero(anchor_labels == label), np.flatnonzero(labels == label)
            for start in range(0, len(mine), TILE):
                rows = mine[start : start + TILE]
                product = scores(a[rows], b[theirs])
                # The k-th largest of every row; all that reach it stay until ties are settled.
                spare = k + 1 if k < len(theirs) else len(theirs)
                least = np.partition(product, -spare, axis=1)[:, -spare]
                row, column = np.nonzero((product >= least[:, None]) & (anchor_ids[rows, None] != ids[theirs]))
                entries = np.stack([anchor_ids[rows[row]], -product[row, column], ids[theirs[column]]])
                found.append(entries[:, _first(*entries, k)])
        anchor, order, other = np.concatenate(found, axis=1)
        return _heaps({"anchor_id": anchor}, order, other, node)

    return search


def _windows(k: int, low: int, high: int) -> Callable[[pa.Table, pa.Table, int], pa.Table]:
    """The best rows of other labels in the score window of each of an anchor's positives."""

    def search(left: pa.Table, right: pa.Table, node: int) -> pa.Table:
        (anchor_ids, anchor_labels, a), (ids, labels, b) = _columns(left), _columns(right)
        best = [[-x["order"] for x in heap] for heap in left.sort_by("id")["heap"].to_pylist()]
        found = [np.empty((4, 0), np.int64)]
        for start in range(0, len(a), TILE):
            rows = slice(start, start + TILE)
            product, other = scores(a[rows], b), anchor_labels[rows, None] != labels
            for place in range(max(map(len, best[rows]))):
                # Whole-number bounds of low% to high% of the positive's score; anchors with fewer positives get none.
                own = [x[place] if len(x) > place else None for x in best[rows]]
                least = np.array([1 if s is None else -(-s * low // 100) for s in own])
                most = np.array([0 if s is None else s * high // 100 for s in own])
                row, column = np.nonzero(other & (product >= least[:, None]) & (product <= most[:, None]))
                entries = np.stack([row, -product[row, column], ids[column]])
                row, order, negative = entries[:, _first(*entries, k)]
                found.append(np.stack([anchor_ids[rows][row], np.full(len(row), place), order, negative]))
        anchor, place, order, negative = np.concatenate(found, axis=1)
        return _heaps({"anchor_id": anchor, "place": place}, order, negative, node)

    return search


def _in_tiles(anchors: DataFrame, rows: DataFrame, search: Callable, keys: list[str], k: int) -> DataFrame:
    """``search`` on every block of anchors with every shard of rows; the merged heap of each key."""
    blocks, shards = (df.count() // BLOCK + 1 for df in (anchors, rows))

    def place(df, own, parts, other, count):
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts))).withColumn(other, every).groupBy("block", "shard", "dim")

    schema = ", ".join([f"{key} long" for key in keys] + ["node long", "heap array<struct<order: long, id: long>>"])
    empty = _heaps({key: np.empty(0, np.int64) for key in keys}, np.empty(0, np.int64), np.empty(0, np.int64), 0)

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        return search(left, right, right["shard"][0].as_py()) if len(left) and len(right) else empty

    left, right = place(anchors, "block", blocks, "shard", shards), place(rows, "shard", shards, "block", blocks)
    heaps = left.cogroup(right).applyInArrow(run, schema)
    while shards > 1:
        shards = -(-shards // FAN)
        merged = F.slice(F.array_sort(F.flatten(F.collect_list("heap"))), 1, k).alias("heap")
        heaps = heaps.groupBy(*keys, (F.col("node") % shards).alias("node")).agg(merged)
    return heaps.drop("node")


def hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels in a score window.

    Both inputs have ``id`` (long), ``label`` (a whole number) and ``vector``
    (an array of whole numbers); other columns are ignored. A row's score is
    its inner product with the anchor. An anchor's positives are the
    ``positives`` best other rows of its label; a window reaches from ``low``
    to ``high`` percent of a positive's score. Ties go to the smaller id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; a window without rows gives none. Rows with a null id,
    label or vector, with a null in the vector or an empty one take no part,
    nor do rows whose vectors are of another length than the anchor's. Of rows
    that share an id the largest vector counts, then the largest label.
    """

    def usable(df):
        whole = df.where("id is not null and label is not null and size(vector) > 0").where(F.forall("vector", lambda x: x.isNotNull()))
        one = whole.groupBy("id").agg(F.max(F.struct(F.col("vector").cast("array<long>").alias("vector"), F.col("label").cast("long").alias("label"))).alias("r"))
        return saved(one.select("id", "r.label", "r.vector", F.size("r.vector").alias("dim")), "labelled-vectors")

    anchors, rows = usable(anchors), usable(rows)
    best = _in_tiles(anchors, rows, _positives(positives), ["anchor_id"], positives).withColumnRenamed("anchor_id", "id")
    anchors = saved(anchors.join(best, "id"), "anchors")
    found = _in_tiles(anchors, rows, _windows(negatives, low, high), ["anchor_id", "place"], negatives)
    pairs = anchors.select(F.col("id").alias("anchor_id"), F.posexplode("heap").alias("place", "positive"))
    return (
        pairs.join(found, ["anchor_id", "place"])
        .select("anchor_id", "positive", F.posexplode("heap").alias("rank", "negative"))
        .select(
            "anchor_id",
            F.col("positive.id").alias("positive_id"),
            (F.col("rank") + 1).alias("rank"),
            F.col("negative.id").alias("negative_id"),
            (-F.col("positive.order")).alias("positive_score"),
            (-F.col("negative.order")).alias("negative_score"),
        )
    )
