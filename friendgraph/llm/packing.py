"""Packing of tokenized documents into training sequences by vector best fit."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from friendgraph.llm.common import map_arrow, saved
from friendgraph.llm.tokens import encoder

GROUP = 50_000


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, piece, start, length, ids``: token ids of every text, in pieces that fit a sequence.

    Every document ends with ``end_id``; null and empty texts have that id
    alone. Only documents of more than ``capacity`` ids are cut: all pieces
    but the first are full. ``ids`` holds little-endian 32-bit ids.
    """

    def cut(keys, texts):
        out = {"id": [], "piece": [], "start": [], "length": [], "ids": []}
        for key, text in zip(keys.to_pylist(), texts.to_pylist()):
            ids = encoder(tokenizer).ids(text) + end_id.to_bytes(4, "little")
            size = len(ids) // 4
            first = (size - 1) % capacity + 1
            for piece, start in enumerate([0, *range(first, size, capacity)]):
                length = capacity if piece else first
                for name, value in zip(out, (key, piece, start, length, ids[4 * start : 4 * (start + length)])):
                    out[name].append(value)
        yield out

    kind = docs.schema[id_col].dataType.simpleString()
    pieces = map_arrow(docs.select(id_col, text_col), cut, f"id {kind}, piece int, start long, length long, ids binary")
    return pieces.withColumnRenamed("id", id_col)


def best_fit(lengths: np.ndarray, limits: tuple[int, int, int], weights: tuple[float, float, float]) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every piece, for lengths in descending order.

    A bin has room for tokens, documents and attention cost (the sum of
    squared lengths). A piece goes to the bin with the smallest weighted norm
    of what is left, among those with room in every respect. Placing a piece
    makes that norm smaller still, so a bin takes pieces of one length until
    it has no more room, and all pieces of a length are placed at once.
    """
    capacity = np.array(limits, np.int64)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    left, names, made, at = np.empty((0, 3), np.int64), np.empty(0, np.int64), 0, 0
    least = lengths[-1] if len(lengths) else 0
    for size, count in zip(*(x[::-1] for x in np.unique(lengths, return_counts=True))):
        need = np.array([size, 1, size * size])
        room = (left // need).min(1)
        fits = np.flatnonzero(room)
        fits = fits[np.argsort(((left[fits] / capacity) ** 2 @ np.array(weights)), kind="stable")]
        fits = fits[: np.searchsorted(np.cumsum(room[fits]), count) + 1]
        fresh = max(1, int((capacity // need).min()))
        more = -(-max(0, count - int(room[fits].sum())) // fresh)
        slots = np.concatenate([fits, np.arange(len(left), len(left) + more)])
        takes = np.concatenate([room[fits], np.full(more, fresh)])
        takes[-1] -= takes.sum() - count
        left = np.concatenate([left, np.tile(capacity, (more, 1))])
        names = np.concatenate([names, np.arange(made, made + more)])
        made += more
        before = np.repeat(np.cumsum(takes) - takes, takes)
        bins[at : at + count] = np.repeat(names[slots], takes)
        offsets[at : at + count] = np.repeat(capacity[0] - left[slots, 0], takes) + (np.arange(count) - before) * size
        left[slots] -= takes[:, None] * need
        at += count
        usable = (left >= [least, 1, least * least]).all(1)
        left, names = left[usable], names[usable]
    return bins, offsets


def pack_sequences(
    pieces: DataFrame,
    capacity: int,
    max_documents: int | None = None,
    max_attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
) -> DataFrame:
    """``pieces`` with the sequence each goes to (``sequence_id``) and its place there (``offset``).

    ``pieces`` needs ``length``, from 1 to ``capacity``; its other columns are
    kept, but for earlier ones of those two names. Sequences hold up to
    ``capacity`` tokens, ``max_documents`` pieces and ``max_attention`` summed
    squared lengths; the last two bind nothing unless given. Pieces fill
    their sequence from 0 without gaps.

    Pieces are dealt at random into groups of about ``GROUP``, each packed on
    its own; that costs at most a part of a sequence for each group.
    """
    limits = (capacity, max_documents or capacity, max_attention or capacity**2)
    pieces = saved(pieces.drop("sequence_id", "offset"), "pieces")
    groups = pieces.count() // GROUP + 1
    key = "_group"
    while key in pieces.columns:
        key = f"_{key}"
    dealt = pieces.withColumn(key, F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))

    def pack(table: pa.Table) -> pa.Table:
        group = table[key][0].as_py()
        order = [("length", "descending"), *((f.name, "ascending") for f in table.schema if f.name not in ("length", key) and not pa.types.is_nested(f.type))]
        table = table.drop([key]).sort_by(order)
        bins, offsets = best_fit(table["length"].to_numpy().astype(np.int64), limits, weights)
        return table.append_column("sequence_id", pa.array(bins * groups + group)).append_column("offset", pa.array(offsets))

    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return dealt.groupBy(key).applyInArrow(pack, schema)
