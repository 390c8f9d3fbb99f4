"""Corpus-wide n-gram counts, looked up for every document without a skewed key.

Documents are dealt into blocks by a hash of their id. Every block counts its
own n-gram hashes and asks for the corpus total of each distinct one. The
requests are partitioned by hash into buckets that hold the count tables;
each bucket adds up its table and answers every block. An n-gram that stands
in a third of all documents thus costs its bucket one number a block, and no
table of counts is ever whole in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 4_000_000
BUCKET_BYTES = 8_000_000


def _joined(grams: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint64), *grams])


def _buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of every key; grows with the key, so sorted keys are sorted by bucket."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _pack(values: np.ndarray, first: int, last: int) -> bytes:
    """Bytes ``first`` to ``last`` of all values, the highest bytes of all before the next ones.

    Sorted values share their high bytes and small ones have none, so these
    compress to nearly nothing when they lie side by side.
    """
    return values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, first:last].T.tobytes()


def _unpack(packed: list[bytes], first: int, last: int) -> np.ndarray:
    """All values given to :func:`_pack`, with zeros for the other bytes."""
    parts = [np.frombuffer(x, np.uint8).reshape(last - first, -1) for x in packed]
    out = np.zeros((sum(x.shape[1] for x in parts), 8), np.uint8)
    out[:, first:last] = np.concatenate([np.empty((last - first, 0), np.uint8), *parts], axis=1).T
    return out.view(">u8").ravel().astype(np.uint64)


def with_corpus_counts(
    docs: DataFrame,
    grams: Callable[[str | None], np.ndarray],
    finish: Callable[[list, list[np.ndarray], list[np.ndarray]], Iterator[dict] | dict],
    schema: str,
    key_bytes: int = 6,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Rows that ``finish`` makes of each block of ``docs`` (``id``, ``text``) and its counts.

    ``grams`` gives the n-gram hashes of a text; ``finish`` gets the ids, these
    hashes and their corpus counts, one entry a document. Hashes are compared
    by their bucket and the ``key_bytes`` highest bytes of their place in it. As
    buckets grow in number with the corpus, not in size, so does what tells
    hashes apart. ``block_bytes`` is the text of a block; smaller blocks take
    less memory and ask for more totals.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks, buckets = int(size // block_bytes + 1), int(size // BUCKET_BYTES + 1)
    blocked = docs.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), "id", "text")
    result = StructType.fromDDL(schema)

    def ask(table: pa.Table) -> pa.Table:
        keys, counts = np.unique(_joined([grams(t) for t in table["text"].to_pylist()]), return_counts=True)
        own = _buckets(keys, buckets)
        edges = np.flatnonzero(np.diff(own, prepend=buckets, append=buckets)).tolist()
        places = keys * np.uint64(buckets)
        parts = [(int(own[s]), s, e) for s, e in zip(edges, edges[1:])]
        return pa.table(
            {
                "bucket": pa.array([b for b, _, _ in parts], pa.int64()),
                "block": pa.array([table["block"][0].as_py()] * len(parts), pa.int64()),
                "keys": pa.array([_pack(places[s:e], 0, key_bytes) for _, s, e in parts], pa.binary()),
                "counts": pa.array([_pack(counts[s:e], 4, 8) for _, s, e in parts], pa.binary()),
            }
        )

    def answer(table: pa.Table) -> pa.Table:
        _, at = np.unique(_unpack(table["keys"].to_pylist(), 0, key_bytes), return_inverse=True)
        totals = np.bincount(at, _unpack(table["counts"].to_pylist(), 4, 8))[at]
        ends = np.cumsum([len(k) // key_bytes for k in table["keys"].to_pylist()])
        found = [_pack(x, 0, 8) for x in np.split(totals, ends[:-1])]
        return pa.table({"block": table["block"], "bucket": table["bucket"], "totals": pa.array(found, pa.binary())})

    def close(table: pa.Table, answers: pa.Table) -> pa.Table:
        hashes = [grams(t) for t in table["text"].to_pylist()]
        _, at = np.unique(_joined(hashes), return_inverse=True)
        totals = _unpack(answers.sort_by("bucket")["totals"].to_pylist(), 0, 8)
        counts = np.split(totals[at], np.cumsum([len(h) for h in hashes])[:-1]) if len(hashes) else []
        out = finish(table["id"].to_pylist(), hashes, counts)
        return pa.table([pa.array(out[f.name], f.type) for f in to_arrow_schema(result)], to_arrow_schema(result))

    asked = blocked.groupBy("block").applyInArrow(ask, "bucket long, block long, keys binary, counts binary")
    answers = asked.groupBy("bucket").applyInArrow(answer, "block long, bucket long, totals binary")
    return blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(close, result)
