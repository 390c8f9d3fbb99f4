"""Helpers shared by the text operators: saved tables, Arrow mapping, word hashes, components."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from friendgraph.session import new_work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    This cuts lineage in a way that survives lost executors. A join with the
    table gets a shuffle of its own, which adaptive execution can split when
    one key holds many rows.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Within this block, tables are saved with at most ``size`` of rows at once on their way to Python and back.

    Executors and their Python workers keep the memory that their largest
    batch took, so in a long job full of texts the default size adds up.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    spark.conf.set(key, size)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def map_arrow(df: DataFrame, fn: Callable[..., Iterator[dict]], schema: str) -> DataFrame:
    """Rows made by ``fn`` from each Arrow batch of ``df``.

    ``fn`` gets one Arrow array per column and yields dicts of equally long
    columns named as in ``schema`` (a DDL string).
    """
    struct = StructType.fromDDL(schema)

    def run(batches):
        arrow = to_arrow_schema(struct)
        for batch in batches:
            for out in fn(*batch.columns):
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, struct)


class WordHashes(dict):
    """64-bit hashes of words (bytes), remembered for the words seen lately."""

    LIMIT = 100_000

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.LIMIT:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


word_hashes = WordHashes()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words, from the hashes of the words."""
    out = words[: len(words) - n + 1]
    for k in range(1, n):
        out = mix(out) + words[k : len(words) - n + 1 + k]
    return mix(out)


def components(links: DataFrame) -> DataFrame:
    """``node, component`` (its smallest node) for every node in ``links`` (``a``, ``b``; long).

    Alternates between linking the larger and the smaller neighbours of each
    node to its smallest neighbour until every component is a star. Each
    round is a saved table, so nothing but two numbers reaches the driver,
    and a node with many neighbours is split in the joins.
    """

    def key(df):
        return df.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    def downward(pairs):
        return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    edges = saved(downward(links), "links")
    before = key(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        least = saved(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "least")
        large = saved(downward(both.where("b > a").join(least, "a").select("b", "m").toDF("a", "b")), "links")
        least = saved(large.groupBy("a").agg(F.min("b").alias("m")), "least")
        small = large.join(least, "a").select("b", "m").union(least.select("a", "m")).toDF("a", "b")
        edges = saved(downward(small), "links")
        after = key(edges)
        if after == before:
            break
        before = after
    return edges.union(edges.select("b", "b").distinct()).toDF("node", "component")
