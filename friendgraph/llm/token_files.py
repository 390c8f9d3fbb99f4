"""Token-id files: documents compressed one by one with a shared zstandard dictionary.

A file starts with ``MAGIC``, the dictionary's SHA-256 and the width of an id
in bytes. Then come the documents, each a zstandard frame of its ids, and an
index (an Arrow stream of ``id, offset, size, n_tokens``). The last 16 bytes
hold the place of the index and ``MAGIC`` again. A reader that wants one short
document reads the index and that document's frame.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from friendgraph.llm.common import map_arrow, saved
from friendgraph.llm.files import create, open_file
from friendgraph.llm.tokens import encoder
from friendgraph.session import new_work_dir

MAGIC = b"TOKENID1"
HEADER = 8 + 32 + 1


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A zstandard dictionary from serialized id arrays; from few arrays, these themselves."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_token_files(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = 2_000,
    dictionary_bytes: int = 65_536,
) -> tuple[DataFrame, bytes]:
    """Write the token ids of every text in ascending order of ``id_col``; give the list of files and the dictionary.

    The dictionary is trained on the first 8 KB of ids of up to ``sample_rows``
    documents. The list has ``part, path, n_tokens, start``: files in the order
    of their ids, and the number of ids in the files before. Null and empty
    texts hold ``end_id`` alone; null ids come first, and rows that share an id
    follow each other.
    """
    folder = new_work_dir(docs.sparkSession, "token-files")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    end = end_id.to_bytes(4, "little")

    def serialized(text: str | None) -> bytes:
        words = encoder(tokenizer)
        ids = words.ids(text) + end
        return ids if words.width == 4 else np.frombuffer(ids, np.uint32).astype(np.uint16).tobytes()

    def sample(texts):
        yield {"part": [serialized(t)[:8192] for t in texts.to_pylist()]}

    chosen = map_arrow(rows.select("text").limit(sample_rows), sample, "part binary")
    dictionary = train_dictionary([r[0] for r in chosen.collect()], dictionary_bytes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = encoder(tokenizer).width
        compressor = zstandard.ZstdCompressor(level=1, dict_data=_dictionary(dictionary))
        path, out, at, total, index = None, None, HEADER, 0, []
        for batch in batches:
            if out is None:
                path, out = create(folder, ".tok")
                out.write(MAGIC + hashlib.sha256(dictionary).digest() + bytes([width]))
            sizes, counts = [], []
            for text in batch.column("text").to_pylist():
                ids = serialized(text)
                frame = compressor.compress(ids)
                out.write(frame)
                sizes.append(len(frame))
                counts.append(len(ids) // width)
            ends = at + np.cumsum(sizes, dtype=np.int64)
            index.append(pa.record_batch([batch.column("id"), pa.array(ends - sizes), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())], ["id", "offset", "size", "n_tokens"]))
            at, total = int(ends[-1]) if sizes else at, total + sum(counts)
        if out is None:
            return
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, index[0].schema) as stream:
            for batch in index:
                stream.write_batch(batch)
        out.write(sink.getvalue().to_pybytes() + struct.pack("<Q", at) + MAGIC)
        out.close()
        yield pa.record_batch([pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([path]), pa.array([total], pa.int64())], ["part", "path", "n_tokens"])

    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    files = saved(ordered.mapInArrow(write, "part int, path string, n_tokens long"), "token-file-list")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))), dictionary


class TokenFile:
    """One token-id file, opened with the dictionary it was written with."""

    def __init__(self, path: str, dictionary: bytes):
        self.file = open_file(path)
        head, size = self.file.read_at(HEADER, 0), self.file.size()
        place, magic = struct.unpack("<Q8s", self.file.read_at(16, size - 16))
        if head[:8] != MAGIC or magic != MAGIC:
            raise ValueError(f"{path} is no whole token-id file")
        if head[8:40] != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{path} was written with another dictionary")
        self.type = np.uint16 if head[40] == 2 else np.uint32
        self.index = pa.ipc.open_stream(self.file.read_at(size - 16 - place, place)).read_all()
        self.decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))

    def decode(self, frame: bytes) -> np.ndarray:
        return np.frombuffer(self.decompressor.decompress(frame), self.type).astype(np.uint32)

    def document(self, row: int) -> np.ndarray:
        """Ids of one document, by its row in the index; reads no other document."""
        offset, size = (self.index[c][row].as_py() for c in ("offset", "size"))
        return self.decode(self.file.read_at(size, offset))


def read_token_files(files: DataFrame, dictionary: bytes, id_type: str = "long") -> DataFrame:
    """``id, start, ids`` of every document in a list of files: its little-endian 32-bit ids and the number of ids before."""

    def read(paths, starts):
        for path, start in zip(paths.to_pylist(), starts.to_pylist()):
            file = TokenFile(path, dictionary)
            for batch in file.index.to_batches(max_chunksize=1_000):
                offsets, sizes = batch.column("offset").to_numpy(), batch.column("size").to_numpy()
                data = file.file.read_at(int(offsets[-1] + sizes[-1] - offsets[0]), int(offsets[0]))
                ids = [file.decode(data[o : o + s]).tobytes() for o, s in zip(offsets - offsets[0], sizes)]
                ends = start + np.cumsum(batch.column("n_tokens").to_numpy())
                yield {"id": batch.column("id"), "start": ends - batch.column("n_tokens").to_numpy(), "ids": ids}
                start = int(ends[-1])

    spread = files.select("path", "start").repartition(max(1, files.count()), "path")
    return map_arrow(spread, read, f"id {id_type}, start long, ids binary")
