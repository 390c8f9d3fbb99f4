"""Token ids, packing and token-id files: equality with the tokenizer and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from friendgraph.llm.packing import best_fit, pack_sequences, token_pieces
from friendgraph.llm.token_files import TokenFile, read_token_files, write_token_files
from friendgraph.llm.tokens import TextEncoder

#: Made-up texts with odd white space, scripts and marks.
TEXTS = ["Hello world, it's  fine.", " lead", "trail ", "a\n b \nc\n\n d", "a  b 　c\x1c d", "", None, "Größe naïve élan ÀB", "x" * 5000,
         "don't we'll I'M", "12 345 6.7, 8", "🙂 🙂🙂 é ́x", "word. word, word.", "\t", "  ", "tab\tin word", "<tag> </tag>", "one two " * 3000]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_tokenizers(name):
    plain, own = Tokenizer.from_file(path(name)), TextEncoder(path(name))
    rng = random.Random(3)
    pool = ["a", "Bc", " ", "  ", "\n", ".", ",", "'s", "é", "9", "-", " ", "ß"]
    for text in [*TEXTS, *("".join(rng.choices(pool, k=12)) for _ in range(3000))]:
        want = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(own.ids(text), np.uint32).tolist() == want, repr(text)


def test_best_fit_keeps_every_limit():
    rng = np.random.default_rng(2)
    for limits in [(100, 100, 10_000), (100, 3, 10_000), (100, 100, 5_000)]:
        lengths = np.sort(rng.integers(1, 71, 3000))[::-1]
        bins, offsets = best_fit(lengths, limits, (1.0, 0.1, 0.1))
        assert np.bincount(bins, lengths).max() <= limits[0]
        assert np.bincount(bins).max() <= limits[1]
        assert np.bincount(bins, lengths**2).max() <= limits[2]
        order = np.lexsort((offsets, bins))
        new = np.diff(bins[order], prepend=-1) > 0
        assert (np.where(new, 0, np.roll(offsets[order] + lengths[order], 1)) == offsets[order]).all()
        if limits == (100, 100, 10_000):
            assert bins.max() + 1 <= 1.01 * lengths.sum() / 100 + 1


def test_pieces_and_sequences(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumnRenamed("text", "offset")
    pieces = token_pieces(df, path("byte_bpe_50k.json"), 0, 512, text_col="offset")
    rows = pack_sequences(pieces, 512).collect()
    plain = Tokenizer.from_file(path("byte_bpe_50k.json"))
    for key, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r["doc_id"] == key), key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), np.uint32).tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r["length"] for r in own[1:]] == [512] * (len(own) - 1)
        assert [r["start"] for r in own] == [sum(x["length"] for x in own[:i]) for i in range(len(own))]
    taken = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == taken.get(r["sequence_id"], 0)
        taken[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(taken.values()) <= 512
    assert pack_sequences(pieces.limit(0), 512).count() == 0


def test_token_files_round_trip(spark):
    rows = [(7 * i % 19 if i else None, t) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    files, dictionary = write_token_files(df, path("word_bpe_49k.json"), 1)
    got = sorted(read_token_files(files, dictionary).collect(), key=lambda r: r["start"])
    plain, start = Tokenizer.from_file(path("word_bpe_49k.json")), 0
    for r, (key, text) in zip(got, sorted(rows, key=lambda r: -1 if r[0] is None else r[0]), strict=True):
        ids = np.frombuffer(r["ids"], np.uint32).tolist()
        assert (r["id"], r["start"], ids) == (key, start, [*plain.encode(text or "", add_special_tokens=False).ids, 1])
        start += len(ids)
    one = TokenFile(files.first()["path"], dictionary)
    assert one.document(0).tolist() == np.frombuffer(got[0]["ids"], np.uint32).tolist()
    with pytest.raises(ValueError, match="another dictionary"):
        TokenFile(files.first()["path"], b"other")
    empty, dictionary = write_token_files(df.limit(0), path("word_bpe_49k.json"), 1)
    assert read_token_files(empty, dictionary).count() == 0
