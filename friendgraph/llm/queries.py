"""The text operators applied to the standard tables of a folder.

Each function reads whole tables, runs one operator over all their rows and
returns its result, with digests (CRC-32, SHA-256) where the full output would
be long.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.llm.conversations import format_threads, read_chats, turns_as_replies
from friendgraph.llm.decontamination import find_contamination, item_indexes
from friendgraph.llm.fluency import score_fluency
from friendgraph.llm.language import fit_languages, host_of, identify_language, markup_language, visible_text
from friendgraph.llm.negatives import hard_negatives
from friendgraph.llm.packing import pack_sequences, token_pieces
from friendgraph.llm.secrets import secret_spans
from friendgraph.llm.signature_join import near_duplicates
from friendgraph.llm.token_files import read_token_files, write_token_files
from friendgraph.llm.topk import exact_top_k
from friendgraph.llm.toxicity import fit_toxicity, toxicity_score
from friendgraph.llm.warc import read_archives, write_archives

SEQUENCE_TOKENS = 2048


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark texts with their last sentence as the answer, where there are several."""
    parts = r"(?s)^(.*[.!?])\s+(\S.*)$"
    question, answer = (F.regexp_extract("text", parts, i) for i in (1, 2))
    return table(spark, tables_dir, "benchmark").select("item_id", F.when(question != "", question).otherwise(F.col("text")).alias("question"), answer.alias("answer"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every page, from its text, markup, address and host."""
    pages = table(spark, tables_dir, "pages")
    text, declared = visible_text("html"), markup_language("html")
    model = fit_languages(pages, text, declared)
    return identify_language(pages, model, text, declared, host_of("url")).select("page_id", "language", "confidence")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors by inner product, for every fiftieth vector, in steps of 1/256."""
    rows = table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: x.cast("double")).alias("x"))
    finite = rows.where(F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    vectors = finite.select("id", F.transform("x", lambda x: F.floor(256 * x)).alias("vector"))
    found = exact_top_k(vectors.where("id % 50 = 0"), vectors, 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as it comes back from web archives written from the table."""
    pages = read_archives(write_archives(table(spark, tables_dir, "pages")))
    return pages.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known shapes, and all spans as text."""
    found = secret_spans(table(spark, tables_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *map(counted, ("assign", "access", "hex")), F.sha2(listed(known), 256).alias("base_sha256"), listed("spans").alias("spans"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's token ids in training sequences."""
    pieces = token_pieces(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), 0, SEQUENCE_TOKENS)
    return pack_sequences(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), SEQUENCE_TOKENS)


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document as they come back from token-id files."""
    files, dictionary = write_token_files(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 1)
    ids = read_token_files(files, dictionary)
    return ids.select(F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_fluency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document by the corpus's own n-grams."""
    return score_fluency(table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    indexes = item_indexes(benchmark_items(spark, tables_dir), question_col="question", answer_col="answer")
    return find_contamination(table(spark, tables_dir, "documents"), indexes)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them, by a hash of their id, is never learnt from."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(docs, table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document, by runs of three words and a similarity of 0.9."""
    return near_duplicates(table(spark, tables_dir, "documents"), words=3, percent=90)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Every conversation as it comes back from its marked-up form, and what of it is under the loss mask."""
    chats = read_chats(format_threads(*turns_as_replies(conversations)))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        F.col("thread").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("answers").cast("long").alias("loss_chars"),
        F.sha2("answers", 256).alias("loss_sha256"),
        F.col("chars").alias("formatted_chars"),
    )


def vector_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every fiftieth vector, in steps of 1/256."""
    rows = embeddings.select(F.col("vec_id").alias("id"), "label", F.transform("embedding", lambda x: x.cast("double")).alias("x"))
    finite = rows.where(F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    vectors = finite.select("id", "label", F.transform("x", lambda x: F.floor(256 * x)).alias("vector"))
    return hard_negatives(vectors.where("id % 50 = 0"), vectors)
