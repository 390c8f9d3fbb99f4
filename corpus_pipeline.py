"""From raw documents to training sequences, in stages.

Every stage takes the documents that the one before it kept and returns those
it keeps, with the same columns; the last returns the place of every document
in the training sequences. A stage writes its result as a table in the shared
folder, and ``run`` hands that to the next.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.llm.common import saved, small_batches
from friendgraph.llm.decontamination import drop_contaminated, item_indexes
from friendgraph.llm.language import UNKNOWN, declared_language, fit_languages, identify_language
from friendgraph.llm.packing import pack_sequences, token_pieces
from friendgraph.llm.queries import SEQUENCE_TOKENS, benchmark_items, tokenizer_file
from friendgraph.llm.secrets import redact_secrets
from friendgraph.llm.signature_join import near_duplicates

#: A sequence holds so many documents at most, so that tiny ones don't crowd into a few sequences.
SEQUENCE_DOCUMENTS = 128


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that are in no known language, or have no letters (null and empty texts).

    Documents with letters that declare a language too rare to be learnt stay.
    """
    text, declared = F.col("text"), F.col("lang")
    model = fit_languages(docs, text, declared)
    found = identify_language(docs, model, text, declared, F.col("source"))
    rare = F.coalesce((declared_language(declared) != "") & ~declared_language(declared).isin(model.languages), F.lit(False))
    return found.where((F.col("language") != UNKNOWN) | (rare & text.rlike(r"\p{L}"))).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, with the smallest id, of every group of near duplicates, and of repeated rows one.

    Documents without words (null and empty texts) resemble nothing and stay.
    """
    copies = near_duplicates(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(saved(copies, "copies"), "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark items; null and empty texts hold none."""
    return drop_contaminated(docs, item_indexes(benchmark_items(spark, tables_dir), question_col="question", answer_col="answer"))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask secrets in the texts, and count their characters anew; null texts stay null."""
    size = docs.schema["n_chars"].dataType
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(size))


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place of every document's token ids in training sequences; null and empty texts are an end mark alone."""
    pieces = token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), 0, SEQUENCE_TOKENS)
    return pack_sequences(pieces.drop("ids"), SEQUENCE_TOKENS, max_documents=SEQUENCE_DOCUMENTS)


def written(name: str, stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """``stage`` with its result saved as a table, by tasks that hold few texts at once.

    The batches are small for all that the stage runs, also when it is called by itself.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        with small_batches(spark):
            return saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))

    return run_stage


STAGES = [
    (name, written(name, stage))
    for name, stage in (
        ("language identification", known_languages),
        ("near duplicates", distinct_documents),
        ("benchmark decontamination", uncontaminated),
        ("secret masking", without_secrets),
        ("sequence packing", training_sequences),
    )
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stage(spark, docs, tables_dir)
    return docs
