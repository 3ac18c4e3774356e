"""From raw documents to packed training sequences, one written table per stage.

    from corpus_pipeline import run
    sequences = run(spark, "/data/corpus")

Each stage takes (spark, docs, tables_dir) and returns a table.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentio.llm.decontamination import drop_leaked
from retentio.llm.language import fit_language_model, keep_known_languages
from retentio.llm.near_duplicates import drop_near_duplicates
from retentio.llm.packing import pack_documents
from retentio.llm.secret_scan import remove_secrets
from retentio.llm.stored import stored
from retentio.llm.tokens import default_tokenizer


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters go."""
    return keep_known_languages(docs, fit_language_model(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return drop_leaked(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with leaked credentials replaced by a mark."""
    return remove_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 1,024 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("secret removal", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
