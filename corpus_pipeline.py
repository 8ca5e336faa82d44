"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.llm import decontamination, jaccard_join, language_id, packing, secrets
from basketry.llm.queries import tokenizer_path
from basketry.llm.storage import saved


def identify_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose language is not clear."""
    return language_id.identified_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return decontamination.clean_documents(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def cut_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut credentials out of the texts."""
    return secrets.remove_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Give every piece of every document its place in the training sequences."""
    return packing.packed_documents(docs, tokenizer_path())


STAGES = [
    ("language", identify_language),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("secrets", cut_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` below ``base_dir``; each stage reads what the one before wrote."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, base_dir), name)
    return STAGES[-1][1](spark, docs, base_dir)
