"""The operators applied to the tables below a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import (
    byte_pairs,
    decontamination,
    exact_search,
    jaccard_join,
    language_id,
    license_scan,
    main_text,
    packing,
    quality,
    secrets,
    web_archive,
)

#: File of the vocabulary below the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best partners of every hundredth vector by inner product, in steps of 1/1024."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vectors = _table(spark, base_dir, "embeddings").where(F.forall("embedding", finite))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    return exact_search.top_k(vectors.select("vec_id", scaled.alias("vector")), F.col("vec_id") % 100 == 0)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are near copies of each other?"""
    return jaccard_join.similar_groups(_table(spark, base_dir, "documents"))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which credentials stand in each document, and where?"""
    return secrets.find_secrets(_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which language is each document written in?"""
    return language_id.document_languages(_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How good is each document, judged like the labelled ones?"""
    labels = _table(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.score_documents(_table(spark, base_dir, "documents"), labels)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold a benchmark question, word for word or with other values?"""
    return decontamination.leaked_questions(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where does each piece of each document go in the training sequences?"""
    return packing.packed_documents(_table(spark, base_dir, "documents"), tokenizer_path())


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page and report what the archives hold of it."""
    return web_archive.archived_pages(_table(spark, base_dir, "pages"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.main_texts(_table(spark, base_dir, "pages"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which licences does each document name?"""
    return license_scan.license_labels(_table(spark, base_dir, "documents"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many tokens has each document, and which?  Digests of its ids and of the text decoded from them."""
    found = byte_pairs.encode_texts(_table(spark, base_dir, "documents"), tokenizer_path())
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
