"""A bounded sample of labelled documents for fitting a classifier, and the rule that holds rows out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def held_out(key: str = "doc_id") -> Column:
    """One document in five is never learned from: those whose id, as text, has a CRC-32 divisible by 5."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """Texts and classes of at most ``per_class`` documents of each class, the rest of a class left out by hash.

    ``labels`` has ``doc_id, label``.  Only identifiers take part in the
    choice; the chosen ones, a bounded number, then pick their texts.  Of a
    large class only the identifiers with the smallest hashes, twice as many as
    needed, are ranked.
    """
    ids = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    sizes = F.broadcast(ids.groupBy("label").agg(F.count("*").alias("size")))  # a row per class
    share = F.xxhash64("doc_id").cast("double") / 2.0**64 + 0.5
    ids = ids.join(sizes, "label").where(share * F.col("size") <= 2 * per_class)
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = ids.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_class).select("doc_id", "label")
    return docs.join(F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id")
