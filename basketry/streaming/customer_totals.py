"""Upsert per-customer purchase totals, one batch of arriving lines at a time.

State is three tables:

* ``lines``: every distinct cleaned line merged so far, by sale month;
* ``invoices``: one row per sale month, customer and invoice with its first
  and last sale time, amount and lines, by sale month;
* ``totals``: one row per customer (first and last purchase, distinct
  invoices, revenue, lines), by a hash bucket of the customer id.

A batch is cleaned and its new lines are appended.  The invoices of the sale
months in the batch are then summed again from their lines, and the totals of
the buckets in the batch from all invoices: existing customers are updated,
new ones inserted, other buckets are not written.  So a merge reads the lines
of the months that it changes, not those of the whole history.  Re-running a
batch finds no new lines and rewrites the same rows, also after a stop between
the writes; merging batches one by one or together gives the same table,
because every total is a min, max, sum or distinct count over the stored lines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import line_amount
from basketry.streaming.clean_lines import PARTITIONS, append_new_lines, overwrite_partitions

BUCKETS = 64
TOTAL_COLUMNS = ["CustomerID", "first_purchase", "last_purchase", "Frequency", "Monetary", "n_lines"]


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("CustomerID"), F.lit(BUCKETS)).cast("int")


def _invoices(lines: DataFrame) -> DataFrame:
    """What each invoice adds to its customer's totals, by sale month."""
    return lines.groupBy(*PARTITIONS, "CustomerID", "InvoiceNo").agg(
        F.min("InvoiceDate").alias("first_purchase"),
        F.max("InvoiceDate").alias("last_purchase"),
        F.sum(line_amount()).cast("decimal(38,4)").alias("Monetary"),
        F.count(F.lit(1)).cast("long").alias("n_lines"),
    )


def _totals(invoices: DataFrame) -> DataFrame:
    """An invoice with sales in several months counts once."""
    return invoices.groupBy("CustomerID", _bucket().alias("bucket")).agg(
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
        F.count_distinct("InvoiceNo").cast("long").alias("Frequency"),
        F.sum("Monetary").cast("decimal(38,4)").alias("Monetary"),
        F.sum("n_lines").cast("long").alias("n_lines"),
    )


def merge_batch(spark: SparkSession, raw_batch: DataFrame, state_dir: str) -> None:
    """Merge one batch of raw invoice lines into the tables below ``state_dir``."""
    merged = append_new_lines(spark, raw_batch, os.path.join(state_dir, "lines"), buckets=_bucket())
    if not merged:
        return
    lines, found = merged
    changed = _invoices(lines)
    invoices_path = os.path.join(state_dir, "invoices")
    overwrite_partitions(changed.repartition(*PARTITIONS), invoices_path, *PARTITIONS)
    invoices = spark.read.schema(changed.schema).parquet(invoices_path).filter(_bucket().isin(found["buckets"]))
    # The number keeps Spark from joining these small parts into one task, which would write all buckets in turn.
    totals = _totals(invoices).repartition(BUCKETS, "bucket")
    overwrite_partitions(totals, os.path.join(state_dir, "totals"), "bucket")


def read_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    t = spark.read.parquet(os.path.join(state_dir, "totals"))
    return t.select(
        "CustomerID", "first_purchase", "last_purchase", "Frequency", F.col("Monetary").cast("double").alias("Monetary"),
        "n_lines",
    )


def start_totals_stream(spark: SparkSession, raw_stream: DataFrame, state_dir: str):
    """Merge each micro-batch of arriving lines; progress is checkpointed."""

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, batch, state_dir)

    return (
        raw_stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
