"""Clean invoice lines as they arrive and keep daily revenue current.

A Structured Streaming query reads arriving raw lines and hands each
micro-batch to ``foreachBatch``:

1. lines that no cleaning rule drops are grouped with the lines that the
   cleaned table already has for the same sale months; only these month
   partitions are read;
2. of each group without a stored line one copy is appended to the cleaned
   table (partitioned by sale ``Year`` and ``Month``), so a repeat arriving
   weeks later is still caught and a replayed batch adds nothing;
3. every touched month of the daily revenue table is recomputed from the
   cleaned table and overwritten in place (dynamic partition overwrite),
   so late lines update days that were already emitted.

Progress lives in the query checkpoint; together with the idempotent sink a
restart at any point neither loses nor repeats lines.  Late lines are never
dropped: there is no watermark on sale time.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketry.functions.columns import line_amount
from basketry.operators import cleaning
from basketry.sources.tables import SALE_COLUMNS

PARTITIONS = ["Year", "Month"]


def _read_or_none(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def overwrite_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Replace those partitions of a table that ``df`` has rows for."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


def _month(year: Column, month: Column) -> Column:
    """A number for each sale month, and 0 for lines without a sale time."""
    return F.coalesce(year * 100 + month, F.lit(0))


def append_new_lines(spark: SparkSession, raw_batch: DataFrame, cleaned_path: str, **others: Column) -> tuple[DataFrame, dict[str, list]] | None:
    """Clean a batch of raw lines and append those that the table does not hold yet.

    Lines of the batch are grouped together with the stored lines of the same
    sale months, which finds repeats within the batch and of earlier batches in
    one pass.  Returns all stored lines of these months and the distinct values
    that ``others`` (columns with few values) have in the batch, or None for a
    batch without valid lines.
    """
    batch = cleaning.valid_lines(raw_batch).select(*SALE_COLUMNS)
    sold = _month(F.year("InvoiceDate"), F.month("InvoiceDate"))
    found = batch.agg(F.collect_set(sold).alias("months"), *[F.collect_set(c).alias(name) for name, c in others.items()]).first().asDict()
    months = found.pop("months")  # one value per month, so twelve for each year that the batch covers
    if not months:
        return None
    schema = cleaning.derive_line_columns(batch).select(*cleaning.CLEANED_COLUMNS).schema
    stored = _read_or_none(spark, cleaned_path, schema)
    touched = _month(F.col("Year"), F.col("Month")).isin(months)
    lines = batch.withColumn("_new", F.lit(True))
    if stored is not None:
        lines = lines.unionByName(stored.filter(touched).select(*SALE_COLUMNS, F.lit(False).alias("_new")))
    # Nearly all lines differ, so they are dealt out first instead of being grouped where they were read.
    new = lines.repartition(*SALE_COLUMNS).groupBy(*SALE_COLUMNS).agg(F.every("_new").alias("_new")).filter("_new")
    new = cleaning.derive_line_columns(new).select(*cleaning.CLEANED_COLUMNS)
    new.write.mode("append").partitionBy(*PARTITIONS).parquet(cleaned_path)
    return spark.read.schema(schema).parquet(cleaned_path).filter(touched), found


def daily_from_cleaned(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy(F.col("Date").alias("ds")).agg(
        F.sum(line_amount()).cast("double").alias("y"),
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        F.count_distinct("InvoiceNo").cast("long").alias("n_invoices"),
    )


def apply_batch(spark: SparkSession, raw_batch: DataFrame, cleaned_path: str, daily_path: str | None) -> None:
    """Merge one micro-batch of raw lines into the cleaned lines and the daily revenue."""
    merged = append_new_lines(spark, raw_batch, cleaned_path)
    if merged and daily_path is not None:
        daily = daily_from_cleaned(merged[0].filter(F.col("Date").isNotNull())).withColumn("sale_month", F.date_format("ds", "yyyyMM"))
        overwrite_partitions(daily.repartition("sale_month"), daily_path, "sale_month")


def start_cleaning_stream(
    spark: SparkSession,
    raw_stream: DataFrame,
    out_dir: str,
    keep_daily: bool = True,
    available_now: bool = True,
):
    """Start the streaming query; tables go to ``<out_dir>/cleaned_lines`` and
    ``<out_dir>/daily_revenue``, progress to ``<out_dir>/checkpoint``."""
    cleaned_path = os.path.join(out_dir, "cleaned_lines")
    daily_path = os.path.join(out_dir, "daily_revenue") if keep_daily else None

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch.sparkSession, batch, cleaned_path, daily_path)

    writer = raw_stream.writeStream.foreachBatch(each).option(
        "checkpointLocation", os.path.join(out_dir, "checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_cleaned(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "cleaned_lines")).select(*cleaning.CLEANED_COLUMNS)


def read_daily(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "daily_revenue")).select("ds", "y", "n_lines", "n_invoices")
