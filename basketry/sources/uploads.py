"""Till exports: Latin-1 CSV files delivered as binary rows.

Each ``upload_files`` row holds one whole file.  Files are decoded, split
into lines and fields with built-in expressions (no Python per line), and
every data line is either typed or quarantined with the first check it
fails: field count, quantity, date, price.  A file whose name and bytes
equal an earlier-received file is a re-send and is not loaded.

Loading writes each file's lines to its own ``file_id`` partition with
dynamic partition overwrite, so re-running after a stop rewrites the same
partitions instead of adding rows twice.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.sources.tables import read_stage

SALE_FIELDS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]

# A comma splits fields only when an even number of quotes follows it.
FIELD_SEPARATOR = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
INTEGER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}:[0-9]{2})$"


def mark_resent(files: DataFrame) -> DataFrame:
    """``resent`` is true when an earlier-received file (by time, then id)
    has the same name and the same bytes."""
    digest = F.sha2(F.col("content"), 256)
    first = Window.partitionBy("file_name", "_digest").orderBy("received_at", "file_id")
    return (
        files.withColumn("_digest", digest)
        .withColumn("resent", F.row_number().over(first) > 1)
    )


def file_lines(files: DataFrame) -> DataFrame:
    """One row per non-blank data line: file_id, 1-based line_no (the header
    is line 1), the raw text and its fields."""
    text = F.decode(F.col("content"), "ISO-8859-1")
    lines = files.select("file_id", F.posexplode(F.split(text, "\n", -1)).alias("_pos", "_raw"))
    lines = lines.select(
        "file_id",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace("_raw", "\r$", "").alias("raw"),
    )
    data = lines.filter((F.col("line_no") > 1) & (F.trim(F.col("raw")) != ""))
    return data.withColumn("_fields", F.split("raw", FIELD_SEPARATOR, -1))


def _typed(lines: DataFrame) -> DataFrame:
    fields = F.col("_fields")

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(F.substring(f, 2, 1 << 30), '"$', "")
        return F.regexp_replace(F.when(quoted, inner).otherwise(f), '""', '"')

    out = lines.withColumn("_v", F.transform(fields, unquote))

    def field(i: int) -> Column:
        return F.get(F.col("_v"), i)

    def empty_to_null(c: Column) -> Column:
        return F.when(c == "", F.lit(None).cast("string")).otherwise(c)

    qty, date, price = field(3), field(4), field(5)
    n_ok = F.size(fields) == 8
    qty_ok = qty.rlike(INTEGER) & qty.try_cast("int").isNotNull()
    # Rewritten and cast, not parsed as an instant: a till's clock knows nothing of the session's time zone.
    ts = F.when(date.rlike(DATE), F.regexp_replace(date, DATE, "$3-$1-$2 $4:00").try_cast("timestamp_ntz"))
    date_ok = ts.isNotNull()
    price_ok = (price == "") | price.rlike(NUMBER)
    reason = (
        F.when(~n_ok, "fields")
        .when(~qty_ok, "quantity")
        .when(~date_ok, "date")
        .when(~price_ok, "price")
    )
    return out.select(
        "file_id",
        "line_no",
        "raw",
        reason.alias("reason"),
        field(0).alias("InvoiceNo"),
        field(1).alias("StockCode"),
        empty_to_null(field(2)).alias("Description"),
        qty.try_cast("int").alias("Quantity"),
        ts.alias("InvoiceDate"),
        empty_to_null(price).try_cast("decimal(18,4)").alias("UnitPrice"),
        empty_to_null(field(6)).try_cast("double").alias("CustomerID"),
        field(7).alias("Country"),
    )


def parse_uploads(files: DataFrame) -> DataFrame:
    """Every non-blank data line of the files that are not re-sends, typed,
    with ``reason`` null for a valid line."""
    fresh = mark_resent(files).filter(~F.col("resent"))
    return _typed(file_lines(fresh))


def valid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select("file_id", "line_no", *SALE_FIELDS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("file_id", "line_no", "raw", "reason")


def validation_report(files: DataFrame) -> DataFrame:
    """Per received file: re-send flag, data lines, valid and invalid lines
    and the invalid ones by first failing check (0 for a re-send)."""
    marked = mark_resent(files)
    parsed = _typed(file_lines(marked.select("file_id", "content")))
    counts = parsed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("reason").isNull()).alias("_valid"),
        *[F.count_if(F.col("reason") == r).alias(f"_bad_{r}") for r in ("fields", "quantity", "date", "price")],
    )
    j = marked.select("file_id", "file_name", "resent").join(counts, "file_id", "left")

    def n(c: str) -> Column:
        return F.when(F.col("resent"), F.lit(0)).otherwise(F.coalesce(F.col(c), F.lit(0))).cast("int")

    return j.select(
        "file_id",
        "file_name",
        "resent",
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("int").alias("data_lines"),
        n("_valid").alias("valid_lines"),
        (n("data_lines") - n("_valid")).alias("invalid_lines"),
        n("_bad_fields").alias("bad_fields"),
        n("_bad_quantity").alias("bad_quantity"),
        n("_bad_date").alias("bad_date"),
        n("_bad_price").alias("bad_price"),
    )


def load_uploads(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """Append the valid lines of new files to ``<out_dir>/lines`` and the
    invalid ones to ``<out_dir>/quarantine``, one partition per file, and
    record the loaded files in ``<out_dir>/loaded_files``.  Files already
    recorded are skipped, so a re-run loads no file twice."""
    lines_path = os.path.join(out_dir, "lines")
    quarantine_path = os.path.join(out_dir, "quarantine")
    ledger_path = os.path.join(out_dir, "loaded_files")
    marked = mark_resent(files)
    todo = marked.filter(~F.col("resent"))
    try:
        done = read_stage(spark, ledger_path)
        todo = todo.join(done.select("file_name", "_digest"), ["file_name", "_digest"], "left_anti")
    except FileNotFoundError:
        pass
    todo = todo.select("file_id", "file_name", "_digest", "content")
    parsed = _typed(file_lines(todo)).persist()
    try:
        writer_conf = "spark.sql.sources.partitionOverwriteMode"
        previous = spark.conf.get(writer_conf, None)
        spark.conf.set(writer_conf, "dynamic")
        try:
            valid_lines(parsed).write.mode("overwrite").partitionBy("file_id").parquet(lines_path)
            quarantined_lines(parsed).write.mode("overwrite").partitionBy("file_id").parquet(quarantine_path)
        finally:
            if previous is None:
                spark.conf.unset(writer_conf)
            else:
                spark.conf.set(writer_conf, previous)
        todo.select("file_id", "file_name", "_digest").write.mode("append").parquet(ledger_path)
    finally:
        parsed.unpersist()
    # The schema keeps file_id a bigint, and lets a load of bad lines alone return no rows.
    return spark.read.schema(valid_lines(parsed).schema).parquet(lines_path).select("file_id", "line_no", *SALE_FIELDS)
