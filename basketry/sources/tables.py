"""Parquet tables in a folder, one ``<name>.parquet`` per table.

Readers declare the schema they rely on, so a drifted input fails at read
time rather than deep inside a job.  Stage tables written by the jobs are
plain Parquet (or CSV with a header for exports).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SALE_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

INVOICE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("UnitPrice", T.DecimalType(18, 4)),
        T.StructField("CustomerID", T.DoubleType()),
        T.StructField("Country", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

UPLOAD_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("content", T.BinaryType()),
    ]
)

STOCK_ON_HAND_SCHEMA = T.StructType(
    [
        T.StructField("StockCode", T.StringType()),
        T.StructField("on_hand", T.IntegerType()),
        T.StructField("counted_at", T.TimestampNTZType()),
    ]
)

SCENARIOS_SCHEMA = T.StructType(
    [
        T.StructField("scenario_id", T.LongType()),
        T.StructField("scenario_name", T.StringType()),
        T.StructField("demand_change_pct", T.DoubleType()),
        T.StructField("lead_time_days", T.IntegerType()),
        T.StructField("service_z", T.DoubleType()),
    ]
)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_invoice_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "invoice_lines", INVOICE_LINES_SCHEMA)


def read_upload_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "upload_files", UPLOAD_FILES_SCHEMA)


def read_stock_on_hand(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stock_on_hand", STOCK_ON_HAND_SCHEMA)


def read_scenarios(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "scenarios", SCENARIOS_SCHEMA)


CSV_LINES_SCHEMA = T.StructType(
    [f for f in INVOICE_LINES_SCHEMA.fields if f.name != "ingested_at"] + [T.StructField("_corrupt", T.StringType())]
)


def read_transactions(spark: SparkSession, path: str, date_format: str = "M/d/yyyy H:mm") -> DataFrame:
    """Invoice lines from Latin-1 CSV files with a header.

    Quoted fields may hold commas, line breaks and doubled quotes.  One task
    reads a file, so large histories should come in several.  Lines that do not fit
    the schema keep their text in ``_corrupt`` (the other columns null), so
    callers can quarantine them instead of failing the read."""
    return (
        spark.read.schema(CSV_LINES_SCHEMA)
        .option("header", True)
        .option("encoding", "ISO-8859-1")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("timestampNTZFormat", date_format)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt")
        .csv(path)
    )


def read_stage(spark: SparkSession, *paths: str, fmt: str = "parquet") -> DataFrame:
    """Read the first stage table that exists, e.g. an ensemble forecast
    before the plain seasonal one.  Other read errors propagate."""
    last: Exception | None = None
    for path in paths:
        try:
            if fmt == "csv":
                return spark.read.csv(path, header=True, inferSchema=False)
            return spark.read.parquet(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            last = err
    raise FileNotFoundError(f"none of the stage tables exist: {list(paths)}") from last


def write_stage(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Overwrite a stage table.  CSV gets a header, UTF-8 text and quotes
    doubled inside quoted fields."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).option("encoding", "UTF-8").option("quote", '"').option(
            "escape", '"'
        ).csv(path)
    else:
        writer.parquet(path)
    return path
