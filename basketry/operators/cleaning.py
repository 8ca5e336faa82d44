"""Cleaning raw invoice lines into sale lines fit for analysis.

Rules run in a fixed order: drop cancellations (invoice numbers starting with
an upper-case ``C``), drop lines without a customer, keep one copy of lines
equal in the eight sale columns, keep positive quantity and price.  Derived
columns follow: the exact line amount and calendar parts of the sale time.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import line_amount, materialize
from basketry.sources.tables import SALE_COLUMNS

#: Lines among which one task looks for repeats.
LINES_PER_TASK = 500_000

CLEANED_COLUMNS = [
    *SALE_COLUMNS,
    "TotalAmount",
    "Year",
    "Month",
    "DayOfWeek",
    "Date",
]


def parse_invoice_date(tx: DataFrame, fmt: str | None = None) -> DataFrame:
    """Type ``InvoiceDate`` as a timestamp without time zone.  Already typed
    input passes through; text is parsed with ``fmt`` when given."""
    if tx.schema["InvoiceDate"].dataType.typeName() in ("timestamp_ntz",):
        return tx
    parsed = F.to_timestamp_ntz(F.col("InvoiceDate"), F.lit(fmt)) if fmt else F.to_timestamp_ntz("InvoiceDate")
    return tx.withColumn("InvoiceDate", parsed)


def is_cancellation(invoice: Column) -> Column:
    """Upper-case ``C`` prefix only; a hand-keyed ``c`` or a null stays."""
    return F.coalesce(invoice.startswith("C"), F.lit(False))


def drop_cancellations(tx: DataFrame) -> DataFrame:
    return tx.filter(~is_cancellation(F.col("InvoiceNo")))


def drop_null_customers(tx: DataFrame) -> DataFrame:
    """Drop guest sales and make the float customer id a whole number."""
    return tx.filter(F.col("CustomerID").isNotNull()).withColumn(
        "CustomerID", F.col("CustomerID").cast("double").cast("long")
    )


def spread_lines(tx: DataFrame, n_lines: int, by: Sequence[str] = SALE_COLUMNS) -> DataFrame:
    """Deal equal lines to the same task, and about LINES_PER_TASK of ``n_lines`` to each.

    Nearly every line is distinct, so a task that drops repeats keeps all of its
    lines in memory; more lines must mean more tasks, not larger ones.
    """
    tasks = math.ceil(n_lines / LINES_PER_TASK)
    return tx.repartition(tasks, *by) if tasks > 1 else tx


def dedup_lines(tx: DataFrame, n_lines: int = 0, by: Sequence[str] = SALE_COLUMNS) -> DataFrame:
    """One copy per set of lines equal in the eight sale columns; arrival
    columns such as ``ingested_at`` are ignored and dropped.  ``n_lines`` tells
    how many there are at most, if that is known.  Lines equal in the sale
    columns ``by`` go to the same task, for later steps that need them together."""
    return tx.select(*SALE_COLUMNS).transform(spread_lines, n_lines, by).dropDuplicates(SALE_COLUMNS)


def keep_positive_lines(tx: DataFrame) -> DataFrame:
    """Quantity > 0 and UnitPrice > 0; a null price drops out."""
    return tx.filter((F.col("Quantity") > 0) & (F.col("UnitPrice") > 0))


def derive_line_columns(tx: DataFrame) -> DataFrame:
    """TotalAmount (exact product, as double), Year, Month, DayOfWeek with
    Monday = 0, and the sale Date."""
    ts = F.col("InvoiceDate")
    return tx.withColumns(
        {
            "TotalAmount": line_amount().cast("double"),
            "Year": F.year(ts),
            "Month": F.month(ts),
            "DayOfWeek": F.weekday(ts),
            "Date": F.to_date(ts),
        }
    )


def clean_transactions(tx: DataFrame) -> DataFrame:
    """All cleaning rules in order, then the derived columns."""
    return (
        tx.transform(parse_invoice_date)
        .transform(drop_cancellations)
        .transform(drop_null_customers)
        .transform(dedup_lines, tx.count())
        .transform(keep_positive_lines)
        .transform(derive_line_columns)
        .select(*CLEANED_COLUMNS)
    )


def valid_lines(tx: DataFrame) -> DataFrame:
    """Lines that pass every rule for a single line; repeated lines are still there."""
    return tx.transform(parse_invoice_date).transform(drop_cancellations).transform(drop_null_customers).transform(keep_positive_lines)


def latest_sale(tx: DataFrame) -> Column:
    """Time of the last line that cleaning keeps, as a scalar; repeated lines need not be dropped for it.

    The one row is written, so the lines are read once however often it is used.
    """
    return materialize(valid_lines(tx).agg(F.max("InvoiceDate").alias("latest"))).scalar()


def cleaning_funnel(tx: DataFrame) -> DataFrame:
    """Rows left after each rule, rows removed by it and the share of raw rows.

    One grouping over the eight sale columns gives, per distinct line, how
    many raw copies it has and which rules it passes; a single aggregate then
    counts every step.  The hot customer's lines spread over all groups.
    """
    keep_c = ~is_cancellation(F.col("InvoiceNo"))
    keep_cust = F.col("CustomerID").isNotNull()
    keep_pos = (F.col("Quantity") > 0) & (F.col("UnitPrice") > 0)
    distinct = tx.groupBy(*SALE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    totals = distinct.agg(
        F.sum("_copies").alias("raw"),
        F.sum(F.when(keep_c, F.col("_copies")).otherwise(0)).alias("after_c"),
        F.sum(F.when(keep_c & keep_cust, F.col("_copies")).otherwise(0)).alias("after_cust"),
        F.count_if(keep_c & keep_cust).alias("after_dedup"),
        F.count_if(keep_c & keep_cust & keep_pos).alias("after_pos"),
    )
    def step(i: int, rule: str, left: str, prev: str) -> Column:
        return F.struct(
            F.lit(i).alias("step"), F.lit(rule).alias("rule"), F.col(left).alias("left"), F.col(prev).alias("prev")
        )

    steps = F.array(
        step(0, "raw", "raw", "raw"),
        step(1, "drop_cancellations", "after_c", "raw"),
        step(2, "drop_null_customers", "after_cust", "after_c"),
        step(3, "drop_duplicates", "after_dedup", "after_cust"),
        step(4, "keep_positive", "after_pos", "after_dedup"),
        step(5, "total", "after_pos", "raw"),
    )
    rows = totals.select(F.col("raw"), F.inline(steps))
    removed = (F.col("prev") - F.col("left")).cast("long")
    return rows.select(
        F.col("step").cast("int").alias("step"),
        F.col("rule"),
        F.coalesce(F.col("left"), F.lit(0)).cast("long").alias("rows_left"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("rows_removed"),
        F.coalesce(F.try_divide(removed * 100.0, F.col("raw").cast("double")), F.lit(0.0)).alias("pct_removed"),
    )


def filter_date_range(tx: DataFrame, start=None, end=None) -> DataFrame:
    """Lines whose sale falls on a calendar day from ``start`` to ``end``,
    both included at any time of day.  Missing bounds leave that side open,
    which is the data's own extent.  The range test is on the raw timestamp,
    so it pushes down to the Parquet scan."""
    ts = F.col("InvoiceDate")
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= F.to_timestamp_ntz(F.lit(str(start))))
    if end is not None:
        cond = cond & (ts < F.to_timestamp_ntz(F.date_add(F.to_date(F.lit(str(end))), 1).cast("string")))
    return tx.filter(cond)
