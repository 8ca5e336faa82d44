"""Sales net of returned goods.

A return takes its units from the customer's latest earlier purchases of the
same product.  Seen in order of time, purchases pile units up and returns take
them off the top, so a purchase keeps the units that lie above the pile's
height before it and below the lowest height after it.  Both heights are
running sums and minima, which Spark's window functions give without a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators import cleaning
from basketry.sources.tables import SALE_COLUMNS

PRODUCT_OF_CUSTOMER = ["CustomerID", "StockCode"]


def settled_lines(tx: DataFrame) -> DataFrame:
    """Every distinct sale and return line of known customers, with ``taken``:
    the units returned of a sale, null for a return.

    ``missing`` holds how many returned units found no sale up to that line.
    """
    price_ok = F.coalesce(F.col("UnitPrice") > 0, F.lit(False))
    sale = (F.col("Quantity") > 0) & price_ok & ~cleaning.is_cancellation(F.col("InvoiceNo"))
    lines = (
        tx.transform(cleaning.parse_invoice_date)
        .transform(cleaning.drop_null_customers)
        .where(sale | (F.col("Quantity") < 0))
        .transform(cleaning.dedup_lines, tx.count(), PRODUCT_OF_CUSTOMER)
        .withColumn("is_return", F.col("Quantity") < 0)
    )
    pile = Window.partitionBy(*PRODUCT_OF_CUSTOMER)
    # Sales come before returns of the same moment; of those, the last in this order is returned first.
    onward = pile.orderBy(
        "InvoiceDate", "is_return", "InvoiceNo", "UnitPrice", "Quantity", F.col("Description").asc_nulls_first(), "Country"
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    heights = (
        lines.withColumn("place", F.row_number().over(onward))
        .withColumn("total", F.sum(F.col("Quantity").cast("long")).over(onward))
        .withColumn("missing", F.greatest(F.lit(0), -F.min("total").over(onward)))
        .withColumn("height", F.col("total") + F.col("missing"))
    )
    backward = pile.orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = F.greatest(F.lit(0), F.min("height").over(backward) - (F.col("height") - F.col("Quantity")))
    return heights.withColumn("taken", F.when(~F.col("is_return"), F.col("Quantity") - kept).cast("int"))


def net_lines(settled: DataFrame) -> DataFrame:
    """The sale lines with their returned and remaining units and the amount that remains."""
    net = F.col("Quantity") - F.col("taken")
    return settled.where(~F.col("is_return")).select(
        *SALE_COLUMNS,
        F.col("taken").alias("returned_quantity"),
        net.alias("net_quantity"),
        (net * F.col("UnitPrice")).cast("double").alias("net_amount"),
    )


def returns_without_sale(settled: DataFrame) -> DataFrame:
    """Returned units that no earlier sale accounts for, per customer and product."""
    return settled.groupBy(*PRODUCT_OF_CUSTOMER).agg(F.max("missing").cast("long").alias("units")).where("units > 0")
