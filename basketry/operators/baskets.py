"""Products bought together on one invoice, counted exactly.

An invoice of m products has m(m-1)/2 pairs.  Long invoices are split into
blocks of products, and each pair of blocks is joined by itself, so no task
has to form all pairs of a long invoice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import materialize

#: Products of an invoice in one block, about.
BLOCK = 500


def basket_pairs(tx: DataFrame, block: int = BLOCK) -> DataFrame:
    """Each pair of products that share an invoice, with the invoices that
    hold both and each, the support of the pair and its lift."""
    items = materialize(tx.select("InvoiceNo", "StockCode").distinct())
    sizes = items.groupBy("InvoiceNo").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = items.join(sizes, "InvoiceNo").withColumn("own", F.pmod(F.xxhash64("StockCode"), F.col("blocks")).cast("int"))
    first = dealt.select("InvoiceNo", F.col("StockCode").alias("a"), F.col("own").alias("i"), F.explode(F.expr("sequence(own, blocks - 1)")).alias("j"))
    second = dealt.select("InvoiceNo", F.col("StockCode").alias("b"), F.explode(F.expr("sequence(0, own)")).alias("i"), F.col("own").alias("j"))
    both = first.join(second, ["InvoiceNo", "i", "j"]).where("i < j or a < b")
    pairs = both.groupBy(F.least("a", "b").alias("product_a"), F.greatest("a", "b").alias("product_b")).agg(
        F.count(F.lit(1)).cast("long").alias("pair_invoices")
    )
    single = materialize(items.groupBy("StockCode").agg(F.count(F.lit(1)).cast("long").alias("invoices")))
    n = materialize(items.agg(F.count_distinct("InvoiceNo").alias("n"))).scalar()
    counted = pairs.join(single.select(F.col("StockCode").alias("product_a"), F.col("invoices").alias("invoices_a")), "product_a")
    counted = counted.join(single.select(F.col("StockCode").alias("product_b"), F.col("invoices").alias("invoices_b")), "product_b")
    together = F.col("pair_invoices").cast("double")
    return counted.select(
        "product_a",
        "product_b",
        "pair_invoices",
        "invoices_a",
        "invoices_b",
        (together / n).alias("support"),
        (together * n / (F.col("invoices_a") * F.col("invoices_b"))).alias("lift"),
    )
