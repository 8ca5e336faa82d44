"""Recency, frequency and monetary scores and named customer segments.

Recency scores are quintiles of the values (interpolated percentile edges);
frequency and monetary scores are quintiles of the row rank, ties broken by
customer id, so a long run of equal values still fills all five scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import elapsed_days, line_amount, materialize
from basketry.functions.ordering import index_within, ordered_index

RFM_COLUMNS = [
    "CustomerID",
    "Recency",
    "Frequency",
    "Monetary",
    "R_Score",
    "F_Score",
    "M_Score",
    "RFM_Score",
    "Segment",
]


def snapshot_of(tx: DataFrame) -> Column:
    """Latest sale time + 1 day, as a scalar subquery (evaluated once)."""
    return tx.select(F.max("InvoiceDate") + F.expr("INTERVAL 1 DAY")).scalar()


def rfm_base(tx: DataFrame, snapshot: Column | None = None) -> DataFrame:
    """Per customer: whole days from the last purchase to the snapshot,
    distinct invoices and the exact sum of line amounts."""
    snap = snapshot if snapshot is not None else snapshot_of(tx)
    per_customer = tx.groupBy("CustomerID").agg(
        F.max("InvoiceDate").alias("_last"),
        F.count_distinct("InvoiceNo").alias("Frequency"),
        F.sum(line_amount()).alias("_monetary"),
    )
    return per_customer.select(
        "CustomerID",
        elapsed_days(F.col("_last"), snap).alias("Recency"),
        F.col("Frequency").cast("long"),
        F.col("_monetary").cast("double").alias("Monetary"),
        F.col("_monetary"),
    )


def recency_score(rfm: DataFrame, q: int = 5) -> DataFrame:
    """5 minus the number of inner quantile edges strictly below Recency.

    Edges are exact interpolated percentiles; ``percentile`` keeps one count
    per distinct value, and recency has at most a few thousand values.
    """
    probs = [i / q for i in range(1, q)]
    edges = rfm.select(F.percentile(F.col("Recency"), F.array(*[F.lit(p) for p in probs]))).scalar()
    below = sum((F.col("Recency") > edges[i]).cast("int") for i in range(q - 1))
    return rfm.withColumn("R_Score", (F.lit(q) - below).cast("int"))


def rank_score(rfm: DataFrame, column: str, out: str, q: int = 5, order: Column | None = None) -> DataFrame:
    """Quintile of the ascending row rank r of ``column`` among n rows,
    ties by CustomerID: max(1, ceil(q(r-1)/(n-1))), 1 when n = 1."""
    key = order if order is not None else F.col(column)
    pos = ordered_index(rfm, [key, F.col("CustomerID")], name="_r")
    n = pos.count()
    score = F.greatest(F.lit(1), F.ceil(F.try_divide((F.col("_r") - 1) * q, F.lit(float(n - 1)))))
    return pos.withColumn(out, F.coalesce(score, F.lit(1)).cast("int")).drop("_r")


def segment_of(r: Column, f: Column, total: Column) -> Column:
    """First matching rule names the segment."""
    return (
        F.when(total >= 13, "Champions")
        .when((r >= 4) & (f >= 3), "Loyal Customers")
        .when((r >= 3) & (f == 1), "Potential Loyalists")
        .when((r <= 2) & (f >= 3), "At-Risk")
        .when((r == 1) & (f == 1), "Lost")
        .otherwise("Others")
    )


def rfm_segments(tx: DataFrame, snapshot: Column | None = None) -> DataFrame:
    """One row per customer with R, F, M scores, their sum and a segment."""
    return scored_segments(rfm_base(tx, snapshot))


def scored_segments(base: DataFrame) -> DataFrame:
    """Scores and segment of each row of ``rfm_base``, which is written once and then read for each score."""
    base = materialize(base)
    scored = (
        base.transform(recency_score)
        .transform(lambda d: rank_score(d, "Frequency", "F_Score"))
        .transform(lambda d: rank_score(d, "Monetary", "M_Score", order=F.col("_monetary")))
    )
    total = F.col("R_Score") + F.col("F_Score") + F.col("M_Score")
    return scored.withColumn("RFM_Score", total.cast("int")).withColumn(
        "Segment", segment_of(F.col("R_Score"), F.col("F_Score"), F.col("RFM_Score"))
    ).select(*RFM_COLUMNS)


def segments_within(base: DataFrame, groups: Sequence[str]) -> DataFrame:
    """``scored_segments`` inside each group: percentile edges, ranks and
    their number are taken over the rows of the same group only."""
    probs = F.array(*[F.lit(i / 5) for i in range(1, 5)])
    base = materialize(base)
    sizes = base.groupBy(*groups).agg(F.percentile("Recency", probs).alias("_edges"), F.count(F.lit(1)).alias("_n"))
    below = sum((F.col("Recency") > F.col("_edges")[i]).cast("int") for i in range(4))
    scored = base.join(sizes, list(groups)).withColumn("R_Score", (F.lit(5) - below).cast("int"))
    for order, out in (("Frequency", "F_Score"), ("_monetary", "M_Score")):
        scored = index_within(scored, groups, [F.col(order), F.col("CustomerID")], name="_r")
        share = F.try_divide((F.col("_r") - 1) * 5, (F.col("_n") - 1).cast("double"))
        scored = scored.withColumn(out, F.coalesce(F.greatest(F.lit(1), F.ceil(share)), F.lit(1)).cast("int")).drop("_r")
    total = (F.col("R_Score") + F.col("F_Score") + F.col("M_Score")).cast("int")
    segment = segment_of(F.col("R_Score"), F.col("F_Score"), total)
    return scored.withColumns({"RFM_Score": total, "Segment": segment}).select(*groups, *RFM_COLUMNS)


def country_segments(tx: DataFrame) -> DataFrame:
    """RFM scores and segments within each country, from that country's lines alone."""
    base = tx.groupBy("Country", "CustomerID").agg(
        F.max("InvoiceDate").alias("_last"), F.count_distinct("InvoiceNo").alias("Frequency"), F.sum(line_amount()).alias("_monetary")
    )
    return segments_within(_with_values(base, snapshot_of(tx)), ["Country"])


def _with_values(base: DataFrame, snapshot: Column) -> DataFrame:
    values = {"Recency": elapsed_days(F.col("_last"), snapshot), "Monetary": F.col("_monetary").cast("double")}
    return base.withColumns(values).withColumn("Frequency", F.col("Frequency").cast("long"))


def monthly_states(tx: DataFrame) -> DataFrame:
    """What each customer had bought by the end of every month since its first purchase.

    A month adds its last purchase, its amount and the invoices first seen in
    it; running totals per customer turn these into states, so each line is
    read once however many months follow it.
    """
    month = F.trunc("InvoiceDate", "month")
    invoices = tx.groupBy("CustomerID", "InvoiceNo").agg(F.min("InvoiceDate").alias("InvoiceDate"))
    invoices = invoices.groupBy("CustomerID", month.alias("month")).agg(F.count(F.lit(1)).alias("new_invoices"))
    changes = tx.groupBy("CustomerID", month.alias("month")).agg(F.max("InvoiceDate").alias("last"), F.sum(line_amount()).alias("amount"))
    changes = materialize(changes.join(invoices, ["CustomerID", "month"], "left"))
    final = changes.select(F.max("month")).scalar()
    months = changes.groupBy("CustomerID").agg(F.min("month").alias("first"))
    months = months.select("CustomerID", F.explode(F.sequence("first", final, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    so_far = Window.partitionBy("CustomerID").orderBy("month")
    return months.join(changes, ["CustomerID", "month"], "left").select(
        "month",
        "CustomerID",
        F.max("last").over(so_far).alias("_last"),
        F.sum("new_invoices").over(so_far).alias("Frequency"),
        F.sum("amount").over(so_far).alias("_monetary"),
    )


def segment_migration(tx: DataFrame) -> DataFrame:
    """Customers by their segment at a month's end and at the end of the month before; 'New' without a line by then."""
    states = materialize(monthly_states(tx))
    latest = states.groupBy("month").agg((F.max("_last") + F.expr("INTERVAL 1 DAY")).alias("_snapshot"))  # a row per month
    base = _with_values(states.join(F.broadcast(latest), "month"), F.col("_snapshot")).drop("_snapshot")
    segments = segments_within(base, ["month"])
    before = F.lag("Segment", 1, "New").over(Window.partitionBy("CustomerID").orderBy("month"))
    moves = segments.select("month", before.alias("from_segment"), F.col("Segment").alias("to_segment"))
    return moves.groupBy("month", "from_segment", "to_segment").agg(F.count(F.lit(1)).cast("long").alias("customers"))
