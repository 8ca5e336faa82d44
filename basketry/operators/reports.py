"""Sales, customer and segment reports over cleaned lines and RFM tables.

Each report returns a small DataFrame.  Calendars (days, weeks, months) are
generated from the data's first and last date with ``sequence`` so that
empty periods appear with zero revenue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import line_amount, materialize, round_half_even, stable_hash
from basketry.functions.ordering import ordered_index

WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _revenue() -> Column:
    return F.sum(line_amount()).cast("double")


def sales_kpis(tx: DataFrame) -> DataFrame:
    """Revenue, distinct orders and customers, mean line amount and mean
    revenue per day with sales."""
    return tx.agg(
        F.sum(line_amount()).alias("_rev"),
        F.count_distinct("InvoiceNo").alias("orders"),
        F.count_distinct("CustomerID").alias("customers"),
        F.count(F.lit(1)).alias("_lines"),
        F.count_distinct("Date").alias("_days"),
    ).select(
        F.col("_rev").cast("double").alias("revenue"),
        F.col("orders").cast("long"),
        F.col("customers").cast("long"),
        (F.col("_rev").cast("double") / F.col("_lines")).alias("avg_line_amount"),
        F.try_divide(F.col("_rev").cast("double"), F.col("_days").cast("double")).alias("avg_daily_revenue"),
    )


def _period_label(grain: str) -> Column:
    d = F.col("Date")
    if grain == "day":
        return d
    if grain == "week":
        return F.date_add(d, 6 - F.weekday(d))
    if grain == "month":
        return F.last_day(d)
    raise ValueError(f"grain must be day, week or month, not {grain!r}")


def _calendar(extent: DataFrame, grain: str) -> DataFrame:
    """All period labels between the first and last label, one row each."""
    if grain == "month":
        months = F.sequence(F.trunc("_lo", "month"), F.trunc("_hi", "month"), F.expr("INTERVAL 1 MONTH"))
        return extent.select(F.explode(months).alias("_m")).select(F.last_day("_m").alias("period"))
    step = F.expr("INTERVAL 7 DAY") if grain == "week" else F.expr("INTERVAL 1 DAY")
    return extent.select(F.explode(F.sequence("_lo", "_hi", step)).alias("period"))


def revenue_trend(tx: DataFrame, grain: str = "day") -> DataFrame:
    """Revenue per day, Monday-to-Sunday week (labelled by its Sunday) or
    calendar month (labelled by its last day), empty periods as 0."""
    per = tx.groupBy(_period_label(grain).alias("period")).agg(F.sum(line_amount()).alias("_rev"))
    extent = per.agg(F.min("period").alias("_lo"), F.max("period").alias("_hi"))
    return (
        _calendar(extent, grain)
        .join(per, "period", "left")
        .select("period", F.coalesce(F.col("_rev").cast("double"), F.lit(0.0)).alias("revenue"))
    )


def top_by_revenue(tx: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` values of ``key`` with the most revenue, ties by key; null
    keys are left out.  Plans as a partial aggregate plus a top-k."""
    per = tx.filter(F.col(key).isNotNull()).groupBy(key).agg(_revenue().alias("revenue"))
    top = per.orderBy(F.col("revenue").desc(), F.col(key).asc()).limit(n)
    # The ranked set has at most n rows; number it in one small task.
    return top.select(
        F.row_number().over(_small_window(F.col("revenue").desc(), F.col(key).asc())).cast("int").alias("rank"),
        key,
        "revenue",
    )


def _small_window(*order: Column) -> Window:
    """A window over an already limited result (a top-k of a few rows)."""
    return Window.orderBy(*order)


def revenue_by_weekday(tx: DataFrame) -> DataFrame:
    """Seven rows, Monday first; null revenue for a weekday without sales."""
    spark = tx.sparkSession
    days = spark.createDataFrame(list(enumerate(WEEKDAY_NAMES)), "day_index int, day_name string")
    per = tx.groupBy(F.col("DayOfWeek").alias("day_index")).agg(_revenue().alias("revenue"))
    return days.join(per, "day_index", "left").select("day_index", "day_name", "revenue")


def revenue_year_month(tx: DataFrame) -> DataFrame:
    """Year by month revenue, one column per month that occurs in any year,
    zero where a year lacks it."""
    per = tx.groupBy("Year", "Month").agg(F.sum(line_amount()).alias("_rev"))
    months = sorted(r["Month"] for r in per.select("Month").distinct().collect())  # twelve at most
    pivot = per.groupBy("Year").pivot("Month", months).agg(F.first("_rev"))
    return pivot.select(
        F.col("Year").cast("int"),
        *[F.coalesce(F.col(str(m)).cast("double"), F.lit(0.0)).alias(MONTH_NAMES[m - 1]) for m in months],
    )


def equal_width_histogram(
    values: DataFrame, column: str, bins: int, label: str = "count", lo: Column | None = None, hi: Column | None = None
) -> DataFrame:
    """Equal-width bins over [lo, hi]: bin b covers [lo+(b-1)w, lo+bw), the
    maximum goes in the last bin, and all values fall in bin 1 when lo = hi.
    Every bin is returned, empty ones with 0.  Bounds default to the data's
    minimum and maximum."""
    x = F.col(column).cast("double")
    stats = values.agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    lo = lo if lo is not None else stats.select("_lo").scalar()
    hi = hi if hi is not None else stats.select("_hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    raw_bin = F.floor(F.try_divide(x - lo, width)).cast("int") + 1
    b = F.when(hi == lo, F.lit(1)).otherwise(F.least(F.greatest(raw_bin, F.lit(1)), F.lit(bins)))
    counts = values.filter(x.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias(label))
    spark = values.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("bin_lo"),
        (lo + F.col("bin") * width).alias("bin_hi"),
        F.coalesce(F.col(label), F.lit(0)).cast("long").alias(label),
    )


def exact_quantile(values: DataFrame, column: str, q: float) -> Column:
    """Exact linearly interpolated quantile of a column, as a scalar.

    Values are first counted per distinct value (a partial aggregate), then
    positioned with running counts, so no task holds all values at once.
    """
    counts = values.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    cum = materialize(ordered_index(counts, [F.col("_v")], name="_i", sums={"_cum": F.col("_c")}))
    n = cum.select(F.sum("_c")).scalar()
    h = (n - 1).cast("double") * F.lit(q)
    lo_pos = F.floor(h)
    # The value at 0-based position p is the first one whose running count exceeds p.

    def at(p: Column) -> Column:
        return cum.filter(F.col("_cum") > p).select(F.min_by("_v", "_cum")).scalar()

    v_lo = at(lo_pos).cast("double")
    v_hi = at(F.ceil(h)).cast("double")
    return v_lo + (h - lo_pos) * (v_hi - v_lo)


def order_value_histogram(tx: DataFrame, q: float = 0.99, bins: int = 60) -> DataFrame:
    """Histogram of line amounts strictly below their interpolated q-quantile."""
    cut = exact_quantile(tx, "TotalAmount", q)
    kept = tx.filter(F.col("TotalAmount") < cut).select("TotalAmount")
    return equal_width_histogram(kept, "TotalAmount", bins, label="lines")


def customer_histograms(rfm: DataFrame, bins: int = 40) -> DataFrame:
    """Equal-width histograms of Recency, Frequency and Monetary."""
    parts = [
        equal_width_histogram(rfm, m, bins, label="customers").select(F.lit(m).alias("measure"), "*")
        for m in ("Recency", "Frequency", "Monetary")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("measure", "bin", "bin_lo", "bin_hi", "customers")


def month_seasonality(daily: DataFrame) -> DataFrame:
    """Mean daily revenue per calendar month across years; twelve rows."""
    spark = daily.sparkSession
    months = spark.createDataFrame([(i + 1, n) for i, n in enumerate(MONTH_NAMES)], "month int, month_name string")
    per = daily.groupBy(F.month("ds").alias("month")).agg(F.avg("y").alias("avg_revenue"))
    return months.join(per, "month", "left").select("month", "month_name", "avg_revenue")


def segment_distribution(seg: DataFrame, column: str = "Segment") -> DataFrame:
    total = seg.select(F.count(F.lit(1))).scalar()
    return seg.groupBy(column).agg(F.count(F.lit(1)).alias("customers")).select(
        column, "customers", (F.col("customers") * 100.0 / total).alias("pct")
    )


def segment_revenue(seg: DataFrame, column: str = "Segment") -> DataFrame:
    return seg.groupBy(column).agg(F.sum("Monetary").alias("revenue"))


def segment_summary(seg: DataFrame, column: str = "Segment") -> DataFrame:
    return seg.groupBy(column).agg(
        F.count(F.lit(1)).alias("customers"),
        round_half_even(F.avg("Recency"), 2).alias("avg_recency"),
        round_half_even(F.avg("Frequency"), 2).alias("avg_frequency"),
        round_half_even(F.avg("Monetary"), 2).alias("avg_monetary"),
    )


def rfm_score_distribution(rfm: DataFrame) -> DataFrame:
    return rfm.groupBy("RFM_Score").agg(F.count(F.lit(1)).alias("customers"))


def top_customers(rfm: DataFrame, n: int = 20) -> DataFrame:
    """Largest Monetary first, ties by CustomerID."""
    order = [F.col("Monetary").desc(), F.col("CustomerID").asc()]
    top = rfm.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(_small_window(*order)).cast("int").alias("rank"),
        "CustomerID",
        "Recency",
        "Frequency",
        "Monetary",
        "RFM_Score",
        "Segment",
    )


def sample_customers(seg: DataFrame, n: int = 1500, seed: int = 42) -> DataFrame:
    """A repeatable sample of min(n, rows) customers: the n smallest seeded
    hashes of the id, which is uniform and independent of partitioning."""
    h = stable_hash(F.col("CustomerID"), seed)
    return (
        seg.withColumn("_h", h)
        .orderBy("_h", "CustomerID")
        .limit(n)
        .select("CustomerID", "Recency", "Frequency", "Monetary", "Segment")
    )


def customer_kpis(seg: DataFrame, scores: DataFrame | None = None) -> DataFrame:
    """Customers, churn percentage, High-risk count and Champions count.

    Uses ``Business_Segment`` when present, else ``Segment``; without scores
    the churn figures are 0."""
    seg_col = "Business_Segment" if "Business_Segment" in seg.columns else "Segment"
    base = seg.agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.count_if(F.col(seg_col) == "Champions").cast("long").alias("champions"),
    )
    if scores is None:
        churn = F.lit(0.0)
        high = F.lit(0).cast("long")
    else:
        churn = scores.select(F.avg("churned") * 100.0).scalar()
        high = scores.select(F.count_if(F.col("churn_risk_label") == "High").cast("long")).scalar()
    return base.select("customers", F.coalesce(churn, F.lit(0.0)).alias("churn_pct"), high.alias("high_risk"), "champions")
