"""Churn features, labels, splits and score metrics.

The cutoff is the latest sale minus ``days``.  Features describe each
customer's lines up to the cutoff; a customer is churned when no line
follows it.  Metrics take a scores table ``(CustomerID, churn_probability,
churned)`` and are computed from counts per distinct score with running
sums, so no step gathers all scores in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import elapsed_days, line_amount, stable_hash
from basketry.functions.ordering import index_within, ordered_index
from basketry.operators import rfm

FEATURE_COLUMNS = [
    "total_revenue",
    "avg_order_value",
    "order_count",
    "unique_products",
    "avg_qty",
    "std_qty",
    "recency_days",
    "tenure_days",
    "purchase_freq_30d",
    "R_Score",
    "F_Score",
    "M_Score",
    "RFM_Score",
]

SCORE_COLUMNS = ["R_Score", "F_Score", "M_Score", "RFM_Score"]


def cutoff_of(tx: DataFrame, days: int = 90) -> Column:
    """Latest sale time minus ``days``, as a scalar subquery."""
    return tx.select(F.max("InvoiceDate") - F.expr(f"INTERVAL {int(days)} DAY")).scalar()


def customer_totals(tx: DataFrame, cutoff: Column) -> DataFrame:
    """Per customer, aggregates of all lines and of those up to the cutoff, from one pass over the lines.

    Churn features, labels and RFM scores over either part follow from this
    table alone.
    """
    ts = F.col("InvoiceDate")
    hist = ts <= cutoff

    def on_hist(c: Column) -> Column:
        return F.when(hist, c)

    return tx.groupBy("CustomerID").agg(
        F.max(ts).alias("last_any"),
        F.count_distinct("InvoiceNo").alias("orders_any"),
        F.sum(line_amount()).alias("revenue_any"),
        F.count_if(hist).alias("lines"),
        F.sum(on_hist(line_amount())).alias("revenue"),
        F.count_distinct(on_hist(F.col("InvoiceNo"))).alias("orders"),
        F.count_distinct(on_hist(F.col("StockCode"))).alias("products"),
        F.avg(on_hist(F.col("Quantity"))).alias("avg_qty"),
        F.stddev_samp(on_hist(F.col("Quantity"))).alias("std_qty"),
        F.max(on_hist(ts)).alias("last"),
        F.min(on_hist(ts)).alias("first"),
        F.count_if(hist & (ts >= cutoff - F.expr("INTERVAL 30 DAY"))).alias("lines_30d"),
    )


def totals_rfm(totals: DataFrame, history_only: bool = False) -> DataFrame:
    """RFM scores and segments from ``customer_totals``, over all lines or those up to the cutoff."""
    part = "" if history_only else "_any"
    seen = totals.where("lines > 0") if history_only else totals
    snapshot = seen.select(F.max(f"last{part}") + F.expr("INTERVAL 1 DAY")).scalar()
    return rfm.scored_segments(
        seen.select(
            "CustomerID",
            elapsed_days(F.col(f"last{part}"), snapshot).alias("Recency"),
            F.col(f"orders{part}").cast("long").alias("Frequency"),
            F.col(f"revenue{part}").cast("double").alias("Monetary"),
            F.col(f"revenue{part}").alias("_monetary"),
        )
    )


def churn_features(
    tx: DataFrame, scores: DataFrame | None = None, days: int = 90, with_segment: bool = False
) -> DataFrame:
    """One row per customer with a line up to the cutoff: behaviour features
    over those lines, RFM scores from ``scores`` and the churn label."""
    cutoff = cutoff_of(tx, days)
    return totals_features(customer_totals(tx, cutoff), cutoff, scores, with_segment)


def totals_features(totals: DataFrame, cutoff: Column, scores: DataFrame | None = None, with_segment: bool = False) -> DataFrame:
    """``churn_features`` from ``customer_totals``; the label is whether the
    customer's last line is at or before the cutoff."""
    feats = totals.where("lines > 0").select(
        "CustomerID",
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.col("revenue").cast("double") / F.col("lines"), F.lit(0.0)).alias("avg_order_value"),
        F.col("orders").cast("long").alias("order_count"),
        F.col("products").cast("long").alias("unique_products"),
        F.coalesce("avg_qty", F.lit(0.0)).alias("avg_qty"),
        F.coalesce("std_qty", F.lit(0.0)).alias("std_qty"),
        elapsed_days(F.col("last"), cutoff).alias("recency_days"),
        elapsed_days(F.col("first"), F.col("last")).alias("tenure_days"),
        F.col("lines_30d").cast("long").alias("purchase_freq_30d"),
        (F.col("last_any") <= cutoff).cast("int").alias("churned"),
    )
    if scores is None:
        return feats
    extra = ["Segment"] if with_segment else []
    joined = feats.join(scores.select("CustomerID", *SCORE_COLUMNS, *extra), "CustomerID", "left")
    filled = {c: F.coalesce(F.col(c), F.lit(0)).cast("int") for c in SCORE_COLUMNS}
    return joined.withColumns(filled).select("CustomerID", *FEATURE_COLUMNS, *extra, "churned")


def churn_rate(feats: DataFrame) -> DataFrame:
    return feats.agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.coalesce(F.sum("churned"), F.lit(0)).cast("long").alias("churned"),
        (F.avg("churned") * 100.0).alias("churn_pct"),
    )


def risk_label(p: Column) -> Column:
    """(0, 0.3] Low, (0.3, 0.6] Medium, (0.6, 1] High; 0 and nulls get null."""
    return (
        F.when((p > 0) & (p <= 0.3), "Low")
        .when((p > 0.3) & (p <= 0.6), "Medium")
        .when((p > 0.6) & (p <= 1.0), "High")
        .otherwise(F.lit(None).cast("string"))
    )


def churn_risk_bands(scores: DataFrame) -> DataFrame:
    return scores.select(
        "CustomerID",
        "churn_probability",
        risk_label(F.col("churn_probability")).alias("churn_risk_label"),
        "churned",
    )


def probability_histogram(scores: DataFrame, bins: int = 40) -> DataFrame:
    """Customers in each of ``bins`` equal parts of [0, 1], empty ones too; a probability of 1 is in the last."""
    own = F.least(F.floor(F.col("churn_probability") * bins) + 1, F.lit(bins)).cast("int")
    counts = scores.groupBy(own.alias("bin")).agg(F.count(F.lit(1)).alias("customers"))
    edges = scores.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return edges.join(counts, "bin", "left").select(
        "bin", ((F.col("bin") - 1) / bins).alias("bin_lo"), (F.col("bin") / bins).alias("bin_hi"), F.coalesce("customers", F.lit(0)).alias("customers")
    )


# ----------------------------------------------------------- splits


def stratified_split(
    feats: DataFrame, label: str = "churned", test: float = 0.2, seed: int = 42, id_col: str = "CustomerID"
) -> DataFrame:
    """Repeatable stratified split: ceil(test*n) rows go to 'test', and each
    class gives floor or ceil of test*n_c of them.

    Rows are ordered inside each class by a seeded hash of the id, so the
    split is the same for any partitioning.  Only the per-class counts (one
    row per class) reach the driver.
    """
    share = Fraction(test).limit_denominator(10_000)
    counts = sorted((r[0], r[1]) for r in feats.groupBy(label).count().collect())
    n = sum(c for _, c in counts)
    want = -((-n * share.numerator) // share.denominator)
    base = {k: (c * share.numerator) // share.denominator for k, c in counts}
    frac = sorted(((c * share) - base[k], k) for k, c in counts)
    extra = want - sum(base.values())
    for _, k in sorted(frac, key=lambda t: (-t[0], t[1]))[: max(extra, 0)]:
        base[k] += 1
    ranked = index_within(feats, [label], [stable_hash(F.col(id_col), seed), F.col(id_col)], name="_i")
    quota = F.lit(0)
    for k, t in base.items():
        quota = F.when(F.col(label) == F.lit(k), F.lit(t)).otherwise(quota)
    return ranked.select(
        id_col, label, F.when(F.col("_i") <= quota, "test").otherwise("train").alias("split")
    )


def stratified_folds(
    train: DataFrame, k: int = 3, label: str = "churned", seed: int = 42, id_col: str = "CustomerID"
) -> DataFrame:
    """k folds; within each class the fold sizes differ by at most one."""
    ranked = index_within(train, [label], [stable_hash(F.col(id_col), seed + 1), F.col(id_col)], name="_i")
    return ranked.select(id_col, label, ((F.col("_i") - 1) % k).cast("int").alias("fold"))


# ---------------------------------------------------------- metrics


def _score_counts(scores: DataFrame, score: str, label: str) -> DataFrame:
    """Positives and negatives per distinct score (a partial aggregate)."""
    return scores.groupBy(F.col(score).cast("double").alias("_t")).agg(
        F.sum(F.col(label).cast("long")).alias("_pos"),
        F.sum((1 - F.col(label)).cast("long")).alias("_neg"),
    )


def roc_auc(scores: DataFrame, score: str = "churn_probability", label: str = "churned") -> DataFrame:
    """Probability that a churned customer outranks an active one, ties
    counting one half (the rank-sum form of the area under the ROC curve)."""
    counts = _score_counts(scores, score, label)
    cum = ordered_index(counts, [F.col("_t")], name="_i", sums={"_neg_le": F.col("_neg")})
    part = cum.agg(
        F.sum(F.col("_pos") * (F.col("_neg_le") - F.col("_neg") + F.col("_neg") * 0.5)).alias("_hits"),
        F.sum("_pos").cast("long").alias("n_pos"),
        F.sum("_neg").cast("long").alias("n_neg"),
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_hits") / (F.col("n_pos") * F.col("n_neg")))
    return part.select(auc.cast("double").alias("auc"), "n_pos", "n_neg")


def roc_curve(scores: DataFrame, score: str = "churn_probability", label: str = "churned") -> DataFrame:
    """False- and true-positive rates at every distinct threshold t, counting
    scores >= t."""
    counts = _score_counts(scores, score, label)
    cum = ordered_index(
        counts, [-F.col("_t")], name="_i", sums={"_pos_ge": F.col("_pos"), "_neg_ge": F.col("_neg")}
    )
    totals = counts.agg(F.sum("_pos").alias("P"), F.sum("_neg").alias("N"))
    p, n = totals.select("P").scalar(), totals.select("N").scalar()
    return cum.select(
        F.col("_t").alias("threshold"),
        F.try_divide(F.col("_neg_ge").cast("double"), n.cast("double")).alias("fpr"),
        F.try_divide(F.col("_pos_ge").cast("double"), p.cast("double")).alias("tpr"),
    )


def precision_at_k(
    scores: DataFrame, k: float = 0.2, score: str = "churn_probability", label: str = "churned"
) -> DataFrame:
    """Mean label of the top max(1, floor(n*k)) scores, ties by CustomerID."""
    pos = ordered_index(scores, [-F.col(score).cast("double"), F.col("CustomerID")], name="_i")
    n = scores.select(F.count(F.lit(1))).scalar()
    m = F.greatest(F.lit(1), F.floor(n.cast("double") * F.lit(k))).cast("long")
    top = pos.filter(F.col("_i") <= m)
    return top.agg(F.avg(F.col(label).cast("double")).alias("precision")).select(m.alias("m"), "precision")


def predicted_class(p: Column, threshold: float = 0.5) -> Column:
    return (p >= F.lit(threshold)).cast("int")


def confusion_matrix(
    scores: DataFrame, threshold: float = 0.5, score: str = "churn_probability", label: str = "churned"
) -> DataFrame:
    """Customers per (actual, predicted) cell; all four cells appear."""
    counts = scores.groupBy(
        F.col(label).cast("int").alias("actual"), predicted_class(F.col(score), threshold).alias("predicted")
    ).agg(F.count(F.lit(1)).alias("customers"))
    grid = scores.sparkSession.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("customers", F.lit(0)).cast("long").alias("customers")
    )


def classification_report(
    scores: DataFrame, threshold: float = 0.5, score: str = "churn_probability", label: str = "churned"
) -> DataFrame:
    """Precision, recall, F1 and support per class, plus accuracy and the
    macro and weighted averages; a zero divisor gives 0."""
    y, yhat = F.col(label).cast("int"), predicted_class(F.col(score), threshold)
    c = scores.agg(
        F.count_if((y == 1) & (yhat == 1)).alias("tp"),
        F.count_if((y == 0) & (yhat == 1)).alias("fp"),
        F.count_if((y == 1) & (yhat == 0)).alias("fn"),
        F.count_if((y == 0) & (yhat == 0)).alias("tn"),
    )

    def div(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    def f1(p: Column, r: Column) -> Column:
        return F.coalesce(F.try_divide(2.0 * p * r, p + r), F.lit(0.0))

    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    p1, r1 = div(tp, tp + fp), div(tp, tp + fn)
    p0, r0 = div(tn, tn + fn), div(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    total = s0 + s1
    m = c.select(
        p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), s1.alias("s1"),
        div(tp + tn, total).alias("acc"), total.alias("n"),
    )

    def row(name: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(
            F.lit(name).alias("label"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("long").alias("support"),
        )

    def wavg(a: str, b: str) -> Column:
        return div(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    rows = F.array(
        row("Active", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("Churned", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", F.lit(None), F.lit(None), F.col("acc"), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        row("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1"), F.col("n")),
    )
    return m.select(F.inline(rows))


def risk_distribution(bands: DataFrame) -> DataFrame:
    return (
        bands.filter(F.col("churn_risk_label").isNotNull())
        .groupBy("churn_risk_label")
        .agg(F.count(F.lit(1)).cast("long").alias("customers"))
    )


def at_risk_share(scores: DataFrame, threshold: float = 0.5, score: str = "churn_probability") -> DataFrame:
    return scores.agg(
        F.count_if(F.col(score) >= threshold).cast("long").alias("at_risk"), F.count(F.lit(1)).alias("_n")
    ).select("at_risk", F.try_divide(F.col("at_risk") * 100.0, F.col("_n").cast("double")).alias("pct"))


def top_churn_risks(bands: DataFrame, n: int = 20) -> DataFrame:
    from basketry.functions.columns import round_half_even

    order = [F.col("churn_probability").desc(), F.col("CustomerID").asc()]
    top = bands.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "CustomerID",
        round_half_even("churn_probability", 4).alias("churn_probability"),
        "churn_risk_label",
        "churned",
    )


def feature_importance(contrib: DataFrame) -> DataFrame:
    """Mean absolute contribution per feature; rank 1 is the largest, ties
    by feature name.  ``contrib`` is long: (CustomerID, feature,
    contribution)."""
    imp = contrib.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("importance"))
    # One row per feature (a few dozen at most), so one task ranks them.
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return imp.select("feature", "importance", F.row_number().over(w).cast("int").alias("rank"))


def long_features(feats: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS, id_col: str = "CustomerID") -> DataFrame:
    """Unpivot feature columns into (id, feature, value) rows."""
    return feats.select(id_col, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        id_col, list(columns), "feature", "value"
    )
