"""Churn jobs: features and labels, splits, model training, tuning, scoring
and explanations."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import materialize
from basketry.operators import churn, churn_model, cleaning, summaries
from basketry.plans.sales import WITH_CLEANED, cleaned_lines, rfm_cte
from basketry.session import job_dir
from basketry.sources.tables import read_invoice_lines, write_stage


def _customer_totals(spark: SparkSession, base_dir: str) -> tuple[DataFrame, Column]:
    """Customer aggregates and the cutoff; the lines are read twice, once for the date of the last."""
    raw = read_invoice_lines(spark, base_dir)
    cutoff = cleaning.latest_sale(raw) - F.expr("INTERVAL 90 DAY")
    return materialize(churn.customer_totals(cleaning.clean_transactions(raw), cutoff)), cutoff


def scores_and_features(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """RFM scores of all customers and the churn features, from one cleaning of the lines."""
    totals, cutoff = _customer_totals(spark, base_dir)
    scores = materialize(churn.totals_rfm(totals))
    return scores, churn.totals_features(totals, cutoff, scores)


def churn_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn features with RFM scores over all lines (the label period
    included), the way the churn stage scores customers."""
    return scores_and_features(spark, base_dir)[1]


def churn_features(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the churn features table and return it."""
    path = os.path.join(out_dir or job_dir(spark, "churn_features"), "churn_features")
    write_stage(churn_feature_table(spark, base_dir), path)
    return spark.read.parquet(path)


def churn_features_at_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn features whose RFM scores and segment use only lines up to the
    cutoff, so no score looks into the label period."""
    totals, cutoff = _customer_totals(spark, base_dir)
    return churn.totals_features(totals, cutoff, churn.totals_rfm(totals, history_only=True), with_segment=True)


def churn_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn.churn_rate(churn_feature_table(spark, base_dir))


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn.stratified_split(materialize(churn_feature_table(spark, base_dir)))


def stratified_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    split = stratified_split(spark, base_dir)
    return churn.stratified_folds(split.filter(F.col("split") == "train"))


def split_features(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    feats = materialize(churn_feature_table(spark, base_dir))
    split = materialize(churn.stratified_split(feats))
    train = feats.join(split.filter(F.col("split") == "train").select("CustomerID"), "CustomerID")
    test = feats.join(split.filter(F.col("split") == "test").select("CustomerID"), "CustomerID")
    return feats, train, test


def fitted_model(train: DataFrame, tune: bool = False) -> churn_model.BoostedTrees:
    params = churn_model.TreeParams()
    if tune and train.count() > 200:
        folds = churn.stratified_folds(train)
        params = churn_model.best_params(churn_model.tune(train, folds))
    return churn_model.train_gbt(train, params)


def train_churn_model(spark: SparkSession, base_dir: str, tune: bool = False, out_dir: str | None = None) -> DataFrame:
    """Fit boosted trees on the training split, save the model and report
    test-set AUC, precision in the top 20% and accuracy."""
    out_dir = out_dir or job_dir(spark, "train_churn_model")
    _, train, test = split_features(spark, base_dir)
    model = fitted_model(train, tune)
    model.save(spark, os.path.join(out_dir, "churn_model"))
    metrics = churn_model.evaluate(model, test)
    row = (train.count(), test.count(), metrics["test_auc"], metrics["test_precision_at_20"], metrics["test_accuracy"])
    return spark.createDataFrame(
        [row], "n_train bigint, n_test bigint, test_auc double, test_precision_at_20 double, test_accuracy double"
    )


def score_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    feats, train, _ = split_features(spark, base_dir)
    return churn_model.score(fitted_model(train), feats)


def tune_churn_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded 20-trial search over 3 stratified folds of the training split;
    no rows when the training split has 200 rows or fewer."""
    _, train, _ = split_features(spark, base_dir)
    if train.count() <= 200:
        return spark.createDataFrame(
            [], "trial int, n_trees int, max_depth int, learning_rate double, row_sample double, "
            "col_sample double, mean_cv_auc double, is_best boolean"
        )
    return churn_model.tune(train, churn.stratified_folds(train))


def churn_probability_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many customers are how likely to leave?"""
    return churn.probability_histogram(score_customers(spark, base_dir))


def shap_values(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or job_dir(spark, "shap_values")
    _, train, _ = split_features(spark, base_dir)
    model = fitted_model(train)
    return churn_model.shap_values(model, train, os.path.join(out_dir, "churn_model"))


def predict_churn(spark: SparkSession, base_dir: str, tune: bool = False, out_dir: str | None = None) -> DataFrame:
    """Churn stage: write features with labels, train on the stratified 80%,
    write test metrics, confusion matrix and classification report, save the
    model and per-feature contributions, write and return the banded scores of
    every customer."""
    out_dir = out_dir or job_dir(spark, "predict_churn")
    feats = churn_feature_table(spark, base_dir)
    write_stage(feats, os.path.join(out_dir, "churn_features"))
    feats = spark.read.parquet(os.path.join(out_dir, "churn_features"))
    split = materialize(churn.stratified_split(feats))
    train = feats.join(split.filter(F.col("split") == "train").select("CustomerID"), "CustomerID")
    test = feats.join(split.filter(F.col("split") == "test").select("CustomerID"), "CustomerID")
    model = fitted_model(train, tune)
    model_path = os.path.join(out_dir, "churn_model")
    test_scores = materialize(churn_model.score(model, test))
    metrics = churn.roc_auc(test_scores).select("auc").crossJoin(churn.precision_at_k(test_scores).select("precision"))  # a row each
    for name, table in (
        ("test_metrics", metrics),
        ("confusion_matrix", churn.confusion_matrix(test_scores)),
        ("classification_report", churn.classification_report(test_scores)),
    ):
        write_stage(table, os.path.join(out_dir, name))
    write_stage(churn_model.shap_values(model, train, model_path), os.path.join(out_dir, "feature_contributions"))
    bands = churn.churn_risk_bands(churn_model.score(model, feats))
    write_stage(bands, os.path.join(out_dir, "churn_scores"))
    return spark.read.parquet(os.path.join(out_dir, "churn_scores"))


def customer_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where does money spent on keeping customers pay off?  Projected revenue of every scored customer."""
    return summaries.lifetime_value(cleaned_lines(spark, base_dir), predict_churn(spark, base_dir))


# ------------------------------------------------------ reference SQL


def _churn_features_sql(score_source: str, extra: str = "") -> str:
    return f"""
cut AS (SELECT max(InvoiceDate) - INTERVAL 90 DAY AS cutoff FROM cleaned),
agg AS (
  SELECT CustomerID, any_value(cutoff) AS cutoff,
    count(*) FILTER (WHERE InvoiceDate <= cutoff) AS hist_lines,
    CAST(sum(Quantity * UnitPrice) FILTER (WHERE InvoiceDate <= cutoff) AS DOUBLE) AS total_revenue,
    CAST(sum(Quantity * UnitPrice) FILTER (WHERE InvoiceDate <= cutoff) AS DOUBLE)
      / count(*) FILTER (WHERE InvoiceDate <= cutoff) AS avg_order_value,
    count(DISTINCT InvoiceNo) FILTER (WHERE InvoiceDate <= cutoff) AS order_count,
    count(DISTINCT StockCode) FILTER (WHERE InvoiceDate <= cutoff) AS unique_products,
    avg(Quantity) FILTER (WHERE InvoiceDate <= cutoff) AS avg_qty,
    stddev_samp(Quantity) FILTER (WHERE InvoiceDate <= cutoff) AS std_qty,
    max(InvoiceDate) FILTER (WHERE InvoiceDate <= cutoff) AS last_h,
    min(InvoiceDate) FILTER (WHERE InvoiceDate <= cutoff) AS first_h,
    count(*) FILTER (WHERE InvoiceDate <= cutoff AND InvoiceDate >= cutoff - INTERVAL 30 DAY) AS f30,
    max(InvoiceDate) AS last_any
  FROM cleaned, cut GROUP BY CustomerID),
feats AS (
  SELECT CustomerID, coalesce(total_revenue, 0.0) AS total_revenue, coalesce(avg_order_value, 0.0) AS avg_order_value,
    CAST(order_count AS BIGINT) AS order_count, CAST(unique_products AS BIGINT) AS unique_products,
    coalesce(avg_qty, 0.0) AS avg_qty, coalesce(std_qty, 0.0) AS std_qty,
    CAST(floor(date_diff('microsecond', last_h, cutoff) / 86400000000.0) AS INTEGER) AS recency_days,
    CAST(floor(date_diff('microsecond', first_h, last_h) / 86400000000.0) AS INTEGER) AS tenure_days,
    CAST(f30 AS BIGINT) AS purchase_freq_30d,
    CAST(coalesce(s.R_Score, 0) AS INTEGER) AS R_Score, CAST(coalesce(s.F_Score, 0) AS INTEGER) AS F_Score,
    CAST(coalesce(s.M_Score, 0) AS INTEGER) AS M_Score, CAST(coalesce(s.RFM_Score, 0) AS INTEGER) AS RFM_Score,
    {extra}CAST(last_any <= cutoff AS INTEGER) AS churned
  FROM agg LEFT JOIN {score_source} s USING (CustomerID) WHERE hist_lines > 0)
"""


WITH_CHURN_FEATURES = f"{WITH_CLEANED}, {rfm_cte()}, {_churn_features_sql('rfm')}"

CHURN_FEATURES_SQL = f"{WITH_CHURN_FEATURES} SELECT * FROM feats"

CHURN_FEATURES_AT_CUTOFF_SQL = f"""{WITH_CLEANED},
hist AS (SELECT * FROM cleaned WHERE InvoiceDate <= (SELECT max(InvoiceDate) - INTERVAL 90 DAY FROM cleaned)),
{rfm_cte('hist', 'h_')}, {_churn_features_sql('h_rfm', 's.Segment AS Segment, ')}
SELECT * FROM feats"""

CHURN_RATE_SQL = f"""{WITH_CHURN_FEATURES}
SELECT CAST(count(*) AS BIGINT) AS customers, CAST(sum(churned) AS BIGINT) AS churned,
       100.0 * avg(churned) AS churn_pct FROM feats"""
