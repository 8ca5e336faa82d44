"""Small hand-built inputs for edge cases the shared tables do not cover."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.functions.columns import round_half_even
from basketry.functions.ordering import average_rank, ordered_index
from basketry.operators import churn, cleaning, forecast, reports, rfm, timeseries
from basketry.sources.tables import INVOICE_LINES_SCHEMA

D = Decimal


def lines(spark, rows):
    """Invoice lines from (invoice, code, description, qty, time, price, customer)."""
    full = [
        (inv, code, desc, qty, ts, price, cust, "United Kingdom", ts)
        for inv, code, desc, qty, ts, price, cust in rows
    ]
    return spark.createDataFrame(full, INVOICE_LINES_SCHEMA)


T0 = dt.datetime(2024, 1, 1, 10, 0)


def test_cancellations_only_upper_case_c(spark):
    df = lines(spark, [("C1", "A", "x", 1, T0, D("1.00"), 1.0), ("c1", "A", "x", 1, T0, D("1.00"), 1.0),
                       (None, "A", "x", 1, T0, D("1.00"), 1.0)])
    left = [r[0] for r in cleaning.drop_cancellations(df).collect()]
    assert sorted(left, key=str) == sorted(["c1", None], key=str)


def test_non_positive_and_null_prices_drop(spark):
    df = lines(spark, [("1", "A", "x", 1, T0, D("0.00"), 1.0), ("2", "A", "x", 0, T0, D("1.00"), 1.0),
                       ("3", "A", "x", 1, T0, None, 1.0), ("4", "A", "x", 2, T0, D("1.50"), 1.0)])
    out = cleaning.clean_transactions(df).collect()
    assert [r.InvoiceNo for r in out] == ["4"]
    assert out[0].TotalAmount == 3.0 and out[0].CustomerID == 1 and out[0].DayOfWeek == 0


def test_repeated_lines_kept_once_and_funnel(spark):
    row = ("1", "A", None, 2, T0, D("1.00"), 7.0)
    df = lines(spark, [row, row, ("C2", "A", "x", -1, T0, D("1.00"), 7.0), ("3", "A", "x", 1, T0, D("1.00"), None)])
    assert cleaning.clean_transactions(df).count() == 1
    funnel = {r.rule: (r.rows_left, r.rows_removed) for r in cleaning.cleaning_funnel(df).collect()}
    assert funnel == {
        "raw": (4, 0), "drop_cancellations": (3, 1), "drop_null_customers": (2, 1),
        "drop_duplicates": (1, 1), "keep_positive": (1, 0), "total": (1, 3),
    }


def test_recency_counts_elapsed_days_not_midnights(spark):
    df = lines(spark, [("1", "A", "x", 1, dt.datetime(2024, 1, 1, 23, 0), D("1.00"), 1.0)])
    tx = cleaning.clean_transactions(df)
    snap = F.lit(dt.datetime(2024, 1, 2, 1, 0)).cast("timestamp_ntz")
    assert rfm.rfm_base(tx, snap).first().Recency == 0


def test_recency_quintiles_with_repeated_edges(spark):
    vals = [1, 1, 1, 1, 1, 1, 2, 3, 4, 5]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "CustomerID long, Recency int")
    got = [r.R_Score for r in rfm.recency_score(df).orderBy("CustomerID").collect()]
    assert got == [5, 5, 5, 5, 5, 5, 2, 2, 1, 1]


def test_rank_quintiles_break_ties_by_id(spark):
    df = spark.createDataFrame([(i, 3) for i in range(7)], "CustomerID long, Frequency long")
    got = [r.F_Score for r in rfm.rank_score(df, "Frequency", "F_Score").orderBy("CustomerID").collect()]
    assert got == [1, 1, 2, 3, 4, 5, 5]


def test_lag_backfill_and_short_series(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(8)]
    daily = spark.createDataFrame([(d, float(10 * (i + 1))) for i, d in enumerate(days)], "ds date, y double")
    out = timeseries.rolling_features(daily).orderBy("ds").collect()
    assert [r.lag_7 for r in out] == [10.0] * 7 + [10.0]
    assert [r.lag_1 for r in out][:3] == [10.0, 10.0, 20.0]
    assert out[0].rolling_7d_std == 0.0
    short = timeseries.rolling_features(daily.limit(7)).collect()
    assert all(r.lag_7 is None for r in short)


@pytest.mark.parametrize("n,expected", [(150, 0), (151, 1)])
def test_validation_windows_need_151_rows(spark, n, expected):
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(n)]
    daily = spark.createDataFrame([(d, float(i % 13)) for i, d in enumerate(days)], "ds date, y double")
    seqs = forecast.sliding_sequences(forecast.chronological_split(forecast.minmax_scale(daily), 0.8), 30)
    assert seqs.filter("split = 'validation'").count() == expected


def test_churn_label_on_cutoff_and_new_customers(spark):
    last = dt.datetime(2024, 6, 30, 12, 0)
    cutoff = last - dt.timedelta(days=90)
    df = lines(spark, [
        ("1", "A", "x", 1, cutoff, D("1.00"), 1.0),
        ("2", "A", "x", 1, last, D("1.00"), 2.0),
        ("3", "A", "x", 1, cutoff - dt.timedelta(days=5), D("1.00"), 3.0),
        ("4", "A", "x", 1, last, D("1.00"), 3.0),
    ])
    feats = {r.CustomerID: r for r in churn.churn_features(cleaning.clean_transactions(df)).collect()}
    assert set(feats) == {1, 3}
    assert feats[1].churned == 1 and feats[1].recency_days == 0
    assert feats[3].churned == 0 and feats[3].recency_days == 5


def test_risk_bands_compare_as_doubles(spark):
    df = spark.createDataFrame([(i, p, 0) for i, p in enumerate([0.0, 0.3, 0.31, 0.6, 1.0])],
                               "CustomerID long, churn_probability double, churned int")
    got = [r.churn_risk_label for r in churn.churn_risk_bands(df).orderBy("CustomerID").collect()]
    assert got == [None, "Low", "Medium", "Medium", "High"]


def test_average_rank_shares_ties(spark):
    df = spark.createDataFrame([("a", 9.0), ("b", 9.0), ("c", 1.0)], "k string, s double")
    got = {r.k: r.avg_rank for r in average_rank(df, F.col("s"), [F.col("k")]).collect()}
    assert got == {"a": 1.5, "b": 1.5, "c": 3.0}


def test_ordered_index_across_many_ranges(spark):
    rng = np.random.default_rng(3)
    vals = [(int(i), int(v)) for i, v in enumerate(rng.integers(0, 5, 200))]
    df = spark.createDataFrame(vals, "id long, v long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows are one range
    try:
        out = ordered_index(df, [F.col("v"), F.col("id")], sums={"run": F.col("v")}).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = sorted(vals, key=lambda t: (t[1], t[0]))
    pos = {r.id: r._pos for r in out}
    run = {r.id: r.run for r in out}
    acc = 0
    for i, (key, v) in enumerate(expected, start=1):
        acc += v
        assert pos[key] == i and run[key] == acc


def test_weekly_trend_fills_gaps_and_labels_sundays(spark):
    rows = [("1", "A", "x", 1, dt.datetime(2024, 1, 1, 9), D("1.00"), 1.0),
            ("2", "A", "x", 1, dt.datetime(2024, 1, 7, 9), D("2.00"), 1.0),
            ("3", "A", "x", 1, dt.datetime(2024, 1, 22, 9), D("4.00"), 1.0)]
    tx = cleaning.clean_transactions(lines(spark, rows))
    got = {r.period: r.revenue for r in reports.revenue_trend(tx, "week").collect()}
    assert got == {dt.date(2024, 1, 7): 3.0, dt.date(2024, 1, 14): 0.0, dt.date(2024, 1, 21): 0.0,
                   dt.date(2024, 1, 28): 4.0}


def _brute_ks_p(m, n, d):
    """Share of all ways to interleave the two samples whose D reaches d."""
    total = hit = 0
    for picks in itertools.combinations(range(m + n), m):
        chosen = set(picks)
        i = j = 0
        worst = 0.0
        for k in range(m + n):
            if k in chosen:
                i += 1
            else:
                j += 1
            worst = max(worst, abs(i / m - j / n))
        total += 1
        hit += worst >= d - 1e-12
    return hit / total


def test_round_half_even_on_scaled_value(spark):
    df = spark.createDataFrame([(0.5, 0), (1.5, 0), (2.5, 0), (1.015, 2)], "x double, d int")
    got = [r[0] for r in df.select(
        F.when(F.col("d") == 0, round_half_even("x", 0)).otherwise(round_half_even("x", 2))
    ).collect()]
    assert got == [0.0, 2.0, 2.0, 1.01]


def test_stratified_split_sizes(spark):
    rows = [(i, int(i % 3 == 0)) for i in range(101)]
    df = spark.createDataFrame(rows, "CustomerID long, churned int")
    split = churn.stratified_split(df).collect()
    test = [r for r in split if r.split == "test"]
    assert len(test) == math.ceil(0.2 * 101)
    for c in (0, 1):
        n_c = sum(1 for r in rows if r[1] == c)
        t_c = sum(1 for r in test if r.churned == c)
        assert math.floor(0.2 * n_c) <= t_c <= math.ceil(0.2 * n_c)
    again = {r.CustomerID: r.split for r in churn.stratified_split(df.repartition(5)).collect()}
    assert again == {r.CustomerID: r.split for r in split}


def test_precision_at_k_and_auc_on_ties(spark):
    rows = [(1, 0.9, 1), (2, 0.9, 0), (3, 0.5, 1), (4, 0.1, 0), (5, 0.1, 0)]
    df = spark.createDataFrame(rows, "CustomerID long, churn_probability double, churned int")
    auc = churn.roc_auc(df).first()
    # Pairs (pos, neg): (1,2) tie .5, (1,4) 1, (1,5) 1, (3,2) 0, (3,4) 1, (3,5) 1 -> 4.5 / 6.
    assert math.isclose(auc.auc, 4.5 / 6) and auc.n_pos == 2 and auc.n_neg == 3
    p = churn.precision_at_k(df).first()
    assert p.m == 1 and p.precision == 1.0
    curve = {r.threshold: (r.fpr, r.tpr) for r in churn.roc_curve(df).collect()}
    assert curve[0.9] == (1 / 3, 1 / 2) and curve[0.1] == (1.0, 1.0)


def test_latin1_csv_reader_and_csv_round_trip(spark, tmp_path):
    from basketry.sources.tables import read_transactions, write_stage

    # Made-up export for the test: a pound sign in Latin-1 and a quoted field.
    text = (
        "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
        '536365,85123A,"x ""y"", z",6,12/1/2010 8:26,2.55,17850.0,United Kingdom\n'
        "536366,22633,GIFT £5,6,12/1/2010 8:28,1.85,,France\n"
    ).encode("latin-1")
    src = tmp_path / "lines.csv"
    src.write_bytes(text)
    rows = {r.InvoiceNo: r for r in read_transactions(spark, str(src)).collect()}
    assert rows["536365"].Description == 'x "y", z' and rows["536365"].CustomerID == 17850.0
    assert rows["536365"].InvoiceDate == dt.datetime(2010, 12, 1, 8, 26)
    assert rows["536366"].Description == "GIFT £5" and rows["536366"].CustomerID is None
    out = str(tmp_path / "export")
    df = spark.createDataFrame([("A", 'say "hi", ok', 1.5)], "k string, d string, v double")
    write_stage(df, out, fmt="csv")
    back = spark.read.option("header", True).option("escape", '"').csv(out).collect()
    assert [tuple(r) for r in back] == [("A", 'say "hi", ok', "1.5")]
