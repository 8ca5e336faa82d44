"""Arriving lines are merged without reading the whole history again."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from basketry.sources.tables import INVOICE_LINES_SCHEMA
from basketry.streaming import clean_lines, customer_totals


def arrived(spark, *lines):
    """Raw lines from (invoice, description, sale time, customer)."""
    rows = [(invoice, "A", text, 2, at, Decimal("1.5"), customer, "France", at) for invoice, text, at, customer in lines]
    return spark.createDataFrame(rows, INVOICE_LINES_SCHEMA)


JANUARY, FEBRUARY = dt.datetime(2024, 1, 30, 9), dt.datetime(2024, 2, 2, 9)
UNDATED = ("5", "mug", None, 9.0)
FIRST = [UNDATED, ("1", "mug", JANUARY, 7.0), ("1", None, JANUARY, 7.0), ("1", None, JANUARY, 7.0), ("C2", "mug", JANUARY, 7.0)]
SECOND = [("1", None, JANUARY, 7.0), UNDATED, ("1", "mug", FEBRUARY, 7.0), ("3", "mug", FEBRUARY, 8.0), ("3", "mug", FEBRUARY, None)]


def test_totals_are_merged_from_changed_months_only(spark, tmp_path):
    state = str(tmp_path / "state")
    customer_totals.merge_batch(spark, arrived(spark, *FIRST), state)
    for file in (tmp_path / "state/lines/Year=2024/Month=1").glob("*.parquet"):
        file.write_bytes(b"not to be read")
    customer_totals.merge_batch(spark, arrived(spark, *SECOND[1:]), state)
    customer_totals.merge_batch(spark, arrived(spark, *SECOND[1:]), state)
    got = {tuple(r) for r in customer_totals.read_totals(spark, state).collect()}
    # invoice 1 has sales in both months and counts once
    assert got == {(7, JANUARY, FEBRUARY, 1, 9.0, 3), (8, FEBRUARY, FEBRUARY, 1, 3.0, 1), (9, None, None, 1, 3.0, 1)}


def test_a_batch_is_cleaned_and_compared_in_one_pass(spark, tmp_path):
    cleaned, daily = str(tmp_path / "cleaned_lines"), str(tmp_path / "daily_revenue")
    spark.sparkContext.setJobGroup("merge", "two batches, one of them twice")
    try:
        for lines in (FIRST, SECOND, SECOND):
            clean_lines.apply_batch(spark, arrived(spark, *lines), cleaned, daily)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("merge")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    got = [(r.InvoiceNo, r.Description, r.InvoiceDate) for r in clean_lines.read_cleaned(spark, str(tmp_path)).collect()]
    kept = [("1", "mug", JANUARY), ("1", None, JANUARY), ("1", "mug", FEBRUARY), ("3", "mug", FEBRUARY), UNDATED[:3]]
    assert sorted(got, key=str) == sorted(kept, key=str)
    days = {(r.ds, r.y, r.n_lines, r.n_invoices) for r in clean_lines.read_daily(spark, str(tmp_path)).collect()}
    assert days == {(JANUARY.date(), 6.0, 2, 1), (FEBRUARY.date(), 6.0, 2, 2)}
    assert len(jobs) <= 3 * 9
