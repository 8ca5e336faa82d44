"""Larger tables mean more tasks, not larger ones."""

from __future__ import annotations

import datetime as dt
import itertools

from basketry.operators import cleaning, returns
from basketry.sources.tables import INVOICE_LINES_SCHEMA


def sold(spark, rows):
    """Lines of (invoice, product, country, customer, month), one unit for 2 each."""
    at = lambda month: dt.datetime(2023, month, 5, 9)
    return spark.createDataFrame([(i, p, "mug", 1, at(m), 2, float(c), land, at(m)) for i, p, land, c, m in rows], INVOICE_LINES_SCHEMA.simpleString().replace("decimal(18,4)", "int")).withColumn(
        "UnitPrice", cleaning.F.col("UnitPrice").cast("decimal(18,4)")
    )


def test_repeats_are_dropped_by_more_tasks_for_more_lines(spark, monkeypatch):
    lines = sold(spark, [(str(i % 90), "A", "France", 1, 1) for i in range(100)])
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 10)
    cleaned = cleaning.clean_transactions(lines)
    assert cleaned.rdd.getNumPartitions() == 10
    assert cleaned.count() == 90


def test_returns_are_settled_by_more_tasks_for_more_lines(spark, monkeypatch):
    lines = sold(spark, [(str(i), str(i % 40), "France", 1, 1) for i in range(100)])
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 10)
    settled = returns.settled_lines(lines)
    assert settled.rdd.getNumPartitions() == 10
    assert settled.where("taken = 0").count() == 100
