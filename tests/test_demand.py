"""Demand forecasts and basket pairs against plain versions on small inputs."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter

import numpy as np
import pytest

from basketry.operators import baskets, demand

DAY = dt.timedelta(days=1)
LAST = dt.date(2024, 3, 9)


def sales(spark, extra=()):
    pick, rows = np.random.default_rng(5), []
    for code, start, often in (("A", 200, 0.4), ("B", 17, 0.2), ("C", 3, 1.0)):
        rows += [(code, LAST - age * DAY, int(pick.integers(1, 9))) for age in range(start, -1, -1) if age == start or pick.random() < often]
    rows += [("A", LAST, 2), *extra]
    return spark.createDataFrame(rows, "StockCode string, Date date, Quantity int"), rows


def plain_forecast(rows, code, origin):
    """Weighted means over every calendar day, one by one."""
    own = [(d, q) for c, d, q in rows if c == code and d <= origin]
    sold = Counter()
    for day, units in own:
        sold[day] += units
    ages = range((origin - min(sold)).days + 1)
    weight = [demand.FADE**a for a in ages]
    units = [sold[origin - a * DAY] * w for a, w in zip(ages, weight)]
    mean = sum(units) / sum(weight)
    rate = lambda k: (sum(units[k::7]) + demand.PRIOR * mean) / (sum(weight[k::7]) + demand.PRIOR)
    return {origin + n * DAY: rate(-n % 7) for n in range(1, 31)}


def test_stock_runs_out_as_demand_goes_on(spark):
    tx, rows = sales(spark)
    counts = spark.createDataFrame([("A", 20), ("B", -3), ("C", None), ("Z", 5)], "StockCode string, on_hand int")
    found = {}
    for r in demand.stockouts(tx, counts).orderBy("StockCode", "ds").collect():
        found.setdefault(r.StockCode, []).append(r)
    assert sorted(found) == ["A", "B"]
    for code, stock in (("A", 20), ("B", -3)):
        want = plain_forecast(rows, code, LAST)
        assert [r.ds for r in found[code]] == sorted(want)
        for r in found[code]:
            stock -= want[r.ds]
            assert r.forecast_qty == pytest.approx(want[r.ds]) and r.projected_stock == pytest.approx(stock)
            assert r.stocked_out == (r.projected_stock <= 0)


def test_forecast_accuracy_uses_no_later_sales(spark):
    tx, rows = sales(spark)
    found = {r.StockCode: r for r in demand.forecast_accuracy(tx).collect()}
    assert sorted(found) == ["A"] and found["A"].n_origins == 3  # the others have no sale 30 days before the last
    sold, errors, plain = Counter(), [], []
    for code, day, units in rows:
        sold[day] += units * (code == "A")
    for days in (30, 60, 90):
        origin = LAST - days * DAY
        first = min(d for c, d, _ in rows if c == "A")
        window = min(90, (origin - first).days + 1)
        mean = sum(sold[origin - a * DAY] for a in range(window)) / window
        for day, value in plain_forecast(rows, "A", origin).items():
            errors.append(abs(value - sold[day]))
            plain.append(abs(mean - sold[day]))
    assert found["A"].mae_model == pytest.approx(np.mean(errors)) and found["A"].mae_baseline == pytest.approx(np.mean(plain))
    assert found["A"].use_model == (np.mean(errors) < np.mean(plain))


@pytest.mark.parametrize("block", [500, 3])
def test_pairs_of_long_invoices_are_counted_once(spark, block):
    pick = np.random.default_rng(2)
    invoices = {str(i): {f"P{c}" for c in pick.integers(0, 25, n)} for i, n in enumerate([1, 2, 5, 20, 20, 9])}
    rows = [(i, c) for i, codes in invoices.items() for c in codes for _ in range(2)]
    found = baskets.basket_pairs(spark.createDataFrame(rows, "InvoiceNo string, StockCode string"), block).collect()
    want = Counter(pair for codes in invoices.values() for pair in itertools.combinations(sorted(codes), 2))
    assert {(r.product_a, r.product_b): r.pair_invoices for r in found} == want
    assert all(r.support == pytest.approx(r.pair_invoices / 6) for r in found)
