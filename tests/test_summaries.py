"""Sales net of returns against a plain pile of units, and both channels against each by itself."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from basketry.operators import returns
from basketry.sources.tables import INVOICE_LINES_SCHEMA, SALE_COLUMNS, read_invoice_lines


def settled_one_by_one(rows):
    """Returned units of each sale, and returned units without a sale, from distinct raw lines."""
    taken, missing, groups = {}, {}, defaultdict(list)
    for r in {tuple(r[c] for c in SALE_COLUMNS) for r in rows}:
        if r[6] is None:
            continue
        sale = r[3] > 0 and (r[5] or 0) > 0 and not (r[0] or "").startswith("C")
        if sale or r[3] < 0:
            groups[int(r[6]), r[1]].append(r)
    for key, lines in groups.items():
        sales = [r for r in lines if r[3] > 0]
        sales.sort(key=lambda r: (r[4], r[0], r[5], r[3], r[2] is not None, r[2] or "", r[7]), reverse=True)
        left = {r: r[3] for r in sales}
        for back in sorted((r for r in lines if r[3] < 0), key=lambda r: r[4]):
            units = -back[3]
            for r in sales:
                if r[4] <= back[4]:
                    now = min(units, left[r])
                    left[r] -= now
                    units -= now
            if units:
                missing[key] = missing.get(key, 0) + units
        taken |= {(*r[:6], int(r[6]), r[7]): r[3] - left[r] for r in sales}
    return taken, missing


def assert_settled(raw):
    settled = returns.settled_lines(raw)
    taken, missing = settled_one_by_one(raw.collect())
    assert {tuple(r)[:8]: r["returned_quantity"] for r in returns.net_lines(settled).collect()} == taken
    assert {(r[0], r[1]): r[2] for r in returns.returns_without_sale(settled).collect()} == missing
    return taken, missing


def test_returns_of_made_up_lines(spark):
    pick = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    rows = [
        (
            pick.choice(["1", "2", "C3", "4"]),
            pick.choice("ab"),
            pick.choice([None, "", "mug"]),
            pick.choice([-5, -2, -1, 1, 2, 3, 4]),
            start + dt.timedelta(hours=pick.randrange(12)),
            pick.choice([None, Decimal(0), Decimal(1), Decimal(2)]),
            pick.choice([None, 1.0, 2.0, 3.0]),
            "UK",
            start,
        )
        for _ in range(400)
    ]
    taken, missing = assert_settled(spark.createDataFrame(rows, INVOICE_LINES_SCHEMA))
    assert any(taken.values()) and missing


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_returns_of_the_tables(spark, request, folder):
    assert_settled(read_invoice_lines(spark, request.getfixturevalue(folder)))
