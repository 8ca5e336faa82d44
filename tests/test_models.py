"""Model operators checked by their laws, brute-force versions and round
trips on small inputs built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.operators import  forecast
from basketry.session import job_dir
from basketry.sources import uploads


def planted_points(spark, seed=5):
    rng = np.random.default_rng(seed)
    centres = np.array([[0.0, 0.0, 0.0], [3.0, 3.0, 0.0], [0.0, 4.0, 4.0]])
    pts = np.vstack([c + rng.normal(0, 0.15, size=(40, 3)) for c in centres])
    pts = np.vstack([pts, rng.uniform(-6, 8, size=(15, 3)), pts[:3]])  # scattered noise and exact repeats
    rows = [(int(i), *map(float, p)) for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "CustomerID long, z_recency double, z_frequency double, z_monetary double")
    return df, pts


def brute_dbscan(x, ids, eps, min_samples):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(2))
    near = d <= eps
    core = near.sum(1) >= min_samples
    comp = -np.ones(len(x), int)
    firsts = []
    for i in range(len(x)):
        if core[i] and comp[i] < 0:
            stack, members = [i], []
            comp[i] = len(firsts)
            while stack:
                k = stack.pop()
                members.append(k)
                for j in np.where(near[k] & core)[0]:
                    if comp[j] < 0:
                        comp[j] = comp[i]
                        stack.append(j)
            firsts.append(min(ids[m] for m in members))
    rank = {c: r for r, c in enumerate(np.argsort(firsts))}
    label = np.array([rank[c] if c >= 0 else -1 for c in comp])
    for i in range(len(x)):
        if not core[i]:
            cands = [label[j] for j in np.where(near[i] & core)[0]]
            label[i] = min(cands) if cands else -1
    return label, core


def series(spark, n, fn):
    start = dt.date(2022, 1, 3)
    return spark.createDataFrame([(start + dt.timedelta(days=i), float(fn(i))) for i in range(n)], "ds date, y double")


def test_seasonal_forecast_laws(spark):
    rng = np.random.default_rng(1)
    daily = series(spark, 400, lambda i: 100 + 0.1 * i + 10 * np.sin(2 * np.pi * i / 7) + rng.normal(0, 1))
    out = forecast.seasonal_forecast(daily, 30).toPandas().sort_values("ds")
    assert len(out) == 430 and out.yhat.notna().all()
    fut = out[out.y.isna()]
    assert len(fut) == 30
    w = out.set_index("ds").weekly
    first = out.ds.iloc[0]
    assert abs(w[first] - w[first + dt.timedelta(days=7)]) < 1e-6
    np.testing.assert_allclose(out.yhat, out.trend + out.yearly + out.weekly)


def test_adf_tells_walk_from_noise(spark):
    rng = np.random.default_rng(7)
    walk = np.cumsum(rng.normal(0, 1, 500))
    noise = rng.normal(0, 1, 500)
    p_walk = forecast.adf_test(series(spark, 500, lambda i: walk[i])).first().p_value
    p_noise = forecast.adf_test(series(spark, 500, lambda i: noise[i])).first().p_value
    assert p_walk > 0.05 and p_noise < 0.01


def test_recursive_forecast_rolls_window(spark):
    start = spark.createDataFrame(
        [([1.0, 2.0, 3.0], dt.date(2024, 1, 31), [0.0, 0.0, 1.0], 1.0)],
        "window array<double>, last_ds date, coefs array<double>, intercept double",
    )
    out = forecast.recursive_forecast(start, 3).orderBy("ds").collect()
    assert [r.yhat for r in out] == [4.0, 5.0, 6.0]
    assert [r.ds for r in out] == [dt.date(2024, 2, 1), dt.date(2024, 2, 2), dt.date(2024, 2, 3)]


def test_till_files_parse_and_resend(spark):
    # Made-up till export for the test: Latin-1 pound sign, a quoted field
    # with doubled quotes and a comma, CRLF endings, a blank line and bad rows.
    text = (
        "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\r\n"
        '1,A,"x ""y"", z",2,1/5/2024 9:30,1.25,17850.0,United Kingdom\r\n'
        "2,B,PRICE £5,1,1/5/2024 9:31,,,France\r\n"
        "\r\n"
        "3,C,too,few\r\n"
        "4,D,bad qty,1.5,1/5/2024 9:32,1,1.0,France\r\n"
        "5,E,bad date,1,2/30/2024 9:32,1,1.0,France\r\n"
        "6,F,bad price,1,1/5/2024 9:32,abc,1.0,France\r\n"
    ).encode("latin-1")
    t = dt.datetime(2024, 1, 6)
    files = spark.createDataFrame(
        [(1, "till.csv", t, text), (2, "till.csv", t + dt.timedelta(hours=1), text), (3, "other.csv", t, text[:120])],
        "file_id long, file_name string, received_at timestamp_ntz, content binary",
    )
    parsed = {(r.file_id, r.line_no): r for r in uploads.parse_uploads(files).collect()}
    one = parsed[(1, 2)]
    assert one.reason is None and one.Description == 'x "y", z' and one.CustomerID == 17850.0
    assert one.UnitPrice == Decimal("1.2500") and one.Quantity == 2
    two = parsed[(1, 3)]
    assert two.Description == "PRICE £5" and two.UnitPrice is None and two.CustomerID is None
    assert [parsed[(1, k)].reason for k in (5, 6, 7, 8)] == ["fields", "quantity", "date", "price"]
    assert not any(k[0] == 2 for k in parsed)
    report = {r.file_id: r for r in uploads.validation_report(files).collect()}
    assert (report[1].data_lines, report[1].valid_lines, report[1].invalid_lines) == (6, 2, 4)
    assert report[2].resent and report[2].valid_lines == 0 and report[2].invalid_lines == 0
    assert (report[1].bad_fields, report[1].bad_quantity, report[1].bad_date, report[1].bad_price) == (1, 1, 1, 1)
    out = job_dir(spark, "uploads_test")
    first = uploads.load_uploads(spark, files, out).count()
    again = uploads.load_uploads(spark, files, out).count()
    assert first == again == len([r for r in parsed.values() if r.reason is None])
