"""Cases that once gave wrong results."""

from __future__ import annotations

import datetime as dt

import pytest

from basketry.operators.forecast import adf_pvalue
from basketry.operators.reports import revenue_year_month
from basketry.sources.uploads import load_uploads, parse_uploads


def test_adf_pvalue_joins_up_at_its_switch_point():
    assert adf_pvalue(-1.6101) == pytest.approx(adf_pvalue(-1.6099), abs=0.005)
    assert adf_pvalue(-2.86) == pytest.approx(0.05, abs=0.002)
    assert adf_pvalue(-0.44) == pytest.approx(0.90, abs=0.01)


def test_year_month_report_has_only_months_with_sales(spark):
    lines = spark.createDataFrame([(2022, 1, 2, 1.5), (2023, 3, 1, 4.0)], "Year int, Month int, Quantity int, price double")
    lines = lines.selectExpr("Year", "Month", "Quantity", "cast(price as decimal(18,4)) as UnitPrice")
    assert revenue_year_month(lines).columns == ["Year", "Jan", "Mar"]


def test_till_files_with_only_bad_lines_load_nothing(spark, tmp_path):
    # A made-up till file whose only line is too short.
    content = b"InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n1,2\n"
    files = spark.createDataFrame(
        [(1, "till.csv", dt.datetime(2024, 1, 1), bytearray(content))], "file_id long, file_name string, received_at timestamp_ntz, content binary"
    )
    result = load_uploads(spark, files, str(tmp_path))
    assert dict(result.dtypes)["file_id"] == "bigint" and result.count() == 0


def test_till_times_do_not_depend_on_the_time_zone(spark):
    # A made-up till file with a sale in the hour that London's clocks skip.
    content = (
        b"InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
        b"1,A,x,2,3/31/2024 1:30,1,1.0,France\n2,A,x,2,2/30/2024 1:30,1,1.0,France\n"
    )
    files = spark.createDataFrame(
        [(1, "till.csv", dt.datetime(2024, 4, 1), bytearray(content))], "file_id long, file_name string, received_at timestamp_ntz, content binary"
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        found = [(r.InvoiceDate, r.reason) for r in parse_uploads(files).orderBy("line_no").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [(dt.datetime(2024, 3, 31, 1, 30), None), (None, "date")]
