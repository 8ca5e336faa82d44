"""A load of till exports goes on where the last one stopped."""

from __future__ import annotations

import datetime as dt
import os

from basketry.plans.uploads import load_uploaded_files
from basketry.session import lasting_dir
from basketry.sources.tables import UPLOAD_FILES_SCHEMA

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"


def deliver(spark, base, ids):
    # till files made up for the test
    day = dt.datetime(2024, 1, 1)
    rows = [(i, f"till{i}.csv", day, bytearray((HEADER + f"{i},a,mug,1,1/2/2024 9:00,2.5,7,UK\n").encode("latin-1"))) for i in ids]
    spark.createDataFrame(rows, UPLOAD_FILES_SCHEMA).write.mode("overwrite").parquet(f"{base}/upload_files.parquet")


def test_later_runs_load_only_new_files(spark, tmp_path):
    base = str(tmp_path)
    deliver(spark, base, [1, 2])
    assert sorted(r["file_id"] for r in load_uploaded_files(spark, base).collect()) == [1, 2]
    deliver(spark, base, [1, 2, 3])
    assert sorted(r["file_id"] for r in load_uploaded_files(spark, base).collect()) == [1, 2, 3]
    loaded = spark.read.parquet(os.path.join(lasting_dir(spark, "load_uploaded_files", base), "loaded_files"))
    assert sorted(r["file_id"] for r in loaded.collect()) == [1, 2, 3]
