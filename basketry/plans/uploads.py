"""Jobs over till exports: load the files and report on each delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.session import lasting_dir
from basketry.sources import uploads
from basketry.sources.tables import read_upload_files


def load_uploaded_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed valid lines of every distinct received file; invalid lines go
    to the quarantine table beside them.  Each run over the same tables goes on
    from the last one, so no file is loaded twice."""
    out_dir = out_dir or lasting_dir(spark, "load_uploaded_files", base_dir)
    return uploads.load_uploads(spark, read_upload_files(spark, base_dir), out_dir)


def upload_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return uploads.validation_report(read_upload_files(spark, base_dir))
