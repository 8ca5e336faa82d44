"""Tables written between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import job_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    Later steps then read finished files, so a lost executor costs only its
    own running tasks.  The files go when the session ends.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    df.write.parquet(path)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    return spark.read.schema(df.schema).parquet(path)


#: Ids that an anti-join may broadcast, 16 MB; with more, both sides are shuffled.
BROADCAST_IDS = 2_000_000


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_id`` is among ``ids``, without moving the texts if those are few."""
    ids = saved(ids.select("doc_id").distinct(), "dropped_ids")
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_anti").select(docs.columns)
