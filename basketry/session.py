"""Session helpers: a local session for tests and a shared scratch folder."""

from __future__ import annotations

import os
import uuid

from pyspark import SparkConf
from pyspark.sql import SparkSession


def local_session(app_name: str = "basketry", cores: int | str = "*", shared: str | None = None) -> SparkSession:
    """A local session tuned for small inputs (tests and the bench script).

    ``shared`` names the folder for checkpoints and written tables, unless
    the environment's Spark settings already name one.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if shared and not SparkConf().get("spark.checkpoint.dir"):
        builder = builder.config("spark.checkpoint.dir", shared)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that persist tables, cut lineage or keep streaming progress write
    below it.  The setting must point to storage every executor can reach.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of a job below the shared folder."""
    run_id = run_id or uuid.uuid4().hex[:12]
    return os.path.join(shared_dir(spark), "basketry", name, run_id)


def lasting_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder of a job that goes on where its last run over ``source`` stopped."""
    return job_dir(spark, name, uuid.uuid5(uuid.NAMESPACE_URL, source.rstrip("/")).hex[:12])


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``basketry`` importable in Python workers (for pandas UDFs).

    Zips the package in memory, writes it below the shared folder through
    Spark's Hadoop file system (any URI the cluster can read), and registers
    it with ``addPyFile``, which copies it to every executor.  Once per
    session.
    """
    import io
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.join("basketry", os.path.relpath(path, root)))
    target = job_dir(spark, "python") + "/basketry.zip"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(target)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
