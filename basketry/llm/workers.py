"""Settings that the Python workers of these operators need, and memory that they give back."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

from basketry.session import ship_package

#: Bytes of an Arrow batch, about.  Texts can be long, and several copies of a batch are alive at once.
BATCH_BYTES = 8 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable in the workers and keep the batches sent to them small."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def release_memory() -> None:
    """Give memory that is free inside this process back to the machine."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def tidy(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Let a function over batches release its memory when the task ends.

    Workers live on for other steps, and several wait beside those at work.
    """

    @wraps(run)
    def wrapped(batches: Iterator) -> Iterator:
        try:
            yield from run(batches)
        finally:
            release_memory()

    return wrapped
