"""Scalar column helpers with the exact semantics the reports need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(x: Column | str, digits: int = 0) -> Column:
    """Round a double to ``digits`` places, ties to even, on the scaled value.

    ``round`` in Spark rounds half up, and ``bround`` works on the decimal
    expansion (1.015 -> 1.02).  Reports follow the binary scaled value:
    0.5 -> 0, 2.5 -> 2 and 1.015 -> 1.01.
    """
    scale = float(10**digits)
    return F.rint(_col(x).cast("double") * F.lit(scale)) / F.lit(scale)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole days elapsed from ``start`` to ``end``, rounded down.

    23:00 to 01:00 the next day is 0 days, unlike ``datediff`` which counts
    midnights.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(float(MICROS_PER_DAY))).cast("int")


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, null when the divisor is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def line_amount(quantity: Column | str = "Quantity", price: Column | str = "UnitPrice") -> Column:
    """Exact decimal line amount; sums over it do not depend on row order."""
    return _col(quantity).cast("decimal(10,0)") * _col(price)


def stable_hash(key: Column | str, seed: int) -> Column:
    """A seeded 64-bit hash of a key, the same for any partitioning."""
    return F.xxhash64(F.lit(seed), _col(key))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Used before a table is scanned several times (a count, a sample, then
    the real pass), so the upstream plan runs once, and to cut long
    lineages.  The folder comes from ``spark.checkpoint.dir``.
    """
    from basketry.session import shared_dir

    shared_dir(df.sparkSession)
    # Without the cache, writing the checkpoint would compute ``df`` again.
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
