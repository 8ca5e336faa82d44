"""Daily revenue series and their trailing features.

Every function takes ``keys``: an empty tuple is the single shop-wide
series, ``("StockCode",)`` gives one series per product computed in
parallel.  Frames count rows (days with sales), not calendar days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import line_amount

FEATURE_COLUMNS = [
    "ds",
    "y",
    "rolling_7d_mean",
    "rolling_30d_mean",
    "rolling_7d_std",
    "lag_1",
    "lag_7",
    "lag_30",
]


def daily_revenue(tx: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Revenue per key and sale day as ``(keys…, ds, y)``; days without
    sales are absent.  Sums are exact decimals, returned as doubles."""
    return tx.groupBy(*keys, F.col("Date").alias("ds")).agg(
        F.sum(line_amount()).cast("double").alias("y")
    )


def _series_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("ds") if keys else Window.orderBy("ds")


def rolling_features(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Trailing 7- and 30-row means, 7-row sample deviation (0 for a single
    row) and lags of 1, 7 and 30 rows back-filled with the first value.

    For the shop-wide series the window has no partition: the input is one
    row per day (about a thousand rows per three years), so a single task is
    the right size.  Keyed series partition by key.
    """
    w = _series_window(keys)

    def frame(n: int) -> Window:
        return w.rowsBetween(1 - n, 0)

    whole = Window.partitionBy(*keys) if keys else Window.partitionBy()
    first_y = F.first("y").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    length = F.count(F.lit(1)).over(whole)
    lags = {
        f"lag_{k}": F.coalesce(F.lag("y", k).over(w), F.when(length > k, first_y)) for k in (1, 7, 30)
    }
    return daily.select(
        *keys,
        "ds",
        "y",
        F.avg("y").over(frame(7)).alias("rolling_7d_mean"),
        F.avg("y").over(frame(30)).alias("rolling_30d_mean"),
        F.coalesce(F.stddev_samp("y").over(frame(7)), F.lit(0.0)).alias("rolling_7d_std"),
        *[c.alias(n) for n, c in lags.items()],
    )
