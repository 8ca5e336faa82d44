"""Expected daily demand of products that sell on few days, and when their stock runs out.

The forecast is a weighted mean of a product's units per calendar day, days
without sales included.  A day counts half as much as one HALF_LIFE later.
Each weekday has its own mean, drawn towards the mean of all days as if that
had been seen for PRIOR more days.  The weights of all days since the first
sale add up to a closed form, so only days with sales are read, and one
grouping pass makes the forecasts of all products.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import materialize

HALF_LIFE = 60.0
PRIOR = 8.0
FADE = 0.5 ** (1 / HALF_LIFE)


def _weight_of_days(first: Column, newest: Column, step: int) -> Column:
    """Summed weights of the days ``newest``, ``newest + step``, ... old, up to ``first`` days old."""
    count = F.greatest(F.floor((first - newest) / step) + 1, F.lit(0))
    return F.pow(F.lit(FADE), newest) * (1 - F.pow(F.lit(FADE), count * step)) / (1 - FADE**step)


def expected_demand(tx: DataFrame, origin: Column, horizon: int = 30) -> DataFrame:
    """``StockCode, ds, forecast_qty`` for the ``horizon`` days after ``origin``, from the sales up to it.

    ``origin`` is a date; codes without an earlier sale have no rows.  Results
    are never negative or null.
    """
    age = F.date_diff(origin, F.col("Date"))
    units = F.coalesce(F.col("Quantity"), F.lit(0)) * F.pow(F.lit(FADE), age)
    by_weekday = [F.sum(F.when(age % 7 == k, units).otherwise(0.0)).alias(f"units_{k}") for k in range(7)]  # k days before origin, or weeks more
    sums = tx.where(F.col("StockCode").isNotNull() & (F.col("Date") <= origin)).groupBy("StockCode").agg(F.max(age).alias("first"), *by_weekday)
    mean = sum(F.col(f"units_{k}") for k in range(7)) / _weight_of_days(F.col("first"), F.lit(0), 1)
    rates = [
        F.greatest((F.col(f"units_{k}") + PRIOR * F.col("mean")) / (_weight_of_days(F.col("first"), F.lit(k), 7) + PRIOR), F.lit(0.0))
        for k in range(7)
    ]
    known = sums.withColumn("mean", mean).select("StockCode", F.array(*rates).alias("rates"))
    days = known.select("StockCode", "rates", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead"))
    # the day ``ahead`` days after the origin has the weekday of the one -ahead mod 7 days before it
    return days.select("StockCode", F.date_add(origin, F.col("ahead")).alias("ds"), F.get("rates", F.pmod(-F.col("ahead"), F.lit(7))).alias("forecast_qty"))


def stockouts(tx: DataFrame, counts: DataFrame, horizon: int = 30) -> DataFrame:
    """Each counted product's stock on the days to come if demand is as expected and nothing is delivered.

    ``counts`` has ``StockCode`` and ``on_hand``, the latest count; products
    without one have no rows.
    """
    last = materialize(tx.agg(F.max("Date").alias("last"))).scalar()
    demand = expected_demand(tx, last, horizon).join(counts.where("on_hand is not null").select("StockCode", "on_hand"), "StockCode")
    so_far = Window.partitionBy("StockCode").orderBy("ds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.col("on_hand") - F.sum("forecast_qty").over(so_far)
    return demand.select("StockCode", "ds", F.col("on_hand").alias("current_stock"), "forecast_qty", left.alias("projected_stock")).withColumn(
        "stocked_out", F.col("projected_stock") <= 0
    )


def forecast_accuracy(tx: DataFrame, origins: Sequence[int] = (30, 60, 90), horizon: int = 30, mean_days: int = 90) -> DataFrame:
    """How far past forecasts of each product were off, beside those of a plain mean.

    Forecasts start 30, 60 and 90 days before the last sale; each uses only
    the sales up to its start.  The plain mean is over ``mean_days`` days, or
    since the first sale.
    """
    last = materialize(tx.agg(F.max("Date").alias("last"))).scalar()
    daily = materialize(tx.where("StockCode is not null").groupBy("StockCode", "Date").agg(F.sum("Quantity").alias("Quantity")))
    parts = []
    for days in origins:
        origin = F.date_sub(last, days)
        age = F.date_diff(origin, F.col("Date"))
        recent = daily.where(F.col("Date") <= origin).groupBy("StockCode").agg(
            (F.sum(F.when(age < mean_days, F.col("Quantity")).otherwise(0)) / F.least(F.max(age) + 1, F.lit(mean_days))).alias("plain")
        )
        sold = daily.select("StockCode", F.col("Date").alias("ds"), "Quantity")
        both = expected_demand(daily, origin, horizon).join(recent, "StockCode").join(sold, ["StockCode", "ds"], "left")
        parts.append(both.select("StockCode", F.lit(days).alias("origin"), "forecast_qty", "plain", F.coalesce("Quantity", F.lit(0)).alias("sold")))
    errors = reduce(DataFrame.unionByName, parts).groupBy("StockCode").agg(
        F.count_distinct("origin").cast("int").alias("n_origins"),
        F.avg(F.abs(F.col("forecast_qty") - F.col("sold"))).alias("mae_model"),
        F.avg(F.abs(F.col("plain") - F.col("sold"))).alias("mae_baseline"),
    )
    return errors.withColumn("use_model", F.col("mae_model") < F.col("mae_baseline"))
