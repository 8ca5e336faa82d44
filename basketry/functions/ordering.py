"""Global positions and running sums without moving every row into one task.

A bare ``Window.orderBy`` with no partition sends the whole table to a single
task.  ``ordered_index`` instead lets Spark deal the rows into sorted ranges of
the key, numbers them inside each range, and adds the number of rows in the
ranges before (a table with one row per range, broadcast back).  The key is cut
on all of its columns, so a value shared by a third of the rows still spreads
over many ranges as long as the tie-break columns differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import materialize

#: ``monotonically_increasing_id`` holds the partition above these bits and the row's place below.
PLACE_BITS = 33


def ordered_index(df: DataFrame, order: Sequence[Column], *, name: str = "_pos", sums: dict[str, Column] | None = None) -> DataFrame:
    """Add the 1-based position of each row in ascending ``order``.

    ``order`` must be non-null and unique per row (end it with an id); negate
    numeric columns for descending order.  ``sums`` maps output names to
    columns whose running totals (current row included) are added as well.
    The ranges are written to the checkpoint folder, so every later step sees
    the same ones.
    """
    sums = sums or {}
    keys = [f"_key{i}" for i in range(len(order))]
    values = {f"_sum_{out}": c for out, c in sums.items()}
    keyed = df.withColumns(dict(zip(keys, order))).withColumns(values)
    dealt = keyed.repartitionByRange(*keys).sortWithinPartitions(*keys).drop(*keys)
    placed = materialize(dealt.withColumn("_id", F.monotonically_increasing_id()))
    ranged = placed.withColumn("_range", F.shiftright("_id", PLACE_BITS)).withColumn(
        "_local", F.col("_id").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)) + 1
    )

    per_range = ranged.groupBy("_range").agg(
        F.count(F.lit(1)).alias("_range_rows"),
        *[F.sum(v).alias(f"_range{v}") for v in values],
    )
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "_range",
        F.coalesce(F.sum("_range_rows").over(before), F.lit(0)).alias("_range_offset"),
        *[F.coalesce(F.sum(f"_range{v}").over(before), F.lit(0)).alias(f"_offset{v}") for v in values],
    )
    if values:
        running = Window.partitionBy("_range").orderBy("_local").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranged = ranged.withColumns({f"_local{v}": F.sum(v).over(running) for v in values})
    # One row per range, of which there are as many as shuffle partitions.
    out = ranged.join(F.broadcast(offsets), "_range").withColumn(name, (F.col("_local") + F.col("_range_offset")).cast("long"))
    out = out.withColumns({o: F.col(f"_local{v}") + F.col(f"_offset{v}") for o, v in zip(sums, values)})
    drop = ["_id", "_range", "_local", "_range_offset", *values]
    drop += [f"_local{v}" for v in values] + [f"_offset{v}" for v in values]
    return out.drop(*drop)


def average_rank(
    df: DataFrame,
    score: Column,
    ties: Sequence[Column],
    *,
    name: str = "avg_rank",
    descending: bool = True,
) -> DataFrame:
    """Rank rows by ``score``; tied scores share the mean of their positions.

    Scores 9, 9, 1 in descending order give 1.5, 1.5, 3.  ``ties`` only makes
    the position order unique.  ``score`` must be a non-null double.
    """
    keyed = df.withColumn("_score", score.cast("double"))
    lead = -F.col("_score") if descending else F.col("_score")
    pos = ordered_index(keyed, [lead, *ties], name="_p")
    spans = pos.groupBy("_score").agg(F.min("_p").alias("_first"), F.max("_p").alias("_last"))
    return (
        pos.join(spans, "_score")
        .withColumn(name, (F.col("_first") + F.col("_last")) / F.lit(2.0))
        .drop("_score", "_p", "_first", "_last")
    )


def index_within(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    *,
    name: str = "_pos",
) -> DataFrame:
    """1-based position inside each group of ``groups``, by ``order``.

    The global index over (groups, order) minus the group's first position, so
    a group holding most rows is still numbered by many tasks.
    """
    pos = ordered_index(df, [*[F.col(g) for g in groups], *order], name="_gpos")
    starts = pos.groupBy(*groups).agg(F.min("_gpos").alias("_gstart"))
    return (
        pos.join(starts, list(groups))
        .withColumn(name, F.col("_gpos") - F.col("_gstart") + 1)
        .drop("_gpos", "_gstart")
    )
