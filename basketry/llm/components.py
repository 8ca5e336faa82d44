"""Connected components of a link table, as rounds of Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.storage import saved


def _stars(pairs: DataFrame) -> DataFrame:
    """Point every node and its neighbours at the smallest of them."""
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    moved = both.join(least, "a").select(F.col("b").alias("x"), "root")
    own = least.select(F.col("a").alias("x"), "root")
    return (
        moved.unionByName(own)
        .where("x <> root")
        .select(F.col("root").alias("a"), F.col("x").alias("b"))
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """Return ``node, root`` for every node of the links ``a, b``; the root is the smallest node reachable.

    Each round connects a node's neighbours straight to the smallest of them,
    which keeps the components and shortens every path; it ends when each
    node has one neighbour, its root.  A null end makes no link.
    """
    pairs = saved(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return pairs.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(
                pairs.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
            )
        seen = state
        pairs = saved(_stars(pairs), "links")


def joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Join up components by further links ``a, b``; both tables of roots are as ``components`` returns them.

    Only links between different components count, taken from root to root,
    so the rounds run on as many nodes as there are components to join.
    """
    ends = links.where("a <> b")
    for end in ("a", "b"):
        ends = (
            ends.join(roots.select(F.col("node").alias(end), F.col("root").alias("known")), end, "left")
            .withColumn(end, F.coalesce("known", end))
            .drop("known")
        )
    new = saved(components(ends).select(F.col("node").alias("old"), F.col("root").alias("new")), "roots")
    moved = roots.join(new, F.col("root") == F.col("old"), "left").select("node", F.coalesce("new", "root").alias("root"))
    # an end that had no component yet stands under its own name
    added = new.join(roots, F.col("old") == F.col("node"), "left_anti").select(F.col("old").alias("node"), F.col("new").alias("root"))
    return saved(moved.unionByName(added), "roots")
