"""Exact top-k search by inner product with ball trees.

Vectors are dealt into shards by hash, and each shard becomes a ball tree: a
node holds a centre and a radius, which bound the inner product of a query
with anything inside.  A block of queries walks a tree from the node with the
highest bound down and skips nodes whose bound is below the current k-th
score.  The first shard a block visits gives it k-th scores that all its other
shards start from.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.storage import saved
from basketry.llm.workers import prepare_workers

LEAF = 128
#: Vectors of a shard and queries of a block, about.
SHARD_ROWS, BLOCK_ROWS = 32_768, 4_096
#: Sums below this are exact in doubles.
EXACT = float(1 << 53)


class BallTree:
    """A tree over the rows of ``vectors``; leaves hold rows in place."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.nodes: list[tuple[np.ndarray, float, np.ndarray | None, int, int]] = []
        self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> int:
        points = self.vectors[rows].astype(float)
        centre = points.mean(0)
        away = np.sqrt(((points - centre) ** 2).sum(1))
        at, radius = len(self.nodes), float(away.max())
        self.nodes.append((centre, radius, rows, -1, -1))
        if len(rows) > LEAF and radius > 0:
            one = points[away.argmax()]
            two = points[((points - one) ** 2).sum(1).argmax()]
            order = np.argsort((points @ (two - one)), kind="stable")
            half = len(rows) // 2
            left, right = self._build(rows[order[:half]]), self._build(rows[order[half:]])
            self.nodes[at] = (centre, radius, None, left, right)
        return at

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best k rows per query that reach ``floor``; id -1 fills up.

        Ties go to the smaller id, so a node is skipped only if its bound is
        truly below the k-th score.
        """
        n, q = len(own), queries.astype(float)
        norm = np.sqrt((q**2).sum(1))
        best = np.full((n, k), -np.inf)
        ids = np.full((n, k), -1, np.int64)
        largest = max(float(np.abs(self.vectors).max(initial=0)), 1.0) * max(float(np.abs(q).max(initial=0)), 1.0)
        exact = largest * max(1, q.shape[1]) < EXACT

        def bound(node: int) -> np.ndarray:
            centre, radius, *_ = self.nodes[node]
            top = q @ centre + norm * radius
            return top + 1e-9 * (np.abs(top) + norm * np.sqrt((centre**2).sum()) + 1)

        first = bound(0)
        heap = [(-float(first.max(initial=-np.inf)), 0, first)] if n else []
        while heap:
            _, node, top = heapq.heappop(heap)
            active = np.flatnonzero(top >= np.maximum(best[:, -1], floor))
            if not len(active):
                continue
            _, _, rows, left, right = self.nodes[node]
            if rows is None:
                for child in (left, right):
                    top = bound(child)
                    heapq.heappush(heap, (-float(top[active].max()), child, top))
                continue
            for lo in range(0, len(rows), 4 * LEAF):
                part = rows[lo : lo + 4 * LEAF]
                if exact:
                    scores = q[active] @ self.vectors[part].astype(float).T
                else:
                    scores = (queries[active].astype(object) @ self.vectors[part].T.astype(object)).astype(np.longdouble)
                scores = np.where(self.ids[part][None] == own[active][:, None], -np.inf, scores)
                scores[scores < floor[active][:, None]] = -np.inf
                every = np.hstack([best[active], scores])
                names = np.hstack([ids[active], np.broadcast_to(self.ids[part], scores.shape)])
                order = np.lexsort((names, -every), axis=1)[:, :k]
                best[active] = np.take_along_axis(every, order, 1)
                ids[active] = np.where(np.isinf(best[active]), -1, np.take_along_axis(names, order, 1))
        return ids, best


def _arrays(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors; of rows that repeat an id the greatest vector counts."""
    order = sorted(range(len(group)), key=lambda i: (group["vec_id"].iat[i], tuple(group["vector"].iat[i])))
    group = group.iloc[order].drop_duplicates("vec_id", keep="last")
    return group["vec_id"].to_numpy(np.int64), np.stack(group["vector"].to_numpy()).astype(np.int64)


def _tree(group: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"shard": group["shard"].iloc[:1], "tree": [pickle.dumps(BallTree(*_arrays(group)), protocol=5)]})


def _block(group: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"block": group["block"].iloc[:1], "queries": [pickle.dumps(_arrays(group), protocol=5)]})


def _search(k: int, with_floor: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                tree, (own, queries) = pickle.loads(row.tree), pickle.loads(row.queries)
                floor = np.full(len(own), -np.inf)
                if with_floor and row.floors is not None:
                    known: dict[int, Any] = {x["query_id"]: x["floor"] for x in row.floors}
                    floor = np.array([known.get(int(x), -np.inf) for x in own], float)
                ids, scores = tree.search(own, queries, k, floor)
                at, rank = np.nonzero(ids >= 0) if (tree.ids >= 0).all() else np.nonzero(~np.isinf(scores))
                yield pd.DataFrame(
                    {"block": row.block, "query_id": own[at], "vec_id": ids[at, rank], "score": scores[at, rank].astype(np.int64)}
                )

    return run


def top_k(vectors: DataFrame, is_query, k: int = 10) -> DataFrame:
    """Return the k best partners of every query row among all other rows.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers; the
    condition ``is_query`` picks the queries.  Returns ``query_id, rank,
    vec_id, score`` with rank from 1; ties go to the smaller ``vec_id``.
    Rows with a null id, a null or empty vector or a null in it take no part.  Vectors
    must have one length.  Rows that repeat an id count once, with the
    greatest vector.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    rows = vectors.where("vec_id is not null and vector is not null and size(vector) > 0 and not exists(vector, x -> x is null)").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"), is_query.alias("asks")
    )
    size = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("queries")).first()
    n_shards, n_blocks = -(-size["n"] // SHARD_ROWS) or 1, -(-size["queries"] // BLOCK_ROWS) or 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    trees = rows.select(deal(n_shards).alias("shard"), "vec_id", "vector").groupBy("shard").applyInPandas(_tree, "shard int, tree binary")
    blocks = rows.where("asks").select(deal(n_blocks).alias("block"), "vec_id", "vector")
    blocks = saved(blocks.groupBy("block").applyInPandas(_block, "block int, queries binary"), "query_blocks")
    trees = saved(trees, "ball_trees")

    # Every block meets every tree; the first one sets the k-th scores that the others must reach.
    meets = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
    opens = F.col("shard") == F.pmod(F.col("block"), F.lit(n_shards))
    result = "block int, query_id long, vec_id long, score long"
    first = saved(
        meets.where(opens).join(trees, "shard").select("block", "tree", "queries").mapInPandas(_search(k, False), result), "first_answers"
    )
    found = first
    if n_shards > 1:
        floors = first.groupBy("block", "query_id").agg(F.min("score").alias("floor"), F.count("*").alias("n")).where(F.col("n") >= k)
        floors = floors.groupBy("block").agg(F.collect_list(F.struct("query_id", "floor")).alias("floors"))  # one block's queries
        others = meets.where(~opens).join(floors, "block", "left").join(trees, "shard")
        found = first.unionByName(others.select("block", "tree", "queries", "floors").mapInPandas(_search(k, True), result))
    # Each query has at most k rows per shard.
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "vec_id"))), 1, k)
    return (
        found.groupBy("query_id")
        .agg(best.alias("best"))
        .select("query_id", F.posexplode("best").alias("place", "hit"))
        .select("query_id", (F.col("place") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.less")).alias("score"))
    )
