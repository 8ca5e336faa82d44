"""Fixed-size count tables over hashed keys, summed by Spark."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cells of a table; its size does not depend on the data.
CELLS = 1 << 21
BLOCK = 1 << 16
#: Lowest of the 21 bits of a hashed key that name its cell, and of those that name a second one.
FIRST, SECOND = 43, 22


def cell_of(keys: np.ndarray, low: int = FIRST) -> np.ndarray:
    return ((keys >> np.uint64(low)) & np.uint64(CELLS - 1)).astype(np.int64)


def marked(keys: DataFrame, column: str, lows: tuple[int, ...] = (FIRST,)) -> np.ndarray:
    """Mark the cells that hold a key of ``column``; null keys mark none.

    Spark's bitmap functions do it without Python workers, and the driver
    gets at most 64 rows of 4 KB.
    """
    cell = F.explode(F.array(*(F.shiftrightunsigned(column, low).bitwiseAND(F.lit(CELLS - 1)) + 1 for low in lows)))
    cells = keys.where(F.col(column).isNotNull()).select(cell.alias("cell"))
    bits = cells.groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")
    )
    marks = np.zeros(CELLS, bool)
    for row in bits.collect():
        part = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
        marks[(row["bucket"] - 1) * len(part) : row["bucket"] * len(part)] = part
    return marks


def blocks(counts: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """The non-empty blocks of one task's counts."""
    for k in range(0, CELLS, BLOCK):
        part = counts[k : k + BLOCK]
        if part.any():
            yield k // BLOCK, part.astype("<i4").tobytes()


def _summed(group: pd.DataFrame) -> pd.DataFrame:
    total = np.zeros(BLOCK, np.int64)
    for x in group["counts"]:
        total += np.frombuffer(x, "<i8")
    return pd.DataFrame({"block": group["block"].iloc[:1], "counts": [total.tobytes()]})


def _partly_summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch["block"], batch["counts"], strict=True):
            if block not in totals:
                totals[block] = np.zeros(BLOCK, np.int64)
            totals[block] += np.frombuffer(counts, "<i4")
    yield pd.DataFrame({"block": list(totals), "counts": [x.tobytes() for x in totals.values()]}).astype({"block": "int64"})


def summed(parts: DataFrame) -> np.ndarray:
    """Sum the blocks (columns ``block`` and ``counts``) of all tasks into one table of CELLS counts.

    At most 32 tasks stream through the parts first, so the last step sees at
    most 32 rows per block however many tasks wrote them.  The driver gets
    CELLS counts, 16 MB, in one job.
    """
    schema = "block long, counts binary"
    parts = parts.select("block", "counts").coalesce(32).mapInPandas(_partly_summed, schema)
    total = np.zeros(CELLS, np.int64)
    for row in parts.groupBy("block").applyInPandas(_summed, schema).collect():
        total[row["block"] * BLOCK : (row["block"] + 1) * BLOCK] = np.frombuffer(row["counts"], "<i8")
    return total
