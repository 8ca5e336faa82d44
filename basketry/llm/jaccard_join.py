"""Groups of documents whose word shingles overlap, found by an exact set-similarity join.

Two sets of size m and n can only reach Jaccard similarity t if they share a
token among the first ``n - ceil(t n) + 1`` tokens of each, in any order that
all sets use.  The join indexes those prefixes, rarest tokens first, and skips
work by set relations on two levels:

* *Index lists.*  A list holds the sets that share a prefix token, ordered by
  size, with the token's position in each.  Sizes and positions bound the
  overlap two sets can still reach, so pairs below the bound are passed over.
* *Answers.*  Near copies have nearly the same answers.  The first pass pairs
  each set only with its next neighbours in each list.  Sets linked that way
  take over each other's links, so of a longer list only pairs from different
  groups are left to compare, and none at all when the list is one group.
  Parity bits of both sets bound how much they differ, which passes over
  most of those pairs as well.

Every pair that may matter is compared on its whole sets; nothing is capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm import sketch
from basketry.llm.components import components, joined
from basketry.llm.hashing import ascii_lower, hashed_words, mix, row_slices, text_bytes, window_hashes
from basketry.llm.storage import saved, without
from basketry.llm.workers import prepare_workers, tidy

#: Similarity as a ratio of integers, so that the bound is exact.
OVER, UNDER = 4, 5
SHINGLE = 5
#: Next neighbours that the first pass pairs a set with in each list.
NEAR = 8
#: Columns of 64 parity bits that describe a set.
PARITY = [f"parity{k}" for k in range(8)]
IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row's number and its sorted distinct shingle hashes.

    With fewer than five words the whole sequence is one shingle; a null text
    or one without words gives an empty set.
    """
    data, offsets = text_bytes(texts)
    fold = ascii_lower()
    for i, j in row_slices(offsets):
        words, first = hashed_words(data, offsets[i : j + 1], IS_WORD, fold)
        windows = window_hashes(words, SHINGLE)
        for k in range(j - i):
            a, b = int(first[k]), int(first[k + 1])
            if b - a >= SHINGLE:
                yield i + k, np.unique(windows[a : b - SHINGLE + 1])
            else:
                yield i + k, window_hashes(words[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def _set_id(tokens: np.ndarray) -> int:
    return int(mix(mix(tokens + np.uint64(len(tokens))).sum(keepdims=True)).view(np.int64)[0])


def _parity(tokens: np.ndarray) -> np.ndarray:
    """Whether each of 512 hash cells holds an odd number of tokens.

    A token that only one of two sets has flips one bit, so sets differ in at
    least as many tokens as bits.
    """
    odd = np.bincount((tokens & np.uint64(64 * len(PARITY) - 1)).astype(np.int64), minlength=64 * len(PARITY)) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


@tidy
def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, and at the end the task's token counts."""
    names = ["doc_id", "n", "set_id", *PARITY, "block", "counts"]
    counts = np.zeros(sketch.CELLS, np.int32)
    for batch in batches:
        sizes, ids = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
        parity = np.zeros((len(PARITY), len(batch)), np.int64)
        for k, tokens in shingle_sets(batch.column(1)):
            sizes[k] = len(tokens)
            if len(tokens):
                ids[k], parity[:, k] = _set_id(tokens), _parity(tokens)
                np.add.at(counts, sketch.cell_of(tokens), 1)
        none = pa.nulls(len(batch), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *map(pa.array, (sizes, ids, *parity)), none, pa.nulls(len(batch), pa.binary())], names
        )
    for block, part in sketch.blocks(counts):
        none = [pa.nulls(1, pa.int64())] * (len(names) - 2)
        yield pa.RecordBatch.from_arrays([*none, pa.array([block], pa.int64()), pa.array([part], pa.binary())], names)


def _prefixes(common):
    """Emit each set's prefix: its tokens by growing corpus count, then by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = common.value
        for batch in batches:
            token, ids, sizes, places = [], [], [], []
            for _, tokens in shingle_sets(batch.column(0)):
                n = len(tokens)
                if not n:
                    continue
                keep = n - (OVER * n + UNDER - 1) // UNDER + 1
                prefix = tokens[np.argsort(counts[sketch.cell_of(tokens)], kind="stable")[:keep]]
                token.append(prefix)
                ids.append(np.full(keep, _set_id(tokens)))
                sizes.append(np.full(keep, n, np.int32))
                places.append(np.arange(keep, dtype=np.int32))
            if token:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(token).view(np.int64)), *(pa.array(np.concatenate(x)) for x in (ids, sizes, places))],
                    ["token", "set_id", "n", "place"],
                )

    return tidy(run)


def _may_reach(n1, p1, n2, p2):
    """Whether sets of sizes n1, n2 that first meet at places p1, p2 can still share enough."""
    best = 1 + np.minimum(n1 - p1, n2 - p2) - 1
    return (UNDER + OVER) * best >= OVER * (n1 + n2)


@tidy
def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair the next neighbours of each list; pass on the lists that hold more sets than that.

    Rows come ordered by token, size and set.  Only the last NEAR + 1 rows
    are carried from batch to batch, whatever the length of a list.
    """
    names = ["token", "set_id", "n", "place", "other"]
    carry = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)]
    sent = np.zeros(0, bool)  # rows already passed on
    last = None
    for batch in batches:
        new = [batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(4)]
        # a set occurs once in a list; exact copies bring the same row again
        same = np.zeros(len(batch), bool)
        same[1:] = (new[0][1:] == new[0][:-1]) & (new[1][1:] == new[1][:-1])
        if len(batch):
            same[0] = last == (new[0][0], new[1][0])
            last = (new[0][-1], new[1][-1])
        old = len(carry[0])
        token, ids, n, place = (np.concatenate((a, b[~same])) for a, b in zip(carry, new, strict=True))
        sent = np.concatenate((sent, np.zeros(len(token) - old, bool)))
        for k in range(1, NEAR + 1):
            a = np.flatnonzero(token[:-k] == token[k:]) if len(token) > k else np.zeros(0, np.int64)
            a = a[a + k >= old]
            a = a[_may_reach(n[a], place[a], n[a + k], place[a + k])]
            if len(a):
                none = pa.nulls(len(a), pa.int64())
                yield pa.RecordBatch.from_arrays([none, pa.array(ids[a]), none, none, pa.array(ids[a + k])], names)
        # a row belongs to a long list if a row NEAR + 1 away, either way, has its token
        far = np.zeros(len(token), bool)
        if len(token) > NEAR + 1:
            long = np.flatnonzero(token[: -NEAR - 1] == token[NEAR + 1 :])
            edge = np.zeros(len(token) + 1, np.int64)
            np.add.at(edge, long, 1)
            np.add.at(edge, long + NEAR + 2, -1)
            far = np.cumsum(edge)[:-1] > 0
        out = np.flatnonzero(far & ~sent)
        if len(out):
            yield pa.RecordBatch.from_arrays([*(pa.array(x[out]) for x in (token, ids, n, place)), pa.nulls(len(out), pa.int64())], names)
        sent |= far
        carry, sent = [x[-NEAR - 1 :] for x in (token, ids, n, place)], sent[-NEAR - 1 :]


def _sets(wanted):
    """Emit the sets whose identifier falls in a marked cell, each once per task at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, seen = wanted.value, set()
        for batch in batches:
            ids, sets, size = [], [], 0
            for _, tokens in shingle_sets(batch.column(0)):
                if not len(tokens):
                    continue
                one = _set_id(tokens)
                if one in seen or not marks[sketch.cell_of(np.array([one]).view(np.uint64))[0]]:
                    continue
                if len(seen) < 1_000_000:  # copies beyond that are dropped by the next step
                    seen.add(one)
                ids.append(one)
                sets.append(tokens.tobytes())
                size += len(sets[-1])
                if size > 1 << 24:
                    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.binary())], ["set_id", "tokens"])
                    ids, sets, size = [], [], 0
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.binary())], ["set_id", "tokens"])

    return tidy(run)


@tidy
def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = np.zeros(len(batch), bool)
        for k, (x, y) in enumerate(zip(batch.column(2), batch.column(3), strict=True)):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.concatenate((x, y))
            both.sort(kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            keep[k] = UNDER * shared >= OVER * (len(x) + len(y) - shared)
        yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(keep)), batch.column(1).filter(pa.array(keep))], ["a", "b"])


def _linked(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep the pairs ``a, b`` whose whole sets are similar enough."""
    spark = texts.sparkSession
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set_id"))
    wanted = spark.sparkContext.broadcast(sketch.marked(ends, "set_id"))
    found = texts.mapInArrow(_sets(wanted), "set_id long, tokens binary")
    sets = saved(found.join(ends.distinct(), "set_id", "left_semi").dropDuplicates(["set_id"]), "sets")
    full = (
        pairs.join(sets.select(F.col("set_id").alias("a"), F.col("tokens").alias("x")), "a")
        .join(sets.select(F.col("set_id").alias("b"), F.col("tokens").alias("y")), "b")
        .select("a", "b", "x", "y")
    )
    return full.mapInArrow(_verified, "a long, b long")


def _undecided(lists: DataFrame, roots: DataFrame) -> DataFrame:
    """The lists that still hold sets of different groups, with each set's group."""
    own = lists.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    own = saved(own, "open_lists")
    split = own.groupBy("token").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo < hi").select("token")
    return saved(own.join(split, "token", "left_semi"), "open_lists")


def similar_groups(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Group documents linked by Jaccard similarity of at least 0.8 on five-word shingles.

    Returns ``key, n_shingles, component_id``: the size of the document's set
    and the smallest key reachable over links, its own included.  Documents
    without words have an empty set and stay alone; a repeated row gives a row
    each time.  Sets are identified by 64-bit hashes.  Other columns are
    ignored.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    schema = ", ".join(f"{c} long" for c in ("doc_id", "n", "set_id", *PARITY, "block")) + ", counts binary"
    described = saved(rows.mapInArrow(_describe, schema), "shingle_counts")
    common = spark.sparkContext.broadcast(sketch.summed(described.where("block is not null")))
    members = described.where("block is null").select("doc_id", "n", "set_id")

    texts = rows.select("text")
    lists = (
        texts.mapInArrow(_prefixes(common), "token long, set_id long, n int, place int")
        .repartition("token")
        .sortWithinPartitions("token", "n", "set_id")
        .mapInArrow(_neighbours, "token long, set_id long, n long, place long, other long")
    )
    lists = saved(lists, "index_lists")
    pair = lambda a, b: [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]
    near = saved(lists.where("other is not null").select(*pair("set_id", "other")).distinct(), "pairs")
    roots = components(_linked(texts, near))

    # Longer lists: only sets of different groups are left to compare.  First each set meets
    # its neighbours in another order, which joins up what the order by size kept apart.
    longer = lists.where("other is null").select("token", "set_id", "n", "place")
    left = _undecided(longer, roots)
    if not left.isEmpty():
        mixed = left.select(longer.columns).repartition("token").sortWithinPartitions("token", F.xxhash64("set_id"), "set_id")
        mixed = mixed.mapInArrow(_neighbours, "token long, set_id long, n long, place long, other long").where("other is not null")
        more = saved(mixed.select(*pair("set_id", "other")).distinct().join(near, ["a", "b"], "left_anti"), "pairs")
        roots, near = joined(roots, _linked(texts, more)), near.unionByName(more)
        left = _undecided(left.select(longer.columns), roots)
        parity = described.where("n > 0").groupBy("set_id").agg(*(F.max(c).alias(c) for c in PARITY))
        left = saved(left.join(parity, "set_id"), "open_lists")
        x, y = left.alias("x"), left.alias("y")
        best = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
        reach = (OVER + UNDER) * best >= OVER * (F.col("x.n") + F.col("y.n"))
        differ = sum(F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in PARITY)
        close = (OVER + UNDER) * differ <= (UNDER - OVER) * (F.col("x.n") + F.col("y.n"))
        rest = x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.root") < F.col("y.root")) & reach & close)
        rest = saved(rest.select(*pair("x.set_id", "y.set_id")).distinct().join(near, ["a", "b"], "left_anti"), "pairs")
        if not rest.isEmpty():
            roots = joined(roots, _linked(texts, rest))

    placed = members.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    placed = placed.withColumn("root", F.when(F.col("n") > 0, F.coalesce("root", "set_id")))
    least = placed.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
    return placed.join(least, "root", "left").select(
        F.col("doc_id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """Keep of each group of near copies the document with the smallest ``doc_id``."""
    return without(docs, similar_groups(docs).where("doc_id <> component_id"))
