"""Document quality from a factorisation machine.

Inputs are hashed words, structure statistics cut into ranges, and the
stored length.  Besides a weight, each input has a short vector, and the dot
product of two vectors weighs the pair.  The sum over all pairs equals half
of (square of the summed vectors minus sum of the squared vectors), so a
document is scored in time linear in its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.hashing import ascii_lower, hashed_words, row_slices, text_bytes
from basketry.llm.labelled import held_out, training_sample
from basketry.llm.workers import prepare_workers

#: Cells of the hashed words, and length of the pair vectors.
WORDS, RANK = 1024, 6
#: Documents per class that the machine is fitted on, at most.
PER_CLASS = 4000
#: Score from which a document counts as good.
THRESHOLD = 0.3
BINS = 8
IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
LETTER, UPPER, DIGIT, SPACE, OTHER = range(5)
STATS = 9


def _byte_kinds() -> np.ndarray:
    kind = np.full(256, OTHER)
    kind[[*range(97, 123), *range(128, 256)]] = LETTER
    kind[65:91] = UPPER
    kind[48:58] = DIGIT
    kind[~IS_WORD] = SPACE
    return kind


def document_inputs(texts: pa.Array, lengths: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield runs of rows as first row, word shares by cell, and structure statistics."""
    data, offsets = text_bytes(texts)
    kinds, fold = _byte_kinds(), ascii_lower()
    for i, j in row_slices(offsets, 1 << 20, 1024):
        rows, own = j - i, offsets[i : j + 1]
        words, first = hashed_words(data, own, IS_WORD, fold)
        count = np.diff(first)
        row = np.repeat(np.arange(rows), count)
        cells = np.bincount(row * WORDS + (words % np.uint64(WORDS)).astype(np.int64), minlength=rows * WORDS).reshape(rows, WORDS)
        shares = cells / np.maximum(count, 1)[:, None]
        by_kind = np.zeros((rows, 5))
        for k in range(rows):
            for lo in range(own[k], own[k + 1], 1 << 22):
                by_kind[k] += np.bincount(kinds[data[lo : min(lo + (1 << 22), own[k + 1])]], minlength=5)
        distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(first[:-1], first[1:], strict=True)])
        size = np.maximum(np.diff(own), 1)
        stats = np.column_stack(
            [
                by_kind / size[:, None],
                np.log1p(count),
                size / np.maximum(count, 1),
                distinct / np.maximum(count, 1),
                np.log1p(np.maximum(np.nan_to_num(lengths[i:j], nan=0.0), 0)),
            ]
        )
        yield i, shares.astype(np.float32), stats


@dataclass
class Model:
    edges: np.ndarray
    bias: float
    weight: np.ndarray
    pair: np.ndarray

    def inputs(self, shares: np.ndarray, stats: np.ndarray) -> np.ndarray:
        """Word shares on a common scale, and a one for the range of each statistic."""
        bins = np.column_stack([np.searchsorted(self.edges[k], stats[:, k], side="right") for k in range(STATS)])
        hot = np.zeros((len(stats), STATS * BINS), np.float32)
        hot[np.arange(len(stats))[:, None], bins + np.arange(STATS) * BINS] = 1
        norm = np.sqrt((shares**2).sum(1, keepdims=True))
        return np.hstack([shares / np.maximum(norm, 1e-9), hot])

    def raw(self, x: np.ndarray) -> np.ndarray:
        """Linear part plus all pairs, by the sum-of-squares identity."""
        pair = self.pair.astype(np.float32)
        return self.bias + x @ self.weight.astype(np.float32) + 0.5 * ((x @ pair) ** 2 - x**2 @ pair**2).sum(1)

    def scores(self, shares: np.ndarray, stats: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(self.inputs(shares, stats)), -30, 30)))


def fit(shares: np.ndarray, stats: np.ndarray, labels: np.ndarray, weights: np.ndarray, rounds: int = 150, seed: int = 7) -> Model:
    """Fit by full-batch Adam on the weighted logistic loss."""
    random = np.random.default_rng(seed)
    edges = np.quantile(stats, np.arange(1, BINS) / BINS, axis=0).T
    width = WORDS + STATS * BINS
    rate = float(np.clip((weights * labels).sum() / weights.sum(), 0.01, 0.99))
    model = Model(edges, np.log(rate / (1 - rate)), np.zeros(width), random.normal(0, 0.05, (width, RANK)))
    x = model.inputs(shares, stats)
    square = x**2
    state = [(np.zeros_like(p), np.zeros_like(p)) for p in (np.zeros(1), model.weight, model.pair)]
    weights = weights / weights.sum()
    for step in range(1, rounds + 1):
        pair, weight = model.pair.astype(np.float32), model.weight.astype(np.float32)
        total = x @ pair
        out = model.bias + x @ weight + 0.5 * (total**2 - square @ pair**2).sum(1)
        error = (weights * (1 / (1 + np.exp(-np.clip(out, -30, 30))) - labels)).astype(np.float32)
        slopes = [
            np.array([error.sum()]),
            x.T @ error + 1e-4 * model.weight,
            x.T @ (error[:, None] * total) - (square.T @ error)[:, None] * model.pair + 1e-3 * model.pair,
        ]
        moves = []
        for (mean, spread), slope in zip(state, slopes, strict=True):
            mean += 0.1 * (slope - mean)
            spread += 0.01 * (slope**2 - spread)
            moves.append(0.03 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8))
        model.bias -= float(moves[0][0])
        model.weight -= moves[1]
        model.pair -= moves[2]
    return model


def _lengths(docs: DataFrame):
    return F.col("n_chars").cast("double") if "n_chars" in docs.columns else F.lit(None).cast("double")


def train(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> Model | None:
    """Learn from at most ``per_class`` labelled documents of each class, weighted back to the classes' shares."""
    prepare_workers(docs.sparkSession)
    known = labels.where(F.col("label").isin(0, 1))
    counts = {r["label"]: r["count"] for r in known.where(~held_out()).groupBy("label").count().collect()}
    sample = training_sample(docs.select("doc_id", "text", _lengths(docs).alias("n_chars")), known, per_class)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(1).to_numpy(zero_copy_only=False).astype(float)
            for i, shares, stats in document_inputs(batch.column(0), lengths):
                rows = [a.astype("<f4").tobytes() + b.astype("<f4").tobytes() for a, b in zip(shares, stats, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(2)[i : i + len(rows)], pa.array(rows, pa.binary())], ["label", "inputs"])

    rows = sample.select("text", "n_chars", F.col("label").cast("long")).mapInArrow(run, "label long, inputs binary").toArrow()
    if not len(rows):
        return None
    x, y = np.empty((len(rows), WORDS + STATS), np.float32), rows.column("label").to_numpy().astype(float)
    for k, row in enumerate(rows.column("inputs")):
        x[k] = np.frombuffer(row.as_buffer(), "<f4")
    share = {k: n / max(1, (y == k).sum()) for k, n in counts.items()}
    return fit(x[:, :WORDS], x[:, WORDS:].astype(float), y, np.array([share[int(k)] for k in y]))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text of ``docs``: ``doc_id, held_out, score, predicted``.

    ``labels`` has ``doc_id, label`` with 1 for good documents.  Labels,
    language, source and identifier are no inputs.  Null and empty texts are
    scored as texts without words; without any label every score is 0.5.
    """
    model = train(docs, labels)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.full(len(batch), 0.5)
            if shared.value:
                lengths = batch.column(2).to_numpy(zero_copy_only=False).astype(float)
                for i, shares, stats in document_inputs(batch.column(1), lengths):
                    score[i : i + len(stats)] = shared.value.scores(shares, stats)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", _lengths(docs))
    scored = rows.mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
