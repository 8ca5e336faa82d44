"""Language identification with error-correcting output codes.

Every language has a codeword.  For each bit a binary classifier over letter
trigrams predicts whether the text's language has that bit set, so a few
wrong bits still leave the right codeword nearest.  Decoding weights each
bit's loss by how well its classifier separated each language in training.
A small gap between the two nearest codewords flags the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.hashing import BLOCK_BYTES, row_slices, text_bytes
from basketry.llm.labelled import held_out, training_sample
from basketry.llm.workers import prepare_workers, release_memory

#: Cells of the hashed trigram histogram.
CELLS = 4096
#: Texts that are counted together, at most; each takes CELLS counters however short it is.
ROWS = 128
#: Documents per language that the classifiers are fitted on, at most.
PER_LANGUAGE = 1500
#: Least gap between the two best scores of a text that is not ambiguous.
MARGIN = 0.02
UNKNOWN = "und"


def _letter_codes() -> np.ndarray:
    """A number for each byte: letters without case, bytes of other scripts, 0 for the rest."""
    code = np.zeros(256, np.uint32)
    code[65:91] = code[97:123] = np.arange(1, 27)
    code[128:] = np.arange(27, 155)
    return code


def trigram_profiles(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield runs of rows as their first row and the square roots of their trigram shares.

    Very long texts are counted in blocks, so memory does not follow their length.
    """
    data, offsets = text_bytes(texts)
    code = _letter_codes()
    for i, j in row_slices(offsets, BLOCK_BYTES // 2, ROWS):
        counts = np.zeros((j - i) * CELLS)
        for lo in range(offsets[i], offsets[j], BLOCK_BYTES):
            hi = min(lo + BLOCK_BYTES, offsets[j])
            part = code[data[max(lo - 2, offsets[i]) : hi]]
            if len(part) < 3:
                continue
            hashed = (part[:-2] * np.uint32(40503) + part[1:-1]) * np.uint32(2654435769) + part[2:] * np.uint32(2246822519)
            cells = (hashed >> np.uint32(20)).astype(np.int64)
            ends = np.arange(hi - len(cells), hi)  # where each trigram ends
            inside = (part[:-2] > 0).astype(np.int8) + (part[1:-1] > 0) + (part[2:] > 0) > 1
            row = np.searchsorted(offsets[i : j + 1], ends, side="right") - 1 if j - i > 1 else np.zeros(len(ends), np.int64)
            inside &= ends - 2 >= offsets[i + row]
            counts += np.bincount(row[inside] * CELLS + cells[inside], minlength=len(counts))
        counts = counts.reshape(j - i, CELLS)
        yield i, np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)


def codewords(n: int) -> np.ndarray:
    """Codewords of +1 and -1 for ``n`` languages: rows of a Hadamard matrix, half of whose bits differ pairwise."""
    code = np.ones((1, 1))
    while len(code) < max(8, 2 * n):
        code = np.block([[code, code], [code, -code]])
    return code[1 : n + 1, 1:] if n > 1 else code[1:2, 1:]


@dataclass
class Model:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def scores(self, profiles: np.ndarray) -> np.ndarray:
        """Share of each language, from the weighted loss against its codeword."""
        bits = profiles @ self.weights[:-1] + self.weights[-1]
        loss = np.log1p(np.exp(-4 * bits[:, None, :] * self.codes[None])) * self.trust[None]
        near = np.exp(-3 * (loss.sum(2) - loss.sum(2).min(1, keepdims=True)))
        return near / near.sum(1, keepdims=True)


def fit(profiles: np.ndarray, labels: list[str], ridge: float = 0.5) -> Model:
    """Fit one least-squares classifier per code bit by conjugate gradients.

    Rows are read in slices, so little is held beside them.
    """
    languages = sorted(set(labels))
    codes = codewords(len(languages)).astype(np.float32)
    own = np.array([languages.index(x) for x in labels])
    balance = (len(labels) / (len(languages) * np.bincount(own, minlength=len(languages)))).astype(np.float32)
    slices = [slice(i, i + 256) for i in range(0, len(own), 256)]
    full = lambda rows: np.hstack([profiles[rows], np.ones((len(own[rows]), 1), np.float16)]).astype(np.float32)

    def applied(values: np.ndarray) -> np.ndarray:
        total = ridge * values
        for rows in slices:
            x = full(rows)
            total += x.T @ (balance[own[rows], None] * (x @ values))
        return total

    rest = sum(full(rows).T @ (balance[own[rows], None] * codes[own[rows]]) for rows in slices)
    weights, step, size = np.zeros_like(rest), rest.copy(), (rest**2).sum(0)
    for _ in range(40):
        image = applied(step)
        rate = size / np.maximum((step * image).sum(0), 1e-30)
        weights += rate * step
        rest = rest - rate * image
        size, before = (rest**2).sum(0), size
        step = rest + size / np.maximum(before, 1e-30) * step
    right = np.vstack([(full(rows) @ weights) * codes[own[rows]] > 0 for rows in slices])
    each = np.array([right[own == k].mean(0) for k in range(len(languages))])
    trust = np.maximum(each - 0.5, 0.01)
    return Model(languages, codes, weights, trust / trust.sum(1, keepdims=True))


def train(docs: DataFrame, labels: DataFrame, per_language: int = PER_LANGUAGE) -> Model:
    """Learn from at most ``per_language`` documents of each language, none of them held out."""
    prepare_workers(docs.sparkSession)
    sample = training_sample(docs.select("doc_id", "text"), labels, per_language)

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, part in trigram_profiles(batch.column(0)):
                rows = [x.astype(np.float16).tobytes() for x in part]
                yield pa.RecordBatch.from_arrays([batch.column(1)[i : i + len(part)], pa.array(rows, pa.binary())], ["label", "profile"])

    rows = sample.select("text", F.col("label").cast("string")).mapInArrow(profiles, "label string, profile binary").toArrow()
    if not len(rows):
        return Model([UNKNOWN], codewords(1), np.zeros((CELLS + 1, 7)), np.ones((1, 7)) / 7)
    found = np.empty((len(rows), CELLS), np.float16)
    for k, row in enumerate(rows.column("profile")):
        found[k] = np.frombuffer(row.as_buffer(), np.float16)
    labels = rows.column("label").to_pylist()
    del rows, row
    return fit(found, labels)


def prediction(model: Model, spark: SparkSession) -> Column:
    """The column ``lang_pred, score, ambiguous`` of each row's whole ``text``.

    A null text or one without a letter is ``und`` with score 0 and counts as
    ambiguous.
    """
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(texts: pa.Array, letters: pa.Array) -> pa.Array:
        model = shared.value
        names = pa.array([*model.languages, UNKNOWN])
        best, score, gap = np.zeros(len(texts), np.int64), np.zeros(len(texts)), np.zeros(len(texts))
        for i, part in trigram_profiles(texts):
            shares = model.scores(part)
            top = np.sort(shares, axis=1)
            rows = slice(i, i + len(part))
            best[rows], score[rows] = shares.argmax(1), top[:, -1]
            gap[rows] = top[:, -1] - (top[:, -2] if shares.shape[1] > 1 else 0)
        blank = ~np.array(letters.to_numpy(zero_copy_only=False), bool)
        best[blank], score[blank], gap[blank] = len(model.languages), 0, 0
        release_memory()
        return pa.StructArray.from_arrays(
            [names.take(pa.array(best)), pa.array(score), pa.array(gap < MARGIN)], ["lang_pred", "score", "ambiguous"]
        )

    # taken for non-deterministic, it runs once per text, not once per use of its result
    udf = F.arrow_udf(run, "lang_pred string, score double, ambiguous boolean").asNondeterministic()
    return udf(F.col("text"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))


def document_languages(docs: DataFrame) -> DataFrame:
    """Learn from the ``lang`` column of ``docs`` and predict every row from its text alone.

    Returns ``doc_id, held_out, lang_pred, score, ambiguous``.  Repeated rows
    are predicted each; other columns are ignored.
    """
    model = train(docs, docs.select("doc_id", F.col("lang").alias("label")))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), prediction(model, docs.sparkSession).alias("found"))
    return rows.select("doc_id", held_out().alias("held_out"), "found.*")


def identified_documents(docs: DataFrame) -> DataFrame:
    """Keep the documents whose language is clear; a missing ``lang`` gets the language found."""
    model = train(docs, docs.select("doc_id", F.col("lang").alias("label")))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    found = docs.select(row, prediction(model, docs.sparkSession).alias("found")).where(~F.col("found.ambiguous"))
    lang = F.coalesce("row.lang", "found.lang_pred").alias("lang")
    return found.select(*(lang if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns))
