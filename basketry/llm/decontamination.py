"""Find documents that quote benchmark questions, with other numbers, names or units too.

Both sides become templates: each number, name and unit of measure turns into
a typed placeholder, and windows of successive template words are joined by
hash.  Windows of the words as they are join too, so a copy word for word
matches however many numbers it holds.  Windows that match at one alignment must then fill the slots alike: a
name or unit of the question stands for one name or unit of the document
throughout, and the reverse.  Numbers are the parameters and may differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm import sketch
from basketry.llm.hashing import ascii_lower, row_slices, span_hashes, text_bytes, window_hashes, word_spans
from basketry.llm.storage import saved, without
from basketry.llm.workers import prepare_workers, tidy

WINDOW = 8
#: Share of a question's words that must lie in matching windows.
COVERED = 0.5
#: Windows of the benchmark that a broadcast join may hold; beyond it both sides are shuffled.
BROADCAST_ROWS = 200_000

#: Units of measure, as whole lower-case words.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles g kg mg gram grams kilogram kilograms ton tons ounce ounces "
    "pound pounds ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week "
    "weeks month months year years cent cents dollar dollars euro euros percent degrees watt watts volt volts"
).split()
#: Words that often open a sentence and are no names.
NO_NAMES = (
    "a about after all although an and another are as at because before both but by calculate can choose compute consider did do does during "
    "each every explain find first for from given has have he her here his how i if in is it its last let many more most my next no not now of "
    "on one only or other our over she simplify since so solve some suppose that the their then there these they this those though three to "
    "two under until was we were what when where whether which while who whom whose why with write yes you your"
).split()

IS_WORD = np.zeros(256, bool)
IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
ENDS_SENTENCE = np.zeros(256, bool)
ENDS_SENTENCE[list(b".!?\n")] = True
NUMBER, NAME, UNIT, OPENING = (np.uint64(x) for x in (1, 2, 3, 4))
#: A slot value holds its kind in the lowest bits and the word in the others.
KIND_BITS = 3


def _listed(words: list[str]) -> np.ndarray:
    data, offsets = text_bytes(pa.array([" ".join(words)]))
    return np.sort(span_hashes(data, *word_spans(data, offsets, IS_WORD), ascii_lower()))


def _among(words: np.ndarray, listed: np.ndarray) -> np.ndarray:
    return listed[np.minimum(np.searchsorted(listed, words), len(listed) - 1)] == words


def typed_words(data: np.ndarray, offsets: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the words of some rows, the kind of each (0 for a plain word) and the rows' word offsets.

    A number starts with a digit.  A name starts with a capital inside a
    sentence; a capital that opens one may be a name or not.  A unit is a word
    of ``UNITS`` right after a number.
    """
    starts, ends = word_spans(data, offsets, IS_WORD)
    first = np.searchsorted(starts, offsets)
    words = span_hashes(data, starts, ends, ascii_lower())
    if not len(words):
        return words, words, first
    lead, second = data[starts], data[np.minimum(starts + 1, len(data) - 1)]
    number = (lead >= 48) & (lead <= 57)
    capital = ((lead >= 65) & (lead <= 90)) | ((lead == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    stops = np.concatenate(([0], np.cumsum(ENDS_SENTENCE[data[offsets[0] : offsets[-1]]])))
    opens = np.ones(len(words), bool)
    opens[1:] = stops[starts[1:] - offsets[0]] > stops[ends[:-1] - offsets[0]]
    opens[first[:-1][first[:-1] < len(words)]] = True
    after_number = np.concatenate(([False], number[:-1]))
    unit = after_number & _among(words, units)
    return words, np.select([number, unit, capital & opens, capital], [NUMBER, UNIT, OPENING, NAME], np.uint64(0)), first


def _forms(words: np.ndarray, kinds: np.ndarray, no_names: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield window hashes of each form of the words, which of them no earlier form has, and which tell enough to search for them.

    The forms are the words as they are; the template by place, in which only
    capitals inside a sentence are names; and the template by word, in which a
    capital is a name wherever it stands unless it is in ``NO_NAMES``.
    """

    def plain(form: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(form == words)))
        return total[size:] - total[:-size]

    capital = (kinds == NAME) | (kinds == OPENING)
    by_place = np.where((kinds > 0) & (kinds != OPENING), kinds, words)
    by_word = np.where(capital, np.where(_among(words, no_names), words, NAME), by_place)
    exact, placed, typed = (window_hashes(x, size) for x in (words, by_place, by_word))
    every = np.ones(len(exact), bool)
    yield exact, every, every
    yield placed, placed != exact, 2 * plain(by_place) > size
    # Half of a full window is enough here, as short sentences hold a name each.
    yield typed, (typed != exact) & (typed != placed), 2 * plain(by_word) > min(size, WINDOW - 1)


def _windows(marks=None, sizes=None):
    """Emit windows of the words as they are and of the template: all of them, or those whose hash falls in marked cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, no_names = _listed(UNITS), _listed(NO_NAMES)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for i, j in row_slices(offsets):
                words, kinds, first = typed_words(data, offsets[i : j + 1], units)
                slots = np.where(kinds > 0, (words << np.uint64(KIND_BITS)) | kinds, np.uint64(0))
                counts = np.diff(first)
                row_of = np.repeat(np.arange(i, j), counts)
                for size in sizes.value if sizes else sorted({min(WINDOW, int(x)) for x in counts} - {0}):
                    inside = row_of[: max(0, len(words) - size + 1)] == row_of[size - 1 :]
                    if marks is None:
                        inside &= np.minimum(counts, WINDOW)[row_of[: len(inside)] - i] == size
                    for form, new, telling in _forms(words, kinds, no_names, size):
                        if marks is None:
                            ok = inside & new & telling
                        else:  # the questions' windows tell enough
                            ok = inside & new & marks.value[sketch.cell_of(form)] & marks.value[sketch.cell_of(form, sketch.SECOND)]
                        at = np.flatnonzero(ok)
                        if not len(at):
                            continue
                        rows = row_of[at]
                        filled = slots[at[:, None] + np.arange(size)].view(np.int64)
                        yield pa.RecordBatch.from_arrays(
                            [
                                batch.column(0).take(pa.array(rows)),
                                pa.array(form[at].view(np.int64)),
                                pa.array(at - first[rows - i]),
                                pa.array(np.full(len(at), size)),
                                pa.array(counts[rows - i]),
                                pa.ListArray.from_arrays(np.arange(0, filled.size + 1, size, dtype=np.int32), filled.ravel()),
                            ],
                            ["id", "hash", "place", "size", "n_words", "slots"],
                        )

    return tidy(run)


SCHEMA = "id long, hash long, place long, size long, n_words long, slots array<long>"


def leaked_questions(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return a row for each document and benchmark question that the document holds.

    Takes ``doc_id, text`` and ``item_id, text``.  Returns ``doc_id, item_id,
    covered_words, item_words, same_numbers``.  A question counts as leaked
    when at least half of its words lie in matching windows whose slots agree.
    Questions under eight words match as one window.  A window with
    placeholders for half of its words or more matches only word for word.
    A name that opens a sentence may be any other name, also one that stands
    for another elsewhere.  Case and punctuation do not count.  Null and empty texts hold nothing;
    repeated rows count once.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    asked = benchmark.select(F.col("item_id").cast("long").alias("id"), "text").where("id is not null and text is not null")
    windows = saved(asked.mapInArrow(_windows(), SCHEMA), "question_windows")
    asked = windows.distinct()
    marks = spark.sparkContext.broadcast(sketch.marked(windows, "hash", (sketch.FIRST, sketch.SECOND)))
    sizes = spark.sparkContext.broadcast([r[0] for r in windows.select("size").distinct().collect()])  # WINDOW values at most
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null")
    found = texts.mapInArrow(_windows(marks, sizes), SCHEMA).select(
        F.col("id").alias("doc_id"), "hash", F.col("place").alias("doc_place"), F.col("slots").alias("doc_slots")
    )
    asked = asked.withColumnRenamed("id", "item_id")
    if asked.count() <= BROADCAST_ROWS:
        asked = F.broadcast(asked)
    # One row per slot pair of an alignment; an alignment has no more windows than its question.
    pairs = F.filter(F.arrays_zip("slots", "doc_slots"), lambda s: (s["slots"] != 0) & (s["doc_slots"] != 0))
    aligned = (
        found.join(asked, "hash")
        .groupBy("doc_id", "item_id", "n_words", (F.col("doc_place") - F.col("place")).alias("shift"))
        .agg(
            F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"),
            F.array_distinct(F.flatten(F.collect_set(F.expr("sequence(place, place + size - 1)")))).alias("words"),
        )
    )
    kind = lambda x: x.bitwiseAND(F.lit((1 << KIND_BITS) - 1))
    held = lambda x: kind(x).isin(int(NAME), int(UNIT))
    fixed = F.filter("pairs", lambda s: held(s["slots"]) & held(s["doc_slots"]))
    one = lambda side: F.size(F.array_distinct(F.transform(fixed, lambda s: s[side]))) == F.size(fixed)
    return (
        aligned.where(one("slots") & one("doc_slots"))
        .withColumn("same", F.forall("pairs", lambda s: F.shiftright(s["slots"], KIND_BITS) == F.shiftright(s["doc_slots"], KIND_BITS)))
        .groupBy("doc_id", "item_id", "n_words")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set("words")))).cast("long").alias("covered_words"),
            F.bool_and("same").alias("same_numbers"),
        )
        .where(F.col("covered_words") >= COVERED * F.col("n_words"))
        .select("doc_id", "item_id", "covered_words", F.col("n_words").alias("item_words"), "same_numbers")
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents that hold a benchmark question."""
    return without(docs, leaked_questions(docs, benchmark))
