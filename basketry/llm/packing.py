"""Pack tokenised documents into fixed-length training sequences with little padding.

Documents are cut into pieces of at most one sequence.  Packing then needs
only the histogram of piece lengths: lengths are placed longest first, each
into the shortest pack begun so far, and packs with the same contents are
kept as one pattern with a count.  The n-th piece of a length finally takes
the n-th place that the patterns hold for it.
"""

from __future__ import annotations

import gc
import os
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.llm.storage import saved
from basketry.llm.workers import prepare_workers, tidy

SEQUENCE = 2048
END_OF_TEXT = 1
#: Words that a task remembers, at most.
REMEMBERED = 1_500_000


class WordEncoder:
    """Token ids of texts, for tokenizers that never join text across white space.

    A text is cut at spaces and line ends, and each distinct word is encoded
    once.  The split pattern comes from the tokenizer's own file.
    """

    def __init__(self, path: str) -> None:
        import json

        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        kinds = [x["type"] for x in (spec["normalizer"] or {}).get("normalizers", [])]
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        plain = kinds == ["NFC", "Replace", "Lowercase"] and [x["type"] for x in steps] == ["Split", "ByteLevel"]
        self.pattern = regex.compile(steps[0]["pattern"]["Regex"]) if plain else None
        self.special = [x["content"] for x in spec["added_tokens"]]
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.letters = {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        found = self.parts.get(part)
        if found is None:
            symbols = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
            ids = [t.id for t in self.tokenizer.model.tokenize(symbols)]
            found = struct.pack(f"<{len(ids)}I", *ids)
            self.parts[part] = found
        return found

    def _word(self, word: str) -> bytes:
        if self.pattern is None or ("<" in word and any(x in word for x in self.special)):
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        word = word if word.isascii() else unicodedata.normalize("NFC", word)
        lower = word.lower() if "Σ" not in word and "İ" not in word else "".join(map(str.lower, word))
        if lower.isalpha():  # one run of letters
            return self._part(lower)
        if lower[:-1].isalpha() and lower[-1] in ".,;:!?":
            return self._part(lower[:-1]) + self._part(lower[-1])
        return b"".join(map(self._part, self.pattern.findall(lower)))

    def forget(self) -> None:
        self.words, self.parts = {}, {}

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        if max(len(self.words), len(self.parts)) > REMEMBERED:
            self.forget()
        known, words = self.words, text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            for word in words:
                if word not in known:
                    known[word] = self._word(word)
            return b"".join(map(known.__getitem__, words))


_encoders: dict[str, WordEncoder] = {}


def _cut(path: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoders.setdefault(path, None) or WordEncoder(path)
        _encoders[path] = encoder
        task, seen = TaskContext.get().partitionId(), np.zeros(SEQUENCE + 1, np.int64)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        gc.disable()  # it would walk the millions of remembered words again and again
        try:
            for batch in batches:
                rows = []
                for key, text in zip(batch["doc_id"], batch["text"], strict=True):
                    ids = encoder.encode(text or "") + end
                    for at in range(0, len(ids), 4 * SEQUENCE):
                        piece = ids[at : at + 4 * SEQUENCE]
                        length = len(piece) // 4
                        rows.append((key, at // 4, length, piece, len(ids) // 4, task, seen[length]))
                        seen[length] += 1
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "task", "nth"])
        finally:
            gc.enable()
            encoder.forget()  # the worker lives on and serves other steps

    return tidy(run)


def token_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenise ``doc_id, text`` and cut each document into pieces of at most 2048 ids.

    ``ids`` holds little-endian 32-bit ids; an end-of-text id closes each
    document, so a null or empty text is one piece of one id.  ``task`` and
    ``nth`` number the pieces of a length; write the result before packing it.
    """
    prepare_workers(docs.sparkSession)
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, task long, nth long"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(_cut(tokenizer), schema)


def packing_patterns(counts: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, list[tuple[int, int]]]]:
    """Shortest-pack-first over a length histogram: patterns as a count and their (length, copies) parts."""
    open_packs: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {size - x: [] for x in range(size + 1)}
    free, done = 0, []
    for length in sorted(counts, reverse=True):
        left = counts[length]
        free = max((x for x, packs in open_packs.items() if packs), default=0)
        while left:
            while free >= length and not open_packs[free]:
                free -= 1
            if free < length:
                copies = size // length
                packs, rest = divmod(left, copies)
                if packs:
                    open_packs[size - copies * length].append((packs, [(length, copies)]))
                if rest:
                    open_packs[size - rest * length].append((1, [(length, rest)]))
                break
            count, parts = open_packs[free].pop()
            copies = min(free // length, max(1, left // count))
            used = min(count, left // copies)
            if used < count:
                open_packs[free].append((count - used, parts))
            open_packs[free - copies * length].append((used, [*parts, (length, copies)]))
            left -= used * copies
    for packs in open_packs.values():
        done += packs
    return done


def pack(pieces: DataFrame) -> DataFrame:
    """Give every piece of a written table its ``sequence_id`` and ``offset``.

    Offsets run without gaps from 0.  Other columns pass through, ``task``
    and ``nth`` are used up.
    """
    spark = pieces.sparkSession
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # SEQUENCE rows at most
    places, taken, sequence = [], dict.fromkeys(histogram, 0), 0
    for count, parts in packing_patterns(histogram):
        offset = 0
        for length, copies in parts:
            places.append((length, taken[length], taken[length] + count * copies, sequence, copies, offset))
            taken[length] += count * copies
            offset += length * copies
        sequence += count
    schema = "length long, lo long, hi long, first long, copies long, shift long"
    places = F.broadcast(spark.createDataFrame(places, schema))  # a row per pattern and length
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = pieces.join(counts, ["length", "task"]).withColumn("rank", F.col("before") + F.col("nth"))
    placed = ranked.join(places, "length").where("rank >= lo and rank < hi")
    keep = [c for c in pieces.columns if c not in ("task", "nth")]
    return placed.select(
        *keep,
        F.expr("first + (rank - lo) div copies").alias("sequence_id"),
        F.expr("shift + (rank - lo) % copies * length").alias("offset"),
    )


def packed_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pack whole documents; returns a row per piece with a checksum in place of its ids."""
    pieces = token_pieces(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    packed = pack(saved(pieces, "token_pieces"))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
