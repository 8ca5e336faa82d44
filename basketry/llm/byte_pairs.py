"""Encode texts with a byte-pair vocabulary, and decode them again.

A piece of text starts as single bytes.  The adjacent pair of lowest rank is
merged, the leftmost first among equals, until no adjacent pair is in the
vocabulary.  A segment tree over the pairs' ranks has the next merge at its
root; a merge changes three leaves, so it costs logarithmic time however long
the piece is.  The trees of many pieces are rows of one array and take their
next merges together.  Each task remembers the words it has encoded.
"""

from __future__ import annotations

import gc
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.workers import prepare_workers

#: Rank of a pair that is not in the vocabulary.
NONE = np.int64(1 << 62)
#: Words that a task remembers, and characters that it encodes at a time, about.
REMEMBERED = 600_000
BLOCK = 1 << 20
#: A word of Latin letters with at most one mark after it; its pieces are known without the tokenizer's own rules.
PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([.,;:!?]?)")
#: Python takes these for white space, tokenizers do not.
SEPARATORS = "\x1c\x1d\x1e\x1f"


class PairEncoder:
    """Ids of texts by a tokenizer file whose pieces never reach across white space."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.rules = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.tokens = [""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, number in (vocabulary | self.special).items():
            self.tokens[number] = token
        # byte-level vocabularies write a byte as itself if it is printable, else as a letter from 256 on
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(sorted({*range(256)} - {*printable}))}
        self.byte_of = {ord(x): b for b, x in letters.items()}
        self.inner = np.array([vocabulary[letters[b]] for b in range(256)])
        self.last = np.array([vocabulary[letters[b] + end] for b in range(256)])
        pairs = [x if isinstance(x, list) else x.split(" ") for x in spec["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs] or [-1])
        self.merged = np.array([vocabulary[a + b] for a, b in pairs] or [0])
        self.rank = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank]
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; an id below 0 pairs with nothing."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.rank[at], NONE)

    def _merge(self, ids: np.ndarray) -> np.ndarray:
        """Merge the pairs of each row; free places hold -1.  The width is a power of two."""
        rows, width = ids.shape
        ids = np.hstack([ids, np.full((rows, 1), -1)])
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (rows, 1))
        before = np.tile(np.arange(-1, width), (rows, 1))
        place = np.arange(width)
        leaf = lambda rank, at: np.where(rank < NONE, rank * width + at, NONE)
        tree = np.full((rows, 2 * width), NONE)
        tree[:, width:] = leaf(self.ranks(ids[:, :-1], ids[:, 1:]), place)
        level = width // 2
        while level:
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
            level //= 2
        flat, live = tree.reshape(-1), np.arange(rows)
        while True:
            live = live[tree[live, 1] < NONE]
            if not len(live):
                return ids[:, :-1]
            rank, at = np.divmod(tree[live, 1], width)
            gone, new = after[live, at], self.merged[rank]
            right, left = after[live, gone], before[live, at]
            left = np.where(left < 0, gone, left)  # the first pair has none before it
            ids[live, at], ids[live, gone] = new, -1
            after[live, at], before[live, right] = right, at
            node = width + np.concatenate([gone, at, left])
            value = np.concatenate([np.full(len(live), NONE), leaf(self.ranks(new, ids[live, right]), at), leaf(self.ranks(ids[live, left], new), left)])
            root = np.tile(live * 2 * width, 3)
            flat[root + node] = value
            while node[0] > 1:
                node >>= 1
                child = root + 2 * node
                flat[root + node] = np.minimum(flat[child], flat[child + 1])

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece as little-endian 32-bit integers."""
        sizes = np.array([len(x) for x in pieces], np.int64)
        starts, data = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(pieces), np.uint8)
        out = [b""] * len(pieces)
        lo = 0
        for width in (1 << k for k in range(1, 64)):
            if lo >= max(sizes, default=0):
                return out
            group = np.flatnonzero((sizes > lo) & (sizes <= width))
            for k in range(0, len(group), step := max(1, (1 << 18) // width)):
                rows = group[k : k + step]
                inside = np.arange(width) < sizes[rows, None]
                at = np.where(inside, starts[rows, None] + np.arange(width), 0)
                ids = np.where(inside, self.inner[data[at]], -1)
                ids[np.arange(len(rows)), sizes[rows] - 1] = self.last[data[starts[rows] + sizes[rows] - 1]]
                ids = self._merge(ids)
                found, counts = ids[ids >= 0].astype("<u4").tobytes(), (ids >= 0).sum(1)
                ends = 4 * np.cumsum(counts)
                for row, a, b in zip(rows.tolist(), (ends - 4 * counts).tolist(), ends.tolist(), strict=True):
                    out[row] = found[a:b]
            lo = width

    def _learn(self, words: Iterable[str]) -> None:
        """Encode words that have not been met."""
        plain, odd = [], []
        for word in words:
            found = PLAIN.fullmatch(word)
            if found:
                plain.append((word, found[1].lower(), found[2]))
            elif any(x in word for x in self.special):
                cut = re.split("(" + "|".join(map(re.escape, self.special)) + ")", word)
                parts = [self.special.get(x, x) for x in cut if x]
                self._learn({x for x in parts if isinstance(x, str)})
                self.words[word] = b"".join([self.words[x] if isinstance(x, str) else x.to_bytes(4, "little") for x in parts])
            else:
                odd.append(word)
        spelled = self._spelled(odd) if odd else {}
        met = {letters for _, letters, _ in plain}.union(".,;:!?", *spelled.values())
        new = list(met - self.pieces.keys())
        self.pieces |= zip(new, self.merge([x.encode() for x in new]), strict=True)
        self.pieces[""] = b""
        for word, letters, mark in plain:
            self.words[word] = self.pieces[letters] + self.pieces[mark]
        for word, parts in spelled.items():
            self.words[word] = b"".join([self.pieces[x] for x in parts])

    def _spelled(self, words: list[str]) -> dict[str, list[str]]:
        """The pieces of each word by the tokenizer's own rules."""
        text = "\n".join(words)
        text = self.rules.normalizer.normalize_str(text) if self.rules.normalizer else text
        ends = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == 32)
        found = self.rules.pre_tokenizer.pre_tokenize_str(text)
        spelled: dict[str, list[str]] = {word: [] for word in words}
        for (piece, _), k in zip(found, np.searchsorted(ends, [at for _, (at, _) in found]).tolist(), strict=True):
            spelled[words[k]].append(bytes(map(self.byte_of.__getitem__, map(ord, piece))).decode())
        return spelled

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        split = [x.split() if not any(c in x for c in SEPARATORS) else re.findall(rf"[\S{SEPARATORS}]+", x) for x in texts]
        if len(self.words) > REMEMBERED:
            self.words, self.pieces = {}, {}
        self._learn(set().union(*split) - self.words.keys())
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


def _blocks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Texts in lots of about BLOCK characters with the number of the first; a longer text comes in blocks that end at white space."""
    lot, size, first = [], 0, 0
    for k, text in enumerate(texts):
        text, at = text.as_py() or "", 0
        while len(text) - at > BLOCK and (cut := re.compile(r"\s").search(text, at + BLOCK)):
            yield k, [text[at : cut.start()]]
            at = cut.start()
        lot.append(text[at:])
        size += len(lot[-1])
        if size > BLOCK:
            yield first, lot
            lot, size, first = [], 0, k + 1
    yield first, lot


def decoded(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The tokens of each row's ids, joined by a space as for a tokenizer without a decoder."""
    words = pa.LargeListArray.from_arrays(ids.offsets.cast(pa.int64()), tokens.take(ids.values))
    return pc.binary_join(words, pa.scalar(" ", tokens.type))


def _round_trip(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PairEncoder(path)
        tokens = pa.array(encoder.tokens, pa.large_string())
        gc.disable()  # it would walk the remembered words again and again
        try:
            for batch in batches:
                found: list[list[bytes]] = [[] for _ in range(len(batch))]
                for first, lot in _blocks(batch.column(1)):
                    for k, ids in enumerate(encoder.encode(lot), first):
                        found[k].append(ids)
                rows = [b"".join(x) for x in found]
                values = pa.array(np.frombuffer(b"".join(rows), "<i4"))
                offsets = np.cumsum([0, *(len(x) // 4 for x in rows)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), values)
                yield pa.RecordBatch.from_arrays([batch.column(0), ids, decoded(ids, tokens).cast(pa.string())], ["doc_id", "ids", "decoded"])
        finally:
            gc.enable()

    return run


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every whole ``text`` with the tokenizer file, and decode its ids.

    Returns ``doc_id, ids, decoded``.  A null text counts as empty and has no
    ids; repeated rows are encoded each.  Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_round_trip(tokenizer), "doc_id long, ids array<int>, decoded string")
