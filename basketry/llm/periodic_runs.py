"""Find word sequences that repeat at once several times over, and keep each repeated part once.

A run is a stretch of words that repeats with a smallest period and that no
neighbour extends.  A suffix automaton of the words holds every substring by
the places where it ends.  Its suffix links form a tree; appending word ``i``
recolours the path from that prefix to the root with ``i``, as the access
operation of a link-cut tree does.  Each segment of the path that had one
colour tells the longest ending that stood last at that earlier place.  If it
is at least as long as the distance between the two places, the words repeat,
and length and distance give the run's start and period.

Most texts hold no runs.  Windows of four words that recur closer than a run
of their length allows mark the only places where one can lie, and the
automaton is built for those alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.hashing import hashed_words, row_slices, text_bytes, window_hashes
from basketry.llm.workers import prepare_workers

#: Least words of a run, and least number of times that its period fits in.
LEAST, TIMES = 6, 4
WINDOW = 4
IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
SAME = np.arange(256, dtype=np.uint8)

Run = tuple[int, int, int]


def repetitive_stretches(words: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int]]:
    """Stretches that hold every run, as row, start and end; ``first`` has the word offsets of the rows.

    The windows of a run with period q, but for those in its first q words,
    recur within q words.  So q bounds their distance, and their number bounds q.
    """
    windows = window_hashes(words, WINDOW)
    order = np.argsort(windows, kind="stable")
    again = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
    here, before = order[again + 1], order[again]
    row = np.searchsorted(first, here, side="right") - 1
    inside = (before >= first[row]) & (here + WINDOW <= first[row + 1])
    here, apart = here[inside], (here - before)[inside]
    by_place = np.argsort(here)
    here, apart = here[by_place], apart[by_place]
    while True:
        edges = np.flatnonzero(np.diff(here, prepend=-2) != 1)
        sizes = np.diff(edges, append=len(here))
        longest = (sizes + WINDOW - 1) // (TIMES - 1)
        close = apart <= np.repeat(longest, sizes)
        if close.all():
            break
        here, apart = here[close], apart[close]
    out = []
    for start, size, period in zip(here[edges].tolist(), sizes.tolist(), longest.tolist(), strict=True):
        if size >= LEAST - WINDOW:
            k = int(np.searchsorted(first, start, side="right")) - 1
            out.append((k, max(int(first[k]), start - period), start + size + WINDOW - 1))
    return out


def _automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Length of the longest string and suffix link of each state, and the state of each prefix; state 1 is the empty string."""
    longest, link, steps, prefixes = [0, 0], [0, 0], [{}, {}], []
    last = 1
    for word in words:
        new = len(longest)
        longest.append(longest[last] + 1)
        link.append(1)
        steps.append({})
        state = last
        while state and word not in steps[state]:
            steps[state][word] = new
            state = link[state]
        if state:
            after = steps[state][word]
            if longest[after] == longest[state] + 1:
                link[new] = after
            else:
                copy = len(longest)
                longest.append(longest[state] + 1)
                link.append(link[after])
                steps.append(steps[after].copy())
                while state and steps[state].get(word) == after:
                    steps[state][word] = copy
                    state = link[state]
                link[after] = link[new] = copy
        last = new
        prefixes.append(new)
    return longest, link, prefixes


class Paths:
    """A tree cut into paths of one colour each, every path a splay tree by depth."""

    def __init__(self, parents: list[int]) -> None:
        self.up = parents.copy()
        self.shallow, self.deep = [0] * len(parents), [0] * len(parents)
        self.colour = [-1] * len(parents)  # held at the top of each splay tree

    def _lift(self, x: int) -> None:
        """Bring ``x`` to the top of its splay tree."""
        up, shallow, deep = self.up, self.shallow, self.deep
        while True:
            p = up[x]
            if shallow[p] != x and deep[p] != x or not p:
                return
            g = up[p]
            inner = g and (shallow[g] == p or deep[g] == p)
            for child in ((p, x) if (shallow[g] == p) == (shallow[p] == x) else (x, x)) if inner else (x,):
                top = up[child]
                above = up[top]
                if shallow[top] == child:
                    moved = shallow[top] = deep[child]
                    deep[child] = top
                else:
                    moved = deep[top] = shallow[child]
                    shallow[child] = top
                if moved:
                    up[moved] = top
                up[child], up[top] = above, child
                if above and shallow[above] == top:
                    shallow[above] = child
                elif above and deep[above] == top:
                    deep[above] = child
                else:
                    self.colour[child] = self.colour[top]

    def recolour(self, x: int, colour: int) -> Iterator[tuple[int, int]]:
        """Give the path from ``x`` to the root a new colour; yields the deepest node and old colour of each part."""
        below = 0
        while x:
            self._lift(x)
            old = self.colour[x]
            yield x, old
            if self.deep[x]:
                self.colour[self.deep[x]] = old
            self.deep[x] = below
            self.up[below] = x if below else 0
            below, x = x, self.up[x]
        self.colour[below] = colour


def runs_in(words: list[int]) -> set[Run]:
    """The runs of a list of words as start, length and smallest period."""
    longest, link, prefixes = _automaton(words)
    paths, found = Paths(link), {}
    for i, state in enumerate(prefixes):
        for node, before in paths.recolour(state, i):
            period = i - before
            length = longest[node] + period
            if before >= 0 and length >= LEAST and length >= TIMES * period:
                found[i - length + 1, period] = length
    return {(start, length, period) for (start, period), length in found.items()}


def text_runs(texts: pa.Array) -> Iterator[tuple[int, list[Run]]]:
    """Each row's number and its runs by start, then period."""
    data, offsets = text_bytes(texts)
    for i, j in row_slices(offsets):
        words, first = hashed_words(data, offsets[i : j + 1], IS_WORD, SAME)
        runs: list[set[Run]] = [set() for _ in range(j - i)]
        for k, start, end in repetitive_stretches(words, first):
            lo, hi = int(first[k]), int(first[k + 1])
            for at, length, period in runs_in(words[start:end].tolist()):
                a, b = start + at, start + at + length
                if (a == lo or words[a - 1] != words[a - 1 + period]) and (b == hi or words[b] != words[b - period]):
                    runs[k].add((a - lo, length, period))  # else it goes on outside, and another stretch holds the whole
        for k, found in enumerate(runs):
            yield i + k, sorted(found, key=lambda x: (x[0], x[2]))


def collapsed(text: str, runs: list[Run]) -> str:
    """The words of a text, joined by single spaces, without those that repeat a run's first period."""
    words = text.encode().split()
    if runs:
        gone = np.zeros(len(words), bool)
        for start, length, period in runs:
            gone[start + period : start + length] = True
        words = [w for w, x in zip(words, gone.tolist(), strict=True) if not x]
    return b" ".join(words).decode()


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
    for batch in batches:
        texts, runs = [], []
        for k, found in text_runs(batch.column(1)):
            texts.append(collapsed(batch.column(1)[k].as_py() or "", found))
            runs.append([dict(zip(("start", "length", "period"), x, strict=True)) for x in found])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, kind), pa.array(texts, pa.string())], ["doc_id", "runs", "text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every whole ``text`` and keep the first period of each.

    Returns ``doc_id``, ``runs`` (start, length and period in words, by start,
    then period) and ``text``: the kept words joined by single spaces.  A null
    text counts as empty and has no runs; repeated rows are searched each.
    Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    schema = "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_collapse, schema)
