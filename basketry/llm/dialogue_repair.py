"""Repair conversations so that user and assistant take turns, with the cheapest edits.

A sound conversation may open with a system turn and then alternates between
user and assistant, the assistant last.  Turns can be kept, given the other
role or deleted, and empty ones inserted.  Conversations are dealt out by
their identifier and sorted by turn, so a task reads them as a stream.  It
carries from batch to batch what the cheapest edits so far cost for each way
a conversation can stand: not begun, or after a system, user or assistant
turn.  For each turn four bytes tell how each of these was reached.  Giant
conversations spill them to disk; no text is held.  A second stream applies
the edits.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.llm.workers import prepare_workers

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: The ways a conversation can stand, by its last role; the role that must follow, and where each role leads.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
LEGAL = {"su", "ua", "au"}
#: Edits of one turn, each with the insertion before it; inserting after a deletion is the same and sorts first.
EDITS = ("D", "IK", "IR", "K", "R")
UNREACHED = 255
#: Turns whose edits are held in memory.
HELD = 1 << 20
BLANK, DUPLICATE, CUT = "blank", "duplicate", "truncated"
SPACE = r"\x20\x09-\x0D"


def _accepts(state: int, initial: str) -> bool:
    return NEXT[state][0] == initial or (state == START and initial == "s")


@lru_cache(maxsize=None)
def _step(costs: tuple[int | None, ...], ranks: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple, tuple, int, bytes]:
    """Costs, ranks, what was taken off all costs, and the way to each state, after one more turn.

    Ranks order the edits so far of all states as text.  None of them begins
    another: each has one letter other than I for each turn, and ends with one.
    Costs are relative to the least, so few different arguments occur.
    """
    best: dict[int, tuple[int, int, str, int]] = {}
    for state, cost in enumerate(costs):
        if cost is None:
            continue
        ways = [("D", DELETE, state)]
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED if fault == CUT else 0
            for before, paid, at in (("", 0, state), ("I", INSERT, AFTER[NEXT[state][0]])):
                ways.append((before + "R", paid + REROLE + extra, AFTER[NEXT[at][0]]))
                if _accepts(at, initial):
                    ways.append((before + "K", paid + extra, AFTER[initial]))
        for letters, paid, to in ways:
            way = (cost + paid, ranks[state], letters, state)
            best[to] = min(best.get(to, way), way)
    least = min(way[0] for way in best.values())
    order = sorted(best, key=lambda to: best[to][1:3])
    after = tuple(best[to][0] - least if to in best else None for to in range(4))
    back = bytes(best[to][3] * len(EDITS) + EDITS.index(best[to][2]) if to in best else UNREACHED for to in range(4))
    return after, tuple(order.index(to) if to in best else 0 for to in range(4)), least, back


class Repair:
    """The cheapest edits of one conversation, whose turns are added one by one."""

    def __init__(self) -> None:
        self.costs, self.ranks, self.paid = (0, None, None, None), (0, 0, 0, 0), 0
        self.back, self.file = bytearray(), None

    def add(self, initial: str, fault: str | None) -> None:
        self.costs, self.ranks, paid, back = _step(self.costs, self.ranks, initial, fault)
        self.paid += paid
        self.back += back
        if len(self.back) >= 4 * HELD:
            self.file = self.file or tempfile.TemporaryFile()  # goes with the task
            self.file.write(self.back)
            self.back = bytearray()

    def _backwards(self) -> Iterator[bytearray | bytes]:
        yield self.back
        if self.file:
            for at in range(self.file.tell() - 4 * HELD, -1, -4 * HELD):
                self.file.seek(at)
                yield self.file.read(4 * HELD)
            self.file.close()

    def result(self) -> tuple[int, str]:
        """The cost and the edits' initials in order."""
        closing = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
        ends = [(c + INSERT * len(closing[s]), self.ranks[s], s) for s, c in enumerate(self.costs) if c is not None]
        cost, _, state = min(ends)
        parts = [closing[state]]
        for block in self._backwards():
            for at in range(len(block) - 4, -1, -4):
                state, edit = divmod(block[at + state], len(EDITS))
                parts.append(EDITS[edit])
        return self.paid + cost, "".join(reversed(parts))


def _ordered(rows: DataFrame) -> DataFrame:
    """Turns in order in the task that has their conversation, each with its first fault."""
    turns = rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())  # lies within the conversation's task
    fault = (
        F.when(~F.col("text").rlike(f"[^{SPACE}]"), BLANK)
        .when(F.row_number().over(same) > 1, DUPLICATE)
        .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), CUT)
    )
    return turns.repartition("conv_id").withColumn("fault", fault)


SUMMARY = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in SUMMARY.split(", ")]
    schema = pa.schema([(n, pa.string() if n == "audit" else pa.int64()) for n in names])
    current, repair, seen, out = None, None, {}, []

    def closed() -> dict:
        cost, audit = repair.result()
        gaps = seen["last"] - seen["first"] + 1 - seen["turns"] if seen["turns"] else 0
        return {"conv_id": current, "gaps": gaps, "cost": cost, "audit": audit} | {n: seen[n] for n in names[2:6]}

    for batch in batches:
        for key, turn, initial, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if repair is None or key != current:
                if repair:
                    out.append(closed())
                current, repair = key, Repair()
                seen = {"first": turn, "last": None, "turns": 0, "before": None} | dict.fromkeys(names[2:6], 0)
            if turn is not None and turn != seen["last"]:
                seen["first"] = turn if seen["last"] is None else seen["first"]
                seen["last"], seen["turns"] = turn, seen["turns"] + 1
            if fault:
                seen[fault] += 1
            seen["illegal"] += seen["before"] is not None and seen["before"] + initial not in LEGAL
            seen["before"] = initial
            repair.add(initial, fault)
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)
            out = []
    if repair:
        yield pa.RecordBatch.from_pylist([closed()], schema)


def conversation_audits(rows: DataFrame) -> DataFrame:
    """The faults of every conversation and its cheapest edits.

    ``rows`` has ``conv_id, turn, role, text``.  Returns per ``conv_id`` how
    many turns are missing between the first and the last (``gaps``), how many
    are ``blank``, ``duplicate`` (role and text stood earlier) or
    ``truncated`` (the last character is no full stop, question or exclamation
    mark), each turn by its first fault, how many neighbours have ``illegal``
    roles, and ``cost`` and initials (``audit``) of the edits: keep, rerole,
    delete, insert.  Blank and duplicate turns must be deleted.

    Null roles and texts count as one space, rows without a turn come first,
    and rows of the same turn are ordered by role and text.  Rows with a null
    ``conv_id`` form one conversation.  Other columns are ignored.
    """
    prepare_workers(rows.sparkSession)
    turns = _ordered(rows).sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.substring("role", 1, 1), "fault")
    return turns.mapInArrow(_audit, SUMMARY)


REPAIRED = "conv_id long, place long, role string, text string, edit string, digest string"


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's first row has its edits; the others are its turns."""
    schema = pa.schema([(x.split()[0], pa.int64() if x.endswith("long") else pa.string()) for x in REPAIRED.split(", ")])
    key, edits, at, place, before, digest, out = None, "", 0, 0, START, None, []

    def put(role: str, text: str, edit: str) -> None:
        nonlocal place, before
        digest.update(("\n" if place else "").encode() + f"{role}:{text}".encode())
        out.append({"conv_id": key, "place": place, "role": role, "text": text, "edit": edit, "digest": digest.hexdigest()})
        place, before = place + 1, AFTER[role[0]]

    def insertions() -> None:
        nonlocal at
        while edits[at : at + 1] == "I":
            put(NEXT[before], "", "I")
            at += 1

    for batch in batches:
        for conv_id, audit, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if audit is not None:
                insertions()  # at the end of the conversation before
                key, edits, at, place, before, digest = conv_id, audit, 0, 0, START, hashlib.sha256()
                continue
            insertions()
            edit, at = edits[at], at + 1
            if edit != "D":
                put(NEXT[before] if edit == "R" else role, text, edit)
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)
            out.clear()
    insertions()
    yield pa.RecordBatch.from_pylist(out, schema)


def repaired_turns(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of every conversation after the edits of ``conversation_audits`` over the same rows.

    Returns ``conv_id``, ``place`` from 0, ``role``, ``text``, the ``edit``
    that made the turn, and a SHA-256 ``digest`` of the conversation so far:
    its turns as ``role:text``, joined by line ends.  A conversation of which
    nothing is left has no rows.
    """
    prepare_workers(rows.sparkSession)
    turns = rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    both = audits.select("conv_id", "audit").unionByName(turns, allowMissingColumns=True)
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "text")
    return both.select(F.col("conv_id").cast("long"), "audit", "role", "text").mapInArrow(_apply, REPAIRED)
