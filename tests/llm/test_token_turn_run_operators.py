"""Byte pairs, conversation repair and word runs against plain versions, on small rows with odd ones among them."""

from __future__ import annotations

import heapq
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketry.llm import byte_pairs, dialogue_repair, periodic_runs

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark, texts):
    """Texts with columns whose names the operators use inside."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select("*", *(F.lit(1).alias(c) for c in ("ids", "runs", "decoded")))


def test_tokens_equal_the_tokenizers_library(spark):
    pick = random.Random(4)
    letters = [chr(c) for c in [*range(700), *range(0x300, 0x320), *range(0x370, 0x480), 0x2028, 0x3000, 0xAC00, 0x1100, 0x1161, 0x1F600, 0x212B]]
    texts = ["".join(pick.choice(letters if pick.random() < 0.5 else "abc  'stTHE,.!") for _ in range(pick.choice([1, 3, 8, 30]))) for _ in range(2000)]
    texts += [f"{x}<|endoftext|>{x} <|startoftext|>" for x in texts[:50]]
    texts += [None, "", " \n", "don't we'll 12345 a_b", "y" * 3000, "same same", "same same", " ".join(texts) * 20]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    found = {r["doc_id"]: r for r in byte_pairs.encode_texts(documents(spark, texts), TOKENIZER).collect()}
    for k, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert (found[k]["ids"], found[k]["decoded"]) == (ids, tokenizer.decode(ids, skip_special_tokens=False)), repr(text)[:80]


def test_blocks_of_a_long_text_end_at_white_space(monkeypatch):
    monkeypatch.setattr(byte_pairs, "BLOCK", 50)
    text = " ".join(f"word{i}" for i in range(500))
    blocks = [lot for _, lot in byte_pairs._blocks(byte_pairs.pa.array([text, "next"]))]
    assert len(blocks) > 20
    assert [w for lot in blocks for t in lot for w in t.split()] == [*text.split(), "next"]


def plain_runs(words):
    """All runs by comparing the words with themselves at every distance."""
    found = set()
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            smaller = any(words[start : start + length - p] == words[start + p : start + length] for p in range(1, q))
            if length >= max(6, 4 * q) and not smaller:
                found.add((start, length, q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force(spark):
    pick, texts = random.Random(1), [None, "", " \t", "a", "a a a a a", "a a a a a a"]
    for _ in range(600):
        words = []
        while len(words) < pick.choice([3, 20, 80]):
            part = [pick.choice("abcdé"[: pick.choice([1, 2, 3, 5])]) for _ in range(pick.randint(1, 6))]
            words += part * pick.choice([1, 1, 3, 4, 5, 7]) + part[: pick.randint(0, len(part))]
        texts.append("  ".join(words))
    texts += [" ".join(f"w{i % 700}" for i in range(20_000)), texts[-1]]
    rows = {r["doc_id"]: r for r in periodic_runs.collapse_runs(documents(spark, texts)).collect()}
    for k, text in enumerate(texts[:-2]):
        words = (text or "").split()
        runs = plain_runs(words)
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert [tuple(r) for r in rows[k]["runs"]] == runs
        assert rows[k]["text"] == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert [tuple(r) for r in rows[len(texts) - 2]["runs"]] == [(0, 20_000, 700)]


def cheapest(turns):
    """The least cost and, among its edits, the first as text, by trying all edits in order of cost."""
    follows, heap, best = {"": "us", "s": "u", "u": "a", "a": "u"}, [(0, "", 0, "")], None
    while heap:
        cost, edits, at, last = heapq.heappop(heap)
        if best and cost > best[0]:
            return best
        if at == len(turns) and last in ("", "a"):
            best = min(best or (cost, edits), (cost, edits))
        if edits.count("I") > 3:
            continue
        heapq.heappush(heap, (cost + 3, edits + "I", at, follows[last][0]))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, last))
            if fault not in ("blank", "duplicate"):
                cost += 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + 3, edits + "R", at + 1, follows[last][0]))
                if role in follows[last]:
                    heapq.heappush(heap, (cost, edits + "K", at + 1, role))
    return best


@pytest.mark.parametrize("held", [1, 1 << 20])
def test_edits_are_the_cheapest(monkeypatch, held):
    monkeypatch.setattr(dialogue_repair, "HELD", held)  # with 1, every turn's edits are spilled
    pick = random.Random(2)
    for _ in range(300):
        turns = [(pick.choice("suat "), pick.choice([None, None, None, "blank", "truncated", "duplicate"])) for _ in range(pick.randint(0, 4))]
        repair = dialogue_repair.Repair()
        for turn in turns:
            repair.add(*turn)
        assert repair.result() == cheapest(turns)


def test_conversations_are_repaired(spark):
    # The turns are made up for the test, with faults on purpose.
    rows = [
        (1, 2, "assistant", "Fine."), (1, 1, "user", "How are you?"), (1, 0, "system", "Be kind."),
        (2, 0, "user", "Hello."), (2, 0, "user", "Hello."), (2, 3, "assistant", "Cut of"), (2, 4, "assistant", " "),
        (3, None, None, None), (4, 5, "tool", "Once."), (None, 1, "user", "Whose?"),
    ]
    rows = [(c, t, r, x, 0, 0) for c, t, r, x in rows]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault int, audit int").repartition(3)
    turns = turns.unionByName(spark.range(4000).selectExpr("9 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text", "0 as fault", "0 as audit"))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")  # conversations reach over many batches
    try:
        audits = dialogue_repair.conversation_audits(turns)
        found = {r["conv_id"]: tuple(r)[1:] for r in audits.collect()}
        repaired = {}
        for r in dialogue_repair.repaired_turns(turns, audits).orderBy("conv_id", "place").collect():
            repaired.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert found[2] == (2, 1, 1, 1, 2, 11, "KDKD")
    assert found[3] == (0, 1, 0, 0, 0, 4, "D")
    assert found[4] == (0, 0, 0, 0, 0, 4, "D")
    assert found[None] == (0, 0, 0, 0, 0, 3, "KI")
    assert found[9] == (0, 0, 0, 0, 0, 0, "K" * 4000)
    assert repaired[2] == [("user", "Hello."), ("assistant", "Cut of")]
    assert repaired[None] == [("user", "Whose?"), ("assistant", "")]
    assert len(repaired[9]) == 4000 and 3 not in repaired


def test_empty_tables(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    audits = dialogue_repair.conversation_audits(turns)
    for result in (
        byte_pairs.encode_texts(documents(spark, ["x"]).limit(0), TOKENIZER),
        periodic_runs.collapse_runs(documents(spark, ["x"]).limit(0)),
        audits,
        dialogue_repair.repaired_turns(turns, audits),
    ):
        assert result.count() == 0
