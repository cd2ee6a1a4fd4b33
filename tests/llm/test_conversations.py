"""Conversation repair against a search of all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import numpy as np

from amlwatch.llm import conversations

SHAPE = re.compile(r"(s?(ua)+)?")


def cheapest(codes):
    """Cost and audit by trying every sequence of edits, with up to two insertions in each gap."""
    found = []

    def go(i, roles, cost, audit):
        if cost > 5 * len(codes) + 10:
            return
        if i == len(codes):
            for more in range(3):
                for added in product("ua", repeat=more):
                    if SHAPE.fullmatch(roles + "".join(added)):
                        found.append((cost + 5 * more, audit + "I" * more))
            return
        initial, fault = conversations.INITIALS[codes[i] % 4], conversations.FAULTS[codes[i] // 4]
        for more in range(2):
            for added in product("ua", repeat=more):
                before, paid, letters = roles + "".join(added), cost + 5 * more, audit + "I" * more
                go(i + 1, before, paid + 2, letters + "D")
                if fault in ("", "truncated"):
                    stays = 5 * (fault == "truncated")
                    if initial:
                        go(i + 1, before + initial, paid + stays, letters + "K")
                    for new in "ua":
                        go(i + 1, before + new, paid + stays + 1, letters + "R")

    go(0, "", 0, "")
    return min(found)


def test_edits_equal_a_full_search():
    rng = random.Random(2)
    for length in (0, 1, 1, 2, 2, 2, 3, 3, 3, 3, 4, 4, 4):
        codes = [rng.choice([0, 1, 1, 2, 2, 3, 5, 10, 12, 13, 14]) for _ in range(length)]
        assert conversations.edits(np.array(codes, np.int8)) == cheapest(codes), codes


def test_a_spare_turn_at_the_end_of_a_long_conversation_goes():
    codes = np.array([0, *([1, 2] * 5000), 1], np.int8)
    assert conversations.edits(codes) == (2, "K" * 10001 + "D")


def test_report_of_odd_conversations(spark):
    # Made-up turns: a whole conversation, a blank and a repeated turn, missing numbers and values, repeated rows.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
        (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 3, "assistant", " \n"), (2, 5, "assistant", "So."),
        (3, None, None, "Who?"), (3, 4, "assistant", None), (None, 1, "user", "Alone."),
    ]
    table = spark.createDataFrame([(*r, "own") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    found = {r["conv_id"]: r for r in conversations.repair_report(table).collect()}
    figures = lambda i: tuple(found[i][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert figures(1) == (0, 0, 0, 0, 0, 0, "KKK")
    assert figures(2) == (3, 1, 1, 0, 2, 4, "KDDK")
    assert figures(3) == (0, 1, 0, 0, 1, 4, "DD")
    assert figures(None) == (0, 0, 0, 0, 0, 2, "D")
    assert found[1]["repaired_sha256"] == digest("system:Be kind.", "user:Hello?", "assistant:Hi!")
    assert found[2]["repaired_sha256"] == digest("user:Why?", "assistant:So.")
    assert found[3]["repaired_sha256"] == digest()
    assert conversations.repair_report(table.limit(0)).count() == 0


def test_a_conversation_may_span_many_batches(spark):
    # Made-up turns; small batches force the stream to carry a conversation on.
    rows = [(i // 500, i % 500, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(2000)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        found = conversations.repair_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {(r["cost"], r["audit"]) for r in found} == {(0, "K" * 500)}
    text = "\n".join(f"{role}:{text}" for conv, _, role, text in rows if conv == 1)
    assert {r["repaired_sha256"] for r in found if r["conv_id"] == 1} == {hashlib.sha256(text.encode()).hexdigest()}
