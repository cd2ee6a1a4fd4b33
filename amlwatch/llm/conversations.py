"""Repair of conversations whose turns are missing, repeated, blank or out of role.

The repaired roles must be an optional system turn followed by pairs of user
and assistant turns.  Edits are Keep (0), Rerole (1), Delete (2) and Insert (5);
a truncated turn that stays costs 5 more.  A cost table over places and roles
finds all cheapest edits.  Among these the audit that comes first in the
alphabet wins: its parts are ranked by their first 1, 2, 4, 8, ... letters.

Conversations are read as sorted streams, so that a long one is never held as
rows.  Only its codes and its audit are, some bytes for each turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\u000b\f\r"
#: A turn's code is the number of its role initial, plus 4 times that of its fault.
INITIALS = ("s", "u", "a", "")
FAULTS = ("", "blank", "duplicate", "truncated")
LEGAL = [(0, 1), (1, 2), (2, 1)]
DELETE, INSERT, KEEP, REROLE = LETTERS = "DIKR"
#: What may follow the start, a system, a user and an assistant turn, and which role edits put there.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
WANTED = ("user", "user", "assistant", "user")
WANTED_KIND = (2, 2, 3, 2)


def edits(codes: np.ndarray) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation's turns."""
    # A node is a place between turns, counted from the end, with the kind of turn before it: 4 * place + kind.
    # Arcs are the cheapest ways on from a node, in the order of their letters; letter 0 stays at the end.
    costs = [0, 10, 5, 0]
    letters, to, first = [0, 2, 2, 0], [0, 2, 3, 3], [0, 1, 2, 3]
    for place, code in enumerate(reversed(codes.tolist()), 1):
        initial, fault = INITIALS[code % 4], FAULTS[code // 4]
        stays, later, ways = 5 * (fault == "truncated"), 4 * place - 4, []
        for kind in range(4):
            options = {DELETE: (2 + costs[kind], later + kind)}
            if fault in ("", "truncated"):
                if (kept := NEXT[kind].get(initial)) is not None:
                    options[KEEP] = (stays + costs[kept], later + kept)
                options[REROLE] = (1 + stays + costs[WANTED_KIND[kind]], later + WANTED_KIND[kind])
            ways.append(options)
        costs = [min(options.values())[0] for options in ways]
        for _ in range(2):
            costs = [min(cost, 5 + costs[WANTED_KIND[kind]]) for kind, cost in enumerate(costs)]
        for kind, options in enumerate(ways):
            options[INSERT] = (5 + costs[WANTED_KIND[kind]], 4 * place + WANTED_KIND[kind])
            first.append(len(to))
            for number, letter in enumerate(LETTERS, 1):
                if letter in options and options[letter][0] == costs[kind]:
                    letters.append(number)
                    to.append(options[letter][1])
    # The arcs of one node have different letters, so each arc's least audit goes on with the next node's first arc.
    rank, follow = np.array(letters), np.array(first)[to]
    jump = follow
    while rank[jump].any():
        rank, jump = np.unique(rank * len(rank) + rank[jump], return_inverse=True)[1], jump[jump]
    start = first[-4] + int(rank[first[-4] : first[-3]].argmin())
    path, jump = np.array([start]), follow
    while letters[path[-1]]:
        path, jump = np.concatenate([path, jump[path]]), jump[jump]
    return costs[0], "".join(LETTERS[letters[arc] - 1] for arc in path.tolist() if letters[arc])


def _figures(conv: str | None, codes: list[np.ndarray], turns: list[np.ndarray]) -> tuple:
    code, turn = np.concatenate(codes), np.concatenate(turns)
    initial, fault = code % 4, np.bincount(code // 4, minlength=4)
    legal = sum(int(((initial[:-1] == a) & (initial[1:] == b)).sum()) for a, b in LEGAL)
    gaps = int(turn[-1] - turn[0]) - int((np.diff(turn) != 0).sum()) if len(turn) else 0
    return conv, gaps, *fault[1:].tolist(), len(code) - 1 - legal, *edits(code)


def _streamed(rows: DataFrame, first: list, work: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], columns: list, schema: str) -> DataFrame:
    """``work`` over the chosen columns of each conversation's rows in order."""
    return rows.repartition("conv").sortWithinPartitions("conv", *first, F.asc_nulls_first("turn"), "role", "text").select(*columns).mapInPandas(work, schema)


def _turns(turns: DataFrame) -> DataFrame:
    """Different turns with the number of their copies, which combine before they are shuffled."""
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("string").alias("conv"), F.col("turn").cast("long"), role, text)
    return rows.groupBy("conv", "turn", "role", "text").agg(F.count("*").alias("copies"))


def judge(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) for each conversation.

    Takes (conv_id, turn, role, text).  Turns without a number come first, and
    those with the same number go by role and text.  Null roles and texts count
    as empty, and rows without a conv_id are one conversation.  An empty table
    gives no rows.
    """
    said = F.sha2(F.concat_ws(":", F.length("role"), "role", "text").cast("binary"), 256)
    rows = _turns(turns).withColumn("said", said)
    earliest = rows.groupBy(F.col("conv").alias("_conv"), F.col("said").alias("_said")).agg(F.min(F.struct("turn")).alias("_first"))
    # One row for each turn on both sides, so that no key is frequent.
    same = rows["conv"].eqNullSafe(F.col("_conv")) & (F.col("said") == F.col("_said")) & F.col("turn").eqNullSafe(F.col("_first.turn"))
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = F.when(last == "", 1).when(F.col("_said").isNull(), 2).when(last.isin(".", "!", "?"), 0).otherwise(3)
    initial = F.expr("CASE left(role, 1) WHEN 's' THEN 0 WHEN 'u' THEN 1 WHEN 'a' THEN 2 ELSE 3 END")
    coded = rows.join(earliest, same, "left").withColumn("code", initial + 4 * fault)

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, codes, numbers = None, [], []
        for batch in batches:
            done = []
            names = batch["conv"].to_numpy(object)
            code, copies, turn, numbered = (batch[c].to_numpy() for c in ("code", "copies", "turn", "numbered"))
            starts = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1]))).tolist()
            for a, b in zip(starts, [*starts[1:], len(names)], strict=True):
                if codes and names[a] != conv:
                    done.append(_figures(conv, codes, numbers))
                    codes, numbers = [], []
                conv = names[a]
                repeated = np.repeat(code[a:b], copies[a:b])
                again = np.ones(len(repeated), bool)
                again[np.cumsum(copies[a:b]) - copies[a:b]] = False
                codes.append(np.where(again & (repeated // 4 != 1), repeated % 4 + 8, repeated).astype(np.int8))
                numbers.append(turn[a:b][numbered[a:b]])
            yield pd.DataFrame(done, columns=FIGURES)
        if codes:
            yield pd.DataFrame([_figures(conv, codes, numbers)], columns=FIGURES)

    columns = ["conv", "code", "copies", F.coalesce("turn", F.lit(0)).alias("turn"), F.col("turn").isNotNull().alias("numbered")]
    schema = "conv string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    judged = _streamed(coded, [], work, columns, schema)
    return judged.select(F.col("conv").cast(turns.schema["conv_id"].dataType).alias("conv_id"), *FIGURES[1:])


FIGURES = ["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]


def repair(turns: DataFrame, judged: DataFrame) -> DataFrame:
    """(conv, role, text) for the turns that stay or are inserted, in order within each conversation.

    Takes the turns and what ``judge`` says of them.  Inserted turns have no text.
    """
    audits = judged.select(F.col("conv_id").cast("string").alias("conv"), "audit")
    rows = _turns(turns).unionByName(audits, allowMissingColumns=True)

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, audit, at, kind = None, "", 0, 0
        for batch in batches:
            out = []

            def insert() -> None:
                nonlocal at, kind
                while audit[at : at + 1] == INSERT:
                    out.append((conv, WANTED[kind], ""))
                    at, kind = at + 1, WANTED_KIND[kind]

            for name, found, role, text, copies in zip(*(batch[c] for c in ("conv", "audit", "role", "text", "copies")), strict=True):
                if found is not None:
                    conv, audit, at, kind = name, found, 0, 0
                    insert()
                    continue
                for _ in range(int(copies)):
                    edit, at = audit[at], at + 1
                    if edit != DELETE:
                        role = WANTED[kind] if edit == REROLE else role
                        out.append((conv, role, text))
                        kind = NEXT[kind][role[0]]
                    insert()
            yield pd.DataFrame(out, columns=["conv", "role", "text"])

    first = [F.col("audit").isNull()]
    return _streamed(rows, first, work, ["conv", "audit", "role", "text", F.coalesce("copies", F.lit(0)).alias("copies")], "conv string, role string, text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """What ``judge`` says of each conversation, and the SHA-256 of its repaired turns as ``role:text`` lines."""
    judged = judge(turns)

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, digest = None, None
        for batch in batches:
            done = []
            for name, role, text in zip(batch["conv"], batch["role"], batch["text"], strict=True):
                if digest is None or name != conv:
                    if digest:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = name, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pd.DataFrame(done, columns=["conv", "repaired_sha256"])
        if digest:
            yield pd.DataFrame([(conv, digest.hexdigest())], columns=["conv", "repaired_sha256"])

    digests = repair(turns, judged).mapInPandas(work, "conv string, repaired_sha256 string")
    joined = judged.join(digests, judged["conv_id"].cast("string").eqNullSafe(digests["conv"]), "left").drop("conv")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)))
