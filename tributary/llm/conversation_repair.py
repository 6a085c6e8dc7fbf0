"""Repairing the order of speakers in conversations, with an audit of every edit.

A sound conversation reads ``(system? (user assistant)+)?``. Faulty ones are
aligned with the strings of that grammar by the least costly edits. As the
strings of all lengths end alike, one Wagner-Fischer table over the turns from
last to first serves them all: each further column is a longer target.
The cheapest repair known so far bounds the band of the table that can matter
(Ukkonen) and the lengths that are worth trying. Equally cheap repairs are
told apart by their audits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.frames import in_slices, whole_groups

INSERT, DELETE, REROLE, TRUNCATED = 2, 3, 2, 1
NEVER = 1 << 29
BLANKS = " \t\n\x0b\x0c\r"
SPEAKERS = {"u": "user", "a": "assistant"}
#: A turn that must go. Others are written as the initial of their role (x: no known one), truncated ones in capitals.
FORCED = "-"
REPAIR = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role:string,text:string>>")


def _some_repair(turns: str) -> int:
    """The cost of one repair, found by inserting a turn wherever a speaker is missing."""
    cost, awaited = 0, "u"
    for turn in turns:
        if turn == FORCED:
            cost += DELETE
            continue
        cost += TRUNCATED * turn.isupper()
        if turn.lower() in SPEAKERS and turn.lower() != awaited:
            cost += INSERT
            continue
        cost += REROLE * (turn.lower() != awaited)
        awaited = "a" if awaited == "u" else "u"
    return min(cost + INSERT * (awaited == "a"), DELETE * len(turns))


class _Table:
    """Costs of aligning the last ``i`` turns with the last ``m`` speakers of ...user, assistant."""

    def __init__(self, turns: str):
        self.size = len(turns)
        rows = np.frombuffer(turns[::-1].encode(), np.uint8)
        lowered, cut = np.frombuffer(turns[::-1].lower().encode(), np.uint8), np.frombuffer(
            "".join("1" if t.isupper() else "0" for t in reversed(turns)).encode(), np.uint8) - 48
        self.match = {s: np.where(rows == ord(FORCED), NEVER, REROLE * (lowered != ord(s)) + TRUNCATED * cut).astype(
            np.int32) for s in SPEAKERS}
        self.column = np.arange(self.size + 1, dtype=np.int32) * DELETE
        self.spare = np.full(self.size + 1, NEVER, np.int32)
        self.slope = np.arange(self.size + 1, dtype=np.int32) * DELETE
        self.moves: list[tuple[int, np.ndarray]] = [(0, np.ones(self.size + 1, np.uint8))]

    def add_column(self, limit: int) -> None:
        """One more speaker in front; cells beyond the band cost more than ``limit``."""
        m = len(self.moves)
        low, high = max(0, m - limit // INSERT), min(self.size, m + limit // DELETE)
        before, after = self.column, self.spare
        insert = before[low:high + 1] + INSERT
        take = np.full(len(insert), NEVER, np.int32)
        first = max(low, 1)
        take[first - low:] = before[first - 1:high] + self.match["a" if m % 2 else "u"][first - 1:high]
        slope = self.slope[low:high + 1]
        cost = np.minimum.accumulate(np.minimum(insert, take) - slope) + slope
        moves = ((insert == cost) * 2 + (take == cost) * 4).astype(np.uint8)
        moves[1:] |= cost[1:] == cost[:-1] + DELETE
        after[low:high + 1] = np.minimum(cost, NEVER)
        after[max(0, low - 1):low] = after[high + 1:high + 2] = NEVER
        self.column, self.spare = after, before
        self.moves.append((low, moves))

    def audit(self, turns: str, m: int, i: int) -> str:
        """The first in ASCII order of the cheapest audits of the last ``i`` turns against ``m`` speakers."""
        letters = []
        while m or i:
            low, moves = self.moves[m]
            move = moves[i - low]
            if move & 1 and i:
                letters.append("D")
                i -= 1
            elif move & 2:
                letters.append("I")
                m -= 1
            else:
                letters.append("K" if turns[-i].lower() == ("a" if m % 2 else "u") else "R")
                m, i = m - 1, i - 1
        return "".join(letters)


@lru_cache(maxsize=50_000)
def cheapest_audit(turns: str) -> tuple[int, str]:
    """Cost and audit (a letter per edit: Delete, Insert, Keep, Rerole) of the cheapest repair; ties by ASCII order."""
    size = len(turns)
    best = DELETE * size, "D" * size
    limit = _some_repair(turns)
    heads = [k for k, turn in enumerate(turns) if turn in "sS"]
    table = _Table(turns)
    while INSERT * (len(table.moves) - size) <= limit:
        table.add_column(limit)
        m = len(table.moves) - 1
        if m % 2:
            continue
        cost = int(table.column[size])
        if cost <= min(limit, best[0]):
            best = min(best, (cost, table.audit(turns, m, size)))
        for k in heads:
            # Turn k opens the conversation, those before it go.
            if DELETE * k > limit:
                break
            cost = DELETE * k + TRUNCATED * turns[k].isupper() + int(table.column[size - k - 1])
            if cost <= min(limit, best[0]):
                best = min(best, (cost, "D" * k + "K" + table.audit(turns, m, size - k - 1)))
        limit = min(limit, best[0])
    return best


def apply_audit(audit: str, turns: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The (role, text) turns that the edits of ``audit`` make of ``turns``."""
    left = len(audit) - audit.count("D")
    rows, repaired = iter(turns), []
    for edit in audit:
        if edit == "D":
            next(rows)
            continue
        speaker = SPEAKERS["u" if left % 2 == 0 else "a"]
        left -= 1
        if edit == "I":
            repaired.append((speaker, ""))
        else:
            role, text = next(rows)
            repaired.append((role if edit == "K" else speaker, text))
    return repaired


def repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> tuple:
    """Faults, cost, audit and repaired turns of one conversation (in the order of REPAIR, without the id)."""
    counts, signs, seen = {"blank": 0, "duplicate": 0, "truncated": 0}, [], set()
    for role, text in turns:
        body = text.rstrip(BLANKS)
        fault = ("blank" if not body else "duplicate" if (role, text) in seen
                 else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
        sign = role[:1] if role[:1] in ("s", "u", "a") else "x"
        signs.append(sign if fault is None else sign.upper() if fault == "truncated" else FORCED)
        if fault:
            counts[fault] += 1
    present = {n for n in numbers if n is not None}
    gaps = max(present) - min(present) + 1 - len(present) if present else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit = cheapest_audit("".join(signs))
    return gaps, *counts.values(), illegal, cost, audit, apply_audit(audit, turns)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored).

    Turns are taken by number, null first, then by role and text. ``gaps``
    counts missing numbers. Each turn counts for its first fault: ``blank``,
    ``duplicate`` of an earlier one, or ``truncated`` (no closing mark);
    ``illegal`` counts neighbours who cannot follow each other. ``cost`` and
    ``audit`` describe the cheapest repair: keeping a turn is free, giving it
    another role costs 2, deleting it 3 (blank turns and duplicates must go),
    inserting an empty one 2, and a truncated turn that stays 1. ``repaired``
    holds the repaired turns. Null roles and texts count as one space; null
    ids form one conversation. A task holds one conversation at a time; work
    grows with its turns times the cost of its repair.
    """
    rows = turns.select(
        turns["conv_id"].cast("long").alias("conv_id"), turns["turn"].cast("long").alias("turn"),
        *[F.coalesce(turns[c].cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in whole_groups(in_slices(batches), "conv_id"):
            ids, numbers, roles, texts = (column.to_pylist() for column in batch.columns)
            edges = [0, *[k for k in range(1, len(ids)) if ids[k] != ids[k - 1]], len(ids)]
            found = [(ids[a], *repair(numbers[a:b], list(zip(roles[a:b], texts[a:b])))) for a, b in zip(edges, edges[1:])]
            *plain, repaired = zip(*found)
            repaired = pa.array([[{"role": r, "text": t} for r, t in c] for c in repaired], kind)
            types = [pa.int64()] * 7 + [pa.string()]
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(c, t) for c, t in zip(plain, types)], repaired],
                ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"])

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    return ordered.mapInArrow(mend, REPAIR)
