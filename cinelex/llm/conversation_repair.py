"""Repair the turns of conversations so that their roles alternate as a grammar asks.

A sound conversation is empty, or an optional system turn and then pairs of a user's
and an assistant's turn. Its turns are aligned to every such string of roles by edit
distance: keep a turn, give it another role, delete it or insert an empty one. All the
strings end alike, so one table serves them all: its column r holds the cost to reach
their last r roles. Only a band of each row can hold a path as cheap as the cheapest
repair known so far. Of equally cheap repairs, that whose edits come first in the
alphabet is taken.
"""

from __future__ import annotations

import re
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, functions as F

from cinelex.llm.common import map_batches

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
FAR = 1 << 29
ROLES = {"u": "user", "a": "assistant"}
SPACES = " \t\n\x0b\x0c\r"

RESULT = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string,"
    " repaired array<struct<role: string, text: string>>"
)


def known_repair(initials: str, bad: list[bool], cut: list[bool]) -> int:
    """The cost of a repair found in one pass: where the role due is missing, insert it."""
    cost, due = 0, "u"
    for role, must_go, short in zip(initials, bad, cut):
        if must_go:
            cost += DELETE
            continue
        cost += TRUNCATED * short
        if role == due:
            due = "a" if due == "u" else "u"
        elif role in ROLES:
            cost += INSERT  # of the one due; then this turn fits
        else:
            cost += REROLE
            due = "a" if due == "u" else "u"
    return cost + INSERT * (due == "a")


def align(initials: str, bad: list[bool], cut: list[bool]) -> tuple[int, str]:
    """The least cost and its first audit: one letter an edit (Keep, Rerole, Delete, Insert).

    ``initials`` has one character a turn. Turns that are ``bad`` must go; those
    that are ``cut`` cost more to leave.
    """
    turns = len(initials)
    spare = known_repair(initials, bad, cut) - DELETE * sum(bad)
    below, above = spare // DELETE, spare // INSERT  # how many fewer or more roles than turns a path may have ahead
    places = np.arange(below + above + 1)
    row = np.where(places >= below, INSERT * (places - below), FAR)
    table, ahead = [(row, 0)], 0
    for role, must_go, short in zip(initials[::-1], bad[::-1], cut[::-1]):
        if must_go:
            row = row + DELETE
        else:
            ahead += 1
            roles = places + ahead - below
            other = np.where(roles % 2, role != "a", role != "u")
            row = np.where(roles > 0, row + REROLE * other + TRUNCATED * short, FAR)
            row[:-1] = np.minimum(row[:-1], table[-1][0][1:] + DELETE)
            row = np.minimum.accumulate(np.where(roles >= 0, row, FAR) - INSERT * places) + INSERT * places
        table.append((row, ahead))
    table.reverse()

    def left(turn: int, roles: int) -> int:
        """The cost from this turn on, with so many roles to come."""
        costs, ahead = table[turn]
        place = roles - ahead + below
        return int(costs[place]) if 0 <= place < len(costs) and roles >= 0 else FAR

    def backtrace(turn: int, roles: int) -> str:
        edits = []
        while turn < turns or roles:
            cost = left(turn, roles)
            if turn < turns and cost == left(turn + 1, roles) + DELETE:
                edits.append("D")
                turn += 1
            elif roles and cost == left(turn, roles - 1) + INSERT:
                edits.append("I")
                roles -= 1
            else:
                edits.append("K" if initials[turn] == "ua"[roles % 2] else "R")
                turn, roles = turn + 1, roles - 1
        return "".join(edits)

    lengths = range(0, table[0][1] + above + 1, 2)
    ways = [(left(0, roles), 0, roles) for roles in lengths]
    for turn, role in enumerate(initials):
        if role == "s" and not bad[turn]:
            start = DELETE * turn + TRUNCATED * cut[turn]
            ways += [(start + left(turn + 1, roles), turn + 1, roles) for roles in lengths if roles]
    best = min(cost for cost, _, _ in ways)
    return best, min("D" * (turn - 1) + "K" * (turn > 0) + backtrace(turn, roles) for cost, turn, roles in ways if cost == best)


def apply(audit: str, turns: list[tuple[str, str]]) -> list[dict[str, str]]:
    """The turns (role, text) that the edits of an audit leave."""
    left, rest = sum(edit != "D" for edit in audit), iter(turns)
    out = []
    for edit in audit:
        role, text = next(rest) if edit != "I" else ("", "")
        if edit != "D":
            out.append({"role": role if edit == "K" else ROLES["ua"[left % 2]], "text": text})
            left -= 1
    return out


def repair(turns: list[tuple[int | None, str, str]]) -> dict:
    """Faults and repair of one conversation, from its (turn, role, text) in order."""
    seen, bad, cut, counts = set(), [], [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in turns:
        end = text.rstrip(SPACES)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else ""
        seen.add((role, text))
        bad.append(fault in ("blank", "duplicate"))
        cut.append(fault == "truncated")
        if fault:
            counts[fault] += 1
    initials = "".join(role[:1] or " " for _, role, _ in turns)
    numbers = {turn for turn, _, _ in turns if turn is not None}
    cost, audit = align(initials, bad, cut)
    return counts | {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit, "repaired": apply(audit, [turn[1:] for turn in turns]),
    }


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conv_id of (conv_id, turn, role, text): its faults, the cheapest edits, and its repaired turns.

    ``gaps``: turn numbers missing between the first and last. Each turn's first
    fault counts: ``blank``, ``duplicate`` (of role and text), or ``truncated`` (no
    closing mark at the end). ``illegal``: neighbours whose roles may not follow each
    other. Turns are ordered by number, those without one first; equal numbers by
    role and text. A null role or text is a space. A role is known by its first
    letter. ``conversations`` may name ids that must have a row though no turn is
    left: it has no faults and no edits. Other columns are ignored; an empty table
    gives an empty result. Repeated rows are duplicates. Rows without a conv_id are
    one conversation.

    The turns of a conversation are held in one task, as its order decides all; the
    table of costs has a row for each turn, as wide as the repairs are many.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    order = ["conv_id", "turn", "role", "text"]
    filled = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    ordered = turns.select("conv_id", F.col("turn").cast("bigint"), *filled).repartition("conv_id").sortWithinPartitions(*order)

    def rows(batches):
        each = chain.from_iterable(zip(*(batch[c].to_pylist() for c in order)) for batch in batches)
        found = ({"conv_id": key} | repair([row[1:] for row in group]) for key, group in groupby(each, itemgetter(0)))
        while some := list(islice(found, 256)):
            yield {k: [result[k] for result in some] for k in some[0]}

    repaired = map_batches(ordered, rows, f"conv_id {kind}, {RESULT}")
    if conversations is None:
        return repaired
    same = F.col("conv_id").eqNullSafe(F.col("_id"))
    every = conversations.select(F.col("conv_id").alias("_id")).distinct().join(repaired, same, "left")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return every.select(
        F.col("_id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired", F.array().cast(repaired.schema["repaired"].dataType)).alias("repaired"),
    )
