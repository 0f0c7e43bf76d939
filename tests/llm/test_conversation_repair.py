"""Conversation repair against every possible repair, on made-up turns."""

from __future__ import annotations

import random
from functools import lru_cache

from cinelex.llm import conversation_repair as repair


def cheapest(initials, bad, cut):
    """Tries each string of roles and every alignment to it."""
    best = (1 << 30, "")
    for pairs in range(len(initials) + 3):
        for system in ("", "s") if pairs else ("",):
            roles = system + "ua" * pairs

            @lru_cache(None)
            def rest(i, j):
                if i == len(initials) and j == len(roles):
                    return 0, ""
                ways = []
                if i < len(initials):
                    ways.append((4, "D", rest(i + 1, j)))
                if j < len(roles) and roles[j] != "s":
                    ways.append((3, "I", rest(i, j + 1)))
                if i < len(initials) and j < len(roles) and not bad[i]:
                    if initials[i] == roles[j]:
                        ways.append((3 * cut[i], "K", rest(i + 1, j + 1)))
                    elif roles[j] != "s":
                        ways.append((3 * cut[i] + 3, "R", rest(i + 1, j + 1)))
                return min(((cost + more, edit + edits) for cost, edit, (more, edits) in ways), default=(1 << 30, ""))

            best = min(best, rest(0, 0))
    return best


def test_alignment_is_the_cheapest_and_first():
    draw = random.Random(4)
    for _ in range(1500):
        initials = "".join(draw.choices("uuuaaas x", k=draw.randint(0, 8)))
        bad, cut = ([draw.random() < share for _ in initials] for share in (0.2, 0.3))
        assert repair.align(initials, bad, cut) == cheapest(initials, bad, cut), (initials, bad, cut)


SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def test_conversations_with_faults(spark):
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hello?", "x"), (1, 2, "assistant", "Hi.", "x"),
        (2, 4, "user", "Cut sho", "x"), (2, 2, "user", " \n", "x"), (2, 1, "user", "Who?", "x"), (2, 5, "user", "Who?", None),
        (3, None, None, None, None),
        (4, 0, "assistant", "Out of turn.", "x"), (4, 0, "assistant", "Out of turn.", "x"),
        (None, 7, "user", "Lost.", "x"), (None, 8, "assistant", "Found!", "x"),
    ]
    found = {r.conv_id: r for r in repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3), spark.range(6).toDF("conv_id")).collect()}
    assert {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in found.items()} == {
        0: (0, 0, 0, 0, 0, 0, ""), 1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (1, 1, 1, 1, 3, 14, "KDRD"),
        3: (0, 1, 0, 0, 0, 4, "D"), 4: (0, 0, 1, 0, 1, 7, "IKD"), 5: (0, 0, 0, 0, 0, 0, ""),
    }
    assert [tuple(turn) for turn in found[2].repaired] == [("user", "Who?"), ("assistant", "Cut sho")]
    alone = {r.conv_id: r for r in repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert alone.keys() == {1, 2, 3, 4, None}
    assert alone[None].audit == "KK"
    assert repair.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_conversation():
    turns = [(i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(3000) if i % 50]
    found = repair.repair(turns)
    assert (found["gaps"], found["cost"]) == (59, 3 * 60)
    assert [turn["role"] for turn in found["repaired"]] == ["user", "assistant"] * 1500
