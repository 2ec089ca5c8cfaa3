"""Conversation repair against an exhaustive search; all turns are made up for the test."""

import hashlib
import random
from itertools import product

from meterline.llm.conversation_repair import cheapest_edits, plan_repairs, repair, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, cost string, digest long"


def best_of_all(turns):
    """Least cost and letters over every choice of edits, with up to three inserts between turns."""
    best = (10**9, "")
    for edits in product("DKR", repeat=len(turns)):
        for gaps in product(range(4), repeat=len(turns) + 1):
            cost, letters, last = 0, "", ""
            for place in range(len(turns) + 1):
                for _ in range(gaps[place]):
                    last = "a" if last == "u" else "u"
                    cost, letters = cost + 2, letters + "I"
                if place == len(turns):
                    break
                turn, edit = chr(turns[place]), edits[place]
                letters += edit
                if edit == "D":
                    cost += 3
                elif turn == "-":
                    break
                else:
                    role = turn.lower() if edit == "K" else "a" if last == "u" else "u"
                    if (last, role) not in {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}:
                        break
                    last, cost = role, cost + turn.isupper() + 2 * (edit == "R")
            else:
                continue
            if place == len(turns) and last in ("", "a"):
                best = min(best, (cost, letters))
    return best


def test_edits_are_the_cheapest_and_first():
    pick = random.Random(8)
    for size in (0, 1, 2, 3, 3, 3, 4, 4):
        turns = bytes(pick.choices(b"suuaaxUA-", k=size))
        assert cheapest_edits(turns) == best_of_all(turns), turns


def test_long_conversations_take_few_steps():
    turns = bytes(random.Random(9).choices(b"uuaaxU-", k=20_000))
    cost, letters = cheapest_edits(turns)
    assert len(letters) - letters.count("I") == len(turns) and cost > 0


def test_faults_are_counted_and_mended(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "user", "Hello?"), (1, 4, "assistant", "cut off"), (1, 5, "user", " \n"),
            (2, None, None, None), (3, 7, "assistant", "Alone."), (4, 0, "user", "Why?"), (4, 0, "user", "Why?"), (4, 1, "assistant", "So.")]
    turns = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(3)
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 9)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(turns, ids).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (1, 1, 1, 1, 1, 7, "KKDKD", digest("system:Be kind.", "user:Hello?", "assistant:cut off")),
        2: (0, 1, 0, 0, 0, 3, "D", digest("")),
        3: (0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:Alone.")),
        4: (0, 0, 1, 0, 1, 3, "KDK", digest("user:Why?", "assistant:So.")),
        9: (0, 0, 0, 0, 0, 0, "", digest("")),
    }
    repaired = repair(turns, plan_repairs(turns)).where("conv_id = 3").collect()
    assert [tuple(r) for r in repaired] == [(3, 0, "I", None, "user", ""), (3, 1, "K", 7, "assistant", "Alone.")]
    assert repair_report(turns.limit(0)).count() == 0
