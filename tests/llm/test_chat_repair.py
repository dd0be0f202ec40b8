"""Conversation repair against a search through all edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from logloom.llm import chat_repair as c
from logloom.runtime import stored


def search(initials, faults, costs=c.Costs()):
    """(cost, letters) of the best of all edits, by comparing the letters as text."""

    @cache
    def best(i, before, inserts):
        ways = [(0, "")] if i == len(initials) and before in c.LAST else []
        if i < len(initials):
            steps = [(costs.delete, "D", i + 1, before)]
            if faults[i] not in "bd":
                stays = costs.truncated * (faults[i] == "t")
                steps += [(stays, "K", i + 1, r) for r in c.NEXT[before] if r == initials[i]]
                steps += [(costs.rerole + stays, "R", i + 1, r) for r in c.NEXT[before] if r != "s"]
            ways += [(cost + w[0], letter + w[1]) for cost, letter, j, r in steps if (w := best(j, r, 0))]
        if inserts < 3:
            ways += [(costs.insert + w[0], "I" + w[1]) for r in c.NEXT[before] if r != "s" and (w := best(i, r, inserts + 1))]
        return min(ways, default=None)

    return best(0, "", 0)


@pytest.mark.parametrize("costs", [c.Costs(), c.Costs(delete=3, insert=1), c.Costs(rerole=4, delete=9, insert=2, truncated=0)])
def test_cheapest_edits(costs):
    rng = random.Random(4)
    for _ in range(1500):
        n = rng.randint(0, 9)
        initials, faults = "".join(rng.choices("suax", [1, 4, 4, 1], k=n)), "".join(rng.choices("-btd", [6, 1, 1, 1], k=n))
        assert c.cheapest_edits(initials, faults, costs) == search(initials, faults, costs)


def test_long_conversations_are_decided():
    cost, edits = c.cheapest_edits("ua" * 3000 + "u", "-" * 6001)
    assert cost == 2 and len(edits) == 6001


ROWS = [
    (1, 1, "system", "Be kind."), (1, 2, "user", "Hello!"), (1, 3, "assistant", "Hi."), (1, 7, "assistant", "Hi."), (1, 8, "user", "and then"),
    (2, None, "user", "First?"), (2, 5, "assistant", "Second."), (2, 5, "assistant", "Second."), (2, 6, None, None), (2, 6, "", "x."),
    (None, None, "user", "Lost."), (None, None, "user", "Found."), (3, 1, "user", " \t\n"),
]


def report(spark, rows, ids):
    schema = "conv_id long, turn int, role string, text string"
    turns = stored(spark.createDataFrame(rows, schema).selectExpr("*", "'x' AS place", "'y' AS fault"), "turns")
    conversations = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return {r["conv_id"]: tuple(r)[1:] for r in c.repair_report(turns, conversations).collect()}


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_report(spark):
    got = report(spark, ROWS, [1, 2, None, 3, 4, 4])
    assert got == {
        # gaps, blank, duplicate, truncated, illegal, cost, audit, text
        1: (3, 0, 1, 1, 1, 4, "KKKDD", digest("system:Be kind.", "user:Hello!", "assistant:Hi.")),
        # A null role or text is empty.
        2: (0, 1, 1, 0, 3, 6, "KKDDD", digest("user:First?", "assistant:Second.")),
        None: (0, 0, 0, 0, 1, 1, "KR", digest("user:Found.", "assistant:Lost.")),
        3: (0, 1, 0, 0, 0, 2, "D", digest()),
        4: (0, 0, 0, 0, 0, 0, "", digest()),
    }
    assert report(spark, [], [5]) == {5: (0, 0, 0, 0, 0, 0, "", digest())}
    assert report(spark, ROWS, []) == {}
