"""Conversation repair against a search over all edits."""

from __future__ import annotations

import heapq
import itertools
import random
import re

from trendlake.llm import conversation_repair as repair

GOOD = re.compile("(s?(ua)+)?")


def best_by_search(initials, found):
    """Cheapest edits, then the first in the alphabet, by trying all of them in that order."""
    queue = [(0, "", "", 0)]
    while queue:
        cost, edits, roles, taken = heapq.heappop(queue)
        if taken == len(initials) and GOOD.fullmatch(roles):
            return cost, edits
        follow = [role for role in "ua" if GOOD.fullmatch(roles + role) or GOOD.fullmatch(roles + role + "a")]
        for role in follow:
            heapq.heappush(queue, (cost + 3, edits + "I", roles + role, taken))
        if taken < len(initials):
            heapq.heappush(queue, (cost + 4, edits + "D", roles, taken + 1))
            if found[taken] not in ("blank", "duplicate"):
                extra = 3 if found[taken] else 0
                for role in follow:
                    heapq.heappush(queue, (cost + 3 + extra, edits + "R", roles + role, taken + 1))
                if initials[taken] in follow or (initials[taken] == "s" and not roles):
                    heapq.heappush(queue, (cost + extra, edits + "K", roles + initials[taken], taken + 1))


def test_all_short_conversations():
    for n in range(4):
        for initials in itertools.product("suax", repeat=n):
            for found in itertools.product(["", "blank", "truncated"], repeat=n):
                assert repair.cheapest_edits(list(initials), list(found)) == best_by_search(initials, found), (initials, found)


def test_random_conversations(monkeypatch):
    r = random.Random(5)
    for part in (1, 2, 64):  # weights that cover one, two or all messages
        monkeypatch.setattr(repair, "_PART", part)
        for _ in range(150):
            n = r.randrange(8)
            initials, found = [r.choice("suaua") for _ in range(n)], [r.choice(["", "", "blank", "truncated"]) for _ in range(n)]
            assert repair.cheapest_edits(initials, found) == best_by_search(initials, found), (initials, found)


def test_long_conversation():
    n = 100_000
    cost, edits = repair.cheapest_edits(["u", "a"] * (n // 2) + ["u"], [""] * n + ["truncated"])
    assert (cost, edits) == (4, "K" * n + "D")


def test_repaired_messages(spark):
    # Made-up conversations.
    rows = [
        (1, 0, "system", "Be kind."), (1, 2, "user", "Hi"), (1, 3, "assistant", "Hello."), (1, 3, "assistant", "Hello."),
        (2, 5, "assistant", "Well?"), (2, None, "user", " \n"), (3, None, None, None), (4, 1, None, "Who?"), (4, 1, "user", None),
    ]
    turns = spark.createDataFrame([(*row, 7, "x") for row in rows], "conv_id bigint, turn bigint, role string, text string, gaps int, audit string")
    found = repair.repaired(turns.repartition(3))
    got = {row.conv_id: row for row in found.collect()}
    assert found.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "messages"]
    assert got[1][1:8] == (1, 0, 1, 1, 1, 7, "KKKD")
    assert [tuple(m) for m in got[1].messages] == [("system", "Be kind."), ("user", "Hi"), ("assistant", "Hello.")]
    assert got[2][1:8] == (0, 1, 0, 0, 0, 7, "DIK") and [tuple(m) for m in got[2].messages] == [("user", ""), ("assistant", "Well?")]
    assert got[3][1:8] == (0, 0, 0, 0, 0, 0, "") and got[3].messages == []
    assert got[4].blank == 1 and [m.role for m in got[4].messages] in ([], ["user", "assistant"])
    assert repair.repaired(turns.limit(0)).count() == 0
    digest = repair.digests(found).where("conv_id = 3").first().repaired_sha256
    assert digest == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
