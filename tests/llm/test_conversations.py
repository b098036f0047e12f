"""Conversation repair against a search through all edits. All turns here are made up for the test."""

from __future__ import annotations

import heapq
import random
import re

from adtrail.llm.conversations import repair_digest, repaired
from adtrail.llm.edit_auction import crossings, joined

LEGAL = re.compile(r"(s?(ua)+)?\Z")


def cheapest(roles: str, faults: str) -> tuple[int, str]:
    """Try edits in order of cost until the roles are legal; of equal costs, the first letters."""
    heap, best = [(0, "", 0, "")], None
    while heap:
        cost, audit, i, out = heapq.heappop(heap)
        if best and cost > best[0]:
            return best
        if i == len(roles) and LEGAL.match(out):
            best = min(best or (cost, audit), (cost, audit))
        if len(audit) < i + 6:
            for role in "ua":
                heapq.heappush(heap, (cost + 3, audit + "I", i, out + role))
        if i < len(roles):
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, out))
            if faults[i] in " t":
                more = 3 if faults[i] == "t" else 0
                heapq.heappush(heap, (cost + more, audit + "K", i + 1, out + roles[i]))
                for role in "ua":
                    heapq.heappush(heap, (cost + 3 + more, audit + "R", i + 1, out + role))


def made_up(r: random.Random, n: int) -> tuple[str, str]:
    return "".join(r.choices("suaux", k=n)), "".join(r.choices("   bdt", k=n))


def test_auction_finds_the_cheapest_edits():
    r = random.Random(1)
    for _ in range(400):
        roles, faults = made_up(r, r.randrange(5))
        (way,) = crossings(roles, faults, True, True)
        assert way[2:] == cheapest(roles, faults)


def test_stretches_join_to_the_same_edits():
    r = random.Random(2)
    for _ in range(500):
        n, size = r.randrange(1, 50), r.randrange(1, 12)
        roles, faults = made_up(r, n)
        cuts = range(0, n, size)
        cost, steps = joined([crossings(roles[c:c + size], faults[c:c + size], c == 0, c == cuts[-1]) for c in cuts])
        assert (cost, "".join(letters for _, letters in steps)) == crossings(roles, faults, True, True)[0][2:]


def test_faults_and_texts(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi! How"), (1, 4, "user", "Hello?"), (1, 5, "user", "Bye."),
            (2, None, "assistant", "Early."), (2, 3, None, "x."), (2, 3, "user", None), (None, 1, "user", "Lost."), (None, 1, "user", "Lost."), (3, 1, "user", " \n")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'z' AS audit", "1 AS block").coalesce(1)
    turns, report = repaired(frame)
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert got == {1: (1, 0, 1, 1, 1, 10, "KKKDKI"), 2: (0, 1, 0, 0, 2, 10, "RRD"), 3: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 1, 0, 1, 7, "KDI")}
    said = [(r.role, r.text) for r in turns.where("conv_id = 1").orderBy("block", "step").collect()]
    assert said == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi! How"), ("user", "Bye."), ("assistant", "")]
    assert repair_digest(frame.limit(0)).count() == 0


def test_one_conversation_holds_most_turns(spark):
    roles = ["user", "assistant"]
    rows = [(5, i, roles[i % 2], f"Turn {i}.") for i in range(3000)] + [(c, i, "user", "Again.") for c in range(20) if c != 5 for i in range(2)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(6)
    turns, report = repaired(frame)
    got = {r.conv_id: r for r in report.collect()}
    assert got[5].audit == "K" * 3000 and got[5].cost == 0 and got[5].illegal == 0
    assert {(r.audit, r.cost) for c, r in got.items() if c != 5} == {("KDI", 7)}
    assert [r.text for r in turns.where("conv_id = 5").orderBy("block", "step").collect()] == [f"Turn {i}." for i in range(3000)]
