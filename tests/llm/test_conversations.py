"""Repair of conversations against a search over all edits, and by hand. All turns are made up for the test."""

from __future__ import annotations

import heapq
import random

import pytest

from ledgerloom.llm import conversations as C


def searched(turns: str) -> tuple[int, str]:
    """The cheapest, then first audit, by trying edits in order of cost and letters."""
    heap, done = [(0, "", 0, "")], {}
    while ("", len(turns)) not in done or ("a", len(turns)) not in done:
        cost, audit, at, state = heapq.heappop(heap)
        if (state, at) in done:
            continue
        done[state, at] = cost, audit
        following = "a" if state == "u" else "u"
        heapq.heappush(heap, (cost + 3, audit + "I", at, following))
        if at < len(turns):
            turn = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, state))
            if turn != "x":
                extra = 3 if turn.isupper() else 0
                if turn.lower() == "s" and not state:
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, "s"))
                kept = turn.lower() == following
                heapq.heappush(heap, (cost + extra + (0 if kept else 3), audit + ("K" if kept else "R"), at + 1, following))
    return min(done["", len(turns)], done["a", len(turns)])


@pytest.mark.parametrize("block", [1, 3, 64])
def test_repair_is_the_cheapest(monkeypatch, block):
    monkeypatch.setattr(C, "BLOCK", block)
    rng = random.Random(block)
    for _ in range(1500):
        turns = "".join(rng.choices("suaoSUAOxuaua", k=rng.randint(0, 14)))
        assert C.repair(turns) == searched(turns), turns


def test_long_conversations(spark):
    turns = ("ua" * 700)[3:]
    cost, audit = C.repair(turns)
    assert cost == 3 and len(audit) == len(turns) + 1 and audit.count("I") == 1


def test_faults_and_repaired_text(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Hi"), (1, 4, "assistant", " \n"),
        (2, None, None, None), (2, 5, "user", "Why?"),
        (3, 7, "tool", "Done."), (3, 8, "assistant", "Yes!"),
        (None, 1, "user", "A."), (None, 2, "assistant", "B.\xa0"),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    found = {r.conv_id: tuple(r)[1:] for r in C.repair_conversations(table).collect()}
    assert found[1] == (1, 1, 1, 1, 2, 11, "KKDKD", "system:Be kind.\nuser:Hello?\nassistant:Hi")
    # The turn of NULLs is blank and has no role; the question gets an empty answer.
    assert found[2] == (0, 1, 0, 0, 1, 7, "DKI", "user:Why?\nassistant:")
    assert found[3] == (0, 0, 0, 0, 1, 3, "RK", "user:Done.\nassistant:Yes!")
    # A no-break space is no white space here, so the last turn ends without a mark.
    assert found[None] == (0, 0, 0, 1, 0, 3, "KK", "user:A.\nassistant:B.\xa0")


def test_empty_table(spark):
    assert C.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
