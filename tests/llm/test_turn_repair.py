"""Repair of conversations against a search through all edits; the turns are made up."""

from __future__ import annotations

import hashlib
import itertools

import pytest

from payrecon.llm.turn_repair import FOLLOWS, Repairs, plan_repairs, repair_digests, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, conv string, plan int"


def cheapest(signature: str) -> tuple[int, str]:
    found = []

    def go(at: int, last: str, cost: int, audit: str, inserted: int) -> None:
        if at == len(signature) and last in ("", "a"):
            found.append((cost, audit))
        for role in set("ua") & set(FOLLOWS[last]) if inserted < 3 else ():
            go(at, role, cost + 2, audit + "I", inserted + 1)
        if at < len(signature):
            turn = signature[at]
            go(at + 1, last, cost + 3, audit + "D", 0)
            for role in FOLLOWS[last] if turn != "d" else ():
                if role == turn.lower():
                    go(at + 1, role, cost + turn.isupper(), audit + "K", 0)
                if role != "s":
                    go(at + 1, role, cost + turn.isupper() + 2, audit + "R", 0)

    go(0, "", 0, "", 0)
    return min(found)


@pytest.mark.parametrize("length", range(4))
def test_cheapest_edits(length):
    repairs = Repairs()
    for letters in itertools.product("dsuaoSUAO", repeat=length):
        assert repairs.cheapest("".join(letters)) == cheapest("".join(letters))


CONVERSATIONS = {
    1: [(0, "system", "Be brief."), (1, "user", "Hi!"), (2, "assistant", "Hello."), (3, "user", "Bye."), (4, "assistant", "Bye.")],
    2: [(None, "user", "What?"), (1, "user", "What?"), (5, "user", "Well"), (7, "assistant", " \n")],
    3: [(0, None, None)],
    4: [(1, "tool", "x. "), (1, "tool", "x. "), (2, "assistant", "End?")],
    None: [(1, "user", "Null is an id too."), (2, "assistant", "Yes.")],
}


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame([(c, *t, "other", 1) for c, own in CONVERSATIONS.items() for t in own], SCHEMA).repartition(3)


def test_faults_and_edits(turns):
    found = {r["conv_id"]: tuple(r)[1:] for r in plan_repairs(turns).collect()}
    assert found == {  # gaps, blank, duplicate, truncated, illegal, cost, audit
        1: (0, 0, 0, 0, 0, 0, "KKKKK"), 2: (4, 1, 1, 1, 2, 9, "KDRD"), 3: (0, 1, 0, 0, 0, 3, "D"), 4: (0, 0, 1, 0, 2, 5, "RDK"), None: (0, 0, 0, 0, 0, 0, "KK"),
    }


def test_repaired_conversations(turns):
    rows = sorted(map(tuple, repaired_turns(turns).collect()), key=lambda r: (r[0] or 0, r[1]))
    assert [r[1:] for r in rows if r[0] == 2] == [(0, "K", "user", "What?"), (1, "R", "assistant", "Well")]
    digests = {r["conv_id"]: r["repaired_sha256"] for r in repair_digests(turns).collect()}
    for conv in CONVERSATIONS:
        text = "\n".join(f"{role}:{text}" for c, _, _, role, text in rows if c == conv)
        assert digests[conv] == hashlib.sha256(text.encode()).hexdigest()


def test_a_long_conversation_spans_batches(spark):
    rows = spark.range(25_000).selectExpr("7 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
    (found,) = repair_digests(rows).collect()
    text = "\n".join(f"{('user', 'assistant')[i % 2]}:{i}." for i in range(25_000))
    assert (found["cost"], found["audit"], found["repaired_sha256"]) == (0, "K" * 25_000, hashlib.sha256(text.encode()).hexdigest())


def test_no_turns(turns):
    assert repair_digests(turns.limit(0)).count() == repaired_turns(turns.limit(0)).count() == 0
