"""Conversation repairs against an exhaustive search; the turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

from delaycast.llm import turn_repair
from delaycast.llm.turn_repair import cheapest_edits, conversation_digests, conversation_repairs

ANSWER = {"user": "assistant", "assistant": "user", "system": "user", None: "user"}


def exhaustive(turns: tuple[tuple[str, str, str | None], ...]) -> tuple[int, str, tuple]:
    """Least cost, then first edits in the alphabet, and the repaired turns, over all ways to edit."""

    @lru_cache(None)
    def best(i: int, last: str | None, inserted: int) -> tuple:
        ways = []

        def way(cost: int, letter: str, kept: tuple, rest: tuple) -> None:
            if rest:
                ways.append((cost + rest[0], letter + rest[1], kept + rest[2]))

        if i == len(turns) and last in (None, "assistant"):
            ways.append((0, "", ()))
        speaker = ANSWER[last]
        if inserted < 3:
            way(5, "I", ((speaker, ""),), best(i, speaker, inserted + 1))
        if i < len(turns):
            role, text, fault = turns[i]
            way(2, "D", (), best(i + 1, last, 0))
            if fault not in ("blank", "duplicate"):
                more = 5 if fault == "truncated" else 0
                if role == speaker or (role == "system" and last is None):
                    way(more, "K", ((role, text),), best(i + 1, role, 0))
                way(more + 1, "R", ((speaker, text),), best(i + 1, speaker, 0))
        return min(ways, default=())

    return best(0, None, 0)


def first_faults(turns: list[tuple[str, str]]) -> tuple[tuple[str, str, str | None], ...]:
    seen, found = set(), []
    for role, text in turns:
        words = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add((role, text))
        found.append((role, text, fault))
    return tuple(found)


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    rng = random.Random(2)
    roles = {"s": "system", "u": "user", "a": "assistant", "-": "other"}
    for n in range(30):
        for letters in ("".join(rng.choices(source, k=n)) for source in ("sua-SUA=1230", "uauauaSs1") for _ in range(15)):
            turns = tuple((roles[r], "", (None, "truncated", "blank")[kind]) for r, kind in map(turn_repair._TURN.get, letters))
            cost, edits = cheapest_edits(letters)
            audit = "".join(edits).translate(str.maketrans("uaUA", "IIRR"))
            assert (cost, audit) == exhaustive(turns)[:2], letters


def test_costs_are_kept_only_at_checkpoints():
    cost, edits = cheapest_edits("ua" * 50_000)
    assert cost == 0 and len(edits.gi_frame.f_locals["checkpoints"]) < 700
    assert set(edits) == {"K"}


def test_repairs_equal_an_exhaustive_search(spark):
    rng = random.Random(4)
    texts = ["Yes.", "No!", "Why?", "and then", "", "  \n", "Fine. ", "日本。"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    conversations = {c: [(rng.randint(0, 9), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 9))] for c in range(150)}
    # One conversation holds more turns than all others together, over several runs and tasks.
    conversations[1000] = [(i, ("user", "assistant")[i % 2], f"Turn {i}{'.' if i % 7 else ''}") for i in range(3000)]
    rows = [(c, *turn, "clash") for c, turns in conversations.items() for turn in turns]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(5)
    summary, repaired = conversation_repairs(table)
    got = {r.conversation: r for r in summary.collect()}
    digests = {r.conversation: r.sha256 for r in conversation_digests(repaired).collect()}
    assert sorted(got) == sorted(conversations)
    for c, turns in conversations.items():
        ordered = first_faults([t[1:] for t in sorted(turns)])
        faults = [t[2] for t in ordered]
        initials = [t[0][:1] for t in ordered]
        numbers = {t[0] for t in turns}
        assert got[c].gaps == max(numbers) - min(numbers) + 1 - len(numbers)
        assert (got[c].blank, got[c].duplicate, got[c].truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert got[c].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        if c == 1000:
            assert len(got[c].audit) >= 3000
            continue
        cost, audit, left = exhaustive(ordered)
        assert (got[c].cost, got[c].audit) == (cost, audit)
        assert digests.get(c) == (hashlib.sha256("\n".join(map(":".join, left)).encode()).hexdigest() if left else None)


def test_nulls_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    summary, repaired = conversation_repairs(spark.createDataFrame([], schema))
    assert not summary.collect() and not repaired.collect() and not conversation_digests(repaired).collect()
    rows = [(1, None, None, None), (1, None, "user", "Hi."), (1, 3, "assistant", "Ho."), (None, 1, "user", "Lost."), (2, None, None, None)]
    summary, repaired = conversation_repairs(spark.createDataFrame(rows, schema))
    assert {(r.conversation, r.gaps, r.blank, r.audit) for r in summary.collect()} == {(1, 0, 1, "DKK"), (2, 0, 1, "D")}
    assert sorted((r.role, r.text) for r in repaired.collect()) == [("assistant", "Ho."), ("user", "Hi.")]
