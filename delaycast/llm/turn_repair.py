"""Repair of conversations whose turns are missing, repeated, empty, cut off or mislabelled.

A well-formed conversation is empty, or user and assistant speak in turn, the user
first and the assistant last, perhaps after one system turn.  The cheapest edits
that make it so are found by dynamic programming from the end: from every turn on,
and for each of four states of the output before it, the least cost of the rest.

Keeping those costs for all turns of a long conversation would take much memory.
They are kept only at checkpoints, about the square root of the number of turns
apart.  The walk forward recomputes one stretch at a time from the checkpoint at its
end, and takes at each step the edit of smallest letter whose cost is tight.

Turns are dealt into short runs of the sorted table, and only one letter per turn is
gathered for each conversation, as many as its edits have.  Texts stay in their run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from delaycast.storage import materialize

REROLE_COST, DELETE_COST, INSERT_COST, CUT_OFF_COST = 1, 2, 5, 5

# One letter per turn: the initial of its role ("-" for any other), in the second
# row for a turn that is cut off, in the third for one that must go.
_INITIALS, _CUT_OFF, _MUST_GO = "sua-", "SUA=", "1230"
_TURN = {letter: (row[0], kind) for kind, rows in enumerate((_INITIALS, _CUT_OFF, _MUST_GO)) for letter, row in zip(rows, _INITIALS)}
_LEGAL_PAIRS = frozenset(("su", "ua", "au"))

# States of the output: nothing yet, a system turn, a user turn last, an assistant turn last.
_NEXT = (2, 2, 3, 2)
_KEPT = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
# Cost of the turns that must follow when all turns are used up.
_AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)
# Letters of edits by the state they lead to.
_INSERTED, _RELABELLED = "--ua", "--UA"
# Turns in one run of a conversation.
_RUN_BITS = 10


def _options(letter: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn in the order of their letters: letter, cost and state after it."""
    role, kind = _TURN[letter]
    yield "D", DELETE_COST, state
    if kind < 2:
        more = CUT_OFF_COST * kind
        if (role, state) in _KEPT:
            yield "K", more, _KEPT[role, state]
        yield "R", REROLE_COST + more, _NEXT[state]


_EDITS = {(letter, state): tuple(_options(letter, state)) for letter in _TURN for state in range(4)}


def _before(letter: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least costs from a turn on, given those from the next turn on."""
    edited = [min(cost + after[to] for _, cost, to in _EDITS[letter, state]) for state in range(4)]
    # At most two inserted turns help before a turn.
    return tuple(
        min(edited[s], INSERT_COST + edited[_NEXT[s]], 2 * INSERT_COST + edited[_NEXT[_NEXT[s]]]) for s in range(4)
    )


def cheapest_edits(letters: str) -> tuple[int, Iterator[str]]:
    """The least cost of repairing a conversation, and the edits of each turn.

    ``letters`` has one letter per turn.  A turn's edits end in ``D`` (delete), ``K``
    (keep), ``U`` or ``A`` (make it a turn of the user or assistant); before that, and
    at the end of the last turn's, stand ``u`` and ``a`` (insert an empty turn there).
    Of equally cheap repairs it is the one whose edits, named D, I, K and R, come
    first in the alphabet.
    """
    stretch = isqrt(len(letters)) + 1
    checkpoints = {len(letters): _AT_END}
    costs = _AT_END
    for i in range(len(letters) - 1, -1, -1):
        costs = _before(letters[i], costs)
        if i % stretch == 0:
            checkpoints[i] = costs
    return costs[0], _walk(letters, stretch, checkpoints)


def _walk(letters: str, stretch: int, checkpoints: dict[int, tuple[int, ...]]) -> Iterator[str]:
    state = 0
    for start in range(0, len(letters), stretch):
        end = min(start + stretch, len(letters))
        ahead = [checkpoints[end]]
        for i in range(end - 1, start - 1, -1):
            ahead.append(_before(letters[i], ahead[-1]))
        for i in range(start, end):
            here, after, edits = ahead.pop(), ahead[-1], ""
            delete, *others = _EDITS[letters[i], state]
            while delete[1] + after[state] > here[state] and INSERT_COST + here[_NEXT[state]] == here[state]:
                state = _NEXT[state]
                edits += _INSERTED[state]
                delete, *others = _EDITS[letters[i], state]
            if delete[1] + after[state] == here[state]:
                edits += "D"
            else:
                edit, _, state = next(o for o in others if o[1] + after[o[2]] == here[state])
                edits += edit if edit == "K" else _RELABELLED[state]
            while i == len(letters) - 1 and _AT_END[state]:
                state = _NEXT[state]
                edits += _INSERTED[state]
            yield edits


def _illegal_pairs(letters: str) -> int:
    initials = [_TURN[letter][0] for letter in letters]
    return sum(a + b not in _LEGAL_PAIRS for a, b in zip(initials, initials[1:]))


def _repairs(runs: str) -> Column:
    """Cost, edits of each run and neighbours out of order, for a column of conversations in runs of letters."""

    @F.arrow_udf("struct<cost: long, illegal: long, edits: array<string>>")
    def repaired(conversations: pa.Array) -> pa.Array:
        costs, illegal, edits = [], [], []
        for conversation in conversations:
            parts = conversation.as_py()
            letters = "".join(parts)
            cost, per_turn = cheapest_edits(letters)
            costs.append(cost)
            illegal.append(_illegal_pairs(letters))
            edits.append(["".join(islice(per_turn, len(part))) for part in parts])
        return pa.StructArray.from_arrays(
            [pa.array(costs, pa.int64()), pa.array(illegal, pa.int64()), pa.array(edits, pa.list_(pa.string()))],
            ["cost", "illegal", "edits"],
        )

    return repaired.asNondeterministic()(F.col(runs))


# White space of ASCII, bytes 0x20 and 0x09 to 0x0D.
_SPACE = " \t\n\x0b\f\r"


def _in_order(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns with their ``place``: consecutive numbers along each task's part of the sorted table."""
    order = [F.col(c).asc_nulls_first() for c in ("conversation", "turn", "role")]
    named = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    ordered = named.repartitionByRange(*order).sortWithinPartitions(*order, "text")
    return materialize(ordered.withColumn("place", F.monotonically_increasing_id()), "turns")


def _with_faults(ordered: DataFrame) -> DataFrame:
    """The first fault of every turn, if any."""
    content = F.sha2(F.concat_ws("\n", F.octet_length("role"), "role", "text"), 256)
    known = ordered.select("conversation", "place", content.alias("content"))
    repeated = known.groupBy("conversation", "content").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = known.join(repeated, ["conversation", "content"]).where("place > first").select("place", F.lit(True).alias("copy"))
    last = F.substring(F.rtrim("text", F.lit(_SPACE)), -1, 1)
    fault = (
        F.when(last == "", "blank").when(F.col("copy"), "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    )
    return ordered.join(copies, "place", "left").select("conversation", "turn", "place", "role", fault.alias("fault"))


def conversation_repairs(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """What each conversation lacks with its cheapest repair, and the turns of the repaired conversations.

    The first table has a row per conversation: ``conversation``, the numbers of turn
    numbers missing between the first and last (``gaps``), of turns by their first
    fault (``blank``, ``duplicate``, ``truncated``) and of neighbours whose roles do not
    follow each other (``illegal``), the ``cost`` of the repair and its ``audit``: D, I, K
    or R for each deleted, inserted, kept and relabelled turn.

    The second has the turns left: ``conversation``, ``place`` and ``nth``, which sort them,
    ``role`` and ``text``.  Inserted turns have an empty text.

    Turns are taken by number, without number first; turns of one number by role and
    text.  Null roles and texts are empty.  Turns without a conversation are left out.
    """
    ordered = _in_order(turns, conversation, turn, role, text)
    initial = F.substring("role", 1, 1)
    place_in_row = F.when(initial.isin("s", "u", "a"), F.instr(F.lit(_INITIALS), initial)).otherwise(4)
    row = (
        F.when(F.col("fault").isin("blank", "duplicate"), _MUST_GO).when(F.col("fault") == "truncated", _CUT_OFF).otherwise(_INITIALS)
    )
    faults = _with_faults(ordered).select(
        "conversation", "turn", "place", "fault", F.shiftright("place", _RUN_BITS).alias("run"),
        F.substring(row, place_in_row, F.lit(1)).alias("letter"),
    )

    def count(fault: str) -> Column:
        return F.count_if(F.coalesce(F.col("fault") == fault, F.lit(False))).alias(fault)

    in_order = F.sort_array(F.collect_list(F.struct("place", "letter")))
    runs = faults.groupBy("conversation", "run").agg(
        F.min("place").alias("start"), F.array_join(F.transform(in_order, lambda turn: turn["letter"]), "").alias("letters"),
        *map(count, ("blank", "duplicate", "truncated")),
    )
    whole = runs.groupBy("conversation").agg(
        F.sort_array(F.collect_list(F.struct("start", "letters"))).alias("runs"),
        *(F.sum(fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
    )
    whole = whole.withColumn("letters", F.col("runs.letters")).withColumn("repair", _repairs("letters"))
    whole = materialize(whole.withColumn("starts", F.col("runs.start")).drop("runs", "letters"), "repairs")
    numbers = ordered.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    )
    summary = whole.join(numbers, "conversation").select(
        "conversation", "gaps", "blank", "duplicate", "truncated", "repair.illegal", "repair.cost",
        F.translate(F.array_join("repair.edits", ""), "uaUA", "IIRR").alias("audit"),
    )
    return summary, _repaired_turns(ordered, whole)


def _repaired_turns(ordered: DataFrame, whole: DataFrame) -> DataFrame:
    """The turns that the edits leave, relabelled, with the inserted ones."""
    runs = whole.select(F.inline(F.arrays_zip(F.col("starts").alias("start"), F.col("repair.edits").alias("edits"))))
    per_turn = F.regexp_extract_all(F.col("edits"), F.lit("[ua]*[DKUA](?:[ua]+$)?"), F.lit(0))
    edits = runs.select("start", F.posexplode(per_turn).alias("nth", "edits"))
    edits = edits.select((F.col("start") + F.col("nth")).alias("place"), F.posexplode(F.split("edits", "")).alias("nth", "edit"))
    edited = ordered.join(edits.where(F.col("edit").isin(*"KUAua")), "place")
    role = F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant").otherwise(F.col("role"))
    text = F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text"))
    return edited.select("conversation", "place", "nth", role.alias("role"), text.alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's turns as ``role:text``, joined by line breaks.

    ``turns`` are the repaired turns of :func:`conversation_repairs`.  They pass one by one,
    so a conversation of any length takes little memory.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conversation, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if digest is None or conversation != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conversation, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield rows(done)
        if digest is not None:
            yield rows([(current, digest.hexdigest())])

    schema = turns.select("conversation").withColumn("sha256", F.lit("")).schema
    names = schema.names

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in found], to_arrow_schema(schema))

    sorted_turns = turns.repartition("conversation").sortWithinPartitions("conversation", "place", "nth")
    return sorted_turns.select("conversation", "role", "text").mapInArrow(hashed, schema)
