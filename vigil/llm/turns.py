"""Repair of damaged conversations by the cheapest edits.

A sound conversation is empty, or opens with an optional system message and
goes on in pairs of user and assistant.  Turns may be kept, given another role,
deleted or inserted, each at a price.

The edits come from weighted interval parsing.  A nonterminal of the grammar
says which role stands before and after a span of turns.  Its cell holds the
least (cost, edits) that make the span fit.  Rules are binary: a span is made of two
shorter ones that meet at a role.  Cells of single turns, closed under
insertions, are combined bottom-up into spans of 2, 4, 8 turns and so on.
Because a nonterminal names the roles at its ends, every way to split a span
gives the same best cell, so one split is enough.

A long conversation is split over tasks.  Each parses its own run of turns,
and only the cells of these runs meet.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPACES = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: Where a role leads: from the start, after a system, a user or an assistant turn (0 to 3).
MOVES = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
PLACES = range(4)
#: Places where a conversation may end.
SOUND_ENDS = (0, 3)

#: Spans up to this many turns are remembered; most conversations share them.
SHORT = 16

Cells = dict[tuple[int, int], tuple[int, str]]


def _put(cells: Cells, at: tuple[int, int], cost: int, edits: str) -> None:
    if at not in cells or (cost, edits) < cells[at]:
        cells[at] = (cost, edits)


def joined(left: Cells, right: Cells) -> Cells:
    """Cells of a span made of two: the cheapest meeting place for every pair of ends."""
    cells: Cells = {}
    for (a, b), (cost, edits) in left.items():
        for c in PLACES:
            if (b, c) in right:
                more, others = right[b, c]
                _put(cells, (a, c), cost + more, edits + others)
    return cells


def _insertions() -> Cells:
    """Cells of no turn at all: what insertions alone can do."""
    once: Cells = {(p, p): (0, "") for p in PLACES}
    for role in "ua":
        for a, b in MOVES[role].items():
            _put(once, (a, b), INSERT, "I")
    cells = once
    for _ in PLACES:
        cells = joined(cells, once)
    return cells


INSERTIONS = _insertions()


def _turn(mark: str) -> Cells:
    """Cells of one turn: ``x`` must go; else the initial of its role, a capital if truncated."""
    cells: Cells = {(p, p): (DELETE, "D") for p in PLACES}
    if mark != "x":
        more = TRUNCATED if mark.isupper() else 0
        for role in "ua":
            for a, b in MOVES[role].items():
                _put(cells, (a, b), REROLE + more, "R")
        for a, b in MOVES.get(mark.lower(), {}).items():
            _put(cells, (a, b), more, "K")
    return joined(joined(INSERTIONS, cells), INSERTIONS)


@lru_cache(maxsize=1 << 14)
def _short_span(marks: str) -> Cells:
    return _turn(marks) if len(marks) == 1 else _halves(marks)


def _halves(marks: str) -> Cells:
    half = 1 << (len(marks) - 1).bit_length() - 1
    return joined(parse(marks[:half]), parse(marks[half:]))


def parse(marks: str) -> Cells:
    """Cells of a span of turns, given one mark a turn."""
    return _short_span(marks) if len(marks) <= SHORT else _halves(marks)


def cheapest(cells: Cells) -> tuple[int, str]:
    """Least (cost, edits) of a whole conversation."""
    return min(cells[0, end] for end in SOUND_ENDS if (0, end) in cells)


def _in_order(turn: str, role: str, text: str) -> dict[str, Column]:
    """Sort keys of turns: the turn number, then role and text.  Long texts are told
    apart by their start and a hash."""
    words = F.coalesce(F.col(text), F.lit(" "))
    return {
        "turn": F.col(turn).cast("bigint"), "role": F.coalesce(F.col(role), F.lit(" ")), "head": F.substring(words, 1, 64),
        "hash": F.unhex(F.md5(words.cast("binary"))),
    }


def _facts(conversations: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """What repair needs to know of every turn: narrow rows, copies counted as ``n``."""
    ending = F.rtrim(F.coalesce(F.col(text), F.lit("")), F.lit(SPACES))
    fault = F.when(ending == "", "blank").when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    keys = _in_order(turn, role, text)
    turns = (
        conversations.select(F.col(conversation).alias("id"), *[c.alias(k) for k, c in keys.items()], fault.alias("fault"))
        .groupBy("id", *keys, "fault").agg(F.count(F.lit(1)).alias("n"))
    )
    place = F.struct(F.col("turn").isNotNull(), F.col("turn"))
    again = (
        turns.groupBy(F.col("id").alias("__id"), F.col("role").alias("__role"), F.col("hash").alias("__hash"))
        .agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1").drop("times")
    )
    same = F.col("id").eqNullSafe(F.col("__id")) & (F.col("role") == F.col("__role")) & (F.col("hash") == F.col("__hash"))
    seen = F.coalesce(place > F.col("first"), F.lit(False))
    return turns.join(again, same, "left").select(
        "id", *keys, "n", F.left("role", F.lit(1)).alias("initial"),
        F.when((F.col("fault") != "blank") & seen, "duplicate").otherwise(F.col("fault")).alias("fault"),
    )


def _runs(facts: DataFrame) -> DataFrame:
    """Every conversation's turns in order, parsed in runs: one for each task that holds some of them."""
    kind = facts.schema["id"].dataType.simpleString()
    order = [F.col(c).asc_nulls_first() for c in ("id", "turn", "role", "head", "hash")]
    schema = (
        f"id {kind}, task int, least bigint, most bigint, turns bigint, initial string, final string, illegal bigint,"
        " blank bigint, duplicate bigint, truncated bigint, ends array<int>, costs array<bigint>, edits array<string>"
    )

    def run(own: list) -> dict:
        """One run from its rows (id, turn, initial, fault, n)."""
        counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        marks, illegal, before = [], 0, None
        for _, _, initial, fault, n in own:
            if fault in ("blank", "duplicate"):
                counts[fault] += n
                marks.append("x" * n)
            else:
                counts["duplicate"] += n - 1
                counts["truncated"] += fault == "truncated"
                mark = initial if initial in MOVES else "o"
                marks.append((mark.upper() if fault else mark) + "x" * (n - 1))
            illegal += n - 1 + (before is not None and before + initial not in ("su", "ua", "au"))
            before = initial
        cells = parse("".join(marks))
        known = [r[1] for r in own if r[1] is not None]
        return {
            "id": own[0][0], "task": TaskContext.get().partitionId(), "least": min(known, default=None), "most": max(known, default=None),
            "turns": len(set(known)), "initial": own[0][2], "final": before, "illegal": illegal, **counts,
            "ends": [4 * a + b for a, b in cells], "costs": [c for c, _ in cells.values()], "edits": [e for _, e in cells.values()],
        }

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def parsed(batches):
        held, done = [], []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if held and held[0][0] != row[0]:
                    done.append(run(held))
                    held = []
                held.append(row)
            if done:
                yield pa.RecordBatch.from_pylist(done, arrow)
                done = []
        if held:
            yield pa.RecordBatch.from_pylist([run(held)], arrow)

    ranged = facts.repartitionByRange(*order).sortWithinPartitions(*order)
    return ranged.select("id", "turn", "initial", "fault", "n").mapInArrow(parsed, schema)


def repair_report(
    conversations: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Faults of every conversation and the cheapest edits that repair it.

    Turns are taken by number, NULL first, then by role and text.  The first
    fault of a turn counts: blank (no text), duplicate (role and text seen
    earlier in the conversation), truncated (does not end in ``.``, ``!`` or ``?``).

    Columns: the conversation, ``gaps`` (turn numbers missing between the least
    and the greatest), ``blank``, ``duplicate``, ``truncated``, ``illegal``
    (neighbours whose roles may not follow one another), ``cost`` and ``audit``:
    one letter an edit, in order: Keep, Rerole, Delete, Insert.  Of equally cheap
    edits the first in the alphabet are taken.

    Blank and duplicate turns are deleted.  A NULL role is none, a NULL text is blank.
    Rows with a NULL conversation form one conversation.  Other columns are ignored.
    """
    facts = ("task", "least", "most", "turns", "initial", "final", "illegal", "ends", "costs", "edits")

    @F.arrow_udf("gaps bigint, illegal bigint, cost bigint, audit string")
    def together(groups: pa.Array) -> pa.Array:
        told = []
        for runs in groups.to_pylist():
            cells, last, final = None, None, None
            turns = illegal = 0
            for r in runs:
                own = {divmod(at, 4): (c, e) for at, c, e in zip(r["ends"], r["costs"], r["edits"])}
                cells = own if cells is None else joined(cells, own)
                illegal += r["illegal"] + (final is not None and final + r["initial"] not in ("su", "ua", "au"))
                turns += r["turns"] - (last is not None and last == r["least"])
                last, final = r["most"], r["final"]
            known = [r for r in runs if r["least"] is not None]
            span = known[-1]["most"] - known[0]["least"] + 1 if known else 0
            cost, audit = cheapest(cells)
            told.append({"gaps": span - turns, "illegal": illegal, "cost": cost, "audit": audit})
        return pa.array(told, pa.struct([("gaps", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())]))

    runs = _runs(_facts(conversations, conversation, turn, role, text))
    counts = [F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")]
    met = runs.groupBy("id").agg(*counts, F.sort_array(F.collect_list(F.struct(*facts))).alias("runs"))
    return met.withColumn("told", together("runs")).select(
        F.col("id").alias(conversation), "told.gaps", "blank", "duplicate", "truncated", "told.illegal", "told.cost", "told.audit"
    )


def repaired_turns(
    conversations: DataFrame, reports: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
    text: str = "text",
) -> DataFrame:
    """The conversations after the edits of their reports: (conversation, at, role, text, edit).

    ``at`` counts the repaired turns from 0; inserted ones have an empty text.  The turns
    of a conversation come together and in order.  They stream through one task, which
    never holds more than a batch of them and the edits.
    """
    kind = conversations.schema[conversation].dataType.simpleString()
    keys = _in_order(turn, role, text)
    turns = conversations.select(F.col(conversation).alias("id"), *[c.alias(k) for k, c in keys.items()], F.col(text).alias("text"))
    edits = reports.select(F.col(conversation).alias("id"), "audit")
    both = turns.unionByName(edits, allowMissingColumns=True)
    order = ["id", F.col("audit").isNull(), *[F.col(k).asc_nulls_first() for k in keys]]
    names = [conversation, "at", "role", "text", "edit"]

    def edit(batches):
        own, audit, at, place, count, tail = None, "", 0, 0, 0, 0
        for batch in batches:
            rows = []

            def put(said: str | None, words: str) -> None:
                """Add a turn; without a role it gets the one that must come next."""
                nonlocal place, count
                said = said or ("assistant" if place == 2 else "user")
                rows.append((own, count, said, words, audit[at]))
                place, count = MOVES[said[0]][place], count + 1

            for key, said, words, letters in zip(*(column.to_pylist() for column in batch.columns)):
                if letters is None:
                    while audit[at] == "I":
                        put(None, "")
                        at += 1
                    if audit[at] != "D":
                        put(said if audit[at] == "K" else None, words)
                    at += 1
                    while tail <= at < len(audit):
                        put(None, "")
                        at += 1
                else:
                    own, audit, at, place, count = key, letters, 0, 0, 0
                    tail = len(audit.rstrip("I"))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([
                pa.array(columns[0], batch.column(0).type), pa.array(columns[1], pa.int64()), *[pa.array(c, pa.string()) for c in columns[2:]],
            ], names)

    return (
        both.repartition("id").sortWithinPartitions(*order).select("id", "role", "text", "audit")
        .mapInArrow(edit, f"`{conversation}` {kind}, at bigint, role string, text string, edit string")
    )
