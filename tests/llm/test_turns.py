"""Conversation repair against a search over single edits.  All chat turns are made up for the tests."""

import heapq
import random
from collections import Counter, defaultdict

from vigil.llm.turns import repair_report, repaired_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost string"
NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
FULL = {"u": "user", "a": "assistant"}


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        words = (text or "").strip(" \t\n\v\f\r")
        found.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(turns):
    """(cost, edits, repaired turns) by trying single edits, the cheapest first."""
    found, done, waiting = faults(turns), set(), [(0, "", 0, 0, ())]
    while True:
        cost, edits, i, place, out = heapq.heappop(waiting)
        if (i, place) in done:
            continue
        done.add((i, place))
        if i == len(turns) and place in (0, 3):
            return cost, edits, out
        for initial, after in NEXT[place].items():
            if initial in FULL:
                heapq.heappush(waiting, (cost + 3, edits + "I", i, after, (*out, (FULL[initial], ""))))
        if i == len(turns):
            continue
        _, role, text = turns[i]
        heapq.heappush(waiting, (cost + 4, edits + "D", i + 1, place, out))
        if found[i] in ("", "truncated"):
            own = cost + 3 * (found[i] == "truncated")
            for initial, after in NEXT[place].items():
                if (role or " ")[:1] == initial:
                    heapq.heappush(waiting, (own, edits + "K", i + 1, after, (*out, (role, text))))
                if initial in FULL:
                    heapq.heappush(waiting, (own + 3, edits + "R", i + 1, after, (*out, (FULL[initial], text))))


def conversations():
    rows, pick = [], random.Random(5)
    for c in [*range(60), None]:
        for turn in range(pick.randint(1, 9)):
            role = pick.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = pick.choice(["Yes.", "No!", "cut of", "", " \n", None, f"Turn {turn}?", "Yes."])
            rows += [(c, pick.choice([turn, turn, turn, turn + 1, None]), role, text, "x")] * pick.choice([1, 1, 1, 2, 3])
    rows += [(99, t, ("user", "assistant")[t % 2] if t % 7 else "user", f"Said {t}." if t % 11 else "Again.", "x") for t in range(400)]
    return rows


def check(spark, rows):
    own = defaultdict(list)
    for c, turn, role, text, _ in rows:
        own[c].append((turn, role, text))
    reports, repaired = Counter(), Counter()
    for c, turns in own.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1] or " ", " " if t[2] is None else t[2]))
        known = [t[0] for t in turns if t[0] is not None]
        gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
        found = Counter(faults(turns))
        initials = [(t[1] or " ")[:1] for t in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        cost, edits, out = cheapest(turns)
        reports[c, gaps, found["blank"], found["duplicate"], found["truncated"], illegal, cost, edits] += 1
        repaired.update((c, at, *turn) for at, turn in enumerate(out))
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    report = repair_report(table).checkpoint()
    assert Counter(map(tuple, report.collect())) == reports
    turns = repaired_turns(table, report)
    assert Counter(map(tuple, turns.drop("edit").collect())) == repaired
    assert {r.edit for r in turns.collect()} <= {"K", "R", "I"}


def test_equals_search(spark):
    check(spark, conversations())


def test_runs_of_one_conversation_meet(spark):
    """One conversation over many tasks: its runs are parsed apart and joined."""
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        check(spark, [(7, t // 2, ("user", "assistant", "system")[t * t % 3], f"Line {t % 50}" + "." * (t % 5 > 0), "x") for t in range(300)])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)


def test_nothing(spark):
    empty = spark.createDataFrame([], SCHEMA)
    report = repair_report(empty)
    assert report.count() == 0 and repaired_turns(empty, report).count() == 0
