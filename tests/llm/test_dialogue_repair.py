"""Repaired conversations against a search over all edits. All turns are made
up for these tests."""

import random
import re
from collections import defaultdict

import pytest

from barsmith.llm.dialogue_repair import repair_conversations, turn_gaps

SCHEMA = "conv_id bigint, turn bigint, role string, text string, slice int, copies int, mark string"


def cheapest(turns):
    """(cost, edits, repaired turns) of the cheapest repair, the first by its
    edits, by keeping the best way to every role state."""
    best = {"": (0, "", ())}  # state: last role initial

    def insert(best):
        for _ in range(2):
            for state, (cost, edits, out) in [*best.items()]:
                role = "assistant" if state == "u" else "user"
                way = (cost + 2, edits + "I", (*out, (role, "")))
                if role[0] not in best or way[:2] < best[role[0]][:2]:
                    best[role[0]] = way
        return best

    for role, text, fault in turns:
        after = defaultdict(list)
        for state, (cost, edits, out) in insert(best).items():
            after[state].append((cost + 3, edits + "D", out))
            if fault in ("", "truncated"):
                extra = fault == "truncated"
                if (role[:1] == "s" and state == "") or (role[:1] == "u" and state != "u") or (role[:1] == "a" and state == "u"):
                    after[role[:1]].append((cost + extra, edits + "K", (*out, (role, text))))
                new = "assistant" if state == "u" else "user"
                after[new[0]].append((cost + extra + 2, edits + "R", (*out, (new, text))))
        best = {state: min(ways) for state, ways in after.items()}
    ends = insert(best)
    return min(ends[s] for s in ("", "a") if s in ends)


def expected(rows):
    """Per conversation: faults, illegal neighbours and the cheapest repair."""
    held = defaultdict(list)
    for conv, turn, role, text in rows:
        held[conv].append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, turns in held.items():
        seen, judged = set(), []
        for _, _, role, text in sorted(turns):
            words = re.sub(r"[\x20\x09-\x0D]", "", text)
            fault = "blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated"
            seen.add((role, text))
            judged.append((role, text, fault))
        initials = [r[:1] for r, _, _ in judged]
        illegal = sum(pair not in {("s", "u"), ("u", "a"), ("a", "u")} for pair in zip(initials, initials[1:], strict=False))
        faults = [sum(f == name for _, _, f in judged) for name in ("blank", "duplicate", "truncated")]
        out[conv] = (*faults, illegal, *cheapest(judged))
    return out


def repaired(spark, rows, **options):
    turns = spark.createDataFrame([(*r, 1, 2, "m") for r in rows], SCHEMA).repartition(4)
    found = defaultdict(lambda: [0, 0, 0, 0, 0, "", ()])
    for r in sorted(repair_conversations(turns, **options).collect(), key=lambda r: r.slice):
        now = found[r.conv_id]
        for i, name in enumerate(("blank", "duplicate", "truncated", "illegal", "cost")):
            now[i] += r[name]
        now[5] += r.edits
        now[6] += tuple((t.role, t.text) for t in r.repaired)
    return {conv: tuple(x) for conv, x in found.items()}


def made_up(seed, conversations=150):
    draw = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", "More. ", "x ", "well ", None]
    roles = ["user", "assistant", "system", "user", "assistant", "tool", "", None]
    return [(conv, draw.choice([*range(-2, 9), None]) if conv % 3 == 0 else turn, draw.choice(roles[:draw.choice([2, 3, 8])]), draw.choice(texts))
            for conv in range(conversations) for turn in range(draw.randint(1, 9))]


@pytest.mark.parametrize("slice_turns", [1, 3, 256])
def test_repairs_are_the_cheapest(spark, slice_turns):
    rows = [*made_up(slice_turns), (None, 1, "user", "Hi."), (None, 2, "user", "Hi."), (-5, 1, "system", "Only.")]
    assert repaired(spark, rows, slice_turns=slice_turns) == expected(rows)


def test_long_conversation_is_cut(spark):
    draw = random.Random(4)
    rows = [(1, i, draw.choice(["user", "assistant"]), f"{draw.choice('abc')}{i % 400}{draw.choice(['.', ''])}") for i in range(1500)]
    assert repaired(spark, rows, slice_turns=100) == expected(rows)


def test_gaps_and_empty_table(spark):
    turns = spark.createDataFrame([(1, 2, "", ""), (1, 5, "", ""), (1, 5, "", ""), (1, None, "", ""), (2, None, "", "")],
                                  "conv_id bigint, turn bigint, role string, text string")
    assert {r.conv_id: r.gaps for r in turn_gaps(turns).collect()} == {1: 2, 2: 0}
    assert repair_conversations(turns.limit(0)).count() == 0
