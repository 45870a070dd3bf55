"""Repair the turns of conversations at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Each turn is kept, given another role or
deleted, and empty turns may be inserted. The edits are a path through a
lattice of (turn, role state) with small integer costs, found by an auction:
every node has a price, a path grows along arcs that the prices make tight, and
shrinks where its last node must raise its price. Final prices are distances to
the end, so the arcs that stay tight spell all cheapest repairs, and following
them in letter order gives the first one.

Long conversations are cut into slices of turn numbers. A slice tells at which
cost it leads from any role state to any other; from these few numbers follow
the prices at its end, and then every slice is repaired on its own."""

import re
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.sources.tables import work_folder

# Role states: nothing yet, after the system turn, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = (USER, USER, ASSISTANT, USER)  # the state after the only role that may be added or given
_ROLE = {USER: "user", ASSISTANT: "assistant"}
_KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
_ENDS = (0, 4, 2, 0)  # cost of the turns that must still be added at the end of a conversation
_NEVER = 1 << 40
_INSERT, _DELETE, _RETOLD = 2, 3, 2
_UNNUMBERED = -(1 << 62)  # slice of the turns without a number
_BLANK = re.compile(r"[^\x20\x09-\x0D]")
_LAST = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")


class Lattice:
    """Turns that may stay, as (role initial, extra cost of staying), and the
    prices of the four states behind the last one."""

    def __init__(self, turns: Sequence[tuple[str, int]], ends: Sequence[int], reachable: Sequence[int] = range(4)):
        self.turns, self.reachable = turns, reachable
        # Every later turn costs its extra at least.
        self.price, least = [[0] * 4 for _ in turns] + [[*ends]], min(ends)
        for i in reversed(range(len(turns))):
            least += turns[i][1]
            self.price[i] = [least] * 4

    def arcs(self, i: int, state: int) -> list[tuple[str, int, int, int]]:
        """Edits at a node by letter: (letter, cost, next turn, next state)."""
        initial, extra = self.turns[i]
        out = [("D", _DELETE, i + 1, state), ("I", _INSERT, i, _NEXT[state])]
        if (state, initial) in _KEPT:
            out.append(("K", extra, i + 1, _KEPT[state, initial]))
        out.append(("R", _RETOLD + extra, i + 1, _NEXT[state]))
        return [a for a in out if a[3] in self.reachable]

    def distance(self, i: int, state: int) -> int:
        """Least cost from a node to the end: extend and contract a path from
        there until it arrives."""
        path, price = [(i, state)], self.price
        while path[-1][0] < len(self.turns):
            i, state = path[-1]
            cost, to = min((cost + price[j][s], (j, s)) for _, cost, j, s in self.arcs(i, state))
            if price[i][state] < cost:
                price[i][state] = cost
                if len(path) > 1:
                    path.pop()
            else:
                path.append(to)
        return price[path[0][0]][path[0][1]]

    def trace(self, state: int) -> tuple[list[tuple[str, int]], int]:
        """The first of all cheapest paths by letters: edits with the state
        after each, and the last state."""
        i, out = 0, []
        left = self.distance(0, state)
        while i < len(self.turns):
            for letter, cost, j, s in self.arcs(i, state):
                # A price below the distance may look tight, so it is settled first.
                if cost + self.price[j][s] == left and cost + self.distance(j, s) == left:
                    i, state, left = j, s, left - cost
                    out.append((letter, s))
                    break
        return out, state


def crossing_costs(turns: Sequence[tuple[str, int]]) -> list[int]:
    """Cost of a slice from each state (rows) to each state at its end."""
    out = [_NEVER] * 16
    for end in range(4):
        into = (START,) if end == START else (START, SYSTEM) if end == SYSTEM else range(4)
        lattice = Lattice(turns, [0 if s == end else _NEVER for s in range(4)], into)
        for state in into:
            out[4 * state + end] = min(_NEVER, lattice.distance(0, state))
    return out


def _fault(text: str, seen: bool) -> str:
    if not _BLANK.search(text):
        return "blank"
    if seen:
        return "duplicate"
    return "" if _LAST.search(text)[0] in ".!?" else "truncated"


def _repair(turns: list[dict], state: int, ends: Sequence[int], last: bool) -> dict:
    """Edits, their cost and the repaired turns of a slice. Turns that must go
    are deleted where they stand, ahead of anything inserted there."""
    stay = [t for t in turns if t["fault"] in ("", "truncated")]
    path, state = Lattice(_lattice_turns(turns), ends).trace(state)
    if last:
        while state not in (START, ASSISTANT):
            state = _NEXT[state]
            path.append(("I", state))
    out, edits, at, kept, truncated = [], [], 0, iter(stay), 0

    def gone() -> int:
        here = at
        while here < len(turns) and turns[here]["fault"] in ("blank", "duplicate"):
            edits.append("D" * turns[here]["copies"])
            here += 1
        return here

    for letter, after in path:
        at = gone()
        edits.append(letter)
        if letter == "I":
            out.append({"role": _ROLE[after], "text": ""})
            continue
        at, turn = at + 1, next(kept)
        if letter != "D":
            out.append({"role": turn["role"] if letter == "K" else _ROLE[after], "text": turn["text"]})
            truncated += turn["fault"] == "truncated"
    gone()
    letters = "".join(edits)
    cost = _DELETE * letters.count("D") + _INSERT * letters.count("I") + _RETOLD * letters.count("R") + truncated
    return {"edits": letters, "repaired": out, "cost": cost}


def _lattice_turns(turns: list[dict]) -> list[tuple[str, int]]:
    return [(t["role"][:1], int(t["fault"] == "truncated")) for t in turns if t["fault"] in ("", "truncated")]


_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string()), ("fault", pa.string()), ("copies", pa.int64())]))
_DONE = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_SCHEMA = {
    "conv_id": (pa.int64(), "bigint"), "slice": (pa.int64(), "bigint"), "blank": (pa.int64(), "bigint"),
    "duplicate": (pa.int64(), "bigint"), "truncated": (pa.int64(), "bigint"), "illegal": (pa.int64(), "bigint"),
    "first": (pa.string(), "string"), "last": (pa.string(), "string"), "cost": (pa.int64(), "bigint"), "edits": (pa.string(), "string"),
    "repaired": (_DONE, "array<struct<role string, text string>>"), "crossing": (pa.list_(pa.int64()), "array<bigint>"),
    "turns": (_TURNS, "array<struct<role string, text string, fault string, copies bigint>>"),
}
_LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}


def _batch(rows: list[dict], names: Sequence[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], _SCHEMA[n][0]) for n in names], [*names])


def _ddl(names: Sequence[str]) -> str:
    return ", ".join(f"`{n}` {_SCHEMA[n][1]}" for n in names)


def _slices(rows: DataFrame) -> DataFrame:
    """Judge the sorted turns of each slice. A conversation of one slice is
    repaired at once; the others give their costs and turns."""

    def judged(conv: int | None, number: int | None, rows: Iterator[tuple]) -> dict:
        seen, alone, turns, before, illegal = set(), True, [], None, 0
        first = None
        for _, _, kind, _, role, text, copies, mark in rows:
            if kind == 0:  # this conversation has other slices
                alone = False
            elif kind == 1:  # a turn that an earlier slice holds
                seen.add(mark)
            else:
                fault = _fault(text, mark in seen)
                seen.add(mark)
                initial = role[:1]
                first = initial if first is None else first
                illegal += (before is not None and (before, initial) not in _LEGAL) + (copies - 1)
                before = initial
                one = fault in ("blank", "duplicate")
                turns.append({"role": role, "text": text, "fault": fault, "copies": copies if one else 1})
                if not one and copies > 1:
                    turns.append({"role": role, "text": text, "fault": "duplicate", "copies": copies - 1})
        out = {"conv_id": conv, "slice": number, "first": first, "last": before, "illegal": illegal,
               **{name: sum(t["copies"] for t in turns if t["fault"] == name) for name in ("blank", "duplicate", "truncated")}}
        if alone:
            out |= _repair(turns, START, _ENDS, True)
        else:
            out["crossing"], out["turns"] = crossing_costs(_lattice_turns(turns)), turns
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        done = []
        for (conv, number), held in groupby(every, itemgetter(0, 1)):
            done.append(judged(conv, number, held))
            if len(done) == 256:
                yield _batch(done, [*_SCHEMA])
                done = []
        yield _batch(done, [*_SCHEMA])

    return rows.mapInArrow(run, _ddl([*_SCHEMA]))


def _end_prices(slices: DataFrame) -> DataFrame:
    """Prices of the states at the end of each slice, from the last one back,
    and ``joint``: 1 if its first role can't follow the slice before."""

    def run(group: pa.Table) -> pa.Table:
        rows, price, out = group.sort_by("slice").to_pylist(), [*_ENDS], []
        for row in reversed(rows):
            out.append({"conv_id": row["conv_id"], "slice": row["slice"], "ends": price})
            price = [min(_NEVER, *(row["crossing"][4 * s + e] + price[e] for e in range(4))) for s in range(4)]
        for i, row in enumerate(reversed(out)):
            row["is_last"] = i == len(out) - 1
            row["joint"] = int(i > 0 and (rows[i - 1]["last"], rows[i]["first"]) not in _LEGAL)
        return pa.Table.from_pylist(out, pa.schema([("conv_id", pa.int64()), ("slice", pa.int64()), ("ends", pa.list_(pa.int64())),
                                                    ("is_last", pa.bool_()), ("joint", pa.int64())]))

    return slices.select("conv_id", "slice", "crossing", "first", "last").groupBy("conv_id").applyInArrow(
        run, "conv_id bigint, slice bigint, ends array<bigint>, is_last boolean, joint bigint")


def _states(priced: DataFrame) -> DataFrame:
    """The state in which the repaired conversation enters each slice."""

    def led(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            led_to = [[Lattice(_lattice_turns(r["turns"]), r["ends"]).trace(s)[1] if _reaches(r, s) else s for s in range(4)]
                      for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("slice"), pa.array(led_to, pa.list_(pa.int64()))],
                                             ["conv_id", "slice", "leads"])

    def walk(group: pa.Table) -> pa.Table:
        rows, state, states = group.sort_by("slice").to_pylist(), START, []
        for row in rows:
            states.append(state)
            state = row["leads"][state]
        return pa.table({"conv_id": pa.array([r["conv_id"] for r in rows], pa.int64()),
                         "slice": pa.array([r["slice"] for r in rows], pa.int64()), "state": pa.array(states, pa.int64())})

    return (priced.select("conv_id", "slice", "turns", "crossing", "ends")
            .mapInArrow(led, "conv_id bigint, slice bigint, leads array<bigint>")
            .groupBy("conv_id").applyInArrow(walk, "conv_id bigint, slice bigint, state bigint"))


def _reaches(row: dict, state: int) -> bool:
    return any(row["crossing"][4 * state + e] + row["ends"][e] < _NEVER for e in range(4))


def repair_conversations(turns: DataFrame, slice_turns: int = 256) -> DataFrame:
    """Repair all conversations of ``turns`` (``conv_id``, ``turn``, ``role``,
    ``text``; the roles' first letters count). One row per conversation and
    slice, in the order of ``slice``:

    - ``repaired``: the turns that stay, each with ``role`` and ``text``;
    - ``edits``: a letter for each edit in order, K(eep), R(ole), D(elete) or
      I(nsert). Of all cheapest repairs, the first by these letters is taken;
    - ``cost``: 2 for a new role, 3 for a deletion, 2 for an insertion, and 1
      for a truncated turn that stays;
    - ``blank`` turns and ``duplicate`` ones (role and text came before), which
      must go, and ``truncated`` ones, which don't end with ``.``, ``!`` or ``?``;
    - ``illegal``: neighbouring turns whose roles can't follow each other.

    Turns without a number come first; turns that share one are ordered by role
    and text. A null role or text counts as an empty one. Repeated rows are
    duplicates. Other columns are ignored, and an empty table gives no rows.

    A slice holds ``slice_turns`` turn numbers, so a conversation with a large
    share of all turns is spread over tasks. Equal rows are folded before they
    move. Turns of one conversation without a number share a slice."""
    spark = turns.sparkSession
    said = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    said = (said.groupBy(*said.columns).agg(F.count("*").alias("copies"))
            .withColumn("slice", F.coalesce(F.floor(F.col("turn") / slice_turns), F.lit(_UNNUMBERED)))
            .withColumn("mark", F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)))
    slim = said.groupBy("conv_id", "slice", "mark").agg(F.count("*").alias("n")).drop("n")
    # Only conversations of several slices need to know what the others hold.
    reach = F.min("slice").alias("lo"), F.max("slice").alias("hi")
    spread = slim.groupBy("conv_id").agg(*reach).where("lo < hi")
    wide = slim.join(spread.select(F.col("conv_id").alias("c")), F.col("conv_id").eqNullSafe(F.col("c")), "left_semi")
    firsts = wide.groupBy("conv_id", "mark").agg(*reach).where("lo < hi")
    later = (wide.alias("w").join(firsts.alias("f"), F.expr("w.conv_id <=> f.conv_id AND w.mark = f.mark AND w.slice > f.lo"))
             .select("w.conv_id", "w.slice", "w.mark"))
    names = ["conv_id", "slice", "kind", "turn", "role", "text", "copies", "mark"]

    def notes(rows: DataFrame, kind: int, mark: str) -> DataFrame:
        return rows.selectExpr("conv_id", "slice", f"{kind} AS kind", "CAST(NULL AS bigint) AS turn", "'' AS role", "'' AS text",
                               "0L AS copies", f"{mark} AS mark")

    every = (said.withColumn("kind", F.lit(2)).select(*names)
             .union(notes(wide.select("conv_id", "slice").distinct(), 0, "''")).union(notes(later, 1, "mark")))
    sliced = every.repartition("conv_id", "slice").sortWithinPartitions("conv_id", "slice", "kind", "turn", "role", "text")
    path = work_folder(spark, "dialogue_repair")
    _slices(sliced).write.parquet(path)
    slices = spark.read.parquet(path)
    shown = ["conv_id", "slice", "blank", "duplicate", "truncated", "illegal", "cost", "edits", "repaired"]
    whole = slices.where("crossing IS NULL").select(*shown)
    parts = slices.where("crossing IS NOT NULL")

    def at_slice(a: DataFrame, b: DataFrame) -> DataFrame:
        b = b.withColumnsRenamed({"conv_id": "_c", "slice": "_s"})
        return a.join(b, F.col("conv_id").eqNullSafe(F.col("_c")) & (F.col("slice") == F.col("_s"))).drop("_c", "_s")

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for r in rows:
                r |= _repair(r["turns"], r["state"], r["ends"], r["is_last"])
                r["illegal"] += r["joint"]
            yield _batch(rows, shown)

    priced = at_slice(parts, _end_prices(parts))
    mended = at_slice(priced, _states(priced)).mapInArrow(mend, _ddl(shown))
    return whole.union(mended)


def turn_gaps(turns: DataFrame) -> DataFrame:
    """``gaps`` of every conversation: turn numbers between its first and last
    one that no turn has. Turns without a number don't count."""
    numbers = turns.groupBy("conv_id", "turn").count().groupBy("conv_id")
    missing = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    return numbers.agg(F.coalesce(missing, F.lit(0)).alias("gaps"))
