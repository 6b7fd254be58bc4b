"""Finds the faults of conversations and the cheapest edits that make them regular.

Regular means: nothing, or turns of user and assistant by turns, after at most one
system turn. Turns can be kept, given the role that is due, or deleted, and empty
turns can be inserted.

Each conversation passes through one task in the order of its turns, and only the
state of a dynamic programme is held: for each role that the repaired turns may end
with, the lowest cost and a running hash of the text. How each state was reached is
noted in two bytes a turn, which go to a scratch file of the task when a
conversation has millions of turns.
"""

from __future__ import annotations

import hashlib
import tempfile
from array import array
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What the repaired turns end with: nothing yet, a system turn, a user's or the assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
# From any state the rest costs at most this much more than from any other.
NEVER_CAUGHT_UP = 2 * INSERT + DELETE
REGULAR_PAIRS = {"su", "ua", "au"}
IN_MEMORY = 1 << 23

BLANK, DUPLICATE, CUT, SOUND = "blank", "duplicate", "truncated", "sound"
REPAIRS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"

State = tuple[tuple[int, ...] | None, ...]


def _due(state: int) -> int:
    """The role that follows a state when it is freely chosen."""
    return ASSISTANT if state == USER else USER


@cache
def step(state: State, initial: str, fault: str) -> tuple[int, State, tuple]:
    """Take one turn into account.

    ``state`` has (cost above the lowest, rank of the edits so far in ASCII order) for each
    role that can be last, or None. Returns how much the lowest cost rises, the new state,
    and for each last role the one before this turn and the edits made.
    """
    found: dict[int, tuple] = {}
    for before, reached in enumerate(state):
        if reached is None:
            continue
        last, cost = before, reached[0]
        for inserts in range(3):
            options = [("D", DELETE, last)]
            if fault in (CUT, SOUND):
                extra = TRUNCATED if fault == CUT else 0
                if initial == "s" and last == NOTHING:
                    options.append(("K", extra, SYSTEM))
                due = _due(last)
                options.append(("K", extra, due) if ROLES[due][0] == initial else ("R", REROLE + extra, due))
            for edit, price, after in options:
                way = (cost + price, reached[1], "I" * inserts + edit, before)
                found[after] = min(found.get(after, way), way)
            last, cost = _due(last), cost + INSERT
    lowest = min(way[0] for way in found.values())
    found = {after: way for after, way in found.items() if way[0] <= lowest + NEVER_CAUGHT_UP}
    ranks = {after: rank for rank, after in enumerate(sorted(found, key=lambda after: found[after][1:3]))}
    ways = [found.get(after) for after in range(4)]
    return lowest, tuple(w and (w[0] - lowest, ranks[i]) for i, w in enumerate(ways)), tuple(w and (w[3], w[2]) for w in ways)


class Repair:
    """The repair of one conversation, turn by turn."""

    def __init__(self) -> None:
        self.cost, self.state = 0, ((0, 0), None, None, None)
        self.texts = [hashlib.sha256(), None, None, None]
        self.kinds: dict[tuple, int] = {}
        self.ways, self.spilled = array("H"), None
        self.counts = dict.fromkeys((BLANK, DUPLICATE, CUT, SOUND), 0)
        self.illegal = self.distinct = 0
        self.initial = self.first = self.last = None

    def add(self, turn: int | None, role: str, text: str, fault: str) -> None:
        self.counts[fault] += 1
        initial = role[:1]
        self.illegal += self.initial is not None and self.initial + initial not in REGULAR_PAIRS
        self.initial = initial
        if turn is not None and turn != self.last:
            self.distinct += 1
            self.first, self.last = turn if self.first is None else self.first, turn
        rise, self.state, ways = step(self.state, initial if initial in ("s", "u", "a") else "", fault)
        self.cost += rise
        self.ways.append(self.kinds.setdefault(ways, len(self.kinds)))
        if len(self.ways) >= IN_MEMORY:
            self.spilled = self.spilled or tempfile.TemporaryFile()
            self.ways.tofile(self.spilled)
            self.ways = array("H")
        said = f":{text}".encode()
        self.texts = [way and self._written(way, role.encode(), said) for way in ways]

    def _written(self, way: tuple[int, str], role: bytes, said: bytes):
        """The hash of the repaired text after these edits."""
        last, edits = way
        if edits == "D":
            return self.texts[last]
        text = self.texts[last].copy()
        for edit in edits:
            if edit != "D":
                due = _due(last)
                kept = edit == "K"
                text.update((b"\n" if last else b"") + (role if kept else ROLES[due].encode()) + (b":" if edit == "I" else said))
                last = SYSTEM if kept and role[:1] == b"s" else due
        return text

    def _ways_back(self) -> Iterator[int]:
        yield from reversed(self.ways)
        if self.spilled:
            size = IN_MEMORY * self.ways.itemsize
            for start in range(self.spilled.tell() - size, -1, -size):
                self.spilled.seek(start)
                part = array("H")
                part.fromfile(self.spilled, IN_MEMORY)
                yield from reversed(part)

    def result(self) -> tuple:
        """The columns of ``REPAIRS`` but the first."""
        ends = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
        cost, _, tail, last = min((s[0] + INSERT * len(ends[i]), s[1], ends[i], i) for i, s in enumerate(self.state) if s)
        self.texts[last] = self._written((last, tail), b"", b"") if tail else self.texts[last]
        text, edits, kinds = self.texts[last].hexdigest(), [tail], list(self.kinds)
        for way in self._ways_back():
            last, edit = kinds[way][last]
            edits.append(edit)
        if self.spilled:
            self.spilled.close()
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return gaps, self.counts[BLANK], self.counts[DUPLICATE], self.counts[CUT], self.illegal, self.cost + cost, "".join(reversed(edits)), text


def _fault(text: Column) -> Column:
    """The fault of a turn by itself."""
    blank = ~text.rlike(r"[^\x20\x09-\x0D]")
    return F.when(blank, BLANK).when(F.col("_again"), DUPLICATE).when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), CUT).otherwise(SOUND)


def marked_turns(turns: DataFrame) -> DataFrame:
    """Turns with ``fault``: blank, duplicate (role and text came earlier), truncated (no closing mark) or sound.

    Repeats are marked before conversations are brought together, so no task needs to know all texts of one.
    """
    texts = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    return texts.withColumn("_again", F.row_number().over(same) > 1).withColumn("fault", _fault(F.col("text"))).drop("_again")


def by_conversation(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Rows of one conversation next to each other, in order."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def repair_conversations(turns: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """The faults of each conversation and its cheapest repair.

    ``turns`` has conv_id, turn, role and text; turns are taken by number (nulls first), then
    role and text. A null role or text is empty; turns without conv_id are left out. Conversations of ``listed`` (a table with
    conv_id) are reported even without turns. An empty table gives no rows.

    Returns the columns of ``REPAIRS``: missing turn numbers; turns by fault; neighbours whose
    roles don't follow each other; the cost; ``audit``, the edits in order (K keep, R change the
    role, D delete, I insert), of equally cheap ones the first in ASCII order; and the SHA-256 of
    the repaired turns as ``role:text`` lines. ``repaired_turns`` carries the edits out.
    """
    rows = marked_turns(turns)
    if listed is not None:
        rows = rows.unionByName(listed.where("conv_id IS NOT NULL").select("conv_id").distinct(), allowMissingColumns=True)
    numbered = rows.select("conv_id", F.coalesce("turn", F.lit(0)).cast("long").alias("turn"), F.col("turn").isNotNull().alias("numbered"), "role", "text", "fault")

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, repaired, done = None, None, []
        for batch in batches:
            for conv, turn, known, role, text, fault in zip(*(batch[c].tolist() for c in batch.columns)):
                if repaired is None or conv != current:
                    if repaired is not None:
                        done.append((current, *repaired.result()))
                    current, repaired = conv, Repair()
                if fault is not None:
                    repaired.add(turn if known else None, role, text, fault)
            yield pd.DataFrame(done, columns=names)
            done = []
        if repaired is not None:
            yield pd.DataFrame([(current, *repaired.result())], columns=names)

    names = [column.split()[0] for column in REPAIRS.split(", ")]
    return by_conversation(numbered, "numbered", "turn", "role", "text", F.col("fault").desc()).mapInPandas(repair, REPAIRS)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns after the edits of ``repair_conversations``: conv_id, turn (counted from 0), role, text and edit."""
    plans = repairs.select("conv_id", F.lit(-1).alias("_kind"), "audit")
    rows = marked_turns(turns).withColumn("_kind", F.col("turn").isNotNull().cast("int")).unionByName(plans, allowMissingColumns=True)
    ordered = by_conversation(rows, "_kind", "turn", "role", "text", F.col("fault").desc()).select("conv_id", "role", "text", "audit")

    def edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edits, conv, number, last, made = iter(""), None, 0, NOTHING, []

        def write(letter: str, role: str = "", text: str = "") -> None:
            nonlocal number, last
            due = _due(last)
            made.append((conv, number, role if letter == "K" else ROLES[due], text, letter))
            number, last = number + 1, SYSTEM if letter == "K" and role[:1] == "s" else due

        def close() -> None:
            for letter in edits:
                write(letter)

        for batch in batches:
            for key, role, text, audit in zip(*(batch[c].tolist() for c in batch.columns)):
                if audit is not None:
                    close()
                    edits, conv, number, last = iter(audit), key, 0, NOTHING
                    continue
                for letter in edits:
                    if letter != "D":
                        write(letter, *(role, text) if letter != "I" else ())
                    if letter != "I":
                        break
            yield pd.DataFrame(made, columns=["conv_id", "turn", "role", "text", "edit"])
            made.clear()
        close()
        yield pd.DataFrame(made, columns=["conv_id", "turn", "role", "text", "edit"])

    return ordered.mapInPandas(edit, "conv_id long, turn long, role string, text string, edit string")
