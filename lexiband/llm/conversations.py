"""Repair of conversations whose turns are blank, repeated, out of turn or missing.

A sound conversation may begin with a system turn, and then user and assistant
take turns, the assistant last: ``(s?(ua)+)?`` by the roles' initials. The
cheapest edits that give such a conversation are found by dynamic programming
over its turns:

| Edit | | Cost |
| --- | --- | --- |
| K | keep the turn as it is | 0 |
| R | give it the role user or assistant | 2 |
| D | delete it; blank and repeated turns must go | 3 |
| I | insert an empty turn of user or assistant | 2 |

A truncated turn that stays costs 1 more. Of equally cheap repairs the one whose
string of edits comes first in ASCII order is taken.

The work is one secondary sort: conversations are dealt to tasks by their id, and
a task reads their turns in order, carrying the state of the dynamic programme
from one Arrow batch to the next. What each turn adds is four bytes, one for each
state that the conversation can be in, which tell how that state was reached. Once
a conversation has ended, they are followed back from the cheapest end. The turns
and these bytes of a giant conversation go to temporary files of the task, so its
memory stays bounded; a lost task begins again from the shuffled turns.
"""

from __future__ import annotations

import hashlib
import mmap
import pickle
import tempfile
from collections.abc import Iterator
from functools import cache
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
# Of one conversation this much stays in memory, in characters of text and in bytes of steps.
TEXT_IN_MEMORY, STEPS_IN_MEMORY = 1 << 26, 1 << 24
ROWS_PER_BATCH, TEXT_PER_BATCH = 4096, 1 << 24

# States: nothing said yet, and after a turn of the system, the user, the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ENDINGS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# What can happen at a turn: up to two turns are inserted before it, then it is edited. An insertion before a deleted turn can as well come after it.
MOVES = [(state, edits) for state in range(4) for edits in ("D", "K", "R", "IK", "IR", "IIK", "IIR")]


def expected(state: int) -> int:
    """The state after the turn of a user or assistant that can follow."""
    return ASSISTANT if state == USER else USER


def outcome(state: int, edits: str, initial: str, truncated: bool) -> tuple[int, int] | None:
    """The state and cost that ``edits`` lead to at a turn with this role, or None if they aren't possible."""
    cost = INSERT * edits.count("I")
    for _ in range(edits.count("I")):
        state = expected(state)
    if edits[-1] == "D":
        return state, cost + DELETE
    if edits[-1] == "R":
        return expected(state), cost + REROLE + TRUNCATED * truncated
    return ((FOLLOWS[state, initial], cost + TRUNCATED * truncated)) if (state, initial) in FOLLOWS else None


@cache
def advance(reached: tuple, initial: str, fault: str | None) -> tuple[tuple, int, bytes]:
    """One turn of the dynamic programme: the states reached after it, what all of them cost at least, and how each was reached.

    ``reached`` has for each state its cost above the cheapest and its place in
    the ASCII order of the edits so far, or None. There are few such tuples, so
    nearly every turn is a lookup. Edits up to a turn end with that turn's own
    letter; so none is the beginning of another, and their order is final.
    """
    best: dict[int, tuple] = {}
    for number, (state, edits) in enumerate(MOVES):
        if reached[state] is None or (fault in ("blank", "duplicate") and edits != "D"):
            continue
        if found := outcome(state, edits, initial, fault == "truncated"):
            to, cost = found
            new = (reached[state][0] + cost, reached[state][1], edits, number)
            best[to] = min(best.get(to, new), new)
    least = min(new[0] for new in best.values())
    order = sorted(best, key=lambda to: best[to][1:3])
    after = tuple((best[to][0] - least, order.index(to)) if to in best else None for to in range(4))
    return after, least, bytes(best[to][3] if to in best else 255 for to in range(4))


class Conversation:
    """The turns (turn, role, text, fault) of one conversation, in order, and its cheapest repair."""

    def __init__(self) -> None:
        self.turns: list[tuple] = []
        self.spilled = self.spilled_steps = None
        self.size = self.cost = self.count = 0
        self.steps = bytearray()
        self.reached = ((0, 0), None, None, None)

    def add(self, turn: tuple) -> None:
        _, role, text, fault = turn
        self.turns.append(turn)
        self.count += 1
        self.size += len(text or "")
        self.reached, cost, steps = advance(self.reached, (role or " ")[0], fault)
        self.cost += cost
        self.steps += steps
        if self.size > TEXT_IN_MEMORY:
            self.spilled = self.spilled or tempfile.TemporaryFile()
            pickle.dump(self.turns, self.spilled)
            self.turns, self.size = [], 0
        if len(self.steps) > STEPS_IN_MEMORY:
            self.spilled_steps = self.spilled_steps or tempfile.TemporaryFile()
            self.spilled_steps.write(self.steps)
            self.steps = bytearray()

    def _read(self) -> Iterator[tuple]:
        if self.spilled:
            end = self.spilled.tell()
            self.spilled.seek(0)
            while self.spilled.tell() < end:
                yield from pickle.load(self.spilled)
        yield from self.turns

    def repaired(self) -> Iterator[tuple]:
        """(edit, turn, role, text, fault, old role) in order, deleted turns too."""
        steps = self.steps
        if self.spilled_steps:
            self.spilled_steps.write(steps)
            self.spilled_steps.flush()
            steps = mmap.mmap(self.spilled_steps.fileno(), 0)
        ends = {s: (r[0] + INSERT * len(ENDINGS[s]), r[1]) for s, r in enumerate(self.reached) if r}
        state = last = min(ends, key=ends.get)
        for at in range(4 * (self.count - 1), -1, -4):
            move = steps[at + state]
            steps[at] = move
            state = MOVES[move][0]
        for number, (turn, role, text, fault) in enumerate(self._read()):
            edits = MOVES[steps[4 * number]][1]
            for _ in edits[:-1]:
                state = expected(state)
                yield "I", None, ROLES[state], "", None, None
            if edits[-1] == "D":
                yield "D", turn, None, text, fault, role
                continue
            state = expected(state) if edits[-1] == "R" else FOLLOWS[state, role[0]]
            yield edits[-1], turn, ROLES[state] if edits[-1] == "R" else role, text, fault, role
        for _ in ENDINGS[last]:
            state = expected(state)
            yield "I", None, ROLES[state], "", None, None


def _marked(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, fault): ``turns`` in the order of their conversations, and what is wrong with each turn."""
    spoken = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    content = [F.xxhash64("role", "text").alias("_a"), F.xxhash64(F.lit(1), "role", "text").alias("_b")]
    rows = turns.select("conv_id", "turn", "role", "text", spoken.alias("_spoken"), *content)
    # Structs put a null turn first.
    uses = rows.groupBy(F.col("conv_id").alias("_conv"), F.col("_a").alias("_a2"), F.col("_b").alias("_b2")).agg(
        F.min(F.struct("turn")).alias("_first"), F.count(F.lit(1)).alias("_uses")
    )
    same = rows["conv_id"].eqNullSafe(F.col("_conv")) & (F.col("_a") == F.col("_a2")) & (F.col("_b") == F.col("_b2"))
    joined = rows.join(uses.where("_uses > 1"), same, "left")
    fault = (
        F.when(F.col("_spoken") == "", "blank")
        .when(F.col("_first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("_first.turn")), "duplicate")
        .when(~F.right("_spoken", F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    marked = joined.select("conv_id", "turn", "role", "text", fault.alias("fault"))
    return marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema, text: int) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of bounded size; column ``text`` is the one that can be long."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[text] or "")
        if len(held) >= ROWS_PER_BATCH or size > TEXT_PER_BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema, strict=True)], schema=schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair every conversation, in order: conv_id, edit, turn, role, text, fault, old_role.

    ``turns`` has conv_id, turn, role and text; other columns are left out. Turns
    with the same number follow one another by role and text, and null numbers come
    first. ``fault`` is the first that holds: ``blank``, ``duplicate`` (role and text
    were there earlier in the conversation) or ``truncated`` (no full stop, question
    or exclamation mark at the end). A null text is blank, a null role fits
    nowhere, and the rows without conv_id are one conversation. Deleted turns are in
    the result with a null ``role``, so the repaired conversation is what has one.
    Each conversation's rows lie together and in order within a partition.
    """
    id_type, turn_type = (turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        text = pa.string()
        types = {"conv_id": first.schema.field("conv_id").type, "edit": text, "turn": first.schema.field("turn").type}
        schema = pa.schema([*types.items(), *((c, text) for c in ("role", "text", "fault", "old_role"))])

        def edits() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(chain([first], batches)), key=lambda row: row[0]):
                conversation, before = Conversation(), None
                for _, *turn, fault in rows:
                    # Equal rows of one turn are neighbours.
                    if turn == before and fault != "blank":
                        fault = "duplicate"
                    before = turn
                    conversation.add((*turn, fault))
                for edit in conversation.repaired():
                    yield conv_id, *edit

        yield from _batches(edits(), schema, text=4)

    return _marked(turns).mapInArrow(repair, f"conv_id {id_type}, edit string, turn {turn_type}, role string, text string, fault string, old_role string")


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: what was wrong with it and how it was repaired.

    ``gaps`` are turn numbers missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated`` count faults, ``illegal`` the neighbouring turns
    whose roles can't follow one another. ``cost`` and ``audit`` are the edits' cost
    and letters, ``repaired_sha256`` the hash of the repaired turns as lines ``role:text``.
    """
    id_type = edits.schema["conv_id"].dataType.simpleString()
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def summaries(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            found = dict.fromkeys(counts, 0)
            audit, digest, last, initial = bytearray(), hashlib.sha256(), None, None
            line_break = b""
            for _, edit, turn, role, text, fault, old_role in own:
                audit += edit.encode()
                found["cost"] += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
                if role is not None:
                    digest.update(line_break + f"{role}:{text}".encode())
                    line_break = b"\n"
                if edit == "I":
                    continue
                if fault:
                    found[fault] += 1
                if initial is not None and initial + (old_role or " ")[0] not in ("su", "ua", "au"):
                    found["illegal"] += 1
                initial = (old_role or " ")[0]
                if turn is not None:
                    found["gaps"] += turn - last - 1 if last is not None and turn > last else 0
                    last = turn
            yield conv_id, *found.values(), audit.decode(), digest.hexdigest()

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv_id", first.schema.field("conv_id").type), *((c, pa.int64()) for c in counts), ("audit", pa.string()), ("repaired_sha256", pa.string())])
        yield from _batches(summaries(_rows(chain([first], batches))), schema, text=7)

    return edits.mapInArrow(summarize, f"conv_id {id_type}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")
