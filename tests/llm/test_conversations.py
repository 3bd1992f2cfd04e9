"""Repair of conversations against trying all edits. The turns are made up for the test, with faults put in."""

import hashlib
import itertools
import random
import re

import pytest

from lexiband.llm import conversations

TURNS = "conv_id long, turn long, role string, text string, edit string"
COST = {"K": 0, "R": 2, "D": 3, "I": 2}


def faults(turns):
    """The first fault of each turn, in order."""
    seen, found = set(), []
    for _, role, text in turns:
        stripped = (text or "").strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not stripped else "duplicate" if (role, text) in seen else None if stripped[-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append(fault)
    return found


def cheapest(turns):
    """(cost, edits, lines) of the best of all repairs with up to three insertions."""
    insertions = [list(itertools.product(("user", "assistant"), repeat=n)) for n in range(3)]
    options = []
    for (_, role, text), fault in zip(turns, faults(turns), strict=True):
        cut = fault == "truncated"
        keep = [("K", cut, (role, text)), ("R", 2 + cut, ("user", text)), ("R", 2 + cut, ("assistant", text))]
        options.append([("D", 3, None)] + (keep if fault not in ("blank", "duplicate") else []))
    best = None
    for counts in itertools.product(range(3), repeat=len(turns) + 1):
        if sum(counts) > 3:
            continue
        for added in itertools.product(*[insertions[n] for n in counts]):
            for chosen in itertools.product(*options):
                edits, cost, lines = "", 2 * sum(counts), []
                for i, roles in enumerate(added):
                    edits += "I" * len(roles)
                    lines += [(role, "") for role in roles]
                    if i < len(chosen):
                        edits, cost = edits + chosen[i][0], cost + chosen[i][1]
                        lines += [chosen[i][2]] if chosen[i][2] else []
                if (best is None or (cost, edits) < best[:2]) and re.fullmatch("(s?(ua)+)?", "".join((r or " ")[0] for r, _ in lines)):
                    best = (cost, edits, lines)
    return best


def summary(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0], t[1] or "", t[2] or ""))
    cost, edits, lines = cheapest(turns)
    found, numbers = faults(turns), {t for t, _, _ in turns if t is not None}
    pairs = [(a or " ")[0] + (b or " ")[0] for (_, a, _), (_, b, _) in itertools.pairwise(turns)]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{kind: found.count(kind) for kind in ("blank", "duplicate", "truncated")},
        "illegal": sum(pair not in ("su", "ua", "au") for pair in pairs),
        "cost": cost,
        "audit": edits,
        "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest(),
    }


def got(spark, rows):
    turns = spark.createDataFrame([(*row, "a column whose name the result has, too") for row in rows], TURNS)
    return {r.conv_id: r.asDict() for r in conversations.summarize_repairs(conversations.repair_conversations(turns)).collect()}


def test_cheapest_repairs(spark):
    rng = random.Random(2)
    rows = []
    for conv in range(120):
        for turn in range(rng.randint(1, 3)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None])
            rows.append((conv, rng.choice([turn, turn + 3, None]), role, rng.choice(["Yes.", "No?", "and then", " ", None, f"Good {turn}! "])))
    found = got(spark, rows)
    for conv, own in itertools.groupby(rows, key=lambda r: r[0]):
        assert found[conv] == {"conv_id": conv, **summary([r[1:] for r in own])}


def test_repeated_rows_and_rows_without_conversation(spark):
    rows = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (None, 5, "user", "Who?"), (None, 6, "assistant", "I.")]
    found = got(spark, rows)
    assert (found[1]["audit"], found[1]["duplicate"], found[None]["audit"]) == ("KDK", 1, "KK")
    assert got(spark, []) == {}


def test_repaired_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.", ""), (1, 1, "user", "Who are you?", ""), (1, 2, "assistant", " ", "")], TURNS)
    edits = conversations.repair_conversations(turns).collect()
    found = [(r.edit, r.turn, r.role, r.text, r.fault, r.old_role) for r in edits]
    assert found == [("K", 0, "user", "Hi.", None, "user"), ("R", 1, "assistant", "Who are you?", None, "user"), ("D", 2, None, " ", "blank", "assistant")]


@pytest.mark.parametrize("limit", [1 << 26, 100])
def test_giant_conversations_go_to_temporary_files(limit, monkeypatch):
    monkeypatch.setattr(conversations, "TEXT_IN_MEMORY", limit)
    monkeypatch.setattr(conversations, "STEPS_IN_MEMORY", limit)
    conversation = conversations.Conversation()
    for i in range(5000):
        conversation.add((i, ("user", "assistant")[i % 2], f"Turn {i}.", "blank" if i in (700, 701) else None))
    assert (conversation.spilled is None) == (limit > 100)
    edits = list(conversation.repaired())
    assert [e[0] for e in edits] == ["D" if i in (700, 701) else "K" for i in range(5000)]
    assert [e[3] for e in edits] == [f"Turn {i}." for i in range(5000)]
