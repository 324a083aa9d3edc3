"""Cheapest edits against a search over all edits, and whole conversations against plain Python."""

from __future__ import annotations

import itertools
import random
import re

from rosterflow.llm import conversation_repair as module
from rosterflow.llm.conversation_repair import cheapest_edits, repair_conversations

FAULTS = ".tbd"


def all_repairs(codes: str):
    """(cost, initials, roles) of every way to edit the messages with up to two insertions."""
    messages = [codes[i:i + 2] for i in range(0, len(codes), 2)]
    choices = []
    for role, fault in messages:
        own = [(2, "D", "")]
        if fault in ".t":
            extra = 5 * (fault == "t")
            own += [(extra, "K", role)] + [(1 + extra, "R", new) for new in "ua"]
        choices.append(own)
    for edits in itertools.product(*choices):
        for inserts in range(3):
            for places in itertools.combinations_with_replacement(range(len(edits) + 1), inserts):
                for new in itertools.product("ua", repeat=inserts):
                    line = list(edits)
                    for place, role in sorted(zip(places, new), reverse=True):
                        line.insert(place, (5, "I", role))
                    if re.fullmatch("(s?(ua)+)?", "".join(e[2] for e in line)):
                        yield sum(e[0] for e in line), "".join(e[1] for e in line), "".join(e[2] for e in line)


def test_no_edits_are_cheaper():
    rng = random.Random(4)
    cases = ["", "s.", "u.", "a.u.", "utat", "s.utat", "s.s.u.", "x.x."]
    cases += ["".join(rng.choice("suuaax") + rng.choice("...." + FAULTS) for _ in range(rng.randint(1, 5))) for _ in range(150)]
    for codes in cases:
        cost, audit, fate = cheapest_edits(codes)
        assert (cost, audit) == min(all_repairs(codes))[:2], codes
        final = "".join(old if new == "=" else new for old, new in zip(codes[::2], fate) if new != "-")
        assert (cost, audit, final) in set(all_repairs(codes))


def test_a_very_long_conversation_takes_one_descent():
    rng = random.Random(5)
    codes = "".join(rng.choice("ua") + rng.choice("....td") for _ in range(100_000))
    cost, audit, _ = cheapest_edits(codes)
    assert len(audit) == 100_000 and cost <= 200_000


def faults(messages):
    seen, found = set(), ""
    for role, text in messages:
        end = text.rstrip(" \t\n\x0b\f\r")
        found += "b" if not end else "d" if (role, text) in seen else "." if end[-1] in ".!?" else "t"
        seen.add((role, text))
    return found


def test_conversations(spark, monkeypatch):
    """Made-up chats: nulls, repeated turns and rows, blanks, odd roles, and one conversation in several slices."""
    monkeypatch.setattr(module, "SLICE", 3)
    rng = random.Random(6)
    texts = ["Hi.", "Hi.", "What is it?", "No end", "ok! \n", " \t", "", None, "Sí\xa0", "same."]
    rows = [(key, rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "system", "tool", "", None]), rng.choice(texts), "x")
            for key in [1, 2, 3, None] for _ in range(7)]
    rows += [(5, n, ("user", "assistant")[n % 2], f"Line {n}.", "x") for n in range(0, 60, 3)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position string").repartition(4)
    conversations, messages = repair_conversations(df)
    got = {r.conv_id: r for r in conversations.collect()}
    left = {}
    for m in sorted(messages.collect(), key=lambda m: m.position):
        left.setdefault(m.conv_id, []).append((m.role, m.text))
    assert got.keys() == {1, 2, 3, None, 5} and len(rows) == 48
    for key, r in got.items():
        own = sorted((t is not None, t or 0, role or "", text or "") for k, t, role, text, _ in rows if k == key)
        lines = [(role, text) for *_, role, text in own]
        turns = {t for present, t, *_ in own if present}
        found = faults(lines)
        initials = [role[:1] for role, _ in lines]
        assert r.gaps == max(turns) - min(turns) + 1 - len(turns)
        assert (r.blank, r.duplicate, r.truncated) == tuple(found.count(c) for c in "bdt")
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        codes = "".join((i if i and i in "sua" else "x") + f for i, f in zip(initials, found))
        cost, audit, fate = cheapest_edits(codes)
        assert (r.cost, r.audit) == (cost, audit)
        new = {"u": "user", "a": "assistant"}
        assert left.get(key, []) == [(new.get(f, role), text) for (role, text), f in zip(lines, fate) if f != "-"]


def test_empty_table(spark):
    conversations, messages = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert conversations.count() == messages.count() == 0
