"""Repair the structure of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system message followed by pairs of
user and assistant messages.  Messages may be kept, given another role or deleted, and
missing ones inserted, each at its own cost.

Spark orders all messages and finds their faults; a conversation may be spread over many
partitions.  Only two letters for each message, its role and its fault, meet in one task,
where a depth-first branch-and-bound search looks for the cheapest edits.  The edits go
back to the messages by position.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.ordering import global_position

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
SPACES = " \t\n\x0b\f\r"
SLICE = 4096

# States of a repaired beginning: empty, after the system message, after a user's, after an assistant's.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}


def edits_of(state: int, role: str, fault: str) -> list[tuple[str, int, int, str]]:
    """Edits that take in a message, in alphabetical order: (initial, cost, next state, new role or "")."""
    found = [("D", DELETE, state, "")]
    if fault in ".t":
        more = TRUNCATED if fault == "t" else 0
        if (state, role) in AFTER:
            found.append(("K", more, AFTER[state, role], ""))
        found += [("R", REROLE + more, AFTER[state, new], new) for new in "ua" if (state, new) in AFTER]
    return found


EDITS = {role + fault: [edits_of(state, role, fault) for state in range(4)] for role in "suax" for fault in ".tbd"}
INSERTS = [next(("I", INSERT, AFTER[state, new], new) for new in "ua" if (state, new) in AFTER) for state in range(4)]


def cheapest_edits(codes: str) -> tuple[int, str, str]:
    """Cost and initials of the cheapest edits of one conversation, and what becomes of each message.

    ``codes`` has two letters for each message: s, u, a or x (any other) for its
    role; b (blank), d (duplicate), t (truncated) or . (none) for its fault.  Of
    equally cheap edits the alphabetically first are taken.  The last string has
    "-" for a deleted message, "=" for one that stays, and u or a for a new role.
    """
    size = len(codes) // 2
    # Least cost of everything from message n on, for each state: a bound that no completion can beat.
    never = DELETE * size + 9 * INSERT
    bounds, ahead = array("q"), [0, never, never, 0]
    for n in range(size, -1, -1):
        if n < size:
            ahead = [min([cost + ahead[after] for _, cost, after, _ in edits]) for edits in EDITS[codes[2 * n:2 * n + 2]]]
        pair = ahead[USER], ahead[ASSISTANT]
        ahead[USER], ahead[ASSISTANT] = min(pair[0], INSERT + pair[1]), min(pair[1], INSERT + pair[0])
        ahead[EMPTY], ahead[SYSTEM] = (min(ahead[s], INSERT + ahead[USER]) for s in (EMPTY, SYSTEM))
        bounds.extend(ahead)
    bound = lambda n, state: bounds[4 * (size - n) + state]

    best, audit, fate = DELETE * size + 1, "", ""  # deleting everything is always possible
    reached = array("q", [never]) * (4 * (size + 1))  # least cost at which each message and state was entered
    path: list[tuple[str, str]] = []
    stack = [(0, 0, EMPTY, 0, None)]
    while stack:
        depth, n, state, cost, edit = stack.pop()
        # Branches come in alphabetical order, so an equally cheap one that comes later is worse.
        if cost + bound(n, state) >= best or cost >= reached[4 * n + state]:
            continue
        reached[4 * n + state] = cost
        if edit:
            del path[depth - 1:]
            path.append(edit)
        if n == size and state in (EMPTY, ASSISTANT):
            best, audit = cost, "".join(initial for initial, _ in path)
            fate = "".join({"D": "-", "K": "="}.get(initial, new) for initial, new in path if initial != "I")
            continue
        branches = [(cost + more, n + 1, after, initial, new) for initial, more, after, new in
                    (EDITS[codes[2 * n:2 * n + 2]][state] if n < size else [])]
        initial, more, after, new = INSERTS[state]
        branches.append((cost + more, n, after, initial, new))
        # The most promising branch is searched first.
        branches.sort(key=lambda b: (b[0] + bound(b[1], b[2]), b[3]), reverse=True)
        stack += [(depth + 1, place, after, total, (initial, new)) for total, place, after, initial, new in branches]
    return best, audit, fate


def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and cheapest edits of whole conversations; what becomes of the messages comes in slices."""
    for batch in batches:
        rows = []
        for key, first, codes in zip(*(batch[c].to_pylist() for c in ("conv_id", "first", "codes"))):
            roles, faults = codes[::2], codes[1::2]
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
            cost, audit, fate = cheapest_edits(codes)
            facts = [faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit]
            for start in range(0, len(fate), SLICE):
                rows.append([key, *(facts if not start else [None] * 6), first + start, fate[start:start + SLICE]])
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), FOUND)], schema=FOUND)


FOUND = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "cost")),
                   ("audit", pa.string()), ("position", pa.int64()), ("fate", pa.string())])


def repair_conversations(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest edits of each conversation, and the messages of the repaired ones.

    ``df`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Messages stand in the order of ``turn`` (nulls first), within a turn by role and
    text.  The first fault that applies counts: blank (no text but white space),
    duplicate (role and text seen earlier in the conversation), truncated (the text
    does not end in ``.``, ``!`` or ``?``).  Null roles and texts are empty; rows
    without a ``conv_id`` form one conversation.

    Costs: a new role (user or assistant) 1; deleting 2, which blank and duplicate
    messages need; inserting 5; leaving a truncated message in 5.

    The first table has, per conversation, ``gaps`` (turn numbers missing between the
    first and the last), the number of ``blank``, ``duplicate`` and ``truncated``
    messages, ``illegal`` (neighbours whose roles do not follow each other), ``cost``
    and ``audit``, the initials of the edits (Keep, Rerole, Delete, Insert).  The
    second has the messages that stay: ``conv_id``, ``position`` (their order),
    ``turn``, ``role`` and ``text``.  Insertion is never among the cheapest edits: to
    delete the neighbour of the gap, and a system message left alone, costs less.
    """
    rows = global_position(
        df.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))),
        [F.col("conv_id"), F.col("turn"), F.col("role"), F.substring("text", 1, 100), F.xxhash64("text")])
    content = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    seen = rows.groupBy("conv_id", content.alias("_content")).agg(F.min("position").alias("position"))
    told = F.rtrim("text", F.lit(SPACES))
    initial = F.substring("role", 1, 1)
    coded = rows.select(
        "conv_id", "position", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("role"),
        F.when(told == "", "b").when(~F.substring(told, -1, 1).isin(".", "!", "?"), "t").otherwise(".").alias("fault")
    ).join(seen.select("position", F.lit(True).alias("_first")), "position", "left")
    code = F.concat("role", F.when((F.col("fault") != "b") & F.col("_first").isNull(), "d").otherwise(F.col("fault")))

    def joined(values: str) -> str:
        return f"array_join(transform(sort_array(collect_list(struct(first, {values}))), x -> x.{values}), '')"

    codes = (coded.select("conv_id", F.col("position").alias("first"), code.alias("code"))
             .groupBy("conv_id", F.expr(f"first div {SLICE}")).agg(F.expr(joined("code")).alias("codes"), F.min("first").alias("first"))
             .groupBy("conv_id").agg(F.expr(joined("codes")).alias("codes"), F.min("first").alias("first")))
    found = codes.mapInArrow(search, "conv_id bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
                                     "cost bigint, audit string, position bigint, fate string").checkpoint()
    turns = (rows.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id")
             .agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("bigint").alias("gaps")))
    conversations = (turns.withColumnRenamed("conv_id", "_conv").join(found.where("cost is not null"), F.expr("_conv <=> conv_id"))
                     .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
    fates = (found.select(F.col("position").alias("_start"), F.posexplode(F.split("fate", "")))
             .select((F.col("_start") + F.col("pos")).alias("position"), F.col("col").alias("_fate")).where("_fate <> '-'"))
    role = F.when(F.col("_fate") == "u", "user").when(F.col("_fate") == "a", "assistant").otherwise(F.col("role"))
    return conversations, (rows.join(fates, "position").select("conv_id", "position", "turn", role.alias("role"), "text"))
