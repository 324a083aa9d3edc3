"""Records keyed by hand against a plain search over all pairs; invented names only."""

from __future__ import annotations

import datetime as dt
import random

from rosterflow.plans.intake import PLACEHOLDER_BIRTH_DATE, sort_intake

RECORD = "student_id long, birth_date date, given_name string, family_name string"
TICKET = "ticket_id string, kind string, from_student_id long, to_student_id long"
DAY = dt.date(2012, 3, 4)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def distance(a, b):
    """Edits between two records' names in the better order, or None if they are not alike."""
    if a[1] != b[1] or a[0] == b[0]:
        return None
    found = min(edits(f"{a[2]} {a[3]}", f"{b[2]} {b[3]}"), edits(f"{a[3]} {a[2]}", f"{b[2]} {b[3]}"))
    return found if found <= 0.25 * max(len(a[2] + a[3]), len(b[2] + b[3])) + 0.25 else None


def plain_decisions(intake, registry, persons):
    out, rest = {}, []
    for row in intake:
        near = [(distance(row, r), r[0]) for r in registry if row[1] and distance(row, r) is not None]
        near = [i for d, i in near if d == min(near)[0]]
        if row[1] in (None, PLACEHOLDER_BIRTH_DATE) or len({persons.get(i, i) for i in near}) > 1:
            out[row[0]] = ("unclear", None)
        elif near:
            out[row[0]] = ("known", min(near))
        else:
            rest.append(row)
    group = {row[0]: row[0] for row in rest}
    for _ in rest:
        for a in rest:
            for b in rest:
                if distance(a, b) is not None:
                    group[a[0]] = group[b[0]] = min(group[a[0]], group[b[0]])
    return out | {i: ("new" if i == g else "repeat", g) for i, g in group.items()}


def test_decisions_equal_a_plain_search(spark):
    rng = random.Random(5)
    name = lambda: "".join(rng.choice("abe") for _ in range(rng.randint(3, 6)))
    record = lambda i: (i, rng.choice([DAY, DAY, dt.date(2013, 1, 1), None, PLACEHOLDER_BIRTH_DATE]), name(), name())
    registry, intake = [record(i) for i in range(2, 60)], [record(i) for i in range(100, 220)]
    # Two registry records joined by a ticket are one person.
    dated = [r[0] for r in registry if r[1] == DAY]
    persons = {dated[0]: dated[0], dated[1]: dated[0]}
    # Equal names link records as well.
    for a in registry:
        for b in registry:
            if a[0] < b[0] and a[1] and a[1:] == b[1:]:
                persons[b[0]] = persons.setdefault(a[0], a[0])
    decided, review = sort_intake(spark.createDataFrame(intake, RECORD), spark.createDataFrame(registry, RECORD),
                                  spark.createDataFrame([("CR-1", "reassign", dated[1], dated[0])], TICKET))
    got = {r.student_id: (r.decision, r.resolved_id) for r in decided.collect()}
    expected = plain_decisions(intake, registry, persons)
    assert got == expected and {d for d, _ in got.values()} == {"known", "unclear", "new", "repeat"}
    assert {r.student_id for r in review.collect()} == {i for i, (d, _) in got.items() if d == "unclear"}


def test_known_new_repeat_and_unclear(spark):
    registry = [(10, DAY, "Jörg", "Müller"), (11, DAY, "Ana", "Lopez Garcia"), (12, DAY, "Anna", "Lopes Garcia")]
    intake = [(20, DAY, "Jorg", " MULLER"), (21, DAY, "Anna", "Lopez Garcia"), (22, DAY, "Wilhelmina", "Oberhausen"),
              (23, DAY, "Wilhelmine", "Oberhausen"), (24, None, "Jörg", "Müller"), (25, PLACEHOLDER_BIRTH_DATE, "Jörg", "Müller")]
    decided, review = sort_intake(spark.createDataFrame(intake, RECORD), spark.createDataFrame(registry, RECORD),
                                  spark.createDataFrame([], TICKET))
    assert {r.student_id: (r.decision, r.resolved_id) for r in decided.collect()} == {
        20: ("known", 10), 21: ("unclear", None), 22: ("new", 22), 23: ("repeat", 22), 24: ("unclear", None), 25: ("unclear", None)}
    assert sorted(r.candidate_id for r in review.collect() if r.student_id == 21) == [11, 12]
