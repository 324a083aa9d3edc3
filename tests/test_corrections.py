"""Corrections: conservation laws, ticket replay against a sequential replay, graph closure."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterflow.operators.graph import connected_components, follow_moves
from rosterflow.plans import corrections
from rosterflow.plans.corrections import Purge, Reassignment, bulk_purge, bulk_reassign, purge, reassign
from rosterflow.plans.identity import identity_clusters
from rosterflow.sources.tables import read_table

ACC_SCHEMA = ("accommodation_row_id long, student_id long, district_accommodation_id int, "
              "last_changed timestamp_ntz, last_changed_by string")
TEST_SCHEMA = ("test_row_id long, student_id long, assessment_date date, assessment_type_id int, test_grade string, "
               "scale_score int, performance_level string, last_changed timestamp_ntz, last_changed_by string")
TICKET_SCHEMA = ("ticket_id string, kind string, from_student_id long, to_student_id long, assessment_date date, "
                 "assessment_type_ids array<int>, district_accommodation_id int, changed_on date, requested_by string, "
                 "requested_at timestamp_ntz")


def test_purge_hand_cases(spark):
    t = dt.datetime
    acc = spark.createDataFrame([
        (1, 10, 1, t(2022, 2, 15, 23, 59, 59, 999999), "u"),  # inactive, last microsecond of the day: removed
        (2, 10, 1, t(2022, 2, 16, 0, 0), "u"),                 # next midnight: kept
        (3, 10, 1, None, "u"),                                 # no change time: kept
        (4, 99, 1, t(2022, 2, 15, 8), "u"),                    # no registry row: kept
        (5, 11, 1, t(2022, 2, 15, 8), "u"),                    # active student: kept
        (6, 12, 1, t(2022, 2, 15, 8), "u"),                    # unknown activity: kept
        (7, 10, 2, t(2022, 2, 15, 8), "u"),                    # other accommodation: kept
    ], ACC_SCHEMA)
    registry = spark.createDataFrame([(10, 0), (11, 1), (12, None)], "student_id long, student_active int")
    kept, removed = purge(acc, registry, Purge(1, dt.date(2022, 2, 15)))
    assert [r.accommodation_row_id for r in removed.collect()] == [1]
    assert sorted(r.accommodation_row_id for r in kept.collect()) == [2, 3, 4, 5, 6, 7]


def test_purge_kept_and_removed_partition_the_input(spark, sf001):
    acc = read_table(spark, sf001, "test_accommodations")
    kept, removed = purge(acc, read_table(spark, sf001, "student_registry"), corrections.PURGE)
    ids = [r[0] for r in kept.select("accommodation_row_id").union(removed.select("accommodation_row_id")).collect()]
    assert sorted(ids) == sorted(r[0] for r in acc.select("accommodation_row_id").collect())
    assert removed.count() > 0


def test_reassign_keeps_rows_and_sets_both_columns(spark):
    rows = [(1, 5, dt.date(2021, 5, 1), 77, "3", 1, None, None, "a"), (2, 5, dt.date(2021, 5, 1), 79, "3", 1, None, None, "a"),
            (3, 6, dt.date(2021, 5, 1), 77, "3", 1, None, None, "a"), (4, 5, dt.date(2021, 5, 2), 77, "3", 1, None, None, "a")]
    tests = spark.createDataFrame(rows, TEST_SCHEMA)
    r = Reassignment(5, 6, dt.date(2021, 5, 1), (77, 79, 84), "x")
    out = {row.test_row_id: (row.student_id, row.last_changed_by) for row in reassign(tests, r).collect()}
    assert out == {1: (6, "x"), 2: (6, "x"), 3: (6, "a"), 4: (5, "a")}
    audit = corrections.reassignment_audit(tests, reassign(tests, r), r).first()
    assert (audit.matched_before, audit.target_before, audit.target_after) == (2, 1, 3)
    assert audit.rows_before == audit.rows_after == 4


def _sequential_replay(tests: pd.DataFrame, tickets: pd.DataFrame) -> pd.DataFrame:
    tests = tests.copy()
    for t in tickets[tickets.kind == "reassign"].sort_values(["requested_at", "ticket_id"]).itertuples():
        types = [] if t.assessment_type_ids is None else list(t.assessment_type_ids)
        hit = ((tests.student_id == t.from_student_id) & (tests.assessment_date == t.assessment_date)
               & tests.assessment_type_id.isin(types))
        tests.loc[hit, "student_id"] = t.to_student_id
        tests.loc[hit, "last_changed_by"] = t.requested_by
    return tests


def test_bulk_reassign_equals_sequential_replay(spark, sf001):
    tests = read_table(spark, sf001, "student_tests")
    tickets = read_table(spark, sf001, "correction_tickets")
    new, _, per_ticket, _ = bulk_reassign(tests, tickets)
    expected = _sequential_replay(tests.toPandas(), tickets.toPandas()).sort_values("test_row_id")
    got = new.toPandas().sort_values("test_row_id")
    assert list(got.student_id) == list(expected.student_id)
    assert list(got.last_changed_by) == list(expected.last_changed_by)
    assert per_ticket.count() == tickets.where("kind = 'reassign'").count()


def test_bulk_reassign_follows_chains(spark):
    d = dt.date(2021, 5, 1)
    ts = dt.datetime
    tests = spark.createDataFrame([(1, 5, d, 77, None, None, None, None, "a"), (2, 6, d, 77, None, None, None, None, "a"),
                                   (3, 5, d, 79, None, None, None, None, "a")], TEST_SCHEMA)
    tickets = spark.createDataFrame([
        ("T1", "reassign", 5, 6, d, [77], None, None, "u1", ts(2022, 1, 1)),
        ("T2", "reassign", 6, 7, d, [77, 79], None, None, "u2", ts(2022, 1, 2)),
        ("T3", "reassign", 7, 5, d, [], None, None, "u3", ts(2022, 1, 3)),
        ("T4", "reassign", 5, 8, d, None, None, None, "u4", ts(2022, 1, 4)),
    ], TICKET_SCHEMA)
    new, matched, per_ticket, _ = bulk_reassign(tests, tickets)
    assert {r.test_row_id: (r.student_id, r.last_changed_by) for r in new.collect()} == \
        {1: (7, "u2"), 2: (7, "u2"), 3: (5, "a")}
    assert {r.ticket_id: r.rows_moved for r in per_ticket.collect()} == {"T1": 1, "T2": 2, "T3": 0, "T4": 0}
    assert matched.count() == 2


def test_bulk_reassign_of_a_busy_day(spark):
    """20,000 made-up tickets of one date and type: one chain of 200 moves, all others away from single students."""
    day = "date'2021-05-01'"
    chain = 200
    tickets = spark.range(20_000).selectExpr(
        "concat('T', lpad(id, 6, '0')) AS ticket_id", "'reassign' AS kind",
        f"if(id < {chain}, id, id * 10) AS from_student_id", f"if(id < {chain}, id + 1, 5) AS to_student_id",
        f"{day} AS assessment_date", "array(77) AS assessment_type_ids", "concat('u', id) AS requested_by",
        "timestamp_seconds(id) AS requested_at")
    tests = spark.sql(f"""SELECT id AS test_row_id, student AS student_id, {day} AS assessment_date,
        77 AS assessment_type_id, 'a' AS last_changed_by FROM VALUES (1, 0L), (2, 150L), (3, 2000L), (4, -1L) AS t(id, student)""")
    new, _, per_ticket, _ = bulk_reassign(tests, tickets)
    assert {r.test_row_id: (r.student_id, r.last_changed_by) for r in new.collect()} == {
        1: (chain, f"u{chain - 1}"), 2: (chain, f"u{chain - 1}"), 3: (5, f"u{chain}"), 4: (-1, "a")}
    moved = {r.ticket_id: r.rows_moved for r in per_ticket.where("rows_moved > 0").collect()}
    assert moved == {f"T{n:06}": 1 + (n >= 150) for n in range(chain)} | {f"T{chain:06}": 1}


def test_identity_clusters(spark):
    """Made-up registry: 3,000 equal records, two linked by tickets only, one ticket to itself, the catch-all student."""
    registry = spark.range(10, 3010).selectExpr("id AS student_id", "date'2010-01-01' AS birth_date",
                                                "' Ana' AS given_name", "if(id % 2 = 0, 'LEE', 'lee ') AS family_name")
    registry = registry.unionByName(spark.sql("""SELECT * FROM VALUES (1L, date'2010-01-01', 'Ana', 'Lee'),
        (5L, date'2011-01-01', 'Bo', 'Ray'), (6L, date'2012-01-01', 'Bo', 'Ray'), (7L, null, 'Bo', 'Ray'),
        (8L, null, 'Bo', 'Ray') AS t(student_id, birth_date, given_name, family_name)"""))
    tickets = spark.sql("""SELECT * FROM VALUES ('reassign', 5L, 6L), ('reassign', 7L, 7L), ('reassign', 1L, 8L),
        ('purge', 8L, 5L) AS t(kind, from_student_id, to_student_id)""")
    got = {r.student_id: (r.cluster_id, r.size) for r in identity_clusters(registry, tickets).collect()}
    assert got == {n: (10, 3000) for n in range(10, 3010)} | {5: (5, 2), 6: (5, 2), 7: (7, 1)}


def test_bulk_purge_removes_once_per_row(spark):
    t = dt.datetime
    acc = spark.createDataFrame([(1, 10, 1, t(2022, 2, 15, 8), "u"), (2, 10, 1, t(2022, 2, 16, 0), "u"),
                                 (3, 11, 1, t(2022, 2, 15, 9), "u"), (4, 10, 1, None, "u")], ACC_SCHEMA)
    tickets = spark.createDataFrame([
        ("P1", "purge", 10, None, None, None, 1, dt.date(2022, 2, 15), "u", t(2022, 3, 1)),
        ("P2", "purge", 10, None, None, None, 1, dt.date(2022, 2, 15), "u", t(2022, 3, 2)),
        ("P3", "purge", None, None, None, None, 1, dt.date(2022, 2, 15), "u", t(2022, 3, 3)),
    ], TICKET_SCHEMA)
    kept, removed, per_ticket = bulk_purge(acc, tickets)
    assert sorted(r.accommodation_row_id for r in kept.collect()) == [2, 3, 4]
    assert {r.ticket_id: r.removed for r in per_ticket.collect()} == {"P1": 1, "P2": 1, "P3": 0}
    assert removed.count() == 2


def test_follow_moves_with_cycles(spark):
    moves = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (5, 6), (6, 5), (7, 5), (8, 8)], "src long, dst long")
    got = {r.src: (r.final, r.hops, r.in_cycle) for r in follow_moves(moves).collect()}
    assert got == {1: (4, 3, False), 2: (4, 2, False), 3: (4, 1, False), 5: (None, None, True),
                   6: (None, None, True), 7: (None, None, True), 8: (None, None, True)}


def test_follow_moves_long_chain(spark):
    moves = spark.createDataFrame([(n, n + 1) for n in range(40)], "src long, dst long")
    got = {r.src: (r.final, r.hops) for r in follow_moves(moves).collect()}
    assert got == {n: (40, 40 - n) for n in range(40)}


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for e in edges for n in e}


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1, max_size=40))
def test_connected_components_equal_union_find(spark, edges):
    edges = [(a, b) for a, b in edges if a != b] or [(0, 1)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_connected_components_path(spark):
    nodes = list(range(30))
    random.Random(3).shuffle(nodes)
    edges = list(zip(nodes, nodes[1:]))
    df = spark.createDataFrame(edges, "src long, dst long")
    assert {r.component for r in connected_components(df).collect()} == {0}


def test_reassign_ticket_counts_equal_sequential_replay(spark, sf001):
    tests_pd = read_table(spark, sf001, "student_tests").toPandas()
    tickets_pd = read_table(spark, sf001, "correction_tickets").toPandas()
    expected = {}
    for t in tickets_pd[tickets_pd.kind == "reassign"].sort_values(["requested_at", "ticket_id"]).itertuples():
        types = [] if t.assessment_type_ids is None else list(t.assessment_type_ids)
        hit = ((tests_pd.student_id == t.from_student_id) & (tests_pd.assessment_date == t.assessment_date)
               & tests_pd.assessment_type_id.isin(types))
        expected[t.ticket_id] = int(hit.sum())
        tests_pd.loc[hit, "student_id"] = t.to_student_id
    got = {r.ticket_id: r.rows_moved for r in corrections.reassign_ticket_counts(spark, sf001).collect()}
    assert got == expected


def test_generic_delete_joined(spark):
    from rosterflow.operators.corrections import delete_joined
    a = spark.createDataFrame([(1, 10, "x"), (2, 10, None), (3, 11, "x"), (4, None, "x")], "id int, k int, p string")
    s = spark.createDataFrame([(10, 0), (11, 1), (None, 0)], "k int, active int")
    kept, removed = delete_joined(a, s, ["k"], F.col("p") == "x", F.col("active") == 0)
    assert [r.id for r in removed.collect()] == [1]
    assert sorted(r.id for r in kept.collect()) == [2, 3, 4]
