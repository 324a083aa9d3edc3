"""Graph closure on DataFrames: connected components and chains of moves.

Both run as a short series of joins on edge tables, each round checkpointed
(reliable checkpoint in the shared folder) so the lineage stays flat.  No node's
neighbourhood is gathered into one task or the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _undirected(edges: DataFrame) -> DataFrame:
    """Edges as (u, v) with u > v, deduplicated, self-loops removed."""
    return (edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
            .where(F.col("u") != F.col("v")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(low, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    low = e.groupBy("u").agg(F.min("v").alias("m"))
    joined = e.join(low, "u")
    neighbours = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).where(F.col("u") != F.col("v"))
    own = low.select(F.col("u"), F.col("m").alias("v"))
    return _undirected(neighbours.unionByName(own).select(F.col("u").alias("src"), F.col("v").alias("dst")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``src``, ``dst``), also those linked to themselves only.

    The component id is the smallest node id in it.  Uses the alternating
    large-star / small-star rounds of Kiveris et al. (2014) until the edge set
    stops changing; every node then points straight at its component's
    smallest id.
    """
    e = _undirected(edges).checkpoint(eager=True)
    while True:
        nxt = _small_star(_large_star(e)).checkpoint(eager=True)
        changed = nxt.exceptAll(e).limit(1).count() + e.exceptAll(nxt).limit(1).count()
        e = nxt
        if changed == 0:
            break
    roots = e.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    members = e.select(F.col("u").alias("node"), F.col("v").alias("component"))
    alone = (edges.where("src = dst").select(F.col("src").alias("node")).distinct()
             .join(e.select(F.explode(F.array("u", "v")).alias("node")).distinct(), "node", "left_anti")
             .select("node", F.col("node").alias("component")))
    return members.unionByName(roots).unionByName(alone).distinct()


def follow_moves(moves: DataFrame) -> DataFrame:
    """Resolve every chain of a functional graph by pointer jumping.

    ``moves`` has one row per ``src`` with its ``dst``.  Returns, for each src,
    ``final`` (the first node on its path without a move), ``hops`` (steps to
    get there) and ``in_cycle`` (the path reaches a node twice: final and hops
    are NULL).  Each round doubles the resolved distance; the loop stops when a
    round resolves nothing new, which leaves exactly the nodes on or leading
    into a cycle.
    """
    m = moves.select("src", "dst").checkpoint(eager=True)
    sources = m.select(F.col("src").alias("dst"), F.lit(True).alias("_has_move"))
    state = (m.join(sources, "dst", "left")
             .select("src", F.col("dst").alias("nxt"), F.lit(1).alias("hops"),
                     F.when(F.col("_has_move").isNull(), F.col("dst")).alias("final"),
                     F.col("_has_move").isNull().alias("done"))
             .checkpoint(eager=True))
    every, resolved = state.count(), state.where("done").count()
    while resolved < every:
        ahead = state.select(F.col("src").alias("nxt"), F.col("nxt").alias("_nxt2"), F.col("hops").alias("_h2"),
                             F.col("final").alias("_f2"), F.col("done").alias("_d2"))
        open_ = state.where(~F.col("done")).join(ahead, "nxt", "left")
        stepped = open_.select(
            "src",
            F.when(F.col("_d2"), F.col("nxt")).otherwise(F.col("_nxt2")).alias("nxt"),
            (F.col("hops") + F.col("_h2")).alias("hops"),
            F.when(F.col("_d2"), F.col("_f2")).alias("final"),
            F.col("_d2").alias("done"))
        state = state.where("done").unionByName(stepped).checkpoint(eager=True)
        now = state.where("done").count()
        if now == resolved:
            break
        resolved = now
    return state.select("src", F.when(F.col("done"), F.col("final")).alias("final"),
                        F.when(F.col("done"), F.col("hops")).cast("int").alias("hops"),
                        (~F.col("done")).alias("in_cycle"))


def totals_along_moves(moves: DataFrame, amounts: DataFrame) -> DataFrame:
    """For each ``src`` the ``total`` of all amounts that enter there or at a node whose path leads there.

    ``moves`` has one row per ``src`` with its ``dst``, null where the path ends,
    and must be free of cycles; ``amounts`` has ``src`` and ``amount``.  Every
    round doubles the distance that amounts have travelled.
    """
    entering = amounts.groupBy("src").agg(F.sum("amount").alias("total"))
    state = (moves.select("src", "dst").join(entering, "src", "left")
             .select("src", "dst", F.coalesce("total", F.lit(0)).alias("total")).checkpoint(eager=True))
    while state.where("dst is not null").limit(1).count():
        open_ = state.where("dst is not null")
        arrived = open_.groupBy(F.col("dst").alias("src")).agg(F.sum("total").alias("_arrived"))
        ahead = open_.join(state.select(F.col("src").alias("dst"), F.col("dst").alias("_dst2")), "dst").select("src", "_dst2")
        state = (state.select("src", "total").join(arrived, "src", "left").join(ahead, "src", "left")
                 .select("src", F.col("_dst2").alias("dst"), (F.col("total") + F.coalesce("_arrived", F.lit(0))).alias("total"))
                 .checkpoint(eager=True))
    return state.select("src", "total")
