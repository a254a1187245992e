"""Iterative graph steps expressed as DataFrame joins and aggregations.

Both algorithms take a logarithmic number of rounds, and each round's result is
checkpointed to the session's checkpoint folder so the plan does not grow with
the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.session import work_root


def _cut(df: DataFrame) -> DataFrame:
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and continue from there."""
    return _cut(df)


def chain_positions(nodes: DataFrame, succ: DataFrame, roots: DataFrame,
                    max_length: int) -> DataFrame:
    """Distance from a root along successor links, for every node reached.

    ``nodes`` has ``node``; ``succ`` has ``node`` and ``next`` (at most one per
    node); ``roots`` has ``node``. Pointer doubling: after round ``k`` the known
    prefix covers distances below ``2**k`` and every node knows its ``2**k``-th
    successor, so ``ceil(log2(max_length))`` rounds reach every node of chains of
    up to ``max_length`` nodes. Cycles are safe: each node keeps its least
    distance. Returns ``node`` and ``pos``. All tables grow with the pages, so none is
    broadcast through the driver.
    """
    known = roots.select("node", F.lit(0).cast("int").alias("pos"))
    jump = succ.select("node", "next")
    step = 1
    while step < max(max_length, 1):
        reached = (known.join(jump.hint("merge"), "node")
                   .select(F.col("next").alias("node"), (F.col("pos") + F.lit(step)).alias("pos")))
        known = _cut(known.unionByName(reached).groupBy("node").agg(F.min("pos").alias("pos")))
        if step * 2 < max_length:
            far = jump.alias("a").join(jump.alias("b").hint("merge"), F.col("a.next") == F.col("b.node"))
            jump = _cut(far.select(F.col("a.node").alias("node"), F.col("b.next").alias("next")))
        step *= 2
    return known.join(nodes.select("node").hint("merge"), "node")


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)).alias("n"),
                    F.bit_xor(F.xxhash64("u", "v")).alias("h")).first()
    return (row["n"], row["h"])


def _large_star(edges: DataFrame) -> DataFrame:
    sym = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"),
                                                          F.col("u").alias("v")))
    mins = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = sym.join(mins, "u").where(F.col("v") > F.col("u")) \
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")) \
        .where(F.col("u") != F.col("v")).distinct()
    mins = oriented.groupBy("u").agg(F.min("v").alias("m"))
    spokes = oriented.join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    hubs = mins.select("u", F.col("m").alias("v"))
    return spokes.unionByName(hubs).where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Smallest member of each node's connected component.

    ``edges`` has ``u`` and ``v``. Alternates large-star and small-star steps
    (Kiveris et al., 2014) until the edge set stops changing; the result is a
    star around each component's smallest node. Returns ``node`` and
    ``component`` for every node that appears in an edge.
    """
    current = _cut(edges.select("u", "v").where(F.col("u") != F.col("v")).distinct())
    previous = _fingerprint(current)
    for _ in range(max_rounds):
        current = _cut(_small_star(_large_star(current)))
        fp = _fingerprint(current)
        if fp == previous:
            break
        previous = fp
    else:
        raise RuntimeError("connected components did not converge")
    members = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centers = current.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return members.unionByName(centers).groupBy("node").agg(F.min("component").alias("component"))
