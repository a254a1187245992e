"""Connected groups of alike nodes, from the buckets that alike nodes share.

Comparing all members of a bucket with each other grows with the square of its
size, and copies of one text fill buckets. Two nodes that are already connected need
no comparison, so the members are first compared with one hub per bucket, and then
only those that ended in different groups are compared with each other. The groups
are the same as if all pairs of each bucket had been compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.operators.graph import connected_components, materialize


def bucket_groups(buckets: DataFrame, alike: Callable[[DataFrame], DataFrame],
                  sketches: DataFrame | None = None,
                  possible: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """Group the nodes that are linked by a chain of alike pairs.

    ``buckets`` has ``bucket`` and ``node``; repeated rows count once.
    ``alike`` gets distinct candidate pairs ``u`` < ``v`` and returns those that are
    alike. Returns ``node`` and ``component`` (its group's smallest node) for every
    node with at least one alike partner; an empty table gives no rows.

    With ``sketches`` (``node``, ``sketch``), only pairs whose two sketches are ``possible`` are
    candidates. The others are dropped as they arise, so they are never written.
    """
    everyone = Window.partitionBy("bucket")
    shared = materialize(
        buckets.select("bucket", "node",
                       F.min("node").over(everyone).alias("hub"),
                       F.max("node").over(everyone).alias("last"),
                       (F.count(F.lit(1)).over(everyone) > 2).alias("several"))
        .where("hub < last").drop("last").distinct())
    spokes = (shared.where("hub < node")
              .select(F.col("hub").alias("u"), F.col("node").alias("v")).distinct())
    if sketches is not None:
        # Most nodes share no bucket, and the few that do are looked up several times.
        sketches = materialize(sketches.join(shared.select("node"), "node", "left_semi"))
        spokes = (spokes.join(sketches.toDF("u", "sketch_u"), "u").join(sketches.toDF("v", "sketch_v"), "v")
                  .where(possible(F.col("sketch_u"), F.col("sketch_v"))).select("u", "v"))
    links = materialize(alike(spokes).select("u", "v"))
    groups = materialize(connected_components(links))

    # Two nodes alone in a bucket have been compared, whatever came of it.
    members = shared.where("several").join(groups, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component"))
    sizes = members.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = (sizes.groupBy("bucket")
             .agg(F.max(F.struct("n", "component"))["component"].alias("main"),
                  F.count(F.lit(1)).alias("groups"))
             .where("groups > 1").select("bucket", "main"))
    # Only buckets that still hold several groups matter, and there only the pairs
    # with a member outside the bucket's largest group.
    rest = members.join(mixed, "bucket")
    rest = materialize(rest.withColumn("sketch", F.lit(0)) if sketches is None
                       else rest.join(sketches, "node"))
    a = rest.where("component != main").select("bucket", F.col("node").alias("a"),
                                               F.col("component").alias("group_a"),
                                               F.col("sketch").alias("sketch_a"))
    b = rest.select("bucket", F.col("node").alias("b"), F.col("component").alias("group_b"),
                    F.col("sketch").alias("sketch_b"))
    apart = F.col("group_a") != F.col("group_b")
    if sketches is not None:
        apart &= possible(F.col("sketch_a"), F.col("sketch_b"))
    across = (a.join(b, "bucket").where(apart)
              .select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).distinct())
    more = materialize(alike(across).select("u", "v"))
    if more.isEmpty():
        return groups
    stars = groups.where("node != component").select(F.col("component").alias("u"),
                                                     F.col("node").alias("v"))
    return connected_components(stars.unionByName(more))
