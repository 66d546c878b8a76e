"""Connected components of a graph given as a table of links, without a driver-side step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprayguard.sources.io import materialize


def _ranked(node: Column) -> Column:
    """A node with its random but fixed rank, so that chains of ids shrink as fast as others."""
    return F.struct(F.xxhash64(node).alias("rank"), node.alias("node"))


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest reachable node) for every linked node.

    ``links`` holds two bigint columns ``a`` and ``b``; direction, repeats and links of a node
    to itself don't matter, and links with a null end are ignored. An empty table gives an
    empty result.

    Each pass hooks every node to the lowest-ranked node next to it, replaces the ends of all
    links by these and drops links that became loops. The links left shrink by a constant
    factor each time, so the number of passes grows with the logarithm of the longest chain.
    Every pass is written to the shared folder: nothing is kept on one machine only.
    """
    left = links.where("a <> b").select("a", "b").distinct()
    left = materialize(left, "component-links")
    steps = []
    while not left.isEmpty():
        ends = left.union(left.select("b", "a")).toDF("node", "next")
        hooks = ends.groupBy("node").agg(F.min(_ranked(F.col("next"))).alias("lowest"))
        hooks = materialize(
            hooks.select("node", F.least(_ranked(F.col("node")), "lowest")["node"].alias("hook")), "component-hooks"
        )
        steps.append(hooks)
        left = (
            left.join(hooks.toDF("a", "hook_a"), "a")
            .join(hooks.toDF("b", "hook_b"), "b")
            .where("hook_a <> hook_b")
            .select(F.least("hook_a", "hook_b").alias("a"), F.greatest("hook_a", "hook_b").alias("b"))
            .distinct()
        )
        left = materialize(left, "component-links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
    roots = steps[0].select("node", F.col("hook").alias("root"))
    for hooks in steps[1:]:
        roots = roots.join(hooks.toDF("root", "hook"), "root", "left").select(
            "node", F.coalesce("hook", "root").alias("root")
        )
    roots = materialize(roots, "component-roots")
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(smallest, "root").select("node", "component")
