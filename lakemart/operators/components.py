"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lakemart.session import storage_root

SHARES = 32


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    ``links`` has two columns of one type, ``a`` and ``b``; a row with a null end is no link.
    Returns ``id`` and ``component``, one row per id that has a link to another id.

    Every step points each node at its lowest neighbour in a random but fixed order and
    replaces the ends of the links by these, so even a long chain shrinks to one node in
    a number of steps that grows with the logarithm of its length. The lowest neighbours
    are combined before the shuffle, hence a node with very many links burdens no task.
    Each step is checkpointed in the shared folder.
    """
    storage_root(links.sparkSession)
    node = lambda end: F.struct(F.xxhash64(end).alias("order"), F.col(end).alias("id")).alias(end)
    links = links.where("a != b").select(node("a"), node("b")).distinct().checkpoint()
    found = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        step = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        step = step.select("node", F.least("node", "low").alias("root")).checkpoint()
        to_a, to_b = (step.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}")) for end in "ab")
        links = (links.join(to_a, "a").join(to_b, "b").where("root_a != root_b")
                 .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct().checkpoint())
        if found is None:
            found = step
        else:
            onward = step.select(F.col("node").alias("root"), F.col("root").alias("further"))
            found = (found.join(onward, "root", "left")
                     .select("node", F.coalesce("further", "root").alias("root")).checkpoint())
    if found is None:
        return links.select(F.col("a.id").alias("id"), F.col("b.id").alias("component"))
    # The members of a large component are dealt over several tasks, each with a copy of its name.
    names = found.groupBy("root").agg(F.min("node.id").alias("component")) \
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return found.withColumn("share", F.pmod("node.order", F.lit(SHARES)).cast("int")).join(names, ["root", "share"]) \
        .select(F.col("node.id").alias("id"), "component")
