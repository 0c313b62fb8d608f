"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestar.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node reachable from each node of ``links`` (a, b).

    In each round every node hooks on to its smallest neighbour, the chains of
    hooks are followed to their ends, and the links between these ends are what
    is left for the next round. Each round is written out, so lineage stays short.
    """
    edge = lambda frame: frame.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    left = stored(edge(links), "links")
    roots = None
    while not left.isEmpty():
        hooks = stored(left.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")), "hooks")
        while True:
            further = hooks.select(F.col("node").alias("root"), F.col("root").alias("next"))
            jumped = hooks.join(further, "root", "left")
            if jumped.where("next is not null").isEmpty():
                break
            hooks = stored(jumped.select("node", F.coalesce("next", "root").alias("root")), "hooks")
        if roots is None:
            roots = hooks
        else:
            on = hooks.select(F.col("node").alias("root"), F.col("root").alias("next"))
            moved = roots.join(on, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
            roots = stored(moved.unionByName(hooks.join(roots.select("node"), "node", "left_anti")), "roots")
        end = lambda name: hooks.select(F.col("node").alias(name), F.col("root").alias(f"{name}_root"))
        ends = left.join(end("a"), "a", "left").join(end("b"), "b", "left")
        left = stored(
            edge(ends.select(F.coalesce("a_root", "a").alias("a"), F.coalesce("b_root", "b").alias("b"))), "links"
        )
    if roots is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
