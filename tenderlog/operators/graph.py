"""Resolving parent chains (framework agreements) by pointer doubling.

Each round joins the table of (node, ancestor, steps) with itself, so every
unresolved node jumps to its ancestor's ancestor and the covered chain length
doubles.  A chain of length L resolves in about log2(L) rounds, each one
distributed join; every round is checkpointed to cut the lineage.  A node
whose step count exceeds the number of nodes cannot reach a root: its chain
returns to a node already on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_roots(parents: DataFrame) -> DataFrame:
    """Roots of parent chains.

    ``parents`` has one row per node with a parent: columns ``node`` and
    ``parent`` (the parent need not have a row).  Returns node, root, depth
    (parent steps to the root) and in_cycle; root and depth are null for
    nodes in or leading into a cycle.
    """
    moved = parents.select(
        "node",
        F.col("parent").alias("anc"),
        F.lit(1).cast("long").alias("steps"),
        F.lit(False).alias("done"),
    ).checkpoint(eager=True)
    n_nodes = moved.count()
    # Nodes that have arrived stay where they were written; only the others are written again.
    open_ = ~F.col("done") & (F.col("steps") <= n_nodes)
    settled = moved.where(~open_)
    while True:
        active = moved.where(open_)
        if active.isEmpty():
            break
        look = settled.unionByName(active).select(
            F.col("node").alias("anc"),
            F.col("anc").alias("next_anc"),
            F.col("steps").alias("next_steps"),
            F.col("done").alias("next_done"),
        )
        moved = active.join(look, "anc", "left").select(
            "node",
            F.when(F.col("next_anc").isNull(), F.col("anc")).otherwise(F.col("next_anc")).alias("anc"),
            (F.col("steps") + F.coalesce(F.col("next_steps"), F.lit(0))).alias("steps"),
            (F.col("next_anc").isNull() | F.coalesce(F.col("next_done"), F.lit(False))).alias("done"),
        ).checkpoint(eager=True)
        settled = settled.unionByName(moved.where(~open_))
    state = settled
    cyc = ~F.col("done")
    return state.select(
        "node",
        F.when(cyc, F.lit(None).cast("string")).otherwise(F.col("anc")).alias("root"),
        F.when(cyc, F.lit(None).cast("int")).otherwise(F.col("steps").cast("int")).alias("depth"),
        cyc.alias("in_cycle"),
    )
