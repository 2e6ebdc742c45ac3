"""Groups of linked items by repeated local contraction of the links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlog.llm.storage import stored


def forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For items 0 to ``size`` with links a[i]-b[i]: the smallest item that each can reach."""
    root = np.arange(size)
    while True:
        x, y = root[a], root[b]
        open_ = x != y
        if not open_.any():
            return root
        x, y, a, b = x[open_], y[open_], a[open_], b[open_]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != (higher := root[root])).any():
            root = higher


def _contracted(links: DataFrame) -> DataFrame | None:
    """id, root: linked items have the same root. None without links.

    In each round every item moves to the neighbour (or itself) with the
    smallest hash, and links between items that moved together disappear. The
    number of rounds grows with the logarithm of the longest chain.
    """
    links, roots = stored(links.where("a <> b").distinct(), "links"), None
    while not links.isEmpty():
        ends = links.union(links.select("b", "a")).groupBy("a")
        near = ends.agg(F.min(F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("id"))).alias("near"))
        own = F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("id"))
        moves = stored(near.select(F.col("a").alias("id"), F.least("near", own)["id"].alias("to")), "moves")
        if roots is None:
            roots = moves.withColumnRenamed("to", "root")
        else:
            next_ = moves.select(F.col("id").alias("root"), "to")
            roots = roots.join(next_, "root", "left").select("id", F.coalesce("to", "root").alias("root"))
            roots = stored(roots, "roots")
        left = moves.select(F.col("id").alias("a"), F.col("to").alias("x"))
        right = moves.select(F.col("id").alias("b"), F.col("to").alias("y"))
        moved = links.join(left, "a").join(right, "b").where("x <> y")
        links = stored(moved.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    return roots


def smallest_reachable(items: DataFrame, links: DataFrame) -> DataFrame:
    """Adds ``component_id`` to items: the smallest ``least`` among all that links (a, b) connect.

    ``items`` has one row per id with its own ``least``; both tables are
    stored ones, so a group that holds a large share of the items is split.
    """
    roots = _contracted(links)
    if roots is None:
        return items.withColumn("component_id", F.col("least"))
    rooted = items.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    rooted = stored(rooted, "rooted")
    first = stored(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "first")
    return rooted.join(first, "root").drop("root")
