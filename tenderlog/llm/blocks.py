"""Self-joins of a sorted sequence, cut into blocks with bounding boxes.

The sequence is sorted so that near items stand near each other. Each block of
consecutive items knows the smallest and largest coordinates it holds; two
blocks are compared only if their boxes lie within reach of each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def near_blocks(blocks: DataFrame, reach: float, power: int, axes: int) -> DataFrame:
    """Pairs left <= right of block ids of one ``family`` whose boxes lie within ``reach``.

    ``low`` and ``high`` hold the box. The distance is the sum over the axes of
    the gap to ``power``, to be at most reach to ``power``. Blocks meet by the
    cells of the first axis that they cover, so this is an equi-join of one row
    per block and cell; the items themselves take no part.
    """
    cell = lambda c: F.floor(F.col(c)[0] / reach).cast("long")
    boxes = blocks.select("block", "family", "low", "high", cell("low").alias("cell0"), cell("high").alias("cell1"))
    spread = boxes.withColumn("cell", F.explode(F.sequence("cell0", F.col("cell1") + 1)))
    a, b = spread.alias("a"), spread.alias("b")
    gaps = [
        F.pow(F.greatest(F.col("a.low")[i] - F.col("b.high")[i], F.col("b.low")[i] - F.col("a.high")[i], F.lit(0.0)), power)
        for i in range(axes)
    ]
    once = F.col("a.cell") == F.greatest("a.cell0", "b.cell0")
    within = sum(gaps[1:], gaps[0]) <= reach**power * (1 + 1e-9)
    same = (F.col("a.family") == F.col("b.family")) & (F.col("a.cell") == F.col("b.cell"))
    pairs = a.join(b, same & once & within & (F.col("a.block") <= F.col("b.block")))
    return pairs.select(F.col("a.block").alias("left"), F.col("b.block").alias("right"))


def compare_blocks(
    blocks: DataFrame, pairs: DataFrame, compare: Callable[[bytes, bytes, bool], dict[str, np.ndarray]], schema: str
) -> DataFrame:
    """Run ``compare`` on the payloads of each pair of blocks; it returns the columns of ``schema``.

    Its third argument says whether both blocks are the same.
    """
    one = blocks.select(F.col("block").alias("left"), F.col("payload").alias("p"))
    two = blocks.select(F.col("block").alias("right"), F.col("payload").alias("q"))
    work = pairs.join(one, "left").join(two, "right").select("p", "q", (F.col("left") == F.col("right")).alias("same"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = compare(*(batch.column(k)[i].as_py() for k in range(3)))
                yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in found.items()})

    return work.mapInArrow(run, schema)


def halves(low: int, high: int, leaf: int) -> list[tuple[int, int]]:
    """An interval cut in two at a multiple of ``leaf``, or itself if it is no longer than that."""
    if high - low <= leaf:
        return [(low, high)]
    middle = low + max(leaf, (high - low) // 2 // leaf * leaf)
    return [(low, middle), (middle, high)]


def near_intervals(
    one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray], same: bool, leaf: int, far: Callable[[np.ndarray], bool]
) -> Iterator[tuple[int, int, int, int]]:
    """Pairs of leaf intervals that may hold near items, by recursion on halves of the two sequences.

    ``one`` and ``two`` hold the smallest and largest coordinates of each leaf.
    ``far`` decides from the gaps between two boxes whether to skip a pair.
    """
    box = lambda x, i, j: (x[0][i:j].min(axis=0), x[1][i:j].max(axis=0))
    open_ = [(0, len(one[0]), 0, len(two[0]))]
    while open_:
        i0, i1, j0, j1 = open_.pop()
        if same and i0 >= j1:  # the mirrored pair is visited instead
            continue
        (low, high), (low2, high2) = box(one, i0, i1), box(two, j0, j1)
        if far(np.maximum(0, np.maximum(low - high2, low2 - high))):
            continue
        if i1 - i0 == 1 and j1 - j0 == 1:
            yield i0 * leaf, (i0 + 1) * leaf, j0 * leaf, (j0 + 1) * leaf
        else:
            open_ += [(*x, *y) for x in halves(i0, i1, 1) for y in halves(j0, j1, 1)]


def leaf_boxes(coordinates: np.ndarray, leaf: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest coordinates of each run of ``leaf`` rows."""
    starts = np.arange(0, len(coordinates), leaf)
    return np.minimum.reduceat(coordinates, starts), np.maximum.reduceat(coordinates, starts)
