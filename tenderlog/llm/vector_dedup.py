"""Near-duplicate vectors of one label, by a grid-ordered join.

Unit vectors are sorted by the cells of a grid laid over their leading
principal axes. Two stretches of that sequence are compared only if their
bounding boxes lie within the distance that the similarity allows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlog.llm.blocks import compare_blocks, leaf_boxes, near_blocks, near_intervals
from tenderlog.llm.components import forest, smallest_reachable
from tenderlog.llm.storage import bounded_sample, stored

#: Principal axes of the grid, vectors that determine them, vectors in a block, and in a leaf of the recursion.
AXES, SAMPLE, BLOCK, LEAF = 6, 4_000, 4_096, 256


def comparable(vector: Column) -> Column:
    """True for vectors whose components are all finite and not all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(F.exists(vector, lambda x: x != 0) & ~F.exists(vector, bad), F.lit(False))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; scaled first, so that large components do not overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Leading principal axes, one a row, of about ``SAMPLE`` vectors of the commonest size.

    They only set the order of comparison: any axes give the same links.
    """
    rows = [r[0] for r in bounded_sample(vectors, F.col("id"), SAMPLE).select("vector").collect()]
    if not rows:
        return np.zeros((0, 0))
    sizes = [len(r) for r in rows]
    size = max(set(sizes), key=sizes.count)
    sample = unit(np.array([r for r in rows if len(r) == size], float))
    return np.linalg.svd(sample - sample.mean(axis=0), full_matrices=False)[2][:AXES]


def _project(units: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Coordinates on the axes; vectors of another size use their first components instead."""
    found = units @ axes.T if axes.size and axes.shape[1] == units.shape[1] else units[:, :AXES]
    return np.pad(found, ((0, 0), (0, AXES - found.shape[1])))


def _payload(ids: np.ndarray, sizes: np.ndarray, vectors: np.ndarray) -> bytes:
    return np.array([len(ids), vectors.shape[1]], "<i8").tobytes() + ids.tobytes() + sizes.tobytes() + vectors.tobytes()


def _unpack(payload: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n, width = np.frombuffer(payload, "<i8", 2)
    ids, sizes = np.frombuffer(payload, "<i8", 2 * n, 16).reshape(2, n)
    return ids, sizes, np.frombuffer(payload, "<f8", n * width, 16 + 16 * n).reshape(n, width)


def _compare(left: bytes, right: bytes, same: bool, axes: np.ndarray, cosine: float) -> dict[str, np.ndarray]:
    """For linked vectors of two blocks: how many vectors they meet, and a smallest linked one."""
    (a, a_size, x), (b, b_size, y) = _unpack(left), _unpack(right)
    both = a if same else np.concatenate((a, b))
    shift = 0 if same else len(a)
    met, p, q = np.zeros(len(both), np.int64), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    boxes = leaf_boxes(_project(x, axes), LEAF), leaf_boxes(_project(y, axes), LEAF)
    far = lambda gaps: (gaps * gaps).sum() > (2 - 2 * cosine) * (1 + 1e-9)
    for i0, i1, j0, j1 in near_intervals(*boxes, same, LEAF, far):
        rows, columns = np.nonzero(x[i0:i1] @ y[j0:j1].T >= cosine)
        if same and i0 == j0:
            rows, columns = rows[rows < columns], columns[rows < columns]
        np.add.at(met, rows + i0, b_size[columns + j0])
        np.add.at(met, columns + j0 + shift, a_size[rows + i0])
        root = forest(rows, columns + LEAF, 2 * LEAF)
        moved = np.flatnonzero(root != np.arange(2 * LEAF))
        place = lambda k: np.where(k < LEAF, k + i0, k - LEAF + j0 + shift)
        p.append(place(moved))
        q.append(place(root[moved]))
    root = forest(np.concatenate(p), np.concatenate(q), len(both))
    linked = np.flatnonzero(met)
    return {"a": both[linked], "b": both[root[linked]], "met": met[linked]}


_BLOCK_SCHEMA = pa.schema(
    [("block", pa.int64()), ("family", pa.string()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())), ("payload", pa.binary())]
)


def _blocks(batches: Iterator[pa.RecordBatch], axes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Cut a sorted sequence (family, id, size, vector) into blocks of one family each."""
    block, held, rows = TaskContext.get().partitionId() << 32, [], 0

    def close() -> pa.RecordBatch:
        family, ids, sizes, vectors = held[0][0], *(np.concatenate([h[k] for h in held]) for k in (1, 2, 3))
        at = _project(vectors, axes)
        row = {"block": block, "family": family, "low": at.min(axis=0), "high": at.max(axis=0)}
        return pa.RecordBatch.from_pylist([row | {"payload": _payload(ids, sizes, vectors)}], _BLOCK_SCHEMA)

    for batch in batches:
        family, ids, sizes = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(3))
        cuts = [0, *(np.flatnonzero(family[1:] != family[:-1]) + 1).tolist(), len(family)]
        for i, j in zip(cuts, cuts[1:]):
            for k in range(i, j, BLOCK):
                part = slice(k, min(j, k + BLOCK))
                if held and (held[0][0] != family[k] or rows + part.stop - k > BLOCK):
                    yield close()
                    block, held, rows = block + 1, [], 0
                vectors = np.frombuffer(b"".join(batch.column(3)[part].to_pylist()), "<f8").reshape(part.stop - k, -1)
                held.append((family[k], ids[part], sizes[part], vectors))
                rows += part.stop - k
    if held:
        yield close()


def _gridded(batches: Iterator[pa.RecordBatch], axes: np.ndarray, cell: float) -> Iterator[pa.RecordBatch]:
    """Replace vectors by unit vectors and the grid cells that they lie in."""
    for batch in batches:
        vectors = batch.column(3).to_pylist()
        sizes = np.array([len(v) for v in vectors])
        units, cells = [b""] * len(vectors), [[]] * len(vectors)
        for size in set(sizes.tolist()):
            at = np.flatnonzero(sizes == size)
            found = unit(np.array([vectors[i] for i in at], float))
            for i, u, c in zip(at, found, np.floor(_project(found, axes) / cell).astype(int).tolist()):
                units[i], cells[i] = u.tobytes(), c
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(units, pa.binary()), pa.array(cells, pa.list_(pa.int32()))],
            ["family", "id", "size", "unit", "cells"],
        )


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """vec_id, n_links and component_id of each row of ``vectors`` (vec_id, embedding, label).

    Rows of one label, not null, are linked if the cosine of their vectors is at
    least ``cosine``; n_links counts the linked rows and component_id is the
    smallest vec_id that links reach. Vectors that are null, all zero, or hold
    null or non-finite components link with nothing, nor do vectors of
    different sizes; they stand for themselves. Equal vectors are compared
    once and counted as often as they occur.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", vector.alias("vector"))
    usable = comparable(F.col("vector")) & F.col("label").isNotNull()
    # Adding zero turns -0.0 into 0.0, so that equal vectors also look equal.
    rows = stored(rows.withColumn("vector", F.when(usable, F.transform("vector", lambda x: x + 0.0))), "vectors")
    # One row for each distinct vector of a label, numbered as it is written.
    value = ["label", "hash", "vector"]
    keyed = rows.where("vector is not null").withColumn("hash", F.xxhash64("vector"))
    classes = keyed.groupBy(value).agg(F.count("*").alias("size"), F.min("vec_id").alias("least"))
    classes = stored(classes.withColumn("id", F.monotonically_increasing_id()), "classes")
    axes = principal_axes(classes)
    family = F.concat_ws(":", F.size("vector"), "label")
    cell = float(np.sqrt(2 - 2 * cosine)) or 1e-6
    gridded = classes.select(family.alias("family"), "id", "size", "vector").mapInArrow(
        lambda b: _gridded(b, axes, cell), "family string, id long, size long, unit binary, cells array<int>"
    )
    order = ["family", "cells", "id"]
    sequence = stored(gridded, "grid").repartitionByRange(*order).sortWithinPartitions(*order)
    schema = "block long, family string, low array<double>, high array<double>, payload binary"
    blocks = sequence.select("family", "id", "size", "unit").mapInArrow(lambda b: _blocks(b, axes), schema)
    blocks = stored(blocks, "blocks")
    found = compare_blocks(
        blocks,
        near_blocks(blocks, cell, 2, AXES),
        lambda p, q, same: _compare(p, q, same, axes, cosine),
        "a long, b long, met long",
    )
    found = stored(found, "found")
    groups = smallest_reachable(classes.select("id", "size", "least"), found.select("a", "b"))
    links = groups.join(found.groupBy(F.col("a").alias("id")).agg(F.sum("met").alias("met")), "id", "left")
    links = stored(links.select("id", (F.col("size") - 1 + F.coalesce("met", F.lit(0))).alias("n"), "component_id"), "groups")
    known = stored(classes.select(*value, "id").join(links, "id"), "known")
    joined = keyed.join(known, value).select("vec_id", F.col("n").alias("n_links"), "component_id")
    return joined.union(rows.where("vector is null").select("vec_id", F.lit(0).cast("long"), F.col("vec_id")))
