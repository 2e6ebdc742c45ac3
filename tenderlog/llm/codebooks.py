"""Short codes for vectors: each part of a vector is replaced by the nearest entry of its codebook.

Codebooks are learned by Lloyd's method on whole numbers. The parts are put in
trees once; in every round a second tree, over the entries, is descended beside
them, so that most parts are assigned by whole nodes with stored sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlog.llm.point_tree import PointTree, build_tree, nearest_entries
from tenderlog.llm.storage import stored
from tenderlog.llm.vectors import matrix, whole_vectors

#: Vectors whose parts share a tree, and parts in a leaf.
BLOCK, LEAF = 4_096, 16
TREES = "part int, points binary, low binary, high binary, sums binary"


def _parts(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Vectors as parts x vectors x components of a part."""
    return vectors.reshape(len(vectors), parts, vectors.shape[1] // parts).transpose(1, 0, 2)


def _plant(batches: Iterator[pa.RecordBatch], parts: int, size: int) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in TREES.split(", ")]
    for batch in batches:
        vectors = matrix(batch.column(0), size)
        for at in range(0, len(vectors), BLOCK):
            trees = [build_tree(own, LEAF) for own in _parts(vectors[at : at + BLOCK], parts)]
            fields = [[getattr(t, name).tobytes() for t in trees] for name in names[1:]]
            yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), *map(pa.array, fields)], names)


def _count(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums and numbers of the parts that go to each entry, over all trees of a task."""
    parts, entries, width = codebooks.shape
    others = [build_tree(book, 1) for book in codebooks]
    total = np.zeros((parts, entries, width + 1), np.int64)
    for batch in batches:
        for part, *fields in zip(*(c.to_pylist() for c in batch.columns)):
            points, low, high, sums = (np.frombuffer(x, np.int64).reshape(-1, width) for x in fields)
            tree = PointTree(points, np.arange(len(points)), low, high, sums)
            found = nearest_entries(tree, others[part])
            held = np.concatenate([np.diff(tree.starts(level)) for level in range(tree.depth + 1)])
            np.add.at(total[part, :, :width], found.node_entries, sums[found.nodes])
            np.add.at(total[part, :, width], found.node_entries, held[found.nodes])
            np.add.at(total[part, :, :width], found.place_entries, points[found.places])
            np.add.at(total[part, :, width], found.place_entries, 1)
    yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "total": total.ravel()})


def learn_codebooks(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096, size: int = 64
) -> np.ndarray:
    """Codebooks as an array: parts x entries x components of a part.

    ``vectors`` has vec_id and embedding; which vectors count is told by
    :func:`~tenderlog.llm.vectors.whole_vectors`. Entries start as the parts of
    the vectors with the smallest vec_id and become the means of the parts
    nearest to them, rounded down; unused ones stay. With fewer vectors than
    ``entries`` there are fewer entries, with none the array has none. The
    driver sees these vectors and one sum for each component of an entry.
    """
    whole = whole_vectors(vectors, scale, size, "vec_id")
    first = whole.where("vec_id is not null").orderBy("vec_id", "cells").limit(entries).collect()
    codebooks = _parts(np.array([r["cells"] for r in first], np.int64).reshape(-1, size), parts)
    if not first:
        return codebooks
    trees = stored(whole.select("cells").mapInArrow(lambda b: _plant(b, parts, size), TREES), "trees")
    for _ in range(rounds):
        own = codebooks
        sums = trees.mapInArrow(lambda b: _count(b, own), "place long, total long")
        total = np.zeros(parts * len(first) * (size // parts + 1), np.int64)
        for place, number in sums.groupBy("place").agg(F.sum("total")).collect():
            total[place] = number
        total = total.reshape(parts, len(first), -1)
        number = total[:, :, -1:]
        codebooks = np.where(number > 0, total[:, :, :-1] // np.maximum(number, 1), codebooks)
    return codebooks


def _encode(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    parts, _, width = codebooks.shape
    others = [build_tree(book, 1) for book in codebooks]
    for batch in batches:
        codes, error = np.zeros((batch.num_rows, parts), np.uint8), np.zeros(batch.num_rows, np.int64)
        for part, points in enumerate(_parts(matrix(batch.column("cells"), parts * width), parts)):
            if not len(points):
                continue
            tree = build_tree(points, LEAF)
            found = nearest_entries(tree, others[part])
            starts = np.concatenate([tree.starts(level)[:-1] for level in range(tree.depth + 1)])
            held = np.concatenate([np.diff(tree.starts(level)) for level in range(tree.depth + 1)])
            chosen = np.zeros(len(points), np.int64)
            for node, entry in zip(found.nodes, found.node_entries):
                chosen[starts[node] : starts[node] + held[node]] = entry
            chosen[found.places] = found.place_entries
            codes[tree.order, part] = chosen
            error[tree.order] += ((tree.points - codebooks[part][chosen]) ** 2).sum(axis=1)
        kept = [c for name, c in zip(batch.schema.names, batch.columns) if name != "cells"]
        yield pa.RecordBatch.from_arrays(
            [*kept, pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(error)],
            [*(n for n in batch.schema.names if n != "cells"), "code", "error"],
        )


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, scale: int = 4096) -> DataFrame:
    """vec_id, label, code (one byte for each part) and error of every vector that counts.

    ``codebooks`` comes from :func:`learn_codebooks` with the same ``scale``.
    error is the squared distance between the vector and what its code stands
    for, in whole numbers. Repeated rows are encoded alike; other columns are
    left out.
    """
    parts, entries, width = codebooks.shape
    whole = whole_vectors(vectors, scale, parts * width, "vec_id", "label")
    kind = dict(whole.dtypes)["label"]
    result = f"vec_id long, label {kind}, code binary, error long"
    if not entries:
        return whole.sparkSession.createDataFrame([], result)
    return whole.withColumn("vec_id", F.col("vec_id").cast("long")).mapInArrow(lambda b: _encode(b, codebooks), result)
