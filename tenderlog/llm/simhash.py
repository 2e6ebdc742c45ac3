"""Near-duplicate texts by 64-bit fingerprints, compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tenderlog.llm.blocks import compare_blocks, leaf_boxes, near_blocks, near_intervals
from tenderlog.llm.components import forest, smallest_reachable
from tenderlog.llm.storage import stored

SEED = 42
#: Fingerprints in a block that travels between tasks, and in a tile that is compared at once.
BLOCK, TILE = 1 << 16, 512


def fingerprint(text: str | None, width: int = 3) -> int:
    """The 64-bit fingerprint of a text's shingles of ``width`` words; 0 without words.

    Only A-Z are lower-cased. Each shingle votes with its hash, repeats
    included, and a bit is set if more than half of them set it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(width, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1].tolist()
    hashes = np.fromiter(
        [xxh64_intdigest(line[i:j], SEED) for i, j in zip(starts, ends[width - 1 :].tolist())], "<u8", len(starts)
    )
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        part = hashes[i : i + 4096].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(rows: DataFrame, width: int = 3) -> DataFrame:
    """Replace the column text of ``rows``, its last one, by its fingerprint (as a signed long)."""
    kept = rows.columns[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), width) for x in batch.column(len(kept))], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found.view(np.int64))], [*kept, "fingerprint"])

    types = [f"{name} {kind}" for name, kind in rows.dtypes[:-1]]
    return rows.mapInArrow(run, ", ".join([*types, "fingerprint long"]))


def _bit_counts(prints: np.ndarray) -> np.ndarray:
    """Set bits in each quarter of the fingerprints. Two that differ in k bits differ by at most k here."""
    return np.bitwise_count(prints.view(np.uint16).reshape(-1, 4)).astype(np.int64)


def _compare(left: bytes, right: bytes, same: bool, radius: int) -> dict[str, np.ndarray]:
    """Links between two blocks, thinned to one per fingerprint and group."""
    a, b = np.frombuffer(left, "<u8"), np.frombuffer(right, "<u8")
    both = a if same else np.concatenate((a, b))
    shift = 0 if same else len(a)
    boxes = leaf_boxes(_bit_counts(a), TILE), leaf_boxes(_bit_counts(b), TILE)
    x, y = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i0, i1, j0, j1 in near_intervals(*boxes, same, TILE, lambda gaps: gaps.sum() > radius):
        rows, columns = np.nonzero(np.bitwise_count(a[i0:i1, None] ^ b[None, j0:j1]) <= radius)
        if same and i0 == j0:
            rows, columns = rows[rows < columns], columns[rows < columns]
        if len(rows) > i1 - i0:
            root = forest(rows, columns + TILE, 2 * TILE)
            rows, columns = np.flatnonzero(root != np.arange(2 * TILE)), root[root != np.arange(2 * TILE)]
            place = lambda k: np.where(k < TILE, k + i0, k - TILE + j0 + shift)
            x.append(place(rows))
            y.append(place(columns))
        else:
            x.append(rows + i0)
            y.append(columns + j0 + shift)
    root = forest(np.concatenate(x), np.concatenate(y), len(both))
    linked = np.flatnonzero(root != np.arange(len(both)))
    return {"a": both[linked].view(np.int64), "b": both[root[linked]].view(np.int64)}


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, held = TaskContext.get().partitionId() << 32, []

    def close() -> pa.RecordBatch:
        prints = np.concatenate(held)
        counts = _bit_counts(prints)
        row = {"block": block, "family": "", "low": counts.min(axis=0) * 1.0, "high": counts.max(axis=0) * 1.0}
        return pa.RecordBatch.from_pylist([row | {"payload": prints.tobytes()}], _BLOCK_SCHEMA)

    for batch in batches:
        held.append(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
        if sum(map(len, held)) >= BLOCK:
            yield close()
            block, held = block + 1, []
    if held:
        yield close()


_BLOCK_SCHEMA = pa.schema(
    [("block", pa.int64()), ("family", pa.string()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())), ("payload", pa.binary())]
)


def _text_mark() -> Column:
    """Tells rows apart that share a doc_id or have none."""
    return F.xxhash64(F.col("text").cast("string"))


def _grouped(docs: DataFrame, width: int, radius: int) -> DataFrame:
    """doc_id, mark and fingerprint of each row, and the first row of its group.

    Rows are ordered by doc_id, those without one last, then by mark.
    """
    doc_id, text = F.col("doc_id").cast("long"), F.col("text").cast("string")
    rows = docs.select(doc_id.alias("doc_id"), _text_mark().alias("mark"), text.alias("text"))
    prints = stored(fingerprints(rows, width), "fingerprints")
    order = F.struct(F.isnull("doc_id").alias("missing"), "doc_id", "mark")
    distinct = stored(prints.groupBy(F.col("fingerprint").alias("id")).agg(F.min(order).alias("least")), "distinct")
    names = [f"q{i}" for i in range(4)]
    quarters = [F.bit_count(F.shiftright("id", 16 * i).bitwiseAND(0xFFFF)).alias(names[i]) for i in range(4)]
    sequence = distinct.select("id", *quarters).repartitionByRange(*names, "id").sortWithinPartitions(*names, "id")
    schema = "block long, family string, low array<double>, high array<double>, payload binary"
    blocks = stored(sequence.select("id").mapInArrow(_blocks, schema), "tiles")
    pairs = near_blocks(blocks, radius or 0.5, 1, 4)
    links = compare_blocks(blocks, pairs, lambda p, q, same: _compare(p, q, same, radius), "a long, b long")
    groups = stored(smallest_reachable(distinct, links), "groups")
    return prints.join(groups.select(F.col("id").alias("fingerprint"), F.col("component_id").alias("first")), "fingerprint")


def near_duplicates(docs: DataFrame, width: int = 3, radius: int = 3) -> DataFrame:
    """doc_id, fingerprint (signed long) and component_id of each row of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    component_id is the smallest doc_id that links reach. Equal fingerprints
    are compared once, however many documents share them. Texts that are
    null, empty or blank have fingerprint 0 and link like any other. Rows
    without doc_id take part; a group of such rows alone has no component_id.
    """
    return _grouped(docs, width, radius).select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def keep_one(docs: DataFrame, width: int = 3, radius: int = 3) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the one with the smallest doc_id stays.

    All columns are kept. Rows that repeat both doc_id and text count as one.
    """
    first = _grouped(docs, width, radius).select("first").distinct()
    kept = first.select(F.col("first.doc_id").alias("kept_id"), F.col("first.mark").alias("kept_mark"))
    own_id, own_mark = F.col("doc_id").cast("long"), _text_mark()
    keyed = docs.withColumns({"__id": own_id, "__mark": own_mark}).dropDuplicates(["__id", "__mark"])
    same = F.col("__id").eqNullSafe(F.col("kept_id")) & (F.col("__mark") == F.col("kept_mark"))
    return keyed.join(kept, same, "left_semi").drop("__id", "__mark")
