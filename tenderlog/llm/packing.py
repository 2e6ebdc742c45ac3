"""Packing of documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlog.llm.fillings import pack
from tenderlog.llm.storage import stored
from tenderlog.llm.tokens import encoder, read_vocabulary

PIECES = "doc_id long, piece int, start long, length long, ids binary, part int, nth long"


def _cut(batches: Iterator[pa.RecordBatch], vocabulary: str, capacity: int) -> Iterator[pa.RecordBatch]:
    encode, seen, part = encoder(vocabulary), {}, TaskContext.get().partitionId()
    names = [x.split()[0] for x in PIECES.split(", ")]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]

    def made(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for batch in batches:
        rows, size = [], 0
        for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                own = ids[at : at + 4 * capacity]
                length = len(own) // 4
                rows.append((doc_id, piece, at // 4, length, own, part, seen.get(length, 0)))
                seen[length] = seen.get(length, 0) + 1
            size += len(ids)
            if size > 1 << 23:
                yield made(rows)
                rows, size = [], 0
        if rows:
            yield made(rows)


def cut_documents(docs: DataFrame, capacity: int = 4096, vocabulary_path: str | None = None) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and cut what is longer than ``capacity``.

    One row per piece: doc_id, piece (from 0), start (ids of the document
    before it), length, ids (little-endian unsigned 32-bit integers), and
    part and nth, which number the pieces of each length for
    :func:`place_pieces`. A null text counts as empty and holds the end id
    alone; repeated rows are separate documents; other columns are ignored.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return stored(rows.mapInArrow(lambda b: _cut(b, vocabulary, capacity), PIECES), "pieces")


def _slots(spark: SparkSession, lengths: DataFrame, capacity: int) -> DataFrame:
    """Places for the pieces of each length, as runs.

    Pieces ``first`` to ``last`` of a length go, ``each`` to a sequence, into the
    sequences from ``sequence`` on, from token ``offset`` on. The driver sees one
    count per length, at most ``capacity`` of them, and makes a few runs for each.
    """
    counts = {r["length"]: r["pieces"] for r in lengths.collect()}
    runs, sequence, used = [], 0, dict.fromkeys(counts, 0)
    for filling, times in sorted(pack(counts, capacity).items(), reverse=True):
        offset = 0
        for length, each in filling:
            first = used[length]
            used[length] += each * times
            runs.append((length, first, used[length] - 1, each, sequence, offset))
            offset += each * length
        sequence += times
    columns = "length long, first long, last long, each long, sequence long, offset long"
    return spark.createDataFrame(runs, columns)


def place_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Give each piece of :func:`cut_documents` its sequence_id and offset.

    Only the counts of the lengths decide, so the texts stay where they are.
    Columns part and nth are used up; all others are kept.
    """
    held = pieces.groupBy("part", "length").agg(F.count("*").alias("pieces"))
    held = stored(held, "lengths")
    slots = _slots(pieces.sparkSession, held.groupBy("length").agg(F.sum("pieces").alias("pieces")), capacity)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = held.withColumn("before", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)))
    # Each part's share of a run, so that pieces meet only the runs that hold them.
    shares = ranks.join(slots, "length").where("first < before + pieces and last >= before")
    shares = shares.select("part", "length", "before", "first", "last", "each", "sequence", F.col("offset").alias("at"))
    rank = F.col("nth") + F.col("before")
    placed = pieces.join(shares, ["part", "length"]).where((rank >= F.col("first")) & (rank <= F.col("last")))
    step = rank - F.col("first")
    return placed.select(
        *[c for c in pieces.columns if c not in ("part", "nth")],
        (F.col("sequence") + F.floor(step / F.col("each"))).alias("sequence_id"),
        (F.col("at") + step % F.col("each") * F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, capacity: int = 4096, vocabulary_path: str | None = None) -> DataFrame:
    """Pack whole documents into as few sequences of at most ``capacity`` tokens as the search finds.

    One row per piece with its ids, sequence_id and offset; an empty table gives none.
    """
    return place_pieces(cut_documents(docs, capacity, vocabulary_path), capacity)
