"""Token files with random access: ids as directly addressable codes.

A row of the table is a segment: the ids of whole documents, in ascending
document order. Each id is cut into bytes. The first level holds the lowest
byte of every id; each further level holds the next byte of those ids that
have one. A bitmap marks which entries continue on the next level, and a
directory of counts gives an entry's place there, so any token is read from a
few bytes of each level without decoding what stands before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlog.llm.tokens import ID, encoder, read_vocabulary

#: A segment is closed once it holds so many ids; its last document is kept whole.
SEGMENT_IDS = 1 << 18
#: Entries of a level for each count in its directory.
BLOCK = 512

_LEVEL = "struct<chunks: binary, more: binary, ranks: binary>"
SCHEMA = (
    "shard int, segment int, shard_start long, n_ids long,"
    " docs array<struct<doc_id: long, start: long, n_tokens: long>>,"
    f" levels array<{_LEVEL}>"
)


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Chunk levels of some ids, lowest byte first."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 255
        bits = np.zeros(-(-len(rest) // BLOCK) * BLOCK, bool)
        bits[: len(rest)] = more
        counts = bits.reshape(-1, BLOCK).sum(axis=1)
        levels.append(
            {
                "chunks": (rest & 255).astype(np.uint8).tobytes(),
                "more": np.packbits(bits, bitorder="little").tobytes(),
                "ranks": (np.cumsum(counts) - counts).astype(ID).tobytes(),
            }
        )
        if not more.any():
            return levels
        rest = rest[more] >> 8


def decode_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    higher = np.zeros(0, ID)
    for level in reversed(levels):
        ids = np.frombuffer(level["chunks"], np.uint8).astype(ID)
        if len(higher):
            more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(ids), bitorder="little")
            ids[more.view(bool)] |= higher << 8
        higher = ids
    return higher


def tokens_at(levels: list[dict[str, bytes]], places: np.ndarray) -> np.ndarray:
    """The ids at some places of a segment, read directly."""
    found, at, open_ = np.zeros(len(places), ID), places.astype(np.int64), np.arange(len(places))
    for depth, level in enumerate(levels):
        found[open_] |= np.frombuffer(level["chunks"], np.uint8)[at].astype(ID) << (8 * depth)
        words = np.frombuffer(level["more"], "<u8")
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        more = (words[word] >> bit & np.uint64(1)).astype(bool)
        at, word, bit, open_ = at[more], word[more], bit[more], open_[more]
        rank = np.frombuffer(level["ranks"], ID)[at // BLOCK].astype(np.int64)
        rank += np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1)))
        for back in range(1, BLOCK // 64):
            inside = word % (BLOCK // 64) >= back
            rank[inside] += np.bitwise_count(words[word[inside] - back])
        at = rank
    return found


def _segments(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    encode, schema = encoder(vocabulary), _arrow_schema()
    shard, segment, shard_start, n, docs, ids = TaskContext.get().partitionId(), 0, 0, 0, [], []

    def close() -> pa.RecordBatch:
        row = {"shard": shard, "segment": segment, "shard_start": shard_start, "n_ids": n, "docs": docs}
        return pa.RecordBatch.from_pylist([row | {"levels": encode_levels(np.frombuffer(b"".join(ids), ID))}], schema)

    for batch in batches:
        for doc_id, own in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
            docs.append({"doc_id": doc_id, "start": n, "n_tokens": len(own) // 4})
            ids.append(own)
            n += len(own) // 4
            if n >= SEGMENT_IDS:
                yield close()
                segment, shard_start, n, docs, ids = segment + 1, shard_start + n, 0, [], []
    if docs:
        yield close()


def _arrow_schema() -> pa.Schema:
    level = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
    doc = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
    whole = [("shard", pa.int32()), ("segment", pa.int32()), ("shard_start", pa.int64()), ("n_ids", pa.int64())]
    return pa.schema([*whole, ("docs", pa.list_(doc)), ("levels", pa.list_(level))])


def write_tokens(docs: DataFrame, path: str, vocabulary_path: str | None = None) -> None:
    """Encode ``docs`` (doc_id, text) and write the token files to ``path``.

    Documents stand in ascending order of doc_id, those without one first;
    rows that share an id are ordered by text. A null text counts as empty and
    holds the end id alone. Other columns are ignored. An empty table gives
    files without rows.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    text = F.coalesce(F.col("text"), F.lit(""))
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
        .withColumn("mark", F.xxhash64("text"))
        .repartitionByRange("doc_id", "mark")
        .sortWithinPartitions("doc_id", "mark", "text")
        .select("doc_id", "text")
    )
    segments = ordered.mapInArrow(lambda batches: _segments(batches, vocabulary), SCHEMA)
    # Stored as they are: a compressed page would have to be unpacked to reach one token.
    segments.write.option("compression", "none").parquet(path)


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path)


def _with_shard_bases(segments: DataFrame) -> DataFrame:
    """Add ``base``, the number of ids before each segment in all files."""
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        segments.groupBy("shard")
        .agg(F.sum("n_ids").alias("ids"))
        .select("shard", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    )
    # One row for each task that wrote a file, hence small at any size of the data.
    return segments.join(F.broadcast(bases), "shard").withColumn("base", F.col("before") + F.col("shard_start"))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            base, docs, levels = (batch.column(i)[row].as_py() for i in range(3))
            ids = decode_levels(levels)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array([d["doc_id"] for d in docs], pa.int64()),
                    "start": pa.array([base + d["start"] for d in docs], pa.int64()),
                    "n_tokens": pa.array([d["n_tokens"] for d in docs], pa.int64()),
                    "ids": pa.array([ids[d["start"] : d["start"] + d["n_tokens"]].tobytes() for d in docs], pa.binary()),
                }
            )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the token files: doc_id, start (ids before it in all files), n_tokens, ids.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    segments = _with_shard_bases(_read_segments(spark, path))
    return segments.select("base", "docs", "levels").mapInArrow(
        _documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def _looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            levels, wanted = batch.column(0)[row].as_py(), batch.column(1)[row].as_py()
            places = np.array([w["place"] for w in wanted], np.int64)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array([w["doc_id"] for w in wanted], pa.int64()),
                    "position": pa.array([w["position"] for w in wanted], pa.int64()),
                    "token": pa.array(tokens_at(levels, places).astype(np.int64), pa.int64()),
                }
            )


def fetch_tokens(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """Single tokens by ``wanted`` (doc_id, position from 0): doc_id, position, token.

    Positions outside their document and unknown ids give no row; repeated
    requests give one, so a segment answers at most as many as it holds ids.
    """
    segments = _read_segments(spark, path)
    index = segments.select("shard", "segment", F.inline("docs"))
    asked = (
        wanted.select("doc_id", "position")
        .distinct()
        .join(index, "doc_id")
        .where("position >= 0 and position < n_tokens")
        .withColumn("place", F.col("start") + F.col("position"))
        .groupBy("shard", "segment")
        .agg(F.collect_list(F.struct("doc_id", "position", "place")).alias("wanted"))
    )
    return (
        asked.join(segments.select("shard", "segment", "levels"), ["shard", "segment"])
        .select("levels", "wanted")
        .mapInArrow(_looked_up, "doc_id long, position long, token long")
    )
